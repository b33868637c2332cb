"""Read and write JSON documents at exact paths from the executors.

Spark's built-in writers generate their own file names, and its readers list entire folders. Published
reports need fixed keys in a growing archive, so reads and writes go by key through one of the
:mod:`~grantscope.sinks.stores`. ``root`` is either a store or a folder or URI that resolves to one.
Python only streams blocks of bytes rather than buffering entire documents.
"""

import io
import logging
from collections.abc import Callable, Iterable, Iterator
from dataclasses import replace
from itertools import groupby, pairwise
from operator import itemgetter
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.primitives.planning import full_parallelism
from grantscope.sinks.stores import ENCRYPTION, Store, resolve_store
from grantscope.workspace import ship_package

_log = logging.getLogger(__name__)

_BLOCK_BYTES = 1 << 20


def write_documents(documents: DataFrame, root: str | Store) -> int:
    """Write each row's ``text`` to its ``path`` under ``root`` and return the document count."""
    return _write(documents.selectExpr("path", "0 AS piece", "text"), root)


def write_document_lines(lines: DataFrame, root: str | Store) -> int:
    """Write the ``text`` of each ``path``, ordered by ``piece`` and ``line_no``, and return the document count.

    Each chunk (``piece``) is sorted and concatenated in parallel, regardless of document size. Only
    the final copy of the chunks' bytes into the file runs in a single task.
    """
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "text")))["text"]
    chunks = (
        lines.repartition("path", "piece")
        .groupBy("path", "piece")
        .agg(F.concat_ws("", sorted_lines).alias("text"))
    )
    return _write(chunks, root)


def read_document_lines(
    paths: DataFrame, root: str | Store, splits: Column | int = 1
) -> DataFrame:
    """Return ``path`` and ``text`` for every line of the given documents, skipping missing files.

    Each document is divided into ``splits`` byte ranges, which are distributed across tasks.
    """
    ranges = paths.select("path", F.lit(splits).alias("splits"))
    blocks = _read_files(
        ranges.withColumn("split_no", F.expr("explode(sequence(0, splits - 1))")),
        root,
        _iter_line_blocks,
    )
    return blocks.withColumn(
        "text", F.explode(F.regexp_extract_all("text", F.lit("[^\n]*+\n|[^\n]++"), 0))
    )


def read_documents(paths: DataFrame, root: str | Store) -> DataFrame:
    """Return the ``path`` and full ``text`` of each document, skipping missing files. For small documents only."""
    return _read_files(paths.select("path"), root, lambda file: [file.read()])


def _get_serializable_store(spark: SparkSession, root: str | Store) -> Store:
    """Return a copy of the store without any connection cached on the driver."""
    ship_package(spark)
    return replace(resolve_store(spark, root))


def _write(chunks: DataFrame, root: str | Store) -> int:
    store = _get_serializable_store(chunks.sparkSession, root)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = groupby(
            (
                path_block
                for batch in batches
                for path_block in _iter_bytes_by_path(batch)
            ),
            itemgetter(0),
        )
        attempt = TaskContext.get().attemptNumber()
        encrypted_flags = [
            store.put(path, map(itemgetter(1), path_blocks), attempt)
            for path, path_blocks in documents
        ]
        yield pa.record_batch(
            {"written": [len(encrypted_flags)], "marked": [sum(encrypted_flags)]}
        )

    task_counts = (
        chunks.repartition(full_parallelism(chunks), "path")
        .sortWithinPartitions("path", "piece")
        .select("path", "text")
        .mapInArrow(write_partition, "written long, marked long")
        .collect()
    )
    num_written, num_encrypted = (
        sum(row[name] for row in task_counts) for name in ("written", "marked")
    )
    if num_encrypted < num_written:
        _log.warning(
            "%d documents in %s are not marked as %s-encrypted",
            num_written - num_encrypted,
            root,
            ENCRYPTION,
        )
    return num_written


def _iter_bytes_by_path(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Buffer]]:
    """Yield the path and a single slice of the text buffer for each group of consecutive rows with the same path."""
    texts = batch["text"].cast(pa.large_binary())
    paths = pc.run_end_encode(batch["path"])
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset :][
        [0, *paths.run_ends.to_pylist()]
    ].tolist()
    return zip(
        paths.values.to_pylist(),
        (data[start:stop] for start, stop in pairwise(bounds)),
        strict=True,
    )


def _read_files(
    requests: DataFrame, root: str | Store, read: Callable[..., Iterable[bytes]]
) -> DataFrame:
    """Call ``read`` once per distinct request, with the open file and the columns other than ``path``."""
    store = _get_serializable_store(requests.sparkSession, root)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for request in (request for batch in batches for request in batch.to_pylist()):
            if (file := store.open(path := request.pop("path"))) is not None:
                with file:
                    for block in read(file, **request):
                        yield pa.record_batch({"path": [path], "text": [block]})

    unique_requests = requests.repartition(
        full_parallelism(requests), *requests.columns
    ).distinct()
    return unique_requests.mapInArrow(
        read_partition, "path string, text binary"
    ).selectExpr("path", "string(text) AS text")


def _iter_line_blocks(file: BinaryIO, split_no: int, splits: int) -> Iterator[bytes]:
    """Yield blocks of the lines that start within split ``split_no`` of the file's equal-sized byte ranges."""
    reader = io.BufferedReader(file)
    size = reader.seek(0, io.SEEK_END)
    start, end = (size * index // splits for index in (split_no, split_no + 1))
    reader.seek(max(start - 1, 0))
    if start:
        reader.readline()
    while (remaining_bytes := end - reader.tell()) > 0:
        yield reader.read(min(remaining_bytes, _BLOCK_BYTES) - 1) + reader.readline()

"""List and read a directory tree on the executors using Arrow file systems.

Spark's built-in readers collect the listing on the driver and skip empty files and names that start
with ``_`` or ``.``. Tamper detection needs to see those files.
"""

import math
import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope import folders
from grantscope.primitives.joins import union_by_name
from grantscope.workspace import checkpoint, ship_package

LISTING_SCHEMA = "path string, size bigint, modified_at timestamp"

_ENTRY_SCHEMA = pa.schema(
    [("path", pa.string()), ("size", pa.int64()), ("modified", pa.int64())]
)
# Directory levels to descend before each repartition; in a log tree, these reach the account and day levels.
_FROM_ROOT, _FROM_FEED = (2, 5), (4,)
# Target on-disk bytes per task, and the minimum size assumed for each file.
_TASK_BYTES, _FILE_BYTES = 2**24, 2**12
_GLOB_TO_REGEX = {"*": "[^/]*", "?": "[^/]", "{": "(?:", "}": ")", ",": "|"}


def list_files(spark: SparkSession, root: str, within: str = "") -> DataFrame:
    """List the ``path`` (relative to ``root``), ``size`` and ``modified_at`` of files that satisfy :func:`matches_glob`."""
    if not folders.exists(spark, root):
        raise FileNotFoundError(root)
    return _list(
        spark.range(1, numPartitions=1).select(F.lit("").alias("path")),
        root,
        _FROM_ROOT,
        _glob_to_segment_patterns(within),
    )


def list_files_under(prefixes: DataFrame, root: str) -> DataFrame:
    """Like :func:`list_files`, for the directories in the ``path`` column. Missing directories are treated as empty."""
    return _list(_repartition_by_path(prefixes), root, _FROM_FEED, [])


def matches_glob(path: Column, within: str) -> Column:
    """Return whether the path or an ancestor directory matches the glob. Supports ``*``, ``?`` and ``{a,b}``."""
    segments = _glob_to_segment_patterns(within)
    return path.rlike(rf"\A{'/'.join(segments)}(/|\z)") if segments else F.lit(True)


def find_changed_files(
    listing: DataFrame, ledger: DataFrame, reload_paths: DataFrame, within: str = ""
) -> DataFrame:
    """Return files that are new, have changed since their last ``load`` in ``ledger``, or are in ``reload_paths``.

    A previously loaded file that matches ``within`` but is no longer listed is returned with a null size and time.
    """
    version = F.struct("size", "modified_at")
    known_versions = (
        union_by_name([ledger, reload_paths.select("path", F.lit(True).alias("again"))])
        .groupBy("path")
        .agg(F.when(F.count("again") == 0, F.max_by(version, "load")).alias("known"))
    )
    candidates = listing.join(known_versions, "path", "full").where(
        F.isnotnull("size") | matches_glob(F.col("path"), within)
    )
    return candidates.where(~F.equal_null(version, "known")).drop("known")


def repartition_by_size(listing: DataFrame) -> DataFrame:
    """Repartition the listing, choosing the partition count from the total size of its files."""
    total_bytes = (
        listing.agg(F.sum(F.greatest("size", F.lit(_FILE_BYTES)))).first()[0] or 0
    )
    parallelism = listing.sparkSession.sparkContext.defaultParallelism
    return listing.repartition(
        max(parallelism, math.ceil(total_bytes / _TASK_BYTES)), "path"
    )


def with_content(listing: DataFrame, root: str) -> DataFrame:
    """Add each listed file's ``content``. Files are opened after any filter, and only if the column is used."""
    uri = folders.resolve_arrow_uri(listing.sparkSession, root)

    def file_content(paths: pa.Array) -> pa.Array:
        file_system, base_path = fs.FileSystem.from_uri(uri)

        def read_file(path: str) -> bytes:
            with file_system.open_input_stream(
                f"{base_path}/{path}", compression=None
            ) as stream:
                return stream.read()

        return pa.array(map(read_file, paths.to_pylist()), pa.binary())

    return repartition_by_size(listing).withColumn(
        "content", F.arrow_udf(file_content, "binary")("path")
    )


def _glob_to_segment_patterns(glob: str) -> list[str]:
    """Convert each path segment of the glob to a regular expression."""
    return [
        "".join(_GLOB_TO_REGEX.get(char, re.escape(char)) for char in segment)
        for segment in glob.split("/")
        if segment
    ]


def _repartition_by_path(entries: DataFrame) -> DataFrame:
    return entries.repartition(
        entries.sparkSession.sparkContext.defaultParallelism, "path"
    )


def _list(
    prefixes: DataFrame, root: str, depth_steps: Sequence[int], segments: list[str]
) -> DataFrame:
    """List files recursively and checkpoint the result, so downstream steps and retries see the same files."""
    ship_package(prefixes.sparkSession)
    expand = partial(
        _expand_folders,
        folders.resolve_arrow_uri(prefixes.sparkSession, root),
        segments,
    )
    entries = prefixes
    schema = "path string, size long, modified long"
    for levels in depth_steps:
        entries = _repartition_by_path(
            entries.mapInArrow(partial(expand, levels), schema)
        )
    files = entries.mapInArrow(partial(expand, math.inf), schema)
    return checkpoint(
        files.select(
            "path", "size", F.timestamp_micros("modified").alias("modified_at")
        )
    )


def _expand_folders(
    uri: str, segments: list[str], levels: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each directory (an entry without a size) with its contents, up to ``levels`` deep."""
    file_system, base_path = fs.FileSystem.from_uri(uri)

    def walk(entry: dict, remaining_depth: float) -> Iterator[dict]:
        if entry.get("size") is not None or not remaining_depth:
            yield entry
            return
        prefix = entry["path"] and f"{entry['path']}/"
        level_patterns = segments[prefix.count("/") :][:1]
        for child in file_system.get_file_info(
            fs.FileSelector(f"{base_path}/{prefix}", allow_not_found=True)
        ):
            if all(
                re.fullmatch(pattern, child.base_name) for pattern in level_patterns
            ):
                metadata = (
                    {"size": child.size, "modified": child.mtime_ns // 1000}
                    if child.is_file
                    else {}
                )
                yield from walk(
                    {"path": prefix + child.base_name, **metadata}, remaining_depth - 1
                )

    entries = (
        child
        for batch in batches
        for entry in batch.to_pylist()
        for child in walk(entry, levels)
    )
    while chunk := list(islice(entries, 10_000)):
        yield pa.RecordBatch.from_pylist(chunk, _ENTRY_SCHEMA)

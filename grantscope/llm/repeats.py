"""Exact substring deduplication of a corpus, using one run-length index per shard.

A *window* is the ``min_bytes``-byte substring at a given position. Its *anchor* is its minimizer, the minimum
hash of its shorter substrings, so equal windows have equal anchors and adjacent windows usually share one.

1. Each repeated anchor gets a partition key, ``home``, derived from one of its occurrences. Adjacent windows
   with the same key form a passage, so a text and all its duplicates are shuffled intact to the same shard.
2. Each shard builds a :class:`RunLengthIndex` and marks the windows that have an earlier occurrence.
3. A partition too large for one shard is split. Duplicates found in each part are final, and only first
   occurrences are reprocessed, now anchored by a hash of the full window. This repeats until no partition is split.

Hashes are used only for partitioning. Duplicates are always confirmed by comparing bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantscope.llm.batches import (
    GOLDEN_GAMMA,
    expand_ranges,
    flatten_text_bytes,
    chunk_by_text_bytes,
)
from grantscope.llm.frames import text_or_empty, unwrap_rows, wrap_rows
from grantscope.llm.run_length_index import MAX_SYMBOLS, RunLengthIndex
from grantscope.primitives.joins import join_skewed, union_by_name, total, deduplicate
from grantscope.workspace import ship_package, stage, staging

# Documents are keyed by id and checksum; chunks are also keyed by their starting byte offset.
_DOCUMENT_KEY = ["document", "checksum"]
_CHUNK_KEY = [*_DOCUMENT_KEY, "origin"]
_SEARCH_RESULTS_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in (*_CHUNK_KEY, "size")), ("content", pa.binary())]
)


@dataclass(frozen=True)
class _SizeConfig:
    window: int
    anchor: int
    shard: int

    @property
    def stretch(self) -> int:
        """Maximum windows per partition key and passage, so that a key's distinct windows fit in half a shard."""
        return self.shard // (2 * self.window)


def remove_duplicate_substrings(
    documents: DataFrame,
    min_bytes: int = 100,
    anchor_bytes: int = 32,
    shard_bytes: int = 2**19,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` UTF-8 bytes that has an earlier occurrence.

    Occurrences are ordered by ``doc_id``, then by start offset within the document. Adds
    ``removed_spans``, the maximal removed ranges as ``start`` and exclusive ``stop``, and ``kept``, the
    remaining bytes. A span boundary may split a character, so ``kept`` is binary. ``anchor_bytes`` and
    ``shard_bytes`` affect performance but never the result.

    Nothing is removed from null, empty or short texts, and long texts are distributed across shards. Null
    ids sort last. Rows with the same id and text count as one document and all receive its result; other
    rows that share an id are ordered by the CRC-32 of their texts. Empty input returns no rows.
    Other columns are preserved unless their names collide with an output column.
    """
    if not 2 * min_bytes <= shard_bytes <= MAX_SYMBOLS // 3:
        raise ValueError(
            f"shard_bytes must be between {2 * min_bytes} and {MAX_SYMBOLS // 3}"
        )
    ship_package(documents.sparkSession)
    content = text_or_empty().cast("binary")
    sort_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    rows = wrap_rows(
        documents, document=sort_key, checksum=F.crc32(content), content=content
    )
    chunks = rows.select(
        *_DOCUMENT_KEY, F.lit(0).cast("long").alias("origin"), "content"
    )
    spans = _find_duplicate_spans(
        chunks, _SizeConfig(min_bytes, min(anchor_bytes, min_bytes), shard_bytes)
    )

    deduplicated = F.arrow_udf(_remove_spans, "binary")(
        F.when(F.isnotnull("spans"), F.col("content")), "spans"
    )
    return unwrap_rows(
        join_skewed(rows, spans, _DOCUMENT_KEY, "left"),
        removed_spans=F.coalesce("spans", F.array()),
        kept=F.coalesce(deduplicated, "content"),
    )


def _find_duplicate_spans(chunks: DataFrame, sizes: _SizeConfig) -> DataFrame:
    """Return the sorted ``spans`` to remove from each document that contains duplicates."""
    duplicates = []
    with staging(chunks.sparkSession) as stage_temp:
        while True:
            results = stage_temp(
                _search_shards(
                    chunks, stage_temp(_find_candidate_passages(chunks, sizes)), sizes
                )
            )
            duplicates.append(results.where("content IS NULL"))
            chunks, sizes = results.where("content IS NOT NULL").drop("size"), replace(
                sizes, anchor=sizes.window
            )
            if chunks.isEmpty():
                break
        spans = _merge_ranges(
            union_by_name(duplicates).selectExpr(
                *_DOCUMENT_KEY, "origin AS start", "origin + size AS stop"
            ),
            _DOCUMENT_KEY,
        )
        sorted_spans = F.sort_array(F.collect_list(F.struct("start", "stop")))
        return stage(spans.groupBy(*_DOCUMENT_KEY).agg(sorted_spans.alias("spans")))


def _merge_ranges(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """Merge adjacent or overlapping ``[start, stop)`` ranges for each key."""
    window_spec = Window.partitionBy(*keys).orderBy("start")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.withColumn("opens", F.col("start") > prev_max_stop)
        .withColumn(
            "island",
            F.count_if("opens").over(
                window_spec.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*keys, "island")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .drop("island")
    )


def _find_candidate_passages(chunks: DataFrame, sizes: _SizeConfig) -> DataFrame:
    """Return the ranges of window starts with repeated anchors, each with its partition key, ``home``."""
    anchors = chunks.mapInArrow(
        partial(_compute_anchor_ranges, sizes),
        "document long, checksum long, origin long, start long, stop long, anchor long, occurrences long",
    )
    segment = F.floor(F.col("start") / sizes.stretch)
    partition_keys = (
        anchors.groupBy("anchor")
        .agg(
            F.min(F.xxhash64(*_CHUNK_KEY, segment)).alias("home"), total("occurrences")
        )
        .where("occurrences > 1")
    )
    candidates = join_skewed(anchors, partition_keys, ["anchor"]).withColumn(
        "stretch", segment
    )
    return _merge_ranges(candidates, [*_CHUNK_KEY, "stretch", "home"]).drop("stretch")


def _search_shards(
    chunks: DataFrame, passages: DataFrame, sizes: _SizeConfig
) -> DataFrame:
    """Return duplicate byte ranges (with null ``content``) and the unresolved chunks of split partitions."""
    passage_bytes = F.col("stop") - F.col("start") + sizes.window - 1
    oversized = (
        passages.groupBy("home")
        .agg(F.ceil(F.sum(passage_bytes) / sizes.shard).alias("parts"))
        .where("parts > 1")
    )
    routes = (
        join_skewed(passages, oversized, ["home"], "left")
        .withColumn("part", F.pmod(F.xxhash64(*_CHUNK_KEY, "start"), "parts"))
        .groupBy(*_CHUNK_KEY)
        .agg(F.collect_list(F.struct("home", "part", "start", "stop")).alias("routes"))
    )
    return (
        deduplicate(chunks, _CHUNK_KEY)
        .join(routes, _CHUNK_KEY)
        .mapInArrow(
            partial(_extract_passages, sizes),
            "document long, checksum long, origin long, home long, part long, content binary",
        )
        .repartition("home", "part")
        .sortWithinPartitions("home", "part")
        .mapInArrow(
            partial(_index_shards, sizes),
            "document long, checksum long, origin long, size long, content binary",
        )
    )


def _compute_anchor_ranges(
    sizes: _SizeConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each chunk's window starts into ranges at anchor changes and at multiples of ``sizes.stretch``."""
    for chunks in (
        batch[rows]
        for batch in batches
        for rows in chunk_by_text_bytes(batch["content"])
    ):
        data, offsets = flatten_text_bytes(chunks["content"])
        window_counts = (np.diff(offsets) - sizes.window + 1).clip(min=0)
        if not window_counts.any():
            continue
        changes, anchors, recurrences = _find_anchor_changes(data, sizes)
        segment_counts = -(-window_counts // sizes.stretch)
        splits = np.repeat(
            offsets[:-1], segment_counts
        ) + sizes.stretch * expand_ranges(np.zeros_like(segment_counts), segment_counts)
        splits = np.sort(np.concatenate([changes, splits]))
        chunk_indices = np.searchsorted(offsets, splits, "right") - 1
        starts = splits - offsets[chunk_indices]
        stops = np.minimum(
            starts + np.diff(splits, append=len(data)), window_counts[chunk_indices]
        )
        columns = {name: chunks[name].to_numpy()[chunk_indices] for name in _CHUNK_KEY}
        columns |= {
            "start": starts,
            "stop": stops,
            "anchor": anchors[np.searchsorted(changes, splits, "right") - 1],
        }
        last_starts = offsets[chunk_indices] + stops - 1
        columns["occurrences"] = (
            1
            + np.searchsorted(recurrences, last_starts)
            - np.searchsorted(recurrences, splits)
        )
        yield pa.record_batch(columns).filter(starts < stops)


def _find_anchor_changes(
    data: np.ndarray, sizes: _SizeConfig, batch_size: int = 2**15
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the positions where the anchor changes, the new anchors, and the positions where an anchor recurs.

    An anchor recurs when it slides out of the window and an equal hash replaces it, as in periodic text.
    """
    positions, anchors, recurrences = [], [], []
    for offset in range(0, len(data) - sizes.window + 1, batch_size):
        hashes = data[offset : offset + batch_size + sizes.window].astype(np.uint64)
        for step in _doubling_steps(sizes.anchor):
            hashes = (
                hashes[:-step] ^ (hashes[:-step] >> np.uint64(29))
            ) * GOLDEN_GAMMA + hashes[step:]
        min_hashes = hashes = (hashes * GOLDEN_GAMMA).view(np.int64)
        for step in _doubling_steps(sizes.window - sizes.anchor + 1):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        unchanged = min_hashes[1:] == min_hashes[:-1]
        changes = np.flatnonzero(np.r_[offset == 0, ~unchanged])
        positions.append(offset + changes)
        anchors.append(min_hashes[changes])
        recurrences.append(
            offset
            + np.flatnonzero(unchanged & (hashes[: len(unchanged)] == min_hashes[:-1]))
        )
    return (
        np.concatenate(positions),
        np.concatenate(anchors),
        np.concatenate(recurrences),
    )


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts at which to combine a sequence with itself until each value covers ``width`` elements."""
    covered = 1
    while covered < width:
        yield (step := min(covered, width - covered))
        covered += step


def _extract_passages(
    sizes: _SizeConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunks in (
        batch[rows]
        for batch in batches
        for rows in chunk_by_text_bytes(batch["content"])
    ):
        data, offsets = flatten_text_bytes(chunks["content"])
        routes = chunks["routes"].flatten()
        chunk_indices = np.repeat(
            np.arange(len(chunks)), chunks["routes"].value_lengths().to_numpy()
        )
        starts = routes.field("start").to_numpy()
        stops = routes.field("stop").to_numpy() + sizes.window - 1
        byte_ranges = zip(
            offsets[chunk_indices] + starts, offsets[chunk_indices] + stops, strict=True
        )
        columns = {name: chunks[name].to_numpy()[chunk_indices] for name in _CHUNK_KEY}
        columns["origin"] += starts
        contents = pa.array(
            [data[start:stop].tobytes() for start, stop in byte_ranges], pa.binary()
        )
        yield pa.record_batch(
            columns
            | {name: routes.field(name) for name in ("home", "part")}
            | {"content": contents}
        )


def _index_shards(
    sizes: _SizeConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack whole ``(home, part)`` groups into shards and search the shards sequentially."""
    shard, buffered_bytes = [], 0
    for _, passages in groupby(
        (row for batch in batches for row in batch.to_pylist()),
        itemgetter("home", "part"),
    ):
        for passage in passages:
            shard.append(passage)
            buffered_bytes += len(passage["content"])
        # Combine small groups into one index only while it still fits in the CPU cache.
        if buffered_bytes >= sizes.shard // 8:
            yield from _search_shard(shard, sizes.window)
            shard, buffered_bytes = [], 0
    if shard:
        yield from _search_shard(shard, sizes.window)


def _search_shard(passages: list[dict], window_bytes: int) -> Iterator[pa.RecordBatch]:
    passages = sorted(passages, key=itemgetter(*_CHUNK_KEY))
    index = RunLengthIndex.build([passage["content"] for passage in passages])
    is_duplicate = index.repeated_starts(window_bytes)
    is_unresolved = np.zeros_like(is_duplicate)
    for start, passage in zip(index.passage_starts, passages, strict=True):
        if passage["part"] is not None:
            is_unresolved[
                start : start + len(passage["content"]) - window_bytes + 1
            ] = True
    is_unresolved &= ~is_duplicate

    for mask in (is_duplicate, is_unresolved):
        starts, stops = np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T
        passage_indices = np.searchsorted(index.passage_starts, starts, "right") - 1
        byte_ranges = np.column_stack(
            [
                passage_indices,
                starts - index.passage_starts[passage_indices],
                stops - starts + window_bytes - 1,
            ]
        )
        results = []
        for passage_index, start, size in byte_ranges.tolist():
            passage = passages[passage_index]
            content = (
                passage["content"][start : start + size]
                if mask is is_unresolved
                else None
            )
            results.append(
                {
                    **passage,
                    "origin": passage["origin"] + start,
                    "size": size,
                    "content": content,
                }
            )
        if results:
            yield pa.RecordBatch.from_pylist(results, _SEARCH_RESULTS_SCHEMA)


def _remove_spans(contents: pa.Array, spans: pa.Array) -> pa.Array:
    def strip_spans(content: bytes, removed: list[dict]) -> bytes:
        starts = [0, *(span["stop"] for span in removed)]
        stops = [*(span["start"] for span in removed), None]
        return b"".join(
            content[start:stop] for start, stop in zip(starts, stops, strict=True)
        )

    rows = zip(contents.to_pylist(), spans.to_pylist(), strict=True)
    return pa.array(
        [
            strip_spans(content, removed) if removed else None
            for content, removed in rows
        ],
        pa.binary(),
    )

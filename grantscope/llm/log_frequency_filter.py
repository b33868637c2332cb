"""A log-frequency Bloom filter (Talbot and Osborne, 2007): approximate counts in a few bits per key.

A count is quantised to a level on a logarithmic scale, and its key is inserted once for each level
up to that one. A lookup probes successive levels until one is absent. A level is therefore never
underestimated, and the probability of overestimating it falls geometrically with the error.

The filter is a table of segments, one per key range. The task that counts a range also sizes and
builds its segment, so the raw counts are never stored. Within a segment a key is identified by its
low 32 bits, its *fingerprint*. All bits of one insertion lie in one 64-bit word, and a key's levels in
consecutive words, so a lookup costs about one cache miss.
"""

import math
import posixpath
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.folders import resolve_arrow_uri
from grantscope.llm.batches import (
    GOLDEN_GAMMA,
    to_binary_array,
    assign_hash_buckets,
    mix64,
    flatten_text_bytes,
    chunk_by_text_bytes,
)
from grantscope.llm.frames import repartition_by_group
from grantscope.primitives.joins import union_by_name
from grantscope.workspace import distribute_file, get_shared_folder

LOOKUP_REQUEST_SCHEMA = "block long, bucket long, fingerprints binary"
# At this segment size, about 1 key in 2,000 has a collision on its own or its secondary key's fingerprint.
KEYS_PER_SEGMENT = 2**20

# The minimum count of each level, from level 1: the powers of 1.5, rounded up. A level's estimate is its midpoint.
_LEVEL_LOWER_BOUNDS = np.unique(np.ceil(1.5 ** np.arange(100)).astype(np.int64))
_LEVEL_ESTIMATES = np.concatenate(
    [[0], (_LEVEL_LOWER_BOUNDS[:-1] + _LEVEL_LOWER_BOUNDS[1:] - 1) / 2]
)
# An insertion sets five bits, using one of these precomputed masks (Putze, Sanders and Singler, 2007).
_MASK_BITS = 14
_MASKS = np.bitwise_or.reduce(
    1
    << (
        mix64(np.arange(5 << _MASK_BITS, dtype=np.uint64) * GOLDEN_GAMMA) >> 58
    ).reshape(5, -1)
)
_KEYS_PER_BATCH = 2**14
_EMPTY_SEGMENT = bytes(8 * len(_LEVEL_ESTIMATES))


def levels(counts: np.ndarray) -> np.ndarray:
    """Return the quantisation level of each count. Only a count of 0 maps to level 0."""
    return np.searchsorted(_LEVEL_LOWER_BOUNDS, counts, "right")


def quantise_counts(counts: np.ndarray) -> np.ndarray:
    """Return the estimates that a filter without false positives would give for these counts."""
    return _LEVEL_ESTIMATES[levels(counts)]


def derive_secondary_keys(keys: np.ndarray) -> np.ndarray:
    """Derive a secondary key in the same segment as each key, so that one request fetches both counts."""
    return keys ^ keys.dtype.type(1)


def build_segment(
    keys: np.ndarray, counts: np.ndarray, bits_per_insertion: int
) -> bytes:
    """Build the bit array for one key range from its distinct keys and their total counts."""
    hashes = _hash_keys(keys)
    key_levels = levels(counts)
    word_count = math.ceil(key_levels.sum() * bits_per_insertion / 64)
    bits = np.zeros(word_count + len(_LEVEL_ESTIMATES), np.uint64)
    word_offsets = assign_hash_buckets(hashes, word_count)
    for level in range(1, key_levels.max(initial=0) + 1):
        active_indices = np.flatnonzero(key_levels >= level)
        hashes = hashes[active_indices]
        word_offsets = word_offsets[active_indices]
        key_levels = key_levels[active_indices]
        np.bitwise_or.at(bits, word_offsets + level, _get_level_masks(hashes, level))
    return bits.tobytes()


@dataclass(frozen=True)
class LogFrequencyFilter:
    """A filter stored as a Parquet table, with one file of ``bits`` per non-empty key range (``bucket``)."""

    segments: DataFrame
    segment_count: int

    @cached_property
    def size_bytes(self) -> int:
        """The total size of all segments in bytes."""
        return self.segments.agg(F.zeroifnull(F.sum(F.length("bits")))).first()[0]

    @cached_property
    def broadcast(self) -> Callable[[np.ndarray], np.ndarray]:
        """A function that tasks can call to estimate the count of each key. Check :attr:`size_bytes` first.

        Every executor gets the whole filter as one file. Its Python workers memory-map that file and share
        one copy, whereas with a broadcast variable each would unpickle its own.
        """
        spark = self.segments.sparkSession
        folder = get_shared_folder(spark)
        write = partial(
            _write_segments_file, resolve_arrow_uri(spark, folder), self.segment_count
        )
        single_partition = self.segments.select("bucket", "bits").coalesce(1)
        [(name,)] = single_partition.mapInArrow(write, "name string").collect() or [
            (None,)
        ]
        return (
            partial(
                _estimate_counts,
                distribute_file(spark, f"{folder}/{name}"),
                self.segment_count,
            )
            if name
            else _zero_counts
        )

    def answer(self, requests: DataFrame, with_twins: bool) -> DataFrame:
        """Look up the ``levels`` for each request from :meth:`FilterLookup.questions`, without shuffling the filter.

        Each task receives only the file name of its segment. It loads that file, then streams through the requests.
        """
        folder = resolve_arrow_uri(
            requests.sparkSession, posixpath.dirname(self.segments.inputFiles()[0])
        )
        files = self.segments.select(
            "bucket", F.col("_metadata.file_name").alias("file")
        )
        partitioned = repartition_by_group(
            union_by_name([files, requests]), "bucket", self.segment_count
        )
        lookup = partial(_lookup_in_segment, folder, with_twins)
        return partitioned.sortWithinPartitions(F.isnull("file")).mapInArrow(
            lookup, "block long, bucket int, levels binary"
        )


class FilterLookup:
    """A batched lookup of one text block's keys in a filter that is too large to broadcast.

    One four-byte fingerprint requests both a key and its secondary key. The response has one byte for
    each, in request order, so no keys need to be shuffled back.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self._keys = keys

    def questions(self, block_id: int, segment_count: int) -> pa.RecordBatch:
        """Build one :data:`LOOKUP_REQUEST_SCHEMA` row for each segment that must be queried."""
        sorted_keys = np.sort(self._keys)
        distinct_keys = sorted_keys[np.diff(sorted_keys, prepend=~sorted_keys[:1]) != 0]
        buckets = assign_hash_buckets(distinct_keys, segment_count)
        bucket_starts = np.flatnonzero(np.diff(buckets, prepend=-1))
        fingerprints = to_binary_array(
            distinct_keys.astype(np.uint32), 4 * np.append(bucket_starts, len(buckets))
        )
        columns = {
            "block": np.full(len(bucket_starts), block_id),
            "bucket": buckets[bucket_starts],
            "fingerprints": fingerprints,
        }
        return pa.record_batch(columns)

    def counts(self, responses: pa.Table) -> np.ndarray:
        """Decode the responses to all requests into each key's count and, if included, its secondary key's count."""
        distinct_keys, indices = np.unique(self._keys, return_inverse=True)
        return _LEVEL_ESTIMATES[
            flatten_text_bytes(responses.sort_by("bucket")["levels"])[0].reshape(
                len(distinct_keys), -1
            )[indices]
        ]


def _hash_keys(keys: np.ndarray) -> np.ndarray:
    return mix64(keys.astype(np.uint32) + GOLDEN_GAMMA)


def _get_level_masks(hashes: np.ndarray, level: int) -> np.ndarray:
    multiplier = np.uint64(pow(int(GOLDEN_GAMMA), level, 2**64))
    return _MASKS[(hashes * multiplier >> np.uint64(64 - _MASK_BITS)).view(np.int64)]


def _probe(words: np.ndarray, extents: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the level of each key. ``extents`` holds the offset and length of each segment in ``words``."""
    key_levels = np.zeros(len(keys), np.uint8)
    segment_starts = extents[:, 0]
    word_counts = extents[:, 1] - len(_LEVEL_ESTIMATES)
    for start in range(0, len(keys), _KEYS_PER_BATCH):
        batch_keys = keys[start : start + _KEYS_PER_BATCH]
        hashes = _hash_keys(batch_keys)
        buckets = assign_hash_buckets(batch_keys, len(extents))
        active_indices = np.arange(start, start + len(batch_keys))
        word_offsets = segment_starts[buckets] + assign_hash_buckets(
            hashes, word_counts[buckets]
        )
        for level in range(1, len(_LEVEL_ESTIMATES)):
            masks = _get_level_masks(hashes, level)
            hits = np.flatnonzero(words[level:][word_offsets] & masks == masks)
            if not len(hits):
                break
            hashes = hashes[hits]
            word_offsets = word_offsets[hits]
            active_indices = active_indices[hits]
            key_levels[active_indices] = level
    return key_levels


def _write_segments_file(
    folder: str, segment_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write an empty segment, the others in input order, then their extents. Each task attempt writes its own file."""
    (file_system, base), name = (
        fs.FileSystem.from_uri(folder),
        f"filter-{uuid.uuid4().hex}",
    )
    extents = np.tile([0, len(_EMPTY_SEGMENT)], (segment_count, 1))
    with file_system.open_output_stream(f"{base}/{name}") as file:
        file.write(_EMPTY_SEGMENT)
        for batch in batches:
            for bucket, bits in zip(
                batch["bucket"].to_pylist(), batch["bits"], strict=True
            ):
                extents[bucket] = file.tell(), file.write(bits.as_buffer())
        file.write((extents // 8).tobytes())
    yield pa.record_batch({"name": [name]})


@lru_cache(maxsize=8)
def _memory_map(path: str) -> np.ndarray:
    return np.asarray(np.memmap(path, np.uint64, "r"))


def _estimate_counts(
    locate: Callable[[], str], segment_count: int, keys: np.ndarray
) -> np.ndarray:
    words, (indices, distinct_keys) = _memory_map(locate()), pd.factorize(keys)
    extents = words[-2 * segment_count :].view(np.int64).reshape(-1, 2)
    return _LEVEL_ESTIMATES[_probe(words, extents, distinct_keys)][indices]


def _zero_counts(keys: np.ndarray) -> np.ndarray:
    return np.zeros(len(keys))


def _read_segment(folder: str, file_name: str) -> np.ndarray:
    file_system, base = fs.FileSystem.from_uri(folder)
    with pq.ParquetFile(f"{base}/{file_name}", filesystem=file_system) as parquet_file:
        [bits] = (
            parquet_file.read(["bits"], use_threads=False)["bits"]
            .drop_null()
            .to_pylist()
        )
    return np.frombuffer(bits, np.uint64)


def _lookup_in_segment(
    folder: str, with_twins: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    words = np.frombuffer(_EMPTY_SEGMENT, np.uint64)
    for requests in (
        batch[chunk]
        for batch in batches
        for chunk in chunk_by_text_bytes(batch["fingerprints"])
    ):
        if requests["file"][0].is_valid:
            words = _read_segment(folder, requests["file"][0].as_py())
            requests = requests[1:]
        data, offsets = flatten_text_bytes(requests["fingerprints"])
        keys = data.view(np.uint32).astype(np.uint64)
        key_columns = [keys, derive_secondary_keys(keys)] if with_twins else [keys]
        key_levels = _probe(
            words, np.array([[0, len(words)]]), np.column_stack(key_columns).ravel()
        )
        yield requests.select(["block", "bucket"]).append_column(
            "levels", to_binary_array(key_levels, offsets // 4 * len(key_columns))
        )

"""NumPy utilities for Arrow batches: word tokenization and packing many small records into a few rows."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Word separators: ASCII whitespace, or all non-alphanumeric ASCII bytes.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# 2^64 divided by the golden ratio. Used as a multiplier to make combined hashes order-sensitive.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_ROWS_PER_BATCH = 10_000


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` for each start and size."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(
        ends[-1] if len(ends) else 0
    )


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose total size, excluding the last row, is below ``limit``."""
    starts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def chunk_by_text_bytes(
    texts: pa.Array | pa.ChunkedArray, limit: int = 2**21
) -> Iterator[slice]:
    """Split rows into slices of about ``limit`` bytes of text to bound the size of intermediate arrays."""
    return chunk_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def flatten_text_bytes(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words. The words of text ``i`` are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return np.fromiter(map(xxhash.xxh3_64_intdigest, self.vocabulary), np.uint64)[
            self.codes
        ]

    def looked_up(self, table: dict[bytes, int], default: int) -> np.ndarray:
        """Look up each word in ``table``, using ``default`` for missing words."""
        return np.array(
            [table.get(word, default) for word in self.vocabulary], np.int64
        )[self.codes]


def split_words(texts: pa.Array | pa.ChunkedArray, separators: bytes) -> TokenizedTexts:
    """Tokenize texts into maximal runs of non-separator bytes, lowercasing ASCII letters."""
    data, offsets = flatten_text_bytes(texts)
    raw = data.tobytes()
    in_word = np.frombuffer(
        raw.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    word_bytes = raw.translate(bytes(range(256)).lower(), separators)
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(ends - starts + 1)),
        pa.py_buffer(word_bytes),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    return TokenizedTexts(
        vocabulary, encoded.indices.to_numpy(), np.searchsorted(starts, offsets)
    )


def count_pairs(
    group_ids: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs and their counts. Both inputs must be small non-negative integers."""
    pairs, counts = np.unique(
        group_ids.astype(np.int64) << 32 | values, return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence and the sum of values for each distinct key, in ascending key order."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    group_starts = np.flatnonzero(np.diff(sorted_keys, prepend=~sorted_keys[:1]))
    return order[group_starts], np.add.reduceat(
        values[order], group_starts, dtype=np.int64
    )


def look_up(
    keys: np.ndarray, table_keys: np.ndarray, table_values: np.ndarray, default: float
) -> np.ndarray:
    """Look up each key in ``table_keys`` and return the matching value, or ``default`` if it is missing."""
    if not len(table_keys):
        return np.full(len(keys), default)
    order = np.argsort(table_keys)
    indices = order[
        np.searchsorted(table_keys[order], keys).clip(max=len(table_keys) - 1)
    ]
    return np.where(table_keys[indices] == keys, table_values[indices], default)


def to_list_array(
    values: np.ndarray | pa.Array, sizes: np.ndarray | list[int]
) -> pa.ListArray:
    """Split ``values`` into lists of the given sizes, viewing uint64 as int64 because Spark has no unsigned types."""
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Split ``data`` at ``offsets`` into a binary array. Inverse of :func:`flatten_text_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_lists(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a NumPy array."""
    return pc.list_flatten(column).to_numpy()


def flatten_hashes(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Apply :func:`flatten_lists` to lists of 64-bit hashes and view the result as uint64."""
    return flatten_lists(column).view(np.uint64)


def assign_hash_buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Range-partition 64-bit hashes into equal-width buckets, so sorted keys have sorted bucket IDs."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).view(
        np.int64
    )


def pack_by_bucket(
    sorted_keys: np.ndarray, buckets: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Pack records into one row per non-empty ``bucket``, with one list per column.

    Shuffling packed rows is much cheaper than shuffling one row per record.
    """
    bucket_ids, sizes = np.unique(
        assign_hash_buckets(sorted_keys, buckets), return_counts=True
    )
    return pa.record_batch(
        {
            "bucket": bucket_ids,
            **{name: to_list_array(values, sizes) for name, values in columns.items()},
        }
    )


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as tuples, for processing that spans batch boundaries."""
    for batch in batches:
        yield from zip(*batch.to_pydict().values(), strict=True)


def rows_to_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group row tuples into record batches. Inverse of :func:`batches_to_rows`."""
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*chunk, strict=True))), schema)


def iter_text_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Array]]:
    """Yield the ID and texts of each block in each batch."""
    for batch in batches:
        blocks = batch["block"].to_numpy()
        for block in np.unique(blocks):
            yield block, batch["text"].filter(blocks == block)


def questions(
    block: int, sorted_keys: np.ndarray, buckets: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Build lookup requests by packing keys with :func:`pack_by_bucket` and adding the requesting ``block``."""
    packed = pack_by_bucket(sorted_keys, buckets, keys=sorted_keys, **columns)
    return packed.append_column("block", pa.array(np.full(len(packed), block)))


def build_lookup_responses(
    requests: pa.RecordBatch | pa.Table, values: np.ndarray, mask: np.ndarray
) -> pa.Table:
    """Build ``block``, ``keys``, ``values`` responses to :func:`questions` from one value per key, filtered by ``mask``."""
    request_indices = np.repeat(
        np.arange(len(requests)), pc.list_value_length(requests["keys"]).to_numpy()
    )
    sizes = np.bincount(request_indices[mask], minlength=len(requests))
    keys, values = (
        to_list_array(column[mask], sizes)
        for column in (flatten_hashes(requests["keys"]), values)
    )
    return pa.table(
        {"block": requests["block"], "keys": keys, "values": values}
    ).filter(sizes > 0)

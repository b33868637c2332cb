"""TF-IDF vectors of word shingles, with exact document frequencies over a whole corpus.

A shingle that occurs ``tf`` times in a text, and in ``df`` of ``N`` distinct texts, has the weight

    (1 + ln tf) * (1 + ln(N / df) / ln N)

so boilerplate gets half the weight of unique content. Its weight must be nonzero, or the texts in
a large cluster of near-duplicates would be compared only on their differences.

Frequencies are exchanged between blocks of texts and buckets of shingles. A block sends each distinct
shingle once, and receives frequencies only for those that occur in more than one text.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from grantscope.llm.batches import (
    GOLDEN_GAMMA,
    NOT_ALPHANUMERIC,
    build_lookup_responses,
    iter_text_blocks,
    count_pairs,
    expand_ranges,
    flatten_lists,
    flatten_hashes,
    to_list_array,
    look_up,
    mix64,
    questions,
    split_words,
)
from grantscope.llm.frames import (
    compute_group_count,
    split_into_blocks,
    repartition_by_group,
)
from grantscope.primitives.joins import total
from grantscope.workspace import Stage

_BLOCK_BYTES = 2**23
_VECTORS_SCHEMA = """
    node long, weight double, shared_weight double, keys array<long>, weights array<float>, frequencies array<long>
"""


def build_shingle_vectors(
    texts: DataFrame, shingle_words: int, min_shared: float, stage_temp: Stage
) -> DataFrame:
    """Build vectors for staged, distinct texts from :func:`~grantscope.llm.frames.with_row_number_and_size`.

    Each text is a ``node`` with sorted ``keys``, their ``weights`` and ``frequencies``, the total ``weight``,
    and the ``shared_weight`` of shingles that also occur in other texts. Texts whose shared fraction of the
    weight is below ``min_shared`` cannot reach that similarity with any other text and are dropped, as are
    texts without words.
    """
    buckets = compute_group_count(
        texts, texts.agg(total("size")).first().size, _BLOCK_BYTES
    )
    blocks, block_count = split_into_blocks(texts.select("number", "text"), buckets)
    lookup_requests = blocks.mapInArrow(
        partial(_count_local_frequencies, shingle_words, buckets),
        "bucket long, keys array<long>, counts array<int>, block long",
    )
    frequencies = stage_temp(
        repartition_by_group(lookup_requests, "bucket", buckets)
        .groupBy("bucket")
        .applyInArrow(
            _aggregate_shared_frequencies,
            "block long, keys array<long>, values array<long>",
        )
    )
    return (
        repartition_by_group(blocks, "block", block_count)
        .groupBy("block")
        .cogroup(
            repartition_by_group(frequencies, "block", block_count).groupBy("block")
        )
        .applyInArrow(
            partial(_build_block_vectors, shingle_words, texts.count(), min_shared),
            _VECTORS_SCHEMA,
        )
    )


def _extract_shingles(
    texts: pa.ChunkedArray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct shingle keys, plus the text index, key index and count of each (text, shingle) pair.

    A text with at least one word but fewer than ``length`` produces a single shingle.
    """
    words = split_words(pc.utf8_lower(texts), NOT_ALPHANUMERIC)
    padded_starts = words.offsets + (length - 1) * np.arange(len(words.offsets))
    padded = np.zeros(padded_starts[-1] + length - 1, np.uint64)
    padded[expand_ranges(padded_starts[:-1], words.counts)] = words.hashes()
    hashes = np.zeros(padded_starts[-1], np.uint64)
    for offset in range(length):
        hashes = hashes * GOLDEN_GAMMA + padded[offset : offset + len(hashes)]
    counts = np.maximum(words.counts - length + 1, words.counts > 0)
    keys, indices = np.unique(
        mix64(hashes[expand_ranges(padded_starts[:-1], counts)]), return_inverse=True
    )
    return keys, *count_pairs(np.repeat(np.arange(len(counts)), counts), indices)


def _count_local_frequencies(
    length: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block, texts in iter_text_blocks(batches):
        keys, _, key_indices, _ = _extract_shingles(texts, length)
        yield questions(
            block, keys, buckets, counts=np.bincount(key_indices).astype(np.int32)
        )


def _aggregate_shared_frequencies(bucket: pa.Table) -> pa.Table:
    _, key_indices = np.unique(flatten_hashes(bucket["keys"]), return_inverse=True)
    frequencies = np.bincount(key_indices, flatten_lists(bucket["counts"])).astype(
        np.int64
    )[key_indices]
    return build_lookup_responses(bucket, frequencies, frequencies > 1)


def _build_block_vectors(
    length: int, text_count: int, min_shared: float, block: pa.Table, shared: pa.Table
) -> pa.Table:
    keys, text_indices, key_indices, counts = _extract_shingles(block["text"], length)
    frequencies = look_up(
        keys, flatten_hashes(shared["keys"]), flatten_lists(shared["values"]), 1
    )[key_indices]
    idf = 1 + np.log(text_count / frequencies) / math.log(max(text_count, 2))
    weights = ((1 + np.log(counts)) * idf).astype(np.float32)
    total_weight = np.bincount(text_indices, weights, len(block)).astype(float)
    shared_weight = np.bincount(
        text_indices, weights * (frequencies > 1), len(block)
    ).astype(float)
    sizes = np.bincount(text_indices, minlength=len(block))
    per_shingle = {
        "keys": keys[key_indices],
        "weights": weights,
        "frequencies": frequencies,
    }
    totals = {
        "node": block["number"],
        "weight": total_weight,
        "shared_weight": shared_weight,
    }
    vectors = pa.table(
        totals
        | {name: to_list_array(values, sizes) for name, values in per_shingle.items()}
    )
    return vectors.filter((sizes > 0) & (shared_weight >= min_shared * total_weight))

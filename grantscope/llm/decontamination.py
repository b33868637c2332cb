"""Detect benchmark contamination in training documents with Wu-Manber search, without shuffling the documents."""

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.llm.batches import (
    NOT_ALPHANUMERIC,
    count_pairs,
    expand_ranges,
    to_list_array,
    sizes_to_offsets,
    split_words,
)
from grantscope.llm.frames import (
    per_text,
    text_digest,
    text_or_empty,
    unwrap_rows,
    wrap_rows,
)
from grantscope.llm.wu_manber import WuManber
from grantscope.primitives.joins import join_skewed, union_by_name, total
from grantscope.workspace import ship_package, stage

_OVERLAP_SCHEMA = "n_words long, hit_words array<long>, item_ids array<string>"
_HIT_COLUMNS = ("hit_words", "item_ids")
_UNKNOWN_WORD = -1


def with_benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
    max_broadcast_bytes: int = 2**23,
) -> DataFrame:
    """Add each document's n-gram overlap with ``benchmark``, a table of ``item_id`` and ``text``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A
    window is ``window_words`` consecutive words of an item, or all words of a shorter item. The
    output columns are ``n_words``; ``hit_words``, the positions of the words covered by any matching
    window; ``item_ids``, the sorted string ids of the items those windows come from; and
    ``contaminated``, true if there are hits and they cover at least ``min_percent`` of the words.

    A benchmark with more than ``max_broadcast_bytes`` of text is split into shards of about that size.
    Each shard takes one pass over the documents, and the result is the same.

    Null and empty texts have no words in either input. Long texts are not truncated. Rows are evaluated
    independently, so ids may be null or duplicated. An item with a null id produces hits but is not listed,
    and a duplicated id is listed once. An empty benchmark produces no hits, and empty input returns
    no rows. Other columns pass through, unless their names collide with an output column.
    """
    spark = documents.sparkSession
    ship_package(spark)
    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty().alias("text")
    ).distinct()
    total_bytes = (
        items.select(F.octet_length("text").alias("size"))
        .agg(total("size"))
        .first()
        .size
    )
    num_shards = max(1, math.ceil(total_bytes / max_broadcast_bytes))

    def search_shard(shard: int, text: Column) -> Column:
        shard_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard
        )
        return _find_overlap(
            spark.sparkContext.broadcast(
                BenchmarkWindows(shard_items.toArrow(), window_words)
            ),
            text,
        )

    wrapped_df = wrap_rows(documents, **dict.fromkeys(_HIT_COLUMNS, F.array()))
    if num_shards > 1:
        staged_hits = _materialize_hits(
            documents,
            (search_shard(shard, F.col("text")) for shard in range(1, num_shards)),
        )
        wrapped_df = join_skewed(
            wrap_rows(documents, digest=text_digest()), staged_hits, ["digest"], "left"
        )
    merged_hits = (
        F.array_union(F.coalesce(name, F.array()), f"found.{name}").alias(name)
        for name in _HIT_COLUMNS
    )
    wrapped_df = wrapped_df.withColumn(
        "found", search_shard(0, F.col("row.text"))
    ).select("row", "found.n_words", *merged_hits)
    hit_count = F.size("hit_words").cast("long")
    return unwrap_rows(
        wrapped_df,
        n_words=F.col("n_words"),
        hit_words=F.sort_array("hit_words"),
        item_ids=F.sort_array(F.array_compact("item_ids")),
        contaminated=(hit_count > 0)
        & (100 * hit_count >= min_percent * F.col("n_words")),
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the documents that :func:`with_benchmark_overlap` flags as contaminated and return the rest unchanged."""
    flagged_df = with_benchmark_overlap(
        wrap_rows(documents, text=F.col("text")), benchmark
    )
    return flagged_df.where("NOT contaminated").select("row.*")


def _materialize_hits(documents: DataFrame, searches: Iterable[Column]) -> DataFrame:
    """Materialize the hits of each search, one at a time, and merge them by text ``digest``. No text is stored."""
    search_results = (
        documents.select(text_digest().alias("digest"), search.alias("found"))
        for search in searches
    )
    hits = union_by_name(
        stage(df.select("digest", "found.*").where("size(hit_words) > 0"))
        for df in search_results
    )
    return hits.groupBy("digest").agg(
        *(F.flatten(F.collect_set(name)).alias(name) for name in _HIT_COLUMNS)
    )


def _find_overlap(broadcast_windows: Broadcast, text: Column) -> Column:
    return per_text(
        lambda texts: broadcast_windows.value.find(texts),
        _OVERLAP_SCHEMA,
        text.cast("string"),
    )


class BenchmarkWindows:
    """An index from distinct word windows (n-grams) to the benchmark items that contain them.

    Each window length has its own matcher, so a one-word item does not reduce the shift distances of the others.
    """

    def __init__(self, items: pa.Table, window_words: int) -> None:
        words = split_words(items["text"], NOT_ALPHANUMERIC)
        self._numbers = {word: word_id for word_id, word in enumerate(words.vocabulary)}
        self._item_ids = items["item_id"].cast(pa.string()).combine_chunks()
        self._searches = []
        lengths = words.counts.clip(max=window_words)
        for length in np.unique(lengths[lengths > 0]):
            item_indices = np.flatnonzero(lengths == length)
            window_counts = words.counts[item_indices] - length + 1
            starts = expand_ranges(words.offsets[item_indices], window_counts)
            windows = np.column_stack(
                [words.codes[starts + offset] for offset in range(length)]
            )
            patterns, pattern_ids = np.unique(windows, axis=0, return_inverse=True)
            pattern_ids, postings, _ = count_pairs(
                pattern_ids.ravel(), np.repeat(item_indices, window_counts)
            )
            self._searches.append(
                (
                    WuManber(patterns),
                    sizes_to_offsets(np.bincount(pattern_ids)),
                    postings,
                )
            )

    def find(self, texts: pa.Array) -> pa.StructArray:
        """Return the word count, matched word positions and matching item ids for each text."""
        words = split_words(texts, NOT_ALPHANUMERIC)
        word_ids = words.looked_up(self._numbers, _UNKNOWN_WORD)
        word_to_text = words.owners
        is_hit = np.zeros(len(word_ids), bool)
        text_item_pairs = [np.empty((2, 0), np.int64)]
        for matcher, posting_offsets, postings in self._searches:
            starts, pattern_ids = matcher.search(word_ids)
            in_one_text = (
                word_to_text[starts] == word_to_text[starts + matcher.length - 1]
            )
            starts = starts[in_one_text]
            pattern_ids = pattern_ids[in_one_text]
            for offset in range(matcher.length):
                is_hit[starts + offset] = True
            text_indices, pattern_ids, _ = count_pairs(
                word_to_text[starts], pattern_ids
            )
            sizes = posting_offsets[pattern_ids + 1] - posting_offsets[pattern_ids]
            text_item_pairs.append(
                np.stack(
                    [
                        np.repeat(text_indices, sizes),
                        postings[expand_ranges(posting_offsets[pattern_ids], sizes)],
                    ]
                )
            )

        text_indices, item_indices, _ = count_pairs(
            *np.concatenate(text_item_pairs, axis=1)
        )
        positions = np.flatnonzero(is_hit)
        hit_words = to_list_array(
            positions - words.offsets[word_to_text[positions]],
            np.bincount(word_to_text[positions], minlength=len(texts)),
        )
        item_ids = to_list_array(
            self._item_ids.take(item_indices),
            np.bincount(text_indices, minlength=len(texts)),
        )
        return pa.StructArray.from_arrays(
            [words.counts, hit_words, item_ids], ["n_words", "hit_words", "item_ids"]
        )

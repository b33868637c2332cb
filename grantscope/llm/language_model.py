"""An n-gram language model whose counts are stored in log-frequency Bloom filters, one per n-gram length.

The smoothing is interpolated absolute discounting with a discount ``D`` below 1, over add-one unigrams,
so an n-gram seen once still has weight. With ``M(h)`` the sum of a context's discounted counts:

    P(w | h) = weight * max(c(h w) - D, 0) / M(h) + (1 - weight) * P(w | shorter h),    weight = M(h) / c(h)

``M(h)`` is ``(1 - D) c(h) + D R(h)``, where ``R(h)`` sums the *repeats* ``c(h w) - 1``. ``R(h)`` is stored instead,
under the secondary key of ``h``, since most contexts have no repeats and therefore take no space.
"""

import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.llm.batches import (
    GOLDEN_GAMMA,
    WHITE_SPACE,
    expand_ranges,
    flatten_lists,
    flatten_hashes,
    to_list_array,
    mix64,
    sizes_to_offsets,
    pack_by_bucket,
    split_words,
    sum_by_key,
    chunk_by_text_bytes,
)
from grantscope.llm.frames import (
    compute_group_count,
    repartition_by_group,
    per_text,
    text_digest,
    text_or_empty,
)
from grantscope.llm.log_frequency_filter import (
    KEYS_PER_SEGMENT,
    LOOKUP_REQUEST_SCHEMA,
    FilterLookup,
    LogFrequencyFilter,
    build_segment,
    derive_secondary_keys,
)
from grantscope.llm.unigrams import END_TOKEN, UnigramCounts
from grantscope.primitives.joins import join_skewed, union_by_name
from grantscope.primitives.planning import large
from grantscope.sinks.tables import create_empty_table
from grantscope.workspace import bucketed, stage, staging

DISCOUNT = 0.75
# Quantisation can make M(h) equal c(h). This cap reserves about half a quantisation step for the shorter context.
MAX_WEIGHT = 0.8
MAX_BROADCAST_BYTES = 2**28
_COUNTED_BYTES, _BLOCK_BYTES = 2**23, 2**22

# Shuffle input for each key range: n-grams as (context, last token), and precomputed keys with their counts.
_NGRAMS_SCHEMA = "bucket long, contexts array<long>, lasts array<int>, times array<int>"
_KEY_COUNTS_SCHEMA = "bucket long, keys array<long>, counts array<long>"
_BLOCKS_SCHEMA = "digests array<binary>, vocabulary binary, codes binary, counts binary"


@dataclass(frozen=True)
class BloomLanguageModel:
    """One filter per n-gram length, starting at 1, plus the exact unigram counts."""

    unigrams: UnigramCounts
    filters: Sequence[LogFrequencyFilter]

    @classmethod
    def fit(
        cls, documents: DataFrame, order: int = 3, bits_per_insertion: int = 12
    ) -> "BloomLanguageModel":
        """Count every n-gram of every row. At 12 bits per insertion, the false positive rate is about 1%.

        Lengths are processed from longest to shortest, so only one large shuffle is on disk at a time.
        The repeat counts from one length are added to the shuffle of the next, which holds their contexts.
        """
        unigrams = UnigramCounts.of(documents)
        texts = documents.select(text_or_empty().alias("text"))
        max_key_counts = [0, unigrams.distinct, *[unigrams.tokens] * (order - 1)]
        buckets = [
            compute_group_count(texts, key_count, KEYS_PER_SEGMENT)
            for key_count in max_key_counts
        ]
        empty_ngrams, repeats = (
            create_empty_table(documents.sparkSession, schema)
            for schema in (_NGRAMS_SCHEMA, _KEY_COUNTS_SCHEMA)
        )
        filters = []
        for length in range(order, 0, -1):
            if length > 1:
                ngram_counts = texts.mapInArrow(
                    partial(_count_ngrams, length, buckets[length]), _NGRAMS_SCHEMA
                )
            else:
                ngram_counts = unigrams.table.mapInArrow(
                    partial(_pack_unigram_counts, buckets[length]), _KEY_COUNTS_SCHEMA
                )
            partitioned = repartition_by_group(
                union_by_name([ngram_counts, repeats, empty_ngrams]),
                "bucket",
                buckets[length],
            )
            build_partition = partial(
                _build_segment_and_context_repeats,
                bits_per_insertion,
                buckets[length - 1],
            )
            segments_and_repeats = stage(
                partitioned.mapInArrow(
                    build_partition, f"{_KEY_COUNTS_SCHEMA}, bits binary"
                )
            )
            filters.insert(
                0,
                LogFrequencyFilter(
                    segments_and_repeats.where("bits IS NOT NULL"), buckets[length]
                ),
            )
            repeats = segments_and_repeats.drop("bits").where("keys IS NOT NULL")
        return cls(unigrams, filters)

    def score(
        self, documents: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Add ``score``, the log10 probability of the whole text including its end token.

        The filters grow with the corpus. They are broadcast, shortest n-grams first, while their total size
        fits in ``max_broadcast_bytes``. Lookups in the remaining filters are shuffled to the matching
        segments, which gives the same result.

        A null or empty text is scored as just the end token. Identical texts get identical scores, regardless
        of id. A model fitted on an empty table scores every text 0, and an empty input returns no rows.
        Other columns pass through, unless their names collide with an output column.
        """
        return self._scored(documents, max_broadcast_bytes, lambda df: df)

    def compare_with_unigrams(
        self, documents: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Replace ``text`` with the output of :meth:`score` and of the unigram model. Text is never shuffled."""
        return self._scored(documents, max_broadcast_bytes, self.unigrams.score)

    def _scored(
        self,
        documents: DataFrame,
        max_broadcast_bytes: int,
        project: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        broadcast_count = bisect_left(
            list(accumulate(ngram_filter.size_bytes for ngram_filter in self.filters)),
            max_broadcast_bytes,
        )
        add_one_total = self.unigrams.tokens + self.unigrams.distinct + 1
        scorer = _Scorer(
            len(self.filters),
            add_one_total,
            [ngram_filter.broadcast for ngram_filter in self.filters[:broadcast_count]],
        )
        if broadcast_count == len(self.filters):
            score = per_text(
                lambda texts: scorer.scores(_Tokens.of(texts), {}),
                "double",
                text_or_empty(),
            )
            return project(documents.withColumn("score", score))
        join_key = f"digest_{uuid.uuid4().hex}"
        scores = self._scores_by_exchange(documents, scorer).withColumnRenamed(
            "digest", join_key
        )
        keyed_documents = project(
            documents.drop("score").withColumn(join_key, text_digest())
        )
        return join_skewed(large(keyed_documents), scores, [join_key]).drop(join_key)

    def _scores_by_exchange(self, documents: DataFrame, scorer: "_Scorer") -> DataFrame:
        """Score each block of texts by shuffling batched lookups for all its keys to the filter segments.

        Texts are tokenised once, map-side, and the responses are cogrouped with the bucketed blocks. Only the
        ``score`` for each text's ``digest`` remains staged afterwards.
        """

        def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            tokens = _Tokens.from_block(block.to_pylist()[0])
            counts_by_length = {
                length: FilterLookup(tokens.inquired(length)).counts(
                    responses.filter(pc.field("length") == length)
                )
                for length in shuffled_lengths
            }
            return pa.table(
                {
                    "digest": pc.list_flatten(block["digests"]),
                    "score": scorer.scores(tokens, counts_by_length),
                }
            )

        shuffled_lengths = range(len(scorer.at_hand) + 1, scorer.order + 1)
        texts = documents.select(
            text_digest().alias("digest"), text_or_empty().alias("text")
        )
        blocks = texts.mapInArrow(_blocks, _BLOCKS_SCHEMA).withColumn(
            "block", F.monotonically_increasing_id()
        )
        with staging(texts.sparkSession) as stage_temp, bucketed(
            blocks, "block", self.filters[-1].segment_count
        ) as blocks:
            responses = []
            for length, ngram_filter in zip(
                shuffled_lengths, self.filters[len(scorer.at_hand) :], strict=True
            ):
                requests = blocks.drop("digests").mapInArrow(
                    partial(_build_filter_requests, length, ngram_filter.segment_count),
                    LOOKUP_REQUEST_SCHEMA,
                )
                filter_responses = stage_temp(
                    ngram_filter.answer(requests, with_twins=length < scorer.order)
                )
                responses.append(filter_responses.withColumn("length", F.lit(length)))
            cogrouped = blocks.groupBy("block").cogroup(
                union_by_name(responses).groupBy("block")
            )
            scored = stage(
                cogrouped.applyInArrow(score_block, "digest binary, score double")
            )
        return scored.groupBy("digest").agg(F.min("score").alias("score"))


class _Tokens:
    """The tokens of a batch of texts as one flat array. Each end token is the initial context of the next text."""

    def __init__(
        self, vocabulary: np.ndarray, codes: np.ndarray, counts: np.ndarray
    ) -> None:
        self.vocabulary = vocabulary
        self.codes = codes
        self.counts = counts
        self._keys = []

    @classmethod
    def of(cls, texts: pa.Array) -> "_Tokens":
        words = split_words(texts, WHITE_SPACE)
        codes = np.insert(words.codes, words.offsets[1:], len(words.vocabulary))
        return cls(_hash_words([*words.vocabulary, END_TOKEN]), codes, words.counts + 1)

    @classmethod
    def from_block(cls, row: dict) -> "_Tokens":
        dtypes = {"vocabulary": np.uint64, "codes": np.int32, "counts": np.int64}
        return cls(*(np.frombuffer(row[name], dtype) for name, dtype in dtypes.items()))

    def keys(self, length: int) -> np.ndarray:
        """Return the key of the n-gram of this length ending at each token, even if it crosses a text boundary."""
        if not self._keys:
            self._keys.append(self.vocabulary[self.codes])
        while len(self._keys) < length:
            self._keys.append(
                _build_ngram_keys(
                    np.roll(self._keys[-1], 1), self._keys[0].astype(np.uint32)
                )
            )
        return self._keys[length - 1]

    def inquired(self, length: int) -> np.ndarray:
        """Return the keys to look up for this block: :meth:`keys`, or just the vocabulary for unigrams."""
        return self.vocabulary if length == 1 else self.keys(length)

    def places(self) -> np.ndarray:
        """Return the zero-based position of each token within its text."""
        return expand_ranges(np.zeros_like(self.counts), self.counts)


def _hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)


def _build_ngram_keys(
    contexts: np.ndarray, last_token_hashes: np.ndarray
) -> np.ndarray:
    """Combine context keys and last-token hashes into n-gram keys."""
    return mix64(contexts * GOLDEN_GAMMA + last_token_hashes)


def _count_ngrams(
    length: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for texts in (
        batch["text"][chunk]
        for batch in batches
        for chunk in chunk_by_text_bytes(batch["text"], _COUNTED_BYTES)
    ):
        tokens = _Tokens.of(texts)
        end_indices = np.flatnonzero(tokens.places() >= length - 2)
        distinct_indices, counts = sum_by_key(
            tokens.keys(length)[end_indices], np.ones(len(end_indices), np.int8)
        )
        end_indices = end_indices[distinct_indices]
        contexts = tokens.keys(length - 1)[end_indices - 1]
        last_token_hashes = tokens.keys(1)[end_indices].astype(np.uint32)
        columns = {
            "contexts": contexts,
            "lasts": last_token_hashes.view(np.int32),
            "times": counts.astype(np.int32),
        }
        yield pack_by_bucket(
            _build_ngram_keys(contexts, last_token_hashes), buckets, **columns
        )


def _pack_unigram_counts(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = _hash_words(batch["word"].to_numpy(zero_copy_only=False))
        indices, counts = sum_by_key(keys, batch["count"].to_numpy())
        yield pack_by_bucket(keys[indices], buckets, keys=keys[indices], counts=counts)


def _build_segment_and_context_repeats(
    bits_per_insertion: int, context_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row with the ``bits`` of this task's key range, and ``_KEY_COUNTS_SCHEMA`` rows of context repeats."""
    if not (batches := list(batches)):
        return
    partition = pa.Table.from_batches(batches)
    contexts = flatten_hashes(partition["contexts"])
    precomputed_keys = flatten_hashes(partition["keys"])
    ngram_keys = _build_ngram_keys(
        contexts, flatten_lists(partition["lasts"]).view(np.uint32)
    )
    indices, ngram_counts = sum_by_key(ngram_keys, flatten_lists(partition["times"]))
    key_indices, key_counts = sum_by_key(
        precomputed_keys, flatten_lists(partition["counts"])
    )
    bits = build_segment(
        np.r_[ngram_keys[indices], precomputed_keys[key_indices]],
        np.r_[ngram_counts, key_counts],
        bits_per_insertion,
    )

    repeat_keys = derive_secondary_keys(contexts[indices[ngram_counts > 1]])
    indices, repeats = sum_by_key(repeat_keys, ngram_counts[ngram_counts > 1] - 1)
    context_repeats = pa.table(
        pack_by_bucket(
            repeat_keys[indices],
            context_buckets,
            keys=repeat_keys[indices],
            counts=repeats,
        )
    )
    segment = pa.table({"bucket": [partition["bucket"][0].as_py()], "bits": [bits]})
    yield from pa.concat_tables(
        [context_repeats, segment], promote_options="default"
    ).to_batches()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in (
        batch[chunk]
        for batch in batches
        for chunk in chunk_by_text_bytes(batch["text"], _BLOCK_BYTES)
    ):
        tokens = _Tokens.of(texts["text"])
        arrays = {
            name: [getattr(tokens, name).tobytes()]
            for name in ("vocabulary", "codes", "counts")
        }
        yield pa.record_batch(
            {"digests": to_list_array(texts["digest"], [len(texts)]), **arrays}
        )


def _build_filter_requests(
    length: int, segment_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for [block] in (
        batch[row : row + 1].to_pylist()
        for batch in batches
        for row in range(len(batch))
    ):
        yield FilterLookup(_Tokens.from_block(block).inquired(length)).questions(
            block["block"], segment_count
        )


@dataclass(frozen=True)
class _Scorer:
    """Computes smoothed scores within a task. ``at_hand`` holds the lookup functions of the broadcast filters."""

    order: int
    add_one_total: int
    at_hand: Sequence[Callable[[np.ndarray], np.ndarray]]

    def scores(
        self, tokens: _Tokens, counts_by_length: dict[int, np.ndarray]
    ) -> pa.Array:
        """Score each text. ``counts_by_length`` holds the :class:`FilterLookup` counts of the non-broadcast filters."""

        def lookup_counts(
            length: int, mask: np.ndarray, secondary: bool = False
        ) -> np.ndarray:
            estimates = np.zeros(len(mask))
            indices = np.flatnonzero(mask)
            if length in counts_by_length:
                estimates[indices] = counts_by_length[length][
                    tokens.codes[indices] if length == 1 else indices, int(secondary)
                ]
            else:
                keys = tokens.keys(length)[indices]
                estimates[indices] = self.at_hand[length - 1](
                    derive_secondary_keys(keys) if secondary else keys
                )
            return estimates

        positions = tokens.places()
        counts = lookup_counts(1, positions >= 0)
        probs = np.minimum((counts + 1) / self.add_one_total, 1)
        for length in range(2, self.order + 1):
            # An n-gram occurs only if its prefix and suffix do. Skipping the rest saves time and avoids false positives.
            in_bounds = positions >= length - 2
            context_counts = np.roll(counts, 1) * in_bounds
            repeats = (
                np.roll(lookup_counts(length - 1, counts > 1, secondary=True), 1)
                * in_bounds
            )
            masses = (1 - DISCOUNT) * context_counts + DISCOUNT * repeats
            counts = np.minimum(
                lookup_counts(length, (context_counts > 0) & (counts > 0)),
                context_counts,
            )
            discounted_probs = (counts - DISCOUNT).clip(0, masses) / masses.clip(
                min=1 - DISCOUNT
            )
            weights = np.minimum(masses / context_counts.clip(min=1), MAX_WEIGHT)
            probs = weights * discounted_probs + (1 - weights) * probs
        return pa.array(
            np.add.reduceat(np.log10(probs), sizes_to_offsets(tokens.counts)[:-1])
        )

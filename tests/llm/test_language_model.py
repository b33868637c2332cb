import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from grantscope.llm import queries, sql
from grantscope.llm.batches import assign_hash_buckets
from grantscope.llm.language_model import DISCOUNT, MAX_WEIGHT, BloomLanguageModel
from grantscope.llm.log_frequency_filter import (
    LogFrequencyFilter,
    build_segment,
    quantise_counts,
)
from grantscope.llm.unigrams import UnigramCounts
from grantscope.session import preferring
from grantscope.workspace import ship_package
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    collect_sorted_by_id,
    documents,
    query_arrow_tables,
    generate_text,
    with_clashing_columns,
)


def generate_phrases(seed, count):
    return " ".join(
        generate_text(phrase_seed, 4)
        for phrase_seed in random.Random(seed).choices(range(60), k=count)
    )


TRAINING_TEXTS = [
    *(generate_phrases(seed, 12) for seed in range(120)),
    *EDGE_CASE_TEXTS,
]


def tokens_of(text):
    return [None, *(text or "").encode().lower().split(), None]


def compute_exact_scores(texts):
    """Score texts with a reference model that uses dictionaries instead of Bloom filters and the same quantisation."""
    counts, repeats = Counter(), Counter()
    for tokens in map(tokens_of, TRAINING_TEXTS):
        counts.update(
            tuple(tokens[end - n : end])
            for end in range(2, len(tokens) + 1)
            for n in (1, 2, 3)
            if n <= end
        )
    for ngram, count in counts.items():
        repeats[ngram[:-1]] += count - 1
    total = sum(count + 1 for ngram, count in counts.items() if len(ngram) == 1) + 1

    def compute_probability(ngram):
        if len(ngram) == 1:
            return (quantise_counts(counts[ngram]) + 1) / total
        context = ngram[:-1]
        backoff_prob = compute_probability(ngram[1:])
        if not counts[context]:
            return backoff_prob
        context_count = quantise_counts(counts[context])
        mass = (1 - DISCOUNT) * context_count + DISCOUNT * quantise_counts(
            repeats[context]
        )
        weight = min(mass / context_count, MAX_WEIGHT)
        return (
            weight * min(max(quantise_counts(counts[ngram]) - DISCOUNT, 0) / mass, 1)
            + (1 - weight) * backoff_prob
        )

    return [
        sum(
            math.log10(compute_probability(tuple(tokens[max(end - 3, 0) : end])))
            for end in range(2, len(tokens) + 1)
        )
        for tokens in map(tokens_of, texts)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return BloomLanguageModel.fit(
        documents(spark, TRAINING_TEXTS), bits_per_insertion=2000
    )


def test_filter_never_underestimates_and_rarely_overestimates(spark):
    ship_package(spark)
    rng = np.random.default_rng(1)
    keys, absent_keys = rng.integers(0, 2**64, (2, 60_000), np.uint64)
    counts = rng.zipf(2.0, len(keys))
    # Omit one segment to simulate a hash bucket with no keys.
    keys, counts = (
        values[assign_hash_buckets(keys, 5) != 3] for values in (keys, counts)
    )
    masks = {bucket: assign_hash_buckets(keys, 5) == bucket for bucket in (0, 1, 2, 4)}
    rows = [
        (bucket, build_segment(keys[mask], counts[mask], bits_per_insertion=12))
        for bucket, mask in masks.items()
    ]
    estimate = LogFrequencyFilter(
        spark.createDataFrame(rows, "bucket long, bits binary"), 5
    ).broadcast
    assert np.all(estimate(keys) >= quantise_counts(counts))
    assert np.mean(estimate(keys) > quantise_counts(counts)) < 0.02
    assert (
        0
        < np.mean(estimate(absent_keys[assign_hash_buckets(absent_keys, 5) != 3]) > 0)
        < 0.02
    )
    assert not np.any(estimate(absent_keys[assign_hash_buckets(absent_keys, 5) == 3]))
    assert np.all(abs(quantise_counts(counts) / counts - 1) <= 0.25)


@pytest.mark.parametrize("max_broadcast_bytes", [2**28, 0])
def test_scores_match_reference_model(spark, model, max_broadcast_bytes):
    texts = [
        *EDGE_CASE_TEXTS,
        TRAINING_TEXTS[0],
        generate_phrases(500, 10).upper(),
        generate_phrases(501, 1500),
        "twice",
        "twice",
        generate_text(1, 50),
    ]
    corpus = with_clashing_columns(
        documents(spark, texts, [*range(len(texts) - 3), 90, 90, None]), "score"
    )
    rows = collect_sorted_by_id(model.score(corpus, max_broadcast_bytes))
    assert [row.score for row in rows] == pytest.approx(compute_exact_scores(texts))
    assert_passed_through(rows)


@pytest.mark.parametrize("order", [1, 4])
def test_shuffle_and_broadcast_scores_match_including_false_positives(spark, order):
    undersized_model = BloomLanguageModel.fit(
        documents(spark, TRAINING_TEXTS), order, bits_per_insertion=4
    )
    corpus = documents(
        spark, [*TRAINING_TEXTS, *(generate_text(seed, 300) for seed in range(100))]
    )
    broadcast_rows = collect_sorted_by_id(undersized_model.score(corpus))
    with preferring(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        shuffle_rows = collect_sorted_by_id(
            undersized_model.score(corpus, max_broadcast_bytes=0)
        )
    assert shuffle_rows == broadcast_rows


def test_broadcasts_lower_order_ngrams_when_highest_order_exceeds_limit(spark, model):
    texts = [*EDGE_CASE_TEXTS, generate_phrases(503, 40)]
    max_broadcast_bytes = (
        sum(ngram_filter.size_bytes for ngram_filter in model.filters) - 1
    )
    rows = collect_sorted_by_id(
        model.compare_with_unigrams(
            with_clashing_columns(documents(spark, texts), "score"), max_broadcast_bytes
        )
    )
    assert [row.score for row in rows] == pytest.approx(compute_exact_scores(texts))
    assert [row.n_tokens for row in rows] == [
        len(tokens_of(text)) - 1 for text in texts
    ]
    assert_passed_through(rows)


@pytest.mark.parametrize("max_broadcast_bytes", [2**28, 0])
def test_singleton_ngrams_increase_score(spark, max_broadcast_bytes):
    singleton_model = BloomLanguageModel.fit(
        documents(spark, ["a b c", "d b e", "f g h"]), bits_per_insertion=2000
    )
    trigram_match, bigram_match, no_match = collect_sorted_by_id(
        singleton_model.score(
            documents(spark, ["a b c", "a b e", "a b h"]), max_broadcast_bytes
        )
    )
    assert trigram_match.score > bigram_match.score > no_match.score


def test_word_order_affects_score(spark, model):
    words = generate_phrases(502, 50).split()
    shuffled_words = random.Random(1).sample(words, len(words))
    original_row, shuffled_row = collect_sorted_by_id(
        model.score(documents(spark, [" ".join(words), " ".join(shuffled_words)]))
    )
    assert original_row.score > 0.6 * shuffled_row.score


@pytest.mark.parametrize("common_words", [100, 1, 0])
def test_unigram_scores_match_hand_computed_values(spark, common_words):
    counts = UnigramCounts.of(documents(spark, ["a A\tb", None, "É" * 99]))
    assert (counts.tokens, counts.distinct) == (7, 4)
    corpus = documents(
        spark, ["A b b new", "A b b new", "É" * 99 + " é", None], [1, 1, 2, None]
    )
    rows = collect_sorted_by_id(
        counts.score(with_clashing_columns(corpus, "n_known"), common_words)
    )
    assert [(row.n_tokens, row.n_known) for row in rows] == [
        (5, 4),
        (5, 4),
        (3, 2),
        (1, 1),
    ]
    assert [10**row.base_score for row in rows] == pytest.approx(
        [48 / 12**5, 48 / 12**5, 8 / 12**3, 4 / 12]
    )
    assert_passed_through(rows)


@pytest.mark.parametrize("max_broadcast_bytes", [2**28, 0])
def test_empty_tables(spark, model, max_broadcast_bytes):
    assert (
        model.unigrams.score(
            model.score(documents(spark, []), max_broadcast_bytes)
        ).collect()
        == []
    )
    untrained = BloomLanguageModel.fit(documents(spark, []))
    [row] = untrained.unigrams.score(
        untrained.score(documents(spark, ["a b"]), max_broadcast_bytes)
    ).collect()
    assert (row.score, row.n_tokens, row.n_known, row.base_score) == (0, 3, 0, 0)


def test_query_matches_sql_and_outperforms_unigrams_on_held_out_texts(
    spark, corpus_folder, corpus_tables, corpus_texts
):
    held_out = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in corpus_texts]
    folds = pa.table({"doc_id": list(corpus_texts), "held_out": held_out})
    expected = query_arrow_tables(
        sql.statement("unigram_scores"), folds=folds, **corpus_tables
    ).sort_by("doc_id")
    actual = (
        queries.language_model_scores(spark, corpus_folder).toArrow().sort_by("doc_id")
    )
    for name in expected.column_names:
        assert actual[name].to_pylist() == pytest.approx(
            expected[name].to_pylist(), rel=1e-10
        )
    held_out_scores = actual.filter(actual["held_out"])
    assert (
        sum(held_out_scores["base_score"].to_pylist())
        < sum(held_out_scores["score"].to_pylist())
        < 0
    )

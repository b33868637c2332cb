import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from grantscope.llm import near_duplicates, queries, shingles
from grantscope.llm.frames import with_row_number_and_size
from grantscope.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    assign_duplicate_classes,
)
from grantscope.llm.weighted_minhash import compute_signature, weighted_jaccard
from grantscope.workspace import ship_package, stage
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    collect_sorted_by_id,
    documents,
    edited,
    generate_text,
    with_clashing_columns,
)


def brute_force(texts):
    """Return the smallest ID in each text's duplicate class by comparing all pairs that share a shingle.

    `texts` maps document IDs to texts and must be in ascending ID order.
    """
    first_ids = {text or "": doc_id for doc_id, text in reversed(texts.items())}
    counts, doc_ids_by_shingle = {}, defaultdict(list)
    for text, doc_id in first_ids.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        counts[doc_id] = Counter(
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        )
        for shingle in counts[doc_id]:
            doc_ids_by_shingle[shingle].append(doc_id)

    total_weights = Counter()
    intersections = Counter()
    for shingle, ids in doc_ids_by_shingle.items():
        idf = 1 + math.log(len(counts) / len(ids), len(counts))
        weights = {
            doc_id: (1 + math.log(counts[doc_id][shingle])) * idf for doc_id in ids
        }
        total_weights.update(weights)
        intersections.update(
            {
                (left, right): min(weights[left], weights[right])
                for left, right in combinations(ids, 2)
            }
        )

    classes = {doc_id: {doc_id} for doc_id in counts}
    for (left, right), intersection in intersections.items():
        if intersection >= 0.8 * (
            total_weights[left] + total_weights[right] - intersection
        ):
            merged = classes[left] | classes[right]
            classes |= dict.fromkeys(merged, merged)
    return [min(classes[first_ids[text or ""]]) for text in texts.values()]


def collect_class_ids(df):
    return [row.class_id for row in collect_sorted_by_id(df)]


@pytest.mark.parametrize(
    ("shift", "factor"), [(0, 1), (0, 2), (30, 1), (100, 1.3), (400, 1)]
)
def test_minhash_collision_rate_approximates_weighted_jaccard(shift, factor):
    rng = np.random.default_rng(shift)
    keys = np.sort(rng.integers(0, 2**64, 800, np.uint64))
    weights = rng.uniform(0.5, 9, 800).astype(np.float32)
    left, right = np.zeros((2, 800), np.float32)
    left[:400], right[shift : shift + 400] = (
        weights[:400],
        factor * weights[shift : shift + 400],
    )
    vectors = [(keys[dense > 0], dense[dense > 0]) for dense in (left, right)]
    similarity = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert weighted_jaccard(*vectors[0], *vectors[1]) == pytest.approx(
        similarity, abs=1e-6
    )
    assert np.mean(
        compute_signature(*vectors[0], 4000) == compute_signature(*vectors[1], 4000)
    ) == pytest.approx(similarity, abs=0.025)


def test_clusters_chains_and_near_misses_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_FIRST_PIVOTS", 4)
    source = generate_text(1, 300)
    chain_words = generate_text(2, 500).split()
    passage = generate_text(3, 60)
    long_text = generate_text(4, 40_000)
    texts = [
        *(edited(source, seed, seed % 12) for seed in range(80)),
        *(" ".join(chain_words[start : start + 200]) for start in range(0, 300, 15)),
        *(
            f"{generate_text(100 + seed % 6, 40)} {passage} {generate_text(200 + seed // 6, 40)}"
            for seed in range(36)
        ),
        long_text,
        edited(long_text, 1, 50),
        long_text[: len(long_text) // 2] + generate_text(5, 20_000),
        source.upper().replace(" ", ", "),
        "two words",
        "Two, words!",
        *EDGE_CASE_TEXTS,
    ]
    expected = brute_force(dict(enumerate(texts)))
    assert (
        set(expected[80:100]) == {80}
        and len(set(expected[100:136])) == 36
        and 1 < len(set(expected[:80])) < 60
    )
    assert (
        collect_class_ids(
            assign_duplicate_classes(
                documents(spark, texts), SimilarityConfig(bands=30, band_samples=2)
            )
        )
        == expected
    )


def test_default_lsh_bands_find_pairs_just_above_threshold(spark):
    # Appending 14 to 18 words to an 80-word text gives similarities from 0.84 to 0.8003; 19 falls below the threshold.
    sources = [generate_text(1000 + i, 80) for i in range(480)]
    texts = [
        *sources,
        *(
            f"{source} {generate_text(2000 + i, 14 + i % 6)}"
            for i, source in enumerate(sources)
        ),
    ]
    expected = brute_force(dict(enumerate(texts)))
    actual = collect_class_ids(assign_duplicate_classes(documents(spark, texts)))
    expected_pairs, actual_pairs = (
        {pair for pair in enumerate(ids) if pair[0] != pair[1]}
        for ids in (expected, actual)
    )
    assert 300 < len(expected_pairs) < len(sources)
    assert actual_pairs <= expected_pairs and len(actual_pairs) >= 0.99 * len(
        expected_pairs
    )


def test_partition_count_depends_on_text_size_not_spark_config(spark, monkeypatch):
    monkeypatch.setattr(shingles, "_BLOCK_BYTES", 2**12)
    ship_package(spark)
    texts = [generate_text(seed, 300) for seed in range(200)]
    vectors = shingles.build_shingle_vectors(
        stage(with_row_number_and_size(documents(spark, texts))), 5, 0, stage
    )
    partition_sizes = [
        row["count"]
        for row in vectors.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == len(texts) and max(partition_sizes) <= math.ceil(
        2**12 / min(map(len, texts))
    )


def test_deduplication_is_independent_of_row_order(spark):
    rows = [(1, "same text", source) for source in ("c", "a", "b")] + [
        (2, "other", source) for source in ("a", "b")
    ]
    corpus = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert collect_sorted_by_id(drop_near_duplicates(corpus)) == [
        (1, "same text", "a"),
        (2, "other", "a"),
    ]


def test_large_cluster_of_near_misses_needs_few_comparisons(spark, monkeypatch):
    pair_counts = []
    original_verify = near_duplicates._verified

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    template = generate_text(1, 200)
    near_misses = [
        template + "".join(f" f{i}x{field}" for field in range(18)) for i in range(3000)
    ]
    duplicate_pair = [
        f"{template} {generate_text(2, 40)}",
        f"{template} {generate_text(2, 40)}!",
    ]
    assert collect_class_ids(
        assign_duplicate_classes(documents(spark, near_misses + duplicate_pair))
    ) == [*range(3001), 3000]
    assert sum(pair_counts) < 4 * len(near_misses)


def test_handles_duplicate_rows_null_ids_and_clashing_columns(spark):
    text = generate_text(1, 200)
    texts = [text, text, edited(text, 1, 1), None, "", "alone"]
    ids = [5, 5, None, 8, 7, None]
    corpus = with_clashing_columns(documents(spark, texts, ids), "class_id")
    rows = assign_duplicate_classes(corpus).collect()
    assert Counter((row.text, row.class_id) for row in rows) == Counter(
        zip(texts, [5, 5, 5, 7, 7, None])
    )
    assert_passed_through(rows)
    deduplicated_df = drop_near_duplicates(corpus)
    assert deduplicated_df.columns == corpus.columns
    assert [row[:2] for row in collect_sorted_by_id(deduplicated_df)] == [
        (5, text),
        (7, ""),
        (None, "alone"),
    ]


def test_empty_table(spark):
    assert assign_duplicate_classes(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, corpus_folder, corpus_texts):
    expected = brute_force(corpus_texts)
    assert len(set(expected)) < len(set(corpus_texts.values()))
    assert (
        collect_class_ids(queries.near_duplicate_classes(spark, corpus_folder))
        == expected
    )

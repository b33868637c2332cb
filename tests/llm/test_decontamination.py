import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from grantscope.llm import queries, sql
from grantscope.llm.decontamination import with_benchmark_overlap, drop_contaminated
from grantscope.llm.wu_manber import WuManber
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    collect_sorted_by_id,
    documents,
    query_arrow_tables,
    generate_text,
    with_clashing_columns,
)

BENCHMARK_ITEM = " ".join(f"w{number}" for number in range(15))


def items(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(text, benchmark, ngram_size):
    words = split_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item_text)) for item_id, item_text in benchmark
    ):
        size = min(ngram_size, len(item_words))
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_item_ids.add(item_id)
    return (
        len(words),
        sorted(matched_positions),
        sorted(str(item_id) for item_id in matched_item_ids - {None}),
    )


@settings(deadline=None, database=None)
@given(
    st.integers(1, 8), st.integers(1, 30), st.integers(0, 700), st.integers(0, 10**6)
)
def test_search_finds_every_occurrence(pattern_length, num_patterns, text_length, seed):
    rng = np.random.default_rng(seed)
    patterns = rng.integers(0, 3, (num_patterns, pattern_length))
    text = rng.integers(-1, 3, text_length)
    windows = [
        text[start : start + pattern_length].tolist() for start in range(text_length)
    ]
    expected = [
        (pos, i)
        for pos in range(text_length)
        for i, pattern in enumerate(patterns.tolist())
        if windows[pos] == pattern
    ]
    assert sorted(zip(*WuManber(patterns).search(text))) == expected


def test_ngram_overlap_and_contamination_threshold(spark):
    ngram = " ".join(BENCHMARK_ITEM.split()[1:14])
    texts = [
        ngram.upper().replace(" ", ", ") + " x" * 247,
        ngram + " x" * 248,
        ngram[3:],
        ngram[:20],
        ngram[20:],
    ]
    rows = collect_sorted_by_id(
        with_benchmark_overlap(
            documents(spark, texts),
            items(spark, [(10, BENCHMARK_ITEM), (9, ngram), (9, ngram)]),
        )
    )
    assert [
        (row.n_words, len(row.hit_words), row.item_ids, row.contaminated)
        for row in rows
    ] == [
        (260, 13, ["10", "9"], True),
        (261, 13, ["10", "9"], False),
        (12, 0, [], False),
        (7, 0, [], False),
        (6, 0, [], False),
    ]


@pytest.mark.parametrize("max_broadcast_bytes", [2**20, 300])
def test_overlap_matches_brute_force_in_single_or_multiple_passes(
    spark, max_broadcast_bytes
):
    benchmark = [
        (n % 11 or None, generate_text(n, 2 + n % 9)) for n in range(30)
    ] + list(enumerate(EDGE_CASE_TEXTS, 100))
    texts = [
        f"{generate_text(100 + n, 30)} {random.Random(n).choice(benchmark)[1]}"
        for n in range(40)
    ]
    texts += [*EDGE_CASE_TEXTS, generate_text(7, 20_000) + " " + benchmark[8][1]]
    overlap_df = with_benchmark_overlap(
        documents(spark, texts), items(spark, benchmark), 5, 5, max_broadcast_bytes
    )
    assert [row[2:5] for row in collect_sorted_by_id(overlap_df)] == [
        brute_force(text, benchmark, 5) for text in texts
    ]


def test_drop_contaminated_preserves_clean_rows(spark):
    corpus_df = with_clashing_columns(
        documents(spark, [BENCHMARK_ITEM, None, "a", "a"], [1, None, 2, 2]),
        "contaminated",
    )
    rows = collect_sorted_by_id(
        drop_contaminated(corpus_df, items(spark, [(1, BENCHMARK_ITEM)]))
    )
    assert rows == [row for row in collect_sorted_by_id(corpus_df) if row.doc_id != 1]
    assert_passed_through(
        with_benchmark_overlap(corpus_df, items(spark, [(1, BENCHMARK_ITEM)])).collect()
    )


def test_empty_tables(spark):
    assert (
        with_benchmark_overlap(
            documents(spark, []), items(spark, [(1, BENCHMARK_ITEM)])
        ).collect()
        == []
    )
    assert with_benchmark_overlap(
        documents(spark, [BENCHMARK_ITEM]), items(spark, [])
    ).first()[2:] == (15, [], [], False)


def test_query_matches_reference_sql(spark, corpus_folder, corpus_tables):
    expected = query_arrow_tables(
        sql.statement("benchmark_contamination"), **corpus_tables
    )
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(
        queries.benchmark_contamination(spark, corpus_folder).toArrow(), expected
    )

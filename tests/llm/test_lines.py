import hashlib
import random
import re
from collections import defaultdict

import pytest

from grantscope.llm import queries, sql
from grantscope.llm.lines import (
    count_lines,
    drop_common_lines,
    list_common_lines,
    merge_line_counts,
)
from grantscope.workspace import stage
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    collect_sorted_by_id,
    documents,
    query_arrow_tables,
    with_clashing_columns,
)

NOTICE = "All rights reserved by the made-up owner"


def brute_force(rows, min_documents, min_length):
    def normalise(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalise(line)].add(
                float("-inf") if doc_id is None else doc_id
            )

    def deduplicate_lines(doc_id, text):
        lines = (text or "").split("\n")
        doc_key = float("-inf") if doc_id is None else doc_id
        is_common = [
            len(normalise(line)) >= min_length
            and len(doc_ids_by_line[normalise(line)]) >= min_documents
            for line in lines
        ]
        dropped = [
            i
            for i, line in enumerate(lines)
            if is_common[i] and doc_key != max(doc_ids_by_line[normalise(line)])
        ]
        return (
            len(lines),
            dropped,
            "\n".join(line for i, line in enumerate(lines) if i not in dropped),
        )

    return [deduplicate_lines(*row) for row in rows]


def collect_results(df):
    return [
        (row.n_lines, row.dropped_lines, row.kept) for row in collect_sorted_by_id(df)
    ]


def test_keeps_common_line_only_in_last_document(spark):
    texts = [
        f"one\n{NOTICE}",
        f"\t{NOTICE.upper()} \r\ntwo\n",
        NOTICE,
        f"{NOTICE}\n\n{NOTICE}",
        f"{NOTICE}\n{NOTICE}",
    ]
    assert collect_results(drop_common_lines(documents(spark, texts))) == [
        (2, [1], "one"),
        (3, [0], "two\n"),
        (1, [0], ""),
        (3, [0, 2], ""),
        (2, [], texts[4]),
    ]


def test_keeps_lines_just_below_either_threshold(spark):
    short_line = "😀" * 39 + "   "
    accented_lines = ["É" * 40] * 3 + ["é" * 40] * 3
    texts = [f"{NOTICE}\n{NOTICE}\n{short_line}"] * 4 + [
        f" {NOTICE}\n{short_line}",
        *accented_lines,
    ]
    assert [
        cleaned_text
        for _, _, cleaned_text in collect_results(
            drop_common_lines(documents(spark, texts))
        )
    ] == texts


@pytest.mark.parametrize(("min_documents", "min_length"), [(3, 2), (2, 0), (1, 1)])
def test_random_texts_match_brute_force(spark, min_documents, min_length):
    rng = random.Random(min_documents)
    alphabet = [
        "a",
        "A",
        "é",
        "É",
        "K",
        "K",
        " ",
        "\t",
        "\r",
        "\x0b",
        "\x1f",
        "\x85",
        "\n",
        "\n",
        "\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(alphabet, k=rng.randrange(25))) for _ in range(300)),
    ]
    ids = rng.choices([None, *range(-20, 100)], k=len(texts))
    actual = drop_common_lines(
        documents(spark, texts, ids), min_documents, min_length
    ).collect()
    assert len(actual) == len(texts)
    assert [row[2:] for row in actual] == brute_force(
        [row[:2] for row in actual], min_documents, min_length
    )


def test_list_common_lines_reports_dropped_line_count(spark):
    rare_line = "A made-up line that only four documents share"
    rows = [
        *[
            (None, NOTICE),
            (1, f"{NOTICE}\n{rare_line}\n{NOTICE}"),
            (2, f"{rare_line}\n{NOTICE}"),
            (2, f"{rare_line}\n{NOTICE}"),
        ],
        *[
            (3, f"{NOTICE}\n{rare_line}"),
            *[(4, f"{rare_line}\n\t{NOTICE.upper()}\n{NOTICE}")] * 2,
            (5, None),
            (6, ""),
        ],
    ]
    corpus = with_clashing_columns(
        spark.createDataFrame(rows, "doc_id long, text string"), "line", "keeper"
    )
    dropped_count = sum(len(positions) for _, positions, _ in brute_force(rows, 5, 40))
    assert list_common_lines(corpus).collect() == [
        (f"\t{NOTICE.upper()}", 5, dropped_count, 4)
    ]
    assert list_common_lines(corpus.limit(0)).collect() == []


def test_rows_with_same_id_count_as_one_document(spark):
    def collect_cleaned_texts(ids):
        return [
            row.kept
            for row in collect_sorted_by_id(
                drop_common_lines(documents(spark, [NOTICE] * len(ids), ids))
            )
        ]

    assert collect_cleaned_texts([1, 1, 2, 3, None, None]) == [NOTICE] * 6
    assert collect_cleaned_texts([1, 2, 3, 4, 4, None]) == [
        "",
        "",
        "",
        NOTICE,
        NOTICE,
        "",
    ]


def test_drops_alternating_common_lines_from_long_text(spark):
    long_text = "\n".join(f"{NOTICE}\n{i}" for i in range(100_000))
    corpus = with_clashing_columns(
        documents(spark, [long_text, *[NOTICE] * 4]),
        "kept",
        "positions",
        "row_key",
        "line",
    )
    rows = collect_sorted_by_id(drop_common_lines(corpus))
    assert (rows[0].n_lines, rows[0].kept) == (
        200_000,
        "\n".join(map(str, range(100_000))),
    )
    assert (rows[0].positions, rows[0].row_key, rows[0].line) == (
        "positions",
        "row_key",
        "line",
    )
    assert_passed_through(rows)


def test_empty_table(spark):
    assert drop_common_lines(documents(spark, [])).collect() == []


def test_query_matches_sql_and_brute_force_without_python_udfs(
    spark, corpus_folder, corpus_tables, corpus_texts
):
    result = queries.common_lines(spark, corpus_folder)
    actual = result.toArrow().sort_by("doc_id")
    assert_same_rows(
        actual, query_arrow_tables(sql.statement("common_lines"), **corpus_tables)
    )
    expected = brute_force(corpus_texts.items(), 5, 40)
    assert actual["kept_sha256"].to_pylist() == [
        hashlib.sha256(cleaned_text.encode()).hexdigest()
        for _, _, cleaned_text in expected
    ]
    assert sum(actual["n_dropped"].to_pylist()) > 0
    assert not re.search(
        "Python|Arrow|Pandas", result._jdf.queryExecution().executedPlan().toString()
    )


def test_sharded_deduplication_with_merged_counts_matches_full_corpus(spark):
    rng = random.Random(5)
    line_pool = [f"{NOTICE} {i}" for i in range(25)] + [
        "",
        "short",
        f" {NOTICE.upper()} 1",
    ]
    rows = [(-1, None)] + [
        (doc_id, "\n".join(rng.choices(line_pool, k=4)))
        for doc_id in [*range(30), None]
    ]
    shards = [
        spark.createDataFrame(rows[offset::3], "doc_id long, text string")
        for offset in (0, 1, 2, len(rows))
    ]
    counts = [
        stage(count_lines(with_clashing_columns(shard.union(shard), "line", "keeper")))
        for shard in shards
    ]
    expected = brute_force(rows, 5, 40)
    for i, shard in enumerate(shards[:3]):
        other_counts = merge_line_counts(*counts[:i], *counts[i + 1 :])
        assert (
            collect_results(drop_common_lines(shard, elsewhere=other_counts))
            == expected[i::3]
        )
        assert brute_force(rows[i::3], 5, 40) != expected[i::3]

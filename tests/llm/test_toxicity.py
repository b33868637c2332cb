import math
import random
from collections import Counter

import numpy as np
import pytest

from grantscope.llm import queries
from grantscope.llm.block_max import BlockMaxIndex
from grantscope.llm.toxicity import fit_toxicity_model
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_clashing_columns,
)

# Invented words that stand in for insults.
INSULTS = ["grox", "snarl", "blight", "ürk", "vexx", "drabb"]


def text_of(number):
    insults = random.Random(number).choices(INSULTS, k=4) if number % 5 == 0 else []
    return " ".join([generate_text(number, 60), *insults])


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)] + [
        (None, 1),
        (301, None),
        (302, 7),
        (999, 1),
    ]
    return fit_toxicity_model(
        documents(spark, [*map(text_of, range(400)), *EDGE_CASE_TEXTS]),
        make_labels_df(spark, labels),
    )


@pytest.mark.parametrize("seed", range(5))
def test_block_max_search_matches_brute_force_with_ties(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(1, 5, (900, 40)) * (rng.random((900, 40)) < 0.06) / 4
    index = BlockMaxIndex(*np.nonzero(matrix), matrix[matrix > 0], 40, block_size=8)
    for size in range(12):
        terms = rng.choice(40, size, replace=False)
        weights = rng.integers(1, 5, size) / 4
        dot_products = matrix[:, terms] @ weights
        expected = [
            example
            for example in np.argsort(-dot_products, kind="stable")[:10]
            if dot_products[example] > 0
        ]
        neighbours, scores = index.nearest(terms, weights, 10)
        assert (
            neighbours.tolist() == expected
            and scores.tolist() == dot_products[expected].tolist()
        )


def test_block_max_search_prunes_low_scoring_blocks(monkeypatch):
    index = BlockMaxIndex(
        np.arange(6400), np.zeros(6400, int), np.linspace(1, 0.1, 6400), 1
    )
    scanned_blocks = []
    original_products = index._products
    monkeypatch.setattr(
        index,
        "_products",
        lambda *args: scanned_blocks.extend(args[-1]) or original_products(*args),
    )
    assert index.nearest(np.array([0]), np.array([1.0]), 3)[0].tolist() == [0, 1, 2]
    assert len(scanned_blocks) < 10


def test_classifies_unlabelled_texts(spark, model):
    rows = collect_sorted_by_id(
        model.score(documents(spark, [text_of(i).upper() for i in range(300, 400)]))
    )
    assert [row.score >= 0.5 for row in rows] == [i % 5 == 0 for i in range(100)]


def test_evidence_lists_nearest_neighbours_by_cosine_similarity(spark, model):
    doc_term_counts = [Counter(text_of(i).split()) for i in range(400)]
    vocabulary = [term.decode() for term in model.space.cues]
    idf = {
        term: 1
        + math.log(
            (401 + len(EDGE_CASE_TEXTS))
            / (1 + sum(term in counts for counts in doc_term_counts))
        )
        for term in vocabulary
    }

    def compute_normalised_tfidf(counts):
        weights = np.array(
            [
                (1 + math.log(counts[term])) * idf[term] if term in counts else 0
                for term in vocabulary
            ]
        )
        return weights / math.sqrt(
            weights @ weights + sum(counts[word] for word in counts if word not in idf)
        )

    similarities = np.array(
        [
            compute_normalised_tfidf(counts)
            @ compute_normalised_tfidf(doc_term_counts[395])
            for counts in doc_term_counts[:300]
        ]
    )
    [row] = model.score(documents(spark, [text_of(395)])).collect()
    assert [example.similarity for example in row.evidence] == pytest.approx(
        sorted(similarities, reverse=True)[:15]
    )
    assert [example.similarity for example in row.evidence] == pytest.approx(
        [similarities[e.doc_id] for e in row.evidence]
    )


def test_scores_match_calibrated_brute_force_knn_votes(spark):
    # Texts differ in length, so no two examples tie. A few are mislabelled, so both classes get votes.
    texts = [text_of(i) + " ba" * i for i in range(400)]
    is_toxic = np.array([i % 5 == 0 and i % 35 != 0 for i in range(300)])
    fitted_model = fit_toxicity_model(
        documents(spark, texts),
        make_labels_df(spark, list(enumerate(map(int, is_toxic)))),
    )
    counts = np.array(
        [
            [text.split().count(term.decode()) for term in fitted_model.space.cues]
            for text in texts
        ]
    )
    weights = (
        (counts > 0)
        * (1 + np.log(counts.clip(1)))
        * (1 + np.log(401 / (1 + (counts > 0).sum(axis=0))))
    )
    oov_counts = np.array([len(text.split()) for text in texts]) - counts.sum(axis=1)
    vectors = weights / np.sqrt((weights**2).sum(axis=1) + oov_counts)[:, None]
    similarities = vectors @ vectors[:300].T
    np.fill_diagonal(similarities, 0)
    vote_weights = (
        similarities * (similarities >= np.sort(similarities)[:, [-15]])
    ) ** 2
    votes = np.column_stack(
        [
            np.ones(400),
            np.sqrt(vote_weights @ ~is_toxic),
            np.sqrt(vote_weights @ is_toxic),
        ]
    )

    train_features = np.vstack([votes[:300], [1, 0, 0]])
    labels = np.append(is_toxic, False)
    coefficients = np.zeros(3)
    for _ in range(50_000):
        coefficients += 0.01 * (
            train_features.T
            @ (labels - 1 / (1 + np.exp(-train_features @ coefficients)))
            - 0.1 * coefficients
        )
    rows = collect_sorted_by_id(fitted_model.score(documents(spark, texts[300:])))
    assert votes[300:, 1].any()
    assert [row.score for row in rows] == pytest.approx(
        1 / (1 + np.exp(-votes[300:] @ coefficients)), abs=1e-5
    )


def test_every_significant_word_is_selected_as_a_feature(spark):
    common_text, rare_text = (
        " ".join(f"{insult}{i}" for i in range(2100)) for insult in INSULTS[:2]
    )
    corpus_df = documents(
        spark,
        [
            f"{text} n{i}"
            for i, text in enumerate(
                [common_text] * 20 + [rare_text] * 15 + ["ba"] * 60
            )
        ],
    )
    fitted_model = fit_toxicity_model(
        corpus_df,
        make_labels_df(spark, [(doc_id, int(doc_id < 35)) for doc_id in range(95)]),
    )
    assert set(fitted_model.space.cues) == set(
        f"{common_text} {rare_text}".encode().split()
    )
    [row] = fitted_model.score(documents(spark, [rare_text])).collect()
    assert row.score > 0.5 and [example.doc_id for example in row.evidence] == [
        *range(20, 35)
    ]


def test_edge_case_rows(spark, model):
    long_text = generate_text(1, 100_000) + " " + " ".join(INSULTS * 500)
    texts = [*EDGE_CASE_TEXTS, text_of(0), text_of(0), long_text]
    ids = [*range(len(EDGE_CASE_TEXTS)), 20, 20, None]
    *edge_case_rows, toxic_row, duplicate_row, long_row = collect_sorted_by_id(
        model.score(with_clashing_columns(documents(spark, texts, ids), "score"))
    )
    assert all(0 < row.score < 0.5 and row.evidence == [] for row in edge_case_rows)
    assert toxic_row == duplicate_row and toxic_row.score > 0.5
    assert long_row.evidence[0].toxic == 1 and long_row.score > edge_case_rows[0].score
    assert_passed_through(edge_case_rows)


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_predicts_non_toxic_without_positive_labels(spark, labels):
    corpus_df = documents(spark, [text_of(0), None])
    assert all(
        row.score < 0.5
        for row in fit_toxicity_model(corpus_df, make_labels_df(spark, labels))
        .score(corpus_df)
        .collect()
    )


def test_empty_table(spark):
    corpus_df = documents(spark, [])
    assert (
        fit_toxicity_model(corpus_df, make_labels_df(spark, [(1, 1)]))
        .score(corpus_df)
        .collect()
        == []
    )


def test_query_is_accurate_and_calibrated_on_held_out_labels(
    spark, corpus_folder, corpus_tables
):
    labels = {
        row["doc_id"]: row["toxic"] for row in corpus_tables["labels"].to_pylist()
    }
    rows = queries.toxicity_scores(spark, corpus_folder).collect()
    held_out = {
        row.doc_id: row
        for row in rows
        if row.held_out and labels.get(row.doc_id) is not None
    }
    assert len(rows) == len(corpus_tables["documents"])
    assert not any(
        example.doc_id in held_out for row in rows for example in row.evidence
    )
    assert (
        np.mean([row.predicted == labels[doc_id] for doc_id, row in held_out.items()])
        > 0.95
    )
    assert (
        np.mean([(row.score - labels[doc_id]) ** 2 for doc_id, row in held_out.items()])
        < 0.04
    )

"""Tests comparing the distributed window, ranking and set search primitives with brute-force results."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from grantscope.functions.times import MINUTE
from grantscope.primitives import timelines
from grantscope.primitives.itemsets import frequent_itemsets
from grantscope.primitives.ranking import with_rank
from grantscope.primitives.similarity import find_similar_set
from tests.builders import ago, collect_sorted_rows


def table(spark, rows):
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def generate_skewed_timeline(seed, size):
    """Return rows sorted by key and time, with a hot key, many timestamp ties, and both dense and empty time buckets."""
    rng = random.Random(seed)
    rows = [
        {
            "key": rng.choice("aaaabc"),
            "at": ago(
                hours=rng.choice([0, 1, 2, 9, 500_000]), minutes=10 * rng.randrange(9)
            ),
            "seq": seq,
            "value": rng.choice(["x", "x", "x", "y", None]),
        }
        for seq in range(size)
    ]
    return sorted(rows, key=lambda row: (row["key"], row["at"], row["seq"]))


def test_previous_and_next_rows_are_found_across_time_buckets(spark):
    rows = generate_skewed_timeline(seed=1, size=150)
    expected_pairs = {
        (left["seq"], right["seq"])
        for left, right in zip(rows, rows[1:])
        if left["key"] == right["key"]
    }
    lag_rows = timelines.with_previous(
        table(spark, rows), ["key"], ["at", "seq"], "seq"
    ).collect()
    lead_rows = timelines.with_next(
        table(spark, rows), ["key"], ["at", "seq"], "seq"
    ).collect()
    assert len(lag_rows) == len(lead_rows) == len(rows)
    assert {
        (row.previous.seq, row.seq) for row in lag_rows if row.previous
    } == expected_pairs
    assert {(row.seq, row.next.seq) for row in lead_rows if row.next} == expected_pairs


def test_collapse_runs_merges_across_time_buckets(spark):
    rows = generate_skewed_timeline(seed=2, size=150)
    runs = [
        list(run) for _, run in groupby(rows, lambda row: (row["key"], row["value"]))
    ]
    next_run_starts = [run[0] for run in runs[1:]] + [{"key": None}]
    expected = [
        (
            run[0]["seq"],
            len(run),
            next_start["at"] if next_start["key"] == run[0]["key"] else None,
        )
        for run, next_start in zip(runs, next_run_starts)
    ]
    collapsed_df = timelines.collapse_runs(
        table(spark, rows), ["key"], "at", "seq", F.col("value")
    )
    assert Counter(
        collect_sorted_rows(collapsed_df, "first_seq", "row_count", "ended_at")
    ) == Counter(expected)


@pytest.mark.parametrize("minutes", [None, 10, 150])
def test_as_of_join(spark, minutes):
    probes = generate_skewed_timeline(seed=3, size=100)
    states = generate_skewed_timeline(seed=4, size=25)

    def find_latest_seq(probe):
        prior_states = [
            state
            for state in states
            if state["key"] == probe["key"] and state["at"] <= probe["at"]
        ]
        within_tolerance = prior_states and (
            minutes is None
            or (probe["at"] - prior_states[-1]["at"]).total_seconds() <= 60 * minutes
        )
        return prior_states[-1]["seq"] if within_tolerance else None

    states_df = table(spark, states * 2).selectExpr("key", "struct(at, seq) AS state")
    joined_df = timelines.as_of_join(
        table(spark, probes), states_df, ["key"], "at", minutes and minutes * MINUTE
    )
    actual = collect_sorted_rows(joined_df.selectExpr("seq", "state.seq AS latest"))
    assert Counter(actual) == Counter(
        (probe["seq"], find_latest_seq(probe)) for probe in probes
    )


def test_with_rank_handles_small_and_large_scores(spark):
    rng = random.Random(5)
    scores = [
        tuple(rng.choices([0, 1, 65_535, 65_536, 2**40, 2**63 - 1], k=2))
        for _ in range(80)
    ]
    ranked_df = with_rank(
        table(spark, [{"a": a, "b": b} for a, b in scores]), ["a", "b"], "rank"
    )
    assert Counter(collect_sorted_rows(ranked_df)) == Counter(
        (*score, 1 + sum(other > score for other in scores)) for score in scores
    )


@pytest.mark.parametrize("seekers_per_bucket", [2, 1000])
def test_find_similar_set_matches_brute_force_comparison(spark, seekers_per_bucket):
    rng = random.Random(6)
    dense_sets = {
        frozenset(rng.sample(range(16), rng.randint(1, 11))) for _ in range(250)
    }
    near_duplicates = {frozenset([*range(100, 130), 200 + i]) for i in range(40)}
    below_threshold_sets = {frozenset([*range(300, 307), 400 + i]) for i in range(40)}
    sets = dict(
        enumerate(
            sorted(dense_sets | near_duplicates | below_threshold_sets, key=sorted)
        )
    )

    def jaccard_similarity(left, right):
        return Fraction(len(sets[left] & sets[right]), len(sets[left] | sets[right]))

    threshold = Fraction(4, 5)
    sets_df = table(
        spark, [{"id": i, "items": list(items)} for i, items in sets.items()]
    )
    actual = find_similar_set(sets_df, threshold, seekers_per_bucket).collect()
    expected_ids = {
        i
        for pair in combinations(sets, 2)
        if jaccard_similarity(*pair) >= threshold
        for i in pair
    }
    assert sorted(row.id for row in actual) == sorted(expected_ids)
    assert all(
        1 > row.similarity == float(jaccard_similarity(row.id, row.similar_id)) >= 0.8
        for row in actual
    )


def test_frequent_itemsets_respect_max_size(spark):
    rng = random.Random(7)
    baskets = [rng.sample(range(9), rng.randint(1, 6)) for _ in range(90)] + [
        list(range(30))
    ] * 10
    itemset_counts = Counter(
        itemset
        for basket in baskets
        for size in (1, 2, 3)
        for itemset in combinations(sorted(basket), size)
    )
    actual = frequent_itemsets(
        table(spark, [{"items": basket} for basket in baskets]), 3, Fraction(1, 10)
    ).collect()
    assert {tuple(row.itemset): (row.basket_count, row.support) for row in actual} == {
        itemset: (count, count / 100)
        for itemset, count in itemset_counts.items()
        if count >= 10
    }

"""Tests for ML models and approximate aggregations: holdout accuracy, error bounds, and data leakage."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from grantscope.functions.times import timestamp_literal
from grantscope.learning.anomalies import compute_anomaly_scores
from grantscope.learning.consolidation import (
    ConsolidationConfig,
    build_consolidation_plan,
    learn_policies,
    compute_service_needs,
)
from grantscope.learning.reuse import compute_reuse_scores
from grantscope.learning.service_usage import assign_peer_groups
from grantscope.learning.triage import compute_triage_scores
from grantscope.operators.findings import current_findings
from grantscope.operators.sketches import active_principals, heavy_hitter_callers
from grantscope.queries import AUDIT_TIME, audit, logs, models, permissions, sql
from grantscope.sources.tables import Tables
from tests.builders import (
    account,
    ago,
    arn,
    catalog,
    make_estate,
    event,
    make_dataframe,
    make_listing_page,
    policy,
    collect_sorted_rows,
)
from tests.compare import run_duckdb_query

GRANT = ["account_id", "entity_arn", "service_namespace"]


@pytest.fixture(params=["sample_folder", "awkward_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def run_reference_query(folder, query):
    return run_duckdb_query(folder, sql.expand(query)).to_pandas()


def area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_reuse_backtest_is_accurate_without_temporal_leakage(spark, sample_folder):
    scores = models.service_reuse_prediction(spark, sample_folder).toPandas()
    backtest = scores.dropna(subset="backtest_score").set_index(GRANT).sort_index()
    assert scores.reuse_score.between(0, 1).all()
    assert area_under_curve(backtest.backtest_score, backtest.used_after_b) > 0.72
    assert backtest.backtest_score.mean() == pytest.approx(
        backtest.used_after_b.mean(), abs=0.1
    )

    pre_cutoff_df = Tables(spark, sample_folder).activity_log.where(
        F.col("event_time") <= timestamp_literal(ago(days=90))
    )
    pre_cutoff_scores = (
        compute_reuse_scores(pre_cutoff_df, AUDIT_TIME)
        .toPandas()
        .set_index(GRANT)
        .sort_index()
    )
    pd.testing.assert_series_equal(
        pre_cutoff_scores.backtest_score, backtest.backtest_score, atol=1e-6, rtol=0
    )


def test_reuse_scores_respect_time_boundaries_with_sparse_history(spark):
    times = {
        "at_b": ago(days=90),
        "after_b": ago(days=90, microseconds=-1),
        "future": ago(microseconds=-1),
    }
    events = [event(time, service=name) for name, time in times.items()] + [
        event(ago(days=1), entity_arn=None)
    ]
    scores = compute_reuse_scores(
        make_dataframe(spark, "activity_log", events), AUDIT_TIME
    )
    assert collect_sorted_rows(
        scores, "service_namespace", "used_after_b", "backtest_score"
    ) == [
        ("after_b", True, None),
        ("at_b", False, 0.5),
    ]


def test_triage_ranks_holdout_findings_without_label_leakage(spark, sample_folder):
    scores = (
        models.finding_triage_model(spark, sample_folder)
        .toPandas()
        .set_index("finding_id")
        .sort_index()
    )
    labels = (
        run_reference_query(sample_folder, "SELECT * FROM current_findings")
        .set_index("finding_id")
        .review_label
    )
    holdout = scores[scores.data_split == "test"]
    assert len(scores) == len(labels) and scores.unintended_score.between(0, 1).all()
    assert (
        area_under_curve(
            holdout.unintended_score, labels[holdout.index] == "unintended"
        )
        > 0.8
    )

    tables = Tables(spark, sample_folder)
    label = F.col("review_label")
    flipped_label = F.when(label == "intended", "unintended").when(
        label == "unintended", "intended"
    )
    flipped_df = current_findings(tables.analyzer_findings).withColumn(
        "review_label",
        F.when(
            F.col("updated_at") < timestamp_literal(models.TRIAGE_HOLDOUT_FROM), label
        ).otherwise(flipped_label),
    )
    retrained_scores = compute_triage_scores(
        flipped_df, tables.accounts, models.TRIAGE_HOLDOUT_FROM
    ).toPandas()
    pd.testing.assert_frame_equal(
        retrained_scores.set_index("finding_id").sort_index(), scores
    )


def test_triage_scores_findings_with_null_fields(spark, awkward_folder):
    assert (
        models.finding_triage_model(spark, awkward_folder)
        .toPandas()
        .unintended_score.between(0, 1)
        .all()
    )


def test_peer_groups_are_compact_with_exact_centroid_distances(spark, folder):
    actual = (
        models.peer_groups(spark, folder).toPandas().set_index(GRANT[:2]).sort_index()
    )
    accessed = run_reference_query(
        folder, "FROM classified_access WHERE status <> 'NEVER_ACCESSED'"
    )
    accessed = accessed[accessed.service_namespace != "unknown"]
    vectors = pd.crosstab(
        [accessed.account_id, accessed.entity_arn], accessed.service_namespace
    ).clip(upper=1)
    centroids = vectors.groupby(actual.peer_group).mean()
    sq_distances = ((vectors.to_numpy()[:, None, :] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[
        np.arange(len(actual)), centroids.index.get_indexer(actual.peer_group)
    ]

    assert actual.index.equals(vectors.index) and actual.peer_group.between(0, 11).all()
    assert (
        actual.group_size == actual.groupby("peer_group").distance.transform("size")
    ).all()
    assert actual.distance.to_numpy() == pytest.approx(assigned_sq_distances, abs=1e-9)
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-9).mean() >= 0.95
    assert actual.distance.sum() < 0.8 * ((vectors - vectors.mean()) ** 2).sum().sum()


@pytest.mark.parametrize("principals", [0, 3])
def test_peer_groups_handle_empty_input_and_identical_principals(spark, principals):
    granted_df = spark.range(principals).selectExpr(
        "'a' AS account_id",
        "string(id) AS entity_arn",
        "'s3' AS service_namespace",
        "now() AS last_authenticated",
    )
    assert (
        collect_sorted_rows(
            assign_peer_groups(granted_df), "peer_group", "group_size", "distance"
        )
        == [(0, 3, 0.0)] * principals
    )


def test_peer_group_features_include_rare_services_at_high_cardinality(spark):
    common_df = spark.range(140_000).selectExpr(
        "string(id % 2) AS entity_arn", "string(id div 2) AS service_namespace"
    )
    rare_df = spark.range(100).selectExpr("string(2 + id % 2)", "'rare' || id")
    granted_df = common_df.union(rare_df).selectExpr(
        "*", "'a' AS account_id", "now() AS last_authenticated"
    )
    assert collect_sorted_rows(
        assign_peer_groups(granted_df, groups=3), "group_size", "distance"
    ) == [(1, 0), (1, 0), (2, 0), (2, 0)]


def test_anomaly_detection_flags_baseline_deviation_but_not_consistently_varied_activity(
    spark,
):
    rng = random.Random(1)
    baseline_events = [
        event(ago(days=day), "user/steady", source_ip=f"192.0.2.{day}")
        for day in range(1, 40)
    ]
    outlier = event(
        ago(days=20, hours=5),
        "user/steady",
        "kms",
        event_region="far-1",
        source_ip="2001:db8:1::1",
    )
    varied_events = [
        event(
            ago(days=day) + timedelta(hours=rng.randrange(17)),
            "user/varied",
            f"service{day}",
            event_region=f"region-{rng.randrange(20)}",
            source_ip=f"10.{day}.0.1",
        )
        for day in range(1, 40)
    ]
    edge_cases = [event(ago(days=1), "user/new"), event(ago(days=1), entity_arn=None)]
    scores = compute_anomaly_scores(
        make_dataframe(
            spark,
            "activity_log",
            [*baseline_events, outlier, outlier, *varied_events, *edge_cases],
        )
    ).toPandas()

    assert len(scores) == 39 + 39 + 1 and scores.anomaly_score.notna().all()
    (flagged,) = scores[scores.is_anomalous].itertuples()
    assert (flagged.entity_arn, flagged.event_date) == (
        arn("user/steady"),
        outlier["event_time"].date(),
    )
    assert (flagged.rarest_service, flagged.rarest_hours, flagged.rarest_network) == (
        "kms",
        "00:00",
        "2001:db8:1:*",
    )
    assert flagged.anomaly_score == pytest.approx(4 * np.log2(39))


def make_needs_df(spark, needs):
    rows = [
        {"account_id": "a", "entity_arn": n, "used": used, "held": granted}
        for n, (used, granted) in enumerate(needs)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows)).withColumn(
        "ungranted", F.slice("used", 1, 0)
    )


def test_learn_policies_finds_best_policy_among_thousands_of_larger_candidates(spark):
    unique_service_sets = [
        ["common", *(f"{principal_idx}-{service_idx}" for service_idx in range(9))]
        for principal_idx in range(2500)
    ]
    needs = [
        (services, services)
        for services in [*unique_service_sets, ["x", "y"], ["x", "y"]]
    ]
    assert learn_policies(make_needs_df(spark, needs), ConsolidationConfig()) == [
        ["common"],
        ["x", "y"],
    ]


def test_consolidation_reports_ungranted_services_without_granting_them(spark):
    estate = make_estate(
        spark,
        accounts=[account()],
        role_pages=[make_listing_page("role", "a", "b")],
        user_pages=[],
        service_catalog=catalog(s3=["Get"], kms=["Decrypt"]),
        policies=[policy(arn(f"role/{name}"), {"Action": "s3:*"}) for name in "ab"],
        activity_log=[
            event(ago(days=1), f"role/{name}", service)
            for name in "ab"
            for service in ("s3", "kms")
        ],
    )
    needs_df = compute_service_needs(
        estate.audited, estate.granted_services, estate.tables.activity_log, AUDIT_TIME
    )
    plan = collect_sorted_rows(
        build_consolidation_plan(needs_df),
        "shared_policies.services",
        "individual_services",
        "ungranted_services",
    )
    assert plan == [([["s3"]], [], ["kms"])] * 2


def test_consolidation_recovers_synthetic_job_profiles_without_widening_access(spark):
    rng = random.Random(2)
    profiles = [[f"{profile}{i}" for i in range(5)] for profile in "abc"]
    needs = [
        (sorted(rng.sample(profile, rng.randint(4, 5))), [*profile, "idle"])
        for profile in profiles * 30
    ]
    needs += [
        ([], profiles[0]),
        (["rare"], ["rare"]),
        (profiles[0][:4], profiles[0][:4]),
    ]
    plan = build_consolidation_plan(
        make_needs_df(spark, needs), ConsolidationConfig(max_policies=3)
    )
    *typical_rows, idle_row, rare_row, partial_grant_row = plan.orderBy(
        "entity_arn"
    ).collect()

    assert [
        [policy.services for policy in row.shared_policies] for row in typical_rows
    ] == [[profile] for profile in profiles * 30]
    assert all(
        row.individual_services == [] and row.revoked_count == 1 for row in typical_rows
    )
    assert (idle_row.shared_policies, idle_row.revoked_count) == ([], 5)
    assert (rare_row.shared_policies, rare_row.individual_services) == ([], ["rare"])
    assert (
        partial_grant_row.shared_policies,
        partial_grant_row.individual_services,
    ) == ([], profiles[0][:4])


def test_consolidation_covers_used_services_within_policy_and_excess_limits(
    spark, sample_folder
):
    plan = models.role_consolidation_plan(spark, sample_folder).collect()
    for row in plan:
        shared_services = {
            service for policy in row.shared_policies for service in policy.services
        }
        assert shared_services | set(row.individual_services) == set(
            row.used_services
        ) | set(row.excess_services)
    used_count, individual_count, excess_count = (
        sum(len(row[f"{kind}_services"]) for row in plan)
        for kind in ("used", "individual", "excess")
    )
    assert (
        len({policy.policy_no for row in plan for policy in row.shared_policies})
        <= ConsolidationConfig.max_policies
    )
    assert individual_count < 0.3 * used_count and excess_count < 0.2 * used_count


def test_near_duplicates_match_brute_force_comparison(spark, sample_folder):
    variants = run_reference_query(
        sample_folder,
        """SELECT min(policy_id) AS id, count(*) AS policies, actions FROM (
               SELECT policy_id, list_sort(list(DISTINCT lower(pattern))) AS actions
               FROM matched_actions WHERE effect = 'Allow' GROUP BY policy_id) GROUP BY actions""",
    ).set_index("id")
    action_sets = variants.actions.map(set).to_dict()

    def jaccard_similarity(left, right):
        return len(action_sets[left] & action_sets[right]) / len(
            action_sets[left] | action_sets[right]
        )

    actual = permissions.near_duplicate_policies(spark, sample_folder).collect()
    expected_ids = [
        left
        for left in action_sets
        if any(
            left != right and jaccard_similarity(left, right) >= 0.8
            for right in action_sets
        )
    ]
    assert sorted(row.variant_id for row in actual) == sorted(expected_ids)
    for row in actual:
        assert (
            row.similarity
            == jaccard_similarity(row.variant_id, row.similar_variant_id)
            >= 0.8
        )
        assert row.policy_count == variants.policies[row.variant_id]


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    key_cols = ["service_namespace", "period_name"]
    estimated = (
        logs.approx_active_principals(spark, folder)
        .toPandas()
        .set_index(key_cols)
        .sort_index()
    )
    exact = run_reference_query(
        folder,
        """SELECT service_namespace, coalesce(period, 'ALL') AS period_name,
                  count(DISTINCT entity_arn) AS callers, count(DISTINCT source_ip) AS addresses
           FROM (SELECT *, strftime(timezone('UTC', event_time), '%Y-%m') AS period FROM activity_log)
           GROUP BY service_namespace, ROLLUP (period)""",
    )
    exact = exact.set_index(key_cols).sort_index()
    assert estimated.index.equals(exact.index)
    assert estimated.to_numpy() == pytest.approx(exact.to_numpy(), rel=0.05)


def test_approx_distinct_counts_are_independent_of_row_order_and_duplicates(spark):
    activity_df = spark.range(30_000).selectExpr(
        "'s3' AS service_namespace",
        "timestamp_seconds(0) AS event_time",
        "string(id) AS entity_arn",
        "string(NULL) AS source_ip",
    )
    estimates = collect_sorted_rows(
        active_principals(activity_df.coalesce(1)), "callers", "addresses"
    )
    assert estimates == collect_sorted_rows(
        active_principals(activity_df.union(activity_df).repartition(3)),
        "callers",
        "addresses",
    )
    assert estimates == [(pytest.approx(30_000, rel=0.05), 0)] * 2


def test_approx_quantile_rank_error_is_within_one_percent(spark, folder):
    ages = run_reference_query(
        folder, "FROM classified_access WHERE days_since_access IS NOT NULL"
    )
    ages_by_service = dict(list(ages.groupby("service_namespace").days_since_access))
    actual = audit.approx_access_age_quantiles(spark, folder).collect()
    assert {row.service_namespace: row.accessed_count for row in actual} == {
        k: len(v) for k, v in ages_by_service.items()
    }
    for row in actual:
        values = ages_by_service[row.service_namespace]
        for quantile, estimate in (
            (0.5, row.p50_days),
            (0.9, row.p90_days),
            (0.99, row.p99_days),
        ):
            assert (values == estimate).any()
            assert (
                (values < estimate).mean() - 0.01
                <= quantile
                <= (values <= estimate).mean() + 0.01
            )


def test_heavy_hitters_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    activity_df = spark.range(200_000, numPartitions=8).selectExpr(
        "'s3' AS service_namespace",
        """CASE WHEN id % 1000 < 50 THEN 'five percent' WHEN id % 1000 < 89 THEN 'under four'
                WHEN id % 1000 < 400 THEN '' ELSE string(id) END AS entity_arn""",
    )
    actual = {
        row.entity_arn: row.caller_rows
        for row in heavy_hitter_callers(activity_df).collect()
    }
    assert actual == pytest.approx({"five percent": 10_000, "": 62_200}, abs=2000)

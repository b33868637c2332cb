"""Tests for physical plan properties that determine whether a query scales."""

import re

import pytest
from pyspark.sql import functions as F

from grantscope.primitives.joins import join_skewed, bloom_prefilter
from grantscope.queries import audit, configuration, logs, permissions


def capture_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "query",
    [
        audit.audit_rollup,
        audit.threshold_sensitivity,
        permissions.unused_actions,
        permissions.risky_policy_statements,
        configuration.config_change_attribution,
        configuration.config_drift,
        logs.trail_silences,
    ],
)
def test_plan_avoids_cross_joins_python_udfs_and_single_partition_shuffles(
    spark, sample_folder, capsys, query
):
    plan = capture_plan(query(spark, sample_folder), capsys)
    assert not re.search("Cartesian|NestedLoop|EvalPython|SinglePartition", plan)


def test_log_scan_uses_predicate_pushdown_and_column_pruning(
    spark, sample_folder, capsys
):
    plan = capture_plan(permissions.last_activity(spark, sample_folder), capsys)
    assert "LessThanOrEqual(event_time" in plan
    assert (
        "struct<event_time:timestamp,account_id:string,entity_arn:string,service_namespace:string>"
        in plan
    )


def test_audit_applies_rank_limit_before_shuffle_and_broadcasts_only_accounts(
    spark, sample_folder, capsys
):
    plan = capture_plan(audit.top_unused_entities(spark, sample_folder), capsys)
    assert "row_number(), 10, Partial" in plan
    assert len(re.findall(r"\) BroadcastExchange", plan)) == 1


def test_audit_scans_access_reports_once(spark, sample_folder, capsys):
    assert (
        capture_plan(audit.classified_access(spark, sample_folder), capsys).count(
            "access_reports.parquet"
        )
        == 1
    )


def test_bloom_prefilter_filters_before_shuffle_with_auto_broadcast_disabled(
    spark, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    candidates_df = bloom_prefilter(
        session.range(500_000), session.range(499_000, 550_000), ["id"], 51_000
    )
    assert not re.search(
        r"hashpartitioning\((id|pmod)|SortMergeJoin",
        capture_plan(candidates_df, capsys),
    )
    candidate_ids = {row.id for row in candidates_df.collect()}
    assert candidate_ids >= set(range(499_000, 500_000)) and len(candidate_ids) < 2000


def test_policy_text_is_parsed_once(spark, sample_folder, capsys):
    assert (
        capture_plan(permissions.granted_actions(spark, sample_folder), capsys).count(
            "parseJson"
        )
        == 1
    )


def test_skew_join_splits_hot_key_between_two_aggregations(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    skewed_df = session.range(200_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS id", "if(id % 3 > 0, 0, id) AS key"
    )
    joined_df = (
        join_skewed(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.max("id"), F.max("count"))
    )
    joined_df.collect()
    assert "skew=true" in capture_plan(joined_df, capsys)

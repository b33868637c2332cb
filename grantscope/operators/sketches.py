"""Approximate statistics using fixed-size, mergeable sketches to avoid shuffling raw rows."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.functions.times import utc_month

AGE_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}


def active_principals(activity: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct callers and source IPs per service and month, with an ``ALL`` rollup across months.

    HyperLogLog with 14 bits has a standard error under 1%. The monthly sketches are merged for the
    total, so the log is scanned once.
    """
    metric_cols = {"callers": "entity_arn", "addresses": "source_ip"}

    def build_sketch(column: str) -> Column:
        # Hash the values first because the sketch would skip empty strings.
        return F.hll_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), precision_bits
        )

    def estimate_cardinality(name: str) -> Column:
        # An unmerged sketch's estimate depends on insertion order; a self-union removes that dependency.
        return F.hll_sketch_estimate(
            F.hll_union(F.hll_union_agg(name), F.hll_union_agg(name))
        )

    return (
        activity.groupBy("service_namespace", utc_month("event_time").alias("month"))
        .agg(
            *(build_sketch(column).alias(name) for name, column in metric_cols.items())
        )
        .withColumn("period_name", F.explode(F.array("month", F.lit("ALL"))))
        .groupBy("service_namespace", "period_name")
        .agg(*(estimate_cardinality(name).alias(name) for name in metric_cols))
    )


def access_age_quantiles(grants: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate quantiles of days since last access per service, with a rank error of ``1 / accuracy``."""
    quantiles = F.percentile_approx(
        "days_since_access", list(AGE_QUANTILES.values()), accuracy
    )
    return (
        grants.where("last_authenticated IS NOT NULL")
        .groupBy("service_namespace")
        .agg(
            F.count("*").alias("accessed_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(AGE_QUANTILES)),
        )
    )


def heavy_hitter_callers(
    activity: DataFrame, min_share: float = 0.05, tolerance: float = 0.01
) -> DataFrame:
    """Find callers with at least ``min_share`` of a service's log rows, excluding any below ``min_share - tolerance``.

    The frequent-items sketch is sized to keep its count error below half the tolerance.
    """
    threshold = min_share - tolerance / 2
    top_k = math.ceil(1 / (min_share - tolerance))
    max_items_tracked = math.ceil(10 / tolerance)
    return (
        activity.where("entity_arn IS NOT NULL")
        .groupBy("service_namespace")
        .agg(
            F.count("*").alias("service_rows"),
            F.expr(f"approx_top_k(entity_arn, {top_k}, {max_items_tracked})").alias(
                "top"
            ),
        )
        .select("service_namespace", "service_rows", F.inline("top"))
        .where(F.col("count") >= threshold * F.col("service_rows"))
        .selectExpr(
            "service_namespace",
            "item AS entity_arn",
            "service_rows",
            "count AS caller_rows",
        )
    )

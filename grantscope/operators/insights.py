"""Additional analyses of an audit's classified permissions.

``grants`` has one row per principal and service. ``classified`` also has a row for each principal
without services. Both include the principal's inventory columns and its account's settings.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantscope.functions.times import DAY, subtract_days, add_micros, elapsed_units
from grantscope.operators.access import (
    GRANT_KEY,
    USED,
    access_status,
    has_status,
    status_counts,
)
from grantscope.operators.inventory import PRINCIPAL_KEY, ROLE, USER
from grantscope.primitives.joins import join_skewed, union_by_name, total
from grantscope.primitives.planning import large

THRESHOLDS_TO_COMPARE = (30, 60, 90, 180, 365)


def unused_by_service(grants: DataFrame) -> DataFrame:
    """Return grant counts and the share of unused grants for each service."""
    return (
        grants.groupBy("service_namespace", "account_id")
        .agg(
            F.count("*").alias("granted"),
            *status_counts(),
            F.max("last_authenticated").alias("latest"),
        )
        .groupBy("service_namespace")
        .agg(
            *map(total, ("granted", "used", "unused", "never_accessed")),
            F.expr("sum(unused + never_accessed) / sum(granted)").alias("unused_share"),
            F.expr("count_if(used < granted)").alias("affected_accounts"),
            F.max("latest").alias("last_authenticated"),
        )
    )


def audit_rollup(classified: DataFrame) -> DataFrame:
    """Aggregate totals by environment and entity type, by each alone, and overall; ``ALL`` marks a subtotal."""
    is_unused = ~has_status(USED)
    dimensions = ["environment", "entity_type"]
    count_columns = [
        "principal_count",
        "granted",
        "unused_permissions",
        "principals_with_unused",
    ]
    principals = classified.groupBy(*PRINCIPAL_KEY, *dimensions).agg(
        F.lit(1).alias("principal_count"),
        F.count("status").alias("granted"),
        F.count_if(is_unused).alias("unused_permissions"),
        F.least(F.count_if(is_unused), F.lit(1)).alias("principals_with_unused"),
        F.collect_set(F.when(is_unused, F.col("service_namespace"))).alias(
            "idle_services"
        ),
    )
    # Pre-aggregate accounts and services on separate rows for the distinct counts, so the cube expands few rows.
    is_principal_row = F.isnull("service")
    pre_aggregated = (
        principals.withColumn(
            "service",
            F.explode(F.array_append("idle_services", F.lit(None).cast("string"))),
        )
        .groupBy(
            *dimensions,
            "service",
            F.when(is_principal_row, F.col("account_id")).alias("account"),
        )
        .agg(
            *(
                F.sum(F.when(is_principal_row, F.col(name))).alias(name)
                for name in count_columns
            )
        )
    )
    rollup_level = F.lit(["environment_type", "environment", "type", "total"])[
        F.grouping_id().cast("int")
    ]
    return (
        pre_aggregated.cube(*dimensions)
        .agg(
            rollup_level.alias("rollup_level"),
            F.count_distinct("account").alias("account_count"),
            *map(total, count_columns),
            F.count_distinct("service").alias("distinct_unused_services"),
        )
        .fillna("ALL", dimensions)
        .select(
            "rollup_level",
            *dimensions,
            "account_count",
            *count_columns,
            "distinct_unused_services",
        )
    )


def threshold_sensitivity(
    grants: DataFrame,
    accounts: DataFrame,
    as_of: datetime,
    thresholds: Sequence[int] = THRESHOLDS_TO_COMPARE,
) -> DataFrame:
    """Compute unused permission totals per account and threshold in a single pass over the grants."""
    threshold_counts = [
        F.struct(
            F.lit(days).alias("threshold_days"),
            F.count_if(access_status("last_authenticated", as_of, days) != USED).alias(
                "unused"
            ),
        )
        for days in thresholds
    ]
    unused_per_principal = (
        grants.groupBy(*PRINCIPAL_KEY, "entity_type")
        .agg(F.array(*threshold_counts).alias("outcomes"))
        .select("account_id", "entity_type", F.inline("outcomes"))
        .where("unused > 0")
    )
    account_thresholds = accounts.select(
        "account_id", F.explode(F.lit(list(thresholds))).alias("threshold_days")
    )
    return (
        union_by_name([unused_per_principal, account_thresholds])
        .groupBy("account_id", "threshold_days")
        .agg(
            F.count_if(F.col("entity_type") == ROLE).alias(
                "roles_with_unused_permissions"
            ),
            F.count_if(F.col("entity_type") == USER).alias(
                "users_with_unused_permissions"
            ),
            F.zeroifnull(F.sum("unused")).alias("total_unused_service_permissions"),
        )
    )


def _is_past_grace_period(as_of: datetime) -> Column:
    """Return whether a principal is older than its threshold or has no known creation date."""
    return F.isnull("create_date") | (
        F.col("create_date") < subtract_days(as_of, F.col("threshold_days"))
    )


def dormant_principals(grants: DataFrame, as_of: datetime) -> DataFrame:
    """Return principals that are past their grace period and use none of their permissions."""
    return (
        grants.where(_is_past_grace_period(as_of))
        .groupBy(*PRINCIPAL_KEY, "entity_name", "entity_type")
        .agg(
            F.count("*").alias("total_services_granted"),
            F.max("last_authenticated").alias("last_authenticated"),
            F.bool_or(has_status(USED)).alias("active"),
        )
        .where("NOT active")
        .drop("active")
        .withColumn("idle_days", elapsed_units("last_authenticated", as_of, DAY))
    )


def grants_turning_unused(
    grants: DataFrame, as_of: datetime, horizon_days: int = 7
) -> DataFrame:
    """Return used grants that will become unused within ``horizon_days``, flagging principals left dormant."""
    becomes_unused = F.col("used_until") < add_micros(as_of, horizon_days * DAY)
    return (
        grants.where(has_status(USED))
        .withColumn(
            "used_until",
            add_micros("last_authenticated", F.col("threshold_days") * DAY),
        )
        .select(
            *PRINCIPAL_KEY,
            "service_pos",
            "service_namespace",
            "last_authenticated",
            "used_until",
        )
        .withColumn(
            "becomes_dormant",
            F.bool_and(becomes_unused).over(Window.partitionBy(*PRINCIPAL_KEY)),
        )
        .where(becomes_unused)
    )


def access_changes(
    grants: DataFrame, jobs: DataFrame, baseline: DataFrame
) -> DataFrame:
    """Return grants added, removed or changed in status since each account's ``baseline`` report.

    Principals whose job failed in this run are excluded, as their grants are unknown rather than removed.
    """
    snapshots = [
        baseline.selectExpr(*GRANT_KEY, "status AS old_status").dropna(),
        grants.selectExpr(*GRANT_KEY, "status AS new_status"),
    ]
    # Deduplicate services by keeping the most active status, which is also the lexicographic maximum.
    changes = (
        union_by_name(snapshots)
        .groupBy(*GRANT_KEY)
        .agg(
            F.max("old_status").alias("old_status"),
            F.max("new_status").alias("new_status"),
        )
        .where(~F.equal_null("old_status", "new_status"))
        .join(large(jobs.where("error IS NOT NULL")), list(PRINCIPAL_KEY), "left_anti")
    )
    baseline_times = baseline.groupBy("account_id").agg(
        F.max("generated_at").alias("baseline_at")
    )
    change_kind = (
        F.when(F.isnull("old_status"), "ADDED")
        .when(F.isnull("new_status"), "REMOVED")
        .otherwise("CHANGED")
    )
    return join_skewed(changes, baseline_times, ["account_id"]).select(
        *GRANT_KEY,
        "baseline_at",
        "old_status",
        "new_status",
        change_kind.alias("change_kind"),
    )


def _join_report_and_log_usage(
    grants: DataFrame, log_usage: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each distinct grant with its last-used time and usage flag from both the report and the log."""
    in_report, in_log = (
        access_status(column, as_of, F.col("threshold_days")) == USED
        for column in ("reported_at", "logged_at")
    )
    return (
        grants.groupBy(*GRANT_KEY, "threshold_days")
        .agg(F.max("last_authenticated").alias("reported_at"))
        .join(
            large(log_usage.withColumnRenamed("last_event_time", "logged_at")),
            list(GRANT_KEY),
            "left",
        )
        .withColumns({"in_report": in_report, "in_log": in_log})
    )


def report_log_reconciliation(
    grants: DataFrame, log_usage: DataFrame, as_of: datetime
) -> DataFrame:
    """Return grants shown as used in either the provider's report or the activity log, but not both."""
    verdict = F.when(F.col("in_log"), "USED_IN_LOG_ONLY").otherwise(
        "USED_IN_REPORT_ONLY"
    )
    mismatches = _join_report_and_log_usage(grants, log_usage, as_of).where(
        "in_report != in_log"
    )
    return mismatches.select(
        *GRANT_KEY, "reported_at", "logged_at", verdict.alias("verdict")
    )


def revocation_candidates(
    grants: DataFrame, log_usage: DataFrame, log_gaps: DataFrame, as_of: datetime
) -> DataFrame:
    """Return grants unused in both the provider's report and the log, for principals past their grace period.

    ``silent_hours`` is the total duration of the account's ``log_gaps``, when usage may have gone unlogged.
    """
    unused = _join_report_and_log_usage(
        grants.where(_is_past_grace_period(as_of)), log_usage, as_of
    ).where("NOT (in_report OR in_log)")
    gap_hours = log_gaps.groupBy("account_id").agg(total("silent_hours"))
    return join_skewed(unused, gap_hours, ["account_id"], "left").select(
        *GRANT_KEY,
        "reported_at",
        "logged_at",
        F.zeroifnull("silent_hours").alias("silent_hours"),
    )

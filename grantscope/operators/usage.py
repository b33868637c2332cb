"""Log-based audit: compare the permissions that policies grant with the calls actually made.

``audited`` holds the audited principals with their account's ``threshold_days``. To avoid skew, the
log is always aggregated by caller and service, or action, before any join, so even a caller that
makes a third of all calls shuffles only one row per task.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantscope.functions.times import timestamp_literal
from grantscope.operators.access import GRANT_KEY, USED, access_status, status_counts
from grantscope.operators.accounts import DEFAULT_THRESHOLD_DAYS
from grantscope.operators.inventory import PRINCIPAL_KEY
from grantscope.primitives.joins import union_by_name, total
from grantscope.primitives.planning import large


def calls_until(activity: DataFrame, as_of: datetime | None) -> DataFrame:
    """Filter to calls with a known caller, up to and including ``as_of`` if given."""
    calls = activity.where("entity_arn IS NOT NULL")
    return (
        calls
        if as_of is None
        else calls.where(F.col("event_time") <= timestamp_literal(as_of))
    )


def last_activity(
    activity: DataFrame, as_of: datetime | None = None, per: Sequence[str] = GRANT_KEY
) -> DataFrame:
    """Return ``last_event_time`` per caller and service by default, including failed calls. Supports streaming."""
    return (
        calls_until(activity, as_of)
        .groupBy(*per)
        .agg(F.max("event_time").alias("last_event_time"))
    )


def join_principal_grants(audited: DataFrame, grants: DataFrame) -> DataFrame:
    """Join audited principals to the grants they own."""
    return audited.join(large(rekey_by_principal(grants)), list(PRINCIPAL_KEY))


def rekey_by_principal(grants: DataFrame) -> DataFrame:
    """Rename ``owner_arn`` to ``entity_arn`` to match the principal join key."""
    return grants.withColumnRenamed("owner_arn", "entity_arn")


def service_last_accessed(grants: DataFrame, last_uses: DataFrame) -> DataFrame:
    """Build rows in the provider's last-accessed schema from granted services and logged usage.

    A null timestamp means only that the supplied logs contain no call. Services are numbered in namespace order.
    """
    uses_by_principal = (
        last_uses.where("service_namespace IS NOT NULL")
        .groupBy(*PRINCIPAL_KEY)
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(service_namespace, last_event_time))) AS last_uses"
            )
        )
    )
    last_use = F.try_element_at("last_uses", "service_namespace")
    position = (
        F.row_number().over(
            Window.partitionBy(*PRINCIPAL_KEY).orderBy("service_namespace")
        )
        - 1
    )
    return (
        rekey_by_principal(grants)
        .join(large(uses_by_principal), list(PRINCIPAL_KEY), "left")
        .select(
            *GRANT_KEY,
            "service_name",
            last_use.alias("last_authenticated"),
            position.alias("service_pos"),
            last_use.isNotNull().cast("long").alias("total_authenticated_entities"),
        )
    )


def with_last_use(
    grants: DataFrame,
    last_uses: DataFrame,
    as_of: datetime,
    threshold_days: int = DEFAULT_THRESHOLD_DAYS,
) -> DataFrame:
    """Add ``last_event_time`` and ``status`` to rows keyed by principal and service."""
    status = access_status("last_event_time", as_of, threshold_days)
    return grants.join(large(last_uses), list(GRANT_KEY), "left").withColumn(
        "status", status
    )


def cleared_permissions(
    grants: DataFrame, last_uses: DataFrame, as_of: datetime
) -> DataFrame:
    """Count, per account, the ``grants`` whose only usage within the threshold is from ingested (``gained``) events."""
    return (
        grants.join(large(last_uses), list(GRANT_KEY))
        .where(access_status("last_event_time", as_of, F.col("threshold_days")) == USED)
        .groupBy(*GRANT_KEY)
        .agg(F.bool_and("gained").alias("cleared"))
        .groupBy("account_id")
        .agg(F.count_if("cleared").alias("cleared_permissions"))
    )


def audit_history(
    grants: DataFrame,
    activity: DataFrame,
    accounts: DataFrame,
    run_times: Sequence[datetime],
) -> DataFrame:
    """Compute each account's status counts at each of ``run_times`` in a single pass over the log.

    ``grants`` holds the services currently granted to the audited principals. Only the last call between
    two runs can affect a result, so each grant's history is reduced to one timestamp per run before the join.
    """
    run_literals = [timestamp_literal(run_time) for run_time in sorted(set(run_times))]
    next_run = F.coalesce(
        *(
            F.when(F.col("event_time") <= run, index)
            for index, run in enumerate(run_literals)
        )
    )
    usage_history = (
        last_activity(
            activity.withColumn("next_run", next_run),
            max(run_times),
            per=[*GRANT_KEY, "next_run"],
        )
        .groupBy(*GRANT_KEY)
        .agg(F.collect_list("last_event_time").alias("uses"))
    )
    run_time = F.explode(F.array(*run_literals)).alias("run_time")
    principal_counts = (
        grants.join(large(usage_history), list(GRANT_KEY), "left")
        .repartition(*PRINCIPAL_KEY)
        .select("*", run_time)
        .where("create_date IS NULL OR create_date <= run_time")
        .withColumn(
            "last_use", F.expr("array_max(filter(uses, time -> time <= run_time))")
        )
        .withColumn(
            "status", access_status("last_use", "run_time", F.col("threshold_days"))
        )
        .groupBy(*PRINCIPAL_KEY, "run_time")
        .agg(*status_counts())
    )
    return (
        union_by_name([principal_counts, accounts.select("account_id", run_time)])
        .groupBy("account_id", "run_time")
        .agg(
            *map(total, ("used", "unused", "never_accessed")),
            F.expr("count_if(unused + never_accessed > 0) AS principals_with_unused"),
        )
    )


def activity_without_grant(
    activity: DataFrame,
    audited: DataFrame,
    known_grants: DataFrame,
    statements: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Summarize successful calls by audited principals to services outside their ``known_grants``.

    ``has_unsupported_policy`` flags principals with an unsupported statement that may explain the calls.
    """
    unsupported_flags = (
        rekey_by_principal(statements.where("policy_kind = 'identity' AND unsupported"))
        .select(*PRINCIPAL_KEY, F.lit(True).alias("has_unsupported_policy"))
        .distinct()
    )
    return (
        calls_until(activity, as_of)
        .where("error_code IS NULL")
        .groupBy(*GRANT_KEY)
        .agg(
            F.count_distinct("event_id").alias("calls"),
            F.min("event_time").alias("first_call"),
            F.max("event_time").alias("last_call"),
        )
        .join(large(known_grants), list(GRANT_KEY), "left_anti")
        .join(large(audited), list(PRINCIPAL_KEY), "left_semi")
        .join(large(unsupported_flags), list(PRINCIPAL_KEY), "left")
        .fillna(False, "has_unsupported_policy")
    )

"""Activity log analysis for accounts, access keys and sessions.

Events are deduplicated by ``event_id``, which is evenly distributed regardless of caller skew.
Deduplication always runs after filtering and column pruning to minimize the data shuffled.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.functions.arns import extract_account_id
from grantscope.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    subtract_days,
    elapsed_micros,
    timestamp_literal,
    time_bucket,
    utc_date,
    elapsed_units,
)
from grantscope.operators.access import access_status
from grantscope.operators.accounts import (
    account_settings,
    attach_account_settings,
    flag_registered,
)
from grantscope.operators.inventory import PRINCIPAL_KEY
from grantscope.operators.resource_settings import (
    ACCESS_KEY,
    account_security,
    with_settings,
)
from grantscope.primitives.graphs import find_chain_roots
from grantscope.primitives.joins import first_per_key, join_skewed
from grantscope.primitives.planning import large
from grantscope.primitives.timelines import as_of_join, find_long_gaps
from grantscope.workspace import checkpoint

ACCESS_DENIED = "AccessDenied"
BURST_WINDOW = 10 * MINUTE
LATE_ARRIVAL_THRESHOLD = HOUR


def distinct_events(activity: DataFrame, *columns: str) -> DataFrame:
    """Select ``event_id`` and the given columns, and drop duplicate rows."""
    return activity.select("event_id", *columns).distinct()


def cross_account_activity(activity: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate cross-account calls by recording account and caller account."""
    cross_account_calls = activity.withColumn(
        "caller_account", extract_account_id("entity_arn")
    ).where("caller_account != account_id")
    call_stats = (
        distinct_events(
            cross_account_calls,
            *PRINCIPAL_KEY,
            "caller_account",
            "resource_arn",
            "error_code",
            "event_time"
        )
        .groupBy("account_id", "caller_account")
        .agg(
            F.count("*").alias("calls"),
            F.count_if(F.col("error_code") == ACCESS_DENIED).alias("denied_calls"),
            F.count_distinct("entity_arn").alias("callers"),
            F.count_distinct("resource_arn").alias("resources"),
            F.min("event_time").alias("first_call"),
            F.max("event_time").alias("last_call"),
        )
    )
    flagged = flag_registered(
        call_stats, accounts, "caller_account", "caller_registered"
    )
    return flagged.select(
        *call_stats.columns[:2], "caller_registered", *call_stats.columns[2:]
    )


def trail_silences(
    activity: DataFrame, accounts: DataFrame, as_of: datetime, max_gap_days: int = 7
) -> DataFrame:
    """Find activity gaps longer than ``max_gap_days`` within each account's audit period."""
    start = subtract_days(as_of, F.col("threshold_days"))
    end = timestamp_literal(as_of)
    # The period spans a whole number of days, so only each day's first and last call are needed.
    daily_bounds = (
        activity.where(F.col("event_time") <= end)
        .groupBy("account_id", elapsed_units(as_of, "event_time", DAY))
        .agg(F.array(F.min("event_time"), F.max("event_time")).alias("times"))
        .select("account_id", F.explode("times").alias("at"))
    )
    observed = attach_account_settings(daily_bounds, accounts, "threshold_days").where(
        F.col("at").between(start, end)
    )
    period_bounds = account_settings(accounts).select(
        "account_id", F.explode(F.array(start, end)).alias("at")
    )
    return (
        find_long_gaps(observed, period_bounds, ["account_id"], max_gap_days * DAY)
        .where("gap_start IS NOT NULL")
        .select(
            "account_id",
            F.col("gap_start").alias("silent_from"),
            F.col("gap_end").alias("silent_until"),
            elapsed_units("gap_start", "gap_end", HOUR).alias("silent_hours"),
            F.col("still_open").alias("still_silent"),
        )
    )


def access_key_usage(
    current_items: DataFrame, activity: DataFrame, accounts: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each active access key's call count, last use and status, using calls recorded in any account."""
    key_events = activity.where(
        F.isnotnull("access_key_id") & (F.col("event_time") <= timestamp_literal(as_of))
    )
    usage = (
        distinct_events(key_events, "access_key_id", "event_time", "service_namespace")
        .groupBy(F.col("access_key_id").alias("key_id"))
        .agg(
            F.count("*").alias("calls"),
            F.max("event_time").alias("last_used_at"),
            F.max_by("service_namespace", F.struct("event_time", "event_id")).alias(
                "last_service"
            ),
        )
    )
    keys = (
        with_settings(current_items, ACCESS_KEY)
        .where("active")
        .selectExpr(*PRINCIPAL_KEY, "resource_id AS key_id")
    )
    return join_skewed(
        attach_account_settings(keys, accounts, "threshold_days"),
        usage,
        ["key_id"],
        "left",
    ).select(
        "account_id",
        "key_id",
        "entity_arn",
        F.zeroifnull("calls").alias("calls"),
        "last_used_at",
        "last_service",
        access_status("last_used_at", as_of, F.col("threshold_days")).alias("status"),
    )


def retired_key_activity(activity: DataFrame, items: DataFrame) -> DataFrame:
    """Return calls made with a key whose latest recorded state at call time was inactive or deleted."""
    retirement = (
        F.when(F.col("deleted"), "DELETED")
        .when(~F.col("active"), "INACTIVE")
        .alias("retirement")
    )
    key_states = checkpoint(
        with_settings(items, ACCESS_KEY).select(
            F.col("resource_id").alias("access_key_id"),
            F.struct(
                F.col("captured_at").alias("at"), "item_seq", "account_id", retirement
            ).alias("state"),
        )
    )
    # Prefilter to calls since each key's first retirement; only this small fraction of the log can match.
    retirements = key_states.where("state.retirement IS NOT NULL")
    first_retirements = retirements.groupBy("access_key_id").agg(
        F.min("state.at").alias("since")
    )
    calls = checkpoint(
        join_skewed(activity, first_retirements, ["access_key_id"])
        .where("event_time >= since")
        .withColumn("succeeded", F.isnull("error_code"))
        .transform(
            distinct_events,
            "account_id",
            "access_key_id",
            "entity_arn",
            "event_time",
            "succeeded",
        )
    )
    return (
        as_of_join(calls, key_states, ["access_key_id"], "event_time")
        .where("state.retirement IS NOT NULL")
        .selectExpr(
            *calls.columns,
            "state.retirement AS key_state",
            "state.at AS state_captured_at"
        )
    )


def root_activity(activity: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate root user calls per account, with counts by the MFA setting at call time."""
    root_events = activity.where(
        "endswith(entity_arn, ':root') AND endswith(entity_arn, ':' || account_id || ':root')"
    )
    calls = checkpoint(distinct_events(root_events, "account_id", "event_time"))
    mfa_states = account_security(items).selectExpr(
        "account_id",
        "struct(captured_at AS at, item_seq, if(deleted, NULL, root_mfa_enabled) AS mfa) AS state",
    )
    return (
        as_of_join(calls, mfa_states, ["account_id"], "event_time")
        .groupBy("account_id")
        .agg(
            F.count("*").alias("calls"),
            F.count_if(~F.col("state.mfa")).alias("calls_mfa_off"),
            F.count_if(F.isnull("state.mfa")).alias("calls_mfa_unknown"),
            F.count_distinct(utc_date("event_time")).alias("active_days"),
            F.max("event_time").alias("last_call"),
        )
    )


def issuing_calls(activity: DataFrame) -> DataFrame:
    """Return the first successful call that issued each temporary key."""
    issuing_events = activity.where("error_code IS NULL AND issued_key_id IS NOT NULL")
    return first_per_key(issuing_events, ["issued_key_id"], "event_time", "event_id")


def session_origins(activity: DataFrame) -> DataFrame:
    """Trace each temporary key through its chain of issuing calls to the original caller."""
    sessions = checkpoint(
        issuing_calls(activity).selectExpr(
            "issued_key_id AS node",
            "access_key_id AS parent",
            "entity_arn AS payload",
            "resource_arn",
        )
    )
    call_counts = (
        activity.where("access_key_id IS NOT NULL")
        .groupBy(F.col("access_key_id").alias("node"))
        .agg(F.count_distinct("event_id").alias("calls"))
    )
    return (
        sessions.select("node", "resource_arn")
        .join(find_chain_roots(sessions), "node")
        .join(large(call_counts), "node", "left")
        .selectExpr(
            "node AS issued_key_id",
            "resource_arn AS role_arn",
            "payload AS origin_arn",
            "parent AS origin_key_id",
            "hops",
            "coalesce(calls, 0) AS calls",
        )
    )


def daily_usage(
    events: DataFrame, late_after: int = LATE_ARRIVAL_THRESHOLD
) -> DataFrame:
    """Count total, failed and late-arriving calls per account, UTC date and service. Expects deduplicated events."""
    return events.groupBy(
        "account_id", utc_date("event_time").alias("event_date"), "service_namespace"
    ).agg(
        F.count("*").alias("calls"),
        F.count("error_code").alias("failed_calls"),
        F.count_if(elapsed_micros("event_time", "delivered_at") > late_after).alias(
            "late_calls"
        ),
    )


def delivery_lag(
    activity: DataFrame, late_after: int = LATE_ARRIVAL_THRESHOLD
) -> DataFrame:
    """Measure delivery lag per account and region, to show how long an audit should wait for late events."""
    lag = elapsed_micros("event_time", "delivered_at")
    return activity.groupBy("account_id", "event_region").agg(
        F.count_distinct(F.when(lag > late_after, F.col("event_id"))).alias(
            "late_calls"
        ),
        F.max(elapsed_units("event_time", "delivered_at", MINUTE)).alias(
            "longest_lag_minutes"
        ),
        F.max("delivered_at").alias("last_delivery"),
    )


def denied_calls(activity: DataFrame) -> DataFrame:
    """Return denied calls from known callers, each with the ``window_start`` of its ten-minute tumbling window."""
    window_start = F.timestamp_micros(
        time_bucket("event_time", BURST_WINDOW) * BURST_WINDOW
    )
    return activity.where(
        F.isnotnull("entity_arn") & (F.col("error_code") == ACCESS_DENIED)
    ).select(
        "event_id",
        "event_time",
        *PRINCIPAL_KEY,
        "service_namespace",
        window_start.alias("window_start")
    )


def denial_windows(denials: DataFrame) -> DataFrame:
    """Count calls and collect their ``services`` per caller and window. Expects deduplicated :func:`denied_calls`."""
    return denials.groupBy(*PRINCIPAL_KEY, "window_start").agg(
        F.count("*").alias("denied_calls"),
        F.collect_set("service_namespace").alias("services"),
    )


def denied_bursts(windows: DataFrame, min_calls: int = 10) -> DataFrame:
    """Return the :func:`denial_windows` with at least ``min_calls`` calls."""
    return windows.where(F.col("denied_calls") >= min_calls).selectExpr(
        *PRINCIPAL_KEY,
        "window_start",
        "denied_calls",
        "bigint(size(services)) AS service_count"
    )

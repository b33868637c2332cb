"""Streaming jobs that sessionize activity into time spans, which late events may extend or merge.

Spark's session windows require a watermark and would drop late events. Instead, each batch is
pre-aggregated into short spans, which are merged with the stored spans of the affected principals.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.functions.times import DAY, MINUTE, to_epoch_micros, elapsed_units
from grantscope.operators.access import GRANT_KEY
from grantscope.operators.accounts import attach_account_settings
from grantscope.operators.inventory import PRINCIPAL_KEY
from grantscope.primitives.joins import total
from grantscope.primitives.timelines import merge_spans, slice_spans, with_previous_end
from grantscope.sinks.upserts import UpsertTable
from grantscope.streaming.event_counts import store_events
from grantscope.streaming.job import StreamJob

_SESSION_SCHEMA = """
    account_id string, entity_arn string, span_start timestamp, span_end timestamp,
    calls bigint, failed_calls bigint, services array<string>
"""
_USAGE_PERIOD_SCHEMA = """
    account_id string, entity_arn string, service_namespace string, span_start timestamp,
    span_end timestamp, previous_end timestamp
"""


def stream_activity_sessions(
    activity: DataFrame, folder: str, gap: int = 30 * MINUTE
) -> StreamJob:
    """Sessionize each principal's activity; inactivity longer than ``gap`` starts a new session."""
    table = UpsertTable(
        activity.sparkSession,
        f"{folder}/sessions",
        _SESSION_SCHEMA,
        [*PRINCIPAL_KEY, "span_start"],
        PRINCIPAL_KEY,
    )

    def merge_sessions(spans: DataFrame) -> DataFrame:
        services = F.sort_array(
            F.array_distinct(F.flatten(F.collect_list("services")))
        ).alias("services")
        return merge_spans(
            spans, PRINCIPAL_KEY, gap, total("calls"), total("failed_calls"), services
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_events = store_events(batch, batch_id, f"{folder}/events")
        min_event_micros = new_events.agg(F.min(to_epoch_micros("event_time"))).first()[
            0
        ]
        if min_event_micros is None:
            return
        aggregations = [
            F.count("*").alias("calls"),
            F.count("error_code").alias("failed_calls"),
            F.collect_set("service_namespace").alias("services"),
        ]
        new_spans = slice_spans(
            new_events, PRINCIPAL_KEY, "event_time", gap, *aggregations
        )
        is_merge_candidate = F.col("span_end") >= F.timestamp_micros(
            F.lit(min_event_micros - gap)
        )
        table.merge(batch_id, new_spans, merge_sessions, affected=is_merge_candidate)

    def read_sessions() -> DataFrame:
        return table.read().selectExpr(
            *PRINCIPAL_KEY,
            "span_start AS session_start",
            "span_end AS session_end",
            "calls",
            "failed_calls",
            "bigint(size(services)) AS service_count",
        )

    events = activity.where("entity_arn IS NOT NULL").select(
        "event_id", "event_time", *GRANT_KEY, "error_code"
    )
    return StreamJob(folder, events, process_batch, read_sessions)


def stream_dormant_reactivation(
    activity: DataFrame, accounts: DataFrame, folder: str
) -> StreamJob:
    """Maintain an alert for each use of a service after inactivity exceeding the account's threshold.

    The table stores each principal's usage periods; every period with a predecessor is an alert. A late
    event within a gap either shortens it or merges the two periods, which retracts the alert. No counts
    are computed, so duplicates are harmless and events need not be stored for deduplication.
    """
    key_cols = [*GRANT_KEY, "span_start"]
    table = UpsertTable(
        activity.sparkSession,
        f"{folder}/periods_of_use",
        _USAGE_PERIOD_SCHEMA,
        key_cols,
        GRANT_KEY,
    )
    gap = F.greatest("threshold_days", F.lit(0)) * DAY

    def merge_periods(spans: DataFrame) -> DataFrame:
        periods = merge_spans(
            attach_account_settings(spans, accounts, "threshold_days"), GRANT_KEY, gap
        )
        return with_previous_end(periods, GRANT_KEY)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        events = attach_account_settings(batch, accounts, "threshold_days")
        table.merge(
            batch_id, slice_spans(events, GRANT_KEY, "event_time", gap), merge_periods
        )

    def read_alerts() -> DataFrame:
        return (
            table.read()
            .where("previous_end IS NOT NULL")
            .select(
                *GRANT_KEY,
                F.col("span_start").alias("reactivated_at"),
                F.col("previous_end").alias("previous_use_at"),
                elapsed_units("previous_end", "span_start", DAY).alias("idle_days"),
            )
        )

    return StreamJob(
        folder,
        activity.where("entity_arn IS NOT NULL").select(*GRANT_KEY, "event_time"),
        process_batch,
        read_alerts,
    )

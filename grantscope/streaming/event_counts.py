"""Streaming aggregations that count each event exactly once, however late its duplicates arrive.

Tracking every event ID in the state store would make it grow unbounded. Events are instead written
to a table partitioned by date and sorted by hour. Duplicates share the same event time, so each
batch only scans the date partitions and hours that it contains.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope import folders
from grantscope.functions.times import HOUR, time_bucket, utc_date
from grantscope.operators import activity as calls
from grantscope.operators.inventory import PRINCIPAL_KEY
from grantscope.primitives.joins import bloom_prefilter, total, deduplicate
from grantscope.sinks.tables import create_empty_table
from grantscope.sinks.upserts import UpsertTable
from grantscope.streaming.job import StreamJob
from grantscope.workspace import checkpoint, checkpoint_with_counts


def store_events(batch: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Store and return the distinct events not seen in an earlier batch.

    Each event is stored with ``first_batch``, the ID of the batch that first contained it. This makes
    replays idempotent: a replayed batch returns exactly the same events.
    """
    events = deduplicate(batch, ["event_id"]).withColumns(
        {
            "first_batch": F.lit(batch_id).cast("long"),
            "event_date": utc_date("event_time"),
            "event_hour": time_bucket("event_time", HOUR),
        }
    )
    events, counts = checkpoint_with_counts(events)
    first_seen_events = events_to_write = events
    if folders.exists(batch.sparkSession, path):
        stored = bloom_prefilter(
            read_events_in_same_hours(events, path),
            events,
            ["event_id"],
            counts["rows"],
        )
        joined = checkpoint(
            events.join(
                stored.selectExpr("event_id", "first_batch AS stored_by"),
                "event_id",
                "left",
            )
        )
        events_to_write = joined.where("stored_by IS NULL").select(*events.columns)
        first_seen_events = joined.where(
            "stored_by IS NULL OR stored_by = first_batch"
        ).select(*events.columns)
    partitioned = events_to_write.hint("rebalance", "event_date").sortWithinPartitions(
        "event_date", "event_hour"
    )
    partitioned.write.parquet(path, "append", "event_date")
    return first_seen_events


def read_events_in_same_hours(events: DataFrame, path: str) -> DataFrame:
    """Read ``event_id`` and ``first_batch`` for stored events in the hours covered by ``events``."""
    spark = events.sparkSession
    schema = "event_id bigint, first_batch bigint, event_hour bigint"
    date_by_hour = dict(
        events.select("event_hour", F.col("event_date").cast("string"))
        .distinct()
        .collect()
    )
    partition_paths = [
        folder
        for day in set(date_by_hour.values())
        if folders.exists(spark, folder := f"{path}/event_date={day}")
    ]
    stored = (
        spark.read.schema(schema).parquet(*partition_paths)
        if partition_paths
        else create_empty_table(spark, schema)
    )
    return stored.where(
        f"event_hour IN ({', '.join(map(str, date_by_hour)) or 'NULL'})"
    )


def _build_count_job(
    events: DataFrame,
    folder: str,
    table_name: str,
    key_cols: Sequence[str],
    count_events: Callable[[DataFrame], DataFrame],
    merge_aggs: Sequence[Column],
    view: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamJob:
    """Build a job that counts each batch's new events and updates the stored counts using ``merge_aggs``."""
    table = UpsertTable(
        events.sparkSession,
        f"{folder}/{table_name}",
        count_events(events).schema.toDDL(),
        key_cols,
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        counts = count_events(store_events(batch, batch_id, f"{folder}/events"))
        table.merge(
            batch_id,
            counts,
            lambda combined: combined.groupBy(*key_cols).agg(*merge_aggs),
        )

    return StreamJob(folder, events, process_batch, lambda: view(table.read()))


def stream_daily_usage(activity: DataFrame, folder: str) -> StreamJob:
    """Store all events in ``<folder>/events`` and maintain call counts per account, day and service."""
    key_cols = ["account_id", "event_date", "service_namespace"]
    count_cols = ["calls", "failed_calls", "late_calls"]
    return _build_count_job(
        activity,
        folder,
        "daily_usage",
        key_cols,
        calls.daily_usage,
        list(map(total, count_cols)),
    )


def stream_denied_bursts(
    activity: DataFrame, folder: str, min_calls: int = 10
) -> StreamJob:
    """Maintain one alert per principal and ten-minute window with at least ``min_calls`` denied calls."""
    services = F.sort_array(
        F.array_distinct(F.flatten(F.collect_list("services")))
    ).alias("services")
    return _build_count_job(
        calls.denied_calls(activity),
        folder,
        "denial_windows",
        [*PRINCIPAL_KEY, "window_start"],
        calls.denial_windows,
        [total("denied_calls"), services],
        lambda windows: calls.denied_bursts(windows, min_calls),
    )

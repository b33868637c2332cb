"""Audit jobs based on policies and activity logs."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.functions.times import to_utc, timestamp_literal, format_run_stamp
from grantscope.operators import usage
from grantscope.operators.summary import SUMMARY_COUNTERS
from grantscope.plans.estate import Estate
from grantscope.sinks.tables import write_runs, write_table
from grantscope.streaming.last_use import track_last_use


def incremental_audit(
    estate: Estate, state_folder: str, activity: DataFrame | None = None
) -> DataFrame:
    """Process the activity that earlier runs have not read, then reclassify every grant.

    Grants become unused over time, so they are classified after the stream has drained, even if it
    had no new data. ``activity`` is a streaming DataFrame and defaults to a stream of the activity table.
    Writes and returns this run's ``account_summary``.
    """
    stream = estate.tables.stream("activity_log") if activity is None else activity
    last_uses = track_last_use(stream, state_folder, estate.as_of).catch_up()
    summary = estate.log_audit(last_uses).summary.select(
        "account_id", *SUMMARY_COUNTERS, "never_accessed_permissions"
    )
    return write_table(summary, state_folder, "account_summary", estate.as_of)


def weekly_run_times(as_of: datetime, weeks: int = 26) -> list[datetime]:
    """Return ``weeks`` UTC timestamps one week apart, starting at ``as_of`` and going backwards."""
    return [to_utc(as_of) - timedelta(weeks=offset) for offset in range(weeks)]


def backfill_audit_history(
    estate: Estate, output: str, run_times: Sequence[datetime] | None = None
) -> DataFrame:
    """Backfill the audit at past run times using current grants. Defaults to the last 26 weekly runs.

    Overwrites only those runs in ``audit_history`` and returns the full table.
    """
    run_times = run_times or weekly_run_times(estate.as_of)
    grants = usage.join_principal_grants(estate.audited, estate.granted_services)
    history = usage.audit_history(
        grants, estate.tables.activity_log, estate.tables.accounts, run_times
    )
    run_stamp = F.coalesce(
        *(
            F.when(F.col("run_time") == timestamp_literal(ts), format_run_stamp(ts))
            for ts in run_times
        )
    )
    return write_runs(
        history.withColumn("run", run_stamp), output, "audit_history"
    ).drop("run")

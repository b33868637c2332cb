"""Streaming jobs that maintain a small state per key and upsert the keys updated by each batch.

Each state is a max aggregate, so it is unaffected by duplicates or arrival order.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.operators import compliance, integrity, usage
from grantscope.operators.access import GRANT_KEY
from grantscope.operators.configuration import ITEM_ORDER, RESOURCE_KEY, items_until
from grantscope.sinks.upserts import UpsertTable
from grantscope.streaming.job import StreamJob


def _build_upsert_job(
    updates: DataFrame,
    folder: str,
    table_name: str,
    key_cols: Sequence[str],
    delete_condition: Column | None = None,
    view: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamJob:
    table = UpsertTable(
        updates.sparkSession, f"{folder}/{table_name}", updates.schema.toDDL(), key_cols
    )
    return StreamJob(
        folder,
        updates,
        lambda batch, batch_id: table.upsert(batch_id, batch, delete_condition),
        lambda: view(table.read()),
    )


def _get_latest_items(items: DataFrame, *fields: str) -> DataFrame:
    latest = F.max(F.struct(*ITEM_ORDER, *fields)).alias("item")
    columns = (f"item.{name}" for name in ("item_seq", "captured_at", *fields))
    return items.groupBy(*RESOURCE_KEY).agg(latest).select(*RESOURCE_KEY, *columns)


def stream_last_activity(activity: DataFrame, folder: str) -> StreamJob:
    """Maintain the last-use timestamp per principal and service."""
    return _build_upsert_job(
        usage.last_activity(activity), folder, "last_activity", GRANT_KEY
    )


def stream_config_upsert(items: DataFrame, folder: str) -> StreamJob:
    """Upsert each resource's latest item. Deletes are retained as tombstones so late items cannot undo them."""
    return _build_upsert_job(
        _get_latest_items(items, "deleted", "config_text"),
        folder,
        "resources",
        RESOURCE_KEY,
    )


def stream_compliance_status(
    items: DataFrame, folder: str, as_of: datetime | None = None
) -> StreamJob:
    """Maintain the current rule violations, removing resources that are remediated or deleted.

    Rules are evaluated before the shuffle, so the state holds rule names rather than configuration text.
    Active access keys stay in the table and appear in the result once overdue. With ``as_of``, the result
    is a point-in-time snapshot and later items are permanently skipped, so the job needs its own folder.
    """
    if as_of is None:
        evaluation_time, has_tracked_key = F.current_timestamp(), F.isnotnull(
            "active_since"
        )
    else:
        evaluation_time, has_tracked_key, items = (
            as_of,
            compliance.is_key_overdue(as_of),
            items_until(items, as_of),
        )
    updates = _get_latest_items(
        compliance.evaluate_config_items(items), "failed_rules", "active_since"
    )
    delete_condition = (F.array_size("failed_rules") == 0) & ~has_tracked_key
    return _build_upsert_job(
        updates,
        folder,
        "violations",
        RESOURCE_KEY,
        delete_condition,
        lambda df: compliance.violations(df, evaluation_time),
    )


def stream_log_validation(
    files: DataFrame, manifest: DataFrame, folder: str
) -> StreamJob:
    """Update each log file's status as files and manifest entries arrive; the result holds counts per account."""
    statuses = integrity.validate_log_files(files, manifest)
    return _build_upsert_job(
        statuses, folder, "file_statuses", ["file_path"], view=integrity.integrity_tally
    )

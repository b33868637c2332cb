"""Queries that run the streaming jobs until all available input has been processed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from grantscope.plans import live_tables
from grantscope.queries import AUDIT_TIME, open_estate
from grantscope.workspace import new_scratch_path


def stream_last_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest activity for each caller and service."""
    return live_tables.last_activity(
        open_estate(spark, folder), new_scratch_path(spark)
    ).catch_up()


def stream_daily_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily call counts per account and service."""
    return live_tables.daily_usage(
        open_estate(spark, folder), new_scratch_path(spark)
    ).catch_up()


def stream_denied_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect callers with ten or more denied calls in ten minutes."""
    return live_tables.denied_bursts(
        open_estate(spark, folder), new_scratch_path(spark)
    ).catch_up()


def stream_activity_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each caller's activity."""
    return live_tables.sessions(
        open_estate(spark, folder), new_scratch_path(spark)
    ).catch_up()


def stream_dormant_reactivation(spark: SparkSession, folder: str) -> DataFrame:
    """Detect dormant permissions that were used again."""
    return live_tables.reactivations(
        open_estate(spark, folder), new_scratch_path(spark)
    ).catch_up()


def stream_config_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest state of each resource."""
    return live_tables.resources(
        open_estate(spark, folder), new_scratch_path(spark)
    ).catch_up()


def stream_compliance_status(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Return the active rule violations as of the audit time."""
    return live_tables.violations_at_audit_time(
        open_estate(spark, folder, as_of), new_scratch_path(spark)
    ).catch_up()


def stream_log_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Count valid and corrupt log files per account."""
    return live_tables.log_integrity(
        open_estate(spark, folder), new_scratch_path(spark)
    ).catch_up()

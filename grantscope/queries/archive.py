"""Queries on the archive of published reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from grantscope.operators import archive
from grantscope.plans import report_buckets
from grantscope.queries import AUDIT_TIME, open_estate
from grantscope.sources.tables import Tables
from grantscope.workspace import new_scratch_path


def archived_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Load the published summaries for all accounts and runs."""
    return report_buckets.load_archived_summaries(
        open_estate(spark, folder), new_scratch_path(spark)
    )


def archived_service_details(spark: SparkSession, folder: str) -> DataFrame:
    """Load the published full reports as one row per run, principal and service."""
    return report_buckets.load_archived_details(
        open_estate(spark, folder), new_scratch_path(spark)
    )


def verify_report_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute the counts of each published full report and check them against its summary."""
    return report_buckets.verify_report_archive(
        open_estate(spark, folder), new_scratch_path(spark)
    )


def latest_report_per_account(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest published run for each account."""
    return archive.latest_report(
        archive.archived_summaries(Tables(spark, folder).report_objects)
    )


def repair_latest_pointers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the status of each ``latest.json`` pointer and rewrite the incorrect ones."""
    return report_buckets.repair_latest_pointers(
        open_estate(spark, folder), new_scratch_path(spark)
    )


def unused_permission_trend(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Return one year of weekly unused permission totals per account."""
    return archive.unused_permission_trend(
        archive.archived_summaries(Tables(spark, folder).report_objects), as_of
    )


def missed_audit_runs(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Find accounts whose weekly audit skipped runs, stopped or never published a report."""
    tables = Tables(spark, folder)
    return archive.missed_runs(
        archive.archived_summaries(tables.report_objects), tables.accounts, as_of
    )


def report_bucket_lifecycle(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Determine the storage tier or expiry of every object version."""
    return report_buckets.plan_bucket_lifecycle(
        open_estate(spark, folder, as_of), new_scratch_path(spark)
    )

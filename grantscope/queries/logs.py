"""Queries on the central log store: ingestion, integrity checks and API activity analysis."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from grantscope.operators import activity, integrity, requests, sketches
from grantscope.plans import delivered, log_store
from grantscope.queries import AUDIT_TIME, open_estate
from grantscope.sources.tables import Tables
from grantscope.streaming.central_store import ingest_activity_log, ingest_config_items
from grantscope.workspace import new_scratch_path

DELIVERED_EVENT_COLUMNS = (
    "event_id",
    "account_id",
    "event_time",
    "event_region",
    "entity_arn",
    "service_namespace",
    "action_name",
    "resource_arn",
    "access_key_id",
    "issued_key_id",
    "source_ip",
    "error_code",
    "file_path",
    "delivered_at",
)


def ingest_activity_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all delivered activity files and return the valid, deduplicated events."""
    events_df = log_store.ingest_activity_files(
        open_estate(spark, folder), new_scratch_path(spark)
    )
    return events_df.select(*DELIVERED_EVENT_COLUMNS)


def ingest_config_files(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all delivered configuration files and return the updated history."""
    return log_store.ingest_config_files(
        open_estate(spark, folder), new_scratch_path(spark)
    )


def merge_activity_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the delivered files into the central log and count the new events per day."""
    return log_store.merge_activity_deliveries(
        open_estate(spark, folder), new_scratch_path(spark)
    )


def validate_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each log file as valid, modified, missing or unlisted."""
    return log_store.validate_log_files(
        open_estate(spark, folder), new_scratch_path(spark)
    )


def verified_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid, deduplicated events from activity files whose hash matches the manifest."""
    tables = Tables(spark, folder)
    state_path = new_scratch_path(spark)
    events_df = ingest_activity_log(
        tables.stream("log_files"), tables.accounts, state_path, tables.log_manifest
    )
    return events_df.select(*DELIVERED_EVENT_COLUMNS)


def verified_config_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid, deduplicated items from configuration files whose hash matches the manifest."""
    tables = Tables(spark, folder)
    return ingest_config_items(
        tables.stream("log_files"),
        tables.accounts,
        new_scratch_path(spark),
        tables.log_manifest,
    )


def verified_log_audit(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Compute each account's audit counters from the log and verified files only, and count the excluded files."""
    return delivered.delivered_log_audit(
        open_estate(spark, folder, as_of), new_scratch_path(spark), verified_only=True
    )


def manifest_chain_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the status of every link in the manifest's hash chains."""
    return integrity.manifest_chain(Tables(spark, folder).log_manifest)


def log_tamper_impact(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Find permissions that appear used only in unverified log files, or appear unused where files are missing."""
    return log_store.log_tamper_impact(
        open_estate(spark, folder, as_of), new_scratch_path(spark)
    )


def denied_call_diagnosis(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Attribute each denied call to an explicit deny, a missing grant or a condition, using the current policies."""
    estate = open_estate(spark, folder, as_of)
    return requests.diagnose_denied_calls(
        estate.tables.activity_log, estate.all_statements, estate.current_config
    )


def trail_silences(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Find gaps of more than a week in each account's activity log."""
    tables = Tables(spark, folder)
    return activity.trail_silences(tables.activity_log, tables.accounts, as_of)


def log_delivery_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the event delivery lag per account and region."""
    return activity.delivery_lag(Tables(spark, folder).activity_log)


def cross_account_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise cross-account API calls by source and target account."""
    tables = Tables(spark, folder)
    return activity.cross_account_activity(tables.activity_log, tables.accounts)


def access_key_usage(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Report which active access keys are idle or were never used."""
    estate = open_estate(spark, folder, as_of)
    return activity.access_key_usage(
        estate.current_config, estate.tables.activity_log, estate.tables.accounts, as_of
    )


def retired_key_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Find API calls made with an access key that was inactive or deleted at the time."""
    tables = Tables(spark, folder)
    return activity.retired_key_activity(tables.activity_log, tables.config_items)


def root_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each root identity's activity, including how much was without multi-factor authentication."""
    tables = Tables(spark, folder)
    return activity.root_activity(tables.activity_log, tables.config_items)


def session_origins(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each chain of role sessions back to its originating identity."""
    return activity.session_origins(Tables(spark, folder).activity_log)


def approx_active_principals(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct callers and IP addresses per service and month."""
    return sketches.active_principals(Tables(spark, folder).activity_log)


def approx_heavy_callers(spark: SparkSession, folder: str) -> DataFrame:
    """Find the callers that account for at least 5% of each service's log volume."""
    return sketches.heavy_hitter_callers(Tables(spark, folder).activity_log)

"""Queries for individual job steps, used to trace the lineage of values in a report."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.operators import (
    access,
    accounts,
    compliance,
    exposure,
    inventory,
    reports,
    responses,
    retention,
    summary,
    usage,
)
from grantscope.operators.access import GRANT_KEY
from grantscope.operators.inventory import PRINCIPAL_KEY
from grantscope.queries import AUDIT_TIME, open_estate
from grantscope.queries.audit import OUTCOME_COLUMNS, PRESET_REQUESTS
from grantscope.sinks import reports as publishing
from grantscope.sinks.documents import read_document_lines
from grantscope.sources.tables import Tables
from grantscope.workspace import checkpoint, new_scratch_path


def union_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the union of the role and user listings, before any cleaning."""
    return open_estate(spark, folder).entries


def exclude_service_linked(spark: SparkSession, folder: str) -> DataFrame:
    """Return all principals except service-linked roles."""
    return inventory.exclude_service_linked(open_estate(spark, folder).principals)


def filter_by_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Filter principals by the name prefixes of the ``named`` preset request."""
    request = PRESET_REQUESTS["named"]
    return inventory.filter_by_prefix(
        open_estate(spark, folder).principals, request.role_filter, request.user_filter
    )


def select_entity_types(spark: SparkSession, folder: str) -> DataFrame:
    """Return the principals selected when role auditing is disabled."""
    return inventory.select_entity_types(
        open_estate(spark, folder).principals, audit_roles=False
    )


def job_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each job's stage, status and message with the error text derived from them."""
    return responses.job_errors(open_estate(spark, folder).access_jobs)


def normalize_services(spark: SparkSession, folder: str) -> DataFrame:
    """Fill in default values for all reported services, regardless of principal."""
    return responses.normalize_services(open_estate(spark, folder).reported_services)


def classify_access(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Classify all reported services using the default threshold."""
    return access.classify_access(normalize_services(spark, folder), as_of)


def access_age(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Return all reported services with the time since their last access."""
    return access.access_age(normalize_services(spark, folder), as_of)


def attach_service_access(spark: SparkSession, folder: str) -> DataFrame:
    """Join every listed principal to its job error and services."""
    principals = open_estate(spark, folder).principals.select(*PRINCIPAL_KEY)
    return access.attach_service_access(
        principals, job_errors(spark, folder), normalize_services(spark, folder)
    )


def attach_account_settings(spark: SparkSession, folder: str) -> DataFrame:
    """The principals of registered accounts with the settings that apply to them."""
    estate = open_estate(spark, folder)
    setting_cols = ("account_name", "environment", "threshold_days")
    return accounts.attach_account_settings(
        estate.principals.select(*PRINCIPAL_KEY), estate.tables.accounts, *setting_cols
    )


def service_last_accessed(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Derive last-accessed data from policies and logs for every policy owner."""
    estate = open_estate(spark, folder, as_of)
    services = usage.service_last_accessed(estate.granted_services, estate.last_uses)
    return services.select(
        *GRANT_KEY,
        "service_name",
        "service_pos",
        "last_authenticated",
        "total_authenticated_entities"
    )


def entity_audit(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Return each principal's audit record without writing it."""
    return open_estate(spark, folder, as_of).audit().records


def entity_unused_counts(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Count each audited principal's services by status."""
    return open_estate(spark, folder, as_of).audit().counts


def audit_summary(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Return the audit summary counts for each account."""
    return open_estate(spark, folder, as_of).audit().summary


def recommendation_text(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Return the recommendation for each account."""
    return summary.recommendation_text(audit_summary(spark, folder, as_of)).select(
        "account_id", "recommendation"
    )


def run_audit(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Return the outcome of the full audit without writing any output (dry run)."""
    return open_estate(spark, folder, as_of).audit().reports().select(*OUTCOME_COLUMNS)


def report_metadata(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Return the report header metadata for each account."""
    return reports.report_metadata(Tables(spark, folder).accounts, as_of).select(
        *reports.METADATA_FIELDS
    )


def report_paths(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Return the object keys and location of each account's reports."""
    paths = reports.report_paths(
        reports.report_metadata(Tables(spark, folder).accounts, as_of)
    )
    return paths.select(
        "account_id", "report_key", "summary_key", "pointer_key", "report_location"
    )


def report_document(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Render the lines of each account's full report."""
    return reports.report_document(*_build_reports_and_records(spark, folder, as_of))


def notification_messages(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Return the notifications that the audit would write to the outbox."""
    return open_estate(spark, folder, as_of).audit().notifications


def write_full_report(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Write only the full reports and return the path and size of each file."""
    account_reports, records = _build_reports_and_records(spark, folder, as_of)
    root = new_scratch_path(spark)
    publishing.write_full_report(account_reports, records, root)
    return _get_written_file_sizes(account_reports, "report_key", root)


def write_summary_report(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Write only the summaries and return the path and size of each file."""
    account_reports = checkpoint(open_estate(spark, folder, as_of).audit().reports())
    root = new_scratch_path(spark)
    publishing.write_summary_report(account_reports, root)
    return _get_written_file_sizes(account_reports, "summary_key", root)


def write_latest_pointer(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Write only the pointers, preserving newer archived ones, and return the path and size of each file."""
    tables = Tables(spark, folder)
    root = new_scratch_path(spark)
    paths = reports.report_paths(reports.report_metadata(tables.accounts, as_of))
    publishing.write_latest_pointer(paths, root, tables.report_objects)
    return _get_written_file_sizes(paths, "pointer_key", root)


def rule_root_mfa(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Evaluate only the root user multi-factor authentication (MFA) rule."""
    estate = open_estate(spark, folder, as_of)
    return compliance.rule_root_mfa(estate.tables.accounts, estate.current_config)


def rule_root_access_key(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Evaluate only the root user access key rule."""
    estate = open_estate(spark, folder, as_of)
    return compliance.rule_root_access_key(
        estate.tables.accounts, estate.current_config
    )


def conformance_pack(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Evaluate the conformance pack without writing any output (dry run)."""
    estate = open_estate(spark, folder, as_of)
    accounts_df = estate.tables.accounts
    evaluations = compliance.evaluate_rules(
        accounts_df, estate.current_config, estate.principals, as_of
    )
    return compliance.conformance_pack(evaluations, accounts_df)


def external_access_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the external access findings before archive rules are applied."""
    estate = open_estate(spark, folder)
    return exposure.external_access_findings(estate.statements, estate.tables.accounts)


def report_retention(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Return the storage tier of each current report object."""
    return retention.report_retention(Tables(spark, folder).report_objects, as_of)


def noncurrent_version_expiry(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Return when each object version was superseded and whether it has since expired."""
    return retention.noncurrent_version_expiry(
        Tables(spark, folder).report_objects, as_of
    )


def _build_reports_and_records(
    spark: SparkSession, folder: str, as_of: datetime
) -> tuple[DataFrame, DataFrame]:
    audit = open_estate(spark, folder, as_of).audit()
    records = checkpoint(audit.records)
    return checkpoint(audit.reports(records)), records


def _get_written_file_sizes(
    account_reports: DataFrame, key: str, root: str
) -> DataFrame:
    lines = read_document_lines(publishing.with_path(account_reports, key), root)
    return lines.groupBy("path").agg(F.sum(F.octet_length("text")).alias("size_bytes"))

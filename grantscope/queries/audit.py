"""Queries that run the unused-access audit on the provider's exports and report on its results."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.operators import (
    archive,
    compliance,
    insights,
    integrity,
    responses,
    sketches,
    summary,
)
from grantscope.operators.activity import trail_silences
from grantscope.operators.export_quality import export_quality
from grantscope.operators.inventory import PRINCIPAL_KEY
from grantscope.operators.scorecard import posture_scorecard
from grantscope.plans import unused_access
from grantscope.plans.audit import AuditRequest
from grantscope.primitives.joins import union_by_name
from grantscope.queries import AUDIT_TIME, open_estate
from grantscope.sources.tables import Tables
from grantscope.workspace import new_scratch_path

PRESET_REQUESTS = {
    "named": AuditRequest(role_filter="test-", user_filter="admin-", threshold_days=90),
    "users_only": AuditRequest(audit_roles=False, user_filter="", threshold_days=30),
}
OUTCOME_COLUMNS = (
    "account_id",
    "account_name",
    *summary.SUMMARY_COUNTERS,
    "entities_with_errors",
    "top_entities",
    "recommendation",
    "report_location",
)


def unused_access_audit(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Run and publish the full audit, returning one summary row per account."""
    reports_df = unused_access.unused_access_audit(
        open_estate(spark, folder, as_of), new_scratch_path(spark)
    )
    return reports_df.select(*OUTCOME_COLUMNS)


def filtered_access_audit(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Run the filtered audits in :data:`PRESET_REQUESTS` and return the counts per request and principal."""
    estate = open_estate(spark, folder, as_of)
    result_dfs = [
        unused_access.on_demand_audit(
            estate, new_scratch_path(spark), request
        ).withColumn("request_name", F.lit(name))
        for name, request in PRESET_REQUESTS.items()
    ]
    return union_by_name(result_dfs).select(
        "request_name",
        *PRINCIPAL_KEY,
        "entity_name",
        "entity_type",
        "used_count",
        "unused_count",
        "never_accessed_count",
        "has_unused",
        "error",
    )


def publish_audit_reports(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Publish each account's three report files and read back their contents."""
    return unused_access.publish_audit_reports(
        open_estate(spark, folder, as_of), new_scratch_path(spark)
    )


def principal_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return every listed role and user in listing order, flagging service-linked roles."""
    return unused_access.write_inventory(
        open_estate(spark, folder), new_scratch_path(spark)
    )


def access_job_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcome of each principal's last-accessed job."""
    return responses.job_outcomes(Tables(spark, folder).access_reports)


def classified_access(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Return the usage status and days since last access for each audited principal and service."""
    grants_df = open_estate(spark, folder, as_of).audit().granted
    return grants_df.select(
        *PRINCIPAL_KEY,
        "service_pos",
        "entity_type",
        "service_name",
        "service_namespace",
        "total_authenticated_entities",
        "last_authenticated",
        "last_accessed",
        "days_since_access",
        "status",
    )


def entity_audit_details(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Write and return the audit record for each principal."""
    return unused_access.write_entity_audit(
        open_estate(spark, folder, as_of), new_scratch_path(spark)
    )


def top_unused_entities(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Return the ten principals with the most unused permissions in each account."""
    return summary.top_unused_entities(open_estate(spark, folder, as_of).audit().counts)


def audit_report_documents(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Write each account's full report and return its run metadata and summary document."""
    reports_df = unused_access.write_report_documents(
        open_estate(spark, folder, as_of), new_scratch_path(spark)
    )
    return reports_df.select(
        "account_id",
        "report_id",
        "environment",
        "generated_at",
        "threshold_days",
        "summary_json",
    )


def audit_notifications(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Write the summary notifications to the outbox and return them."""
    return unused_access.write_notifications(
        open_estate(spark, folder, as_of), new_scratch_path(spark)
    )


def export_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing and invalid data in each account's exports."""
    tables = Tables(spark, folder)
    return export_quality(
        tables.accounts, tables.role_pages, tables.user_pages, tables.access_reports
    )


def unused_by_service(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Find the services with the most unused grants."""
    return insights.unused_by_service(open_estate(spark, folder, as_of).audit().granted)


def audit_rollup(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Roll up audit totals by environment and entity type, with subtotals."""
    return insights.audit_rollup(open_estate(spark, folder, as_of).audit().classified)


def threshold_sensitivity(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Recompute each account's audit result under alternative inactivity thresholds."""
    audit = open_estate(spark, folder, as_of).audit()
    return insights.threshold_sensitivity(audit.granted, audit.accounts, as_of)


def dormant_principals(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Find principals that use none of their permissions."""
    return insights.dormant_principals(
        open_estate(spark, folder, as_of).audit().granted, as_of
    )


def grants_turning_unused(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Find permissions that the next weekly run will classify as unused."""
    return insights.grants_turning_unused(
        open_estate(spark, folder, as_of).audit().granted, as_of
    )


def audit_changes_since_last_report(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Diff the current audit against each account's last full report."""
    estate = open_estate(spark, folder, as_of)
    baseline_df = archive.baseline_details(
        estate.tables.report_objects, estate.tables.accounts, as_of
    )
    jobs_df = responses.job_errors(estate.access_jobs)
    return insights.access_changes(estate.audit().granted, jobs_df, baseline_df)


def report_log_reconciliation(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Find permissions whose usage differs between the provider's reports and the activity log."""
    estate = open_estate(spark, folder, as_of)
    return insights.report_log_reconciliation(
        estate.audit().granted, estate.last_uses, as_of
    )


def revocation_candidates(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Find permissions that are unused according to both the provider's reports and the activity log."""
    estate = open_estate(spark, folder, as_of)
    log_gaps_df = trail_silences(
        estate.tables.activity_log, estate.tables.accounts, as_of
    )
    return insights.revocation_candidates(
        estate.audit().granted, estate.last_uses, log_gaps_df, as_of
    )


def approx_access_age_quantiles(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Estimate quantiles of the time since last access for each service."""
    return sketches.access_age_quantiles(
        open_estate(spark, folder, as_of).audit().granted
    )


def account_posture_scorecard(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Return one ranked row per account, covering unused access, compliance, exposure and log integrity."""
    estate = open_estate(spark, folder, as_of)
    tables = estate.tables
    evaluations_df = compliance.evaluate_rules(
        tables.accounts, estate.current_config, estate.principals, as_of
    )
    return posture_scorecard(
        tables.accounts,
        estate.audit().summary,
        compliance.conformance_pack(evaluations_df, tables.accounts),
        estate.findings(),
        integrity.validate_log_files(tables.log_files, tables.log_manifest),
    )

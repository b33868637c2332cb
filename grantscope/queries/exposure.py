"""Queries on public and cross-account access and the related findings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from grantscope.operators import denials, exposure, findings, requests
from grantscope.operators.findings import SAME_ACCOUNT_RULE, ArchiveRule, Filter
from grantscope.operators.reachability import effective_exposure
from grantscope.plans import policy_review
from grantscope.queries import AUDIT_TIME, open_estate
from grantscope.sources.tables import Tables
from grantscope.workspace import new_scratch_path

GUARDED_FEDERATION_RULE = ArchiveRule(
    "archive-guarded-federation",
    [
        Filter("principal_type", "eq", ["Federated"]),
        Filter("has_condition", "eq", [True]),
    ],
)


def external_access_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Scan resource and trust policies for public and cross-account access."""
    return policy_review.external_access_scan(
        open_estate(spark, folder), new_scratch_path(spark)
    )


def organization_external_access(spark: SparkSession, folder: str) -> DataFrame:
    """What the public and unregistered accounts can reach, per resource."""
    return exposure.exposure_by_external_party(
        open_estate(spark, folder).findings(exposure.ORGANIZATION_SCOPE)
    )


def archive_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the analyzer findings, with same-account and conditional federated access archived."""
    current_df = findings.current_findings(Tables(spark, folder).analyzer_findings)
    updated_df = findings.archive_findings(
        current_df, [SAME_ACCOUNT_RULE, GUARDED_FEDERATION_RULE]
    )
    return updated_df.select(
        "finding_id", "account_id", "resource_arn", "principal", "status", "rule_name"
    )


def merge_findings(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Run a new scan and classify every exposure as new, open, resolved or unverified."""
    return policy_review.track_exposures(
        open_estate(spark, folder, as_of), new_scratch_path(spark)
    )


def unused_external_access(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Check whether each cross-account share is still used by the grantee account."""
    estate = open_estate(spark, folder, as_of)
    return exposure.share_usage(
        estate.findings(), estate.tables.activity_log, estate.tables.accounts, as_of
    )


def condition_aware_exposure(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Return the effective external access after applying conditions, explicit denies and public access blocks."""
    estate = open_estate(spark, folder, as_of)
    tables = estate.tables
    return requests.open_actions(
        estate.all_statements,
        tables.accounts,
        tables.service_catalog,
        estate.current_config,
    )


def guarded_exposure(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Return the restrictions on each external principal's access, such as a network, organization or shared secret."""
    estate = open_estate(spark, folder, as_of)
    return effective_exposure(
        estate.policies, estate.tables.accounts, estate.tables.config_items, as_of
    )


def exposure_denials(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``Deny`` statements that match each external principal, and whether their conditions hold."""
    estate = open_estate(spark, folder)
    return denials.exposure_denials(estate.all_statements, estate.tables.accounts)


def perimeter_exposure(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Return the effective external access with the perimeter policies also applied."""
    estate = open_estate(spark, folder, as_of)
    return effective_exposure(
        estate.policies_with_perimeter,
        estate.tables.accounts,
        estate.tables.config_items,
        as_of,
    )

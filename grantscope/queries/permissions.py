"""Queries that resolve identity policy grants and compare them with the activity log."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from grantscope.functions.times import to_utc
from grantscope.operators import (
    actions,
    backtest,
    duplicates,
    least_privilege,
    resource_access,
    statements,
    usage,
)
from grantscope.operators.access import GRANT_KEY
from grantscope.plans import delivered, log_audit, policy_review
from grantscope.queries import AUDIT_TIME, open_estate
from grantscope.workspace import checkpoint, new_scratch_path


def policy_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Return one normalised row per policy statement."""
    return policy_review.write_policy_statements(
        open_estate(spark, folder), new_scratch_path(spark)
    )


def granted_services(spark: SparkSession, folder: str) -> DataFrame:
    """Return the services granted to each role, user or group by its own policies."""
    return open_estate(spark, folder).granted_services


def granted_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the actions granted to each policy owner, after expanding wildcards and applying blanket denies."""
    estate = open_estate(spark, folder)
    return actions.granted_actions(estate.statements, estate.tables.service_catalog)


def risky_policy_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Find statements that are overly permissive, allow permission changes or reference unknown actions."""
    estate = open_estate(spark, folder)
    return actions.risky_statements(estate.statements, estate.tables.service_catalog)


def duplicate_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Find identity policies with equivalent statements."""
    return duplicates.duplicate_policies(open_estate(spark, folder).statements)


def near_duplicate_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Find identity policies that are near-duplicates of another policy."""
    return duplicates.near_duplicate_policies(open_estate(spark, folder).statements)


def last_activity(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Return the last access time for each caller and service."""
    return open_estate(spark, folder, as_of).last_uses


def log_based_access(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Classify every granted service using the activity log instead of the provider's reports."""
    grants_df = open_estate(spark, folder, as_of).log_audit().granted
    return grants_df.select(
        *GRANT_KEY,
        "service_pos",
        "last_authenticated",
        "total_authenticated_entities",
        "status"
    )


def incremental_audit(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Perform the initial run of the incremental audit, which streams the entire activity log."""
    return log_audit.incremental_audit(
        open_estate(spark, folder, as_of), new_scratch_path(spark)
    )


def delivered_log_audit(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Publish an audit based on the activity log and all delivered files, and report what those files changed."""
    return delivered.delivered_log_audit(
        open_estate(spark, folder, as_of), new_scratch_path(spark)
    )


def weekly_audit_backfill(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Backfill the log-based audit for each of the last 26 weeks."""
    return log_audit.backfill_audit_history(
        open_estate(spark, folder, as_of), new_scratch_path(spark)
    )


def group_inherited_services(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Return the service grants that users inherit from groups, with their usage status."""
    estate = open_estate(spark, folder, as_of)
    return usage.with_last_use(estate.inherited_services, estate.last_uses, as_of)


def unused_actions(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Find the granted actions that each principal has not called within its inactivity threshold."""
    estate = open_estate(spark, folder, as_of)
    tables = estate.tables
    granted_masks_df = actions.granted_masks(estate.statements, tables.service_catalog)
    called_masks_df = actions.called_masks(
        tables.activity_log, tables.service_catalog, tables.accounts, as_of
    )
    return actions.unused_actions(
        granted_masks_df, called_masks_df, estate.audited, tables.service_catalog
    )


def least_privilege_policies(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Write the least-privilege policy documents and return a proposal for each ``Allow`` statement."""
    return policy_review.propose_least_privilege(
        open_estate(spark, folder, as_of), new_scratch_path(spark)
    )


def proposed_policy_documents(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Return a least-privilege JSON document for every identity policy that allows more than its owner uses."""
    estate = open_estate(spark, folder, as_of)
    return least_privilege.proposed_documents(
        policy_review.statement_proposals(estate), estate.tables.policies
    )


def activity_without_grant(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Find successful calls to services that no known policy grants to the caller."""
    estate = open_estate(spark, folder, as_of)
    direct_grants_df = usage.rekey_by_principal(estate.granted_services).select(
        *GRANT_KEY
    )
    grants_df = direct_grants_df.unionByName(
        estate.inherited_services.select(*GRANT_KEY)
    )
    return usage.activity_without_grant(
        estate.tables.activity_log, estate.audited, grants_df, estate.statements, as_of
    )


def revocation_backtest(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME, days: int = 90
) -> DataFrame:
    """Find calls that would have been denied had unused actions been revoked ``days`` days before ``as_of``."""
    estate = open_estate(spark, folder, as_of)
    catalog = estate.tables.service_catalog
    cutoff = to_utc(as_of) - timedelta(days=days)
    grants_df = actions.granted_masks(estate.statements, catalog)
    return backtest.revocation_backtest(
        grants_df, estate.audited, estate.tables.activity_log, catalog, cutoff, as_of
    )


def resource_access_review(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Count the principals that have access and those that use it, per resource and access level."""
    estate = open_estate(spark, folder, as_of)
    tables = estate.tables
    statements_df = statements.policy_statements(estate.policies, with_negations=True)
    config_df = checkpoint(estate.current_config)
    return resource_access.resource_access_review(
        config_df,
        estate.audited,
        statements_df,
        tables.activity_log,
        tables.service_catalog,
        tables.accounts,
        as_of,
    )

"""Queries on recorded configuration: current state, compliance rules and change history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from grantscope.operators import compliance, configuration
from grantscope.operators.buckets import bucket_baseline
from grantscope.operators.identities import reconcile_identities
from grantscope.plans import conformance, delivered
from grantscope.queries import AUDIT_TIME, open_estate
from grantscope.sources.tables import Tables
from grantscope.workspace import new_scratch_path


def current_config_items(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Return the current configuration of every existing resource."""
    return open_estate(spark, folder, as_of).current_config


def conformance_pack_run(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Evaluate each account against the five identity rules and the conformance pack as a whole."""
    return conformance.run_conformance_pack(
        open_estate(spark, folder, as_of), new_scratch_path(spark)
    )


def delivered_config_conformance(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Evaluate every rule before and after merging the delivered configuration files."""
    return delivered.delivered_config_conformance(
        open_estate(spark, folder, as_of), new_scratch_path(spark)
    )


def rule_password_policy(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Check whether each account has a password policy and whether that policy is strict."""
    estate = open_estate(spark, folder, as_of)
    return compliance.rule_password_policy(
        estate.tables.accounts, estate.current_config
    )


def rule_user_no_policies(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Check that each user has no directly attached policies."""
    estate = open_estate(spark, folder, as_of)
    return compliance.rule_user_no_policies(
        estate.tables.accounts, estate.current_config, estate.principals
    )


def rule_access_keys_rotated(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Check that each active access key is at most 90 days old."""
    estate = open_estate(spark, folder, as_of)
    return compliance.rule_access_keys_rotated(
        estate.tables.accounts, estate.current_config, as_of
    )


def rule_root_account(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Check that each root identity has multi-factor authentication and no access keys."""
    estate = open_estate(spark, folder, as_of)
    rules = (compliance.ROOT_MFA, compliance.ROOT_ACCESS_KEY)
    return compliance.evaluate_account_rules(
        estate.tables.accounts, estate.current_config, *rules
    )


def bucket_baseline_check(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Check each bucket for versioning, encryption, blocked public access and TLS enforcement."""
    estate = open_estate(spark, folder, as_of)
    return bucket_baseline(estate.current_config, estate.statements)


def config_history_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validity interval of each configuration state per resource."""
    return conformance.write_config_intervals(
        open_estate(spark, folder), new_scratch_path(spark)
    )


def config_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find settings that changed between consecutive configuration items."""
    return configuration.config_drift(Tables(spark, folder).config_items)


def config_change_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each configuration item to the API call that most likely caused it."""
    tables = Tables(spark, folder)
    return configuration.change_attribution(
        tables.config_items, tables.activity_log, tables.service_catalog
    )


def noncompliance_episodes(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Return the periods in which each account or user violated a rule, with their durations."""
    return compliance.noncompliance_episodes(Tables(spark, folder).config_items, as_of)


def identity_reconciliation(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Find identities missing from the listings or the recorded configuration, or active after deletion."""
    estate = open_estate(spark, folder, as_of)
    tables = estate.tables
    return reconcile_identities(
        estate.principals,
        tables.config_items,
        tables.activity_log,
        tables.accounts,
        as_of,
    )

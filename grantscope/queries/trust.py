"""Queries over the role trust graph."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from grantscope.operators import trust
from grantscope.operators.assumed_access import assumed_access
from grantscope.queries import AUDIT_TIME, open_estate


def role_trust_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the edges from each trusted source to the roles it may assume."""
    return open_estate(spark, folder).trust_edges


def unused_role_trust(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Report whether each trusted source still assumes the role, so that unused trust can be revoked."""
    estate = open_estate(spark, folder, as_of)
    return trust.trust_usage(
        estate.trust_edges, estate.tables.activity_log, estate.tables.accounts, as_of
    )


def role_reachability(spark: SparkSession, folder: str) -> DataFrame:
    """Return every role that each identity can reach through role chaining."""
    return trust.role_reachability(open_estate(spark, folder).trust_edges)


def assumed_access_audit(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Return the services each principal can access by assuming roles, and whether its sessions used them."""
    estate = open_estate(spark, folder, as_of)
    reachable_roles = trust.role_reachability(estate.trust_edges)
    return assumed_access(
        estate.audited,
        reachable_roles,
        estate.granted_services,
        estate.tables.activity_log,
        as_of,
    )


def hops_to_admin(spark: SparkSession, folder: str) -> DataFrame:
    """Return the identities that can gain administrator access, each with its shortest escalation path."""
    estate = open_estate(spark, folder)
    return trust.hops_to_admin(
        estate.trust_edges, trust.administrators(estate.statements)
    )


def external_role_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Return the roles that are reachable publicly or from an external account."""
    estate = open_estate(spark, folder)
    return trust.external_role_reach(estate.trust_edges, estate.tables.accounts)


def account_trust_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group accounts connected by role trust, which could allow lateral movement after a breach."""
    estate = open_estate(spark, folder)
    return trust.account_trust_groups(estate.trust_edges, estate.tables.accounts)


def role_trust_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Find cycles of roles that can assume each other and therefore renew a session indefinitely."""
    return trust.trust_cycles(open_estate(spark, folder).trust_edges)


def identity_power_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank identities by how much of the trust graph they can take over."""
    return trust.identity_power_rank(open_estate(spark, folder).trust_edges)

"""Build the inventory of principals to audit from paginated role and user listings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRINCIPAL_KEY = ("account_id", "entity_arn")
"""Key columns of a role or user. Names are not unique across accounts, so they are never used as a key."""

ROLE = "Role"
USER = "User"

# Path prefix of roles managed by the provider's own services.
SERVICE_LINKED_PATH = "/aws-service-role/"
POSITIONS_PER_PAGE = 2**20


def role_entries(role_pages: DataFrame) -> DataFrame:
    """Explode role listings into one row per entry, with ``list_pos`` recording listing order."""
    return _entries(role_pages, ROLE)


def user_entries(user_pages: DataFrame) -> DataFrame:
    """Explode user listings into one row per entry, with ``list_pos`` recording listing order."""
    return _entries(user_pages, USER)


def _entries(pages: DataFrame, entity_type: str) -> DataFrame:
    prefix = entity_type.lower()
    return pages.selectExpr(
        "account_id", "page_no", f"posexplode({prefix}_list) AS (pos, entry)"
    ).selectExpr(
        "account_id",
        "entry.arn AS entity_arn",
        f"entry.{prefix}_name AS entity_name",
        f"'{entity_type}' AS entity_type",
        f"entry.{prefix}_path AS entity_path",
        "entry.create_date",
        f"page_no * {POSITIONS_PER_PAGE} + pos AS list_pos",
    )


def union_entities(roles: DataFrame, users: DataFrame) -> DataFrame:
    """Union role and user entries, keeping duplicates."""
    return roles.unionByName(users)


def rejection_reason() -> Column:
    """Return the reason a listing entry cannot be audited, or null if it is valid."""
    return F.when(F.isnull("entity_arn"), "no arn").when(
        F.isnull("entity_name"), "no name"
    )


def rejected_entries(entries: DataFrame) -> DataFrame:
    """Return the distinct entries missing a name or ARN, with the rejection ``reason``."""
    return (
        entries.withColumn("reason", rejection_reason())
        .where(F.isnotnull("reason"))
        .distinct()
    )


def _is_service_linked() -> Column:
    has_service_path = F.coalesce("entity_path", F.lit("")).startswith(
        SERVICE_LINKED_PATH
    )
    return (F.col("entity_type") == ROLE) & has_service_path


def principal_inventory(entries: DataFrame) -> DataFrame:
    """Deduplicate to the first valid entry per principal (roles before users) and flag service-linked roles."""
    first_entry = F.min(
        F.struct("entity_type", "list_pos", "entity_name", "entity_path", "create_date")
    )
    return (
        entries.where("entity_arn IS NOT NULL AND entity_name IS NOT NULL")
        .groupBy(*PRINCIPAL_KEY)
        .agg(first_entry.alias("first"))
        .select(
            *PRINCIPAL_KEY,
            "first.entity_name",
            "first.entity_type",
            "first.entity_path",
            "first.create_date",
            "first.list_pos",
        )
        .withColumn("service_linked", _is_service_linked())
    )


def exclude_service_linked(principals: DataFrame) -> DataFrame:
    """Drop service-linked roles, whose permissions the account cannot change."""
    return principals.where(~_is_service_linked())


def filter_by_prefix(
    principals: DataFrame,
    role_filter: str | None = None,
    user_filter: str | None = None,
) -> DataFrame:
    """Keep roles and users whose name starts with their type's literal, case-sensitive prefix."""
    for entity_type, prefix in ((ROLE, role_filter), (USER, user_filter)):
        if prefix:
            is_other_type = F.col("entity_type") != entity_type
            principals = principals.where(
                is_other_type | F.col("entity_name").startswith(prefix)
            )
    return principals


def select_entity_types(
    principals: DataFrame, audit_roles: bool = True, audit_users: bool = True
) -> DataFrame:
    """Filter principals to the entity types enabled for the audit."""
    enabled_types = [
        entity_type
        for entity_type, enabled in ((ROLE, audit_roles), (USER, audit_users))
        if enabled
    ]
    return principals.where(F.col("entity_type").isin(enabled_types))

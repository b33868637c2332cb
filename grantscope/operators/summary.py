"""Per-account audit totals and rankings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantscope.operators.inventory import ROLE, USER
from grantscope.primitives.joins import union_by_name
from grantscope.primitives.planning import large

TOP_ENTITIES = 10

# Summary counters, in published order, and the recommendation template.
SUMMARY_COUNTERS = (
    "total_roles_audited",
    "total_users_audited",
    "roles_with_unused_permissions",
    "users_with_unused_permissions",
    "total_unused_service_permissions",
)
RECOMMENDATION = (
    "Found %s unused service permissions across %s roles and %s users. "
    "Consider reviewing and removing these permissions to follow the principle of least privilege."
)


def summary_counters() -> list[Column]:
    """Return the aggregate expressions for :data:`SUMMARY_COUNTERS` over principals with ``unused_permissions``."""
    is_role = F.col("entity_type") == ROLE
    is_user = F.col("entity_type") == USER
    has_unused = F.col("unused_permissions") > 0
    return [
        F.count_if(is_role).alias("total_roles_audited"),
        F.count_if(is_user).alias("total_users_audited"),
        F.count_if(is_role & has_unused).alias("roles_with_unused_permissions"),
        F.count_if(is_user & has_unused).alias("users_with_unused_permissions"),
        F.zeroifnull(F.sum("unused_permissions")).alias(
            "total_unused_service_permissions"
        ),
    ]


def audit_summary(principal_counts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate per-principal counts by account; accounts without principals get zeros.

    A principal whose job failed counts as audited with no unused permissions, so
    ``entities_with_errors`` distinguishes accounts with failed jobs from those with no findings.
    """
    return (
        union_by_name([principal_counts, accounts.select("account_id")])
        .groupBy("account_id")
        .agg(
            *summary_counters(),
            F.zeroifnull(F.sum("never_accessed_count")).alias(
                "never_accessed_permissions"
            ),
            F.count("error").alias("entities_with_errors"),
        )
    )


def top_unused_entities(
    principal_counts: DataFrame, k: int = TOP_ENTITIES
) -> DataFrame:
    """Return the top ``k`` principals per account by unused permissions, breaking ties by listing order.

    Spark limits each account to ``k`` rows per task before the shuffle, so large accounts do not cause skew.
    """
    rank_window = Window.partitionBy("account_id").orderBy(
        F.desc("unused_permissions"), "entity_type", "list_pos"
    )
    return (
        principal_counts.where("has_unused")
        .withColumn("entity_rank", F.row_number().over(rank_window))
        .where(F.col("entity_rank") <= k)
        .select(
            "account_id",
            "entity_rank",
            "entity_arn",
            "entity_name",
            "entity_type",
            "unused_count",
            "never_accessed_count",
        )
    )


def recommendation_text(summary: DataFrame) -> DataFrame:
    """Add the ``recommendation`` column, even for accounts with no unused permissions."""
    text = F.format_string(
        RECOMMENDATION,
        "total_unused_service_permissions",
        "roles_with_unused_permissions",
        "users_with_unused_permissions",
    )
    return summary.withColumn("recommendation", text)


def full_summary(principal_counts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return :func:`audit_summary` with the ranked ``top_entities`` array and the recommendation."""
    entity = F.struct(
        "entity_name", "entity_type", "unused_count", "never_accessed_count"
    ).alias("entity")
    top_entities = (
        top_unused_entities(principal_counts)
        .groupBy("account_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("entity_rank", entity)))[
                "entity"
            ].alias("top_entities")
        )
    )
    return (
        audit_summary(principal_counts, accounts)
        .join(large(top_entities), "account_id", "left")
        .withColumn("top_entities", F.coalesce("top_entities", F.array()))
        .transform(recommendation_text)
    )

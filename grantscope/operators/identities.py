"""Reconcile identity listings with configuration items and the activity log to find inconsistencies."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.operators.accounts import filter_registered_accounts
from grantscope.operators.configuration import ITEM_ORDER, items_until
from grantscope.operators.inventory import PRINCIPAL_KEY, ROLE, USER
from grantscope.operators.usage import calls_until
from grantscope.primitives.joins import union_by_name


def reconcile_identities(
    principals: DataFrame,
    items: DataFrame,
    activity: DataFrame,
    accounts: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return one row per role or user found in any of the three sources, with the first matching ``verdict``.

    - ``USED_AFTER_DELETION``: it made a successful call in its own account after it was recorded as deleted.
    - ``LISTED_AFTER_DELETION``, ``DELETED``: its latest configuration item is a deletion.
    - ``NOT_LISTED``: it is recorded or makes calls but is missing from the listings, so it is never audited.
    - ``NOT_RECORDED``: it is listed but has no configuration item, so no rule is ever evaluated for it.
    - ``CONSISTENT``.
    """
    identity_items = (
        items_until(items, as_of)
        .where(F.col("resource_type").isin(ROLE, USER))
        .select(
            "account_id",
            F.col("resource_id").alias("entity_arn"),
            F.struct(*ITEM_ORDER, "deleted").alias("item"),
        )
    )
    is_role, is_user = (
        F.contains("entity_arn", F.format_string(f":%s:{kind}/", "account_id"))
        for kind in ("role", "user")
    )
    last_calls = (
        calls_until(activity, as_of)
        .where("error_code IS NULL")
        .groupBy(*PRINCIPAL_KEY)
        .agg(F.max("event_time").alias("last_call"))
        .where(is_role | is_user)
    )
    identities = (
        union_by_name(
            [
                principals.select(*PRINCIPAL_KEY, F.lit(True).alias("listed")),
                identity_items,
                last_calls,
            ]
        )
        .groupBy(*PRINCIPAL_KEY)
        .agg(
            F.expr("count(listed) > 0 AS listed"),
            *(F.max(name).alias(name) for name in ("item", "last_call")),
        )
    )
    is_deleted = F.col("item.deleted")
    recorded_at = F.col("item.captured_at")
    verdict = (
        F.when(is_deleted & (F.col("last_call") > recorded_at), "USED_AFTER_DELETION")
        .when(is_deleted & F.col("listed"), "LISTED_AFTER_DELETION")
        .when(is_deleted, "DELETED")
        .when(~F.col("listed"), "NOT_LISTED")
        .when(F.isnull("item"), "NOT_RECORDED")
        .otherwise("CONSISTENT")
    )
    return filter_registered_accounts(identities, accounts).select(
        *PRINCIPAL_KEY,
        "listed",
        recorded_at.alias("recorded_at"),
        "last_call",
        verdict.alias("verdict"),
    )

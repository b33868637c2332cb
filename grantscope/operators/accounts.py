"""Registry of audited accounts and their settings.

The registry grows with the organization, and any table may be heavily skewed towards one account,
so no broadcast hint is used: :func:`join_skewed` defers to Spark's broadcast size threshold.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.primitives.joins import join_skewed

DEFAULT_THRESHOLD_DAYS = 90
DEFAULT_ENVIRONMENT = "production"


def account_settings(accounts: DataFrame) -> DataFrame:
    """Return account settings with defaults applied; an empty bucket or topic becomes null."""
    return accounts.selectExpr(
        "account_id",
        "account_name",
        f"coalesce(environment, '{DEFAULT_ENVIRONMENT}') AS environment",
        f"coalesce(threshold_days, {DEFAULT_THRESHOLD_DAYS}) AS threshold_days",
        "nullif(reports_bucket, '') AS reports_bucket",
        "coalesce(notifications_enabled, false) AS notifications_enabled",
        "nullif(topic_arn, '') AS topic_arn",
    )


def attach_account_settings(
    df: DataFrame, accounts: DataFrame, *settings: str
) -> DataFrame:
    """The rows of registered accounts, each with the named settings of its account."""
    return join_skewed(
        df, account_settings(accounts).select("account_id", *settings), ["account_id"]
    )


def filter_registered_accounts(
    df: DataFrame, accounts: DataFrame, column: str = "account_id"
) -> DataFrame:
    """Keep rows where ``column`` is a registered account id."""
    account_ids = accounts.selectExpr(f"account_id AS {column}")
    return join_skewed(df, account_ids, [column], "left_semi").select(*df.columns)


def flag_registered(
    df: DataFrame, accounts: DataFrame, column: str, flag_col: str
) -> DataFrame:
    """Add a non-null boolean ``flag_col`` indicating whether ``column`` is a registered account id."""
    account_ids = accounts.selectExpr(f"account_id AS {column}", f"true AS {flag_col}")
    return join_skewed(df, account_ids, [column], "left").select(
        *df.columns, F.isnotnull(flag_col).alias(flag_col)
    )

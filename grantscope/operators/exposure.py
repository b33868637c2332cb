"""Find external access granted by an account's resource and trust policies."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.functions.arns import extract_account_id, principal_account
from grantscope.operators.access import access_status
from grantscope.operators.accounts import (
    attach_account_settings,
    flag_registered,
    filter_registered_accounts,
)
from grantscope.operators.statements import (
    STATEMENT_KEY,
    allow_statements,
    lower_case_actions,
)
from grantscope.operators.usage import calls_until
from grantscope.primitives.planning import large

SHARING_POLICY_KINDS = ("resource", "trust")

# The zone of trust of a scan: the owning account alone, or all registered accounts.
ACCOUNT_SCOPE = "ACCOUNT"
ORGANIZATION_SCOPE = "ORGANIZATION"
SCOPES = (ACCOUNT_SCOPE, ORGANIZATION_SCOPE)


def external_access_findings(
    statements: DataFrame, accounts: DataFrame, scope: str = ACCOUNT_SCOPE
) -> DataFrame:
    """Return one finding per ``Allow`` statement and principal that is public or outside the zone of trust.

    Service principals are skipped. Conditions are flagged but not evaluated, and ``Deny`` statements
    are ignored; :mod:`grantscope.operators.reachability` takes both into account.
    """
    if scope not in SCOPES:
        raise ValueError(f"scope must be one of {SCOPES}, not {scope!r}")
    findings = (
        filter_registered_accounts(
            allow_statements(statements, *SHARING_POLICY_KINDS), accounts
        )
        .select("*", F.inline_outer("principals"))
        .where("principal_type != 'Service'")
        .select(
            *STATEMENT_KEY,
            "principal_type",
            "principal",
            "account_id",
            F.col("owner_arn").alias("resource_arn"),
            "sid",
            principal_account(F.col("principal")).alias("principal_account"),
            (F.col("principal") == "*").alias("is_public"),
            "has_condition",
            "actions",
        )
        .where("is_public OR principal_account != account_id")
    )
    if scope == ACCOUNT_SCOPE:
        return findings
    return (
        flag_registered(findings, accounts, "principal_account", "trusted")
        .where("NOT trusted")
        .drop("trusted")
    )


def exposure_by_external_party(findings: DataFrame) -> DataFrame:
    """Aggregate findings by resource and external party (``outsider``), which is ``*`` or an account id."""
    external_party = (
        F.when(F.col("is_public"), "*")
        .otherwise(F.col("principal_account"))
        .alias("outsider")
    )
    return (
        findings.withColumn("action", F.explode_outer(lower_case_actions()))
        .groupBy("account_id", "resource_arn", external_party)
        .agg(
            F.count_distinct(*STATEMENT_KEY).alias("statement_count"),
            F.sort_array(F.collect_set("action")).alias("actions"),
            F.bool_and("has_condition").alias("always_conditional"),
        )
    )


def share_usage(
    findings: DataFrame, activity: DataFrame, accounts: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the successful call count, last use and access status per shared resource and external account."""
    share_key = ["account_id", "resource_arn", "principal_account"]
    usage = (
        calls_until(activity, as_of)
        .where("error_code IS NULL AND resource_arn IS NOT NULL")
        .withColumn("principal_account", extract_account_id("entity_arn"))
        .where("principal_account != account_id")
        .groupBy(*share_key)
        .agg(
            F.count_distinct("event_id").alias("calls"),
            F.max("event_time").alias("last_used_at"),
        )
    )
    shares = (
        findings.where("NOT is_public")
        .select(*share_key)
        .distinct()
        .join(large(usage), share_key, "left")
    )
    return attach_account_settings(shares, accounts, "threshold_days").select(
        *share_key,
        F.zeroifnull("calls").alias("calls"),
        "last_used_at",
        access_status("last_used_at", as_of, F.col("threshold_days")).alias("status"),
    )

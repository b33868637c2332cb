"""Action-level permission analysis: compare the actions that policies match with those actually called.

A wildcard can expand to many actions, so action sets are shuffled as bitmasks. Each service's sorted
action names are split into blocks of 64, and each action maps to one ``bit`` in one ``block``.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.functions.times import subtract_days
from grantscope.functions.wildcards import as_like_pattern, has_wildcard
from grantscope.operators.access import GRANT_KEY
from grantscope.operators.accounts import attach_account_settings
from grantscope.operators.inventory import PRINCIPAL_KEY
from grantscope.operators.statements import (
    OWNER_KEY,
    STATEMENT_KEY,
    allow_statements,
    applies_to_all_resources,
)
from grantscope.operators.usage import rekey_by_principal, last_activity
from grantscope.primitives.joins import join_skewed
from grantscope.primitives.planning import large

BLOCK_KEY = ("service_namespace", "block")

_SORTED_NAMES = (
    "sort_array(array_distinct(array_compact(actions.action_name))) AS names"
)


def catalog_actions(catalog: DataFrame) -> DataFrame:
    """Return one row per named catalog action, with its service, ``access_level``, ``block`` and ``bit``."""
    return (
        catalog.selectExpr("service_namespace", _SORTED_NAMES, "inline(actions)")
        .where("action_name IS NOT NULL")
        .withColumn("number", F.expr("int(array_position(names, action_name)) - 1"))
        .selectExpr(
            "service_namespace",
            "action_name",
            "access_level",
            "number div 64 AS block",
            "shiftleft(1L, number % 64) AS bit",
        )
    )


def with_block_action_names(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the action ``names`` for each row's block, as required by :func:`decode_action_mask`."""
    blocks = (
        catalog.selectExpr("service_namespace", _SORTED_NAMES)
        .selectExpr("*", "explode(sequence(0, array_size(names) div 64)) AS block")
        .selectExpr(*BLOCK_KEY, "slice(names, int(block) * 64 + 1, 64) AS names")
    )
    return join_skewed(df, blocks, BLOCK_KEY, "left")


def decode_action_mask(mask: str) -> Column:
    """Decode a bitmask, given as a SQL expression, into a sorted array of action names."""
    return F.expr(f"filter(names, (name, place) -> getbit({mask}, place) = 1)")


def match_actions(
    statements: DataFrame, catalog: DataFrame, how: str = "inner"
) -> DataFrame:
    """Return one row per statement, action ``pattern`` and matching catalog action.

    Matching is case-insensitive. With ``how="left"``, an unmatched pattern keeps a row with a null
    ``action_name``, and a statement without actions keeps a row with a null ``pattern``.

    To allow an equi-join, each catalog action is exploded to three join keys: its full name,
    ``<service>:*`` and ``*``. Each pattern joins on the most specific key that covers all its matches.
    """
    pattern = F.col("_pattern")
    service_wildcard = F.concat(F.substring_index(pattern, ":", 1), F.lit(":*"))
    prefix = F.rtrim(pattern, F.lit("*"))
    temp_columns = {
        "_wanted": F.when(
            has_wildcard(pattern) & pattern.contains(":"), service_wildcard
        ).otherwise(pattern),
        "_stem": prefix,
        "_like": F.when(has_wildcard(prefix), as_like_pattern(pattern)),
    }
    patterns = (
        statements.withColumn("pattern", F.explode_outer("actions"))
        .withColumn("_pattern", F.lower("pattern"))
        .withColumns(temp_columns)
    )
    candidates = (
        catalog_actions(catalog)
        .withColumn("_action", F.expr("lower(service_namespace || ':' || action_name)"))
        .withColumn(
            "_offered",
            F.expr("explode(array('*', lower(service_namespace) || ':*', _action))"),
        )
    )
    # Most patterns are plain prefixes, so startswith avoids compiling a LIKE pattern for each candidate.
    condition = F.expr(
        "_wanted <=> _offered AND if(_like IS NULL, startswith(_action, _stem), _action LIKE _like)"
    )
    return patterns.join(candidates, condition, how).drop(
        "actions", "_pattern", *temp_columns, "_action", "_offered"
    )


def granted_masks(statements: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return bitmasks per owner and block marking the ``granted`` actions and which of them are ``unconditional``.

    Only an unconditional ``Deny`` on all resources overrides an ``Allow``.
    """
    is_allow = F.col("effect") == "Allow"
    is_blanket_deny = (
        (F.col("effect") == "Deny")
        & ~F.col("has_condition")
        & applies_to_all_resources()
    )
    rules = (
        statements.where("policy_kind = 'identity'")
        .where(is_allow | is_blanket_deny)
        .select(*OWNER_KEY, "actions", "has_condition", is_allow.alias("allows"))
    )
    return (
        match_actions(rules, catalog)
        .groupBy(*OWNER_KEY, *BLOCK_KEY)
        .agg(
            F.expr(
                "bit_or(if(allows, bit, 0)) & ~bit_or(if(allows, 0, bit)) AS granted"
            ),
            F.expr("bit_or(if(has_condition, 0, bit)) AS unconditional"),
        )
        .where("granted != 0")
    )


def called_masks(
    activity: DataFrame, catalog: DataFrame, accounts: DataFrame, as_of: datetime
) -> DataFrame:
    """Return a bitmask per principal and block of the catalog actions ``called`` within the account's threshold."""
    last_calls = last_activity(activity, as_of, per=[*GRANT_KEY, "action_name"])
    recent_calls = attach_account_settings(
        last_calls, accounts, "threshold_days"
    ).where(F.col("last_event_time") >= subtract_days(as_of, F.col("threshold_days")))
    return (
        join_skewed(
            recent_calls, catalog_actions(catalog), ["service_namespace", "action_name"]
        )
        .groupBy(*PRINCIPAL_KEY, *BLOCK_KEY)
        .agg(F.bit_or("bit").alias("called"))
    )


def granted_actions(statements: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per owner and granted action; ``only_conditional`` is true if every grant has a condition."""
    return (
        with_block_action_names(granted_masks(statements, catalog), catalog)
        .select("*", F.posexplode("names").alias("place", "action_name"))
        .where("getbit(granted, place) = 1")
        .selectExpr(
            *OWNER_KEY,
            "service_namespace",
            "action_name",
            "getbit(unconditional, place) = 0 AS only_conditional",
        )
    )


def unused_actions(
    granted: DataFrame, called: DataFrame, audited: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Count granted and used actions, and list the unused ones, per audited principal and service."""
    joined_masks = (
        rekey_by_principal(granted)
        .join(large(called), [*PRINCIPAL_KEY, *BLOCK_KEY], "left")
        .join(large(audited), list(PRINCIPAL_KEY), "left_semi")
        .fillna(0, "called")
    )
    return (
        with_block_action_names(joined_masks, catalog)
        .groupBy(*GRANT_KEY)
        .agg(
            F.expr("sum(bit_count(granted)) AS granted_count"),
            F.expr("sum(bit_count(granted & called)) AS used_count"),
            F.sort_array(
                F.flatten(F.collect_list(decode_action_mask("granted & ~called")))
            ).alias("unused_action_names"),
        )
    )


def risky_statements(statements: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per identity ``Allow`` statement and ``risk``, with the offending patterns as ``evidence``."""
    pattern = F.col("pattern")
    on_all_resources = F.col("everywhere")
    risk_checks = {
        "FULL_ADMIN": on_all_resources & (pattern == "*"),
        "SERVICE_WILDCARD": pattern.endswith(":*"),
        "CHANGES_PERMISSIONS": on_all_resources
        & (F.col("access_level") == "Permissions"),
        "UNKNOWN_ACTION": pattern.isNotNull() & F.isnull("action_name"),
        "UNSUPPORTED": F.col("unsupported"),
    }
    identity_allows = allow_statements(statements, "identity").select(
        *STATEMENT_KEY,
        *OWNER_KEY,
        "actions",
        "has_condition",
        "unsupported",
        applies_to_all_resources().alias("everywhere"),
    )
    evidence = F.sort_array(
        F.collect_set(F.when(F.col("risk") != "UNSUPPORTED", pattern))
    )
    return (
        match_actions(identity_allows, catalog, "left")
        .withColumn(
            "risk",
            F.explode(
                F.array(
                    *(
                        F.when(condition, risk)
                        for risk, condition in risk_checks.items()
                    )
                )
            ),
        )
        .where(F.isnotnull("risk"))
        .groupBy(*STATEMENT_KEY, "risk", *OWNER_KEY)
        .agg(
            evidence.alias("evidence"),
            F.bool_or("has_condition").alias("has_condition"),
        )
    )

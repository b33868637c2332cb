"""IAM compliance rules and their conformance pack.

Each rule is a predicate on a parsed configuration item: true for a violation, false if compliant,
null if there is insufficient data. Batch evaluation, history and streaming share these predicates.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.functions.times import (
    DAY,
    SECOND,
    TimestampLike,
    subtract_days,
    timestamp_literal,
    elapsed_units,
)
from grantscope.operators import inventory
from grantscope.operators.accounts import filter_registered_accounts
from grantscope.operators.configuration import (
    ITEM_KEY,
    ITEM_ORDER,
    RESOURCE_KEY,
    items_until,
)
from grantscope.operators.resource_settings import (
    ACCESS_KEY,
    ACCOUNT_SECURITY,
    USER,
    account_security,
    if_readable,
    with_settings,
)
from grantscope.primitives.joins import union_by_name
from grantscope.primitives.planning import large
from grantscope.primitives.timelines import collapse_runs

COMPLIANT = "COMPLIANT"
NON_COMPLIANT = "NON_COMPLIANT"
INSUFFICIENT_DATA = "INSUFFICIENT_DATA"

# Conformance pack name, rule names and the pack's only parameter.
PACK_NAME = "iam-best-practices"
PASSWORD_POLICY = "iam-password-policy"
USER_NO_POLICIES = "iam-user-no-policies-check"
ACCESS_KEYS_ROTATED = "access-keys-rotated"
ROOT_MFA = "root-account-mfa-enabled"
ROOT_ACCESS_KEY = "iam-root-access-key-check"
MAX_KEY_AGE_DAYS = 90

RULE_RESOURCE_TYPES = {
    PASSWORD_POLICY: ACCOUNT_SECURITY,
    USER_NO_POLICIES: USER,
    ACCESS_KEYS_ROTATED: ACCESS_KEY,
    ROOT_MFA: ACCOUNT_SECURITY,
    ROOT_ACCESS_KEY: ACCOUNT_SECURITY,
}


@dataclass(frozen=True)
class PasswordRequirements:
    """Requirements a password policy must meet for strict compliance."""

    minimum_length: int = 14
    require_symbols: bool = True
    require_numbers: bool = True
    max_age_days: int = 90

    def failed_checks(self, policy: Column) -> Column:
        """Return the names of the ``policy`` fields that are unset or do not meet the requirements."""
        checks = {
            "minimum_length": policy["minimum_length"] >= self.minimum_length,
            "require_symbols": policy["require_symbols"]
            | F.lit(not self.require_symbols),
            "require_numbers": policy["require_numbers"]
            | F.lit(not self.require_numbers),
            "max_age_days": policy["max_age_days"] <= self.max_age_days,
        }
        return F.array_compact(
            F.array(
                *(
                    F.when(passed, None).otherwise(name)
                    for name, passed in checks.items()
                )
            )
        )


def _direct_policy_count() -> Column:
    direct_policies = F.filter(
        "policies", lambda policy: policy["attachment"].isin("inline", "managed")
    )
    return if_readable(F.zeroifnull(F.array_size(direct_policies)).cast("long"))


def _setting_violations() -> dict[str, Column]:
    """Return the violation predicates for rules that depend only on an item's settings, not on time."""
    return {
        PASSWORD_POLICY: if_readable(F.isnull("password_policy")),
        USER_NO_POLICIES: _direct_policy_count() > 0,
        ROOT_MFA: ~F.col("root_mfa_enabled"),
        ROOT_ACCESS_KEY: F.col("root_access_key_count") > 0,
    }


def compliance_status(is_violation: Column) -> Column:
    """Map a nullable violation flag to a compliance status; null becomes ``INSUFFICIENT_DATA``."""
    return (
        F.when(is_violation, NON_COMPLIANT)
        .when(~is_violation, COMPLIANT)
        .otherwise(INSUFFICIENT_DATA)
    )


def _join_account_security(accounts: DataFrame, current_items: DataFrame) -> DataFrame:
    return accounts.select("account_id").join(
        large(account_security(current_items)), "account_id", "left"
    )


def evaluate_account_rules(
    accounts: DataFrame, current_items: DataFrame, *rule_names: str
) -> DataFrame:
    """Evaluate account-level rules for every registered account, reading its settings once."""
    predicates = _setting_violations()
    return _evaluate_accounts(
        accounts, current_items, {name: predicates[name] for name in rule_names}
    )


def _evaluate_accounts(
    accounts: DataFrame, current_items: DataFrame, predicates: dict[str, Column]
) -> DataFrame:
    return (
        _join_account_security(accounts, current_items)
        .select("account_id", "captured_at", F.inline(_rule_outcomes(predicates)))
        .select(
            "account_id",
            "rule_name",
            "captured_at",
            compliance_status(F.col("breach")).alias("compliance"),
        )
    )


def _rule_outcomes(predicates: dict[str, Column]) -> Column:
    return F.array(
        *(
            F.struct(F.lit(name).alias("rule_name"), predicate.alias("breach"))
            for name, predicate in predicates.items()
        )
    )


def rule_root_mfa(accounts: DataFrame, current_items: DataFrame) -> DataFrame:
    """Check that each account's root user has multi-factor authentication enabled."""
    return evaluate_account_rules(accounts, current_items, ROOT_MFA)


def rule_root_access_key(accounts: DataFrame, current_items: DataFrame) -> DataFrame:
    """Check that each account's root user has no access keys."""
    return evaluate_account_rules(accounts, current_items, ROOT_ACCESS_KEY)


def rule_password_policy(
    accounts: DataFrame,
    current_items: DataFrame,
    requirements: PasswordRequirements = PasswordRequirements(),
) -> DataFrame:
    """Check whether each account has a password policy, and whether it also meets ``requirements``."""
    is_missing = _setting_violations()[PASSWORD_POLICY]
    failed_checks = F.when(is_missing, F.lit(["password_policy"])).when(
        ~is_missing, requirements.failed_checks(F.col("password_policy"))
    )
    return _join_account_security(accounts, current_items).select(
        "account_id",
        compliance_status(is_missing).alias("compliance"),
        compliance_status(F.array_size(failed_checks) > 0).alias("strict_compliance"),
        F.coalesce(failed_checks, F.array()).alias("failed_checks"),
    )


def rule_user_no_policies(
    accounts: DataFrame, current_items: DataFrame, principals: DataFrame
) -> DataFrame:
    """Check that each user in ``principals`` gets permissions only through groups."""
    users = filter_registered_accounts(
        principals.where(F.col("entity_type") == inventory.USER), accounts
    )
    policy_counts = with_settings(current_items, USER).select(
        "account_id",
        F.col("resource_id").alias("entity_arn"),
        _direct_policy_count().alias("direct_policies"),
    )
    return users.join(
        large(policy_counts), list(inventory.PRINCIPAL_KEY), "left"
    ).select(
        *inventory.PRINCIPAL_KEY,
        "direct_policies",
        compliance_status(F.col("direct_policies") > 0).alias("compliance"),
    )


def rule_access_keys_rotated(
    accounts: DataFrame,
    current_items: DataFrame,
    as_of: datetime,
    max_age_days: int = MAX_KEY_AGE_DAYS,
) -> DataFrame:
    """Check that each access key is at most ``max_age_days`` old, skipping keys known to be inactive."""
    is_overdue = F.when(
        F.col("active"), F.col("created_at") < subtract_days(as_of, max_age_days)
    )
    return (
        filter_registered_accounts(with_settings(current_items, ACCESS_KEY), accounts)
        .where("active IS NOT FALSE")
        .select(
            "account_id",
            F.col("resource_id").alias("key_id"),
            "entity_arn",
            "created_at",
            elapsed_units("created_at", as_of, DAY).alias("age_days"),
            compliance_status(is_overdue).alias("compliance"),
        )
    )


def evaluate_rules(
    accounts: DataFrame,
    current_items: DataFrame,
    principals: DataFrame,
    as_of: datetime,
    max_key_age_days: int = MAX_KEY_AGE_DAYS,
    password_requirements: PasswordRequirements | None = None,
) -> DataFrame:
    """Evaluate all five rules, returning ``compliance`` per account, rule and resource.

    Without ``password_requirements``, any password policy passes.
    """
    predicates = {
        name: predicate
        for name, predicate in _setting_violations().items()
        if RULE_RESOURCE_TYPES[name] == ACCOUNT_SECURITY
    }
    if password_requirements is not None:
        failed_checks = password_requirements.failed_checks(F.col("password_policy"))
        predicates[PASSWORD_POLICY] = if_readable(F.array_size(failed_checks) > 0)

    def normalize_results(
        results: DataFrame, rule_name: Column, resource_type: str, id_column: str
    ) -> DataFrame:
        return results.select(
            "account_id",
            rule_name.alias("rule_name"),
            F.lit(resource_type).alias("resource_type"),
            F.col(id_column).alias("resource_id"),
            "compliance",
        )

    account_results = _evaluate_accounts(accounts, current_items, predicates)
    user_results = rule_user_no_policies(accounts, current_items, principals)
    key_results = rule_access_keys_rotated(
        accounts, current_items, as_of, max_key_age_days
    )
    return union_by_name(
        [
            normalize_results(
                account_results, F.col("rule_name"), ACCOUNT_SECURITY, "account_id"
            ),
            normalize_results(
                user_results, F.lit(USER_NO_POLICIES), USER, "entity_arn"
            ),
            normalize_results(
                key_results, F.lit(ACCESS_KEYS_ROTATED), ACCESS_KEY, "key_id"
            ),
        ]
    )


def evaluation_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Full outer join two sets of evaluations and flag changes.

    ``old_compliance`` or ``new_compliance`` is null where that side has no matching evaluation.
    """
    join_keys = ["account_id", "rule_name", "resource_id"]
    return (
        old.selectExpr(*join_keys, "compliance AS old_compliance")
        .join(
            new.selectExpr(*join_keys, "compliance AS new_compliance"),
            join_keys,
            "full",
        )
        .withColumn("changed", ~F.equal_null("old_compliance", "new_compliance"))
    )


def conformance_pack(
    evaluations: DataFrame, accounts: DataFrame, pack_name: str = PACK_NAME
) -> DataFrame:
    """Compute status counts and a ``verdict`` per account and rule, with a pack-level rollup under ``pack_name``.

    ``NON_COMPLIANT`` takes precedence, followed by ``INSUFFICIENT_DATA``, then ``COMPLIANT``.
    """
    exploded = evaluations.withColumn(
        "rule_name", F.explode(F.array("rule_name", F.lit(pack_name)))
    )
    expected = accounts.select(
        "account_id",
        F.explode(F.lit([*RULE_RESOURCE_TYPES, pack_name])).alias("rule_name"),
    )
    counters = [
        F.count_if(F.col("compliance") == status).alias(status.lower())
        for status in (COMPLIANT, NON_COMPLIANT, INSUFFICIENT_DATA)
    ]
    is_violation = F.when(F.col("non_compliant") > 0, True).when(
        F.col("insufficient_data") == 0, False
    )
    return (
        union_by_name([exploded, expected])
        .groupBy("account_id", "rule_name")
        .agg(*counters)
        .withColumn("verdict", compliance_status(is_violation))
    )


def evaluate_config_items(items: DataFrame) -> DataFrame:
    """Return the ``failed_rules`` of each configuration item covered by a rule. Supports streaming DataFrames.

    Key rotation depends on the evaluation time, so access keys get ``active_since`` instead, for :func:`violations`.
    """

    def is_existing_resource(resource_type: str) -> Column:
        return ~F.col("deleted") & (F.col("resource_type") == resource_type)

    failures = [
        F.when(is_existing_resource(RULE_RESOURCE_TYPES[name]) & predicate, name)
        for name, predicate in _setting_violations().items()
    ]
    return with_settings(items, ACCOUNT_SECURITY, USER, ACCESS_KEY).select(
        *ITEM_KEY,
        "captured_at",
        F.array_compact(F.array(*failures)).alias("failed_rules"),
        F.when(
            is_existing_resource(ACCESS_KEY) & F.col("active"), F.col("created_at")
        ).alias("active_since"),
    )


def is_key_overdue(
    as_of: TimestampLike, max_age_days: int = MAX_KEY_AGE_DAYS
) -> Column:
    """Check whether an :func:`evaluate_config_items` row is an active key overdue for rotation at ``as_of``.

    The result is never null.
    """
    return F.coalesce(
        F.col("active_since") < subtract_days(as_of, max_age_days), F.lit(False)
    )


def violations(evaluated_items: DataFrame, as_of: TimestampLike) -> DataFrame:
    """Explode :func:`evaluate_config_items` output into one row per item and rule violated at ``as_of``."""
    rule_names = F.when(is_key_overdue(as_of), F.lit([ACCESS_KEYS_ROTATED])).otherwise(
        F.col("failed_rules")
    )
    return evaluated_items.select(
        "account_id",
        "resource_id",
        F.explode(rule_names).alias("rule_name"),
        "captured_at",
    )


def noncompliance_episodes(items: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row per continuous period in which an account or user violates a rule.

    Key rotation is excluded because a key can become overdue without a new configuration item being recorded.
    """
    account_rules = [
        name
        for name, resource_type in RULE_RESOURCE_TYPES.items()
        if resource_type == ACCOUNT_SECURITY
    ]
    applicable_rules = F.when(
        F.col("resource_type") == USER, F.lit([USER_NO_POLICIES])
    ).otherwise(F.lit(account_rules))
    checks = (
        evaluate_config_items(
            items_until(items, as_of).where(F.col("resource_type") != ACCESS_KEY)
        )
        .distinct()
        .withColumn("rule_name", F.explode(applicable_rules))
    )
    is_violation = F.array_contains("failed_rules", F.col("rule_name"))
    duration = elapsed_units(
        "started_at", F.coalesce("ended_at", timestamp_literal(as_of)), SECOND
    )
    return (
        collapse_runs(checks, [*RESOURCE_KEY, "rule_name"], *ITEM_ORDER, is_violation)
        .where("state")
        .select(
            "account_id",
            "resource_id",
            "rule_name",
            F.col("first_seq").alias("first_item_seq"),
            "started_at",
            "ended_at",
            duration.alias("duration_seconds"),
        )
    )

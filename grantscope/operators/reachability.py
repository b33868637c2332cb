"""Determine which public and cross-account grants give external principals effective access.

The basic exposure scan reads only ``Allow`` statements. This module also evaluates their conditions and
negated fields, the resource's ``Deny`` statements and its recorded configuration. It is conservative:
a grant is considered reachable unless the policies prove that it allows no external access.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.functions.arns import is_account_principal, principal_account
from grantscope.functions.wildcards import covers, may_overlap
from grantscope.operators import conditions
from grantscope.operators.accounts import flag_registered, filter_registered_accounts
from grantscope.operators.configuration import ITEM_ORDER, RESOURCE_KEY, items_until
from grantscope.operators.denials import FINDING_KEY, public_principal, names_outsider
from grantscope.operators.exposure import SHARING_POLICY_KINDS
from grantscope.operators.resource_settings import BUCKET, with_settings
from grantscope.operators.statements import lower_case_actions, policy_statements
from grantscope.primitives.joins import join_skewed, latest_per_key, union_by_name
from grantscope.workspace import checkpoint

_RESOURCE_KEY = ("account_id", "resource_arn")


def effective_exposure(
    policies: DataFrame, accounts: DataFrame, config_items: DataFrame, as_of: datetime
) -> DataFrame:
    """Return one row per statement and external principal, with the first ``verdict`` that applies.

    - ``GRANTS_NOTHING``: the statement has no actions, or negates them all.
    - ``CONDITION_EXCLUDES``: its condition has expired, or allows only other accounts.
    - ``DENIED``: all its actions are covered by ``Deny`` statements with no exemption for the principal.
    - ``BLOCKED``: the bucket has a public policy but restricts such policies, blocking all external access.
    - ``GUARDED``: reachable only by satisfying the listed ``guards``, such as a network or a secret.
    - ``OPEN``: reachable without restrictions.

    ``reachable`` is true for the last two, and ``effective_actions`` then lists the remaining actions,
    subject to the ``excepted_actions`` of a ``NotAction``. An ``Allow`` with ``NotPrincipal`` counts as public.
    ``recorded_deleted`` flags that the resource may have been deleted; this does not affect the verdict,
    as its policy still exists. ``unevaluated_denial`` flags that a ``Deny`` covers one of the remaining
    actions under a condition that could not be evaluated, so the verdict may overstate the exposure.
    """
    sharing_policies = filter_registered_accounts(
        policies.where(F.col("policy_kind").isin(*SHARING_POLICY_KINDS)), accounts
    )
    statements = checkpoint(
        policy_statements(sharing_policies, with_negations=True)
        .withColumnRenamed("owner_arn", "resource_arn")
        .withColumns(
            {
                "actions": lower_case_actions(),
                "clauses": conditions.clauses("condition_json"),
            }
        )
    )
    grants = checkpoint(_external_grants(statements, as_of))
    evaluated = grants.join(
        _apply_deny_rules(grants, _deny_rules(statements)), list(FINDING_KEY), "left"
    )
    evaluated = join_skewed(
        evaluated, _resource_states(grants, config_items, as_of), _RESOURCE_KEY, "left"
    )

    guards = F.sort_array(
        F.array_union("requirements.kind", F.coalesce("denial_guards", F.array()))
    )
    verdict = (
        F.when(F.array_size("actions") == 0, "GRANTS_NOTHING")
        .when(F.col("excluded"), "CONDITION_EXCLUDES")
        .when(F.array_size("undenied") == 0, "DENIED")
        .when(F.col("blocked"), "BLOCKED")
        .when(F.array_size(guards) > 0, "GUARDED")
        .otherwise("OPEN")
    )
    is_reachable = verdict.isin("GUARDED", "OPEN")
    return flag_registered(
        evaluated, accounts, "principal_account", "in_organization"
    ).select(
        *FINDING_KEY,
        *_RESOURCE_KEY,
        "principal_account",
        "is_public",
        "in_organization",
        "negated",
        verdict.alias("verdict"),
        is_reachable.alias("reachable"),
        guards.alias("guards"),
        F.when(is_reachable, F.col("undenied"))
        .otherwise(F.array())
        .alias("effective_actions"),
        "excepted_actions",
        F.isnotnull("deleted").alias("recorded_deleted"),
        (is_reachable & F.col("unevaluated").eqNullSafe(True)).alias(
            "unevaluated_denial"
        ),
    )


def _excludes_external_principals(guard: Column) -> Column:
    """Return whether an account guard excludes every external identity covered by the row's principal."""
    external_accounts = F.array_remove(guard["accounts"], F.col("account_id"))
    is_allowed = F.when(
        F.col("is_public"), F.array_size(external_accounts) > 0
    ).otherwise(F.array_contains(external_accounts, F.col("principal_account")))
    return F.coalesce(~is_allowed, F.lit(False))


def _external_grants(statements: DataFrame, as_of: datetime) -> DataFrame:
    def add_wildcard_if_negated(
        values: Column, negation_applies: Column, wildcard: Column
    ) -> Column:
        return F.when(
            negation_applies, F.array_union(values, F.array(wildcard))
        ).otherwise(values)

    principals = add_wildcard_if_negated(
        F.col("principals"),
        ~F.array_contains("not_principals.principal", "*"),
        public_principal(),
    )
    # In a resource policy, wildcards cover only that service's actions on the resource and its sub-resources.
    service = F.expr(
        "if(policy_kind = 'trust', 'sts', nullif(split_part(resource_arn, ':', 3), ''))"
    )
    all_actions = F.concat_ws(":", F.lower(service), F.lit("*"))
    excludes_all_actions = F.exists(
        "not_actions", lambda action: F.lower(action).isin(F.lit("*"), all_actions)
    )
    scoped_actions = F.transform(
        "actions", lambda action: F.when(action == "*", all_actions).otherwise(action)
    )
    excludes_all_resources = F.array_contains("not_resources", "*")
    actions = F.when(excludes_all_resources, F.array()).otherwise(
        add_wildcard_if_negated(scoped_actions, ~excludes_all_actions, all_actions)
    )
    default_resources = F.expr(
        "if(policy_kind = 'trust', array(resource_arn), array(resource_arn, resource_arn || '/*'))"
    )
    covers_all_resources = (F.array_size("resources") == 0) | F.array_contains(
        "resources", "*"
    )
    return (
        statements.where("effect = 'Allow'")
        .select("*", F.inline(principals))
        .select(
            *FINDING_KEY,
            *_RESOURCE_KEY,
            "clauses",
            principal_account(F.col("principal")).alias("principal_account"),
            (F.col("principal") == "*").alias("is_public"),
            F.expr(
                "not_principals IS NOT NULL OR coalesce(not_actions, not_resources) IS NOT NULL AS negated"
            ),
            actions.alias("actions"),
            F.coalesce("not_actions", F.array()).alias("excepted_actions"),
            F.when(covers_all_resources, default_resources)
            .otherwise(F.col("resources"))
            .alias("resources"),
            conditions.requirements("clauses").alias("requirements"),
        )
        .where(
            "principal_type != 'Service' AND (is_public OR principal_account != account_id)"
        )
        .withColumn(
            "excluded",
            F.exists("requirements", _excludes_external_principals)
            | conditions.has_expired("clauses", as_of),
        )
        .drop("clauses")
    )


def _deny_rules(statements: DataFrame) -> DataFrame:
    """Return the distinct ``Deny`` rules per resource and ``target`` (a principal, an account or ``*``)."""

    def resolve_target(principal: Column) -> Column:
        return F.when(
            is_account_principal(principal), principal_account(principal)
        ).otherwise(principal)

    targets = F.when(F.isnotnull("not_principals"), F.lit(["*"])).otherwise(
        F.transform("principals.principal", resolve_target)
    )
    exempt_identities = F.filter(
        "not_principals", lambda principal: principal["principal_type"] != "Service"
    )
    covers_entire_role = (F.col("policy_kind") == "trust") & F.isnull("not_resources")
    return (
        statements.where("effect = 'Deny'")
        .select(
            *_RESOURCE_KEY,
            conditions.exemptions("clauses").alias("exemptions"),
            conditions.non_exemption_clauses("clauses").alias("tests"),
            F.col("not_principals").alias("spared_principals"),
            conditions.account_guard(exempt_identities["principal"]).alias(
                "spared_accounts"
            ),
            F.col("actions").alias("denied_actions"),
            F.expr("transform(not_actions, action -> lower(action)) AS spared_actions"),
            F.when(covers_entire_role, F.lit(["*"]))
            .otherwise(F.col("resources"))
            .alias("denied_resources"),
            F.col("not_resources").alias("spared_resources"),
            targets.alias("target"),
        )
        .withColumn("target", F.explode("target"))
        .distinct()
    )


def _apply_deny_rules(grants: DataFrame, deny_rules: DataFrame) -> DataFrame:
    """Return the ``undenied`` actions, ``denial_guards`` and ``unevaluated`` flag for each finding.

    ``denial_guards`` is null unless every undenied action has a guard.
    """

    def in_deny_scope(denied_column: str, exempt_column: str, value: Column) -> Column:
        is_covered = F.exists(denied_column, lambda pattern: covers(pattern, value))
        return is_covered | ~F.exists(
            exempt_column, lambda pattern: may_overlap(pattern, value)
        )

    condition_state = conditions.deny_condition_state(
        F.col("tests"), F.col("principal_account")
    )
    rule_matches = (
        in_deny_scope("denied_actions", "spared_actions", F.col("action"))
        & F.forall(
            "resources",
            lambda resource: in_deny_scope(
                "denied_resources", "spared_resources", resource
            ),
        )
        & ~F.coalesce(names_outsider("spared_principals"), F.lit(False))
    )
    rule_applies = rule_matches & (condition_state == conditions.HOLDS)
    # Individual identities exempted by NotPrincipal can still use a grant to their account or a public grant.
    is_broad_grant = F.col("is_public") | is_account_principal(F.col("principal"))
    has_exempt_identities = (
        F.isnotnull("spared_principals")
        & is_broad_grant
        & ~_excludes_external_principals(F.col("spared_accounts"))
    )
    exemption_kinds = F.array_append(
        F.filter("exemptions", lambda guard: ~_excludes_external_principals(guard))[
            "kind"
        ],
        F.when(has_exempt_identities, conditions.ACCOUNT_GUARD),
    )
    requests = grants.withColumn("action", F.explode("actions")).withColumn(
        "target",
        F.expr(
            "explode(array_distinct(array('*', principal, coalesce(principal_account, '*'))))"
        ),
    )
    return (
        join_skewed(requests, deny_rules, [*_RESOURCE_KEY, "target"], "left")
        .withColumn("way_in", F.array_min(exemption_kinds))
        .groupBy(*FINDING_KEY, "action")
        .agg(
            (F.count_if(rule_applies & F.isnull("way_in")) == 0).alias("undenied"),
            F.min(F.when(rule_applies, F.col("way_in"))).alias("guard"),
            F.bool_or(rule_matches & (condition_state == conditions.UNKNOWN)).alias(
                "unevaluated"
            ),
        )
        .groupBy(*FINDING_KEY)
        .agg(
            F.expr("sort_array(collect_set(if(undenied, action, NULL)))").alias(
                "undenied"
            ),
            F.expr(
                "if(bool_and(guard IS NOT NULL OR NOT undenied), collect_set(if(undenied, guard, NULL)), NULL)"
            ).alias("denial_guards"),
            F.expr("bool_or(undenied AND unevaluated) AS unevaluated"),
        )
    )


def _resource_states(
    grants: DataFrame, config_items: DataFrame, as_of: datetime
) -> DataFrame:
    """Return resources that are ``deleted``, or ``blocked`` by a bucket's restriction of public policies."""
    latest_items = latest_per_key(
        items_until(config_items, as_of), RESOURCE_KEY, *ITEM_ORDER
    )
    latest_items = latest_items.withColumnRenamed("resource_id", "resource_arn")
    deleted = (
        latest_items.groupBy(*_RESOURCE_KEY)
        .agg(F.bool_and("deleted").alias("deleted"))
        .where("deleted")
    )
    public_grants = grants.where(
        "is_public AND NOT excluded AND size(requirements) = 0 AND size(actions) > 0"
    )
    blocked = (
        with_settings(latest_items, BUCKET)
        .where("NOT deleted AND public_access_block.restrict_public_buckets")
        .join(public_grants.select(*_RESOURCE_KEY).distinct(), list(_RESOURCE_KEY))
        .selectExpr(*_RESOURCE_KEY, "true AS blocked")
    )
    return union_by_name([blocked, deleted])

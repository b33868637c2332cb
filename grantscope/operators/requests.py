"""Evaluate policy statements against individual requests (principal, action, resource).

A ``statement`` argument is a struct built by :func:`statement_rule`. Only the supplied policies are
evaluated; others, such as organization-level guardrails, are not taken into account.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.functions.arns import principal_account
from grantscope.functions.wildcards import matches
from grantscope.operators import conditions
from grantscope.operators.conditions import FAILS, HOLDS, UNKNOWN
from grantscope.operators.denials import FINDING_KEY, names_outsider, external_grants
from grantscope.operators.exposure import SHARING_POLICY_KINDS
from grantscope.operators.resource_settings import BUCKET, USER, with_settings
from grantscope.operators.statements import OWNER_KEY, STATEMENT_KEY
from grantscope.primitives.joins import join_skewed, union_by_name, deduplicate
from grantscope.primitives.planning import large
from grantscope.workspace import checkpoint

# STS actions that a trust policy can allow.
TRUST_ACTIONS = ["AssumeRole", "AssumeRoleWithSAML", "AssumeRoleWithWebIdentity"]
# Maps a statement's (effect, condition state) to a denial cause, in descending priority.
CAUSES = {
    ("Deny", HOLDS): "EXPLICIT_DENY",
    ("Deny", UNKNOWN): "POSSIBLE_DENY",
    ("Allow", HOLDS): "UNEXPLAINED",
    ("Allow", UNKNOWN): "CONDITIONAL_ALLOW",
}

_RESOURCE_KEY = ["account_id", "resource_arn"]


def statement_rule() -> Column:
    """Build a struct of the fields needed to evaluate a statement. Requires parsed negations."""
    array_cols = [
        f"{prefix}{name}"
        for name in ("principals", "actions", "resources")
        for prefix in ("", "not_")
    ]
    return F.struct(
        "effect",
        *array_cols,
        "any_resource",
        conditions.clauses("condition_json").alias("clauses"),
    )


def matches_action(statement: Column, service: Column, action: Column) -> Column:
    """Check whether the action matches ``Action`` or falls outside a ``NotAction``, ignoring case."""

    def matches_pattern(pattern: Column) -> Column:
        colon_pos = F.instr(pattern, ":")
        same_service = F.lower(F.left(pattern, colon_pos)) == F.concat(
            F.lower(service), F.lit(":")
        )
        return (pattern == "*") | (
            same_service
            & matches(F.lower(F.substr(pattern, colon_pos + 1)), F.lower(action))
        )

    return _matches_policy_element(
        statement, "actions", lambda patterns: F.exists(patterns, matches_pattern)
    )


def matches_resource(statement: Column, target: Column) -> Column:
    """Match ``target`` against ``Resource``/``NotResource``, case-sensitively. Always true if both are absent."""

    def has_match(patterns: Column) -> Column:
        return F.exists(patterns, lambda pattern: matches(pattern, target))

    return statement["any_resource"] | _matches_policy_element(
        statement, "resources", has_match
    )


def matches_principal(statement: Column) -> Column:
    """Check whether the row's ``principal`` matches ``Principal`` or falls outside a ``NotPrincipal``."""
    return _matches_policy_element(statement, "principals", names_outsider)


def _matches_policy_element(
    statement: Column, field: str, has_match: Callable[[Column], Column]
) -> Column:
    return has_match(statement[field]) | F.coalesce(
        ~has_match(statement[f"not_{field}"]), F.lit(False)
    )


def _statement_condition_state(
    statement: Column, source_ip: Column | None = None
) -> Column:
    is_allow = statement["effect"] == "Allow"
    return conditions.condition_state(
        statement["clauses"], F.col("principal_account"), is_allow, source_ip
    )


def diagnose_denied_calls(
    activity: DataFrame, statements: DataFrame, current_config: DataFrame
) -> DataFrame:
    """Return each denied call with its ``cause`` and the statement responsible.

    Causes in order of precedence: ``NO_CALLER``, ``EXPLICIT_DENY``, ``NO_ALLOW`` if no statement could allow
    the call, then the first match in :data:`CAUSES`. Evaluates the caller's own policies, its group policies,
    and resource policies that name it. Repeated requests are deduplicated and evaluated once.
    """
    request_cols = [
        "account_id",
        "entity_arn",
        "service_namespace",
        "action_name",
        "resource_arn",
        "source_ip",
    ]
    denied_events = activity.where("error_code = 'AccessDenied'").select(
        "event_id", F.struct(*request_cols).alias("request")
    )
    calls = checkpoint(deduplicate(denied_events, ["event_id"]))
    requests = calls.selectExpr(
        "request", "request.account_id", "request.entity_arn AS principal"
    ).distinct()
    users = with_settings(current_config, USER).selectExpr(
        "account_id", "resource_id AS principal", "groups"
    )
    identities = F.array_union(F.array("principal"), F.coalesce("groups", F.array()))
    policy_owners = (
        join_skewed(
            requests.where("principal IS NOT NULL"),
            large(users),
            ["account_id", "principal"],
            "left",
        )
        .select(
            "*",
            F.posexplode(
                F.array_prepend(identities, F.col("request.resource_arn"))
            ).alias("pos", "owner_arn"),
        )
        .select(
            "request", "principal", *OWNER_KEY, (F.col("pos") > 0).alias("of_caller")
        )
        .withColumn("principal_account", principal_account(F.col("principal")))
    )
    rules = statements.where(
        F.col("policy_kind").isin("identity", *SHARING_POLICY_KINDS)
    ).select(
        *STATEMENT_KEY,
        *OWNER_KEY,
        (F.col("policy_kind") == "identity").alias("of_caller"),
        statement_rule().alias("rule"),
    )
    rule, request = F.col("rule"), F.col("request")
    outcome = F.concat_ws(
        " ", rule["effect"], _statement_condition_state(rule, request["source_ip"])
    )
    best_matches = (
        join_skewed(policy_owners, large(rules), [*OWNER_KEY, "of_caller"])
        .where(F.col("of_caller") | matches_principal(rule))
        .where(
            matches_action(rule, request["service_namespace"], request["action_name"])
        )
        .where(matches_resource(rule, F.coalesce(request["resource_arn"], F.lit(""))))
        .withColumn(
            "rank",
            F.array_position(
                F.lit([" ".join(cause_key) for cause_key in CAUSES]), outcome
            ).cast("int"),
        )
        .where("rank > 0")
        .groupBy("request")
        .agg(
            F.min(F.struct("rank", *STATEMENT_KEY)).alias("best"),
            F.bool_or(rule["effect"] == "Allow").alias("allowed"),
        )
        .where("allowed OR best.rank = 1")
    )
    fallback_cause = F.when(request["entity_arn"].isNull(), "NO_CALLER").otherwise(
        "NO_ALLOW"
    )
    ranked_causes = [
        F.when(F.col("best.rank") == rank, name)
        for rank, name in enumerate(CAUSES.values(), 1)
    ]
    cause = F.coalesce(*ranked_causes, fallback_cause).alias("cause")
    return join_skewed(calls, best_matches, ["request"], "left").select(
        "event_id",
        "request.account_id",
        "request.entity_arn",
        cause,
        "best.policy_id",
        "best.statement_no",
    )


def open_actions(
    statements: DataFrame,
    accounts: DataFrame,
    catalog: DataFrame,
    current_config: DataFrame,
) -> DataFrame:
    """Return each exposure finding with its externally accessible actions and the first matching ``verdict``.

    - ``BLOCKED``: the finding is public and its bucket restricts public policies.
    - ``INEFFECTIVE``: its condition fails, or it allows none of the service's actions on the resource.
    - ``DENIED``: ``Deny`` statements whose conditions hold cover every allowed action.
    - ``REACHABLE``: its condition holds, and some remaining action is not covered by an indeterminate ``Deny``.
    - ``CONDITIONAL``: the remaining access depends on conditions that the policies alone cannot resolve.

    Actions are evaluated on the resource and, for buckets, on each path listed by the finding or a ``Deny``.
    """
    principal_statements = checkpoint(
        statements.where("not_principals IS NOT NULL OR size(principals) > 0")
    )
    rules = principal_statements.withColumnRenamed(
        "owner_arn", "resource_arn"
    ).withColumn("rule", statement_rule())
    service = F.expr(
        "if(policy_kind = 'trust', 'sts', split_part(resource_arn, ':', 3))"
    ).alias("service_namespace")
    service_actions = catalog.select(
        "service_namespace", F.array_compact("actions.action_name").alias("offered")
    )
    rule = F.col("rule")
    finding_cols = [*FINDING_KEY, *_RESOURCE_KEY, "is_public"]
    matched_actions = F.filter(
        "offered",
        lambda action: matches_action(rule, F.col("service_namespace"), action),
    )
    evaluation_cols = {
        "state": _statement_condition_state(rule),
        "covered": matched_actions,
    }
    findings = checkpoint(
        external_grants(principal_statements, accounts)
        .select(*finding_cols, "principal_account")
        .join(
            rules.select(*STATEMENT_KEY, "policy_kind", "rule", service),
            list(STATEMENT_KEY),
        )
        .transform(join_skewed, service_actions, ["service_namespace"], "left")
        .withColumn(
            "offered",
            F.coalesce(
                F.when(F.col("policy_kind") == "trust", F.lit(TRUST_ACTIONS)), "offered"
            ),
        )
        .withColumns(evaluation_cols)
    )
    denials = checkpoint(
        join_skewed(
            findings.drop("rule"),
            rules.where("effect = 'Deny'").select(*_RESOURCE_KEY, "rule"),
            _RESOURCE_KEY,
        )
        .where(matches_principal(rule))
        .withColumns(evaluation_cols)
    )
    restricted_buckets = with_settings(current_config, BUCKET).where(
        "public_access_block.restrict_public_buckets"
    )
    restricted_buckets = restricted_buckets.selectExpr(
        "account_id", "resource_id AS resource_arn", "true AS restricted"
    )
    verdict = (
        F.when(F.col("is_public") & F.col("restricted"), "BLOCKED")
        .when(F.isnull("open"), "INEFFECTIVE")
        .when(F.size("open") == 0, "DENIED")
        .when((F.col("state") == HOLDS) & F.col("undisputed"), "REACHABLE")
        .otherwise("CONDITIONAL")
    )
    remaining_actions = F.when(
        verdict.isin("REACHABLE", "CONDITIONAL"), F.col("open")
    ).otherwise(F.array())
    return (
        findings.join(_remaining_access(findings, denials), list(FINDING_KEY), "left")
        .transform(join_skewed, restricted_buckets, _RESOURCE_KEY, "left")
        .select(
            *finding_cols,
            verdict.alias("verdict"),
            remaining_actions.alias("open_actions"),
        )
    )


def _remaining_access(findings: DataFrame, denials: DataFrame) -> DataFrame:
    """Subtract denied actions from each finding that grants access.

    ``open`` lists the remaining actions; ``undisputed`` is true if any is not covered by an indeterminate ``Deny``.
    """
    rule = F.col("rule")
    denial = F.col("denial")
    target = F.col("target")

    def is_in_bucket(path: Column) -> Column:
        return (F.col("service_namespace") == "s3") & path.startswith(
            F.concat("resource_arn", F.lit("/"))
        )

    def collect_denied_actions(state: str) -> Column:
        applies = (denial["state"] == state) & matches_resource(denial["rule"], target)
        return F.flatten(F.collect_set(F.when(applies, denial["covered"])))

    paths = F.filter(
        F.concat(rule["resources"], F.coalesce(rule["not_resources"], F.array())),
        is_in_bucket,
    )
    exploded_target = F.explode(F.array_append(paths, F.col("resource_arn"))).alias(
        "target"
    )
    targets = (
        union_by_name([findings, denials])
        .select(*FINDING_KEY, exploded_target)
        .distinct()
    )
    applicable_grants = findings.where(
        (F.col("state") != FAILS) & (F.size("covered") > 0)
    ).select(*FINDING_KEY, "rule", "covered")
    applicable_denials = denials.where(F.col("state") != FAILS)
    return (
        applicable_grants.join(targets, list(FINDING_KEY))
        .where(matches_resource(rule, target))
        .join(
            applicable_denials.select(
                *FINDING_KEY, F.struct("rule", "state", "covered").alias("denial")
            ),
            list(FINDING_KEY),
            "left",
        )
        .groupBy(*FINDING_KEY, "target", "covered")
        .agg(
            F.array_except("covered", collect_denied_actions(HOLDS)).alias("left"),
            collect_denied_actions(UNKNOWN).alias("disputed"),
        )
        .groupBy(*FINDING_KEY)
        .agg(
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("left")))).alias(
                "open"
            ),
            F.bool_or(F.size(F.array_except("left", "disputed")) > 0).alias(
                "undisputed"
            ),
        )
    )

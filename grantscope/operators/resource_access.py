"""Resource-level audit: count the principals that can read, modify or share each resource, and those that do.

To avoid a cross join of principals and resources within an account, principals with identical rules
for a service are grouped into a profile. Each profile is evaluated once to get a baseline for resources
that none of its specific patterns match. Each distinct pattern is matched once across all profiles,
and resources that match the same patterns share one delta from that baseline.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.functions.times import subtract_days
from grantscope.functions.wildcards import has_wildcard, literal_prefix, matches
from grantscope.operators.access import GRANT_KEY
from grantscope.operators.accounts import (
    attach_account_settings,
    filter_registered_accounts,
)
from grantscope.operators.actions import match_actions
from grantscope.operators.inventory import PRINCIPAL_KEY
from grantscope.operators.resource_settings import USER, with_settings
from grantscope.operators.statements import OWNER_KEY, STATEMENT_KEY
from grantscope.operators.usage import last_activity
from grantscope.primitives.joins import join_skewed, join_tiled, union_by_name, total
from grantscope.primitives.planning import large
from grantscope.workspace import checkpoint

_SERVICE_KEY = ["account_id", "service_namespace"]
_RESOURCE_KEY = [*_SERVICE_KEY, "resource_arn"]
_PREFIX_KEY = [*_SERVICE_KEY, "start"]
_STEP_KEY = [*_SERVICE_KEY, "known", "added"]
_MATCH_ALL_PATTERN = r"\A\*+\z"

# Maximum number of patterns per prefix, or profiles per pattern, to evaluate individually against each resource.
_FAN_OUT_THRESHOLD = 16
_NGRAM_LENGTH = 6
_TILE_SIZE = 256


def resource_access_review(
    current_config: DataFrame,
    audited_principals: DataFrame,
    statements: DataFrame,
    activity: DataFrame,
    catalog: DataFrame,
    accounts: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Count ``entitled`` and ``active`` principals per existing resource and access level of its service.

    A principal is entitled to an action on a resource if an ``Allow`` in its own or its groups' policies
    matches both and no unconditional ``Deny`` does. It is active if it successfully called such an action
    on the resource within the account's threshold. ``statements`` must have their negations parsed.
    """
    service = F.expr("split_part(resource_id, ':', 3) AS service_namespace")
    resources = checkpoint(
        filter_registered_accounts(current_config, accounts)
        .select("account_id", service, F.col("resource_id").alias("resource_arn"))
        .distinct()
    )
    catalog = checkpoint(
        catalog.join(
            resources.select("service_namespace").distinct(), "service_namespace"
        )
    )
    access_levels = (
        catalog.select("service_namespace", F.inline("actions"))
        .where("access_level IS NOT NULL")
        .groupBy("service_namespace", "access_level")
        .agg(F.collect_set("action_name").alias("level_actions"))
    )

    def join_access_levels(df: DataFrame) -> DataFrame:
        """Expand each row to one row per access level among its ``actions``."""
        return join_skewed(df, access_levels, ["service_namespace"]).where(
            F.arrays_overlap("actions", "level_actions")
        )

    principal_rules = checkpoint(
        _collect_principal_rules(
            _build_service_rules(statements, catalog),
            audited_principals,
            current_config,
        )
    )
    profiles = checkpoint(
        principal_rules.groupBy(*_SERVICE_KEY, "rules").agg(
            F.count("*").alias("entitled")
        )
    )
    baseline_actions = _allowed_actions(
        lambda pattern: pattern.rlike(_MATCH_ALL_PATTERN)
    )
    resource_actions = _allowed_actions(
        lambda pattern: matches(pattern, F.col("resource_arn"))
    )

    baseline_groups = join_access_levels(
        profiles.withColumn("actions", baseline_actions)
    ).groupBy(*_SERVICE_KEY, "access_level")
    profile_patterns = checkpoint(_explode_profile_patterns(profiles))
    steps = checkpoint(_build_match_steps(resources, profile_patterns))
    step_deltas = (
        join_access_levels(_action_deltas(profile_patterns, steps))
        .groupBy(*_STEP_KEY, "access_level")
        .agg(total("entitled"))
    )
    resource_deltas = join_skewed(steps, step_deltas, _STEP_KEY)
    active_callers = join_skewed(
        _recent_calls(activity, accounts, as_of), principal_rules, GRANT_KEY
    ).select(
        *_RESOURCE_KEY,
        F.array_intersect(resource_actions, "called").alias("actions"),
        F.lit(1).alias("active"),
    )
    key_cols = [*_RESOURCE_KEY, "access_level"]
    counts = (
        union_by_name([resource_deltas, join_access_levels(active_callers)])
        .groupBy(*key_cols)
        .agg(total("entitled"), total("active"))
    )

    resource_counts = join_skewed(resources, access_levels, ["service_namespace"]).join(
        large(counts), key_cols, "left"
    )
    baseline_counts = baseline_groups.agg(F.sum("entitled").alias("by_default"))
    return join_skewed(
        resource_counts, baseline_counts, [*_SERVICE_KEY, "access_level"], "left"
    ).selectExpr(
        "account_id",
        "resource_arn",
        "access_level",
        "zeroifnull(by_default) + zeroifnull(entitled) AS entitled",
        "zeroifnull(active) AS active",
    )


def _build_service_rules(statements: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build one ``rule`` per statement and service, with its effect, resolved actions and resource patterns."""
    action_patterns = (
        statements.where(
            "policy_kind = 'identity' AND (effect = 'Allow' OR effect = 'Deny' AND NOT has_condition)"
        )
        .selectExpr(
            *OWNER_KEY,
            *STATEMENT_KEY,
            "named_struct('allows', effect = 'Allow', 'resources', resources, 'not_resources', not_resources) AS rule",
            "explode(map('listed', actions, 'excepted', not_actions, 'any', if(not_actions IS NULL, NULL, array('*'))))"
            " AS (part, actions)",
        )
        .where("array_size(actions) > 0")
    )
    included_actions, excluded_actions, all_actions = (
        F.collect_set(F.when(F.col("part") == part, F.col("action_name")))
        for part in ("listed", "excepted", "any")
    )
    return (
        match_actions(action_patterns, catalog)
        .groupBy(*OWNER_KEY, *STATEMENT_KEY, "rule", "service_namespace")
        .agg(
            F.sort_array(
                F.array_union(
                    included_actions, F.array_except(all_actions, excluded_actions)
                )
            ).alias("actions")
        )
        .select(
            *OWNER_KEY,
            "service_namespace",
            F.col("rule").withField("actions", F.col("actions")).alias("rule"),
        )
    )


def _collect_principal_rules(
    rules: DataFrame, audited_principals: DataFrame, current_config: DataFrame
) -> DataFrame:
    """Collect the ``rules`` per principal and service from the principal's own and group policies."""
    user_groups = with_settings(current_config, USER).selectExpr(
        "account_id", "resource_id AS entity_arn", "groups"
    )
    policy_owners = audited_principals.join(
        large(user_groups), list(PRINCIPAL_KEY), "left"
    ).selectExpr(
        *PRINCIPAL_KEY,
        "explode(array_append(coalesce(groups, array()), entity_arn)) AS owner_arn",
    )
    principal_rules = join_skewed(policy_owners, large(rules), OWNER_KEY)
    return principal_rules.groupBy(*GRANT_KEY).agg(
        F.sort_array(F.collect_set("rule")).alias("rules")
    )


def _allowed_actions(matches_pattern: Callable[[Column], Column]) -> Column:
    """Return the actions that the row's ``rules`` allow on a resource, given a predicate on resource patterns."""

    def get_actions(is_allow: bool) -> Column:
        def is_applicable(rule: Column) -> Column:
            matches_resource = F.exists(rule["resources"], matches_pattern) | ~F.exists(
                rule["not_resources"], matches_pattern
            )
            return (rule["allows"] == is_allow) & matches_resource

        return F.flatten(F.filter("rules", is_applicable)["actions"])

    return F.array_except(get_actions(True), get_actions(False))


def _explode_profile_patterns(profiles: DataFrame) -> DataFrame:
    """Explode each profile's resource ``patterns`` into one row per ``pattern``, excluding match-all patterns."""
    all_patterns = F.expr(
        "array_distinct(flatten(array_compact(concat(rules.resources, rules.not_resources))))"
    )
    specific_patterns = F.filter(
        all_patterns, lambda pattern: ~pattern.rlike(_MATCH_ALL_PATTERN)
    )
    return profiles.withColumn("patterns", specific_patterns).withColumn(
        "pattern", F.explode("patterns")
    )


def _build_match_steps(resources: DataFrame, profile_patterns: DataFrame) -> DataFrame:
    """Split each resource's matching patterns into up to two incremental (``known``, ``added``) steps.

    The first step adds patterns common to many profiles and is shared by many resources. The second adds
    the rest, so a resource-specific pattern only triggers re-evaluation of the few profiles that use it.
    """
    patterns = profile_patterns.groupBy(*_SERVICE_KEY, "pattern").agg(
        (F.count("*") > _FAN_OUT_THRESHOLD).alias("is_common")
    )
    return (
        _match_resource_patterns(resources, patterns)
        .groupBy(*_RESOURCE_KEY)
        .agg(
            F.expr(
                "sort_array(collect_list(pattern) FILTER (WHERE is_common)) AS common"
            ),
            F.expr(
                "sort_array(collect_list(pattern) FILTER (WHERE NOT is_common)) AS rare"
            ),
        )
        .selectExpr(
            *_RESOURCE_KEY,
            "stack(2, slice(common, 1, 0), common, common, rare) AS (known, added)",
        )
        .where("size(added) > 0")
    )


def _action_deltas(profile_patterns: DataFrame, steps: DataFrame) -> DataFrame:
    """Return each affected profile's ``actions`` before (with a negated count) and after each distinct step."""

    def get_allowed_actions(matched_patterns: Column) -> Column:
        return _allowed_actions(
            lambda pattern: F.array_contains(matched_patterns, pattern)
            | pattern.rlike(_MATCH_ALL_PATTERN)
        ).alias("actions")

    join_key = F.struct(*_SERVICE_KEY, "pattern").alias("key")
    step_patterns = (
        steps.select(*_STEP_KEY).distinct().withColumn("pattern", F.explode("added"))
    )
    before_and_after = F.array(
        F.struct(
            get_allowed_actions(F.col("known")), (-F.col("entitled")).alias("entitled")
        ),
        F.struct(get_allowed_actions(F.concat("known", "added")), F.col("entitled")),
    )
    return (
        join_tiled(
            profile_patterns.select("*", join_key),
            checkpoint(step_patterns.select(join_key, "known", "added")),
            "key",
            _TILE_SIZE,
        )
        # The join emits one row per shared pattern. Keep one per (profile, step) to avoid double counting.
        .where("pattern = array_min(array_intersect(patterns, added))").select(
            *_STEP_KEY, F.inline(before_and_after)
        )
    )


def _match_resource_patterns(resources: DataFrame, patterns: DataFrame) -> DataFrame:
    """Join each resource to every matching ``pattern`` in the same account and service.

    The join key is the pattern's literal prefix. When many patterns share a prefix, e.g. because the region
    is a wildcard, the key also includes the pattern's least frequent literal n-gram (``piece``) for that prefix.
    """
    ngram = F.col("piece")
    pattern = F.col("pattern")
    resource = F.col("resource_arn")
    patterns = patterns.withColumn("start", literal_prefix(pattern))
    ngrams = patterns.withColumn(
        "piece", F.explode(_ngrams_after_prefix(pattern))
    ).where(~has_wildcard(ngram))
    rarest_ngram = F.min_by(ngram, F.struct(ngram == "", "count", ngram)).alias("piece")
    pattern_index = checkpoint(
        join_skewed(
            ngrams,
            large(ngrams.groupBy(*_PREFIX_KEY, "piece").count()),
            [*_PREFIX_KEY, "piece"],
        )
        .groupBy(*patterns.columns)
        .agg(rarest_ngram, (F.max("count") > _FAN_OUT_THRESHOLD).alias("crowded"))
        .withColumn("clue", F.when(F.col("crowded"), ngram).otherwise(""))
    )
    prefix_lengths = pattern_index.groupBy(*_SERVICE_KEY).agg(
        F.collect_set(F.length("start")).alias("lengths")
    )
    resource_prefixes = join_skewed(resources, prefix_lengths, _SERVICE_KEY).selectExpr(
        *_RESOURCE_KEY,
        "explode(array_distinct(transform(lengths, size -> left(resource_arn, size)))) AS start",
    )
    ngram_keys = F.when(F.col("crowded"), _ngrams_after_prefix(resource)).otherwise(
        F.array(F.lit(""))
    )
    return (
        join_skewed(
            resource_prefixes,
            pattern_index.where("crowded").select(*_PREFIX_KEY, "crowded").distinct(),
            _PREFIX_KEY,
            "left",
        )
        .select(*resource_prefixes.columns, F.explode(ngram_keys).alias("clue"))
        .transform(join_skewed, pattern_index, [*_PREFIX_KEY, "clue"])
        .where(resource.contains(ngram) & matches(pattern, resource))
        .select(*patterns.columns, "resource_arn")
    )


def _ngrams_after_prefix(text: Column) -> Column:
    """Return the distinct n-grams after the ``start`` prefix, plus the empty string, which matches any text."""
    first_pos = F.length("start") + 1
    positions = F.sequence(
        first_pos, F.greatest(first_pos, F.length(text) - _NGRAM_LENGTH + 1)
    )
    return F.array_union(
        F.transform(positions, lambda pos: F.substr(text, pos, F.lit(_NGRAM_LENGTH))),
        F.array(F.lit("")),
    )


def _recent_calls(
    activity: DataFrame, accounts: DataFrame, as_of: datetime
) -> DataFrame:
    """Collect the actions successfully ``called`` per caller and resource within the account's threshold."""
    successful_calls = activity.where(
        "error_code IS NULL AND split_part(resource_arn, ':', 3) = service_namespace"
    )
    last_calls = last_activity(
        successful_calls, as_of, per=[*GRANT_KEY, "resource_arn", "action_name"]
    )
    return (
        attach_account_settings(last_calls, accounts, "threshold_days")
        .where(
            F.col("last_event_time") >= subtract_days(as_of, F.col("threshold_days"))
        )
        .groupBy(*GRANT_KEY, "resource_arn")
        .agg(F.collect_list("action_name").alias("called"))
    )

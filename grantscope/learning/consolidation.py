"""Role mining: learn a small set of shared policies that cover service usage with minimal excess access."""

import json
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.functions.times import subtract_days
from grantscope.operators.inventory import PRINCIPAL_KEY
from grantscope.operators.usage import rekey_by_principal, last_activity
from grantscope.primitives.joins import (
    first_per_key,
    join_skewed,
    join_tiled,
    union_by_name,
    total,
)
from grantscope.primitives.planning import computed_once, full_parallelism, large
from grantscope.workspace import checkpoint, checkpoint_with_counts

Policy = list[str]

# Each iteration selects only candidates with at least this fraction of its best gain.
_NEAR_BEST_RATIO = 0.5
# Up to this many candidate-profile pairs, exhaustive scoring is cheaper than computing upper bounds.
_PAIRS_WITHOUT_BOUNDS = 50_000_000
# Number of top candidates to score first, and maximum number to broadcast. Neither affects results.
_PROBES, _BROADCAST_CANDIDATES = 64, 20_000
# The most commonly held services are compared as bitmasks of 64-bit words. Bit 0 is reserved for "not found".
_WORDS, _SERVICES_PER_WORD = 4, 63
# Added to upper bounds so that rounding error never puts a bound below the actual gain.
_EPSILON = 1e-6


@dataclass(frozen=True)
class ConsolidationConfig:
    """Policy limits and costs. Costs are relative to a gain of 1 for covering one needed service."""

    max_policies: int = 40
    excess_cost: float = 0.5
    attachment_cost: float = 0.5
    min_members: int = 2

    @property
    def rewards_only_need(self) -> bool:
        """Whether gain comes only from covering needed services. A negative cost acts as an extra reward."""
        return min(self.excess_cost, self.attachment_cost) >= 0

    def gain(self, policy: Column, shared_services: Column) -> Column:
        """Return the marginal gain of ``policy`` for a principal that already has ``shared_services``."""
        added = F.array_except(policy, shared_services)
        return self.gain_of_counts(
            F.array_size(added), F.array_size(F.array_intersect(added, "used"))
        )

    def gain_of_counts(self, added: Column, needed: Column) -> Column:
        """Return the marginal gain given how many services a policy adds and how many of those are needed."""
        return (
            (1 + self.excess_cost) * needed
            - self.excess_cost * added
            - self.attachment_cost
        )


def compute_service_needs(
    audited: DataFrame, services: DataFrame, activity: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the services ``held`` through each audited principal's own policies and the subset it ``used``.

    A service counts as used if it had a successful call within the threshold. Usage of any other service is
    ``ungranted``: access came through a group or an unknown source, and does not justify granting the service.
    """
    last_calls = last_activity(activity.where("error_code IS NULL"), as_of)
    grants_and_calls = union_by_name(
        [
            rekey_by_principal(services).select(*PRINCIPAL_KEY, "service_namespace"),
            last_calls,
        ]
    )
    service = F.col("service_namespace")
    is_recent = F.col("last_event_time") >= subtract_days(
        as_of, F.col("threshold_days")
    )
    return (
        audited.join(large(grants_and_calls), list(PRINCIPAL_KEY), "left")
        .groupBy(*PRINCIPAL_KEY)
        .agg(
            F.sort_array(F.collect_set(F.when(is_recent, service))).alias("called"),
            F.sort_array(
                F.collect_set(F.when(F.isnull("last_event_time"), service))
            ).alias("held"),
        )
        .selectExpr(
            *PRINCIPAL_KEY,
            "held",
            "array_intersect(called, held) AS used",
            "array_except(called, held) AS ungranted",
        )
    )


def build_consolidation_plan(
    needs: DataFrame, tradeoff: ConsolidationConfig = ConsolidationConfig()
) -> DataFrame:
    """Learn and assign shared policies from :func:`compute_service_needs` output, returning one row per principal.

    ``shared_policies`` and ``individual_services`` together cover all granted services that the
    principal uses. ``excess_services`` lists the unused services its shared policies grant, and
    ``revoked_count`` is the number of currently held services it would lose. A principal is never granted
    a service it does not already hold; ``ungranted_services`` lists usage of such services for review.
    """
    needs = checkpoint(needs)
    policies = learn_policies(needs, tradeoff)
    return _assign_policies(needs, policies, tradeoff).selectExpr(
        *PRINCIPAL_KEY,
        "used AS used_services",
        "shared_policies",
        "array_except(used, shared) AS individual_services",
        "sort_array(array_except(shared, used)) AS excess_services",
        "size(held) AS held_count",
        "size(array_except(held, array_union(used, shared))) AS revoked_count",
        "ungranted AS ungranted_services",
    )


def learn_policies(needs: DataFrame, tradeoff: ConsolidationConfig) -> list[Policy]:
    """Select policies by greedy weighted set cover, with all usage sets and single services as candidates.

    Each iteration scores every viable candidate and collects only the best to the driver. Disjoint
    candidates do not affect each other's gain, so an iteration selects all that are close to the
    best gain and rank first for each of their services.
    """
    profiles = checkpoint(
        needs.where("size(used) > 0")
        .groupBy("used", "held")
        .agg(F.count("*").alias("weight"))
    )
    services = checkpoint(
        profiles.select(F.explode("held").alias("service")).groupBy("service").count()
    )
    bitmask_layout = _build_bitmask_layout(services)
    candidates = checkpoint(_generate_candidates(profiles, services, bitmask_layout))
    pair_count = candidates.agg(total("holders")).first()[0]
    should_prune = tradeoff.rewards_only_need and pair_count > _PAIRS_WITHOUT_BOUNDS
    profiles = profiles.repartition(full_parallelism(profiles), "used", "held")
    profiles = profiles.select(
        "*", _bits("used", bitmask_layout), _bits("held", bitmask_layout)
    )
    policies: list[Policy] = []
    while remaining_slots := tradeoff.max_policies - len(policies):
        profiles = checkpoint(
            _get_uncovered_profiles(profiles, policies, tradeoff, bitmask_layout)
        )
        viable_candidates = (
            _prune_candidates(profiles, candidates, tradeoff)
            if should_prune
            else candidates
        )
        best_candidates = _select_best_candidates(
            _gains(profiles, viable_candidates, tradeoff)
        )
        top_rows = (
            best_candidates.orderBy(F.desc("gain"), "policy")
            .limit(remaining_slots)
            .collect()
        )
        if not top_rows:
            break
        policies += [
            row.policy
            for row in top_rows
            if row.gain >= top_rows[0].gain * _NEAR_BEST_RATIO
        ]
    return policies


def _build_bitmask_layout(services: DataFrame) -> list[Column]:
    """Return one array column per bitmask word, listing the services its bits represent."""
    top_services = (
        services.orderBy(F.desc("count"), "service")
        .limit(_WORDS * _SERVICES_PER_WORD)
        .collect()
    )
    names = [row.service for row in top_services if row.service is not None]
    return [
        F.from_json(F.lit(json.dumps(names[i::_WORDS])), "array<string>")
        for i in range(_WORDS)
    ]


def _bits(services: str, bitmask_layout: list[Column]) -> Column:
    """Encode a service array as the bitmask column ``<services>_bits``, ignoring services not in the layout."""

    def encode_word(names: Column) -> Column:
        def set_bit(mask: Column, service: Column) -> Column:
            position = F.array_position(names, service).cast("int")
            return mask.bitwiseOR(F.call_function("shiftleft", F.expr("1L"), position))

        return F.aggregate(services, F.expr("0L"), set_bit).bitwiseAND(~1)

    return F.array(*map(encode_word, bitmask_layout)).alias(f"{services}_bits")


def _generate_candidates(
    profiles: DataFrame, services: DataFrame, bitmask_layout: list[Column]
) -> DataFrame:
    """Return each candidate ``policy`` with its rarest ``service``, bitmask and unencoded services (``without_bit``).

    A principal must hold every service in a policy, so scoring only needs the ``holders`` of the rarest one.
    """
    policy_services = (
        profiles.selectExpr(
            "explode(array_union(array(used), transform(used, s -> array(s)))) AS policy"
        )
        .distinct()
        .withColumn("service", F.explode("policy"))
    )
    rarest = first_per_key(
        join_skewed(policy_services, services, ["service"]),
        ["policy"],
        "count",
        "service",
    )
    without_bit = F.array_except("policy", F.concat(*bitmask_layout)).alias(
        "without_bit"
    )
    return rarest.select(
        "policy",
        "service",
        F.col("count").alias("holders"),
        _bits("policy", bitmask_layout),
        without_bit,
    )


def _get_uncovered_profiles(
    profiles: DataFrame,
    policies: list[Policy],
    tradeoff: ConsolidationConfig,
    bitmask_layout: list[Column],
) -> DataFrame:
    """Return profiles that could accept another policy, with their ``shared`` and uncovered (``wanted``) services."""
    assigned = _assign_policies(
        profiles.select("used", "held", "weight", "used_bits", "held_bits"),
        policies,
        tradeoff,
    )
    uncovered = assigned.drop("shared_policies").withColumn(
        "wanted", F.array_except("used", "shared")
    )
    if tradeoff.rewards_only_need:
        uncovered = uncovered.where("size(wanted) > 0")
    return uncovered.select(
        "*", _bits("shared", bitmask_layout), _bits("wanted", bitmask_layout)
    )


def _prune_candidates(
    profiles: DataFrame, candidates: DataFrame, tradeoff: ConsolidationConfig
) -> DataFrame:
    """Drop candidates whose upper bound is too far below an observed gain to be selected or outrank one that is."""
    bounded = checkpoint(_compute_gain_bounds(profiles, candidates, tradeoff))
    top_candidates = (
        bounded.where("size(policy) > 1")
        .orderBy(F.desc("bound"), "policy")
        .limit(_PROBES)
    )
    probe_gains = _gains(
        profiles,
        union_by_name([top_candidates, bounded.where("size(policy) = 1")]),
        tradeoff,
    )
    best_gain = probe_gains.agg(F.max("gain")).first()[0] or 0
    return bounded.where(F.col("bound") >= best_gain * _NEAR_BEST_RATIO)


def _compute_gain_bounds(
    profiles: DataFrame, candidates: DataFrame, tradeoff: ConsolidationConfig
) -> DataFrame:
    """Return candidates with a positive upper ``bound`` on their gain, without joining them to individual profiles.

    An uncovered service contributes at most 1 minus its share of the attachment cost. It only contributes for
    principals that hold every other service in the policy, so the minimum of the per-service sums is an upper bound.
    """
    pair_cols = ["wanted_service", "held_service"]

    def explode_pairs(df: DataFrame, wanted_col: str, held_col: str) -> DataFrame:
        return df.withColumn(pair_cols[0], F.explode(wanted_col)).withColumn(
            pair_cols[1], F.explode(held_col)
        )

    gain_per_service = (
        F.greatest(1 - tradeoff.attachment_cost / F.size("wanted"), F.lit(0)) + _EPSILON
    )
    weighted = profiles.withColumn("worth", F.col("weight") * gain_per_service)
    pair_bounds = (
        explode_pairs(weighted, "wanted", "held")
        .groupBy(*pair_cols)
        .agg(F.sum("worth").alias("worth"))
    )
    return (
        join_skewed(
            explode_pairs(candidates, "policy", "policy"),
            pair_bounds,
            pair_cols,
            "left",
        )
        .groupBy(*candidates.columns, pair_cols[0])
        .agg(F.min(F.zeroifnull("worth")).alias("worth"))
        .groupBy(*candidates.columns)
        .agg(F.sum("worth").alias("bound"))
        .where("bound > 0")
    )


def _gains(
    profiles: DataFrame, candidates: DataFrame, tradeoff: ConsolidationConfig
) -> DataFrame:
    """Return the total ``gain`` of each candidate ``policy`` that benefits at least ``min_members`` principals."""

    def count_overlap(services: str) -> Column:
        """Count the policy's services that appear in the given array column of the profile."""
        popcount_sql = " + ".join(
            f"bit_count(policy_bits[{i}] & {services}_bits[{i}])" for i in range(_WORDS)
        )
        return F.expr(
            f"{popcount_sql} + if(size(without_bit) = 0, 0, size(array_intersect(without_bit, {services})))"
        )

    held_services = profiles.withColumn("service", F.explode("held"))
    policy_size = F.size("policy")
    if candidates.count() <= _BROADCAST_CANDIDATES:
        pairs = held_services.join(F.broadcast(candidates), "service")
    else:
        pairs = join_tiled(held_services, candidates, "service")
    return (
        pairs.where(
            (count_overlap("held") == policy_size) & (count_overlap("used") > 0)
        )
        .withColumn(
            "gain",
            tradeoff.gain_of_counts(
                policy_size - count_overlap("shared"), count_overlap("wanted")
            ),
        )
        .where("gain > 0")
        .groupBy("policy")
        .agg(F.expr("sum(weight * gain) AS gain"), F.sum("weight").alias("members"))
        .where(F.col("members") >= max(tradeoff.min_members, 1))
    )


def _select_best_candidates(gains: DataFrame) -> DataFrame:
    """Return candidates with the highest gain for each of their services. The results are pairwise disjoint."""
    best = first_per_key(
        gains.withColumn("service", F.explode("policy")),
        ["service"],
        F.desc("gain"),
        "policy",
    )
    return best.groupBy("policy", "gain").count().where("count = size(policy)")


def _is_eligible_for_policy(policy: Column) -> Column:
    """Return whether the principal uses at least one of the policy's services and already holds all of them."""
    return F.arrays_overlap(policy, "used") & (
        F.array_size(F.array_except(policy, "held")) == 0
    )


def _assign_policies(
    needs: DataFrame, policies: list[Policy], tradeoff: ConsolidationConfig
) -> DataFrame:
    """Greedily assign policies in order, adding ``shared_policies`` and the services they grant (``shared``)."""
    policies_json = json.dumps(
        [{"policy_no": i, "services": policy} for i, policy in enumerate(policies)]
    )
    policy_array = F.from_json(
        F.lit(policies_json), "array<struct<policy_no: int, services: array<string>>>"
    )

    def attach_if_beneficial(acc: Column, policy: Column) -> Column:
        has_gain = tradeoff.gain(policy["services"], F.flatten(acc["services"])) > 0
        return F.when(
            _is_eligible_for_policy(policy["services"]) & has_gain,
            F.array_append(acc, policy),
        ).otherwise(acc)

    assigned = computed_once(
        needs,
        "shared_policies",
        F.aggregate(policy_array, F.slice(policy_array, 1, 0), attach_if_beneficial),
    )
    return assigned.withColumn("shared", F.flatten("shared_policies.services"))

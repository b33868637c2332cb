"""Compare role mining with a reference search that scores every candidate. All principals and services are synthetic."""

import random
from collections import Counter

import pytest

from grantscope.learning import consolidation
from grantscope.learning.consolidation import ConsolidationConfig, learn_policies


@pytest.fixture(autouse=True)
def with_bounds(monkeypatch):
    monkeypatch.setattr(consolidation, "_PAIRS_WITHOUT_BOUNDS", 0)


def generate_varied_needs(num_principals, extras):
    """Generate (used, granted) services for three job roles, using up to three extras so few usage sets repeat."""
    rng, access_profiles = random.Random(5), []
    for i in range(num_principals):
        job_services = [f"job{i % 3}-{j}" for j in range(4)]
        extra_services = [f"extra{extra}" for extra in rng.sample(range(extras), 3)]
        access_profiles.append(
            (
                sorted(
                    rng.sample(job_services, rng.randint(2, 4))
                    + extra_services[: i % 5]
                ),
                job_services + extra_services,
            )
        )
    return access_profiles


def table(spark, access_profiles):
    return spark.createDataFrame(
        access_profiles, "used array<string>, held array<string>"
    )


def reference_policy_search(access_profiles, tradeoff):
    principals = [(set(used), set(granted), set()) for used, granted in access_profiles]
    candidates = {tuple(used) for used, _ in access_profiles} | {
        (service,) for used, _ in access_profiles for service in used
    }

    def iter_member_gains(policy):
        for used, granted, covered in principals:
            if granted.issuperset(policy) and not used.isdisjoint(policy):
                added = set(policy) - covered
                gain = (
                    len(added & used)
                    - tradeoff.excess_cost * len(added - used)
                    - tradeoff.attachment_cost
                )
                if gain > 0:
                    yield gain, covered

    policies = []
    while remaining_slots := tradeoff.max_policies - len(policies):
        gains_by_policy = {
            policy: [gain for gain, _ in iter_member_gains(policy)]
            for policy in sorted(candidates)
        }
        total_gains = Counter(
            {
                policy: sum(gains)
                for policy, gains in gains_by_policy.items()
                if len(gains) >= tradeoff.min_members
            }
        )
        selected_policies, seen_services = [], set()
        for policy, gain in total_gains.most_common():
            if (
                seen_services.isdisjoint(policy)
                and gain >= max(total_gains.values()) / 2
            ):
                selected_policies.append(list(policy))
            seen_services.update(policy)
        if not selected_policies:
            break
        for policy in selected_policies[:remaining_slots]:
            policies.append(policy)
            for _, covered in iter_member_gains(policy):
                covered.update(policy)
    return policies


def test_low_gain_candidates_are_pruned_before_scoring(spark, monkeypatch):
    access_profiles = generate_varied_needs(1500, extras=60)
    tradeoff = ConsolidationConfig(max_policies=3)
    candidate_counts = []
    original_gains = consolidation._gains

    def gains_spy(profiles, candidates, tradeoff):
        candidate_counts.append(candidates.count())
        return original_gains(profiles, candidates, tradeoff)

    monkeypatch.setattr(consolidation, "_gains", gains_spy)
    assert learn_policies(
        table(spark, access_profiles), tradeoff
    ) == reference_policy_search(access_profiles, tradeoff)
    assert max(candidate_counts) < len({tuple(used) for used, _ in access_profiles}) / 5


@pytest.mark.parametrize(
    "tradeoff",
    [
        ConsolidationConfig(8),
        ConsolidationConfig(5, excess_cost=-0.25, attachment_cost=1, min_members=3),
    ],
)
def test_policies_match_reference_with_many_candidates_and_rare_services(
    spark, monkeypatch, tradeoff
):
    monkeypatch.setattr(consolidation, "_BROADCAST_CANDIDATES", 100)
    monkeypatch.setattr(consolidation, "_SERVICES_PER_WORD", 2)
    access_profiles = generate_varied_needs(200, extras=12)
    assert learn_policies(
        table(spark, access_profiles), tradeoff
    ) == reference_policy_search(access_profiles, tradeoff)

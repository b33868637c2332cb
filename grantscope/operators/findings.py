"""Manage the lifecycle of exposure findings: apply archive rules and merge new scans into stored findings."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.functions.times import timestamp_literal
from grantscope.primitives.joins import join_skewed, latest_per_key, union_by_name

EXPOSURE_KEY = ("account_id", "resource_arn", "principal_type", "principal")

OWN_ACCOUNT_PLACEHOLDER = "${account_id}"
"""Filter value that resolves to the id of the account that owns the finding."""

_COMPARISONS = {"eq": operator.eq, "contains": F.contains}


@dataclass(frozen=True)
class Filter:
    """Matches a finding whose ``field`` equals (``eq``) or ``contains`` any of ``values``."""

    field: str
    comparison: str
    values: Sequence[Any]

    def __post_init__(self) -> None:
        if self.comparison not in _COMPARISONS:
            raise ValueError(
                f"comparison must be one of {list(_COMPARISONS)}, not {self.comparison!r}"
            )
        if isinstance(self.values, str) or not self.values:
            raise ValueError(f"The filter on {self.field} needs a list of values")

    def matches(self) -> Column:
        compare = _COMPARISONS[self.comparison]
        operands = (
            F.col("account_id") if value == OWN_ACCOUNT_PLACEHOLDER else F.lit(value)
            for value in self.values
        )
        return reduce(
            operator.or_, (compare(F.col(self.field), operand) for operand in operands)
        )


@dataclass(frozen=True)
class ArchiveRule:
    """Archives findings that match all of its ``filters``."""

    name: str
    filters: Sequence[Filter]

    def __post_init__(self) -> None:
        if not self.filters:
            raise ValueError(
                f"The rule {self.name} has no filter and would archive everything"
            )

    @classmethod
    def from_dict(cls, rule: Mapping[str, Any]) -> "ArchiveRule":
        """Build a rule from configuration data with the same field names."""
        return cls(rule["name"], [Filter(**entry) for entry in rule["filters"]])

    def matches(self) -> Column:
        return reduce(operator.and_, (entry.matches() for entry in self.filters))


SAME_ACCOUNT_RULE = ArchiveRule(
    "archive-same-account-access",
    [
        Filter("is_public", "eq", [False]),
        Filter("principal_type", "eq", ["AWS"]),
        Filter("principal", "contains", [OWN_ACCOUNT_PLACEHOLDER]),
    ],
)


def current_findings(versions: DataFrame) -> DataFrame:
    """Return the latest exported version of each finding."""
    return latest_per_key(versions, ["finding_id"], "updated_at")


def archive_findings(
    findings: DataFrame, rules: Sequence[ArchiveRule] | None = None
) -> DataFrame:
    """Add ``status`` and ``rule_name`` based on the first matching rule. A null field matches no filter.

    Uses :data:`SAME_ACCOUNT_RULE` if no ``rules`` are given.
    """
    rule_name = F.coalesce(
        *(F.when(rule.matches(), rule.name) for rule in rules or [SAME_ACCOUNT_RULE])
    )
    status = F.when(rule_name.isNull(), "ACTIVE").otherwise("ARCHIVED")
    return findings.withColumns({"status": status, "rule_name": rule_name})


def merge_findings(
    fresh: DataFrame,
    exported: DataFrame,
    tracked: DataFrame,
    unreadable_policies: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Merge the ``fresh`` scan with the ``exported`` and ``tracked`` findings into one row per exposure.

    An exposure is ``NEW``, ``OPEN`` or ``RESOLVED``. One that is missing from the scan is ``UNVERIFIED``
    instead of resolved if its resource has a policy that the scan could not read. ``tracked`` is the
    result of the previous merge; the merge is idempotent for a given ``as_of``.
    """
    now = timestamp_literal(as_of)
    is_new_this_run = (F.col("finding_state") == "NEW") & (F.col("last_seen_at") == now)
    observations = [
        fresh.select(*EXPOSURE_KEY, F.lit(True).alias("fresh")),
        exported.dropna(subset=EXPOSURE_KEY).select(
            *EXPOSURE_KEY, "finding_id", F.col("updated_at").alias("seen_at")
        ),
        tracked.where(~is_new_this_run).selectExpr(
            *EXPOSURE_KEY,
            "explode_outer(finding_ids) AS finding_id",
            "last_seen_at AS seen_at",
        ),
    ]
    exposures = (
        union_by_name(observations)
        .groupBy(*EXPOSURE_KEY)
        .agg(
            (F.count("fresh") > 0).alias("fresh"),
            F.sort_array(F.collect_set("finding_id")).alias("finding_ids"),
            F.max("seen_at").alias("seen_at"),
        )
    )
    unverified_resources = unreadable_policies.selectExpr(
        "account_id", "owner_arn AS resource_arn", "true AS blind"
    )
    state = (
        F.when(F.isnull("seen_at"), "NEW")
        .when(F.col("fresh"), "OPEN")
        .when(F.col("blind"), "UNVERIFIED")
        .otherwise("RESOLVED")
    )
    return join_skewed(
        exposures,
        unverified_resources.distinct(),
        ["account_id", "resource_arn"],
        "left",
    ).select(
        *EXPOSURE_KEY,
        state.alias("finding_state"),
        "finding_ids",
        F.when(F.col("fresh"), now).otherwise(F.col("seen_at")).alias("last_seen_at"),
    )

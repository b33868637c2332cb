"""Retention rules for the report buckets. Objects are only labeled; nothing is moved or deleted."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.functions.times import (
    DAY,
    subtract_days,
    timestamp_literal,
    elapsed_units,
)
from grantscope.operators.archive import (
    OBJECT_KEY_COLUMNS,
    VERSION_ORDER,
    current_versions,
)
from grantscope.primitives.timelines import with_next


@dataclass(frozen=True)
class RetentionLimits:
    """Age thresholds, in days, for storage tier transitions and expiry."""

    infrequent_access_days: int = 90
    cold_storage_days: int = 180
    expiry_days: int = 365
    noncurrent_expiry_days: int = 30

    def __post_init__(self) -> None:
        if (
            not 0
            <= self.infrequent_access_days
            <= self.cold_storage_days
            <= self.expiry_days
        ):
            raise ValueError(
                "The tiers must come in order: infrequent access, cold storage, expiry"
            )

    def tier(self, age_days: Column) -> Column:
        """Return the storage tier, or ``EXPIRED``, for a current version of the given age."""
        return (
            F.when(age_days >= self.expiry_days, "EXPIRED")
            .when(age_days >= self.cold_storage_days, "GLACIER")
            .when(age_days >= self.infrequent_access_days, "STANDARD_IA")
            .otherwise("STANDARD")
        )


def _versions_at(objects: DataFrame, as_of: datetime) -> DataFrame:
    age_days = elapsed_units("created_at", as_of, DAY).alias("age_days")
    existing_versions = objects.where(F.col("created_at") <= timestamp_literal(as_of))
    return existing_versions.select(
        "version_id", *OBJECT_KEY_COLUMNS, "size_bytes", "created_at", age_days
    )


def noncurrent_version_expiry(
    objects: DataFrame,
    as_of: datetime,
    expiry_days: int = RetentionLimits.noncurrent_expiry_days,
) -> DataFrame:
    """Return each version with ``superseded_at``, flagged ``expired`` if superseded at least ``expiry_days`` ago."""
    superseded_at = F.col("next.created_at")
    is_expired = F.coalesce(
        superseded_at <= subtract_days(as_of, expiry_days), F.lit(False)
    )
    versions = with_next(
        _versions_at(objects, as_of), OBJECT_KEY_COLUMNS, VERSION_ORDER, "created_at"
    )
    return versions.withColumns(
        {"superseded_at": superseded_at, "expired": is_expired}
    ).drop("next")


def report_retention(
    objects: DataFrame, as_of: datetime, limits: RetentionLimits = RetentionLimits()
) -> DataFrame:
    """Return the current version of each object with its storage ``tier``."""
    return current_versions(_versions_at(objects, as_of)).withColumn(
        "tier", limits.tier(F.col("age_days"))
    )


def lifecycle_plan(
    objects: DataFrame, as_of: datetime, limits: RetentionLimits = RetentionLimits()
) -> DataFrame:
    """Return the ``lifecycle_state`` of every current or noncurrent version that exists at ``as_of``."""
    is_current = F.isnull("superseded_at")
    state = (
        F.when(is_current, limits.tier(F.col("age_days")))
        .when(F.col("expired"), "NONCURRENT_EXPIRED")
        .otherwise("NONCURRENT")
    )
    return noncurrent_version_expiry(
        objects, as_of, limits.noncurrent_expiry_days
    ).select(
        "version_id",
        *OBJECT_KEY_COLUMNS,
        "size_bytes",
        is_current.alias("is_current"),
        "superseded_at",
        "age_days",
        state.alias("lifecycle_state"),
    )

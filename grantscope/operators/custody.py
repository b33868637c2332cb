"""Track log file integrity across runs, starting from when each manifest entry was first seen.

An attacker who can rewrite a log file can often rewrite or remove its manifest entry too, which a
single validation cannot detect. The first hash listed for each path is therefore stored as its
*seal*, a baseline that later runs never change.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.functions.times import (
    DAY,
    subtract_days,
    timestamp_literal,
    add_micros,
    time_bucket,
)
from grantscope.operators.integrity import (
    MISSING,
    MODIFIED,
    UNLISTED,
    validate_log_files,
)
from grantscope.primitives.joins import union_by_name
from grantscope.primitives.planning import large

RECHECK_DAYS = 28
HEALTHY_STATUSES = INTACT, EXPIRED = "INTACT", "EXPIRED"
INCIDENT_SCHEMA = "file_path string, custody string, actual_sha256 string, opened_at timestamp, closed_at timestamp, closed_as string"


def seal_manifest_entries(manifest: DataFrame, as_of: datetime) -> DataFrame:
    """Return the ``file_path``, ``sha256`` and ``listed_at`` of each entry, with ``sealed_at`` set to ``as_of``.

    Entries that do not match their file are sealed too; otherwise editing one later would validate a forged file.
    """
    aggregations = [
        F.max(F.lower("sha256")).alias("sha256"),
        F.max("listed_at").alias("listed_at"),
    ]
    return (
        manifest.groupBy("file_path")
        .agg(*aggregations)
        .withColumn("sealed_at", timestamp_literal(as_of))
    )


def is_past_retention(as_of: datetime, retention_days: int | None) -> Column:
    """Check whether a sealed file is past retention. The listing time is sealed too, so it cannot be backdated."""
    if retention_days is None:
        return F.lit(False)
    if retention_days < 1:
        raise ValueError(
            "retention_days must be positive, or every removal would pass for expiry"
        )
    return F.least("listed_at", "sealed_at") <= subtract_days(as_of, retention_days)


def verify_custody(
    files: DataFrame, manifest: DataFrame, seals: DataFrame, is_expired: Column
) -> DataFrame:
    """Return the three hashes and the ``custody`` status of each sealed file, including missing files.

    ============= ===================== =================================
    ``custody``   File                  Manifest entry
    ============= ===================== =================================
    INTACT        matches the seal      matches the seal
    ENTRY_CHANGED matches the seal      modified or missing
    REWRITTEN     modified              modified to match the file
    ALTERED       modified              anything else
    ERASED        missing or unreadable missing
    LOST          missing or unreadable present
    ============= ===================== =================================

    EXPIRED replaces the last two statuses when the file's seal satisfies ``is_expired``.
    """
    validated = validate_log_files(files, seals).where(F.col("status") != UNLISTED)
    if "listed_as" not in validated.columns:
        validated = validated.withColumn("listed_as", F.col("file_path"))
    entries = (
        union_by_name(
            [
                manifest.select("file_path", "sha256"),
                seals.select("file_path", "sealed_at", is_expired.alias("old")),
            ]
        )
        .groupBy(F.col("file_path").alias("listed_as"))
        .agg(
            *map(
                F.expr,
                [
                    "max(lower(sha256)) AS expected_sha256",
                    "min(sealed_at) AS sealed_at",
                    "any(old) AS old",
                ],
            )
        )
    )
    status = F.col("status")
    matches_manifest = F.col("expected_sha256") == F.col("actual_sha256")
    custody = (
        F.when((status == MISSING) & F.col("old"), EXPIRED)
        .when(
            status == MISSING,
            F.when(F.isnull("expected_sha256"), "ERASED").otherwise("LOST"),
        )
        .when(
            status == MODIFIED,
            F.when(matches_manifest, "REWRITTEN").otherwise("ALTERED"),
        )
        .otherwise(F.when(matches_manifest, INTACT).otherwise("ENTRY_CHANGED"))
    )
    hash_cols = ["sealed_sha256", "expected_sha256", "actual_sha256"]
    return (
        validated.withColumnRenamed("expected_sha256", "sealed_sha256")
        .join(large(entries), "listed_as")
        .select("file_path", "sealed_at", *hash_cols, custody.alias("custody"))
    )


def track_incidents(
    incidents: DataFrame, custody: DataFrame, as_of: datetime, in_scope: Column
) -> DataFrame:
    """Update incidents (:data:`INCIDENT_SCHEMA`): consecutive runs in which a file had the same unhealthy ``custody``.

    An incident retains its initial hash. When the status changes, ``closed_as`` is set to the new status, or to
    REMOVED for an injected duplicate file that no longer exists. Restoring a file or letting it expire therefore
    does not erase its history. Incidents whose ``file_path`` is not ``in_scope`` for this run are left unchanged.
    """
    is_tracked = F.isnull("closed_at") & in_scope
    now = timestamp_literal(as_of)
    current = custody.selectExpr(
        "file_path", "custody AS found", "actual_sha256 AS found_sha256"
    )
    changed = ~F.equal_null("custody", "found")

    def build_incident(*values: Column) -> Column:
        return F.struct(
            *(
                value.alias(name)
                for name, value in zip(incidents.columns[1:], values, strict=True)
            )
        )

    closure_fields = F.when(changed, now), F.when(
        changed, F.coalesce("found", F.lit("REMOVED"))
    )
    existing = build_incident(
        F.col("custody"), F.col("actual_sha256"), F.col("opened_at"), *closure_fields
    )
    new = build_incident(
        F.col("found"), F.col("found_sha256"), now, F.lit(None), F.lit(None)
    )
    upserts = F.array(
        F.when(F.isnotnull("custody"), existing),
        F.when(changed & ~F.col("found").isin(*HEALTHY_STATUSES), new),
    )
    joined = incidents.where(is_tracked).join(current, "file_path", "full")
    return incidents.where(~is_tracked).unionByName(
        joined.select("file_path", F.inline(F.array_compact(upserts)))
    )


def with_cached_digests(
    listing: DataFrame, cache: DataFrame, as_of: datetime, recheck_days: int
) -> DataFrame:
    """Add ``file_sha256`` and ``hashed_at`` from ``cache`` to the listed files that do not need rehashing.

    Size and modification time can be forged, so cached digests expire within ``recheck_days``. Each path
    has its own offset within that period, which spreads rehashing evenly across runs.
    """
    if recheck_days < 0:
        raise ValueError("recheck_days cannot be negative")
    period = max(recheck_days * DAY, 1)
    offset = F.pmod(F.xxhash64("path"), F.lit(period))
    cached_bucket, run_bucket = (
        time_bucket(add_micros(ts, offset), period) for ts in ("hashed_at", as_of)
    )
    return listing.join(
        large(cache.where(cached_bucket == run_bucket)),
        ["path", "size", "modified_at"],
        "left",
    )

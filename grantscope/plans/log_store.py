"""Central log store jobs: ingest delivered files and check them for tampering.

Loads are idempotent: they only append rows with new keys, so they are safe to rerun or restart.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope import folders
from grantscope.functions.times import timestamp_literal
from grantscope.operators import custody, deliveries, integrity, tampering, usage
from grantscope.operators.deliveries import ACTIVITY_FEED, CONFIG_FEED, Feed
from grantscope.plans.estate import Estate
from grantscope.primitives.joins import deduplicate
from grantscope.primitives.planning import ensure_parallelism
from grantscope.sinks.tables import (
    append_events,
    append_new,
    read_previous_run,
    write_table,
)
from grantscope.sources.file_trees import FileTree, drop_missing_files
from grantscope.sources.listings import LISTING_SCHEMA, list_files
from grantscope.sources.stored_files import with_digests
from grantscope.workspace import cached, stage, staging

_DIGEST_SCHEMA = f"{LISTING_SCHEMA}, file_sha256 string, hashed_at timestamp"


def ingest_activity_files(estate: Estate, output: str) -> DataFrame:
    """Append the delivered events to the ``activity`` table and return it."""
    return append_events(
        _parse_and_quarantine(estate, output, ACTIVITY_FEED), f"{output}/activity"
    )


def merge_activity_deliveries(estate: Estate, output: str) -> DataFrame:
    """Append the delivered events to ``merged_activity``, which is initialized from the activity log.

    Returns the counts of stored and inserted events per account and day.
    """
    path = f"{output}/merged_activity"
    if not folders.is_write_complete(estate.tables.spark, path):
        append_events(
            _deduplicate_stored_records(estate.tables.activity_log, ACTIVITY_FEED), path
        )
    return deliveries.merge_report(
        append_events(_parse_and_quarantine(estate, output, ACTIVITY_FEED), path)
    )


def ingest_config_files(estate: Estate, output: str) -> DataFrame:
    """Append the delivered items to ``config_history``, which is initialized from ``config_items``."""
    path = f"{output}/config_history"
    if not folders.is_write_complete(estate.tables.spark, path):
        append_new(
            _deduplicate_stored_records(estate.tables.config_items, CONFIG_FEED),
            path,
            CONFIG_FEED.key,
        )
    return append_new(
        _parse_and_quarantine(estate, output, CONFIG_FEED).drop("delivered_at"),
        path,
        CONFIG_FEED.key,
    )


def validate_log_files(estate: Estate, output: str) -> DataFrame:
    """Write and return ``log_file_statuses``, and write those that are not valid to ``log_file_exceptions``."""
    return _write_statuses(
        estate, output, estate.tables.log_files, estate.tables.log_manifest
    )


def watch_log_files(
    estate: Estate,
    output: str,
    tree: FileTree | None = None,
    recheck_days: int = custody.RECHECK_DAYS,
    retention_days: int | None = None,
) -> DataFrame:
    """Run the recurring log validation, checking each file against the first hash the manifest listed for it.

    Writes the same tables as :func:`validate_log_files`, appends to ``log_file_seals``, and writes and returns
    ``log_file_custody``. Anyone who can write to the logs must not have access to ``output``.

    Each run's ``log_file_incidents`` lists all incidents to date and their resolutions. A file can be deleted
    without raising an incident once ``retention_days`` have passed since it was listed.

    Given a ``tree``, each run reads the files that are new, changed or failed the last validation, plus enough
    others that every digest used is less than ``recheck_days`` old. ``log_file_digests`` records when each
    file was hashed.
    """
    tables, as_of = estate.tables, estate.as_of
    is_expired = custody.is_past_retention(as_of, retention_days)
    files = (
        _current_digests(estate, output, tree, recheck_days)
        if tree
        else tables.log_files
    )
    in_scope = tree.in_view() if tree else F.lit(True)
    manifest = tables.log_manifest.where(in_scope)
    seals = append_new(
        custody.seal_manifest_entries(manifest, as_of),
        f"{output}/log_file_seals",
        ["file_path"],
    )
    statuses = _write_statuses(estate, output, files, manifest)
    if not tree:
        files = statuses.selectExpr("file_path", "actual_sha256 AS file_sha256")
    custody_results = custody.verify_custody(
        files, manifest, seals.where(in_scope), is_expired
    )
    custody_results = write_table(custody_results, output, "log_file_custody", as_of)
    incidents = custody.track_incidents(
        log_file_incidents(estate, output), custody_results, as_of, in_scope
    )
    write_table(incidents, output, "log_file_incidents", as_of)
    return custody_results


def log_file_incidents(estate: Estate, output: str) -> DataFrame:
    """Return all incidents that :func:`watch_log_files` has recorded up to the audit time.

    The bound is inclusive, so a rerun, or a run with a different glob, preserves incidents recorded at that time.
    """
    exclusive_end = estate.as_of + timedelta(seconds=1)
    return read_previous_run(
        estate.tables.spark,
        output,
        "log_file_incidents",
        exclusive_end,
        custody.INCIDENT_SCHEMA,
    )


def _write_statuses(
    estate: Estate, output: str, files: DataFrame, manifest: DataFrame
) -> DataFrame:
    statuses = write_table(
        integrity.validate_log_files(files, manifest),
        output,
        "log_file_statuses",
        estate.as_of,
    )
    write_table(
        statuses.where(F.col("status") != integrity.VALID),
        output,
        "log_file_exceptions",
        estate.as_of,
    )
    return statuses


def _current_digests(
    estate: Estate, output: str, tree: FileTree, recheck_days: int
) -> DataFrame:
    spark, as_of = estate.tables.spark, estate.as_of
    invalid = read_previous_run(
        spark, output, "log_file_exceptions", as_of, "stored_path string"
    ).toDF("path")
    previous = read_previous_run(
        spark, output, "log_file_digests", as_of, _DIGEST_SCHEMA
    ).join(invalid, "path", "left_anti")
    listing = list_files(spark, tree.root, tree.within)
    with staging(spark) as materialize:
        cached_digests = materialize(
            custody.with_cached_digests(listing, previous, as_of, recheck_days)
        )
        to_hash = cached_digests.where("file_sha256 IS NULL").select(*listing.columns)
        hashed = (
            drop_missing_files(with_digests(to_hash, tree.root))
            .drop("fault")
            .withColumn("hashed_at", timestamp_literal(as_of))
        )
        digests = cached_digests.where("file_sha256 IS NOT NULL").unionByName(hashed)
        return write_table(
            digests, output, "log_file_digests", as_of
        ).withColumnRenamed("path", "stored_path")


def log_tamper_impact(estate: Estate, output: str) -> DataFrame:
    """Write and return ``usage_evidence``, which classifies the reliability of the logs behind each permission's status.

    Suspect and lost files are written to ``doubtful_files``, each with its reason.
    """
    tables, as_of = estate.tables, estate.as_of
    # Cache the files so hashing and parsing share one read and a file cannot change in between.
    with cached(_repartition_files(tables.log_files)) as files:
        suspect_files = tampering.flag_suspect_files(files, tables.log_manifest).where(
            "reason IS NOT NULL"
        )
        suspect_files = write_table(suspect_files, output, "doubtful_files", as_of)
        records = deliveries.parse_deliveries(
            files, tables.accounts, ACTIVITY_FEED
        ).where("reason IS NULL")
        grants = usage.join_principal_grants(estate.audited, estate.granted_services)
        evidence = tampering.tamper_impact(
            grants, tables.activity_log, records, suspect_files, tables.accounts, as_of
        )
        return write_table(evidence, output, "usage_evidence", as_of)


def _parse_and_quarantine(estate: Estate, output: str, feed: Feed) -> DataFrame:
    """The feed's valid records; everything else is added to ``quarantine/log_records``."""
    parsed = stage(
        deliveries.parse_deliveries(
            _repartition_files(estate.tables.log_files), estate.tables.accounts, feed
        )
    )
    append_new(
        deliveries.rejected_records(parsed),
        f"{output}/quarantine/log_records",
        ["file_path", "position"],
    )
    return deliveries.accepted_records(parsed, feed)


def _repartition_files(files: DataFrame) -> DataFrame:
    """Repartition files for parallelism, unless they come from a file tree and are already distributed across tasks."""
    return (
        files
        if "stored_path" in files.columns
        else ensure_parallelism(files, "file_path")
    )


def _deduplicate_stored_records(records: DataFrame, feed: Feed) -> DataFrame:
    return deduplicate(records, feed.key).withColumn(
        "file_path", F.lit(None).cast("string")
    )

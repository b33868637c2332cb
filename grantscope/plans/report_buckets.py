"""Report bucket jobs: loading the archive, repairing pointers and planning retention."""

from pyspark.sql import DataFrame

from grantscope.functions.object_paths import build_object_path
from grantscope.operators import archive, pointers, retention
from grantscope.operators.retention import RetentionLimits
from grantscope.plans.estate import Estate
from grantscope.plans.unused_access import BUCKETS_FOLDER
from grantscope.sinks.documents import write_documents
from grantscope.sinks.stores import Store
from grantscope.sinks.tables import quarantine, write_table
from grantscope.sources.file_trees import FileTree, read_report_entities
from grantscope.workspace import cached


def load_archived_summaries(estate: Estate, output: str) -> DataFrame:
    """Write ``archived_summaries``, one row per published run, and quarantine unreadable summaries."""
    with cached(archive.parse_summaries(estate.tables.report_objects)) as parsed:
        return _write(
            archive.valid_summaries(parsed),
            parsed,
            output,
            "archived_summaries",
            estate,
        )


def load_archived_details(
    estate: Estate, output: str, tree: FileTree | None = None
) -> DataFrame:
    """Write ``archived_services``, one row per run, principal and service, and quarantine unreadable reports."""
    with cached(_read_report_entities(estate, tree)) as parsed:
        return _write(
            archive.service_details(parsed), parsed, output, "archived_services", estate
        )


def verify_report_archive(
    estate: Estate, output: str, tree: FileTree | None = None
) -> DataFrame:
    """Reconcile full reports with their summary counts, write ``report_checks`` and quarantine unreadable reports."""
    objects = estate.tables.report_objects
    with cached(_read_report_entities(estate, tree)) as parsed:
        checks = archive.verify_reports(parsed, archive.archived_summaries(objects))
        return _write(checks, parsed, output, "report_checks", estate)


def _read_report_entities(estate: Estate, tree: FileTree | None) -> DataFrame:
    """Read the entities in the full reports. With ``tree``, stream them so a report need not fit in one row."""
    if tree:
        return read_report_entities(estate.tables.spark, tree.root, tree.within)
    return archive.parse_full_reports(estate.tables.report_objects)


def _write(
    df: DataFrame, parsed: DataFrame, output: str, table_name: str, estate: Estate
) -> DataFrame:
    quarantine(archive.rejected_reports(parsed), output, table_name, estate.as_of)
    return write_table(df, output, table_name, estate.as_of)


def repair_latest_pointers(
    estate: Estate, output: str, buckets: Store | None = None
) -> DataFrame:
    """Write and return ``pointer_states``, and write a corrected ``latest.json`` under ``buckets/`` where needed."""
    objects = estate.tables.report_objects
    states = write_table(
        pointers.pointer_states(objects), output, "pointer_states", estate.as_of
    )
    corrections = pointers.corrected_pointers(states, objects).withColumn(
        "path", build_object_path(*archive.OBJECT_KEY_COLUMNS)
    )
    write_documents(corrections, buckets or f"{output}/{BUCKETS_FOLDER}")
    return states


def plan_bucket_lifecycle(
    estate: Estate, output: str, limits: RetentionLimits = RetentionLimits()
) -> DataFrame:
    """Write ``lifecycle_plan``: the storage tier or expiry of every object version. Nothing is moved or deleted."""
    plan = retention.lifecycle_plan(estate.tables.report_objects, estate.as_of, limits)
    return write_table(plan, output, "lifecycle_plan", estate.as_of)

"""Publish each account's full audit report, summary and pointer, with one folder per bucket."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.functions.object_paths import build_object_path
from grantscope.functions.times import floor_div
from grantscope.operators.inventory import ROLE, USER
from grantscope.operators.pointers import current_pointers, parse_pointer
from grantscope.operators.reports import line_entity_type, pointer_json, report_document
from grantscope.primitives.joins import first_per_key, latest_per_key, union_by_name
from grantscope.primitives.planning import large
from grantscope.sinks import documents
from grantscope.sinks.stores import Store

# Maximum principals per chunk when rendering a full report, and approximate principals per split when reading it.
PRINCIPALS_PER_PIECE = 1024
PRINCIPALS_PER_RANGE = 20_000


def with_path(reports: DataFrame, key_col: str) -> DataFrame:
    """Filter to publishable accounts and add the ``path`` for the object key in ``key_col``.

    Accounts without a bucket are dropped. The rest are deduplicated by bucket and name, keeping the lowest ID.
    """
    reports_with_bucket = reports.where("reports_bucket IS NOT NULL")
    deduplicated = first_per_key(
        reports_with_bucket, ["reports_bucket", "account_name"], "account_id"
    )
    return deduplicated.withColumn("path", build_object_path("reports_bucket", key_col))


def publish_reports(
    reports: DataFrame,
    records: DataFrame,
    root: str | Store,
    archive: DataFrame | None = None,
) -> None:
    """Write all full reports, then all summaries, then the pointers, for accounts that have a bucket.

    A failed write raises before the next file type is written, so a pointer never references a
    missing report. Publishing again overwrites the same files.
    """
    write_full_report(reports, records, root)
    write_summary_report(reports, root)
    write_latest_pointer(reports, root, archive)


def write_full_report(
    reports: DataFrame,
    records: DataFrame,
    root: str | Store,
    principals_per_piece: int = PRINCIPALS_PER_PIECE,
) -> int:
    """Write one ``full-report.json`` per account; returns how many."""
    lines = report_document(with_path(reports, "report_key"), records, "path")
    chunk_key = F.struct("section", floor_div(F.col("list_pos"), principals_per_piece))
    return documents.write_document_lines(
        lines.withColumns({"piece": chunk_key, "line_no": F.col("list_pos")}), root
    )


def write_summary_report(reports: DataFrame, root: str | Store) -> int:
    """Write one ``summary.json`` per account; returns how many."""
    return documents.write_documents(
        with_path(reports, "summary_key").selectExpr("path", "summary_json AS text"),
        root,
    )


def write_latest_pointer(
    reports: DataFrame, root: str | Store, archive: DataFrame | None = None
) -> int:
    """Point each account's ``latest.json`` at this run, unless a pointer to a later run exists.

    Existing pointers are read from ``root`` and, if given, the ``archive`` of report objects, so a
    backfill never rolls a pointer back. Returns the number of files written.
    """
    new_pointers = with_path(reports, "pointer_key").select(
        "path", pointer_json("report_key", "summary_key", "generated_at").alias("text")
    )
    candidates = [
        new_pointers.withColumn("is_new", F.lit(True)),
        documents.read_documents(new_pointers, root).withColumn(
            "in_place", F.lit(True)
        ),
    ]
    if archive is not None:
        archived_pointers = current_pointers(archive).select(
            build_object_path("bucket_name", "object_key").alias("path"),
            F.col("object_text").alias("text"),
        )
        candidates.append(
            archived_pointers.join(large(new_pointers), "path", "left_semi")
        )
    all_pointers = union_by_name(candidates).withColumn(
        "generated_at", parse_pointer("text")["generated_at"]
    )
    latest_pointers = latest_per_key(
        all_pointers, ["path"], "generated_at", "is_new", "in_place"
    )
    return documents.write_documents(latest_pointers.where(F.isnull("in_place")), root)


def read_publication(reports: DataFrame, root: str | Store) -> DataFrame:
    """Read back the files under ``root`` for each account's run to verify what was published.

    The content columns are null for an account that has a bucket but whose keys belong to another account.
    """
    key_cols = ["report_key", "summary_key", "pointer_key"]
    full_reports, summaries, pointers = (
        with_path(reports, key_col) for key_col in key_cols
    )
    splits = (
        floor_div(
            F.col("total_roles_audited") + F.col("total_users_audited"),
            PRINCIPALS_PER_RANGE,
        )
        + 1
    )
    entity_type = line_entity_type(F.col("text"))
    total_unused = F.get_json_object(
        "text", "$.summary.total_unused_service_permissions"
    ).cast("long")
    contents = [
        documents.read_document_lines(full_reports, root, splits)
        .groupBy("path")
        .agg(
            F.count_if(entity_type == ROLE).alias("role_count"),
            F.count_if(entity_type == USER).alias("user_count"),
        ),
        documents.read_documents(summaries, root).select(
            "path", total_unused.alias("total_unused")
        ),
        documents.read_documents(pointers, root).select(
            "path", parse_pointer("text").alias("pointer")
        ),
    ]
    account_paths = union_by_name(
        df.select("account_id", "path") for df in (full_reports, summaries, pointers)
    )
    location_cols = ["reports_bucket", *key_cols]
    count_cols = ["role_count", "user_count", "total_unused"]
    accounts = reports.where("reports_bucket IS NOT NULL").select(
        "account_id", *location_cols
    )
    return (
        union_by_name(
            [accounts, account_paths.join(large(union_by_name(contents)), "path")]
        )
        .groupBy("account_id")
        .agg(
            *(
                F.max(name).alias(name)
                for name in (*location_cols, *count_cols, "pointer")
            )
        )
        .selectExpr(
            "*",
            "pointer.latest_report AS pointer_report",
            "pointer.generated_at AS pointer_generated_at",
        )
        .drop("pointer")
    )

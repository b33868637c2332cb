"""Query the report buckets: archived reports, their pointers, and trends over time."""

import re
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantscope.functions import json_values as js
from grantscope.functions.times import (
    DAY,
    WEEK,
    elapsed_micros,
    floor_div,
    timestamp_literal,
    add_micros,
    elapsed_units,
)
from grantscope.operators.access import GRANT_KEY, SERVICE_LISTS, USED
from grantscope.operators.accounts import account_settings, filter_registered_accounts
from grantscope.operators.reports import (
    DETAIL_SECTIONS,
    FULL_REPORT_FILE,
    REPORT_ROOT,
    SUMMARY_FILE,
)
from grantscope.operators.summary import SUMMARY_COUNTERS, summary_counters
from grantscope.primitives.joins import join_skewed, latest_per_key, union_by_name
from grantscope.primitives.planning import large
from grantscope.primitives.timelines import find_long_gaps
from grantscope.workspace import checkpoint, stage

OBJECT_KEY_COLUMNS = ("bucket_name", "object_key")
VERSION_ORDER = ("created_at", "version_id")

_RUN_COLUMNS = (*OBJECT_KEY_COLUMNS, "account_id", "generated_at")
_RUN_ORDER = ("generated_at", "object_key", "bucket_name")
_METADATA_SCHEMA = {
    "report_id": js.text_at,
    "account_id": js.text_at,
    "environment": js.text_at,
    "generated_at": js.time_at,
    "threshold_days": js.integer_at,
}
_SERVICE_SCHEMA = {
    "service_namespace": js.text_at,
    "last_accessed": js.time_at,
    "days_since_access": js.integer_at,
}


def run_key_pattern(*file_names: str) -> str:
    """Build a regex matching these files' object keys in any run, capturing the folder and timestamp."""
    return (
        rf"\A{REPORT_ROOT}/([^/]+)/([^/]+)/(?:{'|'.join(map(re.escape, file_names))})\z"
    )


def current_versions(objects: DataFrame) -> DataFrame:
    """Return the latest version of each object."""
    return latest_per_key(objects, OBJECT_KEY_COLUMNS, *VERSION_ORDER)


def _current_files(objects: DataFrame, file_name: str) -> DataFrame:
    """Return each run's latest version of ``file_name``, ranking only the key columns to avoid sorting the text."""
    key = F.col("object_key")
    versions = objects.where(
        key.endswith(file_name) & key.rlike(run_key_pattern(file_name))
    )
    keys = versions.select(*OBJECT_KEY_COLUMNS, *VERSION_ORDER)
    superseded = checkpoint(
        keys.join(current_versions(keys), "version_id", "left_anti").select(
            "version_id"
        )
    )
    return versions.join(superseded, "version_id", "left_anti")


def _with_metadata(reports: DataFrame, parse_error: Column | None = None) -> DataFrame:
    """Add the ``document.report_metadata`` fields and a rejection ``reason`` for invalid reports."""
    reason = F.coalesce(
        js.parse_error_reason("object_text") if parse_error is None else parse_error,
        F.when(F.isnull("account_id"), "no account id").when(
            F.isnull("generated_at"), "no generation time"
        ),
    )
    enriched = reports.select(
        "*", *js.read_fields("document.report_metadata", _METADATA_SCHEMA)
    )
    return enriched.select(
        *OBJECT_KEY_COLUMNS, *_METADATA_SCHEMA, "document", reason.alias("reason")
    )


def parse_summaries(objects: DataFrame) -> DataFrame:
    """Parse the latest version of each summary into metadata columns and a ``document``.

    ``reason`` holds the rejection reason and is null for valid reports. There is no fallback to an
    older version when the latest is corrupt.
    """
    files = _current_files(objects, SUMMARY_FILE)
    return _with_metadata(
        js.with_parsed_members(
            files, "object_text", "report_metadata variant, summary variant"
        )
    )


def parse_full_reports(objects: DataFrame) -> DataFrame:
    """Parse the current full reports into one row per ``entity``, repartitioned to avoid skew from large reports.

    Each report is split into entities on read, regardless of formatting, and is never parsed as a single value.
    Reports with no entities, or with a rejection ``reason``, produce rows with a null ``entity_type``.
    """
    schema = ", ".join(
        [
            "report_metadata variant",
            *(f"{name} array<variant>" for name in DETAIL_SECTIONS),
        ]
    )
    sections = [
        F.struct(
            F.lit(entity_type).alias("section"),
            F.col(f"document.{name}").alias("entities"),
        )
        for name, entity_type in DETAIL_SECTIONS.items()
    ]
    return (
        _with_metadata(
            js.with_parsed_members(
                _current_files(objects, FULL_REPORT_FILE), "object_text", schema
            )
        )
        .select(
            *_RUN_COLUMNS,
            "reason",
            F.inline_outer(F.when(F.isnull("reason"), F.array(*sections))),
        )
        .select(
            *_RUN_COLUMNS,
            "reason",
            "section",
            F.posexplode_outer("entities").alias("position", "entity"),
        )
        .repartition(*OBJECT_KEY_COLUMNS, "position")
        .select(
            *_RUN_COLUMNS,
            "reason",
            F.when(F.isnotnull("position"), F.col("section")).alias("entity_type"),
            "entity",
        )
    )


def parse_report_chunks(files: DataFrame, chunks: DataFrame) -> DataFrame:
    """Build :func:`parse_full_reports` rows from reports that were split into chunks on read.

    ``files`` has each report's ``path``, bucket, key and, if it is unreadable, the ``reason``. ``chunks``
    has the ``text`` of the metadata and of each entity, keyed by ``path``, ``member`` and ``position``.
    """
    js.allow_duplicate_keys(files.sparkSession)
    metadata = chunks.where("member = 'report_metadata'").select("path", "text")
    document = F.struct(F.try_parse_json("text").alias("report_metadata"), "path")
    enriched = files.join(large(metadata), "path", "left").withColumn(
        "document", document
    )
    runs = _with_metadata(enriched, F.col("reason")).select(
        *_RUN_COLUMNS, "reason", "document.path"
    )
    entity_type = F.coalesce(
        *(
            F.when(F.col("member") == name, kind)
            for name, kind in DETAIL_SECTIONS.items()
        )
    )
    entities = (
        join_skewed(
            chunks.where("position IS NOT NULL"), runs.where("reason IS NULL"), ["path"]
        )
        .repartition("path", "position")
        .select(
            *_RUN_COLUMNS,
            "reason",
            entity_type.alias("entity_type"),
            F.try_parse_json("text").alias("entity"),
        )
    )
    return union_by_name([entities, runs.drop("path")])


def rejected_reports(parsed: DataFrame) -> DataFrame:
    """Return the key and rejection ``reason`` of each invalid report."""
    return parsed.where("reason IS NOT NULL").select(*OBJECT_KEY_COLUMNS, "reason")


def valid_summaries(parsed: DataFrame) -> DataFrame:
    """Return one row per valid report with its metadata and counters; missing counters are null."""
    counters = js.read_fields(
        "document.summary", dict.fromkeys(SUMMARY_COUNTERS, js.integer_at)
    )
    return (
        parsed.where("reason IS NULL")
        .select(*OBJECT_KEY_COLUMNS, *_METADATA_SCHEMA, *counters)
        .withColumn("threshold_days", F.col("threshold_days").try_cast("int"))
    )


def archived_summaries(objects: DataFrame) -> DataFrame:
    """Parse all published summary reports and return the :func:`valid_summaries`."""
    return valid_summaries(parse_summaries(objects))


def service_details(entities: DataFrame) -> DataFrame:
    """Explode :func:`parse_full_reports` output into one row per principal and service."""
    service_lists = [
        F.struct(
            F.lit(status).alias("status"),
            js.list_at("entity", f"$.{name}").alias("services"),
        )
        for name, status in SERVICE_LISTS.items()
    ]
    entity_columns = [*_RUN_COLUMNS, "entity_arn", "entity_type"]
    return (
        entities.withColumn("entity_arn", js.text_at("entity", "$.entity_arn"))
        .select(*entity_columns, F.inline(F.array(*service_lists)))
        .select(*entity_columns, "status", F.explode("services").alias("service"))
        .select("*", *js.read_fields("service", _SERVICE_SCHEMA))
        .select(
            *entity_columns,
            "service_namespace",
            "status",
            "last_accessed",
            "days_since_access",
        )
    )


def baseline_details(
    objects: DataFrame, accounts: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the service statuses from each registered account's latest full report before ``as_of``.

    Reports with no service statuses are skipped.
    """
    prior_reports = parse_full_reports(objects).where(
        F.col("generated_at") < timestamp_literal(as_of)
    )
    details = stage(
        service_details(prior_reports).select(*GRANT_KEY, "status", *_RUN_ORDER)
    )
    latest_runs = latest_per_key(
        details.select(*_RUN_COLUMNS).distinct(), ["account_id"], *_RUN_ORDER
    )
    baselines = join_skewed(
        details,
        filter_registered_accounts(latest_runs, accounts),
        _RUN_COLUMNS,
        "left_semi",
    )
    return baselines.select(*GRANT_KEY, "status", "generated_at")


def verify_reports(entities: DataFrame, runs: DataFrame) -> DataFrame:
    """Recompute the counters of each valid full report and reconcile them with the same run's summary.

    ``entities`` is the output of :func:`parse_full_reports` and ``runs`` is the output of :func:`valid_summaries`.
    The ``verdict`` is ``NO_SUMMARY``, ``MISMATCH`` (see ``differing_fields``) or ``CONSISTENT``.
    """
    unused_count = sum(
        F.zeroifnull(F.array_size(js.list_at("entity", f"$.{name}")))
        for name, status in SERVICE_LISTS.items()
        if status != USED
    )
    recomputed = (
        entities.where("reason IS NULL")
        .withColumn("unused_permissions", unused_count)
        .groupBy(*_RUN_COLUMNS)
        .agg(*summary_counters())
    )
    fields = sorted(["account_id", "generated_at", *SUMMARY_COUNTERS])
    report_key = F.regexp_replace("object_key", r"[^/]+\z", FULL_REPORT_FILE).alias(
        "object_key"
    )
    reported = runs.select("bucket_name", report_key, F.struct(*fields).alias("stated"))
    mismatches = [
        F.when(F.isnotnull("stated") & ~F.equal_null(name, f"stated.{name}"), name)
        for name in fields
    ]
    verdict = F.when(F.isnull("stated"), "NO_SUMMARY").when(
        F.size("differing_fields") > 0, "MISMATCH"
    )
    return (
        recomputed.join(large(reported), list(OBJECT_KEY_COLUMNS), "left")
        .withColumn("differing_fields", F.array_compact(F.array(*mismatches)))
        .withColumn("verdict", verdict.otherwise("CONSISTENT"))
        .drop("stated")
    )


def latest_report(runs: DataFrame) -> DataFrame:
    """Return each account's ``run_count`` and latest run by generation time, regardless of write order."""
    columns = [*OBJECT_KEY_COLUMNS, "report_id", "generated_at", *SUMMARY_COUNTERS]
    return (
        runs.groupBy("account_id")
        .agg(
            F.max_by(F.struct(*columns), F.struct(*_RUN_ORDER)).alias("latest"),
            F.count("*").alias("run_count"),
        )
        .select("account_id", "latest.*", "run_count")
    )


def unused_permission_trend(
    runs: DataFrame, as_of: datetime, weeks: int = 52
) -> DataFrame:
    """Return each account's end-of-week unused permission total and weekly change for the last ``weeks`` weeks.

    Weeks without a run are forward-filled. Runs are first reduced to the latest per account and
    week, so each window partition has at most ``weeks`` rows.
    """
    weeks_ago = F.least(elapsed_units("generated_at", as_of, WEEK), F.lit(weeks - 1))
    past_runs = runs.withColumn("first_week", weeks_ago).where("first_week >= 0")
    account_window = Window.partitionBy("account_id").orderBy(F.desc("first_week"))
    unused_total = F.col("total_unused_service_permissions")
    week_end = add_micros(as_of, F.col("week") * -WEEK)
    previous_week_total = F.when(
        F.col("week") == F.col("first_week"), F.col("previous_total")
    ).otherwise(unused_total)
    return (
        latest_per_key(past_runs, ["account_id", "first_week"], *_RUN_ORDER)
        .withColumn("previous_total", F.lag(unused_total).over(account_window))
        .withColumn(
            "last_week", F.lead("first_week", default=-1).over(account_window) + 1
        )
        .withColumn("week", F.explode(F.sequence("first_week", "last_week")))
        .select(
            "account_id",
            week_end.alias("week_end"),
            "generated_at",
            unused_total.alias("total_unused"),
            (elapsed_micros("generated_at", week_end) >= WEEK).alias("carried_over"),
            (unused_total - previous_week_total).alias("weekly_change"),
        )
    )


def missed_runs(
    runs: DataFrame,
    accounts: DataFrame,
    as_of: datetime,
    run_interval: int = WEEK,
    grace_period: int = DAY,
) -> DataFrame:
    """Find reporting gaps for accounts with a reports bucket, classified as ``SKIPPED``, ``OVERDUE`` or ``NEVER``."""
    publishers = account_settings(accounts).where("reports_bucket IS NOT NULL")
    observed = runs.selectExpr("account_id", "generated_at AS at").where(
        F.col("at") <= timestamp_literal(as_of)
    )
    bounds = publishers.select("account_id", timestamp_literal(as_of).alias("at"))
    gap_kind = (
        F.when(F.isnull("gap_start"), "NEVER")
        .when(F.col("still_open"), "OVERDUE")
        .otherwise("SKIPPED")
    )
    return (
        find_long_gaps(
            filter_registered_accounts(observed, publishers),
            bounds,
            ["account_id"],
            run_interval + grace_period,
        )
        .where("gap_start IS NOT NULL OR still_open")
        .select(
            "account_id",
            "gap_end",
            "gap_start",
            gap_kind.alias("gap_kind"),
            floor_div(
                elapsed_micros("gap_start", "gap_end") - grace_period, run_interval
            ).alias("missed_runs"),
        )
    )

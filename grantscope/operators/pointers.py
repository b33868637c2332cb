"""Resolve, validate and correct the ``latest.json`` pointer of each report folder."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.functions import json_values as js
from grantscope.functions.times import iso_text, parse_run_stamp
from grantscope.operators.archive import (
    OBJECT_KEY_COLUMNS,
    current_versions,
    run_key_pattern,
)
from grantscope.operators.reports import (
    FULL_REPORT_FILE,
    POINTER_FILE,
    REPORT_ROOT,
    SUMMARY_FILE,
    object_key,
    pointer_json,
)
from grantscope.primitives.joins import join_skewed
from grantscope.primitives.planning import computed_once, large

_POINTER_KEY = rf"\A{REPORT_ROOT}/([^/]+)/{re.escape(POINTER_FILE)}\z"
_POINTER_LAYOUT = {"latest_report": js.text_at, "generated_at": js.time_at}


def parse_pointer(text_column: str) -> Column:
    """Parse pointer JSON into a struct of ``latest_report`` and ``generated_at``; null if it cannot be parsed."""
    return js.make_struct_reader(_POINTER_LAYOUT)(
        js.parse_object(F.col(text_column)), "$"
    )


def current_pointers(objects: DataFrame) -> DataFrame:
    """Return the latest version of each pointer object."""
    return current_versions(
        objects.where(F.col("object_key").endswith(f"/{POINTER_FILE}"))
    )


def pointer_states(objects: DataFrame) -> DataFrame:
    """Return the object keys of each folder's latest complete run and the state of its pointer.

    Folders without a complete run are omitted.
    ``pointer_state`` is ``MISSING``, ``UNREADABLE``, ``CURRENT`` or ``STALE``.
    """
    key = F.col("object_key")
    run_pattern = run_key_pattern(FULL_REPORT_FILE, SUMMARY_FILE)
    latest_runs = (
        objects.where(key.rlike(run_pattern))
        .groupBy(
            "bucket_name",
            F.regexp_extract(key, run_pattern, 1).alias("folder"),
            F.regexp_extract(key, run_pattern, 2).alias("stamp"),
        )
        .agg(
            (
                F.bool_or(key.endswith(FULL_REPORT_FILE))
                & F.bool_or(key.endswith(SUMMARY_FILE))
            ).alias("complete")
        )
        .groupBy("bucket_name", "folder")
        .agg(
            F.expr("max(if(complete, stamp, NULL)) AS stamp"),
            F.expr("count_if(NOT complete) AS incomplete_runs"),
        )
        .where("stamp IS NOT NULL")
    )
    pointers = current_pointers(objects.where(key.rlike(_POINTER_KEY))).select(
        "bucket_name",
        F.regexp_extract(key, _POINTER_KEY, 1).alias("folder"),
        parse_pointer("object_text")["latest_report"].alias("old_report"),
        F.lit(True).alias("present"),
    )
    latest_report = object_key("folder", F.col("stamp"), FULL_REPORT_FILE)
    state = (
        F.when(F.isnull("present"), "MISSING")
        .when(F.isnull("old_report"), "UNREADABLE")
        .when(F.col("old_report") == latest_report, "CURRENT")
        .otherwise("STALE")
    )
    return latest_runs.join(large(pointers), ["bucket_name", "folder"], "left").select(
        "bucket_name",
        "folder",
        latest_report.alias("latest_report"),
        object_key("folder", F.col("stamp"), SUMMARY_FILE).alias("latest_summary"),
        "incomplete_runs",
        "old_report",
        state.alias("pointer_state"),
    )


def corrected_pointers(states: DataFrame, objects: DataFrame) -> DataFrame:
    """Return ``bucket_name``, ``object_key`` and corrected ``text`` for each pointer that is not current.

    The generation time comes from the run's summary, falling back to the run stamp if it cannot be parsed.
    """
    invalid_pointers = states.where("pointer_state != 'CURRENT'").withColumn(
        "object_key", F.col("latest_summary")
    )
    summaries = current_versions(
        join_skewed(
            objects,
            invalid_pointers.select(*OBJECT_KEY_COLUMNS),
            OBJECT_KEY_COLUMNS,
            "left_semi",
        )
    )
    generated_at = F.coalesce(
        js.time_at(
            js.parse_object(F.col("object_text")), "$.report_metadata.generated_at"
        ),
        parse_run_stamp(
            F.regexp_extract("object_key", run_key_pattern(SUMMARY_FILE), 2)
        ),
    )
    return (
        computed_once(
            invalid_pointers.join(large(summaries), list(OBJECT_KEY_COLUMNS)),
            "generated",
            generated_at,
        )
        .withColumn("generated_at", iso_text("generated"))
        .select(
            "bucket_name",
            object_key("folder", POINTER_FILE).alias("object_key"),
            pointer_json("latest_report", "latest_summary", "generated_at").alias(
                "text"
            ),
        )
    )

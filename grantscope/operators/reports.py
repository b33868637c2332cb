"""Build an audit's JSON reports, pointers, object keys and notification messages."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.functions.times import iso_text, format_run_stamp
from grantscope.operators.access import SERVICE_LISTS
from grantscope.operators.accounts import account_settings
from grantscope.operators.inventory import ROLE, USER
from grantscope.operators.summary import SUMMARY_COUNTERS
from grantscope.primitives.joins import join_skewed, union_by_name
from grantscope.primitives.planning import large
from grantscope.workspace import checkpoint

# Object keys in a report bucket: <root>/<account name>/<run stamp>/<file>, with the pointer one level up.
REPORT_ROOT = "iam-audit-reports"
FULL_REPORT_FILE = "full-report.json"
SUMMARY_FILE = "summary.json"
POINTER_FILE = "latest.json"

# Formats and key order of the published documents.
REPORT_ID_TEMPLATE = "iam-audit-%s-%s"
METADATA_FIELDS = (
    "report_id",
    "account_id",
    "account_name",
    "environment",
    "generated_at",
    "threshold_days",
    "lambda_request_id",
)
DETAIL_SECTIONS = {"role_details": ROLE, "user_details": USER}
DETAIL_FIELDS = (
    "entity_arn",
    "entity_name",
    "entity_type",
    "analysis_timestamp",
    "threshold_days",
    "total_services_granted",
    *SERVICE_LISTS,
    "error",
)

# Notification templates.
SUBJECT_TEMPLATE = "IAM Audit Report - %s"
MESSAGE_TEMPLATE = """%s

Account ID: %s
Threshold: %s days

Summary:
- Roles audited: %s
- Users audited: %s
- Roles with unused permissions: %s
- Users with unused permissions: %s
- Total unused service permissions: %s

"""
MESSAGE_LINK_TEMPLATE = "Full report: %s\n"


def object_key(folder: Column | str, *parts: Column | str) -> Column:
    """Build the key of an object in an account's report folder; string ``parts`` are treated as literals."""
    return F.concat_ws("/", F.lit(REPORT_ROOT), folder, *map(F.lit, parts))


def _json(*fields: Column | str) -> Column:
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def report_metadata(
    accounts: DataFrame, as_of: datetime, request_id: str = "local"
) -> DataFrame:
    """Return each account's settings with the ids, run stamp and generation time of the run at ``as_of``."""
    run_stamp = F.lit(format_run_stamp(as_of))
    return account_settings(accounts).withColumns(
        {
            "stamp": run_stamp,
            "report_id": F.format_string(REPORT_ID_TEMPLATE, "account_name", run_stamp),
            "generated_at": iso_text(as_of),
            "lambda_request_id": F.lit(request_id),
        }
    )


def report_paths(metadata: DataFrame) -> DataFrame:
    """Add the run's three object keys and ``report_location``, which is null if no bucket is configured."""
    report_key = object_key("account_name", F.col("stamp"), FULL_REPORT_FILE)
    return metadata.withColumns(
        {
            "report_key": report_key,
            "summary_key": object_key("account_name", F.col("stamp"), SUMMARY_FILE),
            "pointer_key": object_key("account_name", POINTER_FILE),
            "report_location": F.concat(
                F.lit("s3://"), "reports_bucket", F.lit("/"), report_key
            ),
        }
    )


def account_reports(metadata: DataFrame, summary: DataFrame) -> DataFrame:
    """Return one row per account with its metadata, object keys, summary and ``summary_json`` document."""
    top_entities = F.col("top_entities").alias("top_entities_with_unused_permissions")
    summary_json = _json(
        F.struct(*METADATA_FIELDS).alias("report_metadata"),
        F.struct(*SUMMARY_COUNTERS, top_entities, "recommendation").alias("summary"),
    )
    return summary.join(large(metadata), "account_id").withColumn(
        "summary_json", summary_json
    )


def report_document(
    reports: DataFrame, records: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Render the full ``reports`` as one row per line of text.

    The result has ``account_id``, any ``passthrough_columns``, ``section``, ``list_pos`` and ``text``.
    An account's lines, ordered by ``section`` and ``list_pos``, form one JSON document. Each principal
    has its own line, so even the largest report is rendered in parallel and never has to fit into
    a single row.
    """
    role_section, user_section = DETAIL_SECTIONS
    summary_prefix = F.expr("left(summary_json, length(summary_json) - 1)")
    envelope = F.array(
        F.concat(summary_prefix, F.lit(f',"{role_section}":[\n')),
        F.lit(f'],"{user_section}":[\n'),
        F.lit("]}\n"),
    )
    report_columns = ["account_id", *passthrough_columns]
    envelope_lines = reports.select(
        *report_columns, F.posexplode(envelope).alias("pos", "text")
    ).selectExpr(*report_columns, "2 * pos AS section", "0L AS list_pos", "text")

    # Roles (section 1) and users (section 3) sort between the envelope lines (sections 0, 2 and 4).
    section_key = ["account_id", "entity_type"]
    sections = checkpoint(
        records.groupBy(*section_key)
        .agg(F.min("list_pos").alias("first_pos"))
        .join(reports.select(*report_columns), "account_id")
    )
    separator = F.when(F.col("list_pos") == F.col("first_pos"), " ").otherwise(",")
    entity_lines = join_skewed(records, sections, section_key).select(
        *report_columns,
        F.when(F.col("entity_type") == ROLE, 1).otherwise(3).alias("section"),
        "list_pos",
        F.concat(separator, _json(*DETAIL_FIELDS), F.lit("\n")).alias("text"),
    )
    return union_by_name([envelope_lines, entity_lines])


def line_entity_type(line: Column) -> Column:
    """Extract the entity type from a :func:`report_document` line; null for envelope lines."""
    return F.get_json_object(F.substr(line, F.lit(2)), "$.entity_type")


def pointer_json(report_key: str, summary_key: str, generated_at: str) -> Column:
    """Build the pointer JSON that references a run's full report and summary from the given columns."""
    return _json(
        F.col(report_key).alias("latest_report"),
        F.col(summary_key).alias("latest_summary"),
        F.col(generated_at).alias("generated_at"),
    )


def notification_messages(reports: DataFrame) -> DataFrame:
    """Build one message for each account with notifications enabled and a topic configured."""
    subject = F.format_string(SUBJECT_TEMPLATE, "account_name")
    body = F.format_string(
        MESSAGE_TEMPLATE, subject, "account_id", "threshold_days", *SUMMARY_COUNTERS
    )
    link = F.when(
        F.isnotnull("report_location"),
        F.format_string(MESSAGE_LINK_TEMPLATE, "report_location"),
    )
    return reports.where("notifications_enabled AND topic_arn IS NOT NULL").select(
        "account_id",
        "topic_arn",
        subject.alias("subject"),
        F.concat_ws("", body, link).alias("message"),
    )

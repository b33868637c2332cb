"""Parse delivered log files into typed activity events and configuration items."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.functions import json_values as js
from grantscope.operators.accounts import flag_registered
from grantscope.operators.configuration import ITEM_KEY
from grantscope.primitives.joins import first_per_key
from grantscope.primitives.planning import computed_once

# Delivered files are stored under <root>/<account id>/<feed folder>/.
LOG_ROOT = "AWSLogs"
UNREGISTERED_PREFIX = "outside the prefixes of registered accounts"
VERIFICATION_FAILURES = NOT_LISTED, NOT_AS_LISTED = (
    "not in the manifest",
    "differs from the manifest",
)


@dataclass(frozen=True)
class Feed:
    """A type of delivered file, defined by its target ``table``, source folder and record schema."""

    table: str
    folder: str
    list_key: str
    key: Sequence[str]
    required: js.Layout
    optional: js.Layout

    @property
    def fields(self) -> js.Layout:
        return {**self.required, **self.optional}


ACTIVITY_FEED = Feed(
    table="activity_log",
    folder="CloudTrail",
    list_key="Records",
    key=("event_id",),
    required={
        "event_id": js.integer_at,
        "event_time": js.time_at,
        "event_region": js.text_at,
        "service_namespace": js.text_at,
        "action_name": js.text_at,
    },
    optional=dict.fromkeys(
        (
            "entity_arn",
            "resource_arn",
            "access_key_id",
            "issued_key_id",
            "source_ip",
            "error_code",
        ),
        js.text_at,
    ),
)
CONFIG_FEED = Feed(
    table="config_items",
    folder="Config",
    list_key="configurationItems",
    key=ITEM_KEY,
    required={
        "resource_type": js.text_at,
        "resource_id": js.text_at,
        "item_seq": js.integer_at,
        "captured_at": js.time_at,
        "deleted": js.boolean_at,
    },
    optional={"config_text": js.text_at},
)
FEEDS = (ACTIVITY_FEED, CONFIG_FEED)


def path_account(path: str = "file_path") -> Column:
    """Extract the account folder from a delivered file's path; return null for a path outside the log root."""
    return F.when(
        F.col(path).rlike(f"^{LOG_ROOT}/[^/]*/"),
        F.split_part(path, F.lit("/"), F.lit(2)),
    )


def with_stored_path(files: DataFrame) -> DataFrame:
    """Add ``stored_path`` if missing, so ``log_files`` rows match files read from a directory tree."""
    return (
        files
        if "stored_path" in files.columns
        else files.withColumn("stored_path", F.col("file_path"))
    )


def with_file_part_columns(files: DataFrame) -> DataFrame:
    """Add ``first_position`` and ``fault`` if missing, so ``log_files`` rows match files read from a directory tree."""
    defaults = {"first_position": F.lit(0), "fault": F.lit(None).cast("string")}
    return files if "first_position" in files.columns else files.withColumns(defaults)


def is_feed_file(feed: Feed) -> Column:
    """Check whether ``file_path`` is in the feed's folder under any account."""
    return F.col("file_path").rlike(f"^{LOG_ROOT}/[^/]*/{feed.folder}/")


def is_other_feed_file(feed: Feed) -> Column:
    """Check whether ``file_path`` is in another feed's folder."""
    return F.array_contains(
        F.array(*(is_feed_file(other) for other in FEEDS if other is not feed)), True
    )


def parse_deliveries(files: DataFrame, accounts: DataFrame, feed: Feed) -> DataFrame:
    """Parse the feed's files into one row per record, with the account from the path and a rejection ``reason``.

    ``reason`` is null for a valid record. A file that is unreadable, or outside the prefixes of
    registered accounts, produces one row with a reason and a null ``position``. Files from other
    feeds are skipped. Each file is parsed once to produce both valid and rejected rows.

    A file from a directory tree may be split into parts, each with a ``first_position`` and text or a ``fault``.
    """
    feed_files = (
        with_stored_path(with_file_part_columns(files))
        .where(~is_other_feed_file(feed))
        .withColumn("account_id", path_account())
    )
    flagged_files = flag_registered(feed_files, accounts, "account_id", "registered")
    has_valid_prefix = F.col("registered") & is_feed_file(feed)
    parsed_files = (
        flagged_files.where(has_valid_prefix | (F.col("first_position") == 0))
        .transform(
            computed_once,
            "document",
            F.when(has_valid_prefix, js.parse_object(F.col("file_text"))),
        )
        .transform(
            computed_once, "records", js.list_at("document", f"$.{feed.list_key}")
        )
    )
    file_reason = F.coalesce(
        F.when(~has_valid_prefix, UNREGISTERED_PREFIX),
        F.col("fault"),
        js.parse_error_reason("file_text"),
        F.when(F.isnull("records"), f"no {feed.list_key} list"),
    )
    lineage_cols = ["account_id", "file_path", "stored_path", "delivered_at"]
    field_reasons = [
        F.when(F.isnull(name), f"missing or malformed {name}") for name in feed.required
    ]
    return (
        parsed_files.select(
            *lineage_cols, "first_position", "records", file_reason.alias("reason")
        )
        .select(
            *lineage_cols,
            "first_position",
            "reason",
            F.posexplode_outer("records").alias("position", "record"),
        )
        .selectExpr(
            *lineage_cols, "reason", "first_position + position AS position", "record"
        )
        .where("position IS NOT NULL OR reason IS NOT NULL")
        .select("*", *js.read_fields("record", feed.fields))
        .withColumn("reason", F.coalesce("reason", *field_reasons))
        .withColumn("record", F.when(F.isnotnull("reason"), F.to_json("record")))
    )


def accepted_records(parsed: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate valid records by the feed's key, keeping the earliest delivery."""
    deduplicated = first_per_key(
        parsed.where("reason IS NULL"),
        feed.key,
        "delivered_at",
        "file_path",
        "position",
    )
    return deduplicated.select("account_id", *feed.fields, "file_path", "delivered_at")


def delivered_records(files: DataFrame, accounts: DataFrame, feed: Feed) -> DataFrame:
    """Parse files and return their :func:`accepted_records`, for callers that do not need rejected records."""
    return accepted_records(parse_deliveries(files, accounts, feed), feed)


def rejected_records(parsed: DataFrame) -> DataFrame:
    """Return rejected records with their stored path, reason and text; position -1 marks a whole file."""
    return parsed.where("reason IS NOT NULL").selectExpr(
        "stored_path AS file_path",
        "coalesce(position, -1) AS position",
        "delivered_at",
        "reason",
        "record",
    )


def unreadable_files(rejected: DataFrame) -> DataFrame:
    """Count the unreadable files in :func:`rejected_records` under each registered account's prefix."""
    files = rejected.where(
        (F.col("position") == -1)
        & ~F.col("reason").isin(UNREGISTERED_PREFIX, *VERIFICATION_FAILURES)
    )
    return files.groupBy(path_account().alias("account_id")).agg(
        F.count("*").alias("unreadable_files")
    )


def merge_report(log: DataFrame) -> DataFrame:
    """Count the central log's existing events and those inserted from files, per account and day."""
    return log.groupBy("account_id", "event_date").agg(
        F.count_if(F.isnull("file_path")).alias("stored_events"),
        F.count("file_path").alias("inserted_events"),
        F.count("*").alias("total_events"),
        F.max("event_time").alias("last_event_time"),
    )

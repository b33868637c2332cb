"""Read directory trees of delivered log files and published reports as input tables.

Listing runs on the executors, so no file is skipped because of its name, size or age. Pass a glob such as
``AWSLogs/*/*/*/2026/05/31`` as ``within`` to avoid listing the rest of a large tree.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantscope.functions.object_paths import parse_object_path, strip_gzip_suffix
from grantscope.operators import archive, deliveries
from grantscope.operators.deliveries import (
    ACTIVITY_FEED,
    CONFIG_FEED,
    LOG_ROOT,
    Feed,
    delivered_records,
)
from grantscope.operators.reports import DETAIL_SECTIONS, FULL_REPORT_FILE
from grantscope.sources.json_streams import read_members
from grantscope.sources.listings import (
    matches_glob,
    list_files,
    list_files_under,
    with_content,
)
from grantscope.sources.stored_files import (
    GONE,
    PART_BYTES,
    read_file_parts,
    with_digests,
)


@dataclass(frozen=True)
class FileTree:
    """A directory tree filtered by the glob ``within``. Log files larger than ``part_bytes`` are read in parts."""

    root: str
    within: str = ""
    part_bytes: int = PART_BYTES

    def in_view(self) -> Column:
        """Return whether ``file_path`` matches the glob, ignoring any ``.gz`` suffix."""
        return matches_glob(
            strip_gzip_suffix("file_path"), self.within.removesuffix(".gz")
        )

    def narrowed(self, df: DataFrame) -> DataFrame:
        """Filter to the rows that satisfy :meth:`in_view`."""
        return df.where(self.in_view())


def read_log_files(
    spark: SparkSession,
    root: str,
    within: str = "",
    feed: Feed | None = None,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Read the uncompressed and gzip files under ``root`` as a ``log_files`` table; see :func:`as_log_files`."""
    return drop_missing_files(
        as_log_files(list_files(spark, root, within), root, feed, part_bytes)
    )


def hash_log_files(spark: SparkSession, root: str, within: str = "") -> DataFrame:
    """Return only each file's ``stored_path`` and ``file_sha256``, which is enough to validate a tree."""
    hashed = drop_missing_files(with_digests(list_files(spark, root, within), root))
    return hashed.selectExpr("path AS stored_path", "file_sha256")


def as_log_files(
    listing: DataFrame,
    root: str,
    feed: Feed | None = None,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Read the listed files, each with its ``stored_path`` and its ``file_sha256`` or ``fault``.

    ``file_path`` is the stored path without ``.gz``, unless that collides with an uncompressed file. A large
    file is split across several rows, each holding the records starting at ``first_position``. If ``feed``
    is given, files from other feeds are not opened. Extra columns in the listing are passed through.
    """
    is_unique = F.count("*").over(Window.partitionBy(strip_gzip_suffix("path"))) == 1
    normalized = listing.withColumn(
        "file_path",
        F.when(is_unique, strip_gzip_suffix("path")).otherwise(F.col("path")),
    )
    filtered = (
        normalized.where(~deliveries.is_other_feed_file(feed)) if feed else normalized
    )
    list_key = F.coalesce(
        *(
            F.when(deliveries.is_feed_file(candidate), candidate.list_key)
            for candidate in deliveries.FEEDS
        )
    )
    return read_file_parts(
        filtered.withColumn("list_key", list_key), root, part_bytes
    ).select(
        "file_path",
        F.col("modified_at").alias("delivered_at"),
        F.col("content").cast("string").alias("file_text"),
        F.col("path").alias("stored_path"),
        "first_position",
        "file_sha256",
        "fault",
        *listing.drop("path", "size", "modified_at").columns,
    )


def drop_missing_files(files: DataFrame) -> DataFrame:
    """Drop files that were deleted after being listed, as a slightly later listing would."""
    return files.where(~F.col("fault").eqNullSafe(GONE))


def read_report_objects(spark: SparkSession, root: str, within: str = "") -> DataFrame:
    """Read the files under ``root``, which has one directory per bucket, as a ``report_objects`` table."""
    bucket, key = parse_object_path(F.col("path"))
    return with_content(list_files(spark, root, within), root).select(
        F.xxhash64("path").alias("version_id"),
        bucket.alias("bucket_name"),
        key.alias("object_key"),
        F.col("modified_at").alias("created_at"),
        F.col("size").alias("size_bytes"),
        F.col("content").cast("string").alias("object_text"),
    )


def read_report_entities(spark: SparkSession, root: str, within: str = "") -> DataFrame:
    """Read the full reports under ``root`` in the format of :func:`~grantscope.operators.archive.parse_full_reports`.

    Each file is split into entities as it is streamed, so there is no limit on report size.
    """
    bucket, key = parse_object_path(F.col("path"))
    listing = list_files(spark, root, within).where(
        key.rlike(archive.run_key_pattern(FULL_REPORT_FILE))
    )
    files, fragments = read_members(
        listing, root, ["report_metadata"], list(DETAIL_SECTIONS)
    )
    return archive.parse_report_chunks(
        files.withColumns({"bucket_name": bucket, "object_key": key}), fragments
    )


def scan_activity_log(spark: SparkSession, root: str, accounts: DataFrame) -> DataFrame:
    """The valid events delivered under ``root`` for registered accounts, each once."""
    return _scan_feed(root, accounts, ACTIVITY_FEED)


def scan_config_items(spark: SparkSession, root: str, accounts: DataFrame) -> DataFrame:
    """The valid configuration items delivered under ``root`` for registered accounts, each once."""
    return _scan_feed(root, accounts, CONFIG_FEED)


def _scan_feed(root: str, accounts: DataFrame, feed: Feed) -> DataFrame:
    """Read a feed's records, listing only that feed's directory for each account."""
    prefixes = accounts.select(
        F.format_string(f"{LOG_ROOT}/%s/{feed.folder}", "account_id").alias("path")
    )
    return delivered_records(
        as_log_files(list_files_under(prefixes, root), root, feed), accounts, feed
    )


def scan_report_archive(
    spark: SparkSession, root: str, kind: str = "summary"
) -> DataFrame:
    """Read published reports as a table: one row per run for ``summary``, one per service for ``full``."""
    if kind not in ("summary", "full"):
        raise ValueError(f"kind must be 'summary' or 'full', not {kind!r}")
    if kind == "summary":
        return archive.archived_summaries(read_report_objects(spark, root))
    return archive.service_details(read_report_entities(spark, root))

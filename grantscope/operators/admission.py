"""Exclude files that fail hash manifest verification from the central tables.

A single forged call can make an unused permission look used, and a forged duplicate can replace the
genuine record. Validation only reports such files after ingestion; these steps reject them before parsing.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.functions.object_paths import strip_gzip_suffix
from grantscope.operators.deliveries import (
    NOT_AS_LISTED,
    NOT_LISTED,
    VERIFICATION_FAILURES,
    with_file_part_columns,
    path_account,
)
from grantscope.primitives.joins import bloom_prefilter
from grantscope.workspace import checkpoint


def with_manifest_digest(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Add ``listed_sha256`` for each ``file_path``. ``manifest`` must have one ``sha256`` per path.

    The manifest is prefiltered to these files and checkpointed so that its size is known. If it is
    small enough to broadcast, the file text is not shuffled.
    """
    paths = files.select("file_path")
    filtered_manifest = checkpoint(
        bloom_prefilter(manifest, paths, ["file_path"], paths.count())
    )
    return files.join(
        filtered_manifest.selectExpr("file_path", "sha256 AS listed_sha256"),
        "file_path",
        "left",
    )


def with_manifest_digest_for_tree(listing: DataFrame, manifest: DataFrame) -> DataFrame:
    """Add ``listed_sha256`` for each ``path`` in a directory listing.

    A gzip file with no manifest entry falls back to the entry for its uncompressed name.
    """
    candidates = listing.withColumn(
        "file_path",
        F.explode(F.array_distinct(F.array("path", strip_gzip_suffix("path")))),
    )
    match_length = F.when(F.isnotnull("listed_sha256"), F.length("file_path"))
    manifest_digest = F.max_by("listed_sha256", match_length).alias("listed_sha256")
    return (
        with_manifest_digest(candidates, manifest)
        .groupBy(*listing.columns)
        .agg(manifest_digest)
    )


def reject_unverified_files(files: DataFrame) -> DataFrame:
    """Reduce each file with a missing or mismatched ``listed_sha256`` to one row with a ``fault`` and null text.

    The digest covers the same text that is later parsed, so a file cannot be replaced after verification.
    """
    digest = (
        F.col("file_sha256")
        if "file_sha256" in files.columns
        else F.sha2("file_text", 256)
    )
    reason = F.when(F.isnull("listed_sha256"), NOT_LISTED).when(
        ~F.equal_null("listed_sha256", digest), NOT_AS_LISTED
    )
    return (
        with_file_part_columns(files)
        .withColumn("doubt", reason)
        .where("first_position = 0 OR doubt IS NULL")
        .withColumns(
            {
                "fault": F.coalesce("fault", "doubt"),
                "file_text": F.expr("if(doubt IS NULL, file_text, NULL)"),
            }
        )
        .drop("doubt")
    )


def withheld_files(rejected: DataFrame) -> DataFrame:
    """Count the quarantined files that failed manifest verification, per account."""
    unverified_files = rejected.where(F.col("reason").isin(*VERIFICATION_FAILURES))
    return unverified_files.groupBy(path_account().alias("account_id")).agg(
        F.count("*").alias("withheld_files")
    )

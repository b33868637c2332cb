"""Tamper detection for delivered log files and their hash manifest."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.functions.arns import is_account_id
from grantscope.functions.object_paths import strip_gzip_suffix
from grantscope.operators.deliveries import path_account, with_stored_path
from grantscope.primitives.joins import join_skewed, union_by_name
from grantscope.primitives.planning import large

VALID = "VALID"
MODIFIED = "MODIFIED"
MISSING = "MISSING"
UNLISTED = "UNLISTED"


def validate_log_files(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the expected and actual SHA-256 and a ``status`` for every path in either input.

    Content is hashed map-side, so only hashes are shuffled. The inputs are matched with an
    aggregation rather than a join, which also supports two streams with any delay between them.

    Files read from a directory tree have a ``stored_path``, which is included in the result. Each gets its
    own row and is validated on its own content. A gzip file with no manifest entry is compared with the entry
    for its uncompressed path, ``listed_as``, and is reported under that path unless an uncompressed file
    exists there. These files also have a ``file_sha256`` computed while streaming their bytes, so they
    need no ``file_text`` and have no size limit.
    """
    manifest_hashes = manifest.select(
        F.col("file_path").alias("path"), F.lower("sha256").alias("expected")
    )
    hash_expr = (
        "file_sha256" if "file_sha256" in files.columns else "sha2(file_text, 256)"
    )
    file_hashes = with_stored_path(files).selectExpr(
        "stored_path AS path", f"{hash_expr} AS actual", "stored_path"
    )
    hashes = union_by_name([manifest_hashes, file_hashes])
    hash_aggs = [
        F.max("expected").alias("expected_sha256"),
        F.max("actual").alias("actual_sha256"),
    ]
    if "stored_path" in files.columns:
        paired = _resolve_gzip_aliases(
            hashes.groupBy("path").agg(
                *hash_aggs, F.max("stored_path").alias("stored_path")
            )
        )
    else:
        paired = hashes.groupBy(F.col("path").alias("file_path")).agg(*hash_aggs)
    expected = F.col("expected_sha256")
    actual = F.col("actual_sha256")
    status = (
        F.when(expected.isNull(), UNLISTED)
        .when(actual.isNull(), MISSING)
        .when(expected == actual, VALID)
    )
    return paired.withColumn("status", status.otherwise(MODIFIED))


def _resolve_gzip_aliases(path_hashes: DataFrame) -> DataFrame:
    """Match each unlisted gzip file to the manifest entry for its uncompressed path.

    The gzip file is reported under that path if no uncompressed file exists there.
    """
    row = F.expr(
        "struct(path AS file_path, expected_sha256, actual_sha256, stored_path, path AS listed_as)"
    )
    is_plain = F.col("path") == strip_gzip_suffix("path")
    plain = F.col("plain")
    gzipped = F.col("packed")
    aliased = gzipped.withField("expected_sha256", plain["expected_sha256"]).withField(
        "listed_as", F.col("name")
    )
    rows = (
        F.when(
            gzipped.isNull() | gzipped["expected_sha256"].isNotNull(),
            F.array(plain, gzipped),
        )
        .when(plain["stored_path"].isNotNull(), F.array(plain, aliased))
        .otherwise(F.array(aliased.withField("file_path", F.col("name"))))
    )
    return (
        path_hashes.groupBy(strip_gzip_suffix("path").alias("name"))
        .agg(
            F.max(F.when(is_plain, row)).alias("plain"),
            F.max(F.when(~is_plain, row)).alias("packed"),
        )
        .select(F.inline(F.array_compact(rows)))
    )


def integrity_tally(statuses: DataFrame) -> DataFrame:
    """Count files by status for each account; paths without an account id are grouped under ``unknown``."""
    account_id = F.when(is_account_id(path_account()), path_account()).otherwise(
        "unknown"
    )
    return statuses.groupBy(account_id.alias("account_id")).agg(
        *(
            F.count_if(F.col("status") == status).alias(f"{status.lower()}_files")
            for status in (VALID, MODIFIED, MISSING, UNLISTED)
        )
    )


def manifest_chain(manifest: DataFrame) -> DataFrame:
    """Validate each manifest entry's hash link to its predecessor and count its successors."""
    entries = manifest.select(
        "file_path", "sha256", "previous_path", "previous_sha256"
    ).distinct()
    predecessors = entries.selectExpr(
        "file_path AS previous_path", "lower(sha256) AS actual"
    )
    successor_counts = entries.groupBy(F.col("previous_path").alias("file_path")).agg(
        F.count("*").alias("successors")
    )
    link_state = (
        F.when(F.isnull("previous_path"), "START")
        .when(F.isnull("actual"), "PREDECESSOR_MISSING")
        .when(F.lower("previous_sha256") == F.col("actual"), "INTACT")
        .otherwise("HASH_MISMATCH")
    )
    return (
        join_skewed(entries, predecessors, ["previous_path"], "left")
        .select("file_path", "previous_path", link_state.alias("link_state"))
        .join(large(successor_counts), "file_path", "left")
        .fillna(0, "successors")
    )

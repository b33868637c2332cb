"""Impact of log tampering on the audit: usage seen only in suspect files, and inactivity where logs have gaps."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.functions.times import subtract_days
from grantscope.operators.access import GRANT_KEY
from grantscope.operators.accounts import attach_account_settings
from grantscope.operators.deliveries import ACTIVITY_FEED, is_feed_file, path_account
from grantscope.operators.integrity import VALID, manifest_chain, validate_log_files
from grantscope.operators.usage import last_activity
from grantscope.primitives.joins import join_skewed, union_by_name
from grantscope.primitives.planning import large

# The next manifest entry records a different hash for this file, so the file's own entry may be forged too.
ENTRY_REWRITTEN = "ENTRY_REWRITTEN"
# The file is referenced only by the next entry in the manifest chain.
ENTRY_REMOVED = "ENTRY_REMOVED"


def flag_suspect_files(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return every stored file and manifest path, with the ``reason`` it is suspect, or null if it is not.

    ``stored_path`` is the join key to the file's records, and ``listed_as`` to its manifest entry. If a
    manifest path has no verified file, ``lost_at`` is the time of the latest entry that references it.
    """
    statuses = validate_log_files(files, manifest)
    if "stored_path" not in statuses.columns:
        statuses = statuses.withColumns(
            dict.fromkeys(("stored_path", "listed_as"), F.col("file_path"))
        )
    path_refs = manifest.select(
        F.explode(F.array("file_path", "previous_path")).alias("listed_as"), "listed_at"
    )
    hash_mismatches = manifest_chain(manifest).where("link_state = 'HASH_MISMATCH'")
    manifest_paths = (
        union_by_name(
            [
                path_refs,
                hash_mismatches.selectExpr(
                    "previous_path AS listed_as", "true AS disputed"
                ),
            ]
        )
        .where("listed_as IS NOT NULL")
        .groupBy("listed_as")
        .agg(F.max("listed_at").alias("listed_at"), F.max("disputed").alias("disputed"))
    )
    status = F.coalesce("status", F.lit(ENTRY_REMOVED))
    flagged = statuses.join(large(manifest_paths), "listed_as", "full").withColumn(
        "reason",
        F.when(status != VALID, status).when(F.col("disputed"), ENTRY_REWRITTEN),
    )
    is_lost = F.expr("bool_and(reason IS NOT NULL) OVER (PARTITION BY listed_as)")
    path = F.coalesce("file_path", "listed_as").alias("file_path")
    return flagged.select(
        path,
        "stored_path",
        "listed_as",
        "reason",
        F.when(is_lost, F.col("listed_at")).alias("lost_at"),
    )


def tamper_impact(
    grants: DataFrame,
    activity: DataFrame,
    records: DataFrame,
    file_flags: DataFrame,
    accounts: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Classify the usage ``evidence`` for each grant, from the activity log and all valid delivered ``records``.

    In order of precedence: ``VERIFIED_USE`` or ``SUSPECT_USE`` for usage within the account's threshold,
    ``IDLE_WITH_GAPS`` if the account has ``lost_files`` in that period, otherwise ``IDLE``. A forged file can
    make an unused permission look used, and a deleted file can cause a needed permission to be revoked.
    """
    cutoff = subtract_days(as_of, F.col("threshold_days"))
    suspect_paths = file_flags.where("reason IS NOT NULL").selectExpr(
        "stored_path", "true AS suspect"
    )
    file_uses = join_skewed(
        last_activity(records, as_of, [*GRANT_KEY, "stored_path"]),
        suspect_paths,
        ["stored_path"],
        "left",
    )
    last_uses = (
        union_by_name([last_activity(activity, as_of), file_uses])
        .groupBy(*GRANT_KEY)
        .agg(
            F.expr("max(if(suspect, NULL, last_event_time)) AS verified_at"),
            F.expr("max(if(suspect, last_event_time, NULL)) AS suspect_at"),
        )
    )
    lost_files = file_flags.where(
        F.isnotnull("lost_at") & is_feed_file(ACTIVITY_FEED)
    ).withColumn("account_id", path_account())
    lost_counts = (
        attach_account_settings(lost_files, accounts, "threshold_days")
        .where(F.col("lost_at") >= cutoff)
        .groupBy("account_id")
        .agg(F.count_distinct("listed_as").alias("lost_files"))
    )
    evidence = (
        F.when(F.col("verified_at") >= cutoff, "VERIFIED_USE")
        .when(F.col("suspect_at") >= cutoff, "SUSPECT_USE")
        .when(F.col("lost_files") > 0, "IDLE_WITH_GAPS")
        .otherwise("IDLE")
    )
    grant_usage = join_skewed(
        grants.join(large(last_uses), list(GRANT_KEY), "left"),
        lost_counts,
        ["account_id"],
        "left",
    )
    num_lost_files = F.zeroifnull("lost_files").alias("lost_files")
    return grant_usage.select(
        *GRANT_KEY,
        "verified_at",
        "suspect_at",
        num_lost_files,
        evidence.alias("evidence")
    )

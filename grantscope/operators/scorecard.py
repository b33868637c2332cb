"""Combine all audits into a scorecard with one row per account, ranked by review priority."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.operators.compliance import NON_COMPLIANT, PACK_NAME
from grantscope.operators.deliveries import path_account
from grantscope.operators.integrity import MISSING, MODIFIED
from grantscope.primitives.planning import large
from grantscope.primitives.ranking import with_rank
from grantscope.workspace import checkpoint

RANKING_COLUMNS = ("public_resources", "failed_rules", "unused_permissions")


def posture_scorecard(
    accounts: DataFrame,
    summary: DataFrame,
    verdicts: DataFrame,
    findings: DataFrame,
    file_statuses: DataFrame,
) -> DataFrame:
    """Summarize unused access, failed rules, active exposure and log integrity per account, with ``attention_rank``."""
    is_pack = F.col("rule_name") == PACK_NAME
    unused_access_metrics = summary.selectExpr(
        "account_id", "total_unused_service_permissions AS unused_permissions"
    )
    compliance_metrics = verdicts.groupBy("account_id").agg(
        F.count_if(~is_pack & (F.col("verdict") == NON_COMPLIANT)).alias(
            "failed_rules"
        ),
        F.max(F.when(is_pack, F.col("verdict"))).alias("pack_verdict"),
    )
    exposure_metrics = (
        findings.where("status = 'ACTIVE'")
        .select("account_id", "resource_arn", "is_public")
        .distinct()
        .groupBy("account_id")
        .agg(
            F.expr("count_if(is_public) AS public_resources"),
            F.expr("count_if(NOT is_public) AS shared_resources"),
        )
    )
    integrity_metrics = (
        file_statuses.where(F.col("status").isin(MODIFIED, MISSING))
        .groupBy(path_account().alias("account_id"))
        .agg(F.count("*").alias("damaged_log_files"))
    )
    scorecard = accounts.select("account_id", "account_name")
    for metrics in (
        unused_access_metrics,
        compliance_metrics,
        exposure_metrics,
        integrity_metrics,
    ):
        scorecard = scorecard.join(large(metrics), "account_id", "left")
    return with_rank(checkpoint(scorecard.fillna(0)), RANKING_COLUMNS, "attention_rank")

"""Pattern mining and machine learning queries."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from grantscope.learning import consolidation, service_usage
from grantscope.learning.anomalies import compute_anomaly_scores
from grantscope.learning.reuse import compute_reuse_scores
from grantscope.learning.triage import compute_triage_scores
from grantscope.operators.findings import current_findings
from grantscope.queries import AUDIT_TIME, open_estate
from grantscope.sources.tables import Tables

TRIAGE_HOLDOUT_FROM = datetime(2026, 3, 1, tzinfo=timezone.utc)


def service_bundles(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Find sets of services that many principals use together."""
    return service_usage.service_bundles(
        open_estate(spark, folder, as_of).audit().granted
    )


def peer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster principals by service usage and compute each principal's distance from its peers."""
    return service_usage.assign_peer_groups(open_estate(spark, folder).audit().granted)


def service_reuse_prediction(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Predict how likely each caller is to use each service again within 90 days, with a backtest."""
    return compute_reuse_scores(Tables(spark, folder).activity_log, as_of)


def finding_triage_model(
    spark: SparkSession, folder: str, train_before: datetime = TRIAGE_HOLDOUT_FROM
) -> DataFrame:
    """Score each finding by how likely the exposure is to be unintended."""
    tables = Tables(spark, folder)
    return compute_triage_scores(
        current_findings(tables.analyzer_findings), tables.accounts, train_before
    )


def behaviour_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each principal's daily deviation from its baseline services, hours, regions and networks."""
    return compute_anomaly_scores(Tables(spark, folder).activity_log)


def role_consolidation_plan(
    spark: SparkSession, folder: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Propose a small set of shared policies and their assignment to principals."""
    estate = open_estate(spark, folder, as_of)
    needs_df = consolidation.compute_service_needs(
        estate.audited, estate.granted_services, estate.tables.activity_log, as_of
    )
    return consolidation.build_consolidation_plan(needs_df)

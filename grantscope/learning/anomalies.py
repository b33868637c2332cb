"""Detect daily activity anomalies relative to each principal's behavioural baseline."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantscope.functions.times import HOUR, time_bucket, utc_date
from grantscope.operators.inventory import PRINCIPAL_KEY

HOURS_PER_BLOCK = 3


def _behaviour_features() -> dict[str, Column]:
    start_hour = F.pmod(
        time_bucket("event_time", HOURS_PER_BLOCK * HOUR) * HOURS_PER_BLOCK, F.lit(24)
    )
    # IP addresses change frequently within a subnet, so use the /24 prefix for IPv4 and /48 for IPv6.
    network_prefix = F.regexp_extract("source_ip", r"^(?:[^.:]*+[.:]){0,3}", 0)
    return {
        "service": F.col("service_namespace"),
        "hours": F.concat(F.lpad(start_hour.cast("string"), 2, "0"), F.lit(":00")),
        "region": F.col("event_region"),
        "network": F.concat(network_prefix, F.lit("*")),
    }


def compute_anomaly_scores(
    activity_df: DataFrame, threshold_bits: float = 8.0
) -> DataFrame:
    """Compute an anomaly score for each principal and active UTC day.

    A principal's baseline is the fraction of its active days on which it used each service, time-of-day
    bucket, region and network. For each feature, a day is scored by its rarest value (``rarest_<feature>``).
    ``<feature>_bits`` is the log2 ratio of the principal's median daily rarest-value frequency to that
    value's frequency, clamped at zero, so consistently variable principals are not flagged.
    ``anomaly_score`` is the sum of the four scores. Short histories cannot produce high scores, and
    duplicate events have no effect. Window partitions hold one row per day regardless of event volume.
    """
    features = _behaviour_features()
    observations_df = (
        activity_df.where("entity_arn IS NOT NULL")
        .select(
            *PRINCIPAL_KEY,
            utc_date("event_time").alias("event_date"),
            F.posexplode(F.array(*features.values())).alias("facet", "value"),
        )
        .where("value IS NOT NULL")
        .distinct()
        .withColumn(
            "days",
            F.count("*").over(Window.partitionBy(*PRINCIPAL_KEY, "facet", "value")),
        )
    )
    daily_rarest_df = observations_df.groupBy(*PRINCIPAL_KEY, "event_date").agg(
        *(
            F.min(F.when(F.col("facet") == index, F.struct("days", "value"))).alias(
                name
            )
            for index, name in enumerate(features)
        )
    )
    principal_window = Window.partitionBy(*PRINCIPAL_KEY)

    def score_feature(feature: str) -> Column:
        rarity_ratio = F.percentile(f"{feature}.days", 0.5).over(
            principal_window
        ) / F.col(f"{feature}.days")
        return F.greatest(F.log2(rarity_ratio), F.lit(0.0))

    total_score = sum(F.col(f"{name}_bits") for name in features)
    return daily_rarest_df.select(
        *PRINCIPAL_KEY,
        "event_date",
        F.count("*").over(principal_window).alias("active_days"),
        *(F.col(f"{name}.value").alias(f"rarest_{name}") for name in features),
        *(score_feature(name).alias(f"{name}_bits") for name in features),
    ).withColumns(
        {"anomaly_score": total_score, "is_anomalous": total_score >= threshold_bits}
    )

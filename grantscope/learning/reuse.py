"""Predict whether a caller will use a service again, to estimate the risk of revoking it."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantscope.functions.times import DAY, elapsed_units
from grantscope.learning.logistic import fit_logistic_regression
from grantscope.operators.access import GRANT_KEY
from grantscope.operators.inventory import PRINCIPAL_KEY
from grantscope.operators.usage import calls_until
from grantscope.workspace import checkpoint


def compute_reuse_scores(
    activity: DataFrame, as_of: datetime, horizon_days: int = 90
) -> DataFrame:
    """Return the probability of another call within ``horizon_days`` for each caller and service.

    Each forecast is trained on a usage snapshot from one horizon earlier, labelled by whether the service
    was used in between. ``reuse_score`` is the forecast at ``as_of``. ``backtest_score`` is the forecast
    one horizon before that, using only data available at the time; ``used_after_b`` is its observed
    outcome. The activity log is scanned once and aggregated to the days on which each service was used.
    """
    histories = (
        calls_until(activity, as_of)
        .groupBy(*GRANT_KEY)
        .agg(
            F.collect_set(elapsed_units("event_time", as_of, DAY).cast("int")).alias(
                "days_ago"
            )
        )
    )
    offsets = {"now": 0, "before": horizon_days, "earlier": 2 * horizon_days}
    snapshots = checkpoint(
        histories.select(
            *GRANT_KEY,
            *(_usage_snapshot(days).alias(name) for name, days in offsets.items()),
        )
    )

    def used_within_horizon(snapshot_col: str) -> Column:
        return F.col(f"{snapshot_col}.idle_days") < horizon_days

    def add_forecast(
        df: DataFrame, output_col: str, score_snapshot: str, train_snapshot: str
    ) -> DataFrame:
        examples = snapshots.where(F.isnotnull(train_snapshot)).withColumn(
            "history", F.col(train_snapshot)
        )
        probability = fit_logistic_regression(
            examples, _build_features(), used_within_horizon(score_snapshot)
        )
        return df.withColumn("history", F.col(score_snapshot)).withColumn(
            output_col, F.when(F.isnotnull(score_snapshot), probability)
        )

    scored = add_forecast(
        snapshots, "backtest_score", score_snapshot="before", train_snapshot="earlier"
    )
    scored = add_forecast(
        scored, "reuse_score", score_snapshot="now", train_snapshot="before"
    )
    return scored.select(
        *GRANT_KEY,
        used_within_horizon("now").alias("used_after_b"),
        "backtest_score",
        "reuse_score",
    )


def _usage_snapshot(days_back: int) -> Column:
    """Return a service's usage statistics as of ``days_back`` days ago, or null if it had not been used yet."""
    ages = F.expr(
        f"transform(filter(days_ago, age -> age >= {days_back}), age -> age - {days_back})"
    )
    caller_window = Window.partitionBy(*PRINCIPAL_KEY)

    def count_active_days(lookback_days: int) -> Column:
        return F.array_size(F.filter(ages, lambda age: age < lookback_days))

    stats = F.struct(
        F.array_min(ages).alias("idle_days"),
        F.array_max(ages).alias("known_days"),
        F.array_size(ages).alias("active_days"),
        count_active_days(30).alias("active_in_month"),
        count_active_days(90).alias("active_in_quarter"),
        F.min(F.array_min(ages)).over(caller_window).alias("caller_idle_days"),
        F.sum(count_active_days(90))
        .over(caller_window)
        .alias("caller_active_in_quarter"),
        F.count(F.array_min(ages)).over(caller_window).alias("caller_services"),
    )
    return F.when(F.array_size(ages) > 0, stats)


def _build_features() -> dict[str, Column]:
    # Avoid all-time totals: later forecasts see a longer history, which would cause feature drift.
    count_fields = (
        "idle_days",
        "active_in_month",
        "active_in_quarter",
        "caller_idle_days",
        "caller_active_in_quarter",
        "caller_services",
    )
    return {
        **{name: F.log1p(f"history.{name}") for name in count_fields},
        "used_once": F.expr("history.active_days = 1"),
        "used_twice": F.expr("history.active_days = 2"),
        "idle_share": F.expr("history.idle_days / (history.known_days + 1)"),
        "missed_uses": F.expr(
            "log1p(history.idle_days * (history.active_days - 1) / (history.known_days - history.idle_days + 7))"
        ),
        "is_user": F.col("entity_arn").contains(":user/"),
        "is_foreign": ~F.col("entity_arn").contains(F.col("account_id")),
    }

"""Backtest least privilege: find the calls that would have been denied had unused actions been revoked earlier."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.functions.times import subtract_days, timestamp_literal
from grantscope.operators.access import GRANT_KEY
from grantscope.operators.actions import BLOCK_KEY, catalog_actions
from grantscope.operators.inventory import PRINCIPAL_KEY
from grantscope.operators.usage import calls_until, join_principal_grants
from grantscope.primitives.joins import join_skewed, total
from grantscope.primitives.planning import large


def revocation_backtest(
    grants: DataFrame,
    principals: DataFrame,
    activity: DataFrame,
    catalog: DataFrame,
    cutoff: datetime,
    as_of: datetime,
) -> DataFrame:
    """Simulate revoking unused actions at ``cutoff`` and count the calls that would be denied up to ``as_of``.

    Results are per principal that existed at ``cutoff``. ``grants`` is the output of
    :func:`~grantscope.operators.actions.granted_masks`. An action is retained if a successful call
    within the account's threshold had been delivered by ``cutoff``; calls delivered later could not
    have prevented its revocation. ``needed_actions`` lists the revoked actions that were called afterwards.
    """
    event_time = F.col("event_time")
    after_cutoff = F.col("event_time") > timestamp_literal(cutoff)
    call_stats = (
        calls_until(activity, as_of)
        .where("error_code IS NULL")
        .groupBy(*GRANT_KEY, "action_name")
        .agg(
            F.max(
                F.when(
                    ~after_cutoff
                    & (F.col("delivered_at") <= timestamp_literal(cutoff)),
                    event_time,
                )
            ).alias("last_known_call"),
            F.count_distinct(F.when(after_cutoff, F.col("event_id"))).alias(
                "later_calls"
            ),
            F.min(F.when(after_cutoff, event_time)).alias("first_later_call"),
        )
    )
    action_bits = catalog_actions(catalog).drop("access_level").distinct()
    call_stats = join_skewed(
        call_stats, action_bits, ["service_namespace", "action_name"]
    )
    existing = principals.where(
        F.isnull("create_date") | (F.col("create_date") <= timestamp_literal(cutoff))
    )

    is_granted = F.expr("granted & bit != 0")
    is_used = F.coalesce(
        F.col("last_known_call") >= subtract_days(cutoff, F.col("threshold_days")),
        F.lit(False),
    )
    is_denied = is_granted & ~is_used & (F.col("later_calls") > 0)
    return (
        join_principal_grants(existing, grants)
        .join(large(call_stats), [*PRINCIPAL_KEY, *BLOCK_KEY], "left")
        .groupBy(*PRINCIPAL_KEY, *BLOCK_KEY, "granted")
        .agg(
            F.count_if(is_granted & is_used).alias("kept"),
            F.sum(F.when(is_denied, F.col("later_calls"))).alias("refused_calls"),
            F.min(F.when(is_denied, F.col("first_later_call"))).alias(
                "first_refused_at"
            ),
            F.collect_list(
                F.when(is_denied, F.concat_ws(":", "service_namespace", "action_name"))
            ).alias("needed"),
        )
        .groupBy(*PRINCIPAL_KEY)
        .agg(
            F.expr("sum(bit_count(granted)) AS granted_count"),
            F.expr("sum(bit_count(granted) - kept) AS revoked_count"),
            total("refused_calls"),
            F.min("first_refused_at").alias("first_refused_at"),
            F.sort_array(F.flatten(F.collect_list("needed"))).alias("needed_actions"),
        )
    )

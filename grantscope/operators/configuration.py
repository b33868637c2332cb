"""Derive current state, history, drift and change attribution from resource configuration items."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.functions import json_values as js
from grantscope.functions.times import MINUTE, timestamp_literal
from grantscope.operators.actions import catalog_actions
from grantscope.primitives.joins import join_skewed, latest_per_key, deduplicate
from grantscope.primitives.planning import computed_once
from grantscope.primitives.timelines import as_of_join, collapse_runs, with_previous

RESOURCE_KEY = ("account_id", "resource_type", "resource_id")
ITEM_KEY = (*RESOURCE_KEY, "item_seq")
ITEM_ORDER = ("captured_at", "item_seq")

CHANGING_ACCESS_LEVELS = ("Write", "Permissions", "Tagging")


def items_until(items: DataFrame, as_of: datetime) -> DataFrame:
    """Return the items captured at or before ``as_of``."""
    return items.where(F.col("captured_at") <= timestamp_literal(as_of))


def current_config_items(items: DataFrame, as_of: datetime) -> DataFrame:
    """Return the latest item for each resource that exists at ``as_of``, even if its text cannot be parsed."""
    return (
        latest_per_key(items_until(items, as_of), RESOURCE_KEY, *ITEM_ORDER)
        .where("NOT deleted")
        .select(*ITEM_KEY, "captured_at", "config_text")
    )


def history_intervals(items: DataFrame) -> DataFrame:
    """Collapse consecutive items with the same text into validity intervals; a deletion closes an interval."""
    state = F.when(~F.col("deleted"), F.struct("config_text"))
    return (
        collapse_runs(deduplicate(items, ITEM_KEY), RESOURCE_KEY, *ITEM_ORDER, state)
        .where("state IS NOT NULL")
        .selectExpr(
            *RESOURCE_KEY,
            "first_seq AS first_item_seq",
            "started_at AS valid_from",
            "ended_at AS valid_to",
            "row_count AS item_count",
            "state.config_text",
        )
    )


def config_drift(items: DataFrame) -> DataFrame:
    """Return one row per top-level setting whose JSON value differs between consecutive parseable items."""
    config_texts = deduplicate(items, ITEM_KEY).withColumn(
        "text", F.when(~F.col("deleted"), F.col("config_text"))
    )
    changed_items = (
        with_previous(
            config_texts.select(*ITEM_KEY, "captured_at", "text"),
            RESOURCE_KEY,
            ITEM_ORDER,
            "text",
        )
        .where("text != previous.text")
        .transform(computed_once, "old", _parse_settings(F.col("previous.text")))
        .transform(computed_once, "new", _parse_settings(F.col("text")))
    )
    old, new = F.col("old_json"), F.col("new_json")
    change_kind = (
        F.when(old.isNull(), "ADDED").when(new.isNull(), "REMOVED").otherwise("CHANGED")
    )
    return (
        changed_items.withColumn(
            "setting", F.explode(F.array_union(F.map_keys("old"), F.map_keys("new")))
        )
        .withColumns(
            {
                "old_json": F.try_element_at("old", "setting"),
                "new_json": F.try_element_at("new", "setting"),
            }
        )
        .where(old.isNull() | new.isNull() | ~js.json_equals(old, new))
        .select(
            *ITEM_KEY,
            "setting",
            "captured_at",
            change_kind.alias("change_kind"),
            "old_json",
            "new_json",
        )
    )


def _parse_settings(text: Column) -> Column:
    """Parse a JSON object into a map of its non-null top-level values as canonical JSON; null if parsing fails."""
    values = F.transform_values(
        js.map_at(js.parse_object(text)), lambda _, value: F.to_json(value)
    )
    return F.map_filter(values, lambda _, value: value != "null")


def change_attribution(
    items: DataFrame,
    activity: DataFrame,
    catalog: DataFrame,
    lookback: int = 15 * MINUTE,
) -> DataFrame:
    """Join each item to the latest successful mutating call on its resource in the preceding ``lookback`` window."""
    mutating_actions = catalog_actions(catalog).where(
        F.col("access_level").isin(*CHANGING_ACCESS_LEVELS)
    )
    successful_calls = activity.where("error_code IS NULL AND resource_arn IS NOT NULL")
    mutations = join_skewed(
        successful_calls,
        mutating_actions,
        ["service_namespace", "action_name"],
        "left_semi",
    ).selectExpr(
        "account_id",
        "resource_arn AS resource_id",
        "struct(event_time AS at, event_id, entity_arn, action_name) AS state",
    )
    distinct_items = items.select(*ITEM_KEY, "captured_at").distinct()
    return as_of_join(
        distinct_items,
        mutations,
        ["account_id", "resource_id"],
        "captured_at",
        lookback,
    ).selectExpr(
        *ITEM_KEY,
        "captured_at",
        "state.event_id",
        "state.at AS event_time",
        "state.entity_arn",
        "state.action_name",
    )

"""Frequent itemset mining with a maximum itemset size."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.primitives.joins import join_skewed, union_by_name
from grantscope.workspace import checkpoint, checkpoint_with_counts


def frequent_itemsets(
    baskets: DataFrame, max_size: int, min_support: Fraction, min_count: int = 1
) -> DataFrame:
    """Return the sorted ``itemset``, ``basket_count`` and ``support`` of frequent itemsets of size 1 to ``max_size``.

    ``baskets`` has an array of distinct ``items``. Identical baskets are pre-aggregated, and only
    frequent itemsets are extended by another item. MLlib's FP-growth has no size limit and would
    enumerate every subset of a large basket shared by many rows.
    """
    weighted_baskets = checkpoint(
        baskets.groupBy(F.sort_array("items").alias("items")).agg(
            F.count("*").alias("weight")
        )
    )
    total_baskets = weighted_baskets.agg(F.sum("weight")).first()[0] or 0
    count_threshold = max(min_count, math.ceil(min_support * total_baskets))

    candidates = weighted_baskets.withColumns(
        {"itemset": F.slice("items", 1, 0), "taken": F.lit(0)}
    )
    levels = []
    for _ in range(max_size):
        candidates = candidates.selectExpr(
            "*", "posexplode(slice(items, taken + 1, size(items))) AS (skipped, item)"
        ).selectExpr(
            "items",
            "weight",
            "array_append(itemset, item) AS itemset",
            "taken + skipped + 1 AS taken",
        )
        frequent, counts = checkpoint_with_counts(
            candidates.groupBy("itemset")
            .agg(F.sum("weight").alias("basket_count"))
            .where(F.col("basket_count") >= count_threshold)
        )
        levels.append(frequent)
        if not counts["rows"]:
            break
        candidates = join_skewed(candidates, frequent, ["itemset"], "left_semi")
    return union_by_name(levels).withColumn(
        "support", F.try_divide("basket_count", F.lit(total_baskets))
    )

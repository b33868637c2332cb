"""Global ranking and row numbering without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantscope.primitives.joins import join_skewed
from grantscope.workspace import Stage

_DIGIT_BITS = 16
_NUMBERING_GROUPS = 4096


def with_row_index(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add a contiguous, zero-based row index in a deterministic order derived from the unique ``key``."""
    bucketed = df.withColumn(
        "_group", F.pmod(F.xxhash64(key), F.lit(_NUMBERING_GROUPS))
    )
    running_count = F.sum("count").over(Window.orderBy("_group"))
    end_offsets = (
        bucketed.groupBy("_group").count().select("_group", running_count.alias("_end"))
    )
    row_number = F.row_number().over(Window.partitionBy("_group").orderBy(key))
    return bucketed.join(end_offsets, "_group").select(
        *df.columns, (F.col("_end") - row_number).alias(output_col)
    )


def with_group_position(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], materialize: Stage
) -> DataFrame:
    """Add ``place`` (zero-based row number by ``order_by``) and ``peers`` (row count) within each ``keys`` group.

    The table is range-partitioned so that hot keys and ties can span partitions. Windows run only
    over the per-partition counts. Nulls sort first and are treated as a regular key value.
    """
    sort_cols = [*keys, *order_by, "_number"]
    numbered = materialize(df.withColumn("_number", F.monotonically_increasing_id()))
    partitioned = numbered.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    partitioned = materialize(
        partitioned.withColumns(
            {
                "_number": F.monotonically_increasing_id(),
                "_range": F.spark_partition_id(),
            }
        )
    )
    partitioned = partitioned.withColumn(
        "_piece", F.struct(F.struct(F.lit(0), *keys).alias("key"), "_range")
    )
    key_window = Window.partitionBy("_piece.key")
    offsets = (
        partitioned.groupBy("_piece")
        .agg(F.count("*").alias("_rows"), F.max("_number").alias("_last"))
        .select(
            "_piece",
            (
                F.sum("_rows").over(key_window.orderBy("_piece._range"))
                - F.col("_last")
                - 1
            ).alias("_shift"),
            F.sum("_rows").over(key_window).alias("peers"),
        )
    )
    position = (F.col("_number") + F.col("_shift")).alias("place")
    return join_skewed(partitioned, offsets, ["_piece"]).select(
        *df.columns, position, "peers"
    )


def with_rank(df: DataFrame, score_cols: Sequence[str], output_col: str) -> DataFrame:
    """Add a global rank (as in SQL ``RANK``) by the non-negative integer ``score_cols``, descending.

    The scores are encoded as one sequence of 16-bit digits. A row outranks another if and only if,
    at some position, it has the same prefix and a greater digit. Counting these rows per position
    limits each window partition to 65,536 rows. ``df`` is read more than once.
    """
    digits = [
        F.expr(f"shiftright(CAST({score} AS BIGINT), {shift}) & {2**_DIGIT_BITS - 1}")
        for score in score_cols
        for shift in range(64 - _DIGIT_BITS, -1, -_DIGIT_BITS)
    ]
    exploded_digits = (
        df.groupBy(*score_cols)
        .agg(F.count("*").alias("_rows"))
        .withColumn("_digits", F.array(*digits))
        .select("*", F.posexplode("_digits").alias("_place", "_digit"))
        .withColumn("_prefix", F.slice("_digits", 1, F.col("_place")))
    )
    prefix_window = Window.partitionBy("_prefix").orderBy(F.desc("_digit"))
    higher_digit_counts = (
        exploded_digits.groupBy("_prefix", "_digit")
        .agg(F.sum("_rows").alias("_level"))
        .select(
            "_prefix",
            "_digit",
            (F.sum("_level").over(prefix_window) - F.col("_level")).alias("_ahead"),
        )
    )
    ranks = (
        join_skewed(exploded_digits, higher_digit_counts, ["_prefix", "_digit"])
        .groupBy(*score_cols)
        .agg((F.sum("_ahead") + 1).alias(output_col))
    )
    return join_skewed(df, ranks, score_cols).select(*df.columns, output_col)

"""Skew-tolerant joins and per-key reductions that avoid sending a hot key to a single task."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantscope.workspace import checkpoint_with_counts

# Bloom filter sizes in 64-bit words. Using only a few sizes lets loops reuse their generated code.
_BLOOM_FILTER_WORD_COUNTS = (2**15, 2**18, 2**21)
_TILES_PER_TASK = 8


def join_skewed(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join ``rows`` to ``lookup``, tolerating heavily skewed join keys in ``rows``.

    Spark broadcasts ``lookup`` if it is under the broadcast threshold. Otherwise, adaptive query
    execution (AQE) splits the skewed partition across tasks, but only if the join does not share its
    shuffle with an upstream or downstream aggregation or window. Adding a hash of the keys as an extra
    join key gives the join its own partitioning, so the split is always allowed.
    """
    key_hash = F.xxhash64(*keys)
    joined = rows.withColumn("_route", key_hash).join(
        lookup.withColumn("_route", key_hash), ["_route", *keys], how
    )
    return joined.drop("_route")


def join_tiled(
    left: DataFrame, right: DataFrame, key: str, tile_side: int = 1024
) -> DataFrame:
    """Inner-join two materialized tables whose join key may be heavily skewed on both sides.

    AQE detects skew from input size, so it leaves a large per-key cross product in one task. This
    splits each key's cross product into tiles of about ``tile_side`` rows per side, and scales the
    number of tasks with the total output size.
    """
    sides = {"_rows": left, "_columns": right}
    key_counts = union_by_name(
        df.groupBy(key).agg(F.count("*").alias(name)) for name, df in sides.items()
    )
    key_counts = (
        key_counts.groupBy(key)
        .agg(*map(total, sides))
        .where("_rows > 0 AND _columns > 0")
    )
    pair_count = (
        key_counts.agg(F.sum(F.col("_rows") * F.col("_columns"))).first()[0] or 0
    )
    num_partitions = max(
        left.sparkSession.sparkContext.defaultParallelism,
        math.ceil(pair_count / tile_side**2 / _TILES_PER_TASK),
    )

    def assign_tiles(side: str, other_side: str) -> DataFrame:
        num_salts, other_num_salts = (
            F.ceil(F.col(name) / tile_side) for name in (side, other_side)
        )
        salt = F.pmod(F.xxhash64(*sides[side].columns), num_salts)
        salted = join_skewed(sides[side], key_counts, [key]).withColumn(side, salt)
        return salted.withColumn(
            other_side, F.explode(F.sequence(F.lit(0), other_num_salts - 1))
        ).repartition(num_partitions, key, *sides)

    return (
        assign_tiles("_rows", "_columns")
        .hint("merge")
        .join(assign_tiles("_columns", "_rows"), [key, *sides])
        .drop(*sides)
    )


def bloom_prefilter(
    rows: DataFrame, build_side: DataFrame, keys: Sequence[str], expected_key_count: int
) -> DataFrame:
    """Return the ``rows`` whose key is in ``build_side``, plus some false positives, without shuffling ``rows``.

    Use this Bloom filter before an exact join with a large materialized table. It is sized for
    ``expected_key_count`` keys, up to a fixed maximum; exceeding its capacity only adds false positives.
    """
    return _apply_bloom_filter(rows, build_side, keys, expected_key_count, "left_semi")


def _apply_bloom_filter(
    rows: DataFrame,
    build_side: DataFrame,
    keys: Sequence[str],
    expected_key_count: int,
    how: str,
) -> DataFrame:
    """Return the rows that pass the Bloom filter (``left_semi``) or fail it (``left_anti``)."""
    key_hash = F.xxhash64(*keys)
    num_words = next(
        (size for size in _BLOOM_FILTER_WORD_COUNTS if 4 * size >= expected_key_count),
        _BLOOM_FILTER_WORD_COUNTS[-1],
    )
    word_index = F.pmod(F.shiftright(key_hash, 24), F.lit(num_words))
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (0, 6, 12, 18)
    )
    bitmask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
            for position in bit_positions
        ),
    )
    bloom_filter = build_side.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, how)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``.

    Spark applies the limit before and after the shuffle, so each task shuffles only one row per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        rows.withColumn("_position", row_number)
        .where("_position = 1")
        .drop("_position")
    )


def latest_per_key(rows: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key."""
    return first_per_key(rows, keys, *map(F.desc, order_by))


def deduplicate(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, assuming rows with the same key are identical.

    On wide rows this is much cheaper than ``dropDuplicates``, which aggregates every column.
    """
    return first_per_key(rows, keys, keys[0])


def deduplicate_mostly_unique(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like :func:`deduplicate`, but optimized for a large materialized table with mostly unique keys.

    Only the keys are shuffled to find duplicates. Nearly all unique rows keep their partition and order.
    """
    duplicate_keys, counts = checkpoint_with_counts(
        rows.groupBy(*keys).count().where("count > 1").select(*keys)
    )
    unique_rows, possible_duplicates = (
        _apply_bloom_filter(rows, duplicate_keys, keys, counts["rows"], how)
        for how in ("left_anti", "left_semi")
    )
    return unique_rows.unionByName(deduplicate(possible_duplicates, keys))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def total(name: str) -> Column:
    """Sum a column and keep its name, returning 0 instead of null."""
    return F.coalesce(F.sum(name), F.lit(0)).alias(name)

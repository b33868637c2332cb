"""Query planning workarounds for cases where Spark's cost estimates are known to be inaccurate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def large(frame: DataFrame) -> DataFrame:
    """Hint a sort-merge join for an input that grows with the data, so that neither side is broadcast.

    Spark estimates sizes from compressed files and ignores growth from ``explode`` and JSON parsing, so
    it can underestimate such an input by a factor of 100.
    """
    return frame.hint("merge")


def computed_once(frame: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, preventing the optimizer from inlining it into later filters and projections."""
    return frame.withColumn(name, F.explode_outer(F.array(value)))


def full_parallelism(frame: DataFrame) -> int:
    """Return the partition count for compute-heavy work on small inputs that must not be coalesced by size."""
    spark = frame.sparkSession
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def ensure_parallelism(frame: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a newly read table ahead of expensive work if it has fewer partitions than there are cores."""
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame.repartition(num_cores, unique_key)
        if frame.rdd.getNumPartitions() < num_cores
        else frame
    )

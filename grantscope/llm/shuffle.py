"""Seeded uniform shuffling of a corpus too large for one machine into equally sized shards.

Assigning records to buckets uniformly at random and then shuffling each bucket makes every permutation
equally likely (Rao, 1961; Sandelius, 1962), and needs only one bucket in memory at a time.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantscope.llm.frames import text_or_empty, unwrap_rows, wrap_rows
from grantscope.primitives.joins import join_skewed, total
from grantscope.workspace import ship_package, stage, staging

# Use enough buckets for full parallelism even on a small corpus. This is a constant so that the order
# does not depend on the cluster.
_MIN_BUCKETS = 512
_BUCKETS_PER_SECTION = 4096
# Per-row memory overhead, excluding the text.
_ROW_BYTES = 128


def shuffle_into_shards(
    documents: DataFrame, num_shards: int, seed: int = 0, bucket_bytes: int = 2**26
) -> DataFrame:
    """Assign each record a ``shard`` and a consecutive, 0-based ``slot`` in it. Shard sizes differ by at most one row.

    The order depends only on the records, ``seed`` and ``bucket_bytes``, the approximate amount of data
    a task holds in memory at once. Duplicate texts are distributed like any other records.

    Every row is assigned, including those with null, empty or long values, and duplicates get distinct slots.
    If rows with the same id and text would overflow a bucket, they are salted with their input position,
    so the order then also depends on the input order. Empty input returns no rows.
    Other columns are preserved unless their names collide with an output column.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    ship_package(documents.sparkSession)
    records = wrap_rows(
        documents,
        ticket=F.xxhash64(F.lit(str(seed)), "doc_id", "text"),
        tie_break=_hash_of_other_columns(documents),
        size=F.octet_length(text_or_empty()) + _ROW_BYTES,
    )
    with staging(documents.sparkSession) as stage_temp:
        records, shuffle_keys = _salt_skewed_keys(
            records, stage_temp(records.select("ticket", "size")), bucket_bytes
        )
        row_count, total_bytes = shuffle_keys.agg(F.count("*"), total("size")).first()
        bucket = F.pmod(
            "ticket", F.lit(max(_MIN_BUCKETS, math.ceil(total_bytes / bucket_bytes)))
        )
        offsets = stage(
            _compute_bucket_offsets(
                shuffle_keys.groupBy(bucket.alias("bucket")).count()
            )
        )

    shuffled = (
        records.withColumn("bucket", bucket)
        .groupBy("bucket")
        .cogroup(offsets.groupBy("bucket"))
        .applyInArrow(
            partial(_shuffle_bucket, seed),
            records.select("row", F.lit(None).cast("long").alias("position")).schema,
        )
    )
    shard = F.expr(f"position * {num_shards} DIV {max(row_count, 1)}L")
    shard_start = F.call_function(
        "div", shard * row_count + num_shards - 1, F.lit(num_shards)
    )
    return unwrap_rows(
        shuffled, shard=shard.cast("int"), slot=F.col("position") - shard_start
    )


def write_shuffled_shards(
    documents: DataFrame,
    path: str,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = 2**26,
) -> DataFrame:
    """Write the output of :func:`shuffle_into_shards` to the new directory ``path`` and read it back.

    Each shard is a ``shard=<n>`` partition directory of Parquet files whose rows are sorted by slot.
    """
    sharded = shuffle_into_shards(documents, num_shards, seed, bucket_bytes)
    sharded.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard", compression="zstd"
    )
    return documents.sparkSession.read.schema(sharded.schema).parquet(path)


def _hash_of_other_columns(documents: DataFrame) -> Column:
    if len(documents.columns) == 2:
        return F.lit(0)
    return F.xxhash64(F.to_json(F.struct("*").dropFields("doc_id", "text")))


def _salt_skewed_keys(
    records: DataFrame, shuffle_keys: DataFrame, bucket_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Add a per-row salt to each shuffle key (``ticket``) whose duplicates fill at least a quarter of a bucket."""
    skewed_keys = shuffle_keys.groupBy("ticket").agg(
        F.expr("sum(size) - max(size) AS surplus")
    )
    skewed_keys = stage(skewed_keys.where(F.col("surplus") >= bucket_bytes / 4))
    if skewed_keys.isEmpty():
        return records, shuffle_keys
    salted_key = F.xxhash64("ticket", F.monotonically_increasing_id())
    salted = stage(
        join_skewed(records, skewed_keys, ["ticket"], "left_semi").withColumn(
            "ticket", salted_key
        )
    )
    records, shuffle_keys = (
        join_skewed(df, skewed_keys, ["ticket"], "left_anti").unionByName(
            salted.select(*df.columns)
        )
        for df in (records, shuffle_keys)
    )
    return records, shuffle_keys


def _compute_bucket_offsets(counts: DataFrame) -> DataFrame:
    """Compute each bucket's row offset with a two-level prefix sum: within sections, then across the few sections."""
    counts = counts.withColumn(
        "section", F.floor(F.col("bucket") / _BUCKETS_PER_SECTION)
    )
    section_offsets = (
        counts.groupBy("section")
        .agg(total("count"))
        .select(
            "section",
            (F.sum("count").over(Window.orderBy("section")) - F.col("count")).alias(
                "before"
            ),
        )
    )
    local_offset = F.sum("count").over(
        Window.partitionBy("section").orderBy("bucket")
    ) - F.col("count")
    return counts.join(section_offsets, "section").select(
        "bucket", (F.col("before") + local_offset).alias("offset")
    )


def _shuffle_bucket(seed: int, records: pa.Table, offsets: pa.Table) -> pa.Table:
    """Apply a Fisher-Yates shuffle, sorting first so that task retries are deterministic for any input order."""
    [bucket] = offsets.to_pylist()
    order = pc.sort_indices(
        records, [("ticket", "ascending"), ("tie_break", "ascending")]
    ).to_pylist()
    swap_indices = (
        np.random.default_rng([seed % 2**64, bucket["bucket"]])
        .integers(np.arange(1, len(order) + 1))
        .tolist()
    )
    for i in reversed(range(1, len(order))):
        order[i], order[swap_indices[i]] = order[swap_indices[i]], order[i]
    return pa.table(
        {
            "row": records["row"].take(order),
            "position": bucket["offset"] + np.arange(len(order)),
        }
    )

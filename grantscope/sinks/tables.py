"""Plain Parquet output tables.

This module never deletes data. Partitions replaced by a rerun are moved to the table's ``_replaced``
folder, which readers skip. A replacement is committed by a single rename into ``_ready``; if a job
stops before the partition is promoted, the next access to the table completes the promotion.
"""

import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from grantscope import folders
from grantscope.functions.times import format_run_stamp, utc_date, utc_month
from grantscope.primitives.joins import bloom_prefilter
from grantscope.workspace import checkpoint_with_counts


def create_empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so that joins against it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)


def write_table(
    df: DataFrame, output_dir: str, table_name: str, as_of: datetime
) -> DataFrame:
    """Write the ``run=<stamp>`` partition of ``<output_dir>/<table_name>`` and return it as written.

    A rerun with the same ``as_of`` replaces that partition once the new data is fully written. Other
    partitions are unaffected.
    """
    spark = df.sparkSession
    table_path = f"{output_dir}/{table_name}"
    partition = f"run={format_run_stamp(as_of)}"
    _promote_ready_runs(spark, table_path)
    if folders.exists(spark, f"{table_path}/{partition}"):
        pending_path = _new_pending_path(table_path)
        df.write.options(**folders.SUCCESS_MARKER_OPTIONS).parquet(pending_path)
        _commit_run(spark, pending_path, table_path, partition)
    else:
        df.write.options(**folders.SUCCESS_MARKER_OPTIONS).parquet(
            f"{table_path}/{partition}"
        )
    return spark.read.schema(df.schema).parquet(f"{table_path}/{partition}")


def read_previous_run(
    spark: SparkSession, output_dir: str, table_name: str, as_of: datetime, schema: str
) -> DataFrame:
    """Read the latest complete :func:`write_table` partition before ``as_of``, or an empty DataFrame if none exists."""
    table_path = f"{output_dir}/{table_name}"
    current_partition = f"run={format_run_stamp(as_of)}"
    _promote_ready_runs(spark, table_path)
    for name in reversed(folders.list_child_names(spark, table_path)):
        if (
            name.startswith("run=")
            and name < current_partition
            and folders.is_write_complete(spark, f"{table_path}/{name}")
        ):
            return spark.read.schema(schema).parquet(f"{table_path}/{name}")
    return create_empty_table(spark, schema)


def write_runs(df: DataFrame, output_dir: str, table_name: str) -> DataFrame:
    """Write one partition per value of the ``run`` column, like :func:`write_table`, and return the full table."""
    spark = df.sparkSession
    table_path = f"{output_dir}/{table_name}"
    _promote_ready_runs(spark, table_path)
    pending_path = _new_pending_path(table_path)
    df.hint("rebalance", "run").write.partitionBy("run").parquet(pending_path)
    for name in folders.list_child_names(spark, pending_path):
        if name.startswith("run="):
            _commit_run(spark, f"{pending_path}/{name}", table_path, name)
    return spark.read.schema(df.schema).parquet(table_path)


def _new_pending_path(table_path: str) -> str:
    return f"{table_path}/_pending/{uuid.uuid4().hex}"


def _commit_run(
    spark: SparkSession, pending_path: str, table_path: str, partition: str
) -> None:
    folders.rename(
        spark, pending_path, f"{table_path}/_ready/{partition.removeprefix('run=')}"
    )
    _promote_ready_runs(spark, table_path)


def _promote_ready_runs(spark: SparkSession, table_path: str) -> None:
    for stamp in folders.list_child_names(spark, f"{table_path}/_ready"):
        if folders.exists(spark, f"{table_path}/run={stamp}"):
            folders.rename(
                spark,
                f"{table_path}/run={stamp}",
                f"{table_path}/_replaced/{uuid.uuid4().hex}/run={stamp}",
            )
        folders.rename(
            spark, f"{table_path}/_ready/{stamp}", f"{table_path}/run={stamp}"
        )


def quarantine(
    df: DataFrame, output_dir: str, table_name: str, as_of: datetime
) -> DataFrame:
    """Write rejected input rows to the table ``<output_dir>/quarantine/<table_name>``."""
    return write_table(df, output_dir, f"quarantine/{table_name}", as_of)


def exclude_existing_keys(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``existing_df``, which may be much larger.

    Only the key columns of ``existing_df`` are scanned. A Bloom filter on the incoming keys drops nearly
    all non-matching keys before the shuffle, and an anti join gives the exact result.
    """
    df, counts = checkpoint_with_counts(df)
    candidate_keys = bloom_prefilter(
        existing_df.select(*keys), df, keys, counts["rows"]
    )
    return df.join(candidate_keys, list(keys), "left_anti").select(*df.columns)


def append_new(
    df: DataFrame, path: str, keys: Sequence[str], layout_cols: Sequence[str] = ()
) -> DataFrame:
    """Append the rows whose unique key is not in the table yet, and return the full table.

    The append is idempotent, even after an interrupted write. The table is partitioned by the first
    column in ``layout_cols``, and its files are sorted by the remaining columns.
    """

    def read_table() -> DataFrame:
        return df.sparkSession.read.schema(df.schema).parquet(path)

    new_df = (
        exclude_existing_keys(df, read_table(), keys)
        if folders.exists(df.sparkSession, path)
        else df
    )
    if layout_cols:
        new_df = new_df.hint("rebalance", layout_cols[0]).sortWithinPartitions(
            *layout_cols
        )
    new_df.write.options(**folders.SUCCESS_MARKER_OPTIONS).mode("append").partitionBy(
        *layout_cols[:1]
    ).parquet(path)
    return read_table()


def append_events(events: DataFrame, path: str) -> DataFrame:
    """Append activity events with :func:`append_new`, adding ``event_date`` and partitioning by ``event_month``."""
    dated_events = events.withColumns(
        {"event_date": utc_date("event_time"), "event_month": utc_month("event_time")}
    )
    return append_new(dated_events, path, ["event_id"], ["event_month", "event_date"])

"""Tests for intermediate tables and files in shared storage."""

from pathlib import Path

from pyspark.sql import functions as F

from grantscope.primitives.joins import join_tiled
from grantscope.primitives.ranking import with_group_position
from grantscope.session import preferring
from grantscope.workspace import bucketed, distribute_file, get_shared_folder, stage
from tests.builders import collect_sorted_rows


def test_shared_folder_is_reused_within_application(spark):
    assert get_shared_folder(spark) == get_shared_folder(spark)


def test_distribute_file_supports_local_and_remote_filesystems(spark, tmp_path):
    (tmp_path / "shared.bin").write_text("content")
    # Use Hadoop ViewFs to simulate remote storage that only Spark can read.
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.elsewhere.link./files", tmp_path.as_uri()
    )
    for folder, expect_copy in ((tmp_path, False), ("viewfs://elsewhere/files", True)):
        local_path = Path(distribute_file(spark, f"{folder}/shared.bin")())
        assert (
            local_path.read_text() == "content"
            and (local_path.parent != tmp_path) == expect_copy
        )


def test_bucketed_table_aggregates_without_shuffle_and_is_dropped_on_exit(spark):
    with bucketed(
        spark.range(100).selectExpr("id % 7 AS key"), "key", 4
    ) as bucketed_df:
        counts_df = bucketed_df.groupBy("key").count()
        files = bucketed_df.inputFiles()
        assert len(counts_df.collect()) == 7
        assert (
            "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()
        )
    assert not any(Path(file.removeprefix("file:")).exists() for file in files)
    assert not spark.catalog.listTables(pattern="grantscope_*")


def test_group_positions_are_consecutive_when_keys_and_ties_span_range_partitions(
    spark,
):
    df = spark.range(900).selectExpr(
        "nullif(least(id % 5, 2), 1) AS key", "id % 2 AS value"
    )
    with preferring(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_rows = (
            with_group_position(df, ["key"], ["value"], stage).sort("place").collect()
        )
    for key, group_size in ((0, 180), (None, 180), (2, 540)):
        expected = [
            (key, 2 * position // group_size, position, group_size)
            for position in range(group_size)
        ]
        assert [row for row in ranked_rows if row.key == key] == expected


def test_tiled_join_distributes_skewed_key_across_partitions(spark):
    left_df, right_df = (
        spark.range(90).selectExpr("least(id, 3) AS key", f"id % 80 AS {name}")
        for name in ("a", "b")
    )
    joined_df = join_tiled(left_df, right_df.where("key > 0"), "key", tile_side=8)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df.where("key > 0"), "key")
    )
    assert (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 87**2 / 4
    )

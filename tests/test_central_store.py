"""Tests for backfilling the central log from historical events. All events are synthetic."""

import pyarrow.parquet as pq

from grantscope.operators.deliveries import ACTIVITY_FEED
from grantscope.primitives.joins import deduplicate_mostly_unique
from grantscope.sources.file_trees import FileTree
from grantscope.sources.tables import Tables
from grantscope.streaming.central_store import CentralStore
from tests.builders import (
    account,
    ago,
    deliver,
    event,
    make_dataframe,
    collect_sorted_rows,
)


def test_backfill_deduplicates_history_and_shuffles_only_duplicate_rows(
    spark, tmp_path
):
    events = [event(ago(days=1), event_id=event_id) for event_id in range(500, 0, -1)]
    deliver(tmp_path, "activity_log", events)
    deliver(tmp_path, "activity_log", events[:5] * 2)
    (tmp_path / "tree").mkdir()
    store = CentralStore(
        str(tmp_path / "log"),
        ACTIVITY_FEED,
        make_dataframe(spark, "accounts", [account()]),
    )
    store.catch_up(
        Tables(spark, str(tmp_path)).activity_log, FileTree(str(tmp_path / "tree"))
    )

    assert collect_sorted_rows(store.recorded()) == collect_sorted_rows(
        make_dataframe(spark, "activity_log", events)
    )
    event_ids_per_file = [
        pq.read_table(file)["event_id"].to_pylist()
        for file in (tmp_path / "log/recorded").glob("*.parquet")
    ]
    assert [row["event_id"] for row in events[5:]] in event_ids_per_file


def test_deduplication_handles_many_duplicates_and_null_keys(spark):
    rows = [
        ("a", 1, "x"),
        ("a", None, "y"),
        (None, 1, "z"),
        (None, None, None),
        ("b", 1, "x"),
    ]
    df = spark.createDataFrame(
        rows + rows[1:4] * 50, "name string, number int, value string"
    )
    assert collect_sorted_rows(
        deduplicate_mostly_unique(df, ["name", "number"])
    ) == sorted(rows, key=str)

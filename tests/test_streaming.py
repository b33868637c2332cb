"""Check that streaming results match batch results regardless of arrival order, batching and restarts."""

import dataclasses
import os
from datetime import datetime, timedelta, timezone
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from grantscope.plans.estate import Estate
from grantscope.plans.log_audit import incremental_audit
from grantscope.queries import AUDIT_TIME, sql
from grantscope.sinks.upserts import UpsertTable
from grantscope.sources.tables import Tables
from grantscope.streaming import event_counts, latest_state, spans
from grantscope.streaming.last_use import track_last_use
from tests.builders import (
    account,
    ago,
    config_item,
    deliver,
    event,
    make_dataframe,
    collect_sorted_rows,
)
from tests.compare import assert_same_rows, run_duckdb_query

STREAMED_TABLES = {
    latest_state.stream_last_activity: ["activity_log"],
    latest_state.stream_config_upsert: ["config_items"],
    latest_state.stream_compliance_status: ["config_items"],
    latest_state.stream_log_validation: ["log_files", "log_manifest"],
    event_counts.stream_daily_usage: ["activity_log"],
    event_counts.stream_denied_bursts: ["activity_log"],
    spans.stream_activity_sessions: ["activity_log"],
    spans.stream_dormant_reactivation: ["activity_log"],
}


def fail_before_commit(job):
    """Fail a micro-batch after its writes but before its commit, forcing a replay on restart."""

    def apply_and_fail(batch_df, batch_id):
        job.apply(batch_df, batch_id)
        raise RuntimeError("stopped on purpose")

    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        dataclasses.replace(job, apply=apply_and_fail).catch_up()


def run_batches_with_restart(spark, make_job, rows_by_table, base_dir):
    table_names = STREAMED_TABLES[make_job]
    job_kwargs = {
        latest_state.stream_compliance_status: {"as_of": AUDIT_TIME},
        spans.stream_dormant_reactivation: {
            "accounts": make_dataframe(spark, "accounts", rows_by_table["accounts"])
        },
    }.get(make_job, {})

    def write_input_batch(batch_index):
        for name in table_names:
            deliver(base_dir, name, rows_by_table[name][batch_index::3])

    def build_job():
        streams = [Tables(spark, str(base_dir)).stream(name) for name in table_names]
        return make_job(*streams, folder=str(base_dir / "state"), **job_kwargs)

    write_input_batch(0)
    build_job().catch_up()
    write_input_batch(1)
    fail_before_commit(build_job())
    write_input_batch(2)
    return build_job().catch_up().toArrow()


@pytest.fixture(scope="module")
def final_results(spark, awkward_rows, tmp_path_factory, side_by_side):
    root = tmp_path_factory.mktemp("streams")
    return side_by_side(
        test_shuffled_deliveries_and_a_crash_give_the_batch_result,
        lambda make_job: run_batches_with_restart(
            spark, make_job, awkward_rows, root / make_job.__name__
        ),
    )


@pytest.mark.parametrize(
    "make_job", STREAMED_TABLES, ids=lambda function: function.__name__
)
def test_shuffled_deliveries_and_a_crash_give_the_batch_result(
    final_results, awkward_folder, make_job
):
    assert_same_rows(
        final_results[make_job].result(),
        run_duckdb_query(awkward_folder, sql.statement(make_job.__name__)),
    )


def test_late_event_merges_two_sessions(spark, tmp_path):
    def ingest_and_get_sessions(*events):
        deliver(tmp_path, "activity_log", list(events))
        stream = Tables(spark, str(tmp_path)).stream("activity_log")
        sessions_df = spans.stream_activity_sessions(
            stream, str(tmp_path / "state")
        ).catch_up()
        return collect_sorted_rows(
            sessions_df, "session_start", "session_end", "calls", "service_count"
        )

    first_event = event(ago(minutes=60))
    last_event = event(ago(minutes=0), service="ec2")
    assert len(ingest_and_get_sessions(first_event, last_event)) == 2
    assert len(ingest_and_get_sessions(first_event)) == 2
    assert ingest_and_get_sessions(event(ago(minutes=30)), last_event) == [
        (ago(minutes=60), ago(minutes=0), 3, 2)
    ]


def test_stream_reads_file_with_old_modification_time(spark, tmp_path):
    def run_and_count_services():
        stream = Tables(spark, str(tmp_path)).stream("activity_log")
        return (
            latest_state.stream_last_activity(stream, str(tmp_path / "state"))
            .catch_up()
            .count()
        )

    deliver(tmp_path, "activity_log", [event(ago(days=1))])
    assert run_and_count_services() == 1
    restored_file = deliver(
        tmp_path, "activity_log", [event(ago(days=300), service="ec2")]
    )
    os.utime(restored_file, (0, 0))
    assert run_and_count_services() == 2


def test_late_events_update_then_retract_alert(spark, tmp_path):
    def ingest_and_get_idle_days(*day_offsets):
        deliver(
            tmp_path,
            "activity_log",
            [event(ago(days=days_ago)) for days_ago in day_offsets],
        )
        stream = Tables(spark, str(tmp_path)).stream("activity_log")
        job = spans.stream_dormant_reactivation(
            stream,
            make_dataframe(spark, "accounts", [account()]),
            str(tmp_path / "state"),
        )
        return collect_sorted_rows(job.catch_up(), "idle_days")

    assert ingest_and_get_idle_days(200, 0) == [(200,)]
    assert ingest_and_get_idle_days(150) == [(150,)]
    assert ingest_and_get_idle_days(90) == []


def test_compliance_status_uses_current_time_and_drops_remediated_keys(spark, tmp_path):
    def ingest_and_get_overdue_keys(*items):
        deliver(tmp_path, "config_items", list(items))
        stream = Tables(spark, str(tmp_path)).stream("config_items")
        return collect_sorted_rows(
            latest_state.stream_compliance_status(
                stream, str(tmp_path / "state")
            ).catch_up(),
            "resource_id",
        )

    def make_access_key(name, age_days, active=True):
        created_at = datetime.now(timezone.utc) - timedelta(days=age_days)
        return config_item(
            "AccessKey", name, {"active": active, "created_at": created_at.isoformat()}
        )

    assert ingest_and_get_overdue_keys(
        make_access_key("old", 91), make_access_key("young", 89)
    ) == [("old",)]
    assert ingest_and_get_overdue_keys(make_access_key("old", 91, active=False)) == []


def test_incremental_audit_retains_events_after_previous_cutoff(
    spark, awkward_rows, awkward_folder, tmp_path
):
    tables = Tables(spark, awkward_folder)
    state_dir = str(tmp_path / "state")
    for batch_index, as_of in enumerate([ago(days=100), ago(days=7)]):
        deliver(tmp_path, "activity_log", awkward_rows["activity_log"][batch_index::2])
        incremental_audit(
            Estate(tables, as_of),
            state_dir,
            Tables(spark, str(tmp_path)).stream("activity_log"),
        )

    idle_stream = Tables(spark, str(tmp_path)).stream("activity_log")
    summary_df = incremental_audit(Estate(tables, AUDIT_TIME), state_dir, idle_stream)
    assert_same_rows(
        summary_df.toArrow(),
        run_duckdb_query(awkward_folder, sql.statement("incremental_audit")),
    )
    assert (
        spark.read.parquet(f"{state_dir}/account_summary")
        .select("run")
        .distinct()
        .count()
        == 3
    )
    assert len(list((tmp_path / "state" / "last_use").iterdir())) == 2

    with pytest.raises(ValueError, match="has moved past"):
        track_last_use(idle_stream, state_dir, AUDIT_TIME - timedelta(days=50))


def test_upsert_table_handles_replays_partial_writes_and_snapshots(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "id int, value string", ["id"], readable_versions=4
    )

    def upsert_and_read(version, values):
        table.upsert(
            version,
            spark.sql(f"VALUES {values} AS t(id, value)"),
            removed=F.col("value") == "gone",
        )
        return collect_sorted_rows(table.read())

    assert table.read().isEmpty()
    assert upsert_and_read(0, "(1, 'a'), (2, 'b')") == [(1, "a"), (2, "b")]
    for _ in range(2):
        assert upsert_and_read(1, "(1, 'gone'), (3, 'c')") == [(2, "b"), (3, "c")]
    with pytest.raises(Exception, match="halfway"):
        table.upsert(
            2,
            spark.range(1).selectExpr(
                "int(id) AS id", "string(raise_error('halfway')) AS value"
            ),
        )
    assert table.next_version() == 2
    assert upsert_and_read(2, "(2, 'B')") == [(2, "B"), (3, "c")]
    assert upsert_and_read(3, "(3, 'gone')") == [(2, "B")]
    assert {
        int(Path(file).parent.parent.name[:12]) for file in table.read().inputFiles()
    } <= {2, 3}
    assert upsert_and_read(4, "(1, 'back')") == [(1, "back"), (2, "B")]
    with pytest.raises(ValueError, match="already past"):
        upsert_and_read(0, "(9, 'z')")
    assert upsert_and_read(7, "(2, 'gone')") == [(1, "back")]
    assert {
        int(version_dir.name[:12]) for version_dir in (tmp_path / "_retired").iterdir()
    } == {0, 1, 2, 3}


def test_small_batch_write_size_is_independent_of_table_size(spark, tmp_path):
    def measure_small_upserts(row_count):
        table_dir = tmp_path / str(row_count)
        table = UpsertTable(
            spark, str(table_dir), "id bigint, value string", ["id"], bucket_bytes=2**17
        )
        table.upsert(
            0, spark.range(row_count).selectExpr("id", "md5(string(id)) AS value")
        )
        initial_files = set(table_dir.rglob("*.parquet"))
        bucket_files = table.read().inputFiles()
        for version in range(1, 8):
            changes_df = spark.range(version, 5000, 50).selectExpr(
                "id", "'new' AS value"
            )
            table.upsert(version, changes_df, removed=F.col("id") < 50)
        assert table.read().agg(
            F.count("*"), F.count_if(F.col("value") == "new")
        ).first() == (row_count - 7, 7 * 99)
        assert len(table.read().inputFiles()) <= len(bucket_files) + 4
        return len(bucket_files), sum(
            file.stat().st_size
            for file in set(table_dir.rglob("*.parquet")) - initial_files
        )

    (small_buckets, small_bytes), (large_buckets, large_bytes) = measure_small_upserts(
        10_000
    ), measure_small_upserts(100_000)
    assert large_buckets >= 8 * small_buckets
    assert large_bytes == pytest.approx(small_bytes, rel=0.05) and small_bytes < 2**15


def test_interrupted_compaction_does_not_lose_data(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "id bigint, value int", ["id"])
    for version in range(4):
        table.upsert(
            version,
            spark.range(version, version + 2).withColumn("value", F.lit(version)),
        )
    [compacted_dir] = {
        Path(urlparse(file).path).parent.parent for file in table.read().inputFiles()
    }
    (compacted_dir / "_SUCCESS").unlink()
    assert collect_sorted_rows(table.read()) == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 3)]


def test_merge_reads_only_affected_buckets(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "id bigint, calls bigint", ["id"], bucket_bytes=512
    )
    table.upsert(0, spark.range(1000).selectExpr("id", "1L AS calls"))
    scanned_files = []

    def sum_calls(combined_df):
        scanned_files.extend(combined_df.inputFiles())
        return combined_df.groupBy("id").agg(F.sum("calls").alias("calls"))

    table.merge(1, spark.range(7, 8).selectExpr("id", "2L AS calls"), sum_calls)
    assert len({Path(file).parent for file in scanned_files}) == 1
    assert spark.read.parquet(str(max(tmp_path.iterdir()))).count() < 100
    assert collect_sorted_rows(table.read().groupBy("calls").count()) == [
        (1, 999),
        (3, 1),
    ]


def test_small_batch_reads_only_affected_date_partitions_and_hours(spark, tmp_path):
    path = str(tmp_path / "events")
    history = [event(ago(hours=hours)) for hours in range(120)]
    event_counts.store_events(make_dataframe(spark, "activity_log", history), 0, path)
    late_event = event(ago(hours=50))
    for _ in range(2):
        new_events_df = event_counts.store_events(
            make_dataframe(spark, "activity_log", [history[50], late_event]), 1, path
        )
        assert collect_sorted_rows(new_events_df, "event_id") == [
            (late_event["event_id"],)
        ]
    same_hour_df = event_counts.read_events_in_same_hours(new_events_df, path)
    assert {Path(file).parent.name for file in same_hour_df.inputFiles()} == {
        "event_date=2026-05-30"
    }
    assert collect_sorted_rows(same_hour_df, "first_batch") == [(0,), (1,)]


def test_stream_accepts_streaming_override_and_rejects_batch_override(spark, tmp_path):
    deliver(tmp_path, "log_files", [])
    stream = Tables(spark, str(tmp_path)).stream("log_files")
    assert Tables(spark, "elsewhere", log_files=stream).stream("log_files") is stream
    with pytest.raises(ValueError, match="cannot be read as a stream"):
        Tables(
            spark, str(tmp_path), log_files=make_dataframe(spark, "log_files", [])
        ).stream("log_files")

"""Job parameters, reruns, the command line and the use of shared storage."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from grantscope import cli, folders, workspace
from grantscope.operators.retention import RetentionLimits
from grantscope.plans.log_audit import backfill_audit_history
from grantscope.queries.index import QUERIES
from grantscope.sinks.tables import write_table
from tests.builders import (
    HOME,
    account,
    ago,
    arn,
    catalog,
    config_item,
    deliver,
    make_estate,
    event,
    make_listing_page,
    policy,
    report_object,
    make_access_response,
    collect_sorted_rows,
)


def run(job, folder, *options):
    cli.main(
        [
            job,
            f"--input={folder}",
            f"--output={folder}/out",
            "--as-of=2026-06-01T06:00:00Z",
            *options,
        ]
    )


def test_audit_applies_cli_options(spark, tmp_path):
    deliver(tmp_path, "accounts", [account()])
    deliver(tmp_path, "role_pages", [make_listing_page("role", "test-app", "other")])
    deliver(tmp_path, "user_pages", [make_listing_page("user", "kim")])
    deliver(
        tmp_path,
        "access_reports",
        [make_access_response("role/test-app", {"s3": ago(days=40)})],
    )
    run(
        "audit-on-demand",
        tmp_path,
        "--roles-only",
        "--role-filter",
        "test-",
        "--threshold-days",
        "30",
    )
    (record,) = spark.read.parquet(str(tmp_path / "out" / "entity_audit")).collect()
    assert (record.entity_name, record.threshold_days, len(record.unused_services)) == (
        "test-app",
        30,
        1,
    )


def test_rerun_with_new_rule_parameters_overwrites_verdicts(spark, tmp_path):
    security_config = {
        "root_mfa_enabled": True,
        "root_access_key_count": 0,
        "password_policy": {"minimum_length": 8},
    }
    access_key_config = {"active": True, "created_at": ago(days=90).isoformat()}
    deliver(tmp_path, "accounts", [account()])
    deliver(tmp_path, "role_pages", [])
    deliver(tmp_path, "user_pages", [])
    deliver(
        tmp_path,
        "config_items",
        [config_item("AccountSecurity", HOME, security_config)],
    )
    deliver(
        tmp_path,
        "config_items",
        [config_item("AccessKey", "made-up-key", access_key_config)],
    )

    def run_and_get_failing_rules(*options):
        run("conformance", tmp_path, *options)
        verdicts_df = spark.read.parquet(str(tmp_path / "out" / "verdicts"))
        assert verdicts_df.count() == 6
        return {
            row.rule_name for row in verdicts_df.collect() if row.verdict != "COMPLIANT"
        }

    assert run_and_get_failing_rules() == set()
    assert run_and_get_failing_rules(
        "--strict-passwords", "--max-key-age-days", "89"
    ) == {
        "iam-password-policy",
        "access-keys-rotated",
        "iam-best-practices",
    }


def test_retention_limits_are_configurable(spark, tmp_path):
    deliver(
        tmp_path,
        "report_objects",
        [report_object(str(age), None, created_at=ago(days=age)) for age in (9, 10)],
    )
    run("plan-lifecycle", tmp_path, "--infrequent-access-days", "10")
    plan_df = spark.read.parquet(str(tmp_path / "out" / "lifecycle_plan"))
    assert collect_sorted_rows(plan_df, "object_key", "lifecycle_state") == [
        ("10", "STANDARD_IA"),
        ("9", "STANDARD"),
    ]
    with pytest.raises(ValueError, match="in order"):
        RetentionLimits(expiry_days=10)


def test_cli_runs_streams_and_queries(spark, tmp_path):
    deliver(tmp_path, "activity_log", [event(ago(days=1)), event(ago(days=-1))])
    run("stream", tmp_path, "last-activity")
    run("query", tmp_path, "last_activity")
    for table, expected_time in (
        ("result", ago(days=-1)),
        ("queries/last_activity", ago(days=1)),
    ):
        assert collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/out/{table}"), "last_event_time"
        ) == [(expected_time,)]


def test_every_query_and_job_is_documented():
    root = Path(__file__).parent.parent
    documented_queries = re.findall(
        r"^\| `(\w+)`",
        (root / "docs" / "queries.md").read_text(encoding="utf-8"),
        re.MULTILINE,
    )
    assert sorted(documented_queries) == sorted(QUERIES)
    readme = (root / "README.md").read_text(encoding="utf-8")
    assert [
        name
        for name in (*cli.BATCH_JOBS, *cli.STREAMING_JOBS)
        if f"`{name}" not in readme
    ] == []


def test_cli_rejects_timestamp_without_time_zone(capsys):
    with pytest.raises(SystemExit):
        cli.main(
            [
                "audit",
                "--input",
                "in",
                "--output",
                "out",
                "--as-of",
                "2026-06-01T06:00:00",
            ]
        )
    assert "--as-of" in capsys.readouterr().err


def test_backfill_overwrites_only_requested_run_times(spark, tmp_path):
    def run_backfill(events, run_times):
        estate = make_estate(
            spark,
            accounts=[account()],
            role_pages=[make_listing_page("role", "app")],
            user_pages=[],
            policies=[policy(arn("role/app"), {"Action": "s3:*"})],
            service_catalog=catalog(s3=["GetObject"]),
            activity_log=events,
        )
        return set(
            collect_sorted_rows(
                backfill_audit_history(estate, str(tmp_path), run_times),
                "run_time",
                "used",
            )
        )

    assert run_backfill([], [ago(days=7), ago(days=0)]) == {
        (ago(days=7), 0),
        (ago(days=0), 0),
    }
    assert run_backfill([event(ago(days=30))], [ago(days=7)]) == {
        (ago(days=7), 1),
        (ago(days=0), 0),
    }


def test_rerun_replaces_partition_only_on_success_and_keeps_backup(spark, tmp_path):
    def write_partition(value_expr):
        write_table(
            spark.range(1).selectExpr(f"string({value_expr}) AS value"),
            str(tmp_path),
            "table",
            ago(days=0),
        )

    write_partition("'first'")
    with pytest.raises(Exception, match="halfway"):
        write_partition("raise_error('halfway')")
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/table"), "value") == [
        ("first",)
    ]
    write_partition("'second'")
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/table"), "value") == [
        ("second",)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/table/_replaced/*/*"), "value"
    ) == [("first",)]


def test_next_write_completes_interrupted_partition_swap(spark, tmp_path, monkeypatch):
    def write_partition(value, days):
        write_table(
            spark.range(value, value + 1), str(tmp_path), "table", ago(days=days)
        )

    def fail_before_final_rename(spark, source, target, rename=folders.rename):
        if "/_ready/" in source:
            raise OSError("stopped on purpose")
        rename(spark, source, target)

    write_partition(1, days=7)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="on purpose"):
        patch.setattr(folders, "rename", fail_before_final_rename)
        write_partition(2, days=7)
    write_partition(3, days=0)
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/table"), "id") == [
        (2,),
        (3,),
    ]


def test_staging_context_cleans_up_only_its_own_tables(spark):
    outer_df = workspace.stage(spark.range(3))
    with workspace.staging(spark) as stage:
        [file] = stage(spark.range(1).coalesce(1)).inputFiles()
        assert spark.conf.get("spark.checkpoint.dir") in file and folders.exists(
            spark, file
        )
    assert not folders.exists(spark, file) and outer_df.count() == 3


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in workspace.new_scratch_path(spark)


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )

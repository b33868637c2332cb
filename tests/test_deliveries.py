"""End-to-end tests from file ingestion to verdicts across multiple runs. The corrupt files are synthetic."""

import gzip
import hashlib
import json
import os

import pytest
from pyspark.errors import StreamingQueryException

from grantscope import cli, folders
from grantscope.operators.deliveries import ACTIVITY_FEED
from grantscope.operators.usage import last_activity
from grantscope.plans.delivered import delivered_config_conformance, delivered_log_audit
from grantscope.queries import open_estate, sql
from grantscope.sources.file_trees import FileTree
from grantscope.sources.tables import Tables
from grantscope.streaming import central_store
from grantscope.streaming.carried_state import LAST_USES
from grantscope.streaming.central_store import CentralStore, ingest_activity_log
from tests.builders import (
    HOME,
    account,
    ago,
    arn,
    catalog,
    config_item,
    deliver,
    event,
    make_listing_page,
    policy,
    collect_sorted_rows,
)
from tests.compare import assert_same_rows, run_duckdb_query

COUNTS = [
    "total_unused_service_permissions",
    "loaded_events",
    "unreadable_files",
    "cleared_permissions",
]


def calls(**event_ids):
    base_record = {
        "event_time": "2026-05-01T00:00Z",
        "event_region": "r",
        "action_name": "a",
        "entity_arn": arn("role/app"),
    }
    records = [
        {**base_record, "event_id": event_id, "service_namespace": service}
        for service, event_id in event_ids.items()
    ]
    return gzip.compress(json.dumps({"Records": records}).encode())


def uses(service, days_ago_by_id):
    records = [
        event(ago(days=days).isoformat(), service=service, event_id=event_id)
        for event_id, days in days_ago_by_id.items()
    ]
    return json.dumps({"Records": records})


def corrupt_tables(root, *patterns):
    """Corrupt stored table files to verify that a run does not read them."""
    for pattern in patterns:
        assert [file.write_bytes(b"spoilt") for file in root.rglob(pattern)]


def put(root, feed, name, content, modified=0):
    path = root / "tree" / "AWSLogs" / HOME / feed / "north-1/2026/05/01" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    os.utime(path, (modified, modified))


@pytest.fixture
def folder(tmp_path):
    tables = {
        "accounts": [
            account(
                reports_bucket="reports", notifications_enabled=True, topic_arn="topic"
            )
        ],
        "role_pages": [make_listing_page("role", "app")],
        "user_pages": [],
        "service_catalog": catalog(
            s3=["a"], ec2=["a"], kms=["a"], sqs=["a"], sns=["a"]
        ),
        "policies": [policy(arn("role/app"), {"Action": "*"})],
        "activity_log": [event(ago(days=1), event_id=1)],
        "config_items": [
            config_item(
                "AccountSecurity",
                HOME,
                {"root_mfa_enabled": True},
                captured_at=ago(days=9),
            )
        ],
    }
    for name, rows in tables.items():
        deliver(tmp_path, name, rows)
    return tmp_path


def test_published_audit_includes_gzip_files_from_two_batches(spark, folder):
    def run_audit(as_of):
        estate = open_estate(spark, str(folder), as_of)
        return collect_sorted_rows(
            delivered_log_audit(estate, f"{folder}/out", FileTree(f"{folder}/tree")),
            *COUNTS,
        )

    put(folder, "CloudTrail", "a.json.gz", calls(sns=1, ec2=2), modified=5000)
    put(folder, "CloudTrail", "empty.json", b"")
    assert run_audit(ago(days=0)) == [(3, 1, 1, 1)]

    # The first file keeps its size and mtime, so it must not be reread. An earlier delivery of event 2 arrives late.
    put(
        folder,
        "CloudTrail",
        "a.json.gz",
        bytes(len(calls(sns=1, ec2=2))),
        modified=5000,
    )
    put(folder, "CloudTrail", "_b.json.gz", calls(kms=2, sqs=3))
    assert run_audit(ago(days=-7)) == [(2, 2, 1, 2)]
    bucket = folder / "out" / "buckets" / "reports"
    pointer = json.loads((bucket / "iam-audit-reports/team-1/latest.json").read_text())
    [role] = json.loads((bucket / pointer["latest_report"]).read_text())["role_details"]
    assert [service["service_namespace"] for service in role["used_services"]] == [
        "kms",
        "s3",
        "sqs",
    ]

    assert run_audit(ago(days=-70)) == [(4, 2, 1, 0)]
    assert spark.read.parquet(f"{folder}/out/outbox").count() == 3


def test_cli_evaluates_delivered_config(spark, folder):
    base_item = {
        "resource_type": "AccountSecurity",
        "resource_id": HOME,
        "deleted": False,
    }
    items = [
        {
            **base_item,
            "item_seq": -days,
            "captured_at": ago(days=days).isoformat(),
            "config_text": json.dumps(settings),
        }
        for days, settings in ((5, {"root_mfa_enabled": False}), (20, {}), (-1, {}))
    ]
    put(folder, "Config", ".a.json", json.dumps({"configurationItems": items}).encode())
    path_args = [
        f"--input={folder}",
        f"--output={folder}/out",
        f"--log-tree={folder}/tree",
    ]
    cli.main(["conformance-deliveries", *path_args, "--as-of=2026-06-01T06:00Z"])
    verdicts_df = spark.read.parquet(f"{folder}/out/verdicts").where(
        "rule_name = 'root-account-mfa-enabled'"
    )
    assert collect_sorted_rows(verdicts_df, "verdict") == [("NON_COMPLIANT",)]


def test_partially_written_log_file_is_loaded_once_complete(spark, folder):
    def run_audit():
        result_df = delivered_log_audit(
            open_estate(spark, str(folder)), f"{folder}/out", FileTree(f"{folder}/tree")
        )
        return (
            collect_sorted_rows(result_df, *COUNTS),
            spark.read.parquet(f"{folder}/out/quarantine/log_records").count(),
        )

    put(folder, "CloudTrail", "a.json.gz", calls(ec2=2)[:-12])
    assert run_audit() == ([(4, 0, 1, 0)], 1)
    put(folder, "CloudTrail", "a.json.gz", calls(ec2=2))
    assert run_audit() == ([(3, 1, 0, 1)], 0)

    corrupt_tables(folder / "out", "recorded/*.parquet", "changes/*.parquet")
    assert run_audit() == ([(3, 1, 0, 1)], 0)


def test_partially_written_config_file_is_loaded_once_complete(spark, folder):
    def run_conformance():
        estate = open_estate(spark, str(folder))
        tree = FileTree(f"{folder}/tree")
        changes_df = delivered_config_conformance(estate, f"{folder}/out", tree).where(
            "changed"
        )
        return (
            collect_sorted_rows(changes_df, "new_compliance"),
            spark.read.parquet(f"{folder}/out/quarantine/config_records").count(),
        )

    item = config_item(
        "AccountSecurity",
        HOME,
        {"root_mfa_enabled": False},
        captured_at=ago(days=5).isoformat(),
    )
    content = json.dumps({"configurationItems": [item]}).encode()
    put(folder, "Config", "a.json", content[:-9].ljust(len(content)))
    assert run_conformance() == ([], 1)
    put(folder, "Config", "a.json", content, modified=1)
    assert run_conformance() == ([("NON_COMPLIANT",)], 0)

    corrupt_tables(folder / "out", "recorded/*.parquet", "changes/*.parquet")
    assert run_conformance() == ([("NON_COMPLIANT",)], 0)


def test_late_arriving_first_delivery_corrects_last_use_state(spark, folder):
    tables = Tables(spark, str(folder))
    store = CentralStore(f"{folder}/log", ACTIVITY_FEED, tables.accounts)

    def ingest_file(name, modified, days_ago_by_id):
        put(folder, "CloudTrail", name, uses("ec2", days_ago_by_id).encode(), modified)
        store.catch_up(tables.activity_log, FileTree(f"{folder}/tree"))

    def get_last_use(days_ago):
        activity_df = last_activity(
            LAST_USES.at(store, ago(days=days_ago)), ago(days=days_ago)
        )
        return collect_sorted_rows(
            activity_df.where("service_namespace = 'ec2'"), "last_event_time"
        )

    ingest_file("late.json", 9, {2: 50, 3: 40, 4: 10})
    assert get_last_use(20) == [(ago(days=40),)]
    # Event 3's first delivery has a different timestamp, so an event evicted from state becomes the latest again.
    ingest_file("early.json", 5, {3: 60})
    assert get_last_use(20) == [(ago(days=50),)]
    assert get_last_use(55) == [(ago(days=60),)]
    assert (
        collect_sorted_rows(store.gained_counts()) == [(HOME, 3)]
        and store.rows().count() == 4
    )

    # Neither a new event nor an exact duplicate requires reading earlier loads.
    ingest_file("equal.json", 1, {2: 50, 5: 30})
    corrupt_tables(folder / "log", "recorded/*.parquet", "*[12]/changes/*.parquet")
    assert get_last_use(20) == [(ago(days=30),)]
    assert get_last_use(0) == [(ago(days=10),)]


def test_overwriting_or_deleting_source_file_preserves_ingested_events(spark, folder):
    def ingest_events():
        events_df = ingest_activity_log(
            FileTree(f"{folder}/tree"),
            Tables(spark, str(folder)).accounts,
            f"{folder}/log",
        )
        return collect_sorted_rows(events_df, "event_id", "service_namespace")

    put(folder, "CloudTrail", "a.json.gz", calls(ec2=2, kms=3))
    put(folder, "CloudTrail", "b.json.gz", calls(s3=4))
    assert ingest_events() == [(2, "ec2"), (3, "kms"), (4, "s3")]
    put(folder, "CloudTrail", "a.json.gz", calls(sns=2, sqs=5), modified=1)
    next((folder / "tree").rglob("b.json.gz")).unlink()
    assert ingest_events() == [(2, "ec2"), (3, "kms"), (4, "s3"), (5, "sqs")]


def test_quarantine_drops_renamed_temp_file_but_keeps_files_outside_glob(spark, folder):
    tables = Tables(spark, str(folder))
    store = CentralStore(f"{folder}/log", ACTIVITY_FEED, tables.accounts)

    def ingest_and_list_quarantined(path_glob=""):
        store.catch_up(tables.activity_log, FileTree(f"{folder}/tree", path_glob))
        return [
            path.rpartition("/")[2]
            for (path,) in collect_sorted_rows(store.quarantined(), "file_path")
        ]

    put(folder, "CloudTrail", "a.json.gz._COPYING_", calls(ec2=2))
    put(folder, "CloudTrail", "torn.json", b"{")
    assert ingest_and_list_quarantined() == ["a.json.gz._COPYING_", "torn.json"]
    [temp_file] = (folder / "tree").rglob("*_COPYING_")
    temp_file.rename(temp_file.with_suffix(""))
    for _ in range(2):
        assert ingest_and_list_quarantined("AWSLogs/*/*/*/*/*/*/a*") == ["torn.json"]
    assert (collect_sorted_rows(store.gained_counts()), store.last_load()) == (
        [(HOME, 1)],
        2,
    )


def test_file_missing_at_read_time_is_loaded_once_restored(spark, folder, monkeypatch):
    tables = Tables(spark, str(folder))
    tree = FileTree(f"{folder}/tree")
    store = CentralStore(f"{folder}/log", ACTIVITY_FEED, tables.accounts)
    put(folder, "CloudTrail", "a.json.gz", calls(ec2=2))
    [file] = (folder / "tree").rglob("a.json.gz")

    def list_then_move(*args, list_files=central_store.list_files):
        listing = list_files(*args)
        file.rename(folder / "aside")
        return listing

    with monkeypatch.context() as patch:
        patch.setattr(central_store, "list_files", list_then_move)
        store.catch_up(tables.activity_log, tree)
    assert store.quarantined().isEmpty() and store.changes().isEmpty()
    (folder / "aside").rename(file)
    store.catch_up(tables.activity_log, tree)
    assert collect_sorted_rows(store.changes(), "event_id") == [(2,)]


def test_files_are_loaded_once_their_account_is_registered(spark, folder):
    accounts_df = Tables(spark, str(folder)).accounts
    tree = FileTree(f"{folder}/tree", part_bytes=100)
    put(folder, "CloudTrail", "a.json.gz", calls(ec2=2, kms=3))
    assert ingest_activity_log(tree, accounts_df.limit(0), f"{folder}/log").isEmpty()
    assert collect_sorted_rows(
        ingest_activity_log(tree, accounts_df, f"{folder}/log"), "event_id"
    ) == [(2,), (3,)]
    ingest_activity_log(tree, accounts_df, f"{folder}/log")
    assert CentralStore(f"{folder}/log", ACTIVITY_FEED, accounts_df).last_load() == 2


def test_usage_evidence_reports_tampered_duplicate_and_missing_file(spark, folder):
    original_text = uses("ec2", {2: 5})
    tampered_text = uses("kms", {2: 5})
    put(folder, "CloudTrail", "a.json.gz", gzip.compress(original_text.encode()))
    put(folder, "CloudTrail", "a.json", tampered_text.encode())
    day_prefix = f"AWSLogs/{HOME}/CloudTrail/north-1/2026/05/01"
    entry = {
        "sha256": hashlib.sha256(original_text.encode()).hexdigest(),
        "listed_at": ago(days=5),
    }
    deliver(
        folder,
        "log_manifest",
        [
            {
                **entry,
                "file_path": f"{day_prefix}/a.json",
                "previous_path": f"{day_prefix}/gone.json",
            }
        ],
    )
    path_args = [
        f"--input={folder}",
        f"--output={folder}/out",
        f"--log-tree={folder}/tree",
    ]
    cli.main(["tamper-impact", *path_args, "--as-of=2026-06-01T06:00Z"])

    evidence_df = spark.read.parquet(f"{folder}/out/usage_evidence")
    assert collect_sorted_rows(
        evidence_df, "service_namespace", "lost_files", "evidence"
    ) == [
        ("ec2", 1, "VERIFIED_USE"),
        ("kms", 1, "SUSPECT_USE"),
        ("s3", 1, "VERIFIED_USE"),
        ("sns", 1, "IDLE_WITH_GAPS"),
        ("sqs", 1, "IDLE_WITH_GAPS"),
    ]
    suspect_files = collect_sorted_rows(
        spark.read.parquet(f"{folder}/out/doubtful_files"), "file_path", "reason"
    )
    assert suspect_files == [
        (f"{day_prefix}/a.json", "MODIFIED"),
        (f"{day_prefix}/gone.json", "ENTRY_REMOVED"),
    ]


def test_failure_between_writes_causes_no_data_loss_or_duplicates(
    spark, awkward_rows, awkward_folder, tmp_path, monkeypatch
):
    def run_audit():
        stream = Tables(spark, str(tmp_path)).stream("log_files")
        return delivered_log_audit(
            open_estate(spark, awkward_folder), str(tmp_path / "state"), stream
        )

    def fail_on_rename(*args, rename=folders.rename):
        if fail_after_commit:
            rename(*args)
        raise RuntimeError("stopped on purpose")

    deliver(tmp_path, "log_files", awkward_rows["log_files"][1::2])
    for fail_after_commit in (False, True):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="on purpose"
        ):
            patch.setattr(folders, "rename", fail_on_rename)
            run_audit()
    deliver(tmp_path, "log_files", awkward_rows["log_files"][::2])
    assert_same_rows(
        run_audit().toArrow(),
        run_duckdb_query(awkward_folder, sql.statement("delivered_log_audit")),
    )


def test_evaluations_before_and_after_ingestion_match_sql(
    spark, awkward_rows, awkward_folder, tmp_path
):
    merged_items = run_duckdb_query(
        awkward_folder, sql.statement("ingest_config_files")
    ).to_pylist()
    for name, rows in {**awkward_rows, "config_items": merged_items}.items():
        deliver(tmp_path / "merged", name, rows)
    for offset in (1, 0):
        deliver(tmp_path, "log_files", awkward_rows["log_files"][offset::2])
        stream = Tables(spark, str(tmp_path)).stream("log_files")
        changes_df = delivered_config_conformance(
            open_estate(spark, awkward_folder), str(tmp_path / "state"), stream
        )

    for prefix, source in (("old", awkward_folder), ("new", tmp_path / "merged")):
        actual_df = changes_df.selectExpr(
            "account_id",
            "rule_name",
            "resource_id",
            f"{prefix}_compliance AS compliance",
        )
        assert_same_rows(
            actual_df.dropna().toArrow(),
            run_duckdb_query(source, sql.statement("rule_evaluations")),
        )
    flags = {
        (row.changed, row.old_compliance != row.new_compliance)
        for row in changes_df.collect()
    }
    assert flags == {(True, True), (False, False)}

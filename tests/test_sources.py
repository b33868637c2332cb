"""Tests for reading raw exports and directory trees and ingesting delivered files. Corrupt inputs are synthetic."""

import gzip
import hashlib
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from grantscope import cli
from grantscope.operators import archive
from grantscope.plans import log_store, report_buckets
from grantscope.plans.estate import Estate
from grantscope.queries import AUDIT_TIME
from grantscope.sources import exports, file_trees
from grantscope.sources.tables import Tables
from tests.builders import (
    HOME,
    OUTSIDER,
    account,
    ago,
    config_item,
    deliver,
    make_estate,
    event,
    make_dataframe,
    report_object,
    collect_sorted_rows,
)


def records(*event_ids, **overrides):
    defaults = {
        "event_time": "2026-05-01T02:00:00+02:00",
        "event_region": "north-1",
        "service_namespace": "s3",
        "action_name": "a",
    }
    return json.dumps(
        {
            "Records": [
                {"event_id": event_id, **defaults, **overrides}
                for event_id in event_ids
            ]
        }
    )


def log_file(name, text, account_id=HOME, feed="CloudTrail"):
    return {
        "file_path": f"AWSLogs/{account_id}/{feed}/{name}",
        "delivered_at": ago(days=1),
        "file_text": text,
    }


def test_audit_runs_on_raw_exports(spark, tmp_path):
    envelope = {"account_id": HOME, "page_no": 0}
    last_accessed = [
        {
            "ServiceNamespace": "s3",
            "LastAuthenticated": "2026-03-03T06:59:59.999999+01:00",
        },
        {},
    ]
    lines = {
        "accounts": account(),
        "roles": {
            **envelope,
            "Roles": [{"RoleName": "app", "Arn": "role-arn", "RoleId": "ignored"}],
        },
        "users": {**envelope, "Users": [{"Arn": "user-arn", "UserName": "kim"}]},
        "jobs": {
            **envelope,
            "entity_arn": "role-arn",
            "JobStatus": "COMPLETED",
            "ServicesLastAccessed": last_accessed,
        },
    }
    for name, line in lines.items():
        (tmp_path / f"{name}.json").write_text(json.dumps(line))
    tables = Tables(
        spark,
        str(tmp_path),
        "json",
        role_pages=exports.scan_roles(spark, str(tmp_path / "roles.json")),
        user_pages=exports.scan_users(spark, str(tmp_path / "users.json")),
        access_reports=exports.scan_access_reports(spark, str(tmp_path / "jobs.json")),
    )
    classified_df = Estate(tables, AUDIT_TIME).audit().classified
    assert collect_sorted_rows(
        classified_df,
        "account_id",
        "entity_name",
        "service_name",
        "service_namespace",
        "status",
    ) == [
        (HOME, "app", "Unknown", "s3", "UNUSED"),
        (HOME, "app", "Unknown", "unknown", "NEVER_ACCESSED"),
        (HOME, "kim", None, None, None),
    ]

    files = {"role-pages": "roles", "user-pages": "users", "access-reports": "jobs"}
    raw_export_args = [
        f"--raw-{table}={tmp_path}/{name}.json" for table, name in files.items()
    ]
    cli.main(
        [
            "audit",
            f"--input={tmp_path}",
            "--format=json",
            f"--output={tmp_path}/out",
            *raw_export_args,
        ]
    )
    reports_df = spark.read.parquet(f"{tmp_path}/out/account_reports")
    assert collect_sorted_rows(
        reports_df,
        "total_roles_audited",
        "total_users_audited",
        "never_accessed_permissions",
    ) == [(1, 1, 1)]


def test_malformed_export_line_fails_job(spark, tmp_path):
    (tmp_path / "roles.json").write_text(
        '{"account_id": "000000000001", "Roles": [{"RoleN'
    )
    with pytest.raises(Exception, match="roles.json"):
        exports.scan_roles(spark, str(tmp_path / "roles.json")).collect()


@pytest.fixture
def log_tree(tmp_path):
    """Write log files with edge-case names and contents; return the root path and the equivalent table rows."""
    root = tmp_path / "log störe+"
    texts = {
        "a b%20+:.json": records(1),
        "empty.json": "",
        "_b.json": records(4),
        ".x/_y/.planted.json": records(5),
    }
    contents = {name: text.encode() for name, text in texts.items()} | {
        "r/2026/05/01/deep/er/packed.json.gz": gzip.compress(records(2).encode()),
        "torn.json.gz": gzip.compress(records(3).encode())[:-12],
    }
    for name, content in contents.items():
        path = root / log_file(name, None)["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
        os.utime(path, (0, ago(days=1).timestamp()))
    texts |= {"r/2026/05/01/deep/er/packed.json": records(2), "torn.json": None}
    return str(root), [log_file(name, text) for name, text in texts.items()]


def test_plain_and_gzip_file_tree_matches_log_files_table(spark, log_tree):
    root, files = log_tree
    files_df = file_trees.read_log_files(spark, root)
    assert collect_sorted_rows(
        files_df, "file_path", "delivered_at", "file_text"
    ) == collect_sorted_rows(make_dataframe(spark, "log_files", files))
    events_df = file_trees.scan_activity_log(
        spark, root, make_dataframe(spark, "accounts", [account(), account(OUTSIDER)])
    )
    assert collect_sorted_rows(events_df, "event_id", "account_id") == [
        (1, HOME),
        (2, HOME),
        (4, HOME),
        (5, HOME),
    ]


def test_log_validation_detects_emptied_and_unlisted_files_and_respects_glob(
    spark, log_tree, tmp_path
):
    def run_validation(*options):
        path_args = [f"--input={tmp_path}", f"--output={tmp_path}/out"]
        cli.main(["validate-logs", *path_args, "--as-of=2026-06-01T06:00Z", *options])
        statuses_df = spark.read.parquet(f"{tmp_path}/out/log_file_statuses")
        return dict(
            statuses_df.selectExpr(
                "substring_index(file_path, '/', -1)", "status"
            ).collect()
        )

    root, files = log_tree
    manifest_files = [
        *(file for file in files if "planted" not in file["file_path"]),
        log_file("gone.json", "x", OUTSIDER),
    ]
    hashes = [
        hashlib.sha256((file["file_text"] or "what it held").encode()).hexdigest()
        for file in manifest_files
    ]
    deliver(
        tmp_path,
        "log_manifest",
        [{**file, "sha256": digest} for file, digest in zip(manifest_files, hashes)],
    )
    assert run_validation(f"--log-tree={root}") == {
        **dict.fromkeys(["a b%20+:.json", "_b.json", "packed.json"], "VALID"),
        **dict.fromkeys(["torn.json", "gone.json"], "MISSING"),
        "empty.json": "MODIFIED",
        ".planted.json": "UNLISTED",
    }
    assert run_validation(
        f"--log-tree={root}", "--within=AWSLogs/*/{Config,CloudTrail}/?/2026"
    ) == {"packed.json": "VALID"}


def test_plain_and_gzip_files_with_same_base_name_are_validated_independently(
    spark, tmp_path
):
    def compute_digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    original = records(1)
    low_hash_text, *_, high_hash_text = sorted(
        (records(2) + " " * padding for padding in range(500)), key=compute_digest
    )
    assert (
        compute_digest(low_hash_text)
        < compute_digest(original)
        < compute_digest(high_hash_text)
    )
    text_by_name = {
        **{
            "a.json": low_hash_text,
            "a.json.gz": original,
            "b.json": original,
            "b.json.gz": high_hash_text,
            "c.json.gz": original,
        },
        **{
            "d.json": low_hash_text,
            "d.json.gz": original,
            "e.json": original,
            "f.json.gz": original,
            "f.json.gz.gz": original,
        },
    }
    manifest_paths = [
        "a.json",
        "b.json",
        "c.json.gz",
        "d.json.gz",
        "e.json.gz",
        "f.json",
        "f.json.gz",
    ]
    (tmp_path / "tree").mkdir()
    for name, text in text_by_name.items():
        (tmp_path / "tree" / name).write_bytes(
            gzip.compress(text.encode()) if name.endswith("gz") else text.encode()
        )
    deliver(
        tmp_path,
        "log_manifest",
        [
            {"file_path": name, "sha256": compute_digest(original)}
            for name in manifest_paths
        ],
    )
    cli.main(
        [
            "validate-logs",
            f"--input={tmp_path}",
            f"--output={tmp_path}/out",
            f"--log-tree={tmp_path}/tree",
        ]
    )

    valid_df = spark.read.parquet(f"{tmp_path}/out/log_file_statuses").where(
        "status = 'VALID'"
    )
    assert [
        path for (path,) in collect_sorted_rows(valid_df, "file_path")
    ] == "a.json.gz b.json c.json.gz d.json.gz f.json.gz".split()
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/log_file_exceptions"), "file_path", "status"
    ) == [
        ("a.json", "MODIFIED"),
        ("b.json.gz", "MODIFIED"),
        ("d.json", "UNLISTED"),
        ("e.json", "UNLISTED"),
        ("e.json.gz", "MISSING"),
        ("f.json", "MISSING"),
        ("f.json.gz.gz", "UNLISTED"),
    ]


def test_config_scan_reads_only_config_folders_of_registered_accounts(spark, tmp_path):
    item = {
        "resource_type": "Queue",
        "item_seq": 1,
        "captured_at": "2026-05-01T00:00Z",
        "deleted": False,
    }
    for folder in (f"{HOME}/Config", f"{HOME}/CloudTrail", f"{OUTSIDER}/Config"):
        (tmp_path / "AWSLogs" / folder).mkdir(parents=True)
        text = json.dumps({"configurationItems": [{**item, "resource_id": folder}]})
        (tmp_path / "AWSLogs" / folder / "a.json").write_text(text)
    items_df = file_trees.scan_config_items(
        spark, str(tmp_path), make_dataframe(spark, "accounts", [account()])
    )
    assert collect_sorted_rows(items_df, "resource_id", "captured_at") == [
        (f"{HOME}/Config", ago(days=31, hours=6))
    ]


def test_reading_summaries_does_not_open_full_reports(spark, tmp_path):
    run_dir = tmp_path / "bucket" / "iam-audit-reports" / "_zürich 100%" / "stamp"
    run_dir.mkdir(parents=True)
    metadata = {"account_id": HOME, "generated_at": "2026-05-01T00:00:00Z"}
    (run_dir / "summary.json").write_text(
        json.dumps({"report_metadata": metadata}, indent=2)
    )
    (run_dir / "full-report.json").touch()
    objects_df = file_trees.read_report_objects(spark, str(tmp_path))
    (run_dir / "full-report.json").unlink()
    assert objects_df.count() == 2
    assert collect_sorted_rows(
        archive.archived_summaries(objects_df), "account_id", "object_key"
    ) == [(HOME, "iam-audit-reports/_zürich 100%/stamp/summary.json")]


def test_full_reports_are_split_by_entity_in_any_layout_and_skipped_if_truncated(spark):
    entities = [
        {"entity_arn": str(index), "used_services": [{"service_namespace": "s3"}]}
        for index in range(200)
    ]
    document = {
        "user_details": entities,
        "report_metadata": {"account_id": HOME, "generated_at": "2026-05-01T00:00Z"},
    }
    texts = {
        "compact": json.dumps(document),
        "indented": json.dumps(document, indent=2),
    }
    texts["cut off"] = texts["compact"][:-1]
    objects = [
        report_object(f"iam-audit-reports/a/{name}/full-report.json", text)
        for name, text in texts.items()
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    details_df = archive.service_details(
        archive.parse_full_reports(make_dataframe(session, "report_objects", objects))
    )
    partition_assignments = details_df.selectExpr(
        "split_part(object_key, '/', 3) AS layout", "spark_partition_id() AS task"
    ).collect()
    assert Counter(row.layout for row in partition_assignments) == {
        "compact": 200,
        "indented": 200,
    }
    assert (
        len({row.task for row in partition_assignments if row.layout == "compact"}) > 4
    )


def test_parses_report_exceeding_variant_size_limit(spark):
    json_prefix = '{"report_metadata": {"account_id": "1", "generated_at": "2026-05-01T00:00Z"}, "role_details": ['
    entity_json = F.concat(
        F.lit('{"used_services": [{}], "error": "'),
        F.repeat(F.lit("x"), 10**5),
        F.lit('"},'),
    )
    objects_df = make_dataframe(
        spark,
        "report_objects",
        [report_object("iam-audit-reports/a/b/full-report.json", json_prefix)],
    )
    report_json = F.concat(
        "object_text",
        F.repeat(entity_json, F.col("size_bytes").cast("int") * 1400),
        F.lit("{}]}"),
    )
    parsed_df = archive.parse_full_reports(
        objects_df.repartition(1).withColumn("object_text", report_json)
    )
    assert archive.service_details(parsed_df).count() == 1400


def test_repeated_ingestion_adds_only_new_records(spark, tmp_path):
    files = [
        log_file("a", records(1, 2, 2, "3")),
        log_file("b", records(4)[:-1]),
        log_file("c", records(5), OUTSIDER),
        log_file("d", "{}"),
        log_file("e", "{}", feed="Config"),
    ]
    for delivered_files in (
        files,
        [*files, log_file("f", records(2, 6, action_name="changed"))],
    ):
        estate = make_estate(spark, accounts=[account()], log_files=delivered_files)
        events_df = log_store.ingest_activity_files(estate, str(tmp_path))
    assert collect_sorted_rows(events_df, "event_id", "action_name") == [
        (1, "a"),
        (2, "a"),
        (6, "changed"),
    ]
    rejected_df = spark.read.parquet(str(tmp_path / "quarantine" / "log_records"))
    assert collect_sorted_rows(
        rejected_df.selectExpr("right(file_path, 1)", "position", "reason")
    ) == [
        ("a", 3, "missing or malformed event_id"),
        ("b", -1, "not one complete JSON object"),
        ("c", -1, "outside the prefixes of registered accounts"),
        ("d", -1, "no Records list"),
    ]


def test_activity_merge_is_idempotent_and_preserves_existing_events(spark, tmp_path):
    existing_events = [event(ago(days=400), event_id=1)] * 2
    estate = make_estate(
        spark,
        accounts=[account()],
        activity_log=existing_events,
        log_files=[log_file("a", records(1, 2))],
    )
    for _ in range(2):
        daily_counts_df = log_store.merge_activity_deliveries(estate, str(tmp_path))
        assert collect_sorted_rows(
            daily_counts_df.selectExpr(
                "string(event_date)", "stored_events", "inserted_events"
            )
        ) == [
            ("2025-04-27", 1, 0),
            ("2026-05-01", 0, 1),
        ]


def test_config_file_ingestion_is_idempotent(spark, tmp_path):
    item = {
        "resource_type": "Queue",
        "resource_id": "q",
        "captured_at": "2026-05-01T00:00:00Z",
        "deleted": False,
    }
    text = json.dumps(
        {
            "configurationItems": [
                {**item, "item_seq": seq, "config_text": "new"} for seq in (1, 2)
            ]
        }
    )
    estate = make_estate(
        spark,
        accounts=[account()],
        config_items=[config_item("Queue", "q", {}, item_seq=1)],
        log_files=[log_file("a", text, feed="Config")],
    )
    for _ in range(2):
        history_df = log_store.ingest_config_files(estate, str(tmp_path))
        assert collect_sorted_rows(history_df, "item_seq", "config_text") == [
            (1, "{}"),
            (2, "new"),
        ]


def test_invalid_summaries_are_quarantined_without_fallback_to_older_versions(
    spark, tmp_path
):
    valid_summary = {
        "report_metadata": {"account_id": HOME, "generated_at": "2026-05-01T00:00:00Z"}
    }
    date_only_summary = {
        "report_metadata": {"account_id": HOME, "generated_at": "2026-05-01"}
    }
    make_key = "iam-audit-reports/team/{}/summary.json".format
    objects = [
        report_object(make_key("good"), valid_summary),
        report_object(make_key("rewritten"), valid_summary, created_at=ago(days=2)),
        report_object(make_key("rewritten"), '{"report_metadata":'),
        report_object(make_key("undated"), date_only_summary),
    ]
    loaded_df = report_buckets.load_archived_summaries(
        make_estate(spark, report_objects=objects), str(tmp_path)
    )
    assert collect_sorted_rows(loaded_df, "object_key", "total_roles_audited") == [
        (make_key("good"), None)
    ]
    rejected_df = spark.read.parquet(
        str(tmp_path / "quarantine" / "archived_summaries")
    )
    assert collect_sorted_rows(rejected_df, "object_key", "reason") == [
        (make_key("rewritten"), "not one complete JSON object"),
        (make_key("undated"), "no generation time"),
    ]

"""Tests for report publishing: file names, content, ordering, idempotency and failure recovery."""

import json
import sys
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.errors import PythonException

from grantscope import cli, folders
from grantscope.folders import hadoop_to_arrow_uri
from grantscope.plans.estate import Estate
from grantscope.plans.report_buckets import repair_latest_pointers
from grantscope.plans.unused_access import publish_audit_reports, unused_access_audit
from grantscope.queries import AUDIT_TIME, open_estate, sql
from grantscope.sinks.documents import read_document_lines, write_documents
from grantscope.sinks.reports import (
    publish_reports,
    read_publication,
    write_full_report,
    write_latest_pointer,
)
from grantscope.sinks.stores import EncryptionError, ObjectStore, resolve_store
from grantscope.sources.file_trees import read_report_objects, scan_report_archive
from grantscope.sources.tables import Tables
from grantscope.workspace import checkpoint
from tests.builders import (
    HOME,
    SIBLING,
    account,
    ago,
    arn,
    make_estate,
    make_listing_page,
    make_access_response,
    collect_sorted_rows,
)
from tests.compare import run_duckdb_query
from tests.fake_object_store import FakeClient

FOLDER = "iam-audit-reports/zürich labs"
RUN = f"{FOLDER}/2026-06-01_06-00-00"
PUBLISHED_PATHS = {
    f"reports/{RUN}/full-report.json",
    f"reports/{RUN}/summary.json",
    f"reports/{FOLDER}/latest.json",
}


@pytest.fixture(scope="module")
def estate(spark):
    settings = {
        "reports_bucket": "reports",
        "notifications_enabled": True,
        "topic_arn": "topic",
    }
    return make_estate(
        spark,
        accounts=[
            account(account_name="zürich labs", **settings),
            account(SIBLING, reports_bucket=""),
        ],
        role_pages=[make_listing_page("role", "b", "a")],
        user_pages=[],
        access_reports=[
            make_access_response("role/b", {"s3": ago(days=100), "ec2": None})
        ],
    )


@pytest.fixture(scope="module")
def reports_and_records(estate):
    audit = estate.audit()
    records_df = checkpoint(audit.records)
    return checkpoint(audit.reports(records_df)), records_df


def list_relative_paths(root):
    return {str(path.relative_to(root)) for path in root.rglob("*") if path.is_file()}


def put(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")
    return path


def load(path):
    return json.loads(path.read_text(encoding="utf-8"))


def test_audit_publishes_three_files_and_is_idempotent(spark, estate, tmp_path):
    for _ in range(2):
        unused_access_audit(estate, str(tmp_path))
    root = tmp_path / "buckets"
    assert list_relative_paths(root) == PUBLISHED_PATHS

    report = load(root / "reports" / RUN / "full-report.json")
    assert list(report) == [
        "report_metadata",
        "summary",
        "role_details",
        "user_details",
    ]
    assert load(root / "reports" / RUN / "summary.json") == dict(
        list(report.items())[:2]
    )
    assert [role["entity_name"] for role in report["role_details"]] == ["b", "a"]
    assert json.dumps(report["role_details"][0]["never_accessed_services"]) == (
        '[{"service_name": "EC2", "service_namespace": "ec2", "total_authenticated_entities": 0, '
        '"last_accessed": null, "days_since_access": null, "status": "NEVER_ACCESSED"}]'
    )
    assert load(root / "reports" / FOLDER / "latest.json") == {
        "latest_report": f"{RUN}/full-report.json",
        "latest_summary": f"{RUN}/summary.json",
        "generated_at": "2026-06-01T06:00:00+00:00",
    }
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "outbox")), "account_id"
    ) == [(HOME,)]
    assert spark.read.parquet(str(tmp_path / "entity_audit")).count() == 2
    assert collect_sorted_rows(
        scan_report_archive(spark, str(root), "full"),
        "entity_arn",
        "service_namespace",
        "status",
    ) == [
        (arn("role/b"), "ec2", "NEVER_ACCESSED"),
        (arn("role/b"), "s3", "UNUSED"),
    ]


def test_outbox_write_failure_does_not_fail_audit(estate, tmp_path, caplog):
    put(tmp_path / "outbox", "a file where the table's folder should be")
    assert unused_access_audit(estate, str(tmp_path)).count() == 2
    assert list_relative_paths(tmp_path / "buckets") == PUBLISHED_PATHS
    assert "outbox could not be written" in caplog.text


def test_failed_write_preserves_pointer_and_retry_succeeds(
    reports_and_records, tmp_path
):
    pointer_path = put(
        tmp_path / "reports" / FOLDER / "latest.json", '{"latest_report": "old"}'
    )
    conflicting_dir = tmp_path / "reports" / RUN / "summary.json"
    conflicting_dir.mkdir(parents=True)
    with pytest.raises(PythonException):
        publish_reports(*reports_and_records, str(tmp_path))
    assert load(pointer_path)["latest_report"] == "old"

    conflicting_dir.rmdir()
    publish_reports(*reports_and_records, str(tmp_path))
    assert list_relative_paths(tmp_path) == PUBLISHED_PATHS
    assert load(pointer_path)["latest_report"] == f"{RUN}/full-report.json"


@pytest.mark.parametrize(
    "generated_at, stays",
    [
        ("2026-06-01T06:00:00.000001Z", True),
        ("2026-06-01T08:00:00+02:00", False),
        ("2030-01-01", False),
    ],
)
def test_latest_pointer_is_overwritten_unless_it_references_newer_run(
    reports_and_records, tmp_path, generated_at, stays
):
    text = json.dumps(
        {"latest_report": "other", "generated_at": generated_at}, indent=2
    )
    pointer_path = put(tmp_path / "reports" / FOLDER / "latest.json", text)
    assert write_latest_pointer(reports_and_records[0], str(tmp_path)) == (
        0 if stays else 1
    )
    assert (load(pointer_path)["latest_report"] == "other") == stays


def test_full_reports_contain_all_records_regardless_of_chunk_size(
    spark, awkward_folder, tmp_path
):
    audit = open_estate(spark, awkward_folder).audit()
    records_df = checkpoint(audit.records)
    reports_df = checkpoint(audit.reports(records_df))
    write_full_report(reports_df, records_df, str(tmp_path / "whole"))
    write_full_report(
        reports_df, records_df, str(tmp_path / "pieces"), principals_per_piece=2
    )

    expected = run_duckdb_query(
        awkward_folder, sql.statement("entity_audit_details") + " ORDER BY list_pos"
    ).to_pylist()
    for run in reports_df.where("reports_bucket IS NOT NULL").collect():
        default_path, chunked_path = (
            tmp_path / subdir / run.reports_bucket / run.report_key
            for subdir in ("whole", "pieces")
        )
        assert default_path.read_bytes() == chunked_path.read_bytes()
        for section, entity_type in (
            ("role_details", "Role"),
            ("user_details", "User"),
        ):
            assert [list(entity.items()) for entity in load(default_path)[section]] == [
                [
                    field
                    for field in record.items()
                    if field[0] not in ("account_id", "list_pos")
                ]
                for record in expected
                if (record["account_id"], record["entity_type"])
                == (run.account_id, entity_type)
            ]
    assert list_relative_paths(tmp_path / "whole") == list_relative_paths(
        tmp_path / "pieces"
    )


@pytest.mark.parametrize("splits", [1, 3, 100])
def test_each_line_is_read_exactly_once_across_splits(spark, tmp_path, splits):
    lines = [
        "zürich\n",
        "\n",
        "a much longer line than the others\n",
        "x\n",
        "no line feed",
    ]
    put(tmp_path / "document", "".join(lines))
    paths_df = spark.sql(
        "SELECT explode(array('document', 'document', 'absent')) AS path"
    )
    assert sorted(
        row.text
        for row in read_document_lines(paths_df, str(tmp_path), splits).collect()
    ) == sorted(lines)


def test_write_documents_rejects_path_traversal(spark, tmp_path):
    traversal_df = spark.sql("SELECT 'bucket/../../escaped.json' AS path, '{}' AS text")
    with pytest.raises(PythonException, match="leads out of its folder"):
        write_documents(traversal_df, str(tmp_path / "root"))
    assert list_relative_paths(tmp_path) == set()


def test_unsafe_names_get_distinct_paths_and_duplicates_resolve_to_lowest_account_id(
    spark, tmp_path
):
    names = ["../../up", "a", "a/latest.json", "a//", "", "é" * 200, "a"]
    accounts = [
        account(f"{i:012d}", account_name=name, reports_bucket="b")
        for i, name in enumerate(names)
    ]
    empty_tables = dict.fromkeys(
        ["role_pages", "user_pages", "access_reports", "report_objects"], []
    )
    published_df = publish_audit_reports(
        make_estate(spark, accounts=accounts, **empty_tables), str(tmp_path)
    )

    keys = [
        f"iam-audit-reports/{name}/2026-06-01_06-00-00/full-report.json"
        for name in names[:-1]
    ]
    actual = [
        row[1:]
        for row in collect_sorted_rows(
            published_df, "account_id", "role_count", "pointer_report"
        )
    ]
    assert actual == [*((0, key) for key in keys), (None, None)]
    assert (
        len(list_relative_paths(tmp_path / "buckets" / "b"))
        == len(list_relative_paths(tmp_path / "buckets"))
        == 3 * len(keys)
    )
    assert collect_sorted_rows(
        scan_report_archive(spark, str(tmp_path / "buckets")), "account_id"
    ) == [(f"{i:012d}",) for i in (1, 5)]


@pytest.mark.parametrize("part_bytes", [2**25, 1])
def test_published_objects_have_content_type_and_encryption_headers(
    estate, reports_and_records, tmp_path, caplog, part_bytes
):
    store = ObjectStore(
        partial(FakeClient, tmp_path), require_encryption=True, part_bytes=part_bytes
    )
    unused_access_audit(estate, str(tmp_path / "tables"), buckets=store)
    expected_headers = {
        "ContentType": "application/json",
        "ServerSideEncryption": "AES256",
    }
    assert FakeClient(tmp_path).headers() == dict.fromkeys(
        PUBLISHED_PATHS, expected_headers
    )
    assert collect_sorted_rows(
        read_publication(reports_and_records[0], store), "role_count", "total_unused"
    ) == [(2, 2)]
    assert "not marked" not in caplog.text


def test_unconfirmed_encryption_warns_by_default_and_raises_when_required(
    spark, tmp_path, caplog
):
    documents_df = spark.sql("SELECT 'b/k' AS path, '{}' AS text")
    unencrypted_client_factory = partial(FakeClient, tmp_path, False)
    for root in (str(tmp_path / "folder"), ObjectStore(unencrypted_client_factory)):
        caplog.clear()
        assert write_documents(documents_df, root) == 1
        assert "not marked as AES256-encrypted" in caplog.text
    with pytest.raises(PythonException, match="did not confirm AES256"):
        write_documents(
            documents_df,
            ObjectStore(unencrypted_client_factory, require_encryption=True),
        )
    with pytest.raises(EncryptionError):
        cli.main(
            [
                "audit",
                f"--input={tmp_path}",
                f"--output={tmp_path}",
                "--require-encryption",
            ]
        )


def test_failed_multipart_upload_leaves_no_object_or_orphaned_parts(tmp_path):
    client = FakeClient(tmp_path, fails_on="report")
    store = ObjectStore(lambda: client, "bucket/prefix/", part_bytes=2)
    with pytest.raises(OSError, match="on purpose"):
        store.put("report", [b"a", b"bc", b"d"])
    assert store.put("other", [b"a", b"bc", b"d"]) and not client.uploads
    assert (store.open("other").read(), store.open("oth"), store.open("report")) == (
        b"abcd",
        None,
        None,
    )
    assert set(client.headers()) == {"bucket/prefix/other"}


def test_resolve_store_uses_boto3_for_s3_uris(spark, monkeypatch):
    fake_boto3 = SimpleNamespace(
        __spec__=object(), client=lambda service, **settings: (service, settings)
    )
    monkeypatch.setitem(sys.modules, "boto3", fake_boto3)
    monkeypatch.setattr(
        folders,
        "hadoop_setting",
        lambda _, name: {"fs.s3a.endpoint": "store.test"}.get(name),
    )
    store = resolve_store(spark, "s3a://bucket/audits", require_encryption=True)
    assert (
        store.prefix,
        store.require_encryption,
        resolve_store(spark, "s3://").prefix,
    ) == ("bucket/audits", True, "")
    assert store.connect() == (
        "s3",
        {"region_name": None, "endpoint_url": "https://store.test"},
    )


def test_hadoop_to_arrow_uri_applies_s3a_endpoint_and_region():
    settings = {
        "fs.s3a.endpoint": "http://store.test:9000",
        "fs.s3a.endpoint.region": "north-1",
    }
    assert hadoop_to_arrow_uri("s3a://bucket/a%20b", settings.get) == (
        "s3://bucket/a%20b?region=north-1&endpoint_override=store.test%3A9000&scheme=http"
    )
    assert hadoop_to_arrow_uri("s3a://bucket/a", {}.get) == "s3://bucket/a"
    assert hadoop_to_arrow_uri("hdfs://node/a", settings.get) == "hdfs://node/a"


def test_repair_fixes_stale_and_missing_pointers_and_preserves_current_ones(
    spark, tmp_path
):
    bucket = tmp_path / "buckets" / "reports"
    summary = json.dumps(
        {"report_metadata": {"generated_at": "2026-05-25T06:00:00.250000Z"}}, indent=2
    )
    for folder, text in (("current", summary), ("stale", summary), ("missing", "{")):
        put(
            bucket / f"iam-audit-reports/{folder}/2026-05-25_06-00-00/summary.json",
            text,
        )
        put(
            bucket / f"iam-audit-reports/{folder}/2026-05-25_06-00-00/full-report.json",
            "{}",
        )
    put(bucket / "iam-audit-reports/stale/2026-06-01_06-00-00/full-report.json", "{}")
    put(bucket / "iam-audit-reports/stale/latest.json", '{"latest_report": "older"}')
    current_pointer = {
        "latest_report": "iam-audit-reports/current/2026-05-25_06-00-00/full-report.json",
        "note": "untouched",
    }
    put(bucket / "iam-audit-reports/current/latest.json", json.dumps(current_pointer))

    tables = Tables(
        spark,
        "unused",
        report_objects=read_report_objects(spark, str(tmp_path / "buckets")),
    )
    pointer_states_df = repair_latest_pointers(
        Estate(tables, AUDIT_TIME), str(tmp_path)
    )

    assert collect_sorted_rows(
        pointer_states_df, "folder", "pointer_state", "incomplete_runs"
    ) == [
        ("current", "CURRENT", 0),
        ("missing", "MISSING", 0),
        ("stale", "STALE", 1),
    ]
    assert load(bucket / "iam-audit-reports/current/latest.json") == current_pointer
    assert (
        load(bucket / "iam-audit-reports/missing/latest.json")["generated_at"]
        == "2026-05-25T06:00:00+00:00"
    )
    assert load(bucket / "iam-audit-reports/stale/latest.json") == {
        "latest_report": "iam-audit-reports/stale/2026-05-25_06-00-00/full-report.json",
        "latest_summary": "iam-audit-reports/stale/2026-05-25_06-00-00/summary.json",
        "generated_at": "2026-05-25T06:00:00.250000+00:00",
    }

"""Tests for ingesting only manifest-verified files. All files, including the forged ones, are synthetic."""

import gzip
import hashlib
import json
from collections import Counter

import pytest

from grantscope import cli
from grantscope.operators.deliveries import (
    ACTIVITY_FEED,
    UNREGISTERED_PREFIX,
    NOT_AS_LISTED,
    NOT_LISTED,
)
from grantscope.queries import logs, sql
from grantscope.sources.file_trees import FileTree
from grantscope.sources.tables import Tables
from grantscope.streaming.central_store import CentralStore, ingest_activity_log
from tests.builders import (
    HOME,
    account,
    ago,
    config_item,
    deliver,
    make_dataframe,
    collect_sorted_rows,
)
from tests.compare import assert_same_rows, run_duckdb_query
from tests.test_deliveries import put, uses


def make_log_path(name, feed="CloudTrail"):
    return f"AWSLogs/{HOME}/{feed}/north-1/2026/05/01/{name}"


def entries(file_contents, feed="CloudTrail"):
    digests = {
        name: hashlib.sha256(text.encode()).hexdigest().upper()
        for name, text in file_contents.items()
    }
    return [
        {"file_path": make_log_path(name, feed), "sha256": digest}
        for name, digest in digests.items()
    ]


class LandingZone:
    """Test helper that writes log files to a directory tree or a table and ingests them."""

    def __init__(self, spark, folder, kind):
        self.spark = spark
        self.folder = folder
        self.is_tree = kind == "tree"

    def deliver(self, file_contents, second=0):
        if self.is_tree:
            for name, text in file_contents.items():
                content = (
                    gzip.compress(text.encode())
                    if name.endswith(".gz")
                    else text.encode()
                )
                put(self.folder, "CloudTrail", name, content, second)
        else:
            rows = [
                {"file_path": make_log_path(name), "file_text": text}
                for name, text in file_contents.items()
            ]
            deliver(
                self.folder,
                "log_files",
                [{**row, "delivered_at": ago(seconds=-second)} for row in rows],
            )

    def follow(self, manifest_files, registered=True):
        """Run ingestion and return the loaded (event ID, service) and quarantined (file name, reason) pairs."""
        spark = self.spark
        store_path = f"{self.folder}/log"
        accounts_df = make_dataframe(spark, "accounts", [account()] * registered)
        manifest_df = (
            None
            if manifest_files is None
            else make_dataframe(spark, "log_manifest", entries(manifest_files) * 2)
        )
        tree = FileTree(f"{self.folder}/tree", part_bytes=100)
        source = (
            tree
            if self.is_tree
            else Tables(spark, str(self.folder)).stream("log_files")
        )
        events_df = ingest_activity_log(source, accounts_df, store_path, manifest_df)
        self.store = CentralStore(store_path, ACTIVITY_FEED, accounts_df)
        quarantined_df = self.store.quarantined().selectExpr(
            "substring_index(file_path, '/', -1)", "reason"
        )
        return collect_sorted_rows(
            events_df, "event_id", "service_namespace"
        ), collect_sorted_rows(quarantined_df)


@pytest.mark.parametrize("kind", ["tree", "table"])
def test_late_manifest_entry_loads_file_but_altered_entry_does_not_load_forgery(
    spark, tmp_path, kind
):
    landing = LandingZone(spark, tmp_path, kind)
    authentic = {
        "a": uses("s3", {1: 5}),
        "late": uses("ec2", {2: 5, 3: 5}),
        "edited": uses("sqs", {4: 5}),
    }
    # The "planted" file spoofs the earliest delivery of event 1.
    forged = {"edited": uses("kms", {4: 5, 5: 5}), "planted": uses("kms", {1: 5, 6: 5})}
    landing.deliver(forged)
    landing.deliver({name: authentic[name] for name in ("a", "late")}, second=9)
    expected_quarantined = [
        ("edited", NOT_AS_LISTED),
        ("late", NOT_LISTED),
        ("planted", NOT_LISTED),
    ]
    assert landing.follow({name: authentic[name] for name in ("a", "edited")}) == (
        [(1, "s3")],
        expected_quarantined,
    )

    for _ in range(2):
        result = landing.follow({"late": authentic["late"], "edited": forged["edited"]})
        assert result == (
            [(1, "s3"), (2, "ec2"), (3, "ec2")],
            expected_quarantined[::2],
        )
        assert landing.store.last_load() == 2


def test_gzip_file_matches_manifest_with_or_without_suffix_and_restored_file_is_loaded(
    spark, tmp_path
):
    landing = LandingZone(spark, tmp_path, "tree")
    manifest_files = {
        name: uses("s3", {event_id: 5})
        for event_id, name in enumerate(["a", "b.gz", "b", "c"])
    }
    forged = uses("kms", {9: 5})
    landing.deliver(
        {
            "a.gz": manifest_files["a"],
            "a": forged,
            "b.gz": manifest_files["b.gz"],
            "c.gz": forged,
        }
    )
    assert landing.follow(manifest_files) == (
        [(0, "s3"), (1, "s3")],
        [("a", NOT_AS_LISTED), ("c.gz", NOT_AS_LISTED)],
    )
    landing.deliver({"c.gz": manifest_files["c"]}, second=1)
    assert landing.follow({}) == (
        [(0, "s3"), (1, "s3"), (3, "s3")],
        [("a", NOT_AS_LISTED)],
    )
    with pytest.raises(ValueError, match="begun with verifying"):
        landing.follow(None)


def test_streamed_file_is_loaded_once_its_account_is_registered(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, "table")
    landing.deliver({"a": uses("s3", {1: 5}), "torn": "{}"})
    assert landing.follow(None, registered=False) == (
        [],
        [("a", UNREGISTERED_PREFIX), ("torn", UNREGISTERED_PREFIX)],
    )
    assert landing.follow(None) == ([(1, "s3")], [("torn", "no Records list")])
    with pytest.raises(ValueError, match="begun without verifying"):
        landing.follow({})


def test_forged_config_item_cannot_make_account_compliant(spark, tmp_path):
    def make_config_json(days_ago, mfa_enabled):
        item = config_item("AccountSecurity", HOME, {"root_mfa_enabled": mfa_enabled})
        return json.dumps(
            {
                "configurationItems": [
                    {**item, "captured_at": ago(days=days_ago).isoformat()}
                ]
            }
        )

    file_contents = {
        "true.json": make_config_json(5, False),
        "planted.json": make_config_json(4, True),
    }
    for name, text in file_contents.items():
        put(tmp_path, "Config", name, text.encode())
    tables = {
        "accounts": [account()],
        "log_manifest": entries({"true.json": file_contents["true.json"]}, "Config"),
    }
    for name in (*tables, "role_pages", "user_pages", "config_items"):
        deliver(tmp_path, name, tables.get(name, []))
    path_args = [
        f"--input={tmp_path}",
        f"--output={tmp_path}/out",
        f"--log-tree={tmp_path}/tree",
    ]
    cli.main(
        [
            "conformance-deliveries",
            *path_args,
            "--verified-only",
            "--as-of=2026-06-01T06:00Z",
        ]
    )
    verdicts_df = spark.read.parquet(f"{tmp_path}/out/verdicts").where(
        "rule_name = 'root-account-mfa-enabled'"
    )
    assert collect_sorted_rows(verdicts_df, "verdict") == [("NON_COMPLIANT",)]


def test_verified_audit_matches_audit_with_unverified_files_excluded(
    spark, awkward_rows, awkward_folder, tmp_path
):
    verified_paths = set(
        run_duckdb_query(awkward_folder, sql.statement("verified_files"))[
            "file_path"
        ].to_pylist()
    )
    verified_files = [
        file
        for file in awkward_rows["log_files"]
        if file["file_path"] in verified_paths
    ]
    for name, rows in {**awkward_rows, "log_files": verified_files}.items():
        deliver(tmp_path, name, rows)
    summary_df = logs.verified_log_audit(spark, awkward_folder)
    expected = run_duckdb_query(tmp_path, sql.statement("delivered_log_audit"))
    assert_same_rows(summary_df.drop("withheld_files").toArrow(), expected)

    all_paths = {file["file_path"] for file in awkward_rows["log_files"]}
    unverified_counts = Counter(
        tuple(path.split("/")[:3]) for path in all_paths - verified_paths
    )
    withheld_counts = dict(
        collect_sorted_rows(summary_df, "account_id", "withheld_files")
    )
    assert withheld_counts == {
        account_id: unverified_counts["AWSLogs", account_id, "CloudTrail"]
        for account_id in withheld_counts
    }
    assert any(withheld_counts.values())

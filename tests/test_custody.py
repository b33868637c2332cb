"""Log file integrity monitoring across multiple runs. All files and tampering scenarios are synthetic."""

import gzip
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from grantscope import cli
from grantscope.functions.times import timestamp_literal
from grantscope.operators.custody import with_cached_digests
from grantscope.plans.log_store import log_file_incidents, watch_log_files
from grantscope.sources.file_trees import FileTree
from tests.builders import ago, deliver, make_estate, collect_sorted_rows


def entries(file_texts):
    return [
        {"file_path": path, "sha256": hashlib.sha256(text.encode()).hexdigest().upper()}
        for path, text in file_texts
    ]


def put(path, text):
    """Write a file with a fixed modification time to simulate tampering that preserves timestamps."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        gzip.compress(text.encode()) if path.suffix == ".gz" else text.encode()
    )
    os.utime(path, (0, 0))


def test_classifies_each_change_type_after_sealing(spark, tmp_path):
    def run_watch(days_ago, files, manifest_texts):
        log_files = [
            {"file_path": path, "file_text": text} for path, text in files.items()
        ]
        estate = make_estate(
            spark,
            ago(days=days_ago),
            log_files=log_files,
            log_manifest=entries(manifest_texts.items()) * 2,
        )
        return collect_sorted_rows(
            watch_log_files(estate, str(tmp_path)), "file_path", "sealed_at", "custody"
        )

    original_files = dict.fromkeys("abcdefghi", "true")
    # File i is tampered with before the first run, and its manifest entry only afterwards.
    run_watch(7, {**original_files, "i": "forged"}, original_files)
    files = {
        **dict.fromkeys("abc", "true"),
        **dict.fromkeys("dei", "forged"),
        "h": None,
        "new": "",
        "stray": "",
    }
    manifest_texts = {
        **dict.fromkeys("aegh", "true"),
        **dict.fromkeys("bdi", "forged"),
        "new": "",
    }
    expected_states = "INTACT ENTRY_CHANGED ENTRY_CHANGED REWRITTEN ALTERED ERASED LOST LOST REWRITTEN".split()
    expected = [
        *(
            (path, ago(days=7), state)
            for path, state in zip(original_files, expected_states)
        ),
        ("new", ago(days=0), "INTACT"),
    ]
    # A rerun must not reseal the rewritten files, even though they match the manifest.
    for _ in range(2):
        assert run_watch(0, files, manifest_texts) == expected


def test_expiry_neither_creates_nor_hides_incidents(spark, tmp_path):
    def run_watch(days_ago, files, manifest_ages):
        log_files = [
            {"file_path": path, "file_text": text} for path, text in files.items()
        ]
        manifest = [
            {**entries([(path, "true")])[0], "listed_at": ago(days=age)}
            for path, age in manifest_ages.items()
        ]
        estate = make_estate(
            spark, ago(days=days_ago), log_files=log_files, log_manifest=manifest
        )
        custody = dict(
            collect_sorted_rows(
                watch_log_files(estate, str(tmp_path), retention_days=30),
                "file_path",
                "custody",
            )
        )
        return custody, collect_sorted_rows(log_file_incidents(estate, str(tmp_path)))

    ages = {
        "aged": 30,
        "taken": 30,
        "young": 29.999,
        "backdated": 8,
        "restored": 8,
        "lasting": 40,
        "worse": 8,
    }
    files = {
        **dict.fromkeys(ages.keys() - {"taken"}, "true"),
        **dict.fromkeys(["restored", "lasting", "worse"], "x"),
    }
    run_watch(7, files, ages)
    first_run = ago(days=7)
    second_run = ago(days=0)
    tampered_digest = hashlib.sha256(b"x").hexdigest()
    for _ in range(2):
        custody, incidents = run_watch(
            0, {"restored": "true", "lasting": "y"}, {**ages, "backdated": 99}
        )
        assert [path for path in custody if custody[path] == "EXPIRED"] == [
            "aged",
            "taken",
        ]
        assert incidents == [
            ("backdated", "LOST", None, second_run, None, None),
            ("lasting", "ALTERED", tampered_digest, first_run, None, None),
            ("restored", "ALTERED", tampered_digest, first_run, second_run, "INTACT"),
            ("taken", "LOST", None, first_run, second_run, "EXPIRED"),
            ("worse", "ALTERED", tampered_digest, first_run, second_run, "LOST"),
            ("worse", "LOST", None, second_run, None, None),
            ("young", "LOST", None, second_run, None, None),
        ]


def test_detects_change_with_same_size_and_mtime_within_recheck_period(spark, tmp_path):
    def run_watch(days_ago, recheck_days):
        estate = make_estate(
            spark,
            ago(days=days_ago),
            log_manifest=entries([("a", "true"), ("b", "true")]),
        )
        custody_df = watch_log_files(
            estate, f"{tmp_path}/out", FileTree(f"{tmp_path}/tree"), recheck_days
        )
        digests_df = spark.read.parquet(f"{tmp_path}/out/log_file_digests")
        newly_hashed_df = digests_df.where(
            F.col("hashed_at") == timestamp_literal(ago(days=days_ago))
        )
        return dict(collect_sorted_rows(custody_df, "file_path", "custody")), [
            path for (path,) in collect_sorted_rows(newly_hashed_df, "path")
        ]

    intact = {"a": "INTACT", "b": "INTACT"}
    altered = {"a": "ALTERED", "b": "INTACT"}
    long_recheck_days = 100_000
    put(tmp_path / "tree/a", "true")
    put(tmp_path / "tree/b.gz", "true")
    assert run_watch(21, long_recheck_days) == (intact, ["a", "b.gz"])
    put(tmp_path / "tree/a", "fake")
    assert run_watch(14, long_recheck_days) == (intact, [])
    assert run_watch(7, 14) == (altered, ["a", "b.gz"])
    # A suspect file is rehashed on every run, so its restoration is detected immediately.
    put(tmp_path / "tree/a", "true")
    assert run_watch(0, long_recheck_days) == (intact, ["a"])


def test_scoped_run_ignores_files_outside_glob_and_detects_uncompressed_duplicate(
    spark, tmp_path
):
    def run_watch(run_date, *options):
        path_args = [
            f"--input={tmp_path}",
            f"--output={tmp_path}/out",
            f"--log-tree={tmp_path}/tree",
        ]
        cli.main(["watch-logs", *path_args, f"--as-of={run_date}T00:00Z", *options])
        custody_df = spark.read.parquet(
            f"{tmp_path}/out/log_file_custody/run={run_date}_00-00-00"
        )
        return dict(collect_sorted_rows(custody_df, "file_path", "custody"))

    deliver(tmp_path, "log_manifest", entries([("x/a", "true"), ("y/b", "true")]))
    put(tmp_path / "tree/x/a.gz", "true")
    put(tmp_path / "tree/y/b", "true")
    assert run_watch("2026-05-01") == {"x/a": "INTACT", "y/b": "INTACT"}
    put(tmp_path / "tree/x/a", "forged")
    assert run_watch("2026-05-02", "--within=x", "--recheck-days=0") == {
        "x/a": "ALTERED",
        "x/a.gz": "INTACT",
    }
    assert run_watch("2026-05-02", "--within=y", "--retention-days=365") == {
        "y/b": "INTACT"
    }
    incidents_df = log_file_incidents(make_estate(spark), f"{tmp_path}/out")
    assert collect_sorted_rows(incidents_df, "file_path", "custody", "closed_at") == [
        ("x/a", "ALTERED", None)
    ]


@pytest.mark.parametrize(
    ("age", "recheck_days", "share"),
    [(0, 28, 1), (7, 28, 0.75), (28, 28, 0), (1, 0, 0)],
)
def test_cached_digests_expire_evenly_within_recheck_period(
    spark, age, recheck_days, share
):
    listing_df = spark.range(4000).selectExpr(
        "string(id) AS path", "id AS size", "timestamp_micros(id) AS modified_at"
    )
    previous_df = listing_df.withColumns(
        {"file_sha256": F.lit("digest"), "hashed_at": timestamp_literal(ago(days=age))}
    )
    cache_hits_df = with_cached_digests(
        listing_df, previous_df, ago(days=0), recheck_days
    ).where("file_sha256 IS NOT NULL")
    assert cache_hits_df.count() == pytest.approx(4000 * share, rel=0.04)

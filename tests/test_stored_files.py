"""Tests for streaming reads of log files of any size or condition. All corrupt and oversized files are synthetic."""

import gzip
import hashlib
import json
import tracemalloc
from functools import partial

import pytest
from pyarrow import fs

from grantscope.functions.json_values import NOT_AN_OBJECT
from grantscope.operators.deliveries import FEEDS, parse_deliveries
from grantscope.session import preferring
from grantscope.sources import stored_files
from grantscope.sources.file_trees import hash_log_files, read_log_files
from grantscope.sources.stored_files import DAMAGED, GONE, digest_of, opened, parts_of
from tests.builders import HOME, ago, make_dataframe, collect_sorted_rows


def sha256(content):
    return hashlib.sha256(content).hexdigest()


def make_file_opener(path, content):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    return partial(opened, fs.LocalFileSystem(), str(path))


@pytest.mark.parametrize("part_bytes", [1, 40, 1000])
def test_parts_contain_each_element_of_last_records_array_exactly_once(
    tmp_path, part_bytes
):
    elements = [
        {"n": index, "text": 'é😀"],' * (index % 7)} for index in range(200)
    ] + [None, [1], "x"]
    array_json = json.dumps(elements, indent=1, ensure_ascii=False)
    content = f'{{"Records": [0], "other": [1, 2], "Records": {array_json}, "end": {{}}}}\n'.encode()
    compressed = gzip.compress(content[:100]) + gzip.compress(content[100:])
    parts = list(
        parts_of(make_file_opener(tmp_path / "a.gz", compressed), "Records", part_bytes)
    )
    parsed_parts = [
        (part["first_position"], json.loads(part["content"])["Records"])
        for part in parts
    ]
    assert [
        entry
        for offset, records in parsed_parts
        for entry in enumerate(records, offset)
    ] == list(enumerate(elements))
    assert len(parts) > 5 and {part["file_sha256"] for part in parts} == {
        sha256(content)
    }


@pytest.mark.parametrize("ending", [b"", b"}x", b"}\xe2", b",}"])
def test_large_file_with_malformed_ending_yields_no_records(tmp_path, ending):
    content = b'{"Records": [1, 2, 3, 4, 5, 6]' + ending
    [row] = parts_of(make_file_opener(tmp_path / "a", content), "Records", 4)
    assert (row["fault"], row["content"], row["file_sha256"]) == (
        NOT_AN_OBJECT,
        None,
        sha256(content),
    )


@pytest.mark.parametrize("part_bytes", [4, 1000])
def test_corrupt_and_missing_files_yield_fault_rows_but_connection_errors_propagate(
    tmp_path, part_bytes
):
    def raise_connection_error():
        raise ConnectionError("the store is down")

    compressed = gzip.compress(b'{"Records": [1, 2, 3]}')
    for read in (
        digest_of,
        partial(parts_of, list_key="Records", part_bytes=part_bytes),
    ):
        for corrupt_content in (
            compressed[:-3],
            compressed[:-8] + bytes(8),
            compressed[:10] + b"\xff" * 20,
            compressed + b"more",
            b"plain",
        ):
            assert [
                row["fault"]
                for row in read(make_file_opener(tmp_path / "a.gz", corrupt_content))
            ] == [DAMAGED]
        assert [
            row["fault"]
            for row in read(partial(opened, fs.LocalFileSystem(), f"{tmp_path}/none"))
        ] == [GONE]
        with pytest.raises(ConnectionError):
            list(read(raise_connection_error))


def test_raises_when_file_changes_after_hashing(tmp_path):
    original = b'{"Records": [1, 2, 3]}'
    tampered = b'{"Records": [1, 2, 4]}'
    content_per_read = iter([original, original, tampered])
    with pytest.raises(OSError, match="changed"):
        list(
            parts_of(
                lambda: make_file_opener(tmp_path / "a", next(content_per_read))(),
                "Records",
                4,
            )
        )


@pytest.mark.parametrize(
    ("opening", "fault"),
    [(b'{"Records": [""', None), (b'{"Records": ["', NOT_AN_OBJECT)],
)
def test_decompression_bomb_is_read_with_bounded_memory(
    tmp_path, monkeypatch, opening, fault
):
    monkeypatch.setattr(stored_files, "MAX_ELEMENT_CHARACTERS", 2**20)
    chunks = [opening, *[b" " * 2**20] * 200, b',""]}']
    expected_hash = hashlib.sha256()
    compressed_chunks = {chunk: gzip.compress(chunk) for chunk in set(chunks)}
    for chunk in chunks:
        expected_hash.update(chunk)
    opener = make_file_opener(
        tmp_path / "a.gz", b"".join(map(compressed_chunks.get, chunks))
    )
    tracemalloc.start()
    try:
        [part], [digest] = parts_of(opener, "Records", 2**20), digest_of(opener)
        assert tracemalloc.get_traced_memory()[1] < 20 * 2**20
    finally:
        tracemalloc.stop()
    assert (part["fault"], part["file_sha256"], digest["file_sha256"]) == (
        fault,
        *[expected_hash.hexdigest()] * 2,
    )


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.table)
def test_split_files_yield_same_records_and_rejections_as_table(
    spark, awkward_rows, tmp_path, feed
):
    accounts_df = make_dataframe(spark, "accounts", awkward_rows["accounts"])
    prefix = f"AWSLogs/{awkward_rows['accounts'][0]['account_id']}/{feed.folder}"
    key = json.dumps(feed.list_key)
    layouts = [
        f"{{{key}: [1], {key}: 5}}",
        f"{{{key}: []}}",
        '{"x": [1]}',
        f"{{{key}: [1, null, {{}}]}}",
        "[]",
        "",
    ]
    files = [
        *(
            {**file, "file_text": file["file_text"] or ""}
            for file in awkward_rows["log_files"]
        ),
        *(
            {"file_path": f"{prefix}/layout-{index}", "file_text": text.ljust(99)}
            for index, text in enumerate(layouts)
        ),
    ]
    files = [
        {**file, "file_path": f"{file['file_path']}.log", "delivered_at": ago(days=1)}
        for file in files
    ]
    files = [file for file in files if "//" not in f"/{file['file_path']}"]
    for file in files:
        make_file_opener(tmp_path / file["file_path"], file["file_text"].encode())

    def collect_parsed_rows(files_df):
        return collect_sorted_rows(
            parse_deliveries(files_df, accounts_df, feed).drop("delivered_at")
        )

    assert collect_parsed_rows(
        read_log_files(spark, str(tmp_path), feed=feed, part_bytes=50)
    ) == collect_parsed_rows(make_dataframe(spark, "log_files", files))


def test_large_file_parts_are_distributed_across_partitions(spark, tmp_path):
    make_file_opener(
        tmp_path / f"AWSLogs/{HOME}/CloudTrail/a",
        json.dumps({"Records": list(range(5000))}).encode(),
    )
    with preferring(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_ids = (
            read_log_files(spark, str(tmp_path), part_bytes=200)
            .selectExpr("spark_partition_id()")
            .collect()
        )
    assert len(set(partition_ids)) > 4


def test_file_deleted_after_listing_is_ignored(spark, tmp_path):
    for name in ("a", "b"):
        make_file_opener(tmp_path / name, b"\xff not text")
    hashes_df = hash_log_files(spark, str(tmp_path))
    files_df = read_log_files(spark, str(tmp_path))
    (tmp_path / "b").unlink()
    assert (
        collect_sorted_rows(hashes_df)
        == collect_sorted_rows(files_df, "stored_path", "file_sha256")
        == [("a", sha256(b"\xff not text"))]
    )

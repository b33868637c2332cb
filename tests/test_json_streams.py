"""Streaming JSON parsing of reports. The malformed documents are synthetic."""

import io
import json
import random
import tracemalloc

import pytest

from grantscope import cli
from grantscope.operators import archive
from grantscope.sources import json_streams
from grantscope.sources.file_trees import read_report_entities
from grantscope.sources.json_streams import iter_json_pieces
from tests.builders import HOME, make_dataframe, report_object, collect_sorted_rows

METADATA = json.dumps({"account_id": HOME, "generated_at": "2026-05-01T00:00Z"})
ENTITY = json.dumps(
    {
        "entity_arn": 'é"]}',
        "unused_services": [{"service_namespace": "s3", "days_since_access": 91}],
    }
)


def reassembled(text):
    """Rebuild the ``head`` and ``items`` members from the streaming parser's output, or return None if parsing fails."""
    *pieces, status = iter_json_pieces(io.StringIO(text), ["head"], ["items"])
    effective_member_numbers = {
        piece["member_no"] for piece in pieces if "text" not in piece
    }
    value_pieces = [
        piece
        for piece in pieces
        if "text" in piece and piece["member_no"] in effective_member_numbers
    ]
    values = [
        [json.loads(piece["text"]) for piece in value_pieces if piece["member"] == name]
        for name in ("head", "items")
    ]
    return None if status["reason"] else values


def parsed_whole(text):
    try:
        document = json.loads(text, parse_constant=int)
    except ValueError:
        return None
    if not isinstance(document, dict):
        return None
    items = document.get("items")
    return [
        [document["head"]] if "head" in document else [],
        items if isinstance(items, list) else [],
    ]


@pytest.mark.parametrize("chunk", [1, 5, 1000])
def test_streaming_parser_matches_json_loads_on_malformed_input(monkeypatch, chunk):
    monkeypatch.setattr(json_streams, "_CHUNK_CHARACTERS", chunk)
    valid_json = ' {"items": [0], "head": {"a": [1e-5]}, "x": [[], "]"], "items": [-12.5e10, true, "\\u00e9\\"", {}]}\n'
    rng = random.Random(1)
    texts = [valid_json[:length] for length in range(len(valid_json) + 1)]
    for _ in range(3000):
        offset = rng.randrange(len(valid_json) + 1)
        token = rng.choice([*'{}[]",:\\ 0e', "", "NaN", "null"])
        texts.append(
            valid_json[:offset] + token + valid_json[offset + rng.randrange(3) :]
        )
    assert [*map(reassembled, texts)] == [*map(parsed_whole, texts)]


@pytest.mark.parametrize("first", [ENTITY, '{"entity_arn": oops}'])
def test_memory_usage_is_bounded_for_large_reports(tmp_path, first):
    file = tmp_path / "report.json"
    file.write_text('{"items": [' + first + f', "{"x" * 1000}"' * 40_000 + "]}")
    tracemalloc.start()
    with file.open() as stream:
        count = sum(
            "text" in piece for piece in iter_json_pieces(stream, [], ["items"])
        )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert count == (40_001 if first == ENTITY else 0)
    assert peak_bytes < file.stat().st_size / 5


def test_reports_from_file_tree_match_reports_from_table(spark, tmp_path):
    valid_report = f'{{"role_details": [{ENTITY}, null, 7], "user_details": [{ENTITY}], "report_metadata": {METADATA}}}'
    texts = {
        "whole": valid_report,
        "indented": json.dumps(json.loads(valid_report), indent=2, ensure_ascii=False),
        "repeated": valid_report[:-1] + ', "role_details": []}',
        "no entities": f'{{"report_metadata": {METADATA}}}',
        "no metadata": f'{{"role_details": [{ENTITY}]}}',
        "cut off": valid_report[:-1],
        "continued": valid_report + "{}",
        "empty": "",
    }
    objects = [
        report_object(f"iam-audit-reports/a/{name}/full-report.json", text)
        for name, text in texts.items()
    ]
    for row in objects:
        file = tmp_path / "tree" / row["bucket_name"] / row["object_key"]
        file.parent.mkdir(parents=True)
        file.write_text(row["object_text"], "utf-8")
    tree_reports = read_report_entities(spark, f"{tmp_path}/tree")
    table_reports = archive.parse_full_reports(
        make_dataframe(spark, "report_objects", objects)
    )
    assert (
        len(details := collect_sorted_rows(archive.service_details(tree_reports))) == 5
    )
    assert details == collect_sorted_rows(archive.service_details(table_reports))
    assert collect_sorted_rows(
        archive.rejected_reports(tree_reports)
    ) == collect_sorted_rows(archive.rejected_reports(table_reports))

    cli.main(
        [
            "verify-reports",
            f"--input={tmp_path}",
            f"--output={tmp_path}/out",
            f"--report-tree={tmp_path}/tree",
        ]
    )
    checks_df = spark.read.parquet(f"{tmp_path}/out/report_checks")
    assert collect_sorted_rows(
        checks_df, "total_roles_audited", "total_users_audited"
    ) == [(0, 0), (0, 1), (3, 1), (3, 1)]

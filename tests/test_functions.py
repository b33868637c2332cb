"""Column expressions on malformed and edge-case input. The malformed strings are synthetic."""

from datetime import datetime, timezone

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from grantscope.functions import json_values as js
from grantscope.functions import times, wildcards
from grantscope.functions.arns import principal_account


def evaluate(spark, expression, cases):
    """Map each case, a single argument or a tuple of arguments, to the expression's result."""
    rows = [
        dict(zip("ab", case if isinstance(case, tuple) else (case,))) for case in cases
    ]
    input_df = spark.createDataFrame(pa.Table.from_pylist(rows))
    values = input_df.select(
        expression(*map(F.col, input_df.columns)).alias("value")
    ).toArrow()["value"]
    return dict(zip(cases, values.to_pylist()))


def test_parse_object_accepts_only_one_complete_object(spark):
    expected = {
        **dict.fromkeys(["{}", ' {"a": [1]}\n'], True),
        **dict.fromkeys([None, "", "null", "[{}]", '{"a":', "{'a': 1}"], False),
        **dict.fromkeys(["{}{}", "{} x", "{},1", "{}]", "{},1] x"], False),
    }
    assert (
        evaluate(spark, lambda text: js.parse_object(text).isNotNull(), expected)
        == expected
    )


def test_type_mismatch_returns_null(spark):
    def extract_typed_values(text):
        value = F.parse_json(text)
        return F.concat_ws(
            "|", js.text_at(value), js.integer_at(value) * 2, ~js.boolean_at(value)
        )

    expected = {
        '"1"': "1",
        "1": "2",
        '"true"': "true",
        "true": "false",
        "1.5": "",
        "null": "",
        "[1]": "",
        "1" * 30: "",
    }
    assert evaluate(spark, extract_typed_values, expected) == expected


def test_json_equals_uses_semantic_equality(spark):
    long_text = '"' + 'a\\"' * 50_000
    expected = {
        ('{"a": 1e2, "b": "\\u00e9"}', '{"b":"é","a":100.00}'): True,
        ("[0.0000001]", "[1E-7]"): True,
        ("[1, 2]", "[2, 1]"): False,
        ('"100.0"', '"100"'): False,
        ('{"a": null}', "{}"): False,
        ("9007199254740993", "9007199254740992"): False,
        (long_text + 'x"', long_text + 'y"'): False,
    }

    def compare_json(*texts):
        return js.json_equals(*(F.to_json(F.parse_json(text)) for text in texts))

    assert evaluate(spark, compare_json, expected) == expected


def test_iso_timestamps_round_trip_regardless_of_session_time_zone(spark):
    dst_gap_timestamp = datetime(2026, 3, 8, 2, 30, tzinfo=timezone.utc)
    timestamps = [
        dst_gap_timestamp,
        datetime(1969, 12, 31, 23, 59, 59, 120, tzinfo=timezone.utc),
        None,
    ]
    assert evaluate(spark, times.iso_text, timestamps) == {
        ts: ts and ts.isoformat() for ts in timestamps
    }
    round_tripped = evaluate(
        spark, lambda ts: times.parse_iso(times.iso_text(ts)), timestamps
    )
    assert list(round_tripped.values()) == timestamps


def test_parse_iso_accepts_omitted_seconds_and_decimal_comma(spark):
    midnight = datetime(2026, 5, 1, tzinfo=timezone.utc)
    iso_variants = [
        "2026-05-01T00:00Z",
        "2026-05-01T02:30+02:30",
        "2026-05-01T00Z",
        "20260501T010000+01",
    ]
    expected = {
        **dict.fromkeys(iso_variants, midnight),
        "2026-05-01T00:00:00,25Z": midnight.replace(microsecond=250_000),
        **dict.fromkeys(
            ["2026-05-01T00:00", "2026-05-01T00:00:Z", "2026-05-01T00:60Z"]
        ),
    }
    assert evaluate(spark, times.parse_iso, expected) == expected


def test_rejects_naive_and_malformed_timestamps(spark):
    texts = [
        "2026-01-01T00:00:00",
        "2026-01-01",
        "2026-02-30T00:00:00Z",
        "2026-01-01T00:00:00Z\n",
        "now",
        "",
    ]
    assert set(evaluate(spark, times.parse_iso, texts).values()) == {None}
    with pytest.raises(ValueError, match="needs a time zone"):
        times.format_run_stamp(datetime(2026, 1, 1))


def test_principal_account(spark):
    expected = {
        **dict.fromkeys(
            ["012345678901", "arn:demo:iam::012345678901:root", "a:b:c:d:012345678901"],
            "012345678901",
        ),
        **dict.fromkeys(
            ["*", "0123456789012", "012345678901\n", "arn:demo:s3:::012345678901", None]
        ),
    }
    assert evaluate(spark, principal_account, expected) == expected


def test_wildcard_coverage_is_conservative(spark):
    expected = {
        **dict.fromkeys(
            [
                ("*", "s3:*"),
                ("s3:get*", "s3:getobj*"),
                ("s3:g?t", "s3:get"),
                ("a\\_%", "a\\_%"),
            ],
            True,
        ),
        **dict.fromkeys(
            [
                ("s3:get*", "s3:*"),
                ("s3:?", "s3:*"),
                ("a_b", "axb"),
                ("a%", "ab"),
                ("a.b", "axb"),
            ],
            False,
        ),
    }
    assert evaluate(spark, wildcards.covers, expected) == expected

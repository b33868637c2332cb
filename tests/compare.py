"""Helpers for comparing Spark and DuckDB results as multisets of rows."""

import json
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa


def run_duckdb_query(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return conn.sql(query).to_arrow_table()


def _normalize_value(column: str, value):
    if isinstance(value, dict):
        return tuple(
            (name, _normalize_value(name, field))
            for name, field in sorted(value.items())
        )
    if isinstance(value, list):
        return tuple(_normalize_value(column, element) for element in value)
    if isinstance(value, float):
        return np.float32(value)
    if isinstance(value, str) and column.endswith("_json"):
        return json.dumps(
            json.loads(value, parse_int=float), sort_keys=column != "summary_json"
        )
    return value


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert sorted(actual.column_names) == sorted(expected.column_names)
    actual_counts, expected_counts = (
        Counter(_normalize_value("", row) for row in table.to_pylist())
        for table in (actual, expected)
    )
    unexpected = sorted(actual_counts - expected_counts, key=str)
    missing = sorted(expected_counts - actual_counts, key=str)
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} unexpected rows: {unexpected[:2]}\n{len(missing)} missing rows: {missing[:2]}"

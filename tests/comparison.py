"""Helpers for collecting Spark results and comparing them with a DuckDB query over the same files."""

from __future__ import annotations

import math
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run ``sql`` in DuckDB with each ``<table>.parquet`` in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (default: all) as sorted tuples, with timestamps in UTC regardless of the local time zone."""
    table = _normalize_types(df.selectExpr(*columns) if columns else df)
    return [tuple(row.values()) for row in _to_sorted_records(table)]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding differences."""
    actual = _normalize_types(actual)
    expected = _normalize_types(expected)
    assert actual.column_names == expected.column_names
    for actual_item, expected_item in zip(actual.schema, expected.schema, strict=True):
        assert (
            pa.types.is_nested(actual_item.type)
            or actual_item.type == expected_item.type
        ), f"{actual_item} should be {expected_item}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_item, expected_item in zip(
        _to_sorted_records(actual), _to_sorted_records(expected), strict=True
    ):
        mismatches = {
            name: (value, expected_item[name])
            for name, value in actual_item.items()
            if not _is_close(value, expected_item[name])
        }
        assert not mismatches, f"{mismatches} in {actual_item}"


def _normalize_types(table: DataFrame | pa.Table) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    tz_naive_fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(tz_naive_fields))


def _to_sorted_records(table: pa.Table) -> list[dict[str, Any]]:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return (
        table.sort_by([(field.name, "ascending") for field in sort_fields])
        if scalar_fields
        else table
    ).to_pylist()


def _is_close(left: Any, right: Any) -> bool:
    if left == right:
        return True
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and _is_close(
            list(left.values()), list(right.values())
        )
    return False

"""Helpers for comparing a Spark job's output with a reference SQL query over the same tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql).arrow())


def _type_name(data_type: pa.DataType) -> str:
    return (
        f"list of {_type_name(data_type.value_type)}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point rounding differences can't change the order."""
    float_mask = [
        isinstance(v, float)
        or isinstance(v, list)
        and any(isinstance(x, float) for x in v)
        for v in row
    ]
    return tuple(
        repr(
            [
                value
                for value, is_float in zip(row, float_mask)
                if is_float == select_floats
            ]
        )
        for select_floats in (False, True)
    )


def is_close(actual, expected) -> bool:
    if isinstance(expected, float) and isinstance(actual, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(expected, (list, tuple)) and isinstance(actual, (list, tuple)):
        return len(actual) == len(expected) and all(map(is_close, actual, expected))
    return actual == expected


def assert_same_rows(actual, expected) -> None:
    """Assert that two DataFrames or lists of tuples contain the same rows, ignoring order."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result_df`` has the same column names, column types and rows as the SQL query's result."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    schemas = [
        [(field.name, _type_name(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    assert_same_rows(
        *(
            [tuple(row.values()) for row in table.to_pylist()]
            for table in (actual, expected)
        )
    )

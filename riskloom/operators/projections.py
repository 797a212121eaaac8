"""Rename, cast and select columns."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType, DecimalType, DoubleType, FloatType, StringType

from riskloom.functions.columns import quoted
from riskloom.functions.values import parse_value, round_half_even
from riskloom.operators.validation import parse_columns
from riskloom.schemas import BIGINT, SMALLINT, TableSpec


def lowercase_columns(rows: DataFrame) -> DataFrame:
    """Lowercase the column names, leaving values unchanged. Raise ``ValueError`` if any names would collide."""
    column_names = [name.lower() for name in rows.columns]
    if collisions := [
        name for name, count in Counter(column_names).items() if count > 1
    ]:
        raise ValueError(f"columns differ only in case: {collisions}")
    return rows.toDF(*column_names)


def cast_columns(rows: DataFrame, column_types: Mapping[str, DataType]) -> DataFrame:
    """Cast columns using the loaders' rules, preserving column order. Missing or invalid values become null."""
    passthrough_cols = [
        quoted(name) for name in rows.columns if name not in column_types
    ]
    text_df = rows.selectExpr(
        *passthrough_cols,
        *[f"string({name}) AS {name}" for name in map(quoted, column_types)],
    )
    return parse_columns(
        text_df, TableSpec("cast", column_types), passthrough_cols
    ).selectExpr(*map(quoted, rows.columns))


def cast_bigint(rows: DataFrame, *columns: str) -> DataFrame:
    """Cast to 64-bit integers. Fractional and out-of-range values become null instead of truncating or wrapping."""
    return cast_columns(rows, dict.fromkeys(columns, BIGINT))


def cast_smallint(rows: DataFrame, *columns: str) -> DataFrame:
    """Cast to 16-bit integers. Fractional and out-of-range values become null instead of truncating or wrapping."""
    return cast_columns(rows, dict.fromkeys(columns, SMALLINT))


def cast_decimal(
    rows: DataFrame, *columns: str, precision: int = 14, scale: int = 3
) -> DataFrame:
    """Cast to decimal, rounding half away from zero. Out-of-range values become null."""
    return cast_columns(rows, dict.fromkeys(columns, DecimalType(precision, scale)))


def cast_string(rows: DataFrame, *columns: str) -> DataFrame:
    """Cast to string. Missing values, including NaN, become null rather than literal strings."""
    return cast_columns(rows, dict.fromkeys(columns, StringType()))


def round_amount(rows: DataFrame, column: str, decimal_places: int = 2) -> DataFrame:
    """Round a numeric or string column half to even, as a double. Non-numeric values become null."""
    amount_sql = quoted(column)
    if isinstance(rows.schema[column].dataType, StringType):
        amount_sql = parse_value(amount_sql, DoubleType())
    return rows.withColumn(column, expr(round_half_even(amount_sql, decimal_places)))


def nan_as_null(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns, so that both count as missing."""
    float_cols = column_names_by_type(rows, FloatType, DoubleType)
    replacements = {
        name: expr(f"if(isnan({quoted(name)}), NULL, {quoted(name)})")
        for name in float_cols
    }
    return rows.withColumns(replacements) if float_cols else rows


def column_names_by_type(rows: DataFrame, *data_types: type[DataType]) -> list[str]:
    return [
        field.name for field in rows.schema if isinstance(field.dataType, data_types)
    ]


def select_by_type(rows: DataFrame, *data_types: type[DataType]) -> DataFrame:
    """Select the columns whose type is one of ``data_types``, such as ``StringType`` or ``NumericType``."""
    return rows.selectExpr(*map(quoted, column_names_by_type(rows, *data_types)))


def preview(rows: DataFrame, n: int = 5, order_by: Sequence[str] = ()) -> DataFrame:
    """Return up to ``n`` rows. The result is deterministic only if ``order_by`` is a unique key."""
    return (rows.orderBy(*order_by) if order_by else rows).limit(n)

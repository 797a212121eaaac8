"""Parse string rows into typed rows, with row-level or value-level validation.

Columns of the same type are processed as one array. This keeps query plans small for wide tables, and lets an
array of plain numbers be checked and cast as a whole. The input may have one column per field, or already be
packed as described by :func:`array_layout`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, NumericType

from riskloom.functions.columns import (
    group_columns_by_type,
    quoted,
    sql_array,
    sql_text,
    sql_string_array,
)
from riskloom.functions.values import (
    are_plain_numbers,
    is_missing,
    is_uncastable,
    parse_value,
)
from riskloom.operators.frames import evaluate_once
from riskloom.schemas import TEXT, TIMESTAMP, TableSpec

VALIDATION_COLUMNS = ["reason", "bad_columns"]

# Optional column holding the original row. Parsing keeps it on invalid rows to avoid rereading the source.
RAW_ROW = "_raw"


def array_layout(spec: TableSpec) -> dict[str, list[str]]:
    """Map each packed array column (one per data type) to the columns of ``spec`` it holds."""
    return {group.texts: group.names for group in _group_columns_by_type(spec)}


@dataclass(frozen=True)
class _TypeGroup:
    """SQL expression builder for the columns of one data type."""

    number: int
    data_type: DataType
    names: list[str]
    max_text_length: int | None

    @property
    def texts(self) -> str:
        return f"_text_{self.number}"

    @property
    def is_plain(self) -> str:
        return f"_plain_{self.number}"

    @property
    def values(self) -> str:
        return f"_typed_{self.number}"

    def parse(self) -> str:
        array_cast = f"try_cast({self.texts} AS ARRAY<{self.data_type.simpleString()}>)"
        elementwise_parse = f"transform({self.texts}, raw -> {parse_value('raw', self.data_type, self.max_text_length)})"
        return f"if({self.is_plain}, {array_cast}, {elementwise_parse})"

    def surely_fits(self) -> str:
        """Return a fast-path predicate that lets nearly all valid rows skip :meth:`unfit_values`."""
        if isinstance(self.data_type, NumericType):
            return self.is_plain
        indices = range(len(self.names))
        return " AND ".join(
            f"({self.values}[{i}] IS NOT NULL OR {self.texts}[{i}] IS NULL)"
            for i in indices
        )

    def unfit_values(self) -> str:
        is_invalid = is_uncastable("raw", self.data_type, self.max_text_length)
        error_struct = f"struct({sql_string_array(self.names)}[slot] AS column_name, raw AS raw_value)"
        errors = f"array_compact(transform({self.texts}, (raw, slot) -> if({is_invalid}, {error_struct}, NULL)))"
        return f"if({self.is_plain}, array(), {errors})"


def _group_columns_by_type(spec: TableSpec) -> list[_TypeGroup]:
    by_type = group_columns_by_type(spec.schema).items()
    return [
        _TypeGroup(i, data_type, columns, spec.max_text_length)
        for i, (data_type, columns) in enumerate(by_type)
    ]


def _parse(text_df: DataFrame, spec: TableSpec, keep: Sequence[str]) -> DataFrame:
    """Select the ``keep`` columns and each type group's raw strings, plain-number flag and parsed values."""
    groups = _group_columns_by_type(spec)
    input_columns = text_df.columns
    arrays = [
        (
            g.texts
            if g.texts in input_columns
            else f"{sql_array(map(quoted, g.names))} AS {g.texts}"
        )
        for g in groups
    ]
    flags = [
        f"{are_plain_numbers(g.texts, len(g.names), g.data_type)} AS {g.is_plain}"
        for g in groups
    ]
    values = [f"{g.parse()} AS {g.values}" for g in groups]
    return (
        text_df.selectExpr(*keep, *arrays)
        .selectExpr("*", *flags)
        .selectExpr("*", *values)
    )


def _raw_text_expr(spec: TableSpec, name: str) -> str:
    return next(
        f"{g.texts}[{g.names.index(name)}]"
        for g in _group_columns_by_type(spec)
        if name in g.names
    )


def _typed_column_exprs(spec: TableSpec) -> list[str]:
    value_exprs = {
        name: f"{g.values}[{i}]"
        for g in _group_columns_by_type(spec)
        for i, name in enumerate(g.names)
    }
    return [f"{value_exprs[name]} AS {quoted(name)}" for name in spec.columns]


def _invalid_values_expr(spec: TableSpec) -> str:
    all_valid = " AND ".join(
        group.surely_fits() for group in _group_columns_by_type(spec)
    )
    return f"if({all_valid}, array(), concat({', '.join(group.unfit_values() for group in _group_columns_by_type(spec))}))"


def _violation_exprs(spec: TableSpec) -> dict[str, str]:
    """Build expressions listing a row's missing required columns (``_absent``) and invalid columns (``_unfit``)."""
    missing_exprs = [
        f"if({is_missing(_raw_text_expr(spec, name))}, array({sql_text(name)}), array())"
        for name in spec.required
    ]
    return {
        "_absent": f"concat({', '.join([sql_string_array([]), *missing_exprs])})",
        "_unfit": f"{_invalid_values_expr(spec)}.column_name",
    }


def _validation_result_exprs(spec: TableSpec) -> list[str]:
    text_columns = spec.columns_of(TEXT)
    timestamp_columns = spec.columns_of(TIMESTAMP)
    reason = f"""
        CASE WHEN size(_absent) > 0 THEN 'missing_required'
             WHEN size(_unfit) = 0 THEN NULL
             WHEN size(array_except(_unfit, {sql_string_array(text_columns + timestamp_columns)})) > 0 THEN 'bad_number'
             WHEN arrays_overlap(_unfit, {sql_string_array(timestamp_columns)}) THEN 'bad_timestamp'
             ELSE 'too_long' END
    """
    bad_columns = (
        f"array_intersect({sql_string_array(spec.columns)}, _absent || _unfit)"
    )
    return [
        f"{reason} AS reason",
        f"if(size(_absent) + size(_unfit) > 0, {bad_columns}, NULL) AS bad_columns",
    ]


def parse_and_validate(
    text_df: DataFrame, spec: TableSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``keep`` columns, the typed columns of ``spec``, and each row's ``reason`` and ``bad_columns``.

    Missing and invalid values become null. ``reason`` is null for a valid row, and otherwise the first
    match among ``missing_required``, ``bad_number``, ``bad_timestamp`` and ``too_long``.
    ``bad_columns`` lists every failing column in schema order. :data:`RAW_ROW`, if present, is null for a valid row.
    """
    raw_columns = [RAW_ROW] if RAW_ROW in text_df.columns else []
    parsed_df = evaluate_once(
        _parse(text_df, spec, [*keep, *raw_columns]), _violation_exprs(spec)
    )
    raw_row_exprs = [
        f"if(size(_absent) + size(_unfit) > 0, {name}, NULL) AS {name}"
        for name in raw_columns
    ]
    return parsed_df.selectExpr(
        *keep,
        *_typed_column_exprs(spec),
        *_validation_result_exprs(spec),
        *raw_row_exprs,
    )


def with_raw_rows(text_df: DataFrame) -> DataFrame:
    """Add a :data:`RAW_ROW` struct column holding the entire row."""
    return text_df.selectExpr("*", f"struct(*) AS {RAW_ROW}")


def validate_with_typed_keys(
    text_df: DataFrame, spec: TableSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`parse_and_validate`, but omit the typed non-key columns, which aren't needed to find loadable rows."""
    key_exprs = [
        f"{parse_value(_raw_text_expr(spec, key), spec.types[key], spec.max_text_length)} AS {key}"
        for key in spec.key
    ]
    return evaluate_once(
        _parse(text_df, spec, keep), _violation_exprs(spec)
    ).selectExpr(*keep, *key_exprs, *_validation_result_exprs(spec))


def parse_columns(
    text_df: DataFrame, spec: TableSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`parse_and_validate`, but without the validation columns."""
    return _parse(text_df, spec, keep).selectExpr(*keep, *_typed_column_exprs(spec))


def with_invalid_values(
    text_df: DataFrame, spec: TableSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``keep`` columns, packed strings and an ``unfit`` array of invalid ``(column_name, raw_value)``."""
    validated_df = evaluate_once(
        _parse(text_df, spec, keep), {"unfit": _invalid_values_expr(spec)}
    )
    return validated_df.selectExpr(*keep, *array_layout(spec), "unfit")


def filter_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the validation and raw row columns."""
    return validated_df.where("reason IS NULL").drop(*VALIDATION_COLUMNS, RAW_ROW)


def filter_invalid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation."""
    return validated_df.where("reason IS NOT NULL")

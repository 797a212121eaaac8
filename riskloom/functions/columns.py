"""Small expression helpers for wide tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    count_if,
    expr,
    lit,
    lower,
    trim,
    try_divide,
)
from pyspark.sql.types import DataType, StructType

from riskloom.schemas import TARGET


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier; file headers may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(value: str) -> str:
    """Format a string as a SQL literal, protected from escape processing and variable substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def sql_array(exprs: Iterable[str]) -> str:
    """Combine SQL expressions into an array expression."""
    return f"array({', '.join(exprs)})"


def sql_string_array(values: Iterable[str]) -> str:
    """Format strings as a SQL array literal."""
    return f"CAST({sql_array(map(sql_text, values))} AS ARRAY<STRING>)"


def sql_doubles(values: Iterable[float]) -> str:
    """Format numbers as a SQL array literal of doubles at full precision."""
    return (
        f"CAST({sql_array(f'{float(value)!r}D' for value in values)} AS ARRAY<DOUBLE>)"
    )


def sql_sum(terms: Sequence[str]) -> str:
    """Sum terms as a balanced expression tree, whose logarithmic depth avoids a stack overflow on long inputs."""
    mid = len(terms) // 2
    return (
        f"({sql_sum(terms[:mid])} + {sql_sum(terms[mid:])})" if mid else f"({terms[0]})"
    )


def column_array(names: Iterable[str]) -> Column:
    """Combine the named columns into an array column."""
    return expr(sql_array(map(quoted, names)))


def string_array(values: Iterable[str]) -> Column:
    """Return a literal string array column."""
    return expr(sql_string_array(values))


def name_at(names: Sequence[str], position: str = "position") -> Column:
    """Look up a name by its zero-based position. Positions are cheaper to shuffle than names."""
    return expr(f"get({sql_string_array(names)}, {position})")


def group_columns_by_type(
    schema: StructType, names: Iterable[str] | None = None
) -> dict[DataType, list[str]]:
    """Group column names by data type, preserving their order within each group."""
    types = {field.name: field.dataType for field in schema}
    groups: dict[DataType, list[str]] = {}
    for name in types if names is None else names:
        groups.setdefault(types[name], []).append(name)
    return groups


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide in double precision, returning null if an operand is null or the denominator is zero."""
    return try_divide(call_function("double", numerator), denominator)


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(column), lit(0))


def normalize_status(status: Column | str) -> Column:
    """Trim and lowercase a status value."""
    return lower(trim(status))


def is_default() -> Column:
    """Check whether the applicant defaulted; any label other than 1 is a non-default."""
    return expr(f"{TARGET} = 1")


def outcome_counts() -> list[Column]:
    """Return aggregates that count defaults (``n_defaults``) and non-defaults (``n_others``) among labelled rows."""
    return [
        count_if(is_default()).alias("n_defaults"),
        count_if(~is_default()).alias("n_others"),
    ]

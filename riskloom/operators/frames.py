"""DataFrame reshaping helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

from riskloom.functions.columns import group_columns_by_type, quoted, sql_array


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    result_df, *remaining_dfs = dfs
    for df in remaining_dfs:
        result_df = result_df.unionByName(df, allowMissingColumns=True)
    return result_df


def union_with_label(dfs: Mapping[str | int, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column that holds each one's key in ``dfs``."""
    return union_all(
        df.select(lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def sum_measures(
    dfs: Iterable[DataFrame], group_col: str, measures: Sequence[str]
) -> DataFrame:
    """Sum ``measures`` by ``group_col`` across DataFrames, treating missing measure columns as zero."""
    aligned_dfs = [
        df.selectExpr(
            group_col,
            *[
                f"bigint({name if name in df.columns else 0}) AS {name}"
                for name in measures
            ],
        )
        for df in dfs
    ]
    return (
        union_all(aligned_dfs)
        .groupBy(group_col)
        .agg(*[F.sum(name).alias(name) for name in measures])
    )


def evaluate_once(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add expensive columns, given as ``name: SQL``, so that downstream filters don't recompute them.

    Catalyst pushes a filter below a projection by inlining the projected expressions. A generator
    that yields exactly one row blocks this predicate pushdown.
    """
    computed_df = df.selectExpr(
        "*", *[f"{sql} AS _once_{name}" for name, sql in expressions.items()]
    )
    fields_sql = ", ".join(f"_once_{name} AS {name}" for name in expressions)
    return computed_df.selectExpr(
        *map(quoted, df.columns), f"inline(array(struct({fields_sql})))"
    )


def posexplode_array(
    df: DataFrame, array_sql: str, keep_cols: Sequence[str] = (), first: int = 0
) -> DataFrame:
    """Explode a non-empty SQL array into ``(*keep_cols, position, value)`` rows, numbered from ``first``."""
    # With a non-outer explode, Catalyst would build the array twice: once to check its size and once to explode it.
    exploded_df = df.selectExpr(*keep_cols, f"{array_sql} AS _array").selectExpr(
        *keep_cols, "posexplode_outer(_array)"
    )
    return exploded_df.selectExpr(
        *keep_cols, f"pos + {first} AS position", "col AS value"
    )


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    keep_cols: Sequence[str] = (),
    positions: Sequence[int] | None = None,
) -> DataFrame:
    """Unpivot ``columns``, which must share a type, into ``(*keep_cols, position, value)`` rows.

    ``position`` is the column's index in ``columns``, or its entry in ``positions`` if given.
    """
    exploded_df = df.selectExpr(
        *keep_cols,
        f"posexplode({sql_array(map(quoted, columns))}) AS (position, value)",
    )
    if positions is None:
        return exploded_df
    return exploded_df.selectExpr(
        *keep_cols, f"{sql_array(map(str, positions))}[position] AS position", "value"
    )


def unpivot_by_type(
    df: DataFrame, columns: Sequence[str], keep_cols: Sequence[str] = ()
) -> list[DataFrame]:
    """Apply :func:`unpivot_columns` to ``columns``, returning one DataFrame per data type.

    Values are not cast. The DataFrames read disjoint columns, so together they scan a columnar table once.
    """
    column_groups = group_columns_by_type(df.schema, columns).values()
    return [
        unpivot_columns(df, group, keep_cols, [columns.index(name) for name in group])
        for group in column_groups
    ]


def build_column_positions(spark: SparkSession, n_columns: int) -> DataFrame:
    """Return one ``(position)`` row per column, so reports can include columns that have no values."""
    return spark.range(n_columns, numPartitions=1).selectExpr("int(id) AS position")


def fill_missing_positions(df: DataFrame, n_columns: int) -> DataFrame:
    """Add a row of nulls for each column position missing from ``df``. Expects at most one row per position."""
    return build_column_positions(df.sparkSession, n_columns).join(
        broadcast(df), "position", "left"
    )

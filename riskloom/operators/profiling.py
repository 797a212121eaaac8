"""Profile stored tables. Each profile reads every column once, regardless of table width."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    percentile,
    rint,
    row_number,
    stddev_samp,
)
from pyspark.sql.types import DecimalType, IntegralType

from riskloom.functions.columns import (
    name_at,
    quoted,
    safe_divide,
    sql_array,
    sql_doubles,
    sql_string_array,
)
from riskloom.operators.frames import (
    unpivot_by_type,
    posexplode_array,
    fill_missing_positions,
    union_all,
    union_with_label,
)
from riskloom.operators.projections import nan_as_null

# Whole-stage code generation only applies to scans of up to 100 columns, so wider tables are counted in slices.
_COLUMNS_PER_SCAN = 64


def row_count(rows: DataFrame) -> DataFrame:
    return rows.selectExpr("count(*) AS n_rows")


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_with_label(
        {name: row_count(df) for name, df in tables.items()}, "table_name"
    )


def table_shape(rows: DataFrame) -> DataFrame:
    return rows.selectExpr("count(*) AS n_rows", f"{len(rows.columns)}L AS n_columns")


def column_info(rows: DataFrame) -> DataFrame:
    """Return each column's position, type, non-null count and null fraction, along with the table's shape."""
    dtypes = [
        "timestamp" if dtype.startswith("timestamp") else dtype
        for _, dtype in rows.dtypes
    ]

    def count_non_nulls(start: int) -> DataFrame:
        counts_sql = sql_array(
            f"count({quoted(name)})"
            for name in rows.columns[start : start + _COLUMNS_PER_SCAN]
        )
        totals_df = nan_as_null(rows).selectExpr(
            "count(*) AS n_rows", f"{counts_sql} AS counts"
        )
        return posexplode_array(
            totals_df, "counts", ["n_rows"], start
        ).withColumnRenamed("value", "n_non_null")

    return union_all(
        map(count_non_nulls, range(0, len(dtypes), _COLUMNS_PER_SCAN))
    ).selectExpr(
        f"{sql_string_array(rows.columns)}[position] AS column_name",
        "position + 1 AS ordinal",
        f"{sql_string_array(dtypes)}[position] AS dtype",
        "n_rows",
        f"{len(dtypes)}L AS n_columns",
        "n_non_null",
        "try_divide(n_rows - n_non_null, n_rows) AS null_fraction",
    )


def null_fraction(rows: DataFrame) -> DataFrame:
    """Return the fraction of missing values in each column, from 0 to 1, or null for an empty table."""
    return column_info(rows).select("column_name", "null_fraction")


def top_missing(rows: DataFrame, k: int | None = 15) -> DataFrame:
    """Rank columns by null count and return the top ``k``, or all if ``None``. Ties are broken by column order."""
    column_stats_df = (
        column_info(rows)
        .where("n_rows > 0")
        .selectExpr("*", "n_rows - n_non_null AS n_null")
    )
    sort_order = [desc("n_null"), col("ordinal")]
    top_df = column_stats_df.orderBy(*sort_order).limit(
        len(rows.columns) if k is None else k
    )
    rank = row_number().over(Window.orderBy(*sort_order))
    return top_df.select(
        "column_name", rank.alias("missing_rank"), "n_null", "null_fraction"
    )


def null_fraction_summary(rows: DataFrame) -> DataFrame:
    """Summarize the distribution of null fractions across columns in one row, with interpolated quartiles."""
    fraction = col("null_fraction")
    return null_fraction(rows).agg(
        count("*").alias("n_columns"),
        count_if(fraction > 0).alias("n_incomplete"),
        avg(fraction).alias("mean_share"),
        stddev_samp(fraction).alias("std_share"),
        F.min(fraction).alias("min_share"),
        *[percentile(fraction, pct / 100).alias(f"p{pct}") for pct in (25, 50, 75)],
        F.max(fraction).alias("max_share"),
    )


def class_balance(rows: DataFrame, label_col: str) -> DataFrame:
    """Return the count and fraction of rows per label. Unlabeled rows are excluded from both."""
    counts_df = (
        rows.dropna(subset=label_col).groupBy(label_col).agg(count("*").alias("n_rows"))
    )
    return counts_df.withColumn(
        "share", safe_divide("n_rows", counts_df.select(F.sum("n_rows")).scalar())
    )


def _aggregate_per_column(
    tables: Mapping[str, DataFrame], value_template: str, *aggregates: Column
) -> DataFrame:
    """Compute one ``(table_name, column_name, *aggregates)`` row per column of every table in a single aggregation.

    ``value_template`` is the SQL to aggregate, with ``{0}`` for the column. Aggregates are null for an empty table.
    """
    table_column_pairs, value_dfs = [], []
    for table, df in tables.items():
        array_sql = sql_array(
            value_template.format(quoted(name)) for name in df.columns
        )
        value_dfs.append(
            posexplode_array(nan_as_null(df), array_sql, first=len(table_column_pairs))
        )
        table_column_pairs += [(table, name) for name in df.columns]
    stats_df = fill_missing_positions(
        union_all(value_dfs).groupBy("position").agg(*aggregates),
        len(table_column_pairs),
    )
    table_name, column_name = map(name_at, zip(*table_column_pairs))
    return stats_df.select(
        table_name.alias("table_name"), column_name.alias("column_name"), "*"
    ).drop("position")


def profile_numeric_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's null count, range, mean and sample standard deviation. All columns must be numeric."""
    value = col("value")
    # Scale fixed-point values to integers, since integer-valued doubles sum without rounding error.
    data_types = [field.dataType for df in tables.values() for field in df.schema]
    scale_factor = 10.0 ** max(
        getattr(data_type, "scale", 0) for data_type in data_types
    )
    is_fixed_point = all(
        isinstance(data_type, (IntegralType, DecimalType)) for data_type in data_types
    )
    mean = (
        avg(rint(value * scale_factor)) / scale_factor if is_fixed_point else avg(value)
    )
    return _aggregate_per_column(
        tables,
        "double({0})",
        count_if(value.isNull()).alias("n_null"),
        count(value).alias("n_values"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        mean.alias("mean_value"),
        # Force 0 for constant columns, where merging partial moments can introduce rounding error.
        (stddev_samp(value) * (F.min(value) < F.max(value)).cast("int")).alias(
            "std_value"
        ),
    ).fillna(0, ["n_null", "n_values"])


def column_cardinality(rows: DataFrame) -> DataFrame:
    """Return each column's exact count of distinct non-null values and the count of its most frequent value."""
    frequencies_df = union_all(
        values_df.dropna(subset="value")
        .groupBy("position", "value")
        .count()
        .drop("value")
        for values_df in unpivot_by_type(rows, rows.columns)
    )
    counts_df = frequencies_df.groupBy("position").agg(
        count("*").alias("n_distinct"), F.max("count").alias("top_count")
    )
    filled_df = fill_missing_positions(counts_df, len(rows.columns)).fillna(0)
    return filled_df.select(
        name_at(rows.columns).alias("column_name"), "n_distinct", "top_count"
    )


def column_cardinality_approx(
    tables: Mapping[str, DataFrame], log2_registers: int = 14
) -> DataFrame:
    """Estimate each column's distinct count with a HyperLogLog sketch. The default has a standard error of 0.8%."""
    estimate = hll_sketch_estimate(hll_sketch_agg("value", log2_registers))
    return _aggregate_per_column(
        tables,
        "if({0} IS NULL, NULL, xxhash64({0}))",
        count("value").alias("n_non_null"),
        least(estimate, count("value")).alias("n_distinct"),
    ).fillna(0)


def quantiles_approx(
    rows: DataFrame, percentiles: Sequence[int], accuracy: int = 5000
) -> DataFrame:
    """Estimate percentiles for columns of the same type, with a relative rank error of at most 1 / ``accuracy``."""
    fractions_sql = sql_doubles(pct / 100 for pct in percentiles)
    sketches_sql = sql_array(
        f"struct(count({name}) AS n_values, percentile_approx({name}, {fractions_sql}, {accuracy}) AS estimates)"
        for name in map(quoted, rows.columns)
    )
    return (
        rows.selectExpr(f"{sketches_sql} AS sketches")
        .selectExpr("posexplode(sketches) AS (position, sketch)")
        .selectExpr(
            "*", f"posexplode({sql_array(map(str, percentiles))}) AS (slot, pct)"
        )
        .withColumn("column_name", name_at(rows.columns))
        .selectExpr(
            "column_name",
            "pct",
            "sketch.n_values",
            "get(sketch.estimates, slot) AS estimate",
        )
    )

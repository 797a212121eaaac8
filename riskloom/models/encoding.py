"""Mean imputation and frequency-ordered label encoding, stored as tables that any model or tool can apply."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from riskloom.functions.columns import name_at, quoted, sql_array
from riskloom.operators.frames import unpivot_columns
from riskloom.operators.lookup import Lookup
from riskloom.operators.running import running_totals


def fit_means(train_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one ``(position, column_name, mean)`` row per column. The mean is 0 if there are no non-null values."""
    mean_exprs = [
        f"coalesce(try_divide(double(sum({name} + 0BD)), count({name})), 0)"
        for name in map(quoted, columns)
    ]
    means = train_df.selectExpr(f"{sql_array(mean_exprs)} AS means").selectExpr(
        "posexplode(means) AS (position, mean)"
    )
    return means.select("position", name_at(columns).alias("column_name"), "mean")


def fit_category_codes(train_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one ``(position, column_name, category, code)`` row per distinct value of each categorical column.

    Codes start at 0 in descending frequency order, with ties broken by code point. Each column also gets a null row
    with the next available code. Ranking is distributed across tasks, so high-cardinality columns are supported.
    """
    counts = (
        unpivot_columns(train_df, columns)
        .dropna()
        .groupBy("position", col("value").alias("category"))
        .count()
    )
    null_rows = train_df.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "int(id)", "string(NULL)", "0L"
    )
    sort_keys = counts.union(null_rows).selectExpr(
        "position", "struct(-count AS rarity, category) AS order", "1 AS n"
    )
    return running_totals(sort_keys, "order", ["n"], by=["position"]).select(
        "position",
        name_at(columns).alias("column_name"),
        "order.category",
        col("n_below").cast("int").alias("code"),
    )


def encode(
    df: DataFrame, means: DataFrame, codes: DataFrame, keep_columns: Sequence[str]
) -> DataFrame:
    """Return ``keep_columns`` plus the ``numeric_values`` and ``category_codes`` arrays, with all nulls imputed.

    Unseen categories get the same code as null.
    """
    numeric_exprs = [
        f"coalesce(double({quoted(name)}), {mean!r}D)"
        for _, name, mean in sorted(means.collect())
    ]
    null_codes = sorted(
        codes.where(col("category").isNull())
        .select("position", "column_name", "code")
        .collect()
    )
    join_keys = ["_position", "_category"]
    code_lookup = Lookup.of(
        codes.select("position", "category", "code").toDF(*join_keys, "code"), join_keys
    )

    encoded = df.selectExpr(
        *keep_columns,
        f"{sql_array(numeric_exprs)} AS numeric_values",
        *[f"{quoted(name)} AS _text_{position}" for position, name, _ in null_codes],
    )
    for position, _, _ in null_codes:
        with_join_keys = encoded.withColumns(
            {"_position": lit(position), "_category": col(f"_text_{position}")}
        )
        encoded = code_lookup.select(f"code AS _code_{position}").join(
            with_join_keys, "left"
        )
    category_codes = ", ".join(
        f"coalesce(_code_{position}, {code})" for position, _, code in null_codes
    )
    return encoded.selectExpr(
        *keep_columns,
        "numeric_values",
        f"CAST(array({category_codes}) AS ARRAY<INT>) AS category_codes",
    )

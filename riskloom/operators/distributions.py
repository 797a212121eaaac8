"""Rank statistics for many numeric columns at once: exact quartiles, binning and drift, and approximate AUCs.

The exact statistics first count rows per column and value, which handles ties and skew, and then rank the
distinct values with :func:`running_totals`. No single task ever sorts or holds an entire column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    expr,
    greatest,
    lit,
    log,
    when,
)
from pyspark.sql.types import NumericType

from riskloom.functions.columns import (
    is_default,
    name_at,
    outcome_counts,
    quoted,
    sql_array,
    sql_doubles,
    sum_or_zero,
)
from riskloom.functions.metrics import auc
from riskloom.operators.frames import (
    unpivot_by_type,
    posexplode_array,
    fill_missing_positions,
    union_all,
)
from riskloom.operators.running import running_totals
from riskloom.schemas import TARGET

N_BINS = 10

# AUC is estimated from 2 ** _AUC_HALVINGS - 1 cut points, each with a relative rank error of at most 1 / _AUC_ACCURACY.
_AUC_HALVINGS = 8
_AUC_ACCURACY = 1000

# Additive smoothing applied to every count before comparing proportions, so empty cells have a finite logarithm.
SMOOTHING = 0.5


def _value_counts(
    df: DataFrame,
    columns: Sequence[str],
    aggs: Sequence[Column],
    keep_cols: Sequence[str] = (),
) -> list[DataFrame]:
    """Return a DataFrame per type with a ``(position, value, *aggs)`` row per column and value, including null."""
    return [
        long_df.groupBy("position", "value").agg(*aggs)
        for long_df in unpivot_by_type(df, columns, keep_cols)
    ]


def _with_rank_bin(counts: DataFrame, weight_sql: str) -> DataFrame:
    """Add a zero-based ``rank_bin`` from the midrank of each non-null value, weighted by ``weight_sql``.

    The bin is null for columns whose non-null values have zero total weight.
    """
    weighted = counts.selectExpr("*", f"if(value IS NULL, 0, {weight_sql}) AS n")
    ranked = running_totals(weighted, "value", ["n"], by=["position"])
    return ranked.selectExpr(
        "*", f"int({N_BINS} * (2 * n_below + n) DIV nullif(2 * n_total, 0)) AS rank_bin"
    )


def _quartile_times_four(quarter: int) -> Column:
    """Return four times the interpolated quartile, avoiding division so that exact types lose no precision."""
    rank_x4 = f"{quarter} * (n_total - 1)"
    has_lower, has_upper = (
        f"int({rank_x4} DIV 4 + {offset} - n_below BETWEEN 0 AND n - 1)"
        for offset in (0, 1)
    )
    weight = f"((4 - {rank_x4} % 4) * {has_lower} + {rank_x4} % 4 * {has_upper})"
    return expr(
        f"sum(if({weight} > 0, value * CAST({weight} AS DECIMAL(1)), NULL)) AS q{quarter}"
    )


def column_quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's interpolated quartiles and count outliers more than 1.5 * IQR beyond them."""
    counts = union_all(_value_counts(df, columns, [F.count("*").alias("n")])).dropna(
        subset="value"
    )
    ranked = running_totals(counts, "value", ["n"], by=["position"])
    quartiles = ranked.groupBy("position").agg(*map(_quartile_times_four, (1, 2, 3)))

    # With q = 4 p, the lower Tukey fence p25 - 1.5 (p75 - p25) is (5 q1 - 3 q3) / 8. The upper fence is symmetric.
    fences = quartiles.selectExpr(
        "position",
        "5BD * q1 - 3BD * q3 AS low",
        "5BD * q3 - 3BD * q1 AS high",
        *[f"double(q{quarter}) / 4 AS p{25 * quarter}" for quarter in (1, 2, 3)],
    )
    stats = (
        ranked.join(broadcast(fences), "position")
        .groupBy("position", "p25", "p50", "p75")
        .agg(
            F.sum("n").alias("n_values"),
            expr("sum(if(8BD * value BETWEEN low AND high, 0, n)) AS n_outliers"),
        )
    )
    filled_df = fill_missing_positions(stats, len(columns)).fillna(
        0, ["n_values", "n_outliers"]
    )
    return filled_df.select(
        name_at(columns).alias("column_name"),
        "n_values",
        "p25",
        "p50",
        "p75",
        "n_outliers",
    )


def information_value(applicants: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the weight of evidence (WoE) per bin and the information value (IV) per column.

    Values are assigned to bins 1 to 10 by rank, with ties in the same bin. Nulls go to bin 0.
    """
    counts = union_all(_value_counts(applicants, columns, outcome_counts(), [TARGET]))
    bins = (
        _with_rank_bin(counts, "n_defaults + n_others")
        .groupBy("position", expr("if(value IS NULL, 0, rank_bin + 1) AS bin"))
        .agg(
            F.sum("n_defaults").alias("n_defaults"),
            F.sum("n_others").alias("n_others"),
            F.min(col("value").cast("double")).alias("min_value"),
            F.max(col("value").cast("double")).alias("max_value"),
        )
    )
    window = Window.partitionBy("position")
    smoothed_counts = [col(name) + SMOOTHING for name in ("n_defaults", "n_others")]
    default_share, other_share = (
        count / F.sum(count).over(window) for count in smoothed_counts
    )
    woe_df = bins.withColumns(
        {"woe": log(other_share / default_share), "gap": other_share - default_share}
    )
    iv = F.sum(col("gap") * col("woe")).over(window).alias("information_value")
    return woe_df.select(name_at(columns).alias("column_name"), "*", iv).drop(
        "position", "gap"
    )


def population_drift(
    train: DataFrame, test: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute each column's population stability index (PSI) and count test rows in bins unseen in training.

    Numeric values are assigned to ten bins by their rank among the training values. Each distinct
    non-numeric value gets its own bin, as does null.
    """
    combined_df = train.select(lit(True).alias("_is_train"), *columns).union(
        test.select(lit(False), *columns)
    )
    aggs = [
        count_if("_is_train").alias("n_train"),
        count_if(~col("_is_train")).alias("n_test"),
    ]
    count_dfs = _value_counts(combined_df, columns, aggs, ["_is_train"])
    numeric_dfs = [
        df for df in count_dfs if isinstance(df.schema["value"].dataType, NumericType)
    ]
    bins = [df.drop("value") for df in count_dfs if df not in numeric_dfs]
    if numeric_dfs:
        bin_no = expr(
            f"if(value IS NULL, NULL, least(coalesce(rank_bin, 0), {N_BINS - 1})) AS bin"
        )
        by_bin = _with_rank_bin(union_all(numeric_dfs), "n_train").groupBy(
            "position", bin_no
        )
        bins.append(
            by_bin.agg(
                F.sum("n_train").alias("n_train"), F.sum("n_test").alias("n_test")
            ).drop("bin")
        )

    # String columns can have high cardinality, so compute PSI from plain sums instead of a window:
    # with l = ln(a / b), sum((p - q) ln(p / q)) equals sum((p - q) l), because p and q each sum to 1.
    a = col("n_train") + SMOOTHING
    b = col("n_test") + SMOOTHING
    psi = F.sum(a * log(a / b)) / F.sum(a) - F.sum(b * log(a / b)) / F.sum(b)
    drift = (
        union_all(bins)
        .groupBy("position")
        .agg(
            F.count("*").alias("n_bins"),
            when(F.min(a / b) < F.max(a / b), greatest(psi, lit(0.0)))
            .otherwise(0.0)
            .alias("psi"),
            sum_or_zero(when(col("n_train") == 0, col("n_test"))).alias("n_unseen"),
        )
    )
    filled_df = fill_missing_positions(drift, len(columns)).fillna(0)
    return filled_df.select(
        name_at(columns).alias("column_name"), "n_bins", "psi", "n_unseen"
    )


def feature_auc(applicants: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate each column's univariate ROC-AUC to within 0.003, ignoring nulls.

    Cut points are approximate quantiles of the values among defaults. Each cut point gets its own bin, so heavy
    ties are counted exactly, and the values between adjacent cut points share a bin. Only pairs within a shared
    bin introduce error, 0.5 per pair, and such a bin holds at most 0.6% of the defaults. Values are compared as
    doubles. Applicant counts are exact.
    """
    array_sql = sql_array(f"double({quoted(name)})" for name in columns)
    values = posexplode_array(applicants, array_sql, [TARGET]).where(
        "value IS NOT NULL"
    )
    probabilities = sql_doubles(
        cut / 2**_AUC_HALVINGS for cut in range(1, 2**_AUC_HALVINGS)
    )
    quantiles = expr(
        f"array_distinct(percentile_approx(value, {probabilities}, {_AUC_ACCURACY})) AS cuts"
    )
    cuts = values.where(is_default()).groupBy("position").agg(quantiles)

    steps = sql_array(str(2**power) for power in reversed(range(_AUC_HALVINGS)))
    binary_search = f"aggregate({steps}, 0, (n, step) -> if(get(cuts, n + step - 1) < value, n + step, n)"
    bin_no = expr(f"{binary_search}, n -> 2 * n + int(get(cuts, n) <=> value)) AS bin")
    bins = (
        values.join(broadcast(cuts), "position", "left")
        .groupBy("position", bin_no)
        .agg(*outcome_counts())
    )
    n_below = F.sum("n_others").over(
        Window.partitionBy("position").orderBy("bin")
    ) - col("n_others")
    auc_df = (
        bins.withColumn("n_others_below", n_below)
        .groupBy("position")
        .agg(
            F.sum("n_defaults").alias("n_defaults"),
            F.sum("n_others").alias("n_others"),
            auc().alias("auc"),
        )
    )
    filled_df = fill_missing_positions(auc_df, len(columns)).fillna(
        0, ["n_defaults", "n_others"]
    )
    return filled_df.select(
        name_at(columns).alias("column_name"), "n_defaults", "n_others", "auc"
    )

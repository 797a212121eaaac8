"""Feature screening: association of applicant columns with default, and correlation between columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    lit,
    sqrt,
    var_pop,
    when,
)

from riskloom.functions.columns import (
    is_default,
    name_at,
    quoted,
    safe_divide,
    sql_array,
)
from riskloom.operators.frames import (
    unpivot_columns,
    posexplode_array,
    fill_missing_positions,
)
from riskloom.schemas import TARGET

# Correlations smaller than this are rounding noise.
_VARIANCE_TOLERANCE = 1e-12


def _double_array_sql(columns: Sequence[str]) -> str:
    return sql_array(f"double({quoted(name)})" for name in columns)


def default_rate_by_category(
    applicants: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the count, default rate and lift over the overall rate for each category, including null."""
    overall_rate = applicants.select(avg(is_default().cast("int"))).scalar()
    category_counts = (
        unpivot_columns(applicants, columns, [TARGET])
        .groupBy("position", col("value").alias("category"))
        .agg(
            count("*").alias("n_applicants"), count_if(is_default()).alias("n_defaults")
        )
    )
    default_rate = safe_divide("n_defaults", "n_applicants")
    return category_counts.select(
        name_at(columns).alias("column_name"),
        "category",
        "n_applicants",
        "n_defaults",
        default_rate.alias("default_rate"),
        safe_divide(default_rate, overall_rate).alias("lift"),
    )


def target_association(applicants: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each numeric column's correlation with default, and the default rates of its non-null and null rows."""
    value = col("value")
    label = is_default().cast("double")
    long_df = posexplode_array(applicants, _double_array_sql(columns), [TARGET])
    moments = long_df.groupBy("position").agg(
        count(value).alias("n_present"),
        covar_pop(value, label).alias("covariance"),
        when(F.min(value) < F.max(value), var_pop(value)).alias("variance"),
        avg(when(value.isNotNull(), label)).alias("default_rate_present"),
        avg(when(value.isNull(), label)).alias("default_rate_missing"),
    )
    default_rate = col("default_rate_present")
    correlation = safe_divide(
        "covariance", sqrt(col("variance") * default_rate * (1 - default_rate))
    )
    return fill_missing_positions(moments, len(columns)).select(
        name_at(columns).alias("column_name"),
        coalesce("n_present", lit(0)).alias("n_present"),
        when(F.abs(correlation) < _VARIANCE_TOLERANCE, 0.0)
        .otherwise(correlation)
        .alias("correlation"),
        default_rate,
        "default_rate_missing",
    )


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every pair of numeric columns over pairwise-complete rows.

    The correlation is null if either column is constant in those rows. Each task reduces its partition to centred
    moments per pair with a few matrix products, so only those moments are shuffled and pooled.
    """
    schema = "a int, b int, n long, mean_a double, mean_b double, squares_a double, squares_b double, products double"
    moments = df.selectExpr(f"{_double_array_sql(columns)} AS numbers").mapInArrow(
        _make_partition_moments_fn(len(columns)), schema
    )

    pair_window = Window.partitionBy("a", "b")
    n = col("n")
    pooled_means = {
        c: F.sum(n * col(f"mean_{c}")).over(pair_window) / F.sum(n).over(pair_window)
        for c in "ab"
    }
    offsets = {f"offset_{c}": col(f"mean_{c}") - pooled_means[c] for c in "ab"}

    def sum_squares(c: str) -> Column:
        has_variance = (F.max(f"squares_{c}") > 0) | (
            F.min(f"mean_{c}") < F.max(f"mean_{c}")
        )
        return when(
            has_variance, F.sum(col(f"squares_{c}") + n * col(f"offset_{c}") ** 2)
        )

    cross_products = F.sum(col("products") + n * col("offset_a") * col("offset_b"))
    correlations = (
        moments.withColumns(offsets)
        .groupBy("a", "b")
        .agg(
            F.sum(n).alias("n_rows"),
            safe_divide(
                cross_products, sqrt(sum_squares("a") * sum_squares("b"))
            ).alias("correlation"),
        )
    )
    return correlations.select(
        *[name_at(columns, c).alias(f"column_{c}") for c in "ab"],
        "n_rows",
        "correlation",
    )


def redundant_pairs(
    df: DataFrame, columns: Sequence[str], min_correlation: float = 0.9
) -> DataFrame:
    """Return the column pairs that are strongly correlated over at least three rows."""
    return pairwise_correlations(df, columns).where(
        (col("n_rows") >= 3) & (F.abs("correlation") >= min_correlation)
    )


def _make_partition_moments_fn(
    n_columns: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the ``mapInArrow`` function for :func:`pairwise_correlations`.

    It is a closure so that executors don't need to import this package. In each matrix, cell ``[a, b]``
    describes column ``a`` over the rows where both ``a`` and ``b`` are present.
    """

    def compute_batch_moments(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        values = (
            batch["numbers"]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(batch), n_columns)
        )
        is_present = ~np.isnan(values)
        weights = is_present.astype(float)
        shift = values[is_present.argmax(axis=0), np.arange(n_columns)]
        shifted = np.where(is_present, values - shift, 0.0)

        n = weights.T @ weights
        sums = shifted.T @ weights
        raw_squares = (shifted * shifted).T @ weights
        offsets = sums / np.maximum(n, 1)
        means = np.where(n > 0, shift[:, None] + offsets, 0.0)
        squares = raw_squares - sums * offsets
        products = shifted.T @ shifted - sums * offsets.T

        # Recompute pairs affected by catastrophic cancellation, centring each on its pairwise-complete rows.
        lost_precision = squares < 1e-6 * raw_squares
        for a, b in zip(*np.nonzero(np.triu(lost_precision | lost_precision.T, 1))):
            pair_values = values[:, [a, b]][is_present[:, a] & is_present[:, b]]
            pair_means = pair_values[0] + (pair_values - pair_values[0]).mean(axis=0)
            means[a, b], means[b, a] = pair_means
            (squares[a, b], products[a, b]), (_, squares[b, a]) = (
                pair_values - pair_means
            ).T @ (pair_values - pair_means)
        return n, means, squares, products

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, means, squares, products = np.zeros((4, n_columns, n_columns))
        for batch_n, batch_means, batch_squares, batch_products in map(
            compute_batch_moments, filter(len, batches)
        ):
            batch_weight = batch_n / np.maximum(n + batch_n, 1)
            delta = batch_means - means
            squares += batch_squares + delta * delta * n * batch_weight
            products += batch_products + delta * delta.T * n * batch_weight
            means += delta * batch_weight
            n += batch_n
        a, b = np.nonzero(np.triu(n, 1))
        yield pa.record_batch(
            {
                "a": a.astype("int32"),
                "b": b.astype("int32"),
                "n": n[a, b].astype("int64"),
                "mean_a": means[a, b],
                "mean_b": means[b, a],
                "squares_a": squares[a, b],
                "squares_b": squares[b, a],
                "products": products[a, b],
            }
        )

    return reduce_partition

"""A small logistic regression model fitted to full precision so that its coefficients can be audited."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, exp, inline, lit

from riskloom.functions.columns import is_default, quoted, sql_array, sql_doubles

_SCHEMA = "feature string, coefficient double, odds_ratio double"
_MAX_ITERATIONS = 100


def fit_logistic_coefficients(
    applicants: DataFrame, features: Sequence[str], l2_penalty: float = 1.0
) -> DataFrame:
    """Fit a logistic regression of default and return its coefficients and odds ratios, including ``intercept``.

    Features are mean-imputed and standardised. The objective is the summed log loss plus ``l2_penalty`` / 2
    times the sum of squared coefficients; the intercept is not regularised. Constant features get a
    coefficient of 0. The result is empty unless both classes are present.

    Newton's method reaches full precision in a few passes, whereas MLlib's quasi-Newton solver needs
    dozens. Each pass is one aggregation that returns the loss, its gradient and its Hessian.
    """
    spark = applicants.sparkSession
    aliases = [f"x{i}" for i in range(len(features))]
    feature_cols = [
        col(quoted(name)).cast("double").alias(alias)
        for name, alias in zip(features, aliases)
    ]
    train_df = applicants.select(is_default().cast("double").alias("y"), *feature_cols)

    mean_stddev_sql = "struct(avg({0}), if(min({0}) < max({0}), sqrt(var_pop({0}) * count({0}) / count(*)), 0))"
    default_rate, *feature_stats = train_df.selectExpr(
        "avg(y)", *map(mean_stddev_sql.format, aliases)
    ).first()
    if default_rate in (None, 0.0, 1.0):
        return spark.createDataFrame([], _SCHEMA)
    standardised = [
        (
            f"coalesce(({x} - {mean!r}D) / {stddev!r}D, 0) AS {x}"
            if stddev
            else f"0D AS {x}"
        )
        for x, (mean, stddev) in zip(aliases, feature_stats)
    ]
    design_df = train_df.selectExpr("y", *standardised, "1D AS constant")

    initial_weights = np.array(
        [0.0] * len(features) + [math.log(default_rate / (1 - default_rate))]
    )
    weights = _minimize_with_newton(
        design_df, initial_weights, np.array([l2_penalty] * len(features) + [0.0])
    )
    coefficients = arrays_zip(lit([*features, "intercept"]), lit(weights.tolist()))
    coefficients_df = spark.range(1, numPartitions=1).select(
        inline(coefficients).alias("feature", "coefficient")
    )
    return coefficients_df.withColumn("odds_ratio", exp("coefficient"))


def _minimize_with_newton(
    design_df: DataFrame, weights: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Minimise the regularised loss with Newton's method, halving any step that increases the loss."""
    best_loss, step = math.inf, np.zeros_like(weights)
    for _ in range(_MAX_ITERATIONS):
        trial_weights = weights + step
        loss, gradient, hessian = _compute_loss_and_derivatives(
            design_df, trial_weights
        )
        loss += penalties @ trial_weights**2 / 2
        if loss > best_loss * (1 + 1e-9):
            step /= 2
            continue
        weights, best_loss = trial_weights, loss
        step = -np.linalg.solve(
            hessian + np.diag(penalties), gradient + penalties * weights
        )
        # Convergence is quadratic, so after a step this small the error is of the order of its square.
        if np.abs(step).max() < 1e-6:
            return weights + step
    raise RuntimeError(
        f"the logistic model didn't converge in {_MAX_ITERATIONS} passes"
    )


def _compute_loss_and_derivatives(
    design_df: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    x_cols = design_df.columns[1:]
    upper_indices = np.triu_indices(len(x_cols))
    # One array literal, rather than a literal per weight, lets every pass reuse the generated code.
    margin = f"aggregate(zip_with({sql_doubles(weights)}, {sql_array(x_cols)}, (w, x) -> w * x), 0D, (a, b) -> a + b)"
    predictions = design_df.selectExpr("*", f"{margin} AS margin").selectExpr(
        "*", "1 / (1 + exp(-margin)) AS p"
    )
    loss, gradient, hessian_upper = predictions.selectExpr(
        "sum(greatest(margin, 0) + log1p(exp(-abs(margin))) - y * margin)",
        sql_array(f"sum((p - y) * {x})" for x in x_cols),
        sql_array(
            f"sum(p * (1 - p) * {x_cols[i]} * {x_cols[j]})"
            for i, j in zip(*upper_indices)
        ),
    ).first()
    hessian = np.zeros((len(x_cols), len(x_cols)))
    hessian[upper_indices] = hessian.T[upper_indices] = hessian_upper
    return loss, np.array(gradient), hessian

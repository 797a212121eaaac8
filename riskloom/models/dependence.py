"""Partial dependence: how a tree model's predictions change when one feature is fixed to the same value in all rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    expr,
    lit,
    posexplode_outer,
)

from riskloom.functions.columns import name_at, safe_divide, sql_array
from riskloom.functions.metrics import REFUSAL_THRESHOLD, margin_to_score
from riskloom.models.trees import LEAF_UNIT, TreeEnsemble
from riskloom.operators.frames import fill_missing_positions


def partial_dependence(
    model: TreeEnsemble,
    applicants: DataFrame,
    grids: Mapping[str, Sequence[Decimal]],
    threshold: Decimal = REFUSAL_THRESHOLD,
) -> DataFrame:
    """Compute the mean score and refusal count with each numeric feature fixed, in turn, at each of its grid values.

    The table is scanned once. Each task scores its rows under all scenarios, so only partial aggregates are shuffled.
    """
    inputs, trees = model.for_numpy(lambda leaf: leaf.units)
    positions = {name: position for position, name in enumerate(model.features)}
    feature_grids = [
        (positions.get(name), list(map(float, values)))
        for name, values in grids.items()
    ]
    margins_udf = arrow_udf(
        _make_scenario_scorer(trees, len(positions), feature_grids), "array<bigint>"
    )

    scored = applicants.select(
        posexplode_outer(margins_udf(inputs)).alias("position", "units")
    ).select(
        "position", margin_to_score(col("units") / float(1 / LEAF_UNIT)).alias("score")
    )
    scenario_metrics = scored.groupBy("position").agg(
        safe_divide(F.sum("score"), count("*")).alias("mean_score"),
        count_if(col("score") >= lit(threshold)).alias("n_refused"),
    )
    features = [name for name, values in grids.items() for _ in values]
    grid_values = sql_array(
        f"{value:f}BD" for values in grids.values() for value in values
    )
    return fill_missing_positions(scenario_metrics, len(features)).select(
        name_at(features).alias("feature"),
        expr(f"{grid_values}[position] AS grid_value"),
        "mean_score",
        expr("coalesce(n_refused, 0) AS n_refused"),
    )


def _make_scenario_scorer(
    trees: list, n_features: int, feature_grids: list[tuple[int | None, list[float]]]
) -> Callable[[pa.Array], pa.Array]:
    """Build the batch scoring function for the Arrow UDF in :func:`partial_dependence`.

    Each grid is a column vector that NumPy broadcasts against the batch's row vectors. A subtree that doesn't use the
    varied feature is therefore evaluated once per grid, which isn't possible with one SQL expression per scenario.
    """

    def evaluate_tree(
        node: int | tuple, values: Mapping[int, np.ndarray]
    ) -> np.ndarray | int:
        if not isinstance(node, tuple):
            return node
        position, threshold, codes, missing_left, ((left, _), (right, _)) = node
        value = values[position]
        goes_left = (
            np.isin(value, codes) if threshold is None else value <= threshold
        ) | (np.isnan(value) & missing_left)
        right_value = evaluate_tree(right, values)
        return right_value + goes_left * (evaluate_tree(left, values) - right_value)

    def compute_margins(rows: pa.Array) -> pa.Array:
        feature_values = (
            rows.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(rows), n_features)
            .T.copy()
        )
        grid_margins = []
        for position, grid in feature_grids:
            scenario_values = {
                **dict(enumerate(feature_values)),
                position: np.array(grid)[:, None],
            }
            initial_margins = np.zeros((len(grid), len(rows)), dtype=np.int64)
            grid_margins.append(
                sum(
                    (evaluate_tree(tree, scenario_values) for tree in trees),
                    initial_margins,
                )
            )
        margins = np.concatenate(grid_margins).T
        return pa.ListArray.from_arrays(
            np.arange(len(rows) + 1, dtype=np.int32) * margins.shape[1], margins.ravel()
        )

    return compute_margins

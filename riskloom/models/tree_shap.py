"""Exact SHAP values for tree ensembles.

Uses the path-dependent value function of Lundberg, Erion and Lee (2018): splits on known features follow
the applicant's values, and other splits take the cover-weighted average of their children. This decomposes
into one product per leaf, with a factor for each feature on the leaf's path. For a known feature the factor
is 1 if the applicant satisfies all of its split conditions and 0 otherwise; for an unknown feature it is
the cover fraction.

The Shapley value of a product is the integral of a polynomial (Owen, 1972), which Gauss-Legendre quadrature
evaluates exactly with a few nodes. It depends on the applicant only through which features fail their split
conditions, so it is precomputed per leaf and looked up for a whole Arrow batch.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    avg,
    col,
    lit,
    posexplode,
    row_number,
)

from riskloom.functions.columns import name_at, safe_divide
from riskloom.models.trees import Leaf, Split, TreeEnsemble
from riskloom.schemas import APPLICANT_ID


def base_value(model: TreeEnsemble) -> float:
    """Return the model's expected output when no features are known."""

    def expectation(node: Leaf | Split) -> float:
        if isinstance(node, Leaf):
            return float(node.value)
        return (
            node.left.cover * expectation(node.left)
            + node.right.cover * expectation(node.right)
        ) / node.cover

    return math.fsum(map(expectation, model.trees))


def contributions(
    model: TreeEnsemble, groups: Sequence[Sequence[str]] | None = None
) -> Column:
    """Build an array column of SHAP values, one per feature in ``model.features`` or summed per group."""
    features = model.features
    groups = [[feature] for feature in features] if groups is None else groups
    group_indices = [
        [features.index(name) for name in group if name in features] for group in groups
    ]
    if not features:
        return array_repeat(lit(0.0), len(groups))
    inputs, trees = model.for_numpy(lambda leaf: float(leaf.value))
    return arrow_udf(
        _make_batch_explainer(trees, len(features), group_indices), "array<double>"
    )(inputs)


def _make_batch_explainer(
    trees: list, n_features: int, groups: list[list[int]]
) -> Callable[[pa.Array], pa.Array]:
    """Build the UDF body for :func:`contributions` as a closure, so executors needn't import this package."""
    quadrature_cache = {}

    def compute_path_shap(
        failed_masks: np.ndarray, fractions: np.ndarray
    ) -> np.ndarray:
        """Return Shapley values by feature and bitmask. Bit k is set if feature k fails a split condition."""
        if len(fractions) not in quadrature_cache:
            nodes, weights = np.polynomial.legendre.leggauss((len(fractions) + 1) // 2)
            quadrature_cache[len(fractions)] = (nodes + 1) / 2, weights / 2
        nodes, weights = quadrature_cache[len(fractions)]
        deltas = (
            1
            - (failed_masks >> np.arange(len(fractions))[:, None] & 1)
            - fractions[:, None]
        )
        factors = fractions[:, None, None] + deltas[:, :, None] * nodes
        return deltas * ((factors.prod(axis=0) / factors) @ weights)

    def explain_batch(batch: pa.Array) -> pa.Array:
        values = (
            batch.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(batch), n_features)
            .T.copy()
        )
        shap_values = np.zeros_like(values)
        stack = [(tree, {}, np.zeros(len(batch), dtype=np.intp)) for tree in trees]
        while stack:
            node, fractions, failed_masks = stack.pop()
            if isinstance(node, tuple):
                feature, threshold, codes, missing_left, children = node
                value = values[feature]
                goes_left = (
                    np.isin(value, codes) if threshold is None else value <= threshold
                )
                if missing_left:
                    goes_left |= np.isnan(value)
                for (child, fraction), off_path in zip(
                    children, (~goes_left, goes_left)
                ):
                    path = {
                        **fractions,
                        feature: fractions.get(feature, 1.0) * fraction,
                    }
                    stack.append(
                        (
                            child,
                            path,
                            failed_masks | off_path * (1 << list(path).index(feature)),
                        )
                    )
            elif fractions:
                n_masks = 2 ** len(fractions)
                path_fractions = np.array(list(fractions.values()))
                masks, idx = (
                    (np.arange(n_masks), failed_masks)
                    if n_masks <= len(batch)
                    else (failed_masks, slice(None))
                )
                for feature, shap_by_mask in zip(
                    fractions, node * compute_path_shap(masks, path_fractions)
                ):
                    shap_values[feature] += shap_by_mask[idx]

        group_shap = np.stack(
            [shap_values[group].sum(axis=0) for group in groups], axis=1
        )
        group_shap[np.abs(group_shap) < 1e-12] = 0.0
        return pa.ListArray.from_arrays(
            np.arange(len(batch) + 1, dtype=np.int32) * len(groups), group_shap.ravel()
        )

    return explain_batch


def tree_shap_values(model: TreeEnsemble, applicants: DataFrame) -> DataFrame:
    """Return one row per applicant and model feature. ``base_value`` plus the contributions equals the margin."""
    shap_df = applicants.select(
        APPLICANT_ID, posexplode(contributions(model)).alias("position", "contribution")
    )
    feature = name_at(model.features).alias("feature")
    return shap_df.select(
        APPLICANT_ID,
        feature,
        "contribution",
        lit(base_value(model)).alias("base_value"),
    )


def rank_feature_importance(shap_values: DataFrame) -> DataFrame:
    """Rank any model's features by mean absolute contribution. The global windows process one row per feature."""
    mean = col("mean_abs_contribution")
    means = shap_values.groupBy("feature").agg(
        avg(F.abs("contribution")).alias("mean_abs_contribution")
    )
    window = Window.orderBy(mean.desc(), "feature")
    total = F.sum(mean).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return means.withColumns(
        {
            "influence_share": safe_divide(mean, total),
            "influence_rank": row_number().over(window),
        }
    )

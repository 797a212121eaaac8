"""Tests for model scoring, evaluation and explainability against brute-force references on small datasets."""

from __future__ import annotations

import math
import random
from decimal import Decimal
from itertools import permutations, product
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col

from riskloom.functions.metrics import margin_to_score
from riskloom.models import tree_shap
from riskloom.models.dependence import partial_dependence
from riskloom.models.logistic_audit import fit_logistic_coefficients
from riskloom.models.scorecard import Scorecard, reason_codes
from riskloom.models.trees import Leaf, Split, TreeEnsemble
from riskloom.plans import scoring
from tests.building import make_df
from tests.comparing import assert_same_rows

SCORED_SCHEMA = "score decimal(7,6), target smallint"
APPLICANTS_SCHEMA = "sk_id_curr bigint, x decimal(14,3), y bigint, job string"
JOB_CATEGORIES = ("cook", "Cook", "o'er, \\ sea")


def random_tree(rng: random.Random, depth: int) -> Leaf | Split:
    if depth == 0:
        return Leaf(
            rng.randint(1, 50), Decimal(rng.randint(-(10**9), 10**9 // 2)).scaleb(-9)
        )
    left = random_tree(rng, depth - 1)
    right = random_tree(rng, rng.randrange(depth))
    feature = rng.choice(["x", "y", "job"])
    rule = (
        {"categories": tuple(rng.sample(JOB_CATEGORIES, 2))}
        if feature == "job"
        else {"threshold": rng.choice([0.3, 1.0])}
    )
    return Split(
        left.cover + right.cover,
        feature,
        left,
        right,
        missing_left=rng.random() < 0.5,
        **rule,
    )


MODEL = TreeEnsemble(
    tuple(
        random_tree(random.Random(seed), depth)
        for seed, depth in enumerate([0, 1, 3, 4, 4, 5])
    )
)
APPLICANT_ROWS = [
    {"sk_id_curr": key, "x": x, "y": y, "job": job}
    for key, (x, y, job) in enumerate(
        product([None, 0.3, 0.301, 2], [None, 1, 2], [None, "unseen", *JOB_CATEGORIES])
    )
]


def expected_margin_given(known_features: dict, trees=MODEL.trees) -> float:
    """Return the expected margin conditioned on the known feature values."""
    total = 0.0
    for node in trees:
        if isinstance(node, Leaf):
            total += float(node.value)
        elif node.feature not in known_features:
            total += (
                sum(
                    child.cover * expected_margin_given(known_features, [child])
                    for child in (node.left, node.right)
                )
                / node.cover
            )
        elif (value := known_features[node.feature]) is None:
            total += expected_margin_given(
                known_features, [node.left if node.missing_left else node.right]
            )
        else:
            goes_left = (
                value in node.categories
                if node.threshold is None
                else value <= node.threshold
            )
            total += expected_margin_given(
                known_features, [node.left if goes_left else node.right]
            )
    return total


def test_tree_splits_handle_thresholds_categories_and_nulls(spark):
    margins_df = (
        make_df(spark, APPLICANTS_SCHEMA, APPLICANT_ROWS)
        .repartition(2)
        .select("sk_id_curr", MODEL.margin())
    )
    assert dict(margins_df.collect()) == {
        row["sk_id_curr"]: round(Decimal(expected_margin_given(row)), 9)
        for row in APPLICANT_ROWS
    }


@pytest.mark.parametrize("batch_size", [3, 1000])
def test_tree_shap_matches_mean_contribution_over_all_feature_permutations(
    spark, set_conf, batch_size
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", batch_size)

    def marginal_contribution(row: dict, feature: str, order: tuple[str, ...]) -> float:
        known_features = {name: row[name] for name in order[: order.index(feature)]}
        return expected_margin_given(
            known_features | {feature: row[feature]}
        ) - expected_margin_given(known_features)

    orderings = list(permutations(MODEL.features))
    expected = [
        (
            row["sk_id_curr"],
            feature,
            fmean(marginal_contribution(row, feature, order) for order in orderings),
            expected_margin_given({}),
        )
        for row, feature in product(APPLICANT_ROWS, MODEL.features)
    ]
    assert_same_rows(
        tree_shap.tree_shap_values(
            MODEL, make_df(spark, APPLICANTS_SCHEMA, APPLICANT_ROWS).coalesce(1)
        ),
        expected,
    )


@pytest.mark.parametrize("people", [APPLICANT_ROWS, []], ids=["applicants", "nobody"])
def test_partial_dependence_matches_brute_force_rescoring(spark, people):
    grid = [Decimal("0.0"), Decimal("0.3"), Decimal("0.4"), Decimal("1.0")]
    expected = []
    for feature, value in product(["x", "y", "unused"], grid):
        scores = [
            round(
                1
                / (1 + math.exp(-expected_margin_given(row | {feature: float(value)}))),
                6,
            )
            for row in people
        ]
        expected.append(
            (
                feature,
                value,
                fmean(scores) if scores else None,
                sum(score >= 0.15 for score in scores),
            )
        )
    result_df = partial_dependence(
        MODEL,
        make_df(spark, APPLICANTS_SCHEMA, people),
        dict.fromkeys(["x", "y", "unused"], grid),
    )
    assert_same_rows(result_df, expected)


def test_extreme_margins_saturate_to_zero_or_one(spark):
    margins_df = make_df(spark, "margin double", [(-1e12,), (0.0,), (1e12,)])
    assert [
        score
        for (score,) in margins_df.select(margin_to_score(col("margin"))).collect()
    ] == [0, Decimal("0.5"), 1]


def test_reason_codes_rank_positive_contributions_and_break_ties_by_name(spark):
    scorecard = Scorecard.from_table(
        make_df(spark, "scorecard", [("intercept", 1, -6), ("y", 3, 1), ("x", 0, 1)])
    )
    population_df = make_df(
        spark,
        APPLICANTS_SCHEMA,
        [(0, 0.1, 1, None), (1, 0.1, 1, None), (2, 0.1, 1, None)],
    )
    applicants_df = make_df(
        spark, APPLICANTS_SCHEMA, [(1, 2.1, None, None), (2, 0.1, 0, None)]
    )
    score = Decimal("0.289050")
    expected = [
        (1, 1, "x", 2.0, False, score, "refuse"),
        (1, 2, "y", 2.0, True, score, "refuse"),
    ]
    assert_same_rows(reason_codes(scorecard, applicants_df, population_df), expected)


@pytest.fixture(scope="module")
def tied_scores() -> list[tuple[float, int]]:
    rng = random.Random(6)
    scores = [
        rng.choice([0, 0.5, 1, rng.randint(0, 30) / 10_000, rng.randint(0, 20) / 20])
        for _ in range(400)
    ]
    return [
        (score, 1 if rng.random() < 0.1 + score / 2 else rng.choice([0, 0, 2]))
        for score in scores
    ]


def test_logistic_fit_converges_to_zero_gradient(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(200, 2)) * [1, 1e6]
    y = (x[:, 0] + rng.normal(size=200) / 10 > 1).astype(int)
    x[::5, 1] = np.nan
    rows = [
        (int(label), a, None if np.isnan(b) else b, 7, None)
        for label, (a, b) in zip(y, x.tolist())
    ]
    applicants_df = make_df(
        spark, "target smallint, a double, b double, constant int, empty int", rows
    )
    features = ["a", "b", "constant", "empty"]
    coefs = {
        row.feature: row.coefficient
        for row in fit_logistic_coefficients(applicants_df, features).collect()
    }

    imputed = np.where(np.isnan(x), np.nanmean(x, axis=0), x)
    design_matrix = np.column_stack(
        [(imputed - imputed.mean(axis=0)) / imputed.std(axis=0), np.ones(200)]
    )
    weights = np.array([coefs["a"], coefs["b"], coefs["intercept"]])
    gradient = design_matrix.T @ (
        1 / (1 + np.exp(-design_matrix @ weights)) - y
    ) + weights * [1, 1, 0]
    assert np.abs(gradient).max() < 1e-8
    assert coefs["constant"] == coefs["empty"] == 0
    assert fit_logistic_coefficients(
        applicants_df.where("target = 0"), features
    ).isEmpty()


def test_encoding_uses_training_statistics_only(spark, warehouse):
    jobs = ["b", "b", "a", "B", None]
    train_df = make_df(
        spark,
        APPLICANTS_SCHEMA,
        [(key, key, None, job) for key, job in enumerate(jobs)],
    )
    scoring.fit_encoding(train_df, ["x", "y"], ["job"], warehouse)

    test_df = make_df(
        spark,
        APPLICANTS_SCHEMA,
        [(1, None, None, "b"), (2, 9, 1, "B"), (3, 9, 1, "a"), (4, 9, 1, "new")],
    )
    expected = [
        (1, [2.0, 0.0], [0]),
        (2, [9.0, 1.0], [1]),
        (3, [9.0, 1.0], [2]),
        (4, [9.0, 1.0], [3]),
    ]
    assert_same_rows(scoring.apply_encoding(test_df, warehouse), expected)

"""Batch scoring with the production models, and feature encoding for inference."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskloom.functions.metrics import (
    REFUSAL_THRESHOLD,
    score_to_decision,
    margin_to_score,
)
from riskloom.models.encoding import encode, fit_category_codes, fit_means
from riskloom.models.scorecard import Scorecard, reason_codes
from riskloom.models.trees import TreeEnsemble
from riskloom.schemas import APPLICANT_ID, TARGET
from riskloom.sources.warehouse import Table, Warehouse

SCORES_TABLE = "scores.applicants"
REASONS_TABLE = "scores.reasons"
FITTED_MEANS_TABLE = "features.fitted_means"
FITTED_CODES_TABLE = "features.fitted_codes"


def score_applicants(
    model: Scorecard | TreeEnsemble,
    applicants: DataFrame,
    passthrough_cols: Sequence[str] = (APPLICANT_ID,),
    threshold: Decimal = REFUSAL_THRESHOLD,
) -> DataFrame:
    """Return ``passthrough_cols`` with the model's ``margin``, ``score`` and ``decision``. Requires no shuffle."""
    scored = applicants.select(
        *passthrough_cols, model.margin().alias("margin")
    ).withColumn("score", margin_to_score(col("margin")))
    return scored.withColumn("decision", score_to_decision(col("score"), threshold))


def score_with_models(
    models: Mapping[str, Scorecard | TreeEnsemble], applicants: DataFrame
) -> DataFrame:
    """Return one ``(target, model, score)`` row per labelled applicant and model, using a single scan."""
    scores = applicants.select(
        TARGET,
        *[
            margin_to_score(model.margin()).alias(name)
            for name, model in models.items()
        ],
    )
    return scores.unpivot(TARGET, list(models), "model", "score")


def publish_scores(
    model: Scorecard | TreeEnsemble, applicants: DataFrame, warehouse: Warehouse
) -> Table:
    """Overwrite :data:`SCORES_TABLE` with this run's scores and decisions."""
    table = warehouse[SCORES_TABLE]
    table.replace(score_applicants(model, applicants))
    return table


def publish_reasons(
    scorecard: Scorecard,
    applicants: DataFrame,
    population: DataFrame,
    warehouse: Warehouse,
) -> Table:
    """Overwrite :data:`SCORES_TABLE` with the scores and :data:`REASONS_TABLE` with their reason codes."""
    scores = score_applicants(scorecard, applicants)
    reasons = reason_codes(scorecard, applicants, population)
    warehouse.replace_all({SCORES_TABLE: scores, REASONS_TABLE: reasons})
    return warehouse[REASONS_TABLE]


def fit_encoding(
    train: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    warehouse: Warehouse,
) -> None:
    """Fit imputation means and category codes on the training set and save them to the features layer."""
    warehouse[FITTED_MEANS_TABLE].replace(fit_means(train, numeric_cols))
    warehouse[FITTED_CODES_TABLE].replace(fit_category_codes(train, categorical_cols))


def apply_encoding(
    df: DataFrame,
    warehouse: Warehouse,
    passthrough_cols: Sequence[str] = (APPLICANT_ID,),
) -> DataFrame:
    """Impute and encode ``df`` using the means and category codes saved by :func:`fit_encoding`."""
    return encode(
        df,
        warehouse[FITTED_MEANS_TABLE].read(),
        warehouse[FITTED_CODES_TABLE].read(),
        passthrough_cols,
    )

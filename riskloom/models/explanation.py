"""SHAP explanations and feature importance stability for trained models."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import GBTClassificationModel, LogisticRegressionModel
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    desc,
    expr,
    lit,
    posexplode_outer,
    row_number,
    sort_array,
    stddev_samp,
    struct,
)

from riskloom.functions.columns import name_at, sql_array, sql_doubles
from riskloom.models import tree_shap
from riskloom.models.preparation import ModelInputs
from riskloom.models.training import Learner, TrainedModel, fit_models, fold_of, forest
from riskloom.models.trees import TreeEnsemble
from riskloom.schemas import APPLICANT_ID
from riskloom.session import run_concurrently


def _slot_name(slot: int) -> str:
    return f"_slot_{slot}"


def load_tree_ensemble(spark: SparkSession, model: TrainedModel) -> TreeEnsemble:
    """Load a saved model's trees, scaled so their outputs sum to a probability (random forest) or log-odds (GBT).

    MLlib exposes tree nodes to Python only through the saved model data.
    """
    if model.folder is None:
        raise ValueError("save the model before explaining it")
    # MLlib's GBT margin is half the log-odds, and a random forest averages its trees.
    scale = (
        2
        if isinstance(model.predictor, GBTClassificationModel)
        else 1 / model.predictor.getNumTrees
    )
    weights = [scale * weight for weight in model.predictor.treeWeights]
    slot_names = list(map(_slot_name, range(model.predictor.numFeatures)))
    return TreeEnsemble.from_saved_nodes(
        spark.read.parquet(f"{model.folder}/predictor/data"), slot_names, weights
    )


def _with_slot_columns(
    model: TrainedModel, applicants: DataFrame, keep_columns: Sequence[str]
) -> DataFrame:
    """Return ``keep_columns``, the predicted ``probability`` and one column per feature vector slot."""
    slot_exprs = [
        f"_prepared[{slot}] AS {_slot_name(slot)}"
        for slot in range(model.predictor.numFeatures)
    ]
    predictions = model.predict(
        applicants.withColumn("_prepared", model.preparation.array()),
        [*keep_columns, "_prepared"],
    )
    return predictions.selectExpr("*", *slot_exprs)


def _build_explanation_rows(
    model: TrainedModel, applicants: DataFrame, contributions: Column, base_value: float
) -> DataFrame:
    """Explode ``contributions``, an array expression over the slot columns, into one row per applicant and feature."""
    exploded_contributions = posexplode_outer(contributions).alias(
        "position", "contribution"
    )
    return (
        _with_slot_columns(model, applicants, [APPLICANT_ID])
        .select(APPLICANT_ID, "probability", exploded_contributions)
        .withColumns(
            {
                "feature": name_at(list(model.preparation.slots)),
                "base_value": lit(base_value),
            }
        )
        .select(APPLICANT_ID, "feature", "contribution", "base_value", "probability")
    )


def explain(
    model: TrainedModel, applicants: DataFrame, background_df: DataFrame
) -> DataFrame:
    """Compute feature contributions for any saved model. Only logistic regression uses ``background_df``."""
    if isinstance(model.predictor, LogisticRegressionModel):
        return explain_logistic(model, applicants, background_df)
    return explain_trees(model, applicants)


def explain_trees(model: TrainedModel, applicants: DataFrame) -> DataFrame:
    """Compute exact SHAP values per applicant and feature for a saved random forest or GBT model.

    ``base_value`` and an applicant's contributions sum to the predicted probability for a random forest, or the
    log-odds for a GBT model. A categorical feature's contribution is the sum over its one-hot indicators.
    """
    trees = load_tree_ensemble(applicants.sparkSession, model)
    slot_groups = [
        list(map(_slot_name, slots)) for slots in model.preparation.slots.values()
    ]
    return _build_explanation_rows(
        model,
        applicants,
        tree_shap.contributions(trees, slot_groups),
        tree_shap.base_value(trees),
    )


def compute_tree_contributions(
    model: TrainedModel,
    applicants: DataFrame,
    keep_columns: Sequence[str] = (APPLICANT_ID,),
) -> DataFrame:
    """Like :func:`explain_trees`, but return one row per applicant with ``contributions`` ordered by feature name."""
    trees = load_tree_ensemble(applicants.sparkSession, model)
    slot_groups = [
        list(map(_slot_name, slots))
        for _, slots in sorted(model.preparation.slots.items())
    ]
    return _with_slot_columns(model, applicants, keep_columns).select(
        *keep_columns,
        "probability",
        tree_shap.contributions(trees, slot_groups).alias("contributions"),
        lit(tree_shap.base_value(trees)).alias("base_value"),
    )


def explain_logistic(
    model: TrainedModel, applicants: DataFrame, background_df: DataFrame
) -> DataFrame:
    """Compute a logistic model's SHAP values in log-odds per applicant and feature, relative to ``background_df``."""
    background_features = background_df.select(model.preparation.vector())
    means = (
        background_features.select(Summarizer.mean(col("features")))
        .first()[0]
        .toArray()
        .tolist()
    )
    weights = model.predictor.coefficients.toArray().tolist()

    def build_contribution_expr(slots: Sequence[int]) -> str:
        terms = [
            f"{weights[slot]!r}D * ({_slot_name(slot)} - {means[slot]!r}D)"
            for slot in slots
            if weights[slot]
        ]
        return " + ".join(["0D", *terms])

    contributions = expr(
        sql_array(map(build_contribution_expr, model.preparation.slots.values()))
    )
    base_value = math.fsum(
        [
            model.predictor.intercept,
            *(weight * mean for weight, mean in zip(weights, means)),
        ]
    )
    return _build_explanation_rows(model, applicants, contributions, base_value)


def importance_stability(
    applicants: DataFrame,
    feature_columns: Sequence[str],
    learner: Learner = forest,
    n_folds: int = 5,
    top_k: int = 10,
) -> DataFrame:
    """Measure how each numeric feature's importance and rank vary across tree models that each hold out one fold."""
    spark = applicants.sparkSession

    def compute_fold_importances(holdout_fold: int) -> list[float]:
        [model] = fit_models(
            applicants.where(fold_of(n_folds) != holdout_fold),
            ModelInputs(feature_columns),
            [learner],
        )
        return model.predictor.featureImportances.toArray().tolist()

    importances_sql = sql_array(
        map(
            sql_doubles,
            run_concurrently(spark, compute_fold_importances, range(n_folds)),
        )
    )
    ranked = (
        spark.sql(f"SELECT posexplode({importances_sql}) AS (fold, importances)")
        .selectExpr("fold", "posexplode(importances) AS (position, importance)")
        .withColumn("feature", name_at(feature_columns))
        .withColumn(
            "rank",
            row_number().over(
                Window.partitionBy("fold").orderBy(desc("importance"), "feature")
            ),
        )
    )
    return ranked.groupBy("feature").agg(
        sort_array(collect_list(struct("fold", "importance"))).importance.alias(
            "importances"
        ),
        avg("importance").alias("mean_importance"),
        stddev_samp("importance").alias("std_importance"),
        avg("rank").alias("mean_rank"),
        avg((col("rank") <= top_k).cast("int")).alias("top_k_share"),
    )

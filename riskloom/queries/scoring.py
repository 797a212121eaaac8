"""Scoring, evaluation and explainability queries for the stored scorecard and tree ensemble."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from riskloom.features.application import EXTERNAL_SCORE_COLUMNS
from riskloom.functions.columns import string_array
from riskloom.functions.metrics import score_to_decision, margin_to_score
from riskloom.models import dependence, evaluation, scorecard, tree_shap, trees
from riskloom.plans import scoring
from riskloom.schemas import TARGET
from riskloom.sources.tables import read_table, read_tables
from riskloom.sources.warehouse import Warehouse

SEGMENT_COLUMNS = [
    "code_gender",
    "name_contract_type",
    "name_education_type",
    "name_family_status",
]


def stored_scorecard(spark: SparkSession, data_dir: str) -> scorecard.Scorecard:
    return scorecard.Scorecard.from_table(read_table(spark, data_dir, "scorecard"))


def load_tree_ensemble(spark: SparkSession, data_dir: str) -> trees.TreeEnsemble:
    return trees.TreeEnsemble.from_table(read_table(spark, data_dir, "model_trees"))


def _score_with_scorecard(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    labelled_df = read_table(spark, data_dir, "application_train")
    return scoring.score_applicants(
        stored_scorecard(spark, data_dir), labelled_df, [TARGET, *keep]
    )


def score_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scorecard's default probability and decision for each new applicant."""
    applicants = read_table(spark, data_dir, "application_test")
    return scoring.publish_scores(
        stored_scorecard(spark, data_dir), applicants, Warehouse.temporary(spark)
    ).read()


def score_with_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tree model's default probability and decision for each new applicant."""
    return scoring.score_applicants(
        load_tree_ensemble(spark, data_dir),
        read_table(spark, data_dir, "application_test"),
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC-AUC and KS statistic of each stored model."""
    models = {
        "scorecard": stored_scorecard(spark, data_dir),
        "model_trees": load_tree_ensemble(spark, data_dir),
    }
    scores = scoring.score_with_models(
        models, read_table(spark, data_dir, "application_train")
    )
    metrics = evaluation.ranking_quality(scores, ["model"]).drop("average_precision")
    model_names = spark.range(1, numPartitions=1).select(
        explode(string_array(models)).alias("model")
    )
    return model_names.join(metrics, "model", "left").fillna(
        0, ["n_defaults", "n_others"]
    )


def precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scorecard's full precision-recall and ROC curves, and its average precision."""
    return evaluation.precision_recall(_score_with_scorecard(spark, data_dir))


def threshold_cost(
    spark: SparkSession, data_dir: str, fp_cost: int = 1, fn_cost: int = 5
) -> DataFrame:
    """Compute the cost of the scorecard's false positives and false negatives (missed defaults) at each threshold."""
    return evaluation.threshold_cost(
        _score_with_scorecard(spark, data_dir), fp_cost, fn_cost
    )


def score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the scorecard's predicted default rates with observed rates across ten risk bands."""
    return evaluation.score_bands(_score_with_scorecard(spark, data_dir))


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each stored model's score drift between the training population and new applicants."""
    models = {
        "scorecard": stored_scorecard(spark, data_dir),
        "model_trees": load_tree_ensemble(spark, data_dir),
    }
    train, test = read_tables(
        spark, data_dir, ["application_train", "application_test"]
    ).values()
    unlabelled_df = test.withColumn(TARGET, lit(None))
    return evaluation.score_drift(
        scoring.score_with_models(models, train),
        scoring.score_with_models(models, unlabelled_df),
    )


def segment_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the scorecard's error rates and ranking metrics across applicant segments."""
    return evaluation.segment_error_rates(
        _score_with_scorecard(spark, data_dir, *SEGMENT_COLUMNS), SEGMENT_COLUMNS
    )


def decision_swap_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a swap-set analysis to measure the impact of replacing the scorecard with the tree model."""
    decision_cols = {
        "scorecard_decision": score_to_decision(
            margin_to_score(stored_scorecard(spark, data_dir).margin())
        ),
        "trees_decision": score_to_decision(
            margin_to_score(load_tree_ensemble(spark, data_dir).margin())
        ),
    }
    decisions_df = read_table(spark, data_dir, "application_train").withColumns(
        decision_cols
    )
    return evaluation.swap_sets(decisions_df, list(decision_cols))


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a monotonic calibration mapping from the tree model's scores to observed default rates."""
    labelled_df = read_table(spark, data_dir, "application_train")
    return evaluation.calibrate_scores(
        scoring.score_applicants(
            load_tree_ensemble(spark, data_dir), labelled_df, [TARGET]
        )
    )


def linear_shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each new applicant's scorecard margin into per-feature SHAP values."""
    applicants, population = read_tables(
        spark, data_dir, ["application_test", "application_train"]
    ).values()
    return scorecard.linear_shap_values(
        stored_scorecard(spark, data_dir), applicants, population
    )


def reason_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new applicant's decision and the three features that increase their risk the most."""
    applicants, population = read_tables(
        spark, data_dir, ["application_test", "application_train"]
    ).values()
    model = stored_scorecard(spark, data_dir)
    return scoring.publish_reasons(
        model, applicants, population, Warehouse.temporary(spark)
    ).read()


def tree_shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each new applicant's tree model margin into exact SHAP values."""
    return tree_shap.tree_shap_values(
        load_tree_ensemble(spark, data_dir),
        read_table(spark, data_dir, "application_test"),
    )


def global_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the tree model's features by mean SHAP importance over the training set."""
    population = read_table(spark, data_dir, "application_train")
    return tree_shap.rank_feature_importance(
        tree_shap.tree_shap_values(load_tree_ensemble(spark, data_dir), population)
    )


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the partial dependence of the tree model's risk and refusals on each external score, from 0.0 to 1.0."""
    grid_values = [Decimal(i).scaleb(-1) for i in range(11)]
    population = read_table(spark, data_dir, "application_train")
    grids = dict.fromkeys(EXTERNAL_SCORE_COLUMNS, grid_values)
    return dependence.partial_dependence(
        load_tree_ensemble(spark, data_dir), population, grids
    )

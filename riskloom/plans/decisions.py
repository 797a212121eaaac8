"""Apply trained models: threshold selection, decisions with reason codes, and scoring of new deliveries."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    greatest,
    lit,
    negative,
    sort_array,
    transform,
)

from riskloom.functions.columns import string_array
from riskloom.functions.metrics import score_to_decision
from riskloom.models.evaluation import ranking_quality, threshold_cost
from riskloom.models.explanation import compute_tree_contributions
from riskloom.models.training import TrainedModel, boosted, fit_models
from riskloom.plans.end_to_end import build_modeling_table_from_files
from riskloom.plans.feature_layer import build_feature_layer
from riskloom.plans.training import fit_and_save, inputs_of, is_held_out, model_home
from riskloom.schemas import APPLICANT_ID, TARGET
from riskloom.sources import storage
from riskloom.sources.warehouse import Warehouse

DECISION_MODEL_NAME = "deciding"
CUTOFF_COSTS_TABLE = "scores.cutoff_costs"
DECISIONS_TABLE = "scores.decisions"
DELIVERY_SCORES_TABLE = "scores.delivery"
DELIVERY_QUALITY_TABLE = "scores.delivery_quality"


@dataclass(frozen=True)
class Policy:
    """A saved tree model and the probability of default at or above which an applicant is declined."""

    model: TrainedModel
    threshold: Decimal

    def save(self, spark: SparkSession) -> None:
        storage.write_text(
            spark,
            f"{self.model.folder}/policy.json",
            json.dumps({"threshold": str(self.threshold)}),
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Policy:
        """Load the policy of the latest model in ``model_dir`` that has a saved threshold."""
        model = TrainedModel.load(spark, model_dir, having="policy.json")
        return cls(
            model,
            Decimal(
                json.loads(storage.read_text(spark, f"{model.folder}/policy.json"))[
                    "threshold"
                ]
            ),
        )

    def decide(
        self,
        applicants: DataFrame,
        keep: Sequence[str] = (APPLICANT_ID,),
        n_reasons: int = 3,
    ) -> DataFrame:
        """Return the output of :func:`compute_tree_contributions` with ``threshold``, ``decision`` and ``reasons``.

        The reasons are the features that increase risk the most, with ties broken by name. No shuffle is needed.
        """
        feature_names = string_array(sorted(self.model.preparation.slots))
        negated_contributions = arrays_zip(
            transform("contributions", negative).alias("fall"),
            feature_names.alias("name"),
        )
        risk_factors = sort_array(
            F.filter(negated_contributions, lambda x: x["fall"] < 0)
        )
        return compute_tree_contributions(self.model, applicants, keep).select(
            *keep,
            "probability",
            lit(self.threshold).cast("decimal(3,2)").alias("threshold"),
            score_to_decision(col("probability"), self.threshold).alias("decision"),
            F.slice(risk_factors["name"], 1, n_reasons).alias("reasons"),
            "contributions",
            "base_value",
        )


def train_and_decide(
    tables: Mapping[str, DataFrame],
    warehouse: Warehouse,
    fp_cost: int = 1,
    fn_cost: int = 5,
) -> DataFrame:
    """Fit boosted trees on the modelling table, select a threshold and make decisions for holdout and new applicants.

    The threshold minimises cost on the holdout set, where declining a good applicant costs ``fp_cost`` and approving
    a defaulter costs ``fn_cost``. The cost of every threshold is written to :data:`CUTOFF_COSTS_TABLE`. Decisions are
    made with the saved and reloaded :class:`Policy`, written to :data:`DECISIONS_TABLE` and returned.
    """
    spark = warehouse.spark
    model_dir = model_home(warehouse, DECISION_MODEL_NAME)
    features_df = build_feature_layer(tables, warehouse).read()
    is_labelled = col("dataset") == "train"
    [fitted_model] = fit_models(
        features_df.where(is_labelled & ~is_held_out()),
        inputs_of(features_df),
        [boosted],
    )
    model = fitted_model.save(spark, model_dir)

    # Cast to decimal so that a probability of 0.29 meets the 0.29 threshold; as a double, 0.29 * 100 is below 29.
    holdout_df = model.predict(features_df.where(is_labelled & is_held_out()), [TARGET])
    scored_df = holdout_df.withColumn(
        "score", col("probability").cast("decimal(25,20)")
    )
    warehouse[CUTOFF_COSTS_TABLE].replace(threshold_cost(scored_df, fp_cost, fn_cost))
    best_cutoff = warehouse[CUTOFF_COSTS_TABLE].read().where("is_best").first()
    Policy(model, best_cutoff.threshold).save(spark)

    unseen_df = features_df.where(~is_labelled | is_held_out()).replace(
        "train", "holdout", "dataset"
    )
    decisions_df = Policy.load(spark, model_dir).decide(
        unseen_df, ["dataset", APPLICANT_ID, TARGET]
    )
    columns = decisions_df.columns
    columns.insert(
        columns.index("decision"),
        lit(best_cutoff.cost).cast("bigint").alias("holdout_cost"),
    )
    warehouse[DECISIONS_TABLE].replace(decisions_df.select(*columns))
    return warehouse[DECISIONS_TABLE].read()


def train_on_full_dataset(
    model_name: str, tables: Mapping[str, DataFrame], warehouse: Warehouse
) -> str:
    """Fit the named model on all labelled rows of the modelling table, save it and return its directory."""
    labelled_df = (
        build_feature_layer(tables, warehouse).read().where("dataset = 'train'")
    )
    fit_and_save(labelled_df, inputs_of(labelled_df), [model_name], warehouse)
    return model_home(warehouse, model_name)


def score_delivery(input_dir: str, model_dir: str, warehouse: Warehouse) -> DataFrame:
    """Score the applicants in a directory of raw files with the model saved in ``model_dir``, without refitting.

    The files pass through all layers of ``warehouse``, which stores their rejects. Overwrites
    :data:`DELIVERY_SCORES_TABLE` with the probabilities, and :data:`DELIVERY_QUALITY_TABLE` with metrics computed
    against the delivered labels. Returns the scores with an ``auc`` column.
    """
    model = TrainedModel.load(warehouse.spark, model_dir)
    applicants = build_modeling_table_from_files(input_dir, warehouse).read()
    has_history = greatest(*[name for name in applicants.columns if "_n_" in name]) > 0
    passthrough_columns = ["dataset", APPLICANT_ID, TARGET, "has_history"]
    scores_table = warehouse[DELIVERY_SCORES_TABLE]
    quality_table = warehouse[DELIVERY_QUALITY_TABLE]
    scores_table.replace(
        model.predict(
            applicants.withColumn("has_history", has_history), passthrough_columns
        )
    )
    quality_table.replace(
        ranking_quality(
            scores_table.read()
            .where("dataset = 'train'")
            .withColumnRenamed("probability", "score")
        )
    )
    return scores_table.read().withColumn(
        "auc", quality_table.read().select("auc").scalar()
    )

"""The production linear scorecard: scoring, SHAP values and reason codes."""

from __future__ import annotations

import math
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
)

from riskloom.functions.columns import quoted, sql_array, sql_sum, sql_text
from riskloom.functions.metrics import (
    REFUSAL_THRESHOLD,
    score_to_decision,
    margin_to_score,
)
from riskloom.schemas import APPLICANT_ID

INTERCEPT = "intercept"
MAX_TERMS = 10_000

_CONTRIBUTIONS_TYPE = "array<struct<feature string, feature_value double, contribution double, was_missing boolean>>"


class Term(NamedTuple):
    feature: str
    fill_value: Decimal
    weight: Decimal

    @property
    def value(self) -> str:
        """SQL expression for the feature value, with nulls replaced by ``fill_value``."""
        return f"coalesce(double({quoted(self.feature)}), {self.fill_value:f}D)"


@dataclass(frozen=True)
class Scorecard:
    """Linear model of the log-odds of default: an intercept plus weighted features, with nulls imputed."""

    intercept: float
    terms: tuple[Term, ...]

    @classmethod
    def from_table(cls, table: DataFrame) -> Scorecard:
        """Load ``(feature, fill_value, weight)`` rows. The ``intercept`` row always uses its fill value."""
        terms = sorted(
            Term(*row) for row in table.select(*Term._fields).take(MAX_TERMS + 1)
        )
        if len(terms) > MAX_TERMS:
            raise ValueError(f"a scorecard may have at most {MAX_TERMS} rows")
        intercept = sum(
            float(term.weight * term.fill_value)
            for term in terms
            if term.feature == INTERCEPT
        )
        return cls(
            float(intercept), tuple(term for term in terms if term.feature != INTERCEPT)
        )

    @property
    def features(self) -> list[str]:
        return [term.feature for term in self.terms]

    def margin(self) -> Column:
        products = [f"{term.weight:f}D * {term.value}" for term in self.terms]
        return expr(sql_sum([f"{self.intercept!r}D", *products]))

    def baselines(self, population: DataFrame) -> list[float | None]:
        """Return each feature's mean after imputation, or None for each if the population is empty.

        The sums are exact, so a value equal to the mean gets a contribution of exactly 0.
        """
        aggs = [
            f"struct(count({name}) AS n, sum({name} + 0BD) AS total)"
            for name in map(quoted, self.features)
        ]
        n_rows, *feature_stats = population.selectExpr("count(*)", *aggs).first()
        return [
            (
                float(
                    (Fraction(total or 0) + (n_rows - n) * Fraction(term.fill_value))
                    / n_rows
                )
                if n_rows
                else None
            )
            for term, (n, total) in zip(self.terms, feature_stats)
        ]

    def contributions(self, baselines: list[float | None]) -> Column:
        """Build an array of ``(feature, feature_value, contribution, was_missing)`` structs, one per term."""
        array_sql = sql_array(
            f"""struct({sql_text(term.feature)}, {term.value},
                       {term.weight:f}D * ({term.value} - {"NULL" if baseline is None else f"{baseline!r}D"}),
                       {quoted(term.feature)} IS NULL)"""
            for term, baseline in zip(self.terms, baselines)
        )
        return expr(array_sql).cast(_CONTRIBUTIONS_TYPE)


def linear_shap_values(
    model: Scorecard, applicants: DataFrame, population: DataFrame
) -> DataFrame:
    """Decompose each applicant's margin into ``base_value`` and one contribution per feature.

    A contribution is the weight times the deviation from the population mean, which is the Shapley value
    of a linear model with independent features (Lundberg and Lee, 2017).
    """
    means = model.baselines(population)
    base_value = None
    if None not in means:
        base_value = model.intercept + math.fsum(
            float(term.weight) * mean for term, mean in zip(model.terms, means)
        )
    shap_df = applicants.select(APPLICANT_ID, inline(model.contributions(means))).drop(
        "was_missing"
    )
    return shap_df.withColumn("base_value", lit(base_value).cast("double"))


def reason_codes(
    model: Scorecard,
    applicants: DataFrame,
    population: DataFrame,
    k: int = 3,
    threshold: Decimal = REFUSAL_THRESHOLD,
) -> DataFrame:
    """Return up to ``k`` features that increase each applicant's risk the most, with the score and decision.

    Contributions are ranked in an array within each row to avoid a shuffle.
    """
    adverse = F.filter(
        model.contributions(model.baselines(population)), lambda x: x.contribution > 0
    )
    sortable = transform(
        adverse, lambda x: struct((-x.contribution).alias("order"), x.alias("part"))
    )
    scored_df = applicants.withColumn("_score", margin_to_score(model.margin()))
    top_reasons = posexplode(F.slice(sort_array(sortable), 1, k)).alias(
        "slot", "reason"
    )
    return scored_df.select(APPLICANT_ID, "_score", top_reasons).select(
        APPLICANT_ID,
        (col("slot") + 1).alias("reason_rank"),
        "reason.part.feature",
        "reason.part.contribution",
        "reason.part.was_missing",
        col("_score").alias("score"),
        score_to_decision(col("_score"), threshold).alias("decision"),
    )

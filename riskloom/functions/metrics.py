"""Expressions for scores, decisions and ranking metrics.

The metric aggregates expect one row per distinct score, with the counts ``n_defaults`` and ``n_others``, their
cumulative sums ``*_below`` and their totals ``*_total``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, floor, lit, when
from pyspark.sql.types import DecimalType

from riskloom.functions.columns import safe_divide

SCORE_TYPE = DecimalType(7, 6)
REFUSAL_THRESHOLD = Decimal("0.15")


def margin_to_score(margin: Column) -> Column:
    """Convert a log-odds margin to a probability of default, rounded half up to six decimal places."""
    millionths = floor(1e6 / (1.0 + exp(-margin.cast("double"))) + 0.5)
    return (millionths * lit(Decimal("0.000001"))).cast(SCORE_TYPE)


def score_to_decision(score: Column, threshold: Decimal = REFUSAL_THRESHOLD) -> Column:
    return when(score >= lit(threshold), "refuse").otherwise("approve")


def true_positives() -> Column:
    """Count the defaults at or above this row's score."""
    return col("n_defaults_total") - col("n_defaults_below")


def false_positives() -> Column:
    """Count the non-defaults at or above this row's score."""
    return col("n_others_total") - col("n_others_below")


def precision() -> Column:
    return safe_divide(true_positives(), true_positives() + false_positives())


def auc() -> Column:
    """Compute ROC AUC: the fraction of default/non-default pairs where the default scores higher; ties count half."""
    concordant_pairs = F.sum(
        col("n_defaults") * (col("n_others_below") + col("n_others") / 2)
    )
    return safe_divide(
        concordant_pairs, F.sum("n_defaults").cast("double") * F.sum("n_others")
    )


def kolmogorov_smirnov() -> Column:
    """Compute the KS statistic: the maximum absolute difference between the true and false positive rates."""
    return F.max(
        F.abs(
            safe_divide(true_positives(), "n_defaults_total")
            - safe_divide(false_positives(), "n_others_total")
        )
    )


def average_precision() -> Column:
    """Average the precision at each score threshold, weighted by the increase in recall."""
    return safe_divide(F.sum(precision() * col("n_defaults")), F.sum("n_defaults"))

"""Application-level features: affordability, age, employment and external scores."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskloom.operators.frames import union_with_label
from riskloom.schemas import APPLICANT_ID

EXTERNAL_SCORE_COLUMNS = ["ext_source_1", "ext_source_2", "ext_source_3"]

# Each feature is null if an operand is null or a divisor is 0. Features are SQL strings so they can be
# saved with a model. A positive days_employed is a sentinel value for an unemployed applicant.
APPLICATION_FEATURES = {
    "credit_income_ratio": "try_divide(double(amt_credit), double(amt_income_total))",
    "annuity_income_ratio": "try_divide(double(amt_annuity), double(amt_income_total))",
    "credit_annuity_ratio": "try_divide(double(amt_credit), double(amt_annuity))",
    "age_years": "abs(days_birth / 365.25D)",
    "employment_age_ratio": "if(days_employed <= 0, abs(try_divide(days_employed, days_birth)), NULL)",
    "ext_source_mean": "try_divide(double({}), {})".format(
        " + ".join(f"coalesce({score}, 0)" for score in EXTERNAL_SCORE_COLUMNS),
        " + ".join(f"int({score} IS NOT NULL)" for score in EXTERNAL_SCORE_COLUMNS),
    ),
}
APPLICATION_FEATURE_COLUMNS = [
    f"{sql} AS {name}" for name, sql in APPLICATION_FEATURES.items()
]


def union_applicants(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union the train and test applicants, tagged by a ``dataset`` column. Test rows have a null label."""
    return union_with_label({"train": train_df, "test": test_df}, "dataset")


def build_application_features(applicants: DataFrame) -> DataFrame:
    """Compute one feature row for each row returned by :func:`union_applicants`."""
    return applicants.selectExpr("dataset", APPLICANT_ID, *APPLICATION_FEATURE_COLUMNS)

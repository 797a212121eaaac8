"""Data profiling of the stored tables and feature screening of the applicant columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, NumericType, StringType

from riskloom.operators import distributions, profiling, projections, screening
from riskloom.operators.frames import union_with_label
from riskloom.schemas import (
    APPLICANT_ID,
    ATTRIBUTES,
    NUMERIC_ATTRIBUTES,
    SOURCES,
    TARGET,
    TEXT_ATTRIBUTES,
)
from riskloom.sources.tables import read_table, read_tables

ID_COLUMNS = (APPLICANT_ID, "credit_id", "loan_id", "payment_id")
MONETARY_HISTORY_TABLES = (
    "bureau",
    "previous_application",
    "installments_payments",
    "credit_card_balance",
)
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def _read_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "application_train")


def _profile_tables(
    spark: SparkSession,
    data_dir: str,
    profile: Callable[[DataFrame], DataFrame],
    names: Iterable[str] = SOURCES,
) -> DataFrame:
    tables = read_tables(spark, data_dir, names)
    return union_with_label(
        {name: profile(df) for name, df in tables.items()}, "table_name"
    )


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five applicants, ordered by ID."""
    return projections.preview(
        _read_applicants(spark, data_dir), order_by=[APPLICANT_ID]
    )


def select_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the string columns of the applicant table."""
    return projections.select_by_type(_read_applicants(spark, data_dir), StringType)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of applicants."""
    return profiling.row_count(_read_applicants(spark, data_dir))


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of each stored table."""
    return _profile_tables(spark, data_dir, profiling.table_shape)


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type, non-null count and null fraction of each column in the stored tables."""
    return _profile_tables(spark, data_dir, profiling.column_info)


def null_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null fraction of each applicant column."""
    return profiling.null_fraction(_read_applicants(spark, data_dir))


def top_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 applicant columns with the most missing values."""
    return profiling.top_missing(_read_applicants(spark, data_dir))


def null_fraction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of null fractions across the applicant columns."""
    return profiling.null_fraction_summary(_read_applicants(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the proportion of applicants in each target class."""
    return profiling.class_balance(_read_applicants(spark, data_dir), TARGET)


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, range, mean and dispersion of each numeric column in the stored tables, excluding IDs."""
    tables = read_tables(spark, data_dir, SOURCES)
    numeric_tables = {
        name: projections.select_by_type(df, NumericType).drop(*ID_COLUMNS)
        for name, df in tables.items()
    }
    return profiling.profile_numeric_columns(numeric_tables)


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct count and mode frequency of each applicant column."""
    return profiling.column_cardinality(_read_applicants(spark, data_dir))


def column_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct count of each column in the stored tables, using bounded memory."""
    return profiling.column_cardinality_approx(read_tables(spark, data_dir, SOURCES))


def history_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each monetary column in the history tables."""

    def compute_quantiles(df: DataFrame) -> DataFrame:
        return profiling.quantiles_approx(
            projections.select_by_type(df, DecimalType), PERCENTILES
        )

    return _profile_tables(spark, data_dir, compute_quantiles, MONETARY_HISTORY_TABLES)


def column_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles and outlier counts for each numeric applicant column."""
    return distributions.column_quartiles(
        _read_applicants(spark, data_dir), NUMERIC_ATTRIBUTES
    )


def information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the information value (IV) of each numeric applicant column and each of its ten bins."""
    return distributions.information_value(
        _read_applicants(spark, data_dir), NUMERIC_ATTRIBUTES
    )


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute univariate ROC-AUC per numeric applicant column, to shortlist features and detect target leakage."""
    return distributions.feature_auc(
        _read_applicants(spark, data_dir), NUMERIC_ATTRIBUTES
    )


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-column drift between the training population and new applicants."""
    train, test = read_tables(
        spark, data_dir, ["application_train", "application_test"]
    ).values()
    return distributions.population_drift(train, test, ATTRIBUTES.columns)


def default_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the applicant count and default rate for each value of the categorical columns."""
    return screening.default_rate_by_category(
        _read_applicants(spark, data_dir), TEXT_ATTRIBUTES
    )


def target_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association of each numeric applicant column, and its missingness, with default."""
    return screening.target_association(
        _read_applicants(spark, data_dir), NUMERIC_ATTRIBUTES
    )


def redundant_feature_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly correlated pairs of numeric applicant columns."""
    return screening.redundant_pairs(
        _read_applicants(spark, data_dir), NUMERIC_ATTRIBUTES
    )

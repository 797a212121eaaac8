"""Data quality checks for staged applications and stored tables, and type casts for staged columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import coverage, integrity, projections
from riskloom.operators.cleaning import find_rejects
from riskloom.operators.frames import union_with_label
from riskloom.operators.partitioning import repartition_if_small
from riskloom.schemas import (
    APPLICANT_ID,
    APPLICATION_TRAIN,
    DECIMAL,
    MAX_TEXT_LENGTH,
    SOURCES,
    TARGET,
    TEXT_ATTRIBUTES,
)
from riskloom.sources.tables import read_table, read_tables

STAGED_TABLE = "application_staged"


def _read_staged_repartitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, STAGED_TABLE), "row_id")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each table's natural key is unique."""
    keys = {name: spec.key for name, spec in SOURCES.items()} | {
        STAGED_TABLE: APPLICATION_TRAIN.key
    }
    checks = {
        name: integrity.check_unique(read_table(spark, data_dir, name), key)
        for name, key in keys.items()
    }
    return union_with_label(checks, "table_name")


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged rows that would violate the applicant table's primary key."""
    staged_df, existing_df = read_tables(
        spark, data_dir, [STAGED_TABLE, "application_train"]
    ).values()
    return integrity.check_primary_key(staged_df, existing_df, APPLICANT_ID, "row_id")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged rows with a missing key or label."""
    return integrity.check_not_null(
        read_table(spark, data_dir, STAGED_TABLE), APPLICATION_TRAIN.required, "row_id"
    )


def check_max_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged strings that exceed the maximum column length."""
    return integrity.check_max_length(
        read_table(spark, data_dir, STAGED_TABLE),
        TEXT_ATTRIBUTES,
        MAX_TEXT_LENGTH,
        "row_id",
    )


def check_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged values that cannot be cast to their column's numeric type, with the failure reason."""
    return integrity.check_casts(
        _read_staged_repartitioned(spark, data_dir), APPLICATION_TRAIN, "row_id"
    )


def decimal_rounding_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the precision lost by rounding each decimal column to three decimal places."""
    return integrity.decimal_rounding_loss(
        _read_staged_repartitioned(spark, data_dir),
        APPLICATION_TRAIN.columns_of(DECIMAL),
    )


def rejected_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged applications rejected by the clean layer, with the reason and the offending columns."""
    staged_df = _read_staged_repartitioned(spark, data_dir)
    return find_rejects(staged_df, APPLICATION_TRAIN, ["row_id", "batch_no"]).drop(
        "n_records"
    )


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total rows, valid rows, new applicants and late-arriving rows per staging load batch."""
    return integrity.audit_load_batches(
        _read_staged_repartitioned(spark, data_dir), APPLICATION_TRAIN
    )


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find history records that reference an unknown applicant, credit or loan, which joins would silently drop."""
    return integrity.find_orphan_records(read_tables(spark, data_dir, SOURCES))


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report applicant coverage and skew for each history table."""
    tables = read_tables(spark, data_dir, SOURCES)
    return coverage.history_coverage(
        {"train": tables["application_train"], "test": tables["application_test"]},
        tables,
    )


def _read_staged_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return read_table(spark, data_dir, STAGED_TABLE).select("row_id", *columns)


def cast_bigint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the staged applicant ID to bigint. Invalid values become null."""
    return projections.cast_bigint(
        _read_staged_columns(spark, data_dir, APPLICANT_ID), APPLICANT_ID
    )


def cast_smallint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the staged label to smallint. Invalid values become null."""
    return projections.cast_smallint(
        _read_staged_columns(spark, data_dir, TARGET), TARGET
    )


def cast_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the staged decimal columns to their storage type, with three decimal places."""
    columns = APPLICATION_TRAIN.columns_of(DECIMAL)
    return projections.cast_decimal(
        _read_staged_columns(spark, data_dir, *columns), *columns
    )


def cast_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the staged categorical columns to string, normalizing missing-value markers to null."""
    return projections.cast_string(
        _read_staged_columns(spark, data_dir, *TEXT_ATTRIBUTES), *TEXT_ATTRIBUTES
    )


def round_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round the staged income to two decimal places using half-even rounding."""
    return projections.round_amount(
        _read_staged_columns(spark, data_dir, "amt_income_total"), "amt_income_total"
    )

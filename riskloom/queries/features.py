"""Applicant-level feature groups and the modelling table that joins them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskloom.features import application, bureau, cards, loans, payments
from riskloom.plans import feature_layer
from riskloom.queries.layout import listed_modeling_table
from riskloom.schemas import APPLICANT_ID, SOURCES, TIMESTAMP
from riskloom.sources.tables import read_table, read_tables
from riskloom.sources.warehouse import Warehouse


def application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build affordability, age, employment and external score features for each application."""
    train, test = read_tables(
        spark, data_dir, ["application_train", "application_test"]
    ).values()
    return application.build_application_features(
        application.union_applicants(train, test)
    )


def bureau_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate credit bureau exposure and arrears per applicant."""
    return bureau.bureau_features(read_table(spark, data_dir, "bureau"))


def bureau_balance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reported and past-due months in each applicant's credit bureau history."""
    balances, credits = read_tables(
        spark, data_dir, ["bureau_balance", "bureau"]
    ).values()
    return bureau.bureau_balance_features(balances, credits)


def delinquency_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly roll rates between delinquency buckets for bureau credits."""
    return bureau.delinquency_roll_rates(read_table(spark, data_dir, "bureau_balance"))


def previous_loan_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate previous loan applications and their outcomes per applicant."""
    return loans.previous_loan_features(
        read_table(spark, data_dir, "previous_application")
    )


def pos_cash_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate arrears and remaining installments on point-of-sale loans per applicant."""
    return loans.pos_cash_features(read_table(spark, data_dir, "pos_cash_balance"))


def arrears_spell_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate consecutive past-due months per applicant to distinguish sustained from one-off delinquency."""
    return loans.arrears_spell_features(read_table(spark, data_dir, "pos_cash_balance"))


def utilization_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute credit card utilization per applicant."""
    return cards.utilization_features(
        read_table(spark, data_dir, "credit_card_balance")
    )


def installment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate late payments and underpayments per applicant, after rolling up split payments by installment."""
    return payments.installment_features(
        read_table(spark, data_dir, "installments_payments")
    )


def recent_payment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate repayments per applicant over 90, 365 and 730-day lookback windows, as of the application date."""
    return payments.recent_payment_features(
        read_table(spark, data_dir, "installments_payments")
    )


def product_repayment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each applicant's repayment history by product type."""
    previous_loans, postings = read_tables(
        spark, data_dir, ["previous_application", "installments_payments"]
    ).values()
    return payments.product_repayment_features(previous_loans, postings)


def modeling_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the features layer and return its modelling table, one row per applicant."""
    table = feature_layer.build_feature_layer(
        read_tables(spark, data_dir, SOURCES), Warehouse.temporary(spark)
    )
    return listed_modeling_table(table.read())


def refresh_installment_features(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-07-01 00:00:00"
) -> DataFrame:
    """Build installment features from postings before ``cutoff``, then refresh them incrementally with the rest."""
    postings = read_table(spark, data_dir, "installments_payments")
    is_before_cutoff = col("posted_at") < lit(cutoff).cast(TIMESTAMP)
    table = Warehouse.temporary(spark)["features.installment"]
    table.replace(payments.installment_features(postings.where(is_before_cutoff)))
    merge_actions = feature_layer.refresh_installment_features(
        table, postings.where(is_before_cutoff), postings.where(~is_before_cutoff)
    )
    return (
        table.read()
        .join(merge_actions, APPLICANT_ID, "left")
        .fillna("kept", "merge_action")
    )

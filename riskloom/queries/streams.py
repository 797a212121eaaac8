"""Streaming jobs that process all available files of a table and then terminate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.queries.layout import listed_applicant
from riskloom.queries.scoring import stored_scorecard
from riskloom.sources.tables import stream_table
from riskloom.sources.warehouse import Warehouse
from riskloom.streaming import applications, payments


def stream_latest_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each applicant's latest valid application from the stream of staged rows."""
    table = Warehouse.temporary(spark)["clean.latest_applications"]
    applications.upsert_latest_applications(
        stream_table(spark, data_dir, "application_staged"), table
    ).awaitTermination()
    return table.read().select(
        *listed_applicant(), "row_id", "extracted_at", "n_versions"
    )


def stream_batch_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and invalid values per load batch and column in the stream of staged rows."""
    table = Warehouse.temporary(spark)["staging.batch_quality"]
    applications.monitor_batch_quality(
        stream_table(spark, data_dir, "application_staged"), table
    ).awaitTermination()
    return table.read()


def stream_score_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scorecard's decision for each streamed application, flagging those that cannot be scored."""
    table = Warehouse.temporary(spark)["scores.decisions"]
    staged_stream = stream_table(spark, data_dir, "application_staged")
    applications.score_application_stream(
        staged_stream, stored_scorecard(spark, data_dir), table
    ).awaitTermination()
    return table.read()


def stream_installment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each installment's paid amount and status from a stream with split, duplicate and late-arriving postings."""
    table = Warehouse.temporary(spark)["clean.installment_status"]
    payments.track_installments(
        stream_table(spark, data_dir, "installments_payments"), table
    ).awaitTermination()
    return table.read()

"""Streaming jobs for payment postings: file ingestion and installment status tracking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from riskloom.features.payments import INSTALLMENT, merge_postings
from riskloom.operators.validation import (
    RAW_ROW,
    VALIDATION_COLUMNS,
    filter_invalid_rows,
    filter_valid_rows,
)
from riskloom.plans.loads import quarantine, type_records
from riskloom.schemas import INSTALLMENTS_PAYMENTS as PAYMENTS
from riskloom.sources.deliveries import PROVENANCE_COLUMNS, Delivery
from riskloom.sources.warehouse import WriteStep, Table
from riskloom.streaming.runner import (
    start_stream,
    start_upsert_stream,
    read_matching_rows,
)


def load_payment_files(
    folder: str,
    table: Table,
    trigger_interval: str | None = None,
    files_per_batch: int = 1000,
) -> StreamingQuery:
    """Watch a folder for payment CSV files and append the parsed, deduplicated rows to ``table``.

    Malformed and invalid records are appended to ``<table>_rejects``. Files must be moved into the folder
    atomically and follow the naming convention of :meth:`Delivery.from_folder`.
    """
    table.create(PAYMENTS.schema)

    def load_batch(lines_df: DataFrame, step: WriteStep) -> None:
        delivery = Delivery.from_text_scan(lines_df, folder, [PAYMENTS.name])
        parsed_df = type_records(delivery, PAYMENTS)
        rejects_df = quarantine(
            delivery,
            filter_invalid_rows(parsed_df).select(
                *PROVENANCE_COLUMNS, *VALIDATION_COLUMNS, RAW_ROW
            ),
        )
        new_df = _exclude_existing_rows(
            filter_valid_rows(parsed_df).drop(*PROVENANCE_COLUMNS), table
        )
        table.warehouse.append_all(
            {table.rejects.name: rejects_df, table.name: new_df}, step
        )

    reader = table.spark.readStream.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    return start_stream(
        reader.text(folder).select("value", "_metadata"),
        table,
        load_batch,
        trigger_interval,
    )


def _exclude_existing_rows(incoming_df: DataFrame, table: Table) -> DataFrame:
    """Return the distinct incoming rows that are not already in the table."""
    existing_df = read_matching_rows(table, incoming_df, "payment_id")
    join_conditions = [
        incoming_df[name].eqNullSafe(existing_df[name]) for name in PAYMENTS.columns
    ]
    return incoming_df.distinct().join(existing_df, join_conditions, "left_anti")


def installment_status(postings_df: DataFrame) -> DataFrame:
    """Compute each installment's totals and status (unpaid, underpaid, late or paid) from a batch or stream."""
    status = (
        when(col("paid_amount").isNull(), "unpaid")
        .when(col("paid_amount") < col("due_amount"), "underpaid")
        .when(col("paid_day") > col("due_day"), "late")
        .otherwise("paid")
    )
    return merge_postings(postings_df.dropDuplicates(["payment_id"])).withColumn(
        "status", status
    )


def track_installments(
    postings_df: DataFrame, table: Table, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert the installments updated by each micro-batch of postings into ``table``."""
    return start_upsert_stream(
        installment_status(postings_df), table, INSTALLMENT, trigger_interval
    )

"""Streaming jobs for applications staged as text: deduplication, data quality monitoring and scoring."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.metrics import (
    REFUSAL_THRESHOLD,
    score_to_decision,
    margin_to_score,
)
from riskloom.models.scorecard import Scorecard
from riskloom.operators.cleaning import unpack_raw_rows, get_latest_versions
from riskloom.operators.frames import union_all
from riskloom.operators.integrity import value_quality
from riskloom.operators.validation import (
    RAW_ROW,
    VALIDATION_COLUMNS,
    parse_and_validate,
    filter_valid_rows,
    with_raw_rows,
)
from riskloom.plans.clean_layer import VERSION_ORDER
from riskloom.schemas import APPLICANT_ID, APPLICATION_TEST, APPLICATION_TRAIN
from riskloom.sources.storage import materialize
from riskloom.sources.warehouse import WriteStep, Table
from riskloom.streaming.runner import start_stream, start_upsert_stream


def upsert_latest_applications(
    staged_df: DataFrame, table: Table, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert each applicant's latest valid application into ``table``, with a count of their valid versions.

    Invalid rows are appended to ``<table>_rejects``. Each incoming version is compared with the applicant's latest
    in the state store, so late data never overwrites a newer version and micro-batches never read the target table.
    """
    parsed_df = parse_and_validate(
        with_raw_rows(staged_df), APPLICATION_TRAIN, VERSION_ORDER
    )
    latest_df = get_latest_versions(
        filter_valid_rows(parsed_df), [APPLICANT_ID], VERSION_ORDER
    )
    rejects_df = unpack_raw_rows(parsed_df.select(RAW_ROW, *VALIDATION_COLUMNS), [])
    # Union valid and rejected rows into one stream so that a single checkpoint covers both tables.
    combined_df = union_all(
        [
            latest_df.selectExpr("struct(*) AS latest"),
            rejects_df.selectExpr("struct(*) AS reject"),
        ]
    )

    def write_batch(batch_df: DataFrame, step: WriteStep) -> None:
        # Materializing also updates the state store for a replayed batch, whose table writes are skipped.
        materialized_df = materialize(batch_df)
        table.rejects.append(
            materialized_df.where("reject IS NOT NULL").select("reject.*"), step
        )
        table.upsert(
            materialized_df.where("latest IS NOT NULL").select("latest.*"),
            [APPLICANT_ID],
            step,
        )

    return start_stream(combined_df, table, write_batch, trigger_interval)


def monitor_batch_quality(
    staged_df: DataFrame, table: Table, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain counts of missing and invalid values per load batch and column in ``table``."""
    counts_df = value_quality(staged_df, APPLICATION_TRAIN, by=["batch_no"])
    return start_upsert_stream(
        counts_df, table, ["batch_no", "column_name"], trigger_interval
    )


def score_staged_rows(
    staged_df: DataFrame, scorecard: Scorecard, threshold: Decimal = REFUSAL_THRESHOLD
) -> DataFrame:
    """Compute a score and decision for each staged row of a batch or streaming DataFrame.

    Rows without a valid key, or with an invalid value in a model feature, are marked ``invalid`` with a null score.
    """
    parsed_df = parse_and_validate(
        staged_df,
        APPLICATION_TEST.only([APPLICANT_ID, *scorecard.features]),
        keep=["row_id"],
    )
    scored_df = parsed_df.select(
        "row_id",
        APPLICANT_ID,
        when(col("reason").isNull(), margin_to_score(scorecard.margin())).alias(
            "score"
        ),
    )
    score = col("score")
    return scored_df.withColumn(
        "decision",
        when(score.isNull(), "invalid").otherwise(score_to_decision(score, threshold)),
    )


def score_application_stream(
    staged_df: DataFrame,
    scorecard: Scorecard,
    table: Table,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Score each incoming application and append the decision to ``table``."""
    return start_stream(
        score_staged_rows(staged_df, scorecard), table, table.append, trigger_interval
    )

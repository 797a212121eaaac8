"""Streaming results match batch results regardless of micro-batch boundaries and restarts."""

from __future__ import annotations

from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow.parquet as pq
import pytest

from riskloom.operators.cleaning import get_latest_versions
from riskloom.operators.integrity import value_quality
from riskloom.plans.clean_layer import VERSION_ORDER, split_valid_invalid
from riskloom.queries.scoring import stored_scorecard
from riskloom.schemas import APPLICANT_ID, APPLICATION_TRAIN
from riskloom.sources.storage import list_names, get_shared_folder, write_text
from riskloom.sources.tables import read_table, stream_table, table_path
from riskloom.sources.warehouse import WriteStep, Table
from riskloom.streaming import applications, payments
from riskloom.streaming.runner import (
    resolve_checkpoint_location,
    start_stream,
    start_upsert_stream,
    read_matching_rows,
)
from tests.building import stopped_at_commit, write_files
from tests.comparing import assert_same_rows

STAGED_TABLE = "application_staged"


def make_shuffled_stream(
    spark, data_dir: str, table_name: str, output_dir: Path, n_batches: int = 2
):
    """Stream a table's rows in random order across several micro-batches."""
    arrow_table = pq.read_table(table_path(data_dir, table_name))
    table_dir = output_dir / f"{table_name}.parquet"
    table_dir.mkdir()
    for batch_no, indices in enumerate(
        np.array_split(
            np.random.default_rng(9).permutation(len(arrow_table)), n_batches
        )
    ):
        pq.write_table(arrow_table.take(indices), table_dir / f"{batch_no}.parquet")
    return stream_table(spark, str(output_dir), table_name, files_per_batch=1)


def run_with_restarts(start_query, table) -> None:
    """Run a stream with two failures, so Spark replays a committed batch and then an uncommitted one."""
    for after_commit in (True, False):
        with stopped_at_commit(table.name, after=after_commit):
            start_query().awaitTermination()
    start_query().awaitTermination()


def test_upserts_latest_applications_without_reading_target_table(
    spark, data_dir, tmp_path, warehouse
):
    stream = make_shuffled_stream(spark, data_dir, STAGED_TABLE, tmp_path)
    table = warehouse["clean.latest"]
    with mock.patch.object(
        Table, "read", side_effect=AssertionError("a micro-batch read the stored rows")
    ):
        run_with_restarts(
            lambda: applications.upsert_latest_applications(stream, table), table
        )

    valid_df, rejects_df = split_valid_invalid(
        read_table(spark, data_dir, STAGED_TABLE)
    )
    assert_same_rows(
        table.read(), get_latest_versions(valid_df, [APPLICANT_ID], VERSION_ORDER)
    )
    assert_same_rows(table.rejects.read(), rejects_df)


def test_streaming_quality_metrics_match_batch(spark, data_dir, tmp_path, warehouse):
    stream = make_shuffled_stream(spark, data_dir, STAGED_TABLE, tmp_path)
    table = warehouse["staging.quality"]
    run_with_restarts(lambda: applications.monitor_batch_quality(stream, table), table)
    assert_same_rows(
        table.read(),
        value_quality(
            read_table(spark, data_dir, STAGED_TABLE), APPLICATION_TRAIN, ["batch_no"]
        ),
    )


def test_streaming_decisions_match_batch(spark, data_dir, tmp_path, warehouse):
    stream = make_shuffled_stream(spark, data_dir, STAGED_TABLE, tmp_path)
    table = warehouse["scores.decisions"]
    scorecard = stored_scorecard(spark, data_dir)
    run_with_restarts(
        lambda: applications.score_application_stream(stream, scorecard, table), table
    )
    assert_same_rows(
        table.read(),
        applications.score_staged_rows(
            read_table(spark, data_dir, STAGED_TABLE), scorecard
        ),
    )


def test_streaming_installment_status_matches_batch(
    spark, data_dir, tmp_path, warehouse
):
    stream = make_shuffled_stream(
        spark, data_dir, "installments_payments", tmp_path, n_batches=3
    )
    table = warehouse["clean.installments"]
    run_with_restarts(lambda: payments.track_installments(stream, table), table)
    assert_same_rows(
        table.read(),
        payments.installment_status(
            read_table(spark, data_dir, "installments_payments")
        ),
    )


def test_payments_are_deduplicated_within_and_across_batches(
    spark, tmp_path, warehouse
):
    # All payment records here, including the malformed ones, are synthetic.
    header = "PAYMENT_ID,PAID_DAY,LOAN_ID,SK_ID_CURR,INSTALLMENT_NO,POSTED_AT"
    suffix = "1,1,1,2024-01-01 00:00:00"
    files = {
        "installments_payments_1.csv": [
            header,
            f"1,,{suffix}",
            f"1,,{suffix}",
            f"2,-5,{suffix}",
            "cut",
        ],
        "bureau.csv": ["credit_id", "1"],
    }
    landing_dir = write_files(tmp_path, files)
    table = warehouse["clean.payments"]
    scratch_before = list_names(spark, get_shared_folder(spark))
    payments.load_payment_files(
        landing_dir, table, files_per_batch=1
    ).awaitTermination()
    assert list_names(spark, get_shared_folder(spark)) == scratch_before

    write_files(
        tmp_path,
        {
            "installments_payments_2.csv": [
                header,
                f"1.0,NA,{suffix}",
                f"2,-6,{suffix}",
                f"x,0,{suffix}",
            ]
        },
    )
    with stopped_at_commit(table.name):
        payments.load_payment_files(landing_dir, table).awaitTermination()
    for _ in range(2):
        payments.load_payment_files(landing_dir, table).awaitTermination()
        assert_same_rows(
            table.read().select("payment_id", "paid_day"), [(1, None), (2, -5), (2, -6)]
        )
        assert_same_rows(
            table.rejects.read().select("line_no", "reason"),
            [(5, "too_few_fields"), (4, "bad_number")],
        )


@pytest.mark.parametrize("is_upserting", [False, True])
def test_stream_resumes_after_table_move(spark, tmp_path, warehouse, is_upserting):
    def run_stream(table) -> None:
        lines_df = spark.readStream.text(str(tmp_path))
        if is_upserting:
            start_upsert_stream(
                lines_df.groupBy("value").count(), table, ["value"]
            ).awaitTermination()
        else:
            start_stream(lines_df, table, table.append).awaitTermination()

    expected = [("a", 2), ("b", 1)] if is_upserting else [("a",), ("a",), ("b",)]
    write_files(tmp_path, {"first": ["a"]})
    run_stream(warehouse["staging.t"])
    moved_table = warehouse["staging.t"].move_to("clean")
    write_files(tmp_path, {"second": ["a", "b"]})
    for table in (moved_table, warehouse["staging.t"]):
        run_stream(table)
        assert_same_rows(table.read(), expected)


def test_missing_or_mismatched_checkpoint_raises(spark, warehouse):
    table = warehouse["clean.t"]
    checkpoint = resolve_checkpoint_location(table)
    table.append(spark.range(1), WriteStep(checkpoint, 0))
    with pytest.raises(RuntimeError, match="missing"):
        resolve_checkpoint_location(table)

    # Fake log entries advance the checkpoint to a batch that was never committed to the table.
    for log_name in ("offsets", "commits"):
        write_text(spark, f"{warehouse.root}/{checkpoint}/{log_name}/5", "")
    with pytest.raises(RuntimeError, match="doesn't match"):
        resolve_checkpoint_location(table)


def test_batch_key_lookup_does_not_shuffle_stored_rows(spark, warehouse):
    table = warehouse["clean.t"]
    table.append(spark.range(1000).selectExpr("'old' AS name", "id"))
    table.upsert(spark.range(3).selectExpr("'new' AS name", "id"), ["id"])
    matched_df = read_matching_rows(table, spark.range(2, 1000, 900), "id")
    assert_same_rows(matched_df, [("new", 2), ("old", 902)])
    assert (
        "Exchange hashpartitioning"
        not in matched_df._jdf.queryExecution().executedPlan().toString()
    )
    assert read_matching_rows(table, spark.range(0), "id").isEmpty()

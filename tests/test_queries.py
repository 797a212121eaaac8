"""Tests that each built-in query matches its reference SQL on the shared tables."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pyarrow.parquet as pq
import pytest

from riskloom.queries import features, loading, profiles, quality, scoring
from riskloom.queries.sql import statement
from riskloom.sources.tables import table_path
from tests.comparing import assert_matches_sql, run_sql

pytestmark = pytest.mark.slow


def test_smoke_load_matches_sql_and_reports_error_for_each_failure(spark, data_dir):
    report_df = loading.smoke_load(spark, data_dir)
    assert_matches_sql(
        report_df.drop("error"), statement("smoke_load_verdicts"), data_dir
    )
    assert all(row.passed == (row.error is None) for row in report_df.collect())


def test_approx_auc_is_within_tolerance_and_counts_are_exact(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    exact = run_sql(statement("feature_auc"), data_dir).to_pylist()
    estimates = {
        row.column_name: row.asDict()
        for row in profiles.feature_auc(spark, data_dir).collect()
    }
    assert estimates == {
        row["column_name"]: {**row, "auc": pytest.approx(row["auc"], abs=0.003)}
        for row in exact
    }


def test_projected_and_limited_scans_read_all_applicant_files(spark, data_dir):
    sql = f"""
        WITH {statement("file_fields")}
        SELECT count(*) FILTER (reason IS NULL) AS n_all, count(*) FILTER (reason IS NULL AND place <= 100) AS n_first
        FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS place FROM records)
        WHERE source_name = 'application_train'
    """
    [expected] = run_sql(sql, data_dir).to_pylist()
    projected_df = loading.csv_scan_columns(spark, data_dir)
    preview_df = loading.csv_scan_limit(spark, data_dir)
    assert set(projected_df.columns) == {
        "sk_id_curr",
        "target",
        "name_contract_type",
        "code_gender",
        "amt_income_total",
    }
    assert (projected_df.count(), preview_df.count()) == (
        expected["n_all"],
        expected["n_first"],
    )
    assert len(preview_df.columns) >= 122


def test_calibration_covers_all_applicants_and_preserves_default_rate(spark, data_dir):
    labels = pq.read_table(table_path(data_dir, "application_train"))[
        "target"
    ].to_pylist()
    curve = scoring.calibrate_scores(spark, data_dir).toPandas().sort_values("score")
    assert curve.calibrated.is_monotonic_increasing and curve.n_applicants.sum() == len(
        labels
    )
    assert (curve.calibrated * curve.n_applicants).sum() == pytest.approx(
        labels.count(1)
    )


def test_approx_cardinalities_are_within_five_percent(spark, data_dir):
    exact = map(
        dict.values, run_sql(statement("exact_cardinalities"), data_dir).to_pylist()
    )
    estimates = {
        row[:2]: row
        for row in profiles.column_cardinality_approx(spark, data_dir).collect()
    }
    for table, column, n_values, n_distinct in exact:
        estimate = estimates.pop((table, column))
        assert estimate.n_non_null == n_values
        assert abs(estimate.n_distinct - n_distinct) <= max(0.05 * n_distinct, 2)
        assert min(n_values, 1) <= estimate.n_distinct <= n_values
    assert not estimates


def test_approx_percentiles_are_within_rank_error_tolerance(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    estimates = profiles.history_quantiles_approx(spark, data_dir).collect()
    assert len(estimates) == 8 * len(profiles.PERCENTILES)
    for table, column in {row[:2] for row in estimates}:
        values = sorted(
            pq.read_table(table_path(data_dir, table))[column].drop_null().to_pylist()
        )
        for row in (row for row in estimates if row[:2] == (table, column)):
            n_below = bisect_left(values, row.estimate)
            n_at_or_below = bisect_right(values, row.estimate)
            assert row.n_values == len(values) and n_below < n_at_or_below
            assert n_below <= (row.pct / 100 + 0.001) * len(
                values
            ) and n_at_or_below >= (row.pct / 100 - 0.001) * len(values)

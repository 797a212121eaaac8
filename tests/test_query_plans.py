"""Tests for the physical plan properties that determine whether a query scales to large tables."""

from __future__ import annotations

import re

import pytest

from riskloom.queries import features, loading, profiles, quality, scoring


@pytest.fixture
def plan_of(spark, data_dir, capsys, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", 10_000)

    def explain(query) -> str:
        query(spark, data_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        features.bureau_features,
        features.previous_loan_features,
        features.pos_cash_features,
        features.installment_features,
        features.utilization_features,
        profiles.column_cardinality,
        quality.check_unique,
        quality.orphan_records,
    ],
)
def test_partial_aggregation_precedes_every_shuffle(plan_of, query):
    plan = plan_of(query)
    shuffle_inputs = re.findall(r" Exchange .*\n(.*)", plan)
    assert shuffle_inputs and all("Aggregate" in line for line in shuffle_inputs)
    assert not re.search("Python|Window|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "query",
    [
        features.application_features,
        loading.malformed_records,
        quality.check_casts,
        scoring.score_with_trees,
        scoring.linear_shap_values,
        scoring.tree_shap_values,
    ],
)
def test_row_level_queries_do_not_shuffle(plan_of, query):
    assert " Exchange " not in plan_of(query)


def test_scans_prune_unused_columns(plan_of):
    assert set(re.findall(r"ReadSchema: (\S+)", plan_of(profiles.class_balance))) == {
        "struct<target:smallint>"
    }
    assert "officer_note" not in plan_of(features.previous_loan_features)


def test_source_filter_is_pushed_down_to_scan(plan_of):
    [scan] = [
        line
        for line in plan_of(loading.max_string_length).splitlines()
        if "landing_lines" in line
    ]
    assert "EqualTo(source_name,application_train)" in scan

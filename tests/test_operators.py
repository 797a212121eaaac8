"""Tests for joins, running totals, casts and profiling against Python, NumPy and pandas results on small datasets."""

from __future__ import annotations

import math
import random
from collections import Counter
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import spark_partition_id

from riskloom.operators import (
    distributions,
    integrity,
    profiling,
    projections,
    screening,
)
from riskloom.operators.lookup import BROADCAST_LIMIT_SETTING, Lookup
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.measuring import measured


def make_skewed_facts_df(spark):
    """Build a skewed fact DataFrame in which half of the rows have key 0."""
    key_expr = "CASE id % 4 WHEN 1 THEN id WHEN 2 THEN NULL ELSE 0 END AS key"
    return spark.range(4000, numPartitions=4).selectExpr(key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_non_broadcast_lookup_matches_regular_join(spark, no_broadcasts, how):
    facts_df = make_skewed_facts_df(spark)
    dim_df = spark.range(0, 4000, 3).selectExpr("id AS key", "-id AS note")
    lookup = Lookup.of(dim_df, ["key"])
    assert not lookup.is_small
    assert_same_rows(lookup.join(facts_df, how), facts_df.join(dim_df, "key", how))


def test_hot_key_is_distributed_across_partitions(spark, no_broadcasts, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    joined_df = Lookup.of(spark.range(10).toDF("key"), ["key"]).join(
        make_skewed_facts_df(spark)
    )
    assert (
        len(
            {
                partition
                for key, partition in joined_df.select(
                    "key", spark_partition_id()
                ).collect()
                if key == 0
            }
        )
        > 1
    )


def test_broadcast_limit_applies_to_uncompressed_lookup_size(spark, set_conf):
    set_conf(BROADCAST_LIMIT_SETTING, 500_000)
    keys_df = spark.range(1000, numPartitions=1)
    assert Lookup.of(keys_df, ["id"]).is_small
    assert not Lookup.of(
        keys_df.selectExpr("id", "repeat('x', 1000) AS header"), ["id"]
    ).is_small


def test_lowercase_columns_preserves_values_and_raises_on_collision(spark):
    result_df = projections.lowercase_columns(
        make_df(spark, "SK_ID_CURR int, Code string", [(1, "F")])
    )
    assert result_df.first().asDict() == {"sk_id_curr": 1, "code": "F"}
    with pytest.raises(ValueError, match="only in case"):
        projections.lowercase_columns(spark.range(1).selectExpr("id AS a", "id AS A"))


def test_casts_return_null_instead_of_truncating_or_overflowing(spark):
    df = make_df(
        spark, "x double", [(7.0,), (1.5,), (70000.0,), (1e11,), (math.nan,)]
    ).selectExpr("x AS y", "x")
    for cast, expected in [
        (projections.cast_bigint, [7, None, 70000, 10**11, None]),
        (projections.cast_smallint, [7, None, None, None, None]),
        (
            projections.cast_decimal,
            [Decimal(7), Decimal("1.5"), Decimal(70000), None, None],
        ),
        (projections.cast_string, ["7.0", "1.5", "70000.0", "1.0E11", None]),
    ]:
        result_df = cast(df, "y")
        assert (result_df.columns, [row.y for row in result_df.collect()]) == (
            ["y", "x"],
            expected,
        )


def test_check_unique_treats_nulls_as_one_key(spark):
    assert_same_rows(
        integrity.check_unique(
            make_df(spark, "k int", [(1,), (None,), (None,)]), ["k"]
        ),
        [(3, 2, 1, False)],
    )


@pytest.mark.parametrize("step", [1, 1000])
@pytest.mark.parametrize("keys", [["month"], ["loan", "month"], ["month", "loan"]])
def test_check_unique_matches_python_counts_for_dense_and_sparse_keys(
    spark, keys, step
):
    regular = [
        (loan, month * step) for loan in ("a", "b", None) for month in range(-70, 70)
    ]
    edge_cases = [
        (loan, month) for loan in ("a", None) for month in (None, -(2**63), 2**63 - 1)
    ]
    rows = [
        {"loan": loan, "month": month}
        for loan, month in regular
        + edge_cases
        + regular[::7]
        + regular[::21]
        + edge_cases[::2]
    ]
    counts = Counter(tuple(row[key] for key in keys) for row in rows).values()

    result_df = integrity.check_unique(
        make_df(spark, "loan string, month bigint", rows), keys
    )
    assert_same_rows(
        result_df, [(len(rows), len(counts), sum(n > 1 for n in counts), False)]
    )


def test_check_unique_packs_dense_keys_before_shuffle_despite_hot_key(spark):
    df = spark.range(16_000, numPartitions=4).selectExpr(
        "if(id % 5 = 0, -1, id) AS key"
    )
    with measured(spark) as metrics:
        assert_same_rows(
            integrity.check_unique(df, ["key"]), [(16_000, 12_801, 1, False)]
        )
    assert metrics.rows_shuffled < 1100


def test_check_unique_does_not_pack_sparse_keys_into_blocks(spark, capsys):
    result_df = integrity.check_unique(spark.range(0, 10**6, 100), ["id"])
    result_df.explain()
    assert "Generate" not in capsys.readouterr().out
    assert_same_rows(result_df, [(10_000, 10_000, 0, True)])


def test_top_missing_counts_nan_and_breaks_ties_by_column_order(spark):
    df = make_df(
        spark,
        "full int, z double, a string, last int",
        [(1, math.nan, None, None), (2, 1.0, "", 1)],
    )
    assert_same_rows(
        profiling.top_missing(df, k=2), [("z", 1, 1, 0.5), ("a", 2, 1, 0.5)]
    )


def test_class_balance_excludes_null_labels(spark):
    labels_df = make_df(spark, "label int", [(0,), (0,), (0,), (1,), (None,)])
    assert_same_rows(
        profiling.class_balance(labels_df, "label"), [(0, 3, 0.75), (1, 1, 0.25)]
    )


def test_quartiles_interpolate_and_value_on_iqr_fence_is_not_outlier(spark):
    max_long = 2**63 - 1
    columns = {
        "a": [1, 2, 3, 4, None],
        "b": [0.1, 0.2, 0.3, 0.4, 0.7],
        "c": [max_long - 1, *[max_long] * 4],
        "d": [None] * 5,
    }
    df = make_df(
        spark, "a bigint, b decimal(14,3), c bigint, d bigint", zip(*columns.values())
    )
    expected = [
        ("a", 4, 1.75, 2.5, 3.25, 0),
        ("b", 5, 0.2, 0.3, 0.4, 0),
        ("c", 5, *[float(max_long)] * 3, 1),
        ("d", 0, None, None, None, 0),
    ]
    assert_same_rows(distributions.column_quartiles(df, list(columns)), expected)


def test_profiles_report_every_column_for_empty_input(spark):
    empty_df = make_df(spark, "target smallint, x bigint", [])
    numeric_df = empty_df.select("x")
    assert_same_rows(profiling.top_missing(empty_df), [])
    assert_same_rows(profiling.null_fraction_summary(empty_df), [(2, 0, *[None] * 7)])
    assert_same_rows(
        profiling.profile_numeric_columns({"t": numeric_df}),
        [("t", "x", 0, 0, None, None, None, None)],
    )
    assert_same_rows(profiling.column_cardinality(numeric_df), [("x", 0, 0)])
    assert_same_rows(
        profiling.column_cardinality_approx({"t": numeric_df}), [("t", "x", 0, 0)]
    )
    assert_same_rows(profiling.quantiles_approx(numeric_df, [50]), [("x", 50, 0, None)])
    assert_same_rows(distributions.feature_auc(empty_df, ["x"]), [("x", 0, 0, None)])
    assert_same_rows(
        screening.target_association(empty_df, ["x"]), [("x", 0, None, None, None)]
    )
    assert_same_rows(integrity.check_unique(empty_df, ["x"]), [(0, 0, 0, True)])


def test_correlations_match_pandas_with_missing_values_and_large_offsets(
    spark, set_conf
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    rng = np.random.default_rng(4)
    base = rng.integers(-1000, 1000, 300).astype(float)
    pdf = pd.DataFrame(
        {
            "gapped": np.where(base > 0, base, np.nan),
            "noisy": rng.integers(0, 300, 300) - base,
            "constant_where_gapped_has_values": np.where(base > 0, 0.1, base),
            "empty": np.nan,
        }
    )
    df = spark.createDataFrame(pdf.assign(noisy=pdf.noisy + 1e11)).repartition(3)
    actual = {
        row[:2]: row.correlation
        for row in screening.pairwise_correlations(df, list(pdf)).collect()
    }

    expected = pdf.corr()
    assert actual.pop(("gapped", "constant_where_gapped_has_values")) is None
    assert len(actual) == 2
    assert actual == pytest.approx(
        {pair: expected.loc[pair] for pair in actual}, abs=1e-7
    )

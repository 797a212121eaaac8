"""Tests that the query plans for large inputs return the same rows as the plans for small inputs."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import spark_partition_id
from riskloom.operators import partitioning
from riskloom.queries import features, quality
from riskloom.queries.sql import statement
from tests.comparing import assert_same_rows


@pytest.fixture
def as_if_large(monkeypatch, no_broadcasts):
    """Treat every input as large and lower the hot key threshold to about 200 rows."""
    monkeypatch.setattr(partitioning, "LARGE_INPUT_BYTES", 0)
    monkeypatch.setattr(partitioning, "HOT_KEY_ROWS", 200)
    monkeypatch.setattr(partitioning, "SAMPLE_SHARE", 0.5)


def distinct_items(rows):
    return rows.distinct().groupBy("key").count()


@pytest.fixture
def items(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 100 > 0 THEN id % 100 END AS key"
    return spark.range(3000, numPartitions=4).selectExpr(key_expr, "id % 1200 AS item")


@pytest.mark.parametrize("max_hot_keys", [0, 10])
def test_aggregation_preserves_hot_regular_and_null_keys(
    items, as_if_large, monkeypatch, max_hot_keys
):
    monkeypatch.setattr(partitioning, "MAX_HOT_KEYS", max_hot_keys)
    assert_same_rows(
        partitioning.aggregate_partitioned(items, "key", distinct_items),
        distinct_items(items),
    )


def test_only_regular_keys_are_colocated_in_one_partition(items, as_if_large):
    def count_partitions_per_key(rows):
        return distinct_items(rows.select("key", spark_partition_id()))

    partition_counts = dict(
        partitioning.aggregate_partitioned(
            items.dropna(), "key", count_partitions_per_key
        ).collect()
    )
    assert partition_counts.pop(0) == 4 and set(partition_counts.values()) == {1}


@pytest.mark.parametrize("n_rows", [3_000_000, 6_000_000])
def test_aggregation_partition_size_stays_bounded_as_input_grows(
    spark, monkeypatch, n_rows
):
    monkeypatch.setattr(partitioning, "LARGE_INPUT_BYTES", 0)
    df = spark.range(n_rows).selectExpr("id DIV 20 AS key")
    counts_df = partitioning.aggregate_partitioned(
        df, "key", lambda part: part.groupBy(spark_partition_id()).count()
    )

    rows_per_partition = [row["count"] for row in counts_df.collect()]
    assert sum(rows_per_partition) == n_rows and max(rows_per_partition) <= 300_000


def test_aggregation_joins_correctly_with_equal_hot_and_regular_partition_counts(
    spark, items, as_if_large, set_conf
):
    set_conf("spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism)
    joined_df = partitioning.aggregate_partitioned(items, "key", distinct_items).join(
        spark.range(100).toDF("key"), "key"
    )
    assert_same_rows(joined_df, distinct_items(items.dropna()))


@pytest.mark.parametrize("n_rows, n_tasks", [(10, 1), (10**6, 8), (10**9, 1)])
def test_repartitions_only_with_idle_cores_and_enough_data(spark, n_rows, n_tasks):
    assert (
        partitioning.repartition_if_small(
            spark.range(n_rows, numPartitions=1), "id"
        ).rdd.getNumPartitions()
        == n_tasks
    )

"""Size-aware partitioning that reduces shuffles for large tables and increases parallelism for small ones."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import wraps
from typing import Concatenate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

# Minimum input size at which the saved shuffles justify the cost of hot key detection.
LARGE_INPUT_BYTES = 256 * 1024**2

# Approximate row count at which a key counts as hot. A sample of the key column is enough to detect this.
HOT_KEY_ROWS = 100_000
SAMPLE_SHARE = 0.0002
MAX_HOT_KEYS = 10_000

# Chained aggregations within one task hold up to 1 KB per row in memory, about 30 times the shuffled size.
ROWS_PER_TASK = 250_000

# Spark's minimum scan split size, and the smaller input size that is enough to keep a parsing task busy.
_SMALLEST_SPLIT_BYTES = 4 * 1024**2
_SMALLEST_TASK_BYTES = 256 * 1024

Summary = Callable[Concatenate[DataFrame, ...], DataFrame]


def _estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate (the total file size for a scan) without running a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_if_small(rows: DataFrame, *ids: str) -> DataFrame:
    """Repartition by row ``ids`` before parsing if the table is too small to give every core an input split.

    Larger tables are returned unchanged, without a shuffle.
    """
    n_bytes = _estimated_bytes(rows)
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(n_cores, n_bytes // _SMALLEST_TASK_BYTES)
    return (
        rows.repartition(n_partitions, *ids)
        if n_partitions > 1 and n_bytes < n_cores * _SMALLEST_SPLIT_BYTES
        else rows
    )


def aggregate_partitioned(
    rows: DataFrame, key: str, aggregate_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``aggregate_fn``, a chain of aggregations whose grouping columns all include ``key``, to ``rows``.

    By default, Spark partially aggregates and shuffles at each step. That spreads hot keys across all tasks,
    but shuffles the remaining rows several times. For large tables, non-skewed keys are repartitioned by
    ``key`` once so the chain needs no further shuffles, and only hot keys use the default plan. Both paths
    give the same result, so the sample used to detect hot keys affects only performance.

    The sample also sets the partition count for the non-skewed rows. Adaptive query execution would size
    partitions by compressed bytes, giving each task far more rows than the chain should hold in memory.
    """
    if _estimated_bytes(rows) < LARGE_INPUT_BYTES:
        return aggregate_fn(rows)
    key_counts_df = (
        rows.select(key).dropna().sample(SAMPLE_SHARE, seed=0).groupBy(key).count()
    )
    hot_key = when(col("count") >= HOT_KEY_ROWS * SAMPLE_SHARE, col(key))
    sample_counts = dict(
        key_counts_df.groupBy(hot_key).agg(F.sum("count")).take(MAX_HOT_KEYS + 2)
    )
    n_non_skewed_rows = sample_counts.pop(None, 0) / SAMPLE_SHARE
    hot_keys = list(sample_counts)
    if len(hot_keys) > MAX_HOT_KEYS:
        return aggregate_fn(rows)
    n_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_non_skewed_rows / ROWS_PER_TASK),
    )
    is_hot = col(key).isin(hot_keys) | col(key).isNull()
    return aggregate_fn(rows.where(~is_hot).repartition(n_partitions, key)).union(
        aggregate_fn(rows.where(is_hot))
    )


def partitioned_by(key: str) -> Callable[[Summary], Summary]:
    """Return a decorator that runs an aggregation through :func:`aggregate_partitioned`, forwarding extra arguments."""

    def decorator(aggregate_fn: Summary) -> Summary:
        @wraps(aggregate_fn)
        def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
            return aggregate_partitioned(
                rows, key, lambda subset_df: aggregate_fn(subset_df, *args, **kwargs)
            )

        return wrapper

    return decorator

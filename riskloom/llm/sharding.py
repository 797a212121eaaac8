"""Uniform random shuffle of rows into exactly sized shards using a single exchange (Gustedt, 2008).

Under a uniform permutation, the row counts sent from each input partition to each output block form an allocation
matrix with fixed margins and a multivariate hypergeometric distribution. This matrix is sampled first. Each partition
then randomly assigns its rows to blocks according to its matrix row, and each block permutes the rows it receives.

Blocks are contiguous ranges of a shard. Splitting shards into blocks means no task has to hold a whole shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    xxhash64,
)

from riskloom.llm.arrays import segment_ids
from riskloom.llm.frames import get_shuffle_partitions, materialize

# Blocks are hash-partitioned, so several per task are needed to avoid skew.
_BLOCKS_PER_TASK = 8

# monotonically_increasing_id() stores the row index in this many low bits and the partition id in the upper bits.
_ROW_INDEX_BITS = 33


def draw_without_replacement(
    rng: np.random.Generator, counts: np.ndarray, n_samples: int
) -> np.ndarray:
    """Sample ``n_samples`` items and return the count per category (a multivariate hypergeometric draw).

    Binomial draws add or remove items until the sample size is exact. Every step treats all items equally, so the
    sample is exactly uniform. Unlike NumPy's sampler, this is not limited to a billion items.
    """
    sampled_counts = np.zeros_like(counts)
    while remaining := n_samples - int(sampled_counts.sum()):
        pool = counts - sampled_counts if remaining > 0 else sampled_counts
        sampled_counts = sampled_counts + np.sign(remaining) * rng.binomial(
            pool, abs(remaining) / pool.sum()
        )
    return sampled_counts


def sample_allocation_row(
    partition_id: int, partition_sizes: np.ndarray, block_sizes: np.ndarray, seed: int
) -> np.ndarray:
    """Return the number of rows that the given input partition sends to each block.

    The allocation matrix is defined by recursively bisecting the partitions and sampling the left half's share of
    each block with a per-split seed. Each task can therefore compute its own row without building the full matrix.
    """
    low = 0
    high = len(partition_sizes)
    counts = block_sizes
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        left_counts = draw_without_replacement(
            rng, counts, int(partition_sizes[low:middle].sum())
        )
        low, high, counts = (
            (low, middle, left_counts)
            if partition_id < middle
            else (middle, high, counts - left_counts)
        )
    return counts


def _assign_destination(
    row_id_column: str, partition_sizes: np.ndarray, block_sizes: np.ndarray, seed: int
) -> Column:
    """Return each row's target shard and the first slot of its block. ``block_sizes`` has one row per shard."""

    def assign_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        first_slots = (np.cumsum(block_sizes, axis=1) - block_sizes).ravel()
        cached_partition_id, assignments = None, None
        for row_ids in batches:
            partition_ids, row_indices = np.divmod(
                row_ids.to_numpy(), 2**_ROW_INDEX_BITS
            )
            block_ids = np.empty_like(partition_ids)
            for partition_id in np.unique(partition_ids).tolist():
                if partition_id != cached_partition_id:
                    sorted_block_ids = segment_ids(
                        sample_allocation_row(
                            partition_id, partition_sizes, block_sizes.ravel(), seed
                        )
                    )
                    assignments = np.random.default_rng(
                        [seed, partition_id, partition_id + 1]
                    ).permutation(sorted_block_ids)
                    cached_partition_id = partition_id
                block_ids[partition_ids == partition_id] = assignments[
                    row_indices[partition_ids == partition_id]
                ]
            shard_ids = (block_ids // block_sizes.shape[1]).astype(np.int32)
            yield pa.StructArray.from_arrays(
                [shard_ids, first_slots[block_ids]], ["shard", "first_slot"]
            )

    return arrow_udf(assign_blocks, "shard int, first_slot bigint")(row_id_column)


def _split_evenly(totals: np.ndarray, n_parts: int) -> np.ndarray:
    """Split each total into ``n_parts`` integers that differ by at most one."""
    return np.add.outer(totals, np.arange(n_parts)[::-1]) // n_parts


def shuffle_into_shards(df: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add zero-based, contiguous ``shard`` and ``slot`` columns giving each row's position in a uniform shuffle.

    Shard sizes differ by at most one row. Assignment ignores column values, so nulls, long texts and duplicates need
    no special handling and there is no key skew. The order is deterministic for a given seed and input partitioning.

    The input is materialized first because the row counts are only valid for the exact partitions that were counted.
    """
    if n_shards < 1:
        raise ValueError(f"there must be at least one shard, not {n_shards}")
    df = df.drop("shard", "slot")
    payload_columns = [f"value_{i}" for i in range(len(df.columns))]
    indexed_df = materialize(
        df.toDF(*payload_columns).withColumn("row_id", monotonically_increasing_id())
    )

    counts = dict(
        indexed_df.groupBy(shiftright("row_id", _ROW_INDEX_BITS)).count().collect()
    )
    partition_sizes = np.array(
        [
            counts.get(partition_id, 0)
            for partition_id in range(max(counts, default=0) + 1)
        ]
    )
    blocks_per_shard = -(
        -_BLOCKS_PER_TASK * get_shuffle_partitions(df.sparkSession) // n_shards
    )
    block_sizes = _split_evenly(
        _split_evenly(partition_sizes.sum(), n_shards), blocks_per_shard
    )

    assigned_df = indexed_df.withColumn(
        "to", _assign_destination("row_id", partition_sizes, block_sizes, seed)
    ).select("*", "to.*")
    block_window = Window.partitionBy("shard", "first_slot").orderBy(
        xxhash64(lit(seed), "row_id"), "row_id"
    )
    slot = col("first_slot") + row_number().over(block_window) - 1
    return assigned_df.select(*payload_columns, "shard", slot).toDF(
        *df.columns, "shard", "slot"
    )

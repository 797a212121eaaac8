"""Tests that shards have exact sizes and rows are shuffled uniformly."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from riskloom.llm import queries
from riskloom.llm.sharding import (
    draw_without_replacement,
    sample_allocation_row,
    shuffle_into_shards,
)
from tests.comparing import assert_same_rows
from tests.llm.texts import make_documents_df, edge_case_rows


def assert_contiguous_and_balanced(
    assignments: list[tuple[int, int]], n_shards: int
) -> None:
    assert sorted(assignments) == sorted(
        (n % n_shards, n // n_shards) for n in range(len(assignments))
    )


def test_allocation_matrix_distribution_matches_uniform_permutations():
    source_sizes = np.array([2, 0, 3, 1])
    block_sizes = np.array([3, 1, 2])
    n_draws = 3000
    matrix_counts = Counter(
        tuple(
            tuple(sample_allocation_row(source, source_sizes, block_sizes, seed))
            for source in range(4)
        )
        for seed in range(n_draws)
    )
    for matrix, n_observed in matrix_counts.items():
        cells = np.array(matrix)
        assert np.array_equal(cells.sum(axis=0), block_sizes) and np.array_equal(
            cells.sum(axis=1), source_sizes
        )
        probability = math.prod(
            map(math.factorial, [*source_sizes, *block_sizes])
        ) / math.prod(map(math.factorial, [6, *cells.flat]))
        assert abs(n_observed - n_draws * probability) < 4 * math.sqrt(
            n_draws * probability
        )


def test_samples_from_large_population_have_expected_stddev():
    rng = np.random.default_rng(1)
    counts = np.array([10**12, 10**12])
    samples = np.array(
        [draw_without_replacement(rng, counts, 10**12) for _ in range(1000)]
    )
    assert (samples.sum(axis=1) == 10**12).all()
    assert samples[:, 0].std() == pytest.approx(math.sqrt(10**12 / 8), rel=0.1)


def test_shuffles_sorted_skewed_input_deterministically(spark):
    df = spark.range(3000, numPartitions=1).union(
        spark.range(3000, 4003, numPartitions=5)
    )
    first, same_seed, other_seed = (
        shuffle_into_shards(df, 7, seed).orderBy("id").toPandas() for seed in (1, 1, 2)
    )

    assert_contiguous_and_balanced(list(zip(first.shard, first.slot)), 7)
    assert first.equals(same_seed) and not first.equals(other_seed)
    assert max(abs(first.id.corr(first.shard)), abs(first.id.corr(first.slot))) < 0.06
    assert (first.sort_values(["shard", "slot"]).id.diff() > 0).mean() == pytest.approx(
        0.5, abs=0.02
    )


@pytest.mark.parametrize("n_rows", [0, 12])
def test_preserves_edge_case_rows_with_more_shards_than_rows(spark, n_rows):
    docs_df = make_documents_df(spark, edge_case_rows()[:n_rows])
    sharded = shuffle_into_shards(
        docs_df.selectExpr("*", "'old' AS SHARD"), 16
    ).collect()
    assert_contiguous_and_balanced([row[-2:] for row in sharded], 16)
    assert_same_rows([row[:-2] for row in sharded], docs_df)


@pytest.mark.slow
def test_all_documents_are_sharded(spark, data_dir):
    sharded = queries.document_shards(spark, data_dir).collect()
    docs_df = queries.read(spark, data_dir, "documents").fillna("")
    assert_contiguous_and_balanced([(row.shard, row.slot) for row in sharded], 16)
    assert_same_rows(
        [row[:3] for row in sharded],
        docs_df.selectExpr("doc_id", "octet_length(text) + 1", "crc32(text)"),
    )

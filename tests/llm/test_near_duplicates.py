"""Tests that signatures estimate weighted Jaccard similarity and duplicate clusters match a brute-force comparison."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from riskloom.llm import darts, queries
from riskloom.llm.arrays import mix64
from riskloom.llm.components import connected_components
from riskloom.llm.frames import MaterializedFrame
from riskloom.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_classes,
)
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.texts import (
    make_documents_df,
    edge_case_rows,
    random_text,
    replace_words,
    shingles_of,
)


def signatures_of(
    weights: np.ndarray, length: int, n_darts: float | None = None
) -> np.ndarray:
    elements = np.tile(
        mix64(np.arange(1, weights.shape[1] + 1, dtype=np.uint64)), len(weights)
    )
    return darts.compute_signatures(
        elements,
        weights.ravel(),
        np.full(len(weights), weights.shape[1]),
        length,
        n_darts,
    )


def brute_force_clusters(rows: list[tuple]) -> dict[int, int]:
    shingle_weights = {
        doc_id: Counter(
            {shingle: n.bit_length() for shingle, n in shingles_of(text).items()}
        )
        for doc_id, text in rows
    }
    inverted_index = defaultdict(list)
    for doc_id, weights in shingle_weights.items():
        for shingle in weights:
            inverted_index[shingle].append(doc_id)
    cluster_by_doc = {doc_id: doc_id for doc_id in shingle_weights}
    for a, b in {
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    }:
        low, high = sorted([cluster_by_doc[a], cluster_by_doc[b]])
        if (
            low != high
            and 5 * (shingle_weights[a] & shingle_weights[b]).total()
            >= 4 * (shingle_weights[a] | shingle_weights[b]).total()
        ):
            cluster_by_doc = {
                doc_id: low if cluster_id == high else cluster_id
                for doc_id, cluster_id in cluster_by_doc.items()
            }
    return cluster_by_doc


@pytest.mark.parametrize(
    "n_elements, scale", [(1, 1), (3, 1000), (50, 0.01), (5000, 3)]
)
def test_signature_match_rate_approximates_weighted_jaccard(n_elements, scale):
    weights = np.random.default_rng(n_elements).exponential(scale, (2, n_elements))
    first, second = signatures_of(weights, 4000)
    assert (first == second).mean() == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )


def test_signature_is_independent_of_initial_dart_count():
    weights = np.random.default_rng(1).exponential(2, (3, 20))
    assert np.array_equal(
        signatures_of(weights, 64, n_darts=1), signatures_of(weights, 64, n_darts=5000)
    )


def test_connected_components_of_path_and_star_graphs_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr("riskloom.llm.components.NARROW_ROWS_PER_TASK", 1)
    path = random.Random(2).sample(range(60), 60)
    edges = [*pairwise(path), *((999, leaf) for leaf in range(100, 200)), (5000, 5000)]
    roots_df = connected_components(
        MaterializedFrame(
            make_df(spark, "a bigint, b bigint", edges).repartition(4), len(edges)
        )
    ).rows
    assert_same_rows(
        roots_df,
        [
            *((node, 0) for node in range(1, 60)),
            *((node, 100) for node in [*range(101, 200), 999]),
        ],
    )


def test_clusters_match_brute_force_with_skewed_buckets(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr("riskloom.llm.frames.MAX_BROADCAST_ROWS", 0)
    rng = random.Random(3)
    original = random_text(150, 1)
    shared_prefix = random_text(80, 2)
    chain_base = random_text(200, 3)
    texts = [
        *(
            replace_words(original, rng.sample(range(150), rng.randint(1, 5)), f"c{n}x")
            for n in range(60)
        ),
        *(
            f"{shared_prefix} {random_text(rng.randint(2, 60), 100 + n)}"
            for n in range(60)
        ),
        *(replace_words(chain_base, range(0, 20 * n, 5)) for n in range(10)),
        *[
            random_text(44, 4),
            random_text(54, 4),
            random_text(44, 5),
            random_text(55, 5),
            "la " * 10,
            "la " * 110,
            "la " * 200,
        ],
        *(f"{random_text(40, n)} {'buy now ' * 500}" for n in (6, 7)),
    ]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    expected = brute_force_clusters(rows)
    cluster_sizes = Counter(expected.values())
    assert 20 < len(cluster_sizes) < len(rows) - 20

    actual_df = find_near_duplicate_classes(make_documents_df(spark, rows))
    assert_same_rows(
        actual_df,
        [
            (doc_id, cluster_id, cluster_sizes[cluster_id], doc_id == cluster_id)
            for doc_id, cluster_id in expected.items()
        ],
    )


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    docs_df = make_documents_df(
        spark,
        [*edge_case_rows(), (5, "ONE!"), (6, "no id"), (None, "only without an id")],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_ids = [-20, -18, -17, -16, -15, -14, -1, -1, 6, None]
    assert_same_rows(
        deduplicated_df.select("doc_id", "key"),
        [(doc_id, "mine") for doc_id in expected_ids],
    )


def test_empty_table_has_no_clusters(spark):
    assert find_near_duplicate_classes(make_documents_df(spark, [])).collect() == []


@pytest.mark.slow
def test_clusters_match_brute_force_on_full_dataset(spark, data_dir):
    expected = brute_force_clusters(
        queries.read(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    assert (
        dict(
            queries.duplicate_classes(spark, data_dir)
            .select("doc_id", "class_id")
            .collect()
        )
        == expected
    )

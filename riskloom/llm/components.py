"""Distributed connected components, computed without collecting the graph on one machine."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least, when

from riskloom.llm.frames import (
    NARROW_ROWS_PER_TASK,
    MaterializedFrame,
    aggregate_by_key,
)

# Number of Arrow batches of edges that a task contracts at a time.
_BATCHES_PER_CONTRACTION = 100


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the edges in each group of batches with one from each node to the minimum node of its local component."""
    for group in batched(batches, _BATCHES_PER_CONTRACTION):
        endpoints = [
            column.to_numpy() for column in pa.Table.from_batches(group).columns
        ]
        nodes, edges = np.unique(np.concatenate(endpoints), return_inverse=True)
        edges = edges.reshape(2, -1)
        roots = np.arange(len(nodes))
        while (edges := edges[:, edges[0] != edges[1]]).size:
            np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
            while (roots[roots] != roots).any():
                roots = roots[roots]
            edges = roots[edges]
        is_child = nodes[roots] != nodes
        yield pa.record_batch({"node": nodes[is_child], "root": nodes[roots][is_child]})


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node has exactly one root and is not itself the root of another node."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, n_roots)")
    return (
        endpoints.groupBy("node")
        .agg(expr("max(n_roots) > 0 AND count(*) > 1 AS is_inner"))
        .where("is_inner")
        .isEmpty()
    )


def connected_components(edges: MaterializedFrame) -> MaterializedFrame:
    """Map each ``node`` in a two-column integer edge list to its ``root``, the minimum node of its component.

    Roots themselves have no row. Each task first contracts its own edges. Then, in each iteration, every node hooks
    onto its minimum neighbour and shortcuts to that node's parent, and its other edges are redirected (Liu and Tarjan,
    2019). The edge count never grows, and high-degree nodes are pre-aggregated before the shuffle.
    """
    coalesced = edges.rows.coalesce(edges.n_rows // NARROW_ROWS_PER_TASK + 1)
    edges = MaterializedFrame.of(
        coalesced.mapInArrow(_contract_edges, "node bigint, root bigint"), edges.n_rows
    )
    while not _is_star_forest(edges.rows):
        parents = aggregate_by_key(edges.rows, "node", F.min("root").alias("parent"))
        joined = edges.rows.join(parents, "node").join(
            parents.toDF("root", "parent_of_root"), "root", "left"
        )
        is_parent_edge = col("root") == col("parent")
        src = when(is_parent_edge, col("node")).otherwise(col("parent"))
        dst = coalesce("parent_of_root", "root")
        new_edges = joined.where(src != dst).select(
            greatest(src, dst).alias("node"), least(src, dst).alias("root")
        )
        edges = MaterializedFrame.of(new_edges.distinct(), edges.n_rows)
    return edges

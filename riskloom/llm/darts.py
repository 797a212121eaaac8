"""DartMinHash signatures of weighted sets (Christiani, 2020).

Each element has its own plane with a weight axis and a rank axis. Pseudorandom points in that plane, called darts in
the paper, are generated by hashing, so they are identical for every set. A dart hits a set if it lies below the
element's weight in that set. Each dart is assigned to one signature coordinate, which holds the lowest-ranked dart
that hits the set. The probability that two sets agree in a coordinate equals their weighted Jaccard similarity.

Only the lowest-ranked darts are generated, so a signature of length k costs about k log k steps plus one per element,
whereas k separate weighted hashes would cost k steps per element.
"""

from __future__ import annotations

import math

import numpy as np

from riskloom.llm.arrays import (
    mix64,
    nth_hash,
    lengths_to_offsets,
    segment_ids,
    segment_positions,
)

# Each cell has unit area, so its dart count follows a Poisson distribution with mean 1. These are the CDF values,
# scaled to the 64-bit hash range.
_POISSON_CDF_THRESHOLDS = (
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(14)]) * 2.0**64
).astype(np.uint64)


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the element index, rank and hash of every dart below its element's weight and rank limit.

    The weight axis is split into regions of width 1, 2, 4 and so on, and each region is split by rank into cells.
    """
    n_regions = np.ceil(np.log2(weights + 1)).astype(np.int64)
    element_idx = segment_ids(n_regions)
    level = segment_positions(n_regions)
    width = np.exp2(level)
    covered_fraction = (weights[element_idx] + 1) / width - 1
    cell_limits = rank_limits[element_idx] * width

    n_cells = np.ceil(cell_limits).astype(np.int64)
    region_idx = segment_ids(n_cells)
    cell_positions = segment_positions(n_cells)
    cell_hashes = nth_hash(
        nth_hash(elements[element_idx], level)[region_idx], cell_positions
    )

    n_darts = np.searchsorted(_POISSON_CDF_THRESHOLDS, cell_hashes)
    cell_idx = segment_ids(n_darts)
    dart_hashes = nth_hash(cell_hashes[cell_idx], segment_positions(n_darts))
    region_idx = region_idx[cell_idx]
    weight_coords, rank_coords = dart_hashes.view(np.uint32).reshape(-1, 2).T * 2.0**-32
    rank_coords = rank_coords + cell_positions[cell_idx]
    hit_idx = np.flatnonzero(
        (weight_coords < covered_fraction[region_idx])
        & (rank_coords < cell_limits[region_idx])
    )
    region_idx = region_idx[hit_idx]
    return (
        element_idx[region_idx],
        rank_coords[hit_idx] / width[region_idx],
        dart_hashes[hit_idx],
    )


def compute_signatures(
    elements: np.ndarray,
    weights: np.ndarray,
    set_sizes: np.ndarray,
    length: int,
    n_darts: float | None = None,
) -> np.ndarray:
    """Compute one row of ``length`` dart hashes for each set.

    The input sets are concatenated: each has ``set_sizes`` distinct hashed elements, at least one, with positive
    weights. ``n_darts`` is the target number of hits for the first pass. It affects only performance, because any
    set left with an empty coordinate is retried with double the rank limit.
    """
    n_darts = n_darts or length * (math.log(length) + 2)
    set_ids = segment_ids(set_sizes)
    rank_limits = n_darts / np.add.reduceat(weights, lengths_to_offsets(set_sizes)[:-1])
    element_idx, ranks, dart_hashes = _generate_darts(
        elements, weights, rank_limits[set_ids]
    )

    slots = set_ids[element_idx] * length + (
        (mix64(dart_hashes) >> 32) * length >> 32
    ).view(np.int64)
    min_ranks = np.full(len(set_sizes) * length, np.inf)
    np.minimum.at(min_ranks, slots, ranks)
    min_rank_idx = np.flatnonzero(ranks == min_ranks[slots])
    signatures = np.zeros((len(set_sizes), length), np.uint64)
    signatures.ravel()[slots[min_rank_idx]] = dart_hashes[min_rank_idx]

    is_incomplete = np.isinf(min_ranks).reshape(signatures.shape).any(axis=1)
    if is_incomplete.any():
        retry_mask = is_incomplete[set_ids]
        signatures[is_incomplete] = compute_signatures(
            elements[retry_mask],
            weights[retry_mask],
            set_sizes[is_incomplete],
            length,
            2 * n_darts,
        )
    return signatures

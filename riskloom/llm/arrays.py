"""NumPy helpers for hashing and for variable-length segments stored contiguously in a flat array."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def nth_hash(seeds: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the value at the given index of each seed's SplitMix64 sequence."""
    return mix64(seeds + (indices + 1).astype(np.uint64) * GOLDEN_GAMMA)


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a rolling hash of each ``values[start:end]`` that depends on its content but not its offset."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        values * np.cumprod(np.broadcast_to(GOLDEN_GAMMA, len(values))),
        out=prefix_sums[1:],
    )
    inverse_powers = np.cumprod(
        np.broadcast_to(_GOLDEN_GAMMA_INVERSE, len(prefix_sums))
    )
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each segment's start offset, followed by the final end offset: ``[2, 3]`` gives ``[0, 2, 5]``."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element: ``[2, 3]`` gives ``[0, 0, 1, 1, 1]``."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_positions(lengths: np.ndarray, start: np.ndarray | int = 0) -> np.ndarray:
    """Return each element's position in its segment, counting from ``start``: ``[2, 3]`` gives ``[0, 1, 0, 1, 2]``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], lengths)

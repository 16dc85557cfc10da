"""Longest previous factor (LPF) arrays, computed from a suffix array sorted to a fixed depth."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def as_fixed_binary(matrix: np.ndarray) -> pa.Array:
    """Convert a byte matrix to a fixed-size binary Arrow array with one value per row."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(matrix).reshape(-1))]
    return pa.Array.from_buffers(pa.binary(matrix.shape[1]), len(matrix), buffers)


def longest_previous_factors(
    suffixes: np.ndarray, positions: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with any suffix at a strictly smaller position.

    Each suffix is a row of bytes. In sorted order, the best match is the nearest suffix on either side with a
    smaller position. Factors shorter than ``min_length`` are reported as 0.
    """
    order = pc.sort_indices(as_fixed_binary(suffixes)).to_numpy().view(np.int64)
    sorted_suffixes = suffixes.take(order, axis=0)
    positions = positions[order]
    mismatches = np.ones((len(order) + 1, suffixes.shape[1] + 1), bool)
    np.not_equal(sorted_suffixes[1:], sorted_suffixes[:-1], out=mismatches[1:-1, :-1])
    lcp = mismatches.argmax(axis=1)

    left_lcp = _lcp_with_previous_smaller(positions, lcp[:-1], min_length)
    right_lcp = _lcp_with_previous_smaller(positions[::-1], lcp[:0:-1], min_length)[
        ::-1
    ]
    factors = np.empty(len(order), np.int64)
    factors[order] = np.maximum(left_lcp, right_lcp)
    return factors


def _lcp_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Compute each suffix's LCP with the nearest preceding suffix at a smaller position, using pointer jumping.

    ``lcp`` holds each suffix's LCP length with its immediate predecessor, and 0 for the first suffix.
    """
    previous = np.arange(-1, len(positions) - 1)
    lcp = lcp.copy()
    active = np.flatnonzero(lcp >= min_length)
    while len(active := active[positions[previous[active]] >= positions[active]]):
        skipped = previous[active]
        lcp[active] = np.minimum(lcp[active], lcp[skipped])
        previous[active] = previous[skipped]
        active = active[lcp[active] >= min_length]
    return np.where(lcp >= min_length, lcp, 0)

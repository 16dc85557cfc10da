"""An R-tree over the count vectors of sets, for finding candidates that may meet a Jaccard threshold.

Tokens are hashed into buckets, and each set is represented by its vector of per-bucket token counts. The overlap
of two sets is at most the sum of their element-wise minima. A bounding box's upper corner gives an upper bound on
that sum for all points inside, and its minimum set size gives a lower bound on the required overlap. Subtrees that
can't reach the required overlap are pruned.
"""

from fractions import Fraction

import numpy as np

_FANOUT = 16


def meets_jaccard_threshold(
    threshold: Fraction, overlaps: np.ndarray, summed_sizes: np.ndarray
) -> np.ndarray:
    """Return whether overlap / union is at least the threshold, using integer arithmetic."""
    return (
        overlaps * threshold.denominator
        >= (summed_sizes - overlaps) * threshold.numerator
    )


class CountTree:
    """An R-tree bulk-loaded from one count vector and size per set. Vectors may omit tokens unique to one set."""

    def __init__(self, vectors: np.ndarray, sizes: np.ndarray):
        self._order = _bulk_load_order(vectors, np.arange(len(sizes)))
        # Levels run from the points up to the root's children. Node n has up to _FANOUT children from n * _FANOUT.
        self._levels = [(vectors[self._order], sizes[self._order])]
        while len(self._levels[-1][1]) > _FANOUT:
            max_counts, min_sizes = self._levels[-1]
            starts = np.arange(0, len(min_sizes), _FANOUT)
            self._levels.append(
                (
                    np.maximum.reduceat(max_counts, starts),
                    np.minimum.reduceat(min_sizes, starts),
                )
            )

    def search(self, vector: np.ndarray, size: int, threshold: Fraction) -> np.ndarray:
        """Return the indices of sets whose similarity upper bound meets the threshold, with no false negatives."""
        nodes = np.zeros(1, np.int64)
        for max_counts, min_sizes in reversed(self._levels):
            nodes = (nodes[:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
            nodes = nodes[nodes < len(min_sizes)]
            nodes = nodes[
                meets_jaccard_threshold(
                    threshold,
                    np.minimum(max_counts[nodes], vector).sum(axis=1),
                    size + min_sizes[nodes],
                )
            ]
        return self._order[nodes]


def _bulk_load_order(vectors: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order points by recursively bisecting along the widest dimension, splitting only between full nodes."""
    if len(indices) <= _FANOUT:
        return indices
    subset = vectors[indices]
    indices = indices[
        np.argsort(subset[:, np.ptp(subset, axis=0).argmax()], kind="stable")
    ]
    split = 1 << ((len(indices) - 1).bit_length() - 1)
    return np.concatenate(
        [
            _bulk_load_order(vectors, indices[:split]),
            _bulk_load_order(vectors, indices[split:]),
        ]
    )

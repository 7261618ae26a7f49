"""Euclidean distances between matrix rows, computed on executors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from wearcast.functions.vectors import chunk_slices

# Maximum number of cells per distance matrix, and a bound on its relative rounding error.
MAX_MATRIX_CELLS = 2**18
ROUNDING_TOLERANCE = 1e-12


def squared_distance_bounds(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return tight lower and upper bounds on the pairwise squared distances between rows.

    Matrix multiplication is fast but inexact. The bounds let callers identify borderline pairs
    and recompute them exactly.
    """
    origin = b[len(b) // 2]
    a, b = a - origin, b - origin
    norms = np.add.outer((a * a).sum(axis=1), (b * b).sum(axis=1))
    estimate = norms - a @ (2 * b).T
    norms *= ROUNDING_TOLERANCE
    return estimate - norms, estimate + norms


def pair_distances(
    a: np.ndarray, b: np.ndarray, pairs: tuple[np.ndarray, ...]
) -> np.ndarray:
    """Compute exact distances for the given pairs of row indexes into ``a`` and ``b``."""
    squared = np.empty(len(pairs[0]))
    for chunk in row_chunks(len(squared), a.shape[1]):
        squared[chunk] = np.square(a[pairs[0][chunk]] - b[pairs[1][chunk]]).sum(axis=1)
    return np.sqrt(squared)


def row_chunks(n_rows: int, n_columns: int) -> Iterator[slice]:
    """Return row slices sized to limit memory use for a matrix with ``n_columns`` columns."""
    return chunk_slices(n_rows, max(MAX_MATRIX_CELLS // max(n_columns, 1), 64))

"""A hierarchical Voronoi index that assigns points to cells without scanning every pivot.

Each node partitions its region among a few centres (Fukunaga and Narendra, 1975). A point is
compared only with the centres of the nodes it traverses, and a search prunes every subtree that
lies beyond a separating hyperplane by more than the search radius.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from wearcast.functions.distances import ROUNDING_TOLERANCE, squared_distance_bounds

FAN_OUT = 32
CENTRE_STEPS = 4


def _nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return squared_distance_bounds(points, centres)[1].argmin(axis=1)


def _reachable_cells(
    points: np.ndarray, radii: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Return a mask of cells whose bisector with a point's own cell is within its radius."""
    lower, upper = squared_distance_bounds(points, centres)
    centre_distances = np.sqrt(squared_distance_bounds(centres, centres)[1])[
        upper.argmin(axis=1)
    ]
    # Allow for neighbours that rounding error placed just across a hyperplane.
    tolerance = 8 * (upper - lower + ROUNDING_TOLERANCE * radii * radii)
    squared_distance_gap = lower - upper.min(axis=1, keepdims=True) - tolerance
    with np.errstate(invalid="ignore"):
        return ~(squared_distance_gap > 2 * radii * centre_distances)


class PivotTree(NamedTuple):
    """A tree node holding ``centres`` and, for each centre, a subtree or a pivot ID."""

    centres: np.ndarray
    children: list[PivotTree | int]

    @classmethod
    def over(cls, pivots: np.ndarray, pivot_ids: np.ndarray | None = None) -> PivotTree:
        """Build a tree with one cell per pivot. The pivots should be in random order."""
        pivot_ids = np.arange(len(pivots)) if pivot_ids is None else pivot_ids
        if len(pivots) > FAN_OUT:
            centres = pivots[: min(FAN_OUT, math.isqrt(len(pivots)))]
            for _ in range(CENTRE_STEPS):
                labels = _nearest_centre(pivots, centres)
                centres = np.array(
                    [pivots[labels == label].mean(0) for label in np.unique(labels)]
                )
            nonempty, labels = np.unique(
                _nearest_centre(pivots, centres), return_inverse=True
            )
            if len(nonempty) > 1:
                masks = (labels == label for label in range(len(nonempty)))
                return cls(
                    centres[nonempty],
                    [cls.over(pivots[mask], pivot_ids[mask]) for mask in masks],
                )
        return cls(pivots, pivot_ids.tolist())

    def visits(
        self, points: np.ndarray, radii: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return paired row indices and pivot IDs for cells that may intersect each row's radius.

        Pairs are sorted by row index. Without ``radii``, each row maps only to its own cell.
        """
        matches = [np.empty((0, 2), np.int64)]
        stack = [(self, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if isinstance(node, int):
                matches.append(np.column_stack([rows, np.full(len(rows), node)]))
            elif len(rows) and node.children:
                if radii is None:
                    masks = (
                        _nearest_centre(points[rows], node.centres)
                        == np.c_[: len(node.children)]
                    )
                else:
                    masks = _reachable_cells(
                        points[rows], radii[rows, None], node.centres
                    ).T
                stack += [
                    (node.children[i], rows[masks[i]])
                    for i in masks.any(1).nonzero()[0]
                ]
        pairs = np.concatenate(matches)
        return tuple(pairs[pairs[:, 0].argsort(kind="stable")].T)

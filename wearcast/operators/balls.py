"""Summaries of dense balls that answer radius queries without comparing individual members.

A ball has half the search radius, so its members are all neighbours of each other. It is partitioned
into rings by distance from its centre, and each ring is a cell. For most rings, a query point's
distance from the centre shows that either all or none of the members are neighbours. The point is
shuffled only to the remaining rings, so a dense cluster of any size costs about as much as the same
number of scattered points.

Centres are chosen from a sample, but summaries aggregate all members, so the results are exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from wearcast.functions.distances import (
    pair_distances,
    row_chunks,
    squared_distance_bounds,
)
from wearcast.functions.vectors import to_list_array, as_matrix
from wearcast.layout import VEHICLE
from wearcast.operators.cells import (
    TILE_ROWS,
    sample_vectors,
    count_and_broadcast_limit,
)
from wearcast.operators.joins import Dimension
from wearcast.operators.pivot_tree import PivotTree
from wearcast.session import materialize

# Minimum number of sampled points in a ball, and the sample size per tile of input points.
MIN_SAMPLES = 6
SAMPLES_PER_TILE = 96

RINGS_PER_TILE = 4
MAX_RINGS = 16

_TOLERANCE = 1e-9


def _find_dense_centres(
    samples: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return centres with at least ``MIN_SAMPLES`` points within half the radius, and their counts."""
    counts = np.zeros(len(samples), np.int64)
    for rows in row_chunks(len(samples), len(samples)):
        counts[rows] = (
            squared_distance_bounds(samples[rows], samples)[0] <= radius**2
        ).sum(axis=1)
    order = np.argsort(-counts, kind="stable")
    remaining = samples[order[counts[order] >= MIN_SAMPLES]]
    centres, sizes = [], []
    while len(remaining):
        is_near = np.linalg.norm(remaining - remaining[0], axis=1) <= radius
        for centre in (remaining[is_near].mean(axis=0), remaining[0]):
            is_member = np.linalg.norm(remaining - centre, axis=1) <= radius / 2
            if is_member.sum() >= MIN_SAMPLES:
                centres.append(centre)
                sizes.append(is_member.sum())
                remaining = remaining[~is_member]
                break
        else:
            remaining = remaining[~is_near]
    return np.array(centres), np.array(sizes)


@dataclass(frozen=True)
class BallPartitioner:
    """Partitions dense regions into balls for ``radius`` queries. Rings have negative cell ids."""

    radius: float
    centres: np.ndarray
    n_rings: np.ndarray
    tree: PivotTree

    @classmethod
    def fit(
        cls, points: DataFrame, radius: float, tile_rows: int = TILE_ROWS
    ) -> BallPartitioner:
        """Find balls holding at least a sixteenth of a tile, as estimated from a bounded sample."""
        population, broadcast_limit = count_and_broadcast_limit(points)
        sample_size = min(
            population * SAMPLES_PER_TILE // tile_rows, population, broadcast_limit
        )
        centres, sizes = _find_dense_centres(
            sample_vectors(points, sample_size, population), radius
        )
        tiles_per_ball = sizes * population / max(sample_size, 1) / tile_rows
        n_rings = np.minimum(np.ceil(RINGS_PER_TILE * tiles_per_ball), MAX_RINGS)
        return cls(radius, centres, n_rings, PivotTree.over(centres))

    def divide(self, points: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the points into ball members and unassigned points.

        Members get a ``cell`` and a ``span``, their distance from the ball's centre.
        """

        @arrow_udf("cell bigint, span double")
        def assign_ring(vectors: pa.Array) -> pa.Array:
            rows, balls, dists = self._nearby(vectors, self.radius / 2)
            inside = np.flatnonzero(dists * (1 + 4 * _TOLERANCE) < self.radius / 2)
            inside = inside[np.lexsort((dists[inside], rows[inside]))]
            best = inside[np.unique(rows[inside], return_index=True)[1]]
            rings = (2 * dists[best] / self.radius * self.n_rings[balls[best]]).astype(
                np.int64
            )
            cells = np.zeros(len(vectors), np.int64)
            spans = np.zeros(len(vectors))
            cells[rows[best]], spans[rows[best]] = (
                ~(balls[best] * MAX_RINGS + rings),
                dists[best],
            )
            return pa.StructArray.from_arrays(
                [cells, spans * (1 + _TOLERANCE)], ["cell", "span"]
            )

        with_rings = points.withColumn("ring", assign_ring("vector")).select(
            *points.columns, "ring.*"
        )
        if not len(self.centres):
            return with_rings.limit(0), points
        with_rings = materialize(with_rings)
        return with_rings.filter("cell < 0"), with_rings.filter("cell = 0").drop(
            "cell", "span"
        )

    def decide(
        self, queries: DataFrame, candidates: DataFrame, one_per_ball: bool = False
    ) -> DataFrame:
        """Match each query point against ring summaries of the ball members in ``candidates``.

        Adds ``n_sure``, the total ``copies`` in rings entirely within the radius; ``sure_ids``, one
        candidate id per ball from those rings; and ``open_rings``, the rings that still need
        pairwise comparison. With ``one_per_ball``, ``open_rings`` excludes balls that already
        contributed an id. Returns no rows if there are no balls.
        """
        copies = np.zeros((len(self.centres), MAX_RINGS), np.int64)
        min_ids = np.zeros_like(copies)
        spans = np.zeros(copies.shape)
        if len(self.centres):
            aggs = F.sum("copies"), F.min(VEHICLE), F.max("span")
            cells, *stats = (
                candidates.filter("cell < 0")
                .groupBy("cell")
                .agg(*aggs)
                .toArrow()
                .columns
            )
            for summary, values in zip((copies, min_ids, spans), stats):
                summary.flat[~cells.to_numpy()] = values.to_numpy()

        @arrow_udf("n_sure bigint, sure_ids array<bigint>, open_rings array<bigint>")
        def match_rings(vectors: pa.Array) -> pa.Array:
            rows, balls, dists = self._nearby(vectors, 1.5 * self.radius)
            is_occupied = copies[balls] > 0
            radii = spans[balls]
            dists = dists[:, None]
            is_covered = is_occupied & (dists * (1 + _TOLERANCE) + radii <= self.radius)
            needs_scan = (
                is_occupied
                & ~is_covered
                & (dists * (1 - _TOLERANCE) - radii <= self.radius)
            )
            has_match = is_covered.any(axis=1)
            pairs, rings = np.nonzero(needs_scan & ~(one_per_ball & has_match[:, None]))
            n_sure = np.zeros(len(vectors), np.int64)
            np.add.at(n_sure, rows, (copies[balls] * is_covered).sum(axis=1))
            innermost_ids = min_ids[balls, is_covered.argmax(axis=1)]
            cells = ~(balls[pairs] * MAX_RINGS + rings)
            fields = {
                "n_sure": n_sure,
                "sure_ids": to_list_array(
                    rows[has_match], innermost_ids[has_match], len(vectors)
                ),
                "open_rings": to_list_array(rows[pairs], cells, len(vectors)),
            }
            return pa.StructArray.from_arrays(list(fields.values()), list(fields))

        matches = queries.withColumn("found", match_rings("vector")).select(
            *queries.columns, "found.*"
        )
        return materialize(matches) if len(self.centres) else matches.limit(0)

    def fringe(self, matches: DataFrame) -> Dimension | None:
        """Return cells with a non-member near a ball. Members can skip all other non-ring cells."""
        near_balls = matches.filter(
            "cell >= 0 AND (n_sure > 0 OR size(open_rings) > 0)"
        )
        return (
            Dimension(near_balls.select("cell").distinct(), ["cell"])
            if len(self.centres)
            else None
        )

    def _nearby(self, vectors: pa.Array, reach: float) -> tuple[np.ndarray, ...]:
        """Return row indices, ball indices and distances for a superset of pairs within ``reach``."""
        points = as_matrix(vectors)
        pairs = self.tree.visits(
            points, np.full(len(points), reach * (1 + 4 * _TOLERANCE))
        )
        return *pairs, pair_distances(points, self.centres, pairs)

"""K-means clustering with restarts and stable cluster labels.

All values of k and all restarts share each pass over the points: every task aggregates per-cluster
sums for every run and emits only those sums. Runs are initialized with greedy k-means++ (Arthur
and Vassilvitskii, 2007). Candidates are sampled from all points by hashing vehicle ids, so the
initialization does not depend on the partitioning.
"""

from __future__ import annotations

import logging
import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    col,
    expr,
    lit,
    sqrt,
    zip_with,
)

from wearcast.functions import sql
from wearcast.functions.columns import SEED, double_array
from wearcast.functions.distances import squared_distance_bounds
from wearcast.functions.vectors import as_matrix, chunk_slices
from wearcast.layout import VEHICLE
from wearcast.operators.preparation import Scaler
from wearcast.session import create_literal_frame, materialize

log = logging.getLogger(__name__)

CLUSTERS = 3
MAX_ELBOW_CLUSTERS = 6
RESTARTS = 5
MAX_ITERATIONS = 300

# Number of candidates sampled for each initial centre; the lowest-cost one is chosen.
CANDIDATES = 3

# A run has converged once no centre moves by more than this fraction of sqrt(total variance).
TOLERANCE = 1e-3

CHUNK_ROWS = 2_048
MAX_COLLECTED_PARTS = 64


class Clustering(NamedTuple):
    """Cluster centres, one per row, and the sum of squared distances to them."""

    centres: np.ndarray
    inertia: float


class _PointAggregator:
    """Runs map-reduce passes over materialized points, each producing one small array."""

    def __init__(self, points: DataFrame):
        self.points = materialize(points.select(VEHICLE, "vector"))
        self.is_wide = self.points.rdd.getNumPartitions() > MAX_COLLECTED_PARTS

    def fold(
        self, map_fn: Callable, merge_fn: Callable, *columns: Column
    ) -> np.ndarray:
        """Apply ``map_fn`` to each chunk of rows and reduce the results with ``merge_fn``.

        ``map_fn`` receives one matrix for ``vector`` and one for each of ``columns``.
        """

        def reduce_to_batch(partials: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
            for first in partials:
                yield pa.record_batch(
                    {"part": [pickle.dumps(reduce(merge_fn, partials, first))]}
                )

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (
                batch[rows]
                for batch in batches
                for rows in chunk_slices(len(batch), CHUNK_ROWS)
            )
            return reduce_to_batch(
                map_fn(*map(as_matrix, chunk.columns)) for chunk in chunks
            )

        def merge_partials(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return reduce_to_batch(
                pickle.loads(part.as_py()) for batch in batches for part in batch[0]
            )

        partials_df = self.points.select("vector", *columns).mapInArrow(
            aggregate_partition, "part binary"
        )
        if self.is_wide:
            partials_df = partials_df.repartition(MAX_COLLECTED_PARTS).mapInArrow(
                merge_partials, "part binary"
            )
        return reduce(
            merge_fn, (pickle.loads(row.part) for row in partials_df.collect())
        )


def _assign_to_centres(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centre and its offset from that centre."""
    labels = squared_distance_bounds(points, centres)[1].argmin(axis=1)
    return labels, points - centres[labels]


def _squared_norms(offsets: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", offsets, offsets)


def _sample_candidates(
    seeds: np.ndarray, points: np.ndarray, clocks: np.ndarray
) -> np.ndarray:
    """Return the top sampling score, followed by its point, for each restart and candidate.

    Scores are weights divided by the exponential variates in ``clocks``, so taking the maximum
    samples a point with probability proportional to its weight.
    """
    weights = [
        (
            _squared_norms(_assign_to_centres(points, centres)[1])
            if len(centres)
            else [1] * len(points)
        )
        for centres in seeds
    ]
    scores = np.array(weights)[:, None] / clocks.T.reshape(len(seeds), CANDIDATES, -1)
    return np.dstack([scores.max(axis=2), points[scores.argmax(axis=2)]])


def _merge_candidates(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.where(one[..., :1] >= other[..., :1], one, other)


def _candidate_costs(
    seeds: np.ndarray, candidates: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Return, for each restart, the inertia after adding each candidate as a centre."""
    costs = []
    for centres, run_candidates in zip(seeds, candidates):
        min_sq_dist = _squared_norms(_assign_to_centres(points, centres)[1])
        costs.append(
            [
                np.minimum(min_sq_dist, _squared_norms(points - c)).sum()
                for c in run_candidates
            ]
        )
    return np.array(costs)


def _init_centres(
    aggregator: _PointAggregator, count: int, restarts: int, n_features: int, seed: int
) -> np.ndarray:
    """Choose ``count`` distinct points per restart; the first k initialize a k-cluster run."""
    seeds = np.empty((restarts, 0, n_features))
    draws = range(restarts * CANDIDATES)
    for step in range(count):
        hashes = (f"xxhash64({seed}, {VEHICLE}, {step}, {draw})" for draw in draws)
        uniforms = (
            f"(shiftrightunsigned({hash_expr}, 12) + 0.5D) / {2**52}D"
            for hash_expr in hashes
        )
        clocks = expr(sql.array(f"-ln({uniform})" for uniform in uniforms)).alias(
            "clocks"
        )
        candidates = aggregator.fold(
            partial(_sample_candidates, seeds), _merge_candidates, clocks
        )[..., 1:]
        best = (
            aggregator.fold(
                partial(_candidate_costs, seeds, candidates), np.add
            ).argmin(axis=1)
            if step
            else 0
        )
        seeds = np.hstack([seeds, candidates[np.arange(restarts), best, None]])
    return seeds


def _cluster_sums(runs: Sequence[np.ndarray], points: np.ndarray) -> np.ndarray:
    """Return the point count, squared-distance sum and offset sum for each cluster of each run."""
    sums = []
    for centres in runs:
        labels, offsets = _assign_to_centres(points, centres)
        one_hot = np.eye(len(centres))[:, labels]
        sums.append(
            np.c_[
                one_hot.sum(axis=1),
                one_hot @ _squared_norms(offsets),
                one_hot @ offsets,
            ]
        )
    return np.vstack(sums)


def _run_lloyd(
    aggregator: _PointAggregator,
    initial_centres: Sequence[np.ndarray],
    tolerance: float,
) -> list[Clustering]:
    """Apply Lloyd's algorithm to all runs until they converge or reach ``MAX_ITERATIONS``."""
    runs = [Clustering(centres, math.inf) for centres in initial_centres]
    active_runs = list(range(len(runs)))
    for _ in range(MAX_ITERATIONS):
        if not active_runs:
            break
        centres_by_run = {run_no: runs[run_no].centres for run_no in active_runs}
        sums = aggregator.fold(
            partial(_cluster_sums, list(centres_by_run.values())), np.add
        )
        active_runs = []
        for run_no, centres in centres_by_run.items():
            run_sums, sums = np.split(sums, [len(centres)])
            nonempty = run_sums[:, 0] > 0
            counts = run_sums[nonempty, 0]
            shifts = run_sums[nonempty, 2:] / run_sums[nonempty, :1]
            inertia = run_sums[:, 1].sum() - counts @ _squared_norms(shifts)
            runs[run_no] = Clustering(centres[nonempty] + shifts, float(inertia))
            if _squared_norms(shifts).max() > tolerance**2:
                active_runs.append(run_no)
    if active_runs:
        log.warning(
            "%d k-means runs still move after %d passes",
            len(active_runs),
            MAX_ITERATIONS,
        )
    return runs


def fit_clusterings(
    points: DataFrame,
    cluster_counts: Sequence[int],
    restarts: int = RESTARTS,
    seed: int = SEED,
) -> dict[int, Clustering]:
    """Fit k-means on ``vector`` and return the best restart for each cluster count.

    A clustering has fewer centres than requested only if there are too few distinct points.
    """
    if min(cluster_counts) < 1:
        raise ValueError("There must be at least one cluster")
    aggregator = _PointAggregator(points)
    scaler = Scaler.fit(aggregator.points)
    variance = sum(std * std for std in scaler.stds)
    distinct_rows = (
        aggregator.points.select("vector").distinct().take(max(cluster_counts) + 1)
    )
    cluster_per_point = Clustering(
        np.array(sorted(row.vector for row in distinct_rows)), 0.0
    )
    single_cluster = Clustering(
        np.array([scaler.means]), aggregator.points.count() * variance
    )
    best_by_k = {
        k: single_cluster if k == 1 else cluster_per_point for k in cluster_counts
    }

    ks_to_fit = [k for k in cluster_counts if 1 < k < len(distinct_rows)]
    seeds = _init_centres(
        aggregator, max(ks_to_fit, default=0), restarts, len(scaler.means), seed
    )
    initial_centres = [centres[:k] for k in ks_to_fit for centres in seeds]
    runs = _run_lloyd(aggregator, initial_centres, TOLERANCE * math.sqrt(variance))
    for k, run_slice in zip(ks_to_fit, chunk_slices(len(runs), restarts)):
        best_by_k[k] = min(
            runs[run_slice], key=lambda run: (-len(run.centres), run.inertia)
        )
    return best_by_k


def _squared_distance(centre: Column) -> Column:
    squared_diffs = zip_with("vector", centre, lambda a, b: (a - b) * (a - b))
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)


def kmeans_clusters(
    points: DataFrame, k: int = CLUSTERS, seed: int = SEED
) -> DataFrame:
    """Return each vehicle's ``cluster`` and its ``distance`` to the cluster centroid.

    Clusters are numbered from 0 in order of their smallest vehicle id.
    """
    spark = points.sparkSession
    centres = fit_clusterings(points, [k], seed=seed)[k].centres
    if not len(centres):
        return create_literal_frame(
            spark, [], f"{VEHICLE} bigint, cluster int, distance double"
        )
    distances = array(*(_squared_distance(double_array(centre)) for centre in centres))
    nearest = array_position("distances", array_min("distances"))
    assigned_df = points.withColumn("distances", distances).withColumn(
        "centre", nearest
    )

    mean_expr = sql.array(f"avg(vector[{axis}])" for axis in range(centres.shape[1]))
    centroids_df = assigned_df.groupBy("centre").agg(
        F.min(VEHICLE).alias("first"), expr(mean_expr).alias("mean")
    )
    clusters = sorted(centroids_df.collect(), key=lambda row: row.first)
    cluster_id = (
        array_position(lit([row.centre for row in clusters]), col("centre")) - 1
    )
    centroid = array(*(double_array(row.mean) for row in clusters))[col("cluster")]
    return assigned_df.withColumn("cluster", cluster_id.cast("int")).select(
        VEHICLE, "cluster", sqrt(_squared_distance(centroid)).alias("distance")
    )


def elbow(
    points: DataFrame, cluster_counts: Sequence[int] = range(2, MAX_ELBOW_CLUSTERS + 1)
) -> DataFrame:
    """Return the ``inertia`` for each feasible ``k``, along with the single-cluster baseline."""
    clusterings = fit_clusterings(points, [1, *cluster_counts])
    n_cases = points.count()
    rows = [
        (k, n_cases, clusterings[1].inertia, clusterings[k].inertia)
        for k in cluster_counts
        if len(clusterings[k].centres) == k
    ]
    return create_literal_frame(
        points.sparkSession,
        rows,
        "k int, n_cases bigint, total_inertia double, inertia double",
    )

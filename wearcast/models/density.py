"""Exact density clustering (DBSCAN; Ester et al., 1996).

Identical vectors are deduplicated first. Dense balls are counted and linked from their summaries,
before any shuffle. The remaining neighbours are counted per tile, and each tile emits only a
spanning forest of its core points, so a dense cluster never materializes all of its pairwise edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit

from wearcast.functions.distances import (
    pair_distances,
    row_chunks,
    squared_distance_bounds,
)
from wearcast.functions.vectors import as_matrix
from wearcast.layout import VEHICLE
from wearcast.operators.balls import BallPartitioner
from wearcast.operators.cells import POINTS_PER_PIVOT, TILE_ROWS, CellIndex
from wearcast.operators.components import connected_components
from wearcast.operators.joins import lookup
from wearcast.operators.ordering import with_row_number
from wearcast.session import materialize

# A core point has at least MIN_POINTS points within RADIUS, measured in standard deviations.
RADIUS = 1.2
MIN_POINTS = 10

NOISE = -1


def density_clusters(
    points: DataFrame,
    radius: float = RADIUS,
    min_points: int = MIN_POINTS,
    points_per_pivot: int = POINTS_PER_PIVOT,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Run DBSCAN and return ``n_near``, ``is_core`` and ``cluster`` for each vehicle.

    ``n_near`` includes the vehicle itself. Clusters are numbered from 0 in order of their smallest
    core id, and noise is labelled -1. A non-core vehicle is assigned to the lowest-numbered cluster
    with a core vehicle within the radius.
    """
    unique_points = materialize(
        points.groupBy("vector").agg(
            F.min(VEHICLE).alias(VEHICLE), count("*").alias("copies")
        )
    )
    balls = BallPartitioner.fit(unique_points, radius, tile_rows)
    members, unassigned = balls.divide(unique_points)
    cells = CellIndex.fit(unassigned, points_per_pivot, tile_rows)
    indexed = cells.residents.unionByName(members, allowMissingColumns=True)

    ball_matches = balls.decide(indexed, indexed)
    boundary_cells = balls.fringe(ball_matches)

    def route_queries(queries: DataFrame, ball_matches: DataFrame) -> DataFrame:
        """Route each query point to the candidate cells not resolved by the ball summaries."""
        routed = cells.visitors(queries.drop("cell"), lit(float(radius)))
        if boundary_cells:
            member_queries = boundary_cells.attach(
                routed.filter("span IS NOT NULL"), "left_semi"
            )
            routed = routed.filter("span IS NULL").unionByName(member_queries)
        ring_queries = ball_matches.withColumn("cell", explode("open_rings"))
        return routed.union(ring_queries.select(routed.columns))

    counts = cells.meet(
        route_queries(indexed, ball_matches),
        indexed,
        partial(_count_neighbors, radius=radius),
        f"{VEHICLE} bigint, n_near bigint",
    ).union(ball_matches.select(VEHICLE, "n_sure"))
    classified = materialize(
        indexed.join(
            counts.groupBy(VEHICLE).agg(F.sum("n_near").alias("n_near")), VEHICLE
        )
    ).withColumn("is_core", col("n_near") >= min_points)

    cores = classified.filter("is_core")
    queries = classified.filter("n_near > copies")
    ball_matches = balls.decide(queries, cores, one_per_ball=True)
    edges = cells.meet(
        route_queries(queries, ball_matches),
        cores,
        partial(_link_to_cores, radius=radius),
        "a bigint, b bigint, between_cores boolean",
    ).union(ball_matches.select(VEHICLE, explode("sure_ids"), "is_core"))
    clusters = _assign_cluster_ids(cores.select(VEHICLE), materialize(edges))
    labels = classified.join(clusters, VEHICLE, "left").select(
        "vector", "n_near", "is_core", coalesce("cluster", lit(NOISE)).alias("cluster")
    )
    return lookup(points.select(VEHICLE, "vector"), labels, ["vector"]).drop("vector")


def _assign_cluster_ids(cores: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign a ``cluster`` to each core point and each point ``a`` with an edge to a core ``b``."""
    components = connected_components(cores, edges.filter("between_cores"), VEHICLE)
    min_ids = components.groupBy("component").agg(F.min(VEHICLE).alias("first"))
    cluster_ids = with_row_number(min_ids, [], ["first"]).select(
        "component", (col("place") - 1).cast("int").alias("cluster")
    )
    # A border point has fewer than `min_points` edges, so the row count is linear in the input size.
    to_cores = (
        edges.filter("NOT between_cores")
        .select("a", "b")
        .union(cores.select(VEHICLE, VEHICLE))
    )
    candidates = to_cores.join(components.withColumnRenamed(VEHICLE, "b"), "b")
    return (
        lookup(candidates, cluster_ids, ["component"])
        .groupBy(col("a").alias(VEHICLE))
        .agg(F.min("cluster").alias("cluster"))
    )


def _neighbor_masks(
    visitors: pa.Table, residents: pa.Table, radius: float
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield row slices of ``visitors`` with a mask of ``residents`` within the radius, inclusive."""
    queries = as_matrix(visitors["vector"])
    candidates = as_matrix(residents["vector"])
    for rows in row_chunks(len(queries), len(candidates)):
        lower, upper = squared_distance_bounds(queries[rows], candidates)
        mask = upper <= radius * radius
        i, j = np.nonzero(~mask & (lower <= radius * radius))
        mask[i, j] = pair_distances(queries[rows], candidates, (i, j)) <= radius
        yield rows, mask


def _count_neighbors(
    visitors: pa.Table, residents: pa.Table, radius: float
) -> Iterator[tuple[np.ndarray, ...]]:
    ids = visitors[VEHICLE].to_numpy()
    copies = residents["copies"].to_numpy()
    counts = np.concatenate(
        [mask @ copies for _, mask in _neighbor_masks(visitors, residents, radius)]
    )
    yield ids[counts > 0], counts[counts > 0]


def _link_to_cores(
    visitors: pa.Table, residents: pa.Table, radius: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the tile's border-to-core edges and a spanning forest of its core points."""
    query_ids = visitors[VEHICLE].to_numpy()
    candidate_ids = residents[VEHICLE].to_numpy()
    is_core = visitors["is_core"].to_numpy()
    ids = np.union1d(query_ids, candidate_ids)
    query_nodes = np.searchsorted(ids, query_ids)
    candidate_nodes = np.searchsorted(ids, candidate_ids)
    roots = np.arange(len(ids))
    for rows, mask in _neighbor_masks(visitors, residents, radius):
        i, j = np.nonzero(mask)
        i += rows.start
        is_core_edge = is_core[i]
        yield query_ids[i[~is_core_edge]], candidate_ids[
            j[~is_core_edge]
        ], is_core_edge[~is_core_edge]
        roots = _union_roots(
            roots, query_nodes[i[is_core_edge]], candidate_nodes[j[is_core_edge]]
        )
    has_parent = roots != np.arange(len(ids))
    yield ids[has_parent], ids[roots[has_parent]], has_parent[has_parent]


def _union_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge edges (a, b) into the union-find ``roots``; each root is its component's smallest node."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots

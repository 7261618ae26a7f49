"""Build the k-nearest-neighbour graph of vehicles using Euclidean distance."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, posexplode, size, sort_array

from wearcast.functions.distances import (
    pair_distances,
    row_chunks,
    squared_distance_bounds,
)
from wearcast.functions.vectors import as_matrix
from wearcast.layout import VEHICLE
from wearcast.operators.cells import (
    POINTS_PER_PIVOT,
    TILE_ROWS,
    CellIndex,
    apply_per_group,
)
from wearcast.operators.joins import lookup
from wearcast.operators.ordering import top_per_group
from wearcast.session import materialize

NEIGHBORS = 15
EDGE_SCHEMA = f"{VEHICLE} bigint, neighbor_id bigint, distance double"


def nearest_neighbors(
    points: DataFrame,
    k: int = NEIGHBORS,
    reach: float = 1.0,
    points_per_pivot: int = POINTS_PER_PIVOT,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each vehicle's ``k`` nearest neighbours as ``place``, ``neighbor_id``, ``distance``.

    Ties are broken by the smaller ID. A vehicle's own cell gives a radius containing ``k`` other
    vehicles, and all cells within ``reach`` times that radius are searched. A ``reach`` of 1 is
    exact; lower values are cheaper and may return slightly farther neighbours, but still ``k``.
    """
    points = points.select(VEHICLE, "vector")
    eligible = eligible_points(points, k)
    index = CellIndex.fit(
        eligible.select(VEHICLE, "vector"), points_per_pivot, tile_rows
    )
    points_with_radius = apply_per_group(
        index.sharded(index.residents),
        ["cell", "shard"],
        partial(_with_radius, pivots=index.pivots, k=k, reach=reach),
        f"{VEHICLE} bigint, vector array<double>, radius double, search_radius double",
    )
    queries = index.visitors(points_with_radius, col("search_radius")).drop(
        "search_radius"
    )
    candidates = index.meet(
        queries, index.residents, partial(closest, k=k), EDGE_SCHEMA
    )
    graph = top_per_group(candidates, [VEHICLE], ["distance", "neighbor_id"], k).select(
        VEHICLE, "place", "neighbor_id", "distance"
    )
    return link_excess_duplicates(graph, points, eligible, k)


def eligible_points(points: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` + 1 smallest IDs per vector, as further duplicates can never be neighbours."""
    return materialize(top_per_group(points, ["vector"], [VEHICLE], k + 1, "copy_no"))


def _with_radius(shard: pa.Table, pivots: np.ndarray, k: int, reach: float) -> pa.Table:
    """Compute an upper bound on each point's k-th neighbour distance from its own shard.

    If the shard is too small, fall back to the pivots (also data points) and search the full radius.
    """
    points = as_matrix(shard["vector"])
    candidates, reach = (points, reach) if len(points) > k else (pivots, 1.0)
    radius = np.full(len(points), np.inf)
    if len(candidates) > k:
        for chunk in row_chunks(len(points), len(candidates)):
            _, upper = squared_distance_bounds(points[chunk], candidates)
            radius[chunk] = np.sqrt(np.partition(upper, k, axis=1)[:, k])
    radii = {"radius": radius, "search_radius": radius * reach}
    return pa.table({VEHICLE: shard[VEHICLE], "vector": shard["vector"], **radii})


def closest(
    visitors: pa.Table, residents: pa.Table, k: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield up to ``k`` nearest ``residents`` within each query point's radius, excluding itself."""
    queries = as_matrix(visitors["vector"])
    refs = as_matrix(residents["vector"])
    query_ids = visitors[VEHICLE].to_numpy()
    ref_ids = residents[VEHICLE].to_numpy()
    squared_radii = visitors["radius"].to_numpy() ** 2
    for chunk in row_chunks(len(queries), len(refs)):
        lower, upper = squared_distance_bounds(queries[chunk], refs)
        limit = squared_radii[chunk]
        if len(refs) > k:
            limit = np.minimum(limit, np.partition(upper, k, axis=1)[:, k])
        query_idx, ref_idx = np.nonzero(
            (lower <= limit[:, None]) & (query_ids[chunk, None] != ref_ids)
        )
        distances = pair_distances(queries[chunk], refs, (query_idx, ref_idx))
        order = np.lexsort((ref_ids[ref_idx], distances, query_idx))
        top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
        yield query_ids[chunk][query_idx[top_k]], ref_ids[ref_idx[top_k]], distances[
            top_k
        ]


def link_excess_duplicates(
    graph: DataFrame, points: DataFrame, eligible: DataFrame, k: int
) -> DataFrame:
    """Add edges from each ineligible duplicate to the ``k`` smallest IDs with the same vector."""
    if eligible.filter(col("copy_no") > k).isEmpty():
        return graph
    duplicate_groups = (
        eligible.groupBy("vector")
        .agg(sort_array(collect_list(VEHICLE)).alias("ids"))
        .filter(size("ids") > k)
    )
    return graph.unionByName(
        lookup(points, duplicate_groups, ["vector"])
        .filter(col(VEHICLE) > col("ids")[k])
        .select(VEHICLE, posexplode(F.slice("ids", 1, k)).alias("place", "neighbor_id"))
        .withColumns({"place": col("place") + 1, "distance": lit(0.0)})
    )

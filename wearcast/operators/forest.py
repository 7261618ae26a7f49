"""Build an approximate nearest-neighbour graph in O(n log n) using a forest of random trees.

Each tree recursively partitions the points around a few random pivots, and only points in the same
leaf are compared (Muja and Lowe, 2012). Nodes too large for one task are split shard by shard;
smaller nodes are completed within a task. If a level's pivots are small enough to broadcast, the
points are split map-side. Otherwise, points and pivots are co-located by a shuffle.

The number of trees needed depends on the data, so exact neighbours are computed for a sample of
points, and trees are added until recall on that sample reaches the target.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    bit_count,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    xxhash64,
)

from wearcast.functions.columns import SEED, seeded_hash
from wearcast.functions.distances import squared_distance_bounds
from wearcast.functions.vectors import as_matrix
from wearcast.layout import VEHICLE
from wearcast.operators.cells import TILE_ROWS, apply_per_group
from wearcast.operators.joins import Dimension, lookup
from wearcast.operators.neighbors import (
    EDGE_SCHEMA,
    NEIGHBORS,
    closest,
    eligible_points,
    nearest_neighbors,
    link_excess_duplicates,
)
from wearcast.operators.ordering import top_per_group
from wearcast.operators.sampling import sample
from wearcast.session import materialize

FAN_OUT = 32
MAX_PROBES = 4_096

_MEMBERS_SCHEMA = f"{VEHICLE} bigint, vector array<double>, node bigint, child bigint"
_NEAREST_SCHEMA = (
    f"{VEHICLE} bigint, nearest array<struct<distance: double, neighbor_id: bigint>>"
)


@dataclass(frozen=True)
class NeighborForest:
    """Approximate search for each vehicle's ``k`` nearest neighbours.

    A leaf has at most ``leaf_rows`` points, and a task holds about ``tile_rows``. The forest starts
    with ``min_trees`` and doubles until it reaches the target ``recall`` on ``probes`` randomly
    sampled vehicles. If ``max_trees`` is not enough, it falls back to exact search.
    """

    k: int = NEIGHBORS
    recall: float = 0.96
    probes: int = 400
    min_trees: int = 8
    max_trees: int = 128
    leaf_rows: int = 256
    tile_rows: int = TILE_ROWS
    seed: int = SEED

    def __post_init__(self):
        if not 0 < 8 * self.k <= self.leaf_rows <= self.tile_rows:
            raise ValueError("Need 0 < 8 * k <= leaf_rows <= tile_rows")
        if not (0 < self.probes <= MAX_PROBES and 0 < self.min_trees <= self.max_trees):
            raise ValueError(
                f"Need 1 to {MAX_PROBES} probes, and 0 < min_trees <= max_trees"
            )

    def graph(self, points: DataFrame) -> DataFrame:
        """Return ``k`` edges per vehicle: rank (``place``), ``neighbor_id``, exact ``distance``."""
        points = points.select(VEHICLE, "vector")
        eligible = eligible_points(points, self.k)
        radii = Dimension(self._true_radii(eligible), [VEHICLE])
        neighbors, tree_ids = None, range(self.min_trees)
        while tree_ids:
            candidates = self._grow(eligible, tree_ids)
            neighbors = materialize(
                self._merged(
                    candidates if neighbors is None else candidates.union(neighbors)
                )
            )
            graph = neighbors.select(VEHICLE, posexplode("nearest")).selectExpr(
                VEHICLE, "pos + 1 AS place", "col.neighbor_id", "col.distance"
            )
            probe_recall = (
                radii.attach(graph)
                .selectExpr("avg(int(distance <= radius))")
                .first()[0]
            )
            if probe_recall is None or probe_recall >= self.recall:
                return link_excess_duplicates(graph, points, eligible, self.k)
            tree_ids = range(tree_ids.stop, min(2 * tree_ids.stop, self.max_trees))
        return nearest_neighbors(points, self.k)

    def leaves(
        self, points: np.ndarray, rng: np.random.Generator
    ) -> Iterator[np.ndarray]:
        """Build one random tree over a matrix of points and yield each leaf's row indexes."""
        stack = [np.arange(len(points))]
        while stack:
            rows = stack.pop()
            if len(rows) <= self.leaf_rows:
                yield rows
                continue
            n_pivots = min(FAN_OUT, math.ceil(len(rows) / self.leaf_rows))
            children = self._children(
                points[rows], points[rng.choice(rows, n_pivots, False)]
            )
            stack += [rows[children == child] for child in np.unique(children)]

    def _children(self, points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """Assign each point to its nearest viable pivot (one nearest to more than ``k`` points).

        With fewer than two viable pivots, split the points in half by distance to the first pivot,
        provided both halves have more than ``k`` points.
        """
        _, distances = squared_distance_bounds(points, pivots)
        viable = np.flatnonzero(np.bincount(distances.argmin(axis=1)) > self.k)
        if len(viable) > 1:
            return viable[distances[:, viable].argmin(axis=1)]
        children = np.zeros(len(points), np.int64)
        if len(points) > 2 * self.k + 1:
            children[np.argsort(distances[:, 0], kind="stable")[len(points) // 2 :]] = 1
        return children

    def _grow(self, points: DataFrame, tree_ids: range) -> DataFrame:
        """Build the trees and return each point's ``nearest`` neighbours in its leaf, per tree."""
        roots = explode(
            sequence(lit(tree_ids.start), lit(tree_ids.stop - 1).cast("long"))
        )
        members = points.select(VEHICLE, "vector", roots.alias("node"))
        finished = members.limit(0)
        row_hash = seeded_hash(VEHICLE, "node", seed=self.seed)
        while True:
            shard_counts = members.groupBy("node").agg(
                ceil(count("*") / self.tile_rows).alias("n")
            )
            large_nodes = Dimension(shard_counts.filter("n > 1"), ["node"])
            if large_nodes.rows.isEmpty():
                return apply_per_group(
                    finished.union(members), ["node"], self._search, _NEAREST_SCHEMA
                )
            finished = finished.unionByName(large_nodes.attach(members, "left_anti"))
            sharded = large_nodes.attach(members).withColumn(
                "shard", pmod(row_hash, col("n"))
            )
            pivot_ids = sharded.select("node", VEHICLE)
            pivot_ids = top_per_group(
                pivot_ids, ["node"], [row_hash, VEHICLE], FAN_OUT, "pivot_no"
            )
            pivots = Dimension(lookup(sharded, pivot_ids, ["node", VEHICLE]), ["node"])
            split_nodes = (
                self._divided_in_place if pivots.is_small else self._divided_in_tiles
            )
            node = xxhash64("node", "child").alias("node")
            members = materialize(
                split_nodes(sharded, pivots.rows).select(VEHICLE, "vector", node)
            )

    def _divided_in_tiles(self, sharded: DataFrame, pivots: DataFrame) -> DataFrame:
        replicated_pivots = pivots.withColumn(
            "shard", expr("explode(sequence(0, n - 1))")
        )
        tiles = sharded.unionByName(replicated_pivots, allowMissingColumns=True)
        return apply_per_group(tiles, ["node", "shard"], self._divide, _MEMBERS_SCHEMA)

    def _divided_in_place(self, sharded: DataFrame, pivots: DataFrame) -> DataFrame:
        """Split nodes like ``_divided_in_tiles``, broadcasting pivots to avoid shuffling points.

        A first pass finds the viable pivots. Only shards that their pivots fail to split are
        shuffled, to be split in half.
        """
        pivot_table = pivots.select("node", "pivot_no", "vector").toArrow()
        pivot_table = pivot_table.sort_by(
            [("node", "ascending"), ("pivot_no", "ascending")]
        )
        node_ids, starts = np.unique(pivot_table["node"].to_numpy(), return_index=True)
        by_node = dict(
            zip(
                node_ids.tolist(),
                np.split(as_matrix(pivot_table["vector"]), starts[1:]),
            )
        )
        broadcast_pivots = sharded.sparkSession.sparkContext.broadcast(by_node)

        @arrow_udf("bigint")
        def assign_pivot(
            nodes: pa.Array, vectors: pa.Array, pivot_masks: pa.Array
        ) -> pa.Array:
            columns = nodes.to_numpy(), as_matrix(vectors), pivot_masks.to_numpy()
            return pa.array(_nearest_pivots(broadcast_pivots.value, *columns))

        tile_keys = ["node", "shard"]
        viable_mask = expr(
            f"bit_or(if(count > {self.k}, shiftleft(1L, int(child)), 0L)) AS viable"
        )
        assignments = sharded.select(
            *tile_keys, assign_pivot("node", "vector", lit(-1)).alias("child")
        )
        counts = assignments.groupBy(*tile_keys, "child").count()
        tiles = Dimension(counts.groupBy(*tile_keys).agg(viable_mask), tile_keys)
        with_masks = tiles.attach(sharded)
        can_split = bit_count("viable") > 1
        child = assign_pivot("node", "vector", "viable").alias("child")
        split_points = with_masks.filter(can_split).select(
            VEHICLE, "vector", "node", child
        )
        if tiles.rows.filter(~can_split).isEmpty():
            return split_points
        return split_points.union(
            self._divided_in_tiles(with_masks.filter(~can_split), pivots)
        )

    def _divide(self, tile: pa.Table) -> pa.Table:
        is_pivot = pc.field("pivot_no").is_valid()
        pivots = tile.filter(is_pivot).sort_by("pivot_no")
        members = (
            tile.filter(~is_pivot).sort_by(VEHICLE).select([VEHICLE, "vector", "node"])
        )
        children = np.empty(0, np.int64)
        if members.num_rows:
            children = self._children(
                as_matrix(members["vector"]), as_matrix(pivots["vector"])
            )
        return members.append_column("child", pa.array(children))

    def _search(self, node: pa.Table) -> pa.Table:
        """Build a node's subtree and search its leaves. Deterministic for the same input rows."""
        rng = np.random.default_rng([self.seed, node["node"][0].as_py() % 2**64])
        members = _as_unbounded_queries(node.sort_by(VEHICLE))
        results = []
        for rows in self.leaves(as_matrix(members["vector"]), rng):
            leaf = members.take(rows)
            _, ids, distances = map(np.concatenate, zip(*closest(leaf, leaf, self.k)))
            edges = pa.StructArray.from_arrays(
                [distances, ids], ["distance", "neighbor_id"]
            )
            offsets = np.arange(len(rows) + 1, dtype=np.int32) * (
                len(edges) // len(rows)
            )
            nearest = pa.ListArray.from_arrays(offsets, edges)
            results.append(pa.table({VEHICLE: leaf[VEHICLE], "nearest": nearest}))
        return pa.concat_tables(results).combine_chunks()

    def _merged(self, neighbors: DataFrame) -> DataFrame:
        candidates = sort_array(array_distinct(flatten(collect_list("nearest"))))
        return neighbors.groupBy(VEHICLE).agg(
            F.slice(candidates, 1, self.k).alias("nearest")
        )

    def _true_radii(self, points: DataFrame) -> DataFrame:
        """Compute each probe's exact distance to its ``k``-th neighbour in one full scan."""
        points = points.select(VEHICLE, "vector")
        k = self.k
        probes = _as_unbounded_queries(sample(points, self.probes, self.seed).toArrow())

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                for edges in closest(probes, pa.table(batch), k):
                    yield pa.record_batch(
                        list(edges), [VEHICLE, "neighbor_id", "distance"]
                    )

        nearest = top_per_group(
            points.mapInArrow(search_batches, EDGE_SCHEMA), [VEHICLE], ["distance"], k
        )
        return nearest.groupBy(VEHICLE).agg(F.max("distance").alias("radius"))


def _nearest_pivots(
    pivots: dict[int, np.ndarray],
    nodes: np.ndarray,
    points: np.ndarray,
    pivot_masks: np.ndarray,
) -> np.ndarray:
    """Return each point's nearest pivot in its node, among those enabled in its bitmask."""
    children = np.empty(len(nodes), np.int64)
    order = nodes.argsort()
    node_ids, starts = np.unique(nodes[order], return_index=True)
    for node, rows in zip(node_ids.tolist(), np.split(order, starts[1:])):
        _, distances = squared_distance_bounds(points[rows], pivots[node])
        is_allowed = (pivot_masks[rows, None] >> np.arange(distances.shape[1])) & 1
        children[rows] = np.where(is_allowed, distances, np.inf).argmin(axis=1)
    return children


def _as_unbounded_queries(points: pa.Table) -> pa.Table:
    """Convert points to queries with an infinite search ``radius``."""
    return points.append_column("radius", pa.array(np.full(points.num_rows, np.inf)))

"""Spatial partitioning that co-locates nearby vectors without an all-pairs comparison.

Space is partitioned into cells around sampled pivots (Lu et al., 2012), arranged as a tree. Each
indexed point (``residents``) belongs to one cell. Each query point (``visitors``) is replicated only
to the cells within its search radius, so no neighbour is missed. The top of the tree is broadcast to
every task. If more cells are needed than it can hold, each cell gets its own subtree, which is stored
in a table and joined only with that cell's points. Skewed cells are split into tiles, so task size
doesn't depend on the data distribution.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wearcast.functions.columns import seeded_hash
from wearcast.functions.vectors import to_list_array, as_matrix
from wearcast.layout import VEHICLE
from wearcast.operators.joins import lookup
from wearcast.operators.pivot_tree import PivotTree
from wearcast.operators.sampling import sample
from wearcast.session import materialize

TILE_ROWS = 16_384

# Initial target cell size. Once there are ENOUGH_CELLS cells, it grows up to an eighth of a tile.
POINTS_PER_PIVOT = 200
ENOUGH_CELLS = 128
CELLS_PER_TILE = 8

# Limits on the number of broadcast pivots and on their total number of vector elements.
MAX_PIVOTS = 2**14
MAX_PIVOT_VALUES = 2**21

# A cell id uses LEVEL_BITS bits for each subtree level.
MAX_LEVELS = 3
LEVEL_BITS = 24

_REACH = "_reach"


def sample_vectors(points: DataFrame, count: int, population: int) -> np.ndarray:
    """Return the vectors of ``count`` randomly sampled points, in random order."""
    sampled = sample(points, count, population=population).orderBy("draw_no")
    return as_matrix(sampled.select("vector").toArrow()[0])


def count_and_broadcast_limit(points: DataFrame) -> tuple[int, int]:
    """Return the number of points and the maximum number that may be broadcast."""
    population, n_dims = points.agg(F.count("*"), F.max(size("vector"))).first()
    return population, min(MAX_PIVOTS, MAX_PIVOT_VALUES // (n_dims or 1))


@dataclass(frozen=True)
class CellIndex:
    """A spatial index. ``residents`` holds the points it was fitted on, each with its ``cell``.

    ``top`` is the tree over the top-level ``pivots``. Each of ``subtrees`` has a ``tree`` per cell.
    """

    pivots: np.ndarray
    top: PivotTree
    residents: DataFrame
    tile_rows: int = TILE_ROWS
    subtrees: tuple[DataFrame, ...] = ()

    @classmethod
    def fit(
        cls,
        points: DataFrame,
        points_per_pivot: int = POINTS_PER_PIVOT,
        tile_rows: int = TILE_ROWS,
    ) -> CellIndex:
        """Sample pivots in proportion to the point count and build as many levels as needed."""
        population, broadcast_limit = count_and_broadcast_limit(points)
        cell_size = max(
            points_per_pivot, min(population / ENOUGH_CELLS, tile_rows / CELLS_PER_TILE)
        )
        n_cells = population / cell_size
        levels = next(
            (n for n in range(1, MAX_LEVELS) if broadcast_limit**n >= n_cells),
            MAX_LEVELS,
        )
        fan_out = min(n_cells ** (1 / levels), broadcast_limit)

        pivots = sample_vectors(points, math.ceil(fan_out), population)
        top = PivotTree.over(pivots)
        cells = cls(pivots, top, _route_with_top_tree(top, points), tile_rows)
        for level in range(2, levels + 1):
            trees = _build_subtrees(cells.residents, round(population / fan_out**level))
            residents = cells._from_subtrees(trees, cells.residents)
            cells = replace(
                cells, residents=residents, subtrees=(*cells.subtrees, trees)
            )
        return cells

    def visitors(self, points: DataFrame, radius: Column) -> DataFrame:
        """Replicate each point to every ``cell`` that may hold an indexed point within ``radius``."""
        routed = _route_with_top_tree(self.top, points.withColumn(_REACH, radius))
        for trees in self.subtrees:
            routed = self._from_subtrees(trees, routed)
        return routed.drop(_REACH)

    def _from_subtrees(self, trees: DataFrame, points: DataFrame) -> DataFrame:
        """Route points from their current ``cell`` to the child cells in its subtree."""
        schema = points.drop("cell").schema

        def descend(queries: pa.Table, tree_rows: pa.Table) -> Iterator[tuple]:
            tree = cloudpickle.loads(tree_rows["tree"][0].as_py())
            payload = queries.select(schema.names)
            for batch in payload.combine_chunks().to_batches():
                yield *batch.columns, _find_cells(
                    tree, *batch.select(_routing_columns(schema.names)).columns
                )

        return _explode_cells(
            self.meet(points, trees, descend, f"{schema.toDDL()}, cells array<bigint>")
        )

    def sharded(self, points: DataFrame) -> DataFrame:
        """Add a ``shard`` column that splits each ``cell`` into parts of about ``tile_rows`` points."""
        with_counts = self._with_cell_facts(
            points, self._shard_counts(points, "shards")
        )
        return with_counts.withColumn("shard", _shard_id("shards")).drop("shards")

    def meet(
        self,
        visitors: DataFrame,
        residents: DataFrame,
        compare: Callable[[pa.Table, pa.Table], Iterator[tuple[np.ndarray, ...]]],
        schema: str,
    ) -> DataFrame:
        """Cogroup ``visitors`` and ``residents`` into tiles and run ``compare`` on each tile.

        Each pair sharing a ``cell`` appears in exactly one tile. ``compare`` yields tuples with one
        array per column of ``schema``.
        """
        tiling = self._shard_counts(visitors, "rows").join(
            self._shard_counts(residents, "columns"), "cell"
        )

        def assign_tiles(
            points: DataFrame, shard_axis: str, replica_axis: str
        ) -> DataFrame:
            return (
                self._with_cell_facts(points, tiling)
                .withColumn(shard_axis, _shard_id(shard_axis))
                .withColumn(
                    replica_axis, explode(sequence(lit(0), col(replica_axis) - 1))
                )
                .withColumn("visiting", lit(shard_axis == "rows"))
            )

        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def process_tile(tile: pa.Table) -> pa.Table:
            queries = tile.filter(tile["visiting"])
            candidates = tile.filter(pc.invert(tile["visiting"]))
            parts = (
                compare(queries, candidates)
                if queries.num_rows and candidates.num_rows
                else ()
            )
            batches = [
                pa.record_batch(list(part), schema=arrow_schema) for part in parts
            ]
            return pa.Table.from_batches(batches, arrow_schema)

        tiles = assign_tiles(visitors, "rows", "columns").unionByName(
            assign_tiles(residents, "columns", "rows"), allowMissingColumns=True
        )
        return apply_per_group(tiles, ["cell", "rows", "columns"], process_tile, schema)

    def _shard_counts(self, points: DataFrame, name: str) -> DataFrame:
        return points.groupBy("cell").agg(
            ceil(F.count("*") / self.tile_rows).alias(name)
        )

    def _with_cell_facts(self, points: DataFrame, cell_stats: DataFrame) -> DataFrame:
        """Join per-cell statistics. Without subtrees, the cell count is within the broadcast limit."""
        if self.subtrees:
            return lookup(points, cell_stats, ["cell"])
        return points.join(broadcast(cell_stats), "cell")


def _routing_columns(columns: list[str]) -> list[str]:
    return [name for name in ("vector", _REACH) if name in columns]


def _find_cells(
    tree: PivotTree, vectors: pa.Array, radii: pa.Array | None = None
) -> pa.Array:
    rows, cells = tree.visits(
        as_matrix(vectors), None if radii is None else radii.to_numpy()
    )
    return to_list_array(rows, cells, len(vectors))


def _explode_cells(routed: DataFrame) -> DataFrame:
    return materialize(routed).withColumn("cell", explode("cells")).drop("cells")


def _route_with_top_tree(top: PivotTree, points: DataFrame) -> DataFrame:
    @arrow_udf("array<bigint>")
    def route(*columns: pa.Array) -> pa.Array:
        return _find_cells(top, *columns)

    return _explode_cells(
        points.withColumn("cells", route(*_routing_columns(points.columns)))
    )


def _build_subtrees(residents: DataFrame, points_per_pivot: int) -> DataFrame:
    """Build a ``tree`` per non-empty cell from a sample of its points, with at least one pivot."""
    sampled = residents.where(pmod(seeded_hash(VEHICLE), max(points_per_pivot, 1)) == 0)
    fallback_pivots = residents.groupBy("cell").agg(min_by("vector", VEHICLE))
    pivots = sampled.select("cell", "vector").union(fallback_pivots).distinct()

    def build_tree(group: pa.Table) -> pa.Table:
        cell_ids = (group["cell"][0].as_py() << LEVEL_BITS) + np.arange(group.num_rows)
        tree = PivotTree.over(as_matrix(group.sort_by("ticket")["vector"]), cell_ids)
        return pa.table({"cell": group["cell"][:1], "tree": [cloudpickle.dumps(tree)]})

    with_sort_key = pivots.withColumn("ticket", seeded_hash("vector"))
    trees = apply_per_group(
        with_sort_key, ["cell"], build_tree, "cell bigint, tree binary"
    )
    return materialize(trees).withColumn(VEHICLE, col("cell"))


def _shard_id(count: str) -> Column:
    return pmod(xxhash64(VEHICLE, lit("shard")), col(count))


def apply_per_group(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` on groups that are small in bytes but expensive to process.

    The partition count is explicit because Spark would otherwise coalesce such small partitions.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    groups = df.repartition(n_partitions, *keys).groupBy(*keys)
    # The lambda lets `func` be a partial, whose type hints Spark can't read.
    return groups.applyInArrow(lambda group: func(group), schema)

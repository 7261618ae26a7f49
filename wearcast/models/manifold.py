"""A UMAP-style 2D embedding that preserves local neighbourhoods (after McInnes et al., 2018).

Edges of the nearest-neighbour graph attract, and negative samples repel. Vehicles are partitioned
into blocks by proximity in feature space, so most edges stay within a block. In each sweep, every
block optimizes its own vehicles for several epochs with all others held fixed. A single join then
refreshes the edge endpoint positions, deduplicated per block. Each sweep also assigns every
vehicle to a random block as a negative sample.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_prepend,
    asinh,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sort_array,
    struct,
)

from wearcast.functions.columns import SEED, seeded_hash
from wearcast.functions.vectors import map_vectors
from wearcast.layout import VEHICLE
from wearcast.models.pca import PrincipalPlane
from wearcast.operators.cells import CellIndex, apply_per_group
from wearcast.operators.forest import NeighborForest
from wearcast.operators.joins import Dimension
from wearcast.operators.ordering import with_row_number
from wearcast.operators.preparation import standardized
from wearcast.session import run_concurrently, materialize

SWEEPS = 6
EPOCHS_PER_SWEEP = 40
POINTS_PER_BLOCK = 1_000
NEGATIVE_SAMPLES_PER_EPOCH = 10

# Embedding similarity is 1 / (1 + A * distance^(2 * B)); these values give a min_dist of about 0.1.
KERNEL_A, KERNEL_B = 1.577, 0.895
REPULSION = 5.0
MAX_FORCE = 4.0
INITIAL_SPREAD = 4.0


def manifold_layout(
    points: DataFrame, forest: NeighborForest = NeighborForest(), sweeps: int = SWEEPS
) -> DataFrame:
    """Compute each vehicle's ``x`` and ``y`` from the neighbour graph built by ``forest``."""
    points = materialize(points.select(VEHICLE, "vector"))
    positions_df, edges_df = run_concurrently(
        points.sparkSession,
        [
            partial(_initial_positions, points),
            partial(_build_weighted_graph, points, forest),
        ],
    )
    block_keys = ["cell", "shard"]
    endpoints_df = materialize(
        edges_df.select(*block_keys, explode("ids").alias("neighbor_id")).distinct()
    )
    blocks_df = with_row_number(
        endpoints_df.select(*block_keys).distinct(), [], block_keys
    )
    block_dim = Dimension(
        blocks_df.selectExpr(*block_keys, "place - 1 AS block_no"), ["block_no"]
    )
    n_blocks = block_dim.rows.count()
    for sweep in range(sweeps if n_blocks else 0):
        position_dim = Dimension(
            positions_df.toDF("neighbor_id", "x", "y"), ["neighbor_id"]
        )
        random_block = pmod(seeded_hash("neighbor_id", seed=SEED + sweep), n_blocks)
        negatives_df = block_dim.attach(
            position_dim.rows.withColumn("block_no", random_block)
        )
        vertices_df = position_dim.attach(endpoints_df).unionByName(
            negatives_df, allowMissingColumns=True
        )
        positions_df = apply_per_group(
            vertices_df.unionByName(edges_df, allowMissingColumns=True),
            block_keys,
            partial(_optimize_block_layout, sweep, sweeps),
            f"{VEHICLE} bigint, x double, y double",
        )
    return positions_df


def _initial_positions(points: DataFrame) -> DataFrame:
    """Initialize positions with PCA, compressing the tails and jittering to separate duplicates."""
    plane = PrincipalPlane.fit(points)
    components = [plane.coordinate(axis) if plane else lit(0.0) for axis in (0, 1)]
    coordinates = (
        INITIAL_SPREAD * asinh(col("vector")[axis])
        + seeded_hash(VEHICLE, seed=axis) / 2.0**70
        for axis in (0, 1)
    )
    projected_df = standardized(points.withColumn("vector", array(*components)))
    return projected_df.select(VEHICLE, *coordinates).toDF(VEHICLE, "x", "y")


def _build_weighted_graph(points: DataFrame, forest: NeighborForest) -> DataFrame:
    """Return each vehicle's block, ``ids`` (itself, then its neighbours) and edge ``weights``."""
    graph_df = forest.graph(points)
    adjacency_df = graph_df.groupBy(VEHICLE).agg(
        sort_array(collect_list(struct("place", "neighbor_id", "distance"))).alias(
            "near"
        )
    )
    memberships = map_vectors("near.distance", _membership_strengths, "array<double>")
    weighted_df = adjacency_df.select(
        VEHICLE,
        array_prepend("near.neighbor_id", col(VEHICLE)).alias("ids"),
        array_prepend(memberships, 0.0).alias("weights"),
    )
    cell_index = CellIndex.fit(points, POINTS_PER_BLOCK)
    blocks_df = cell_index.sharded(cell_index.residents.select(VEHICLE, "cell"))
    return materialize(weighted_df.join(blocks_df, VEHICLE))


def _membership_strengths(distances: np.ndarray) -> np.ndarray:
    """Return normalized, exponentially decaying weights; the nearest neighbour gets 1 / log2 k."""
    excess = distances - distances[:, :1]
    excess = excess / np.maximum(excess[:, -1:], np.finfo(float).tiny)
    log_rate = np.zeros((len(excess), 1))
    for step in 8.0 / 2 ** np.arange(20):
        total = np.exp(-excess * np.exp(log_rate)).sum(axis=1, keepdims=True)
        log_rate += step * np.sign(total - np.log2(distances.shape[1]))
    weights = np.exp(-excess * np.exp(log_rate))
    return weights / weights.sum(axis=1, keepdims=True)


def _as_complex(table: pa.Table) -> np.ndarray:
    return table["x"].to_numpy() + 1j * table["y"].to_numpy()


def _clip_forces(forces: np.ndarray) -> np.ndarray:
    return forces / np.maximum(np.abs(forces) / MAX_FORCE, 1)


def _attraction(offsets: np.ndarray) -> np.ndarray:
    sq_dist = np.abs(offsets) ** 2 + 1e-12
    kernel_term = KERNEL_A * sq_dist**KERNEL_B
    return _clip_forces(
        offsets * (2 * KERNEL_B * kernel_term / (sq_dist * (1 + kernel_term)))
    )


def _repulsion(offsets: np.ndarray) -> np.ndarray:
    sq_dist = np.abs(offsets) ** 2 + 1e-3
    return _clip_forces(
        offsets * (-2 * KERNEL_B / (sq_dist * (1 + KERNEL_A * sq_dist**KERNEL_B)))
    )


def _optimize_block_layout(sweep: int, sweeps: int, block: pa.Table) -> pa.Table:
    """Update a block's positions by gradient descent with a linearly decaying learning rate.

    Positions are complex numbers. An edge within the block applies half its weight to each
    endpoint; a cross-block edge applies its full weight to the local endpoint.
    """
    edges = block.filter(block[VEHICLE].is_valid()).sort_by(VEHICLE)
    vertices = block.filter(block[VEHICLE].is_null()).sort_by("neighbor_id")
    ids, vertex_idx = np.unique(vertices["neighbor_id"].to_numpy(), return_inverse=True)
    positions = np.empty(len(ids), complex)
    positions[vertex_idx] = _as_complex(vertices)
    negative_pool = vertex_idx[vertices["block_no"].is_valid().to_numpy()]
    targets = np.searchsorted(ids, pc.list_flatten(edges["ids"]).to_numpy())
    degrees = pc.list_value_length(edges["ids"]).to_numpy()
    sources = np.searchsorted(ids, edges[VEHICLE].to_numpy()).repeat(degrees)
    local_idx = np.unique(sources)
    negative_pool = negative_pool if len(negative_pool) else local_idx

    is_local = np.isin(targets, local_idx)
    weights = pc.list_flatten(edges["weights"]).to_numpy() / (1 + is_local)
    sources, targets = np.append(sources, targets[is_local]), np.append(
        targets, sources[is_local]
    )
    weights = np.append(weights, weights[is_local])
    weights /= np.maximum(np.bincount(sources, weights), 1)[sources]

    rng = np.random.default_rng([SEED, sweep, abs(int(ids[local_idx[0]]))])
    for epoch in range(sweep * EPOCHS_PER_SWEEP, (sweep + 1) * EPOCHS_PER_SWEEP):
        attraction = np.zeros_like(positions)
        np.add.at(
            attraction,
            sources,
            weights * _attraction(positions[targets] - positions[sources]),
        )
        negatives = rng.choice(
            negative_pool, (len(local_idx), NEGATIVE_SAMPLES_PER_EPOCH)
        )
        repulsion = _repulsion(positions[negatives] - positions[local_idx, None]).mean(
            axis=1
        )
        learning_rate = 1 - epoch / (sweeps * EPOCHS_PER_SWEEP)
        positions[local_idx] += learning_rate * (
            attraction[local_idx] + REPULSION / 2 * repulsion
        )
    return pa.table(
        {
            VEHICLE: ids[local_idx],
            "x": positions[local_idx].real,
            "y": positions[local_idx].imag,
        }
    )

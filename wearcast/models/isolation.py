"""Anomaly scores from an isolation forest (Liu, Ting and Zhou, 2008).

Each tree is fitted within a single task on its own small random sample. The forest has a fixed
size, so scoring all vehicles is a map-only operation.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, size, when

from wearcast.functions.columns import SEED, seeded_hash
from wearcast.functions.vectors import as_matrix, map_vectors
from wearcast.layout import VEHICLE
from wearcast.models.trees import LEAF, NODE, TreeEnsemble
from wearcast.operators.ordering import top_per_group
from wearcast.operators.quantiles import column_quantiles
from wearcast.operators.sampling import sample_prefilter
from wearcast.session import materialize

# Forest size, sample size per tree, and the score quantile used as the outlier threshold.
N_TREES = 100
SAMPLE_ROWS = 256
OUTLIER_QUANTILE = 0.98


def expected_path_length(points: int) -> float:
    """Return the average path length in an isolation tree with the given number of points."""
    if points <= 2:
        return float(points == 2)
    return 2 * (math.log(points - 1) + np.euler_gamma) - 2 * (points - 1) / points


def _grow(sample: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Build an isolation tree from random splits. Each leaf stores its points' path length."""
    max_depth = math.ceil(math.log2(len(sample)))
    nodes, queue = [], [(sample, 0)]
    for subset, depth in queue:
        low, high = subset.min(axis=0), subset.max(axis=0)
        splittable_features = np.flatnonzero(low < high)
        if depth == max_depth or not len(splittable_features):
            nodes.append(
                (LEAF, 0.0, 0, 0, False, depth + expected_path_length(len(subset)), 0.0)
            )
            continue
        feature = splittable_features[rng.integers(len(splittable_features))]
        threshold = max(
            rng.uniform(low[feature], high[feature]), np.nextafter(low[feature], np.inf)
        )
        goes_left = subset[:, feature] < threshold
        nodes.append((feature, threshold, len(queue), len(queue) + 1, False, 0.0, 0.0))
        queue += [(subset[goes_left], depth + 1), (subset[~goes_left], depth + 1)]
    return np.array(nodes, NODE)


def anomaly_scores(
    points: DataFrame, n_trees: int = N_TREES, seed: int = SEED
) -> DataFrame:
    """Replace ``vector`` with ``anomaly_score``, which approaches 1 for easily isolated points."""
    n_points = points.count()
    sample_size = min(SAMPLE_ROWS, n_points)
    n_features = points.select(size("vector")).first()[0] if n_points else 0
    if sample_size < 2 or not n_features:
        return points.withColumn("anomaly_score", lit(0.5)).drop("vector")

    def fit_tree(key: tuple, sample: pa.Table) -> pa.Table:
        tree_no = key[0].as_py()
        tree = _grow(
            as_matrix(sample["vector"]), np.random.default_rng([seed, tree_no])
        )
        return pa.table({"tree_no": [tree_no], "nodes": [tree.tobytes()]})

    sample_key = seeded_hash("tree_no", VEHICLE, seed=seed)
    candidate_trees = F.filter(
        sequence(lit(1), lit(n_trees)),
        lambda tree_no: sample_prefilter(
            seeded_hash(tree_no, VEHICLE, seed=seed), sample_size, n_points
        ),
    )
    candidates_df = points.select(
        VEHICLE, "vector", explode(candidate_trees).alias("tree_no")
    )
    n_partitions = min(n_trees, points.sparkSession.sparkContext.defaultParallelism)
    samples_df = top_per_group(
        candidates_df.repartition(n_partitions, "tree_no"),
        ["tree_no"],
        [sample_key, VEHICLE],
        sample_size,
    )
    trees_df = samples_df.groupBy("tree_no").applyInArrow(
        fit_tree, "tree_no bigint, nodes binary"
    )
    trees = [np.frombuffer(nodes, NODE) for _, nodes in sorted(trees_df.collect())]
    forest = TreeEnsemble([str(i) for i in range(n_features)], trees)

    def score(matrix: np.ndarray) -> np.ndarray:
        return 2 ** (
            -forest.leaf_values(matrix).mean(axis=1) / expected_path_length(sample_size)
        )

    return points.withColumn(
        "anomaly_score", map_vectors("vector", score, "double")
    ).drop("vector")


def mark_outliers(points: DataFrame, quantile: float = OUTLIER_QUANTILE) -> DataFrame:
    """Compute ``anomaly_scores`` and add ``outlier``: -1 above the exact score quantile, else 1."""
    scored_df = materialize(anomaly_scores(points))
    threshold = column_quantiles(scored_df, ["anomaly_score"], quantile).get(
        "anomaly_score", 1.0
    )
    return scored_df.withColumn(
        "outlier", when(col("anomaly_score") > threshold, -1).otherwise(1)
    )

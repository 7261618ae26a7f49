"""Exploratory jobs: dimensionality reduction, nearest neighbours, clustering and outlier detection.

Missing features are imputed with the exact median of the job's input cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from wearcast.functions.columns import nullable_double_array
from wearcast.functions.decisions import ERROR_TYPES
from wearcast.layout import VEHICLE
from wearcast.models import density, isolation, kmeans, manifold
from wearcast.models.kmeans import CLUSTERS
from wearcast.models.pca import principal_components
from wearcast.operators import cohorts
from wearcast.operators.forest import NeighborForest
from wearcast.operators.joins import lookup
from wearcast.operators.neighbors import nearest_neighbors
from wearcast.operators.preparation import imputed_points, is_complete, standardized
from wearcast.plans import inputs
from wearcast.session import run_concurrently, materialize
from wearcast.sources.outputs import Outputs
from wearcast.validation import InputError

FOCUS_CLUSTER = 1


def _load_imputed_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return imputed_points(*inputs.cases(spark, data_dir), "error_type")


def _load_false_positives(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    cases, features = inputs.cases(spark, data_dir)
    return cases.filter("error_type = 'FP'"), features


def _cluster_moments(
    spark: SparkSession, data_dir: str, output_dir: str | None, n_clusters: int
) -> DataFrame:
    assignments = fp_kmeans_clusters(spark, data_dir, n_clusters)
    clusters = Outputs(spark, output_dir).table("clusters", assignments)
    false_positives, features = _load_false_positives(spark, data_dir)
    return cohorts.cohort_moments(
        false_positives.join(clusters, VEHICLE), features, "cluster"
    )


def pca_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all cases onto the two principal components of their standardized features."""
    return principal_components(standardized(_load_imputed_points(spark, data_dir)))


def pca_complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PCA on the cases with no missing features and report how many were dropped."""
    cases, features = inputs.cases(spark, data_dir)
    points = cases.select(
        VEHICLE, "error_type", nullable_double_array(features).alias("vector")
    )
    n_dropped = points.filter(~is_complete("vector")).count()
    projected = principal_components(standardized(points.filter(is_complete("vector"))))
    return projected.withColumn("n_dropped", lit(n_dropped).cast("long"))


def neighbor_graph(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the exact 15-nearest-neighbour graph, to check whether errors cluster together.

    Writes ``graph`` and ``neighbor_mix``, which counts each case's neighbours by error type.
    """
    points = _load_imputed_points(spark, data_dir)
    error_types = points.select(VEHICLE, "error_type")
    edges = materialize(nearest_neighbors(points))
    labeled_edges = lookup(
        edges.join(error_types, VEHICLE),
        error_types.toDF("neighbor_id", "neighbor_error_type"),
        ["neighbor_id"],
    )
    outputs = Outputs(spark, output_dir)
    graph = outputs.table(
        "graph",
        labeled_edges.select(*edges.columns, "error_type", "neighbor_error_type"),
    )
    count_exprs = (
        count_if(col("neighbor_error_type") == error_type).alias(
            f"n_{error_type.lower()}"
        )
        for error_type in ERROR_TYPES
    )
    outputs.table(
        "neighbor_mix", graph.groupBy(VEHICLE, "error_type").agg(*count_exprs)
    )
    return graph


def approx_neighbor_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an approximate 15-nearest-neighbour graph in near-linear time."""
    return NeighborForest().graph(_load_imputed_points(spark, data_dir))


def manifold_layout(
    spark: SparkSession, data_dir: str, n_clusters: int = CLUSTERS
) -> DataFrame:
    """Compute a neighbourhood-preserving 2D embedding of the cases, with their error type.

    False positives also get their k-means cluster as ``fp_cluster``, and their ``density_cluster``.
    """
    cases, _ = inputs.cases(spark, data_dir)
    embedding, kmeans_df, density_df = run_concurrently(
        spark,
        [
            lambda: manifold.manifold_layout(_load_imputed_points(spark, data_dir)),
            lambda: fp_kmeans_clusters(spark, data_dir, n_clusters),
            lambda: fp_density_clusters(spark, data_dir),
        ],
    )
    return (
        cases.select(VEHICLE, "error_type")
        .join(embedding, VEHICLE)
        .join(
            kmeans_df.select(VEHICLE, col("cluster").alias("fp_cluster")),
            VEHICLE,
            "left",
        )
        .join(
            density_df.select(VEHICLE, col("cluster").alias("density_cluster")),
            VEHICLE,
            "left",
        )
    )


def fp_kmeans_elbow(
    spark: SparkSession, data_dir: str, n_clusters: int = kmeans.MAX_ELBOW_CLUSTERS
) -> DataFrame:
    """Compute the k-means elbow curve of the false positives, for k from 2 to ``n_clusters``."""
    return kmeans.elbow(
        imputed_points(*_load_false_positives(spark, data_dir)),
        range(2, n_clusters + 1),
    )


def fp_kmeans_clusters(
    spark: SparkSession, data_dir: str, n_clusters: int = CLUSTERS
) -> DataFrame:
    """Cluster the false positives with k-means on their unscaled features."""
    return kmeans.kmeans_clusters(
        imputed_points(*_load_false_positives(spark, data_dir)), n_clusters
    )


def fp_cluster_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_clusters: int = CLUSTERS,
) -> DataFrame:
    """Compute the feature means of each false positive cluster. Writes ``clusters``."""
    return cohorts.cluster_profiles(
        _cluster_moments(spark, data_dir, output_dir, n_clusters)
    )


def fp_cluster_contrasts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_clusters: int = CLUSTERS,
    focus: int = FOCUS_CLUSTER,
) -> DataFrame:
    """Compare false positive cluster ``focus`` with each other cluster. Writes ``clusters``."""
    if not 0 <= focus < n_clusters:
        raise InputError(
            f"There is no cluster {focus} among {n_clusters}, which count from 0"
        )
    moments = _cluster_moments(spark, data_dir, output_dir, n_clusters)
    return cohorts.cluster_contrasts(moments, focus, range(n_clusters))


def fp_density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run density-based clustering on the false positives, marking unclustered cases as noise."""
    return density.density_clusters(
        standardized(imputed_points(*_load_false_positives(spark, data_dir)))
    )


def isolation_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each case and flag the top 2% as outliers."""
    return isolation.mark_outliers(_load_imputed_points(spark, data_dir)).drop(
        "error_type"
    )


def outlier_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers by error type, to check whether errors concentrate on anomalous vehicles."""
    return cohorts.outliers_by_error_type(
        isolation.mark_outliers(_load_imputed_points(spark, data_dir))
    )

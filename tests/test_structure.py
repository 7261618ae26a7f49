"""Tests for dimensionality reduction, nearest neighbors, clustering and outlier detection."""

import math
from functools import partial

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    create_points_df,
    collect_sorted,
    to_pandas,
    uses_jobs,
)
from wearcast.functions.distances import squared_distance_bounds
from wearcast.models import isolation, kmeans
from wearcast.models.density import density_clusters
from wearcast.models.manifold import manifold_layout
from wearcast.models.pca import principal_components
from wearcast.operators import cells, pivot_tree
from wearcast.operators.cells import CellIndex
from wearcast.operators.forest import NeighborForest
from wearcast.operators.neighbors import nearest_neighbors
from wearcast.plans import structure as jobs
from wearcast.session import run_concurrently

SMALL_CELLS = {"points_per_pivot": 12, "tile_rows": 25}


@pytest.fixture(scope="module")
def cases(data_dir):
    return brute_force.cases(data_dir)


@pytest.fixture(scope="module")
def alarms(cases):
    return cases[cases.error_type == "FP"].reset_index(drop=True)


@pytest.fixture(scope="module")
def true_neighbors(cases):
    return brute_force.neighbors(cases.vehicle_id, brute_force.imputed(cases))


def sort_by_vehicle(df):
    return df.sort_values("vehicle_id", ignore_index=True)


def test_nearest_neighbors_handles_duplicates_ties_and_distant_points(scattered):
    rng = np.random.default_rng(0)
    vectors = np.vstack(
        [
            np.ones((130, 3)),
            rng.integers(4, size=(140, 3)),
            1e9 + rng.normal(size=(120, 3)),
            [[-1e15, 0, 0]],
        ]
    )
    ids = rng.permutation(len(vectors)) - 50
    graph = nearest_neighbors(
        create_points_df(scattered, ids, vectors), 5, **SMALL_CELLS
    )
    assert_same_rows(to_pandas(graph), brute_force.neighbors(ids, vectors, 5))


@pytest.mark.parametrize("search", [nearest_neighbors, NeighborForest().graph])
@pytest.mark.parametrize("size", [0, 1, 4])
def test_neighbor_search_with_fewer_than_k_points(spark, size, search):
    ids = np.arange(size)
    vectors = np.arange(size)[:, None] ** 2
    graph = search(create_points_df(spark, ids, vectors))
    assert_same_rows(to_pandas(graph), brute_force.neighbors(ids, vectors))


def test_forest_splits_large_nodes_and_reaches_target_recall(scattered):
    rng = np.random.default_rng(0)
    vectors = np.vstack(
        [np.ones((600, 6)), rng.normal(size=(1_200, 6)), 1e12 * np.eye(6)]
    )
    ids = rng.permutation(len(vectors)) - 50
    forest = NeighborForest(k=5, min_trees=3, leaf_rows=100, tile_rows=300)
    graph = to_pandas(forest.graph(create_points_df(scattered, ids, vectors)))
    assert dict(graph.groupby("vehicle_id").neighbor_id.nunique()) == dict.fromkeys(
        ids, 5
    )
    assert len(graph) == 5 * len(ids) and (graph.vehicle_id != graph.neighbor_id).all()
    kth_distances = (
        brute_force.neighbors(ids, vectors, 5).groupby("vehicle_id").distance.max()
    )
    assert (
        0.95
        < np.mean(graph.distance <= graph.vehicle_id.map(kth_distances) * (1 + 1e-12))
        < 1
    )


@pytest.mark.parametrize(("size", "tile_rows"), [(500, 250), (90, 40)])
def test_in_place_split_matches_shuffle_based_split(
    spark, monkeypatch, size, tile_rows
):
    vectors = np.random.default_rng(0).normal(size=(size, 4))
    points = create_points_df(spark, np.arange(size), vectors)
    forest = NeighborForest(k=5, leaf_rows=40, tile_rows=tile_rows)
    in_place = collect_sorted(forest._grow(points, range(2)))
    monkeypatch.setattr(
        NeighborForest, "_divided_in_place", NeighborForest._divided_in_tiles
    )
    assert len(in_place) == 2 * size and in_place == collect_sorted(
        forest._grow(points, range(2))
    )


def test_layout_sweep_shuffles_positions_once_per_block_not_per_edge(
    spark, monkeypatch
):
    points = create_points_df(
        spark, np.arange(60), np.random.default_rng(0).normal(size=(60, 3))
    )
    shuffle_inputs = {}

    def spy_apply_per_group(df, keys, func, schema):
        shuffle_inputs[func.args] = df
        return cells.apply_per_group(df, keys, func, schema)

    monkeypatch.setattr("wearcast.models.manifold.apply_per_group", spy_apply_per_group)
    assert manifold_layout(points, sweeps=1).count() == 60
    assert shuffle_inputs[0, 1].count() == 3 * 60


def test_forest_falls_back_to_exact_search_below_target_recall(spark):
    ids = np.arange(300)
    vectors = np.random.default_rng(0).normal(size=(300, 40))
    forest = NeighborForest(k=3, min_trees=1, max_trees=1, leaf_rows=24)
    graph = forest.graph(create_points_df(spark, ids, vectors))
    assert_same_rows(to_pandas(graph), brute_force.neighbors(ids, vectors, 3))


@pytest.mark.parametrize("size", [2_000, 16_000, 128_000])
def test_tree_partitions_points_into_leaves_of_bounded_size(size):
    rng = np.random.default_rng(0)
    forest = NeighborForest()
    leaves = list(forest.leaves(rng.lognormal(0, 2, (size, 20)), rng))
    assert np.array_equal(np.sort(np.concatenate(leaves)), np.arange(size))
    assert all(forest.k < len(leaf) <= forest.leaf_rows for leaf in leaves)


def test_dbscan_handles_chains_duplicates_and_shared_border_points(scattered):
    rng = np.random.default_rng(0)
    chain = np.column_stack([np.arange(90) * 0.5, np.full(90, -9)])
    vectors = np.vstack([chain, np.full((100, 2), 40), rng.integers(15, size=(150, 2))])
    ids = rng.permutation(len(vectors))
    actual = density_clusters(
        create_points_df(scattered, ids, vectors), 1.0, 5, **SMALL_CELLS
    )
    expected = brute_force.dbscan(ids, vectors, 1.0, 5)
    assert (
        expected.cluster.max() > 3 and (expected.cluster[~expected.is_core] >= 0).any()
    )
    assert_same_rows(to_pandas(actual), expected)


def test_dbscan_matches_brute_force_on_dense_blobs(scattered):
    rng = np.random.default_rng(1)
    centres = [(0, 0, 0), (1.3, 0, 0), (0, 2.6, 0), (9, 9, 9)]
    blobs = [rng.normal(centre, 0.12, (300, 3)) for centre in centres]
    vectors = np.vstack([*blobs, rng.uniform(-3, 5, (200, 3))])
    ids = rng.permutation(len(vectors))
    actual = density_clusters(create_points_df(scattered, ids, vectors), tile_rows=200)
    assert_same_rows(to_pandas(actual), brute_force.dbscan(ids, vectors))


def test_dbscan_handles_blobs_smaller_than_core_point_threshold(scattered):
    rng = np.random.default_rng(2)
    vectors = np.vstack(
        [rng.normal((x, 0), 0.15, (60, 2)) for x in (0, 1.1, 2.2, 3.9, 9)]
    )
    ids = rng.permutation(len(vectors))
    actual = density_clusters(
        create_points_df(scattered, ids, vectors), 1.2, 125, tile_rows=60
    )
    expected = brute_force.dbscan(ids, vectors, 1.2, 125)
    assert 0 < expected.is_core.sum() < (expected.cluster >= 0).sum() < len(ids)
    assert_same_rows(to_pandas(actual), expected)


def test_dbscan_skips_shuffle_and_pairwise_comparison_within_dense_cluster(
    spark, monkeypatch
):
    query_counts, original_meet = [], CellIndex.meet

    def spy_meet(self, query_df, *args):
        query_counts.append(query_df.count())
        return original_meet(self, query_df, *args)

    def get_cluster_counts(size):
        rng = np.random.default_rng(size)
        vectors = np.vstack(
            [rng.normal(size=(500, 60)), rng.normal(0, 0.04, (size, 60))]
        )
        clusters = density_clusters(
            create_points_df(spark, range(500 + size), vectors), tile_rows=500
        )
        return collect_sorted(clusters.groupBy("cluster", "n_near").count())

    monkeypatch.setattr(CellIndex, "meet", spy_meet)
    sizes = (1_000, 4_000, 16_000)
    actual = run_concurrently(
        spark, [partial(get_cluster_counts, size) for size in sizes]
    )
    assert actual == [[(-1, 1, 500), (0, size, size)] for size in sizes]
    assert max(query_counts) <= 3 * 500


@pytest.mark.parametrize("n_pivots", [500, 4_000, 32_000])
def test_pivot_tree_prunes_comparisons_without_missing_cells(n_pivots, monkeypatch):
    rng = np.random.default_rng(0)
    comparison_counts = []
    pivots, points = (rng.lognormal(0, 2, (size, 3)) for size in (n_pivots, 1_500))
    tree = pivot_tree.PivotTree.over(pivots)

    def spy_distance_bounds(a, b):
        comparison_counts.append(len(a) * len(b))
        return squared_distance_bounds(a, b)

    monkeypatch.setattr(pivot_tree, "squared_distance_bounds", spy_distance_bounds)
    row_ids, cell_ids = tree.visits(points)
    assert list(row_ids) == list(range(len(points))) and sum(
        comparison_counts
    ) < 120 * len(points)
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    radii = np.sort(distances)[:, 3]
    query_ids, neighbor_ids = np.nonzero(distances <= radii[:, None])
    assert set(zip(query_ids, cell_ids[neighbor_ids])) <= set(
        zip(*tree.visits(points, radii))
    )


def test_cell_index_subdivides_and_stays_exact_beyond_max_pivots(
    scattered, monkeypatch
):
    monkeypatch.setattr(cells, "MAX_PIVOTS", 4)
    rng = np.random.default_rng(3)
    vectors = np.vstack([rng.normal(size=(560, 2)), np.ones((40, 2))])
    ids = rng.permutation(len(vectors))
    points = create_points_df(scattered, ids, vectors)

    index = CellIndex.fit(points, **SMALL_CELLS)
    assert len(index.pivots) == 4 and len(index.subtrees) == 2
    assert (
        index.residents.count() == 600
        and index.residents.select("cell").distinct().count() > 30
    )
    graph = nearest_neighbors(points, 3, **SMALL_CELLS)
    assert_same_rows(to_pandas(graph), brute_force.neighbors(ids, vectors, 3))


def test_kmeans_with_fewer_distinct_points_than_clusters(spark):
    points = create_points_df(spark, [5, 3, 9], [[1, 1], [2, 2], [1, 1]])
    assert collect_sorted(kmeans.kmeans_clusters(points)) == [
        (3, 0, 0),
        (5, 1, 0),
        (9, 1, 0),
    ]
    assert collect_sorted(kmeans.elbow(points)) == [(2, 3, pytest.approx(4 / 3), 0)]


def test_kmeans_recovers_synthetic_clusters_regardless_of_partitioning(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    blobs = [
        rng.normal(centre, 1, (n, 4)) for centre, n in [(0, 300), (30, 60), (900, 2)]
    ]
    points = create_points_df(spark, range(362), 1e9 + np.vstack(blobs))
    monkeypatch.setattr(kmeans, "MAX_COLLECTED_PARTS", 2)
    baseline, partitioned = (
        kmeans.fit_clusterings(points.repartition(n), [3, 4]) for n in (1, 5)
    )
    assert baseline[3].inertia == pytest.approx(
        sum(len(blob) * blob.var(0).sum() for blob in blobs)
    )
    np.testing.assert_allclose(
        baseline[4].centres - 1e9, partitioned[4].centres - 1e9, atol=1e-5
    )


@pytest.mark.parametrize(
    "method",
    [
        kmeans.kmeans_clusters,
        kmeans.elbow,
        density_clusters,
        isolation.mark_outliers,
        principal_components,
        manifold_layout,
    ],
)
def test_empty_input_returns_no_rows(spark, method):
    assert method(create_points_df(spark, [], [])).collect() == []


def test_isolation_forest_flags_injected_outliers_and_scores_duplicates_equally(spark):
    vectors = np.random.default_rng(0).normal(size=(600, 4))
    vectors[:5] = 12 + vectors[:5]
    vectors[11] = vectors[10]
    scored = sort_by_vehicle(
        to_pandas(isolation.mark_outliers(create_points_df(spark, range(600), vectors)))
    )
    assert (scored.outlier[:5] == -1).all() and sum(scored.outlier == -1) == 12
    assert scored.anomaly_score[10] == scored.anomaly_score[11]


@uses_jobs(jobs.pca_imputed, jobs.pca_complete_cases)
@pytest.mark.parametrize("job", [jobs.pca_imputed, jobs.pca_complete_cases])
def test_principal_components_match_numpy(job, runs, cases):
    preprocess = brute_force.imputed if job is jobs.pca_imputed else brute_force.known
    values = preprocess(cases).dropna()
    actual = sort_by_vehicle(runs[job])
    coordinates, variance_ratios = brute_force.principal_components(values)
    assert list(actual.error_type) == list(cases.error_type[values.index])
    np.testing.assert_allclose(actual[["pc1", "pc2"]], coordinates, atol=1e-8)
    np.testing.assert_allclose(
        actual[["share1", "share2"]].drop_duplicates(), [variance_ratios]
    )
    assert set(actual.get("n_dropped", [0])) == {len(cases) - len(values)}


@uses_jobs(jobs.neighbor_graph)
def test_neighbor_graph_matches_brute_force(runs, cases, true_neighbors):
    error_types = cases.set_index("vehicle_id").error_type
    expected = true_neighbors.assign(
        error_type=true_neighbors.vehicle_id.map(error_types),
        neighbor_error_type=true_neighbors.neighbor_id.map(error_types),
    )
    assert_same_rows(runs[jobs.neighbor_graph], expected)
    neighbor_mix = sort_by_vehicle(runs.written(jobs.neighbor_graph, "neighbor_mix"))
    counts = pd.crosstab(expected.vehicle_id, expected.neighbor_error_type)
    np.testing.assert_array_equal(
        neighbor_mix[["n_fp", "n_fn", "n_correct"]], counts[["FP", "FN", "Correct"]]
    )


@uses_jobs(jobs.approx_neighbor_graph)
def test_approximate_neighbor_graph_has_high_recall(runs, cases, true_neighbors):
    graph = runs[jobs.approx_neighbor_graph].sort_values(
        ["vehicle_id", "distance", "neighbor_id"]
    )
    assert list(graph.place) == list(true_neighbors.place)
    values = brute_force.imputed(cases).set_axis(cases.vehicle_id)
    endpoints = (
        values.loc[graph[id_col]].to_numpy() for id_col in ("vehicle_id", "neighbor_id")
    )
    np.testing.assert_allclose(graph.distance, brute_force.distances_from(*endpoints))
    kth_distances = true_neighbors.groupby("vehicle_id").distance.max()
    assert np.mean(graph.distance <= graph.vehicle_id.map(kth_distances)) > 0.95


@uses_jobs(jobs.manifold_layout)
def test_layout_preserves_more_neighbors_than_linear_projection(
    runs, cases, true_neighbors
):
    def compute_neighbor_recall(coordinates):
        edges = brute_force.neighbors(cases.vehicle_id, coordinates)
        return len(edges.merge(true_neighbors, on=["vehicle_id", "neighbor_id"])) / len(
            edges
        )

    layout = sort_by_vehicle(runs[jobs.manifold_layout])
    assert list(layout.fp_cluster.notna()) == list(cases.error_type == "FP")
    assert layout.density_cluster.notna().equals(layout.fp_cluster.notna())
    centred = brute_force.imputed(cases) - brute_force.imputed(cases).mean()
    pca_projection = (
        centred.to_numpy() @ np.linalg.svd(centred, full_matrices=False).Vh[:2].T
    )
    assert compute_neighbor_recall(layout[["x", "y"]]) > compute_neighbor_recall(
        pca_projection
    )


@uses_jobs(jobs.fp_kmeans_clusters, jobs.fp_kmeans_elbow)
def test_kmeans_converges_near_best_of_ten_runs(runs, alarms):
    values = brute_force.imputed(alarms)
    clusters = sort_by_vehicle(runs[jobs.fp_kmeans_clusters])
    assert list(clusters.cluster.drop_duplicates()) == [0, 1, 2]
    means = values.groupby(clusters.cluster).mean().to_numpy()
    distances = np.array(
        [brute_force.distances_from(values.to_numpy(), mean) for mean in means]
    )
    np.testing.assert_allclose(
        clusters.distance, distances[clusters.cluster, clusters.index], atol=1e-6
    )
    assert np.mean(distances.argmin(axis=0) == clusters.cluster) >= 0.99
    assert sum(clusters.distance**2) <= 1.25 * brute_force.best_inertia(values, 3)

    elbow = runs[jobs.fp_kmeans_elbow]
    assert list(elbow.k) == [2, 3, 4, 5, 6] and set(elbow.n_cases) == {len(alarms)}
    np.testing.assert_allclose(
        elbow.total_inertia, values.var(ddof=0).sum() * len(values)
    )
    for row in elbow.itertuples():
        assert 0.8 <= row.inertia / brute_force.best_inertia(values, row.k) <= 1.25


@uses_jobs(jobs.fp_kmeans_clusters, jobs.fp_cluster_profiles, jobs.fp_cluster_contrasts)
def test_cluster_reports_match_kmeans_assignments(runs, alarms):
    clusters = sort_by_vehicle(runs[jobs.fp_kmeans_clusters])
    for job in (jobs.fp_cluster_profiles, jobs.fp_cluster_contrasts):
        assert_same_rows(runs.written(job, "clusters"), clusters)
    values = brute_force.known(alarms).sort_index(axis=1)
    groups = values.groupby(clusters.cluster)
    means, variances = groups.mean(), groups.var()

    def rank_descending(metric):
        return metric.rank(method="first", ascending=False, na_option="bottom")

    for cluster, actual in runs[jobs.fp_cluster_profiles].groupby("cluster"):
        expected = {
            "cluster": cluster,
            "feature": values.columns,
            "cluster_size": groups.size()[cluster],
            "n_known": groups.count().loc[cluster],
            "mean_value": means.loc[cluster],
            "variation": means.var(),
            "place": rank_descending(means.var()),
            "overall_mean": values.mean(),
        }
        assert_same_rows(actual, pd.DataFrame(expected))
    for other in (0, 2):
        mean_diff = means.loc[1] - means.loc[other]
        pooled_std = np.sqrt((variances.loc[1] + variances.loc[other]) / 2)
        effect_size = (mean_diff / pooled_std).mask(pooled_std == 0, 0)
        expected = {
            "other_cluster": other,
            "feature": values.columns,
            "mean_diff": mean_diff,
            "cohens_d": effect_size,
            "diff_place": rank_descending(mean_diff),
            "effect_place": rank_descending(effect_size),
        }
        actual = runs[jobs.fp_cluster_contrasts].query("other_cluster == @other")
        assert_same_rows(actual, pd.DataFrame(expected))


@uses_jobs(jobs.fp_density_clusters)
def test_dbscan_matches_brute_force_on_false_positives(runs, alarms):
    scaled = brute_force.standardized(brute_force.imputed(alarms))
    expected = brute_force.dbscan(alarms.vehicle_id, scaled)
    assert_same_rows(runs[jobs.fp_density_clusters], expected)


@uses_jobs(jobs.isolation_outliers, jobs.outlier_crosstab)
def test_outliers_agree_with_reference_isolation_forest(runs, cases):
    scored = sort_by_vehicle(runs[jobs.isolation_outliers])
    scores = scored.anomaly_score
    assert list(scored.outlier == -1) == list(scores > scores.quantile(0.98))
    reference_scores = pd.Series(
        brute_force.anomaly_scores(brute_force.imputed(cases).to_numpy())
    )
    assert scores.rank().corr(reference_scores.rank()) > 0.85
    assert scores.mean() == pytest.approx(reference_scores.mean(), abs=0.02)

    table = runs[jobs.outlier_crosstab].set_index("error_type")
    assert dict(table.n_outliers) == dict(
        (scored.outlier == -1).groupby(cases.error_type).sum()
    )
    assert dict(table.n_outliers + table.n_normal) == dict(
        cases.error_type.value_counts()
    )
    assert table.n_outliers.sum() <= math.ceil(0.02 * (len(cases) - 1))

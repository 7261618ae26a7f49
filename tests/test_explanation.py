"""Tests for Shapley values, partial dependence and the two end-to-end error reports."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.support import assert_same_rows, load, to_pandas, uses_jobs
from tests.test_cohorts import (
    assert_mutual_information_matches,
    assert_mann_whitney_matches,
)
from wearcast.models import dependence
from wearcast.models.shapley import ShapleyExplainer
from wearcast.models.trees import LEAF, NODE, TreeEnsemble
from wearcast.plans import explanation as jobs
from wearcast.plans import reports

FEATURE_NAMES = list("abcde")


@pytest.fixture(scope="module")
def model():
    """Build an ensemble of random full trees of depth 3 that split on the first four features."""
    rng = np.random.default_rng(0)

    def make_node(idx):
        if idx >= 7:
            return LEAF, 0, 0, 0, False, rng.normal(0, 0.5), 0
        return (
            rng.integers(4),
            rng.integers(1, 5),
            2 * idx + 1,
            2 * idx + 2,
            idx % 2,
            0,
            0,
        )

    return TreeEnsemble(
        FEATURE_NAMES,
        [np.array([make_node(idx) for idx in range(15)], NODE) for _ in range(8)],
    )


@pytest.fixture(scope="module")
def vehicles():
    values = np.random.default_rng(1).choice([0, 1, 2, 3, 4, np.nan], (300, 5))
    return (
        pd.DataFrame(values, columns=FEATURE_NAMES)
        .rename_axis("vehicle_id")
        .reset_index()
    )


@pytest.fixture(scope="module")
def test_rows(data_dir):
    return brute_force.score_test_rows(data_dir)


@pytest.fixture(scope="module")
def respond(data_dir, test_rows):
    trees = load(data_dir, "model_trees")
    values = brute_force.known(test_rows)

    def predict_scenarios(scenarios):
        """Return a scenarios-by-vehicles probability matrix, given rows of feature overrides."""
        perturbed = pd.concat(
            [values.assign(**row) for row in scenarios.to_dict("records")]
        )
        return brute_force.predict(trees, perturbed).reshape(len(scenarios), -1)

    return predict_scenarios


def reference_grid(values, grid_size):
    values = values[np.isfinite(values)]
    distinct = np.unique(values)
    return (
        distinct
        if len(distinct) < grid_size
        else np.linspace(*np.quantile(values, [0.05, 0.95]), grid_size)
    )


def test_estimates_are_close_to_exact_shapley_values(spark, model, vehicles):
    values = vehicles[FEATURE_NAMES].to_numpy()
    exact = np.zeros((6, 5))
    for row, coalition in itertools.product(
        range(6), itertools.product([False, True], repeat=5)
    ):
        payoff, size = model.predict(
            np.where(coalition, values[row], values)
        ).mean(), sum(coalition)
        exact[row] += [
            (
                payoff / (5 * math.comb(4, size - 1))
                if is_member
                else -payoff / (5 * math.comb(4, size))
            )
            for is_member in coalition
        ]

    vehicles_df = spark.createDataFrame(vehicles)
    shapley_df = ShapleyExplainer.fit(model, vehicles_df).explain(
        vehicles_df.where("vehicle_id < 6")
    )
    actual = to_pandas(shapley_df).pivot(
        index="vehicle_id", columns="feature", values="contribution"
    )
    np.testing.assert_allclose(actual, exact, atol=0.01)
    np.testing.assert_allclose(actual.sum(axis=1), exact.sum(axis=1), atol=1e-12)
    assert (actual.e == 0).all()


def test_partial_dependence_uses_distinct_values_and_skips_all_missing_features(
    spark, model, vehicles
):
    input_pdf = vehicles.assign(b=np.nan)
    curves = to_pandas(
        dependence.partial_dependence_curves(
            model, spark.createDataFrame(input_pdf), ["a", "b"]
        )
    )
    expected = [
        (
            "a",
            value,
            value,
            model.predict(input_pdf.assign(a=value)[FEATURE_NAMES].to_numpy()).mean(),
        )
        for value in range(5)
    ]
    assert_same_rows(curves, pd.DataFrame(expected, columns=curves.columns))


@uses_jobs(jobs.ice_curves, jobs.partial_dependence)
@pytest.mark.parametrize("feature", jobs.KEY_FEATURES)
def test_partial_dependence_and_ice_curves_match_rescoring(
    feature, runs, test_rows, respond
):
    pdp = (
        runs[jobs.partial_dependence]
        .query("feature == @feature")
        .sort_values("point_no")
    )
    np.testing.assert_allclose(
        pdp.grid_value, reference_grid(test_rows[feature], 100), rtol=1e-12
    )
    expected = respond(pd.DataFrame({feature: pdp.grid_value}))
    np.testing.assert_allclose(pdp.mean_probability, expected.mean(axis=1), rtol=1e-10)
    ice = runs[jobs.ice_curves].query("feature == @feature")
    curves = ice.pivot(index="point_no", columns="vehicle_id", values="probability")
    np.testing.assert_allclose(curves, expected, rtol=1e-10)


@uses_jobs(jobs.partial_dependence_2d)
@pytest.mark.parametrize(("x", "y"), jobs.KEY_PAIRS)
def test_2d_partial_dependence_matches_rescoring(x, y, runs, test_rows, respond):
    surface = runs[jobs.partial_dependence_2d].query(
        "feature_x == @x and feature_y == @y"
    )
    surface = surface.sort_values(["point_x", "point_y"])
    points = list(
        itertools.product(
            reference_grid(test_rows[x], 20), reference_grid(test_rows[y], 20)
        )
    )
    np.testing.assert_allclose(surface[["value_x", "value_y"]], points, rtol=1e-12)
    expected = respond(pd.DataFrame({x: surface.value_x, y: surface.value_y}))
    np.testing.assert_allclose(
        surface.mean_probability, expected.mean(axis=1), rtol=1e-10
    )


@uses_jobs(jobs.shapley_values)
def test_contributions_are_additive_for_every_misclassified_vehicle(runs, test_rows):
    errors = test_rows.query("error_type != 'Correct'").set_index("vehicle_id")
    shapley_pdf = runs[jobs.shapley_values]
    (base_value,) = set(shapley_pdf.base_value)
    assert base_value == pytest.approx(test_rows.y_proba.mean(), abs=0.05)
    assert len(shapley_pdf) == 60 * len(errors)
    totals = shapley_pdf.groupby("vehicle_id").contribution.sum()
    assert dict(totals + base_value) == pytest.approx(dict(errors.y_proba), abs=1e-9)


@uses_jobs(jobs.shapley_values)
def test_contributions_match_reference_permutation_sampling(runs, test_rows, data_dir):
    rng = np.random.default_rng(0)
    values = brute_force.known(test_rows).to_numpy()
    fp_idx = test_rows.query("error_type == 'FP'").index[0]
    background = np.resize(values, (max(len(values), 1120), 60))
    feature_ranks = rng.permuted(np.tile(np.arange(60), (len(background), 1)), axis=1)
    masked = np.where(
        feature_ranks < np.arange(61)[:, None, None], values[fp_idx], background
    )
    masked_pdf = pd.DataFrame(masked.reshape(-1, 60), columns=brute_force.FEATURES)
    marginal_contributions = np.diff(
        brute_force.predict(load(data_dir, "model_trees"), masked_pdf).reshape(61, -1),
        axis=0,
    )
    expected = np.take_along_axis(marginal_contributions.T, feature_ranks, axis=1).mean(
        axis=0
    )

    actual = runs[jobs.shapley_values].set_index(["vehicle_id", "feature"]).contribution
    abs_errors = np.abs(
        actual[test_rows.vehicle_id[fp_idx]][brute_force.FEATURES] - expected
    )
    assert abs_errors.max() < 0.03 and abs_errors.mean() < 0.002


@uses_jobs(
    jobs.shapley_values,
    jobs.shapley_local_top,
    jobs.shapley_cohort_importance,
    jobs.fp_cluster_explanations,
)
def test_shapley_summaries_match_contributions(runs):
    shapley_pdf = runs[jobs.shapley_values]
    shapley_pdf["size"] = shapley_pdf.contribution.abs()
    importance = runs[jobs.shapley_cohort_importance].set_index(
        ["error_type", "feature"]
    )
    expected = shapley_pdf.groupby(["error_type", "feature"])["size"]
    assert dict(importance.importance) == pytest.approx(dict(expected.mean()))
    assert dict(importance.n_vehicles) == dict(expected.count())

    local_top = runs[jobs.shapley_local_top]
    cluster_top = runs[jobs.fp_cluster_explanations]
    assert set(local_top.vehicle_id) == set(
        shapley_pdf.groupby("error_type").vehicle_id.min()
    )
    for vehicle_id, group in [
        *local_top.groupby("vehicle_id"),
        *cluster_top.groupby("vehicle_id"),
    ]:
        expected_top = shapley_pdf[shapley_pdf.vehicle_id == vehicle_id].nlargest(
            20, "size"
        )
        np.testing.assert_allclose(
            group.sort_values("place").contribution, expected_top.contribution
        )
    for _, group in local_top.groupby("error_type"):
        expected_sum = group.y_proba - group.base_value - group.remainder
        np.testing.assert_allclose(expected_sum, group.contribution.sum(), atol=1e-9)

    clusters = runs.written(jobs.fp_cluster_explanations, "clusters")
    members = (
        cluster_top.merge(clusters, on=["vehicle_id", "cluster"])
        .groupby("cluster")
        .vehicle_id
    )
    assert dict(members.nunique()) == dict(
        clusters.groupby("cluster").size().clip(upper=3)
    )


@uses_jobs(reports.analyse_errors)
def test_error_report_joins_results_by_vehicle(runs, test_rows):
    job = reports.analyse_errors
    cases = test_rows.query("y_true in (0, 1)").reset_index(drop=True)
    report = runs[job].sort_values("vehicle_id", ignore_index=True)
    common_columns = ["vehicle_id", "y_true", "y_proba", "error_type"]
    assert_same_rows(report[common_columns], cases[common_columns])
    coordinates, _ = brute_force.principal_components(brute_force.imputed(cases))
    np.testing.assert_allclose(report[["pc1", "pc2"]], coordinates, atol=1e-8)

    is_false_positive = cases.error_type == "FP"
    scaled = brute_force.standardized(brute_force.imputed(cases[is_false_positive]))
    dbscan_clusters = brute_force.dbscan(cases.vehicle_id[is_false_positive], scaled)
    assert list(report.density_cluster.dropna()) == list(dbscan_clusters.cluster)
    assert list(report.fp_cluster.notna()) == list(is_false_positive)

    assert runs.written(job, "confusion").fp[0] == is_false_positive.sum()
    assert (
        runs.written(job, "outlier_counts").n_outliers.sum()
        == sum(report.outlier == -1)
        > 0
    )
    assert set(runs.written(job, "contributions").groupby("error_type").size()) == {60}
    assert runs.written(job, "samples").groupby("error_type").size().max() <= 5
    for name in (
        "score_histograms",
        "error_contrasts",
        "cluster_profiles",
        "cluster_contrasts",
    ):
        assert len(runs.written(job, name))


@uses_jobs(reports.analyse_errors_extended)
def test_extended_report_runs_significance_tests_on_top_features(runs, test_rows):
    job = reports.analyse_errors_extended
    report = runs[job]
    assert len(report) == 20
    assert_mutual_information_matches(report, test_rows, brute_force.FEATURES)
    assert_mann_whitney_matches(report, test_rows)
    np.testing.assert_allclose(report.p_adjusted, 20 * report.p_value)
    expected_row_counts = {
        "top_contributions": 40,
        "dependence": 400,
        "ablation": 3,
        "brier": 2,
        "archetypes": 60,
    }
    assert {
        name: len(runs.written(job, name)) for name in expected_row_counts
    } == expected_row_counts
    assert set(runs.written(job, "calibration").band) == {"all", "mid"}

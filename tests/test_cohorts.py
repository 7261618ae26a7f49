"""Tests for per-feature comparisons of error types and clusters."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests import brute_force
from tests.support import create_df, collect_sorted, to_pandas, uses_jobs
from wearcast.functions import special
from wearcast.operators import cohorts, separation
from wearcast.plans import errors as jobs


def make_edge_cases(n_fp, n_fn):
    """Build features with ties, rounding error, non-finite values, constants and FP-only values."""
    rng, size = np.random.default_rng(0), n_fp + n_fn
    is_fn = np.arange(size) >= n_fp
    return pd.DataFrame(
        {
            "error_type": np.where(is_fn, "FN", "FP"),
            "decimals": (rng.integers(-40, 40, size) + 25 * is_fn) * 0.1,
            "smooth": rng.lognormal(2 * is_fn, 2),
            "flag": (rng.random(size) < 0.2 + 0.6 * is_fn).astype(float),
            "gappy": np.where(rng.random(size) < 0.4, np.inf, rng.normal(is_fn)),
            "constant": 0.1,
            "one_sided": np.where(is_fn, np.nan, rng.random(size)),
            "empty": np.nan,
        }
    )


def assert_mann_whitney_matches(results, cases):
    for row in results.itertuples():
        values = brute_force.known(cases, [row.feature])[row.feature]
        samples = [
            values[cases.error_type == error_type] for error_type in ("FP", "FN")
        ]
        assert [row.n_fp, row.n_fn] == [sample.count() for sample in samples]
        expected = brute_force.mann_whitney(*samples)
        assert (row.u_stat, row.p_value) == pytest.approx(
            expected, rel=1e-9, abs=0, nan_ok=True
        )


def assert_mutual_information_matches(ranking, cases, features):
    errors = cases[cases.error_type != "Correct"]
    expected = {
        feature: brute_force.mutual_information(values, errors.error_type)
        for feature, values in brute_force.imputed(errors, features).items()
    }
    expected_order = sorted(
        expected, key=lambda feature: (-round(expected[feature], 9), feature)
    )
    ranking = ranking.sort_values("place")
    assert list(ranking.feature) == expected_order[: len(ranking)]
    assert list(ranking.mi) == pytest.approx(
        [expected[name] for name in ranking.feature], abs=1e-11
    )


def test_special_functions(spark):
    values_df = create_df(spark, "n long", [(1,), (64,), (65,), (5000,)])
    for n, actual in values_df.select("n", special.digamma(col("n"))).collect():
        assert actual == pytest.approx(
            math.fsum(1 / k for k in range(1, n)) - np.euler_gamma, abs=1e-13
        )

    pairs = [(0.1, 0.2), (-0.3, 0.3), (0.0, 0.0), (1e16, 1.0), (-1e-9, 7.7)]
    upper_bound_col = special.radius_upper_bound(col("centre"), col("radius"))
    intervals_df = create_df(spark, "centre double, radius double", pairs)
    for centre, radius, upper_bound in intervals_df.select(
        "*", upper_bound_col
    ).collect():
        assert (
            upper_bound - centre
            <= radius
            < math.nextafter(upper_bound, math.inf) - centre
        )


@pytest.mark.parametrize("sizes", [(90, 40), (5, 2)])
def test_mutual_information_on_edge_case_features(scattered, sizes):
    cases = make_edge_cases(*sizes)
    features = list(cases.columns[1:])
    ranking = to_pandas(
        separation.mutual_information(scattered.createDataFrame(cases), features)
    )
    assert len(ranking) == len(features) - 1
    assert_mutual_information_matches(ranking, cases, features)


def test_mutual_information_requires_two_cases_per_error_type(spark):
    cases_df = spark.createDataFrame(make_edge_cases(9, 1))
    assert separation.mutual_information(cases_df, ["flag"]).isEmpty()


def test_mann_whitney_on_edge_case_features(scattered):
    cases = make_edge_cases(90, 40)
    results = to_pandas(
        separation.mann_whitney(scattered.createDataFrame(cases), cases.columns[1:])
    )
    assert len(results) == 7
    assert_mann_whitney_matches(results, cases)


def test_adjusted_p_values_skip_nulls_and_are_equal_for_ties(spark):
    p_values_df = create_df(
        spark,
        "feature string, p_value double",
        zip("abcde", [0.01, 0.03, 0.03, 0.6, None]),
    )
    _, bonferroni, fdr = zip(
        *collect_sorted(separation.with_adjusted_p_values(p_values_df).drop("p_value"))
    )
    assert bonferroni == pytest.approx((0.04, 0.12, 0.12, 2.4, None))
    assert fdr == pytest.approx((0.04, 0.04, 0.04, 0.6, None))


def test_effect_sizes_of_constant_and_sparse_features(spark):
    rows = [
        ("FP", 1, 0.1, 1),
        ("FP", 3, 0.1, 2),
        ("FP", 5, 0.1, 3),
        ("FN", 0, 7, 4),
        ("FN", 2, 7, None),
    ]
    cases_df = create_df(
        spark, "kind string, plain double, constant double, scarce double", rows
    )
    contrasts_df = cohorts.error_contrasts(
        cohorts.cohort_moments(cases_df, cases_df.columns[1:], "kind")
    )
    assert dict(collect_sorted(contrasts_df, "feature", "cohens_d")) == pytest.approx(
        {"plain": 2 / math.sqrt(3), "constant": 0, "scarce": None}
    )


def test_contrasts_skip_missing_clusters(spark):
    members_df = create_df(spark, "cluster int, x double", [(0, 1), (1, 4)])
    contrasts_df = cohorts.cluster_contrasts(
        cohorts.cohort_moments(members_df, ["x"], "cluster"), 1, [0, 2]
    )
    assert collect_sorted(contrasts_df) == [(0, "x", 3.0, None, 1, 1)]


@uses_jobs(jobs.mann_whitney_tests, jobs.mutual_information)
def test_separation_metrics_match_reference_on_sample_data(runs, data_dir):
    cases = brute_force.cases(data_dir)
    assert (
        len(runs[jobs.mann_whitney_tests]) == len(runs[jobs.mutual_information]) == 60
    )
    assert_mann_whitney_matches(runs[jobs.mann_whitney_tests], cases)
    assert_mutual_information_matches(
        runs[jobs.mutual_information], cases, brute_force.FEATURES
    )


@uses_jobs(jobs.sparse_feature_screen)
def test_screened_cases_keep_only_dense_features(runs, data_dir):
    screen = runs[jobs.sparse_feature_screen]
    screened_cases = runs.written(jobs.sparse_feature_screen, "screened_cases")
    assert set(screened_cases.columns) == {
        "vehicle_id",
        "target",
        *screen.feature[screen.kept],
    }
    errors = brute_force.cases(data_dir).query("error_type != 'Correct'")
    assert dict(zip(screened_cases.vehicle_id, screened_cases.target)) == dict(
        zip(errors.vehicle_id, errors.error_type == "FN")
    )

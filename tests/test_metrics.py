"""Tests for classification metrics, ranking metrics, thresholds and calibration."""

import json

import numpy as np
import pytest
from pyspark.sql.functions import array_repeat, col, explode

from tests import brute_force
from tests.support import create_df, load, collect_sorted, uses_jobs
from wearcast.operators import calibration, confusion, ranking
from wearcast.operators.distributions import equal_width_histogram
from wearcast.plans import evaluation as jobs

SCORES = [
    (1, 0.9),
    (0, 0.8),
    (1, 0.6),
    (0, 0.6),
    (0, 0.51),
    (1, 0.3),
    (0, 0.2),
    (0, 0.1),
]


@pytest.fixture(scope="module")
def scored(scattered):
    return create_df(scattered, "y_true int, y_proba double", SCORES)


def test_metrics_match_hand_computed_values(scored):
    assert confusion.evaluate_predictions(
        scored, [], 0.51
    ).first().asDict() == pytest.approx(
        {"threshold": 0.51, "tn": 2, "fp": 3, "fn": 1, "tp": 2, "cost": 53}
        | {
            "precision": 0.4,
            "recall": 2 / 3,
            "f1": 0.5,
            "roc_auc": 0.7,
            "average_precision": 2 / 3,
        }
    )
    assert calibration.brier_scores(scored, []).first().brier == pytest.approx(
        0.2462625
    )


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        ((4442, 528, 54, 22), (3228, 0.0400, 0.2895, 0.0703)),
        ((4169, 816, 39, 21), (2766, 0.0251, 0.3500, 0.0468)),
        ((5, 0, 0, 0), (0, 0, 0, 0)),
    ],
)
def test_metrics_for_known_confusion_matrices(spark, counts, expected):
    cells = zip([0, 0, 1, 1], [0.1, 0.9, 0.1, 0.9], counts)
    scores_df = create_df(spark, "y_true int, y_proba double, n int", cells).withColumn(
        "copy", explode(array_repeat("n", "n"))
    )
    metrics = confusion.with_scores(
        confusion.confusion_counts(scores_df, [], 0.51)
    ).first()
    assert tuple(metrics) == pytest.approx(counts + expected, abs=5e-5)


def test_metrics_are_null_when_required_class_is_missing(scored):
    single_class_df = scored.withColumn("g", col("y_true"))
    expected = [(0, 0, 5, None, None), (1, 3, 0, None, 1.0)]
    assert collect_sorted(ranking.ranking_metrics(single_class_df, ["g"])) == expected
    assert (
        collect_sorted(ranking.estimated_ranking_metrics(single_class_df, ["g"]))
        == expected
    )


def test_collinear_roc_points_are_not_flagged_as_corners(scored):
    points = collect_sorted(
        ranking.roc_points(scored, []), "point_no", "tp", "fp", "corner"
    )
    assert [point for point in points if not point[-1]] == [(6, 3, 4, False)]
    assert (points[0], points[-1]) == ((0, 0, 0, True), (7, 3, 5, True))


def test_approx_ranking_metrics_are_within_tolerance_for_concentrated_scores(spark):
    rng = np.random.default_rng(0)
    labels = (rng.random(3000) < 0.1).astype(int)
    signal = 1 / (1 + np.exp(-labels - rng.normal(size=3000)))
    distributions = {
        "smooth": signal,
        "tied": signal.round(1),
        "near zero": signal * 1e-30,
        "near one": 1 - (1 - signal) * 1e-12,
        "narrow": 0.3 + signal * 1e-9,
    }
    rows = [
        (name, int(y), float(p))
        for name, scores in distributions.items()
        for y, p in zip(labels, scores)
    ]
    scores_df = create_df(spark, "g string, y_true int, y_proba double", rows)
    estimates = ranking.estimated_ranking_metrics(scores_df, ["g"]).collect()
    assert len(estimates) == len(distributions)
    for row in estimates:
        assert row.roc_auc == pytest.approx(
            brute_force.roc_auc(labels, distributions[row.g]), abs=0.002
        )
        exact = brute_force.average_precision(labels, distributions[row.g])
        assert row.average_precision == pytest.approx(exact, abs=0.005)


def test_histogram_includes_upper_edge_and_widens_constant_range(spark):
    rows = [("a", 0), ("a", 1), ("a", 4), ("a", None), ("b", 7), ("c", None)]
    histogram_df = equal_width_histogram(
        create_df(spark, "g string, value double", rows), ["g"], 2
    )
    assert collect_sorted(histogram_df) == [
        ("a", 0, 0, 2, 2),
        ("a", 1, 2, 4, 1),
        ("b", 0, 6.5, 7, 0),
        ("b", 1, 7, 7.5, 1),
    ]


@uses_jobs(jobs.approx_ranking_metrics)
def test_approx_ranking_metrics_are_within_tolerance_on_score_log(runs, data_dir):
    score_log = load(data_dir, "score_log").query(
        "y_true in (0, 1) and 0 <= y_proba <= 1"
    )
    estimates = runs[jobs.approx_ranking_metrics].set_index(["model_name", "split"])
    for key, group in score_log.groupby(["model_name", "split"]):
        row = estimates.loc[key]
        assert (row.n_positive, row.n_negative) == (
            sum(group.y_true == 1),
            sum(group.y_true == 0),
        )
        assert row.roc_auc == pytest.approx(
            brute_force.roc_auc(group.y_true, group.y_proba), abs=0.002
        )
        exact = brute_force.average_precision(group.y_true, group.y_proba)
        assert row.average_precision == pytest.approx(exact, abs=0.005)


@uses_jobs(jobs.choose_cost_threshold)
def test_selected_threshold_is_saved_for_scoring(runs):
    job = jobs.choose_cost_threshold
    (threshold,) = set(runs[job].threshold)
    policy = json.loads((runs.folder(job) / "model" / "threshold.json").read_text())
    assert policy == {"best_threshold": threshold, "fn_cost": 50, "fp_cost": 1}
    assert len(runs.written(job, "validation_sweep")) == 99
    lowest_cost = runs.written(job, "cheapest")
    assert (len(lowest_cost), lowest_cost.threshold[0]) == (10, threshold)

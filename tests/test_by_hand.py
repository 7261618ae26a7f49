"""Tests that check jobs against hand-computed results on small tables."""

import math

import pandas as pd
import pytest

from tests.support import write_part_file, collect_sorted, uses_jobs
from wearcast.plans import errors, evaluation, features, profiling

NAN = math.nan
TABLES = {
    "readouts": {
        "split": "train",
        "vehicle_id": [1, 1, 1, 1],
        "time_step": [2, 2, 5, NAN],
        "s167_0": [1, 4, 0, NAN],
        "s167_1": [1, 0, 0, NAN],
    },
    "train_tte": {"vehicle_id": [1, 2, 3, 4], "in_study_repair": [0, 0, 0, 1]},
    "eval_labels": {"split": "test", "vehicle_id": [5, 6], "class_label": [3, 4]},
    "score_log": {
        "model_name": "m",
        "split": "test",
        "vehicle_id": [1, 2, 3, 4],
        "y_true": [1, 0, 1, 0],
        "y_proba": [0.9, 0.5, 0.5, 0.1],
    },
    "review_cases": {
        "vehicle_id": [1, 2, 3, 4],
        "a": [1, 3, NAN, 5],
        "b": [10, 20, 1, 1],
        "y_true": [0, 0, 1, 1],
        "y_proba": [0.6, 0.8, 0.1, 0.3],
    },
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("by_hand")
    for name, columns in TABLES.items():
        write_part_file(input_dir, name, 0, pd.DataFrame(columns))
    return lambda job: job(spark, str(input_dir))


def test_histogram_entropy(run):
    ln2 = math.log(2)
    (row,) = collect_sorted(run(features.histogram_entropy))
    assert row == pytest.approx((1, "s167", 2, ln2 / 2, ln2 / math.sqrt(2), 0, ln2))


def test_time_ranges(run):
    assert collect_sorted(run(profiling.vehicle_time_ranges)) == [
        ("train", 1, 3, 2, 2, 5, 4)
    ]


def test_class_distribution(run):
    assert collect_sorted(run(profiling.class_distribution)) == [
        ("test", "3", 1, 0.5, 0, 1),
        ("test", "4", 1, 0.5, 1, 1),
        ("train", "0", 3, 0.75, 0, 3),
        ("train", "1", 1, 0.25, 1, 3),
    ]


def test_precision_recall_curve(run):
    assert collect_sorted(run(evaluation.pr_curve).drop("model_name", "split")) == [
        (0, None, 1, 0, 0.5),
        (1, 0.9, 1, 0.5, 0.5),
        (2, 0.5, 2 / 3, 1, 0.5),
        (3, 0.1, 0.5, 1, 0.5),
    ]


def test_calibration_curve(run):
    assert collect_sorted(
        run(evaluation.calibration_curve).drop("model_name", "split")
    ) == [
        ("all", 0, 1, 0.1, 0),
        ("all", 3, 2, 0.5, 0.5),
        ("all", 9, 1, 0.9, 1),
        ("mid", 0, 2, 0.5, 0.5),
    ]


def test_score_density(run):
    bandwidth = math.sqrt(0.02) * 2**-0.2
    density = (
        (1 + math.exp(-((0.2 / bandwidth) ** 2) / 2))
        / 2
        / (bandwidth * math.sqrt(2 * math.pi))
    )
    (row,) = collect_sorted(
        run(errors.score_density).where("error_type = 'FP' AND point_no = 199")
    )
    assert row == pytest.approx(("FP", 199, 0.8, bandwidth, density))


def test_top_means(run):
    assert collect_sorted(run(errors.cohort_top_means)) == [
        ("FN", 1, "a", 1, 5),
        ("FN", 2, "b", 2, 1),
        ("FP", 1, "b", 2, 15),
        ("FP", 2, "a", 2, 2),
    ]


def test_impute_and_standardize(run):
    assert collect_sorted(
        run(errors.impute_and_standardize).where("feature = 'a'")
    ) == [
        (1, "a", False, 1, pytest.approx(-math.sqrt(2))),
        (2, "a", False, 3, pytest.approx(0)),
        (3, "a", True, 3, pytest.approx(0)),
        (4, "a", False, 5, pytest.approx(math.sqrt(2))),
    ]


@uses_jobs(errors.error_vehicle_traces)
def test_traces_are_written_in_time_order(runs):
    part_files = list(
        runs.folder(errors.error_vehicle_traces).glob("traces/**/*.parquet")
    )
    assert part_files
    for traces in map(pd.read_parquet, part_files):
        assert traces.groupby("vehicle_id").time_step.is_monotonic_increasing.all()

"""Tests for scoring with custom sensors and costs, backtesting, and recalibration."""

import json
import shutil

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    assert_same_rows,
    write_part_file,
    create_df,
    load,
    collect_sorted,
    to_pandas,
    uses_jobs,
)
from wearcast import cli
from wearcast.layout import SensorLayout
from wearcast.operators import isotonic
from wearcast.operators.features import vehicle_features
from wearcast.operators.histories import expanding_features
from wearcast.plans import evaluation, scoring, streams
from wearcast.validation import InputError

KEYS = ["split", "vehicle_id"]


@pytest.mark.parametrize(
    "job",
    [scoring.readouts_to_risk, streams.stream_vehicle_risk, scoring.backtest_alarms],
)
def test_risk_jobs_reject_duplicate_spec_keys(spark, data_dir, tmp_path, job):
    shutil.copyfile(data_dir / "readouts.parquet", tmp_path / "readouts.parquet")
    write_part_file(
        tmp_path,
        "vehicle_specs",
        0,
        load(data_dir, "vehicle_specs").iloc[[0, *range(50)]],
    )
    with pytest.raises(InputError, match="Repeated keys in the specifications"):
        job(spark, str(tmp_path), model_dir=str(data_dir))


def test_cli_options_set_misclassification_costs(spark, data_dir, tmp_path):
    cost_args = ["--fn-cost", "0", "--fp-cost", "3"]
    path_args = ["--input", str(data_dir), "--output", str(tmp_path)]
    assert cli.main(["choose_cost_threshold", *path_args, *cost_args]) == 0
    policy = json.loads((tmp_path / "model" / "threshold.json").read_text())
    sweep = pd.read_parquet(tmp_path / "validation_sweep").sort_values("threshold")
    min_fp_threshold = sweep.threshold[sweep.fp.idxmin()]
    assert policy == {"best_threshold": min_fp_threshold, "fn_cost": 0, "fp_cost": 3}
    assert list(sweep.cost) == list(3 * sweep.fp)


def test_selects_lowest_threshold_without_validation_rows(spark, data_dir, tmp_path):
    write_part_file(
        tmp_path,
        "fleet_features",
        0,
        load(data_dir, "fleet_features").query("split=='test'"),
    )
    result_df = evaluation.choose_cost_threshold(
        spark, str(tmp_path), model_dir=str(data_dir)
    )
    assert collect_sorted(result_df, "split", "threshold") == [
        ("test", 0.01),
        ("validation", 0.01),
    ]


def test_expanding_features_match_full_recompute_of_each_prefix(scattered):
    rng = np.random.default_rng(0)
    layout = SensorLayout(("c", "k"), {"h": ("h_0", "h_1")})
    readouts_pdf = pd.DataFrame(
        {
            "vehicle_id": rng.choice([1, 1, 1, 1, 2, 3, 4], 150),
            "time_step": rng.choice([*range(25), np.nan, np.inf], 150),
            "c": 2.0**32 + rng.choice([0, 5, 60, 700, np.nan, np.inf], 150),
            "k": rng.choice([0.1, np.nan], 150),
            **{name: rng.choice([0, 1, 9, np.nan], 150) for name in layout.bins},
        }
    )
    readouts_df = scattered.createDataFrame(readouts_pdf)
    actual = to_pandas(
        expanding_features(readouts_df, ["vehicle_id"], layout, layout.features)
    )

    valid_pdf = readouts_pdf[np.isfinite(readouts_pdf.time_step)]
    cutoffs = (
        valid_pdf[["vehicle_id"]].assign(until=valid_pdf.time_step).drop_duplicates()
    )
    prefixes_df = scattered.createDataFrame(
        valid_pdf.merge(cutoffs).query("time_step <= until")
    )
    expected = to_pandas(vehicle_features(prefixes_df, ["vehicle_id", "until"], layout))
    assert_same_rows(actual, expected.rename(columns={"until": "time_step"}), atol=1e-5)


@uses_jobs(scoring.backtest_alarms, scoring.readouts_to_risk)
def test_backtest_ends_at_current_risk_and_flags_first_alarms(runs, data_dir):
    history = runs[scoring.backtest_alarms].sort_values([*KEYS, "time_step"])
    latest = (
        history.groupby(KEYS).tail(1).merge(runs[scoring.readouts_to_risk], on=KEYS)
    )
    latest = latest[latest.n_readouts_x == latest.n_readouts_y]
    assert len(latest) > 10
    np.testing.assert_allclose(
        latest.failure_probability_x, latest.failure_probability_y
    )

    first_alarms = history[history.failure_imminent].groupby(KEYS).head(1)
    assert list(history.index[history.first_alarm]) == list(first_alarms.index)
    repairs = (
        load(data_dir, "train_tte")
        .query("in_study_repair == 1")
        .set_index("vehicle_id")
    )
    repair_time = history.vehicle_id.map(repairs.length_of_study_time_step).where(
        history.split == "train"
    )
    np.testing.assert_allclose(history.time_to_repair, repair_time - history.time_step)
    written = runs.written(scoring.backtest_alarms, "first_alarms")
    assert len(written) == history.groupby(KEYS).ngroups
    assert sorted(written.first_alarm_time.dropna()) == sorted(first_alarms.time_step)


def reference_isotonic(calibration_pdf, scores):
    """Fit isotonic regression with the max-min formula and interpolate at the given scores."""
    label_stats = calibration_pdf.groupby("y_proba").y_true.agg(["sum", "size"])
    cum_pos, cum_count = (
        np.r_[0, label_stats[name].cumsum()] for name in ("sum", "size")
    )
    fitted = np.zeros(len(label_stats))
    for start in range(len(label_stats)):
        means = (cum_pos[start + 1 :] - cum_pos[start]) / (
            cum_count[start + 1 :] - cum_count[start]
        )
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    return np.interp(scores, label_stats.index, fitted)


def test_isotonic_calibration_matches_hand_computed_values(spark):
    schema = "model string, y_proba double, y_true int"
    train_df = create_df(
        spark, schema, [("a", 0.2, 0), ("a", 0.4, 1), ("a", 0.6, 0), ("a", 0.8, 1)]
    )
    scores = [("a", score, None) for score in (0.0, 0.3, 0.5, 0.7, 1.0)] + [
        ("b", 0.5, 1)
    ]
    maps = isotonic.fit_calibration_maps(train_df, ["model"])
    actual = collect_sorted(
        isotonic.apply_calibration_maps(
            create_df(spark, schema, scores), maps, ["model"]
        )
    )
    assert [row[-1] for row in actual] == pytest.approx([0, 0.25, 0.5, 0.75, 1, None])


def test_distributed_isotonic_fit_matches_exact_regression(scattered):
    rng = np.random.default_rng(0)
    scores_pdf = pd.DataFrame({"model": "m", "y_proba": rng.random(3_000).round(3)})
    scores_pdf["y_true"] = (rng.random(3_000) < scores_pdf.y_proba**2).astype(int)
    scores_df = scattered.createDataFrame(scores_pdf)
    maps = isotonic.fit_calibration_maps(scores_df, ["model"], fan_in=2)
    actual = to_pandas(isotonic.apply_calibration_maps(scores_df, maps, ["model"]))
    assert len(actual) == len(scores_pdf)
    np.testing.assert_allclose(
        actual.calibrated_proba, reference_isotonic(scores_pdf, actual.y_proba)
    )


@uses_jobs(evaluation.recalibrate_scores)
def test_each_model_is_recalibrated_on_its_own_validation_rows(runs, data_dir):
    actual = runs[evaluation.recalibrate_scores]
    assert len(actual) == load(data_dir, "score_log").y_proba.between(0, 1).sum()
    for _, group in actual.groupby("model_name"):
        calibration_pdf = group[
            (group.split == "validation") & group.y_true.isin([0, 1])
        ]
        expected = reference_isotonic(calibration_pdf, group.y_proba)
        np.testing.assert_allclose(group.calibrated_proba, expected, atol=1e-12)
    brier = runs.written(evaluation.recalibrate_scores, "brier_scores").query(
        "split=='validation'"
    )
    assert (brier.brier_after < brier.brier_before).all()

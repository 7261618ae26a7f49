"""Tests for the command-line interface."""

import json
from dataclasses import fields

import pandas as pd
import pytest

from tests.support import write_part_file, load, uses_jobs
from wearcast import cli
from wearcast.plans import evaluation


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.jobs())


@uses_jobs(evaluation.choose_cost_threshold)
def test_scoring_uses_selected_threshold(runs, data_dir, tmp_path):
    model_dir = runs.folder(evaluation.choose_cost_threshold) / "model"
    args = [
        "score_fleet",
        "--input",
        data_dir,
        "--output",
        tmp_path,
        "--model",
        model_dir,
    ]
    assert cli.main(list(map(str, args))) == 0
    decisions = pd.read_parquet(tmp_path / "decisions")
    assert set(decisions.threshold_used) == set(
        runs[evaluation.choose_cost_threshold].threshold
    )
    assert len(pd.read_parquet(tmp_path / "result")) == len(decisions)


def test_invalid_input_logs_error_and_exits_nonzero(spark, tmp_path, caplog):
    write_part_file(
        tmp_path, "readouts", 0, pd.DataFrame({"vehicle_id": [1], "split": ["train"]})
    )
    args = ["explore_training_data", "--input", tmp_path, "--output", tmp_path / "out"]
    assert cli.main(list(map(str, args))) == 1
    assert "Columns absent from readouts: time_step" in caplog.text


@pytest.fixture
def run(spark, data_dir, tmp_path):
    """Return a function that runs a CLI command on the sample tables and reads its result."""

    def run_command(command):
        io_args = ["--input", str(data_dir), "--output", str(tmp_path)]
        assert cli.main([*command.split(), *io_args]) == 0
        return pd.read_parquet(tmp_path / "result")

    return run_command


def test_options_select_partial_dependence_features(run):
    curves = run("partial_dependence --vary s171_0_r2 spec_0_cat1")
    assert dict(curves.groupby("feature").size()) == {
        "s171_0_r2": 100,
        "spec_0_cat1": 2,
    }
    assert len(run("partial_dependence_2d --pair spec_0_cat1 spec_3_cat1")) == 4


def test_options_set_cluster_count_and_focus_cluster(run, tmp_path):
    assert set(run("fp_cluster_contrasts --clusters 5 --focus 3").other_cluster) == {
        0,
        1,
        2,
        4,
    }
    assert set(pd.read_parquet(tmp_path / "clusters").cluster) == set(range(5))


def test_options_filter_traces_by_vehicle_and_sensor(run, data_dir):
    readout_counts = (
        load(data_dir, "readouts")
        .query("abs(time_step) < inf")
        .vehicle_id.value_counts()
    )
    first_id, second_id = map(int, readout_counts.index[1:3])
    traces = run(
        f"vehicle_sensor_traces --vehicles {first_id} {second_id} --sensors s459_7"
    )
    sizes = dict(traces.groupby(["vehicle_id", "sensor"]).size())
    assert sizes == {
        (vehicle_id, "s459_7"): readout_counts[vehicle_id]
        for vehicle_id in (first_id, second_id)
    }


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("training_curve --max-bins 999", "Settings out of range"),
        ("ice_curves --vary mileage", "rows to vary: mileage"),
        ("rolling_usage_features --window 0", "positive length"),
    ],
)
def test_invalid_options_log_error_and_exit_nonzero(
    spark, data_dir, tmp_path, caplog, command, message
):
    assert (
        cli.main(
            [*command.split(), "--input", str(data_dir), "--output", str(tmp_path)]
        )
        == 1
    )
    assert message in caplog.text

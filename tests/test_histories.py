"""Tests for sensor traces, usage rates and change points. All readings are synthetic."""

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    create_df,
    load,
    collect_sorted,
    to_pandas,
    uses_jobs,
)
from wearcast.layout import COUNTERS
from wearcast.operators.change_points import change_points
from wearcast.operators.traces import sensor_traces
from wearcast.operators.usage import rolling_usage
from wearcast.plans import histories as jobs
from wearcast.validation import InputError

READOUTS_SCHEMA = "vehicle_id bigint, time_step double, a double, b double"
NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module")
def readouts():
    """Build a long series with resets, a gap, duplicate times and large values, plus short ones."""
    rng = np.random.default_rng(0)
    times = np.sort(np.r_[rng.integers(-20, 200, 150), rng.integers(900, 990, 60)]) / 10
    increments = rng.integers(0, 50, len(times))
    long_series = zip(
        [1] * len(times),
        times,
        increments.cumsum() % 700,
        2.0**40 + abs(times - 7) * 3 + increments,
    )
    edge_cases = [(2, t, 5, None) for t in range(9)] + [
        (3, t // 2, t, INF) for t in range(10)
    ]
    edge_cases += [(4, t, max(t, 3), NAN if t else 1) for t in range(7)]
    edge_cases += [
        (None, 1, 1, 1),
        (5, None, 1, 1),
        (1, NAN, 1, 1),
        (1, 3.05, None, 2.0**40),
    ]
    return pd.DataFrame(
        [*long_series, *edge_cases],
        columns=["vehicle_id", "time_step", "a", "b"],
        dtype=float,
    )


def create_readouts_df(spark, readouts):
    rows = [
        (None if np.isnan(key) else int(key), *rest)
        for key, *rest in readouts.to_numpy()
    ]
    return create_df(spark, READOUTS_SCHEMA, rows).repartition(3)


def iter_counter_series(readouts, keys, counters):
    values = brute_force.known(readouts, ["time_step", *counters])
    for key, group in values.groupby([readouts[name] for name in keys]):
        for counter in counters:
            points = group[["time_step", counter]].dropna()
            yield (*key, counter), points.time_step.to_numpy(), points[
                counter
            ].to_numpy()


def reference_usage(times, values, window):
    readings = pd.Series(values).groupby(times).max()
    intervals = []
    for idx, (time, reading) in enumerate(readings.items()):
        if not idx:
            yield time, reading, False, None, None, None
            continue
        delta = reading - readings.iloc[idx - 1]
        intervals.append(
            (time, reading if delta < 0 else delta, time - readings.index[idx - 1])
        )
        _, increments, durations = np.transpose(
            [x for x in intervals if x[0] > time - window]
        )
        _, total, elapsed = np.sum(intervals, axis=0)
        yield time, reading, delta < 0, increments.sum() / durations.sum(), max(
            increments / durations
        ), total / elapsed


@pytest.mark.parametrize(("window", "max_gathered"), [(0.3, 1_000), (0.3, 8), (4.8, 0)])
def test_rolling_usage_matches_reference_for_in_memory_and_partitioned_series(
    scattered, readouts, window, max_gathered
):
    readouts_df = create_readouts_df(scattered, readouts)
    actual = to_pandas(
        rolling_usage(readouts_df, ["vehicle_id"], ["a", "b"], window, max_gathered)
    )
    expected = [
        (*key, *row)
        for key, *points in iter_counter_series(readouts, ["vehicle_id"], "ab")
        for row in reference_usage(*points, window)
    ]
    assert actual.restarted.sum() > 5
    assert_same_rows(actual, pd.DataFrame(expected, columns=actual.columns))


def fit_two_segments(times, values, split_time):
    sse, slopes = 0, []
    for mask in (times < split_time, times >= split_time):
        t = times[mask] - times[mask].mean()
        y = values[mask] - values[mask][0]
        slopes.append(t @ (y - y.mean()) / (t @ t))
        sse += np.square(y - y.mean() - slopes[-1] * t).sum()
    return sse, slopes


def assert_optimal_change_points(actual, readouts, keys, counters):
    actual = actual.set_index([*keys, "counter"])
    expected = list(iter_counter_series(readouts, keys, counters))
    assert len(actual) == len(expected)
    for key, times, values in expected:
        n_points, change_time, *slopes, r2 = actual.loc[key]
        fits = {t: fit_two_segments(times, values, t) for t in np.unique(times)[3:-2]}
        assert n_points == len(times)
        if not fits or np.ptp(values) == 0:
            assert np.isnan([change_time, *slopes, r2]).all()
            continue
        (sse, expected_slopes), sst = fits[change_time], len(values) * np.var(
            values - values[0]
        )
        assert sse <= min(fits.values())[0] + 1e-9 * sst
        assert slopes == pytest.approx(expected_slopes, rel=1e-7, abs=1e-10)
        assert r2 == pytest.approx(1 - sse / sst, abs=1e-8)


def test_change_points_match_exhaustive_search(scattered, readouts):
    actual = to_pandas(
        change_points(
            create_readouts_df(scattered, readouts), ["vehicle_id"], ["a", "b"]
        )
    )
    assert_optimal_change_points(actual, readouts, ["vehicle_id"], "ab")
    assert list(actual.query("vehicle_id == 4 and counter == 'a'").slope_before) == [0]


@uses_jobs(jobs.counter_change_points)
def test_fleet_change_points_are_optimal(runs, data_dir):
    actual = runs[jobs.counter_change_points]
    keys = ["split", "vehicle_id"]
    assert_optimal_change_points(actual, load(data_dir, "readouts"), keys, COUNTERS)


def test_traces_preserve_missing_values_and_duplicates_in_time_order(
    scattered, readouts
):
    traces = to_pandas(
        sensor_traces(
            create_readouts_df(scattered, readouts), ["vehicle_id"], ["b", "a"]
        )
    )
    valid_pdf = readouts.dropna(subset=["vehicle_id", "time_step"]).replace(INF, NAN)
    valid_pdf["step_no"] = valid_pdf.groupby("vehicle_id").time_step.rank(
        method="dense"
    )
    expected = valid_pdf.melt(["vehicle_id", "step_no", "time_step"], var_name="sensor")
    assert_same_rows(traces, expected[traces.columns])
    assert traces.groupby(
        ["vehicle_id", "sensor"]
    ).time_step.is_monotonic_increasing.all()


def test_long_traces_are_chunked_and_sorted_before_unpivot(spark, readouts, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "11")
    args = create_readouts_df(session, readouts), ["vehicle_id"], ["b", "a"]
    unchunked_df = sensor_traces(*args)
    unchunked_df.explain()
    assert "Sort" not in capsys.readouterr().out.partition("Generate")[0]

    traces = to_pandas(sensor_traces(*args, stretch_steps=25))
    assert_same_rows(traces, to_pandas(unchunked_df))
    assert traces.groupby(
        ["vehicle_id", "sensor"]
    ).time_step.is_monotonic_increasing.all()
    assert list(traces.sensor[traces.vehicle_id == 3]) == ["b"] * 10 + ["a"] * 10


def test_empty_input_returns_no_rows_and_unknown_sensors_raise(spark):
    empty_df = create_df(spark, READOUTS_SCHEMA, [])
    for operator in (sensor_traces, rolling_usage, change_points):
        assert collect_sorted(operator(empty_df, ["vehicle_id"], ["a"])) == []
    with pytest.raises(InputError, match="absent from the readouts: c"):
        sensor_traces(empty_df, ["vehicle_id"], ["a", "c"])

"""Per-vehicle time series jobs: raw sensor traces, usage rates and change points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wearcast.layout import VEHICLE, SensorLayout
from wearcast.operators.change_points import change_points
from wearcast.operators.matrix import SPLIT_KEYS
from wearcast.operators.traces import sensor_traces
from wearcast.operators.usage import WINDOW, rolling_usage
from wearcast.plans import inputs
from wearcast.sources.outputs import Outputs


def vehicle_sensor_traces(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    vehicles: Sequence[int] = (),
    sensors: Sequence[str] = (),
) -> DataFrame:
    """Return raw time series per vehicle and sensor, preserving missing values and duplicates.

    An empty ``vehicles`` or ``sensors`` selects all. Writes ``traces``, each sorted by time.
    """
    readouts = inputs.readouts(spark, data_dir)
    filtered = readouts.filter(col(VEHICLE).isin(*vehicles)) if vehicles else readouts
    sensor_cols = list(
        dict.fromkeys(sensors or SensorLayout.infer(readouts.columns).sensors)
    )
    return Outputs(spark, output_dir).table(
        "traces", sensor_traces(filtered, SPLIT_KEYS, sensor_cols)
    )


def rolling_usage_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: float = WINDOW,
) -> DataFrame:
    """Compute rolling and lifetime usage rates for each counter, handling counter resets.

    A deviation from the historical rate is a sign of wear that full-history aggregates dilute.
    Writes the features to ``usage``.
    """
    readouts = inputs.readouts(spark, data_dir)
    counters = SensorLayout.infer(readouts.columns).counters
    usage = rolling_usage(readouts, SPLIT_KEYS, counters, window)
    return Outputs(spark, output_dir).table("usage", usage)


def counter_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect trend change points per vehicle and counter, with the slopes before and after."""
    readouts = inputs.readouts(spark, data_dir)
    return change_points(
        readouts, SPLIT_KEYS, SensorLayout.infer(readouts.columns).counters
    )

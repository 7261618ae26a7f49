"""Sensor time series for selected vehicles."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    dense_rank,
    expr,
    posexplode_outer,
    row_number,
    size,
    sort_array,
)

from wearcast.functions import histograms
from wearcast.functions.columns import known, nullable_double_array
from wearcast.functions.vectors import as_matrix
from wearcast.layout import TIME
from wearcast.operators.features import drop_null_vehicle_ids
from wearcast.operators.joins import lookup
from wearcast.operators.ordering import BLOCK_ROWS, with_row_number
from wearcast.operators.reshape import name_columns
from wearcast.session import materialize
from wearcast.validation import require_columns


def histogram_traces(
    readouts: DataFrame,
    vehicles: DataFrame,
    keys: Sequence[str],
    families: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Join ``vehicles`` to the histogram family totals of each readout that has a time step.

    ``step_no`` is the 1-based dense rank of the time step within each vehicle.
    """
    totals = {
        f"{family}_total": expr(histograms.total(bins))
        for family, bins in families.items()
    }
    valid = (
        readouts.where(known(TIME).isNotNull())
        .withColumns(totals)
        .select(*keys, TIME, *totals)
    )
    traces = _with_step_numbers(materialize(lookup(valid, vehicles, keys)), keys)
    return traces.select(*vehicles.columns, "step_no", TIME, *totals)


def sensor_traces(
    readouts: DataFrame,
    keys: Sequence[str],
    sensors: Sequence[str],
    stretch_steps: int = BLOCK_ROWS,
) -> DataFrame:
    """Unpivot readouts with a time step into time-ordered ``sensor`` and nullable ``value`` rows.

    Readouts are shuffled and sorted once, in wide format, before being unpivoted. A long series is
    split into chunks of ``stretch_steps`` time steps, so it can span several range partitions in
    time order.
    """
    require_columns(readouts, sensors, "the readouts")
    valid = (
        drop_null_vehicle_ids(readouts)
        .where(known(TIME).isNotNull())
        .dropna(subset=list(keys))
    )
    wide = valid.select(*keys, TIME, nullable_double_array(sensors).alias("row"))
    chunk_window = Window.partitionBy(*keys, "stretch").orderBy(TIME)
    step_no = col("stretch") * stretch_steps + dense_rank().over(chunk_window)
    is_chunk_start = row_number().over(chunk_window) == 1
    steps = (
        _with_chunk_numbers(wide, keys, stretch_steps)
        .repartitionByRange(*keys, "stretch")
        .withColumns({"step_no": step_no, "opens": is_chunk_start})
        .sortWithinPartitions(*keys, "stretch", TIME)
    )
    times_type = f"array<{steps.schema[TIME].dataType.simpleString()}>"
    packed = steps.mapInArrow(
        lambda batches: (
            _pack_readings_by_sensor(batch, keys)
            for batch in _align_batches_to_chunks(batches)
        ),
        f"{steps.select(*keys).schema.toDDL()}, steps array<bigint>, times {times_type},"
        " readings array<double>",
    )
    step_index = col("pos") % size("steps")
    values = packed.select(
        *keys, "steps", "times", posexplode_outer("readings")
    ).select(
        *keys,
        expr("int(pos DIV size(steps))").alias("column_no"),
        col("steps")[step_index].alias("step_no"),
        col("times")[step_index].alias(TIME),
        col("col").alias("value"),
    )
    return name_columns(values if sensors else values.limit(0), sensors, "sensor")


def _with_chunk_numbers(
    df: DataFrame, keys: Sequence[str], stretch_steps: int
) -> DataFrame:
    """Add ``stretch``, the 0-based index of each chunk of ``stretch_steps`` distinct time steps."""
    times = df.select(*keys, TIME)
    large_keys = (
        times.groupBy(*keys).count().where(col("count") > stretch_steps).select(*keys)
    )
    chunk_starts = (
        with_row_number(
            lookup(times, large_keys, keys, "left_semi").distinct(), keys, [TIME]
        )
        .where(f"place > 1 AND (place - 1) % {stretch_steps} = 0")
        .groupBy(*keys)
        .agg(sort_array(collect_list(TIME)).alias("starts"))
    )
    # Binary search for the number of chunk starts at or before the row's time step.
    search_sql = f"""aggregate(sequence(int(log2(size(starts))) + 1, 0), 0, (n, bit) ->
        if(get(starts, n + shiftleft(1, bit) - 1) <= {TIME}, n + shiftleft(1, bit), n))"""
    chunk_no = expr(f"bigint(if(starts IS NULL, 0, {search_sql}))")
    return (
        lookup(df, chunk_starts, keys, "left")
        .withColumn("stretch", chunk_no)
        .drop("starts")
    )


def _align_batches_to_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that a chunk is split only if it is longer than a batch."""
    pending = []
    for batch in filter(len, batches):
        chunk_starts = np.flatnonzero(batch["opens"])
        split_index = chunk_starts[-1] if len(chunk_starts) else len(batch)
        if len(aligned := pa.concat_batches([*pending, batch[:split_index]])):
            yield aligned
        pending = [batch[split_index:]]
    yield from filter(len, pending)


def _pack_readings_by_sensor(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> pa.RecordBatch:
    """Pack each chunk in a batch into one row, with ``readings`` ordered by sensor, then time."""
    offsets = np.unique(np.r_[0, np.flatnonzero(batch["opens"]), len(batch)])
    matrix = as_matrix(batch["row"])
    readings = np.concatenate(
        [chunk.T.ravel() for chunk in np.split(matrix, offsets[1:-1])]
    )
    list_columns = {
        "steps": pa.ListArray.from_arrays(offsets, batch["step_no"]),
        "times": pa.ListArray.from_arrays(offsets, batch[TIME]),
        "readings": pa.ListArray.from_arrays(
            offsets * matrix.shape[1], pa.array(readings, from_pandas=True)
        ),
    }
    return pa.record_batch(
        {key: batch[key].take(offsets[:-1]) for key in keys} | list_columns
    )


def _with_step_numbers(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    steps = with_row_number(df.select(*keys, TIME).distinct(), keys, [TIME])
    return lookup(df, steps.selectExpr(*keys, TIME, "place AS step_no"), [*keys, TIME])

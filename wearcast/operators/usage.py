"""Rolling and lifetime usage rates of counters, accounting for counter resets.

A typical series is collected into one row. A very long one, such as a test rig's, is instead split
into time blocks shorter than the window. Each window then covers a suffix of one block, at most one
full block, and a prefix of another, all of which can be computed from running totals.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    expr,
    floor,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from wearcast.functions.columns import known
from wearcast.layout import TIME
from wearcast.operators.features import drop_null_vehicle_ids
from wearcast.operators.joins import Dimension, lookup
from wearcast.operators.ordering import running_totals
from wearcast.operators.reshape import name_columns, numbered_values
from wearcast.session import materialize

WINDOW = 48.0
MAX_COLLECTED_STEPS = 8_192

RATES = ("recent_rate", "peak_rate", "lifetime_rate")

_AGGREGATE_FUNCTIONS = {"rise": F.sum, "gap": F.sum, "rate": F.max}


def rolling_usage(
    readouts: DataFrame,
    keys: Sequence[str],
    counters: Sequence[str],
    window: float = WINDOW,
    max_gathered: int = MAX_COLLECTED_STEPS,
) -> DataFrame:
    """Compute the maximum ``reading`` and ``RATES`` per key, ``counter`` and non-missing time step.

    A reading below the previous one is flagged ``restarted`` and counts as an increase from 0. The
    recent and peak rates cover the trailing ``window`` of time, exclusive of its start. The first
    row of a series has null rates, and no row depends on later readouts.
    """
    if not 0 < window < np.inf:
        raise ValueError(f"The window must be a positive length, not {window}")
    valid = (
        drop_null_vehicle_ids(readouts)
        .withColumn(TIME, known(TIME))
        .dropna(subset=TIME)
    )
    valid = valid.withColumn("_key", struct(*keys))

    def unpivot_steps(df: DataFrame) -> DataFrame:
        max_readings = df.groupBy("_key", TIME).agg(
            *(F.max(known(c)).alias(c) for c in counters)
        )
        return numbered_values(max_readings, counters, ["_key", TIME]).dropna(
            subset="value"
        )

    row_counts = valid.groupBy("_key").count()
    large_keys = Dimension(row_counts.filter(col("count") > max_gathered), ["_key"])
    short_series = large_keys.attach(valid, "left_anti").select("_key", TIME, *counters)
    rates = _compute_collected_rates(
        unpivot_steps(short_series.repartition("_key")), window
    )
    if not large_keys.rows.isEmpty():
        blockwise_rates = _divided(
            materialize(unpivot_steps(large_keys.attach(valid, "left_semi"))), window
        )
        rates = rates.union(blockwise_rates.select(rates.columns))
    result = rates.selectExpr(
        "_key.*", "column_no", TIME, "value AS reading", "restarted", *RATES
    )
    return name_columns(result, counters, "counter")


def _compute_series_rates(
    times: np.ndarray, values: np.ndarray, window: float
) -> np.ndarray:
    """Return the reset flag and the three rates for each step of a single series."""
    gaps, deltas = np.diff(times), np.diff(values)
    increases = np.where(deltas < 0, values[1:], deltas)
    starts = times[1:].searchsorted(times[1:] - window, "right")
    ends = np.arange(1, len(times))

    def reduce_window(ufunc: np.ufunc, array: np.ndarray) -> np.ndarray:
        reduced = ufunc.reduceat(np.r_[array, 0], np.c_[starts, ends].ravel())[::2]
        return np.where(starts < ends, reduced, np.nan)

    recent = reduce_window(np.add, increases) / reduce_window(np.add, gaps)
    rates = [
        recent,
        reduce_window(np.maximum, increases / gaps),
        increases.cumsum() / gaps.cumsum(),
    ]
    return np.vstack(
        [[0, np.nan, np.nan, np.nan], np.column_stack([deltas < 0, *rates])]
    )


def _compute_collected_rates(steps: DataFrame, window: float) -> DataFrame:
    names = [TIME, "value", "restarted", *RATES]
    fields = (
        f"{name}: {'boolean' if name == 'restarted' else 'double'}" for name in names
    )

    @arrow_udf(f"array<struct<{', '.join(fields)}>>")
    def compute_rates(series: pa.Array) -> pa.Array:
        times, values = (column.to_numpy() for column in series.flatten().flatten())
        offsets = np.cumsum([0, *series.value_lengths().to_numpy()])
        slices = map(slice, offsets, offsets[1:])
        resets, *rates = np.vstack(
            [_compute_series_rates(times[s], values[s], window) for s in slices]
        ).T
        columns = [
            times,
            values,
            resets > 0,
            *(pa.array(x, mask=np.isnan(x)) for x in rates),
        ]
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(columns, names)
        )

    points = sort_array(collect_list(struct(TIME, "value"))).alias("points")
    series = steps.groupBy("_key", "column_no").agg(points)
    return series.select("_key", "column_no", inline(compute_rates("points")))


def _divided(steps: DataFrame, window: float) -> DataFrame:
    keys = ["_key", "column_no"]
    measures = {name: col(name) for name in _AGGREGATE_FUNCTIONS}

    def accumulate(
        df: DataFrame, by: list[str], order_by: list[str | Column], scope: str
    ):
        totals = running_totals(df, by, order_by, measures, _AGGREGATE_FUNCTIONS)
        return totals.selectExpr(
            *df.columns, *(f"{x}_so_far AS {scope}_{x}" for x in measures)
        )

    def get_block_index(time: Column) -> Column:
        return floor(time / (0.75 * window))

    point = {"last": struct(TIME, "value")}
    window_start = col(TIME) - window
    increases = (
        running_totals(steps, keys, [TIME], point, {"last": F.max}, inclusive=False)
        .withColumn("restarted", expr("coalesce(value < last_so_far.value, false)"))
        .withColumn("rise", expr("if(restarted, value, value - last_so_far.value)"))
        .withColumn("gap", expr(f"{TIME} - last_so_far.{TIME}"))
        .withColumns({"rate": expr("rise / gap"), "block": get_block_index(col(TIME))})
        .drop("last_so_far", "last_total")
    )
    with_lifetime = accumulate(increases, keys, [TIME], "life")
    with_prefix = materialize(
        accumulate(with_lifetime, [*keys, "block"], [TIME], "head")
    )

    # Add a probe row at each window start. Reverse running totals give it that block's suffix.
    probes = with_prefix.withColumns(
        {
            "at": window_start,
            "first": get_block_index(window_start),
            "is_rise": lit(False),
        }
    )
    increase_events = with_prefix.selectExpr(
        *keys, *measures, f"{TIME} AS at", "block AS first", "true AS is_rise"
    )
    events = probes.drop(*measures).unionByName(
        increase_events, allowMissingColumns=True
    )
    with_suffix = accumulate(events, [*keys, "first"], [desc("at"), "is_rise"], "tail")
    middle_block = expr("if(first + 1 < block, first + 1, NULL)")
    block_totals = with_prefix.groupBy(*keys, col("block").alias("between")).agg(
        *(
            agg_func(name).alias(f"whole_{name}")
            for name, agg_func in _AGGREGATE_FUNCTIONS.items()
        )
    )
    probe_totals = materialize(
        with_suffix.filter("NOT is_rise").withColumn("between", middle_block)
    )

    def get_partials(name: str) -> list[Column]:
        prefix = when(window_start < col(TIME), col(f"head_{name}"))
        return [col(f"tail_{name}"), col(f"whole_{name}"), prefix]

    increase, elapsed = (
        sum(zeroifnull(x) for x in get_partials(name)) for name in ("rise", "gap")
    )
    rates = [
        try_divide(increase, elapsed),
        greatest(*get_partials("rate")),
        expr("life_rise / life_gap"),
    ]
    joined = lookup(probe_totals, block_totals, [*keys, "between"], "left")
    return joined.withColumns(dict(zip(RATES, rates)))

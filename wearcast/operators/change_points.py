"""Change point detection for counter trends using two-segment piecewise linear regression.

Running sums score every candidate split at once, so a series of n steps costs O(n) rather than
O(n^2), and a long series is distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    lit,
    struct,
    try_divide,
    zeroifnull,
)

from wearcast.functions.columns import known
from wearcast.layout import TIME
from wearcast.operators.features import counter_aggregates, drop_null_vehicle_ids
from wearcast.operators.joins import lookup
from wearcast.operators.ordering import running_totals
from wearcast.operators.reshape import aggregate, name_columns, numbered_values
from wearcast.session import materialize

# Minimum number of distinct time steps in each segment.
MIN_STEPS = 3


def change_points(
    readouts: DataFrame, keys: Sequence[str], counters: Sequence[str]
) -> DataFrame:
    """Return ``n_points``, ``change_time`` and both segment slopes per key and ``counter``.

    A point is a readout with a non-missing time and value; duplicates count. The second segment
    starts at the change point, and ``r2`` is the fraction of variance explained by both segments.
    Ties go to the earliest split. A constant series, or one with too few steps, has no change point.
    """
    series_keys = ["_key", "column_no"]
    keyed_df = drop_null_vehicle_ids(readouts).withColumns(
        {"_key": struct(*keys), TIME: known(TIME)}
    )
    values_df = numbered_values(keyed_df, counters, ["_key", TIME])
    points = values_df.dropna()
    value_sql = f"if({TIME} IS NULL, NULL, value)"
    moment_aggs = {
        "n_points": f"count({value_sql})",
        "mean_t": f"regr_avgx(value, {TIME})",
        "mean_y": f"avg({value_sql})",
        "squares": f"if(min({value_sql}) < max({value_sql}), regr_syy(value, {TIME}), NULL)",
    }
    stats_df = materialize(aggregate(values_df, series_keys, moment_aggs))
    splits_df = _find_best_splits(
        points, stats_df.filter("squares IS NOT NULL"), series_keys
    )

    # Differences of running sums are precise enough to choose a split; its segments are then refit.
    regression_aggs = counter_aggregates("value")
    sse_sql = f"regr_syy(value, {TIME}) * coalesce(1 - {regression_aggs['r2']}, 0)"
    segment_aggs = {"slope": regression_aggs["slope"], "error": sse_sql}
    segmented_df = lookup(points, splits_df, series_keys).withColumns(
        {"is_late": col(TIME) >= col("change_time"), "value": expr("value - mean_y")}
    )
    fits_df = aggregate(
        segmented_df, [*series_keys, "change_time", "is_late"], segment_aggs
    )
    result_aggs = {
        "n_points": "max(n_points)",
        "change_time": "max(change_time)",
        "slope_before": "max(slope) FILTER (WHERE NOT is_late)",
        "slope_after": "max(slope) FILTER (WHERE is_late)",
        "r2": "1 - try_divide(sum(error), max(squares))",
    }
    result_df = aggregate(
        stats_df.unionByName(fits_df, allowMissingColumns=True),
        series_keys,
        result_aggs,
    )
    return name_columns(
        result_df.select("_key.*", "column_no", *result_aggs), counters, "counter"
    )


def _find_best_splits(
    points: DataFrame, means_df: DataFrame, series_keys: list[str]
) -> DataFrame:
    """Find the ``change_time`` that maximizes explained variance for each splittable series."""
    steps_df = points.groupBy(*series_keys, TIME).agg(
        count("*").alias("n"), avg("value").alias("y")
    )
    centred_df = lookup(materialize(steps_df), means_df, series_keys).selectExpr(
        *series_keys, TIME, "mean_y", "n", f"{TIME} - mean_t AS t", "y - mean_y AS y"
    )
    n, t, y = map(col, "nty")
    increments = {
        "steps": lit(1),
        "n": n,
        "t": n * t,
        "y": n * y,
        "tt": n * t * t,
        "ty": n * t * y,
    }
    sums_before = {name: col(f"{name}_so_far") for name in increments}
    sums_after = {name: col(f"{name}_total") - sums_before[name] for name in increments}

    def explained_sum_of_squares(sums: dict[str, Column]) -> Column:
        tt, ty = (sums["t" + x] - sums["t"] * sums[x] / sums["n"] for x in "ty")
        return sums["y"] * sums["y"] / sums["n"] + zeroifnull(try_divide(ty * ty, tt))

    sort_key = struct(
        -explained_sum_of_squares(sums_before) - explained_sum_of_squares(sums_after),
        TIME,
    )
    return (
        running_totals(centred_df, series_keys, [TIME], increments, inclusive=False)
        .filter(
            (sums_before["steps"] >= MIN_STEPS) & (sums_after["steps"] >= MIN_STEPS)
        )
        .groupBy(*series_keys, "mean_y")
        .agg(F.min(sort_key)[TIME].alias("change_time"))
    )

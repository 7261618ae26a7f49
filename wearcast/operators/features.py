"""Aggregate readouts into one feature row per vehicle.

Every feature is a built-in, mergeable aggregate. A vehicle's rows are therefore pre-aggregated
map-side, however many it has; only partial results are shuffled, and the same aggregates work on
streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from wearcast.functions import histograms, sql
from wearcast.functions.columns import known
from wearcast.layout import (
    COUNTER_STATISTICS,
    COUNTERS,
    FLEET_LAYOUT,
    HISTOGRAM_STATISTICS,
    STUDY_LENGTH,
    TIME,
    VEHICLE,
    SensorLayout,
    parse_bin_index,
    add_suffixes,
)
from wearcast.operators.reshape import (
    aggregate,
    aggregate_columns,
    aggregate_column_batches,
    name_columns,
    numbered_values,
)

# A single wide aggregation is faster up to this many features; beyond it, unpivot and pivot.
MAX_WIDE_COLUMNS = 80

# These compare (time, value) structs, which Spark's hash aggregation doesn't support. They run in
# a separate narrow aggregation, one row per readout, so that all other statistics avoid a sort.
ENDPOINT_STATISTICS = ("first", "last", "delta", "rate")


def counter_aggregates(value: str, time: str = TIME) -> dict[str, str]:
    """Build the SQL aggregates for a counter. Missing values and times must be null.

    ``n_known``, ``mean`` and the population ``std`` use all non-null values. The others use only
    points where both value and time are non-null, ordered by time and then value.
    """
    y, t = sql.quoted(value), sql.quoted(time)
    is_valid = f"{y} IS NOT NULL AND {t} IS NOT NULL"
    point = f"if({is_valid}, struct({t} AS t, {y} AS y), NULL)"
    valid_y = f"if({is_valid}, {y}, NULL)"
    first = f"min({point})"
    last = f"max({point})"
    valid_t = f"if({is_valid}, {t}, NULL)"

    def guard_regression(fitted: str, if_constant: str) -> str:
        return f"""CASE WHEN min({valid_t}) = max({valid_t}) THEN NULL
                        WHEN min({valid_y}) = max({valid_y}) THEN {if_constant} ELSE {fitted} END"""

    return {
        "n_known": f"count({y})",
        "n_points": f"count({valid_y})",
        "first": f"{first}.y",
        "last": f"{last}.y",
        "delta": f"{last}.y - {first}.y",
        "mean": f"avg({y})",
        "std": f"if(min({y}) = max({y}), 0D, stddev_pop({y}))",
        "slope": guard_regression(f"regr_slope({y}, {t})", "0D"),
        "intercept": guard_regression(f"regr_intercept({y}, {t})", f"min({valid_y})"),
        "r2": guard_regression(f"regr_r2({y}, {t})", "NULL"),
        "rate": f"try_divide({last}.y - {first}.y, {last}.t - {first}.t)",
    }


def spread_aggregates(value: str) -> dict[str, str]:
    """Build SQL aggregates for the mean, sample std, min and max. Missing values must be null."""
    x = sql.quoted(value)
    return {
        "mean": f"avg({x})",
        # Merging partial moments can leave floating-point error where the true std is exactly 0.
        "std": f"stddev_samp({x}) * int(min({x}) < max({x}))",
        "min": f"min({x})",
        "max": f"max({x})",
    }


def drop_null_vehicle_ids(readouts: DataFrame) -> DataFrame:
    """Drop readouts with a null vehicle ID."""
    return readouts.filter(col(VEHICLE).isNotNull())


def histogram_shapes(
    layout: SensorLayout = FLEET_LAYOUT, bin_indexes: Mapping[str, str] | None = None
) -> list[str]:
    """Build select expressions for a readout's ``{family}_total`` and ``{family}_centroid``.

    A bin's index is parsed from its name, falling back to its position in the layout. If the index
    varies by row, pass ``bin_indexes`` to map each bin to a SQL expression for it.
    """
    exprs = []
    for family, bins in layout.families.items():
        indexes = [
            bin_indexes[name] if bin_indexes else parse_bin_index(name, position)
            for position, name in enumerate(bins)
        ]
        exprs.append(f"{histograms.total(bins)} AS {sql.quoted(f'{family}_total')}")
        exprs.append(
            f"{histograms.centroid(bins, indexes)} AS {sql.quoted(f'{family}_centroid')}"
        )
    return exprs


def vehicle_features(
    readouts: DataFrame,
    keys: Sequence[str] = (VEHICLE,),
    layout: SensorLayout = FLEET_LAYOUT,
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Compute ``n_readouts`` and the layout's numeric features per key, null where undefined.

    ``only`` selects a subset of features, which also prunes the input columns. Histogram totals
    and centroids are derived unless already present. Supports streaming DataFrames.
    """
    selected = [name for name in layout.features if only is None or name in only]
    rows = drop_null_vehicle_ids(readouts)
    if not set(layout.shapes) <= set(rows.columns):
        rows = rows.selectExpr("*", *histogram_shapes(layout))
    build = (
        _aggregate_wide
        if rows.isStreaming or len(selected) <= MAX_WIDE_COLUMNS
        else _aggregate_and_pivot
    )
    return build(rows, keys, layout, selected)


def _aggregate_wide(
    rows: DataFrame, keys: Sequence[str], layout: SensorLayout, wanted: Sequence[str]
) -> DataFrame:
    exprs = {"n_readouts": "count(*)", STUDY_LENGTH: f"max({TIME})"}
    for counter in layout.counters:
        exprs |= {
            f"{counter}_{name}": expr
            for name, expr in counter_aggregates(counter).items()
        }
    for series in layout.bins + layout.shapes:
        exprs |= {
            f"{series}_{name}": expr for name, expr in spread_aggregates(series).items()
        }
    cleaned = _normalize_missing(rows, keys, (TIME, *layout.sensors, *layout.shapes))
    names = ("n_readouts", *wanted)
    endpoint_names = [
        name
        for name in add_suffixes(layout.counters, ENDPOINT_STATISTICS)
        if name in wanted
    ]
    if rows.isStreaming or not endpoint_names:
        return aggregate(cleaned, keys, {name: exprs[name] for name in names})

    # A struct join key makes the join null-safe, and both sides are already partitioned by it.
    keyed = cleaned.withColumn("_keys", struct(*keys))
    hash_aggregated, endpoints = (
        aggregate(keyed, ["_keys"], {name: exprs[name] for name in subset})
        for subset in (
            [name for name in names if name not in endpoint_names],
            endpoint_names,
        )
    )
    return hash_aggregated.join(endpoints, "_keys").selectExpr(
        "_keys.*", *map(sql.quoted, names)
    )


def _normalize_missing(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    return rows.selectExpr(
        *keys, *(f"{sql.known(name)} {sql.quoted(name)}" for name in columns)
    )


def _aggregate_and_pivot(
    rows: DataFrame, keys: Sequence[str], layout: SensorLayout, wanted: Sequence[str]
) -> DataFrame:
    """Aggregate endpoints, counter moments and histograms separately, then pivot to wide format."""
    endpoint_stats = [
        name for name in COUNTER_STATISTICS if name in ENDPOINT_STATISTICS
    ]
    moment_stats = [name for name in COUNTER_STATISTICS if name not in endpoint_stats]
    series = (*layout.bins, *layout.shapes, TIME)

    def flatten_stats(statistics: Sequence[str]) -> str:
        return f"flatten(transform(summaries, s -> {sql.array(f's.{x}' for x in statistics)}))"

    series_summaries = aggregate_column_batches(
        rows,
        keys,
        series,
        lambda value: {"n_readouts": "count(*)", **spread_aggregates(value)},
    )
    parts = series_summaries.selectExpr(
        *keys,
        f"first_column + {len(layout.counters)} AS place",
        "summaries[0].n_readouts AS n_readouts",
        f"{flatten_stats(HISTOGRAM_STATISTICS)} AS cells",
    )
    if layout.counters:
        endpoints = _aggregate_endpoints(rows, keys, endpoint_stats, layout.counters)
        moments = _aggregate_by_counter(rows, keys, moment_stats, layout.counters)
        parts = parts.union(
            endpoints.selectExpr(*keys, "-1", "0L", flatten_stats(endpoint_stats))
        )
        parts = parts.union(
            moments.selectExpr(*keys, "column_no", "0L", sql.array(moment_stats))
        )
    pivot_exprs = {
        "n_readouts": "max(n_readouts)",
        "cells": "flatten(sort_array(collect_list(struct(place, cells))).cells)",
    }
    names = add_suffixes(layout.counters, endpoint_stats) + add_suffixes(
        layout.counters, moment_stats
    )
    indexes = {
        name: i
        for i, name in enumerate(names + add_suffixes(series, HISTOGRAM_STATISTICS))
    }
    indexes[STUDY_LENGTH] = indexes[f"{TIME}_max"]
    return aggregate(parts, keys, pivot_exprs).selectExpr(
        *keys,
        "n_readouts",
        *(f"cells[{indexes[name]}] {sql.quoted(name)}" for name in wanted),
    )


def _aggregate_endpoints(
    rows: DataFrame,
    keys: Sequence[str],
    statistics: Sequence[str],
    counters: Sequence[str],
) -> DataFrame:
    """Return a ``summaries`` array per key, with one struct of statistics for each counter."""
    counter_exprs = map(counter_aggregates, counters)
    summaries = sql.array(
        sql.struct({name: exprs[name] for name in statistics})
        for exprs in counter_exprs
    )
    return aggregate(
        _normalize_missing(rows, keys, (TIME, *counters)),
        keys,
        {"summaries": summaries},
    )


def _aggregate_by_counter(
    rows: DataFrame,
    keys: Sequence[str],
    statistics: Sequence[str],
    counters: Sequence[str],
) -> DataFrame:
    values = numbered_values(
        rows.withColumn(TIME, known(TIME)), counters, [*keys, TIME]
    )
    exprs = counter_aggregates("value")
    return aggregate(
        values, [*keys, "column_no"], {name: exprs[name] for name in statistics}
    )


def counter_statistics(
    readouts: DataFrame, statistics: Sequence[str], counters: Sequence[str] = COUNTERS
) -> DataFrame:
    """Compute the selected ``counter_aggregates`` for each vehicle and ``counter``."""
    rows = drop_null_vehicle_ids(readouts)
    endpoint_stats = [name for name in statistics if name in ENDPOINT_STATISTICS]
    moment_stats = [name for name in statistics if name not in endpoint_stats]
    if rows.isStreaming or not endpoint_stats or not counters:
        return name_columns(
            _aggregate_by_counter(rows, [VEHICLE], statistics, counters),
            counters,
            "counter",
        )
    summary = (
        _aggregate_by_counter(rows, [VEHICLE], moment_stats or ["n_known"], counters)
        .join(_aggregate_endpoints(rows, [VEHICLE], endpoint_stats, counters), VEHICLE)
        .withColumns(
            {name: col("summaries")[col("column_no")][name] for name in endpoint_stats}
        )
    )
    return name_columns(
        summary.select(VEHICLE, "column_no", *statistics), counters, "counter"
    )


def counter_summaries(
    readouts: DataFrame, counters: Sequence[str] = COUNTERS
) -> DataFrame:
    """Return the feature matrix's counter features with one row per vehicle and ``counter``."""
    summaries = counter_statistics(readouts, ["n_known", *COUNTER_STATISTICS], counters)
    return summaries.withColumnsRenamed(
        {"first": "first_reading", "last": "last_reading"}
    )


def entropy_statistics(
    readouts: DataFrame, layout: SensorLayout = FLEET_LAYOUT
) -> DataFrame:
    """Summarize per-readout histogram entropy for each vehicle and ``family``."""
    masses = sql.array(
        histograms.nonempty_bins(bins) for bins in layout.families.values()
    )
    entropies = (
        drop_null_vehicle_ids(readouts)
        .selectExpr(VEHICLE, f"posexplode({masses}) AS (column_no, masses)")
        .selectExpr(VEHICLE, "column_no", f"{histograms.entropy('masses')} AS entropy")
    )
    exprs = {
        f"entropy_{name}": expr for name, expr in spread_aggregates("entropy").items()
    }
    summary = aggregate(
        entropies, [VEHICLE, "column_no"], {"n_readouts": "count(entropy)"} | exprs
    )
    return name_columns(summary, list(layout.families), "family")


def bin_statistics(
    readouts: DataFrame, bins: Sequence[str] = FLEET_LAYOUT.bins
) -> DataFrame:
    """Compute ``n_known``, mean, sample std, min and max for each vehicle and ``bin_name``."""

    def build_aggregates(value: str) -> dict[str, str]:
        return {"n_known": f"count({value})", **spread_aggregates(value)}

    aggregated = aggregate_columns(
        drop_null_vehicle_ids(readouts), [VEHICLE], bins, build_aggregates
    )
    summary = name_columns(aggregated, bins, "bin_name")
    return summary.withColumnsRenamed({"min": "min_value", "max": "max_value"})


def pool_bin_statistics(
    partial_stats: DataFrame, keys: Sequence[str] = (VEHICLE,)
) -> DataFrame:
    """Merge ``bin_statistics`` from several loads, as if computed over all their readouts at once.

    The input must include ``last_load``. Variances are pooled as in Chan, Golub and LeVeque (1983),
    and means as offsets from the smallest mean, which is numerically stable for large values with
    low variance. All windows share one sort, and the result stays ordered by ``keys``.
    """
    window = f"OVER (PARTITION BY {', '.join(keys)}, bin_name)"
    sum_of_squares = (
        "sum(coalesce(std * std * (n_known - 1), 0) + n_known * pow(shift - centre, 2))"
    )
    has_variance = f"int(min(min_value) {window} < max(max_value) {window})"
    pooled = {
        "n_known": col("n"),
        "mean": col("least") + col("centre"),
        "std": F.expr(
            f"sqrt(try_divide({sum_of_squares} {window}, n - 1)) * {has_variance}"
        ),
        "min_value": F.expr(f"min(min_value) {window}"),
        "max_value": F.expr(f"max(max_value) {window}"),
        "last_load": F.expr(f"max(last_load) {window}"),
    }
    return (
        partial_stats.selectExpr(
            "*", f"min(mean) {window} AS least", f"sum(n_known) {window} AS n"
        )
        .selectExpr(
            "*", "mean - least AS shift", "monotonically_increasing_id() AS part"
        )
        .selectExpr("*", f"try_divide(sum(n_known * shift) {window}, n) AS centre")
        .withColumns(pooled | {"is_first": F.expr(f"part = min(part) {window}")})
        .filter("is_first")
        .select(*keys, "bin_name", *pooled)
    )

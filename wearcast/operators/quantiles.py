"""Exact quantiles for groups of any size.

Quantile ``q`` is linearly interpolated at the 0-based position ``q * (n - 1)`` of the ``n`` sorted
values. Spark's built-in exact ``percentile`` holds a group's distinct values in one task's memory;
these operators only do that after checking that the group is small.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import batched

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    expr,
    floor,
    get,
    greatest,
    least,
    percentile,
    percentile_approx,
    posexplode,
    size,
    sort_array,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from wearcast.functions import sql
from wearcast.functions.columns import double_array
from wearcast.operators.joins import lookup
from wearcast.operators.ordering import running_totals
from wearcast.operators.reshape import numbered_values
from wearcast.session import materialize

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

SKETCH_ACCURACY = 5_000
SORTABLE_GROUP_ROWS = 2_000
SORTABLE_BRACKET_VALUES = 20_000


def _interpolate(low: Column, high: Column, position: Column) -> Column:
    fraction = position - floor(position)
    return when(low == high, low).otherwise(low * (1 - fraction) + high * fraction)


def value_ranks(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per group and distinct ``value``, with its frequency ``n`` and running totals.

    The totals cover ``rows`` (including nulls), ``known`` (non-null) values, ``distinct`` values
    and the ``sum`` of all values. Nulls sort first.
    """
    counts = values.groupBy(*by, "value").agg(F.count("*").alias("n"))
    is_not_null = col("value").isNotNull().cast("long")
    measures = {
        "rows": col("n"),
        "known": col("n") * is_not_null,
        "distinct": is_not_null,
        "sum": col("n") * col("value"),
    }
    return running_totals(counts, by, ["value"], measures)


def quantile(q: float | Column) -> Column:
    """Build an aggregate expression for quantile ``q`` over a group of ``value_ranks`` rows."""
    position = q * (col("known_total") - 1)
    low, high = (
        F.min(when(col("known_so_far") > index, col("value")))
        for index in (floor(position), ceil(position))
    )
    return _interpolate(low, high, F.max(position))


def describe(
    values: DataFrame, by: Sequence[str], quantiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute ``n_rows`` and the count, moments, min, max and quantiles of ``value`` per group."""
    mean = try_divide("sum_total", "known_total")
    sum_of_squares = F.sum(col("n") * (col("value") - mean) ** 2)
    count = F.max("known_total")
    variance = when(F.max("distinct_total") > 1, sum_of_squares / (count - 1)).when(
        count > 1, 0.0
    )
    return (
        value_ranks(values, by)
        .groupBy(*by)
        .agg(
            F.max("rows_total").alias("n_rows"),
            count.alias("n_known"),
            F.max(mean).alias("mean"),
            sqrt(variance).alias("std"),
            F.min("value").alias("min_value"),
            *(quantile(q).alias(name) for name, q in quantiles.items()),
            F.max("value").alias("max_value"),
        )
    )


def describe_columns(
    values: DataFrame,
    quantiles: Mapping[str, float] = QUARTILES,
    max_in_memory_values: int = SORTABLE_BRACKET_VALUES,
) -> list[dict]:
    """Compute the ``describe`` statistics for each ``column_no`` without sorting most values.

    One aggregation computes the counts, moments, min and max, and brackets each quantile with a
    sketch. Values outside the brackets are then clamped to the bracket bounds, which preserves the
    quantiles and lets partial aggregation collapse most values before the shuffle. The remaining
    candidates are sorted in memory up to ``max_in_memory_values``, and across tasks beyond that.
    """
    margin = 4 / SKETCH_ACCURACY
    levels = [
        min(max(q + offset, 0), 1)
        for q in quantiles.values()
        for offset in (-margin, margin)
    ]
    min_value = F.min("value")
    max_value = F.max("value")
    summaries = values.groupBy("column_no").agg(
        F.count("*").alias("n_rows"),
        F.count("value").alias("n_known"),
        avg("value").alias("mean"),
        (stddev_samp("value") * (min_value < max_value).cast("int")).alias("std"),
        min_value.alias("min_value"),
        max_value.alias("max_value"),
        percentile_approx("value", double_array(levels), SKETCH_ACCURACY).alias("ends"),
    )
    stats = {
        row.column_no: row.asDict() | dict.fromkeys(quantiles)
        for row in summaries.collect()
    }
    bounds = np.zeros((max(stats, default=0) + 1, len(levels)))
    max_candidates = 0
    for column_no, summary in stats.items():
        sketch_bounds = summary.pop("ends")
        count = summary["n_known"]
        if count > SKETCH_ACCURACY:
            bounds[column_no], count = sketch_bounds, count * 3 * margin * len(
                quantiles
            )
        elif count:
            # With few values the margin is less than one rank, so keep them all.
            bounds[column_no] = [summary["min_value"], summary["max_value"]] * len(
                quantiles
            )
        max_candidates = max(max_candidates, count)

    bound_cols = [double_array(bound)[col("column_no")] for bound in bounds.T]
    clamp_exprs = (
        when(col("value") >= start, least("value", end))
        for start, end in batched(bound_cols, 2)
    )
    clamped = values.dropna().withColumn(
        "value", greatest(least(*bound_cols), *clamp_exprs)
    )
    if max_candidates <= max_in_memory_values:
        value_counts = clamped.groupBy("column_no", "value").count()
        exact_quantiles = percentile(
            "value", double_array(quantiles.values()), col("count")
        )
    else:
        value_counts = value_ranks(clamped, ["column_no"])
        exact_quantiles = array(*map(quantile, quantiles.values()))
    for column_no, results in (
        value_counts.groupBy("column_no").agg(exact_quantiles).collect()
    ):
        stats[column_no] |= zip(quantiles, results)
    return [stats[column_no] for column_no in sorted(stats)]


def column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    q: float,
    max_in_memory_values: int = SORTABLE_BRACKET_VALUES,
) -> dict[str, float]:
    """Return the exact quantile ``q`` of each column with at least one non-missing value."""
    summaries = describe_columns(
        numbered_values(df, columns), {"q": q}, max_in_memory_values
    )
    return {
        columns[stats["column_no"]]: stats["q"]
        for stats in summaries
        if stats["n_known"]
    }


def keyed_quantiles(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    quantiles: Mapping[str, float],
    max_in_memory_rows: int = SORTABLE_GROUP_ROWS,
) -> DataFrame:
    """Compute ``n_known``, min, max and exact quantiles per key and ``column_no``.

    Designed for many small groups and a few very large ones. Keys with up to ``max_in_memory_rows``
    rows are sorted in memory after a single shuffle; the rest are ranked across tasks.
    """
    df = df.select(key, *columns).dropna(subset=[key])
    key_counts = df.groupBy(key).count()
    large_keys = materialize(key_counts.filter(col("count") > max_in_memory_rows))
    if large_keys.isEmpty():
        return _in_memory_quantiles(df, key, columns, quantiles)
    joined = lookup(df, large_keys, [key], "left")
    small_stats = _in_memory_quantiles(
        joined.filter("count IS NULL"), key, columns, quantiles
    )
    values = numbered_values(joined.filter("count IS NOT NULL"), columns, [key])
    return small_stats.union(
        describe(values, [key, "column_no"], quantiles).select(small_stats.columns)
    )


def _in_memory_quantiles(
    df: DataFrame, key: str, columns: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    collect_expr = sql.array(f"collect_list({sql.known(column)})" for column in columns)
    count = size("values").cast("long")

    def compute_quantile(q: float) -> Column:
        position = q * (count - 1)
        low, high = (
            get("values", round_fn(position).cast("int")) for round_fn in (floor, ceil)
        )
        return _interpolate(low, high, position)

    levels = {"min_value": 0.0, **quantiles, "max_value": 1.0}
    return (
        df.groupBy(key)
        .agg(expr(collect_expr).alias("lists"))
        .select(key, posexplode("lists").alias("column_no", "values"))
        .withColumn("values", sort_array("values"))
        .select(
            key,
            "column_no",
            count.alias("n_known"),
            *(compute_quantile(q).alias(name) for name, q in levels.items()),
        )
    )


def sketched_quantiles(
    df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute approximate quantiles and the exact count, min and max per group and ``column_no``.

    Uses a single scan. Each estimate has a relative rank error of at most 1 / ``SKETCH_ACCURACY``.
    """
    levels = sql.array(map(sql.double, quantiles.values()))
    summaries = sql.array(
        f"""struct(count({value}) AS n_known, min({value}) AS min_value, max({value}) AS max_value,
                   percentile_approx({value}, {levels}, {SKETCH_ACCURACY}) AS estimates)"""
        for value in map(sql.known, columns)
    )
    return (
        df.groupBy(*by)
        .agg(expr(summaries).alias("summaries"))
        .select(*by, posexplode("summaries").alias("column_no", "summary"))
        .select(
            *by,
            "column_no",
            "summary.n_known",
            "summary.min_value",
            *(
                col("summary.estimates")[i].alias(name)
                for i, name in enumerate(quantiles)
            ),
            "summary.max_value",
        )
    )

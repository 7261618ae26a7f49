"""Histograms and kernel density estimates for distribution charts."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    floor,
    least,
    lit,
    map_from_entries,
    sequence,
    stddev_samp,
    struct,
    try_divide,
    try_element_at,
    when,
)

from wearcast.operators.joins import lookup

PANEL_BINS = {"all": 40, "failures": 30}


def equal_width_histogram(
    values: DataFrame, by: Sequence[str], bins: int | Column, series: Sequence[str] = ()
) -> DataFrame:
    """Count each group's non-missing ``value`` entries in equal-width bins, including empty bins.

    Bins span the group's min to max, and the last bin includes its upper edge. If min equals max,
    the range is padded by 0.5 on each side. A group's ``series`` are counted separately using the
    same bin edges.
    """
    values = values.select(*by, *series, "value").dropna(subset=["value"])
    min_value = F.min("value")
    max_value = F.max("value")
    padding = when(min_value == max_value, 0.5).otherwise(0.0)
    ranges = values.groupBy(*by).agg(
        (min_value - padding).alias("lo"), (max_value + padding).alias("hi")
    )
    with_ranges = lookup(values, ranges.withColumn("bins", lit(bins)), by)

    lo = col("lo")
    hi = col("hi")
    n_bins = col("bins")
    bin_no = least(floor(try_divide(n_bins * (col("value") - lo), hi - lo)), n_bins - 1)

    def get_bin_edge(index: Column) -> Column:
        return lo + index * (hi - lo) / n_bins

    return (
        with_ranges.groupBy(
            *by, *series, "lo", "hi", "bins", bin_no.cast("int").alias("bin_no")
        )
        .count()
        .groupBy(*by, *series, "lo", "hi", "bins")
        .agg(map_from_entries(collect_list(struct("bin_no", "count"))).alias("counts"))
        .withColumn("bin_no", explode(sequence(lit(0), n_bins - 1)))
        .select(
            *by,
            *series,
            "bin_no",
            get_bin_edge(col("bin_no")).alias("lower_edge"),
            get_bin_edge(col("bin_no") + 1).alias("upper_edge"),
            coalesce(try_element_at("counts", "bin_no"), lit(0)).alias("n_values"),
        )
    )


def score_histograms(cases: DataFrame) -> DataFrame:
    """Build score histograms by error type, in one ``panel`` for all cases and one for failures."""
    panels = when(col("y_true") == 1, lit(list(PANEL_BINS))).otherwise(lit(["all"]))
    scores = cases.select(
        explode(panels).alias("panel"), "error_type", col("y_proba").alias("value")
    )
    bins = when(col("panel") == "all", PANEL_BINS["all"]).otherwise(
        PANEL_BINS["failures"]
    )
    counts = equal_width_histogram(scores, ["panel"], bins, ["error_type"])
    return counts.drop("upper_edge").withColumnRenamed("n_values", "n_cases")


def kernel_density(values: DataFrame, series: str, n_points: int = 200) -> DataFrame:
    """Compute a Gaussian KDE of ``value`` per series, using Scott's rule for the bandwidth.

    Intended for a small number of series. All series share a grid spanning the full value range.
    Series with zero variance are omitted.
    """
    global_window = Window.partitionBy()
    kernels = (
        values.groupBy(series)
        .agg(
            count("*").alias("n_rows"),
            stddev_samp("value").alias("std"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
        )
        .withColumns(
            {
                "lo": F.min("lowest").over(global_window),
                "hi": F.max("highest").over(global_window),
            }
        )
        .filter(col("lowest") < col("highest"))
        .withColumn("bandwidth", col("std") * col("n_rows") ** -0.2)
    )
    grid_value = col("lo") + col("point_no") * (col("hi") - col("lo")) / (n_points - 1)
    z = (grid_value - col("value")) / col("bandwidth")
    weight = col("count") / (col("n_rows") * col("bandwidth") * math.sqrt(2 * math.pi))
    return (
        lookup(values.groupBy(series, "value").count(), kernels, [series])
        .withColumn("point_no", explode(sequence(lit(0), lit(n_points - 1))))
        .groupBy(series, "point_no")
        .agg(
            F.max(grid_value).alias("grid_value"),
            F.max("bandwidth").alias("bandwidth"),
            F.sum(weight * exp(-z * z / 2)).alias("density"),
        )
    )

"""Rank-based measures of how well each feature separates false positives from false negatives.

Both measures use cumulative counts over each feature's distinct values, so heavily tied features
shrink before the first shuffle and no pairwise join of vehicles is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_first,
    expr,
    greatest,
    lead,
    least,
    lit,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from wearcast.functions.columns import place
from wearcast.functions.decisions import is_misclassified
from wearcast.functions.special import digamma, normal_upper_tail, radius_upper_bound
from wearcast.operators.ordering import with_bounded_windows, running_totals
from wearcast.operators.preparation import Imputer
from wearcast.operators.reshape import name_columns, numbered_values
from wearcast.session import materialize


def mann_whitney(cases: DataFrame, features: Sequence[str]) -> DataFrame:
    """Run a two-sided Mann-Whitney U test of FP against FN on each feature's non-missing values.

    ``p_value`` uses the normal approximation with tie and continuity corrections. Both ``p_value``
    and ``u_stat`` are null if either sample is empty.
    """
    counts = (
        numbered_values(cases.filter(is_misclassified()), features, ["error_type"])
        .dropna()
        .groupBy("column_no", "value")
        .agg(
            *(
                count_if(col("error_type") == kind).alias(kind.lower())
                for kind in ("FP", "FN")
            )
        )
    )
    fp, fn = col("fp"), col("fn")
    tie_count = (fp + fn).cast("double")
    stats = (
        running_totals(counts, ["column_no"], ["value"], {"fn": fn})
        .groupBy("column_no")
        .agg(
            F.sum(fp).alias("n_fp"),
            F.sum(fn).alias("n_fn"),
            F.sum(fp * (col("fn_so_far") - fn / 2)).alias("u_stat"),
            F.sum(tie_count**3 - tie_count).alias("ties"),
            count("*").alias("n_distinct"),
        )
    )
    all_features = cases.sparkSession.range(len(features), numPartitions=1).select(
        col("id").cast("int").alias("column_no")
    )

    n_pairs = col("n_fp").cast("double") * col("n_fn")
    n = (col("n_fp") + col("n_fn")).cast("double")
    variance = n_pairs / 12 * (n + 1 - try_divide("ties", n * (n - 1)))
    z = try_divide(F.abs(col("u_stat") - n_pairs / 2) - 0.5, sqrt(variance))
    p_value = least(when(col("n_distinct") > 1, 2 * normal_upper_tail(z)), lit(1.0))
    results = all_features.join(stats, "column_no", "left").select(
        "column_no",
        coalesce("n_fp", lit(0)).alias("n_fp"),
        coalesce("n_fn", lit(0)).alias("n_fn"),
        when(n_pairs > 0, col("u_stat")).alias("u_stat"),
        when(n_pairs > 0, p_value).alias("p_value"),
    )
    return name_columns(results, features)


def with_adjusted_p_values(results: DataFrame) -> DataFrame:
    """Adjust each feature's ``p_value`` for multiple comparisons.

    ``p_bonferroni`` is not capped at 1; ``p_fdr`` is the Benjamini-Hochberg value.
    """
    bonferroni = col("p_value") * count("p_value").over(Window.partitionBy())
    descending_window = Window.orderBy(desc_nulls_first("p_value"))
    return (
        results.withColumn("p_bonferroni", bonferroni)
        .withColumn(
            "p_fdr", col("p_bonferroni") / place(asc_nulls_last("p_value"), "feature")
        )
        .withColumn("p_fdr", F.min("p_fdr").over(descending_window))
    )


def mutual_information(
    cases: DataFrame, features: Sequence[str], n_neighbors: int = 3
) -> DataFrame:
    """Rank median-imputed features by their mutual information with the error type, FP or FN.

    Uses the nearest-neighbor estimator of Ross (2014), counting ties instead of breaking them with
    noise. The result is empty unless both error types have at least two cases.
    """
    errors = cases.filter(is_misclassified())
    class_sizes = dict(errors.groupBy("error_type").count().collect())
    if len(class_sizes) < 2 or min(class_sizes.values()) < 2:
        return cases.sparkSession.createDataFrame(
            [], "feature string, mi double, place int"
        )

    imputer = Imputer.fit(errors, features)
    is_fn = (col("error_type") == "FN").alias("missed")
    value_counts = (
        imputer.values(errors, "error_type")
        .groupBy("column_no", is_fn, "value")
        .count()
    )
    class_size = when(col("missed"), class_sizes["FN"]).otherwise(class_sizes["FP"])
    radii = _neighbour_radii(
        value_counts, n_neighbors, least(lit(n_neighbors), class_size - 1)
    )

    total = lit(sum(class_sizes.values()))
    term = digamma(col("same_type")) - digamma(class_size) - digamma(col("any_type"))
    estimate = greatest(digamma(total) + F.sum(col("count") * term) / total, lit(0.0))
    scores = (
        _count_neighbors_within(radii).groupBy("column_no").agg(estimate.alias("mi"))
    )
    rank = place(F.round("mi", 9).desc(), "feature")
    return name_columns(scores, imputer.features).withColumn("place", rank)


def _neighbour_radii(value_counts: DataFrame, reach: int, k: Column) -> DataFrame:
    """Add ``radius``, the distance to the ``k``-th nearest neighbor with the same error type."""
    by = ["column_no", "missed"]

    def collect_neighbors(window: WindowSpec) -> dict[str, Column]:
        def get_neighbor(offset: int) -> Column:
            dist = F.abs(lead("value", offset).over(window) - col("value"))
            return struct(
                dist.alias("gap"), lead("count", offset).over(window).alias("cases")
            )

        return {"nearby": array(*map(get_neighbor, range(-reach, reach + 1)))}

    # Accumulate counts by increasing distance until k. Start at -1 to exclude the case itself.
    radius = aggregate(
        sort_array(F.filter("nearby", lambda neighbor: neighbor.gap.isNotNull())),
        struct(lit(0.0).alias("gap"), lit(-1).cast("long").alias("cases")),
        lambda acc, neighbor: when(acc.cases >= k, acc).otherwise(
            struct(
                neighbor.gap.alias("gap"), (acc.cases + neighbor.cases).alias("cases")
            )
        ),
    ).gap
    numbered = running_totals(value_counts, by, ["value"], {"values": lit(1)})
    with_neighbors = with_bounded_windows(
        numbered, by, "values_so_far", reach, collect_neighbors
    )
    return with_neighbors.select(*value_counts.columns, radius.alias("radius"))


def _count_neighbors_within(radii: DataFrame) -> DataFrame:
    """Count the ``same_type`` and ``any_type`` neighbors within each ``radius``, excluding self.

    Uses a sweep line: interval endpoints are sorted together with the values, and an interval's
    count is the cumulative count at its end minus the cumulative count at its start.
    """
    value = col("value")
    radius = col("radius")
    edge = col("edge")
    bounds = {
        "start": -radius_upper_bound(-value, radius),
        "end": radius_upper_bound(value, radius),
    }
    event_expr = expr("stack(3, start, -1, value, 0, end, 1) AS (position, edge)")
    events = materialize(radii.withColumns(bounds)).select(
        "column_no", "missed", value, "count", event_expr
    )

    case_count = when(edge == 0, col("count")).otherwise(0)
    measures = {"all": case_count, "missed": case_count * col("missed").cast("int")}
    n_total, n_fn = (F.sum(edge * col(f"{name}_so_far")) for name in measures)
    return (
        running_totals(
            events, ["column_no"], ["position", "edge", "missed", "value"], measures
        )
        .groupBy("column_no", "missed", "value", "count")
        .agg(
            (when(col("missed"), n_fn).otherwise(n_total - n_fn) - 1).alias(
                "same_type"
            ),
            (n_total - 1).alias("any_type"),
        )
    )

"""Per-feature comparisons of vehicle cohorts, such as error types or clusters.

``cohort_moments`` scans the vehicles once. The comparisons use its result, which has one row per
cohort and feature.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    desc_nulls_last,
    explode,
    lit,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from wearcast.functions.columns import place, safe_divide
from wearcast.functions.decisions import ERROR_TYPES
from wearcast.operators.ordering import top_per_group
from wearcast.operators.reshape import name_columns, numbered_values
from wearcast.session import create_literal_frame


def cohort_moments(
    df: DataFrame, features: Sequence[str], cohort_col: str
) -> DataFrame:
    """Compute ``size``, ``n_known``, ``mean`` and sample ``variance`` per cohort and feature."""
    is_nonconstant = (F.min("value") < F.max("value")).cast("int")
    moments = (
        numbered_values(df, features, [cohort_col])
        .groupBy(col(cohort_col).alias("cohort"), "column_no")
        .agg(
            count("*").alias("size"),
            count("value").alias("n_known"),
            avg("value").alias("mean"),
            (var_samp("value") * is_nonconstant).alias("variance"),
        )
    )
    return name_columns(moments, features)


def _cohort_statistic(cohort: object, statistic: str) -> Column:
    return F.max(when(col("cohort") == cohort, col(statistic)))


def _cohens_d(cohort_a: object, cohort_b: object) -> Column:
    """Compute Cohen's d, pooling the two sample variances with equal weights."""
    pooled_std = sqrt(
        (
            _cohort_statistic(cohort_a, "variance")
            + _cohort_statistic(cohort_b, "variance")
        )
        / 2
    )
    return when(
        pooled_std.isNotNull(),
        safe_divide(
            _cohort_statistic(cohort_a, "mean") - _cohort_statistic(cohort_b, "mean"),
            pooled_std,
        ),
    )


def error_contrasts(moments: DataFrame) -> DataFrame:
    """Return each feature's mean by error type and the effect size of FP versus FN."""
    return moments.groupBy("feature").agg(
        *(
            _cohort_statistic(error_type, "mean").alias(f"mean_{error_type.lower()}")
            for error_type in ERROR_TYPES
        ),
        coalesce(_cohort_statistic("FP", "n_known"), lit(0)).alias("n_fp"),
        coalesce(_cohort_statistic("FN", "n_known"), lit(0)).alias("n_fn"),
        _cohens_d("FP", "FN").alias("cohens_d"),
    )


def archetypes(moments: DataFrame, headline_features: Sequence[str]) -> DataFrame:
    """Return each feature's mean by error type, flagging the ``headline`` features."""
    means_df = error_contrasts(moments).drop("n_fp", "n_fn", "cohens_d")
    return means_df.withColumn("headline", col("feature").isin(*headline_features))


def largest_means(moments: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` features with the largest mean in each cohort."""
    non_null_df = moments.filter(col("n_known") > 0)
    return top_per_group(non_null_df, ["cohort"], [desc("mean"), "feature"], top_n)


def cluster_profiles(moments: DataFrame) -> DataFrame:
    """Return each cluster's feature means, ranking features by the variance of those means."""
    feature_window = Window.partitionBy("feature")
    overall_mean = try_divide(
        F.sum(col("mean") * col("n_known")).over(feature_window),
        F.sum("n_known").over(feature_window),
    )
    rank_window = Window.orderBy(desc_nulls_last("variation"), "feature")
    return moments.withColumn(
        "variation", var_samp("mean").over(feature_window)
    ).select(
        col("cohort").alias("cluster"),
        "feature",
        col("size").alias("cluster_size"),
        "n_known",
        col("mean").alias("mean_value"),
        "variation",
        dense_rank().over(rank_window).alias("place"),
        overall_mean.alias("overall_mean"),
    )


def cluster_contrasts(
    moments: DataFrame, target_cluster: int, clusters: Iterable[int]
) -> DataFrame:
    """Compare ``target_cluster`` with each other cluster by mean difference and Cohen's d."""
    other_cluster = col("other_cluster")
    other_ids = lit(
        [cluster for cluster in clusters if cluster != target_cluster]
    ).cast("array<int>")

    def rank_by(metric: str) -> Column:
        return place(desc_nulls_last(metric), "feature", by=["other_cluster"])

    return (
        moments.withColumn("other_cluster", explode(other_ids))
        .filter(col("cohort").isin(lit(target_cluster), other_cluster))
        .groupBy("other_cluster", "feature")
        .agg(
            count("*").alias("clusters"),
            (
                _cohort_statistic(target_cluster, "mean")
                - _cohort_statistic(other_cluster, "mean")
            ).alias("mean_diff"),
            _cohens_d(target_cluster, other_cluster).alias("cohens_d"),
        )
        .filter(col("clusters") == 2)
        .drop("clusters")
        .withColumns(
            {"diff_place": rank_by("mean_diff"), "effect_place": rank_by("cohens_d")}
        )
    )


def outliers_by_error_type(cases: DataFrame) -> DataFrame:
    """Count outliers and inliers per error type, with zeros for types that have no cases."""
    counts_df = cases.groupBy("error_type").agg(
        count("*").alias("n_cases"),
        count_if(col("outlier") == -1).alias("n_outliers"),
        count_if(col("outlier") == 1).alias("n_normal"),
    )
    error_types_df = create_literal_frame(
        cases.sparkSession, zip(ERROR_TYPES), "error_type string"
    )
    return error_types_df.join(counts_df, "error_type", "left").fillna(0)

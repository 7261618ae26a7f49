"""Calibration metrics that compare predicted probabilities with observed failure rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, expr, lit, when

from wearcast.operators.ranking import score_table

# The open interval of scores treated as low-confidence predictions.
MID_SCORE_RANGE = (0.2, 0.8)


def with_bands(scored_df: DataFrame) -> DataFrame:
    """Assign every row to ``band`` ``all``, and duplicate mid-range rows into band ``mid``."""
    low, high = MID_SCORE_RANGE
    is_mid_range = (col("y_proba") > low) & (col("y_proba") < high)
    bands = when(is_mid_range, lit(["all", "mid"])).otherwise(lit(["all"]))
    return scored_df.withColumn("band", explode(bands))


def brier_scores(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``n_rows`` and the ``brier`` score (mean squared error) for each group."""
    error = col("y_proba") - col("y_true")
    return scored_df.groupBy(*group_cols).agg(
        count("*").alias("n_rows"), avg(error * error).alias("brier")
    )


def calibration_bins(
    scored_df: DataFrame, group_cols: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compute the mean score and failure rate per non-empty quantile bin. Ties share a bin.

    Bin edge ``j`` is the score at sorted index ``j * (n - 1) // n_bins``. It is below a score if
    and only if the number of lower-scoring rows exceeds that index, so running counts give the
    bins without a join.
    """
    row_count = col("pos") + col("neg")
    n_edges_below = expr(
        f"""
        size(filter(sequence(1, {n_bins}), cut ->
            cut * (n_positive + n_negative - 1) DIV {n_bins} < n_positive + n_negative - tp - fp))"""
    )
    return (
        score_table(scored_df, group_cols)
        .withColumn("bin_no", n_edges_below)
        .groupBy(*group_cols, "bin_no")
        .agg(
            F.sum(row_count).alias("n_rows"),
            (F.sum(row_count * col("threshold")) / F.sum(row_count)).alias(
                "mean_score"
            ),
            (F.sum("pos") / F.sum(row_count)).alias("positive_rate"),
        )
    )

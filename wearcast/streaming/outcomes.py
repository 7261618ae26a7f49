"""Streaming queries over scores with known outcomes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from wearcast.functions.decisions import (
    CANDIDATE_THRESHOLDS,
    DEFAULT_COSTS,
    PRODUCTION_THRESHOLD,
    Costs,
    is_evaluable,
)
from wearcast.operators.thresholds import reach_counts, sweep_counts
from wearcast.sources.outputs import Outputs
from wearcast.streaming import sinks


def track_costs(
    scores_df: DataFrame,
    group_cols: Sequence[str],
    outputs: Outputs,
    threshold: float = PRODUCTION_THRESHOLD,
    costs: Costs = DEFAULT_COSTS,
    interval: str | None = None,
) -> DataFrame:
    """Upsert the costs at the current and lowest-cost thresholds into ``threshold_costs``.

    The streaming state holds two counts per group and threshold.
    """
    thresholds = sorted({threshold, *CANDIDATE_THRESHOLDS})
    is_current = col("threshold") == threshold
    is_candidate = ~is_current | lit(threshold in CANDIDATE_THRESHOLDS)
    best_candidate = F.min(
        when(is_candidate, struct(costs.total().alias("cost"), "threshold"))
    )

    def summarize_costs(batch_df: DataFrame) -> DataFrame:
        return (
            sweep_counts(batch_df, group_cols, thresholds)
            .groupBy(*group_cols)
            .agg(
                F.max(expr("tn + fp + fn + tp")).alias("n_rows"),
                F.max(when(is_current, costs.total())).alias("current_cost"),
                best_candidate["threshold"].alias("best_threshold"),
                best_candidate["cost"].alias("best_cost"),
            )
        )

    counts_df = reach_counts(scores_df.filter(is_evaluable()), group_cols, thresholds)
    return sinks.upsert(
        counts_df,
        outputs,
        "threshold_costs",
        group_cols,
        summarize_costs,
        "complete",
        interval,
    )

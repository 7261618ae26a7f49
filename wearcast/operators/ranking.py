"""ROC and precision-recall metrics for how well scores rank failures above healthy vehicles.

Every operator takes a scored DataFrame, with a binary ``y_true`` and a non-missing ``y_proba``,
and the grouping columns ``by``. Tied scores are aggregated before any sorting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lead,
    least,
    lit,
    log,
    struct,
    try_divide,
    when,
)

from wearcast.operators.joins import lookup
from wearcast.operators.ordering import with_bounded_windows, running_totals
from wearcast.session import materialize

BINS_PER_LOG_ODDS = 512
MAX_LOG_ODDS = 40.0


def class_count_aggregates() -> list[Column]:
    """Return aggregates that count positives as ``pos`` and negatives as ``neg``."""
    label = col("y_true")
    return [count_if(label == 1).alias("pos"), count_if(label == 0).alias("neg")]


def _score_counts(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    return scored.groupBy(*by, col("y_proba").alias("threshold")).agg(
        *class_count_aggregates()
    )


def score_table(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per distinct score (``threshold``), ranked descending in ``point_no``.

    ``pos`` and ``neg`` count the rows with that score, ``tp`` and ``fp`` count the rows at or above
    it, and ``n_positive`` and ``n_negative`` are the group totals.
    """
    return _with_cumulative_counts(_score_counts(scored, by), by)


def _with_cumulative_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    measures = {"pos": col("pos"), "neg": col("neg"), "points": lit(1)}
    return running_totals(counts, by, [desc("threshold")], measures).withColumnsRenamed(
        {
            "pos_so_far": "tp",
            "neg_so_far": "fp",
            "points_so_far": "point_no",
            "pos_total": "n_positive",
            "neg_total": "n_negative",
            "points_total": "n_points",
        }
    )


def _with_origin(points: DataFrame) -> DataFrame:
    """Add point 0, where nothing is predicted positive, to each group of a score table."""
    flags = when(col("point_no") == 1, lit([True, False])).otherwise(lit([False]))
    is_origin = col("_origin")
    zeroed = {c: when(is_origin, 0).otherwise(col(c)) for c in ("point_no", "tp", "fp")}
    return (
        points.withColumn("_origin", explode(flags))
        .withColumns({**zeroed, "threshold": when(~is_origin, col("threshold"))})
        .drop("_origin")
    )


def roc_points(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact ROC curve. The points flagged as ``corner`` are enough to plot it."""

    def lead_counts(window: WindowSpec) -> dict[str, Column]:
        return {f"next_{name}": lead(name).over(window) for name in ("pos", "neg")}

    points = _with_origin(
        with_bounded_windows(score_table(scored, by), by, "point_no", 1, lead_counts)
    )
    is_endpoint = (col("point_no") <= 1) | (col("point_no") == col("n_points"))
    step_changes = (col("pos") != col("next_pos")) | (col("neg") != col("next_neg"))
    return points.select(
        *by,
        "point_no",
        "threshold",
        "tp",
        "fp",
        try_divide("tp", "n_positive").alias("tpr"),
        try_divide("fp", "n_negative").alias("fpr"),
        (is_endpoint | step_changes).alias("corner"),
    )


def precision_recall_points(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact precision-recall curve, with ``positive_rate`` as the chance baseline."""
    is_origin = col("point_no") == 0
    return _with_origin(score_table(scored, by)).select(
        *by,
        "point_no",
        "threshold",
        when(is_origin, 1.0).otherwise(expr("tp / (tp + fp)")).alias("precision"),
        when(is_origin, 0.0).otherwise(try_divide("tp", "n_positive")).alias("recall"),
        expr("n_positive / (n_positive + n_negative)").alias("positive_rate"),
    )


def _per_pair(value: Column) -> Column:
    return try_divide(F.sum(value), F.sum("pos").cast("double") * F.sum("neg"))


def _per_positive(value: Column) -> Column:
    return try_divide(F.sum(col("pos") * value), F.sum("pos"))


def _auc_aggregates(precision: Column) -> list[Column]:
    return [
        F.sum("pos").alias("n_positive"),
        F.sum("neg").alias("n_negative"),
        _per_pair(col("neg") * (col("tp") - col("pos") / 2)).alias("roc_auc"),
        _per_positive(precision).alias("average_precision"),
    ]


def ranking_metrics(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute class counts, exact ``roc_auc`` and exact ``average_precision`` per group.

    Average precision is a stepwise sum over positives, not a trapezoidal area. A metric is null if
    a class it requires is absent.
    """
    precision = col("tp") / (col("tp") + col("fp"))
    return score_table(scored, by).groupBy(*by).agg(*_auc_aggregates(precision))


def compare_ranking_metrics(
    scored: DataFrame, by: Sequence[str], baseline: str, candidate: str
) -> DataFrame:
    """Pivot the ranking metrics of two ``model_name`` values and add the candidate's gains."""
    both_models = scored.filter(col("model_name").isin(baseline, candidate))
    columns = []
    for metric, abbrev in (("roc_auc", "roc_auc"), ("average_precision", "ap")):
        old, new = (
            F.max(when(col("model_name") == name, col(metric)))
            for name in (baseline, candidate)
        )
        columns += [
            old.alias(f"{baseline}_{abbrev}"),
            new.alias(f"{candidate}_{abbrev}"),
        ]
        columns.append((new - old).alias(f"{abbrev}_gain"))
    return ranking_metrics(both_models, [*by, "model_name"]).groupBy(*by).agg(*columns)


def estimated_ranking_metrics(
    scored: DataFrame,
    by: Sequence[str],
    auc_tolerance: float = 0.002,
    ap_tolerance: float = 0.005,
) -> DataFrame:
    """Approximate ``ranking_metrics`` within absolute tolerances, usually in one scan with no sort.

    Scores are bucketed into a fixed number of narrow log-odds bins. The best-case and worst-case
    orderings within each bin bound the error; groups that exceed a tolerance are computed exactly.
    """
    score = col("y_proba")
    log_odds = coalesce(
        log(try_divide(score, 1 - score)), (2 * score - 1) * MAX_LOG_ODDS
    )
    clipped = greatest(least(log_odds, lit(MAX_LOG_ODDS)), lit(-MAX_LOG_ODDS))
    bins = scored.groupBy(*by, floor(clipped * BINS_PER_LOG_ODDS).alias("bin")).agg(
        *class_count_aggregates(),
        (F.min(score) < F.max(score)).cast("double").alias("mixed"),
    )

    window = Window.partitionBy(*by).orderBy(desc("bin"))
    pos, neg, tp, fp, mixed = map(col, ("pos", "neg", "tp", "fp", "mixed"))
    upper = try_divide(tp, tp + fp - mixed * neg)
    lower = try_divide(tp - mixed * (pos - 1), tp + fp - mixed * (pos - 1))
    exceeds_tolerance = (_per_pair(mixed * pos * neg / 2) > auc_tolerance) | (
        _per_positive((upper - lower) / 2) > ap_tolerance
    )
    estimates = materialize(
        bins.withColumns({"tp": F.sum(pos).over(window), "fp": F.sum(neg).over(window)})
        .groupBy(*by)
        .agg(
            *_auc_aggregates((upper + lower) / 2),
            exceeds_tolerance.eqNullSafe(True).alias("too_wide"),
        )
    )

    within_tolerance = estimates.filter("NOT too_wide").drop("too_wide")
    group_key = struct(lit(0).alias("_any"), *by).alias("_group")
    fallback_groups = estimates.filter("too_wide").select(group_key)
    if fallback_groups.isEmpty():
        return within_tolerance
    fallback_rows = lookup(scored.select("*", group_key), fallback_groups, ["_group"])
    return within_tolerance.unionByName(ranking_metrics(fallback_rows, by))

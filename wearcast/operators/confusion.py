"""Classification metrics at a single decision threshold.

Operators take a scored DataFrame with a binary ``y_true`` and a non-missing ``y_proba``, plus the
grouping columns ``by``, such as model and split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from wearcast.functions.columns import safe_divide
from wearcast.functions.decisions import (
    DEFAULT_COSTS,
    NEUTRAL_THRESHOLD,
    PRODUCTION_THRESHOLD,
    Costs,
    is_predicted_positive,
    error_type,
)
from wearcast.operators.ranking import ranking_metrics

# Added to the denominators of error rates, so that an empty class has a rate of 0.
RATE_EPSILON = 1e-9


def tag_errors(scored: DataFrame, threshold: float = PRODUCTION_THRESHOLD) -> DataFrame:
    """Add the predicted label ``y_pred`` and its ``error_type``."""
    return scored.withColumns(
        {
            "y_pred": is_predicted_positive(threshold).cast("int"),
            "error_type": error_type(threshold),
        }
    )


def confusion_counts(
    scored: DataFrame, by: Sequence[str], threshold: float
) -> DataFrame:
    """Compute the confusion matrix (``tn``, ``fp``, ``fn``, ``tp``) for each group."""
    actual_positive = col("y_true") == 1
    predicted_positive = is_predicted_positive(threshold)
    return scored.groupBy(*by).agg(
        count_if(~actual_positive & ~predicted_positive).alias("tn"),
        count_if(~actual_positive & predicted_positive).alias("fp"),
        count_if(actual_positive & ~predicted_positive).alias("fn"),
        count_if(actual_positive & predicted_positive).alias("tp"),
    )


def _class_scores(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": safe_divide(tp, tp + fp),
        "recall": safe_divide(tp, tp + fn),
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
    }


def with_scores(counts: DataFrame, costs: Costs = DEFAULT_COSTS) -> DataFrame:
    """Add ``cost``, ``precision``, ``recall`` and ``f1`` to confusion counts."""
    scores = _class_scores(col("tp"), col("fp"), col("fn"))
    return counts.withColumns({"cost": costs.total(), **scores})


def with_error_rates(counts: DataFrame) -> DataFrame:
    """Add the false positive rate ``fpr`` and false negative rate ``fnr`` to confusion counts."""
    tn, fp, fn, tp = map(col, ("tn", "fp", "fn", "tp"))
    return counts.withColumns(
        {"fpr": fp / (fp + tn + RATE_EPSILON), "fnr": fn / (fn + tp + RATE_EPSILON)}
    )


def evaluate_predictions(
    scored: DataFrame, by: Sequence[str], threshold: float, costs: Costs = DEFAULT_COSTS
) -> DataFrame:
    """Compute confusion counts, cost and scores at a threshold, plus ROC-AUC and average precision."""
    counts = confusion_counts(scored, by, threshold)
    threshold_metrics = with_scores(
        counts.select(*by, lit(threshold).alias("threshold"), "tn", "fp", "fn", "tp"),
        costs,
    )
    ranking = ranking_metrics(scored, by).drop("n_positive", "n_negative")
    metrics = threshold_metrics.unionByName(ranking, allowMissingColumns=True)
    return metrics.groupBy(*by).agg(
        *(F.max(name).alias(name) for name in metrics.columns[len(by) :])
    )


def class_report(
    scored: DataFrame, by: Sequence[str], threshold: float = NEUTRAL_THRESHOLD
) -> DataFrame:
    """Report accuracy and per-class, macro and weighted precision, recall, F1 and support."""
    tn, fp, fn, tp = map(col, ("tn", "fp", "fn", "tp"))
    neg_scores = _class_scores(tn, fn, fp)
    pos_scores = _class_scores(tp, fp, fn)
    negatives, positives = tn + fp, fn + tp
    total = negatives + positives

    def build_entry(
        name: str, weights: tuple[Column | int, Column | int], support: Column
    ) -> Column:
        means = (
            (
                (neg_scores[key] * weights[0] + pos_scores[key] * weights[1])
                / sum(weights)
            ).alias(key)
            for key in neg_scores
        )
        return struct(lit(name).alias("entry"), *means, support.alias("support"))

    entries = array(
        build_entry("0", (1, 0), negatives),
        build_entry("1", (0, 1), positives),
        build_entry("macro", (1, 1), total),
        build_entry("weighted", (negatives, positives), total),
    )
    accuracy = safe_divide(tn + tp, total).alias("accuracy")
    return confusion_counts(scored, by, threshold).select(
        *by, inline(entries), accuracy
    )

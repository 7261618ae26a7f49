"""Jobs that evaluate logged scores per model and split, and select the decision threshold."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from wearcast.functions.decisions import (
    CANDIDATE_THRESHOLDS,
    PRODUCTION_THRESHOLD,
    is_labelled,
)
from wearcast.layout import SPLIT, VEHICLE
from wearcast.operators import calibration, confusion, isotonic, ranking, thresholds
from wearcast.plans import inputs
from wearcast.session import run_concurrently, create_literal_frame, materialize
from wearcast.sources.outputs import Outputs
from wearcast.sources.tables import read_table

BY_MODEL_AND_SPLIT = ("model_name", SPLIT)
HELD_OUT = ("validation", "test")
COARSE_THRESHOLDS = tuple(step * (0.98 / 19) + 0.01 for step in range(20))


def split_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report confusion counts, cost and error rates at the production threshold."""
    scores = inputs.read_scores(spark, data_dir)
    counts = confusion.confusion_counts(
        scores, BY_MODEL_AND_SPLIT, PRODUCTION_THRESHOLD
    )
    return confusion.with_error_rates(confusion.with_scores(counts))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class and averaged precision, recall and F1, plus accuracy, at threshold 0.5."""
    return confusion.class_report(
        inputs.read_scores(spark, data_dir), BY_MODEL_AND_SPLIT
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve and flag the points needed to plot it."""
    return ranking.roc_points(inputs.read_scores(spark, data_dir), BY_MODEL_AND_SPLIT)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact precision-recall curve and its chance level (the positive rate)."""
    return ranking.precision_recall_points(
        inputs.read_scores(spark, data_dir), BY_MODEL_AND_SPLIT
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the baseline and tuned models on exact ROC-AUC and average precision."""
    return ranking.compare_ranking_metrics(
        inputs.read_scores(spark, data_dir), [SPLIT], "baseline", "tuned"
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC-AUC within 0.002 and average precision within 0.005, without sorting."""
    return ranking.estimated_ranking_metrics(
        inputs.read_scores(spark, data_dir), BY_MODEL_AND_SPLIT
    )


def precision_recall_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at 20 evenly spaced thresholds."""
    sweep = thresholds.sweep(
        inputs.read_scores(spark, data_dir), BY_MODEL_AND_SPLIT, COARSE_THRESHOLDS
    )
    return sweep.selectExpr(
        *BY_MODEL_AND_SPLIT,
        "step_no",
        "threshold",
        "tp + fp AS n_flagged",
        "precision",
        "recall",
    )


def cost_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank 99 candidate thresholds by ascending misclassification cost."""
    return thresholds.sweep(inputs.read_scores(spark, data_dir), BY_MODEL_AND_SPLIT)


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed failure rates, for all scores and for mid-range scores."""
    banded = calibration.with_bands(inputs.read_scores(spark, data_dir))
    return calibration.calibration_bins(banded, [*BY_MODEL_AND_SPLIT, "band"])


def brier_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Brier score, for all scores and for mid-range scores."""
    banded = calibration.with_bands(inputs.read_scores(spark, data_dir))
    return calibration.brier_scores(banded, [*BY_MODEL_AND_SPLIT, "band"])


def recalibrate_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Calibrate each model's scores with isotonic regression fitted on the validation split.

    Writes ``calibration_maps`` (apply to new scores with ``isotonic.apply_calibration_maps``),
    ``calibrated_scores``, and ``brier_scores`` before and after calibration.
    """
    score_log = read_table(spark, data_dir, "score_log").filter(
        col("y_proba").between(0.0, 1.0)
    )
    scores = score_log.select(*BY_MODEL_AND_SPLIT, VEHICLE, "y_true", "y_proba")
    validation = inputs.filter_splits(scores, "validation").filter(is_labelled())
    group_keys = ["model_name"]
    outputs = Outputs(spark, output_dir)
    with outputs.as_one_set():
        maps = outputs.table(
            "calibration_maps", isotonic.fit_calibration_maps(validation, group_keys)
        )
        calibrated = outputs.table(
            "calibrated_scores",
            isotonic.apply_calibration_maps(scores, maps, group_keys),
        )
        brier_aggs = (
            avg((col(score_col) - col("y_true")) ** 2).alias(name)
            for name, score_col in (
                ("brier_before", "y_proba"),
                ("brier_after", "calibrated_proba"),
            )
        )
        grouped = calibrated.filter(is_labelled()).groupBy(*BY_MODEL_AND_SPLIT)
        outputs.report(
            "brier_scores", grouped.agg(count("*").alias("n_rows"), *brier_aggs)
        )
    return calibrated


def choose_cost_threshold(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    fn_cost: int | None = None,
    fp_cost: int | None = None,
) -> DataFrame:
    """Select the minimum-cost threshold on validation, then evaluate it on validation and test.

    Writes ``validation_sweep``, its ten lowest-cost rows as ``cheapest``, and a copy of the
    ``model`` whose ``threshold.json`` supplies the new threshold and costs to the scoring jobs.
    Costs default to the model's. If there are no labelled validation rows, all thresholds tie and
    the lowest is selected.
    """
    model = inputs.load_stored_model(spark, data_dir, model_dir)
    model = replace(model, costs=model.costs.overridden(fn_cost, fp_cost))
    held_out = inputs.filter_splits(
        inputs.read_fleet_features(spark, data_dir), *HELD_OUT
    )
    scored = materialize(
        model.ensemble.score(held_out.filter(is_labelled())).select(
            SPLIT, "y_true", "y_proba"
        )
    )
    outputs = Outputs(spark, output_dir)
    validation = inputs.filter_splits(scored, "validation")
    sweep = outputs.table(
        "validation_sweep", thresholds.sweep(validation, [], costs=model.costs)
    )
    model = replace(
        model, threshold=thresholds.cheapest_threshold(sweep, CANDIDATE_THRESHOLDS[0])
    )
    tasks = [
        lambda: confusion.evaluate_predictions(
            scored, [SPLIT], model.threshold, model.costs
        ),
        lambda: outputs.report("cheapest", sweep.orderBy("place").limit(10)),
        lambda: model.save(spark, outputs.path("model")),
    ]
    metrics = run_concurrently(spark, tasks)[0].drop("threshold")
    split_thresholds = create_literal_frame(
        spark,
        [(split, model.threshold) for split in HELD_OUT],
        "split string, threshold double",
    )
    zero_fill_cols = ["tn", "fp", "fn", "tp", "cost", "precision", "recall", "f1"]
    return split_thresholds.join(metrics, SPLIT, "left").fillna(0, zero_fill_cols)

"""Jobs that explain a stored model's predictions on the test split."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wearcast.functions.decisions import is_misclassified
from wearcast.layout import STUDY_LENGTH, VEHICLE
from wearcast.models import dependence, shapley
from wearcast.models.kmeans import CLUSTERS, kmeans_clusters
from wearcast.models.shapley import ShapleyExplainer
from wearcast.operators.preparation import imputed_points
from wearcast.operators.sampling import first_per_group, sample_per_group
from wearcast.plans import inputs
from wearcast.session import run_concurrently, materialize
from wearcast.sources.outputs import Outputs

log = logging.getLogger(__name__)

# Default features and feature pairs for the ICE and partial dependence plots.
KEY_FEATURES = ("s158_9_max", "s397_0_mean", "s427_0_slope", "s666_0_last")
KEY_PAIRS = ((STUDY_LENGTH, "s291_centroid_std"), ("s835_0_slope", "s397_0_mean"))

SAMPLES_PER_CLUSTER = 3


def _load_explainer_and_errors(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> tuple[ShapleyExplainer, DataFrame]:
    model, test_df = inputs.load_model_and_test_rows(spark, data_dir, model_dir)
    explainer, misclassified = run_concurrently(
        spark,
        [
            lambda: ShapleyExplainer.fit(model.ensemble, test_df),
            lambda: materialize(
                inputs.score_labelled_rows(test_df, model).filter(is_misclassified())
            ),
        ],
    )
    return explainer, misclassified


def shapley_values(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute Shapley values for the predicted probability of each misclassified test vehicle."""
    explainer, misclassified = _load_explainer_and_errors(spark, data_dir, model_dir)
    present_types = {
        row.error_type
        for row in misclassified.select("error_type").distinct().collect()
    }
    for error_type in sorted({"FP", "FN"} - present_types):
        log.warning("There is no %s vehicle to explain", error_type)
    return explainer.explain(misclassified, "error_type", "y_proba").select(
        VEHICLE, "feature", "error_type", "y_proba", "base_value", "contribution"
    )


def shapley_local_top(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the top 20 Shapley contributions for one false positive and one false negative."""
    explainer, misclassified = _load_explainer_and_errors(spark, data_dir, model_dir)
    contributions = explainer.explain(
        first_per_group(misclassified, ["error_type"]), "error_type", "y_proba"
    )
    return shapley.largest_contributions(contributions).select(
        "error_type",
        "place",
        VEHICLE,
        "y_proba",
        "feature",
        "contribution",
        "base_value",
        "remainder",
    )


def shapley_cohort_importance(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Rank features by Shapley importance for false positives and for false negatives."""
    explainer, misclassified = _load_explainer_and_errors(spark, data_dir, model_dir)
    return shapley.cohort_importance(
        explainer.explain(misclassified, "error_type"), "error_type"
    )


def fp_cluster_explanations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    n_clusters: int = CLUSTERS,
) -> DataFrame:
    """Cluster the false positives and explain three vehicles per cluster. Writes ``clusters``."""
    explainer, misclassified = _load_explainer_and_errors(spark, data_dir, model_dir)
    false_positives = misclassified.filter("error_type = 'FP'")
    clusters = Outputs(spark, output_dir).table(
        "clusters",
        kmeans_clusters(
            imputed_points(false_positives, explainer.model.features), n_clusters
        ),
    )
    sampled = false_positives.join(
        sample_per_group(clusters, ["cluster"], SAMPLES_PER_CLUSTER), VEHICLE
    )
    contributions = explainer.explain(sampled, "cluster", "draw_no", "y_proba")
    return shapley.largest_contributions(contributions).select(
        "cluster", "draw_no", "place", VEHICLE, "y_proba", "feature", "contribution"
    )


def ice_curves(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    varied: Sequence[str] = KEY_FEATURES,
) -> DataFrame:
    """Compute individual conditional expectation (ICE) curves per test vehicle and feature."""
    model, test_df = inputs.load_model_and_test_rows(spark, data_dir, model_dir)
    curves = dependence.individual_curves(model.ensemble, test_df, varied)
    return curves.select(VEHICLE, "feature", "point_no", "grid_value", "probability")


def partial_dependence(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    varied: Sequence[str] = KEY_FEATURES,
) -> DataFrame:
    """Compute one-way partial dependence of the predicted probability on each given feature."""
    model, test_df = inputs.load_model_and_test_rows(spark, data_dir, model_dir)
    return dependence.partial_dependence_curves(model.ensemble, test_df, varied)


def partial_dependence_2d(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    pairs: Sequence[tuple[str, str]] = KEY_PAIRS,
) -> DataFrame:
    """Compute two-way partial dependence of the predicted probability on each feature pair."""
    model, test_df = inputs.load_model_and_test_rows(spark, data_dir, model_dir)
    return dependence.partial_dependence_surfaces(model.ensemble, test_df, pairs)

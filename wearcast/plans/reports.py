"""The two end-to-end error analysis reports for a stored model's test predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wearcast.functions.decisions import is_misclassified
from wearcast.layout import VEHICLE
from wearcast.models import density, dependence, isolation, kmeans, selection, shapley
from wearcast.models.pca import principal_components
from wearcast.models.shapley import ShapleyExplainer
from wearcast.operators import calibration, cohorts, sampling, separation
from wearcast.operators.confusion import confusion_counts
from wearcast.operators.distributions import score_histograms
from wearcast.operators.preparation import imputed_points, standardized
from wearcast.operators.reshape import feature_groups
from wearcast.plans import inputs
from wearcast.plans.errors import ARCHETYPE_FEATURES
from wearcast.plans.explanation import KEY_FEATURES
from wearcast.plans.sampling import ERROR_SAMPLES
from wearcast.plans.structure import FOCUS_CLUSTER
from wearcast.session import run_concurrently, materialize
from wearcast.sources.outputs import Outputs

TOP_FEATURES = 20


def analyse_errors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    n_clusters: int = kmeans.CLUSTERS,
    focus: int = FOCUS_CLUSTER,
) -> DataFrame:
    """Tag each labelled test vehicle with its error type, PCA scores, clusters and outlier flag.

    Writes the result as ``vehicles``, along with the supporting error analysis tables:
    ``confusion``, ``score_histograms``, ``error_contrasts``, ``cluster_profiles``,
    ``cluster_contrasts``, ``outlier_counts``, ``contributions`` and ``samples``.
    """
    model, test_df = inputs.load_model_and_test_rows(spark, data_dir, model_dir)
    features = model.ensemble.features
    outputs = Outputs(spark, output_dir)
    scored_df = materialize(inputs.score_labelled_rows(test_df, model))
    errors_df = scored_df.filter(is_misclassified())
    false_positives_df = scored_df.filter("error_type = 'FP'")
    points, fp_points, explainer = run_concurrently(
        spark,
        [
            lambda: imputed_points(scored_df, features),
            lambda: imputed_points(false_positives_df, features),
            lambda: ShapleyExplainer.fit(model.ensemble, test_df),
        ],
    )
    annotation_dfs = run_concurrently(
        spark,
        [
            lambda: principal_components(standardized(points)).select(
                VEHICLE, "pc1", "pc2"
            ),
            lambda: _select_cluster_as(
                kmeans.kmeans_clusters(fp_points, n_clusters), "fp_cluster"
            ),
            lambda: _select_cluster_as(
                density.density_clusters(standardized(fp_points)), "density_cluster"
            ),
            lambda: isolation.mark_outliers(points).select(VEHICLE, "outlier"),
        ],
    )
    annotated_df = scored_df.select(
        VEHICLE, "y_true", "y_proba", "y_pred", "error_type"
    )
    for annotation_df in annotation_dfs:
        annotated_df = annotated_df.join(annotation_df, VEHICLE, "left")

    with outputs.as_one_set():
        vehicles_df = outputs.table("vehicles", annotated_df)
        clustered_df = false_positives_df.join(
            vehicles_df.select(VEHICLE, "fp_cluster"), VEHICLE
        )
        cluster_moments = cohorts.cohort_moments(clustered_df, features, "fp_cluster")
        error_type_moments = cohorts.cohort_moments(scored_df, features, "error_type")
        examples_df = sampling.first_per_group(errors_df, ["error_type"])
        outputs.tables(
            confusion=lambda: confusion_counts(scored_df, [], model.threshold),
            score_histograms=lambda: score_histograms(scored_df),
            error_contrasts=lambda: cohorts.error_contrasts(error_type_moments),
            cluster_profiles=lambda: cohorts.cluster_profiles(cluster_moments),
            cluster_contrasts=lambda: cohorts.cluster_contrasts(
                cluster_moments, focus, range(n_clusters)
            ),
            outlier_counts=lambda: cohorts.outliers_by_error_type(vehicles_df),
            contributions=lambda: explainer.explain(
                examples_df, "error_type", "y_proba"
            ),
            samples=lambda: sampling.sample_per_group(
                errors_df, ["error_type"], ERROR_SAMPLES
            ),
        )
    return vehicles_df


def _select_cluster_as(clusters: DataFrame, alias: str) -> DataFrame:
    return clusters.select(VEHICLE, col("cluster").alias(alias))


def analyse_errors_extended(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    varied: Sequence[str] = KEY_FEATURES,
) -> DataFrame:
    """Rank and test the 20 features that best separate false negatives from false positives.

    Writes the result as ``separating_features``, along with ``top_contributions``, ``dependence``,
    ``ablation``, ``calibration``, ``brier`` and ``archetypes``.
    """
    model, test_df = inputs.load_model_and_test_rows(spark, data_dir, model_dir)
    features = model.ensemble.features
    outputs = Outputs(spark, output_dir)
    scored_df = materialize(inputs.score_labelled_rows(test_df, model))
    errors_df = scored_df.filter(is_misclassified())
    banded_df = calibration.with_bands(scored_df)
    error_type_moments = cohorts.cohort_moments(scored_df, features, "error_type")
    ablation_groups = feature_groups(features, "slope")

    def compute_top_contributions() -> DataFrame:
        contributions_df = ShapleyExplainer.fit(model.ensemble, test_df).explain(
            errors_df, "error_type"
        )
        importance_df = shapley.cohort_importance(contributions_df, "error_type")
        return importance_df.filter(col("place") <= TOP_FEATURES)

    with outputs.as_one_set():
        written_tables = outputs.tables(
            separating_features=lambda: _rank_discriminative_features(
                errors_df, features
            ),
            top_contributions=compute_top_contributions,
            dependence=lambda: dependence.partial_dependence_curves(
                model.ensemble, test_df, varied
            ),
            ablation=lambda: selection.ablate(
                scored_df, ablation_groups, threshold=model.threshold
            ),
            calibration=lambda: calibration.calibration_bins(banded_df, ["band"]),
            brier=lambda: calibration.brier_scores(banded_df, ["band"]),
            archetypes=lambda: cohorts.archetypes(
                error_type_moments, ARCHETYPE_FEATURES
            ),
        )
    return written_tables["separating_features"]


def _rank_discriminative_features(
    errors: DataFrame, features: Sequence[str]
) -> DataFrame:
    ranking_df = separation.mutual_information(errors, features)
    top_features_df = materialize(ranking_df.filter(col("place") <= TOP_FEATURES))
    top_feature_names = [row.feature for row in top_features_df.collect()]
    mann_whitney_df = separation.mann_whitney(errors, top_feature_names)
    return (
        top_features_df.select("feature", "place", "mi")
        .join(mann_whitney_df, "feature")
        .withColumn("p_adjusted", col("p_value") * len(top_feature_names))
    )

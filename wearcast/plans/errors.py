"""Jobs that compare false positives (FP), false negatives (FN) and correct predictions."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, desc_nulls_last

from wearcast.functions.columns import place
from wearcast.functions.decisions import is_labelled, is_misclassified
from wearcast.layout import (
    FLEET_LAYOUT,
    LABEL,
    SPEC_COLUMNS,
    SPLIT,
    STUDY_LENGTH,
    TIME,
    VEHICLE,
)
from wearcast.operators import cohorts, segments, separation
from wearcast.operators.distributions import kernel_density, score_histograms
from wearcast.operators.joins import lookup
from wearcast.operators.matrix import SPLIT_KEYS
from wearcast.operators.preparation import standardized_values
from wearcast.operators.profile import missing_profile
from wearcast.operators.traces import histogram_traces
from wearcast.plans import inputs
from wearcast.session import materialize
from wearcast.sources.outputs import Outputs
from wearcast.validation import require_unique

# Headline features of the archetype table, and the histogram families included in traces.
ARCHETYPE_FEATURES = (
    "s158_9_max",
    "s397_0_max",
    "s427_0_slope",
    "s666_0_last",
    STUDY_LENGTH,
)
TRACED_FAMILIES = ("s158", "s397", "s459")

MAX_MISSING_SHARE = 0.5


def _error_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_moments(*inputs.cases(spark, data_dir), "error_type")


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute score histograms per error type, for all cases and for failures only."""
    cases, _ = inputs.cases(spark, data_dir)
    return score_histograms(cases)


def score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of the scores for each error type."""
    cases, _ = inputs.cases(spark, data_dir)
    scores = cases.select("error_type", col("y_proba").alias("value"))
    return kernel_density(scores, "error_type").withColumnRenamed("grid_value", "score")


def error_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each feature per error type."""
    return cohorts.archetypes(_error_moments(spark, data_dir), ARCHETYPE_FEATURES)


def cohort_top_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 features by mean for false positives and for false negatives."""
    cases, features = inputs.cases(spark, data_dir)
    moments = cohorts.cohort_moments(
        cases.filter(is_misclassified()), features, "error_type"
    )
    return cohorts.largest_means(moments).selectExpr(
        "cohort AS error_type", "place", "feature", "n_known", "mean AS mean_value"
    )


def error_effect_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by signed Cohen's d (false positives minus false negatives)."""
    rank_col = place(desc_nulls_last("cohens_d"), "feature").alias("place")
    contrasts = cohorts.error_contrasts(_error_moments(spark, data_dir))
    return contrasts.select("feature", "n_fp", "n_fn", "cohens_d", rank_col)


def mann_whitney_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Mann-Whitney U test per feature, comparing false positives with false negatives."""
    return separation.with_adjusted_p_values(
        separation.mann_whitney(*inputs.cases(spark, data_dir))
    )


def mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by mutual information with the error type (FN vs. FP)."""
    return separation.mutual_information(*inputs.cases(spark, data_dir))


def sparse_feature_screen(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank features by missing rate among misclassified cases.

    Writes those cases to ``screened_cases``, keeping features with a missing rate below 50% and
    adding a ``target`` column that is 1 for false negatives.
    """
    cases, features = inputs.cases(spark, data_dir)
    misclassified = cases.filter(is_misclassified())
    missing_stats = materialize(
        missing_profile(misclassified, features)
        .withColumnRenamed("n_rows", "n_cases")
        .withColumn("kept", col("missing_share") < MAX_MISSING_SHARE)
        .withColumn("place", place(desc("n_missing"), "feature"))
    )
    selected = {row.feature for row in missing_stats.filter("kept").collect()}
    target = (col("error_type") == "FN").cast("int").alias("target")
    screened = misclassified.select(
        VEHICLE, *(name for name in features if name in selected), target
    )
    Outputs(spark, output_dir).table("screened_cases", screened)
    return missing_stats


def impute_and_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the cases' missing values with exact medians, then standardize all features."""
    return standardized_values(*inputs.cases(spark, data_dir))


def error_vehicle_traces(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the sensor time series of misclassified vehicles.

    The lowest vehicle ID per split and error type is flagged as ``representative``. Writes
    ``traces``, sorted by vehicle and time.
    """
    model = inputs.load_stored_model(spark, data_dir, model_dir)
    readouts = inputs.readouts(spark, data_dir)
    matrix = model.recipe.matrix(
        readouts, inputs.labels(spark, data_dir), inputs.specs(spark, data_dir)
    )
    scored = inputs.score_labelled_rows(
        matrix.withColumnRenamed(LABEL, "y_true"), model
    )
    misclassified = materialize(
        scored.filter(is_misclassified()).select(*SPLIT_KEYS, "error_type")
    )

    cohort_keys = [SPLIT, "error_type"]
    min_vehicle_ids = misclassified.groupBy(*cohort_keys).agg(
        F.min(VEHICLE).alias("first")
    )
    error_vehicles = lookup(misclassified, min_vehicle_ids, cohort_keys).select(
        *misclassified.columns, (col(VEHICLE) == col("first")).alias("representative")
    )
    families = {family: FLEET_LAYOUT.families[family] for family in TRACED_FAMILIES}
    traces = histogram_traces(readouts, error_vehicles, SPLIT_KEYS, families)
    return Outputs(spark, output_dir).table("traces", traces.orderBy(*SPLIT_KEYS, TIME))


def segment_error_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    threshold: float | None = None,
    fn_cost: int | None = None,
    fp_cost: int | None = None,
) -> DataFrame:
    """Report model errors segmented by specification, study length quartile and label.

    Vehicles are scored from their readouts. The threshold and costs default to the model's.
    Writes ``segments`` and ``left_out``, the per-split count of vehicles excluded as unlabelled.
    """
    model = inputs.load_stored_model(spark, data_dir, model_dir)
    join_keys = list(SPLIT_KEYS)
    features = tuple(dict.fromkeys([*model.ensemble.features, STUDY_LENGTH]))
    recipe = replace(model.recipe, features=features)
    specs = recipe.unique_specs(inputs.specs(spark, data_dir))
    labels = require_unique(
        inputs.read_graded_labels(spark, data_dir), join_keys, "the labels"
    )
    matrix = recipe.complete(
        recipe.numeric_features(inputs.readouts(spark, data_dir)), specs
    )
    scored = materialize(
        model.ensemble.score(matrix)
        .select(*join_keys, STUDY_LENGTH, "y_proba")
        .join(labels, join_keys, "left")
        .join(specs.select(*join_keys, *SPEC_COLUMNS), join_keys, "left")
    )
    report = segments.segment_errors(
        segments.with_quartile(
            scored.filter(is_labelled()), [SPLIT], STUDY_LENGTH, "study_length"
        ),
        [SPLIT],
        [*SPEC_COLUMNS, "label", "study_length"],
        model.threshold if threshold is None else threshold,
        model.costs.overridden(fn_cost, fp_cost),
    )
    unlabelled_counts = scored.groupBy(SPLIT).agg(
        count("*").alias("n_scored"),
        (count("*") - count_if(is_labelled())).alias("n_unlabelled"),
    )
    outputs = Outputs(spark, output_dir)
    with outputs.as_one_set():
        outputs.report("left_out", unlabelled_counts)
        return outputs.table("segments", report)

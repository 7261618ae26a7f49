"""Jobs that create reproducible folds, holdout sets and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from wearcast.functions.decisions import is_labelled, is_misclassified
from wearcast.layout import LABEL, VEHICLE
from wearcast.models.shapley import BACKGROUND_ROWS
from wearcast.operators import sampling
from wearcast.plans import inputs
from wearcast.sources.outputs import Outputs

ERROR_SAMPLES = 5


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled training vehicles to three stratified folds in vehicle ID order."""
    train_df = inputs.filter_splits(
        inputs.read_fleet_features(spark, data_dir), "train"
    ).filter(is_labelled())
    return sampling.with_folds(
        train_df.select(VEHICLE, col("y_true").alias(LABEL)), LABEL
    )


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the review cases 70/30 with exact stratification by class."""
    cases_df, _ = inputs.cases(spark, data_dir)
    return sampling.with_holdout(cases_df.select(VEHICLE, "y_true"), "y_true")


def background_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sample test vehicles as the baseline for Shapley values. Writes the ``background`` table."""
    test_df = inputs.filter_splits(
        inputs.read_fleet_features(spark, data_dir), "test"
    ).withColumnRenamed("y_true", LABEL)
    sample_df = Outputs(spark, output_dir).table(
        "background", sampling.sample(test_df, BACKGROUND_ROWS)
    )
    return sample_df.select("draw_no", VEHICLE, "population")


def error_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample false positives and false negatives, and pick one representative per error type."""
    cases_df, _ = inputs.cases(spark, data_dir)
    errors_df = cases_df.filter(is_misclassified())
    cohorts_df = errors_df.groupBy("error_type").agg(
        count("*").alias("cohort_size"), F.min(VEHICLE).alias("representative_id")
    )
    sample_df = sampling.sample_per_group(errors_df, ["error_type"], ERROR_SAMPLES)
    return sample_df.select("error_type", "draw_no", VEHICLE, "y_proba").join(
        cohorts_df, "error_type"
    )

"""Input table readers and views shared by multiple jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wearcast.functions.decisions import is_evaluable, is_labelled
from wearcast.layout import LABEL, SPLIT, TIME, VEHICLE
from wearcast.models.bundle import ModelBundle
from wearcast.operators.confusion import tag_errors
from wearcast.operators.labels import binary_labels, split_labels
from wearcast.operators.matrix import FeatureRecipe
from wearcast.operators.reshape import feature_columns
from wearcast.session import run_concurrently
from wearcast.sources.tables import is_lake, read_table


def filter_splits(df: DataFrame, *splits: str) -> DataFrame:
    """Filter rows to the given splits."""
    return df.filter(col(SPLIT).isin(*splits))


def readouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sensor readouts."""
    return read_table(spark, data_dir, "readouts", SPLIT, VEHICLE, TIME)


def _read_vehicle_table(
    spark: SparkSession, data_dir: str, table_name: str, *keys: str
) -> DataFrame:
    """Read a per-vehicle table, deduplicating lake tables because uploads can repeat lines.

    Only exact duplicates are dropped. Conflicting rows remain and fail jobs that need a unique key.
    """
    df = read_table(spark, data_dir, table_name, *keys)
    return df.distinct() if is_lake(spark, data_dir) else df


def specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the vehicle specifications."""
    return _read_vehicle_table(spark, data_dir, "vehicle_specs", SPLIT, VEHICLE)


def read_train_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the declared study length and outcome of each training vehicle."""
    return _read_vehicle_table(spark, data_dir, "train_tte", VEHICLE)


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the binary labels for all splits."""
    eval_labels_df = _read_vehicle_table(spark, data_dir, "eval_labels", SPLIT, VEHICLE)
    return split_labels(read_train_outcomes(spark, data_dir), eval_labels_df)


def read_graded_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each vehicle's original ``label`` along with its binary form, ``y_true``."""
    train_labels_df = read_train_outcomes(spark, data_dir).select(
        lit("train"), VEHICLE, LABEL, LABEL
    )
    eval_labels_df = _read_vehicle_table(
        spark, data_dir, "eval_labels", SPLIT, VEHICLE, "class_label"
    )
    binarized_df = binary_labels(
        eval_labels_df.filter(col(SPLIT) != "train"), [SPLIT, VEHICLE, "class_label"]
    )
    return binarized_df.union(train_labels_df).toDF(SPLIT, VEHICLE, "label", "y_true")


def build_feature_matrix(
    spark: SparkSession, data_dir: str
) -> tuple[FeatureRecipe, DataFrame]:
    """Fit the recipe on train and return it with the labelled feature matrix for all splits."""
    readouts_df = readouts(spark, data_dir)
    specs_df = specs(spark, data_dir)
    recipe = FeatureRecipe.fit(
        filter_splits(readouts_df, "train"), filter_splits(specs_df, "train")
    )
    return recipe, recipe.matrix(readouts_df, labels(spark, data_dir), specs_df)


def read_fleet_features(
    spark: SparkSession, data_dir: str, features: Sequence[str] = ()
) -> DataFrame:
    """Read the precomputed features, renaming the label column to ``y_true``."""
    features_df = read_table(
        spark, data_dir, "fleet_features", VEHICLE, SPLIT, *features
    )
    return features_df.withColumnRenamed(LABEL, "y_true")


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the logged scores that have a valid label and probability."""
    return read_table(spark, data_dir, "score_log").filter(is_evaluable())


def cases(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Return the error analysis cases, tagged by error type, and their feature column names."""
    cases_df = read_table(spark, data_dir, "review_cases", VEHICLE, "y_true", "y_proba")
    return tag_errors(cases_df), feature_columns(cases_df)


def load_stored_model(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> ModelBundle:
    """Load the model from ``model_dir``, defaulting to ``data_dir``."""
    return ModelBundle.load(spark, model_dir or data_dir)


def load_model_and_test_rows(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> tuple[ModelBundle, DataFrame]:
    """Load the stored model and all feature rows in the test split."""
    model, features_df = run_concurrently(
        spark,
        [
            lambda: load_stored_model(spark, data_dir, model_dir),
            lambda: read_fleet_features(spark, data_dir),
        ],
    )
    return model, filter_splits(features_df, "test")


def score_labelled_rows(df: DataFrame, model: ModelBundle) -> DataFrame:
    """Return the labelled rows with the model's score, prediction and error type."""
    return tag_errors(model.ensemble.score(df.filter(is_labelled())), model.threshold)

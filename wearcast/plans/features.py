"""Jobs that build vehicle features from readouts and specifications."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from wearcast.functions.columns import known, null_count
from wearcast.layout import (
    DECLARED_LENGTH,
    LABEL,
    SPLIT,
    STUDY_LENGTH,
    TIME,
    VEHICLE,
    SensorLayout,
)
from wearcast.operators import encoding, features, profile
from wearcast.operators.matrix import SPLIT_KEYS, FeatureRecipe
from wearcast.operators.quantiles import keyed_quantiles
from wearcast.operators.reshape import name_columns
from wearcast.plans import inputs
from wearcast.session import run_concurrently, materialize
from wearcast.sources.bin_store import BinStore
from wearcast.sources.outputs import Outputs
from wearcast.sources.tables import deliveries

log = logging.getLogger(__name__)

SENSOR_QUANTILES = {"q10": 0.1, "q25": 0.25, "q50": 0.5, "q75": 0.75, "q90": 0.9}


def _load_readouts_with_layout(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, SensorLayout]:
    readouts = inputs.readouts(spark, data_dir)
    return readouts, SensorLayout.infer(readouts.columns)


def build_split_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the labelled feature matrix for all splits, using the recipe fitted on train.

    Writes the matrix to ``fleet_features.parquet``, partitioned by split, and its ``recipe.json``.
    """
    recipe, matrix = inputs.build_feature_matrix(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    with outputs.as_one_set():
        outputs.json(
            "recipe.json", {"features": recipe.features, "flags": recipe.flags}
        )
        return outputs.table("fleet_features.parquet", matrix, [SPLIT])


def build_train_features_declared(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the train matrix with the declared study length and return null counts per vehicle.

    The declared length is only known after the study, so it risks target leakage; other jobs use
    the observed length. Writes ``matrix`` as CSV, ``label_counts`` and ``most_missing``.
    """
    readouts = inputs.filter_splits(inputs.readouts(spark, data_dir), "train")
    specs = inputs.filter_splits(inputs.specs(spark, data_dir), "train")
    outcomes = inputs.read_train_outcomes(spark, data_dir)
    recipe = FeatureRecipe.fit(readouts, specs)
    matrix = materialize(
        recipe.matrix(readouts, outcomes, specs, [VEHICLE])
        .join(outcomes.select(VEHICLE, DECLARED_LENGTH), VEHICLE, "left")
        .withColumn(STUDY_LENGTH, known(DECLARED_LENGTH))
        .drop(DECLARED_LENGTH)
    )

    missing_stats = profile.missing_profile(matrix, recipe.features)
    outputs = Outputs(spark, output_dir)
    tasks = [
        partial(outputs.csv, "matrix", matrix),
        partial(
            outputs.report, "label_counts", profile.value_shares(matrix, [], LABEL)
        ),
        partial(
            outputs.report,
            "most_missing",
            missing_stats.orderBy(desc("n_missing"), "feature").limit(20),
        ),
        lambda: log.info("The train matrix has %d vehicles", matrix.count()),
    ]
    run_concurrently(spark, tasks)
    return matrix.select(
        VEHICLE,
        STUDY_LENGTH,
        LABEL,
        lit(len(recipe.features)).alias("n_features"),
        null_count(recipe.features).alias("n_missing"),
    )


def spec_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the one-hot vocabulary on train and report unseen categories.

    Writes the result to ``vocabulary``; ``encoding.flags_from_usage`` rebuilds the flags from it.
    """
    usage = encoding.category_usage(
        inputs.specs(spark, data_dir), col(SPLIT) == "train"
    )
    return Outputs(spark, output_dir).table("vocabulary", usage)


def encode_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the specifications of all splits, using the vocabulary fitted on train."""
    specs = inputs.specs(spark, data_dir)
    return encoding.encode(
        specs, encoding.fit_flags(inputs.filter_splits(specs, "train")), SPLIT_KEYS
    )


def histogram_totals_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total and centroid of each histogram per readout."""
    readouts, layout = _load_readouts_with_layout(spark, data_dir)
    return readouts.selectExpr(VEHICLE, TIME, *features.histogram_shapes(layout))


def counter_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first and last readings, summary statistics and trend per vehicle and counter."""
    readouts, layout = _load_readouts_with_layout(spark, data_dir)
    return features.counter_summaries(readouts, layout.counters)


def counter_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend and compute the overall rate of increase per vehicle and counter."""
    readouts, layout = _load_readouts_with_layout(spark, data_dir)
    statistics = ["n_points", "slope", "intercept", "r2", "rate"]
    return features.counter_statistics(readouts, statistics, layout.counters)


def histogram_bin_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation, min and max per vehicle and histogram bin."""
    readouts, layout = _load_readouts_with_layout(spark, data_dir)
    return features.bin_statistics(readouts, layout.bins)


def histogram_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Shannon entropy statistics per vehicle and histogram family."""
    return features.entropy_statistics(*_load_readouts_with_layout(spark, data_dir))


def sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max and exact quantiles per vehicle and sensor."""
    readouts, layout = _load_readouts_with_layout(spark, data_dir)
    quantiles = keyed_quantiles(readouts, VEHICLE, layout.sensors, SENSOR_QUANTILES)
    return name_columns(quantiles, layout.sensors, "sensor")


def incremental_feature_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reapply: Sequence[int] = (),
) -> DataFrame:
    """Incrementally update the ``bin_features`` table with new and corrected deliveries.

    Applying a delivery reads only its own rows and looks up its vehicles; earlier readouts are not
    rescanned. Rerun with the same ``output_dir`` to resume or catch up. The job detects reloaded
    uploads and, in a plain table, deliveries whose files have changed, so compacting that table
    triggers one rebuild. Deliveries listed in ``reapply`` are always reprocessed.
    """
    readouts, layout = _load_readouts_with_layout(spark, data_dir)
    store = BinStore(
        readouts, layout.bins, Outputs(spark, output_dir).path("bin_features")
    )
    for delivery in deliveries(spark, data_dir):
        if delivery.load_no in reapply or not store.is_current(delivery):
            store.apply(delivery)
    return store.read()

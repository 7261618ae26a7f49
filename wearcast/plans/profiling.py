"""Jobs that profile and audit the raw tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, try_divide, when

from wearcast.layout import LABEL, SPLIT, VEHICLE, SensorLayout
from wearcast.operators import profile
from wearcast.operators.distributions import equal_width_histogram
from wearcast.operators.joins import enrich
from wearcast.operators.labels import is_failure_class
from wearcast.operators.quantiles import describe, sketched_quantiles
from wearcast.operators.reshape import name_columns, numbered_values
from wearcast.plans import inputs
from wearcast.session import run_concurrently, materialize, ensure_min_partitions
from wearcast.sources.outputs import Outputs
from wearcast.sources.tables import read_table

HISTOGRAM_BINS = 50


def explore_training_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile every column of the three raw training tables.

    Writes one CSV summary per table, the ``column_types`` and the ``most_missing`` readout columns.
    """
    tables = {
        "readouts": ensure_min_partitions(
            inputs.filter_splits(inputs.readouts(spark, data_dir), "train")
        ),
        "train_tte": inputs.read_train_outcomes(spark, data_dir),
        "vehicle_specs": inputs.filter_splits(inputs.specs(spark, data_dir), "train"),
    }
    tables_to_profile = {
        table_name: df.drop(SPLIT, "load_no") for table_name, df in tables.items()
    }
    summary_df = materialize(profile.profile_tables(tables_to_profile).repartition(1))

    def get_table_summary(table_name: str) -> DataFrame:
        return summary_df.filter(col("table_name") == table_name)

    missing_rates_df = get_table_summary("readouts").select(
        "column_name", "missing_share"
    )
    outputs = Outputs(spark, output_dir)
    reports = {
        "column_types": summary_df.select("table_name", "column_name", "column_type"),
        "most_missing": missing_rates_df.orderBy(
            desc("missing_share"), "column_name"
        ).limit(20),
    }
    write_tasks = [
        partial(outputs.report, *report_args) for report_args in reports.items()
    ]
    write_tasks += [
        partial(outputs.csv, f"{table_name}_summary", get_table_summary(table_name))
        for table_name in tables
    ]
    run_concurrently(spark, write_tasks)
    return summary_df.drop("column_type")


def merge_training_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each training vehicle's outcome and specifications to its readouts for exploration.

    Fails if either lookup table has duplicate vehicle IDs. Unmatched readouts are kept.
    """
    readouts_df = inputs.filter_splits(inputs.readouts(spark, data_dir), "train")
    specs_df = inputs.filter_splits(inputs.specs(spark, data_dir), "train")
    labelled_df = enrich(
        readouts_df, inputs.read_train_outcomes(spark, data_dir), [VEHICLE], "tte"
    )
    return enrich(labelled_df, specs_df, [VEHICLE], "spec")


def key_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count key violations per split that would cause dropped, duplicate or unlabelled vehicles."""
    return profile.count_key_violations(
        inputs.readouts(spark, data_dir),
        inputs.labels(spark, data_dir),
        inputs.specs(spark, data_dir),
    )


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each split's label counts and the positive class weight that would balance it."""
    train_labels_df = inputs.read_train_outcomes(spark, data_dir).select(
        lit("train"), LABEL
    )
    eval_labels_df = read_table(spark, data_dir, "eval_labels").select(
        SPLIT, "class_label"
    )
    distribution_df = profile.value_shares(
        train_labels_df.union(eval_labels_df).toDF(SPLIT, "label"), [SPLIT], "label"
    )

    label = col("label")
    target = when(col(SPLIT) == "train", label).otherwise(is_failure_class(label))
    n_negatives, n_positives = (
        F.sum(col("n_vehicles") * (target == value).cast("int")).over(
            Window.partitionBy(SPLIT)
        )
        for value in (0, 1)
    )
    return distribution_df.select(
        SPLIT,
        coalesce(label.cast("string"), lit("missing")).alias("label"),
        "n_vehicles",
        "share",
        target.alias("target"),
        try_divide(n_negatives, n_positives).alias("positive_weight"),
    )


def vehicle_time_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed time range and number of time steps for each vehicle."""
    return profile.time_ranges(inputs.readouts(spark, data_dir))


def sequence_length_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize the vehicles' sequence lengths and time ranges per split.

    Writes the ``length_histogram`` of each split.
    """
    ranges_df = materialize(
        vehicle_time_ranges(spark, data_dir).select(
            SPLIT,
            col("n_steps").cast("double").alias("length"),
            col("time_range").alias("range"),
        )
    )
    lengths_df = ranges_df.withColumnRenamed("length", "value")
    Outputs(spark, output_dir).table(
        "length_histogram", equal_width_histogram(lengths_df, [SPLIT], HISTOGRAM_BINS)
    )
    measures_df = ranges_df.unpivot(
        SPLIT, ["length", "range"], "measure", "value"
    ).dropna()
    summary_df = describe(measures_df, [SPLIT, "measure"])
    return summary_df.drop("n_rows").withColumnRenamed("n_known", "n_vehicles")


def sensor_value_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each sensor's finite values using 50 equal-width bins."""
    readouts_df = inputs.readouts(spark, data_dir)
    sensors = SensorLayout.infer(readouts_df.columns).sensors
    histograms_df = equal_width_histogram(
        numbered_values(readouts_df, sensors), ["column_no"], HISTOGRAM_BINS
    )
    return name_columns(histograms_df, sensors, "sensor")


def approx_sensor_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every sensor's quartiles per split in a single scan."""
    readouts_df = inputs.readouts(spark, data_dir)
    sensors = SensorLayout.infer(readouts_df.columns).sensors
    return name_columns(
        sketched_quantiles(readouts_df, [SPLIT], sensors), sensors, "sensor"
    )


def approx_vehicle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the per-load and cumulative distinct vehicle counts."""
    return profile.delivery_coverage(inputs.readouts(spark, data_dir))

"""Jobs that apply a stored model to feature rows, raw readouts and JSON requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from wearcast.functions.columns import known
from wearcast.layout import DECLARED_LENGTH, LABEL, SPLIT, TIME, VEHICLE
from wearcast.models import serving
from wearcast.models.bundle import load_features
from wearcast.operators.encoding import encode
from wearcast.operators.histories import expanding_features
from wearcast.operators.joins import lookup
from wearcast.operators.matrix import SPLIT_KEYS
from wearcast.operators.ordering import with_row_number
from wearcast.operators.reshape import align_features
from wearcast.plans import inputs
from wearcast.session import materialize, ensure_min_partitions
from wearcast.sources.outputs import Outputs
from wearcast.sources.requests import serialize_requests
from wearcast.sources.tables import read_table
from wearcast.validation import require_unique


def score_fleet(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score every feature row and write the maintenance ``decisions``, partitioned by split."""
    model = inputs.load_stored_model(spark, data_dir, model_dir)
    decisions_df = serving.decide(
        inputs.read_fleet_features(spark, data_dir), model
    ).select(
        VEHICLE, SPLIT, "failure_probability", "failure_imminent", "threshold_used"
    )
    return Outputs(spark, output_dir).table("decisions", decisions_df, [SPLIT])


def readouts_to_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Rank each split's vehicles by failure risk, computed directly from their readouts.

    Only the sensors that the model uses are read. Writes the ``inspection_list`` table.
    """
    model = inputs.load_stored_model(spark, data_dir, model_dir)
    numeric_features_df = model.recipe.numeric_features(
        inputs.readouts(spark, data_dir)
    )
    specs_df = model.recipe.unique_specs(inputs.specs(spark, data_dir))
    risk_df = serving.vehicle_risk(numeric_features_df, specs_df, model)
    ranked_df = with_row_number(
        risk_df, [SPLIT], [desc("failure_probability"), VEHICLE]
    ).drop("group_size")
    return Outputs(spark, output_dir).table("inspection_list", ranked_df)


def backtest_alarms(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Backtest alarm timing by scoring each vehicle at every time step with point-in-time features.

    Writes the scores to ``risk_histories``. Also writes ``first_alarms``, with one row per vehicle:
    its first alarm time, if any, and the lead time to repair. Repair times are only available for
    the train split.
    """
    model = inputs.load_stored_model(spark, data_dir, model_dir)
    keys = list(SPLIT_KEYS)
    recipe = model.recipe
    readouts_df = inputs.readouts(spark, data_dir)
    specs_df = recipe.unique_specs(inputs.specs(spark, data_dir))
    histories_df = expanding_features(
        readouts_df, keys, recipe.sensors_of(readouts_df), recipe.features
    )
    features_df = lookup(
        histories_df, encode(specs_df, recipe.flags, keys), keys, "left"
    )
    passthrough_columns = [*keys, TIME, "n_readouts"]
    risk_df = materialize(
        serving.decide(
            align_features(features_df, recipe.features, passthrough_columns), model
        ).select(*passthrough_columns, "failure_probability", "failure_imminent")
    )

    outcomes_df = require_unique(
        inputs.read_train_outcomes(spark, data_dir), [VEHICLE], "the outcomes"
    )
    repairs_df = outcomes_df.filter(col(LABEL) == 1).select(
        lit("train").alias(SPLIT), VEHICLE, known(DECLARED_LENGTH).alias("repair_time")
    )
    outputs = Outputs(spark, output_dir)
    with outputs.as_one_set():
        first_alarms_df = outputs.table(
            "first_alarms",
            risk_df.groupBy(*keys)
            .agg(
                F.min(when(col("failure_imminent"), col(TIME))).alias(
                    "first_alarm_time"
                )
            )
            .join(repairs_df, keys, "left")
            .withColumn("time_to_repair", col("repair_time") - col("first_alarm_time")),
        )
        risk_histories_df = lookup(risk_df, first_alarms_df, keys).select(
            *risk_df.columns,
            col(TIME).eqNullSafe(col("first_alarm_time")).alias("first_alarm"),
            (col("repair_time") - col(TIME)).alias("time_to_repair"),
        )
        return outputs.table("risk_histories", risk_histories_df)


def pack_feature_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Serialize each feature row as a scoring request and write ``requests`` as JSON Lines."""
    features = load_features(spark, model_dir or data_dir)
    requests_df = serialize_requests(
        inputs.read_fleet_features(spark, data_dir), features
    )
    Outputs(spark, output_dir).lines("requests", requests_df.select("body"))
    return requests_df


def score_request_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score logged requests, deduplicated by request ID. Invalid requests do not affect others.

    Writes ``responses`` as JSON Lines and returns one row per result or error.
    """
    model = inputs.load_stored_model(spark, data_dir, model_dir)
    requests_df = read_table(spark, data_dir, "score_requests").select(
        "request_id", "body"
    )
    responses_df = serving.score_requests(
        ensure_min_partitions(requests_df), model
    ).dropDuplicates(["request_id"])
    written_df = Outputs(spark, output_dir).table(
        "responses", responses_df, file_format="json"
    )
    return serving.explode_results(written_df)

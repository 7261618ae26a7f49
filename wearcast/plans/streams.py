"""Streaming jobs that process tables incrementally as new files arrive.

Each job processes all available input and returns its stored result. Run it again with the
same ``output_dir`` to resume, or pass an ``interval`` such as ``"1 minute"`` to keep it running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from wearcast.layout import SPLIT, VEHICLE
from wearcast.models.serving import explode_results
from wearcast.plans import inputs
from wearcast.sources.outputs import Outputs
from wearcast.sources.tables import stream_table
from wearcast.streaming import outcomes, readouts, requests


def stream_readout_landing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest readouts exactly once, quarantining those without a vehicle ID or time step."""
    readouts_stream = stream_table(spark, data_dir, "readouts")
    ingested_df, quarantined_df = readouts.land_readouts(
        readouts_stream, Outputs(spark, output_dir), interval
    )
    combined_df = ingested_df.select(SPLIT, "load_no", VEHICLE).unionByName(
        quarantined_df.select(SPLIT, "load_no", "reason"), allowMissingColumns=True
    )
    return combined_df.groupBy(SPLIT, "load_no").agg(
        count(VEHICLE).alias("landed_rows"),
        count("reason").alias("quarantined_rows"),
        count_distinct(VEHICLE).alias("vehicles"),
    )


def stream_counter_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update each vehicle's counter features, handling out-of-order readouts."""
    readouts_stream = stream_table(spark, data_dir, "readouts")
    return readouts.track_counters(
        readouts_stream, Outputs(spark, output_dir), interval
    )


def stream_vehicle_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Rescore each vehicle on its full history whenever it receives new readouts."""
    return readouts.track_risk(
        stream_table(spark, data_dir, "readouts"),
        inputs.specs(spark, data_dir),
        inputs.load_stored_model(spark, data_dir, model_dir),
        Outputs(spark, output_dir),
        interval,
    )


def stream_cost_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Monitor the cost at the production threshold against the lowest-cost threshold."""
    scores_stream = stream_table(spark, data_dir, "score_log")
    outputs = Outputs(spark, output_dir)
    return outcomes.track_costs(
        scores_stream, ["model_name", SPLIT], outputs, interval=interval
    )


def score_request_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Score each incoming request exactly once and return all results so far."""
    model = inputs.load_stored_model(spark, data_dir, model_dir)
    requests_stream = stream_table(spark, data_dir, "score_requests")
    return explode_results(
        requests.answer_stream(
            requests_stream, model, Outputs(spark, output_dir), interval
        )
    )


def stream_request_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count the scoring service's requests, errors and alarms per hour as the requests arrive."""
    model = inputs.load_stored_model(spark, data_dir, model_dir)
    requests_stream = stream_table(spark, data_dir, "score_requests")
    return requests.track_health(
        requests_stream, model, Outputs(spark, output_dir), interval
    )

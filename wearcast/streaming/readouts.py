"""Streaming queries over sensor readouts.

No watermarks are used, because event time is each vehicle's own operating time and late rows are
always accepted. State is one fixed-size row of aggregates per vehicle, regardless of history length.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, when

from wearcast.functions.columns import known
from wearcast.layout import SPLIT, TIME, VEHICLE
from wearcast.models.bundle import ModelBundle
from wearcast.models.serving import vehicle_risk
from wearcast.operators.features import counter_summaries
from wearcast.operators.matrix import SPLIT_KEYS
from wearcast.session import run_concurrently
from wearcast.sources.outputs import Outputs
from wearcast.streaming import sinks


def land_readouts(
    readouts_df: DataFrame, outputs: Outputs, interval: str | None = None
) -> list[DataFrame]:
    """Append valid readouts to ``landed`` and invalid ones to ``quarantined``; return both tables."""
    rejection_reason = when(isnull(VEHICLE), "no_vehicle_id").when(
        known(TIME).isNull(), "no_time_step"
    )
    tables = {
        "landed": readouts_df.filter(rejection_reason.isNull()),
        "quarantined": readouts_df.withColumn("reason", rejection_reason).filter(
            "reason IS NOT NULL"
        ),
    }
    write_tasks = [
        partial(sinks.append, df, outputs, name, [SPLIT], interval)
        for name, df in tables.items()
    ]
    return run_concurrently(outputs.spark, write_tasks)


def track_counters(
    readouts_df: DataFrame, outputs: Outputs, interval: str | None = None
) -> DataFrame:
    """Upsert one summary row per vehicle and counter into ``counter_features``."""
    features_df = counter_summaries(readouts_df)
    return sinks.upsert(
        features_df, outputs, "counter_features", [VEHICLE], interval=interval
    )


def track_risk(
    readouts_df: DataFrame,
    specs: DataFrame,
    model: ModelBundle,
    outputs: Outputs,
    interval: str | None = None,
) -> DataFrame:
    """Score vehicles that have new readouts and upsert the results into ``vehicle_risk``."""
    features_df = model.recipe.numeric_features(readouts_df)
    score_batch = partial(
        vehicle_risk, specs=model.recipe.unique_specs(specs), model=model
    )
    return sinks.upsert(
        features_df, outputs, "vehicle_risk", SPLIT_KEYS, score_batch, interval=interval
    )

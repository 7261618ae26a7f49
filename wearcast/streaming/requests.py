"""Streaming queries over scoring requests."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    count,
    floor,
    lit,
    size,
    timestamp_seconds,
    try_divide,
    unix_seconds,
)

from wearcast.models.bundle import ModelBundle
from wearcast.models.serving import score_requests
from wearcast.sources.outputs import Outputs
from wearcast.streaming import sinks


def deduplicate_requests(requests_df: DataFrame) -> DataFrame:
    """Deduplicate requests by ``request_id``, regardless of how late duplicates arrive.

    The state holds every ID seen, and nothing else. Spark's streaming deduplication shuffles all
    duplicates of an ID to one task, so each Arrow batch is deduplicated first to reduce skew.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch["request_id"].to_numpy(), return_index=True)[1]
            )

    return requests_df.mapInArrow(
        deduplicate_batches, requests_df.schema
    ).dropDuplicates(["request_id"])


def answer_stream(
    requests_df: DataFrame,
    model: ModelBundle,
    outputs: Outputs,
    interval: str | None = None,
) -> DataFrame:
    """Append one JSON line per request to ``responses``, and return all responses so far."""
    responses_df = score_requests(
        deduplicate_requests(requests_df.select("request_id", "body")), model
    )
    return sinks.append(
        responses_df, outputs, "responses", interval=interval, file_format="json"
    )


def track_health(
    requests_df: DataFrame,
    model: ModelBundle,
    outputs: Outputs,
    interval: str | None = None,
) -> DataFrame:
    """Upsert service metrics into ``hourly_health``, with one row per UTC hour that has requests."""
    results = coalesce("results", array())
    probability_sum = aggregate(
        results, lit(0.0), lambda acc, r: acc + r.failure_probability
    )
    hour_start = timestamp_seconds(floor(unix_seconds("received_at") / 3600) * 3600)
    hourly_metrics_df = (
        score_requests(deduplicate_requests(requests_df), model)
        .groupBy(hour_start.alias("hour_start"))
        .agg(
            count("*").alias("n_requests"),
            count("error_kind").alias("n_failed"),
            F.sum(size(results)).alias("n_scored"),
            F.sum(size(F.filter(results, lambda r: r.failure_imminent))).alias(
                "n_alarms"
            ),
            try_divide(F.sum(probability_sum), F.sum(size(results))).alias(
                "mean_probability"
            ),
        )
    )
    return sinks.upsert(
        hourly_metrics_df, outputs, "hourly_health", ["hour_start"], interval=interval
    )

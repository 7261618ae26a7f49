"""Score feature rows, vehicle sensor features and JSON requests with a model bundle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    posexplode_outer,
    struct,
    transform,
)

from wearcast.functions.vectors import as_matrix, chunk_slices
from wearcast.models.bundle import ModelBundle
from wearcast.operators.matrix import SPLIT_KEYS
from wearcast.sources.requests import parse_requests

_CHUNK_ROWS = 512


def decide(df: DataFrame, model: ModelBundle) -> DataFrame:
    """Add ``failure_probability``, ``failure_imminent`` and ``threshold_used`` to feature rows."""
    scored_df = model.ensemble.score(df, "failure_probability")
    return scored_df.withColumns(model.verdict(col("failure_probability")))


def vehicle_risk(numeric: DataFrame, specs: DataFrame, model: ModelBundle) -> DataFrame:
    """Predict each vehicle's risk from the recipe's ``numeric_features`` and ``unique_specs``."""
    scored_df = decide(model.recipe.complete(numeric, specs), model)
    return scored_df.select(
        *SPLIT_KEYS, "n_readouts", "failure_probability", "failure_imminent"
    )


def score_requests(requests_df: DataFrame, model: ModelBundle) -> DataFrame:
    """Replace each request's ``body`` with ``results``, or with ``error_kind`` and ``error``."""
    ensemble = model.ensemble

    @arrow_udf("array<double>")
    def predict_batch(batch: pa.Array) -> pa.Array:
        features = as_matrix(batch.flatten())
        scores = np.empty(len(features))
        for chunk in chunk_slices(len(features), _CHUNK_ROWS):
            scores[chunk] = ensemble.predict(features[chunk])
        offsets = np.cumsum(
            [0, *batch.value_lengths().fill_null(0).to_numpy()], dtype=np.int32
        )
        return pa.ListArray.from_arrays(offsets, scores, mask=batch.is_null())

    def build_result(probability: Column) -> Column:
        return struct(
            *(value.alias(name) for name, value in model.verdict(probability).items())
        )

    return (
        parse_requests(requests_df, ensemble.features)
        .withColumn("vectors", predict_batch.asNondeterministic()("vectors"))
        .withColumn("results", transform("vectors", build_result))
        .drop("vectors")
    )


def explode_results(responses_df: DataFrame) -> DataFrame:
    """Return one row per prediction with its ``row_no``; a failed request gets one row with -1."""
    exploded_df = responses_df.select(
        "*", posexplode_outer("results").alias("row_no", "result")
    )
    row_no = coalesce("row_no", lit(-1)).alias("row_no")
    return exploded_df.select("request_id", row_no, "result.*", "error_kind")

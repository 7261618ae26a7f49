"""Exact isotonic regression of labels on scores, for any number of distinct scores.

The pool adjacent violators algorithm (PAVA) can merge blocks in any order, so each score range is
pooled in its own task, and adjacent ranges are then merged ``fan_in`` at a time. Pooled blocks have
distinct positive rates, so n rows produce at most about n^(2/3) blocks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lead, struct

from wearcast.operators.joins import lookup
from wearcast.operators.ordering import with_bounded_windows, with_row_number
from wearcast.session import materialize

FAN_IN = 64
SCORE_BUCKETS = 4_096


def _pool_adjacent_violators(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent blocks until the positive rate strictly increases within each group and part.

    Expects sorted ``(group, part, low, high, n, positives)`` rows.
    """
    blocks: list[tuple] = []
    for batch in batches:
        schema = batch.schema
        for group, part, low, high, n, positives in zip(*batch.to_pydict().values()):
            while blocks and blocks[-1][:2] == (group, part):
                prev_low, _, prev_n, prev_positives = blocks[-1][2:]
                if prev_positives * n < positives * prev_n:
                    break
                low = prev_low
                n = n + prev_n
                positives = positives + prev_positives
                blocks.pop()
            blocks.append((group, part, low, high, n, positives))
    if blocks:
        yield pa.record_batch(
            list(map(pa.array, zip(*blocks), schema.types)), schema=schema
        )


def fit_calibration_maps(
    scored: DataFrame, by: Sequence[str], fan_in: int = FAN_IN
) -> DataFrame:
    """Fit a piecewise linear map from ``y_proba`` to P(``y_true`` = 1) for each group.

    Each segment runs from ``(score, value)``, inclusive, to ``(next_score, next_value)``,
    exclusive. The segments cover [0, 1] and are constant outside the range of fitted scores.
    """
    counts = scored.groupBy(
        struct(*by).alias("group"), col("y_proba").alias("low")
    ).agg(count("*").alias("n"), count_if(col("y_true") == 1).alias("positives"))
    blocks = counts.repartitionByRange("group", "low").selectExpr(
        "group", "spark_partition_id() AS part", "low", "low AS high", "n", "positives"
    )
    while True:
        sorted_blocks = blocks.sortWithinPartitions("group", "low")
        blocks = materialize(
            sorted_blocks.mapInArrow(_pool_adjacent_violators, blocks.schema)
        )
        if blocks.filter("part > 0").isEmpty():
            break
        merged_partition_id = expr(f"int(part div {fan_in})")
        blocks = blocks.withColumn("part", merged_partition_id).repartition(
            "group", "part"
        )

    knots = blocks.selectExpr(
        "group",
        "explode(array_distinct(array(low, high))) AS score",
        "positives / n AS value",
    )
    knot_pairs = with_bounded_windows(
        with_row_number(knots, ["group"], ["score"]),
        ["group"],
        "place",
        1,
        lambda window: {
            f"next_{name}": lead(name).over(window) for name in ("score", "value")
        },
    )
    segments = knot_pairs.selectExpr(
        "group.*",
        "score",
        "value",
        "coalesce(next_score, 2D) AS next_score",
        "coalesce(next_value, value) AS next_value",
    )
    lower_tail = knot_pairs.filter("place = 1").selectExpr(
        "group.*", "-1D", "value", "score", "value"
    )
    return segments.union(lower_tail)


def apply_calibration_maps(
    scores: DataFrame, maps: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add ``calibrated_proba`` for scores in [0, 1]; it is null for groups without a map.

    The range join is bucketed, so each score is compared only with segments overlapping its bucket.
    """

    def to_bucket(score: str) -> str:
        return f"floor(least(greatest({score}, 0D), 1D) * {SCORE_BUCKETS})"

    buckets = (
        f"explode(sequence({to_bucket('score')}, {to_bucket('next_score')})) AS _bucket"
    )
    segments = maps.selectExpr(
        *by, buckets, "struct(score, value, next_score, next_value) AS _s"
    )
    bucketed = scores.withColumn("_bucket", expr(to_bucket("y_proba")))
    fraction = "(y_proba - _s.score) / (_s.next_score - _s.score)"
    interpolated = (
        f"least(_s.value + (_s.next_value - _s.value) * {fraction}, _s.next_value)"
    )
    return (
        lookup(bucketed, segments, [*by, "_bucket"], "left")
        .filter("_s IS NULL OR y_proba >= _s.score AND y_proba < _s.next_score")
        .select(*scores.columns, expr(interpolated).alias("calibrated_proba"))
    )

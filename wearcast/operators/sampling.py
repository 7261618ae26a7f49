"""Deterministic sampling, fold assignment and holdout splits.

Sampling depends only on the vehicle id and the seed, never on row order or partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from wearcast.functions.columns import SEED, seeded_hash, place
from wearcast.layout import VEHICLE
from wearcast.operators.ordering import with_row_number, top_per_group


def sample_prefilter(row_hash: Column, sample_size: int, population: int) -> Column:
    """Build a predicate that keeps the ``sample_size`` lowest hashes plus a safety margin.

    Prefiltering avoids shuffling every task's local top-k rows for the final sample. The margin is
    ten standard deviations, so the probability of keeping too few rows is below one in 10^20.
    """
    fraction = (sample_size + 10 * math.sqrt(sample_size) + 50) / max(population, 1)
    return lit(True) if fraction >= 1 else row_hash < int((fraction - 0.5) * 2**64)


def sample(
    df: DataFrame, sample_size: int, seed: int = SEED, population: int | None = None
) -> DataFrame:
    """Sample up to ``sample_size`` vehicles uniformly without replacement.

    Adds a 1-based ``draw_no`` and the ``population`` size, which defaults to the input row count.
    """
    population = df.count() if population is None else population
    row_hash = seeded_hash(VEHICLE, seed=seed)
    candidates = df.filter(sample_prefilter(row_hash, sample_size, population))
    sampled = candidates.orderBy(row_hash, VEHICLE).limit(sample_size)
    return sampled.withColumns(
        {
            "draw_no": place(row_hash, VEHICLE),
            "population": lit(population).cast("long"),
        }
    )


def sample_per_group(
    df: DataFrame, by: Sequence[str], sample_size: int, seed: int = SEED
) -> DataFrame:
    """Sample up to ``sample_size`` vehicles from each group, numbered in ``draw_no``."""
    return top_per_group(
        df, by, [seeded_hash(VEHICLE, seed=seed), VEHICLE], sample_size, "draw_no"
    )


def first_per_group(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the row with the smallest vehicle id in each group."""
    return top_per_group(df, by, [VEHICLE], 1, "_place").drop("_place")


def with_folds(df: DataFrame, label_col: str, n_folds: int = 3) -> DataFrame:
    """Add a stratified ``fold``: near-equal id ranges within each class, larger folds first."""
    base_size = f"(group_size DIV {n_folds})"
    remainder = f"(group_size % {n_folds})"
    fold = expr(f"""
        if(place <= {remainder} * ({base_size} + 1),
           (place - 1) DIV ({base_size} + 1),
           (place - 1 - {remainder}) DIV {base_size})""")
    numbered = with_row_number(df, [label_col], [VEHICLE])
    return numbered.withColumn("fold", fold.cast("int")).drop("place", "group_size")


def with_holdout(
    df: DataFrame, label_col: str, percent: int = 30, seed: int = SEED
) -> DataFrame:
    """Add ``side`` (``fit`` or ``holdout``), ``class_size`` and ``class_holdout``.

    The split is random and stratified: it holds out exactly ``percent`` of each class, rounded
    half up.
    """
    hashed = df.withColumn("_ticket", seeded_hash(VEHICLE, lit("holdout"), seed=seed))
    is_holdout = col("place") <= col("class_holdout")
    return (
        with_row_number(hashed, [label_col], ["_ticket", VEHICLE])
        .withColumnRenamed("group_size", "class_size")
        .withColumn("class_holdout", expr(f"(class_size * {percent} + 50) DIV 100"))
        .withColumn("side", when(is_holdout, "holdout").otherwise("fit"))
        .drop("_ticket", "place")
    )

"""Helpers for selecting, aligning, unpivoting and aggregating the columns of wide DataFrames."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, struct
from pyspark.sql.types import BooleanType, NumericType

from wearcast.functions import sql
from wearcast.functions.columns import known, texts
from wearcast.layout import LABEL, VEHICLE

_NOT_FEATURES = frozenset({VEHICLE, LABEL, "y_true", "y_proba", "y_pred"})


def feature_columns(frame: DataFrame) -> list[str]:
    """List the numeric and boolean columns, excluding the id, label and prediction columns."""
    return [
        field.name
        for field in frame.schema
        if isinstance(field.dataType, NumericType | BooleanType)
        and field.name not in _NOT_FEATURES
    ]


def feature_groups(features: Iterable[str], substring: str) -> dict[str, list[str]]:
    """Return three feature sets: all, those without ``substring`` in the name, and the rest."""
    features = list(features)
    return {
        "all": features,
        f"no_{substring}": [
            feature for feature in features if substring not in feature
        ],
        f"only_{substring}": [feature for feature in features if substring in feature],
    }


def align_features(
    frame: DataFrame, features: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Select ``keep`` followed by ``features`` in order, filling absent feature columns with 0."""
    existing = set(frame.columns)
    return frame.selectExpr(
        *map(sql.quoted, keep),
        *(
            sql.quoted(name) if name in existing else f"0D {sql.quoted(name)}"
            for name in features
        ),
    )


def numbered_values(
    frame: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``keep``, ``column_no`` and ``value`` (null if missing).

    Indexes are cheaper than names to group and shuffle; ``name_columns`` restores the names.
    """
    values = sql.array(f"double({sql.quoted(column)})" for column in columns)
    exploded = f"posexplode(cast({values} AS array<double>)) AS (column_no, value)"
    return frame.selectExpr(*map(sql.quoted, keep), exploded).withColumn(
        "value", known("value")
    )


def name_columns(
    frame: DataFrame, columns: Sequence[str], output_col: str = "feature"
) -> DataFrame:
    """Replace the ``column_no`` index with the corresponding column name."""
    named = frame.withColumn("column_no", texts(columns)[col("column_no")])
    return named.withColumnRenamed("column_no", output_col)


def aggregate(
    frame: DataFrame, by: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Group by ``by`` and compute the named SQL aggregates."""
    agg_exprs = (
        F.expr(f"{expr} AS {sql.quoted(name)}") for name, expr in aggregates.items()
    )
    return frame.groupBy(*by).agg(*agg_exprs)


def aggregate_column_batches(
    frame: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    aggregates: Callable[[str], Mapping[str, str]],
    batch_size: int = 10,
) -> DataFrame:
    """Aggregate columns in batches, returning a ``summaries`` array per group and ``first_column``.

    Stacking ``batch_size`` columns per row stays below Spark's 100-field limit for whole-stage
    codegen, and needs far fewer hash lookups than one row per value.
    """
    slots = [f"_slot_{i}" for i in range(batch_size)]
    padded = [*map(sql.quoted, columns), *["NULL"] * (-len(columns) % batch_size)]
    rows = [
        ", ".join([str(i * batch_size), *(f"double({column})" for column in batch)])
        for i, batch in enumerate(
            itertools.batched(padded or ["NULL"] * batch_size, batch_size)
        )
    ]
    stacked = frame.selectExpr(
        *by,
        f"stack({len(rows)}, {', '.join(rows)}) AS (first_column, {', '.join(slots)})",
    ).withColumns({slot: known(slot) for slot in slots})

    summaries = sql.array(sql.struct(aggregates(slot)) for slot in slots)
    return aggregate(stacked, [*by, "first_column"], {"summaries": summaries})


def aggregate_columns(
    frame: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    aggregates: Callable[[str], Mapping[str, str]],
) -> DataFrame:
    """Compute the SQL ``aggregates`` over non-missing values, per group and ``column_no``."""
    return (
        aggregate_column_batches(frame, by, columns, aggregates)
        .selectExpr(*by, "first_column", "posexplode(summaries) AS (slot, summary)")
        .selectExpr(*by, "first_column + slot AS column_no", "summary.*")
        .filter(col("column_no") < len(columns))
    )


def with_columns_evaluated_once(frame: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator, so the optimizer can't inline them at each use."""
    row = struct(*(value.alias(name) for name, value in columns.items()))
    return frame.select("*", inline(array(row)))

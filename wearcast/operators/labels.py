"""Normalize differently named outcome columns to a single binary failure label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit

from wearcast.layout import LABEL, SPLIT, VEHICLE
from wearcast.validation import InputError

# Candidate outcome columns in priority order, and the class that denotes a failure.
LABEL_SOURCES = (LABEL, "class_label", "label")
FAILURE_CLASS = 4


def is_failure_class(class_label: Column) -> Column:
    """Return 1 for the failure class and 0 otherwise, including for nulls."""
    return class_label.eqNullSafe(FAILURE_CLASS).cast("int")


def binary_labels(outcomes: DataFrame, keys: Sequence[str] = (VEHICLE,)) -> DataFrame:
    """Select ``keys`` and the failure label from the first available ``LABEL_SOURCES`` column."""
    source_col = next(
        (name for name in LABEL_SOURCES if name in outcomes.columns), None
    )
    if source_col is None:
        raise InputError(
            f"No label column among {outcomes.columns}; expected {LABEL_SOURCES}"
        )
    label = (
        is_failure_class(col(source_col))
        if source_col == "class_label"
        else col(source_col)
    )
    return outcomes.select(*keys, label.try_cast("int").alias(LABEL))


def split_labels(
    train_outcomes: DataFrame, evaluation_outcomes: DataFrame
) -> DataFrame:
    """Union the labels of all splits into one table keyed by split and vehicle."""
    train_df = train_outcomes.withColumn(SPLIT, lit("train"))
    evaluation_df = evaluation_outcomes.filter(col(SPLIT) != "train")
    keys = [SPLIT, VEHICLE]
    return binary_labels(train_df, keys).unionByName(binary_labels(evaluation_df, keys))


def class_counts(df: DataFrame, label_col: str = "y_true") -> tuple[int, int]:
    """Return the negative and positive class counts."""
    return tuple(
        df.agg(*(count_if(col(label_col) == value) for value in (0, 1))).first()
    )


def balancing_weight(df: DataFrame, label_col: str = "y_true") -> float:
    """Return the positive class weight that balances the two classes."""
    negatives, positives = class_counts(df, label_col)
    if not negatives or not positives:
        raise InputError(
            f"Training needs both classes; found {negatives} negatives and {positives} positives"
        )
    return negatives / positives

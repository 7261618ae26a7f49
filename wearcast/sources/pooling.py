"""Merge ingested uploads into one fleet dataset, with one label and specification per vehicle."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from wearcast.layout import LABEL, SPEC_COLUMNS, SPLIT, VEHICLE
from wearcast.operators.joins import Dimension, lookup
from wearcast.session import run_concurrently, materialize
from wearcast.sources.tables import ORIGIN, UPLOAD, read_landed

_KEYS = [SPLIT, VEHICLE]


class MergedUploads(NamedTuple):
    """The merged raw tables of a set of uploads, and the lines excluded as conflicts."""

    readouts: DataFrame
    labels: DataFrame
    specs: DataFrame
    conflicts: DataFrame


def deduplicate_and_split_conflicts(
    lines: DataFrame, columns: Sequence[str], reason: str
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate by split and vehicle, returning lines that conflict on ``columns`` separately.

    The comparison is null-safe. A group is consistent exactly when its min and max are equal, so
    this scales to any number of lines per vehicle.
    """
    values = struct(*columns)
    bounds = materialize(
        lines.groupBy(*_KEYS).agg(
            F.min(values).alias("least"), F.max(values).alias("greatest")
        )
    )
    conflicts = lookup(lines, bounds.filter("least != greatest").select(*_KEYS), _KEYS)
    lineage_columns = [f"{ORIGIN}.file_path", f"{ORIGIN}.line_no"]
    return (
        bounds.filter("least = greatest").select(*_KEYS, "least.*"),
        conflicts.select(*_KEYS, *lineage_columns, lit(reason).alias("reason")),
    )


def merge_uploads(uploads_df: DataFrame, lake: str) -> MergedUploads:
    """Merge the ingested uploads in ``uploads_df``. Files without a label column add no labels."""
    spark = uploads_df.sparkSession
    selected_uploads = Dimension(uploads_df.select(UPLOAD).distinct(), [UPLOAD])

    def load_table(name: str) -> DataFrame:
        df = read_landed(spark, lake, name).withColumn(UPLOAD, col(ORIGIN)[UPLOAD])
        return selected_uploads.attach(df, "left_semi").drop(UPLOAD)

    def load_labels() -> DataFrame:
        df = load_table("train_tte").unionByName(
            load_table("eval_labels"), allowMissingColumns=True
        )
        return df.filter(col(ORIGIN)["source_column"].isNotNull())

    actions = [
        lambda: load_table("readouts").drop(ORIGIN),
        lambda: deduplicate_and_split_conflicts(
            load_labels(), [LABEL], "conflicting_label"
        ),
        lambda: deduplicate_and_split_conflicts(
            load_table("vehicle_specs"), SPEC_COLUMNS, "conflicting_specification"
        ),
    ]
    readouts, (labels, label_conflicts), (specs, spec_conflicts) = run_concurrently(
        spark, actions
    )
    return MergedUploads(readouts, labels, specs, label_conflicts.union(spec_conflicts))

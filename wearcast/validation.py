"""Validation checks that fail a job on input it can't process correctly."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


class InputError(ValueError):
    """Raised when the input violates a requirement of the job."""


def require_columns(
    df: DataFrame, columns: Iterable[str], description: str
) -> DataFrame:
    """Return ``df``, or raise ``InputError`` if any of ``columns`` is missing."""
    existing_cols = set(df.columns)
    missing_cols = [column for column in columns if column not in existing_cols]
    if missing_cols:
        raise InputError(
            f"Columns absent from {description}: {', '.join(missing_cols)}"
        )
    return df


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the non-null keys that occur more than once, with their ``count``."""
    return df.dropna(subset=list(keys)).groupBy(*keys).count().filter("count > 1")


def require_unique(df: DataFrame, keys: Sequence[str], description: str) -> DataFrame:
    """Return ``df``, or raise ``InputError`` if duplicate ``keys`` would cause join fan-out."""
    sample_duplicates = find_duplicate_keys(df, keys).select(*keys).take(3)
    if sample_duplicates:
        raise InputError(
            f"Repeated keys in {description}, such as {[row.asDict() for row in sample_duplicates]}"
        )
    return df


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect ``df`` as an Arrow table, raising ``InputError`` if it exceeds ``max_rows``.

    Intended for metadata whose size depends on the input.
    """
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise InputError(f"More than {max_rows:,} {description}")
    return table

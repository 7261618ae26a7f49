"""General-purpose column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    isnull,
    lit,
    row_number,
    size,
    try_divide,
    xxhash64,
)

from wearcast.functions import sql

SEED = 42


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that is not used by any of the DataFrames."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def known(name: str) -> Column:
    """Cast a column to DOUBLE, replacing NaN and infinite values with null."""
    return expr(sql.known(name))


def nullable_double_array(columns: Iterable[str]) -> Column:
    """Combine columns into an ``array<double>``, replacing NaN and infinite values with null."""
    return expr(sql.array(map(sql.known, columns))).cast("array<double>")


def null_count(columns: Iterable[str]) -> Column:
    """Count the nulls across the given columns in each row."""
    return size(F.filter(expr(sql.array(map(sql.quoted, columns))), isnull))


def double_array(values: Iterable[float]) -> Column:
    """Build an ``array<double>`` literal."""
    return expr(sql.array(map(sql.double, values))).cast("array<double>")


def texts(values: Iterable[str]) -> Column:
    """Build an ``array<string>`` literal."""
    return expr(sql.array(map(sql.text, values))).cast("array<string>")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either value is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def seeded_hash(*keys: str | Column, seed: int = SEED) -> Column:
    """Return a pseudorandom 64-bit hash that depends only on the keys and the seed.

    Unlike ``rand``, it is deterministic regardless of partitioning, row order or task retries.
    """
    return xxhash64(lit(seed), *keys)


def place(*order_by: str | Column, by: Sequence[str] = ()) -> Column:
    """Number rows from 1 within bounded groups, such as one row per feature or threshold.

    Use ``operators.ordering.running_totals`` to rank groups that grow with the data.
    """
    return row_number().over(Window.partitionBy(*by).orderBy(*order_by))

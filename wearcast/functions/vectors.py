"""Conversions between ``array<double>`` columns and NumPy matrices on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a matrix with one row per vector and NaN for nulls."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def matrix_to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one vector per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_list_array(row_indexes: np.ndarray, values: np.ndarray, length: int) -> pa.Array:
    """Group values into ``length`` lists by row index. ``row_indexes`` must be ascending."""
    return pa.ListArray.from_arrays(
        row_indexes.searchsorted(np.arange(length + 1)), values
    )


def chunk_slices(length: int, size: int) -> Iterator[slice]:
    """Split ``range(length)`` into consecutive slices of at most ``size`` elements."""
    size = max(size, 1)
    return (slice(start, min(start + size, length)) for start in range(0, length, size))


def map_vectors(
    vectors: Column | str,
    func: Callable[[np.ndarray], np.ndarray],
    return_type: str,
    chunk_rows: int = 512,
) -> Column:
    """Apply a matrix function that returns a scalar or a vector per row to a vector column.

    ``chunk_rows`` bounds the function's working memory regardless of the Arrow batch size.
    """

    @arrow_udf(return_type)
    def apply(batch: pa.Array) -> pa.Array:
        matrix = as_matrix(batch)
        chunk_results = [
            func(matrix[chunk]) for chunk in chunk_slices(len(matrix), chunk_rows)
        ]
        result = np.concatenate(chunk_results)
        return pa.array(result) if result.ndim == 1 else matrix_to_vectors(result)

    # Mark this expensive UDF nondeterministic so the optimizer doesn't duplicate it in filters.
    return apply.asNondeterministic()(vectors)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-margins))

"""Projection onto the two leading principal components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, lit, zip_with

from wearcast.functions.columns import double_array
from wearcast.functions.vectors import as_matrix
from wearcast.validation import InputError

MIN_POINTS = 3
MAX_FEATURES = 2_000


@dataclass(frozen=True)
class PrincipalPlane:
    """Two unit-length principal components, one per row, and their explained variance ratios."""

    directions: np.ndarray
    shares: np.ndarray

    @classmethod
    def fit(cls, points: DataFrame) -> PrincipalPlane | None:
        """Fit PCA on ``vector``, or return ``None`` if there are too few points to span a plane.

        Each component is signed so that its largest absolute loading (first on ties) is positive.
        """
        first_rows = points.select("vector").take(MIN_POINTS)
        if len(first_rows) < MIN_POINTS:
            return None
        origin = np.array(first_rows[0].vector)
        components = np.zeros((2, len(origin)))
        variance_ratios = np.zeros(2)
        if n_components := min(2, len(origin)):
            eigvals, eigvecs = np.linalg.eigh(_scatter_matrix(points, origin))
            components[:n_components] = eigvecs.T[::-1][:n_components]
            variance_ratios[:n_components] = np.maximum(
                eigvals[::-1][:n_components], 0
            ) / (eigvals.sum() or 1)
            max_loading_idx = np.abs(components).round(12).argmax(axis=1)
            components *= np.sign(components[[0, 1], max_loading_idx])[:, None]
        return cls(components, variance_ratios)

    def coordinate(self, axis: int) -> Column:
        """Project ``vector`` onto component 0 or 1."""
        products = zip_with(
            "vector", double_array(self.directions[axis]), lambda a, b: a * b
        )
        return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def _scatter_matrix(points: DataFrame, origin: np.ndarray) -> np.ndarray:
    """Sum the outer products of the centred vectors, using one partial matrix per task.

    Shifting by ``origin``, one of the points, avoids catastrophic cancellation with large means.
    """
    if len(origin) > MAX_FEATURES:
        raise InputError(f"Principal components take at most {MAX_FEATURES:,} features")
    size = len(origin) + 1

    def compute_gram(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((size, size))
        for batch in batches:
            rows = np.column_stack(
                [np.ones(batch.num_rows), as_matrix(batch["vector"]) - origin]
            )
            gram += rows.T @ rows
        yield pa.record_batch({"cell": np.arange(gram.size), "part": gram.ravel()})

    partials_df = points.select("vector").mapInArrow(
        compute_gram, "cell bigint, part double"
    )
    totals = partials_df.groupBy("cell").agg(F.sum("part")).toArrow().sort_by("cell")
    moments = totals[1].to_numpy().reshape(size, size)
    return moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) / moments[0, 0]


def principal_components(points: DataFrame) -> DataFrame:
    """Replace the centred ``vector`` with ``pc1``, ``pc2``, ``share1`` and ``share2``.

    Return an empty DataFrame if there are fewer than three points.
    """
    plane = PrincipalPlane.fit(points)
    if plane is None:
        plane, points = PrincipalPlane(np.zeros((2, 0)), np.zeros(2)), points.limit(0)
    coordinates = {f"pc{axis + 1}": plane.coordinate(axis) for axis in (0, 1)}
    variance_ratios = {
        f"share{axis + 1}": lit(float(plane.shares[axis])) for axis in (0, 1)
    }
    return points.withColumns(coordinates | variance_ratios).drop("vector")

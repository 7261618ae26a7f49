"""Minimum covariance determinant (MCD) estimation for many groups at once, without sampling.

The estimate is the mean and covariance of the fixed-size subset of a group's rows with the smallest
covariance determinant, which makes it robust to outliers. It is fitted by concentration steps
(Rousseeuw and Van Driessen, 1999), starting from the coordinate-wise median: refit to the rows
nearest the current estimate until the determinant converges. Many rows may tie in a coordinate, so
the variance in every direction is floored at the group's median measurement noise. Covariance above
that floor is left unchanged.

No group is collected or sorted. Each step is a single aggregation that sums moments by distance
bucket (shell), and the nearest shells form the subset. Shells narrow towards the subset's previous
boundary, where they resolve distances 0.01% apart. The boundary shell gets a fractional weight.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, rint

from wearcast.functions import sql
from wearcast.operators.joins import Dimension
from wearcast.operators.reshape import aggregate
from wearcast.session import materialize

GRID = 1_024
MIN_GAIN = 0.01

_ESTIMATE_SCHEMA = """
    scope bigint, centre array<double>, floors array<double>, whitener array<double>,
    log_determinant double, edge double, gain double
"""


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    half, shape = value / 2, dof / 2
    orders = shape + np.arange(int(value) + 60)
    log_terms = [
        order * math.log(half) - half - math.lgamma(order + 1) for order in orders
    ]
    return float(np.exp(log_terms).sum())


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile (inverse CDF) by bisection."""
    low, high = 0.0, 100.0 + 5 * dof
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def quantize(value: Column) -> Column:
    """Round a coordinate to the nearest multiple of 1 / ``GRID``.

    Sums of quantized values and their products are exact, and therefore order-independent. An exact
    median needs only one counter per grid point.
    """
    return rint(value * GRID) / GRID


def squared_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``vector`` given ``centre`` and ``whitener``."""
    whitened = (
        " + ".join(
            f"whitener[{row * dimensions + i}] * (vector[{i}] - centre[{i}])"
            for i in range(row + 1)
        )
        for row in range(dimensions)
    )
    return expr(" + ".join(f"pow({coordinate}, 2)" for coordinate in whitened))


def _aggregate_shell_moments(rows: DataFrame, dimensions: int) -> DataFrame:
    """Sum the outer product of (1, vector) with itself per shell, keeping the upper triangle."""
    terms = ["1D", *(f"vector[{i}]" for i in range(dimensions))]
    sums = (
        f"sum({left} * {right})"
        for left, right in combinations_with_replacement(terms, 2)
    )
    shell_expr = "floor(64 * asinh(300 * ln((distance + 1e-6) / (edge + 1e-6))))"
    return (
        rows.withColumn("distance", squared_distance(dimensions))
        .groupBy("scope", "floors", "log_determinant", expr(shell_expr).alias("shell"))
        .agg(F.max("distance").alias("edge"), expr(sql.array(sums)).alias("moments"))
    )


def _refit_estimate(
    shells: pa.Table, support_fraction: float, correction: float
) -> pa.Table:
    shells, floors = shells.sort_by("shell"), np.array(shells["floors"][0].as_py())
    moments = np.array(shells["moments"].to_pylist())
    counts = moments[:, 0]
    support_size = math.ceil(support_fraction * counts.sum())
    weights = np.clip((support_size - (np.cumsum(counts) - counts)) / counts, 0, 1)

    upper = np.zeros((len(floors) + 1,) * 2)
    upper[np.triu_indices(len(upper))] = weights @ moments / support_size
    means = upper + np.triu(upper, 1).T
    centre = means[0, 1:]
    covariance = correction * (means[1:, 1:] - np.outer(centre, centre))
    noise_scale = np.outer(floors, floors)
    eigvals, eigvecs = np.linalg.eigh(covariance / noise_scale)
    cholesky = np.linalg.cholesky(
        noise_scale * (eigvecs * np.maximum(eigvals, 1) @ eigvecs.T)
    )
    log_determinant = 2 * np.log(np.diag(cholesky)).sum()
    estimate = {
        "scope": shells["scope"][0].as_py(),
        "centre": centre,
        "floors": floors,
        "whitener": np.linalg.inv(cholesky).ravel(),
        "log_determinant": log_determinant,
        "edge": shells["edge"][np.count_nonzero(weights) - 1].as_py(),
        "gain": shells["log_determinant"][0].as_py() - log_determinant,
    }
    return pa.Table.from_pylist([estimate])


def fit(
    rows: DataFrame, dimensions: int, support_fraction: float, min_rows: int
) -> DataFrame:
    """Fit ``centre`` and ``whitener`` for each ``scope`` with at least ``min_rows`` vectors.

    Vectors must already be rounded with ``quantize``. A row's ``noise`` holds the positive standard
    errors of its coordinates, and a scope's ``floors`` are their medians, to two significant
    digits. ``support_fraction`` is the fraction of rows in the subset. A scope converges once a
    step lowers its determinant by less than 1%. The floors bound the determinant from below, so
    convergence is guaranteed.
    """
    # Consistency correction: the central subset of a normal sample underestimates the covariance.
    correction = support_fraction / chi_square_cdf(
        chi_square_quantile(support_fraction, dimensions), dimensions + 2
    )

    def refit(shells: pa.Table) -> pa.Table:
        return _refit_estimate(shells, support_fraction, correction)

    def round_significant(value: str) -> str:
        unit = f"pow(10, floor(log10({value})) - 1)"
        return f"rint({value} / {unit}) * {unit}"

    axes = range(dimensions)
    initial_aggs = {
        "centre": sql.array(f"median(vector[{i}])" for i in axes),
        "floors": sql.array(
            f"median({round_significant(f'noise[{i}]')})" for i in axes
        ),
        "n": "count(*)",
    }
    whitener = expr(
        sql.array(f"{int(i == j)} / floors[{i}]" for i in axes for j in axes)
    )
    estimates = materialize(
        aggregate(rows, ["scope"], initial_aggs)
        .filter(col("n") >= min_rows)
        .select("scope", "centre", "floors", whitener.alias("whitener"))
        .withColumns({"log_determinant": lit(math.inf), "edge": lit(1.0)})
    )
    converged = [estimates.limit(0)]
    while not estimates.isEmpty():
        shells = _aggregate_shell_moments(
            Dimension(estimates, ["scope"]).attach(rows), dimensions
        )
        updated = materialize(
            shells.groupBy("scope").applyInArrow(refit, _ESTIMATE_SCHEMA)
        )
        converged.append(updated.filter(col("gain") < MIN_GAIN).drop("gain"))
        estimates = updated.filter(col("gain") >= MIN_GAIN).drop("gain")
    return reduce(DataFrame.unionByName, converged).select(
        "scope", "centre", "floors", "whitener"
    )

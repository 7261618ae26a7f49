"""Mathematical functions that are not built into Spark SQL."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, get, log, when

from wearcast.functions.columns import double_array

_DIGAMMA_TABLE_SIZE = 64


def digamma(n: Column) -> Column:
    """Compute the digamma function of a positive integer.

    Uses a lookup table of harmonic sums for small values and the asymptotic series otherwise.
    """
    lookup_table = np.cumsum(
        [-np.euler_gamma, *(1 / np.arange(1, _DIGAMMA_TABLE_SIZE))]
    )
    x = n.cast("double")
    inverse_square = 1 / (x * x)
    correction = inverse_square * (
        1 / 12 - inverse_square * (1 / 120 - inverse_square / 252)
    )
    lookup_value = get(double_array(lookup_table), (n - 1).cast("int"))
    return when(n <= _DIGAMMA_TABLE_SIZE, lookup_value).otherwise(
        log(x) - 0.5 / x - correction
    )


def normal_upper_tail(z: Column) -> Column:
    """Compute the standard normal survival function P(Z > z), accurate even for large ``z``."""

    @arrow_udf("double")
    def normal_sf(z_scores: pa.Array) -> pa.Array:
        erfc = np.vectorize(math.erfc, otypes=[float])
        probabilities = erfc(z_scores.to_numpy(zero_copy_only=False) / math.sqrt(2)) / 2
        return pa.array(probabilities, from_pandas=True)

    return normal_sf(z)


def radius_upper_bound(centre: Column, radius: Column) -> Column:
    """Find the largest double ``x`` such that ``x - centre <= radius`` in double precision.

    ``centre + radius`` can round above or below this bound, which could exclude the neighbour
    that defines the radius.
    """

    @arrow_udf("double")
    def bisect_upper_bound(centres: pa.Array, radii: pa.Array) -> pa.Array:
        centres_np = centres.to_numpy()
        radii_np = radii.to_numpy()
        tolerance = 4 * np.spacing(np.abs(centres_np) + radii_np)
        lower_bounds = centres_np + radii_np - tolerance
        upper_bounds = centres_np + radii_np + tolerance
        active_rows = np.arange(len(centres_np))
        while len(active_rows):
            low = lower_bounds[active_rows]
            high = upper_bounds[active_rows]
            mid = low + (high - low) / 2
            within_radius = mid - centres_np[active_rows] <= radii_np[active_rows]
            lower_bounds[active_rows] = np.where(within_radius, mid, low)
            upper_bounds[active_rows] = np.where(within_radius, high, mid)
            active_rows = active_rows[(low < mid) & (mid < high)]
        return pa.array(lower_bounds)

    return bisect_upper_bound(centre, radius)

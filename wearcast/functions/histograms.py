"""SQL expressions that compute summary statistics over the bins of a histogram readout."""

from __future__ import annotations

from collections.abc import Sequence

from wearcast.functions import sql


def _bin_count_or_zero(bin_name: str) -> str:
    return f"coalesce({sql.known(bin_name)}, 0D)"


def total(bins: Sequence[str]) -> str:
    """Return SQL for the sum of the bins, treating null and non-finite values as 0."""
    return "(" + " + ".join(map(_bin_count_or_zero, bins)) + ")"


def centroid(bins: Sequence[str], indexes: Sequence[int | str]) -> str:
    """Return SQL for the count-weighted mean bin index, which is null if the total is 0.

    Each index can be an integer or a SQL expression.
    """
    weighted_sum = " + ".join(
        f"{index} * {_bin_count_or_zero(name)}" for index, name in zip(indexes, bins)
    )
    return f"try_divide({weighted_sum}, {total(bins)})"


def nonempty_bins(bins: Sequence[str]) -> str:
    """Return SQL for an array of the finite, positive bin counts."""
    return f"filter({sql.array(map(sql.known, bins))}, mass -> mass > 0)"


def entropy(counts: str) -> str:
    """Return SQL for the Shannon entropy (nats) of an array of positive counts; null if empty."""
    return f"""
        if(size({counts}) = 0, NULL, aggregate(
            {counts}, 0D, (whole, mass) -> whole + mass,
            whole -> aggregate({counts}, 0D, (nats, mass) -> nats - mass / whole * ln(mass / whole))
        ))"""

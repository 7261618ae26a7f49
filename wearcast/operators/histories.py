"""Point-in-time vehicle features, computed over an expanding window at each time step.

Every feature is derived from running sums, minima and maxima, so a history of n steps costs O(n)
rather than O(n^2), and long histories are split across tasks. Values and times are summed as
offsets from the series' first point. This is numerically stable for large counters with low
variance and doesn't leak future data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wearcast.functions import sql
from wearcast.layout import STUDY_LENGTH, TIME, SensorLayout
from wearcast.operators.features import histogram_shapes, drop_null_vehicle_ids
from wearcast.operators.joins import lookup
from wearcast.operators.ordering import running_totals
from wearcast.operators.reshape import aggregate
from wearcast.session import materialize

_COMBINERS = {"sum": F.sum, "min": F.min, "max": F.max}


def _point(y: str) -> str:
    return f"if({y} IS NULL, NULL, struct({TIME} AS t, {y} AS y))"


def _terms(y: str, is_counter: bool) -> dict[str, tuple[str, str]]:
    """Map each running aggregate of series ``y`` to its function name and per-row expression."""
    dy = f"({y} - {y}_first.y)"
    dt = f"if({y} IS NULL, NULL, {TIME} - {y}_first.t)"
    terms = {
        "n": ("sum", f"int({y} IS NOT NULL)"),
        "y": ("sum", dy),
        "yy": ("sum", f"{dy} * {dy}"),
        "min": ("min", y),
        "max": ("max", y),
    }
    if is_counter:
        terms |= {
            "t": ("sum", dt),
            "tt": ("sum", f"{dt} * {dt}"),
            "ty": ("sum", f"{dt} * {dy}"),
        }
        terms["last"] = ("max", _point(y))
    return {f"{y}_{name}": term for name, term in terms.items()}


def _statistics(y: str, is_counter: bool) -> dict[str, str]:
    """Build feature expressions from running aggregates, consistent with ``vehicle_features``."""
    n, min_y, max_y, last = (
        f"{y}_{name}_so_far" for name in ("n", "min", "max", "last")
    )
    first = f"{y}_first"
    is_constant = f"{min_y} = {max_y}"

    def build_comoment(a: str, b: str) -> str:
        return f"({y}_{a}{b}_so_far - try_divide({y}_{a}_so_far * {y}_{b}_so_far, {n}))"

    tt = build_comoment("t", "t")
    ty = build_comoment("t", "y")
    yy = build_comoment("y", "y")
    degrees_of_freedom = n if is_counter else f"({n} - 1)"
    regression_guard = f"CASE WHEN {last}.t = {first}.t THEN NULL WHEN {is_constant} THEN {{}} ELSE {{}} END"
    return {
        "min": min_y,
        "max": max_y,
        "mean": f"{first}.y + try_divide({y}_y_so_far, {n})",
        "std": f"sqrt(try_divide(abs({yy}), {degrees_of_freedom}))",
        "first": f"if({n} > 0, {first}.y, NULL)",
        "last": f"{last}.y",
        "delta": f"{last}.y - {first}.y",
        "slope": regression_guard.format("0D", f"try_divide({ty}, {tt})"),
        "r2": regression_guard.format("NULL", f"try_divide({ty} * {ty}, {tt} * {yy})"),
    }


def expanding_features(
    readouts: DataFrame, keys: Sequence[str], layout: SensorLayout, only: Sequence[str]
) -> DataFrame:
    """Compute ``n_readouts`` and expanding-window features per key and non-missing time step.

    ``only`` lists the features to compute; no other sensor columns are read.
    """
    selected = [
        name for name in layout.features if name in only and name != STUDY_LENGTH
    ]
    sources = dict.fromkeys(name.rpartition("_")[0] for name in selected)
    aliases = {source: f"v{index}" for index, source in enumerate(sources)}
    rows = (
        drop_null_vehicle_ids(readouts)
        .selectExpr("*", *histogram_shapes(layout))
        .selectExpr(
            *keys,
            *(f"{sql.known(x)} AS {y}" for x, y in {TIME: TIME, **aliases}.items()),
        )
        .filter(col(TIME).isNotNull())
    )
    terms, features = {"readouts": ("sum", "1")}, {}
    for source, y in aliases.items():
        is_counter = source in layout.counters
        terms |= _terms(y, is_counter)
        features |= {
            f"{source}_{name}": expr
            for name, expr in _statistics(y, is_counter).items()
        }
    if aliases:
        first_points = {f"{y}_first": f"min({_point(y)})" for y in aliases.values()}
        rows = lookup(rows, aggregate(rows, keys, first_points), keys)

    # The first points are constant per vehicle, so include them in the grouping keys to retain them.
    group_keys = [*keys, TIME, *(f"{y}_first" for y in aliases.values())]
    steps = aggregate(
        rows,
        group_keys,
        {name: f"{agg}({term})" for name, (agg, term) in terms.items()},
    )
    cumulative = running_totals(
        materialize(steps),
        keys,
        [TIME],
        {name: col(name) for name in terms},
        {name: _COMBINERS[agg] for name, (agg, _) in terms.items()},
    )
    return cumulative.selectExpr(
        *keys,
        TIME,
        "readouts_so_far AS n_readouts",
        *(f"{features[name]} AS {sql.quoted(name)}" for name in selected),
        f"{TIME} AS {STUDY_LENGTH}",
    )

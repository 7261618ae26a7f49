"""Partial dependence and individual conditional expectation (ICE) of the failure probability."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    posexplode,
    sort_array,
    when,
)

from wearcast.functions.columns import nullable_double_array
from wearcast.functions.vectors import map_vectors, sigmoid
from wearcast.layout import VEHICLE
from wearcast.models.trees import TreeEnsemble
from wearcast.operators.quantiles import quantile, value_ranks
from wearcast.operators.reshape import numbered_values
from wearcast.session import create_literal_frame
from wearcast.validation import require_columns

# Quantiles used as the lower and upper bounds of an evenly spaced grid.
GRID_QUANTILES = (0.05, 0.95)


def feature_grids(
    df: DataFrame, features: Sequence[str], size: int
) -> dict[str, list[float]]:
    """Return the grid values for each feature.

    Features with fewer than ``size`` distinct non-missing values use those values. All others get
    an evenly spaced grid.
    """
    require_columns(df, features, "the rows to vary")
    low_cardinality_value = when(col("distinct_total") < size, col("value"))
    stats_df = (
        value_ranks(numbered_values(df, features).dropna(), ["column_no"])
        .groupBy("column_no")
        .agg(
            sort_array(collect_list(low_cardinality_value)),
            *map(quantile, GRID_QUANTILES),
        )
    )
    grids = {feature: [] for feature in features}
    for column_no, distinct_values, low, high in stats_df.collect():
        grid_values = [low + i * (high - low) / (size - 1) for i in range(size - 1)]
        grids[features[column_no]] = distinct_values or [*grid_values, high]
    return grids


def _scenario_probabilities(
    model: TreeEnsemble, scenarios: Sequence[dict[str, float]]
) -> Column:
    """Return an array column with one probability per scenario (a set of feature overrides).

    Consecutive scenarios that override the same features form a group. The leaves reachable given
    a row's other features are computed once per group, so its margins take one matrix product.
    """
    leaf_values, ranges = model.leaf_ranges
    scenario_groups = []
    for names, group in itertools.groupby(scenarios, tuple):
        group = list(group)
        fixed_features = [
            feature for feature in ranges if model.features[feature] in names
        ]
        weights = np.outer(leaf_values, np.ones(len(group)))
        for feature in fixed_features:
            overrides = np.array(
                [scenario[model.features[feature]] for scenario in group]
            )
            weights[ranges[feature].leaves] *= ranges[feature].admit(overrides)
        scenario_groups.append((fixed_features, weights))

    def predict_batch(batch: np.ndarray) -> np.ndarray:
        in_range = {
            feature: bounds.admit(batch[:, feature])
            for feature, bounds in ranges.items()
        }
        margins = [np.empty((len(batch), 0))]
        for fixed_features, weights in scenario_groups:
            reachable = np.ones((len(leaf_values), len(batch)), bool)
            for feature in ranges.keys() - fixed_features:
                reachable[ranges[feature].leaves] &= in_range[feature]
            margins.append(reachable.T.astype(float) @ weights)
        return sigmoid(np.hstack(margins))

    return map_vectors(
        nullable_double_array(model.features), predict_batch, "array<double>"
    )


def _predict_by_scenario(
    model: TreeEnsemble, df: DataFrame, scenarios: Sequence[dict[str, float]]
) -> DataFrame:
    require_columns(df, model.features, "the rows to score")
    scored_df = df.select(
        VEHICLE, _scenario_probabilities(model, scenarios).alias("responses")
    )
    return scored_df.select(
        VEHICLE, posexplode("responses").alias("scenario", "probability")
    )


def _join_grid_points(df: DataFrame, points: Sequence[tuple], schema: str) -> DataFrame:
    """Replace the ``scenario`` index with the columns of its grid point."""
    indexed_points = [(i, *point) for i, point in enumerate(points)]
    grid_df = create_literal_frame(
        df.sparkSession, indexed_points, f"scenario int, {schema}"
    )
    return broadcast(grid_df).join(df, "scenario").drop("scenario")


def _mean_response(scored_df: DataFrame) -> DataFrame:
    return scored_df.groupBy("scenario").agg(
        avg("probability").alias("mean_probability")
    )


def _one_way_responses(
    model: TreeEnsemble, df: DataFrame, features: Sequence[str], size: int
) -> tuple[DataFrame, list[tuple]]:
    points = [
        (feature, point_no, value)
        for feature, grid in feature_grids(df, features, size).items()
        for point_no, value in enumerate(grid)
    ]
    return (
        _predict_by_scenario(
            model, df, [{feature: value} for feature, _, value in points]
        ),
        points,
    )


_ONE_WAY_POINT_SCHEMA = "feature string, point_no int, grid_value double"


def individual_curves(
    model: TreeEnsemble, df: DataFrame, features: Sequence[str], size: int = 100
) -> DataFrame:
    """Compute ICE curves: each vehicle's ``probability`` as one feature varies over its grid."""
    scored_df, points = _one_way_responses(model, df, features, size)
    return _join_grid_points(scored_df, points, _ONE_WAY_POINT_SCHEMA)


def partial_dependence_curves(
    model: TreeEnsemble, df: DataFrame, features: Sequence[str], size: int = 100
) -> DataFrame:
    """Compute one-way partial dependence as the ``mean_probability`` of the ICE curves."""
    scored_df, points = _one_way_responses(model, df, features, size)
    return _join_grid_points(_mean_response(scored_df), points, _ONE_WAY_POINT_SCHEMA)


def partial_dependence_surfaces(
    model: TreeEnsemble, df: DataFrame, pairs: Sequence[tuple[str, str]], size: int = 20
) -> DataFrame:
    """Compute two-way partial dependence over the Cartesian product of each pair's grids."""
    grids = feature_grids(
        df, sorted({feature for pair in pairs for feature in pair}), size
    )
    points = [
        (x, y, point_x, point_y, value_x, value_y)
        for x, y in pairs
        for point_x, value_x in enumerate(grids[x])
        for point_y, value_y in enumerate(grids[y])
    ]
    scenarios = [{x: value_x, y: value_y} for x, y, _, _, value_x, value_y in points]
    schema = """feature_x string, feature_y string, point_x int, point_y int,
                value_x double, value_y double"""
    return _join_grid_points(
        _mean_response(_predict_by_scenario(model, df, scenarios)), points, schema
    )

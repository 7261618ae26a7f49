"""Representation and scoring of additive decision tree ensembles."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame

from wearcast.functions.columns import nullable_double_array
from wearcast.functions.vectors import map_vectors, sigmoid
from wearcast.validation import InputError, require_columns

# A model is sent to every task; at these limits it takes about 40 MB.
MAX_NODES = 1_000_000
MAX_FEATURES = 20_000

LEAF = -1

# A tree is an array of nodes with the root first. A row goes left if its value is below
# `threshold`, or is missing and `missing_left` is set. Leaves have `feature` set to LEAF.
NODE = np.dtype(
    [
        ("feature", np.int32),
        ("threshold", np.float64),
        ("left", np.int32),
        ("right", np.int32),
        ("missing_left", np.bool_),
        ("value", np.float64),
        ("gain", np.float64),
    ]
)


def leaves(values: Sequence[float]) -> np.ndarray:
    """Create leaf nodes with the given values."""
    nodes = np.zeros(len(values), NODE)
    nodes["feature"], nodes["value"] = LEAF, values
    return nodes


class LeafRanges(NamedTuple):
    """The leaves whose path splits on a given feature, and the value range that reaches each."""

    leaves: np.ndarray
    low: np.ndarray
    high: np.ndarray
    takes_missing: np.ndarray

    def admit(self, values: np.ndarray) -> np.ndarray:
        """Return a leaves-by-values mask of the values that pass each leaf's splits."""
        in_range = (self.low[:, None] <= values) & (values < self.high[:, None])
        return in_range | (self.takes_missing[:, None] & np.isnan(values))


class TreeEnsemble:
    """Trees over named features. The failure probability is the sigmoid of the leaf value sum."""

    def __init__(self, features: Sequence[str], trees: Sequence[np.ndarray]):
        if not len(trees):
            raise InputError("A model needs at least one tree")
        self.features = tuple(features)
        self.trees = list(trees)

    def score(self, df: DataFrame, output_col: str = "y_proba") -> DataFrame:
        """Add the failure probability to a batch or stream. Features are resolved by name."""
        require_columns(df, self.features, "the rows to score")
        return df.withColumn(
            output_col, self.probability(nullable_double_array(self.features))
        )

    def probability(self, vectors: Column | str) -> Column:
        """Return the failure probability of feature vectors, treating null as missing."""
        return map_vectors(vectors, self.predict, "double")

    def staged_margins(self) -> Column:
        """Return an array column of the cumulative log-odds after each tree."""
        return map_vectors(
            nullable_double_array(self.features),
            lambda rows: self.leaf_values(rows).cumsum(axis=1),
            "array<double>",
        )

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Predict probabilities for a feature matrix, treating NaN as missing."""
        return sigmoid(self.margins(rows))

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's log-odds. These are plain sums, so they match across machines."""
        return self.leaf_values(rows).sum(axis=1)

    def leaf_values(self, rows: np.ndarray) -> np.ndarray:
        """Return a rows-by-trees matrix of leaf values, traversing all trees level by level."""
        roots, columns, thresholds, successors, values, is_leaf = self._tables
        # NaN fails every `>=` and infinity passes it, so a node reads the NaN copy to send
        # missing values left and the infinity copy to send them right.
        inputs = np.hstack([rows, np.where(np.isnan(rows), np.inf, rows)])
        row_offsets = np.arange(len(rows))[:, None] * inputs.shape[1]
        node_idx = np.tile(roots, (len(rows), 1))
        while not is_leaf[node_idx].all():
            node_idx = successors[
                2 * node_idx
                + (inputs.take(row_offsets + columns[node_idx]) >= thresholds[node_idx])
            ]
        return values[node_idx]

    @cached_property
    def _tables(self) -> tuple[np.ndarray, ...]:
        nodes = np.concatenate(self.trees)
        sizes = [len(tree) for tree in self.trees]
        roots = np.cumsum([0, *sizes[:-1]])
        is_leaf = nodes["feature"] == LEAF
        children = (
            np.column_stack([nodes["left"], nodes["right"]])
            + roots.repeat(sizes)[:, None]
        )
        successors = np.where(
            is_leaf[:, None], np.arange(len(nodes))[:, None], children
        ).ravel()
        columns = np.where(
            is_leaf, 0, nodes["feature"] + len(self.features) * ~nodes["missing_left"]
        )
        return (
            roots,
            columns,
            nodes["threshold"].copy(),
            successors,
            nodes["value"].copy(),
            is_leaf,
        )

    @cached_property
    def leaf_ranges(self) -> tuple[np.ndarray, dict[int, LeafRanges]]:
        """The values of all leaves and, for each feature in use, the conditions to reach them.

        This representation lets one feature be varied without traversing the trees again.
        """
        values, ranges = [], {}
        for tree in self.trees:
            for value, conditions in _iter_leaf_paths(tree.tolist()):
                for feature, condition in conditions.items():
                    ranges.setdefault(feature, []).append((len(values), *condition))
                values.append(value)
        return np.array(values), {
            feature: LeafRanges(*map(np.array, zip(*ranges[feature])))
            for feature in sorted(ranges)
        }


def _iter_leaf_paths(
    nodes: list[tuple],
) -> Iterator[tuple[float, dict[int, tuple[float, float, bool]]]]:
    stack = [(0, {})]
    while stack:
        node_idx, conditions = stack.pop()
        feature, threshold, left, right, missing_left, value, _ = nodes[node_idx]
        if feature == LEAF:
            yield value, conditions
            continue
        low, high, allows_missing = conditions.get(feature, (-np.inf, np.inf, True))
        left_range = (low, min(high, threshold), allows_missing and missing_left)
        right_range = (max(low, threshold), high, allows_missing and not missing_left)
        stack += [
            (left, conditions | {feature: left_range}),
            (right, conditions | {feature: right_range}),
        ]

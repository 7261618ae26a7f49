"""Shapley values of the failure probability, estimated by sampling feature permutations.

The value of a coalition is the mean probability over the background rows, with the coalition's
features replaced by the vehicle's values. Vehicles are explained independently, so the work is a
parallel map; only the model and the fixed-size background sample are sent to every task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lit, posexplode, when

from wearcast.functions.columns import SEED, nullable_double_array, place
from wearcast.functions.vectors import as_matrix, map_vectors, sigmoid
from wearcast.layout import VEHICLE
from wearcast.models.trees import TreeEnsemble
from wearcast.operators.reshape import name_columns
from wearcast.operators.sampling import sample
from wearcast.session import materialize

BACKGROUND_ROWS = 500
FEATURE_ORDERS = 50
VEHICLES_PER_TASK = 128


@dataclass(frozen=True)
class ShapleyExplainer:
    """Explains a model's probabilities against a background sample."""

    model: TreeEnsemble
    background: np.ndarray
    seed: int = SEED

    @classmethod
    def fit(
        cls, model: TreeEnsemble, population: DataFrame, size: int = BACKGROUND_ROWS
    ) -> ShapleyExplainer:
        """Sample the background rows from the population."""
        sample_df = (
            sample(population, size)
            .orderBy("draw_no")
            .select(nullable_double_array(model.features))
        )
        return cls(
            model, as_matrix(sample_df.toArrow()[0]).reshape(-1, len(model.features))
        )

    @property
    def base_value(self) -> float | None:
        """The mean background probability. Contributions sum to the prediction minus this value."""
        return (
            float(self.model.predict(self.background).mean())
            if len(self.background)
            else None
        )

    def explain(self, vehicles: DataFrame, *keep_cols: str) -> DataFrame:
        """Return ``keep_cols``, ``base_value`` and ``contribution`` per vehicle and ``feature``."""
        features = self.model.features
        vectors_df = materialize(
            vehicles.select(
                VEHICLE, *keep_cols, nullable_double_array(features).alias("vector")
            )
        )
        # Each vehicle takes milliseconds, so size partitions by row count rather than by bytes.
        parallelism = vectors_df.sparkSession.sparkContext.defaultParallelism
        n_partitions = min(
            max(math.ceil(vectors_df.count() / VEHICLES_PER_TASK), 1), 8 * parallelism
        )
        contributions = map_vectors(
            "vector", self._contributions, "array<double>", 2 * VEHICLES_PER_TASK
        )
        explained_df = (
            vectors_df.repartition(n_partitions, VEHICLE)
            .select(VEHICLE, *keep_cols, contributions.alias("shares"))
            .withColumn("base_value", lit(self.base_value).cast("double"))
            .select("*", posexplode("shares").alias("column_no", "contribution"))
        )
        return name_columns(explained_df.drop("shares"), features)

    def _contributions(self, vehicles: np.ndarray) -> np.ndarray:
        """Estimate Shapley values using one permutation and its reverse per background batch."""
        _, ranges = self.model.leaf_ranges
        vehicle_pass_masks = {
            feature: bounds.admit(vehicles[:, feature])
            for feature, bounds in ranges.items()
        }
        n_repeats = math.ceil(FEATURE_ORDERS / len(self.background))
        background = np.tile(self.background, (n_repeats, 1))
        rng = np.random.default_rng(self.seed)
        totals = np.zeros(vehicles.shape)
        for batch in np.array_split(background, FEATURE_ORDERS):
            permutation = rng.permutation(list(ranges)).tolist()
            background_fail_masks = {
                feature: ~bounds.admit(batch[:, feature])
                for feature, bounds in ranges.items()
            }
            for feature_order in (permutation, permutation[::-1]):
                self._walk(
                    feature_order,
                    vehicle_pass_masks,
                    background_fail_masks,
                    len(batch),
                    totals,
                )
        return totals / (2 * len(background))

    def _walk(
        self,
        feature_order: list[int],
        vehicle_pass_masks: dict[int, np.ndarray],
        background_fail_masks: dict[int, np.ndarray],
        n_rows: int,
        totals: np.ndarray,
    ) -> None:
        """Add each feature's marginal contribution along one permutation to ``totals``.

        Background values are replaced by the vehicles' values one feature at a time. A hybrid row
        reaches a leaf if the vehicle passes the splits on the replaced features and the background
        row passes the rest, so the margins of all pairs are a matrix product. Each replacement
        updates only the leaves whose path splits on that feature.
        """
        leaf_values, ranges = self.model.leaf_ranges
        vehicle_passes = np.ones((len(leaf_values), len(totals)), bool)
        fail_counts = np.zeros((len(leaf_values), n_rows), np.int16)
        for feature in feature_order:
            fail_counts[ranges[feature].leaves] += background_fail_masks[feature]
        margins = np.outer(leaf_values @ (fail_counts == 0), np.ones(len(totals)))
        coalition_value = sigmoid(margins).sum(axis=0)
        for feature in feature_order:
            leaf_idx = ranges[feature].leaves
            margins -= (
                leaf_values[leaf_idx] * (fail_counts[leaf_idx] == 0).T
            ) @ vehicle_passes[leaf_idx].astype(float)
            vehicle_passes[leaf_idx] &= vehicle_pass_masks[feature]
            fail_counts[leaf_idx] -= background_fail_masks[feature]
            margins += (
                leaf_values[leaf_idx] * (fail_counts[leaf_idx] == 0).T
            ) @ vehicle_passes[leaf_idx].astype(float)
            previous_value = coalition_value
            coalition_value = sigmoid(margins).sum(axis=0)
            totals[:, feature] += coalition_value - previous_value


def largest_contributions(contributions: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each vehicle's ``top_n`` contributions by magnitude; ``remainder`` sums the rest."""
    remainder_term = when(col("place") > top_n, col("contribution")).otherwise(0.0)
    return (
        contributions.withColumn(
            "place", place(F.abs("contribution").desc(), "feature", by=[VEHICLE])
        )
        .withColumn(
            "remainder", F.sum(remainder_term).over(Window.partitionBy(VEHICLE))
        )
        .filter(col("place") <= top_n)
    )


def cohort_importance(contributions: DataFrame, cohort_col: str) -> DataFrame:
    """Rank the features by their mean absolute contribution within each cohort."""
    return (
        contributions.groupBy(cohort_col, "feature")
        .agg(
            count("*").alias("n_vehicles"),
            avg(F.abs("contribution")).alias("importance"),
        )
        .withColumn("place", place(desc("importance"), "feature", by=[cohort_col]))
    )

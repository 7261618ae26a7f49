"""Build the labelled feature matrix for any split from a recipe fitted on the training split."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wearcast.layout import LABEL, SPLIT, TIME, VEHICLE, SensorLayout
from wearcast.operators.encoding import OneHotFlag, encode, fit_flags
from wearcast.operators.features import vehicle_features
from wearcast.operators.labels import binary_labels
from wearcast.operators.reshape import align_features
from wearcast.session import run_concurrently
from wearcast.validation import require_columns, require_unique

log = logging.getLogger(__name__)

SPLIT_KEYS = (SPLIT, VEHICLE)


@dataclass(frozen=True)
class ColumnNames:
    """Input column names for the vehicle, time and label. Outputs use the standard names."""

    vehicle: str = VEHICLE
    time: str = TIME
    label: str = LABEL

    def standardized(self, df: DataFrame) -> DataFrame:
        """Rename the configured columns to their standard names."""
        names = {self.vehicle: VEHICLE, self.time: TIME, self.label: LABEL}
        renames = {
            source: standard for source, standard in names.items() if source != standard
        }
        return df.withColumnsRenamed(renames) if renames else df


@dataclass(frozen=True)
class FeatureRecipe:
    """A feature matrix definition: ordered features, one-hot specification flags and sources."""

    features: tuple[str, ...]
    flags: tuple[OneHotFlag, ...]
    layout: SensorLayout | None = None
    names: ColumnNames = ColumnNames()

    @classmethod
    def fit(
        cls,
        train_readouts: DataFrame,
        train_specs: DataFrame,
        layout: SensorLayout | None = None,
        names: ColumnNames = ColumnNames(),
    ) -> FeatureRecipe:
        """Fit one-hot flags on the specifications and take the sensors from ``layout``.

        If no layout is given, use the standard fleet sensors present in the readouts.
        """
        readouts, specs = map(names.standardized, (train_readouts, train_specs))
        sensors = layout or SensorLayout.infer(readouts.columns)
        require_columns(readouts, sensors.sensors, "the readouts")
        if unused := set(readouts.columns) - {
            *SPLIT_KEYS,
            TIME,
            "load_no",
            *sensors.sensors,
        }:
            log.warning(
                "Readout columns outside the sensor layout: %s",
                ", ".join(sorted(unused)),
            )
        flags = tuple(
            fit_flags(specs, [name for name in specs.columns if name not in SPLIT_KEYS])
        )
        return cls(
            sensors.features + tuple(flag.name for flag in flags), flags, layout, names
        )

    def sensors_of(self, readouts: DataFrame) -> SensorLayout:
        """Return the recipe's sensors that are present in the readout columns."""
        columns = readouts.columns
        return (
            self.layout.present_in(columns)
            if self.layout
            else SensorLayout.infer(columns)
        )

    def unique_specs(
        self, specs: DataFrame, keys: Sequence[str] = SPLIT_KEYS
    ) -> DataFrame:
        """Prepare specifications for ``complete``, failing on duplicate keys to prevent fan-out."""
        return require_unique(
            self.names.standardized(specs), keys, "the specifications"
        )

    def numeric_features(
        self, readouts: DataFrame, keys: Sequence[str] = SPLIT_KEYS
    ) -> DataFrame:
        """Compute ``n_readouts`` and the sensor features per vehicle. Supports streaming input."""
        df = require_columns(
            self.names.standardized(readouts), [*keys, TIME], "the readouts"
        )
        return vehicle_features(df, keys, self.sensors_of(df), only=self.features)

    def complete(
        self, numeric_df: DataFrame, specs: DataFrame, keys: Sequence[str] = SPLIT_KEYS
    ) -> DataFrame:
        """Join the one-hot flags to ``numeric_features`` and put all features in recipe order.

        Vehicles without a specification row get null flags. Features are set to 0 if their
        sensor column is absent from the readouts.
        """
        joined = numeric_df.join(encode(specs, self.flags, keys), list(keys), "left")
        passthrough_cols = [
            name for name in numeric_df.columns if name not in self.features
        ]
        return align_features(joined, self.features, passthrough_cols)

    def matrix(
        self,
        readouts: DataFrame,
        outcomes: DataFrame,
        specs: DataFrame,
        keys: Sequence[str] = SPLIT_KEYS,
    ) -> DataFrame:
        """Return ``keys``, the features and the label for every vehicle that has readouts.

        Labels and specifications are joined after aggregating to one row per vehicle.
        """
        labels = binary_labels(self.names.standardized(outcomes), keys)
        _, specs = run_concurrently(
            readouts.sparkSession,
            [
                lambda: require_unique(labels, keys, "the labels"),
                lambda: self.unique_specs(specs, keys),
            ],
        )
        features = self.complete(self.numeric_features(readouts, keys), specs, keys)
        return features.drop("n_readouts").join(labels, list(keys), "left")

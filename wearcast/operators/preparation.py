"""Median imputation and standardization for methods that do not support missing values."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    forall,
    isnotnull,
    isnull,
    lit,
    posexplode,
    stddev_pop,
    try_divide,
    when,
)

from wearcast.functions import sql
from wearcast.functions.columns import double_array
from wearcast.layout import VEHICLE
from wearcast.operators.quantiles import column_quantiles
from wearcast.operators.reshape import name_columns, numbered_values
from wearcast.session import materialize


@dataclass(frozen=True)
class Imputer:
    """Impute missing values with each feature's exact median. All-missing features are dropped."""

    medians: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Imputer:
        return cls(column_quantiles(df, features, 0.5))

    @property
    def features(self) -> list[str]:
        return list(self.medians)

    def points(self, df: DataFrame, *keep_cols: str) -> DataFrame:
        """Select the vehicle ID, ``keep_cols`` and the imputed features as the array ``vector``."""
        imputed = sql.array(
            f"coalesce({sql.known(feature)}, {sql.double(median)})"
            for feature, median in self.medians.items()
        )
        return df.select(
            VEHICLE, *keep_cols, expr(imputed).cast("array<double>").alias("vector")
        )

    def values(self, df: DataFrame, *keep_cols: str) -> DataFrame:
        """Unpivot features to ``column_no``, the imputed ``value`` and a ``was_missing`` flag."""
        median = double_array(self.medians.values())[col("column_no")]
        return numbered_values(df, self.features, keep_cols).withColumns(
            {"was_missing": isnull("value"), "value": coalesce("value", median)}
        )


@dataclass(frozen=True)
class Scaler:
    """Standardize each element of ``vector`` by its mean and population standard deviation."""

    means: tuple[float, ...]
    stds: tuple[float, ...]

    @classmethod
    def fit(cls, points: DataFrame) -> Scaler:
        std = when(F.min("value") < F.max("value"), stddev_pop("value")).otherwise(0.0)
        elements = points.select(posexplode("vector").alias("column_no", "value"))
        moments = sorted(elements.groupBy("column_no").agg(avg("value"), std).collect())
        return cls(tuple(row[1] for row in moments), tuple(row[2] for row in moments))

    def z_score(self, value: Column, column_no: Column) -> Column:
        """Return the z-score of a feature value, or 0 if the feature is constant."""
        scaled = try_divide(
            value - double_array(self.means)[column_no],
            double_array(self.stds)[column_no],
        )
        return coalesce(scaled, lit(0.0))

    def transform(self, points: DataFrame) -> DataFrame:
        """Standardize ``vector``."""
        return points.withColumn("vector", F.transform("vector", self.z_score))


def imputed_points(
    df: DataFrame, features: Sequence[str], *keep_cols: str
) -> DataFrame:
    """Materialize the vehicle ID, ``keep_cols`` and ``vector``, imputed with medians from ``df``."""
    return materialize(Imputer.fit(df, features).points(df, *keep_cols))


def standardized(points: DataFrame) -> DataFrame:
    """Fit a scaler on ``points`` and use it to standardize ``vector``."""
    return Scaler.fit(points).transform(points)


def standardized_values(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return ``was_missing``, the ``imputed`` value and its z-score ``z`` per vehicle and feature."""
    imputer = Imputer.fit(df, features)
    scaler = Scaler.fit(imputer.points(df))
    values = imputer.values(df, VEHICLE).select(
        VEHICLE,
        "column_no",
        "was_missing",
        col("value").alias("imputed"),
        scaler.z_score(col("value"), col("column_no")).alias("z"),
    )
    return name_columns(values, imputer.features)


def is_complete(vector: Column | str) -> Column:
    """Check that a vector has no missing values, which must be encoded as nulls."""
    return forall(vector, isnotnull)

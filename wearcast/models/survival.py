"""A survival model of the time to repair that accounts for right-censored vehicles."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    concat,
    exp,
    expr,
    lit,
    zeroifnull,
    zip_with,
)

from wearcast.functions import sql
from wearcast.functions.columns import double_array
from wearcast.layout import VEHICLE
from wearcast.models.cox import fit_cox
from wearcast.operators.encoding import OneHotFlag
from wearcast.operators.joins import lookup
from wearcast.operators.ordering import running_totals
from wearcast.operators.preparation import Imputer, Scaler
from wearcast.session import materialize
from wearcast.sources import files
from wearcast.sources.outputs import Outputs, is_unfinished
from wearcast.validation import InputError

HORIZON = 6.0

_DETAILS = "model.json"
_BASELINE = "baseline_hazard"


def _build_input_vectors(
    vehicles: DataFrame,
    imputer: Imputer,
    scaler: Scaler,
    flags: Sequence[OneHotFlag],
    *keep_cols: str,
) -> DataFrame:
    """Return the id, ``keep_cols`` and a ``vector`` of standardized features and one-hot flags.

    Null flags are filled with 0.
    """
    flags_sql = sql.array(f"coalesce({sql.quoted(flag.name)}, 0)" for flag in flags)
    flagged_df = vehicles.withColumn("_flags", expr(flags_sql).cast("array<double>"))
    scaled_df = scaler.transform(imputer.points(flagged_df, *keep_cols, "_flags"))
    return scaled_df.withColumn("vector", concat("vector", "_flags")).drop("_flags")


@dataclass(frozen=True)
class SurvivalModel:
    """A Cox model over imputed, standardized features followed by one-hot specification flags."""

    imputer: Imputer
    scaler: Scaler
    flags: tuple[OneHotFlag, ...]
    coefficients: tuple[float, ...]
    baseline: DataFrame

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: Sequence[str], flags: Sequence[OneHotFlag]
    ) -> SurvivalModel:
        """Fit the model on vehicles that were ``repaired`` (1) or censored (0) at ``time``."""
        imputer = Imputer.fit(train_df, features)
        scaler = Scaler.fit(imputer.points(train_df))
        vectors_df = materialize(
            _build_input_vectors(train_df, imputer, scaler, flags, "time", "repaired")
        )
        coefficients, baseline = fit_cox(vectors_df, len(imputer.features) + len(flags))
        return cls(
            imputer, scaler, tuple(flags), tuple(coefficients.tolist()), baseline
        )

    def risks(
        self, vehicles: DataFrame, horizon: float = HORIZON, *keep_cols: str
    ) -> DataFrame:
        """Predict each vehicle's ``relative_hazard`` and ``failure_probability`` over the horizon.

        The horizon starts at the vehicle's ``age``; the probability is null if the age is missing.
        """
        if not 0 < horizon < float("inf"):
            raise ValueError(f"The horizon must be a positive length, not {horizon}")
        terms = zip_with(
            "vector", double_array(self.coefficients), lambda x, weight: x * weight
        )
        relative_hazard = exp(aggregate(terms, lit(0.0), lambda acc, term: acc + term))
        vectors_df = _build_input_vectors(
            vehicles, self.imputer, self.scaler, self.flags, *keep_cols, "age"
        )
        scored_df = vectors_df.select(
            VEHICLE, *keep_cols, "age", relative_hazard.alias("relative_hazard")
        )
        hazard_df = self._hazard_ahead(
            vehicles.select("age").dropna().distinct(), horizon
        )
        probability_sql = "if(hazard = 0, 0D, -expm1(-relative_hazard * hazard)) AS failure_probability"
        return lookup(scored_df, hazard_df, ["age"], "left").selectExpr(
            *scored_df.columns, probability_sql
        )

    def _hazard_ahead(self, ages: DataFrame, horizon: float) -> DataFrame:
        """Sum the baseline ``hazard`` over ``(age, age + horizon]`` using running totals."""
        endpoints_sql = (
            f"stack(2, age, -1, age + {sql.double(horizon)}, 1) AS (time, sign)"
        )
        timeline_df = self.baseline.unionByName(
            ages.selectExpr("age", endpoints_sql), allowMissingColumns=True
        )
        increments = {name: zeroifnull(name) for name in ("n_repairs", "hazard")}
        interval_hazard_sql = "if(sum(sign * n_repairs_so_far) = 0, 0D, sum(sign * hazard_so_far)) AS hazard"
        cumulative_df = running_totals(
            timeline_df, [], ["time", "sign", "age"], increments
        )
        return (
            cumulative_df.dropna(subset="age")
            .groupBy("age")
            .agg(expr(interval_hazard_sql))
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model, overwriting any existing one. ``load`` rejects incomplete writes."""
        feature_names = [*self.imputer.features, *(flag.name for flag in self.flags)]
        metadata = {
            "coefficients": dict(zip(feature_names, self.coefficients)),
            "flags": self.flags,
        }
        outputs = Outputs(spark, model_dir)
        with outputs.as_one_set():
            outputs.json(
                _DETAILS, metadata | asdict(self.imputer) | asdict(self.scaler)
            )
            outputs.table(_BASELINE, self.baseline)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> SurvivalModel:
        """Load a saved model. The training data is not required."""
        if is_unfinished(spark, model_dir):
            raise InputError(f"The model in {model_dir} was not written completely")
        metadata = files.read_json(spark, files.child(model_dir, _DETAILS))
        return cls(
            Imputer(metadata["medians"]),
            Scaler(tuple(metadata["means"]), tuple(metadata["stds"])),
            tuple(OneHotFlag(*flag) for flag in metadata["flags"]),
            tuple(metadata["coefficients"].values()),
            spark.read.parquet(files.child(model_dir, _BASELINE)),
        )

"""Jobs that train alternatives to the stored model: a challenger and a survival model."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from wearcast.functions.columns import known
from wearcast.functions.decisions import CANDIDATE_THRESHOLDS, is_labelled
from wearcast.layout import (
    DECLARED_LENGTH,
    LABEL,
    SPLIT,
    STUDY_LENGTH,
    VEHICLE,
    SensorLayout,
    add_suffixes,
)
from wearcast.models import dependence, selection
from wearcast.models.bundle import ModelBundle, save_versions
from wearcast.models.growth import BoostingSettings
from wearcast.models.survival import HORIZON, SurvivalModel
from wearcast.operators import confusion, encoding, thresholds
from wearcast.operators.features import vehicle_features
from wearcast.operators.matrix import SPLIT_KEYS
from wearcast.plans import inputs
from wearcast.plans.explanation import KEY_FEATURES
from wearcast.session import materialize
from wearcast.sources.outputs import Outputs
from wearcast.validation import require_unique


def _union_model_reports(
    models: Mapping[str, ModelBundle], report: Callable[[str, ModelBundle], DataFrame]
) -> DataFrame:
    reports = (
        report(*item).withColumn("model_name", lit(item[0])) for item in models.items()
    )
    return reduce(DataFrame.union, reports)


def challenge_stored_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    settings: BoostingSettings = selection.BASELINE_SETTINGS,
    without: Sequence[str] = (STUDY_LENGTH,),
    varied: Sequence[str] = KEY_FEATURES,
    fn_cost: int | None = None,
    fp_cost: int | None = None,
) -> DataFrame:
    """Train a challenger without some features, and promote it only if its cost is lower.

    Study length is excluded by default because it leaks the target. Each model uses its lowest-cost
    threshold on the validation split; the test split is never used for selection. Writes both
    models' ``metrics`` and partial ``dependence`` on the ``varied`` features, and the winner's
    ``decisions``. Both models are saved as new versions under ``models``; passing that directory as
    ``model_dir`` loads the latest winner.
    """
    stored = inputs.load_stored_model(spark, data_dir, model_dir)
    fleet = inputs.read_fleet_features(
        spark, data_dir, [*stored.ensemble.features, *without, *varied]
    )
    features = [name for name in stored.ensemble.features if name not in without]
    fitted = selection.fit_balanced(
        inputs.filter_splits(fleet, "train"), features, settings
    )
    challenger = replace(stored, ensemble=fitted.ensemble, settings=fitted.settings)
    models = {"stored": stored, "challenger": challenger}

    scored = inputs.filter_splits(fleet, "validation", "test")
    for name, model in models.items():
        scored = model.ensemble.score(scored, f"{name}_proba")
    scored = materialize(
        scored.select(VEHICLE, SPLIT, "y_true", *add_suffixes(models, ["proba"]))
    )

    def get_labelled_scores(name: str, _: ModelBundle) -> DataFrame:
        return scored.filter(is_labelled()).selectExpr(
            SPLIT, "y_true", f"{name}_proba AS y_proba"
        )

    costs = stored.costs.overridden(fn_cost, fp_cost)
    validation = inputs.filter_splits(
        _union_model_reports(models, get_labelled_scores), "validation"
    )
    best_by_model = dict.fromkeys(models, (0, CANDIDATE_THRESHOLDS[0]))
    sweep_results = thresholds.sweep(validation, ["model_name"], costs=costs)
    for row in sweep_results.filter("place = 1").collect():
        best_by_model[row.model_name] = row.cost, row.threshold
    winner = min(models, key=lambda name: best_by_model[name][0])
    for name, (_, threshold) in best_by_model.items():
        models[name] = replace(models[name], threshold=threshold, costs=costs)

    def compute_metrics(name: str, model: ModelBundle) -> DataFrame:
        return confusion.evaluate_predictions(
            get_labelled_scores(name, model), [SPLIT], model.threshold, costs
        )

    def compute_dependence(_: str, model: ModelBundle) -> DataFrame:
        return dependence.partial_dependence_curves(
            model.ensemble, inputs.filter_splits(fleet, "test"), varied
        )

    decision_cols = {
        f"{name}_threshold": lit(model.threshold) for name, model in models.items()
    }
    decision_cols["promoted"] = lit(winner == "challenger")
    decision_cols["y_pred"] = (col(f"{winner}_proba") >= models[winner].threshold).cast(
        "int"
    )
    outputs = Outputs(spark, output_dir)
    with outputs.as_one_set():
        written = outputs.tables(
            decisions=lambda: scored.withColumns(decision_cols),
            metrics=lambda: _union_model_reports(models, compute_metrics),
            dependence=lambda: _union_model_reports(models, compute_dependence),
        )
        save_versions(spark, outputs.path("models"), models, winner)
    return written["decisions"]


def train_survival_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon: float = HORIZON,
) -> DataFrame:
    """Fit a time-to-repair model and predict each vehicle's failure probability within the horizon.

    The features are the counter slopes, mean histogram centroids and specification flags. The model
    is fit on training vehicles with a known outcome and study length, flagged as ``fitted``. Saves
    the ``model``, then reloads it to compute and write ``risks``.
    """
    readouts = inputs.readouts(spark, data_dir)
    keys = list(SPLIT_KEYS)
    specs = require_unique(inputs.specs(spark, data_dir), keys, "the specifications")
    outcomes = require_unique(
        inputs.read_train_outcomes(spark, data_dir), [VEHICLE], "the outcomes"
    )
    targets = outcomes.select(lit("train"), VEHICLE, known(DECLARED_LENGTH), LABEL)
    layout = SensorLayout.infer(readouts.columns)
    features = add_suffixes(layout.counters, ["slope"]) + add_suffixes(
        layout.families, ["centroid_mean"]
    )
    flags = encoding.fit_flags(inputs.filter_splits(specs, "train"))
    vehicles = materialize(
        vehicle_features(readouts, keys, layout, [*features, STUDY_LENGTH])
        .withColumnRenamed(STUDY_LENGTH, "age")
        .join(encoding.encode(specs, flags, keys), keys, "left")
        .join(targets.toDF(*keys, "time", "repaired"), keys, "left")
        .withColumn("fitted", expr("time IS NOT NULL AND (repaired IN (0, 1)) IS TRUE"))
    )

    outputs = Outputs(spark, output_dir)
    with outputs.as_one_set():
        fitted = SurvivalModel.fit(vehicles.filter("fitted"), features, flags)
        fitted.save(spark, outputs.path("model"))
        model = SurvivalModel.load(spark, outputs.path("model"))
        risks = model.risks(vehicles, horizon, SPLIT, "fitted")
        return outputs.table("risks", risks.select(SPLIT, *risks.drop(SPLIT).columns))

"""Tests for the challenger and survival models."""

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.support import STUMP, create_df, load, collect_sorted, uses_jobs
from wearcast.functions.decisions import CANDIDATE_THRESHOLDS, Costs
from wearcast.layout import FLEET_FEATURES, SPEC_COLUMNS, STUDY_LENGTH
from wearcast.models import bundle
from wearcast.models.bundle import ModelBundle
from wearcast.models.cox import fit_cox
from wearcast.models.growth import BoostingSettings
from wearcast.models.survival import SurvivalModel
from wearcast.models.trees import TreeEnsemble
from wearcast.plans import alternatives as jobs
from wearcast.plans.inputs_sql import NUMERIC_FEATURES, SCORED_FLEET
from wearcast.sources import files
from wearcast.validation import InputError


def reference_cox(covariates, times, repaired):
    """Fit a Cox model by Newton's method, with an explicit risk set for each repair event."""
    at_risk = times >= times[repaired, None]
    coefficients = np.zeros(covariates.shape[1])
    for _ in range(60):
        weights = at_risk * np.exp(covariates @ coefficients)
        weights /= weights.sum(axis=1, keepdims=True)
        means = weights @ covariates
        gradient = (covariates[repaired] - means).sum(axis=0) - coefficients
        neg_hessian = (
            covariates.T * weights.sum(axis=0)
        ) @ covariates - means.T @ means
        step = np.linalg.solve(neg_hessian + np.eye(len(gradient)), gradient)
        coefficients += step / max(1, 2 * np.abs(step).max())
    return coefficients


def test_proportional_hazards_with_heavy_ties_across_blocks_and_batches(scattered):
    session = scattered.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    rng = np.random.default_rng(0)
    covariates = np.c_[rng.normal(size=(500, 2)), rng.random(500) < 0.02, np.ones(500)]
    lifetimes = np.ceil(rng.exponential(20 * np.exp(-covariates @ [1.5, -0.5, 5, 0])))
    times = np.minimum(lifetimes, 25)
    repaired = lifetimes <= 25
    rows = zip(range(500), times, repaired.astype(int), covariates.tolist())
    schema = "vehicle_id long, time double, repaired int, vector array<double>"

    coefficients, baseline_df = fit_cox(create_df(session, schema, rows), 4)
    np.testing.assert_allclose(
        coefficients, reference_cox(covariates, times, repaired), atol=1e-9
    )
    hazards = np.exp(covariates @ coefficients)
    assert collect_sorted(baseline_df) == [
        pytest.approx((time, count, count / hazards[times >= time].sum()))
        for time, count in zip(*np.unique(times[repaired], return_counts=True))
    ]


@pytest.mark.parametrize("n_studied", [0, 2])
def test_failure_probability_is_zero_without_repair_events(spark, n_studied):
    rows = [
        (0, 5, 0, 1, None, 2),
        (1, 9, 0, 3, None, None),
        (2, None, None, None, 1, 4),
    ]
    schema = (
        "vehicle_id long, time double, repaired int, x double, y double, age double"
    )
    vehicles_df = create_df(spark, schema, rows)
    model = SurvivalModel.fit(
        vehicles_df.where(f"vehicle_id < {n_studied}"), ["x", "y"], []
    )
    assert collect_sorted(model.risks(vehicles_df)) == [
        (0, 2, 1, 0),
        (1, None, 1, None),
        (2, 4, 1, 0),
    ]


@uses_jobs(jobs.train_survival_model)
def test_survival_risks_match_reference_fit(runs, database, data_dir):
    keys = ["split", "vehicle_id"]
    wide = (
        database.sql(NUMERIC_FEATURES)
        .df()
        .pivot(index=keys, columns="feature", values="value")
    )
    outcomes = (
        load(data_dir, "train_tte")
        .assign(split="train")
        .set_index(keys)
        .reindex(wide.index)
    )
    times = outcomes.length_of_study_time_step
    labels = outcomes.in_study_repair
    train_mask = np.isfinite(times) & labels.isin([0, 1])
    numeric = wide.filter(regex="_slope|_centroid_mean")
    numeric = numeric.fillna(numeric[train_mask].median())
    numeric = (numeric - numeric[train_mask].mean()) / numeric[train_mask].std(
        ddof=0
    ).replace(0, np.nan)
    specs = load(data_dir, "vehicle_specs").set_index(keys)[list(SPEC_COLUMNS)]
    one_hot = pd.get_dummies(specs)[
        pd.get_dummies(specs.loc["train"], drop_first=True).columns
    ]
    covariates = numeric.join(one_hot.astype(float)).fillna(0).to_numpy()

    train_times = times[train_mask].to_numpy()
    repaired = (labels[train_mask] == 1).to_numpy()
    hazards = np.exp(
        covariates @ reference_cox(covariates[train_mask], train_times, repaired)
    )
    baseline = 1 / ((train_times >= train_times[repaired, None]) @ hazards[train_mask])
    ages = wide[[STUDY_LENGTH]].to_numpy()
    horizon_hazard = (
        (ages < train_times[repaired]) & (train_times[repaired] <= ages + 6)
    ) @ baseline
    risks = runs[jobs.train_survival_model].set_index(keys).sort_index()
    assert (
        list(risks.fitted) == list(train_mask) and (risks.failure_probability > 0).any()
    )
    np.testing.assert_allclose(risks.relative_hazard, hazards, rtol=1e-7)
    probabilities = np.where(
        np.isnan(ages[:, 0]), np.nan, 1 - np.exp(-hazards * horizon_hazard)
    )
    np.testing.assert_allclose(risks.failure_probability, probabilities, rtol=1e-7)


@uses_jobs(jobs.challenge_stored_model)
def test_selects_model_with_lowest_validation_cost(runs, database, spark):
    job = jobs.challenge_stored_model
    decisions = runs[job].merge(
        database.sql(SCORED_FLEET).df()[["vehicle_id", "y_proba"]]
    )
    np.testing.assert_allclose(decisions.stored_proba, decisions.y_proba)
    labelled = decisions[decisions.y_true.isin([0, 1])]
    assert brute_force.roc_auc(labelled.y_true, labelled.challenger_proba) > 0.72

    validation = labelled[labelled.split == "validation"]
    min_costs = {}
    for name in ("stored", "challenger"):
        flagged = validation[[f"{name}_proba"]].to_numpy() >= CANDIDATE_THRESHOLDS
        costs = np.where(validation[["y_true"]] == 1, 50 * ~flagged, flagged).sum(
            axis=0
        )
        min_costs[name] = costs.min()
        assert set(decisions[f"{name}_threshold"]) == {
            CANDIDATE_THRESHOLDS[costs.argmin()]
        }
    best_model = min(min_costs, key=min_costs.get)
    threshold = decisions[f"{best_model}_threshold"][0]
    assert set(decisions.promoted) == {best_model == "challenger"}
    assert list(decisions.y_pred) == list(decisions[f"{best_model}_proba"] >= threshold)
    metrics = runs.written(job, "metrics").query("split == 'validation'")
    assert dict(zip(metrics.model_name, metrics.cost)) == min_costs
    assert len(runs.written(job, "dependence").groupby(["model_name", "feature"])) == 8
    assert (
        ModelBundle.load(spark, str(runs.folder(job) / "models")).threshold == threshold
    )


def test_promotion_is_atomic_and_tie_keeps_stored_model(
    spark, data_dir, tmp_path, monkeypatch
):
    models_dir = str(tmp_path / "models")
    write_text = files.write_text
    stump = ModelBundle(TreeEnsemble(FLEET_FEATURES, [STUMP]))
    bundle.save_versions(spark, models_dir, {"first": stump}, "first")

    def run_challenge(**options):
        options = {
            "settings": BoostingSettings(12, 3, 0.25),
            "varied": ["s171_0_r2"],
        } | options
        result_df = jobs.challenge_stored_model(
            spark, str(data_dir), str(tmp_path), models_dir, **options
        )
        return result_df.first().promoted

    def interrupt_promotion_write(session, path, content):
        if bundle.SERVICE_FOLDER in path:
            raise KeyboardInterrupt
        write_text(session, path, content)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "write_text", interrupt_promotion_write)
        run_challenge(fn_cost=9)
    assert len(ModelBundle.load(spark, models_dir).ensemble.trees) == 1

    assert run_challenge(fn_cost=9) and not run_challenge()
    serving_model = ModelBundle.load(spark, models_dir)
    assert (serving_model.settings.n_trees, serving_model.costs) == (12, Costs(9, 1))
    assert bundle.load_features(spark, models_dir) == [
        x for x in FLEET_FEATURES if x != STUDY_LENGTH
    ]
    assert files.list_names(spark, f"{models_dir}/in_service") == [
        "000001_first",
        "000002_challenger",
        "000003_stored",
    ]
    with pytest.raises(InputError, match="mileage"):
        run_challenge(without=["mileage"])

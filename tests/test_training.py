"""Tests for gradient boosting, model selection and model persistence."""

from dataclasses import replace
from types import SimpleNamespace
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.support import STUMP, create_df, load, collect_sorted, to_pandas
from wearcast.functions.decisions import Costs
from wearcast.models import bundle, growth
from wearcast.models.bundle import ModelBundle
from wearcast.models.growth import BoostingSettings
from wearcast.models.serving import decide
from wearcast.models.trees import TreeEnsemble
from wearcast.operators.encoding import OneHotFlag
from wearcast.sources.outputs import Outputs
from wearcast.validation import InputError

FEATURES = ["level", "gappy", "rare", "constant"]


@pytest.fixture(scope="module")
def examples():
    """Generate examples whose failure label depends on a level, a rare flag and missingness."""
    rng = np.random.default_rng(0)
    df = pd.DataFrame(
        {
            "vehicle_id": np.arange(900),
            "level": rng.integers(20, size=900).astype(float),
            "gappy": rng.choice([0, 1, 2, np.nan, np.inf], 900),
            "rare": (rng.random(900) < 0.03).astype(float),
            "constant": 1.0,
        }
    )
    margin = (df.level - 14) / 3 + 2 * ~np.isfinite(df.gappy) + 4 * df.rare
    return df.assign(y_true=(rng.logistic(size=900) < margin).astype(int))


def reference_boosting(values, labels, settings):
    """Return fitted probabilities from sequential second-order boosting with exact greedy splits."""
    weights = np.where(labels, settings.positive_weight, 1)
    prior_odds = (weights[labels == 1].sum() + 0.5) / (sum(labels == 0) + 0.5)
    margins = np.full(len(labels), np.log(prior_odds))

    def grow_node(mask, depth, g, h):
        candidate_splits = [
            (mask & goes_left, mask & ~goes_left)
            for column in values.T
            for threshold in np.unique(column[~np.isnan(column)])
            for goes_left in (column <= threshold, ~(column > threshold))
        ]
        valid_splits = [
            split
            for split in candidate_splits
            if min(h[child_mask].sum() for child_mask in split)
            >= settings.min_leaf_weight
        ]
        options = [(mask,), *(valid_splits if depth < settings.max_depth else [])]
        best_split = max(
            options,
            key=lambda masks: sum(g[m].sum() ** 2 / (h[m].sum() + 1) for m in masks),
        )
        if len(best_split) == 1:
            margins[mask] -= (
                settings.learning_rate * g[mask].sum() / (h[mask].sum() + 1)
            )
            return
        for child_mask in best_split:
            grow_node(child_mask, depth + 1, g, h)

    for _ in range(settings.n_trees):
        proba = 1 / (1 + np.exp(-margins))
        grow_node(
            labels >= 0, 0, weights * (proba - labels), weights * proba * (1 - proba)
        )
    return 1 / (1 + np.exp(-margins))


@pytest.mark.parametrize(("n_rows", "additions"), [(40, 5), (4_000, 3)])
def test_large_block_builds_exact_histograms_from_feature_pairs(
    monkeypatch, n_rows, additions
):
    rng = np.random.default_rng(0)
    settings = BoostingSettings(1, 3, 0.1, 1.0, 1.0, max_bins=7)
    bins = rng.integers(8, size=(5, n_rows), dtype=np.uint8)
    labels = rng.random(n_rows) < 0.3
    block = growth.TrainingBlock(bins, labels, np.arange(n_rows, dtype=np.uint64), {})

    def build_histogram(tree):
        return dict(
            growth.build_histograms(block, np.zeros(n_rows), [tree], {0}, settings)
        )[0]

    tree = growth.grow_level(
        growth.PartialTree(0), build_histogram(growth.PartialTree(0)), 5, settings
    )
    *_, feature, last_left_bin, missing_left = tree.nodes[0]
    goes_right = np.where(
        bins[feature] == 0, not missing_left, bins[feature] > last_left_bin
    )
    expected = np.zeros((2, 5, 8), complex)
    for child, row, label in zip(goes_right.astype(int), bins.T, labels):
        expected[child, range(5), row] += 0.5 - label + 0.25j

    spy_add = Mock(wraps=np.add)
    monkeypatch.setattr(growth, "np", SimpleNamespace(**vars(np) | {"add": spy_add}))
    np.testing.assert_array_equal(build_histogram(tree), expected)
    assert spy_add.at.call_count == additions


@pytest.mark.parametrize(("bits", "share"), [(0, 1 / 8), (22, 3 / 8), (52, 7 / 8)])
def test_histogram_packing_is_lossless_and_reduces_shuffle_size(bits, share):
    quantized = np.random.default_rng(0).integers(-(2**bits), 2**bits, (2, 5, 4, 32))
    histogram = (quantized[0] + 1j * abs(quantized[1])).swapaxes(
        0, 1
    ) * growth.GRADIENT_STEP
    packed = growth.PackedHistogram.of(histogram)
    np.testing.assert_array_equal(packed.unpacked(), histogram)
    assert len(packed.planes) == share * histogram.nbytes


def test_scoring_routes_threshold_ties_right_and_missing_values_to_default_branch(
    spark,
):
    values = [1.9, 2.0, None, float("nan"), float("-inf")]
    df = create_df(spark, "n int, x double", enumerate(values))
    model = ModelBundle(TreeEnsemble(["x"], [STUMP]))
    decisions = collect_sorted(decide(df, model), "n", "failure_imminent")
    assert [alarm for _, alarm in decisions] == [False, True, True, True, True]
    with pytest.raises(InputError, match="x"):
        decide(df.drop("x"), model)


def test_bundle_save_overwrites_and_load_detects_interrupted_write(spark, tmp_path):
    model_dir = str(tmp_path)
    ModelBundle(TreeEnsemble(["old"], [STUMP] * 3)).save(spark, model_dir)
    flags = (OneHotFlag("spec_0", "cät 1"),)
    saved = ModelBundle(
        TreeEnsemble(["x", "y"], [STUMP]), BoostingSettings(), flags, 0.3, Costs(9, 2)
    )
    saved.save(spark, model_dir)
    loaded = ModelBundle.load(spark, model_dir)
    assert replace(loaded, ensemble=saved.ensemble) == saved
    assert loaded.ensemble.features == ("x", "y")
    np.testing.assert_array_equal(loaded.ensemble.trees, [STUMP])

    with pytest.raises(KeyboardInterrupt), Outputs(spark, model_dir).as_one_set():
        raise KeyboardInterrupt
    with pytest.raises(InputError, match="not written completely"):
        ModelBundle.load(spark, model_dir)


@pytest.mark.parametrize(
    ("feature", "left"), [("x", 0), ("x", 2), ("x", 7), ("unlisted", 1)]
)
def test_bundle_load_rejects_malformed_trees(spark, tmp_path, feature, left):
    leaf = (None, None, None, None, None, 1.0, None)
    trees = [(0, [(feature, 1.0, left, 2, True, None, None), leaf, leaf])]
    outputs = Outputs(spark, str(tmp_path))
    outputs.table("model_trees.parquet", create_df(spark, bundle.TREES_SCHEMA, trees))
    outputs.table(
        "model_features.parquet", create_df(spark, bundle.FEATURES_SCHEMA, [("x", 0)])
    )
    with pytest.raises(InputError, match="[Tt]ree 0"):
        ModelBundle.load(spark, str(tmp_path))


def held_out_auc(scores):
    held_out = scores[(scores.split != "train") & scores.y_true.isin([0, 1])]
    return brute_force.roc_auc(held_out.y_true, held_out.y_proba)


@pytest.fixture(scope="module")
def train_labels(data_dir):
    train = load(data_dir, "fleet_features").query(
        "split == 'train' and in_study_repair in (0, 1)"
    )
    return train.in_study_repair

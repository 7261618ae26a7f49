"""Save and load a model together with its serving metadata.

A model folder contains the ``model_trees`` and ``model_features`` tables. Folders written by this
module also contain ``model.json`` (settings and feature recipe) and ``threshold.json``. A
versioned folder contains several model folders and resolves to the active version.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, posexplode

from wearcast.functions.decisions import DEFAULT_COSTS, PRODUCTION_THRESHOLD, Costs
from wearcast.layout import SensorLayout
from wearcast.models.growth import BoostingSettings
from wearcast.models.trees import LEAF, MAX_FEATURES, MAX_NODES, NODE, TreeEnsemble
from wearcast.operators.encoding import OneHotFlag, flags_from_names
from wearcast.operators.matrix import ColumnNames, FeatureRecipe
from wearcast.session import run_concurrently, create_literal_frame
from wearcast.sources import files
from wearcast.sources.outputs import Outputs, is_unfinished
from wearcast.sources.tables import table_path
from wearcast.validation import InputError, collect_bounded

DETAILS_FILE = "model.json"
THRESHOLD_FILE = "threshold.json"
SERVICE_FOLDER = "in_service"
FEATURES_SCHEMA = "feature string, feature_no bigint"
TREES_SCHEMA = """
    tree_no bigint,
    nodes array<struct<feature string, split_value double, left_node int, right_node int,
                       missing_left boolean, leaf_value double, gain double>>"""


@dataclass(frozen=True)
class ModelBundle:
    """A tree ensemble with its ordered features and decision policy."""

    ensemble: TreeEnsemble
    settings: BoostingSettings | None = None
    flags: tuple[OneHotFlag, ...] | None = None
    threshold: float = PRODUCTION_THRESHOLD
    costs: Costs = DEFAULT_COSTS
    layout: SensorLayout | None = None
    names: ColumnNames = ColumnNames()

    def with_recipe(self, recipe: FeatureRecipe) -> ModelBundle:
        """Return a copy configured to build the same features as the training recipe."""
        return replace(
            self, flags=recipe.flags, layout=recipe.layout, names=recipe.names
        )

    @property
    def recipe(self) -> FeatureRecipe:
        """The recipe for building the model's features from readouts and specifications."""
        features = self.ensemble.features
        flags = self.flags or tuple(flags_from_names(features))
        return FeatureRecipe(features, flags, self.layout, self.names)

    @property
    def policy(self) -> dict[str, float]:
        """The decision threshold and costs, as stored in the threshold file."""
        return {"best_threshold": self.threshold, **asdict(self.costs)}

    def verdict(self, probability: Column) -> dict[str, Column]:
        """Return the prediction columns: failure probability, decision and threshold used."""
        return {
            "failure_probability": probability,
            "failure_imminent": probability >= self.threshold,
            "threshold_used": lit(self.threshold),
        }

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the bundle, overwriting any existing one. A partial write cannot be loaded."""
        features = self.ensemble.features
        trees = enumerate(_node_records(tree, features) for tree in self.ensemble.trees)
        tables = {
            "model_trees.parquet": create_literal_frame(spark, trees, TREES_SCHEMA),
            "model_features.parquet": create_literal_frame(
                spark, zip(features, itertools.count()), FEATURES_SCHEMA
            ),
        }
        outputs = Outputs(spark, folder)
        with outputs.as_one_set():
            for name, df in tables.items():
                outputs.table(name, df.coalesce(1))
            metadata = {
                "settings": self.settings and asdict(self.settings),
                "flags": self.recipe.flags,
                "layout": self.layout and asdict(self.layout),
                "names": asdict(self.names),
            }
            outputs.json(DETAILS_FILE, metadata)
            outputs.json(THRESHOLD_FILE, self.policy)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ModelBundle:
        """Load a bundle, defaulting to the production threshold if there is no threshold file."""
        folder = _active_version_path(spark, folder)
        if is_unfinished(spark, folder):
            raise InputError(f"The model in {folder} was not written completely")
        metadata, policy = (
            files.read_json(spark, path) if files.exists(spark, path) else {}
            for path in (
                files.child(folder, DETAILS_FILE),
                files.child(folder, THRESHOLD_FILE),
            )
        )
        threshold = policy.pop("best_threshold", PRODUCTION_THRESHOLD)
        return cls(
            _load_ensemble(spark, folder),
            (
                BoostingSettings(**metadata["settings"])
                if metadata.get("settings")
                else None
            ),
            tuple(OneHotFlag(*flag) for flag in metadata.get("flags", ())),
            threshold,
            Costs(**policy),
            _parse_layout(**metadata["layout"]) if metadata.get("layout") else None,
            ColumnNames(**metadata.get("names", {})),
        )


def save_versions(
    spark: SparkSession,
    folder: str,
    models: Mapping[str, ModelBundle],
    active_name: str,
) -> None:
    """Save each model to a versioned folder as ``{version}_{name}`` and activate ``active_name``.

    Activation happens last, by creating a single empty marker file. An interrupted call leaves
    the previous model active, and the next call overwrites the partial output. Committed versions
    are never modified.
    """
    version = len(files.list_names(spark, files.child(folder, SERVICE_FOLDER))) + 1
    for name, model in models.items():
        model.save(spark, files.child(folder, f"{version:06d}_{name}"))
    files.write_text(
        spark, files.child(folder, SERVICE_FOLDER, f"{version:06d}_{active_name}"), ""
    )


def _active_version_path(spark: SparkSession, folder: str) -> str:
    return files.child(
        folder, *files.list_names(spark, files.child(folder, SERVICE_FOLDER))[-1:]
    )


def _parse_layout(
    counters: list[str], families: Mapping[str, list[str]]
) -> SensorLayout:
    return SensorLayout(
        tuple(counters), {name: tuple(bins) for name, bins in families.items()}
    )


def _node_records(tree: np.ndarray, features: Sequence[str]) -> list[tuple]:
    return [
        (
            (None, None, None, None, None, value, None)
            if feature == LEAF
            else (features[feature], threshold, left, right, missing_left, None, gain)
        )
        for feature, threshold, left, right, missing_left, value, gain in tree.tolist()
    ]


def load_features(spark: SparkSession, folder: str) -> list[str]:
    """Load the ordered feature names from a model folder."""
    path = table_path(_active_version_path(spark, folder), "model_features")
    features_df = spark.read.schema(FEATURES_SCHEMA).parquet(path)
    features = collect_bounded(features_df, MAX_FEATURES, "features in the model")
    return features.sort_by([("feature_no", "ascending"), ("feature", "ascending")])[
        0
    ].to_pylist()


def _load_ensemble(spark: SparkSession, folder: str) -> TreeEnsemble:
    nodes_df = (
        spark.read.schema(TREES_SCHEMA)
        .parquet(table_path(folder, "model_trees"))
        .select("tree_no", posexplode("nodes").alias("node_no", "node"))
        .select("tree_no", "node_no", "node.*")
    )
    features, nodes = run_concurrently(
        spark,
        [
            lambda: load_features(spark, folder),
            lambda: collect_bounded(nodes_df, MAX_NODES, "nodes in the model"),
        ],
    )
    feature_indices = {feature: index for index, feature in enumerate(features)}
    sorted_nodes = nodes.sort_by(
        [("tree_no", "ascending"), ("node_no", "ascending")]
    ).to_pylist()
    trees = [
        _parse_tree(tree_no, list(tree_nodes), feature_indices)
        for tree_no, tree_nodes in itertools.groupby(
            sorted_nodes, lambda node: node["tree_no"]
        )
    ]
    return TreeEnsemble(features, trees)


def _parse_tree(
    tree_no: int, nodes: list[dict], feature_indices: Mapping[str, int]
) -> np.ndarray:
    records, children = [], []
    for node in nodes:
        split = [
            node[key]
            for key in ("split_value", "left_node", "right_node", "missing_left")
        ]
        if node["feature"] is None and node["leaf_value"] is not None:
            records.append((LEAF, 0.0, 0, 0, False, node["leaf_value"], 0.0))
        elif node["feature"] in feature_indices and None not in split:
            records.append(
                (feature_indices[node["feature"]], *split, 0.0, node["gain"] or 0.0)
            )
            children += [node["left_node"], node["right_node"]]
        else:
            raise InputError(
                f"Tree {tree_no} has an incomplete node or unlisted feature: {node}"
            )
    if len(set(children) & set(range(1, len(nodes)))) < len(children):
        raise InputError(f"The nodes of tree {tree_no} don't form a tree")
    return np.array(records, NODE)

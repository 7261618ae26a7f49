"""Brute-force, single-machine reference implementations used to verify the library."""

import csv
import json
import math
import re

import numpy as np
import pandas as pd

from tests.support import load
from wearcast.layout import FLEET_FEATURES

FEATURES = list(FLEET_FEATURES)


def known(table, features=FEATURES):
    values = table[list(features)].astype(float)
    return values.where(np.isfinite(values))


def imputed(table, features=FEATURES):
    values = known(table, features).dropna(axis=1, how="all")
    return values.fillna(values.median())


def standardized(values):
    return ((values - values.mean()) / values.std(ddof=0)).loc[:, values.nunique() > 1]


def add_error_type(scored):
    flagged = scored.y_proba >= 0.51
    conditions = [flagged & (scored.y_true == 0), ~flagged & (scored.y_true == 1)]
    return scored.assign(error_type=np.select(conditions, ["FP", "FN"], "Correct"))


def cases(data_dir):
    return add_error_type(load(data_dir, "review_cases")).sort_values(
        "vehicle_id", ignore_index=True
    )


def predict(trees, values):
    """Predict probabilities with the stored trees. Missing feature values must be NaN."""
    columns = {name: values[name].to_numpy() for name in values}
    margins = np.zeros(len(values))

    def traverse(nodes, node_id, rows):
        node = nodes[int(node_id)]
        if node["feature"] is None:
            margins[rows] += node["leaf_value"]
            return
        value = columns[node["feature"]][rows]
        left_mask = np.where(
            np.isnan(value), node["missing_left"], value < node["split_value"]
        )
        traverse(nodes, node["left_node"], rows[left_mask])
        traverse(nodes, node["right_node"], rows[~left_mask])

    for nodes in trees.nodes:
        traverse(nodes, 0, np.arange(len(values)))
    return 1 / (1 + np.exp(-margins))


def score_test_rows(data_dir):
    fleet = load(data_dir, "fleet_features").rename(
        columns={"in_study_repair": "y_true"}
    )
    test = fleet[fleet.split == "test"].sort_values("vehicle_id", ignore_index=True)
    return add_error_type(
        test.assign(y_proba=predict(load(data_dir, "model_trees"), known(test)))
    )


def roc_auc(labels, scores):
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return np.mean(np.sign(scores[labels == 1, None] - scores[labels == 0]) + 1) / 2


def average_precision(labels, scores):
    labels, scores = np.asarray(labels), np.asarray(scores)
    return np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])


def mann_whitney(first, second):
    """Return the U statistic of the first sample and its two-sided p-value."""
    first = first.dropna().to_numpy()
    second = second.dropna().to_numpy()
    n_pairs = len(first) * len(second)
    n = len(first) + len(second)
    if not n_pairs:
        return np.nan, np.nan
    u = (np.sign(first[:, None] - second) + 1).sum() / 2
    tie_counts = np.unique(np.concatenate([first, second]), return_counts=True)[1]
    if len(tie_counts) == 1:
        return u, 1.0
    variance = (
        n_pairs / 12 * (n + 1 - (tie_counts**3 - tie_counts).sum() / (n * (n - 1)))
    )
    return u, min(
        1.0, math.erfc((abs(u - n_pairs / 2) - 0.5) / math.sqrt(2 * variance))
    )


def mutual_information(values, labels):
    values = np.asarray(values)
    labels = np.asarray(labels) == "FN"
    digamma = np.cumsum([0, -np.euler_gamma, *(1 / np.arange(1, len(values)))])
    terms = []
    for value, label in zip(values, labels):
        dists = np.abs(values - value)
        class_dists = np.sort(dists[labels == label])
        radius = class_dists[min(3, len(class_dists) - 1)]
        n_same_class = (class_dists <= radius).sum() - 1
        n_neighbors = (dists <= radius).sum() - 1
        terms.append(
            digamma[n_same_class] - digamma[len(class_dists)] - digamma[n_neighbors]
        )
    return max(0.0, digamma[len(values)] + np.mean(terms))


def principal_components(values):
    scaled = standardized(values).to_numpy()
    variances, components = np.linalg.eigh(scaled.T @ scaled)
    components = components[:, [-1, -2]]
    components *= np.sign(
        components[np.abs(components).round(12).argmax(axis=0), [0, 1]]
    )
    return scaled @ components, variances[[-1, -2]] / variances.sum()


def distances_from(vectors, vector):
    return np.sqrt(np.square(vectors - vector).sum(axis=1))


def neighbors(ids, vectors, k=15):
    ids, vectors = np.asarray(ids), np.ascontiguousarray(vectors, float)
    edges = []
    for query_id, vector in zip(ids, vectors):
        dists = distances_from(vectors, vector)
        nearest = [i for i in np.lexsort((ids, dists))[: k + 1] if ids[i] != query_id][
            :k
        ]
        edges += [
            (query_id, rank, ids[i], dists[i])
            for rank, i in enumerate(nearest, start=1)
        ]
    return pd.DataFrame(
        edges, columns=["vehicle_id", "place", "neighbor_id", "distance"]
    )


def dbscan(ids, vectors, radius=1.2, min_points=10):
    ids, vectors = np.asarray(ids), np.asarray(vectors, float)
    adjacency = np.array(
        [distances_from(vectors, vector) <= radius for vector in vectors]
    )
    is_core = adjacency.sum(axis=1) >= min_points
    labels = np.full(len(ids), -1)
    for seed in np.argsort(ids):
        if is_core[seed] and labels[seed] < 0:
            members = np.arange(len(ids)) == seed
            while (
                (expanded := adjacency[members & is_core].any(axis=0)) != members
            ).any():
                members = expanded
            labels[members & (labels < 0)] = labels.max() + 1
    return pd.DataFrame(
        {
            "vehicle_id": ids,
            "n_near": adjacency.sum(axis=1),
            "is_core": is_core,
            "cluster": labels,
        }
    )


def best_inertia(vectors, k, n_init=10):
    vectors, rng, inertias = np.asarray(vectors), np.random.default_rng(1), []
    for _ in range(n_init):
        centers = [rng.choice(vectors)]
        while len(centers) < k:
            weights = (
                np.min([distances_from(vectors, center) for center in centers], axis=0)
                ** 2
            )
            centers.append(rng.choice(vectors, p=weights / weights.sum()))
        for _ in range(60):
            dists = np.array([distances_from(vectors, center) for center in centers])
            centers = [
                vectors[dists.argmin(axis=0) == i].mean(axis=0) for i in range(k)
            ]
        inertias.append((dists.min(axis=0) ** 2).sum())
    return min(inertias)


def parse_request(body, features):
    """Parse a request body into feature rows, or return its error kind."""
    try:
        payload = json.loads(
            body, parse_constant=lambda name: math.nan if name == "NaN" else name
        )
    except (TypeError, ValueError):
        return "invalid"
    if isinstance(payload, list) or (
        isinstance(payload, dict) and "data" not in payload
    ):
        return "no_data"
    data = payload["data"] if isinstance(payload, dict) else None
    if not (
        isinstance(data, list) and data and all(isinstance(row, dict) for row in data)
    ):
        return "invalid"
    rows = [[row.get(feature) for feature in features] for row in data]
    if any(isinstance(value, str | list | dict) for row in rows for value in row):
        return "invalid"
    if not all(any(feature in row for row in data) for feature in features):
        return "invalid"
    return [
        [v if v is None or not math.isfinite(v) else float(v) for v in row]
        for row in rows
    ]


def score_requests(requests, trees):
    """Deduplicate and score requests, returning one row per prediction or error."""
    rows, feature_rows = [], []
    for request in requests.drop_duplicates("request_id").itertuples():
        parsed = parse_request(request.body, FEATURES)
        if isinstance(parsed, str):
            rows.append((request.request_id, -1, parsed))
        else:
            rows += [
                (request.request_id, row_no, None) for row_no in range(len(parsed))
            ]
            feature_rows += parsed
    result = pd.DataFrame(rows, columns=["request_id", "row_no", "error_kind"])
    valid = result.row_no >= 0
    probabilities = pd.Series(
        predict(trees, known(pd.DataFrame(feature_rows, columns=FEATURES))),
        valid[valid].index,
    )
    result.insert(2, "failure_probability", probabilities)
    result.insert(3, "failure_imminent", (probabilities >= 0.51).astype("boolean"))
    result.insert(4, "threshold_used", np.where(valid, 0.51, np.nan))
    return result


def read_upload_files(lines):
    """Return the header, valid rows by line number and reject count of each file with a header."""
    number_re = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")

    def is_valid(header, fields):
        vehicle_id = dict(zip(header, fields)).get("vehicle_id", "")
        return (
            len(fields) == len(header)
            and re.fullmatch("[+-]?[0-9]+", vehicle_id)
            and -(2**63) <= int(vehicle_id) < 2**63
            and all(
                not f or n.startswith("spec_") or number_re.fullmatch(f)
                for n, f in zip(header, fields)
            )
        )

    parsed = {}
    for path, file in lines.groupby("file_path"):
        texts = {
            line.line_no: line.line_text.removesuffix("\r")
            for line in file.itertuples()
        }
        rows = {
            line_no: next(csv.reader([text])) for line_no, text in texts.items() if text
        }
        if header := rows.pop(1, None):
            valid = {
                line_no: fields
                for line_no, fields in rows.items()
                if is_valid(header, fields)
            }
            parsed[path] = (header, valid, len(rows) - len(valid))
    return parsed


def anomaly_scores(vectors, n_trees=100):
    rng = np.random.default_rng(7)
    sample_size = min(256, len(vectors))
    path_lengths = np.zeros(len(vectors))

    def average_path_length(n):
        return 2 * sum(1 / k for k in range(1, n)) - 2 * (n - 1) / n

    def split_node(sample, rows, depth):
        varying_axes = np.flatnonzero(np.ptp(sample, axis=0))
        if depth == math.ceil(math.log2(sample_size)) or not len(varying_axes):
            path_lengths[rows] += depth + average_path_length(len(sample))
            return
        axis = rng.choice(varying_axes)
        split = rng.uniform(sample[:, axis].min(), sample[:, axis].max())
        split_node(
            sample[sample[:, axis] <= split],
            rows[vectors[rows, axis] <= split],
            depth + 1,
        )
        split_node(
            sample[sample[:, axis] > split],
            rows[vectors[rows, axis] > split],
            depth + 1,
        )

    for _ in range(n_trees):
        split_node(
            rng.choice(vectors, sample_size, replace=False), np.arange(len(vectors)), 0
        )
    return 2 ** (-path_lengths / n_trees / average_path_length(sample_size))

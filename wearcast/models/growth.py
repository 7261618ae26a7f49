"""Task-level steps of a boosting pass: build per-block histograms and find splits from their sum.

A partial tree stores its nodes in heap order: the children of node ``i`` are
``2i + 1`` and ``2i + 2``.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from wearcast.functions.columns import SEED
from wearcast.functions.vectors import chunk_slices, sigmoid
from wearcast.models.trees import LEAF, leaves

# Bin indices fit in one byte. Bin 0 is reserved for missing values; the rest cover value ranges.
MAX_BINS = 255
MAX_DEPTH = 10

# Gradients are quantized to multiples of this step so that their sums are exact. This makes the
# model independent of the partitioning and of the order in which partial sums are merged.
GRADIENT_STEP = 2.0**-16

# Rows accumulated per chunk, small enough to fit in the CPU cache.
_CACHED_ROWS = 32_768

# Minimum block rows per cell for two features to share a joint histogram.
_ROWS_PER_JOINT_CELL = 1.5

# Template for a new node. Its `feature` marks it as open: not yet split or finalized as a leaf.
_OPEN = -2
_CHILD = np.array(
    (0.0, 0.0, _OPEN, 0, False),
    [
        ("value", np.float64),
        ("gain", np.float32),
        ("feature", np.int16),
        ("last_left_bin", np.uint8),
        ("missing_left", np.bool_),
    ],
)


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient-boosted trees with logistic loss.

    ``min_leaf_weight`` is the minimum Hessian sum in a leaf, and ``l2_penalty`` shrinks leaf
    values. Rows and features are resampled for each tree. A feature's non-missing values are
    bucketed into at most ``max_bins`` quantile bins. More bins allow splits closer to the
    extremes but make split finding more expensive.
    """

    n_trees: int = 300
    max_depth: int = 5
    learning_rate: float = 0.05
    row_sample: float = 0.8
    feature_sample: float = 0.8
    min_leaf_weight: float = 1
    positive_weight: float = 1.0
    l2_penalty: float = 1.0
    seed: int = SEED
    max_bins: int = 31

    def __post_init__(self) -> None:
        positive_params = (
            self.n_trees,
            self.learning_rate,
            self.positive_weight,
            self.l2_penalty,
        )
        fractions = (self.row_sample, self.feature_sample)
        within_limits = (
            1 <= self.max_depth <= MAX_DEPTH and 2 <= self.max_bins <= MAX_BINS
        )
        if (
            min(*positive_params, *fractions) <= 0
            or max(fractions) > 1
            or not within_limits
        ):
            raise ValueError(f"Settings out of range: {self}")


class TrainingBlock(NamedTuple):
    """A block of training rows with binned features, labels, sampling keys and margins.

    ``bins`` is feature-major. ``tickets`` are the random keys used for row sampling. ``margins``
    holds the raw scores from the completed trees of each model still in training.
    """

    bins: np.ndarray
    labels: np.ndarray
    tickets: np.ndarray
    margins: dict[int, np.ndarray]


class PartialTree(NamedTuple):
    """A tree grown one level per pass. Nodes are stored as bytes for cheap serialization."""

    number: int
    depth: int = 0
    is_growing: bool = True
    heap: bytes = _CHILD.tobytes()

    @property
    def nodes(self) -> np.ndarray:
        return np.frombuffer(self.heap, _CHILD.dtype)

    @property
    def open_nodes(self) -> np.ndarray:
        """Indices of the nodes at the deepest level, which the next pass may split."""
        return np.flatnonzero(self.nodes["feature"] == _OPEN)

    def draw(
        self, n_features: int, settings: BoostingSettings
    ) -> tuple[np.uint64, np.ndarray]:
        """Return this tree's row-sampling hash multiplier and sampled feature indices."""
        hasher = hashlib.shake_128(f"{settings.seed} {self.number}".encode())
        hashes = np.frombuffer(hasher.digest(8 * (n_features + 1)), "<u8")
        n_sampled = max(1, int(n_features * settings.feature_sample))
        return hashes[0] | np.uint64(1), np.sort(hashes[1:].argsort()[:n_sampled])

    def nodes_of(self, bins: np.ndarray) -> np.ndarray:
        """Return the index of the node that each row currently falls into.

        Every split is evaluated on all rows, since comparing contiguous bytes is far cheaper than
        indexed lookups.
        """
        nodes = self.nodes
        dtype = np.min_scalar_type(len(nodes)).type
        internal = np.flatnonzero(nodes["feature"] >= 0)[::-1]
        node_ids = {0: np.zeros(bins.shape[1], dtype)}
        for i, (*_, feature, cutoff, missing_left) in zip(
            internal.tolist(), nodes[internal].tolist()
        ):
            left, right = (
                node_ids.pop(child, dtype(child)) for child in (2 * i + 1, 2 * i + 2)
            )
            # Subtracting 1 wraps the missing-value bin (0) around to the largest uint8.
            goes_right = (
                bins[feature] > cutoff if missing_left else bins[feature] - 1 >= cutoff
            )
            node_ids[i] = left + goes_right.view(np.uint8) * (right - left)
        return node_ids[0]

    def as_tree(self, bin_edges: np.ndarray) -> np.ndarray:
        """Convert to a finished tree, using the upper ``bin_edges`` as split thresholds."""
        internal = np.flatnonzero(self.nodes["feature"] >= 0)
        splits = self.nodes[internal]
        used_ids = np.append(0, 2 * internal[:, None] + [1, 2])
        tree = leaves(self.nodes["value"][used_ids])
        split_idx = np.searchsorted(used_ids, internal)
        for field in ("feature", "missing_left", "gain"):
            tree[field][split_idx] = splits[field]
        tree["threshold"][split_idx] = bin_edges[
            splits["feature"], splits["last_left_bin"] - 1
        ]
        tree["left"][split_idx], tree["right"][split_idx] = (
            np.arange(1, len(used_ids)).reshape(-1, 2).T
        )
        return tree


def build_histograms(
    block: TrainingBlock,
    margins: np.ndarray,
    partial_trees: Sequence[PartialTree],
    tree_numbers: Collection[int],
    settings: BoostingSettings,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the block's histogram by open node, feature and bin for each of ``tree_numbers``.

    Each tree is fitted to the residual loss of all earlier trees in their current state. The
    gradient and Hessian are packed as the real and imaginary parts of a complex number.
    """
    weights = np.where(block.labels, settings.positive_weight, 1.0) / GRADIENT_STEP
    labels = block.labels.astype(float)
    last_tree_no = max(tree_numbers)
    derivatives = np.empty(len(labels), complex)
    for tree in itertools.takewhile(
        lambda tree: tree.number <= last_tree_no, partial_trees
    ):
        node_ids = tree.nodes_of(block.bins)
        if tree.number in tree_numbers:
            multiplier, features = tree.draw(len(block.bins), settings)
            is_sampled = (block.tickets * multiplier) >> np.uint64(
                40
            ) < settings.row_sample * 2**24
            # Only sampled rows in open nodes (the deepest level) get a non-zero weight.
            masked_weights = weights * (is_sampled & (node_ids >= 2**tree.depth - 1))
            probabilities = sigmoid(margins)
            np.rint((probabilities - labels) * masked_weights, out=derivatives.real)
            np.rint(
                probabilities * (1 - probabilities) * masked_weights,
                out=derivatives.imag,
            )

            open_nodes = tree.open_nodes
            slots = np.zeros(len(tree.nodes), np.uint16)
            slots[open_nodes] = np.arange(len(open_nodes))
            columns = [block.bins[feature] for feature in features]
            shape = len(open_nodes), settings.max_bins + 1
            sums = _binned_sums(columns, slots.take(node_ids), derivatives, shape)
            yield tree.number, sums.swapaxes(0, 1) * GRADIENT_STEP
        margins = margins + tree.nodes["value"].take(node_ids)


def _binned_sums(
    columns: Sequence[np.ndarray],
    slots: np.ndarray,
    values: np.ndarray,
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum the integer-valued ``values`` by column, node slot and bin.

    The scatter-add dominates the cost, so with enough rows each pair of columns shares a joint
    histogram whose marginals give the sums for both.
    """
    n_slots, n_bins = shape
    sums = np.zeros((len(columns), *shape), complex)
    n_cells = n_slots * n_bins**2
    n_paired = (
        len(columns) // 2 * 2 if len(slots) >= _ROWS_PER_JOINT_CELL * n_cells else 0
    )
    if n_paired:
        dtype = np.promote_types(np.min_scalar_type(n_cells), slots.dtype)
        offsets = slots.astype(dtype) * n_bins
        ones = np.ones(n_bins, complex)
        joint = np.empty((*shape, n_bins), complex)
        cells = np.empty(len(slots), dtype)
        for i in range(0, n_paired, 2):
            np.add(offsets, columns[i], out=cells)
            cells *= n_bins
            cells += columns[i + 1]
            joint.view(np.uint8).fill(0)
            for chunk in chunk_slices(len(cells), _CACHED_ROWS):
                np.add.at(joint.ravel(), cells[chunk].astype(np.intp), values[chunk])
            sums[i], sums[i + 1] = joint @ ones, ones @ joint
    if n_paired < len(columns):
        offsets = slots.astype(np.intp) * n_bins
        for column_sums, bins in zip(sums[n_paired:], columns[n_paired:]):
            np.add.at(column_sums.ravel(), offsets + bins, values)
    return sums


class PackedHistogram(NamedTuple):
    """A histogram losslessly encoded for the shuffle as integer multiples of ``GRADIENT_STEP``.

    Values are zigzag-encoded and split into byte planes by significance. The high-order planes
    then form runs of zeros, which either compress well or are dropped.
    """

    shape: tuple[int, ...]
    planes: bytes

    @classmethod
    def of(cls, histogram: np.ndarray) -> PackedHistogram:
        quantized = (histogram.ravel().view(float) / GRADIENT_STEP).astype(np.int64)
        zigzag = ((quantized << 1) ^ (quantized >> 63)).astype("<i8", copy=False)
        n_bytes = int(zigzag.max()).bit_length() // 8 + 1
        return cls(
            histogram.shape,
            zigzag.view(np.uint8).reshape(-1, 8).T[:n_bytes].copy().tobytes(),
        )

    def unpacked(self) -> np.ndarray:
        buffer = np.zeros((2 * math.prod(self.shape), 8), np.uint8)
        for i, plane in enumerate(
            np.frombuffer(self.planes, np.uint8).reshape(-1, len(buffer))
        ):
            buffer[:, i] = plane
        zigzag = buffer.view("<i8").ravel()
        return (
            (((zigzag >> 1) ^ -(zigzag & 1)) * GRADIENT_STEP)
            .view(complex)
            .reshape(self.shape)
        )


def grow_level(
    tree: PartialTree,
    histogram: np.ndarray,
    n_features: int,
    settings: BoostingSettings,
) -> PartialTree:
    """Split each open node to maximize the second-order gain (Chen and Guestrin, 2016).

    Every bin boundary is evaluated with missing values sent both left and right. Nodes with no
    positive-gain split become leaves.
    """
    n_slots, n_columns, n_bins = histogram.shape
    cumulative = histogram.cumsum(axis=2)
    totals = cumulative[:, 0, -1]
    left = np.stack([cumulative, cumulative - histogram[:, :, :1]], axis=1)
    left[..., 0] = 0
    left = left.reshape(n_slots, -1)
    right = totals[:, None] - left

    def leaf_score(sums: np.ndarray) -> np.ndarray:
        return sums.real * sums.real / (sums.imag + settings.l2_penalty)

    def leaf_value(sums: np.ndarray) -> np.ndarray:
        return -settings.learning_rate * sums.real / (sums.imag + settings.l2_penalty)

    meets_min_weight = np.minimum(left.imag, right.imag) >= settings.min_leaf_weight
    split_scores = (leaf_score(left) + leaf_score(right)) * meets_min_weight
    gain = split_scores.max(axis=1) - leaf_score(totals)
    slots = np.flatnonzero(gain > 0)
    best_splits = split_scores[slots].argmax(axis=1)
    missing_side, column, last_left_bin = np.unravel_index(
        best_splits, (2, n_columns, n_bins)
    )

    open_nodes = tree.open_nodes
    depth = tree.depth + 1
    parents = open_nodes[slots]
    nodes = np.frombuffer(
        bytearray(tree.heap + _CHILD.tobytes() * 2**depth), _CHILD.dtype
    )
    nodes["feature"][nodes["feature"] == _OPEN] = LEAF
    nodes["feature"][parents] = tree.draw(n_features, settings)[1][column]
    nodes["last_left_bin"][parents] = last_left_bin
    nodes["missing_left"][parents] = missing_side == 0
    nodes["gain"][parents] = gain[slots]
    nodes["value"][open_nodes] = leaf_value(totals)
    for children, sums in ((2 * parents + 1, left), (2 * parents + 2, right)):
        nodes["feature"][children] = _OPEN
        nodes["value"][children] = leaf_value(sums[slots, best_splits])
    is_growing = len(slots) > 0 and depth < settings.max_depth
    return PartialTree(tree.number, depth, is_growing, nodes.tobytes())

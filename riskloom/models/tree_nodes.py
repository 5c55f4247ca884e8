"""Array-based classification trees and the per-task operations on batches of binned rows.

Nodes are stored in level order, so the children of the n-th internal node are at indices 2n - 1
and 2n. A batch is a byte matrix with one column per data row, starting with one matrix row per
feature. In a *bootstrap sample* matrix, the last two matrix rows hold the label and the number of
times each data row was sampled.
"""

from __future__ import annotations

import struct
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from riskloom.functions.arrays import take_unchecked
from riskloom.models.turns import SplitMasks, build_route

N_BINS = 32
LEAF = -1
# Bins above ``bin`` go to the right child. ``counts`` holds bootstrap counts for classes 0 and 1.
NODE_DTYPE = np.dtype(
    [("feature", "<i2"), ("bin", "u1"), ("level", "u1"), ("counts", "<i8", 2)]
)

_BIN_BITS = N_BINS.bit_length() - 1
_SHAPE_HEADER = "<II"
_ROUNDING_TOLERANCE = 1e-12
# The cost of bitwise traversal doubles with each level, so deeper levels are traversed per row.
_LEVELS_BY_BITS = 8


def pack_matrix(matrix: np.ndarray) -> bytes:
    """Serialise and compress a byte matrix for storage in a binary column."""
    return struct.pack(_SHAPE_HEADER, *matrix.shape) + pa.compress(
        matrix.tobytes(), "zstd", asbytes=True
    )


def unpacked(content: bytes) -> np.ndarray:
    height, width = struct.unpack_from(_SHAPE_HEADER, content)
    buffer = pa.decompress(
        content[struct.calcsize(_SHAPE_HEADER) :], height * width, "zstd", asbytes=True
    )
    return np.frombuffer(buffer, np.uint8).reshape(height, width)


def to_byte_planes(values: np.ndarray) -> np.ndarray:
    """Return a byte matrix with one column per value, a layout that compresses well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T


def from_byte_planes(planes: np.ndarray, dtype: np.dtype | type) -> np.ndarray:
    return planes.T.copy().view(dtype).ravel()


def left_children(tree: np.ndarray) -> np.ndarray:
    """Return the index of each node's left child. A leaf maps to itself."""
    is_internal = tree["feature"] != LEAF
    return np.where(is_internal, 2 * np.cumsum(is_internal) - 1, np.arange(len(tree)))


def node_paths(tree: np.ndarray) -> list[tuple]:
    """Return the decision path to each node. Equal paths select the same rows in any tree."""
    paths = [()]
    for path, feature, split_bin in zip(
        paths, tree["feature"].tolist(), tree["bin"].tolist()
    ):
        if feature != LEAF:
            paths += [(*path, feature, split_bin, 0), (*path, feature, split_bin, 1)]
    return paths


class LeafFinder:
    """Precomputed traversal of one tree, for assigning many batches of rows to leaves."""

    def __init__(self, tree: np.ndarray):
        is_internal = tree["feature"] != LEAF
        depth = int(tree["level"][-1] - tree["level"][0])
        self._features = np.maximum(tree["feature"], 0).astype(np.intp)
        self._lefts = left_children(tree)
        self._limits = np.where(is_internal, tree["bin"], N_BINS)
        self._n_walked = max(depth - _LEVELS_BY_BITS, 0)
        top_nodes = np.zeros(0, np.intp)
        frontier = np.zeros(1, np.intp)
        for _ in range(depth - self._n_walked):
            top_nodes = np.append(top_nodes, frontier)
            frontier = (
                self._lefts[frontier, None] + is_internal[frontier, None] * [0, 1]
            ).ravel()
        self._route = build_route(self._features[top_nodes], self._limits[top_nodes])
        self._ends = frontier

    def leaves(
        self, masks: SplitMasks, row_idx: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the leaf index of every row, or only of the rows in ``row_idx``."""
        return self._walked(masks, self.top(masks), row_idx)

    def top(self, masks: SplitMasks) -> np.ndarray:
        """Return each row's frontier index after bitwise traversal of the top levels."""
        return masks.frontier(self._route)

    def look_up(
        self,
        values: np.ndarray,
        masks: SplitMasks,
        frontier_idx: np.ndarray,
        row_idx: np.ndarray | None = None,
    ) -> np.ndarray:
        """Look up each row's leaf in the per-node ``values``, given the result of :meth:`top`."""
        if self._n_walked:
            return values.take(self._walked(masks, frontier_idx, row_idx))
        return take_unchecked(
            values.take(self._ends),
            frontier_idx if row_idx is None else take_unchecked(frontier_idx, row_idx),
        )

    def _walked(
        self, masks: SplitMasks, frontier_idx: np.ndarray, row_idx: np.ndarray | None
    ) -> np.ndarray:
        node_idx = self._ends.take(
            frontier_idx if row_idx is None else frontier_idx.take(row_idx)
        )
        if self._n_walked:
            feature_offsets = self._features * len(frontier_idx)
            row_idx = np.arange(len(frontier_idx)) if row_idx is None else row_idx
            for _ in range(self._n_walked):
                bins = masks.columns.take(feature_offsets.take(node_idx) + row_idx)
                node_idx = self._lefts.take(node_idx) + (
                    bins > self._limits.take(node_idx)
                )
        return node_idx


def new_leaves(level: int, counts: np.ndarray) -> np.ndarray:
    leaves = np.zeros(len(counts), NODE_DTYPE)
    leaves["feature"], leaves["level"], leaves["counts"] = LEAF, level, counts
    return leaves


def prune_tree(tree: np.ndarray, max_depth: int) -> np.ndarray:
    pruned = tree[tree["level"] <= max_depth]
    at_max_depth = pruned["level"] == max_depth
    pruned["feature"][at_max_depth], pruned["bin"][at_max_depth] = LEAF, 0
    return pruned


def chances(tree: np.ndarray, positive_weight: float) -> np.ndarray:
    negatives, positives = (tree["counts"] * [1, positive_weight]).T
    return positives / np.where(positives > 0, negatives + positives, 1)


class SplitRules(NamedTuple):
    """Tree growth parameters. Each node uses the best Gini split of ``n_tried`` random features."""

    n_features: int
    n_tried: int
    max_depth: int
    min_leaf_rows: int
    positive_weight: float

    def splittable(self, tree: np.ndarray) -> np.ndarray:
        is_impure = (tree["counts"][:, 0] > 0) & (tree["counts"][:, 1] > 0)
        return is_impure & (tree["feature"] == LEAF) & (tree["level"] < self.max_depth)

    def draw_features(self, n_nodes: int, rng: np.random.Generator) -> np.ndarray:
        return rng.random((n_nodes, self.n_features)).argsort(axis=1)[:, : self.n_tried]

    def histogram(
        self,
        sample: np.ndarray,
        row_idx: np.ndarray,
        node_idx: np.ndarray,
        candidate_features: np.ndarray,
        counts: np.ndarray | None = None,
    ) -> np.ndarray:
        """Sum the bootstrap counts of the given rows by candidate feature, label, node and bin.

        If ``counts`` is given, the result is accumulated into it in place.
        """
        n_rows = sample.shape[1]
        label_stride = len(candidate_features) * N_BINS
        bins = sample.ravel()
        hist_offsets = take_unchecked(sample[-2], row_idx).astype(
            np.intp
        ) * label_stride + (node_idx << _BIN_BITS)
        weights = take_unchecked(sample[-1], row_idx).astype(np.uint32)
        if counts is None:
            counts = np.zeros(
                (self.n_tried, 2, len(candidate_features), N_BINS), np.uint32
            )
        for hist, feature_offsets in zip(
            counts.reshape(self.n_tried, -1), candidate_features.T * n_rows
        ):
            np.add.at(
                hist,
                hist_offsets
                + take_unchecked(
                    bins, take_unchecked(feature_offsets, node_idx) + row_idx
                ),
                weights,
            )
        return counts

    def split(
        self, nodes: np.ndarray, candidate_features: np.ndarray, histogram: np.ndarray
    ) -> np.ndarray:
        """Set each node's class counts and best split in place, and return the new child nodes."""
        totals = histogram[0].sum(axis=2, dtype=np.int64)
        prefix_sums = np.cumsum(totals, axis=1) - totals
        impurity = self._impurity(totals)
        min_impurity = impurity * (1 - _ROUNDING_TOLERANCE)
        best_left = np.zeros_like(totals)
        for features, counts in zip(
            candidate_features.T, histogram.reshape(self.n_tried, 2, -1)
        ):
            nonempty_bins = np.flatnonzero((counts[0] | counts[1]) > 0)
            node_idx = nonempty_bins // N_BINS
            left = counts.take(nonempty_bins, 1).cumsum(
                axis=1, dtype=np.int64
            ) - prefix_sums.take(node_idx, 1)
            right = totals.take(node_idx, 1) - left
            split_impurity = self._impurity(left) + self._impurity(right)
            split_impurity[
                np.minimum(np.add(*left), np.add(*right)) < self.min_leaf_rows
            ] = np.inf
            is_better = split_impurity < min_impurity.take(node_idx)
            np.minimum.at(min_impurity, node_idx, split_impurity)
            best = np.flatnonzero(
                is_better & (split_impurity == min_impurity.take(node_idx))
            )
            best = best[np.diff(node_idx[best], prepend=-1) > 0]
            improved = node_idx[best]
            nodes["feature"][improved], nodes["bin"][improved] = (
                features[improved],
                nonempty_bins[best] % N_BINS,
            )
            best_left[:, improved] = left[:, best]
        nodes["counts"] = totals.T
        child_counts = np.hstack([best_left.T, (totals - best_left).T])[
            nodes["feature"] != LEAF
        ]
        return new_leaves(nodes["level"][0] + 1, child_counts.reshape(-1, 2))

    def grow(
        self, root: np.ndarray, sample: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Grow the full subtree under ``root`` from the rows that reach it."""
        levels = [root.copy()]
        node_idx = np.zeros(sample.shape[1], np.intp)
        sample = np.ascontiguousarray(sample)
        row_idx = np.arange(len(node_idx))
        while (is_open := self.splittable(levels[-1])).any():
            # Rows in nodes with no valid split have node index -1 and are filtered out here.
            row_idx, node_idx = select_open_node_rows(
                np.append(is_open, False), row_idx, node_idx
            )
            parents = levels[-1][is_open]
            candidate_features = self.draw_features(len(parents), rng)
            children = self.split(
                parents,
                candidate_features,
                self.histogram(sample, row_idx, node_idx, candidate_features),
            )
            levels[-1][is_open] = parents
            levels.append(children)
            is_split = parents["feature"] != LEAF
            feature_offsets = (
                np.maximum(parents["feature"], 0).astype(np.intp) * sample.shape[1]
            )
            bins = sample.take(feature_offsets.take(node_idx) + row_idx)
            goes_right = bins > np.where(is_split, parents["bin"], N_BINS).take(
                node_idx
            )
            node_idx = (
                np.where(is_split, 2 * np.cumsum(is_split) - 2, -1).take(node_idx)
                + goes_right
            )
        return np.concatenate(levels)

    def gains(self, tree: np.ndarray) -> np.ndarray:
        """Return the total impurity decrease for each feature."""
        internal_idx = np.flatnonzero(tree["feature"] != LEAF)
        impurity = self._impurity(tree["counts"].T)
        decrease = impurity[internal_idx] - impurity[1::2] - impurity[2::2]
        return np.bincount(
            tree["feature"][internal_idx], decrease, self.n_features
        ).astype(float)

    def _impurity(self, counts: np.ndarray) -> np.ndarray:
        """Return the Gini impurity multiplied by the total sample weight."""
        negatives = counts[0].astype(float)
        positives = counts[1] * self.positive_weight
        return (
            2
            * negatives
            * positives
            / np.maximum(negatives + positives, _ROUNDING_TOLERANCE)
        )


def select_open_node_rows(
    is_open: np.ndarray, row_idx: np.ndarray, node_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of rows in open nodes, and each row's node index among the open nodes."""
    if not (in_open_node := is_open.take(node_idx)).all():
        selected_idx = np.flatnonzero(in_open_node)
        row_idx = row_idx.take(selected_idx)
        node_idx = node_idx.take(selected_idx)
    return row_idx, (np.cumsum(is_open) - 1).take(node_idx)

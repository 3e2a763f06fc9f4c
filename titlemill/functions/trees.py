"""Decision trees over binned features, stored as NumPy structured arrays for use on executors.

Nodes are stored in breadth-first order. A row goes to a node's ``left`` child if its binned value
for ``feature`` is at most ``bin``, and to ``left + 1`` otherwise. ``path`` encodes the branches
from the root as bits and, for a given seed and tree, fully determines a node's candidate features.
A tree is therefore the same wherever its subtrees are built, and pruning it gives the same tree as
training with a lower depth limit.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from titlemill.functions.matrices import row_batch_slices

# Sentinel feature values for leaf nodes and nodes not yet evaluated for a split.
LEAF, OPEN = -1, -2

_MIN_GAIN = 1e-12


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned integers to deterministic pseudorandom values with SplitMix64."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def traverse_tree(
    nodes: np.ndarray, bins: np.ndarray, max_depth: float = math.inf
) -> np.ndarray:
    """Return the node index each row of ``bins`` reaches, stopping at a leaf or ``max_depth``."""
    features, thresholds, left_children = (
        nodes[name].copy() for name in ("feature", "bin", "left")
    )
    is_internal = (features >= 0) & (nodes["depth"] < max_depth)
    node_ids = np.zeros(len(bins), np.int32)
    active_rows = np.arange(len(bins))
    while len(active_rows := active_rows[is_internal[node_ids[active_rows]]]):
        current = node_ids[active_rows]
        node_ids[active_rows] = left_children[current] + (
            bins[active_rows, features[current]] > thresholds[current]
        )
    return node_ids


def prune_to_depth(nodes: np.ndarray, max_depth: int) -> np.ndarray:
    """Drop nodes deeper than ``max_depth`` and turn the nodes at that depth into leaves."""
    pruned = nodes[nodes["depth"] <= max_depth]
    at_max_depth = pruned["depth"] == max_depth
    pruned["feature"][at_max_depth], pruned["gain"][at_max_depth] = LEAF, 0
    return pruned


def feature_gains(nodes: np.ndarray, n_features: int) -> np.ndarray:
    """Sum the Gini impurity decrease per feature, weighted by each node's row count."""
    internal_nodes = nodes[nodes["feature"] >= 0]
    gains = internal_nodes["gain"] * internal_nodes["counts"].sum(axis=1)
    return np.bincount(internal_nodes["feature"], gains, n_features).astype(np.float64)


@dataclass(frozen=True)
class TreeBuilder:
    """Build trees using Gini impurity, sampling ``sqrt(n_features)`` candidates for each split."""

    n_features: int
    n_bins: int
    n_classes: int
    max_depth: int
    seed: int

    @property
    def node_type(self) -> np.dtype:
        """The structured dtype of a node."""
        split_fields = [
            ("feature", "i4"),
            ("bin", "u1"),
            ("left", "i4"),
            ("gain", "f8"),
        ]
        counts_field = ("counts", "i8", (self.n_classes,))
        return np.dtype([("path", "u4"), ("depth", "u1"), *split_fields, counts_field])

    def root(self) -> np.ndarray:
        """Create a tree containing only an open root node."""
        nodes = np.zeros(1, self.node_type)
        nodes["path"], nodes["feature"] = 1, OPEN
        return nodes

    def _features(self, tree_id: int, paths: np.ndarray) -> np.ndarray:
        salt = _splitmix64(
            np.array([(self.seed << 32) + tree_id + 1]).astype(np.uint64)
        )
        feature_ids = np.arange(self.n_features, dtype=np.uint64)
        sort_keys = _splitmix64(_splitmix64(salt + paths)[:, None] + feature_ids)
        return sort_keys.argsort(axis=1)[:, : math.ceil(math.sqrt(self.n_features))]

    def histogram(
        self,
        tree_id: int,
        paths: np.ndarray,
        rows: np.ndarray,
        path_indices: np.ndarray,
    ) -> np.ndarray:
        """Sum row weights by bin, class, node and candidate feature.

        ``path_indices`` maps each row to its node's position in ``paths``.
        """
        features = self._features(tree_id, paths)
        bins = np.take_along_axis(rows["bins"], features[path_indices], axis=1).astype(
            np.int64
        )
        flat_indices = (bins * self.n_classes + rows["label"][:, None]) * features.size
        flat_indices += np.arange(features.size).reshape(features.shape)[path_indices]
        shape = (self.n_bins, self.n_classes, *features.shape)
        weights = rows["weight"].repeat(features.shape[1])
        return np.bincount(flat_indices.ravel(), weights, math.prod(shape)).reshape(
            shape
        )

    def divide(
        self,
        tree_id: int,
        nodes: np.ndarray,
        node_ids: np.ndarray,
        histogram: np.ndarray,
        first_child_id: int,
    ) -> np.ndarray:
        """Split each node in ``node_ids`` or mark it as a leaf, updating ``nodes`` in place.

        Return the new child nodes, numbered from ``first_child_id``.
        """
        left_counts = histogram.astype(np.float64)
        for bin_index in range(1, len(left_counts)):
            left_counts[bin_index] += left_counts[bin_index - 1]
        n_left = left_counts.sum(axis=1)
        left_squares = np.einsum("bcnf,bcnf->bnf", left_counts, left_counts)
        n_right = n_left[-1] - n_left
        n_total = n_left[-1].clip(1)
        right_squares = (
            left_squares[-1]
            - 2 * np.einsum("bcnf,cnf->bnf", left_counts, left_counts[-1])
            + left_squares
        )
        purity = left_squares / n_left.clip(1) + right_squares / n_right.clip(1)
        gains = (
            ((purity - left_squares[-1] / n_total) / n_total)
            .transpose(1, 2, 0)
            .reshape(len(node_ids), -1)
        )
        best_gains = gains.max(axis=1)
        nodes["feature"][node_ids], nodes["counts"][node_ids] = (
            LEAF,
            left_counts[-1, :, :, 0].T,
        )
        split_indices = np.flatnonzero(
            (best_gains > _MIN_GAIN) & (nodes["depth"][node_ids] < self.max_depth)
        )
        best_candidates, best_bins = np.divmod(
            gains[split_indices].argmax(axis=1), self.n_bins
        )

        parents = node_ids[split_indices]
        features = self._features(tree_id, nodes["path"][parents])
        nodes["feature"][parents] = features[
            np.arange(len(split_indices)), best_candidates
        ]
        nodes["bin"][parents], nodes["gain"][parents] = (
            best_bins,
            best_gains[split_indices],
        )
        nodes["left"][parents] = first_child_id + 2 * np.arange(len(split_indices))
        children = np.zeros((len(split_indices), 2), self.node_type)
        children["path"] = 2 * nodes["path"][parents, None] + [0, 1]
        children["depth"] = nodes["depth"][parents, None] + 1
        children["counts"][:, 0] = left_counts[
            best_bins, :, split_indices, best_candidates
        ]
        children["counts"][:, 1] = nodes["counts"][parents] - children["counts"][:, 0]
        is_open = ((children["counts"] > 0).sum(axis=2) > 1) & (
            children["depth"] < self.max_depth
        )
        children["feature"] = np.where(is_open, OPEN, LEAF)
        return children.ravel()

    def finish(self, tree_id: int, root: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Build the full subtree at ``root`` from all of its rows, which must fit in memory."""
        levels = [root.copy()]
        node_ids = np.zeros(len(rows), np.int64)
        n_nodes = 1
        while len(open_ids := np.flatnonzero(is_open := levels[-1]["feature"] == OPEN)):
            level = levels[-1]
            first_child_id = n_nodes
            children = []
            active_rows = np.flatnonzero((node_ids >= 0) & is_open[node_ids])
            active_rows = active_rows[node_ids[active_rows].argsort()]
            rows = rows.take(active_rows)
            node_ids = node_ids[active_rows]
            open_positions = (is_open.cumsum() - 1)[node_ids]
            histogram_size = self.n_bins * self.n_classes * math.isqrt(self.n_features)
            for batch in row_batch_slices(len(open_ids), histogram_size):
                row_slice = slice(
                    *open_positions.searchsorted([batch.start, batch.stop])
                )
                paths = level["path"][open_ids[batch]]
                histogram = self.histogram(
                    tree_id,
                    paths,
                    rows[row_slice],
                    open_positions[row_slice] - batch.start,
                )
                children.append(
                    self.divide(tree_id, level, open_ids[batch], histogram, n_nodes)
                )
                n_nodes += len(children[-1])
            features = level["feature"][node_ids]
            goes_right = (
                rows["bins"][np.arange(len(rows)), features] > level["bin"][node_ids]
            )
            node_ids = np.where(
                features >= 0, level["left"][node_ids] - first_child_id + goes_right, -1
            )
            levels.append(np.concatenate(children))
        return np.concatenate(levels)

"""Train all trees of a random forest together, with one Spark job per level.

Tasks build partial histograms for every tree, these are shuffled by tree, and only the best splits reach the driver.
Random draws depend only on the tree and level, so truncating a forest is equivalent to training it to that depth.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
from pyspark import RDD, Broadcast

from offblock.models.binning import Bins, Block
from offblock.models.growing import (
    GINI,
    Node,
    SparseHistogram,
    TreeArrays,
    add_children,
    to_sparse_histogram,
    merge_histograms,
    update_best_splits,
)

# Quantiles of the Poisson(1) distribution, which models how often sampling with replacement draws a row.
_DRAW_BITS = 16
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
_POISSON_LOOKUP = _POISSON_CDF.searchsorted(
    (np.arange(1 << _DRAW_BITS) + 0.5) / (1 << _DRAW_BITS)
).astype(np.uint8)


def bootstrap_counts(keys: np.ndarray, salt: np.uint64) -> np.ndarray:
    """Return how many times each row appears in the bootstrap sample for a tree's random salt."""
    return _POISSON_LOOKUP.take(
        (keys * (salt | np.uint64(1)) >> np.uint64(64 - _DRAW_BITS)).view(np.int64)
    )


class _TreeLevel:
    """One tree's active nodes (``places``), each with a random feature subset. Histograms are laid out by feature."""

    def __init__(
        self,
        tree_arrays: TreeArrays,
        node_ids: list[int],
        feature_subsets: np.ndarray,
        salt: np.uint64,
        bins: Bins,
    ) -> None:
        self.places = node_ids
        self._routes = tree_arrays
        self._tried = feature_subsets
        self._salt = salt
        self._bins = bins
        self._sizes = np.diff(bins.starts)
        self._starts = np.cumsum(
            [
                0,
                *np.bincount(feature_subsets.ravel(), minlength=len(self._sizes))
                * self._sizes,
            ]
        )

    def count(self, blocks: Iterable[Block]) -> SparseHistogram:
        size = self._starts[-1]
        features_per_node = self._tried.shape[1]
        active_offsets = np.empty(self._tried.shape, np.int64)
        for feature, (start, end) in enumerate(zip(self._starts, self._starts[1:])):
            active_offsets[self._tried == feature] = (
                np.arange(start, end, self._sizes[feature]) - self._bins.starts[feature]
            )
        # Rows in finalized leaves go to padding cells after the histograms and are discarded.
        offsets = np.full((self._routes.size, features_per_node), size)
        features = np.zeros((self._routes.size, features_per_node), np.int64)
        offsets[self.places], features[self.places] = active_offsets, self._tried
        totals = np.zeros(size + self._bins.width, complex)
        for block in blocks:
            weights = bootstrap_counts(block.keys, self._salt)
            rows = np.flatnonzero(weights > 0)
            sample = Block(block.bins.take(rows, axis=0), block.labels.take(rows))
            leaf_ids = self._routes.leaves(sample)
            flat_indices = np.arange(0, sample.bins.size, sample.bins.shape[1]).repeat(
                features_per_node
            )
            flat_indices += features.take(leaf_ids, axis=0).ravel()
            cells = offsets.take(leaf_ids, axis=0).ravel() + sample.bins.take(
                flat_indices
            )
            np.add.at(
                totals,
                cells,
                (weights.take(rows) * (1 + 1j * sample.labels)).repeat(
                    features_per_node
                ),
            )
        return to_sparse_histogram(totals[:size])

    def choose(
        self, partial_histograms: Iterable[SparseHistogram], min_leaf_rows: int
    ) -> list[Node]:
        """Return the active nodes, each with its best split if one has positive gain."""
        totals = merge_histograms(partial_histograms, self._starts[-1])
        nodes = [Node(0) for _ in self.places]
        for feature, cells in enumerate(np.split(totals, self._starts[1:-1])):
            feature_nodes = [
                nodes[row] for row in np.nonzero(self._tried == feature)[0]
            ]
            histograms = cells.reshape(-1, self._sizes[feature])
            for node, total in zip(feature_nodes, histograms.sum(axis=1)):
                node.total = total
            update_best_splits(
                feature_nodes, feature, histograms, self._bins, GINI, min_leaf_rows
            )
        return nodes


def grow_forest(
    blocks: RDD,
    bins: Bins,
    num_trees: int,
    max_depth: int,
    min_leaf_rows: int,
    seed: int,
) -> list[list[Node]]:
    """Train Gini trees on bootstrap samples, using sqrt(num_features) features per node, or all for a single tree."""
    num_features = len(bins.thresholds)
    features_per_node = (
        math.ceil(math.sqrt(num_features)) if num_trees > 1 else num_features
    )
    rngs = [
        np.random.default_rng([seed % 2**64, tree_id]) for tree_id in range(num_trees)
    ]
    salts = [rng.integers(2**64, dtype=np.uint64) for rng in rngs]
    trees = [[Node(0)] for _ in range(num_trees)]
    active_nodes = {tree_id: [0] for tree_id in range(num_trees)}
    for depth in range(max_depth):
        levels = {}
        for tree_id, node_ids in active_nodes.items():
            feature_subsets = (
                rngs[tree_id]
                .random((len(node_ids), num_features))
                .argsort()[:, :features_per_node]
            )
            levels[tree_id] = _TreeLevel(
                TreeArrays(trees[tree_id], bins, depth),
                node_ids,
                feature_subsets,
                salts[tree_id],
                bins,
            )
        active_nodes = {}
        for tree_id, nodes in _split_levels(blocks, levels, min_leaf_rows):
            tree, first_child_id = trees[tree_id], len(trees[tree_id])
            for node_id, node in zip(levels[tree_id].places, nodes):
                tree[node_id] = node
                if node.gain > 0:
                    add_children(tree, node)
            if impure_ids := [
                i
                for i in range(first_child_id, len(tree))
                if 0 < tree[i].total.imag < tree[i].total.real
            ]:
                active_nodes[tree_id] = impure_ids
        if not active_nodes:
            break
    return trees


def _split_levels(
    blocks: RDD, levels: dict[int, _TreeLevel], min_leaf_rows: int
) -> list[tuple[int, list[Node]]]:
    broadcast_levels = blocks.context.broadcast(levels)
    try:
        histograms_by_tree = blocks.mapPartitions(
            partial(_build_histograms, broadcast_levels)
        ).groupByKey(blocks.getNumPartitions())
        return histograms_by_tree.map(
            lambda kv: (
                kv[0],
                broadcast_levels.value[kv[0]].choose(kv[1], min_leaf_rows),
            )
        ).collect()
    finally:
        broadcast_levels.destroy()


def _build_histograms(
    levels: Broadcast, partition: Iterator[Block]
) -> Iterator[tuple[int, SparseHistogram]]:
    blocks = list(partition)
    return ((tree_id, level.count(blocks)) for tree_id, level in levels.value.items())

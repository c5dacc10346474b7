"""Grow a decision tree level by level from histograms that Spark aggregates over blocks of binned rows.

Each level is one Spark job. Tasks aggregate only the smaller child of each split, and the sibling's histogram is
derived by subtraction from the parent's. The driver receives O(nodes * bins) values, regardless of the row count.

Row counts and target sums are stored as the real and imaginary parts of a complex number, so one addition updates both.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from offblock.models.binning import Bins, Block

# Returns the training targets for the given rows of a block.
TargetFunction = Callable[[Block, np.ndarray], np.ndarray]

# A bitmap of the non-empty histogram cells, followed by their row counts and target sums.
SparseHistogram = tuple[np.ndarray, np.ndarray, np.ndarray]

_MAX_CELLS_PER_BATCH = 1 << 17


class Criterion(NamedTuple):
    """A split criterion: ``rank`` orders a node's categories, and ``gain`` scores a left/right split."""

    rank: Callable[[np.ndarray], np.ndarray]
    gain: Callable[[np.ndarray, np.ndarray], np.ndarray]


def mean(totals: np.ndarray) -> np.ndarray:
    return totals.imag / totals.real


def _variance_gain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left.real
        * right.real
        * ((mean(left) - mean(right)) / (left.real + right.real)) ** 2
    )


def gini(totals: np.ndarray) -> np.ndarray:
    return 1 - ((totals.real - totals.imag) / totals.real) ** 2 - mean(totals) ** 2


def _gini_gain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    parent = left[:, -1:]
    return (
        gini(parent)
        - left.real / parent.real * gini(left)
        - right.real / parent.real * gini(right)
    )


VARIANCE = Criterion(mean, _variance_gain)

# For classification, MLlib orders a node's categories by their positive row count.
GINI = Criterion(np.imag, _gini_gain)


@dataclass
class Node:
    """A leaf, or a split whose children are at indices ``left`` and ``left + 1`` in the tree's node list."""

    total: complex
    left: int = 0
    feature: int = 0
    gain: float = 0.0
    goes_right: np.ndarray | None = None
    right_total: complex = 0


class TreeArrays:
    """Array representation of a tree, in which each leaf points to itself."""

    def __init__(self, tree: Sequence[Node], bins: Bins, depth: int) -> None:
        self.size, self._depth = len(tree), depth
        self._lefts = np.array(
            [node.left or node_id for node_id, node in enumerate(tree)]
        )
        self._features = np.array([node.feature for node in tree])
        is_split = self._lefts > np.arange(len(tree))
        split_masks = [
            np.zeros(bins.starts[1], bool),
            *(node.goes_right for node in tree if node.left),
        ]
        self._goes_right = np.concatenate(split_masks)
        self._offsets = np.zeros(len(tree), np.int64)
        self._offsets[is_split] = (
            np.cumsum([*map(len, split_masks)])[:-1]
            - bins.starts[self._features[is_split]]
        )

    def leaves(self, block: Block) -> np.ndarray:
        row_offsets = np.arange(0, block.bins.size, block.bins.shape[1])
        node_ids = np.zeros(1, np.int64)
        for _ in range(self._depth):
            bin_indices = block.bins.take(row_offsets + self._features.take(node_ids))
            node_ids = self._lefts.take(node_ids) + self._goes_right.take(
                self._offsets.take(node_ids) + bin_indices
            )
        return np.broadcast_to(node_ids, len(row_offsets))


def grow(
    blocks: RDD,
    bins: Bins,
    target_fn: TargetFunction,
    criterion: Criterion,
    max_depth: int,
    min_leaf_rows: int,
) -> list[Node]:
    """Greedily fit a tree on all rows and return its nodes, root first. Histogram subtraction needs exact target sums."""
    histograms = _build_histograms(
        blocks, bins.width, target_fn, TreeArrays([Node(0)], bins, 0), [0]
    )
    tree, node_ids = [Node(histograms[0, : bins.starts[1]].sum())], [0]
    batch_size = max(_MAX_CELLS_PER_BATCH // bins.width, 1)
    for level in range(1, max_depth + 1):
        nodes = [tree[node_id] for node_id in node_ids]
        for start in range(0, len(nodes), batch_size):
            batch = slice(start, start + batch_size)
            for feature in range(len(bins.thresholds)):
                update_best_splits(
                    nodes[batch],
                    feature,
                    histograms[batch, bins.of(feature)],
                    bins,
                    criterion,
                    min_leaf_rows,
                )
        parent_rows, smaller_ids, larger_ids = [], [], []
        for row, node in enumerate(nodes):
            if node.gain > 0:
                add_children(tree, node)
                smaller_id, larger_id = sorted(
                    (node.left, node.left + 1),
                    key=lambda child_id: tree[child_id].total.real,
                )
                if tree[larger_id].total.real >= 2 * min_leaf_rows:
                    parent_rows.append(row)
                    smaller_ids.append(smaller_id)
                    larger_ids.append(larger_id)
        if level == max_depth or not parent_rows:
            break
        smaller_histograms = _build_histograms(
            blocks, bins.width, target_fn, TreeArrays(tree, bins, level), smaller_ids
        )
        histograms, node_ids = histograms[parent_rows * 2], smaller_ids + larger_ids
        histograms[: len(parent_rows)] = smaller_histograms
        histograms[len(parent_rows) :] -= smaller_histograms
    return tree


def add_children(tree: list[Node], node: Node) -> None:
    """Append a split node's two children to the tree."""
    node.left = len(tree)
    tree += [Node(node.total - node.right_total), Node(node.right_total)]


def to_sparse_histogram(totals: np.ndarray) -> SparseHistogram:
    """Encode only the non-empty histogram cells, for transfer between tasks."""
    has_rows = totals.real > 0
    non_empty = totals[np.flatnonzero(has_rows)]
    counts = non_empty.real.astype(
        np.min_scalar_type(int(non_empty.real.max(initial=0)))
    )
    int_sums = non_empty.imag.clip(0, non_empty.real).astype(counts.dtype)
    return (
        np.packbits(has_rows),
        counts,
        int_sums if (int_sums == non_empty.imag).all() else non_empty.imag.copy(),
    )


def merge_histograms(histograms: Iterable[SparseHistogram], size: int) -> np.ndarray:
    totals = np.zeros(size, complex)
    for has_rows, counts, sums in histograms:
        np.add.at(
            totals,
            np.flatnonzero(np.unpackbits(has_rows).view(bool)),
            counts + 1j * sums,
        )
    return totals


def _build_histograms(
    blocks: RDD,
    num_bins: int,
    target_fn: TargetFunction,
    tree_arrays: TreeArrays,
    leaf_ids: list[int],
) -> np.ndarray:
    """Aggregate row counts and target sums per bin for each of the given leaves."""
    size = len(leaf_ids) * num_bins
    node_offsets = np.full(tree_arrays.size, -1)
    node_offsets[leaf_ids] = np.arange(0, size, num_bins)

    def aggregate_partition(partition: Iterator[Block]) -> Iterator[SparseHistogram]:
        totals = np.zeros(size, complex)
        for block in partition:
            cell_offsets = node_offsets.take(tree_arrays.leaves(block))
            rows = np.flatnonzero(cell_offsets >= 0)
            cells = cell_offsets.take(rows).repeat(block.bins.shape[1])
            cells += block.bins.take(rows, axis=0).ravel()
            np.add.at(
                totals,
                cells,
                (1 + 1j * target_fn(block, rows)).repeat(block.bins.shape[1]),
            )
        yield to_sparse_histogram(totals)

    merged = blocks.mapPartitions(aggregate_partition).treeReduce(
        lambda *histograms: to_sparse_histogram(merge_histograms(histograms, size))
    )
    return merge_histograms([merged], size).reshape(-1, num_bins)


def update_best_splits(
    nodes: Sequence[Node],
    feature: int,
    totals: np.ndarray,
    bins: Bins,
    criterion: Criterion,
    min_leaf_rows: int,
) -> None:
    """Update each node with this feature's best split if it improves the gain. Ties keep the first split."""
    order = np.broadcast_to(np.arange(totals.shape[1]), totals.shape)
    with np.errstate(divide="ignore", invalid="ignore"):
        if bins.thresholds[feature] is None:
            order = np.where(totals.real > 0, criterion.rank(totals), np.inf).argsort(
                kind="stable"
            )
            totals = np.take_along_axis(totals, order, axis=1)
        left = totals.cumsum(axis=1)
        right = left[:, -1:] - left
        gains = np.where(
            np.minimum(left.real, right.real) >= min_leaf_rows,
            criterion.gain(left, right),
            0,
        )
    for row, (node, split_idx) in enumerate(zip(nodes, gains.argmax(axis=1))):
        if gains[row, split_idx] > node.gain:
            node.feature, node.gain, node.right_total = (
                feature,
                gains[row, split_idx],
                right[row, split_idx],
            )
            node.goes_right = np.ones(totals.shape[1], bool)
            node.goes_right[order[row, : split_idx + 1]] = False

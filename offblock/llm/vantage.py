"""Find all pairs of 64-bit fingerprints within a given Hamming distance using vantage-point trees.

Each tree node assigns fingerprints to its *near* or *far* child by their Hamming distance to a vantage point. By the
triangle inequality, this distance differs by at most the radius for two fingerprints within that radius of each other.
Extending the near side one radius past the boundary therefore keeps every matching pair together in at least one
child, so no comparisons across children are needed. The top levels of the tree partition fingerprints into overlapping
shards, and each shard's task builds the remaining levels.

Distances between random fingerprints concentrate around 32, so an overlap of 4 would replicate 38% of the rows at each
level and prune almost nothing. The bits are therefore split into *projections* with one tree each, enough that a
matching pair differs by at most one bit in some projection. An overlap of 1 replicates about 17%, and the cost scales
as n^1.3 instead of n^2. Leaves compare all 64 bits, so the edges are exact.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from offblock.llm.components import union_components

SHARD_ROWS = 1 << 14

# Partition trees are built from a sample, which affects only load balancing.
_SAMPLES_PER_SHARD = 64
_MAX_SAMPLES = 1 << 20

_LEAF_ROWS = 192
_VANTAGE_CANDIDATES = 4
_MAX_SIDE_SHARE = 0.7
_COMPARISON_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class BitProjection:
    """The bit mask a tree uses to compute Hamming distances, and the search radius within those bits."""

    mask: int
    radius: int

    def distances(self, fingerprints: np.ndarray, vantage: np.ndarray) -> np.ndarray:
        return np.bitwise_count((fingerprints ^ vantage) & np.uint64(self.mask))


@dataclass(frozen=True)
class Split:
    view: BitProjection
    vantage: np.uint64
    boundary: int

    def sides(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the near and far fingerprints. Those up to one radius past the boundary appear in both."""
        distances = self.view.distances(fingerprints, self.vantage)
        return (
            fingerprints[distances <= self.boundary + self.view.radius],
            fingerprints[distances > self.boundary],
        )


@dataclass(frozen=True)
class ShardLeaf:
    """A partition tree leaf. A dense cluster of fingerprints that cannot be split is hashed into several ``groups``.

    Each pair of groups then gets its own shard, which spreads the cluster across tasks without missing any match.
    """

    number: int
    groups: int

    def deal(self, fingerprints: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        group_ids = (
            fingerprints * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
        ) % np.uint64(self.groups)
        for group in range(self.groups):
            members = fingerprints[group_ids == group]
            for other in [other for other in range(self.groups) if other != group] or [
                group
            ]:
                yield self.number << 32 | min(group, other) << 16 | max(
                    group, other
                ), members


@dataclass(frozen=True)
class Branch:
    split: Split
    near: Branch | ShardLeaf
    far: Branch | ShardLeaf

    def deal(self, fingerprints: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Partition the fingerprints into shards, yielding ``(shard_id, members)`` pairs."""
        for child, side in zip((self.near, self.far), self.split.sides(fingerprints)):
            if len(side):
                yield from child.deal(side)


def find_similarity_edges(
    fingerprints_df: DataFrame, max_distance: int, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Return ``(fingerprint, linked)`` edges with the same connected components as all pairs within ``max_distance``.

    The input must be a single column of distinct longs and should be cheap to rescan. Each shard emits at most one
    edge per fingerprint, regardless of the number of matching pairs.
    """
    if not 0 <= max_distance < 64:
        raise ValueError(f"the distance must be from 0 to 63, not {max_distance}")
    projections = _build_projections(max_distance)
    fraction = min(
        _SAMPLES_PER_SHARD / shard_rows,
        _MAX_SAMPLES / max(fingerprints_df.count(), 1),
        1.0,
    )
    sample = _to_uint64(fingerprints_df.sample(fraction, seed=0).toArrow().column(0))
    id_counters = [
        itertools.count(start, len(projections)) for start in range(len(projections))
    ]
    trees = [
        _build_partition_tree(np.sort(sample), projection, leaf_ids)
        for projection, leaf_ids in zip(projections, id_counters)
    ]

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tree in ((batch, tree) for batch in batches for tree in trees):
            shard_ids, members = zip(*tree.deal(_to_uint64(batch.column(0))))
            yield pa.record_batch(
                {
                    "shard": shard_ids,
                    "members": [part.view(np.int64) for part in members],
                }
            )

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        projection = projections[(shard["shard"][0].as_py() >> 32) % len(projections)]
        fingerprints = np.sort(_to_uint64(pc.list_flatten(shard["members"])))
        roots = fingerprints[_find_shard_roots(fingerprints, projection, max_distance)]
        has_edge = roots != fingerprints
        return pa.table(
            {
                "fingerprint": fingerprints[has_edge].view(np.int64),
                "linked": roots[has_edge].view(np.int64),
            }
        )

    sharded_df = fingerprints_df.mapInArrow(
        assign_shards, "shard long, members array<long>"
    )
    return sharded_df.groupBy("shard").applyInArrow(
        find_shard_edges, "fingerprint long, linked long"
    )


def _to_uint64(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return values.to_numpy().view(np.uint64)


def _build_projections(max_distance: int) -> list[BitProjection]:
    """Build enough disjoint bit projections that any matching pair differs by at most one bit in one of them."""
    count = max_distance // 2 + 1
    return [
        BitProjection(
            sum(1 << bit for bit in range(start, 64, count)), max_distance // count
        )
        for start in range(count)
    ]


def _find_best_split(
    fingerprints: np.ndarray, projection: BitProjection
) -> Split | None:
    """Return the most balanced split among a few candidate vantage points, or None if it would not save comparisons."""
    candidates = fingerprints[:: -(-len(fingerprints) // _VANTAGE_CANDIDATES)]
    cum_counts = np.cumsum(
        [
            np.bincount(row, minlength=66)
            for row in projection.distances(fingerprints, candidates[:, None])
        ],
        axis=1,
    )
    max_side_sizes = np.maximum(
        cum_counts[:, projection.radius : 65 + projection.radius],
        len(fingerprints) - cum_counts[:, :65],
    )
    best_idx, boundary = divmod(int(max_side_sizes.argmin()), 65)
    return (
        Split(projection, candidates[best_idx], boundary)
        if max_side_sizes.min() <= _MAX_SIDE_SHARE * len(fingerprints)
        else None
    )


def _build_partition_tree(
    sample: np.ndarray, projection: BitProjection, leaf_ids: Iterator[int]
) -> Branch | ShardLeaf:
    split = (
        _find_best_split(sample, projection)
        if len(sample) > _SAMPLES_PER_SHARD
        else None
    )
    if split is None:
        return ShardLeaf(next(leaf_ids), max(-(-len(sample) // _SAMPLES_PER_SHARD), 1))
    return Branch(
        split,
        *(
            _build_partition_tree(side, projection, leaf_ids)
            for side in split.sides(sample)
        ),
    )


def _iter_leaves(
    fingerprints: np.ndarray, projection: BitProjection
) -> Iterator[np.ndarray]:
    split = (
        _find_best_split(fingerprints, projection)
        if len(fingerprints) > _LEAF_ROWS
        else None
    )
    if split is None:
        yield fingerprints
    else:
        for side in split.sides(fingerprints):
            yield from _iter_leaves(side, projection)


def _find_shard_roots(
    fingerprints: np.ndarray, projection: BitProjection, max_distance: int
) -> np.ndarray:
    """Map each sorted fingerprint to the index of the smallest one connected to it through this projection's leaves."""
    edges = []
    for leaf in _iter_leaves(fingerprints, projection):
        roots = leaf[_find_leaf_roots(leaf, max_distance)]
        edges.append(np.stack((leaf, roots))[:, leaf != roots])
    return union_components(
        np.arange(len(fingerprints)),
        *np.searchsorted(fingerprints, np.concatenate(edges, axis=1)),
    )


def _find_leaf_roots(leaf: np.ndarray, max_distance: int) -> np.ndarray:
    roots = np.arange(len(leaf))
    step = max(_COMPARISON_BATCH_SIZE // max(len(leaf), 1), 1)
    for start in range(0, len(leaf), step):
        is_match = (
            np.bitwise_count(leaf[start : start + step, None] ^ leaf[start:])
            <= max_distance
        )
        rows, columns = np.divmod(np.flatnonzero(is_match), is_match.shape[1])
        roots = union_components(roots, start + rows, start + columns)
    return roots

"""Exact top-k search by integer inner product, with one KD-tree per shard.

Rows are hash-partitioned into shards of bounded size, and queries into blocks. Each task builds its shard's tree by
median splits, with a minimal bounding box per node, and traverses it best-first. The box's best corner is an upper
bound on the score of any row inside it, so a node is pruned for every query whose current kth score is higher.

The kth score is also propagated between shards. Shards are searched in *waves* of increasing size, each seeded with
the kth hits from all earlier waves. A query therefore gets a few times k new hits per wave instead of k per shard.
"""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offblock.llm.batches import as_column
from offblock.sources.scratch import materialize

SHARD_ROWS = 1 << 13
QUERIES_PER_BLOCK = 1 << 12
LEAF_ROWS = 256

_WAVE_GROWTH = 8
_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1


def quantize(vector: Column | str, scale: float) -> Column:
    """Return ``floor(scale * x)`` per component, clamped to the long range, or null if any is null or non-finite."""
    doubles = as_column(vector).cast("array<double>")
    is_finite = F.forall(doubles, lambda x: F.abs(x) < float("inf"))
    return F.when(is_finite, F.transform(doubles, lambda x: F.floor(x * float(scale))))


def top_inner_products(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    rows_per_shard: int = SHARD_ROWS,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return up to ``k`` top-scoring rows per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Rows with a null in either are
    dropped. A query never matches a row with its own id, and ties go to the smaller id. Duplicate rows count as
    separate hits, while queries are deduplicated by id, keeping the greatest vector. Shorter vectors are zero-padded,
    and scores are clamped to the long range.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    is_valid = "vec_id IS NOT NULL AND NOT exists(vector, x -> x IS NULL)"
    cast_exprs = ("bigint(vec_id) AS vec_id", "CAST(vector AS array<long>) AS vector")
    vectors_df = materialize(
        vectors_df.selectExpr(*cast_exprs).filter(is_valid), "vectors"
    )
    unique_queries = (
        queries_df.selectExpr(*cast_exprs)
        .filter(is_valid)
        .groupBy(F.col("vec_id").alias("query_id"))
    )
    unique_queries = materialize(
        unique_queries.agg(F.max("vector").alias("query")), "queries"
    )
    num_shards = max(-(-vectors_df.count() // rows_per_shard), 1)
    num_blocks = max(-(-unique_queries.count() // queries_per_block), 1)
    vectors_df = vectors_df.withColumn(
        "shard", F.pmod(F.xxhash64("vec_id"), num_shards).cast("int")
    )
    vectors_df = vectors_df.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    unique_queries = unique_queries.withColumn(
        "block", F.pmod(F.xxhash64("query_id"), num_blocks).cast("int")
    )

    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_shard(shard, query_block, k)

    top_k_df = unique_queries.limit(0).selectExpr(
        "query_id", "0 AS rank", "0L AS vec_id", "0L AS score"
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    for first_shard, last_shard in _iter_wave_ranges(num_shards):
        thresholds_df = top_k_df.filter(F.col("rank") == k).selectExpr(
            "query_id", "score AS kth_score", "vec_id AS kth_id"
        )
        wave_queries_df = unique_queries.join(
            thresholds_df, "query_id", "left"
        ).withColumn(
            "shard", F.explode(F.sequence(F.lit(first_shard), F.lit(last_shard)))
        )
        wave_vectors_df = vectors_df.filter(
            F.col("shard").between(first_shard, last_shard)
        )
        cogrouped = wave_vectors_df.groupBy("shard", "block").cogroup(
            wave_queries_df.groupBy("shard", "block")
        )
        hits_df = cogrouped.applyInArrow(
            search_shard, "query_id long, vec_id long, score long"
        ).union(top_k_df.drop("rank"))
        ranked_df = hits_df.select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        top_k_df = materialize(ranked_df.filter(F.col("rank") <= k), "best-hits")
    return top_k_df


@dataclass(frozen=True)
class Node:
    """A KD-tree node: row indices within a shard and their bounding box (per-dimension minimum and maximum)."""

    rows: np.ndarray
    low: np.ndarray
    high: np.ndarray
    children: tuple[Node, ...]

    @classmethod
    def grow(
        cls, points: np.ndarray, indices: np.ndarray, leaf_size: int = LEAF_ROWS
    ) -> Node:
        """Build a tree by splitting recursively at the median of the widest dimension, even for identical points."""
        node_points, halves = points[indices], ()
        low = node_points.min(axis=0)
        high = node_points.max(axis=0)
        if len(indices) > leaf_size:
            halves = np.split(
                indices[
                    np.argpartition(
                        node_points[:, (high - low).argmax()], len(indices) // 2
                    )
                ],
                [len(indices) // 2],
            )
        return cls(
            indices,
            low,
            high,
            tuple(cls.grow(points, half, leaf_size) for half in halves),
        )

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's upper bound on the score of any point in the bounding box."""
        return _clip_to_int64(
            queries @ self.low + np.maximum(queries, 0) @ (self.high - self.low)
        )


class TopKHits:
    """The sorted running top ``k`` hits per query. Unfilled slots hold the kth hit of earlier waves as a sentinel."""

    def __init__(
        self, query_ids: np.ndarray, kth_scores: np.ndarray, kth_ids: np.ndarray, k: int
    ) -> None:
        self.own_ids = query_ids
        self.scores, self.ids = (
            np.repeat(kth_values[:, None], k, axis=1)
            for kth_values in (kth_scores, kth_ids)
        )
        self.is_hit = np.zeros(self.ids.shape, bool)

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Update the top k from a score matrix with one row per query index and one column per candidate id."""
        k = self.ids.shape[1]
        thresholds = self.scores[query_indices, -1]
        # If a query has no kth score yet, derive its threshold from this leaf.
        needs_threshold = (thresholds == _LOWEST) & (len(ids) >= k)
        non_self_scores = np.where(
            ids == self.own_ids[query_indices[needs_threshold], None],
            _LOWEST,
            scores[needs_threshold],
        )
        thresholds[needs_threshold] = np.sort(non_self_scores, axis=1)[
            :, -min(k, len(ids))
        ]

        hit_queries, hit_columns = np.divmod(
            np.flatnonzero(scores >= thresholds[:, None]), len(ids)
        )
        scores = scores[hit_queries, hit_columns]
        hit_queries = query_indices[hit_queries]
        ids = ids[hit_columns]
        is_eligible = (ids != self.own_ids[hit_queries]) & (
            (scores > self.scores[hit_queries, -1]) | (ids <= self.ids[hit_queries, -1])
        )
        self._merge(hit_queries[is_eligible], ids[is_eligible], scores[is_eligible])

    def _merge(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Insert hits, which must be sorted by query index. Each pass inserts at most one hit per query."""
        offsets = np.arange(len(query_indices)) - np.searchsorted(
            query_indices, query_indices
        )
        for offset in range(offsets.max(initial=-1) + 1):
            batch = np.flatnonzero(offsets == offset)
            batch_queries = query_indices[batch]
            new_ids = ids[batch, None]
            new_scores = scores[batch, None]
            current_scores = self.scores[batch_queries]
            ranks_higher = (current_scores > new_scores) | (
                (current_scores == new_scores) & (self.ids[batch_queries] < new_ids)
            )
            is_insert_slot = np.diff(ranks_higher, axis=1, prepend=True)
            for buffer, new_values in (
                (self.scores, new_scores),
                (self.ids, new_ids),
                (self.is_hit, True),
            ):
                old_values = buffer[batch_queries]
                buffer[batch_queries] = np.where(
                    ranks_higher,
                    old_values,
                    np.where(
                        is_insert_slot, new_values, np.roll(old_values, 1, axis=1)
                    ),
                )


def iter_leaves_best_first(
    root: Node, queries: np.ndarray, top_k: TopKHits
) -> Iterator[tuple[Node, np.ndarray]]:
    """Yield leaves by descending maximum bound, each with the indices of queries whose top k it could still change."""
    tiebreaker = itertools.count()
    heap = [(0, next(tiebreaker), root, np.arange(len(queries)), root.bounds(queries))]
    while heap:
        _, _, node, query_indices, bounds = heapq.heappop(heap)
        query_indices = query_indices[bounds >= top_k.scores[query_indices, -1]]
        if len(query_indices) and not node.children:
            yield node, query_indices
        for child in node.children if len(query_indices) else ():
            bounds = child.bounds(queries[query_indices])
            heapq.heappush(
                heap,
                (-int(bounds.max()), next(tiebreaker), child, query_indices, bounds),
            )


def _iter_wave_ranges(num_shards: int) -> Iterator[tuple[int, int]]:
    """Yield the inclusive range of shard indices for each wave."""
    start, end = 0, 1
    while start < num_shards:
        yield start, min(end, num_shards) - 1
        start, end = end, end * _WAVE_GROWTH


def _search_shard(shard: pa.Table, query_block: pa.Table, k: int) -> pa.Table:
    kth_hits = (
        query_block["kth_score"].fill_null(_LOWEST).to_numpy(),
        query_block["kth_id"].fill_null(_HIGHEST).to_numpy(),
    )
    top_k = TopKHits(query_block["query_id"].to_numpy(), *kth_hits, k)
    ids = shard["vec_id"].to_numpy()
    if len(shard) and len(query_block):
        points, queries = _to_exact_matrices(shard["vector"], query_block["query"])
        for leaf, query_indices in iter_leaves_best_first(
            Node.grow(points, np.arange(len(points))), queries, top_k
        ):
            top_k.offer(
                query_indices,
                ids[leaf.rows],
                _clip_to_int64(queries[query_indices] @ points[leaf.rows].T),
            )
    query_ids = np.repeat(top_k.own_ids, top_k.is_hit.sum(axis=1))
    hit_ids = top_k.ids[top_k.is_hit]
    scores = top_k.scores[top_k.is_hit]
    return pa.table({"query_id": query_ids, "vec_id": hit_ids, "score": scores})


def _to_exact_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Zero-pad vectors into equal-width matrices, using float64 if every sum is exact and Python ints otherwise."""
    lengths = [pc.list_value_length(vectors).to_numpy() for vectors in columns]
    num_dims = max(1, *(int(column_lengths.max()) for column_lengths in lengths))
    matrices = [np.zeros((len(vectors), num_dims), np.int64) for vectors in columns]
    for matrix, vectors, column_lengths in zip(matrices, columns, lengths):
        matrix[np.arange(num_dims) < column_lengths[:, None]] = pc.list_flatten(
            vectors
        ).to_numpy()
    max_abs = max(max(int(matrix.max()), -int(matrix.min())) for matrix in matrices)
    return [
        matrix.astype(np.float64 if 4 * num_dims * max_abs**2 < 1 << 53 else object)
        for matrix in matrices
    ]


def _clip_to_int64(values: np.ndarray) -> np.ndarray:
    return (
        np.clip(values, _LOWEST, _HIGHEST) if values.dtype == object else values
    ).astype(np.int64)

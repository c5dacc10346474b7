"""Tests for KD-tree search against a brute-force reference."""

from __future__ import annotations

import math
import random

import duckdb
import numpy as np
import pytest

from offblock.llm import jobs
from offblock.llm.definitions import NEAREST_EMBEDDINGS
from offblock.llm.kd_search import (
    TopKHits,
    Node,
    iter_leaves_best_first,
    quantize,
    top_inner_products,
)
from offblock.sources.local import from_rows
from tests.llm.made_up import with_clashing_columns
from tests.support import assert_same_rows

COLUMNS = "vec_id long, vector array<long>"
LOWEST, HIGHEST = -(2**63), 2**63 - 1


def reference_search(rows, queries, k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scores = [
            (vec_id, sum(x * y for x, y in zip(query, vector)))
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        clamped_scores = [
            (vec_id, min(max(score, LOWEST), HIGHEST)) for vec_id, score in scores
        ]
        top_k = sorted(clamped_scores, key=lambda hit: (-hit[1], hit[0]))[:k]
        results += [(query_id, rank, *hit) for rank, hit in enumerate(top_k, 1)]
    return results


def test_job_matches_reference_sql(spark, medium):
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW embeddings AS FROM '{medium}/embeddings.parquet'")
    result_df = jobs.nearest_embeddings(spark, medium)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(result_df, connection.sql(NEAREST_EMBEDDINGS).fetchall())


@pytest.mark.parametrize(("shard_rows", "k"), [(150, 20), (1100, 7), (5000, 300)])
def test_sharded_search_matches_reference_with_many_tied_duplicates(
    spark, shard_rows, k
):
    rng = random.Random(k)
    rows = [
        (
            vec_id,
            [9, 9, -9] if vec_id % 3 == 0 else [rng.randint(-9, 9) for _ in range(3)],
        )
        for vec_id in range(-50, 2950)
    ]
    queries = [*rows[::100], (5000, [0, 0, 0])]
    result_df = top_inner_products(
        from_rows(spark, rows, COLUMNS),
        from_rows(spark, queries, COLUMNS),
        k,
        shard_rows,
        16,
    )
    assert_same_rows(result_df, reference_search(rows, queries, k))


def test_handles_edge_case_vectors_duplicates_and_empty_input(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, []),
        (3, [5]),
        (4, [HIGHEST, HIGHEST]),
        (5, [LOWEST, 3]),
        (6, [2**31 + 1, 1, 7]),
    ]
    df = with_clashing_columns(
        from_rows(
            spark,
            [*valid_rows, (3, [5]), (7, None), (8, [1, None]), (None, [1])],
            COLUMNS,
        )
    )
    assert_same_rows(
        top_inner_products(df, df, 20),
        reference_search([*valid_rows, (3, [5])], valid_rows, 20),
    )
    assert (
        top_inner_products(df.limit(0), df, 3).isEmpty()
        and top_inner_products(df, df.limit(0), 3).isEmpty()
    )


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.001, 1e38], [], None, [1.0, None], [math.nan], [-math.inf]]
    results = (
        from_rows(spark, zip(vectors), "embedding array<float>")
        .select(quantize("embedding", 64))
        .collect()
    )
    assert [row[0] for row in results] == [
        [32, -1, HIGHEST],
        [],
        None,
        None,
        None,
        None,
    ]


def test_bounding_boxes_prune_most_leaves_in_low_dimensions():
    rng = np.random.default_rng(0)
    points = rng.integers(-999, 999, (8192, 3))
    queries = rng.integers(-999, 999, (20, 3))
    top_hits = TopKHits(np.full(20, -1), np.full(20, LOWEST), np.full(20, HIGHEST), 5)
    n_scored = 0
    for leaf, query_indices in iter_leaves_best_first(
        Node.grow(points, np.arange(8192), 32), queries, top_hits
    ):
        top_hits.offer(
            query_indices, leaf.rows, queries[query_indices] @ points[leaf.rows].T
        )
        n_scored += len(query_indices) * len(leaf.rows)
    assert np.array_equal(top_hits.scores, np.sort(queries @ points.T)[:, :-6:-1])
    assert n_scored < 0.15 * 20 * 8192

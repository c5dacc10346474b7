"""Test SimHash, vantage-point search and connected components against brute-force references."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from offblock.llm import jobs, simhash, vantage
from offblock.llm.components import find_connected_components
from offblock.operators.sizes import MIN_CHUNK_ROWS_SETTING, SMALL_BYTES_SETTING
from offblock.sources.local import from_rows
from tests.llm.made_up import (
    assert_clashing_columns_preserved,
    make_edge_case_documents,
    with_clashing_columns,
)
from tests.support import assert_same_rows, settings


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def groups_of(edges) -> set[frozenset]:
    group_by_node: dict[int, set[int]] = {}
    for src, dst in edges:
        src_group = group_by_node.setdefault(src, {src})
        dst_group = group_by_node.setdefault(dst, {dst})
        if src_group is not dst_group:
            src_group |= dst_group
            group_by_node.update(dict.fromkeys(dst_group, src_group))
    return {frozenset(group) for group in group_by_node.values()}


def find_close_pairs(fingerprints: list[int], max_distance: int):
    values = np.array(fingerprints, np.uint64)
    return zip(*np.nonzero(np.bitwise_count(values[:, None] ^ values) <= max_distance))


def reference_groups(rows) -> list[tuple]:
    fingerprints = [reference_simhash(row.text) for row in rows]
    group_ids = {}
    for group in groups_of(find_close_pairs(fingerprints, 4)):
        group_ids |= dict.fromkeys(
            group, min({rows[i].doc_id for i in group} - {None}, default=None)
        )
    return [(row.doc_id, fingerprints[i], group_ids[i]) for i, row in enumerate(rows)]


def test_simhash_groups_match_brute_force(spark, medium, documents):
    expected = [
        (doc_id, f"{bits:016x}", group_id)
        for doc_id, bits, group_id in reference_groups(documents.collect())
    ]
    assert len({group_id for *_, group_id in expected}) < len(
        {bits for _, bits, _ in expected}
    )
    assert_same_rows(jobs.simhash_groups(spark, medium), expected)


def test_edge_cases_match_brute_force_without_broadcast(spark):
    df = with_clashing_columns(make_edge_case_documents(spark))
    with settings(spark, {SMALL_BYTES_SETTING: 0, MIN_CHUNK_ROWS_SETTING: 1}):
        actual = [
            (doc_id, bits % 2**64, group_id)
            for doc_id, bits, group_id in simhash.find_near_duplicate_groups(
                df
            ).collect()
        ]
    assert_same_rows(actual, reference_groups(df.collect()))


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    df = with_clashing_columns(make_edge_case_documents(spark))
    deduplicated_df = simhash.drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [0, 3, 3, 4, 6, 7, 8, 9, None]
    )
    assert_clashing_columns_preserved(deduplicated_df)
    assert simhash.drop_near_duplicates(df.limit(0)).isEmpty()


@pytest.mark.parametrize(
    ("distance", "shard_rows"), [(4, 128), (4, vantage.SHARD_ROWS), (3, 256), (7, 256)]
)
def test_edges_preserve_connectivity_across_shards_leaves_and_dense_clusters(
    spark, distance, shard_rows
):
    rng = random.Random(distance)

    def flip_bits(value: int, count: int, positions=range(64)) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(positions, count))

    base_values = [rng.getrandbits(64) for _ in range(900)]
    boundary_values = [
        flip_bits(value, distance + i % 2) for i, value in enumerate(base_values)
    ]
    dense_cluster = [
        flip_bits(base_values[0], 6, [bit for bit in range(64) if bit % 3])
        for _ in range(700)
    ]
    fingerprints = list({*base_values, *boundary_values, *dense_cluster})
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges = vantage.find_similarity_edges(
        from_rows(spark, zip(signed), "fingerprint long"), distance, shard_rows
    ).collect()
    expected = [
        (signed[i], signed[j])
        for i, j in find_close_pairs(fingerprints, distance)
        if i != j
    ]
    assert groups_of(edges) == groups_of(expected)


def test_vantage_point_trees_prune_most_pairs():
    fingerprints = np.sort(
        np.random.default_rng(0).integers(0, 1 << 64, 30_000, np.uint64)
    )
    num_pairs = sum(
        len(leaf) ** 2
        for projection in vantage._build_projections(4)
        for leaf in vantage._iter_leaves(fingerprints, projection)
    )
    assert num_pairs < 0.1 * len(fingerprints) ** 2


def test_connected_components_handle_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(-30, 30), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(500, leaf) for leaf in range(400, 450)],
        (7000, 7000),
        (500, 400),
    ]
    expected = [
        (node, min(group))
        for group in groups_of(edges)
        for node in group
        if node != min(group)
    ]
    assert_same_rows(
        find_connected_components(from_rows(spark, edges, "one long, other long")),
        expected,
    )

"""Tests for source mixing against an iterative budget allocation reference."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from offblock.llm import jobs
from offblock.llm.mixing import MixConfig, mix_documents, compute_source_targets
from offblock.operators.sizes import MIN_CHUNK_ROWS_SETTING, SMALL_BYTES_SETTING
from tests.llm.made_up import (
    assert_clashing_columns_preserved,
    make_documents,
    make_edge_case_documents,
    with_clashing_columns,
)
from tests.support import assert_same_rows, settings


def reference_targets(rows, config: MixConfig) -> list[tuple]:
    sizes: Counter = Counter()
    for row in rows:
        sizes[row.source] += len((row.text or "").encode().split())
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: config.weights[index % len(config.weights)]
        for index, source in enumerate(sorted_sources)
    }
    capped_targets: dict = {}
    while True:
        remaining_budget = config.budget * sum(sizes.values()) - sum(
            capped_targets.values()
        )
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped_targets
        )
        shares = {
            source: remaining_budget * weights[source] / uncapped_weight
            for source in sizes
            if source not in capped_targets
        }
        sources_over_cap = [
            source
            for source, share in shares.items()
            if share > config.max_rate * sizes[source]
        ]
        if not sources_over_cap:
            return [
                (source, sizes[source], float(target))
                for source, target in (capped_targets | shares).items()
            ]
        capped_targets |= {
            source: config.max_rate * sizes[source] for source in sources_over_cap
        }


@pytest.mark.parametrize("budget", [0.2, 1.5, 3])
def test_targets_match_iterative_reference(spark, budget):
    rng = random.Random(5)
    sources = [None, "", "B", "a", "é", "￮", "🙂", *map(str, range(40))]
    df = make_documents(
        spark,
        [(1, "w " * rng.choice([0, 3, 40, 900]), None, source) for source in sources],
    )
    config = MixConfig((3, 1, 2), budget, 2)
    with settings(spark, {MIN_CHUNK_ROWS_SETTING: 5}):
        assert_same_rows(
            compute_source_targets(df, config), reference_targets(df.collect(), config)
        )


def test_copy_count_is_floor_or_ceiling_of_sampling_rate(spark):
    source_expr = "CASE WHEN id < 6000 THEN 'hot' WHEN id < 7000 THEN 'rare' ELSE 'unwanted' END AS source"
    df = spark.range(7500).selectExpr("id AS doc_id", "'a b' AS text", source_expr)
    config = MixConfig({"hot": 2, "rare": 1})
    copies = Counter(row.doc_id for row in mix_documents(df, config).collect())
    assert {copies[doc_id] for doc_id in range(6000)} == {0, 1} and {
        copies[doc_id] for doc_id in range(6000, 7000)
    } == {2, 3}
    assert sum(copies[doc_id] for doc_id in range(6000)) == pytest.approx(
        5000, rel=0.02
    )
    assert (
        sum(copies[doc_id] for doc_id in range(6000, 7500))
        == pytest.approx(2500, rel=0.02)
        and max(copies) < 7000
    )
    with settings(spark, {SMALL_BYTES_SETTING: 0, MIN_CHUNK_ROWS_SETTING: 500}):
        assert (
            Counter(
                row.doc_id for row in mix_documents(df.repartition(5), config).collect()
            )
            == copies
        )


def test_preserves_edge_case_rows_and_columns(spark):
    df = with_clashing_columns(make_edge_case_documents(spark))
    upsampled_df = mix_documents(df, MixConfig([1], budget=2))
    assert upsampled_df.columns == df.columns
    assert_same_rows(upsampled_df, df.collect() * 2)
    assert_clashing_columns_preserved(upsampled_df)
    assert (
        mix_documents(df.filter("doc_id < 3"), jobs.RECIPE).isEmpty()
        and mix_documents(df.limit(0), jobs.RECIPE).isEmpty()
    )


@pytest.mark.parametrize("arguments", [([],), ([1, -1],), ([1], -1)])
def test_rejects_invalid_config(arguments):
    with pytest.raises(ValueError):
        MixConfig(*arguments)


def test_job_reports_mix_without_python_udfs_or_shuffling_text(
    spark, medium, documents
):
    report_df = jobs.source_mix(spark, medium)
    assert not re.search(
        "Python|Arrow|hashpartitioning",
        report_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert (
        report_df.count() == documents.count()
        and report_df.filter("taken > 2 * size").isEmpty()
    )
    source_totals = (
        report_df.groupBy("source", "source_size", "target")
        .agg(F.sum("taken"))
        .collect()
    )
    assert_same_rows(
        [row[:3] for row in source_totals],
        reference_targets(documents.collect(), jobs.RECIPE),
    )
    mixed_word_count = sum(
        len(row.text.encode().split())
        for row in mix_documents(documents, jobs.RECIPE).collect()
    )
    assert (
        mixed_word_count
        == sum(row[3] for row in source_totals)
        == pytest.approx(sum(row[2] for row in source_totals), rel=0.05)
    )

"""Tests for the corpus pipeline stages and the CLI."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from offblock.llm import __main__ as command_line
from offblock.llm import simhash, tables
from offblock.sources.scratch import materialize
from tests.llm.made_up import make_edge_case_documents, with_clashing_columns
from tests.support import assert_same_rows


def run_staged_pipeline(spark, rows, data_dir) -> list:
    results = [rows]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir), name))
    assert all(result_df.columns == rows.columns for result_df in results[:-1])
    return results[1:]


def ids_of(rows) -> Counter:
    return Counter(row.doc_id for row in rows.select("doc_id").collect())


def test_each_stage_produces_expected_output(spark, medium, pieces):
    results = run_staged_pipeline(
        spark, spark.read.parquet(tables.get_table_path(medium, "documents")), medium
    )
    quality_ids, filtered_ids, deduplicated_ids, mixed_ids, encoded_ids = map(
        ids_of, results
    )
    labels = tables.read_table(spark, medium, "labels").collect()

    assert sum(
        (row.doc_id in quality_ids) == row.quality for row in labels
    ) > 0.98 * len(labels)
    assert filtered_ids <= quality_ids and len(filtered_ids) > 0.99 * len(quality_ids)
    duplicate_groups = simhash.find_near_duplicate_groups(results[1]).collect()
    assert (
        set(deduplicated_ids)
        == {row.component_id for row in duplicate_groups}
        < set(filtered_ids)
    )
    assert (
        set(mixed_ids) < set(deduplicated_ids)
        and set(mixed_ids.values()) == {1, 2}
        and encoded_ids == mixed_ids
    )
    expected = [
        (row.doc_id, pieces.library.encode(row.text), True)
        for row in results[3].collect()
    ]
    assert_same_rows(
        corpus_pipeline.run(spark, medium).select("doc_id", "ids", "is_lossless"),
        expected,
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_clashing_columns(
    spark, small, name, stage
):
    input_df = with_clashing_columns(make_edge_case_documents(spark))
    result_df = stage(spark, input_df, small)
    assert (
        result_df.columns == input_df.columns or name == corpus_pipeline.STAGES[-1][0]
    )
    assert set(ids_of(materialize(result_df, name))) <= set(ids_of(input_df))


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    empty_df = make_edge_case_documents(spark).withColumn("quality", F.lit(1)).limit(0)
    for table in ("documents", "labels"):
        empty_df.write.parquet(tables.get_table_path(str(tmp_path), table))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_cli_runs_job_and_writes_output(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(
        ["document_digests", "--data", small, "--output", f"{tmp_path}/digests"]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/digests").count()
        == tables.read_table(spark, small, "documents").count()
    )

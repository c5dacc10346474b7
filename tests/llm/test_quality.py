"""Tests that the quality classifier predicts held-out labels and that its solver minimizes the objective."""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import functions as F

from offblock.llm import jobs, quality
from offblock.llm.tables import read_table
from tests.llm.made_up import make_edge_case_documents, with_clashing_columns


def test_perturbing_solution_does_not_lower_objective():
    rng = np.random.default_rng(0)
    features = [rng.choice(12, 4, replace=False) for _ in range(80)]
    scales = rng.normal(size=12)
    labels = np.array(
        [
            1.0 if (indices < 6).sum() + rng.normal() > 2 else -1.0
            for indices in features
        ]
    )

    def objective(point: np.ndarray) -> float:
        margins = np.array(
            [point[indices] @ scales[indices] / 2 + point[-1] for indices in features]
        )
        return point @ point / 2 + np.maximum(1 - labels * margins, 0).sum()

    solution = np.append(
        *quality.dual_coordinate_descent(features, scales, labels, 1.0)
    )
    perturbed_objectives = [
        objective(solution + rng.normal(0, std, 13))
        for std in (0.01, 0.1, 1)
        for _ in range(100)
    ]
    assert objective(solution) < 1.005 * min(perturbed_objectives)


def test_predicts_held_out_labels(spark, medium, documents):
    scores = jobs.quality_scores(spark, medium).collect()
    labels = dict(read_table(spark, medium, "labels").collect())
    assert len(scores) == documents.count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scores
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scores
    )
    held_out = [row for row in scores if row.held_out]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in held_out
                    if labels.get(row.doc_id) == label
                ]
            )
            > 0.9
        )


def test_model_is_independent_of_held_out_labels_and_row_order(
    spark, medium, documents
):
    labels_df = read_table(spark, medium, "labels")
    flipped_df = labels_df.withColumn(
        "quality",
        F.when(jobs.in_fold(3, 1), 1 - F.col("quality")).otherwise(F.col("quality")),
    )
    model = jobs.fit_quality_model(documents, labels_df)
    flipped_model = jobs.fit_quality_model(documents.repartition(3), flipped_df)
    assert (
        np.array_equal(model.weights, flipped_model.weights)
        and model.bias == flipped_model.bias
    )


def test_sample_respects_size_limit_with_many_duplicates(spark):
    df = spark.range(500).selectExpr("string(id % 50) AS text", "int(id % 2) AS label")
    assert len(quality._sample_examples(df, 20)) == 20


def test_trains_on_edge_case_rows_and_scores_independently_of_batching(spark):
    df = with_clashing_columns(make_edge_case_documents(spark)).withColumn(
        "quality", F.expr("nullif(doc_id % 4, 3)")
    )
    model = quality.fit(df)
    coalesced_scores, repartitioned_scores = (
        set(input_df.select("text", model.score("text")).collect())
        for input_df in (df.coalesce(1), df.repartition(13))
    )
    assert (
        coalesced_scores == repartitioned_scores
        and len(coalesced_scores) == df.select("text").distinct().count()
    )
    assert (
        all(0 <= score <= 1 for _, score in coalesced_scores)
        and dict(coalesced_scores)[None] == dict(coalesced_scores)[""]
    )


def test_handles_empty_and_single_class_training_sets(spark):
    df = make_edge_case_documents(spark).withColumn("quality", F.lit(1))
    assert {
        row[0] for row in df.select(quality.fit(df.limit(0)).score("text")).collect()
    } == {0.5}
    assert df.filter(quality.fit(df).score("text") < 0.5).isEmpty()

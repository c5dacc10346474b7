"""Model tests that check holdout performance and compare results with brute-force and MLlib implementations."""

from __future__ import annotations

import itertools
import math
import random
import threading
from fractions import Fraction
from unittest import mock

import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F
from offblock.checks import CheckFailed
from offblock.features import jobs as features
from offblock.models import alerting, feature_sets, jobs, metrics, training
from offblock.operators.ordered import with_neighbour
from offblock.operators.sizes import SMALL_BYTES_SETTING
from offblock.plans.preparation import Preparation
from offblock.prepare.model_table import (
    ALL_FEATURES,
    LABEL,
    SELECTED_FEATURES,
    Features,
    exclude_year,
    split,
)
from offblock.sources.local import from_rows
from offblock.sources.store import TableStore
from tests.support import assert_same_rows, run_reference_query, settings

NUM_TREES = 4


@pytest.fixture(scope="module")
def examples(medium):
    return run_reference_query("model_table", medium).df().set_index("flight_id")


@pytest.fixture(scope="module")
def splits(spark, medium):
    return Preparation(spark, medium).model_splits(SELECTED_FEATURES)


def compute_roc_auc(scores, labels) -> float:
    is_positive = labels == 1
    return (
        (
            scores.rank()[is_positive].sum()
            - is_positive.sum() * (is_positive.sum() + 1) / 2
        )
        / is_positive.sum()
        / (~is_positive).sum()
    )


def compute_baseline_auc(pdf) -> float:
    return compute_roc_auc(pdf.pr_arr_del15 == "1", pdf.dep_del15)


def assert_model_quality_on_2019(scores_df, examples, allowance: float):
    scores_pdf = scores_df.toPandas().set_index("flight_id").sort_index()
    holdout_pdf = examples[examples.year == "2019"].sort_index()
    assert scores_pdf.dep_del15.equals(holdout_pdf.dep_del15)
    assert (
        scores_pdf.probability.between(0, 1).all()
        and (scores_pdf.prediction == (scores_pdf.probability > 0.5)).all()
    )
    assert (
        compute_roc_auc(scores_pdf.probability, scores_pdf.dep_del15)
        >= compute_baseline_auc(holdout_pdf) - allowance
    )
    return scores_pdf


def test_scorecard_matches_mllib(spark):
    rng = random.Random(1)
    probabilities = [rng.choice([0.5, 0.25, rng.random()]) for _ in range(300)]
    rows = [
        (int(rng.random() < probability), probability) for probability in probabilities
    ]
    scores_df = from_rows(
        spark, [*rows, (None, 0.9)], f"{LABEL} int, probability double"
    )
    scorecard = metrics.scorecard(scores_df).first()

    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol=LABEL, numBins=0
    )
    assert scorecard.area_roc == pytest.approx(evaluator.evaluate(scores_df.dropna()))
    assert scorecard.area_pr == pytest.approx(
        evaluator.setMetricName("areaUnderPR").evaluate(scores_df.dropna())
    )
    outcomes = [(label, probability > 0.5) for label, probability in rows]
    assert [scorecard.tp, scorecard.fp, scorecard.tn, scorecard.fn] == [
        outcomes.count(outcome) for outcome in [(1, 1), (0, 1), (0, 0), (1, 0)]
    ]


def test_metrics_are_null_when_required_class_is_missing(spark):
    scorecard = metrics.scorecard(
        from_rows(spark, [(0, 0.1)], f"{LABEL} int, probability double")
    ).first()
    assert (
        scorecard.tnr,
        scorecard.tpr,
        scorecard.precision_rate,
        scorecard.area_roc,
        scorecard.area_pr,
    ) == (1.0, None, None, None, None)


@pytest.mark.parametrize(
    ("data", "forced"), [("small", {}), ("messy", {SMALL_BYTES_SETTING: 0})]
)
def test_rule_tree_matches_exhaustive_search(spark, request, data, forced):
    data_dir = request.getfixturevalue(data)
    feature_names = jobs.RULE_FEATURES.names
    columns = ", ".join(f"coalesce({name}::INTEGER, -1)" for name in feature_names)

    def weighted_gini(rows) -> Fraction:
        positives = sum(row[-1] for row in rows)
        return Fraction(2 * positives * (len(rows) - positives), len(rows))

    def split_rows(rows, feature_idx, threshold):
        return [row for row in rows if row[feature_idx] <= threshold], [
            row for row in rows if row[feature_idx] > threshold
        ]

    def build_tree(node_id, rows):
        candidate_splits = [
            (feature_idx, value)
            for feature_idx in range(len(feature_names))
            for value in sorted({row[feature_idx] for row in rows})[:-1]
        ]
        best_split = (
            min(
                (
                    (sum(map(weighted_gini, split_rows(rows, *candidate))), candidate)
                    for candidate in candidate_splits
                ),
                default=None,
            )
            if node_id < 16
            else None
        )
        node_stats = (node_id, len(rows), sum(row[-1] for row in rows))
        if best_split is None or best_split[0] >= weighted_gini(rows):
            return [(*node_stats, None, None)]
        left, right = split_rows(rows, *best_split[1])
        return [
            (*node_stats, feature_names[best_split[1][0]], best_split[1][1]),
            *build_tree(2 * node_id, left),
            *build_tree(2 * node_id + 1, right),
        ]

    rows = (
        run_reference_query("model_table", data_dir)
        .filter("year <> '2019'")
        .project(f"{columns}, {LABEL}")
        .fetchall()
    )
    with settings(spark, forced):
        assert_same_rows(jobs.delay_rule_tree(spark, data_dir), build_tree(1, rows))


def test_exported_feature_vectors_match_model_inputs(spark, messy):
    model_df = Preparation(spark, messy).model_table(SELECTED_FEATURES)
    with training.training_set(
        exclude_year(model_df, 2019), SELECTED_FEATURES
    ) as encoded:
        model_inputs = (
            encoded.encoder.transform(model_df)
            .select("flight_id", "features", LABEL)
            .collect()
        )
    assert_same_rows(
        features.feature_vectors(spark, messy),
        [
            (flight_id, vector.toArray().tolist(), label)
            for flight_id, vector, label in model_inputs
        ],
    )


def compute_hard_prediction_auc(model, encoded_df) -> float:
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="prediction", labelCol=LABEL
    )
    return evaluator.evaluate(model.transform(encoded_df))


def test_fit_accepts_tiny_single_class_input_and_rejects_empty_input(spark):
    feature_spec = Features(("kind", "blank"), ("size",))
    train_df = from_rows(
        spark,
        [(1, "a", None, None, 0), (2, "", None, 3, 0)],
        f"flight_id bigint, kind string, blank string, size int, {LABEL} int",
    )
    model = training.fit(train_df, feature_spec, DecisionTreeClassifier())
    assert_same_rows(
        training.score(model, train_df.withColumn("kind", F.lit("unseen"))),
        [(0.0, 0)] * 2,
    )
    with pytest.raises(CheckFailed, match="no labelled flights"):
        training.fit(train_df.limit(0), feature_spec, DecisionTreeClassifier())


@pytest.mark.parametrize(
    ("categories", "leaf_rows", "nodes"),
    [(28, 20, 1), (29, 20, 1), (30, 20, 1), (30, 15, 3)],
)
def test_min_leaf_size_is_enforced_regardless_of_cardinality(
    spark, categories, leaf_rows, nodes
):
    columns = (
        "id AS flight_id",
        f"string(least(id, {categories - 1})) AS kind",
        f"int(id < 15) AS {LABEL}",
    )
    with settings(spark, {training.MIN_LEAF_ROWS_SETTING: leaf_rows}):
        model = training.fit(
            spark.range(30).selectExpr(*columns),
            Features(("kind",)),
            DecisionTreeClassifier(),
        )
    assert model.stages[-1].numNodes == nodes
    assert training.score(
        model, spark.sql("SELECT 'unseen' AS kind")
    ).first().prediction in (0, 1)


def test_large_training_set_is_repartitioned_by_size_and_persisted(spark):
    train_df = spark.range(400_000).selectExpr(
        "id AS flight_id", "int(id % 9) AS size", f"int(id % 2) AS {LABEL}"
    )
    with training.training_set(train_df, Features((), ("size",))) as encoded:
        partition_sizes = [
            size
            for _, size in encoded.vectors.groupBy(F.spark_partition_id())
            .count()
            .collect()
        ]
        assert (len(partition_sizes), sum(partition_sizes)) == (
            12,
            400_000,
        ) and encoded.vectors.storageLevel.useDisk
    assert not encoded.vectors.storageLevel.useDisk
    assert [
        training.choose_partition_count(spark, row_count)
        for row_count in (6_000, 6_000_000, 37_000_000)
    ] == [3, 12, 48]


def test_fit_rejects_too_many_categories(spark, splits):
    with settings(spark, {training.MAX_CATEGORIES_SETTING: 50}), pytest.raises(
        CheckFailed, match="categories"
    ):
        training.fit(splits, SELECTED_FEATURES, DecisionTreeClassifier())


def test_decision_tree_all_features_scores_and_report(
    spark, medium, examples, tmp_path
):
    scores_pdf = (
        jobs.decision_tree_all_features(spark, medium, str(tmp_path))
        .toPandas()
        .set_index("flight_id")
    )
    train_pdf = scores_pdf[scores_pdf.split_name == "train"]
    validation_pdf = scores_pdf[scores_pdf.split_name == "validation"]
    report = (
        TableStore(spark, str(tmp_path))
        .read("decision_tree_all_features_report")
        .first()
    )

    assert sorted(scores_pdf.index) == sorted(examples[examples.year != "2019"].index)
    assert train_pdf.probability.mean() == pytest.approx(train_pdf.dep_del15.mean())
    assert report.area_roc == pytest.approx(
        compute_roc_auc(validation_pdf.probability, validation_pdf.dep_del15)
    )
    assert (
        report.area_roc
        >= compute_baseline_auc(examples.loc[validation_pdf.index]) - 0.16
    )


def test_previous_leg_delay_is_among_top_features(spark, medium):
    importances = (
        jobs.decision_tree_importances(spark, medium)
        .orderBy("importance_rank")
        .collect()
    )
    assert sorted(row.feature for row in importances) == sorted(ALL_FEATURES.names)
    assert importances == sorted(
        importances, key=lambda row: (-row.importance, row.feature)
    )
    assert sum(row.importance for row in importances) == pytest.approx(1)
    assert "pr_arr_del15" in [row.feature for row in importances[:3]]


def test_tuned_tree_uses_best_grid_search_params(spark, medium, examples):
    grid_results = jobs.decision_tree_grid_search(spark, medium).collect()
    (best,) = [row for row in grid_results if row.is_best]
    assert len(grid_results) == 15
    assert (
        best.mean_area
        == max(row.mean_area for row in grid_results)
        >= compute_baseline_auc(examples[examples.year != "2019"]) - 0.05
    )

    scores_pdf = assert_model_quality_on_2019(
        jobs.decision_tree_tuned_scores(spark, medium), examples, allowance=0.04
    )
    assert set(zip(scores_pdf.max_depth, scores_pdf.max_bins)) == {
        (best.max_depth, best.max_bins)
    }
    assert scores_pdf.probability.nunique() <= 2**best.max_depth


def test_boosted_trees_holdout_quality(spark, medium, examples):
    assert_model_quality_on_2019(
        jobs.boosted_trees_scores(spark, medium, trees=NUM_TREES),
        examples,
        allowance=0.08,
    )


def test_balanced_class_weights_increase_predicted_probabilities(
    spark, medium, examples
):
    scores_pdf = assert_model_quality_on_2019(
        jobs.class_weighted_tree(spark, medium), examples, allowance=0
    )
    assert scores_pdf.probability.mean() > 1.5 * examples.dep_del15.mean()


def test_backtest_outperforms_baseline_every_year(spark, medium, examples):
    results = sorted(jobs.yearly_backtest(spark, medium).collect())
    assert [row.test_year for row in results] == [2016, 2017, 2018, 2019]
    for row in results:
        test_pdf = examples[examples.year == str(row.test_year)]
        train_pdf = examples[examples.year < str(row.test_year)]
        assert (row.train_rows, row.test_rows, row.late_rows) == (
            len(train_pdf),
            len(test_pdf),
            test_pdf.dep_del15.sum(),
        )
        assert (
            row.area_roc
            > row.baseline_area
            == pytest.approx(compute_baseline_auc(test_pdf))
        )


def test_selects_lowest_threshold_within_each_fpr_budget(spark):
    scores_df = from_rows(
        spark,
        [(0, 0.9), (1, 0.8), (1, 0.6), (0, 0.6), (0, 0.3), (0, 0.1)],
        f"{LABEL} int, probability double",
    )
    thresholds = alerting.find_alert_thresholds(scores_df, [0.1, 0.25, 0.5])
    assert thresholds == {0.1: None, 0.25: 0.8, 0.5: 0.6}
    assert_same_rows(
        alerting.evaluate_thresholds(scores_df, thresholds).select(
            "fpr_budget", "tp", "fp"
        ),
        [(0.1, 0, 0), (0.25, 1, 1), (0.5, 2, 2)],
    )


def test_alert_fpr_is_close_to_budget_in_holdout_year(spark, medium):
    points = sorted(jobs.alert_operating_points(spark, medium).collect())
    assert [point.fpr for point in points] == pytest.approx(
        alerting.FALSE_POSITIVE_BUDGETS, abs=0.03
    )
    assert all(point.tpr > 2 * point.fpr for point in points)


def test_predicted_probabilities_are_calibrated(spark, medium, examples):
    bins = jobs.score_calibration(spark, medium).collect()
    assert sum(row.flights for row in bins) == (examples.year == "2019").sum()
    assert all(
        abs(row.late_rate - row.mean_probability) < 0.05
        for row in bins
        if row.flights > 300
    )


def test_data_leakage_inflates_auc_of_selected_features(spark, medium):
    auc_by_feature_set = {
        row.feature_set: row.area_roc
        for row in jobs.feature_set_comparison(spark, medium).collect()
    }
    assert auc_by_feature_set["selected"] > auc_by_feature_set["known_at_cutoff"] > 0.6
    assert auc_by_feature_set["known_with_schedule"] > 0.6


def test_feature_set_comparison_computes_previous_leg_once(spark, messy, monkeypatch):
    monkeypatch.setattr(
        feature_sets,
        "compare",
        lambda flights, year: flights.select("flight_id", "pr_arr_del15"),
    )
    with mock.patch(
        "offblock.prepare.flights.with_neighbour", wraps=with_neighbour
    ) as with_neighbour_spy:
        result_df = jobs.feature_set_comparison(spark, messy)
    assert with_neighbour_spy.call_count == 1
    assert_same_rows(
        result_df,
        run_reference_query("flights_clean", messy)
        .project("flight_id, pr_arr_del15")
        .fetchall(),
    )


def test_feature_selection_refits_on_top_features_and_saves_them(
    spark, medium, tmp_path
):
    rows = (
        jobs.feature_selection_refit(spark, medium, str(tmp_path))
        .orderBy("importance_rank")
        .collect()
    )
    saved_features = (
        TableStore(spark, str(tmp_path)).read("selected_features").first().features
    )

    assert {row.feature for row in rows if row.kind == "category"} == set(
        ALL_FEATURES.categories
    )
    assert [row.is_selected for row in rows] == [
        row.refit_importance is not None for row in rows
    ]
    assert {row.feature for row in rows if row.is_selected} == {
        row.feature for row in rows[:12]
    }
    assert set(ALL_FEATURES.only(saved_features).names) == {
        row.feature for row in rows[:12]
    }
    assert sum(row.refit_importance for row in rows[:12]) == pytest.approx(1)
    assert rows[0].area_selected >= rows[0].area_all - 0.06


@pytest.mark.parametrize("names", [["origin", LABEL], "origin,nowhere", []])
def test_rejects_invalid_feature_lists(spark, empty, names):
    with pytest.raises(ValueError, match="cannot be features"):
        jobs.class_weighted_tree(spark, empty, features=names)

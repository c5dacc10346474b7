"""Jobs that train, tune, evaluate and apply late-departure classifiers.

Scoring jobs store the scores and write their confusion counts, rates and AUC metrics to ``<job>_report``.
Jobs that accept ``features`` train on those features instead of the twelve selected by default.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.models import (
    alerting,
    baseline,
    classifiers,
    deployment,
    feature_sets,
    metrics,
    release,
    rule_tree,
    training,
    tuning,
)
from offblock.models.classifiers import BOOSTED_TREES, LEAF_SIZES
from offblock.models.tuning import ForestGrid, TreeGrid
from offblock.plans.preparation import Preparation
from offblock.prepare import imputation
from offblock.prepare.model_table import (
    ALL_FEATURES,
    HELD_OUT_YEAR,
    LABEL,
    SELECTED_FEATURES,
    FeatureNames,
    Features,
    resolve_features,
    filter_year,
    build_labelled_examples,
    exclude_year,
    split,
    with_split,
)
from offblock.sources.local import from_rows
from offblock.sources.raw import Data, open_sources
from offblock.sources.scratch import frees_working_copies
from offblock.sources.store import TableStore
from offblock.threads import map_concurrently

log = logging.getLogger(__name__)

RULE_FEATURES = Features(
    ("pr_arr_del15", "crs_dep_time_hour"),
    ("distance", "dew_temp", "precipitation", "tmp_temp"),
)

_SELECTION_SCHEMA = (
    "feature string, kind string, importance double, importance_rank int, is_selected boolean,"
    " refit_importance double, area_all double, area_selected double"
)


def _score_with_baseline(spark: SparkSession, data: Data) -> DataFrame:
    return baseline.score_baseline(open_sources(spark, data)["flights"])


def _prepare_splits(
    spark: SparkSession, data: Data, test_year: int, names: FeatureNames | None
) -> tuple[DataFrame, Features]:
    features = resolve_features(names)
    return Preparation(spark, data).model_splits(features, test_year), features


def _store_scores(
    output: str | None, name: str, scores: DataFrame, evaluated: str = "true"
) -> DataFrame:
    """Store the scores, then store and log the scorecard for rows matching the SQL predicate ``evaluated``."""
    store = TableStore(scores.sparkSession, output)
    with store.transaction() as tables:
        report = tables.write(
            f"{name}_report",
            metrics.scorecard(tables.write(name, scores).filter(evaluated)),
        )
        log.info("%s: %s", name, report.first().asDict())
    return store.read(name)


def _grid_search(splits: DataFrame, features: Features, grid: tuning.Grid) -> DataFrame:
    auc_by_params = classifiers.search(splits, grid, features)
    best_params = tuning.best_setting(auc_by_params)
    schema = ", ".join(
        [*[f"{name} int" for name in grid.names], "mean_area double", "is_best boolean"]
    )
    rows = [
        (*params, auc, params == best_params) for params, auc in auc_by_params.items()
    ]
    return from_rows(splits.sparkSession, rows, schema)


def confusion_matrix(
    spark: SparkSession, data: Data, *, test_year: int = HELD_OUT_YEAR
) -> DataFrame:
    """Return the confusion matrix of the previous-leg baseline on the held-out year."""
    return metrics.confusion_matrix(
        filter_year(_score_with_baseline(spark, data), test_year)
    )


def binary_rates_by_carrier(
    spark: SparkSession, data: Data, *, test_year: int = HELD_OUT_YEAR
) -> DataFrame:
    """Return the previous-leg baseline's error rates on the held-out year, per carrier and overall (null carrier)."""
    predictions = filter_year(
        _score_with_baseline(spark, data), test_year
    ).withColumnRenamed("op_unique_carrier", "carrier")
    return metrics.with_rates(
        metrics.with_total_row(
            metrics.confusion_counts(predictions, ["carrier"]), "carrier"
        )
    )


def score_curve_areas(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the exact ROC and precision-recall AUC per year, using the previous leg's delay as the score."""
    return metrics.curve_areas(_score_with_baseline(spark, data), "score", ["year"])


def alert_threshold_curve(
    spark: SparkSession, data: Data, *, test_year: int = HELD_OUT_YEAR
) -> DataFrame:
    """Return true and false positives in the held-out year for every threshold on the previous leg's delay."""
    curve = metrics.with_rates(
        metrics.threshold_counts(
            filter_year(_score_with_baseline(spark, data), test_year), "score"
        )
    )
    return curve.select("threshold", "tp", "fp", "tpr", "fpr", "precision_rate")


@frees_working_copies
def delay_rule_tree(
    spark: SparkSession, data: Data, *, test_year: int = HELD_OUT_YEAR, depth: int = 4
) -> DataFrame:
    """Fit a small, deterministic tree with exact thresholds on the training years to explain what drives delays.

    Returns one row per node. The root is node 1. Flights in node n with ``feature`` at most ``threshold`` go to
    node 2n, and the rest go to node 2n + 1.
    """
    examples = exclude_year(
        Preparation(spark, data).model_table(RULE_FEATURES), test_year
    )
    return from_rows(
        spark,
        rule_tree.grow(examples, RULE_FEATURES.names, depth),
        rule_tree.NODE_SCHEMA,
    )


@frees_working_copies
def decision_tree_all_features(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    test_year: int = HELD_OUT_YEAR,
) -> DataFrame:
    """Train a deep tree on all features, score the train and validation sets, and evaluate on the validation set."""
    splits = Preparation(spark, data).model_splits(test_year=test_year)
    model = classifiers.full_tree(splits)
    scores = training.score(
        model, exclude_year(splits, test_year), "flight_id", "split_name", LABEL
    )
    return _store_scores(
        output,
        "decision_tree_all_features",
        scores,
        evaluated="split_name = 'validation'",
    )


@frees_working_copies
def decision_tree_importances(
    spark: SparkSession, data: Data, *, test_year: int = HELD_OUT_YEAR
) -> DataFrame:
    """Rank all features by their importance in a deep tree, as input to feature selection."""
    model = classifiers.full_tree(
        Preparation(spark, data).model_splits(test_year=test_year)
    )
    rows = [
        (*entry, rank)
        for rank, entry in enumerate(
            training.get_feature_importances(model, ALL_FEATURES), start=1
        )
    ]
    return from_rows(
        spark, rows, "feature string, importance double, importance_rank int"
    )


@frees_working_copies
def decision_tree_grid_search(
    spark: SparkSession,
    data: Data,
    *,
    test_year: int = HELD_OUT_YEAR,
    grid: TreeGrid = TreeGrid(),
    features: FeatureNames | None = None,
) -> DataFrame:
    """Tune a decision tree's depth and bin count on the selected features with three-fold cross-validation.

    Returns one row per parameter combination. ``mean_area`` is the ROC AUC of the 0/1 predictions, averaged over
    the held-out folds.
    """
    return _grid_search(*_prepare_splits(spark, data, test_year, features), grid)


@frees_working_copies
def decision_tree_tuned_scores(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    test_year: int = HELD_OUT_YEAR,
    grid: TreeGrid = TreeGrid(),
    features: FeatureNames | None = None,
) -> DataFrame:
    """Refit the best tree from the grid search on the full training set and score the held-out year."""
    splits, feature_set = _prepare_splits(spark, data, test_year, features)
    scores = classifiers.tuned_scores(splits, grid, feature_set)
    return _store_scores(output, "decision_tree_tuned_scores", scores)


@frees_working_copies
def random_forest_grid_search(
    spark: SparkSession,
    data: Data,
    *,
    test_year: int = HELD_OUT_YEAR,
    grid: ForestGrid = ForestGrid(),
    features: FeatureNames | None = None,
) -> DataFrame:
    """Tune a random forest's depth and tree count on the selected features with three-fold cross-validation.

    Returns one row per parameter combination, evaluated as in :func:`decision_tree_grid_search`.
    """
    return _grid_search(*_prepare_splits(spark, data, test_year, features), grid)


@frees_working_copies
def random_forest_tuned_scores(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    test_year: int = HELD_OUT_YEAR,
    grid: ForestGrid = ForestGrid(),
    features: FeatureNames | None = None,
) -> DataFrame:
    """Refit the best forest from the grid search on the full training set and score the held-out year."""
    splits, feature_set = _prepare_splits(spark, data, test_year, features)
    scores = classifiers.tuned_scores(splits, grid, feature_set)
    return _store_scores(output, "random_forest_tuned_scores", scores)


@frees_working_copies
def boosted_trees_scores(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    test_year: int = HELD_OUT_YEAR,
    trees: int = BOOSTED_TREES,
    features: FeatureNames | None = None,
) -> DataFrame:
    """Train gradient-boosted trees on the selected features and score the held-out year."""
    splits, feature_set = _prepare_splits(spark, data, test_year, features)
    scores = classifiers.held_out_scores(
        classifiers.boosted_trees(splits, trees, feature_set), splits
    )
    return _store_scores(output, "boosted_trees_scores", scores)


@frees_working_copies
def boosting_loss_curve(
    spark: SparkSession,
    data: Data,
    *,
    test_year: int = HELD_OUT_YEAR,
    trees: int = BOOSTED_TREES,
    features: FeatureNames | None = None,
) -> DataFrame:
    """Compute the train and validation log loss per boosting round to show where more trees stop helping."""
    splits, feature_set = _prepare_splits(spark, data, test_year, features)
    model = classifiers.boosted_trees(splits, trees, feature_set)
    train_losses, validation_losses = map_concurrently(
        spark,
        lambda name: classifiers.log_losses(model, split(splits, name)),
        ["train", "validation"],
    )
    best_index = min(
        range(trees),
        key=lambda i: (
            math.inf if validation_losses[i] is None else validation_losses[i]
        ),
    )
    rows = [
        (i + 1, train_losses[i], validation_losses[i], i == best_index)
        for i in range(trees)
    ]
    return from_rows(
        spark,
        rows,
        "round_no int, train_loss double, validation_loss double, is_best boolean",
    )


@frees_working_copies
def class_weighted_tree(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    test_year: int = HELD_OUT_YEAR,
    features: FeatureNames | None = None,
) -> DataFrame:
    """Score the held-out year with a tree trained with balanced class weights to improve recall on delays.

    Its probabilities are weighted class proportions. They rank flights well but overstate the chance of a delay.
    """
    splits, feature_set = _prepare_splits(spark, data, test_year, features)
    scores = classifiers.held_out_scores(
        classifiers.weighted_tree(splits, feature_set), splits
    )
    return _store_scores(output, "class_weighted_tree", scores)


@frees_working_copies
def saved_model_scoring(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    test_year: int = HELD_OUT_YEAR,
    features: FeatureNames | None = None,
) -> DataFrame:
    """Train on all but the held-out year, save the model with its preprocessing, then reload it and score that year.

    The model and the ``model_scores`` table are committed only if the reloaded and original models score identically.
    """
    feature_set = resolve_features(features)
    store = TableStore(spark, output)
    flights = Preparation(spark, data).stored(*feature_set.table_columns)
    model = deployment.fit(exclude_year(flights, test_year), feature_set)
    test_flights = filter_year(flights, test_year)
    with store.transaction() as tables:
        deployment.save(tables, model)
        scores = tables.write(
            "model_scores", deployment.score(deployment.load(tables), test_flights)
        )
        deployment.check_same_scores(scores, deployment.score(model, test_flights))
    return store.read("model_scores")


@frees_working_copies
def tuned_models_release(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    test_year: int = HELD_OUT_YEAR,
    tree_grid: TreeGrid = TreeGrid(),
    forest_grid: ForestGrid = ForestGrid(),
    trees: int = BOOSTED_TREES,
    features: FeatureNames | None = None,
) -> DataFrame:
    """Save the tuned tree, tuned forest and boosted trees, and select the model with the fewest false positives.

    Returns the saved models' scores for all three splits. Selection uses the validation set, and the selected model
    becomes the default for the ``score`` command.
    """
    candidates = release.Contenders(
        resolve_features(features), tree_grid, forest_grid, trees
    )
    flights = Preparation(spark, data).stored(*candidates.features.table_columns)
    splits = with_split(
        build_labelled_examples(flights, candidates.features), test_year
    )
    fill_values = imputation.compute_fill_values(flights)
    store = TableStore(spark, output)
    models = map_concurrently(
        spark, lambda name: candidates.fit(name, splits, fill_values), release.MODELS
    )
    with store.transaction() as tables:
        best_model_name = release.release(
            tables, dict(zip(release.MODELS, models)), splits
        )
    return store.read(release.SCORES).withColumn(
        "is_chosen", F.col("model") == best_model_name
    )


@frees_working_copies
def feature_selection_refit(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    test_year: int = HELD_OUT_YEAR,
    keep: int = 12,
    features: FeatureNames | None = None,
) -> DataFrame:
    """Refit the deep tree on its top ``keep`` features, or on ``features``, and compare both fits by validation AUC.

    Returns one row per feature in the model table, classified as categorical or numeric by column type. The
    ``selected_features`` table stores the selection as the string that training jobs accept for ``features``.
    """
    splits = Preparation(spark, data).model_splits(test_year=test_year)
    all_features = Features.of_table(splits)
    requested_features = None if features is None else all_features.only(features)

    def fit_and_evaluate(subset: Features) -> tuple[dict[str, float], float | None]:
        model = classifiers.full_tree(splits, subset)
        scores = training.score(model, split(splits, "validation"), LABEL)
        return (
            dict(training.get_feature_importances(model, subset)),
            metrics.curve_areas(scores, "probability").first().area_roc,
        )

    importances, auc_all = fit_and_evaluate(all_features)
    selected = requested_features or all_features.only(list(importances)[:keep])
    refit_importances, auc_selected = fit_and_evaluate(selected)
    kinds = dict.fromkeys(all_features.categories, "category") | dict.fromkeys(
        all_features.numbers, "number"
    )
    rows = [
        (
            name,
            kinds[name],
            importance,
            rank,
            name in refit_importances,
            refit_importances.get(name),
            auc_all,
            auc_selected,
        )
        for rank, (name, importance) in enumerate(importances.items(), start=1)
    ]
    store = TableStore(spark, output)
    with store.transaction() as tables:
        tables.write(
            "feature_selection", from_rows(spark, rows, _SELECTION_SCHEMA), compact=True
        )
        tables.write(
            "selected_features",
            from_rows(spark, [(",".join(selected.names),)], "features string"),
        )
    return store.read("feature_selection")


@frees_working_copies
def leaf_size_search(
    spark: SparkSession,
    data: Data,
    *,
    test_year: int = HELD_OUT_YEAR,
    sizes: Sequence[int] = LEAF_SIZES,
    features: FeatureNames | None = None,
) -> DataFrame:
    """Compare minimum leaf sizes for a deep tree on the validation set to tune ``spark.offblock.minLeafRows``.

    ``is_best`` marks the highest ROC AUC, with ties broken by the largest leaf size. Labels from the held-out year
    are not used.
    """
    feature_set = resolve_features(features)
    splits = Preparation(spark, data).model_splits(feature_set, test_year)
    scorecards = TableStore(spark).save(
        "leaf_size_search", classifiers.leaf_size_scorecards(splits, sizes, feature_set)
    )
    best_size = (
        scorecards.orderBy(F.desc("area_roc"), F.desc("min_leaf_rows"))
        .first()
        .min_leaf_rows
    )
    return scorecards.withColumn(
        "is_best", F.col("min_leaf_rows") == best_size
    ).orderBy("min_leaf_rows")


@frees_working_copies
def yearly_backtest(spark: SparkSession, data: Data) -> DataFrame:
    """Run a walk-forward backtest, evaluating each year with a model trained only on earlier years."""
    return deployment.backtest(
        Preparation(spark, data).stored(*SELECTED_FEATURES.table_columns)
    )


@frees_working_copies
def alert_operating_points(
    spark: SparkSession, data: Data, *, test_year: int = HELD_OUT_YEAR
) -> DataFrame:
    """Select an alert threshold for each false positive rate budget and evaluate it on the held-out year.

    False delay alerts are the most costly error for an airline. Thresholds are selected on the validation set,
    so the held-out rates show how well each budget is met on future data.
    """
    splits = with_split(
        Preparation(spark, data).stored(*SELECTED_FEATURES.table_columns), test_year
    )
    model = deployment.fit(split(splits, "train"))
    scores = {
        name: deployment.score(model, split(splits, name))
        for name in ("validation", "test")
    }
    thresholds = alerting.find_alert_thresholds(
        scores["validation"], alerting.FALSE_POSITIVE_BUDGETS
    )
    return TableStore(spark).save(
        "alert_operating_points",
        alerting.evaluate_thresholds(scores["test"], thresholds),
    )


@frees_working_copies
def score_calibration(
    spark: SparkSession, data: Data, *, test_year: int = HELD_OUT_YEAR, bins: int = 10
) -> DataFrame:
    """Check calibration by comparing predicted probabilities with observed delay rates in the held-out year."""
    flights = Preparation(spark, data).stored(*SELECTED_FEATURES.table_columns)
    model = deployment.fit(exclude_year(flights, test_year))
    scores = deployment.score(model, filter_year(flights, test_year))
    return TableStore(spark).save(
        "score_calibration", alerting.compute_calibration(scores, bins)
    )


@frees_working_copies
def feature_set_comparison(
    spark: SparkSession, data: Data, *, test_year: int = HELD_OUT_YEAR
) -> DataFrame:
    """Measure the accuracy due to leakage from arrivals after the cutoff, and how much schedule features recover.

    Returns held-out scorecards for three feature sets: the selected features, a point-in-time variant that uses the
    previous leg only if it landed by the cutoff, and that variant plus departure demand and carrier history.
    """
    preparation = Preparation(spark, data)
    # Computing the schedule features already links the legs, which also provides the previous leg's outcome.
    base_columns = [
        name for name in SELECTED_FEATURES.table_columns if name != "pr_arr_del15"
    ]
    combined = preparation.combined(*base_columns, *feature_sets.SCHEDULE_INPUTS)
    flights = feature_sets.with_schedule_features(
        combined, preparation.sources["flights"]
    )
    return TableStore(spark).save(
        "feature_set_comparison", feature_sets.compare(flights, test_year)
    )

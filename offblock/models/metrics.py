"""Exact classification metrics, computed overall or grouped by ``keys``. Late is the positive class."""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.operators.ordered import with_cumulative_sums
from offblock.prepare.model_table import LABEL
from offblock.sources.scratch import materialize
from offblock.threads import map_concurrently

# A flight is predicted late if its probability exceeds this threshold.
DECISION_THRESHOLD = 0.5

COUNT_COLUMNS = ("tp", "fp", "tn", "fn")

# Each rate is null when its denominator is 0.
RATE_EXPRESSIONS = {
    "tpr": "try_divide(tp, tp + fn)",
    "fnr": "try_divide(fn, tp + fn)",
    "fpr": "try_divide(fp, fp + tn)",
    "tnr": "try_divide(tn, fp + tn)",
    "precision_rate": "try_divide(tp, tp + fp)",
}


def with_rates(counts: DataFrame) -> DataFrame:
    """Add the ``RATE_EXPRESSIONS`` columns to confusion counts."""
    return counts.withColumns(
        {name: F.expr(expr) for name, expr in RATE_EXPRESSIONS.items()}
    )


def count_expressions(predicate: str) -> list[str]:
    """Build SQL aggregates for the four confusion counts, treating rows matching ``predicate`` as predicted late."""
    cells = {"tp": (1, ""), "fp": (0, ""), "tn": (0, "NOT"), "fn": (1, "NOT")}
    return [
        f"count_if({LABEL} = {label} AND {negation} ({predicate})) AS {name}"
        for name, (label, negation) in cells.items()
    ]


def confusion_counts(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the four confusion counts from the 0/1 ``prediction`` column in a single pass."""
    return predictions.groupBy(*keys).agg(
        *map(F.expr, count_expressions("prediction = 1"))
    )


def with_total_row(counts: DataFrame, key: str) -> DataFrame:
    """Add a grand total row with a null key, even if ``counts`` is empty. Input keys must be non-null."""
    zero_row = counts.sparkSession.range(1, numPartitions=1).selectExpr(
        "NULL", *["0L"] * len(COUNT_COLUMNS)
    )
    exploded = counts.selectExpr(
        f"explode(array({key}, NULL)) AS {key}", *COUNT_COLUMNS
    )
    return (
        exploded.union(zero_row)
        .groupBy(key)
        .agg(*[F.sum(name).alias(name) for name in COUNT_COLUMNS])
    )


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Return the confusion matrix as two rows, one per actual class."""
    stack_expr = "stack(2, 'delay', tp, fn, 'on_time', fp, tn) AS (actual, predicted_delay, predicted_on_time)"
    return confusion_counts(predictions).selectExpr(stack_expr)


def threshold_counts(
    scores: DataFrame, score_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts over labelled rows, using each distinct score as an inclusive ``threshold``.

    ``late`` and ``on_time`` count the rows with exactly that score. Scores are not binned, and the sort stays
    distributed across tasks even if every score in a group is unique.
    """
    score_counts = (
        scores.filter(f"{LABEL} IS NOT NULL")
        .groupBy(*keys, F.col(score_col).alias("threshold"))
        .agg(
            F.expr(f"count_if({LABEL} = 1) AS late"),
            F.expr(f"count_if({LABEL} = 0) AS on_time"),
        )
    )
    cumulative = with_cumulative_sums(
        materialize(score_counts, "score-counts"),
        keys,
        ["threshold"],
        ["late", "on_time"],
    )
    negative_counts = cumulative.selectExpr(
        "*", "on_time_so_far - on_time AS tn", "late_so_far - late AS fn"
    )
    return negative_counts.selectExpr(
        *score_counts.columns,
        "late_total - fn AS tp",
        "on_time_total - tn AS fp",
        "tn",
        "fn",
    )


def _auc_expressions() -> list[Column]:
    """Build AUC aggregates over :func:`threshold_counts`, using the trapezoidal rule between adjacent thresholds."""
    precision = "tp / (tp + fp)"
    precision_above = (
        f"coalesce(try_divide(tp - late, tp + fp - late - on_time), {precision})"
    )
    return [
        F.expr(
            "try_divide(sum(on_time * (tp - late / 2)), double(sum(late)) * sum(on_time)) AS area_roc"
        ),
        F.expr(
            f"try_divide(sum(late * ({precision} + {precision_above}) / 2), sum(late)) AS area_pr"
        ),
    ]


def curve_areas(
    scores: DataFrame, score_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the ROC and precision-recall (PR) AUC, along with the row count of each class.

    ROC AUC gives tied scores half credit and is null if either class is absent. The PR curve starts at recall 0
    with the precision of the highest score, and its AUC is null if there are no positives.
    """
    class_counts = [
        F.expr("zeroifnull(sum(late)) AS positives"),
        F.expr("zeroifnull(sum(on_time)) AS negatives"),
    ]
    return (
        threshold_counts(scores, score_col, keys)
        .groupBy(*keys)
        .agg(*class_counts, *_auc_expressions())
    )


def scorecard(scores: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute row counts, confusion counts, rates and both AUCs from the ``probability`` column in a single pass."""
    predicted_late = f"threshold > {DECISION_THRESHOLD}"
    sum_terms = {
        "test_rows": "late + on_time",
        "late_rows": "late",
        "tp": f"IF({predicted_late}, late, 0)",
        "fp": f"IF({predicted_late}, on_time, 0)",
        "tn": f"IF({predicted_late}, 0, on_time)",
        "fn": f"IF({predicted_late}, 0, late)",
    }
    counts = [
        F.expr(f"zeroifnull(sum({term})) AS {name}") for name, term in sum_terms.items()
    ]
    report = with_rates(
        threshold_counts(scores, "probability", keys)
        .groupBy(*keys)
        .agg(*counts, *_auc_expressions())
    )
    return report.select(
        *keys,
        *sum_terms,
        "tpr",
        "tnr",
        "fpr",
        "fnr",
        "precision_rate",
        "area_roc",
        "area_pr",
    )


def compare(scores_by_name: Mapping[str | int, DataFrame], name_col: str) -> DataFrame:
    """Return one :func:`scorecard` row per named set of scores, with the name in ``name_col``."""

    def build_scorecard(name: str) -> DataFrame:
        return scorecard(scores_by_name[name]).select(F.lit(name).alias(name_col), "*")

    spark = next(iter(scores_by_name.values())).sparkSession
    return functools.reduce(
        DataFrame.union, map_concurrently(spark, build_scorecard, scores_by_name)
    )

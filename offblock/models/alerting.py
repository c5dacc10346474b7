"""Select and evaluate alert thresholds, and check the calibration of predicted probabilities."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.models import metrics
from offblock.prepare.model_table import LABEL

# Candidate limits on the false positive rate: the fraction of on-time flights flagged as late.
FALSE_POSITIVE_BUDGETS = (0.01, 0.02, 0.05, 0.1, 0.2)


def find_alert_thresholds(
    scores: DataFrame, budgets: Sequence[float]
) -> dict[float, float | None]:
    """Return the lowest probability threshold that meets each false positive rate budget, or None if none does."""
    curve = metrics.with_rates(metrics.threshold_counts(scores, "probability"))
    min_thresholds = curve.selectExpr(
        *[f"min(threshold) FILTER (WHERE fpr <= {budget})" for budget in budgets]
    )
    return dict(zip(budgets, min_thresholds.first()))


def evaluate_thresholds(
    scores: DataFrame, thresholds: Mapping[float, float | None]
) -> DataFrame:
    """Compute confusion matrix counts and rates at each budget's threshold. A None threshold produces no alerts."""

    def build_counts_expr(budget: float, threshold: float | None) -> str:
        threshold_sql = "double(NULL)" if threshold is None else f"{threshold!r}D"
        counts_sql = ", ".join(
            metrics.count_expressions(f"(probability >= {threshold_sql}) IS TRUE")
        )
        return f"struct({budget}D AS fpr_budget, {threshold_sql} AS threshold, {counts_sql})"

    counts_df = scores.selectExpr(
        f"array({', '.join(build_counts_expr(*point) for point in thresholds.items())}) AS points"
    )
    return metrics.with_rates(counts_df.selectExpr("inline(points)"))


def compute_calibration(scores: DataFrame, num_bins: int) -> DataFrame:
    """Compute the mean probability and observed late rate of labelled flights in equal-width bins over [0, 1]."""
    return (
        scores.filter(f"{LABEL} IS NOT NULL")
        .groupBy(
            F.expr(
                f"int(least(floor(probability * {num_bins}), {num_bins - 1})) AS bin_no"
            )
        )
        .agg(
            F.expr("count(*) AS flights"),
            F.expr("avg(probability) AS mean_probability"),
            F.expr(f"avg({LABEL}) AS late_rate"),
        )
    )

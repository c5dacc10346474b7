"""Feature distribution drift between baseline (old) and new data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.operators.distributions import (
    VALUES_PER_CHUNK,
    column_name_expr,
    unpivot_columns,
)
from offblock.operators.ordered import with_cumulative_sums
from offblock.prepare.model_table import Features
from offblock.sources.scratch import materialize

BINS = 10

# Lower bound on bin fractions, so that the logarithm stays finite for empty bins.
_MIN_BIN_FRACTION = 0.0001


def compute_population_stability(
    examples: DataFrame, features: Features, is_new_sql: str
) -> DataFrame:
    """Compute the population stability index (PSI) of each feature.

    Returns ``bins``, ``stability_index`` and ``unseen_rows`` (new rows in bins with no baseline rows) per feature,
    or no rows if either population is empty.

    Categorical features get one bin per value, and numeric features are binned at the exact baseline deciles. Nulls
    get their own bin. The input is scanned once and aggregated to value counts.
    """
    string_df = examples.selectExpr(
        f"{is_new_sql} AS is_new",
        *[f"string({name}) AS {name}" for name in features.names],
    )
    count_exprs = F.expr("count_if(NOT is_new) AS old"), F.expr(
        "count_if(is_new) AS new"
    )
    counts_df = materialize(
        unpivot_columns(string_df, features.names, ["is_new"])
        .groupBy("position", "value")
        .agg(*count_exprs),
        "counts",
    )
    totals = (
        counts_df.filter("position = 0")
        .selectExpr("zeroifnull(sum(old)) old", "zeroifnull(sum(new)) new")
        .first()
    )

    is_numeric = F.expr(f"position >= {len(features.categories)} AND value IS NOT NULL")
    numeric_df = counts_df.filter(is_numeric).withColumn(
        "value", F.expr("try_cast(value AS bigint)")
    )
    ranked_df = with_cumulative_sums(
        numeric_df,
        ["position"],
        ["value"],
        ["old"],
        piece=F.expr(f"value DIV {VALUES_PER_CHUNK}"),
    )
    # A value is above the kth decile boundary if and only if at least k tenths of the baseline values are below it.
    decile_sql = f"string(least({BINS} * (old_so_far - old) DIV greatest(old_total, 1), {BINS - 1}))"
    binned_df = counts_df.filter(~is_numeric).union(
        ranked_df.selectExpr("position", decile_sql, "old", "new")
    )
    old_fraction, new_fraction = (
        F.greatest(
            F.col(population) / max(totals[population], 1), F.lit(_MIN_BIN_FRACTION)
        )
        for population in ("old", "new")
    )
    return (
        binned_df.filter(F.lit(all(totals)))
        .groupBy("position", "value")
        .agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
        .groupBy(F.expr(column_name_expr("position", features.names)).alias("feature"))
        .agg(
            F.count("*").alias("bins"),
            F.sum(
                (new_fraction - old_fraction) * F.log(new_fraction / old_fraction)
            ).alias("stability_index"),
            F.expr("sum(IF(old = 0, new, 0)) AS unseen_rows"),
        )
    )

"""Univariate feature screening by how well a single exact split separates late from on-time departures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.operators.distributions import (
    column_name_expr,
    build_position_table,
    unpivot_columns,
)
from offblock.operators.ordered import with_cumulative_sums
from offblock.prepare.model_table import LABEL, Features
from offblock.sources.scratch import materialize

# Gini impurity decrease, rearranged to avoid catastrophic cancellation between nearly equal impurities.
_GAIN_SQL = """
    2 * rows_so_far / rows_total * (rows_total - rows_so_far) / rows_total
    * pow(late_so_far / rows_so_far - try_divide(late_total - late_so_far, rows_total - rows_so_far), 2)
"""


def count_labels(df: DataFrame, *keys: str) -> DataFrame:
    """Count total ``rows`` and ``late`` rows, grouped by the keys."""
    return df.groupBy(*keys).agg(
        F.expr("count(*) AS rows"), F.expr(f"sum({LABEL}) AS late")
    )


def with_split_gains(
    counts_df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    chunk_id: Column | None = None,
) -> DataFrame:
    """Add the ``gain`` of splitting each group after each row of the :func:`count_labels` output.

    The gain is null for a group's last row. Both counts are also added for the left side of the split (suffix
    ``_so_far``) and for the whole group (suffix ``_total``).
    """
    return with_cumulative_sums(
        counts_df, keys, order_cols, ["rows", "late"], chunk_id
    ).withColumn("gain", F.expr(_GAIN_SQL))


def compute_best_gains(examples: DataFrame, features: Features) -> DataFrame:
    """Compute each feature's ``distinct_values`` count and maximum split ``gain``, without binning.

    Null counts as a value and sorts first for numeric features. The optimal binary split of a categorical feature
    can be found by sorting its values by late rate (Breiman et al., 1984), so there is no need to enumerate subsets.
    """
    value_exprs = [
        f"struct({name} AS category, int(NULL) AS number)"
        for name in features.categories
    ]
    value_exprs += [
        f"struct(string(NULL) AS category, {name} AS number)"
        for name in features.numbers
    ]
    unpivoted_df = unpivot_columns(examples, value_exprs, [LABEL]).select(
        "position", "value.*", LABEL
    )
    sort_key = F.expr(f"IF(position < {len(features.categories)}, late / rows, number)")
    counts_df = count_labels(unpivoted_df, "position", "category", "number").withColumn(
        "place", sort_key
    )
    return (
        with_split_gains(
            materialize(counts_df, "value-counts"), ["position"], ["place", "category"]
        )
        .unionByName(
            build_position_table(examples, features.names), allowMissingColumns=True
        )
        .groupBy("position")
        .agg(
            F.expr("count(rows) AS distinct_values"),
            F.expr("zeroifnull(max(gain)) AS gain"),
        )
        .selectExpr(
            f"{column_name_expr('position', features.names)} AS feature",
            "distinct_values",
            "gain",
        )
    )

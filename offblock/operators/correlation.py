"""Pearson correlation for every pair of columns, using pairwise-complete observations.

MLlib's correlation matrix drops rows with a null in any column, and one SQL aggregate per pair is far too slow
for a hundred pairs. Instead, each task accumulates its partition's moments with NumPy and emits one row per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.operators.distributions import column_name_expr, build_position_table

# Each task shifts its values by the pair's first observation (x0, y0) before summing. This keeps the sums
# numerically stable for large values with low variance, and exactly 0 for a constant column.
_MOMENTS = ("x0", "y0", "n", "x", "y", "xx", "yy", "xy")

Batches = Iterator[pa.RecordBatch]


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Correlate each column with every earlier one, returning one row per pair.

    The coefficient is null if either column is constant over the rows where both are present.
    """
    pairs = [(a, b) for a in range(len(columns)) for b in range(a)]
    schema = ", ".join(["position int", *[f"{name} double" for name in _MOMENTS]])
    numeric_df = df.selectExpr(*[f"double({column}) AS {column}" for column in columns])
    partial_moments = numeric_df.mapInArrow(_make_moment_aggregator(pairs), schema)

    def mean_expr(axis: str) -> str:
        """Return SQL for a task's mean, relative to a reference value shared by all tasks."""
        return f"{axis}0 - min({axis}0) OVER (PARTITION BY position) + {axis} / n AS {axis}_mean"

    def comoment_expr(a: str, b: str) -> str:
        within = f"sum({a}{b} - {a} * {b} / n)"
        between = f"sum(n * {a}_mean * {b}_mean)"
        return (
            f"({within} + {between} - sum(n * {a}_mean) * sum(n * {b}_mean) / sum(n))"
        )

    corr = f"try_divide({comoment_expr('x', 'y')}, sqrt({comoment_expr('x', 'x')}) * sqrt({comoment_expr('y', 'y')}))"
    return (
        partial_moments.unionByName(
            build_position_table(df, pairs), allowMissingColumns=True
        )
        .selectExpr("*", mean_expr("x"), mean_expr("y"))
        .groupBy("position")
        .agg(
            F.expr("bigint(zeroifnull(sum(n))) AS pair_count"),
            F.expr(f"{corr} AS correlation"),
        )
        .selectExpr(
            f"{column_name_expr('position', [columns[a] for a, _ in pairs])} AS feature_a",
            f"{column_name_expr('position', [columns[b] for _, b in pairs])} AS feature_b",
            "pair_count",
            "correlation",
        )
    )


def _make_moment_aggregator(
    pairs: Sequence[tuple[int, int]],
) -> Callable[[Batches], Batches]:
    """Build the ``mapInArrow`` function. Closures are pickled by value, so executors do not need this library."""

    def sum_moments(batches: Batches) -> Batches:
        moments = np.zeros((len(pairs), len(_MOMENTS)))
        for batch in batches:
            values = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            is_present = [~np.isnan(column) for column in values]
            for pair_moments, (a, b) in zip(moments, pairs):
                both_present = is_present[a] & is_present[b]
                x = values[a][both_present]
                y = values[b][both_present]
                if len(x) and not pair_moments[2]:
                    pair_moments[:2] = x[0], y[0]
                x, y = x - pair_moments[0], y - pair_moments[1]
                pair_moments[2:] += (
                    len(x),
                    x.sum(),
                    y.sum(),
                    (x * x).sum(),
                    (y * y).sum(),
                    (x * y).sum(),
                )
        observed_positions = np.flatnonzero(moments[:, 2]).astype(np.int32)
        yield pa.record_batch(
            [observed_positions, *moments[observed_positions].T.copy()],
            ["position", *_MOMENTS],
        )

    return sum_moments

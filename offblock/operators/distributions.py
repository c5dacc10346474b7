"""Summary statistics for many columns at once, each computed in a single pass over the data.

Results are in long format, with the column name in ``feature``. Exact statistics are computed from value
counts, which are partially aggregated before the shuffle, so a dominant value causes no skew.
"""

from __future__ import annotations

import math
from collections.abc import Sequence, Sized

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.operators.keyed import join_lookup
from offblock.operators.ordered import with_cumulative_sums
from offblock.sources.scratch import materialize

# Distinct integer values are sorted in chunks that each cover a range of this width.
VALUES_PER_CHUNK = 1 << 16


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``position`` and ``value``. The integer position is cheap to group by."""
    return df.selectExpr(
        *id_columns, f"posexplode(array({', '.join(columns)})) AS (position, value)"
    )


def column_name_expr(position: str, columns: Sequence[str]) -> str:
    """Return SQL that maps a position from :func:`unpivot_columns` back to its column name."""
    return f"array({', '.join(map(repr, columns))})[{position}]"


def aggregate_per_column(
    df: DataFrame, columns: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return one row per column with the given SQL aggregates, where ``{0}`` is a placeholder for the column."""

    def summary_expr(column: str) -> str:
        measures = ", ".join(
            f"{aggregate.format(column)} AS {name}"
            for name, aggregate in aggregates.items()
        )
        return f"struct('{column}' AS feature, {measures})"

    return df.selectExpr(
        f"array({', '.join(map(summary_expr, columns))}) AS _summaries"
    ).selectExpr("inline(_summaries)")


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's ``null_count`` and ``row_count``. NaN counts as null in floating-point columns."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    cleaned = df.withColumns(
        {name: F.expr(f"nanvl({name}, NULL)") for name in float_columns}
    )
    return aggregate_per_column(
        cleaned, columns, row_count="count(*)", null_count="count(*) - count({0})"
    )


def approximate_medians(
    df: DataFrame, columns: Sequence[str], rank_error: float
) -> DataFrame:
    """Return each column's exact ``value_count`` and its ``approx_median``, within the relative ``rank_error``."""
    # Reserve half of the error tolerance for merging the sketches from many tasks.
    median_expr = f"percentile_approx({{0}}, 0.5, {math.ceil(2 / rank_error)})"
    return aggregate_per_column(
        df, columns, value_count="count({0})", approx_median=median_expr
    )


def build_position_table(df: DataFrame, items: Sized) -> DataFrame:
    """Return one ``position`` row per item, so that results can include items that have no values."""
    return df.sparkSession.range(len(items), numPartitions=1).selectExpr(
        "int(id) AS position"
    )


def _count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    non_null = unpivot_columns(df, columns).filter("value IS NOT NULL")
    return non_null.groupBy("position", "value").agg(F.expr("count(*) AS occurrences"))


def compute_means_and_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact ``mean``, lower ``median`` and ``value_count`` of each integer column.

    ``whole_mean`` is the mean truncated toward zero, using exact arithmetic. The means and median are null for
    a column with no values.
    """
    counts = _count_values(df, columns).unionByName(
        build_position_table(df, columns), allowMissingColumns=True
    )
    cumulative = with_cumulative_sums(
        counts,
        ["position"],
        ["value"],
        ["occurrences"],
        piece=F.expr(f"value DIV {VALUES_PER_CHUNK}"),
    )
    return (
        cumulative.groupBy("position")
        .agg(
            F.expr("sum(occurrences) AS size"),
            F.expr("sum(CAST(value AS decimal(19, 0)) * occurrences) AS total"),
            F.expr(
                "min(value) FILTER (WHERE 2 * occurrences_so_far >= occurrences_total) AS median"
            ),
        )
        .selectExpr(
            f"{column_name_expr('position', columns)} AS feature",
            "coalesce(size, 0) AS value_count",
            "double(total) / size AS mean",
            "total DIV size AS whole_mean",
            "median",
        )
    )


def compute_histograms(df: DataFrame, columns: Sequence[str], bins: int) -> DataFrame:
    """Compute an equal-width histogram over the range of each integer column, including empty bins.

    The maximum falls in the last bin. All values of a constant column fall in the middle bin.
    """
    counts = materialize(_count_values(df, columns), "value-counts")
    bounds = counts.groupBy("position").agg(
        F.expr("min(value) AS min_value"), F.expr("max(value) AS max_value")
    )
    raw_bin = (
        f"{bins} * (bigint(value) - min_value) DIV (bigint(max_value) - min_value)"
    )
    bin_expr = f"int(IF(min_value = max_value, {bins // 2}, least({raw_bin}, {bins - 1}))) AS bin_no"
    binned = join_lookup(counts, bounds, ["position"]).selectExpr(
        *bounds.columns, bin_expr, "occurrences"
    )
    empty_bins = bounds.selectExpr("*", f"explode(sequence(0, {bins - 1}))", "0L")
    return (
        binned.union(empty_bins)
        .groupBy(*bounds.columns, "bin_no")
        .agg(F.expr("sum(occurrences) AS occurrences"))
        .selectExpr(
            f"{column_name_expr('position', columns)} AS feature",
            "bin_no",
            "min_value",
            "max_value",
            "occurrences",
        )
    )

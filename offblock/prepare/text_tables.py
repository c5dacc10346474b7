"""Load and profile delimited text files that have no predefined schema."""

from __future__ import annotations

import functools
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.functions.names import column_named
from offblock.operators.distributions import build_position_table
from offblock.sources.delimited import read_text
from offblock.sources.store import TableStore
from offblock.threads import map_concurrently


class TextSource(NamedTuple):
    table: str
    pattern: str
    separator: str = ","
    infer_types: bool = True


def load_text_tables(
    spark: SparkSession, sources: Sequence[TextSource], output: str | None = None
) -> DataFrame:
    """Write each source as a typed table and return column profiles to help spot type inference errors."""
    store = TableStore(spark, output)

    def load_and_profile(source: TextSource) -> DataFrame:
        written_df = store.save(
            source.table,
            read_text(spark, source.pattern, source.separator, source.infer_types),
        )
        return profile_columns(written_df).select(
            F.lit(source.table).alias("source_table"), "*"
        )

    return functools.reduce(
        DataFrame.union, map_concurrently(spark, load_and_profile, sources)
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's type, row count, null count, exact distinct count and, for strings, total length."""
    columns = [(F.col(column_named(name)), dtype) for name, dtype in df.dtypes]
    # Adding zero normalizes -0.0 to 0.0 so that they count as one value.
    string_exprs = [
        (column + 0 if dtype == "double" else column).cast("string")
        for column, dtype in columns
    ]
    unpivoted_df = df.select(
        F.posexplode(F.array(*string_exprs)).alias("position", "value")
    )
    counts_df = unpivoted_df.groupBy("position", "value").count()
    name_expr, dtype_expr = (
        F.lit(list(items))[F.col("position")] for items in zip(*df.dtypes)
    )
    return (
        counts_df.unionByName(
            build_position_table(df, string_exprs).withColumn("count", F.lit(0)),
            allowMissingColumns=True,
        )
        .groupBy(name_expr.alias("column_name"), dtype_expr.alias("data_type"))
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(IF(value IS NULL, count, 0)) AS null_count"),
            F.expr("count(value) AS distinct_values"),
            F.expr("zeroifnull(sum(count * length(value))) AS text_length"),
        )
        .withColumn(
            "text_length", F.expr("IF(data_type = 'string', text_length, NULL)")
        )
    )

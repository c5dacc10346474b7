"""Read and write delimited text (header row, any separator, RFC 4180 quoting), with type inference."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.functions.names import column_named

# Candidate types, narrowest first, with the regex their values must match. The fallback type is string.
_TYPE_PATTERNS = {
    "int": r"[+-]?\d+",
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?(\d++\.?\d*|\.\d+)([eE][+-]?\d+)?",
    "date": r"(?!0000)\d{4}-\d\d-\d\d",
}

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_text(df: DataFrame, path: str, separator: str = ",") -> None:
    """Write a DataFrame to a new folder of delimited UTF-8 files, preserving whitespace and exact double values."""
    df.write.options(**_CSV_OPTIONS, sep=separator, lineSep="\n", quoteAll=True).csv(
        path
    )


def read_text(
    spark: SparkSession, pattern: str, separator: str = ",", infer_types: bool = True
) -> DataFrame:
    """Read all files matching a glob pattern, lowercasing column names and converting empty fields to null.

    Quoted fields may contain line breaks, so each file is read by a single task. If ``infer_types`` is false,
    all columns are strings.
    """
    raw_df = spark.read.options(
        **_CSV_OPTIONS, sep=separator, multiLine=True, enforceSchema=False
    ).csv(pattern)
    df = raw_df.select(
        *[
            F.nullif(column_named(name), F.lit("")).alias(name.lower())
            for name in raw_df.columns
        ]
    )
    if not infer_types:
        return df
    return df.withColumns(
        {
            name: F.col(column_named(name)).cast(dtype)
            for name, dtype in infer_column_types(df).items()
        }
    )


def infer_column_types(df: DataFrame) -> dict[str, str]:
    """Infer the narrowest type for each string column in one pass. Columns with no values remain strings."""

    def build_type_expr(name: str) -> Column:
        value = F.col(column_named(name))
        checks = {
            dtype: value.rlike(rf"^{regex}\z") & value.try_cast(dtype).isNotNull()
            for dtype, regex in _TYPE_PATTERNS.items()
        }
        candidates = [
            F.when(F.bool_and(F.when(value.isNotNull(), check)), dtype)
            for dtype, check in checks.items()
        ]
        return F.coalesce(*candidates, F.lit("string"))

    return dict(zip(df.columns, df.agg(*map(build_type_expr, df.columns)).first()))

"""Column name helpers for operators that pass through arbitrary columns."""

from __future__ import annotations

from pyspark.sql import DataFrame


def column_named(name: str) -> str:
    """Quote a column name with backticks so that dots, spaces and quotes are treated literally."""
    return f"`{name.replace('`', '``')}`"


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in the DataFrames, ignoring case."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name

"""Frequency-ordered category indexing, backed by a table that can be stored and joined at any cardinality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.operators.distributions import column_name_expr, unpivot_columns
from offblock.operators.keyed import join_lookup
from offblock.operators.ordered import with_cumulative_sums
from offblock.prepare.model_table import Features
from offblock.sources.scratch import materialize


def _count_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``frequency`` of each ``category`` (cast to string) per ``feature`` column, including nulls."""
    return (
        unpivot_columns(df, [f"string({column})" for column in columns])
        .groupBy("position", "value")
        .agg(F.expr("count(*) AS frequency"))
        .selectExpr(
            f"{column_name_expr('position', columns)} AS feature",
            "value AS category",
            "frequency",
        )
    )


def build_category_index(
    df: DataFrame, categorical_cols: Sequence[str], label_col: str | None = None
) -> DataFrame:
    """Index each column's values from 0 by descending frequency, breaking ties by ascending string value.

    Every column except the label gets one extra index, stored with a null ``category``. It is the fallback
    for nulls and for values not seen in ``df``.
    """
    fallback_df = df.sparkSession.range(1, numPartitions=1).selectExpr(
        f"explode(array({', '.join(map(repr, categorical_cols))}))",
        "string(NULL)",
        "0L",
    )
    counts_df = (
        _count_categories(
            df, [*categorical_cols, label_col] if label_col else categorical_cols
        )
        .union(fallback_df)
        .groupBy("feature", "category")
        .agg(F.expr("sum(frequency) AS frequency"))
        .selectExpr(
            "*", "IF(category IS NULL, 0, -frequency) AS rarity", "1 AS categories"
        )
    )
    ranked_df = with_cumulative_sums(
        materialize(counts_df, "categories"),
        ["feature"],
        ["rarity", "category"],
        ["categories"],
    )
    return ranked_df.selectExpr(
        "feature", "category", "int(categories_so_far - 1) AS category_no", "frequency"
    )


def with_feature_vector(
    df: DataFrame, features: Features, index_df: DataFrame
) -> DataFrame:
    """Add a ``features`` array: the category indices, followed by the numeric features with nulls filled as 0."""
    index_df = materialize(
        index_df.filter(F.col("feature").isin(*features.categories)), "category-index"
    )
    fallback_indices = dict(
        index_df.filter("category IS NULL").select("feature", "category_no").collect()
    )
    encoded_df = df
    for name in features.categories:
        lookup_df = index_df.filter(f"feature = '{name}'").selectExpr(
            f"category AS {name}", f"category_no AS _{name}"
        )
        encoded_df = join_lookup(encoded_df, lookup_df, [name])
    feature_exprs = [
        f"coalesce(_{name}, {fallback_indices[name]})" for name in features.categories
    ]
    feature_exprs += [f"zeroifnull({name})" for name in features.numbers]
    return encoded_df.selectExpr(
        *df.columns,
        f"CAST(array({', '.join(feature_exprs)}) AS array<double>) AS features",
    )

"""Impute missing weather measures, using the mean for symmetric distributions and the median for skewed ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from offblock.checks import check_equal
from offblock.operators import distributions

# Roughly symmetric measures use the mean; skewed measures use the median.
MEAN_IMPUTED_COLUMNS = ("altimeter_set", "dew_temp", "slp_pressure", "tmp_temp")
MEDIAN_IMPUTED_COLUMNS = (
    "cloud_base_height",
    "cloud_coverage",
    "precipitation",
    "snow",
    "vis_distance",
    "wnd_speed",
)


def compute_statistics(
    df: DataFrame,
    measures: Sequence[str] = (*MEAN_IMPUTED_COLUMNS, *MEDIAN_IMPUTED_COLUMNS),
) -> DataFrame:
    """Return one row per measure with its exact mean and median and its integer fill value."""
    uses_mean = f"feature IN {MEAN_IMPUTED_COLUMNS}"
    return distributions.compute_means_and_medians(df, measures).selectExpr(
        "feature",
        f"IF({uses_mean}, 'mean', 'median') AS fill_method",
        "value_count",
        "mean AS mean_value",
        "median AS median_value",
        f"int(IF({uses_mean}, whole_mean, median)) AS fill_value",
    )


def _get_measure_columns(df: DataFrame) -> list[str]:
    return [
        name
        for name in df.columns
        if name in (*MEAN_IMPUTED_COLUMNS, *MEDIAN_IMPUTED_COLUMNS)
    ]


def compute_fill_values(df: DataFrame) -> dict[str, int]:
    """Return the fill value for each measure that has at least one non-null value."""
    if not _get_measure_columns(df):
        return {}
    rows = (
        compute_statistics(df, _get_measure_columns(df))
        .select("feature", "fill_value")
        .collect()
    )
    return {measure: value for measure, value in rows if value is not None}


def impute_measures(df: DataFrame) -> DataFrame:
    """Impute missing measures using statistics computed from ``df``. The input is scanned twice."""
    fill_values = compute_fill_values(df)
    return df.fillna(fill_values) if fill_values else df


def check_imputed(df: DataFrame) -> None:
    """Fail if a measure still contains nulls, unless it is entirely null."""
    partially_null_df = distributions.count_nulls(df, _get_measure_columns(df)).filter(
        "null_count BETWEEN 1 AND row_count - 1"
    )
    check_equal(
        "measures with nulls after filling",
        [row.feature for row in partially_null_df.collect()],
        [],
    )

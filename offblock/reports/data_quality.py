"""Data quality metrics for assessing the reliability of downstream features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.functions.coded import PARSE_STATUSES
from offblock.operators.distributions import column_name_expr, unpivot_columns
from offblock.prepare.weather import FIELDS

# High-cardinality categorical features, mapped to the columns that identify a value.
HIGH_CARDINALITY_CATEGORIES = {
    "op_unique_carrier": ("op_unique_carrier",),
    "origin": ("origin",),
    "dest": ("dest",),
    "tail_num": ("tail_num",),
    "op_carrier_fl_num": ("op_carrier", "op_carrier_fl_num"),
    "route": ("origin", "dest"),
}

# A HyperLogLog sketch with 2 ** 14 registers estimates distinct counts with a standard error of 0.8%.
_SKETCH_BITS = 14


def summarize_field_quality(weather: DataFrame) -> DataFrame:
    """Count the reports with each of the ``PARSE_STATUSES`` per station and decoded field.

    A report's thirteen statuses are bit-packed into one integer. Few distinct patterns occur, so pre-aggregating
    leaves only a few rows per station to unpivot into one row per field.
    """
    bits = len(PARSE_STATUSES).bit_length()
    field_names = [field.name for field in FIELDS]
    pattern = " + ".join(
        f"shiftleft(bigint({name}), {bits * position})"
        for position, name in enumerate(field_names)
    )
    pattern_counts = (
        weather.withColumns({field.name: field.verdict() for field in FIELDS})
        .groupBy("station", F.expr(f"{pattern} AS pattern"))
        .agg(F.expr("count(*) AS reports"))
    )
    status_exprs = [
        f"shiftright(pattern, {bits * position}) % {1 << bits}"
        for position in range(len(field_names))
    ]
    count_exprs = [
        f"sum(IF(value = {code}, reports, 0)) AS {status}"
        for code, status in enumerate(PARSE_STATUSES)
    ]
    return (
        unpivot_columns(pattern_counts, status_exprs, ["station", "reports"])
        .groupBy("station", "position")
        .agg(*map(F.expr, count_exprs))
        .selectExpr(
            "station",
            f"{column_name_expr('position', field_names)} AS field",
            *PARSE_STATUSES,
        )
    )


def summarize_join_coverage(flights_with_weather: DataFrame) -> DataFrame:
    """Summarize the weather join per origin: matched flights, unmatched flights by first cause, and report age."""
    return flights_with_weather.groupBy("origin").agg(
        F.expr("count(*) AS flights"),
        F.expr("count_if(weather_station IS NULL) AS no_station"),
        F.expr("count_if(weather_station IS NOT NULL AND two_hour IS NULL) AS no_time"),
        F.expr(
            "count_if(weather_station IS NOT NULL AND two_hour IS NOT NULL AND obs_id IS NULL) AS no_report"
        ),
        F.expr("count(obs_id) AS matched"),
        F.expr("avg(age_minutes) AS mean_age_minutes"),
        F.expr("max(age_minutes) AS max_age_minutes"),
    )


def estimate_cardinalities(flights: DataFrame) -> DataFrame:
    """Estimate distinct counts for ``HIGH_CARDINALITY_CATEGORIES`` per year and overall (null ``year``).

    Values with a null component are excluded. Values are hashed to 64 bits so they share one type when unpivoted.
    """
    hash_exprs = [
        f"IF({' OR '.join(f'{column} IS NULL' for column in columns)}, NULL, xxhash64({', '.join(columns)}))"
        for columns in HIGH_CARDINALITY_CATEGORIES.values()
    ]
    # Union the sketch with itself, because an unmerged sketch's estimate depends on row order.
    estimate = "hll_sketch_estimate(hll_union(sketch, sketch)) AS approx_distinct"
    return (
        unpivot_columns(flights, hash_exprs, ["year"])
        .groupBy("position", "year")
        .agg(F.expr(f"hll_sketch_agg(value, {_SKETCH_BITS}) AS sketch"))
        .groupingSets([["position", "year"], ["position"]], "position", "year")
        .agg(F.expr("hll_union_agg(sketch) AS sketch"))
        .selectExpr(
            f"{column_name_expr('position', list(HIGH_CARDINALITY_CATEGORIES))} AS feature",
            "year",
            estimate,
        )
    )

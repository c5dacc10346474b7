"""Flight punctuality aggregations. All functions expect input filtered to flown flights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.operators.distributions import column_name_expr, unpivot_columns
from offblock.operators.ordered import with_cumulative_sums

# Three statute miles, below which flight under visual flight rules (VFR) is restricted.
LOW_VISIBILITY_METRES = 4828

# Dimensions of the standard report, mapped to their SQL expressions.
REPORT_DIMENSIONS = {
    "year": "year",
    "quarter": "quarter",
    "month": "month",
    "day_of_week": "day_of_week",
    "op_unique_carrier": "op_unique_carrier",
    "origin": "origin",
    "dest": "dest",
    "distance_group": "distance_group",
    "elapsed_hours": "try_cast(round(crs_elapsed_time / 60) AS bigint)",
    "all": "'all'",
}

_FLIGHT_COUNT = "count(*) AS flights"
_DEPARTURE_RATE = "avg(dep_del15) AS dep_late_rate"
_ARRIVAL_RATE = "avg(arr_del15) AS arr_late_rate"
_MEAN_DELAY = "avg(dep_delay_new) AS mean_delay_minutes"

# A percentile's rank error is at most the flight count divided by this value.
_PERCENTILE_ACCURACY = 2_000


def _summarize(flights: DataFrame, group_keys: list[str], *agg_exprs: str) -> DataFrame:
    return flights.groupBy(*group_keys).agg(*map(F.expr, agg_exprs))


def label_counts(flights: DataFrame, column: str) -> DataFrame:
    """Count all flights and flights with a departure label, grouped by ``column``."""
    return _summarize(
        flights, [column], _FLIGHT_COUNT, "count(dep_del15) AS labelled_flights"
    )


def late_rates(flights: DataFrame, column: str) -> DataFrame:
    """Compute late departure and arrival rates grouped by ``column``, ignoring null labels."""
    return _summarize(flights, [column], _DEPARTURE_RATE, _ARRIVAL_RATE)


def late_rates_by_time(
    flights: DataFrame, key_name: str, departure_column: str, arrival_column: str
) -> DataFrame:
    """Compute late departure and arrival rates, each by its own time column, for values present in both."""
    movements = flights.selectExpr(
        f"stack(2, {departure_column}, true, dep_del15, NULL, {arrival_column}, false, NULL, arr_del15)"
        f" AS ({key_name}, is_departure, dep_del15, arr_del15)"
    )
    in_both_expr = "bool_or(is_departure) AND bool_or(NOT is_departure) AS in_both"
    rates = _summarize(
        movements, [key_name], _DEPARTURE_RATE, _ARRIVAL_RATE, in_both_expr
    )
    return rates.filter(f"in_both AND {key_name} IS NOT NULL").drop("in_both")


def late_rate_report(flights: DataFrame) -> DataFrame:
    """Compute flight counts and late rates for all ``REPORT_DIMENSIONS`` in one pass. Dimension values are strings."""
    unpivoted = unpivot_columns(
        flights,
        [f"string({expr})" for expr in REPORT_DIMENSIONS.values()],
        ["dep_del15", "arr_del15"],
    )
    return _summarize(
        unpivoted, ["position", "value"], _FLIGHT_COUNT, _DEPARTURE_RATE, _ARRIVAL_RATE
    ).selectExpr(
        f"{column_name_expr('position', list(REPORT_DIMENSIONS))} AS dimension",
        "value AS dimension_value",
        "flights",
        "dep_late_rate",
        "arr_late_rate",
    )


def departure_delays(flights: DataFrame, *columns: str) -> DataFrame:
    """Compute the flight count, late departure rate and mean delay, grouped by ``columns``."""
    return _summarize(
        flights, list(columns), _FLIGHT_COUNT, _DEPARTURE_RATE, _MEAN_DELAY
    )


def departure_delays_by_weather(flights_with_weather: DataFrame) -> DataFrame:
    """Compute :func:`departure_delays` by precipitation, freezing and low-visibility flags at the cutoff time.

    A flag is null if its measurement is missing.
    """
    conditions = {
        "is_wet": F.expr("precipitation > 0"),
        "is_freezing": F.expr("tmp_temp <= 0"),
        "is_low_visibility": F.expr(f"vis_distance < {LOW_VISIBILITY_METRES}"),
    }
    return departure_delays(flights_with_weather.withColumns(conditions), *conditions)


def delay_percentiles(flights: DataFrame, column: str) -> DataFrame:
    """Estimate the p50, p90 and p99 departure delay, grouped by ``column``."""
    percentile_expr = f"percentile_approx(dep_delay_new, array(0.5, 0.9, 0.99), {_PERCENTILE_ACCURACY}) AS levels"
    percentiles = _summarize(
        flights.filter("dep_delay_new IS NOT NULL"),
        [column],
        _FLIGHT_COUNT,
        percentile_expr,
    )
    return percentiles.selectExpr(
        column, "flights", "levels[0] AS p50", "levels[1] AS p90", "levels[2] AS p99"
    )


def delay_chains(legs: DataFrame) -> DataFrame:
    """Return one row per chain of consecutive late departures for each known aircraft and day.

    Uses gaps and islands: the running count of legs not marked late is constant within a chain and identifies it.
    """
    partition_keys = ["tail_num", "fl_date"]
    sort_keys = ["crs_dep_time", "flight_id"]
    valid_legs = legs.filter("tail_num != '' AND crs_dep_timestamp IS NOT NULL")
    flagged = valid_legs.selectExpr(
        *partition_keys,
        *sort_keys,
        "origin",
        "dep_delay_new",
        "int(NOT dep_del15 <=> 1) AS breaks",
    )
    chains = _summarize(
        with_cumulative_sums(flagged, partition_keys, sort_keys, ["breaks"]).filter(
            "breaks = 0"
        ),
        [*partition_keys, "breaks_so_far"],
        "min(struct(crs_dep_time, flight_id, origin)) AS first_leg",
        "max(struct(crs_dep_time, flight_id)) AS last_leg",
        "count(*) AS legs",
        "sum(dep_delay_new) AS delay_minutes",
    )
    return chains.selectExpr(
        "first_leg.flight_id AS first_flight_id",
        "last_leg.flight_id AS last_flight_id",
        *partition_keys,
        "first_leg.origin AS first_origin",
        "legs",
        "delay_minutes",
    )

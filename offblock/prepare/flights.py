"""Transform raw flight records into the cleaned flight table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.functions import clock
from offblock.operators.ordered import with_neighbour

# Predictions may only use data available this many hours before the scheduled departure.
CUTOFF_HOURS = 2

# Minimum delay, in minutes, for a flight to count as late.
LATE_MINUTES = 15

# Raw columns required to build legs and look up each aircraft's previous leg.
LEG_INPUTS = (
    "flight_id",
    "tail_num",
    "fl_date",
    "crs_dep_time",
    "crs_arr_time",
    "cancelled",
    "diverted",
    "dep_del15",
    "arr_del15",
)

# Sort keys for an aircraft's legs.
LEG_ORDER = ("crs_dep_timestamp", "flight_id")

# Columns of the cleaned flight table.
CLEAN_COLUMNS = (
    "flight_id",
    "year",
    "quarter",
    "month",
    "day_of_month",
    "day_of_week",
    "fl_date",
    "op_unique_carrier",
    "tail_num",
    "op_carrier_fl_num",
    "origin",
    "origin_city_name",
    "origin_state_abr",
    "dest",
    "dest_city_name",
    "dest_state_abr",
    "crs_dep_time",
    "crs_dep_time_hour",
    "dep_time_hour",
    "dep_delay_new",
    "dep_time_blk",
    "crs_arr_time",
    "crs_arr_time_hour",
    "arr_time_hour",
    "arr_delay_new",
    "arr_time_blk",
    "distance",
    "distance_group",
    "dep_del15",
    "arr_del15",
    "origin_airport_id",
    "dest_airport_id",
    "crs_dep_timestamp",
    "crs_arr_timestamp",
    "pr_arr_del15",
)

_NUMERIC_CATEGORY_COLUMNS = (
    "year",
    "quarter",
    "month",
    "day_of_month",
    "day_of_week",
    "distance_group",
)


def filter_flown(flights_df: DataFrame) -> DataFrame:
    """Drop flights that are cancelled, diverted or have a null status."""
    return flights_df.filter("cancelled != 1 AND diverted != 1")


def parse_flight_dates(flights_df: DataFrame) -> DataFrame:
    """Parse ``fl_date`` as a date. Invalid values become null."""
    return flights_df.withColumn("fl_date", clock.parse_iso_date("fl_date"))


def build_legs(flights_df: DataFrame) -> DataFrame:
    """Return flown legs with parsed dates, integer labels, and scheduled hours and local timestamps.

    The arrival timestamp uses the departure date, even if the flight lands the next day.
    """
    label_exprs = {
        name: F.expr(f"CAST({name} AS int)") for name in ("dep_del15", "arr_del15")
    }
    return parse_flight_dates(filter_flown(flights_df)).withColumns(
        label_exprs | _scheduled_time_expressions()
    )


def _scheduled_time_expressions() -> dict[str, Column]:
    return {
        "crs_dep_time_hour": clock.rounded_hour("crs_dep_time"),
        "crs_arr_time_hour": clock.rounded_hour("crs_arr_time"),
        "crs_dep_timestamp": clock.timestamp_at_time("fl_date", "crs_dep_time"),
        "crs_arr_timestamp": clock.timestamp_at_time("fl_date", "crs_arr_time"),
    }


def prediction_cutoff() -> Column:
    """Return the local timestamp at which the prediction for a leg's departure is made."""
    return clock.subtract_hours("crs_dep_timestamp", CUTOFF_HOURS)


def with_previous_leg(legs_df: DataFrame, **exprs: str) -> DataFrame:
    """Add one lag column per keyword argument, evaluating its SQL expression on the aircraft's previous leg.

    Legs are ordered by scheduled departure (nulls first), then by ``flight_id``.
    Legs without a tail number are treated as one aircraft.
    """
    return with_neighbour(legs_df, ["tail_num"], LEG_ORDER, exprs)


def with_categorical_columns(legs_df: DataFrame) -> DataFrame:
    """Cast numeric categories to strings, prefix flight numbers with the carrier, and extract time block hours."""
    return legs_df.withColumns(
        {
            **{
                name: F.expr(f"CAST({name} AS string)")
                for name in _NUMERIC_CATEGORY_COLUMNS
            },
            "op_carrier_fl_num": F.expr(
                "op_carrier || '_' || CAST(op_carrier_fl_num AS string)"
            ),
            "dep_time_hour": clock.block_hour("dep_time_blk"),
            "arr_time_hour": clock.block_hour("arr_time_blk"),
        }
    )


def build_slim_flights(flights_df: DataFrame) -> DataFrame:
    """Clean the flights, omitting columns that :func:`with_derived_columns` can add later to reduce shuffle size."""
    legs_df = with_previous_leg(build_legs(flights_df), pr_arr_del15="arr_del15")
    required_columns = {*CLEAN_COLUMNS}.difference(_scheduled_time_expressions()) | {
        "op_carrier",
        "crs_dep_timestamp",
    }
    return legs_df.selectExpr(
        *[name for name in legs_df.columns if name.lower() in required_columns]
    )


def with_derived_columns(slim_df: DataFrame) -> DataFrame:
    """Add the derived columns omitted by :func:`build_slim_flights`."""
    return with_categorical_columns(slim_df.withColumns(_scheduled_time_expressions()))


def clean_flights(flights_df: DataFrame) -> DataFrame:
    """Return one row per flown leg; ``pr_arr_del15`` indicates whether the aircraft's previous leg arrived late."""
    return with_categorical_columns(
        with_previous_leg(build_legs(flights_df), pr_arr_del15="arr_del15")
    ).selectExpr(*CLEAN_COLUMNS)

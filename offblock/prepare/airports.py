"""Select the US airports that have flights and match them to weather stations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from offblock.operators.keyed import get_latest_per_key
from offblock.operators.nearest import nearest_join
from offblock.operators.sizes import broadcast_if_small


def filter_us_records(airports_df: DataFrame) -> DataFrame:
    """Return the airport master records whose country code is exactly ``US``."""
    return airports_df.filter("airport_country_code_iso = 'US'")


def get_latest_us_airports(airports_df: DataFrame, codes_df: DataFrame) -> DataFrame:
    """Return the latest US record for each ``airport`` in ``codes_df``, which may contain duplicates."""
    latest_df = get_latest_per_key(
        filter_us_records(airports_df), ["airport"], ["airport_seq_id"]
    )
    return latest_df.join(codes_df.distinct(), "airport", "left_semi").selectExpr(
        *airports_df.columns
    )


def get_served_us_airports(airports_df: DataFrame, flights_df: DataFrame) -> DataFrame:
    """Return the latest US record for each origin or destination airport, regardless of flight status."""
    return get_latest_us_airports(
        airports_df, flights_df.selectExpr("explode(array(origin, dest)) AS airport")
    )


def find_nearest_stations(
    airports_df: DataFrame, station_positions_df: DataFrame
) -> DataFrame:
    """Match each airport to its nearest station. Every position of a relocated station is a candidate."""
    nearest_df = nearest_join(
        airports_df.select("airport", "latitude", "longitude"),
        station_positions_df,
        "station",
    )
    return nearest_df.withColumnsRenamed(
        {"station": "weather_station_id", "distance": "distance_degrees"}
    )


def find_origins_with_changed_station(
    previous_df: DataFrame, current_df: DataFrame
) -> DataFrame:
    """Return the airports whose nearest station was added, changed or removed, as an ``origin`` column."""
    before_df, after_df = (
        df.selectExpr("airport AS origin", "weather_station_id")
        for df in (previous_df, current_df)
    )
    return broadcast_if_small(
        before_df.subtract(after_df)
        .union(after_df.subtract(before_df))
        .select("origin")
    )

"""Join flights to their airports and to the weather as of their prediction cutoff."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from offblock.checks import check_equal
from offblock.functions import clock
from offblock.operators.asof import AsOfJoin
from offblock.operators.keyed import join_lookup
from offblock.prepare import weather
from offblock.prepare.flights import prediction_cutoff
from offblock.sources.scratch import materialize
from offblock.threads import map_concurrently

# Columns added by the weather join.
REPORT_COLUMNS = ("obs_id", "date", *weather.VALUE_COLUMNS, *weather.LOCAL_TIME_COLUMNS)

# Columns added by the airport joins.
AIRPORT_COLUMNS = (
    "origin_latitude",
    "origin_longitude",
    "weather_station",
    "destination_latitude",
    "destination_longitude",
)


def with_station(flights_df: DataFrame, airport_stations_df: DataFrame) -> DataFrame:
    """Add the origin's ``weather_station``, or null if the origin is unknown."""
    origins_df = airport_stations_df.selectExpr(
        "airport AS origin", "weather_station_id AS weather_station"
    )
    return join_lookup(flights_df, origins_df, ["origin"])


def with_airports(flights_df: DataFrame, airport_stations_df: DataFrame) -> DataFrame:
    """Add origin and destination coordinates and the origin's station. An unmatched airport's columns are null."""
    origins_df = airport_stations_df.selectExpr(
        "airport AS origin",
        "latitude AS origin_latitude",
        "longitude AS origin_longitude",
        "weather_station_id AS weather_station",
    )
    destinations_df = airport_stations_df.selectExpr(
        "airport AS dest",
        "latitude AS destination_latitude",
        "longitude AS destination_longitude",
    )
    return join_lookup(
        join_lookup(flights_df, origins_df, ["origin"]), destinations_df, ["dest"]
    )


def with_weather(
    flights_df: DataFrame,
    reports_df: DataFrame,
    columns: Sequence[str] = REPORT_COLUMNS,
    *,
    last_holds: bool = False,
    max_age_minutes: int | None = None,
) -> DataFrame:
    """Add the cutoff ``two_hour`` and the given report columns, using an as-of join on the flight's station.

    All columns come from one report, so nulls are never forward-filled. By default, a report is valid
    until the next one regardless of the gap, and a station's last report never matches; ``last_holds``
    and ``max_age_minutes`` override this. The reports can be cleaned or only localized. In the latter
    case, only the requested columns of matched reports are decoded. The join scans the reports twice,
    so those with a local time are materialized first, with only the required columns.
    """
    timestamped_df = weather.with_local_minute(reports_df).withColumnRenamed(
        "station", "weather_station"
    )
    required_columns = weather.get_required_columns(
        timestamped_df,
        ["weather_station", "local_minute", *weather.PRECEDENCE_COLUMNS, *columns],
    )
    asof_join = AsOfJoin(
        "weather_station",
        "_cutoff",
        "local_minute",
        weather.PRECEDENCE_COLUMNS,
        last_holds,
        max_age_minutes,
    )
    joined_df = asof_join.join(
        flights_df.withColumn("two_hour", prediction_cutoff()).withColumn(
            "_cutoff", clock.epoch_minute("two_hour")
        ),
        materialize(
            timestamped_df.filter("local_minute IS NOT NULL").selectExpr(
                *required_columns
            ),
            "timed-reports",
            "zstd",
        ),
        weather.build_column_expressions(timestamped_df, columns),
    )
    return joined_df.drop("_cutoff")


def with_report_age(joined_df: DataFrame) -> DataFrame:
    """Replace the matched report's ``local_minute`` with its ``report_time`` and its ``age_minutes`` at the cutoff."""
    age = clock.epoch_minute("two_hour") - joined_df["local_minute"]
    with_age_df = joined_df.withColumns(
        {"report_time": clock.from_epoch_minute("local_minute"), "age_minutes": age}
    )
    return with_age_df.drop("local_minute")


def check_one_row_per_flight(combined_df: DataFrame, flights_df: DataFrame) -> None:
    """Fail if the joins dropped or duplicated a flight. Compares row counts and checksums to avoid shuffling the rows."""

    def compute_count_and_checksum(df: DataFrame) -> tuple[int, int]:
        return tuple(df.selectExpr("count(*)", "bit_xor(xxhash64(flight_id))").first())

    actual, expected = map_concurrently(
        combined_df.sparkSession, compute_count_and_checksum, [combined_df, flights_df]
    )
    check_equal("count and checksum of the flights after the joins", actual, expected)

"""Transform the global weather feed into typed airport weather reports in local time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.functions import clock
from offblock.functions.coded import CodedField
from offblock.operators.keyed import join_lookup
from offblock.operators.ordered import with_neighbour
from offblock.operators.polygons import join_containing_polygon
from offblock.operators.sizes import broadcast_if_small
from offblock.sources.scratch import materialize

# Quality codes that flag a reading as erroneous.
ERRONEOUS_QUALITY_CODES = ("3", "7")

# Field specs: output column, source column, value position, quality code position, missing-value sentinels.
FIELDS = (
    CodedField("wnd_speed", "wnd", -2, -1, ("9999",), ERRONEOUS_QUALITY_CODES),
    CodedField("cig_cavoc", "cig", -1, None, ("9",), numeric=False),
    CodedField("vis_distance", "vis", 1, 2, ("999999",), ERRONEOUS_QUALITY_CODES),
    CodedField("tmp_temp", "tmp", 1, -1, ("+9999",), ERRONEOUS_QUALITY_CODES),
    CodedField("dew_temp", "dew", 1, -1, ("+9999",), ERRONEOUS_QUALITY_CODES),
    CodedField("slp_pressure", "slp", 1, -1, ("99999",), ERRONEOUS_QUALITY_CODES),
    CodedField("precipitation", "aa1", -3, -1, ("9999",), ERRONEOUS_QUALITY_CODES),
    CodedField("snow", "aj1", 1, 3, ("9999",), ERRONEOUS_QUALITY_CODES),
    CodedField(
        "weather_observation", "at1", -3, -1, (), ERRONEOUS_QUALITY_CODES, numeric=False
    ),
    CodedField(
        "cloud_coverage", "ga1", 1, 2, ("99", "9", "10"), ERRONEOUS_QUALITY_CODES
    ),
    CodedField(
        "cloud_base_height",
        "ga1",
        -2,
        -1,
        ("+99999",),
        ERRONEOUS_QUALITY_CODES,
        within=4,
    ),
    CodedField("ground_surface", "ia1", 1, -1, ("99",), ("3",), numeric=False),
    CodedField("altimeter_set", "ma1", 1, 2, ("99999",), ERRONEOUS_QUALITY_CODES),
)
VALUE_COLUMNS = tuple(field.name for field in FIELDS)
MEASURES = tuple(field.name for field in FIELDS if field.numeric)
CODED_COLUMNS = tuple(dict.fromkeys(field.source for field in FIELDS))

ID_COLUMNS = ("obs_id", "station", "date")
METADATA_COLUMNS = ("latitude", "longitude", "name", "report_type", "call_sign")
INPUT_COLUMNS = (*ID_COLUMNS, *METADATA_COLUMNS, *CODED_COLUMNS)
POSITION_COLUMNS = ("station", "latitude", "longitude")
LOCAL_TIME_COLUMNS = ("date_part", "hour_part", "minute_part")

# Tie-breakers for a station's reports: latest UTC time, then most recently loaded.
PRECEDENCE_COLUMNS = ("date", "obs_id")


def filter_us_routine_reports(weather: DataFrame) -> DataFrame:
    """Return routine aviation reports (FM-15) from stations whose name ends in ``US``."""
    us_reports = weather.filter("name LIKE '%US' AND report_type LIKE '%FM-15%'")
    return us_reports.selectExpr(*INPUT_COLUMNS)


def get_distinct_stations(reports: DataFrame) -> DataFrame:
    """Return the distinct combinations of station, call sign and coordinates."""
    return reports.select("station", "call_sign", "latitude", "longitude").distinct()


def get_station_positions(reports: DataFrame) -> DataFrame:
    """Return each distinct station position with its report count in ``reports``."""
    return reports.groupBy(*POSITION_COLUMNS).agg(F.expr("count(*) AS reports"))


def with_time_zones(
    station_positions: DataFrame, zone_polygons: DataFrame
) -> DataFrame:
    """Add each position's ``tzid`` and ``clock_zone``, which is ``tzid`` or null if that is not a valid zone."""
    polygons = zone_polygons.withColumn("clock_zone", clock.valid_zone_or_null("tzid"))
    return join_containing_polygon(station_positions, polygons, ["tzid", "clock_zone"])


def filter_airport_reports(
    reports: DataFrame, airport_stations: DataFrame
) -> DataFrame:
    """Return reports from stations that are the nearest station to at least one airport."""
    station_ids = broadcast_if_small(airport_stations.select("weather_station_id"))
    return reports.join(
        station_ids, F.expr("station = weather_station_id"), "left_semi"
    )


def localize_reports(reports: DataFrame, position_zones: DataFrame) -> DataFrame:
    """Add ``tzid`` and ``local_minute``, the epoch minute in that zone's local time.

    Zones are looked up by station position, so the spatial join runs once per position rather than per report.
    """
    joined = join_lookup(
        reports,
        position_zones.select(*POSITION_COLUMNS, "tzid", "clock_zone"),
        POSITION_COLUMNS,
    )
    return joined.withColumn(
        "local_minute", clock.local_epoch_minute("date", "clock_zone")
    ).drop("clock_zone")


def with_local_minute(reports: DataFrame) -> DataFrame:
    """Derive ``local_minute`` from the local time columns unless it is already present."""
    if "local_minute" in reports.columns:
        return reports
    return reports.withColumn(
        "local_minute", clock.epoch_minute_from_parts(*LOCAL_TIME_COLUMNS)
    )


def build_column_expressions(
    reports: DataFrame, columns: Sequence[str]
) -> dict[str, Column]:
    """Build an expression for each column, deriving decoded values and local time parts that are not yet present.

    Values are not scaled, invalid readings become null, and the call sign is trimmed.
    """
    missing_columns = set(columns).difference(reports.columns)
    local_time_parts = zip(
        LOCAL_TIME_COLUMNS, clock.epoch_minute_to_parts("local_minute")
    )
    derived = {
        "call_sign": F.trim("call_sign"),
        **{
            field.name: field.value()
            for field in FIELDS
            if field.name in missing_columns
        },
        **{name: part for name, part in local_time_parts if name in missing_columns},
    }
    return {
        name: derived[name] if name in derived else F.expr(name) for name in columns
    }


def get_required_columns(reports: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the input columns that :func:`build_column_expressions` needs to produce ``columns``."""
    sources = {field.name: field.source for field in FIELDS} | dict.fromkeys(
        LOCAL_TIME_COLUMNS, "local_minute"
    )
    return list(
        dict.fromkeys(
            name if name in reports.columns else sources[name] for name in columns
        )
    )


def derive_columns(reports: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns``, deriving them with :func:`build_column_expressions`."""
    return reports.withColumns(build_column_expressions(reports, columns)).selectExpr(
        *columns
    )


def decode(reports: DataFrame) -> DataFrame:
    """Return each report's ID columns and its thirteen decoded values."""
    return derive_columns(reports, [*ID_COLUMNS, *VALUE_COLUMNS])


def clean_reports(localized_reports: DataFrame) -> DataFrame:
    """Return decoded reports with their local time, which is null if the position has no time zone."""
    return derive_columns(
        localized_reports,
        [*ID_COLUMNS, *METADATA_COLUMNS, *VALUE_COLUMNS, *LOCAL_TIME_COLUMNS],
    )


def compute_validity_intervals(reports: DataFrame) -> DataFrame:
    """Compute the inclusive interval, in local epoch seconds, during which each report is its station's latest.

    The interval is empty for a report superseded within the same minute and open-ended for a station's last report.
    """
    start_times = with_local_minute(reports).selectExpr(
        *ID_COLUMNS, "local_minute * 60 AS valid_from"
    )
    intervals = with_neighbour(
        materialize(start_times.distinct(), "report-starts").filter(
            "valid_from IS NOT NULL"
        ),
        ["station"],
        ["valid_from", *PRECEDENCE_COLUMNS],
        {"valid_to": "valid_from - 1"},
        following=True,
    )
    return intervals.select("obs_id", "station", "valid_from", "valid_to")

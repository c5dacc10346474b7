"""Jobs that load, clean and join the sources and build the model training tables."""

from __future__ import annotations

import functools
import logging

from pyspark.sql import DataFrame, SparkSession

from offblock.checks import check_equal
from offblock.operators import distributions
from offblock.plans.preparation import Preparation
from offblock.plans.stages import StagedRun, publish, write_with_row_count
from offblock.prepare import airports, combine, flights, imputation, validation, weather
from offblock.prepare.model_table import HELD_OUT_YEAR, LABEL, check_splits
from offblock.sources import airport_export
from offblock.sources.raw import Data, open_sources
from offblock.sources.scratch import frees_working_copies, materialize
from offblock.sources.store import TableStore
from offblock.threads import map_concurrently, run_concurrently

log = logging.getLogger(__name__)

_MAIN_SOURCES = ("flights", "weather", "airports")


def raw_sources_load(spark: SparkSession, data: Data) -> DataFrame:
    """Validate the flight, weather and airport schemas and return row and null counts for each column.

    Also registers the three sources as SQL views under their own names.
    """
    sources = open_sources(spark, data)

    def profile_source(name: str) -> DataFrame:
        source_df = sources[name]
        type_map_args = ", ".join(
            f"'{column}', '{dtype}'" for column, dtype in source_df.dtypes
        )
        return distributions.count_nulls(source_df, source_df.columns).selectExpr(
            f"'{name}' AS source_table",
            "feature AS column_name",
            f"map({type_map_args})[feature] AS data_type",
            "row_count",
            "null_count",
        )

    profile_dfs = map_concurrently(spark, profile_source, _MAIN_SOURCES)
    sources.register(_MAIN_SOURCES)
    return functools.reduce(DataFrame.union, profile_dfs)


@frees_working_copies
def airport_csv_load(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Parse the airport CSV export into typed columns and quarantine malformed lines.

    Writes ``airport_export`` and ``airport_export_quarantine``, which includes each line's rejection reason.
    """
    lines_df = open_sources(spark, data)["airport_lines"]
    parsed_df = materialize(airport_export.parse(lines_df), "parsed-lines")
    store = TableStore(spark, output)
    with store.transaction() as txn:
        _, _, skipped_count, input_count = run_concurrently(
            spark,
            lambda: write_with_row_count(
                txn, "airport_export", airport_export.get_accepted_records(parsed_df)
            ),
            lambda: write_with_row_count(
                txn,
                "airport_export_quarantine",
                airport_export.get_rejected_lines(parsed_df),
            ),
            parsed_df.filter("verdict = 'skipped'").count,
            lines_df.count,
        )
        written_count = (
            txn.notes["rows:airport_export"]
            + txn.notes["rows:airport_export_quarantine"]
        )
        check_equal(
            "accepted, rejected and skipped lines",
            written_count + skipped_count,
            input_count,
        )
    return store.read("airport_export")


@frees_working_copies
def flights_validation(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Validate the raw flight records and return one row per record and violated rule.

    Writes all records with their ``broken_rules`` to ``flights_checked``, partitioned into ``sound`` and
    ``quarantine``.
    """
    sources = open_sources(spark, data)
    validated_df = validation.with_rule_violations(
        sources["flights"], sources["airports"]
    )
    written_df = publish(
        output,
        "flights_checked",
        validated_df.selectExpr(
            "*", "IF(size(broken_rules) = 0, 'sound', 'quarantine') AS outcome"
        ),
        partition_by="outcome",
        check=lambda df: check_equal(
            "sound and quarantined records", df.count(), sources["flights"].count()
        ),
    )
    return written_df.filter("outcome = 'quarantine'").selectExpr(
        "flight_id", "explode(broken_rules) AS rule_name"
    )


def airports_clean(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Write the latest master record for each US airport that has flights."""
    sources = open_sources(spark, data)
    return publish(
        output,
        "airports_clean",
        airports.get_served_us_airports(sources["airports"], sources["flights"]),
    )


def flights_clean(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Write the cleaned flights with their scheduled times and a late-arrival flag for the aircraft's previous leg.

    Drops flights that are cancelled, diverted or of unknown status. Flights with an invalid date or time are kept
    with a null timestamp.
    """
    return publish(output, "flights_clean", Preparation(spark, data).flights_clean)


def weather_us_reports(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Write the routine aviation reports from US stations, keeping the columns needed downstream."""
    reports_df = weather.filter_us_routine_reports(open_sources(spark, data)["weather"])
    return TableStore(spark, output).save("weather_us_reports", reports_df)


def weather_stations(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Write the US aviation weather stations, with one row per distinct station, call sign and position."""
    reports_df = weather.filter_us_routine_reports(open_sources(spark, data)["weather"])
    return TableStore(spark, output).save(
        "weather_stations", weather.get_distinct_stations(reports_df)
    )


def airport_nearest_station(spark: SparkSession, data: Data) -> DataFrame:
    """Match each served US airport to its nearest weather station by planar distance in degrees.

    Candidates are all positions from which a US station sent a routine report, with no distance limit. Ties are
    broken by the smallest station ID.
    """
    return Preparation(spark, data).airport_nearest_station


def station_time_zones(spark: SparkSession, data: Data) -> DataFrame:
    """Find the time zone of each reported station position with a point-in-polygon lookup.

    Where polygons overlap, the smallest ``polygon_id`` is used. Positions outside all polygons get a null time zone.
    """
    sources = open_sources(spark, data)
    zones_df = weather.with_time_zones(
        weather.get_station_positions(sources["weather"]), sources["zone_polygons"]
    )
    return zones_df.select(*weather.POSITION_COLUMNS, "tzid", "reports")


def weather_decode(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Write thirteen values parsed from each report's encoded columns. Unusable readings become null."""
    decoded_df = weather.decode(open_sources(spark, data)["weather"])
    return TableStore(spark, output).save("weather_decode", decoded_df)


@frees_working_copies
def weather_local_time(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Write each report's timestamp in the local time of its position, to match flight schedules."""
    sources = open_sources(spark, data)
    reports_df = sources["weather"]
    zones_df = materialize(
        weather.with_time_zones(
            weather.get_station_positions(reports_df), sources["zone_polygons"]
        ),
        "station_zones",
    )
    columns = [*weather.ID_COLUMNS, "call_sign", "tzid", *weather.LOCAL_TIME_COLUMNS]
    localized_df = weather.derive_columns(
        weather.localize_reports(reports_df, zones_df), columns
    )
    return TableStore(spark, output).save("weather_local_time", localized_df)


@frees_working_copies
def weather_clean(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Write the decoded reports from airport stations with their local times, in resumable stages."""
    sources = open_sources(spark, data)
    stages = ("weather_us_reports", "weather_at_airports", "weather_clean")
    with StagedRun(TableStore(spark, output), sources.fingerprint(), stages) as run:
        return Preparation(spark, sources, run).weather_clean


def weather_validity_intervals(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the interval, in local epoch seconds, during which each airport report is its station's latest."""
    return weather.compute_validity_intervals(
        Preparation(spark, data).weather_localized
    )


@frees_working_copies
def flights_with_airports(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Write the cleaned flights with the coordinates of both airports and the origin's weather station."""
    return publish(
        output, "flights_with_airports", Preparation(spark, data).flights_with_airports
    )


@frees_working_copies
def flights_with_weather(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Write each flight with the weather report valid at its origin two hours before scheduled departure.

    A report is valid until the next one, so a station's last report never matches. Also registers the
    output table as a temporary view with the same name.
    """
    preparation = Preparation(spark, data)
    written_df = publish(
        output,
        "flights_with_weather",
        preparation.flights_with_weather(),
        compact=True,
        check=lambda df: combine.check_one_row_per_flight(
            df, flights.filter_flown(preparation.sources["flights"])
        ),
    )
    written_df.createOrReplaceTempView("flights_with_weather")
    return written_df


def flights_weather_asof(spark: SparkSession, data: Data) -> DataFrame:
    """Join each flight to the latest report at or before its cutoff, even a station's last, and add the report age."""
    id_columns = ("flight_id", "weather_station", "two_hour", "obs_id")
    joined_df = Preparation(spark, data).combined(
        *id_columns, "local_minute", *weather.MEASURES, last_holds=True
    )
    return combine.with_report_age(joined_df).selectExpr(
        *id_columns, "report_time", "age_minutes", *weather.MEASURES
    )


def imputation_values(spark: SparkSession, data: Data) -> DataFrame:
    """Compute each weather measure's exact mean, exact median and fill value across all flights."""
    return imputation.compute_statistics(
        Preparation(spark, data).combined(*weather.MEASURES)
    )


def flights_weather_imputed(spark: SparkSession, data: Data) -> DataFrame:
    """Return the ten weather measures for each flight, imputing nulls with the measure's mean or median.

    Both statistics are exact and computed over flights from all years. The mean is truncated toward zero, and an
    all-null measure stays null.
    """
    imputed_df = imputation.impute_measures(
        Preparation(spark, data).stored("flight_id", *weather.MEASURES)
    )
    imputation.check_imputed(imputed_df)
    return imputed_df


def model_table(spark: SparkSession, data: Data) -> DataFrame:
    """Build the labelled training table for all models, with twelve categorical and eleven numeric features."""
    return Preparation(spark, data).model_table()


@frees_working_copies
def model_splits(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    test_year: int = HELD_OUT_YEAR,
    replace: bool = True,
) -> DataFrame:
    """Hold out one test year, split the rest 80/20 into train and validation, and return each flight's split.

    Writes all model columns to ``model_splits``, partitioned into ``train``, ``validation`` and
    ``test``. Raises ``FileExistsError`` if the table already exists and ``replace`` is false.
    """
    if not replace and "model_splits" in TableStore(spark, output):
        raise FileExistsError(f"{output} already holds model_splits")
    splits_df = Preparation(spark, data).model_splits(test_year=test_year)
    written_df = publish(
        output,
        "model_splits",
        splits_df,
        partition_by="split_name",
        check=lambda df: check_splits(df, splits_df, test_year),
    )
    return written_df.select("flight_id", "year", LABEL, "split_name")

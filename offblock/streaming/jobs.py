"""Jobs that read the sources as streams of Parquet files.

Late records are never dropped, and results do not depend on file order or restarts. With an ``interval``
a job runs until stopped; without one it processes the available files and returns its table.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.functions import clock
from offblock.incremental import legs
from offblock.incremental.cells import CELL, append_deduplicated
from offblock.models import deployment
from offblock.plans.preparation import Preparation
from offblock.prepare import flights, weather
from offblock.prepare.model_table import HELD_OUT_YEAR, LABEL, filter_year
from offblock.sources.raw import Data, open_sources
from offblock.sources.scratch import scratch_scope
from offblock.sources.store import TableStore
from offblock.streaming import merges
from offblock.streaming.alerts import read_flight_stream, fit_alert_model, raise_alerts
from offblock.streaming.runner import StreamJob

_FLIGHT_COLUMNS = (*flights.LEG_INPUTS, "origin")


def _read_leg_stream(job: StreamJob, data: Data) -> DataFrame:
    return flights.build_legs(
        job.source(open_sources(job.store.spark, data), "flights", _FLIGHT_COLUMNS)
    )


def _read_report_stream(job: StreamJob, data: Data) -> DataFrame:
    return weather.filter_us_routine_reports(
        job.source(
            open_sources(job.store.spark, data), "weather", weather.INPUT_COLUMNS
        )
    )


def stream_weather_decode(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Decode incoming US routine weather reports and append them to ``decoded_reports`` without duplicates."""
    job = StreamJob(TableStore(spark, output), "decoded_reports", interval)
    decoded_df = weather.decode(_read_report_stream(job, data))
    stored_df = job.run(
        decoded_df,
        lambda txn, batch_df: append_deduplicated(
            txn, job.table, batch_df, "obs_id", F.col("date")
        ),
    )
    return stored_df.drop(*CELL)


def stream_station_latest(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Maintain ``station_latest``: each US station's latest routine report. Reports may arrive out of order."""
    job = StreamJob(TableStore(spark, output), merges.STATION_LATEST, interval)
    reports_df = _read_report_stream(job, data)
    return job.run(
        reports_df.drop(*weather.METADATA_COLUMNS), merges.merge_latest_reports
    )


def stream_origin_late_rates(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Maintain ``origin_hours``: counts of operated and late departures per airport and scheduled hour."""
    job = StreamJob(TableStore(spark, output), merges.ORIGIN_HOURS, interval)
    departures_df = _read_leg_stream(job, data).select(
        "flight_id",
        "origin",
        clock.timestamp_at_hour("fl_date", "crs_dep_time").alias("hour_start"),
        LABEL,
    )
    return job.run(
        departures_df.filter("hour_start IS NOT NULL"), merges.merge_hourly_counts
    ).drop(*CELL)


def stream_previous_leg(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Maintain ``previous_legs``: each flight's previous leg and its outcome. Records may arrive out of order."""
    job = StreamJob(TableStore(spark, output), legs.PREVIOUS_LEGS, interval)
    legs_df = _read_leg_stream(job, data).select(*legs.LINK_COLUMNS)
    return job.run(legs_df, legs.merge_legs).drop("arr_del15", *CELL)


def stream_flights_with_weather(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    stations: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain ``flights_fresh_weather``: each flight with its origin's latest report in the 3 hours before its cutoff.

    ``stations`` is the Parquet directory of a prepared ``airport_nearest_station`` table and is required when
    ``interval`` is set. Otherwise the mapping can be derived from the full sources. If it has changed since the
    previous run, the stored flights of the affected airports are rejoined to weather.
    """
    if interval and not stations:
        raise ValueError(
            "a stream that keeps running needs prepared stations, since its sources are never complete"
        )
    store = TableStore(spark, output)
    sources = open_sources(spark, data)
    job = StreamJob(store, merges.FRESH_WEATHER, interval)
    combined_df = merges.union_streams(
        _read_leg_stream(job, sources), _read_report_stream(job, sources)
    )
    with scratch_scope(spark), store.transaction() as txn:
        mapping_df = (
            spark.read.parquet(stations)
            if stations
            else Preparation(spark, sources).airport_nearest_station
        )
        merges.update_station_mapping(txn, mapping_df)
    stored_df = job.run(
        combined_df,
        partial(merges.merge_fresh_weather, zone_polygons=sources["zone_polygons"]),
    )
    return stored_df.select(
        "flight_id", "weather_station", "two_hour", "obs_id", *merges.FRESH_MEASURES
    )


def stream_delay_alerts(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    arrivals: str,
    test_year: int = HELD_OUT_YEAR,
    interval: str | None = None,
) -> DataFrame:
    """Score the held-out year's flights as a stream with the saved model, and alert on likely late departures.

    ``arrivals`` is the Parquet landing directory for flights joined to weather. If the output store has no model yet,
    one is first fitted on the other years of the sources and saved there.
    """
    store = TableStore(spark, output)
    if not deployment.has_model(store):
        with scratch_scope(spark):
            fit_alert_model(store, data, test_year)
    job = StreamJob(store, "delay_alerts", interval)
    return raise_alerts(job, filter_year(read_flight_stream(job, arrivals), test_year))

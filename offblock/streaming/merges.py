"""Micro-batch merge functions for the tables maintained only by streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.functions import clock
from offblock.incremental import cells
from offblock.incremental.cells import (
    BUCKET,
    CELL,
    PERIOD,
    PartitionKey,
    PartitionLayout,
    partition_name,
    collect_partition_keys,
    list_stored_partitions,
)
from offblock.operators.keyed import get_latest_per_key
from offblock.prepare import airports, combine, weather
from offblock.prepare.flights import prediction_cutoff
from offblock.sources.scratch import materialize
from offblock.sources.store import Transaction
from offblock.threads import run_concurrently

STATION_LATEST = "station_latest"
ORIGIN_HOURS = "origin_hours"
FRESH_WEATHER = "flights_fresh_weather"
_COUNTED_FLIGHTS = "origin_hours_flights"
_FRESH_STATIONS = "flights_fresh_weather_stations"
_FRESH_REPORTS = "flights_fresh_weather_reports"

# Maximum age at which a report still counts as fresh.
FRESH_MINUTES = 180
FRESH_MEASURES = ("tmp_temp", "dew_temp", "precipitation")

_LEG_COLUMNS = ("flight_id", "origin", "crs_dep_timestamp")

_HOUR_COUNTS = {
    "flights": "count(*)",
    "labelled_flights": "count(dep_del15)",
    "late_flights": "count_if(dep_del15 = 1)",
}


def merge_latest_reports(tables: Transaction, reports: DataFrame) -> None:
    """Upsert each station's latest report. Only the batch's latest report per station is decoded."""
    latest_df = get_latest_per_key(reports, ["station"], weather.PRECEDENCE_COLUMNS)
    decoded_df = weather.derive_columns(
        latest_df, ["station", "obs_id", "date", *weather.VALUE_COLUMNS]
    )
    candidates_df = tables.with_stored(STATION_LATEST, decoded_df)
    tables.write(
        STATION_LATEST,
        get_latest_per_key(candidates_df, ["station"], weather.PRECEDENCE_COLUMNS),
    )


def merge_hourly_counts(tables: Transaction, departures: DataFrame) -> None:
    """Add departures to the counts per ``origin`` and ``hour_start``, deduplicating on ``flight_id``."""
    batch_df = PartitionLayout.of_table(tables, ORIGIN_HOURS).filed(
        departures.distinct(), F.col("hour_start"), "origin"
    )
    affected_partitions = collect_partition_keys(batch_df)
    new_df = cells.filter_new_rows(
        tables, _COUNTED_FLIGHTS, batch_df, "flight_id", affected_partitions
    )
    group_keys = ("origin", "hour_start", *CELL)
    counts_df = new_df.groupBy(*group_keys).agg(
        *[F.expr(expr).alias(name) for name, expr in _HOUR_COUNTS.items()]
    )
    totals_df = (
        tables.with_stored(ORIGIN_HOURS, counts_df, affected_partitions)
        .groupBy(*group_keys)
        .agg(*[F.sum(name).alias(name) for name in _HOUR_COUNTS])
        .withColumn(
            "dep_late_rate", F.expr("try_divide(late_flights, labelled_flights)")
        )
    )
    run_concurrently(
        tables.spark,
        lambda: tables.replace_partitions(ORIGIN_HOURS, totals_df, partition_name()),
        lambda: tables.append(
            _COUNTED_FLIGHTS, new_df.select("flight_id", *CELL), partition_name()
        ),
    )


def union_streams(legs_df: DataFrame, reports: DataFrame) -> DataFrame:
    """Union the two streams so that one commit covers both. Each row holds either a ``leg`` or a ``report`` struct."""
    measures_df = weather.derive_columns(
        reports, [*weather.ID_COLUMNS, "latitude", "longitude", *FRESH_MEASURES]
    )
    leg_structs_df = legs_df.select(F.struct(*_LEG_COLUMNS).alias("leg"))
    return leg_structs_df.unionByName(
        measures_df.selectExpr("struct(*) AS report"), allowMissingColumns=True
    )


def update_station_mapping(tables: Transaction, mapping_df: DataFrame) -> None:
    """Overwrite the airport-to-station mapping and rematch stored flights whose origin's station has changed."""
    stations_df = tables.write(
        _FRESH_STATIONS, mapping_df.select("airport", "weather_station_id")
    )
    if FRESH_WEATHER in tables:
        changed_origins_df = airports.find_origins_with_changed_station(
            tables.base.read(_FRESH_STATIONS), stations_df
        )
        if not changed_origins_df.isEmpty():
            affected_df = tables.read(FRESH_WEATHER).join(
                changed_origins_df, "origin", "left_semi"
            )
            _rematch_legs(tables, affected_df, collect_partition_keys(affected_df))


def merge_fresh_weather(
    tables: Transaction, interleaved: DataFrame, zone_polygons: DataFrame
) -> None:
    """Join new legs to stored reports, and stored legs to new reports.

    A report is replicated to every period in which it is fresh, so each partition can be joined independently. Reports
    from all stations are retained, since any station may become an airport's nearest.
    """
    batch_df = materialize(interleaved, "batch", "zstd")
    report_partitions = _add_fresh_reports(
        tables, batch_df.filter("report IS NOT NULL").select("report.*"), zone_polygons
    )
    legs_df = batch_df.filter("leg IS NOT NULL").select("leg.*").distinct()
    _rematch_legs(
        tables,
        legs_df,
        report_partitions & list_stored_partitions(tables, FRESH_WEATHER),
    )


def _rematch_legs(
    tables: Transaction, legs_df: DataFrame, stale_partitions: set[PartitionKey]
) -> None:
    """Upsert the legs and recompute the weather join for their partitions and for ``stale_partitions``."""
    with_station_df = combine.with_station(
        legs_df.select(*_LEG_COLUMNS), tables.read(_FRESH_STATIONS)
    )
    batch_df = PartitionLayout.of_table(tables, FRESH_WEATHER).filed(
        with_station_df, prediction_cutoff(), "weather_station"
    )
    stale_partitions = stale_partitions | collect_partition_keys(batch_df)
    joined_df = combine.with_weather(
        cells.merge_with_stored(
            tables, FRESH_WEATHER, batch_df, "flight_id", stale_partitions
        ),
        weather.filter_airport_reports(
            tables.read(_FRESH_REPORTS, stale_partitions), tables.read(_FRESH_STATIONS)
        ),
        ["obs_id", *FRESH_MEASURES],
        last_holds=True,
        max_age_minutes=FRESH_MINUTES,
    )
    tables.replace_partitions(
        FRESH_WEATHER, joined_df, partition_name(), emptied=stale_partitions
    )


def _add_fresh_reports(
    tables: Transaction, reports: DataFrame, zone_polygons: DataFrame
) -> set[PartitionKey]:
    """Append the reports that have a local time, and return the partitions that received airport station reports."""
    layout = PartitionLayout.of_table(tables, FRESH_WEATHER)
    zones_df = materialize(
        weather.with_time_zones(weather.get_station_positions(reports), zone_polygons),
        "station_zones",
    )
    first, last = (
        layout.period_of(clock.from_epoch_minute(f"(local_minute + {age})"))
        for age in (0, FRESH_MINUTES)
    )
    partitioned_df = (
        weather.localize_reports(reports, zones_df)
        .filter("local_minute IS NOT NULL")
        .select(
            *weather.ID_COLUMNS,
            "local_minute",
            *FRESH_MEASURES,
            F.explode(F.sequence(first, last)).alias(PERIOD),
        )
        .withColumn(BUCKET, layout.bucket_of("station"))
    )
    appended_df = tables.append(_FRESH_REPORTS, partitioned_df, partition_name()).read(
        _FRESH_REPORTS
    )
    return collect_partition_keys(
        weather.filter_airport_reports(appended_df, tables.read(_FRESH_STATIONS))
    )

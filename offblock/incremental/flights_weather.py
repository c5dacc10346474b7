"""Incrementally maintain the flights and weather join so that it matches a full recompute over all loads.

Legs are linked in a separate table, bucketed by aircraft. The result is partitioned by prediction cutoff and the
reports by local time, both bucketed by station. A load invalidates a result partition in three ways: a new or
relinked leg, a new report, or a change in an airport's nearest station. Only stale partitions are joined again,
using the latest reports from the other partitions instead of reading them in full.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offblock.checks import collect_bounded
from offblock.functions import clock
from offblock.incremental import cells, legs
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
from offblock.incremental.last_rows import LatestRowsTable
from offblock.prepare import airports, combine, flights, weather
from offblock.sources.store import Transaction
from offblock.threads import run_concurrently

TABLE = "flights_weather"
_LEGS = "flights_weather_legs"
_POSITIONS = "flights_weather_positions"
_STATIONS = "flights_weather_stations"
_REPORTS = "flights_weather_reports"

MATCHED_COLUMNS = ("obs_id", *weather.MEASURES)
_LEG_COLUMNS = ("flight_id", "fl_date", "origin", "crs_dep_timestamp", "pr_arr_del15")
_REPORT_COLUMNS = (*weather.ID_COLUMNS, "local_minute", *weather.MEASURES)
_LAST_REPORTS = LatestRowsTable(
    f"{TABLE}_last_reports",
    "station",
    ("local_minute", *weather.PRECEDENCE_COLUMNS),
    _REPORT_COLUMNS,
)


def merge_load(
    tables: Transaction,
    new_flights: DataFrame,
    new_weather: DataFrame,
    airport_master: DataFrame,
    zone_polygons: DataFrame,
) -> None:
    """Merge raw flight and weather records into the table. Airports and zones must be the same in every load."""
    spark = tables.spark
    new_legs = flights.build_legs(new_flights).select(
        *legs.LINK_COLUMNS, "fl_date", "origin"
    )
    new_reports = weather.filter_us_routine_reports(new_weather)
    layout = PartitionLayout.of_table(tables, TABLE)
    previous_stations = tables.read(_STATIONS) if _STATIONS in tables else None

    changed_legs, positions = run_concurrently(
        spark,
        lambda: _link_legs(tables, new_legs),
        lambda: _update_positions(tables, new_reports, zone_polygons),
    )
    latest_reports, stations = run_concurrently(
        spark,
        lambda: _upsert_reports(
            tables, weather.localize_reports(new_reports, positions), layout
        ),
        lambda: _update_stations(tables, new_legs, airport_master, positions),
    )
    stale_partitions: set[PartitionKey] = set()
    if previous_stations is not None:
        stale_partitions = _find_affected_partitions(
            tables, weather.filter_airport_reports(latest_reports, stations)
        )
        changed_origins = airports.find_origins_with_changed_station(
            previous_stations, stations
        )
        if not changed_origins.isEmpty():
            stale_partitions |= collect_partition_keys(
                tables.read(TABLE).join(changed_origins, "origin", "left_semi")
            )
            changed_legs = changed_legs.unionByName(
                tables.read(_LEGS).join(changed_origins, "origin", "left_semi")
            ).distinct()
    legs_with_station = combine.with_station(
        changed_legs.select(*_LEG_COLUMNS), stations
    )
    load_df = layout.filed(
        legs_with_station, flights.prediction_cutoff(), "weather_station"
    )
    _rebuild_partitions(
        tables, load_df, stale_partitions | collect_partition_keys(load_df)
    )


def _link_legs(tables: Transaction, new_legs: DataFrame) -> DataFrame:
    """Upsert and link the legs, and return those that are new or whose previous-leg delay flag changed."""
    rewritten_partitions = legs.upsert_linked_legs(
        tables, _LEGS, new_legs, pr_arr_del15="arr_del15"
    )
    linked_legs = tables.read(_LEGS, rewritten_partitions)
    if _LEGS not in tables.base:
        return linked_legs
    return linked_legs.subtract(
        tables.base.read(_LEGS, rewritten_partitions).select(*linked_legs.columns)
    )


def _update_positions(
    tables: Transaction, reports: DataFrame, zone_polygons: DataFrame
) -> DataFrame:
    """Store every station position seen so far with its time zone."""
    positions = tables.with_stored(
        _POSITIONS, reports.select(*weather.POSITION_COLUMNS)
    ).distinct()
    return tables.write(_POSITIONS, weather.with_time_zones(positions, zone_polygons))


def _update_stations(
    tables: Transaction,
    new_legs: DataFrame,
    airport_master: DataFrame,
    positions: DataFrame,
) -> DataFrame:
    """Recompute and store the nearest station for every known origin, using all known station positions."""
    origins = airports.get_latest_us_airports(
        airport_master,
        tables.with_stored(_STATIONS, new_legs.selectExpr("origin AS airport")),
    )
    return tables.write(_STATIONS, airports.find_nearest_stations(origins, positions))


def _upsert_reports(
    tables: Transaction, localized_reports: DataFrame, layout: PartitionLayout
) -> DataFrame:
    """Store reports for all stations, since any may become an airport's nearest, and return the latest reports."""
    reports = weather.derive_columns(localized_reports, _REPORT_COLUMNS).filter(
        "local_minute IS NOT NULL"
    )
    partition_cols = {
        PERIOD: layout.period_of(clock.from_epoch_minute("local_minute")),
        BUCKET: layout.bucket_of("station"),
    }
    appended = tables.append(
        _REPORTS, reports.withColumns(partition_cols), partition_name()
    )
    return _LAST_REPORTS.update(
        tables, appended.read(_REPORTS), list_stored_partitions(appended, _REPORTS)
    )


def _find_affected_partitions(
    tables: Transaction, latest_reports: DataFrame
) -> set[PartitionKey]:
    """Return the stored partitions in which the load's reports can change a weather match.

    A period's latest report is valid until the station's next report. It affects partitions through that next
    report's period if it is new, or if it used to be the station's latest overall and so could not be matched.
    """
    last_stored_period = F.max(F.expr(f"IF(was_stored, {PERIOD}, NULL)")).over(
        Window.partitionBy("station")
    )
    affected_ranges = (
        latest_reports.withColumn("former_end", last_stored_period)
        .withColumn(
            "reach", F.expr(f"IF(is_new OR {PERIOD} = former_end, following, NULL)")
        )
        .filter("is_touched OR reach IS NOT NULL")
        .groupBy(*CELL)
        .agg(F.expr(f"coalesce(max(reach), {PERIOD})"))
    )
    end_periods = {
        PartitionKey(period, bucket): end
        for period, bucket, end in collect_bounded(
            affected_ranges, cells.MAX_CELLS, "cells"
        )
    }
    stored = list_stored_partitions(tables, TABLE)
    affected = set()
    max_end_by_bucket = defaultdict(lambda: -math.inf)
    for partition in sorted(stored.union(end_periods)):
        max_end_by_bucket[partition.bucket] = max(
            max_end_by_bucket[partition.bucket], end_periods.get(partition, -math.inf)
        )
        if (
            partition in stored
            and partition.period <= max_end_by_bucket[partition.bucket]
        ):
            affected.add(partition)
    return affected


def _rebuild_partitions(
    tables: Transaction, load_df: DataFrame, stale_partitions: set[PartitionKey]
) -> None:
    legs_with_station = cells.merge_with_stored(
        tables, TABLE, load_df, "flight_id", stale_partitions
    )
    reports = tables.with_stored(
        _REPORTS, _LAST_REPORTS.stand_ins(tables, stale_partitions), stale_partitions
    )
    joined_df = combine.with_weather(
        legs_with_station,
        weather.filter_airport_reports(reports, tables.read(_STATIONS)),
        MATCHED_COLUMNS,
    )
    tables.replace_partitions(
        TABLE, joined_df, partition_name(), emptied=stale_partitions
    )

"""Jobs that merge new, late-arriving and corrected records into stored tables.

Run a job on each new delivery with the same output location. Records are merged in ``loads`` batches in ascending
ID order. Each batch is committed separately, so an interrupted backfill resumes from the unfinished batch.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from offblock.incremental import flights_weather, records
from offblock.incremental.loads import apply_load_once, build_load_predicates
from offblock.sources import airport_export
from offblock.sources.raw import Data, open_sources
from offblock.sources.scratch import materialize
from offblock.sources.store import TableStore
from offblock.threads import run_concurrently


def flights_upsert(
    spark: SparkSession, data: Data, output: str | None = None, *, loads: int = 3
) -> DataFrame:
    """Upsert each flight's latest record into ``current_flights``, with the number of versions received."""
    sources = open_sources(spark, data)
    store = TableStore(spark, output)
    flights_df = sources["flights"]
    fingerprint = sources.fingerprint()
    for predicate in build_load_predicates(flights_df, "flight_id", loads):
        merge_fn = partial(records.merge_flights, delivery=flights_df.filter(predicate))
        apply_load_once(
            store, records.CURRENT_FLIGHTS, f"{fingerprint}: {predicate}", merge_fn
        )
    current_df = store.read(records.CURRENT_FLIGHTS)
    return current_df.select(
        "flight_id", *records.FLIGHT_KEY, *records.FLIGHT_FACTS, "versions"
    )


def airports_upsert(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Merge a CSV export into the airport master table without modifying the input.

    Writes ``airports_merged``, which includes each record's merge action, and ``airport_export_quarantine``.
    """
    sources = open_sources(spark, data)
    store = TableStore(spark, output)
    parsed_df = materialize(
        airport_export.parse(sources["airport_lines"]), "parsed-lines"
    )
    merged_df = records.merge_airports(
        sources["airports"], airport_export.get_accepted_records(parsed_df)
    )
    with store.transaction() as tables:
        tables.write(
            "airport_export_quarantine", airport_export.get_rejected_lines(parsed_df)
        )
        tables.write("airports_merged", merged_df)
    return store.read("airports_merged")


def flights_weather_incremental(
    spark: SparkSession, data: Data, output: str | None = None, *, loads: int = 3
) -> DataFrame:
    """Incrementally update ``flights_weather`` with new, late-arriving and corrected flights and reports.

    After every load, the table matches a full recompute over all data received so far: a late leg updates
    the next leg, a late report updates weather matches, and a new station may become an airport's nearest.
    """
    sources = open_sources(spark, data)
    store = TableStore(spark, output)
    fingerprint = sources.fingerprint()
    predicates = run_concurrently(
        spark,
        lambda: build_load_predicates(sources["flights"], "flight_id", loads),
        lambda: build_load_predicates(sources["weather"], "obs_id", loads),
    )
    for flight_predicate, report_predicate in zip(*predicates):
        merge_fn = partial(
            flights_weather.merge_load,
            new_flights=sources["flights"].filter(flight_predicate),
            new_weather=sources["weather"].filter(report_predicate),
            airport_master=sources["airports"],
            zone_polygons=sources["zone_polygons"],
        )
        apply_load_once(
            store,
            flights_weather.TABLE,
            f"{fingerprint}: {flight_predicate}; {report_predicate}",
            merge_fn,
        )
    flight_cols = (
        "flight_id",
        "fl_date",
        "origin",
        "pr_arr_del15",
        "weather_station",
        "two_hour",
    )
    return store.read(flights_weather.TABLE).select(
        *flight_cols, *flights_weather.MATCHED_COLUMNS
    )

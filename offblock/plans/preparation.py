"""The tables between the raw sources and the three model sets."""

from __future__ import annotations

import functools
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from offblock.plans.stages import StagedRun
from offblock.prepare import (
    airports,
    combine,
    flights,
    imputation,
    model_table,
    weather,
)
from offblock.prepare.model_table import ALL_FEATURES, HELD_OUT_YEAR, Features
from offblock.sources.raw import Data, open_sources
from offblock.sources.scratch import materialize
from offblock.threads import run_concurrently


def _cached_table(
    *, small: bool = False
) -> Callable[[Callable[[Preparation], DataFrame]], property]:
    """Make a method a property that is built once, by whichever thread asks first.

    A stage of the run is stored with it. A ``small`` table is otherwise written to scratch space, so
    that its readers know its size. All others stay lazy, so that Spark reads only what is asked of them.
    """

    def decorate(build: Callable[[Preparation], DataFrame]) -> property:
        name = build.__name__

        @functools.wraps(build)
        def table(self: Preparation) -> DataFrame:
            with self._locks.setdefault(name, threading.Lock()):
                if name in self._built:
                    return self._built[name]
                if self._is_staged(name):
                    self._built[name] = self._run.stage(name, lambda: build(self))
                else:
                    self._built[name] = (
                        materialize(build(self), name) if small else build(self)
                    )
                return self._built[name]

        return property(table)

    return decorate


class Preparation:
    """Builds each table from the raw sources when it is first asked for."""

    def __init__(
        self, spark: SparkSession, data: Data, run: StagedRun | None = None
    ) -> None:
        self.spark = spark
        self.sources = open_sources(spark, data)
        self._run = run
        self._built: dict[str, DataFrame] = {}
        self._locks: dict[str, threading.Lock] = {}

    @_cached_table()
    def airports_clean(self) -> DataFrame:
        return airports.get_served_us_airports(
            self.sources["airports"], self.sources["flights"]
        )

    @_cached_table()
    def flights_clean(self) -> DataFrame:
        return flights.clean_flights(self.sources["flights"])

    @_cached_table()
    def weather_us_reports(self) -> DataFrame:
        return weather.filter_us_routine_reports(self.sources["weather"])

    @_cached_table(small=True)
    def station_positions(self) -> DataFrame:
        return weather.get_station_positions(self.weather_us_reports)

    @_cached_table(small=True)
    def station_zones(self) -> DataFrame:
        outlines = self.sources["zone_polygons"]
        return weather.with_time_zones(self.station_positions, outlines)

    @_cached_table(small=True)
    def airport_nearest_station(self) -> DataFrame:
        served, positions = run_concurrently(
            self.spark, lambda: self.airports_clean, lambda: self.station_positions
        )
        return airports.find_nearest_stations(served, positions)

    @_cached_table()
    def weather_at_airports(self) -> DataFrame:
        return weather.filter_airport_reports(
            self.weather_us_reports, self.airport_nearest_station
        )

    @_cached_table()
    def weather_localized(self) -> DataFrame:
        reports, zones = run_concurrently(
            self.spark, lambda: self.weather_at_airports, lambda: self.station_zones
        )
        return weather.localize_reports(reports, zones)

    @_cached_table()
    def weather_clean(self) -> DataFrame:
        return weather.clean_reports(self.weather_localized)

    @_cached_table()
    def flights_with_airports(self) -> DataFrame:
        clean, stations = run_concurrently(
            self.spark, lambda: self.flights_clean, lambda: self.airport_nearest_station
        )
        return combine.with_airports(clean, stations)

    def flights_with_weather(self) -> DataFrame:
        """Every clean flight with both airports and the report in force at its cutoff.

        Both sides are joined in their smallest form: the reports decoded, and the flights without what follows from
        their other columns, unless they come from a stored stage.
        """
        is_stored = self._is_staged("flights_clean")

        def flown() -> DataFrame:
            return (
                self.flights_clean
                if is_stored
                else flights.build_slim_flights(self.sources["flights"])
            )

        legs, reports = run_concurrently(self.spark, flown, self._reports)
        timed = weather.with_local_minute(reports)
        decoded = weather.derive_columns(
            timed, [*weather.ID_COLUMNS, "local_minute", *weather.VALUE_COLUMNS]
        )
        stations = self.airport_nearest_station
        joined = combine.with_weather(
            combine.with_station(legs, stations), decoded
        ).drop("weather_station")
        whole = combine.with_airports(
            joined if is_stored else flights.with_derived_columns(joined), stations
        )
        return whole.selectExpr(
            *flights.CLEAN_COLUMNS,
            *combine.AIRPORT_COLUMNS,
            "two_hour",
            *combine.REPORT_COLUMNS,
        )

    def combined(self, *columns: str, last_holds: bool = False) -> DataFrame:
        """Flight and report columns of :meth:`flights_with_weather`, without the steps that they do not need."""

        def flown() -> DataFrame:
            if "pr_arr_del15" in columns:
                return self.flights_clean
            return flights.with_categorical_columns(
                flights.build_legs(self.sources["flights"])
            )

        legs, reports = run_concurrently(self.spark, flown, self._reports)
        placed = combine.with_station(legs, self.airport_nearest_station)
        # The join moves a flight as one struct, from which Catalyst cannot prune.
        from_flight = [
            name
            for name in placed.columns
            if name in (*columns, "weather_station", "crs_dep_timestamp")
        ]
        from_report = [
            name for name in columns if name not in (*from_flight, "two_hour")
        ]
        joined = combine.with_weather(
            placed.selectExpr(*from_flight), reports, from_report, last_holds=last_holds
        )
        return joined.selectExpr(*columns)

    def stored(self, *columns: str) -> DataFrame:
        """:meth:`combined` from a written copy, for work that reads the rows more than once."""
        return materialize(self.combined(*columns), "flights_with_weather")

    def model_table(self, features: Features = ALL_FEATURES) -> DataFrame:
        """The labelled flights with these features, their gaps filled from all flights."""
        rows = self.stored(*features.table_columns)
        return model_table.build_labelled_examples(
            imputation.impute_measures(rows), features
        )

    def model_splits(
        self, features: Features = ALL_FEATURES, test_year: int = HELD_OUT_YEAR
    ) -> DataFrame:
        return model_table.with_split(self.model_table(features), test_year)

    def _reports(self) -> DataFrame:
        return (
            self.weather_clean
            if self._is_staged("weather_clean")
            else self.weather_localized
        )

    def _is_staged(self, name: str) -> bool:
        return self._run is not None and name in self._run.stages

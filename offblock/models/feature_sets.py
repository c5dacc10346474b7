"""Measure how removing look-ahead leakage and adding schedule features affect model performance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.features import schedule
from offblock.models import deployment, metrics
from offblock.prepare.flights import parse_flight_dates
from offblock.prepare.model_table import (
    SELECTED_FEATURES,
    Features,
    filter_year,
    exclude_year,
)
from offblock.sources.scratch import materialize
from offblock.threads import map_with_memory_limit

_KNOWN_CATEGORIES = (
    "known_arr_del15",
    *[name for name in SELECTED_FEATURES.categories if name != "pr_arr_del15"],
)
_SCHEDULE_NUMBERS = ("departures", "carrier_delay_seconds")

FEATURE_SETS = {
    "selected": SELECTED_FEATURES,
    "known_at_cutoff": Features(_KNOWN_CATEGORIES, SELECTED_FEATURES.numbers),
    "known_with_schedule": Features(
        _KNOWN_CATEGORIES, (*SELECTED_FEATURES.numbers, *_SCHEDULE_NUMBERS)
    ),
}

# Cleaned flight columns needed to derive the schedule features, in addition to the selected features.
SCHEDULE_INPUTS = (
    "tail_num",
    "fl_date",
    "crs_dep_time",
    "crs_dep_timestamp",
    "crs_arr_timestamp",
    "dep_delay_new",
    "arr_delay_new",
    "arr_del15",
)


def with_schedule_features(
    flights_with_weather: DataFrame, raw_flights: DataFrame
) -> DataFrame:
    """Materialize all operated flights with the columns required by every entry in ``FEATURE_SETS``."""
    flights = schedule.with_known_previous_leg(
        materialize(flights_with_weather, "flights_with_weather")
    )
    flights = schedule.with_departure_demand(
        schedule.with_carrier_history(flights), parse_flight_dates(raw_flights)
    )
    flights = flights.withColumn(
        "carrier_delay_seconds", F.expr("mean_delay_minutes * 60")
    )
    columns = dict.fromkeys(
        name for features in FEATURE_SETS.values() for name in features.table_columns
    )
    return materialize(flights.select(*columns), "features")


def compare(flights: DataFrame, test_year: int) -> DataFrame:
    """Train the same model type on each of the ``FEATURE_SETS`` and return metrics for the held-out year."""

    def fit_and_score(name: str) -> DataFrame:
        model = deployment.fit(exclude_year(flights, test_year), FEATURE_SETS[name])
        return deployment.score(model, filter_year(flights, test_year))

    estimated_bytes = flights.count() * len(FEATURE_SETS) * deployment.FIT_BYTES_PER_ROW
    scored_dfs = map_with_memory_limit(
        flights.sparkSession, fit_and_score, FEATURE_SETS, estimated_bytes
    )
    return metrics.compare(dict(zip(FEATURE_SETS, scored_dfs)), "feature_set")

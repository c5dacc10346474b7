"""Punctuality and data quality reporting jobs. Flight metrics include only flown flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.operators import distributions
from offblock.operators.correlation import compute_correlations
from offblock.plans.preparation import Preparation
from offblock.prepare import combine, flights, imputation
from offblock.prepare.weather import MEASURES
from offblock.reports import data_quality, punctuality
from offblock.sources.raw import Data, open_sources
from offblock.sources.store import TableStore

# Integer columns of the joined flight and weather data.
HISTOGRAM_FEATURES = (
    "crs_dep_time",
    "crs_arr_time",
    "crs_dep_time_hour",
    "crs_arr_time_hour",
    "dep_time_hour",
    "arr_time_hour",
    "hour_part",
    "minute_part",
    *MEASURES,
)

# Columns of the correlation matrix, in order.
CORRELATED_FEATURES = (
    "crs_dep_time_hour",
    "dep_delay_new",
    "crs_arr_time_hour",
    "arr_delay_new",
    "distance",
    *MEASURES,
)


def _load_flown_flights(spark: SparkSession, data: Data) -> DataFrame:
    return flights.filter_flown(open_sources(spark, data)["flights"])


def _load_legs(spark: SparkSession, data: Data) -> DataFrame:
    return flights.build_legs(open_sources(spark, data)["flights"])


def flights_per_year(spark: SparkSession, data: Data) -> DataFrame:
    """Count labelled flights per year to check that the years are evenly covered."""
    return (
        punctuality.label_counts(_load_flown_flights(spark, data), "year")
        .drop("flights")
        .orderBy("year")
    )


def class_balance(spark: SparkSession, data: Data) -> DataFrame:
    """Count late, on-time and unlabelled departures to measure class imbalance."""
    return punctuality.label_counts(_load_legs(spark, data), "dep_del15").orderBy(
        F.desc_nulls_last("dep_del15")
    )


def late_rate_by_carrier(spark: SparkSession, data: Data) -> DataFrame:
    """Compute late departure and arrival rates per carrier, highest late departure rate first."""
    rates = punctuality.late_rates(
        _load_flown_flights(spark, data).withColumnRenamed(
            "op_unique_carrier", "carrier"
        ),
        "carrier",
    )
    return rates.orderBy(F.desc_nulls_last("dep_late_rate"))


def late_rate_by_origin(spark: SparkSession, data: Data) -> DataFrame:
    """Compute late departure and arrival rates per origin airport, highest late departure rate first."""
    return punctuality.late_rates(_load_flown_flights(spark, data), "origin").orderBy(
        F.desc_nulls_last("dep_late_rate")
    )


def late_rate_by_weekday(spark: SparkSession, data: Data) -> DataFrame:
    """Compute late departure and arrival rates per day of the week (Monday = 1)."""
    return punctuality.late_rates(
        _load_flown_flights(spark, data), "day_of_week"
    ).orderBy("day_of_week")


def late_rate_by_month(spark: SparkSession, data: Data) -> DataFrame:
    """Compute late departure and arrival rates per month, across all years, to show seasonality."""
    return punctuality.late_rates(_load_flown_flights(spark, data), "month").orderBy(
        "month"
    )


def late_rate_by_time_block(spark: SparkSession, data: Data) -> DataFrame:
    """Compute late departure and arrival rates per time-of-day block."""
    rates = punctuality.late_rates_by_time(
        _load_flown_flights(spark, data), "time_block", "dep_time_blk", "arr_time_blk"
    )
    return rates.orderBy("time_block")


def late_rate_by_scheduled_hour(spark: SparkSession, data: Data) -> DataFrame:
    """Compute late departure and arrival rates per scheduled hour."""
    hour_columns = ("crs_dep_time_hour", "crs_arr_time_hour")
    return punctuality.late_rates_by_time(
        _load_legs(spark, data), "scheduled_hour", *hour_columns
    ).orderBy("scheduled_hour")


def late_rate_report(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Save late rates by calendar period, carrier, airport, distance and duration as a single table."""
    return TableStore(spark, output).save(
        "late_rate_report",
        punctuality.late_rate_report(_load_flown_flights(spark, data)),
    )


def late_rate_by_previous_leg(spark: SparkSession, data: Data) -> DataFrame:
    """Measure delay propagation from a late arrival to the aircraft's next departure, per carrier."""
    clean_flights = Preparation(spark, data).flights_clean.withColumnRenamed(
        "op_unique_carrier", "carrier"
    )
    return punctuality.departure_delays(clean_flights, "carrier", "pr_arr_del15")


def late_rate_by_weather(spark: SparkSession, data: Data) -> DataFrame:
    """Summarize departure delays by precipitation, freezing temperature and visibility two hours earlier."""
    columns = (
        "dep_del15",
        "dep_delay_new",
        "precipitation",
        "tmp_temp",
        "vis_distance",
    )
    return punctuality.departure_delays_by_weather(
        Preparation(spark, data).combined(*columns)
    )


def delay_chains(spark: SparkSession, data: Data) -> DataFrame:
    """Find chains of consecutive late departures per aircraft and day, with the airport where each began."""
    return punctuality.delay_chains(_load_legs(spark, data))


def approx_delay_percentiles(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate the p50, p90 and p99 departure delay per origin, within 0.1% rank error."""
    return punctuality.delay_percentiles(_load_flown_flights(spark, data), "origin")


def approx_category_counts(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate distinct counts of high-cardinality features, per year and overall, to size decision tree bins."""
    return data_quality.estimate_cardinalities(_load_flown_flights(spark, data))


def approx_weather_medians(
    spark: SparkSession, data: Data, *, rank_error: float = 0.1
) -> DataFrame:
    """Estimate the medians of the six skewed weather measures across flights using small quantile sketches."""
    measures = Preparation(spark, data).combined(*imputation.MEDIAN_IMPUTED_COLUMNS)
    return distributions.approximate_medians(
        measures, imputation.MEDIAN_IMPUTED_COLUMNS, rank_error
    )


def feature_histograms(spark: SparkSession, data: Data, *, bins: int = 30) -> DataFrame:
    """Compute a histogram of each integer feature before imputation, to choose between mean and median."""
    features = Preparation(spark, data).combined(*HISTOGRAM_FEATURES)
    return distributions.compute_histograms(
        features, HISTOGRAM_FEATURES, bins
    ).withColumnRenamed("occurrences", "flights")


def feature_correlations(spark: SparkSession, data: Data) -> DataFrame:
    """Compute correlations among fifteen schedule, delay and weather columns, excluding nulls pairwise."""
    return compute_correlations(
        Preparation(spark, data).combined(*CORRELATED_FEATURES), CORRELATED_FEATURES
    )


def missing_value_counts(spark: SparkSession, data: Data) -> DataFrame:
    """Count the flights missing each weather measure, before and after imputation."""
    measures = Preparation(spark, data).stored(*MEASURES)
    nulls_before = distributions.count_nulls(measures, MEASURES).toDF(
        "feature", "flights", "missing_before"
    )
    nulls_after = distributions.count_nulls(
        imputation.impute_measures(measures), MEASURES
    )
    return nulls_before.join(
        nulls_after.selectExpr("feature", "null_count AS missing_after"), "feature"
    )


def weather_join_coverage(spark: SparkSession, data: Data) -> DataFrame:
    """Report weather join coverage per origin: matched flights, unmatched flights by cause, and report age."""
    joined = Preparation(spark, data).combined(
        "origin", "weather_station", "two_hour", "obs_id", "local_minute"
    )
    return data_quality.summarize_join_coverage(combine.with_report_age(joined))


def weather_field_quality(spark: SparkSession, data: Data) -> DataFrame:
    """Count reports by parse status for each station and weather field."""
    return data_quality.summarize_field_quality(open_sources(spark, data)["weather"])

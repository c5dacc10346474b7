"""Jobs that derive additional features and encode, scale and screen the model table's features.

All transformations are fitted without the held-out year and then applied to all years.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession

from offblock.features import categories, drift, schedule, screening
from offblock.features.scaling import PrincipalComponents, Scaling
from offblock.plans.preparation import Preparation
from offblock.prepare import flights
from offblock.prepare.model_table import (
    ALL_FEATURES,
    HELD_OUT_YEAR,
    LABEL,
    SELECTED_FEATURES,
    Features,
    build_labelled_examples,
    exclude_year,
)
from offblock.sources.local import from_rows
from offblock.sources.raw import Data, open_sources

# Numeric features, in the column order of the scaled table.
SCALED_FEATURES = Features(
    numbers=(
        "cloud_base_height",
        "altimeter_set",
        "precipitation",
        "snow",
        "slp_pressure",
        "tmp_temp",
        "dew_temp",
        "distance",
        "cloud_coverage",
        "vis_distance",
        "wnd_speed",
    )
)


def departure_demand_by_hour(spark: SparkSession, data: Data) -> DataFrame:
    """For each scheduled flight, count the departures scheduled at its origin in the same clock hour."""
    scheduled_df = flights.parse_flight_dates(open_sources(spark, data)["flights"])
    demand_df = schedule.with_departure_demand(scheduled_df, scheduled_df)
    return demand_df.select("flight_id", "origin", "hour_start", "departures")


def carrier_delay_history(spark: SparkSession, data: Data) -> DataFrame:
    """For each operated flight, compute its carrier's mean departure delay in minutes over all prior days."""
    history_df = schedule.with_carrier_history(
        flights.build_legs(open_sources(spark, data)["flights"])
    )
    return history_df.select(
        "flight_id", "op_unique_carrier", "earlier_flights", "mean_delay_minutes"
    )


def previous_leg_known_at_cutoff(spark: SparkSession, data: Data) -> DataFrame:
    """Flag whether each flight's previous leg had landed two hours before departure; mask its outcome if not."""
    legs = schedule.with_known_previous_leg(
        flights.build_legs(open_sources(spark, data)["flights"])
    )
    return legs.select(
        "flight_id",
        "previous_flight_id",
        "previous_arrival",
        "is_known",
        "known_arr_del15",
    )


def origin_backlog_at_cutoff(spark: SparkSession, data: Data) -> DataFrame:
    """Compute recent departures, their delays and overdue flights at each flight's origin as of the cutoff."""
    backlog_df = schedule.with_origin_backlog(
        flights.build_legs(open_sources(spark, data)["flights"])
    )
    metric_cols = (
        "recent_departures",
        "recent_late",
        "mean_delay_minutes",
        "overdue_flights",
    )
    return backlog_df.select("flight_id", "origin", "two_hour", *metric_cols)


def category_index(
    spark: SparkSession, data: Data, *, test_year: int = HELD_OUT_YEAR
) -> DataFrame:
    """Index the values of each categorical feature and the label by their frequency in the training years."""
    examples = build_labelled_examples(
        Preparation(spark, data).flights_clean, Features(ALL_FEATURES.categories)
    )
    return categories.build_category_index(
        exclude_year(examples, test_year), ALL_FEATURES.categories, LABEL
    )


def feature_vectors(
    spark: SparkSession, data: Data, *, test_year: int = HELD_OUT_YEAR
) -> DataFrame:
    """Encode each labelled flight as a model-agnostic array of the twelve selected features.

    The eight category indices come first, assigned by frequency in the training years, with an extra index for null
    and unseen values. The four numeric features follow unscaled.
    """
    examples = Preparation(spark, data).model_table(SELECTED_FEATURES)
    index_df = categories.build_category_index(
        exclude_year(examples, test_year), SELECTED_FEATURES.categories
    )
    encoded_df = categories.with_feature_vector(examples, SELECTED_FEATURES, index_df)
    return encoded_df.selectExpr("flight_id", "features", f"{LABEL} AS label")


def _load_standardized_examples(
    spark: SparkSession, data: Data, test_year: int
) -> DataFrame:
    examples = Preparation(spark, data).model_table(SCALED_FEATURES)
    return Scaling.fit(
        exclude_year(examples, test_year), SCALED_FEATURES.numbers
    ).apply(examples)


def standardized_features(
    spark: SparkSession, data: Data, *, test_year: int = HELD_OUT_YEAR
) -> DataFrame:
    """Scale the eleven numeric features to mean 0 and standard deviation 1 in the training years."""
    return _load_standardized_examples(spark, data, test_year).select(
        "flight_id", *SCALED_FEATURES.numbers
    )


def pca_explained_variance(
    spark: SparkSession, data: Data, *, test_year: int = HELD_OUT_YEAR
) -> DataFrame:
    """Compute the explained variance ratio of each principal component of the standardized numeric features."""
    train_df = exclude_year(
        _load_standardized_examples(spark, data, test_year), test_year
    )
    variance_ratios = PrincipalComponents.fit(
        train_df, SCALED_FEATURES.numbers
    ).explained_variance()
    rows = zip(
        itertools.count(1), variance_ratios, itertools.accumulate(variance_ratios)
    )
    return from_rows(
        spark,
        rows,
        "component int, explained_variance double, cumulative_variance double",
    )


def pca_projection(
    spark: SparkSession, data: Data, *, test_year: int = HELD_OUT_YEAR
) -> DataFrame:
    """Project each flight's standardized numeric features onto the eleven principal components."""
    scaled_df = _load_standardized_examples(spark, data, test_year)
    pca = PrincipalComponents.fit(
        exclude_year(scaled_df, test_year), SCALED_FEATURES.numbers
    )
    return pca.project(scaled_df.select("flight_id", *SCALED_FEATURES.numbers))


def feature_split_gains(
    spark: SparkSession, data: Data, *, test_year: int = HELD_OUT_YEAR
) -> DataFrame:
    """Score each feature by the decrease in the label's Gini impurity from its best single split."""
    return screening.compute_best_gains(
        exclude_year(Preparation(spark, data).model_table(), test_year), ALL_FEATURES
    )


def feature_drift(
    spark: SparkSession, data: Data, *, test_year: int = HELD_OUT_YEAR
) -> DataFrame:
    """Measure each feature's drift in the held-out year to detect when a model needs retraining."""
    return drift.compute_population_stability(
        Preparation(spark, data).model_table(), ALL_FEATURES, f"year = '{test_year}'"
    )

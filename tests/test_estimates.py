"""Test results with no exact SQL reference: sketches against their error bounds and PCA against NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from offblock.features import jobs as features
from offblock.reports import data_quality
from offblock.reports import jobs as reports
from tests.support import assert_same_rows, run_reference_query


def assert_rank_within(
    values, estimate, quantile: float, relative_error: float
) -> None:
    assert estimate in set(values)
    assert (values < estimate).sum() <= (quantile + relative_error) * len(values) + 1
    assert (values > estimate).sum() <= (1 - quantile + relative_error) * len(
        values
    ) + 1


@pytest.fixture(params=["medium", "messy"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_weather_medians_are_within_error_bounds(spark, data):
    flights_pdf = run_reference_query("flights_with_weather", data).df()
    estimates = reports.approx_weather_medians(spark, data).collect()
    assert len(estimates) == 6
    for feature, count, median in estimates:
        values = flights_pdf[feature].dropna()
        assert count == len(values)
        if count:
            assert_rank_within(values, median, 0.5, 0.1)
        else:
            assert median is None


def test_approx_delay_percentiles_are_within_error_bounds(spark, data):
    delays = (
        run_reference_query("flights_clean", data)
        .df()
        .dropna(subset="dep_delay_new")
        .groupby("origin")
        .dep_delay_new
    )
    estimates = reports.approx_delay_percentiles(spark, data).collect()
    assert {row.origin: row.flights for row in estimates} == delays.size().to_dict()
    for row in estimates:
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert_rank_within(delays.get_group(row.origin), estimate, quantile, 0.001)


def test_approx_category_counts_are_within_error_bounds(spark, data):
    flights_pdf = (
        run_reference_query("flights_clean", data)
        .df()
        .assign(route=lambda pdf: pdf.origin + "|" + pdf.dest)
    )
    estimates = reports.approx_category_counts(spark, data).collect()
    assert len(estimates) == 6 * (flights_pdf.year.nunique() + 1)
    for feature, year, estimate in estimates:
        exact = (
            flights_pdf if year is None else flights_pdf[flights_pdf.year == str(year)]
        )[feature].nunique()
        assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_high_cardinality_estimates_are_unaffected_by_duplicates(spark):
    columns = [
        "op_unique_carrier",
        "op_carrier",
        "op_carrier_fl_num",
        "origin",
        "dest",
        "tail_num",
    ]
    flights_df = spark.range(30_000, numPartitions=1).selectExpr(
        "2018 AS year", *[f"id AS {name}" for name in columns]
    )
    baseline = data_quality.estimate_cardinalities(flights_df).collect()
    assert all(abs(row.approx_distinct - 30_000) <= 1_500 for row in baseline)
    assert_same_rows(
        data_quality.estimate_cardinalities(
            flights_df.union(flights_df).repartition(5)
        ),
        baseline,
    )


def test_pca_matches_numpy_svd(spark, data):
    scaled_pdf = (
        run_reference_query("standardized_features", data)
        .df()
        .set_index("flight_id")
        .sort_index()
    )
    train_matrix = scaled_pdf.loc[
        run_reference_query("model_table", data).filter("year <> '2019'").df().flight_id
    ].to_numpy()
    _, singular_values, components = np.linalg.svd(train_matrix, full_matrices=False)
    variance_ratios = singular_values**2 / (singular_values**2).sum()
    components *= np.sign(components[np.arange(11), abs(components).argmax(axis=1)])[
        :, np.newaxis
    ]

    explained = np.array(sorted(features.pca_explained_variance(spark, data).collect()))
    np.testing.assert_allclose(
        explained,
        np.column_stack([np.arange(1, 12), variance_ratios, variance_ratios.cumsum()]),
        atol=1e-9,
    )
    projected = np.array(
        [row[1:] for row in sorted(features.pca_projection(spark, data).collect())]
    )
    has_variance = variance_ratios > 1e-9
    np.testing.assert_allclose(
        projected[:, has_variance],
        (scaled_pdf.to_numpy() @ components.T)[:, has_variance],
        atol=1e-7,
    )
    np.testing.assert_allclose(
        np.linalg.norm(projected, axis=1), np.linalg.norm(scaled_pdf, axis=1), atol=1e-7
    )


def test_pca_returns_no_components_for_empty_input(spark, empty):
    assert features.pca_explained_variance(spark, empty).isEmpty()


@pytest.mark.parametrize(
    "name",
    [
        "flights_per_year",
        "class_balance",
        "late_rate_by_carrier",
        "late_rate_by_time_block",
    ],
)
def test_report_sort_order_matches_reference(spark, messy, name):
    actual = getattr(reports, name)(spark, messy).collect()
    assert [row[0] for row in actual] == [
        row[0] for row in run_reference_query(name, messy).fetchall()
    ]

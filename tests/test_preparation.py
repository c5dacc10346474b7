"""Tests for weather join semantics on handwritten rows, train/validation/test splits and failure recovery."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from offblock.checks import CheckFailed
from offblock.prepare import combine, imputation, jobs, model_table, weather
from offblock.sources.local import from_rows
from offblock.sources.store import TableStore
from tests import made_up
from tests.made_up import make_flight, make_weather_report
from tests.support import assert_matches_reference, assert_same_rows, list_table_files


def test_joins_weather_as_of_two_hours_before_departure(spark, tmp_path):
    # DST ended in New York at 06:00 UTC, so 05:30 and 06:30 UTC both map to 01:30 local time.
    reports = [
        make_weather_report(1, "2019-11-03 04:30"),
        make_weather_report(9, "2019-11-03 05:30"),
        make_weather_report(2, "2019-11-03 06:30"),
        make_weather_report(3, "2019-11-03 08:00:40"),
        make_weather_report(4, "2019-11-03 08:00:40", tmp="+9999,9"),
        make_weather_report(5, "2019-11-03 12:00"),
    ]
    flights = [
        make_flight(dep_time, "2019-11-03", crs_dep_time=dep_time)
        for dep_time in (229, 230, 329, 330, 500, 859, 900)
    ]
    data_dir = made_up.write_source_files(
        tmp_path,
        flights=flights,
        weather=reports * 2,
        airports=made_up.AIRPORTS,
        zone_polygons=made_up.ZONES,
    )
    expected = [
        (229, None, None),
        (230, 1, 100),
        (329, 1, 100),
        (330, 2, 100),
        (500, 4, None),
        (859, 4, None),
    ]

    jobs.flights_with_weather(spark, data_dir)
    assert_same_rows(
        spark.sql("SELECT flight_id, obs_id, tmp_temp FROM flights_with_weather"),
        [*expected, (900, None, None)],
    )
    assert_same_rows(
        jobs.flights_weather_asof(spark, data_dir).select(
            "flight_id", "obs_id", "tmp_temp"
        ),
        [*expected, (900, 5, 100)],
    )


def test_failed_run_resumes_and_completed_run_is_recomputed(
    spark, messy, tmp_path, monkeypatch
):
    def list_first_stage_files() -> set[str]:
        return list_table_files(spark, tmp_path)["weather_us_reports"]

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(weather, "clean_reports", lambda reports: 1 / 0)
        jobs.weather_clean(spark, messy, str(tmp_path))
    failed_run_files = list_first_stage_files()

    assert_matches_reference(
        jobs.weather_clean(spark, messy, str(tmp_path)), "weather_clean", messy
    )
    assert list_first_stage_files() == failed_run_files
    jobs.weather_clean(spark, messy, str(tmp_path))
    assert list_first_stage_files() != failed_run_files


def test_stages_are_not_reused_when_input_changes(
    spark, messy, empty, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(weather, "clean_reports", lambda reports: 1 / 0)
        jobs.weather_clean(spark, messy, str(tmp_path))
    assert jobs.weather_clean(spark, empty, str(tmp_path)).isEmpty()


def test_union_of_valid_and_quarantined_records_equals_input(spark, messy, tmp_path):
    jobs.flights_validation(spark, messy, str(tmp_path))
    store = TableStore(spark, str(tmp_path))
    valid_df, quarantined_df = (
        store.read("flights_checked", [outcome]) for outcome in ("sound", "quarantine")
    )
    assert (
        valid_df.filter("size(broken_rules) > 0").isEmpty()
        and quarantined_df.filter("size(broken_rules) = 0").isEmpty()
    )
    combined_df = valid_df.union(quarantined_df).drop("broken_rules", "outcome")
    assert_same_rows(
        combined_df, spark.read.parquet(f"{messy}/flights.parquet").collect()
    )


def test_model_table_is_split_into_train_validation_and_test(spark, medium, tmp_path):
    split_rows = jobs.model_splits(spark, medium, str(tmp_path)).collect()
    store = TableStore(spark, str(tmp_path))

    assert_matches_reference(
        store.read("model_splits").drop("split_name"), "model_table", medium
    )
    assert sorted(store.partitions("model_splits")) == ["test", "train", "validation"]
    assert all((row.split_name == "test") == (row.year == "2019") for row in split_rows)
    train_flags_by_group = defaultdict(list)
    for row in split_rows:
        for group in (
            ("all", row.year, row.dep_del15) if row.split_name != "test" else ()
        ):
            train_flags_by_group[group].append(row.split_name == "train")
    assert all(
        abs(sum(flags) - 0.8 * len(flags)) <= 2 * math.sqrt(len(flags)) + 1
        for flags in train_flags_by_group.values()
    )
    with pytest.raises(FileExistsError):
        jobs.model_splits(spark, medium, str(tmp_path), replace=False)


def test_split_assignment_is_independent_of_row_order(spark):
    examples_df = spark.range(500).selectExpr("id AS flight_id", "'2018' AS year")
    shuffled_df = examples_df.repartition(7).sortWithinPartitions(
        "flight_id", ascending=False
    )
    assert_same_rows(
        model_table.with_split(shuffled_df),
        model_table.with_split(examples_df).collect(),
    )


def test_checks_detect_duplicates_split_leakage_and_unimputed_nulls(spark):
    def make_flights_df(*flight_ids):
        return from_rows(
            spark, [(flight_id,) for flight_id in flight_ids], "flight_id bigint"
        )

    leaked_df = from_rows(spark, [("train", "2019")], "split_name string, year string")
    with pytest.raises(CheckFailed, match="checksum"):
        combine.check_one_row_per_flight(
            make_flights_df(1, 1, 3), make_flights_df(1, 2, 3)
        )
    with pytest.raises(CheckFailed, match="wrong set"):
        model_table.check_splits(leaked_df, leaked_df, 2019)
    with pytest.raises(CheckFailed, match="snow"):
        imputation.check_imputed(from_rows(spark, [(1,), (None,)], "snow int"))

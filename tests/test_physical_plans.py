"""Tests for physical plan properties that cannot be verified from results on small datasets."""

from __future__ import annotations

import itertools
import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from offblock.operators.asof import AsOfJoin
from offblock.operators.keyed import join_lookup
from offblock.operators.sizes import MIN_CHUNK_ROWS_SETTING, SMALL_BYTES_SETTING
from offblock.plans import publication
from offblock.plans.preparation import Preparation
from offblock.prepare import airports, weather
from offblock.prepare.jobs import flights_with_weather
from offblock.reports import jobs as reports
from offblock.sources.store import TableStore
from tests.support import assert_matches_reference, settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture(autouse=True)
def plans_for_large_inputs(spark):
    with settings(spark, {SMALL_BYTES_SETTING: 0}):
        yield


def get_physical_plan(df) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": 10_000}):
        return df._jdf.queryExecution().executedPlan().toString()


def get_scanned_columns(plan: str) -> set[str]:
    return {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


def test_report_uses_column_pruning_and_predicate_pushdown(spark, small):
    plan = get_physical_plan(reports.late_rate_by_carrier(spark, small))
    assert get_scanned_columns(plan) == {
        "op_unique_carrier",
        "cancelled",
        "diverted",
        "dep_del15",
        "arr_del15",
    }
    assert re.search(r"PushedFilters: \[.*Not\(EqualTo\(cancelled,1\)\)", plan)


def test_weather_join_shuffles_once_and_prunes_columns(spark, small):
    plan = get_physical_plan(Preparation(spark, small).combined("origin", "tmp_temp"))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "tmp" in get_scanned_columns(plan)
    assert get_scanned_columns(plan).isdisjoint(
        {"wnd", "rem", "tail_num", "origin_city_name"}
    )


def test_joins_avoid_cartesian_products_python_udfs_and_single_partitions(spark, small):
    preparation = Preparation(spark, small)
    nearest_stations_df = airports.find_nearest_stations(
        preparation.airports_clean, preparation.station_positions
    )
    for df in (nearest_stations_df, preparation.flights_with_weather()):
        assert not re.search(
            "Cartesian|NestedLoop|Python|SinglePartition", get_physical_plan(df)
        )


def test_joins_match_reference_with_broadcast_disabled(spark, messy):
    with settings(spark, NO_BROADCAST_CONF):
        assert "Broadcast" not in get_physical_plan(
            Preparation(spark, messy).flights_with_weather()
        )
        assert_matches_reference(
            flights_with_weather(spark, messy), "flights_with_weather", messy
        )


def test_hot_key_is_split_when_lookup_is_aggregated_by_join_key(spark):
    facts_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "IF(id % 10 < 9, 0, id) AS k", "id"
    )
    no_coalesce_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        MIN_CHUNK_ROWS_SETTING: 5_000,
    }
    with settings(
        spark,
        NO_BROADCAST_CONF
        | no_coalesce_conf
        | {"spark.sql.adaptive.skewJoin.enabled": False},
    ):
        joined_df = join_lookup(
            facts_df, facts_df.groupBy("k").agg(F.count("*").alias("n")), ["k"]
        )
        rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert Counter(row.n for row in rows) == {54_000: 54_000, 1: 6_000}
    assert max(Counter(row.task for row in rows).values()) < 25_000


def test_raw_weather_is_scanned_twice(spark, small, monkeypatch):
    plans, write_parquet = [], DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: (
            plans.append(get_physical_plan(writer._df)),
            write_parquet(writer, path),
        ),
    )
    flights_with_weather(spark, small)
    assert (
        sum(len(re.findall(r"FileScan.*/weather\.parquet", plan)) for plan in plans)
        == 2
    )


def get_input_subplan(plan: str, operator: str) -> str:
    """Return the plan subtree below the first operator with the given name."""
    operator_line, *remaining_lines = itertools.dropwhile(
        lambda line: operator not in line, plan.splitlines()
    )
    return "\n".join(
        itertools.takewhile(
            lambda line: line.find("- ") > operator_line.find("- "), remaining_lines
        )
    )


def get_asof_join_plan(spark, left_time_expr: str, right_time_expr: str) -> str:
    left_df = spark.range(5_000).selectExpr("'a' AS k", f"{left_time_expr} AS asked")
    right_df = spark.range(5_000).selectExpr(
        "'a' AS k", f"{right_time_expr} AS taken", "id AS number"
    )
    asof_join = AsOfJoin("k", "asked", "taken", ["number"], ticks_per_piece=100)
    return get_physical_plan(
        asof_join.join(left_df, right_df, {"number": F.col("number")})
    )


def test_null_timestamps_are_filtered_before_shuffle_and_cause_no_skew(spark):
    plan = get_asof_join_plan(spark, "IF(id < 500, id, NULL)", "IF(id < 700, id, NULL)")
    assert "Aggregate" not in plan
    assert all(
        re.search(rf"Filter .*id#\d+L < {limit}.*\n.*Range", plan)
        for limit in (500, 700)
    )


def test_asof_join_aggregates_only_skewed_time_buckets(spark):
    for plan in (
        get_asof_join_plan(spark, "id", "least(id, 500)"),
        get_asof_join_plan(spark, "least(id, 500)", "id"),
    ):
        assert "LeftAnti" in plan and "LeftSemi" in get_input_subplan(plan, "Aggregate")
        assert "LeftAnti" not in get_input_subplan(plan, "Aggregate")


def test_weather_join_prunes_coded_columns_and_publishing_adds_no_shuffle(
    spark, small, tmp_path, monkeypatch
):
    preparation = Preparation(spark, small)
    assert get_scanned_columns(
        get_physical_plan(preparation.flights_with_weather())
    ).isdisjoint(weather.CODED_COLUMNS)
    tables = publication.build_datasets(preparation, 2019)
    plans = []
    write_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: (
            plans.append(get_physical_plan(writer._df)),
            write_parquet(writer, path),
        ),
    )
    publication.publish_atomically(TableStore(spark, str(tmp_path)), tables, "first")
    assert ["Exchange" in plan for plan in plans] == [False] * 4

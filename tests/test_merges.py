"""Tests for incremental and streaming jobs: late-arriving data, duplicates, failure recovery and partial rewrites."""

from __future__ import annotations

import random
import re
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from offblock.catalog import JOBS
from offblock.checks import CheckFailed
from offblock.incremental import flights_weather, records
from offblock.incremental import jobs as incremental
from offblock.incremental.cells import PERIOD_DAYS_SETTING, list_stored_partitions
from offblock.sources.footers import SchemaMismatch
from offblock.sources.raw import RawSources
from offblock.sources.store import TableStore
from offblock.streaming import jobs as streaming
from offblock.streaming import merges, runner
from tests import made_up
from tests.made_up import make_flight, make_weather_report
from tests.support import (
    split_into_landing_files,
    assert_matches_reference,
    assert_same_rows,
    list_table_files,
    settings,
)

LOCATION_SOURCES = {"airports": made_up.AIRPORTS, "zone_polygons": made_up.ZONES}

# Each load updates stored flights on dates that do not appear in the load itself.
LOADS = [
    (
        [
            make_flight(1, "2018-01-05", arr_del15=1.0),
            make_flight(2, "2018-06-10"),
            make_flight(3, "2018-06-20"),
            make_flight(4, "2018-06-15", crs_dep_time=300),
        ],
        [
            make_weather_report(1, "2018-01-01 12:00"),
            make_weather_report(2, "2018-06-01 12:00"),
            make_weather_report(3, "2018-06-18 12:00"),
        ],
    ),
    # One late-arriving flight, two late-arriving reports, and a newer report that lets the previous latest one match.
    (
        [make_flight(5, "2018-06-05", arr_del15=0.0)],
        [
            make_weather_report(4, "2018-06-07 12:00"),
            make_weather_report(5, "2018-06-15 03:00"),
            make_weather_report(6, "2018-06-25 12:00"),
        ],
    ),
    # A report from S2, which is not the nearest station, plus a duplicate flight and a duplicate report.
    (
        [make_flight(5, "2018-06-05", arr_del15=0.0)],
        [
            make_weather_report(7, "2018-01-02 12:00", station="S2", latitude=45.0),
            make_weather_report(6, "2018-06-25 12:00"),
        ],
    ),
    # S2 moves next to the airport, so its earlier report now matches.
    ([], [make_weather_report(8, "2019-01-01 12:00", station="S2", latitude=40.0)]),
]


@pytest.fixture(autouse=True)
def daily_periods(spark):
    with settings(spark, {PERIOD_DAYS_SETTING: 1}):
        yield


def write_deduplicated_loads(directory, loads) -> str:
    """Write the loads as one set of source files, deduplicating flights by flight_id."""
    flights = {record["flight_id"]: record for load, _ in loads for record in load}
    return made_up.write_source_files(
        directory,
        flights=list(flights.values()),
        weather=[r for _, load in loads for r in load],
        **LOCATION_SOURCES,
    )


def fail_on_call(call_number: int, func):
    """Wrap a function to simulate a crash by raising after the given call (1-based) completes."""
    calls = []

    def wrapper(*args, **kwargs):
        calls.append(func(*args, **kwargs))
        if len(calls) == call_number:
            raise ZeroDivisionError

    return wrapper


def test_incremental_result_matches_full_refresh_after_each_load(spark, tmp_path):
    output_dir = str(tmp_path / "store")
    january_dirs = []
    for i, load in enumerate(LOADS):
        load_dir = write_deduplicated_loads(tmp_path / f"load{i}", [load])
        cumulative_dir = write_deduplicated_loads(tmp_path / f"all{i}", LOADS[: i + 1])
        result_df = incremental.flights_weather_incremental(
            spark, load_dir, output_dir, loads=1
        )
        assert_matches_reference(
            result_df, "flights_weather_incremental", cumulative_dir
        )
        store = TableStore(spark, output_dir)
        january_dirs.append(
            store.folders(
                flights_weather.TABLE,
                [min(list_stored_partitions(store, flights_weather.TABLE))],
            )
        )
    assert january_dirs[0] == january_dirs[1] == january_dirs[2] != january_dirs[3]


def test_sparse_out_of_order_loads_match_full_refresh(spark, tmp_path):
    rng = random.Random(11)

    def random_timestamp() -> datetime:
        return datetime(2018, 1, 1) + timedelta(
            days=rng.choice([0, 100, 300]) + rng.randrange(4), hours=rng.randrange(24)
        )

    def random_flight(flight_id: int):
        departure = random_timestamp()
        tail_num = rng.choice([None, "Q100"])
        origin = rng.choice(["AAA", "BBB"])
        delayed = float(rng.random() < 0.5)
        return make_flight(
            flight_id,
            f"{departure:%F}",
            crs_dep_time=departure.hour * 100,
            tail_num=tail_num,
            origin=origin,
            arr_del15=delayed,
        )

    def random_report(obs_id: int):
        return make_weather_report(
            obs_id,
            random_timestamp(),
            **rng.choice([{}, {"station": "S2", "longitude": -90.0}]),
        )

    loads = [([random_flight(i) for i in range(40)], [random_report(0)])]
    loads += [
        ([random_flight(100 + i)], [random_report(100 + i), random_report(200 + i)])
        for i in range(4)
    ]
    for i, load in enumerate(loads):
        load_dir = write_deduplicated_loads(tmp_path / f"load{i}", [load])
        cumulative_dir = write_deduplicated_loads(tmp_path / f"all{i}", loads[: i + 1])
        result_df = incremental.flights_weather_incremental(
            spark, load_dir, str(tmp_path / "store"), loads=1
        )
        assert_matches_reference(
            result_df, "flights_weather_incremental", cumulative_dir
        )


def test_upsert_handles_overlapping_and_out_of_order_batches(spark, messy, tmp_path):
    newest_first = sorted(
        made_up.generate_messy_sources()["flights"],
        key=lambda record: -record["flight_id"],
    )
    for i, batch in enumerate(
        [newest_first[:100], newest_first[50:] * 2, newest_first[:100]]
    ):
        data_dir = made_up.write_source_files(tmp_path / str(i), flights=batch)
        result_df = incremental.flights_upsert(
            spark, data_dir, str(tmp_path / "store"), loads=1
        )
    assert_matches_reference(result_df, "flights_upsert", messy)


def test_failed_merge_leaves_table_readable_and_resumes(
    spark, messy, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(records, "merge_flights", fail_on_call(2, records.merge_flights))
        incremental.flights_upsert(spark, messy, str(tmp_path))
    store_after_failure = TableStore(spark, str(tmp_path))
    assert len(store_after_failure.notes[f"loads:{records.CURRENT_FLIGHTS}"]) == 1
    assert (
        200
        < sum(
            row.versions
            for row in store_after_failure.read(records.CURRENT_FLIGHTS).collect()
        )
        < 230
    )

    assert_matches_reference(
        incremental.flights_upsert(spark, messy, str(tmp_path)), "flights_upsert", messy
    )
    assert (
        len(TableStore(spark, str(tmp_path)).notes[f"loads:{records.CURRENT_FLIGHTS}"])
        == 3
    )


def test_airports_upsert_is_idempotent(spark, messy, tmp_path):
    merged_df = incremental.airports_upsert(spark, messy, str(tmp_path))
    (merged_dir,) = TableStore(spark, str(tmp_path)).folders("airports_merged")
    rerun_df = incremental.airports_upsert(
        spark, RawSources(spark, messy, {"airports": merged_dir})
    )
    assert {row.merge_action for row in merged_df.collect()} == {
        "inserted",
        "updated",
        "unchanged",
    }
    assert_same_rows(
        rerun_df, [(*row[:-1], "unchanged") for row in merged_df.collect()]
    )


@pytest.mark.parametrize(
    "name",
    [name for name in JOBS if name.startswith("stream_") and "alerts" not in name],
)
def test_restarted_stream_ingests_new_files(spark, tmp_path, name):
    # The final load introduces a new origin and its station after the stream has restarted.
    new_origin_load = [make_flight(6, origin="BBB")], [
        *LOADS[3][1],
        make_weather_report(9, "2018-06-01 14:00", station="S3", longitude=-90.0),
    ]
    landing_dirs = {source: tmp_path / source for source in ("flights", "weather")}
    loads = [*LOADS[:3], new_origin_load]
    for i, load in enumerate(loads):
        for (source, directory), batch in zip(landing_dirs.items(), load):
            made_up.write_file(directory / f"{i}.parquet", source, batch)
        cumulative_dir = write_deduplicated_loads(tmp_path / f"all{i}", loads[: i + 1])
        sources = RawSources(
            spark,
            cumulative_dir,
            {source: str(directory) for source, directory in landing_dirs.items()},
        )
        assert_matches_reference(
            JOBS[name](spark, sources, str(tmp_path / "store")), name, cumulative_dir
        )


def test_single_file_source_is_read_once_and_rejected_if_rewritten(spark, tmp_path):
    data_dir = write_deduplicated_loads(tmp_path / "the data", LOADS[:1])
    output_dir = str(tmp_path / "store")
    for _ in range(2):
        assert_matches_reference(
            streaming.stream_origin_late_rates(spark, data_dir, output_dir),
            "stream_origin_late_rates",
            data_dir,
        )
    with pytest.raises(CheckFailed, match="flights.parquet was rewritten"):
        streaming.stream_origin_late_rates(
            spark, write_deduplicated_loads(tmp_path / "the data", LOADS), output_dir
        )


def test_stream_rejects_schema_mismatch_and_missing_prepared_stations(
    spark, messy, tmp_path
):
    sources = split_into_landing_files(spark, messy, tmp_path)
    made_up.write_file(tmp_path / "flights" / "3.parquet", "airports", made_up.AIRPORTS)
    with pytest.raises(SchemaMismatch, match="3.parquet"):
        streaming.stream_previous_leg(spark, sources)
    with pytest.raises(ValueError, match="prepared stations"):
        streaming.stream_flights_with_weather(spark, messy, interval="1 second")


@pytest.mark.parametrize(
    ("name", "late_source"),
    [
        ("flights_upsert", "flights"),
        ("flights_weather_incremental", "flights"),
        ("flights_weather_incremental", "weather"),
        ("stream_origin_late_rates", "flights"),
        ("stream_previous_leg", "flights"),
        ("stream_flights_with_weather", "weather"),
    ],
)
def test_late_arriving_record_rewrites_only_its_key_bucket(
    spark, tmp_path, name, late_source
):
    airport_coords = {
        "AAA": (40.0, -75.0),
        "BBB": (40.0, -90.0),
        "CCC": (35.0, -100.0),
        "JJJ": (33.0, -80.0),
    }
    flights = [
        make_flight(i, origin=code, tail_num=code)
        for i, code in enumerate(airport_coords)
    ]
    stations = [
        {"station": code, "latitude": lat, "longitude": lon}
        for code, (lat, lon) in airport_coords.items()
    ]
    reports = [
        make_weather_report(i, f"2018-06-01 {12 + i}:00", **stations[i % 4])
        for i in range(12)
    ]
    late_load = {
        "flights": (
            [
                make_flight(
                    9, origin="AAA", tail_num="AAA", crs_dep_time=1100, arr_del15=1.0
                )
            ],
            [],
        ),
        "weather": ([], [make_weather_report(99, "2018-06-01 13:30", **stations[0])]),
    }[late_source]

    file_snapshots = []
    landing_dirs = {source: tmp_path / source for source in ("flights", "weather")}
    for i, load in enumerate([(flights, reports), late_load]):
        load_dir = write_deduplicated_loads(tmp_path / f"load{i}", [load])
        for (source, directory), batch in zip(landing_dirs.items(), load):
            made_up.write_file(directory / f"{i}.parquet", source, batch)
        stream_sources = RawSources(
            spark,
            load_dir,
            {source: str(directory) for source, directory in landing_dirs.items()},
        )
        sources, options = (
            (stream_sources, {})
            if name.startswith("stream_")
            else (load_dir, {"loads": 1})
        )
        result_df = JOBS[name](spark, sources, f"{tmp_path}/out", **options)
        file_snapshots.append(list_table_files(spark, tmp_path / "out"))
    assert_matches_reference(
        result_df,
        name,
        write_deduplicated_loads(tmp_path / "all", [(flights, reports), late_load]),
    )

    def extract_buckets(paths: set[str]) -> set[str]:
        return set(re.findall(r"_partition=\w+_(\d+)/", " ".join(paths)))

    assert max(len(extract_buckets(paths)) for paths in file_snapshots[0].values()) > 1
    assert (
        max(
            len(extract_buckets(file_snapshots[0][table] ^ file_snapshots[1][table]))
            for table in file_snapshots[0]
        )
        == 1
    )


@pytest.mark.parametrize(
    ("owner", "step"),
    [(merges, "merge_hourly_counts"), (runner.log, "info")],
    ids=["before the commit", "after the commit"],
)
def test_batches_are_applied_exactly_once_after_failure(
    spark, messy, tmp_path, monkeypatch, owner, step
):
    sources = split_into_landing_files(spark, messy, tmp_path / "landing")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(owner, step, fail_on_call(2, getattr(owner, step)))
        streaming.stream_origin_late_rates(spark, sources, str(tmp_path))
    assert_matches_reference(
        streaming.stream_origin_late_rates(spark, sources, str(tmp_path)),
        "stream_origin_late_rates",
        messy,
    )
    assert TableStore(spark, str(tmp_path)).notes[f"batch:{merges.ORIGIN_HOURS}"] >= 2


def test_stream_starts_on_empty_directory_and_ingests_new_files(spark, messy, tmp_path):
    landing_dir = tmp_path / "weather.parquet"
    output_dir = str(tmp_path / "store")
    landing_dir.mkdir()
    assert streaming.stream_station_latest(spark, str(tmp_path), output_dir).isEmpty()

    with ThreadPoolExecutor() as pool:
        stream_future = pool.submit(
            streaming.stream_station_latest,
            spark,
            str(tmp_path),
            output_dir,
            interval="1 second",
        )
        (landing_dir / "reports.parquet").hardlink_to(f"{messy}/weather.parquet")
        deadline = time.monotonic() + 120
        while (
            f"batch:{merges.STATION_LATEST}" not in TableStore(spark, output_dir).notes
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        for query in spark.streams.active:
            query.stop()
    assert_matches_reference(stream_future.result(), "stream_station_latest", messy)

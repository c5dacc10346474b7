"""Test reports and features on five synthetic flights against hand-computed results."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from offblock.catalog import JOBS
from tests import made_up
from tests.made_up import make_flight, make_weather_report
from tests.support import assert_same_rows


def make_delay_fields(minutes: float) -> dict[str, float]:
    return {
        "dep_delay_new": minutes,
        "dep_del15": 1.0,
        "arr_delay_new": minutes,
        "arr_del15": 1.0,
    }


# One aircraft flies three legs on Friday and one on Saturday. Flight 5 has a different carrier and an unknown origin.
FLIGHTS = [
    make_flight(
        1,
        crs_dep_time=800,
        crs_arr_time=950,
        dep_time_blk="0800-0859",
        arr_time_blk="0900-0959",
        **make_delay_fields(130),
    ),
    make_flight(
        2,
        crs_dep_time=1159,
        crs_arr_time=1300,
        arr_time_blk="1200-1259",
        **make_delay_fields(20.9),
    ),
    make_flight(3, crs_dep_time=1520, crs_arr_time=100),
    make_flight(
        4,
        "2018-06-02",
        crs_dep_time=1250,
        dep_delay_new=None,
        dep_del15=1.0,
        arr_del15=None,
    ),
    make_flight(
        5,
        "2018-07-02",
        op_unique_carrier="Q2",
        tail_num=None,
        origin="ZZZ",
        crs_dep_time=2400,
        dep_del15=None,
    ),
    make_flight(6, cancelled=1, **make_delay_fields(500)),
]

# New York is at UTC-4, so the local times are 05:30, 09:00 and 13:20. Report 4 is a correction of report 3.
WEATHER_REPORTS = [
    make_weather_report(1, "2018-06-01 09:30", tmp="-0010,5"),
    make_weather_report(2, "2018-06-01 13:00", aa1="01,0003,9,5"),
    make_weather_report(3, "2018-06-01 17:20"),
    make_weather_report(4, "2018-06-01 17:20"),
]
MIDNIGHT_EPOCH_SECONDS = 1_527_811_200

EXPECTED = {
    "late_rate_by_carrier": [("Q1", 3 / 4, 2 / 3), ("Q2", None, 0.0)],
    "late_rate_by_origin": [("AAA", 3 / 4, 2 / 3), ("ZZZ", None, 0.0)],
    "late_rate_by_month": [(6, 3 / 4, 2 / 3), (7, None, 0.0)],
    "late_rate_by_weekday": [(1, None, 0.0), (5, 2 / 3, 2 / 3), (6, 1.0, None)],
    "late_rate_by_time_block": [("1200-1259", 2 / 3, 1.0)],
    "late_rate_by_scheduled_hour": [(13, 1.0, 1.0)],
    "late_rate_by_previous_leg": [
        ("Q1", None, 1, 1.0, 130.0),
        ("Q1", 1, 2, 0.5, 10.45),
        ("Q1", 0, 1, 1.0, None),
        ("Q2", None, 1, None, 0.0),
    ],
    "late_rate_by_weather": [
        (None, True, None, 1, 1.0, 130.0),
        (True, False, None, 1, 1.0, 20.9),
        (None, None, None, 3, 0.5, 0.0),
    ],
    "delay_chains": [
        (1, 2, "Q100", date(2018, 6, 1), "AAA", 2, 150.9),
        (4, 4, "Q100", date(2018, 6, 2), "AAA", 1, None),
    ],
    "carrier_delay_history": [
        (1, "Q1", 0, None),
        (2, "Q1", 0, None),
        (3, "Q1", 0, None),
        (4, "Q1", 3, 50.3),
        (5, "Q2", 0, None),
    ],
    "previous_leg_known_at_cutoff": [
        (1, None, None, False, None),
        (2, 1, datetime(2018, 6, 1, 12, 0), False, None),
        (3, 2, datetime(2018, 6, 1, 13, 20), True, 1),
        (4, 3, datetime(2018, 6, 2, 1, 0), True, 0),
        (5, None, None, False, None),
    ],
    "origin_backlog_at_cutoff": [
        (1, "AAA", datetime(2018, 6, 1, 6, 0), 0, 0, None, 0),
        (2, "AAA", datetime(2018, 6, 1, 9, 59), 0, 0, None, 1),
        (3, "AAA", datetime(2018, 6, 1, 13, 20), 1, 1, 20.0, 0),
        (4, "AAA", datetime(2018, 6, 2, 10, 50), 0, 0, None, 0),
        (5, "ZZZ", None, None, None, None, None),
    ],
    "weather_validity_intervals": [
        (1, "S1", MIDNIGHT_EPOCH_SECONDS + 19_800, MIDNIGHT_EPOCH_SECONDS + 32_399),
        (2, "S1", MIDNIGHT_EPOCH_SECONDS + 32_400, MIDNIGHT_EPOCH_SECONDS + 47_999),
        (3, "S1", MIDNIGHT_EPOCH_SECONDS + 48_000, MIDNIGHT_EPOCH_SECONDS + 47_999),
        (4, "S1", MIDNIGHT_EPOCH_SECONDS + 48_000, None),
    ],
    "weather_join_coverage": [
        ("AAA", 4, 0, 0, 2, 2, 44.5, 59),
        ("ZZZ", 1, 1, 0, 0, 0, None, None),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    sources = {
        "flights": FLIGHTS,
        "weather": WEATHER_REPORTS * 2,
        "airports": made_up.AIRPORTS,
        "zone_polygons": made_up.ZONES,
    }
    return made_up.write_source_files(tmp_path_factory.mktemp("by-hand"), **sources)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_hand_computed_rows(spark, folder, name):
    assert_same_rows(JOBS[name](spark, folder), EXPECTED[name])


def test_split_gains_match_hand_computed_values(spark, folder):
    # Three of the four labelled flights are late, giving a Gini impurity of 3/8. For Friday's three flights it is 4/9.
    gains_df = JOBS["feature_split_gains"](spark, folder).filter(
        "feature IN ('dest', 'day_of_week', 'crs_dep_time_hour')"
    )
    assert_same_rows(
        gains_df,
        [
            ("dest", 1, 0.0),
            ("day_of_week", 2, 3 / 8 - 1 / 3),
            ("crs_dep_time_hour", 4, 3 / 8),
        ],
    )

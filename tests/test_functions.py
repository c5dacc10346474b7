"""Test column expressions on hand-written inputs. The malformed values are synthetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import pytest

from offblock.functions import clock, csv_fields
from offblock.functions.coded import PARSE_STATUSES
from offblock.prepare.weather import FIELDS
from offblock.sources.local import from_rows
from tests.support import settings

# For each field, map the encoded text to its expected value, or to the parse status if it decodes to null.
DECODING_CASES = {
    "wnd_speed": {
        "130,1,N,0041,5": 41,
        "130,1,N,0041,2": 41,
        "0041": 41,
        "999,9,9,9999,3": "marked_missing",
        "130,1,N,0041,3": "bad_quality",
        "130,1,N,00A1,7": "bad_quality",
        "130,1,N,00A1,5": "not_numeric",
        "130,1,N,,5": "absent",
    },
    "cig_cavoc": {"22000,3,9,N": "N", "99999,9,9,9": "marked_missing", "": "absent"},
    "vis_distance": {
        "016093,5,N,7": 16093,
        "016093,7,N,5": "bad_quality",
        "1234567890,5": "not_numeric",
    },
    "tmp_temp": {
        "+0100,5": 100,
        "-0011,1": -11,
        "9999,5": 9999,
        "+9999,9": "marked_missing",
        " 1,5": "not_numeric",
        None: "absent",
    },
    "dew_temp": {"-0050,5": -50, "1.5,5": "not_numeric", "7": "bad_quality"},
    "slp_pressure": {
        "10208,5": 10208,
        "99999,9": "marked_missing",
        "10208\n,5": "not_numeric",
    },
    "precipitation": {"01,0000,9,5": 0, "01,0003": 1, "01,9999,9,9": "marked_missing"},
    "snow": {
        "0005,3,5,000000,9,9": 5,
        "0005,9,3,000000,9,9": "bad_quality",
        "0005,3": "bad_quality",
    },
    "weather_observation": {"AU,02,HZ ,5": "02", "AU,02,HZ ,7": "bad_quality"},
    "cloud_coverage": {
        "09,5,+00300,7": 9,
        "9,5": "marked_missing",
        "10,5": "marked_missing",
        "02,3,+00300,5": "bad_quality",
    },
    "cloud_base_height": {
        "02,3,+00300,5,99,7": 300,
        "02,5,+00300": 5,
        "02,5,+00300,7,99,9": "bad_quality",
    },
    "ground_surface": {"05,7": "05", "05,3": "bad_quality", "99,9": "marked_missing"},
    "altimeter_set": {"10111,5,99999,7": 10111, "99999,9,99999,9": "marked_missing"},
}


@pytest.fixture(params=[True, False], ids=["ansi", "legacy"])
def evaluate(request, spark):
    """Yield a function that evaluates an expression on column ``x``, with and without ANSI mode."""

    def evaluate_expression(expression, dtype: str, values) -> dict:
        rows = (
            from_rows(spark, [(value,) for value in values], f"x {dtype}")
            .select(expression)
            .collect()
        )
        return {value: row[0] for value, row in zip(values, rows)}

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield evaluate_expression


@pytest.mark.parametrize("field", FIELDS, ids=lambda field: field.name)
def test_weather_field_decodes_to_value_and_parse_status(spark, field):
    cases = DECODING_CASES[field.name]
    encoded_df = from_rows(spark, [(text,) for text in cases], f"{field.source} string")
    actual = [
        (value, PARSE_STATUSES[status])
        for value, status in encoded_df.select(field.value(), field.verdict()).collect()
    ]
    assert actual == [
        (None, outcome) if outcome in PARSE_STATUSES else (outcome, "usable")
        for outcome in cases.values()
    ]


def test_parse_iso_date_accepts_only_valid_iso_dates(evaluate):
    invalid_dates = [
        "2015-02-29",
        "3/7/2015",
        "2015-3-7",
        "2015-03-07 ",
        "2015-03-07\n",
        "2015-03-07T01",
        "0000-01-01",
        "",
        None,
    ]
    expected = {"2016-02-29": date(2016, 2, 29), **dict.fromkeys(invalid_dates)}
    assert evaluate(clock.parse_iso_date("x"), "string", expected) == expected


def test_hours_are_rounded_half_up(evaluate):
    expected = {
        49: 0,
        50: 1,
        1449: 14,
        1450: 15,
        1275: 13,
        2359: 24,
        -50: -1,
        2**31 - 1: 21474836,
        None: None,
    }
    assert evaluate(clock.rounded_hour("x"), "int", expected) == expected


def test_block_hour_requires_two_leading_digits(evaluate):
    expected = {
        "0600-0659": 6,
        "0001-0559": 0,
        "23": 23,
        "6": None,
        "+6": None,
        " 6": None,
        "": None,
        None: None,
    }
    assert evaluate(clock.block_hour("x"), "string", expected) == expected


def test_scheduled_times_keep_wall_clock_time_in_dst_gap(evaluate):
    expected = {
        5: datetime(2019, 3, 10, 0, 5),
        230: datetime(2019, 3, 10, 2, 30),
        2400: None,
        1275: None,
        -1: None,
        None: None,
    }
    assert (
        evaluate(clock.timestamp_at_time("DATE '2019-03-10'", "x"), "int", expected)
        == expected
    )


def test_epoch_minute_rounds_down_before_and_after_1970(evaluate):
    expected = {
        datetime(1970, 1, 1, 0, 1, 59): 1,
        datetime(1969, 12, 31, 23, 59, 59, 500_000): -1,
        None: None,
    }
    assert evaluate(clock.epoch_minute("x"), "timestamp_ntz", expected) == expected


@pytest.mark.parametrize(
    "zone",
    ["America/New_York", "America/Phoenix", "America/St_Johns", "Australia/Adelaide"],
)
def test_local_epoch_minute_matches_zoneinfo(evaluate, zone):
    utc_times = [
        start + timedelta(minutes=37 * step)
        for start in (datetime(2019, 3, 10), datetime(2019, 11, 3))
        for step in range(20)
    ]
    local_times = [
        utc.replace(tzinfo=timezone.utc).astimezone(ZoneInfo(zone)).replace(tzinfo=None)
        for utc in utc_times
    ]
    expected = {
        utc: (local - datetime(1970, 1, 1)) // timedelta(minutes=1)
        for utc, local in zip(utc_times, local_times)
    }
    assert (
        evaluate(clock.local_epoch_minute("x", repr(zone)), "timestamp_ntz", utc_times)
        == expected
    )


def test_unknown_time_zones_become_null(evaluate):
    expected = {
        "Asia/Tokyo": "Asia/Tokyo",
        "EST": "EST",
        "asia/tokyo": None,
        "Nowhere/Unknown": None,
        "": None,
    }
    assert evaluate(clock.valid_zone_or_null("x"), "string", expected) == expected


def test_split_fields_enforces_strict_csv_quoting(evaluate):
    long_field = "y" * 200_000
    expected = {
        'a,"b,c","say ""hi""",, d ,""': ["a", "b,c", 'say "hi"', None, " d ", None],
        f'"{long_field}",': [long_field, None],
        'a"b': None,
        '"a"b': None,
        '"open': None,
    }
    assert evaluate(csv_fields.split_fields("x"), "string", expected) == expected

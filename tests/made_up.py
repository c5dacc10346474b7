"""Synthetic flights, weather reports and airports for tests. Many records are deliberately malformed."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from offblock.sources import schemas

Record = dict[str, Any]


def write_file(path: Path, source: str, records: list[Record]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(schemas.BY_SOURCE[source])), path
    )


def write_source_files(data_dir: Path, **records: list[Record]) -> str:
    """Write a Parquet file for each of the five sources, empty unless records are given."""
    for source in schemas.BY_SOURCE:
        write_file(data_dir / f"{source}.parquet", source, records.get(source, []))
    return str(data_dir)


def make_flight(flight_id: int, day: str = "2018-06-01", **overrides: Any) -> Record:
    flight_date = date.fromisoformat(day)
    return {
        "flight_id": flight_id,
        "year": flight_date.year,
        "quarter": (flight_date.month + 2) // 3,
        "month": flight_date.month,
        "day_of_month": flight_date.day,
        "day_of_week": flight_date.isoweekday(),
        "fl_date": day,
        "op_unique_carrier": "Q1",
        "op_carrier": "Q1",
        "tail_num": "Q100",
        "op_carrier_fl_num": 10,
        "origin_airport_id": 1,
        "origin": "AAA",
        "dest_airport_id": 2,
        "dest": "BBB",
        "crs_dep_time": 1200,
        "dep_time_blk": "1200-1259",
        "crs_arr_time": 1400,
        "arr_time_blk": "1400-1459",
        "crs_elapsed_time": 120.0,
        "distance": 500.0,
        "distance_group": 3,
        "cancelled": 0,
        "diverted": 0,
        "dep_delay_new": 0.0,
        "dep_del15": 0.0,
        "arr_delay_new": 0.0,
        "arr_del15": 0.0,
    } | overrides


def make_weather_report(
    obs_id: int, utc_time: str | datetime, **overrides: Any
) -> Record:
    return {
        "obs_id": obs_id,
        "station": "S1",
        "date": (
            datetime.fromisoformat(utc_time) if isinstance(utc_time, str) else utc_time
        ),
        "latitude": 40.1,
        "longitude": -75.0,
        "name": "ALDER FIELD, QX US",
        "report_type": "FM-15",
        "call_sign": "QAAA ",
        "tmp": "+0100,5",
    } | overrides


def make_airport(
    seq_id: int,
    code: str,
    latitude: float | None,
    longitude: float | None,
    country: str | None = "US",
) -> Record:
    return {
        "airport_seq_id": seq_id,
        "airport_id": seq_id // 10,
        "airport": code,
        "airport_country_code_iso": country,
        "latitude": latitude,
        "longitude": longitude,
    }


def box(
    polygon_id: int,
    tzid: str,
    west: float,
    east: float,
    south: float = 30.0,
    north: float = 50.0,
) -> Record:
    corners = [
        (west, south),
        (east, south),
        (east, north),
        (west, north),
        (west, south),
    ]
    return {
        "polygon_id": polygon_id,
        "tzid": tzid,
        "ring": [{"longitude": x, "latitude": y} for x, y in corners],
    }


ZONES = [
    box(1, "America/Phoenix", -101.0, -99.0, 34.0, 36.0),
    box(2, "America/New_York", -85.0, -70.0),
    box(3, "America/Chicago", -105.0, -85.0),
    box(4, "America/St_Johns", -60.0, -50.0),
    box(5, "Nowhere/Unknown", -125.0, -115.0),
]

AIRPORTS = [
    make_airport(10, "AAA", 10.0, 10.0),
    make_airport(11, "AAA", 40.0, -75.0),
    make_airport(12, "AAA", 0.0, 0.0, "DE"),
    make_airport(20, "BBB", 40.0, -90.0),
    make_airport(30, "CCC", 35.0, -100.0),
    make_airport(40, "DDD", 41.0, -76.0),
    make_airport(41, "DDD", None, -76.0),
    make_airport(50, "EEE", 45.0, -55.0),
    make_airport(60, "FFF", 40.0, -120.0),
    make_airport(70, "GGG", -14.0, 170.0),
    make_airport(80, "HHH", 40.0, -75.0, "us"),
    make_airport(90, "III", 40.0, -75.0, None),
    make_airport(100, "JJJ", 33.0, -80.0),
]

AIRPORT_CSV_LINES = [
    '"AIRPORT_SEQ_ID","AIRPORT_ID","AIRPORT",d,e,f,g,h,i,j',
    '11,1,"AAA",,,"US",,40.0,-75.0,',
    '20,2,"BBB","Birch ""Old"" Field, North"," Ñu ","US","",4e1,-.9E+2,1',
    "",
    "200,20,KKK,first,,,,,,0",
    "200,20,KKK,second,,,,1.,+2,-0",
    "AIRPORT_SEQ_ID,AIRPORT_ID",
    "201,20,LLL,,,,,,",
    "202,20,LLL,,,,,,,,",
    ",20,LLL,,,,,,,",
    '203,20,"",,,,,,,',
    '204,20,LLL,bad "quote",,,,,,',
    '205,20,LLL,"open,,,,,,',
    "206,20,LLL,,,,,north,,",
    "207,20,LLL,,,,,NaN,,",
    "208,20,LLL,,,,,1d,,",
    "209,20,LLL,,,,,,,1.0",
    "210,20,LLL,,,,,,,3000000000",
    " 211,20,LLL,,,,,,,",
    "212,20,LLL,,,,,1e999,,",
    " ",
    "END OF EXPORT",
]

# Cover both DST transitions, a year boundary and widely spaced dates.
_DAYS = [
    "2017-03-12",
    "2017-11-05",
    "2018-06-01",
    "2018-12-31",
    "2019-01-01",
    "2019-03-10",
    "2019-11-03",
]

_STATIONS = [
    *[("S1", 40.1, -75.0)] * 5,
    ("S1", 40.1, -86.0),
    ("S1", None, -75.0),
    ("S2", 40.0, -91.0),
    ("S3", 40.0, -89.0),
    ("S4", 35.0, -100.0),
    ("S5", 45.5, -55.0),
    ("S6", 40.0, -120.5),
    ("S7", 60.0, -150.0),
    ("S8", 30.0, -85.0),
]

_WEATHER_CODES = {
    "wnd": [
        "130,5,N,0041,5",
        "130,5,N,0072,1",
        "999,9,9,9999,9",
        "130,5,N,0041,7",
        "0033",
        "130,5,N,00A1,5",
    ],
    "cig": ["22000,5,9,N", "22000,5,9,Y", "99999,9,9,9", "22000,5,9,"],
    "vis": [
        "016093,5,N,5",
        "004827,5,N,7",
        "004828,1",
        "999999,9,N,9",
        "016093,3,N,5",
        "1234567890,5",
    ],
    "tmp": [
        "+0100,5",
        "-0011,1",
        "+0000,5",
        "+9999,9",
        "+0100,7",
        " 100,5",
        "9999,5",
        "+,5",
    ],
    "dew": ["-0109,5", "-0050,5", "+9999,9", "1.5,5", "٣,5", "3"],
    "slp": ["10208,5", "09990,5", "99999,9", "10208\n,5"],
    "aa1": ["01,0003,9,5", "01,0000,9,5", "01,9999,9,9", "01,0003", ",,,"],
    "aj1": ["9999,9,9,999999,9,9", "0005,1,3,999999,9,9"],
    "at1": ["AU,16,RA  ,5", "AU,02,HZ ,7", "AU,,RA,5"],
    "ga1": [
        "04,5,+01524,5,99,9",
        "09,5,+99999,9,99,9",
        "9,5,+00300,5",
        "10,5,+00300,7,99,9",
        "02,3,+00300",
        "08",
    ],
    "ia1": ["03,5", "05,7", "05,3", "99,9"],
    "ma1": ["10202,5,09862,5", "10202,5,99999,7", "99999,9,99999,9"],
}


def _make_messy_flight(flight_id: int, rng: random.Random) -> Record:
    def sample_value(default: Any, *edge_cases: Any) -> Any:
        return rng.choice(edge_cases) if rng.random() < 0.15 else default

    def sample_hhmm() -> int | None:
        return sample_value(
            rng.randrange(24) * 100 + rng.choice([0, 30, 49, 50]),
            2359,
            2400,
            1275,
            -50,
            None,
        )

    day = rng.choice(_DAYS)
    delay = rng.choice([0.0, 0.0, 0.0, 3.5, 14.0, 15.0, 61.9, 1500.0])
    return make_flight(
        flight_id,
        day,
        fl_date=sample_value(day, "3/7/2018", "2018-02-30", "2018-6-1", f"{day} ", ""),
        op_unique_carrier=rng.choice(["Q1", "Q1 (1)", "q1", "Ž2"]),
        tail_num=rng.choice([None, None, None, "", "Q100", "Q100 ", "Q200", "Q300"]),
        op_carrier_fl_num=sample_value(rng.choice([2, 10, 300]), None),
        origin=sample_value(
            rng.choice(["AAA", "AAA", "BBB", "CCC", "EEE"]),
            "DDD",
            "FFF",
            "GGG",
            "HHH",
            "aaa",
            "AAA ",
        ),
        dest=rng.choice(["AAA", "BBB", "DDD", "III", "JJJ"]),
        crs_dep_time=sample_hhmm(),
        crs_arr_time=sample_hhmm(),
        dep_time_blk=sample_value(
            rng.choice(["0001-0559", "0600-0659"]), "", "6", "+6", "2300-2359", None
        ),
        arr_time_blk=sample_value(
            rng.choice(["0001-0559", "0600-0659"]), "", " 6", None
        ),
        crs_elapsed_time=sample_value(
            rng.choice([29.0, 90.0, 150.0]), -30.0, -10.0, None
        ),
        distance=sample_value(rng.choice([100.9, 500.0, 2500.0]), -0.5, 3e9),
        distance_group=sample_value(3, None),
        cancelled=sample_value(0, 0, 1, None),
        diverted=sample_value(0, 0, 0, 1, None),
        dep_delay_new=sample_value(delay, None),
        dep_del15=sample_value(float(delay >= 15), 0.0, 1.0, None),
        arr_delay_new=sample_value(delay, None),
        arr_del15=sample_value(float(delay >= 15), None),
    )


def _make_messy_weather_report(obs_id: int, rng: random.Random) -> Record:
    station, latitude, longitude = rng.choice(_STATIONS)
    offset = timedelta(
        hours=rng.randrange(24),
        minutes=rng.choice([0, 30]),
        seconds=rng.choice([0, 0, 59.5]),
    )
    return make_weather_report(
        obs_id,
        datetime.fromisoformat(rng.choice(_DAYS)) + offset,
        station=station,
        latitude=latitude,
        longitude=longitude,
        name=rng.choice(
            [
                *["ALDER FIELD, QX US"] * 12,
                "PAPHOS, CYPRUS",
                "ALDER US ",
                "alder us",
                None,
            ]
        ),
        report_type=rng.choice([*["FM-15"] * 12, "FM-15 ", "fm-15", "FM-16", None]),
        call_sign=rng.choice(["QAAA ", "QAAA", " Q\t", None]),
        **{
            column: rng.choice([*codes, "", None])
            for column, codes in _WEATHER_CODES.items()
        },
    )


def generate_messy_sources(seed: int = 7) -> dict[str, list[Record]]:
    """Generate out-of-order source records, skewed by many duplicates of one flight and one weather report."""
    rng = random.Random(seed)
    flights = [_make_messy_flight(i, rng) for i in range(500)]
    flights += [
        make_flight(1000 + i, arr_del15=float(i % 2), dep_del15=float(i % 3 == 0))
        for i in range(150)
    ]
    reports = [_make_messy_weather_report(i, rng) for i in range(900)]
    reports += [
        *rng.sample(reports, 40),
        *[make_weather_report(2000, "2018-06-01 14:00")] * 400,
    ]
    for records in (flights, reports):
        rng.shuffle(records)
    return {
        "flights": flights,
        "weather": reports,
        "airports": AIRPORTS,
        "airport_lines": [
            {"line_no": line_no, "line": line}
            for line_no, line in enumerate(AIRPORT_CSV_LINES, start=1)
        ],
        "zone_polygons": ZONES,
    }

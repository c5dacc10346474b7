"""Schemas for the raw sources. Any additional columns in a source are ignored."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_BIGINT = LongType()
_DOUBLE = DoubleType()
_INT = IntegerType()
_TEXT = StringType()


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


FLIGHTS = _build_schema(
    flight_id=_BIGINT,
    year=_INT,
    quarter=_INT,
    month=_INT,
    day_of_month=_INT,
    day_of_week=_INT,
    fl_date=_TEXT,
    op_unique_carrier=_TEXT,
    op_carrier=_TEXT,
    tail_num=_TEXT,
    op_carrier_fl_num=_INT,
    origin_airport_id=_BIGINT,
    origin=_TEXT,
    origin_city_name=_TEXT,
    origin_state_abr=_TEXT,
    dest_airport_id=_BIGINT,
    dest=_TEXT,
    dest_city_name=_TEXT,
    dest_state_abr=_TEXT,
    crs_dep_time=_INT,
    dep_time_blk=_TEXT,
    crs_arr_time=_INT,
    arr_time_blk=_TEXT,
    crs_elapsed_time=_DOUBLE,
    distance=_DOUBLE,
    distance_group=_INT,
    cancelled=_INT,
    cancellation_code=_TEXT,
    diverted=_INT,
    dep_time=_INT,
    dep_delay_new=_DOUBLE,
    dep_del15=_DOUBLE,
    arr_time=_INT,
    arr_delay_new=_DOUBLE,
    arr_del15=_DOUBLE,
)

WEATHER = _build_schema(
    obs_id=_BIGINT,
    station=_TEXT,
    date=TimestampNTZType(),
    latitude=_DOUBLE,
    longitude=_DOUBLE,
    elevation=_DOUBLE,
    name=_TEXT,
    report_type=_TEXT,
    call_sign=_TEXT,
    wnd=_TEXT,
    cig=_TEXT,
    vis=_TEXT,
    tmp=_TEXT,
    dew=_TEXT,
    slp=_TEXT,
    aa1=_TEXT,
    aj1=_TEXT,
    at1=_TEXT,
    ga1=_TEXT,
    ia1=_TEXT,
    ma1=_TEXT,
    rem=_TEXT,
)

AIRPORTS = _build_schema(
    airport_seq_id=_BIGINT,
    airport_id=_BIGINT,
    airport=_TEXT,
    display_airport_name=_TEXT,
    display_airport_city_name_full=_TEXT,
    airport_country_code_iso=_TEXT,
    airport_state_code=_TEXT,
    latitude=_DOUBLE,
    longitude=_DOUBLE,
    airport_is_latest=_INT,
)

AIRPORT_LINES = _build_schema(line_no=_BIGINT, line=_TEXT)

ZONE_POLYGONS = _build_schema(
    polygon_id=_BIGINT,
    tzid=_TEXT,
    ring=ArrayType(_build_schema(longitude=_DOUBLE, latitude=_DOUBLE)),
)

BY_SOURCE = {
    "flights": FLIGHTS,
    "weather": WEATHER,
    "airports": AIRPORTS,
    "airport_lines": AIRPORT_LINES,
    "zone_polygons": ZONE_POLYGONS,
}

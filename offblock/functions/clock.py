"""Column expressions for dates, hhmm integers and wall-clock timestamps.

Schedules use local wall-clock time, so every timestamp here is a ``timestamp_ntz`` and no
expression depends on the session time zone. Arguments are column names.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 24 * 60

# Time zone IDs that Spark accepts although the JVM does not list them.
_FIXED_OFFSET_ZONES = "'EST', 'HST', 'MST'"

# Time zones covering nearly all US airports. These get a fast path; the list does not affect results.
_COMMON_ZONES = (
    "America/New_York",
    "America/Chicago",
    "America/Los_Angeles",
    "America/Denver",
    "America/Phoenix",
    "America/Detroit",
    "America/Anchorage",
    "America/Indiana/Indianapolis",
    "America/Boise",
    "Pacific/Honolulu",
)

# Counting from year 1 keeps all values positive, so that integer division rounds down.
_MINUTES_BEFORE_1970 = 719_162 * MINUTES_PER_DAY


def parse_iso_date(column: str) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date. Return null for any other format or an invalid date."""
    return F.expr(
        rf"IF({column} RLIKE r'^(?!0000)\d{{4}}-\d\d-\d\d\z', try_cast({column} AS date), NULL)"
    )


def _is_time_of_day_sql(hhmm: str) -> str:
    return f"({hhmm} BETWEEN 0 AND 2359 AND {hhmm} % 100 < 60)"


def is_time_of_day(hhmm: str) -> Column:
    """Check whether the value is a valid time from 0000 to 2359. Return false for null."""
    return F.expr(f"{_is_time_of_day_sql(hhmm)} IS TRUE")


def _timestamp_from_minutes(date: str, hhmm: str, minutes: str) -> Column:
    timestamp_sql = f"CAST({date} AS timestamp_ntz) + INTERVAL '1' MINUTE * ({minutes})"
    return F.expr(f"IF({_is_time_of_day_sql(hhmm)}, {timestamp_sql}, NULL)")


def timestamp_at_time(date: str, hhmm: str) -> Column:
    """Combine a date and an hhmm time into a timestamp. Return null if the time is invalid."""
    return _timestamp_from_minutes(date, hhmm, f"{hhmm} DIV 100 * 60 + {hhmm} % 100")


def timestamp_at_hour(date: str, hhmm: str) -> Column:
    """Combine a date and an hhmm time, truncated to the hour. Return null if the time is invalid."""
    return _timestamp_from_minutes(date, hhmm, f"{hhmm} DIV 100 * 60")


def rounded_hour(hhmm: str) -> Column:
    """Round ``hhmm / 100`` half away from zero: 1449 gives 14, 1450 gives 15, 2359 gives 24."""
    return F.expr(f"CAST(({hhmm} + IF({hhmm} < 0, -50L, 50L)) DIV 100 AS int)")


def block_hour(time_block: str) -> Column:
    """Return the start hour of a time block such as ``0600-0659``, or null unless it starts with two digits."""
    return F.expr(
        f"IF({time_block} RLIKE '^[0-9][0-9]', CAST(left({time_block}, 2) AS int), NULL)"
    )


def subtract_hours(timestamp: str, hours: int) -> Column:
    """Subtract hours from a wall-clock timestamp, ignoring daylight saving transitions."""
    return F.expr(f"{timestamp} - INTERVAL '{hours}' HOUR")


def _seconds_since_year_one(timestamp: str) -> str:
    return f"CAST({timestamp} - TIMESTAMP_NTZ '0001-01-01 00:00:00' AS bigint)"


def epoch_minute(timestamp: str) -> Column:
    """Return wall-clock minutes since 1970-01-01 00:00, truncating seconds."""
    return F.expr(
        f"{_seconds_since_year_one(timestamp)} DIV 60 - {_MINUTES_BEFORE_1970}"
    )


def from_epoch_minute(minute: str) -> Column:
    """Convert an epoch minute to a timestamp. This is the inverse of :func:`epoch_minute`."""
    return F.expr(
        f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL '1' MINUTE * {minute}"
    )


def epoch_minute_from_parts(date: str, hour: str, minute: str) -> Column:
    """Compute the epoch minute from a date, hour and minute."""
    return F.expr(f"unix_date({date}) * {MINUTES_PER_DAY}L + {hour} * 60 + {minute}")


def epoch_minute_to_parts(minute: str) -> tuple[Column, Column, Column]:
    """Split an epoch minute into date, hour and minute."""
    return (
        F.expr(
            f"date_from_unix_date(CAST(floor({minute} / {MINUTES_PER_DAY}) AS int))"
        ),
        F.expr(f"CAST(pmod({minute}, {MINUTES_PER_DAY}) DIV 60 AS int)"),
        F.expr(f"CAST(pmod({minute}, 60) AS int)"),
    )


def valid_zone_or_null(zone: str) -> Column:
    """Return the time zone ID if the runtime recognizes it, otherwise null.

    An unknown zone fails the whole Spark job. This check is slow, so apply it to a list of zones
    rather than to the rows being converted.
    """
    available_zones = (
        "split(btrim(reflect('java.time.ZoneId', 'getAvailableZoneIds'), '[]'), ', ')"
    )
    return F.expr(
        f"IF({zone} IN ({_FIXED_OFFSET_ZONES}) OR array_contains({available_zones}, {zone}), {zone}, NULL)"
    )


def local_epoch_minute(utc_timestamp: str, zone: str) -> Column:
    """Convert a UTC timestamp to the local epoch minute in a valid time zone. Return null for a null zone.

    Spark re-parses a non-literal zone ID for every row, which takes several times as long as the
    conversion itself. Each common zone therefore gets its own CASE branch with a literal ID.
    """
    seconds_before_1970 = _MINUTES_BEFORE_1970 * 60
    instant = f"timestamp_seconds({_seconds_since_year_one(utc_timestamp)} - {seconds_before_1970})"
    common_branches = " ".join(
        f"WHEN '{name}' THEN from_utc_timestamp({instant}, '{name}')"
        for name in _COMMON_ZONES
    )
    local_timestamp = (
        f"CASE {zone} {common_branches} ELSE from_utc_timestamp({instant}, {zone}) END"
    )
    return F.expr(
        f"(unix_seconds({local_timestamp}) + {seconds_before_1970}) DIV 60 - {_MINUTES_BEFORE_1970}"
    )

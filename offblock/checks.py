"""Runtime checks that fail a job before it publishes bad data or collects too many rows to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row


class CheckFailed(RuntimeError):
    """Raised when a table violates an invariant that downstream steps rely on."""


def check_equal(description: str, actual: object, expected: object) -> None:
    if actual != expected:
        raise CheckFailed(f"{description}: found {actual}, expected {expected}")


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver. Raise instead of truncating if it exceeds ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise CheckFailed(f"{description}: more than {max_rows} rows")
    return rows

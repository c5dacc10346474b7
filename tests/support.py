"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from offblock import definitions
from offblock.sources import schemas
from offblock.sources.raw import RawSources
from offblock.sources.store import TableStore

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "DOUBLE[]": "array<double>",
}


def run_reference_query(name: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run the named reference query in DuckDB against the source files in ``data_dir``."""
    connection = duckdb.connect()
    for source in schemas.BY_SOURCE:
        connection.sql(f"CREATE VIEW {source} AS FROM '{data_dir}/{source}.parquet'")
    return connection.sql(definitions.sql(name))


def _sort_key(row: Sequence[object]) -> tuple:
    non_floats = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return [repr(value) for value in non_floats], [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def _is_close(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected


def assert_same_rows(
    found: DataFrame | Iterable[Sequence[object]], expected: Iterable[Sequence[object]]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    found = sorted(
        map(tuple, found.collect() if isinstance(found, DataFrame) else found),
        key=_sort_key,
    )
    expected = sorted(map(tuple, expected), key=_sort_key)
    mismatches = [
        (a, b)
        for a, b in zip(found, expected)
        if len(a) != len(b) or not all(map(_is_close, a, b))
    ]
    assert not mismatches[:3]
    assert len(found) == len(expected)


def assert_matches_reference(result_df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that the result has the same columns, types and rows as its reference query."""
    expected = run_reference_query(name, data_dir)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result_df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(result_df, expected.fetchall())


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def split_into_landing_files(
    spark: SparkSession, data_dir: str, landing_dir: Path
) -> RawSources:
    """Return the sources in ``data_dir`` with flights and weather split into three landing files each."""
    for source in ("flights", "weather"):
        table = pq.read_table(f"{data_dir}/{source}.parquet")
        (landing_dir / source).mkdir(parents=True)
        for i in range(3):
            chunk = table[len(table) * i // 3 : len(table) * (i + 1) // 3]
            pq.write_table(chunk, landing_dir / source / f"{i}.parquet")
    return RawSources(
        spark,
        data_dir,
        {source: str(landing_dir / source) for source in ("flights", "weather")},
    )


def list_table_files(
    spark: SparkSession, output_dir: Path | str
) -> dict[str, set[str]]:
    """Return the current data files for each table in the store."""
    store = TableStore(spark, str(output_dir))
    return {table: set(store.read(table).inputFiles()) for table in store}

"""Read raw sources and validate them against their declared schemas."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from offblock.sources import schemas
from offblock.sources.airport_export import read_lines
from offblock.sources.files import Location
from offblock.sources.footers import check_files, check_schema


def read_validated_parquet(
    spark: SparkSession, pattern: str, schema: StructType
) -> DataFrame:
    """Read the columns in ``schema`` from Parquet files matching a glob pattern, validating each file's schema."""
    df = spark.read.schema(schema).parquet(pattern)
    check_files(spark, df.inputFiles(), schema)
    return df


def read_csv(
    spark: SparkSession, pattern: str, schema: StructType, separator: str = ","
) -> DataFrame:
    """Read the columns in ``schema`` from delimited text files, matching them by header name.

    A value that cannot be parsed as its declared type fails the job that reads it.
    """
    reader = spark.read.options(
        header=True, sep=separator, escape='"', mode="FAILFAST", enforceSchema=False
    )
    types = {field.name: field.dataType for field in schema}
    header = reader.csv(pattern).columns
    file_schema = StructType(
        [StructField(name, types.get(name.lower(), StringType())) for name in header]
    )
    check_schema(file_schema, schema, pattern)
    return reader.schema(file_schema).csv(pattern).select(*schema.names)


class RawSources:
    """The input sources for a run, read from ``<folder>/<name>.parquet`` unless overridden in ``patterns``.

    A pattern ending in ``.csv`` or ``.csv.gz`` is read as delimited text using ``separator``, except for
    ``airport_lines``, which is read as numbered raw lines.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        patterns: Mapping[str, str] | None = None,
        separator: str = ",",
    ) -> None:
        self.spark = spark
        self.patterns = {
            name: f"{folder}/{name}.parquet" for name in schemas.BY_SOURCE
        } | dict(patterns or {})
        self._separator = separator
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def _open(self, name: str) -> DataFrame:
        pattern = self.patterns[name]
        schema = schemas.BY_SOURCE[name]
        if not pattern.endswith((".csv", ".csv.gz")):
            return read_validated_parquet(self.spark, pattern, schema)
        if name == "airport_lines":
            return read_lines(self.spark, pattern)
        return read_csv(self.spark, pattern, schema, self._separator)

    def register(self, names: Iterable[str]) -> None:
        """Register the named sources as temporary views."""
        for name in names:
            self[name].createOrReplaceTempView(name)

    def fingerprint(self) -> str:
        """Return a hash that changes when a source's files are added, removed or rewritten."""
        listing = [
            (name, Location(self.spark, pattern).matches())
            for name, pattern in self.patterns.items()
        ]
        return hashlib.sha256(repr(listing).encode()).hexdigest()[:24]


# Job input: a folder with the default source layout, or an explicitly configured RawSources.
Data = str | RawSources


def open_sources(spark: SparkSession, data: Data) -> RawSources:
    return data if isinstance(data, RawSources) else RawSources(spark, data)

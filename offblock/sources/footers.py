"""Validate every Parquet file in a source against the declared schema.

Spark reads a column missing from a file as nulls, and schema merging hides the problem. Footers are therefore read
on the executors and grouped by schema, and one file per distinct schema is validated.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offblock.sources.local import from_rows

# Reading a timestamp column as timestamp_ntz yields its UTC wall-clock time, which is what the feeds declare.
_COMPATIBLE_TYPES = {"timestamp": "timestamp_ntz"}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a source or has an incompatible type."""


def check_schema(
    actual_schema: StructType, expected_schema: StructType, source: str
) -> None:
    """Raise a single error listing every missing or mistyped column. Name matching is case-insensitive."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString().lower()
        for field in actual_schema
    }
    errors = []
    for field in expected_schema:
        expected = field.dataType.simpleString()
        actual = actual_types.get(field.name.lower())
        if actual is None:
            errors.append(f"column {field.name} is missing")
        elif expected not in (actual, _COMPATIBLE_TYPES.get(actual)):
            errors.append(f"column {field.name} is {actual}, expected {expected}")
    if errors:
        raise SchemaMismatch(f"{source}: {'; '.join(errors)}")


def check_files(
    spark: SparkSession, files: Collection[str], expected_schema: StructType
) -> None:
    """Validate files, as returned by ``inputFiles``, and raise an error naming one that does not match the schema.

    Partition columns may appear in the path instead of the file, as in ``year=2019``.
    """
    sorted_files = sorted(files)
    for file in map(
        unquote,
        [*sorted_files[:1], *_pick_one_file_per_schema(spark, sorted_files[1:])],
    ):
        data_schema = StructType(
            [
                field
                for field in expected_schema
                if f"/{field.name}=" not in file.lower()
            ]
        )
        check_schema(
            spark.read.parquet(re.sub(r"[][{}*?\\]", r"\\\g<0>", file)).schema,
            data_schema,
            file,
        )


def _pick_one_file_per_schema(spark: SparkSession, files: Sequence[str]) -> list[str]:
    """Return one file per distinct schema, plus every file that PyArrow cannot open."""

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def get_schema_key(file: str) -> str:
            try:
                return str(
                    [
                        (field.name, field.type)
                        for field in pq.read_schema(re.sub("^s3a:", "s3:", file))
                    ]
                )
            except (OSError, pa.ArrowException):
                return file

        for batch in batches:
            yield batch.append_column(
                "kind",
                pa.array(map(get_schema_key, batch["file"].to_pylist()), pa.string()),
            )

    if not files:
        return []
    file_schemas = from_rows(spark, zip(files), "file string").mapInArrow(
        read_footers, "file string, kind string"
    )
    return sorted(
        row.file
        for row in file_schemas.groupBy("kind")
        .agg(F.min("file").alias("file"))
        .collect()
    )

"""Read and validate the airport master export, a CSV feed with the airports table schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from offblock.functions import csv_fields
from offblock.operators.ordered import with_cumulative_sums
from offblock.sources import schemas
from offblock.sources.scratch import materialize

_HEADER_PREFIX = "AIRPORT_SEQ_ID"
_REQUIRED_FIELDS = ("airport_seq_id", "airport_id", "airport")


def read_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Read the lines of all text files matching a glob pattern, numbered from 1 in file path order."""
    raw_lines = spark.read.text(pattern).selectExpr(
        "value AS line",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS place",
        "1L AS lines",
    )
    numbered = with_cumulative_sums(
        materialize(raw_lines, "lines"), [], ["file", "block", "place"], ["lines"]
    )
    return numbered.selectExpr("lines_so_far AS line_no", "line")


def parse(lines: DataFrame) -> DataFrame:
    """Parse each line into typed columns, adding a validation status (``verdict``) and a rejection ``reason``.

    Empty lines and header lines are ``skipped`` wherever they appear; all others are ``accepted`` or
    ``rejected``. Empty fields become null and whitespace is preserved.
    """
    raw_fields = {
        name: f"get(_fields, {position})"
        for position, name in enumerate(schemas.AIRPORTS.names)
    }
    typed_fields = {
        field.name: csv_fields.cast_field(raw_fields[field.name], field.dataType)
        for field in schemas.AIRPORTS
    }
    numeric_columns = [
        field.name
        for field in schemas.AIRPORTS
        if not isinstance(field.dataType, StringType)
    ]
    rejection_rules = {
        "broken quoting": "_fields IS NULL",
        f"not {len(raw_fields)} fields": f"size(_fields) != {len(raw_fields)}",
        **{f"no {name}": f"{raw_fields[name]} IS NULL" for name in _REQUIRED_FIELDS},
        **{
            f"{name} is not a fitting number": f"{raw_fields[name]} IS NOT NULL AND {name} IS NULL"
            for name in numeric_columns
        },
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in rejection_rules.items()
    )
    is_skipped = F.expr("line = ''") | csv_fields.starts_with_field(
        "line", _HEADER_PREFIX
    )
    return (
        lines.withColumns(
            {"_fields": csv_fields.split_fields("line"), "_is_skipped": is_skipped}
        )
        .withColumns(typed_fields)
        .withColumn(
            "reason", F.expr(f"CASE WHEN _is_skipped THEN NULL {when_clauses} END")
        )
        .withColumn(
            "verdict",
            F.expr(
                "IF(_is_skipped, 'skipped', IF(reason IS NULL, 'accepted', 'rejected'))"
            ),
        )
        .drop("_fields", "_is_skipped")
    )


def get_accepted_records(parsed: DataFrame) -> DataFrame:
    """Return the typed records that passed validation, with their line numbers."""
    return parsed.filter("verdict = 'accepted'").select(
        "line_no", *schemas.AIRPORTS.names
    )


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw lines that failed validation, with their rejection reasons."""
    return parsed.filter("verdict = 'rejected'").select("line_no", "line", "reason")

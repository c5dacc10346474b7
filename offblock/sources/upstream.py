"""Ingest the upstream flight and weather feeds, which have extra columns, loose types and no record IDs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.sources import schemas
from offblock.sources.files import Location
from offblock.sources.footers import SchemaMismatch

FEEDS = ("flights", "weather")


def conform_to_schema(raw_df: DataFrame, source: str, start_id: int) -> DataFrame:
    """Select and cast the declared columns, assigning each record a unique ID from ``start_id`` up.

    IDs increase in input order but are not consecutive. Values that cannot be cast become null.
    """
    id_field, *fields = schemas.BY_SOURCE[source]
    missing = {field.name for field in fields}.difference(
        name.lower() for name in raw_df.columns
    )
    if missing:
        raise SchemaMismatch(
            f"{source}: the columns {', '.join(sorted(missing))} are missing"
        )
    timestamp_columns = [name for name, dtype in raw_df.dtypes if dtype == "timestamp"]
    utc_df = raw_df.withColumns(
        {name: _to_utc_timestamp_ntz(name) for name in timestamp_columns}
    )
    return utc_df.select(
        (F.monotonically_increasing_id() + start_id).alias(id_field.name),
        *[
            F.col(field.name).try_cast(field.dataType).alias(field.name)
            for field in fields
        ],
    )


def _to_utc_timestamp_ntz(column_name: str) -> Column:
    """Convert a timestamp to TIMESTAMP_NTZ in UTC. A plain cast would use the session time zone."""
    return F.expr(
        f"TIMESTAMP_NTZ '1970-01-01' + INTERVAL '0.000001' SECOND * unix_micros({column_name})"
    )


def ingest(raw_df: DataFrame, source: str, folder: str) -> None:
    """Append an upstream batch to the source's directory, assigning IDs above the current maximum."""
    spark = raw_df.sparkSession
    schema = schemas.BY_SOURCE[source]
    max_id = None
    if Location(spark, folder).exists():
        max_id = (
            spark.read.schema(schema)
            .parquet(folder)
            .agg(F.max(schema.names[0]))
            .first()[0]
        )
    conform_to_schema(raw_df, source, 0 if max_id is None else max_id + 1).write.mode(
        "append"
    ).parquet(folder)

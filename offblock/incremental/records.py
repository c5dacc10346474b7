"""Upsert redelivered and corrected records into the flight and airport tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.functions import clock
from offblock.incremental.cells import (
    CELL,
    PartitionLayout,
    partition_name,
    collect_partition_keys,
    filter_new_rows,
)
from offblock.operators.keyed import get_latest_per_key
from offblock.sources.store import Transaction
from offblock.threads import run_concurrently

CURRENT_FLIGHTS = "current_flights"
_SEEN_RECORDS = "current_flights_seen"

# Natural key: the raw columns that identify a flight across record versions.
FLIGHT_KEY = (
    "fl_date",
    "op_unique_carrier",
    "op_carrier_fl_num",
    "origin",
    "crs_dep_time",
)
FLIGHT_FACTS = (
    "dest",
    "tail_num",
    "cancelled",
    "diverted",
    "dep_delay_new",
    "dep_del15",
    "arr_delay_new",
    "arr_del15",
)


def merge_flights(tables: Transaction, delivery: DataFrame) -> None:
    """Keep each flight's record with the highest ``flight_id``, and count its distinct records as ``versions``.

    The IDs of all records seen are tracked in a separate table, so a duplicate is never counted twice.
    """
    records = delivery.select("flight_id", *FLIGHT_KEY, *FLIGHT_FACTS).distinct()
    load_df = PartitionLayout.of_table(tables, CURRENT_FLIGHTS).filed(
        records, clock.parse_iso_date("fl_date"), *FLIGHT_KEY
    )
    affected_partitions = collect_partition_keys(load_df)
    new_df = filter_new_rows(
        tables, _SEEN_RECORDS, load_df, "flight_id", affected_partitions
    )
    latest_record = F.max_by(F.struct("flight_id", *FLIGHT_FACTS), "flight_id")
    current_df = (
        tables.with_stored(
            CURRENT_FLIGHTS,
            new_df.selectExpr("*", "1L AS versions"),
            affected_partitions,
        )
        .groupBy(*FLIGHT_KEY, *CELL)
        .agg(latest_record.alias("record"), F.sum("versions").alias("versions"))
        .select(*FLIGHT_KEY, "record.*", "versions", *CELL)
    )
    run_concurrently(
        tables.spark,
        lambda: tables.replace_partitions(
            CURRENT_FLIGHTS, current_df, partition_name()
        ),
        lambda: tables.append(
            _SEEN_RECORDS, new_df.select("flight_id", *CELL), partition_name()
        ),
    )


def merge_airports(airports: DataFrame, export_df: DataFrame) -> DataFrame:
    """Return the airport master table with the export's records upserted and a ``merge_action`` for each row.

    Records match on ``airport_seq_id``, using the export's last line for each ID. Nothing is deleted.
    """
    record_expr = f"struct({', '.join(airports.columns)})"
    existing_df = airports.selectExpr("airport_seq_id AS id", f"{record_expr} AS old")
    updates_df = get_latest_per_key(
        export_df, ["airport_seq_id"], ["line_no"]
    ).selectExpr("airport_seq_id AS id", f"{record_expr} AS new")
    action_expr = "CASE WHEN old IS NULL THEN 'inserted' WHEN new != old THEN 'updated' ELSE 'unchanged' END"
    merged_df = existing_df.join(updates_df, "id", "full").selectExpr(
        "coalesce(new, old) AS record", f"{action_expr} AS merge_action"
    )
    return merged_df.select("record.*", "merge_action")

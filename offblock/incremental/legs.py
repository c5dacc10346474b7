"""Link each leg to its aircraft's previous leg, even when legs are loaded out of order.

A new leg changes at most one stored leg, its successor. The successor is in the same period or, if the new leg is
the aircraft's last in that period, in the next period in which the aircraft flew. Legs are bucketed by aircraft.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.incremental.cells import (
    PERIOD,
    PartitionKey,
    PartitionLayout,
    partition_name,
    collect_partition_keys,
    list_stored_partitions,
    filter_new_rows,
)
from offblock.incremental.last_rows import LatestRowsTable
from offblock.prepare.flights import LEG_ORDER, with_previous_leg
from offblock.sources.store import Transaction

PREVIOUS_LEGS = "previous_legs"

# Columns required to link a leg to its previous leg.
LINK_COLUMNS = ("flight_id", "tail_num", "crs_dep_timestamp", "arr_del15")


def upsert_linked_legs(
    tables: Transaction, table: str, legs: DataFrame, **lag_cols: str
) -> set[PartitionKey]:
    """Upsert legs with ``lag_cols`` taken from each one's previous leg, and return the rewritten partitions."""
    load_df = PartitionLayout.of_table(tables, table).filed(
        legs.distinct(), F.col("crs_dep_timestamp"), "tail_num"
    )
    latest_legs = LatestRowsTable(
        f"{table}_last_legs", "tail_num", LEG_ORDER, LINK_COLUMNS
    )
    stale_partitions = collect_partition_keys(load_df)
    legs_with_successor = latest_legs.update(tables, load_df, stale_partitions).filter(
        "is_new AND following IS NOT NULL"
    )
    if list_stored_partitions(tables, table) - stale_partitions:
        stale_partitions |= collect_partition_keys(
            legs_with_successor.withColumn(PERIOD, F.col("following"))
        )

    merged_legs = tables.with_stored(
        table,
        filter_new_rows(tables, table, load_df, "flight_id", stale_partitions),
        stale_partitions,
    )
    legs_with_boundaries = merged_legs.unionByName(
        latest_legs.stand_ins(tables, stale_partitions), allowMissingColumns=True
    )
    linked_legs = with_previous_leg(legs_with_boundaries, **lag_cols).filter(
        partition_name().isin(list(map(str, stale_partitions)))
    )
    tables.replace_partitions(table, linked_legs, partition_name())
    return stale_partitions


def merge_legs(tables: Transaction, legs: DataFrame) -> None:
    """Add legs to ``previous_legs`` and relink the stored legs that now follow them."""
    upsert_linked_legs(
        tables,
        PREVIOUS_LEGS,
        legs.select(*LINK_COLUMNS),
        previous_flight_id="flight_id",
        pr_arr_del15="arr_del15",
    )

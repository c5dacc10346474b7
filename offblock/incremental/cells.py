"""Partition rows by time period and key bucket so that a merge rewrites only the affected partitions."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.checks import collect_bounded
from offblock.operators.sizes import broadcast_if_small
from offblock.sources.scratch import materialize
from offblock.sources.store import Snapshot, Transaction

PERIOD, BUCKET = CELL = ("period", "bucket")

# Session settings for a new table's days per period and number of key buckets. Use shorter periods and more
# buckets for large tables, so that each partition holds a few hundred megabytes.
PERIOD_DAYS_SETTING = "spark.offblock.periodDays"
KEY_BUCKETS_SETTING = "spark.offblock.keyBuckets"
_DEFAULTS = {PERIOD_DAYS_SETTING: "31", KEY_BUCKETS_SETTING: "4"}

# A merge fails if it affects more partitions than this, because every commit lists them all.
MAX_CELLS = 1_000_000

# Sentinel period for rows with a null date. Sorts before all other periods.
UNDATED = -(1 << 30)


class PartitionKey(NamedTuple):
    """The key of a table partition. Its string form is the partition name."""

    period: int
    bucket: int

    def __str__(self) -> str:
        return f"{self.period}_{self.bucket}"


@dataclass(frozen=True)
class PartitionLayout:
    """Partitioning into periods of ``days`` days, numbered from 1970-01-01, each with ``buckets`` hash buckets."""

    days: int
    buckets: int

    @classmethod
    def of_table(cls, tables: Transaction, table: str) -> PartitionLayout:
        """Return the table's stored layout, initializing it from the session settings for a new table."""
        configured = [
            int(tables.spark.conf.get(setting, default))
            for setting, default in _DEFAULTS.items()
        ]
        return cls(*tables.notes.setdefault(f"layout:{table}", configured))

    def period_of(self, date: Column) -> Column:
        return F.coalesce(
            F.floor(F.unix_date(date.cast("date")) / self.days).cast("int"),
            F.lit(UNDATED),
        )

    def bucket_of(self, *key_cols: str) -> Column:
        return (
            F.pmod(F.xxhash64(*key_cols), self.buckets).cast("int")
            if key_cols
            else F.lit(0)
        )

    def filed(self, df: DataFrame, date: Column, *key_cols: str) -> DataFrame:
        """Materialize a load and add the ``period`` and ``bucket`` partition columns."""
        return materialize(df, "load").withColumns(
            {PERIOD: self.period_of(date), BUCKET: self.bucket_of(*key_cols)}
        )


def partition_name() -> Column:
    """Build a row's partition name from its ``period`` and ``bucket`` columns."""
    return F.concat_ws("_", *CELL)


def collect_partition_keys(df: DataFrame) -> set[PartitionKey]:
    return {
        PartitionKey(*row)
        for row in collect_bounded(df.select(*CELL).distinct(), MAX_CELLS, "cells")
    }


def list_stored_partitions(tables: Snapshot, table: str) -> set[PartitionKey]:
    return {
        PartitionKey(*map(int, name.split("_"))) for name in tables.partitions(table)
    }


def filter_new_rows(
    tables: Snapshot,
    table: str,
    df: DataFrame,
    id_col: str,
    partitions: Collection[PartitionKey],
) -> DataFrame:
    """Return the rows whose ID is not yet in the table. Duplicates always fall in the same partition.

    IDs increase in load order, so Parquet statistics usually rule out any stored ID in the load's range.
    """
    if table not in tables:
        return df
    min_id, max_id = df.agg(F.min(id_col), F.max(id_col)).first()
    existing_ids = (
        tables.read(table, partitions)
        .select(id_col)
        .filter(F.col(id_col).between(min_id, max_id))
    )
    return (
        df
        if existing_ids.isEmpty()
        else df.join(broadcast_if_small(existing_ids), id_col, "left_anti")
    )


def merge_with_stored(
    tables: Snapshot,
    table: str,
    df: DataFrame,
    id_col: str,
    partitions: Collection[PartitionKey],
) -> DataFrame:
    """Union ``df`` with the stored rows in ``partitions`` whose ID is not in ``df``, keeping the columns of ``df``."""
    if table not in tables:
        return df
    unmatched_df = tables.read(table, partitions).join(
        broadcast_if_small(df.select(id_col)), id_col, "left_anti"
    )
    return df.union(unmatched_df.select(*df.columns))


def append_deduplicated(
    tables: Transaction, table: str, df: DataFrame, id_col: str, date: Column
) -> None:
    """Append rows to a table, deduplicating by ID within the load and against all earlier loads."""
    load_df = PartitionLayout.of_table(tables, table).filed(df, date)
    new_df = filter_new_rows(
        tables,
        table,
        load_df.dropDuplicates([id_col]),
        id_col,
        collect_partition_keys(load_df),
    )
    tables.append(table, new_df, partition_name())

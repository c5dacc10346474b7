"""Track the latest row per key and period, to summarize the partitions that a merge does not read.

These rows grow with the history, so they are stored at two levels: fine (per period) and coarse (per *era*, a block
of periods). In each affected bucket, a merge reads and rewrites the coarse level and the affected eras' fine level.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offblock.incremental.cells import (
    BUCKET,
    CELL,
    PERIOD,
    PartitionKey,
    partition_name,
)
from offblock.sources.store import Snapshot, Transaction

_PERIODS_PER_ERA = 32
_ERA = f"floor({PERIOD} / {_PERIODS_PER_ERA})"

# Each bucket has one partition per era for the fine level, and one for the coarse level.
_FINE_PARTITION = f"concat({_ERA}, '_', {BUCKET})"
_COARSE_PREFIX = "eras_"


def _fine_partition_names(partitions: Collection[PartitionKey]) -> list[str]:
    return sorted(
        {f"{period // _PERIODS_PER_ERA}_{bucket}" for period, bucket in partitions}
    )


def _partition_names(partitions: Collection[PartitionKey]) -> list[str]:
    return [
        *_fine_partition_names(partitions),
        *sorted({f"{_COARSE_PREFIX}{partition.bucket}" for partition in partitions}),
    ]


@dataclass(frozen=True)
class LatestRowsTable:
    """A table of each key's latest rows by ``order``, with the given ``columns`` and the partition columns."""

    table: str
    key: str
    order: Sequence[str]
    columns: Sequence[str]

    def update(
        self,
        tables: Transaction,
        load_df: DataFrame,
        partitions: Collection[PartitionKey],
    ) -> DataFrame:
        """Merge a load that falls within ``partitions``, and return the latest rows in and around those partitions.

        ``is_touched`` means the load has rows for the key and period, ``is_new`` that one of them is now the
        latest, and ``was_stored`` that rows already existed. ``following`` is the key's next period.
        """
        stored_cols = (*self.columns, *CELL)
        explode_levels = "explode(array(false, true)) AS is_coarse"
        candidates = load_df.selectExpr(
            *stored_cols, f"{PERIOD} AS first_period", explode_levels, "true AS is_new"
        )
        if self.table in tables:
            stored_df = tables.read(self.table, _partition_names(partitions))
            candidates = candidates.union(
                stored_df.selectExpr(*stored_cols, "first_period", "is_coarse", "false")
            )
        latest_df = (
            candidates.groupBy(
                self.key, "is_coarse", F.expr(f"IF(is_coarse, {_ERA}, {PERIOD})")
            )
            .agg(
                F.max_by(F.struct(*stored_cols, "is_new"), F.struct(*self.order)).alias(
                    "last"
                ),
                F.expr("min(first_period) AS first_period"),
                F.expr("bool_or(is_new) AS is_touched"),
                F.expr("bool_or(NOT is_new) AS was_stored"),
            )
            .select("last.*", "first_period", "is_coarse", "is_touched", "was_stored")
        )
        partition_expr = F.expr(
            f"IF(is_coarse, concat('{_COARSE_PREFIX}', {BUCKET}), {_FINE_PARTITION})"
        )
        tables.replace_partitions(self.table, latest_df, partition_expr)
        next_period = F.lead("first_period").over(
            Window.partitionBy(self.key).orderBy(PERIOD)
        )
        return self._around(tables, partitions).withColumn("following", next_period)

    def stand_ins(
        self, tables: Snapshot, partitions: Collection[PartitionKey]
    ) -> DataFrame:
        """Return boundary rows from other partitions in the same buckets as ``partitions``.

        These include each key's latest row before any of the given partitions, and its latest row overall.
        """
        return (
            self._around(tables, partitions)
            .filter(~partition_name().isin(list(map(str, partitions))))
            .select(*self.columns, *CELL)
        )

    def _around(
        self, tables: Snapshot, partitions: Collection[PartitionKey]
    ) -> DataFrame:
        stored_df = tables.read(self.table, _partition_names(partitions))
        return stored_df.filter(
            ~(
                F.col("is_coarse")
                & F.expr(_FINE_PARTITION).isin(_fine_partition_names(partitions))
            )
        )

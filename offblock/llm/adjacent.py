"""Co-locate each row with its previous and next rows in a global sort order, using a single shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.operators.ordered import split_into_ranges

_MIN_RANGE_ROWS = 32


def partition_with_overlap(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Split rows into ranges of ``order_cols``, numbered by ``run``, and copy boundary rows into adjacent ranges.

    The copies have ``is_guest`` set. After sorting within a range, every original row lies between its global
    neighbours, wherever the boundaries fall. Ranges are roughly equal in size even if the leading columns are skewed.
    ``order_cols`` are read several times, so they should be cheap to read and form an effectively unique key.
    """
    ranged_df = split_into_ranges(df, order_cols, _MIN_RANGE_ROWS)
    sort_key = F.struct(*order_cols)
    # Safe to broadcast: one row of two hashes per range, and the number of ranges is bounded.
    first_hash = F.xxhash64(F.min(sort_key)).alias("_first")
    last_hash = F.xxhash64(F.max(sort_key)).alias("_last")
    bounds_df = ranged_df.groupBy("_piece").agg(first_hash, last_hash)
    range_offsets = F.array(
        F.when(F.xxhash64(sort_key) == F.col("_first"), -1),
        F.when(F.xxhash64(sort_key) == F.col("_last"), 1),
    )
    return (
        ranged_df.join(F.broadcast(bounds_df), "_piece", "left")
        .withColumn(
            "_step", F.explode(F.array_append(F.array_compact(range_offsets), 0))
        )
        .selectExpr(*df.columns, "_piece + _step AS run", "_step != 0 AS is_guest")
    )

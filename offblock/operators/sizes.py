"""Size estimates and thresholds for broadcasting tables and splitting skewed groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Session setting: maximum source size in bytes for a broadcast. Defaults to Spark's default broadcast threshold.
SMALL_BYTES_SETTING = "spark.offblock.smallInputBytes"
_SMALL_BYTES = 10 << 20

# Session setting: groups of up to about this many rows are never split.
MIN_CHUNK_ROWS_SETTING = "spark.offblock.minPieceRows"
_MIN_CHUNK_ROWS = 20_000


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the total size of the DataFrame's sources. A source of unknown size is treated as very large."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(index).stats().sizeInBytes()))
        for index in range(sources.size())
    )


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the total source size is within the broadcast threshold. False if any size is unknown."""
    threshold = int(df.sparkSession.conf.get(SMALL_BYTES_SETTING, str(_SMALL_BYTES)))
    return estimate_source_bytes(df) <= threshold


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame's sources are small; otherwise return it unchanged for a shuffle join."""
    return F.broadcast(df) if can_broadcast(df) else df


def get_min_chunk_rows(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(MIN_CHUNK_ROWS_SETTING, str(_MIN_CHUNK_ROWS)))


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

"""Deduplication by key and lookup joins that are robust to data skew."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from offblock.functions.names import column_named, unique_column_name
from offblock.operators.sizes import (
    can_broadcast,
    get_min_chunk_rows,
    get_shuffle_partitions,
)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``precedence``. Null keys are treated as equal.

    This uses an aggregation, so each task shuffles only one candidate per key, however many rows it has.
    """
    value_columns = [column for column in df.columns if column not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), F.struct(*precedence)).alias("_newest")
    )
    return latest.selectExpr(
        *[column if column in keys else f"_newest.{column}" for column in df.columns]
    )


def join_lookup(facts: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join ``facts`` to ``lookup``, which must have one row per key. Null keys never match.

    The lookup table is broadcast if its sources are small. Otherwise both sides are shuffled, with hot keys
    salted. Detecting hot keys eagerly scans the join keys of ``facts``.
    """
    lookup_columns = [column for column in lookup.columns if column not in keys]
    if can_broadcast(lookup):
        joined = facts.join(F.broadcast(lookup), list(keys), "left")
    elif (hot_keys := _find_hot_keys(facts, keys)) is None:
        joined = facts.join(lookup, list(keys), "left")
    else:
        joined = _salted_left_join(facts, lookup, keys, hot_keys)
    return joined.select(*map(column_named, [*facts.columns, *lookup_columns]))


def _find_hot_keys(facts: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return a literal table of hot key hashes and their salt bucket counts, or None if there are no hot keys.

    The list is capped at the number of shuffle partitions, since at most that many keys can each fill a partition.
    """
    num_partitions = get_shuffle_partitions(facts)
    hot_keys = (
        facts.groupBy(F.xxhash64(*keys).alias("digest"))
        .agg(
            F.least(
                F.ceil(F.count("*") / get_min_chunk_rows(facts)), F.lit(num_partitions)
            ).alias("parts")
        )
        .filter("parts > 1")
    )
    records = [
        row.asDict() for row in hot_keys.orderBy(F.desc("parts")).take(num_partitions)
    ]
    literal = F.from_json(F.lit(json.dumps(records)), ArrayType(hot_keys.schema))
    return (
        facts.sparkSession.range(1, numPartitions=1).select(F.inline(literal))
        if records
        else None
    )


def _salted_left_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    """Salt hot keys to spread their facts across tasks, replicating only those keys' lookup rows for each salt."""
    digest, buckets, salt = (
        unique_column_name(name, facts, lookup) for name in ("digest", "parts", "salt")
    )

    def add_salt(df: DataFrame, salt_expr: Column) -> DataFrame:
        tagged = df.withColumn(digest, F.xxhash64(*keys)).join(
            F.broadcast(hot_keys.toDF(digest, buckets)), digest, "left"
        )
        return tagged.withColumn(salt, salt_expr).drop(digest, buckets)

    num_salts = F.coalesce(buckets, F.lit(1))
    salted_facts = add_salt(facts, F.spark_partition_id() % num_salts)
    return salted_facts.join(
        add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1))),
        [*keys, salt],
        "left",
    )

"""Skew-resistant window functions over ordered groups of any size.

A standard window sorts each group in one task, which becomes a straggler when one key holds a third of the table.
These functions return the same results, but split skewed groups into contiguous *chunks* and evaluate the window
per chunk. One extra row in each chunk carries the state needed from the rest of its group. Chunk boundaries affect
only how the work is distributed.

Null keys form a group. ``order`` must be unique within a group, and nulls sort first. Skew detection scans ``rows``
eagerly, so the input should be cheap to recompute.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from offblock.operators.sizes import get_min_chunk_rows, get_shuffle_partitions

_MAX_CHUNKS = 20_000
_CHUNKS_PER_PARTITION = 8
_SAMPLES_PER_CHUNK = 16

_LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def with_neighbour(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Mapping[str, str],
    following: bool = False,
) -> DataFrame:
    """Add the lag of each named SQL expression, or its lead if ``following`` is set; null if there is no such row.

    A boundary row is replicated to both adjacent chunks: one copy gets its own result, and the other only
    supplies the value for its neighbour.
    """

    def offset_columns(partition_keys: Sequence[str]) -> dict[str, Column]:
        window = Window.partitionBy(*partition_keys).orderBy(*order)
        return {
            name: (F.lead if following else F.lag)(F.expr(value)).over(window)
            for name, value in values.items()
        }

    chunked = _split_skewed_groups(rows, keys, order)
    if chunked is None:
        return rows.withColumns(offset_columns(keys))
    return (
        chunked.selectExpr(
            "*", "explode(IF(_is_cut, array(0, 1), array(0))) AS _steps_back"
        )
        .withColumn("_piece", F.expr("_piece - _steps_back"))
        .withColumns(offset_columns([*keys, "_piece"]))
        .filter("_steps_back = 0" if following else "_steps_back = int(_is_cut)")
        .drop("_piece", "_is_cut", "_steps_back")
    )


def with_cumulative_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    piece: Column | None = None,
) -> DataFrame:
    """Add each column's inclusive running sum, ``<column>_so_far``, and its group total, ``<column>_total``.

    Each chunk starts with an offset row holding the sums of earlier chunks, partially aggregated before any shuffle.
    If chunk sizes are naturally bounded, such as by one row per integer, pass ``piece`` to skip skew detection. It
    can be any chunk ID expression that is non-decreasing in ``order``. Without keys, all rows form one group.
    """
    if not keys:
        return with_cumulative_sums(
            rows.withColumn("_all", F.lit(True)), ["_all"], order, columns, piece
        ).drop("_all")

    def sum_over(suffix: str, window: WindowSpec) -> dict[str, Column]:
        return {f"{column}{suffix}": F.sum(column).over(window) for column in columns}

    chunked = (
        _split_skewed_groups(rows, keys, order)
        if piece is None
        else rows.withColumn("_piece", piece)
    )
    if chunked is None:
        key_window = Window.partitionBy(*keys).orderBy(*order)
        return rows.withColumns(
            sum_over("_so_far", cumulative_frame(key_window))
            | sum_over("_total", unbounded_frame(key_window))
        )

    across_chunks = Window.partitionBy(*keys).orderBy("_piece")
    chunk_offsets = (
        chunked.groupBy(*keys, "_piece")
        .agg(
            *[F.sum(column).alias(column) for column in columns],
            F.lit(False).alias("_is_row"),
        )
        .withColumns(
            sum_over("", preceding_frame(across_chunks))
            | sum_over("_of_group", unbounded_frame(across_chunks))
        )
    )
    within_chunk = cumulative_frame(
        Window.partitionBy("_piece", *keys).orderBy("_is_row", *order)
    )
    outputs = sum_over("_so_far", within_chunk) | {
        f"{name}_total": F.first(f"{name}_of_group").over(within_chunk)
        for name in columns
    }
    with_offsets = chunked.withColumn("_is_row", F.lit(True)).unionByName(
        chunk_offsets, allowMissingColumns=True
    )
    return (
        with_offsets.withColumns(outputs)
        .filter("_is_row")
        .selectExpr(*rows.columns, *outputs)
    )


def split_into_ranges(
    rows: DataFrame, order: Sequence[str], min_chunk_rows: int
) -> DataFrame:
    """Split a table into contiguous ranges of ``order``, several per shuffle partition, numbered in ``_piece``."""
    total_rows = rows.count()
    num_chunks = min(get_shuffle_partitions(rows) * _CHUNKS_PER_PARTITION, _MAX_CHUNKS)
    return _assign_chunks(
        rows, [], order, max(min_chunk_rows, total_rows // num_chunks)
    ).drop("_is_cut")


def _split_skewed_groups(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame | None:
    """Split groups that would dominate a shuffle partition into chunks, or return None if there are none."""
    chunk_rows = _estimate_chunk_rows_if_skewed(rows, keys)
    return None if chunk_rows is None else _assign_chunks(rows, keys, order, chunk_rows)


def _assign_chunks(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], chunk_rows: int
) -> DataFrame:
    """Add the chunk ID ``_piece`` (the number of bounds at or before the row) and the boundary flag ``_is_cut``."""
    bounds, num_bounds = _compute_range_bounds(
        rows.select(*keys, *order), keys, order, chunk_rows
    )
    chunked = rows.withColumns({"_place": F.struct(*keys, *order), "_piece": F.lit(0)})
    # Binary search over the bounds, with one projection per step.
    for step in (1 << bit for bit in reversed(range(num_bounds.bit_length()))):
        reaches_bound = F.get(bounds, F.expr(f"_piece + {step - 1}")) <= F.col("_place")
        chunked = chunked.withColumn(
            "_piece", F.col("_piece") + F.when(reaches_bound, step).otherwise(0)
        )
    return chunked.withColumn(
        "_is_cut", F.get(bounds, F.expr("_piece - 1")).eqNullSafe(F.col("_place"))
    ).drop("_place")


def _estimate_chunk_rows_if_skewed(rows: DataFrame, keys: Sequence[str]) -> int | None:
    """Return the target chunk size if sampling suggests a group exceeds it and half a shuffle partition, else None."""
    min_chunk_rows = get_min_chunk_rows(rows)
    fraction = min(_SAMPLES_PER_CHUNK / min_chunk_rows, 1.0)
    sizes = (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(F.expr(f"count(*) / {fraction}D AS _rows"))
    )
    total_rows, max_group_rows = sizes.selectExpr(
        "zeroifnull(sum(_rows))", "zeroifnull(max(_rows))"
    ).first()
    partition_rows = int(total_rows) // get_shuffle_partitions(rows)
    chunk_rows = max(
        min_chunk_rows,
        partition_rows // _CHUNKS_PER_PARTITION,
        int(total_rows) // _MAX_CHUNKS,
    )
    return chunk_rows if max_group_rows > max(chunk_rows, partition_rows / 2) else None


def _compute_range_bounds(
    keys_df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk_rows: int
) -> tuple[Column, int]:
    """Return a sorted literal array of at most ``_MAX_CHUNKS`` bounds, about ``chunk_rows`` apart, and its length.

    A literal keeps the bounds identical across tasks and retries. They are serialized as JSON, so sort keys that
    do not survive a JSON round trip, such as strings with invalid UTF-8, are skipped.
    """
    stride = min(_SAMPLES_PER_CHUNK, chunk_rows)
    sort_key = F.struct(*keys, *order)
    bounds_json, num_bounds = (
        keys_df.sample(stride / chunk_rows, seed=0)
        .filter(
            F.from_json(
                F.to_json(sort_key, _LOSSLESS_JSON_OPTIONS),
                keys_df.schema,
                _LOSSLESS_JSON_OPTIONS,
            ).eqNullSafe(sort_key)
        )
        .withColumn(
            "_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
        .filter(f"_rank % {stride} = 0")
        .limit(_MAX_CHUNKS)
        .agg(
            F.to_json(F.sort_array(F.collect_set(sort_key)), _LOSSLESS_JSON_OPTIONS),
            F.size(F.collect_set(sort_key)),
        )
        .first()
    )
    return (
        F.from_json(
            F.lit(bounds_json), ArrayType(keys_df.schema), _LOSSLESS_JSON_OPTIONS
        ),
        num_bounds,
    )

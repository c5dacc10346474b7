"""Vectorized text processing with Arrow and NumPy, using size-limited slices to bound task memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace, matching ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# NumPy is fastest on slices whose temporary arrays fit in the CPU cache.
SLICE_BYTES = 1 << 16

# Fixed per-row overhead, so that slices of empty texts are also bounded.
_ROW_BYTES = 64

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "3m"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    A Python worker holds several copies of a batch and its results, and retains that memory while it is reused.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with replacement characters."""
    return F.make_valid_utf8(F.coalesce(as_column(text).cast("string"), F.lit("")))


def get_offsets(values: pa.Array) -> np.ndarray:
    """Return the buffer offsets of an Arrow string or list array, including the final end offset."""
    is_large = values.type in (
        pa.large_string(),
        pa.large_binary(),
    ) or pa.types.is_large_list(values.type)
    if not len(values):
        return np.zeros(1, np.int64)
    offsets = np.frombuffer(
        values.buffers()[1],
        np.int64 if is_large else np.int32,
        values.offset + len(values) + 1,
    )
    return offsets[values.offset :].astype(np.int64)


def offsets_from_lengths(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def get_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated UTF-8 bytes and the offsets of the texts within it."""
    offsets = get_offsets(texts)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def get_padded_utf8(texts: pa.Array, padding: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes with padding before, between and after the texts, and the text index of each byte.

    The leading padding has no indices, and all other padding belongs to the preceding text. The indices therefore
    align with sliding windows of ``len(padding) + 1`` bytes, none of which spans two texts.
    """
    data, offsets = get_utf8_buffer(texts)
    pad_bytes = np.tile(np.frombuffer(padding, np.uint8), len(offsets))
    text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets) + len(padding))
    return np.insert(data, np.repeat(offsets, len(padding)), pad_bytes), text_indices


def iter_slices(values: pa.Array, max_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of up to about ``max_size`` bytes or list items. An oversized row gets its own slice."""
    cumulative_sizes = get_offsets(values) + _ROW_BYTES * np.arange(len(values) + 1)
    start = 0
    while start < len(values):
        stop = max(
            int(
                np.searchsorted(
                    cumulative_sizes, cumulative_sizes[start] + max_size, "right"
                )
            )
            - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def make_sliced_udf(
    function: Callable[..., pa.Array], return_type: str, max_size: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Wrap a function in an Arrow UDF that processes each batch in slices, sized by its first argument."""

    def apply(*columns: pa.Array) -> pa.Array:
        results = [
            function(*(column[rows] for column in columns))
            for rows in iter_slices(columns[0], max_size)
        ]
        return pa.concat_arrays(results)

    apply.__name__ = function.__name__
    return F.arrow_udf(apply, return_type)


def fibonacci_hash(values: np.ndarray, bits: int) -> np.ndarray:
    """Map 32-bit values to ``2 ** bits`` buckets using Fibonacci hashing."""
    return (values * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits)


def byte_trigrams(data: np.ndarray) -> np.ndarray:
    """Pack each byte trigram into a 32-bit integer."""
    data_uint32 = data.astype(np.uint32)
    return data_uint32[:-2] << 16 | data_uint32[1:-1] << 8 | data_uint32[2:]

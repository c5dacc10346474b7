"""Locality-sensitive document digests, based on TLSH (Oliver, Cheng and Chen, 2013).

Byte triplets from a sliding window are hashed into buckets and counted. A digest consists of a header encoding the
text length and quartile ratios, followed by the quartile of each bucket's count. Digests can be compared without the
original texts.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from offblock.llm.batches import (
    SLICE_BYTES,
    as_column,
    make_sliced_udf,
    get_padded_utf8,
    sanitize_text,
)

_WINDOW = 5
_BUCKETS = 256
_HEADER_BYTES = 3
_DIGEST_BYTES = _HEADER_BYTES + _BUCKETS // 4
_CODE_SHIFTS = np.uint8([6, 4, 2, 0])

# Each mask selects a window's last byte and two of its other bytes, and has its own odd hash multiplier.
_TRIPLETS = [
    (
        np.uint64(0xFF | 0xFF << 8 * second | 0xFF << 8 * third),
        np.uint64(pow(0x9E3779B97F4A7C15, power, 1 << 64)),
    )
    for power, (second, third) in enumerate(
        itertools.combinations(range(1, _WINDOW), 2), 1
    )
]

_LENGTH_STEPS_PER_DOUBLING = 4
_RATIO_STEPS = 16

# Distance penalties for buckets that differ by 0, 1, 2 or 3 quartiles, and for each unit of header difference.
_BUCKET_COSTS = np.array([0, 1, 2, 6])
_HEADER_STEP_COST = 4

# Unrelated inputs average a penalty of 1.6 per bucket, so distances above this cap are not informative.
MAX_DIFFERENCE = 2 * _BUCKETS


def compute_digest(text: Column | str) -> Column:
    """Compute a 134-character hex digest of the full text. Any text is accepted, and null is treated as empty."""

    def quartile_digests(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes().hex() for row in _encode(_bucket_counts(texts))])

    return make_sliced_udf(quartile_digests, "string")(sanitize_text(text))


def difference(left_col: Column | str, right_col: Column | str) -> Column:
    """Return the symmetric distance, from 0 (identical) to ``MAX_DIFFERENCE``, or null if either digest is invalid."""

    def digest_differences(left: pa.Array, right: pa.Array) -> pa.Array:
        (left_headers, left_codes, left_valid), (
            right_headers,
            right_codes,
            right_valid,
        ) = _decode(left), _decode(right)
        distances = _BUCKET_COSTS[np.abs(left_codes - right_codes)].sum(axis=1)
        distances += _HEADER_STEP_COST * np.abs(left_headers - right_headers).sum(
            axis=1
        )
        return pa.array(
            np.minimum(distances, MAX_DIFFERENCE), mask=~(left_valid & right_valid)
        )

    return make_sliced_udf(digest_differences, "long")(
        F.unhex(as_column(left_col)), F.unhex(as_column(right_col))
    )


def digest_similarity(left_col: Column | str, right_col: Column | str) -> Column:
    """Convert :func:`difference` to a similarity score from 0 to 1, where 1 means identical digests."""
    return 1 - difference(left_col, right_col) / MAX_DIFFERENCE


def _bucket_counts(texts: pa.Array) -> np.ndarray:
    """Return one row of bucket counts per text. Zero padding ensures every byte appears at every window position."""
    data, text_indices = get_padded_utf8(texts, bytes(_WINDOW - 1))
    counts = np.zeros(len(texts) * _BUCKETS, np.int64)
    for start in range(0, len(text_indices), SLICE_BYTES):
        bucket_offsets = text_indices[start : start + SLICE_BYTES] * _BUCKETS
        windows = np.zeros(len(bucket_offsets), np.uint64)
        for offset in range(start, start + _WINDOW):
            windows = windows << np.uint64(8) | data[offset : offset + len(windows)]
        for mask, multiplier in _TRIPLETS:
            buckets = (windows & mask) * multiplier >> np.uint64(56)
            counts += np.bincount(
                bucket_offsets + buckets.view(np.int64), minlength=len(counts)
            )
    return counts.reshape(-1, _BUCKETS)


def _encode(counts: np.ndarray) -> np.ndarray:
    quartiles = np.sort(counts, axis=1)[:, _BUCKETS // 4 - 1 : -1 : _BUCKETS // 4]
    codes = (counts[:, None, :] > quartiles[:, :, None]).sum(axis=1)
    lengths = counts.sum(axis=1) // len(_TRIPLETS) - (_WINDOW - 1)
    length_steps = np.log2(lengths + 1) * _LENGTH_STEPS_PER_DOUBLING
    ratios = _RATIO_STEPS * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1)
    body = (codes.reshape(len(counts), -1, 4) << _CODE_SHIFTS).sum(axis=2)
    return np.column_stack((length_steps, ratios, body)).astype(np.uint8)


def _decode(digests: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode binary digests into headers, bucket codes and a validity mask."""
    values = [
        value if value and len(value) == _DIGEST_BYTES else b""
        for value in digests.to_pylist()
    ]
    rows = np.frombuffer(
        b"".join(value.ljust(_DIGEST_BYTES) for value in values), np.uint8
    ).reshape(len(values), -1)
    codes = (rows[:, _HEADER_BYTES:, None] >> _CODE_SHIFTS & 3).reshape(len(values), -1)
    return (
        rows[:, :_HEADER_BYTES].astype(np.int64),
        codes.astype(np.int8),
        np.array([bool(value) for value in values]),
    )

"""Compute the longest common subsequence (LCS) of two sequences in linear memory (Hirschberg, 1975)."""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Sequence

import numpy as np


def longest_common_subsequence(
    first: Sequence[Hashable], second: Sequence[Hashable]
) -> list[int]:
    """Return the ascending positions in ``first`` of a longest common subsequence with ``second``."""
    item_ids = {
        item: item_id for item_id, item in enumerate(set(first).intersection(second))
    }
    positions = [position for position, item in enumerate(first) if item in item_ids]
    left, right = (
        np.array([item_ids[item] for item in sequence if item in item_ids])
        for sequence in (first, second)
    )
    return [positions[index] for index in _lcs_positions(left, right, 0)]


def _lcs_positions(left: np.ndarray, right: np.ndarray, offset: int) -> Iterator[int]:
    min_len = min(len(left), len(right))
    prefix_len = int(np.append(left[:min_len] == right[:min_len], False).argmin())
    yield from range(offset, offset + prefix_len)
    left = left[prefix_len:]
    right = right[prefix_len:]
    offset = offset + prefix_len
    if len(left) == 1 and left[0] in right:
        yield offset
    elif len(left) > 1 and len(right):
        mid = len(left) // 2
        split = int(
            (
                _lcs_lengths(left[:mid], right)
                + _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
            ).argmax()
        )
        yield from _lcs_positions(left[:mid], right[:split], offset)
        yield from _lcs_positions(left[mid:], right[split:], offset + mid)


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for item in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == item))
        )
    return lengths

"""Merge symbols into the pieces of a byte-pair encoding (BPE) vocabulary.

Every pair of adjacent symbols that forms a piece is a merge candidate. The highest-scoring pair is merged, with ties
going to the leftmost, and the pairs that the new symbol forms with its neighbours become candidates. This repeats
until none remain. A symbol is a piece ID or, for an out-of-vocabulary character, the vocabulary size plus its code point.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd

# Up to this sequence length, a vectorized scan of all candidates in a batch is faster than a heap per sequence.
_SHORT = 48

_NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """BPE merge rules, built from each piece's ID and score and the vocabulary size."""

    def __init__(self, pieces: Mapping[str, tuple[int, float]], size: int) -> None:
        def to_symbol(text: str) -> int | None:
            return (
                pieces[text][0]
                if text in pieces
                else size + ord(text) if len(text) == 1 else None
            )

        splits = [
            (piece, to_symbol(piece[:i]), to_symbol(piece[i:]))
            for piece in pieces
            for i in range(1, len(piece))
        ]
        merges = {
            left << 32 | right: pieces[piece]
            for piece, left, right in splits
            if None not in (left, right)
        }
        ranks = np.unique(
            [-score for _, score in merges.values()], return_inverse=True
        )[1]
        char_to_id = {
            ord(piece): piece_id
            for piece, (piece_id, _) in pieces.items()
            if len(piece) == 1
        }
        self.size = size
        # A failed lookup returns index -1, so each value array ends with a sentinel.
        self._pairs = pd.Index(list(merges), np.int64)
        self._merged = np.int32([*(piece_id for piece_id, _ in merges.values()), -1])
        self._ranks = np.int32([*ranks, _NO_MERGE])
        self._characters = pd.Index(list(char_to_id), np.int64)
        self._character_ids = np.int32([*char_to_id.values(), -1])

    def apply(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Apply merges within each sequence delimited by ``offsets``, right-padding it to its original length with -1."""
        char_indices = self._characters.get_indexer(code_points.astype(np.int64))
        symbols = np.where(
            char_indices < 0,
            self.size + code_points.astype(np.int32),
            self._character_ids[char_indices],
        )
        merged = np.full_like(symbols, -1)
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        for finished_starts, tokens in self._merge_in_step(symbols, starts, lengths):
            merged[finished_starts[:, None] + np.arange(tokens.shape[1])] = tokens
        for start, length in zip(starts[lengths > _SHORT], lengths[lengths > _SHORT]):
            tokens = self._merge_with_heap(symbols[start : start + length].tolist())
            merged[start : start + len(tokens)] = tokens
        return merged

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(
            (left.astype(np.int64) << 32 | right).ravel()
        ).reshape(left.shape)

    def _merge_in_step(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply merges to all short sequences as a batch, yielding their start offsets and symbols as they finish.

        Sequences of equal length form the rows of a matrix. One merge per row makes it a column narrower, at which
        point the sequences that originally had that length are added to the batch.
        """
        max_width = int(lengths[lengths <= _SHORT].max(initial=1))
        batch_starts = starts[:0]
        batch = np.empty((0, max_width), np.int32)
        candidates = np.empty((0, max_width - 1), np.int64)
        for width in range(max_width, 0, -1):
            new_starts = starts[lengths == width]
            new_rows = symbols[new_starts[:, None] + np.arange(width)]
            batch_starts = np.concatenate((batch_starts, new_starts))
            batch = np.concatenate((batch, new_rows))
            candidates = np.concatenate(
                (candidates, self._find(new_rows[:, :-1], new_rows[:, 1:]))
            )
            can_merge = (candidates >= 0).any(axis=1)
            yield batch_starts[~can_merge], batch[~can_merge]
            if width > 1:
                batch_starts, (batch, candidates) = batch_starts[
                    can_merge
                ], self._merge_best(batch[can_merge], candidates[can_merge])

    def _merge_best(
        self, batch: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the highest-scoring pair in each row and update the two adjacent merge candidates."""
        rows = np.arange(len(batch))
        num_pairs = candidates.shape[1]
        best_pos = self._ranks[candidates].argmin(axis=1)
        is_before = np.arange(num_pairs) < best_pos[:, None]
        batch = np.where(is_before, batch[:, :-1], batch[:, 1:])
        batch[rows, best_pos] = self._merged[candidates[rows, best_pos]]
        candidates = np.where(is_before[:, :-1], candidates[:, :-1], candidates[:, 1:])
        for changed_pos in (best_pos - 1, best_pos):
            in_bounds = (changed_pos >= 0) & (changed_pos < num_pairs - 1)
            row = rows[in_bounds]
            column = changed_pos[in_bounds]
            candidates[row, column] = self._find(
                batch[row, column], batch[row, column + 1]
            )
        return batch, candidates

    def _merge_with_heap(self, symbols: list[int]) -> list[int]:
        """Apply merges to one sequence of any length using a heap, skipping entries invalidated by earlier merges."""
        end, heap = len(symbols), []
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 2))

        def push_candidate(left: int) -> None:
            if (
                left >= 0
                and next_pos[left] < end
                and (pair := symbols[left] << 32 | symbols[next_pos[left]])
                in self._pairs
            ):
                merge_index = self._pairs.get_loc(pair)
                heapq.heappush(
                    heap,
                    (
                        int(self._ranks[merge_index]),
                        left,
                        pair,
                        int(self._merged[merge_index]),
                    ),
                )

        for position in range(end):
            push_candidate(position)
        while heap:
            _, left, pair, merged_id = heapq.heappop(heap)
            right = next_pos[left]
            if right < end and symbols[left] << 32 | symbols[right] == pair:
                symbols[left], symbols[right] = merged_id, -1
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left])
                push_candidate(left)
        return [symbol for symbol in symbols if symbol >= 0]

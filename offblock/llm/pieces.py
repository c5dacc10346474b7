"""SentencePiece encoding and decoding for BPE vocabularies with byte fallback.

Each batch of texts is split into words, which no piece spans, and only the distinct words go through the BPE merges in
:mod:`offblock.llm.agenda`. This makes encoding several times cheaper than with the ``sentencepiece`` library, against
which the result can be validated. The model is serialized with the tasks, and no shuffle is needed.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from offblock.llm.agenda import MergeTable
from offblock.llm.batches import (
    as_column,
    make_sliced_udf,
    offsets_from_lengths,
    get_offsets,
    get_utf8_buffer,
    sanitize_text,
)

MODEL_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_MODEL = "piece_bpe_32k.model"

# The marker that replaces a space during normalization.
_SPACE_MARK = "▁"

# Larger batches have a lower proportion of distinct words.
_ENCODE_BYTES = 4 << 20


class EncodingMismatch(RuntimeError):
    """Raised when the encoded ids differ from the ``sentencepiece`` library's, as happens with non-BPE models."""


class PieceModel:
    """A SentencePiece model loaded from a file, by default ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory."""

    def __init__(self, path: str | None = None) -> None:
        if path is None and MODEL_DIR_ENV_VAR not in os.environ:
            raise ValueError(
                f"give the path of a SentencePiece model, or set {MODEL_DIR_ENV_VAR}"
            )
        path = path or os.path.join(os.environ[MODEL_DIR_ENV_VAR], DEFAULT_MODEL)
        self.library = processor = SentencePieceProcessor(model_file=path)
        self.size = processor.get_piece_size()
        self._byte_ids = np.int32(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if processor.unk_id() in self._byte_ids:
            raise ValueError(f"{path} has no byte fallback")
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        regular_ids = [
            piece_id
            for piece_id in range(self.size)
            if not any(check(piece_id) for check in special_checks)
        ]
        pieces = {
            processor.id_to_piece(piece_id): (piece_id, processor.get_score(piece_id))
            for piece_id in regular_ids
        }
        if any(_SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces):
            raise ValueError(f"{path} has pieces that span words")
        self._merges = MergeTable(pieces, self.size)

    def continuing_pieces(self) -> np.ndarray:
        """Return a boolean mask, indexed by id, of the pieces that continue a word rather than start one."""
        return np.array(
            [
                not self.library.id_to_piece(piece_id).startswith(_SPACE_MARK)
                for piece_id in range(self.size)
            ]
        )

    def encode(self, text: Column | str, check: bool = True) -> Column:
        """Encode the full text as piece ids, without BOS or EOS. A null or empty text yields an empty array.

        If ``check`` is set, every text is also encoded with ``sentencepiece``, and any mismatch fails the job.
        """

        def encode_pieces(texts: pa.Array) -> pa.Array:
            return self._encoded(texts, check)

        return make_sliced_udf(encode_pieces, "array<int>", _ENCODE_BYTES)(
            sanitize_text(text)
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode ids to text with ``sentencepiece``. Null ids are skipped, and a null array yields an empty string."""
        return make_sliced_udf(self._decoded, "string")(
            F.coalesce(as_column(ids), F.array()).cast("array<int>")
        )

    def round_trip(self, text: Column | str, check: bool = True) -> Column:
        """Return a struct of the text's ``ids`` and the text ``decoded`` from them.

        This uses one Python worker per task, whereas separate :meth:`encode` and :meth:`decode` calls use two.
        """

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self._encoded(texts, check)
            return pa.StructArray.from_arrays(
                [ids, self._decoded(ids)], ["ids", "decoded"]
            )

        return make_sliced_udf(
            encode_and_decode, "ids array<int>, decoded string", _ENCODE_BYTES
        )(sanitize_text(text))

    def encode_batch(self, texts: list[str]) -> pa.ListArray:
        """Encode each text as piece ids. Intended for code that is already running inside a task."""
        words, word_offsets = _split_into_words(
            pa.array(self.library.normalize(texts), pa.large_string())
        )
        dict_encoded = words.dictionary_encode()
        ids = self._encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(get_offsets(ids)[word_offsets], ids.values)

    def _encoded(self, texts: pa.Array, check: bool) -> pa.ListArray:
        strings = texts.to_pylist()
        ids = self.encode_batch(strings)
        if check:
            self._check(strings, ids)
        return ids

    def _decoded(self, id_lists: pa.Array) -> pa.Array:
        rows = [row.values.drop_null().to_numpy() for row in id_lists]
        return pa.array(self.library.decode(rows, num_threads=1), pa.string())

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        code_points = np.frombuffer(
            get_utf8_buffer(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        offsets = offsets_from_lengths(pc.utf8_length(words).to_numpy())
        symbols = self._merges.apply(code_points, offsets)

        # Byte fallback: encode each out-of-vocabulary character as the pieces for its UTF-8 bytes.
        is_oov = symbols >= self.size
        oov_code_points = symbols[is_oov] - self.size
        lengths = (symbols >= 0).astype(np.int64)
        lengths[is_oov] = np.searchsorted(
            (0, 0x80, 0x800, 0x10000), oov_code_points, "right"
        )
        ids = np.repeat(symbols, lengths)
        oov_bytes = oov_code_points.astype("<u4").tobytes().decode("utf-32-le").encode()
        ids[ids >= self.size] = self._byte_ids[np.frombuffer(oov_bytes, np.uint8)]
        return pa.ListArray.from_arrays(offsets_from_lengths(lengths)[offsets], ids)

    def _check(self, texts: list[str], ids: pa.ListArray) -> None:
        ids_per_text = np.split(ids.values.to_numpy(), get_offsets(ids)[1:-1])
        for text, actual, expected in zip(
            texts, ids_per_text, self.library.encode_as_numpy(texts, num_threads=1)
        ):
            if not np.array_equal(actual, expected):
                raise EncodingMismatch(
                    f"the library gives other ids for the text that begins with {text[:80]!r}"
                )


def _split_into_words(normalized: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each run of space markers. Return the words and each text's offsets into them."""
    data, offsets = get_utf8_buffer(normalized)
    first_byte, second_byte, third_byte = _SPACE_MARK.encode()
    marker_offsets = np.flatnonzero(
        (data[:-2] == first_byte)
        & (data[1:-1] == second_byte)
        & (data[2:] == third_byte)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[marker_offsets[np.diff(marker_offsets, prepend=-4) != 3]] = is_boundary[
        offsets
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words, np.searchsorted(boundaries, offsets)

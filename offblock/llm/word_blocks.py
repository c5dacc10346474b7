"""Tokenize a corpus into blocks of subword ids, with exact corpus-wide word counts.

Documents are hash-partitioned into *blocks* of bounded size. Each block's distinct words and their counts are shuffled
to *buckets* by word hash. A bucket aggregates the counts, tokenizes each word once for the whole corpus, and returns
the results to each block in request order. Even the most frequent word is therefore shuffled only once per block, and
no task or broadcast ever holds the whole vocabulary.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.llm.batches import (
    fibonacci_hash,
    offsets_from_lengths,
    get_offsets,
    iter_slices,
    get_utf8_buffer,
)
from offblock.llm.pieces import PieceModel

# Storage dtype for a block's packed subword ids.
PIECE_DTYPE = np.dtype("<u2")

# The block columns that hold the tokenized text.
SPELLING_COLUMNS = ("words", "lengths", "spellings")

_LOOKUP_REQUEST_SCHEMA = "block long, bucket long, words binary, counts binary"
_LOOKUP_RESPONSE_SCHEMA = "block long, bucket long, counts binary, lengths binary, pieces binary, new_words long"
_BLOCK_SCHEMA = (
    "block long, doc_id array<long>, held_out array<boolean>, n_words array<long>, n_known_words array<long>, "
    "log_counts array<double>, n_pieces array<long>, words binary, counts binary, lengths binary, spellings binary, "
    "train_piece_counts array<long>, new_words long"
)
_WORD_BATCH_SIZE = 1 << 16
_SPLIT_BYTES = 1 << 18
_HASH_BASE = 0x01000193


def in_blocks(
    documents: DataFrame, tokenizer: PieceModel, num_blocks: int
) -> DataFrame:
    """Tokenize documents into one row per block. Expects a nullable ``doc_id`` and non-null ``held_out`` and ``text``.

    Array columns hold each document's id, ``held_out``, ``n_words``, ``n_known_words`` (words seen in training),
    ``log_counts`` (the sum of log10(training count + 1) over its words) and ``n_pieces``. Unpack the text with
    :func:`get_block_pieces` and :func:`get_word_stats`. ``train_piece_counts`` holds each subword id's frequency in the
    block's training documents. Summing ``new_words`` over all blocks gives the number of distinct training words.
    Only ASCII letters are lowercased.
    """
    # Capture the size separately so tasks that need nothing else avoid loading the tokenizer.
    vocab_size = tokenizer.size
    if vocab_size > np.iinfo(PIECE_DTYPE).max:
        raise ValueError(
            f"the vocabulary has {vocab_size} pieces, more than a block can pack"
        )

    def build_lookup_requests(block: pa.Table) -> pa.Table:
        words = _EncodedWords(block, num_blocks)
        buckets, bucket_starts = np.unique(words.buckets, return_index=True)
        words_by_bucket = pa.ListArray.from_arrays(
            np.append(bucket_starts, len(words.order)), words.distinct.take(words.order)
        )
        return pa.table(
            {
                "block": np.full(len(buckets), block["block"][0].as_py()),
                "bucket": buckets,
                "words": pc.binary_join(words_by_bucket, " ").cast(pa.binary()),
                "counts": _pack_arrays(
                    words.train_counts().astype("<u4"), get_offsets(words_by_bucket)
                ),
            }
        )

    def resolve_lookup_requests(requests: pa.Table) -> pa.Table:
        requested_words = pc.split_pattern(requests["words"].combine_chunks(), b" ")
        encoded = requested_words.flatten().dictionary_encode()
        offsets = get_offsets(requested_words)
        codes = encoded.indices.to_numpy()
        totals = np.bincount(codes, _unpack_arrays(requests["counts"], "<u4")).astype(
            "<i8"
        )
        batches = (
            encoded.dictionary[start : start + _WORD_BATCH_SIZE]
            for start in range(0, len(encoded.dictionary), _WORD_BATCH_SIZE)
        )
        tokenized = pa.concat_arrays(
            [
                tokenizer.encode_batch(batch.cast(pa.string()).to_pylist())
                for batch in batches
            ]
        )
        pieces, byte_offsets = get_utf8_buffer(
            _pack_arrays(
                tokenized.values.to_numpy().astype(PIECE_DTYPE), get_offsets(tokenized)
            ).take(codes)
        )
        is_first_block = (
            np.arange(len(requests)) == requests["block"].to_numpy().argmin()
        )
        responses = {
            "counts": _pack_arrays(totals[codes], offsets),
            "lengths": _pack_arrays(
                np.diff(get_offsets(tokenized)).astype("<u4")[codes], offsets
            ),
            "pieces": _pack_arrays(pieces, byte_offsets[offsets]),
            "new_words": np.count_nonzero(totals) * is_first_block,
        }
        return pa.table(
            {"block": requests["block"], "bucket": requests["bucket"], **responses}
        )

    def assemble_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        words = _EncodedWords(block, num_blocks)
        responses = responses.sort_by("bucket")
        inverse_order = np.empty(len(words.order), np.intp)
        inverse_order[words.order] = np.arange(len(words.order))
        word_indices = inverse_order[words.codes]
        counts = _unpack_arrays(responses["counts"], "<i8")
        lengths = _unpack_arrays(responses["lengths"], "<u4")
        piece_ids = _unpack_arrays(responses["pieces"], PIECE_DTYPE)
        piece_counts = np.bincount(
            piece_ids, np.repeat(words.train_counts(), lengths), vocab_size
        )
        row = {
            "block": block["block"][0].as_py(),
            "doc_id": pa.scalar(words.doc_ids.to_pylist(), pa.list_(pa.int64())),
            "held_out": ~words.is_training,
            "n_words": words.n_words,
            "n_known_words": words.sums((counts > 0)[word_indices], np.int64),
            "log_counts": words.sums(np.log10(counts + 1.0)[word_indices], np.float64),
            "n_pieces": words.sums(lengths[word_indices], np.int64),
            "words": word_indices.astype("<i4", copy=False).tobytes(),
            "counts": counts.tobytes(),
            "lengths": lengths.tobytes(),
            "spellings": piece_ids.tobytes(),
            "train_piece_counts": piece_counts.astype(np.int64),
            "new_words": responses["new_words"].to_numpy().sum(),
        }
        return pa.table({name: [value] for name, value in row.items()})

    # Hash the text when the id is null, so null ids do not skew a single block.
    block_id = F.pmod(
        F.coalesce(
            F.when(F.isnull("doc_id"), F.xxhash64("text")), F.xxhash64("doc_id")
        ),
        num_blocks,
    )
    keyed_df = documents.select("doc_id", "held_out", "text", block_id.alias("block"))
    requests_df = keyed_df.groupBy("block").applyInArrow(
        build_lookup_requests, _LOOKUP_REQUEST_SCHEMA
    )
    responses_df = requests_df.groupBy("bucket").applyInArrow(
        resolve_lookup_requests, _LOOKUP_RESPONSE_SCHEMA
    )
    return (
        keyed_df.groupBy("block")
        .cogroup(responses_df.groupBy("block"))
        .applyInArrow(assemble_block, _BLOCK_SCHEMA)
    )


def get_block_pieces(
    block: pa.RecordBatch, doc_mask: np.ndarray, id_map: np.ndarray
) -> np.ndarray:
    """Return the concatenated subword ids of a block's selected documents, remapped through ``id_map``."""
    offsets = offsets_from_lengths(_read_array(block, "lengths", "<u4"))
    piece_ids = _read_array(block, "spellings", PIECE_DTYPE)
    word_indices = _read_array(block, "words", "<i4")[
        np.repeat(doc_mask, block["n_words"].flatten().to_numpy())
    ]
    return get_utf8_buffer(_pack_arrays(id_map[piece_ids], offsets).take(word_indices))[
        0
    ].view(id_map.dtype)


def get_word_stats(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the subword count and training frequency for each word occurrence in a block."""
    word_indices = _read_array(block, "words", "<i4")
    return (
        _read_array(block, "lengths", "<u4")[word_indices],
        _read_array(block, "counts", "<i8")[word_indices],
    )


def _read_array(
    block: pa.RecordBatch, column: str, dtype: np.dtype | str
) -> np.ndarray:
    return np.frombuffer(block[column][0].as_buffer(), dtype)


class _EncodedWords:
    """A block's words, dictionary-encoded as ``codes`` into ``distinct``, independent of input row order.

    ``order`` sorts the distinct words by bucket, and ``buckets`` holds their bucket ids in that order.
    """

    def __init__(self, block: pa.Table, num_buckets: int) -> None:
        block = block.sort_by(
            [(name, "ascending") for name in ("doc_id", "held_out", "text")]
        )
        self.doc_ids = block["doc_id"]
        self.is_training = ~block["held_out"].to_numpy()
        self.n_words, self.distinct, self.codes = _dictionary_encode_words(
            block["text"].combine_chunks().cast(pa.string())
        )
        bucket_ids = _hash_words(self.distinct) % num_buckets
        self.order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(num_buckets)), kind="stable"
        )
        self.buckets = bucket_ids[self.order]
        # Release the text copies, or Arrow's pool would retain their memory for the lifetime of the worker.
        del block
        pa.default_memory_pool().release_unused()

    def train_counts(self) -> np.ndarray:
        """Return each distinct word's frequency in the training documents, arranged by ``order``."""
        return np.bincount(
            self.codes[np.repeat(self.is_training, self.n_words)],
            minlength=len(self.order),
        )[self.order]

    def sums(self, values: np.ndarray, dtype: type) -> np.ndarray:
        """Sum per-word values by document."""
        sums = np.zeros(len(self.n_words), dtype)
        has_words = self.n_words > 0
        sums[has_words] = np.add.reduceat(
            values, offsets_from_lengths(self.n_words)[:-1][has_words], dtype=dtype
        )
        return sums


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return the word count per text, the dictionary of distinct words, and each word's dictionary index."""
    n_words, is_short, short_words, long_words = zip(
        *(_split_words(texts[rows]) for rows in iter_slices(texts, _SPLIT_BYTES))
    )
    short_encoded, long_encoded = (
        pa.chunked_array(chunks).dictionary_encode().combine_chunks()
        for chunks in (short_words, long_words)
    )
    is_short = np.concatenate(is_short)
    codes = np.empty(len(is_short), np.int32)
    codes[np.flatnonzero(is_short)] = short_encoded.indices.to_numpy()
    codes[np.flatnonzero(~is_short)] = long_encoded.indices.to_numpy() + len(
        short_encoded.dictionary
    )

    packed_bytes = (
        short_encoded.dictionary.to_numpy().astype("<u8").view(np.uint8).reshape(-1, 8)
    )
    short_dictionary = _pack_arrays(
        packed_bytes[np.arange(8) >= 8 - packed_bytes[:, :1]],
        offsets_from_lengths(packed_bytes[:, 0]),
    )
    return (
        np.concatenate(n_words),
        pa.concat_arrays([short_dictionary, long_encoded.dictionary]).view(pa.string()),
        codes,
    )


def _hash_words(words: pa.Array) -> np.ndarray:
    """Compute a polynomial hash over all bytes of each word. Words must be non-empty."""
    hashes = np.empty(len(words), np.int64)
    for rows in iter_slices(words, _SPLIT_BYTES):
        data, offsets = get_utf8_buffer(words[rows])
        positions = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
        weights = np.full(positions.max() + 1, _HASH_BASE, np.uint32).cumprod(
            dtype=np.uint32
        )
        hashes[rows] = fibonacci_hash(
            np.add.reduceat(
                weights.take(positions) * data, offsets[:-1], dtype=np.uint32
            ),
            24,
        )
    return hashes


def _split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array, pa.Array]:
    """Return the word count per text, a short-word mask, the short words as integers, and the long words as bytes.

    Integer lookups are much cheaper than string lookups. A word of up to seven bytes packs losslessly into a uint64,
    with its length in the lowest byte and its content in the highest bytes.
    """
    data, offsets = get_utf8_buffer(
        pc.binary_join_element_wise(" ", pc.ascii_lower(texts), " " * 8, "")
    )
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    is_short = lengths < 8
    short_indices = np.flatnonzero(is_short)
    short_lengths = lengths[short_indices].view(np.uint64)
    windows = sliding_window_view(data, 8).view("<u8")[:, 0]
    short_words = pa.array(
        windows[starts[short_indices]] << 64 - 8 * short_lengths | short_lengths
    )
    words_and_gaps = _pack_arrays(data, np.append(boundaries, len(data)))
    long_words = words_and_gaps.take(2 * np.flatnonzero(~is_short))
    return np.diff(np.searchsorted(starts, offsets)), is_short, short_words, long_words


def _pack_arrays(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack slices of a numeric array as binary values to avoid per-element serialization in Spark."""
    byte_offsets = pa.py_buffer((offsets * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def _unpack_arrays(packed: pa.ChunkedArray, dtype: np.dtype | str) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)

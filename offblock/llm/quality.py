"""Text quality classifier: an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented as a set of hashed n-grams. Each binary feature is scaled by its log-count ratio between the
two classes, and a linear model with hinge loss is fitted by dual coordinate descent (Hsieh et al., 2008).
The ratios are computed over all labelled rows. Scoring takes a single pass with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.llm.batches import (
    fibonacci_hash,
    make_sliced_udf,
    offsets_from_lengths,
    get_padded_utf8,
    byte_trigrams,
    sanitize_text,
)
from offblock.llm.counts import count_features_by_label

MAX_EXAMPLES = 10_000

# The score at the decision boundary. Texts scoring at or above it are classified as high quality.
THRESHOLD = 0.5

_FEATURE_BITS = 18
_FEATURES = 1 << _FEATURE_BITS

# Byte classes that make up a word shape, one bit each. All other ASCII bytes are symbols.
_BYTE_KINDS = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:'\"-()",
    b"!?",
    bytes(range(128, 256)),
)
_SYMBOL, _REPEATED = 1 << 6, 1 << 7
_KIND_BITS = {
    byte: 1 << bit for bit, byte_class in enumerate(_BYTE_KINDS) for byte in byte_class
}
_KIND_OF_BYTE = np.uint8(
    [
        0 if bytes([byte]).isspace() else _KIND_BITS.get(byte, _SYMBOL)
        for byte in range(256)
    ]
)

# Maps a margin of 1, the training target for every example, to a score of 0.95.
_SCORE_SLOPE = 3.0

_MAX_EPOCHS = 50
_TOLERANCE = 0.05


@dataclass(frozen=True)
class QualityModel:
    """Linear model with one weight per hashed n-gram, premultiplied by its log-count ratio."""

    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Score the full text from 0 to 1, where higher means better quality. Null is scored as an empty string."""

        def quality_score(texts: pa.Array) -> pa.Array:
            row_ids, features = _extract_ngrams(texts)
            margins = (
                np.bincount(row_ids, self.weights[features])
                / np.sqrt(np.bincount(row_ids))
                + self.bias
            )
            return pa.array(0.5 + 0.5 * np.tanh(0.5 * _SCORE_SLOPE * margins))

        return make_sliced_udf(quality_score, "double")(sanitize_text(text))


def fit(
    examples: DataFrame,
    text_col: str = "text",
    label_col: str = "quality",
    *,
    max_examples: int = MAX_EXAMPLES,
    penalty: float = 1.0,
) -> QualityModel:
    """Train a binary classifier on texts labelled 0 or 1. Rows with a null or any other label are ignored.

    Support vectors are chosen from at most ``max_examples`` distinct examples, sampled by a hash of their text, so the
    model is independent of row order and partitioning. Duplicate rows each count towards the log-count ratios.
    ``penalty`` is the cost of a margin violation. With no examples, every text scores 0.5. The examples are scanned
    three times, so they should be cheap to re-read.
    """
    labelled = examples.filter(F.col(label_col).isin(0, 1)).select(
        sanitize_text(text_col).alias("text"),
        F.col(label_col).cast("int").alias("label"),
    )
    counts = count_features_by_label(
        labelled,
        "text",
        F.col("label"),
        lambda texts: _extract_ngrams(texts)[1],
        _FEATURES,
        2,
    )
    pos_counts, neg_counts = (
        1 + counts.get(label, np.zeros(_FEATURES)) for label in ("1", "0")
    )
    log_ratios = np.log(pos_counts / pos_counts.sum()) - np.log(
        neg_counts / neg_counts.sum()
    )

    sample = _sample_examples(labelled, max_examples)
    features = [row.values.to_numpy() for row in sample["features"]]
    weights, bias = dual_coordinate_descent(
        features, log_ratios, 2.0 * sample["label"].to_numpy() - 1, penalty
    )
    return QualityModel(weights * log_ratios, bias)


def dual_coordinate_descent(
    features: list[np.ndarray], scales: np.ndarray, signs: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize ``(|w|^2 + b^2) / 2 + penalty * sum(hinge losses)``.

    An example's vector holds the ``scales`` of its features, divided by the square root of its feature count. Each step
    solves exactly for one example's dual variable and updates the weights along that example's vector.
    """
    weights = np.zeros(len(scales))
    bias = 0.0
    duals = np.zeros(len(features))
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_violation = 0.0
        for row in rng.permutation(len(features)):
            indices = features[row]
            values = scales[indices] / np.sqrt(len(indices))
            gradient = signs[row] * (weights[indices] @ values + bias) - 1
            step = (
                min(max(duals[row] - gradient / (values @ values + 1), 0.0), penalty)
                - duals[row]
            )
            if step:
                duals[row] += step
                weights[indices] += step * signs[row] * values
                bias += step * signs[row]
                max_violation = max(max_violation, abs(gradient))
        if max_violation < _TOLERANCE:
            break
    return weights, float(bias)


def _sample_examples(labelled: DataFrame, max_examples: int) -> pa.Table:
    """Return the labels and features of the rows with the smallest hashes. Only hashes are ranked, to avoid shuffling text."""

    def extract_features(texts: pa.Array) -> pa.Array:
        row_ids, features = _extract_ngrams(texts)
        return pa.ListArray.from_arrays(
            offsets_from_lengths(np.bincount(row_ids)), features.astype(np.int32)
        )

    ranked = labelled.withColumn("rank", F.xxhash64("text", "label"))
    max_rank = (
        ranked.select("rank")
        .distinct()
        .orderBy("rank")
        .limit(max_examples)
        .agg(F.max("rank"))
        .first()[0]
    )
    sampled = ranked.filter(F.col("rank") <= F.lit(max_rank)).dropDuplicates(["rank"])
    featurized = sampled.select(
        "rank",
        "label",
        make_sliced_udf(extract_features, "array<int>")("text").alias("features"),
    )
    return featurized.toArrow().sort_by("rank")


def _extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (row index, feature) pairs as two arrays. Every text has at least one feature.

    Features are byte trigrams and word-shape n-grams of length one to three. A shape encodes which byte classes a word
    contains and whether it repeats the previous word, so it generalizes to words unseen in training.
    """
    data, row_ids = get_padded_utf8(texts, b"  ")
    trigrams = byte_trigrams(data)
    byte_classes = _KIND_OF_BYTE[data]
    in_word = byte_classes > 0
    word_starts = np.flatnonzero(in_word[1:] > in_word[:-1]) + 1
    shapes = np.bitwise_or.reduceat(byte_classes, word_starts).astype(np.uint32)
    word_row_ids = row_ids[word_starts - 2]
    word_hashes = np.add.reduceat(
        np.square(fibonacci_hash(trigrams, 24)) * in_word[1:-1], word_starts - 1
    )
    is_same_row = word_row_ids[1:] == word_row_ids[:-1]
    shapes[1:][is_same_row & (word_hashes[1:] == word_hashes[:-1])] |= _REPEATED

    ngram_groups = [(row_ids, trigrams)]
    shape_ngrams = shapes
    for length in (1, 2, 3):
        ngram_groups.append((word_row_ids, shape_ngrams | np.uint32(length << 24)))
        shape_ngrams = np.concatenate(
            (shapes[:1], shapes[1:] | (shape_ngrams[:-1] << 8) * is_same_row)
        )
    keys = np.concatenate(
        [
            ids.astype(np.uint32) << _FEATURE_BITS
            | fibonacci_hash(ngrams, _FEATURE_BITS)
            for ids, ngrams in ngram_groups
        ]
    )
    keys.sort()
    keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))].astype(np.int64)
    return keys >> _FEATURE_BITS, keys & (_FEATURES - 1)

"""Tests for SentencePiece encoding and decoding against the reference library."""

from __future__ import annotations

import hashlib

import hypothesis
import numpy as np
import pytest
from hypothesis import strategies as st
from pyspark.errors import PythonException

from offblock.llm import jobs
from offblock.llm.agenda import MergeTable
from offblock.llm.batches import configure_arrow_batch_size
from offblock.llm.pieces import MODEL_DIR_ENV_VAR, PieceModel
from offblock.sources.local import from_rows
from tests.llm.made_up import make_edge_case_documents, with_clashing_columns
from tests.support import assert_same_rows, settings

FRAGMENTS = [
    " ",
    "  ",
    " " * 17,
    "▁",
    "\n",
    "\r",
    "the",
    "ing",
    "tion",
    "a",
    "aa" * 30,
    "=" * 60,
    *"é漢🙂1",
]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)


@hypothesis.settings(max_examples=300, deadline=None, database=None)
@hypothesis.given(texts=st.lists(TEXTS, min_size=1, max_size=6))
def test_batch_encoding_matches_library(pieces, texts):
    assert pieces.encode_batch(texts).to_pylist() == pieces.library.encode(texts)


@pytest.mark.parametrize("repeats", [1, 40], ids=["in step", "with a heap"])
def test_merges_highest_scoring_pair_first_and_leftmost_on_ties(repeats):
    scores = {"a": 0.0, "b": 0.0, "c": 0.0, "aa": -3.0, "ab": -2.0, "bc": -1.0}
    merges = MergeTable(
        {
            piece: (piece_id, score)
            for piece_id, (piece, score) in enumerate(scores.items())
        },
        len(scores),
    )
    text = "abc-aaa-" * repeats
    symbols = merges.apply(
        np.array([ord(character) for character in text]), np.array([0, len(text)])
    )
    tokens = [
        list(scores)[symbol] if symbol < 6 else chr(symbol - 6)
        for symbol in symbols
        if symbol >= 0
    ]
    assert tokens == ["a", "bc", "-", "aa", "a", "-"] * repeats


def test_edge_case_texts_round_trip(spark, pieces):
    df = with_clashing_columns(make_edge_case_documents(spark)).withColumn(
        "ids", pieces.encode("text", check=False)
    )
    for text, ids, decoded in df.select("text", "ids", pieces.decode("ids")).collect():
        assert ids == pieces.library.encode(text or "")
        assert decoded == (text or "").replace("▁", " ")
    assert_same_rows(
        df.select(pieces.round_trip("text").alias("trip")).select("trip.*"),
        df.select("ids", pieces.decode("ids")).collect(),
    )
    assert df.limit(0).select(pieces.decode("ids")).isEmpty()


def test_handles_invalid_utf8_and_null_ids(spark, pieces):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    invalid_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert invalid_df.select(pieces.decode(pieces.encode("text"))).first()[0] == "a�b"
    ids_df = from_rows(
        spark,
        [(None,), ([],), ([1, None, *pieces.library.encode("hi"), 2],)],
        "ids array<long>",
    )
    assert_same_rows(ids_df.select(pieces.decode("ids")), [("",), ("",), ("hi",)])


def test_encoding_mismatch_with_library_fails_job(spark):
    corrupted_model = PieceModel()
    corrupted_model._merges = MergeTable({"▁": (300, 0.0)}, corrupted_model.size)
    with pytest.raises(PythonException, match="EncodingMismatch"):
        spark.sql("SELECT 'some text' AS text").select(
            corrupted_model.encode("text")
        ).collect()


def test_requires_model_directory(monkeypatch):
    monkeypatch.delenv(MODEL_DIR_ENV_VAR)
    with pytest.raises(ValueError, match=MODEL_DIR_ENV_VAR):
        PieceModel()


def test_job_checksums_match_library_output(spark, medium, documents, pieces):
    def make_expected_row(doc_id, text):
        ids = pieces.library.encode(text or "")
        texts = ",".join(map(str, ids)), pieces.library.decode(ids)
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    rows = documents.select("doc_id", "text").collect()
    assert_same_rows(
        jobs.sentencepiece_round_trip(spark, medium),
        [make_expected_row(*row) for row in rows],
    )


def test_reduces_arrow_batch_size_unless_explicitly_configured(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with settings(spark, {config_key: "50m"}):
        configure_arrow_batch_size(spark)
        assert spark.conf.get(config_key) == "50m"
        spark.conf.unset(config_key)
        configure_arrow_batch_size(spark)
        assert spark.conf.get(config_key) == "3m"

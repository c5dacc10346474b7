"""Tests for quartile digests against a byte-by-byte reference, and for digest distance and similarity."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import functions as F

from offblock.llm import digests, jobs
from offblock.sources.local import from_rows
from tests.llm.made_up import make_edge_case_documents, with_clashing_columns
from tests.support import assert_same_rows


def reference_digest(text: str | None) -> str:
    data, counts = (text or "").encode(), [0] * 256
    triplets = [(int(mask), int(multiplier)) for mask, multiplier in digests._TRIPLETS]
    window = 0
    for byte in data + bytes(4):
        window = (window << 8 | byte) % 2**40
        for mask, multiplier in triplets:
            counts[(window & mask) * multiplier % 2**64 >> 56] += 1
    quartiles = [sorted(counts)[index] for index in (63, 127, 191)]
    header = [
        int(4 * math.log2(len(data) + 1)),
        *(16 * value // max(quartiles[2], 1) for value in quartiles[:2]),
    ]
    codes = "".join(str(sum(count > value for value in quartiles)) for count in counts)
    return f"{bytes(header).hex()}{int(codes, 4):0128x}"


def test_batched_edge_case_digests_match_reference(spark):
    df = with_clashing_columns(make_edge_case_documents(spark)).coalesce(1)
    assert all(
        digest == reference_digest(text)
        for text, digest in df.select("text", digests.compute_digest("text")).collect()
    )
    assert df.limit(0).select(digests.compute_digest("text")).isEmpty()


def test_similarity_decreases_as_more_text_is_replaced(spark, documents):
    texts = [
        row.text[:2000]
        for row in documents.filter("length(text) > 2000").limit(40).collect()
    ]
    pairs = itertools.pairwise(texts)
    prefix_lengths = (2000, 1950, 1000, 0)
    edits = [
        (length, text, text[:length] + other[length:])
        for text, other in pairs
        for length in prefix_lengths
    ]
    df = from_rows(spark, edits, "kept int, text string, edited string")
    scored_df = df.withColumn(
        "likeness",
        digests.digest_similarity(
            digests.compute_digest("text"), digests.compute_digest("edited")
        ),
    )
    means = dict(scored_df.groupBy("kept").agg(F.avg("likeness")).collect())
    assert 1 == means[2000] > means[1950] > 0.85 > means[1000] > means[0] + 0.2


def test_difference_is_bounded_symmetric_and_null_for_invalid_digests(spark):
    low = "00" * 67
    high = "ff" * 67
    near = "01" + "00" * 65 + "1b"
    pairs = [
        (low, low, 0),
        (low, near, 4 + 1 + 2 + 6),
        (low, high, digests.MAX_DIFFERENCE),
    ]
    pairs += [(low, invalid, None) for invalid in (None, "", "00", "no digest")]
    df = from_rows(spark, [pair[:2] for pair in pairs], "a string, b string")
    result_df = df.select(
        "a", "b", digests.difference("a", "b"), digests.difference("b", "a")
    )
    assert_same_rows(result_df, [(*pair, pair[2]) for pair in pairs])


def test_job_produces_same_digest_for_identical_texts(spark, medium, documents):
    joined_df = jobs.document_digests(spark, medium).join(documents, "doc_id")
    assert joined_df.count() == documents.count()
    assert (
        joined_df.select("text", "fingerprint").distinct().count()
        == joined_df.select("text").distinct().count()
    )

"""Gradient and probability checks for the attention model, and word count tests against reference SQL."""

from __future__ import annotations

import itertools
import math
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from offblock.llm import attention, jobs, lm_scoring, word_blocks
from offblock.llm.attention import (
    BOUNDARY,
    UNSEEN,
    AttentionNetwork,
    ModelShape,
    TokenWindows,
)
from offblock.llm.definitions import WORD_FREQUENCY_SCORES
from offblock.llm.lm_scoring import TrainingConfig, score_documents
from tests.llm.made_up import make_edge_case_documents, with_clashing_columns
from tests.support import assert_same_rows

SHAPE = ModelShape(width=6, window=5, stride=3)
TOKENS = 22
SHORT_TRAINING = TrainingConfig(phases=2, steps=4, block_bytes=100_000)


@pytest.fixture(scope="module")
def network() -> AttentionNetwork:
    return AttentionNetwork(np.array([0, *range(1, TOKENS - 1), 0]), 5, SHAPE)


@pytest.fixture(scope="module")
def parameters(network) -> np.ndarray:
    return np.random.default_rng(1).normal(0, 0.5, len(network.initial(0)))


def assert_counts_match_reference(scores_df, documents_df, held_out) -> None:
    connection = duckdb.connect()
    connection.register(
        "documents",
        documents_df.select("doc_id", "text", held_out.alias("held_out")).toArrow(),
    )
    grouped = scores_df.groupBy("doc_id", "held_out")
    result_df = grouped.agg(
        F.sum("n_tokens"), F.sum("n_known"), F.max("train_tokens"), F.sum("base_score")
    )
    assert_same_rows(result_df, connection.sql(WORD_FREQUENCY_SCORES).fetchall())


def test_gradient_matches_finite_differences(network, parameters):
    batch = TokenWindows(
        np.random.default_rng(2).integers(1, TOKENS, 30), np.array([11, 0, 19]), SHAPE
    )[:]
    gradient = np.zeros_like(parameters)
    network.log_probabilities(
        network.named(parameters), *batch, network.named(gradient)
    )

    def loss(perturbed: np.ndarray) -> float:
        return -network.log_probabilities(network.named(perturbed), *batch).sum()

    numerical_gradient = [
        (loss(parameters + step) - loss(parameters - step)) / 2e-6
        for step in 1e-6 * np.eye(len(parameters))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-5)


def test_next_token_probabilities_sum_to_one_and_ignore_future_tokens(
    network, parameters
):
    weights = network.named(parameters)
    targets = np.repeat(np.arange(TOKENS)[:, None], 3, axis=1)
    log_probs, perturbed_log_probs = (
        network.log_probabilities(
            weights, np.tile([4, 9, 2, fourth_token, 7], (TOKENS, 1)), targets
        )
        for fourth_token in (5, 6)
    )
    assert np.exp(log_probs).sum(axis=0) == pytest.approx([1, 1, 1])
    assert np.isclose(log_probs, perturbed_log_probs).all(axis=0).tolist() == [
        True,
        False,
        False,
    ]


def test_overlapping_windows_score_each_token_and_end_boundary_once(
    network, parameters
):
    texts = [list(range(2, 2 + length)) for length in (0, 1, 2, 3, 4, 17)]
    windows = TokenWindows(
        np.concatenate(texts).astype(int),
        np.array([len(text) for text in texts]),
        SHAPE,
    )
    inputs, targets = windows[:]
    assert targets[targets >= 0].tolist() == [
        token for text in texts for token in (*text, BOUNDARY)
    ]
    assert inputs[-2:].tolist() == [[11, 12, 13, 14, 15], [14, 15, 16, 17, 18]]
    unbatched_scores = [
        network.score(
            parameters, TokenWindows(np.array(text, int), np.array([len(text)]), SHAPE)
        )[0]
        for text in texts
    ]
    assert network.score(parameters, windows) == pytest.approx(unbatched_scores)


def test_default_context_exceeds_half_a_window():
    shape, text = ModelShape(), np.arange(2, 102)
    inputs, targets = TokenWindows(text, np.array([len(text)]), shape)[:]
    context_lengths = np.cumsum(inputs != BOUNDARY, axis=1)[:, -shape.stride :][
        targets >= 0
    ]
    assert context_lengths[: shape.stride].tolist() == list(range(shape.stride))
    assert context_lengths[shape.window :].min() > max(shape.window / 2, 8)


def test_attention_learns_dependencies_beyond_previous_token():
    rng = np.random.default_rng(3)
    shape = ModelShape()
    network = AttentionNetwork(np.ones(8, int), 1, shape)

    def make_alternating_windows(count: int) -> TokenWindows:
        return TokenWindows(
            np.tile(rng.integers(2, 10, (count, 2)), 20).ravel(),
            np.full(count, 40),
            shape,
        )

    trained_parameters = network.train(
        network.initial(0), make_alternating_windows(2000), np.linspace(0.05, 0, 200), 0
    )
    assert network.score(
        trained_parameters, make_alternating_windows(50)
    ).mean() / 40 > 0.3 * math.log10(1 / 8)


def test_job_counts_match_reference_and_model_learns(spark, medium, documents):
    scores_df = jobs.language_model_scores(spark, medium).cache()
    assert_counts_match_reference(scores_df, documents, jobs.in_fold(7, 2))
    model_score, baseline_score = (
        scores_df.where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert model_score > 1.02 * baseline_score


def test_held_out_likelihood_exceeds_word_frequency_and_subword_baselines(
    spark, medium
):
    scores_pdf = jobs.language_model_scores(spark, medium).where("held_out").toPandas()
    assert (scores_pdf.score > scores_pdf.base_score).mean() > 0.9
    assert scores_pdf.score.sum() > 0.97 * max(
        scores_pdf.base_score.sum(), scores_pdf.subword_score.sum()
    )


def test_per_word_penalty_is_bounded_for_long_or_foreign_words(spark, pieces):
    # Synthetic held-out words that tokenize to many subwords, no subwords, or the subwords of two words.
    texts = ["the cat sat on the mat"] * 20 + [
        "zq7x" * 500,
        "天地玄黄宇宙洪荒" * 20,
        "the \x01 cat",
        "the▁cat",
        None,
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in score_documents(
        df, pieces, F.expr("doc_id >= 20"), SHORT_TRAINING
    ).collect():
        assert row.base_score - row.n_tokens * math.log10(2) <= row.score < 0


def test_next_word_probabilities_sum_to_one():
    network = AttentionNetwork(
        np.array([400, 300, 20, 10]), 50, SHAPE, np.array([False, False, True, True])
    )
    start_tokens, continuation_tokens = np.split(network.token_of_piece, 2)
    suffixes = [
        suffix
        for length in range(6)
        for suffix in itertools.product(continuation_tokens, repeat=length)
    ]
    words = [
        (),
        *[(first, *suffix) for first in (UNSEEN, *start_tokens) for suffix in suffixes],
    ]
    texts = [(start_tokens[0], continuation_tokens[0], *word) for word in words]
    output = network.read(
        network.initial(0),
        TokenWindows(np.concatenate(texts), np.array([*map(len, texts)]), SHAPE),
    )
    log_probs = output.word_logs(
        np.concatenate([(2, len(word), 1) for word in words])
    ).reshape(-1, 3)
    assert np.exp(log_probs[:, 1]).sum() + np.exp(log_probs[0, 2]) == pytest.approx(
        1, abs=1e-5
    )


def test_held_out_texts_do_not_affect_training_and_score_lower_when_reversed(
    documents, pieces
):
    subset_df = documents.where("doc_id < 300")
    config = TrainingConfig(phases=2, steps=64)
    reversed_df = subset_df.withColumn(
        "text", F.expr("IF(doc_id < 20, reverse(text), text)")
    )
    before, after = (
        dict(
            score_documents(df, pieces, F.expr("doc_id < 20"), config)
            .select("doc_id", "score")
            .collect()
        )
        for df in (subset_df, reversed_df.repartition(3))
    )
    assert all(
        after[doc_id] < score if doc_id < 20 else after[doc_id] == pytest.approx(score)
        for doc_id, score in before.items()
    )


@pytest.mark.parametrize("held_out", ["doc_id % 2 = 0", "true"])
def test_edge_case_rows_have_exact_counts_and_finite_scores(spark, pieces, held_out):
    df = with_clashing_columns(make_edge_case_documents(spark))
    scores_df = score_documents(df, pieces, F.expr(held_out), SHORT_TRAINING).cache()
    assert_counts_match_reference(scores_df, df, F.expr(f"({held_out}) IS TRUE"))
    assert [-math.inf < row.score < 0 for row in scores_df.collect()] == [
        True
    ] * df.count()


@pytest.mark.parametrize(
    ("kept", "count"), [("false", 0), ("doc_id < 3", 3)], ids=["no rows", "no words"]
)
def test_handles_empty_corpus(spark, pieces, kept, count):
    scores_df = score_documents(
        make_edge_case_documents(spark).where(kept),
        pieces,
        F.lit(False),
        SHORT_TRAINING,
    )
    assert [(row.n_tokens, row.train_tokens) for row in scores_df.collect()] == [
        (1, count)
    ] * count


def test_each_file_and_arrow_batch_holds_one_large_block(spark, documents, pieces):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    with mock.patch.object(
        lm_scoring, "_scored", wraps=lm_scoring._scored
    ) as score_spy:
        score_documents(
            documents.where("doc_id < 200"), pieces, F.lit(False), SHORT_TRAINING
        )
    blocks_df = score_spy.call_args.args[0]
    blocks_per_file = [
        count for _, count in blocks_df.groupBy("_metadata.file_path").count().collect()
    ]
    assert len(blocks_per_file) > 2 and set(blocks_per_file) == {1}

    large_blocks_df = blocks_df.coalesce(1).selectExpr(
        "repeat('x', int(4000000 + block))"
    )
    batch_sizes_df = large_blocks_df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
        "n long",
    )
    assert [row.n for row in batch_sizes_df.collect()] == blocks_per_file


def test_training_phases_have_no_empty_partitions_and_cover_every_block(
    documents, pieces
):
    with (
        mock.patch.object(
            lm_scoring, "_train_phase", wraps=lm_scoring._train_phase
        ) as train_spy,
        mock.patch.object(lm_scoring, "_scored", wraps=lm_scoring._scored) as score_spy,
    ):
        score_documents(
            documents.where("doc_id < 200"), pieces, F.lit(False), SHORT_TRAINING
        )
    trained_block_ids = []
    for call in train_spy.call_args_list:
        assignments_df = call.args[0].select("block", F.spark_partition_id())
        block_ids, partition_ids = zip(*assignments_df.collect())
        assert len(set(partition_ids)) == assignments_df.rdd.getNumPartitions()
        trained_block_ids += sorted(block_ids)
    assert trained_block_ids == sorted(
        row.block for row in score_spy.call_args.args[0].select("block").collect()
    )


@pytest.mark.parametrize(
    "shape",
    [ModelShape(), ModelShape(width=5, window=4, stride=3)],
    ids=["even width", "odd width"],
)
def test_workspace_buffers_are_reused_across_batches_without_leaking_state(shape):
    network = AttentionNetwork(np.arange(1, TOKENS - 1), 5, shape)
    rng = np.random.default_rng(4)
    parameters = network.initial(0)
    workspace = attention._Workspace(np.float32)
    weights = network.named(parameters)
    windows = TokenWindows(rng.integers(1, TOKENS, 900), np.array([500, 0, 400]), shape)
    first_grad, reused_grad, fresh_grad = np.zeros((3, len(parameters)), np.float32)
    network._run(weights, *windows[:], network.named(first_grad), workspace)
    buffers = dict(workspace._arrays)
    reused_output = network._run(
        weights, *windows[40:], network.named(reused_grad), workspace
    )
    log_probs = network.log_probabilities(
        weights, *windows[40:], network.named(fresh_grad)
    )
    assert buffers and all(
        array is buffers[name] for name, array in workspace._arrays.items()
    )
    assert (
        reused_output.logs().tolist() == log_probs.ravel().tolist()
        and reused_grad.tolist() == fresh_grad.tolist()
    )


@pytest.mark.parametrize(
    "lengths",
    [[0], [0, 1, 7], [8, 9], range(20)],
    ids=["no words", "short", "long", "mixed"],
)
def test_dictionary_encoding_distinguishes_words_by_all_bytes(lengths):
    # Synthetic words that differ only in length or at one end, with characters that are not ASCII whitespace.
    words = [
        (char * length)[:-1] + last[:length]
        for length in lengths
        for char in "aA\0\x1c\xa0"
        for last in "aB\0"
    ]
    texts = [
        "",
        *words,
        *(
            separator.join(words * 100)
            for separator in ("\t", "\n", "\v", "\f", "\r", "  ")
        ),
        " ",
    ]
    expected = [text.encode().lower().split() for text in texts]
    n_words, dictionary, codes = word_blocks._dictionary_encode_words(pa.array(texts))
    assert n_words.tolist() == [len(text_words) for text_words in expected]
    assert dictionary.take(codes).cast(pa.binary()).to_pylist() == list(
        itertools.chain(*expected)
    )
    assert len(dictionary) == len(set(itertools.chain(*expected)))


def test_word_hashes_are_stable_across_blocks_and_evenly_distributed():
    words = [f"https://example.org/{number:06}/index.html" for number in range(20_000)]
    hashes = word_blocks._hash_words(pa.array(words))
    assert (
        word_blocks._hash_words(pa.array(["x" * 99, *reversed(words)]))[:0:-1].tolist()
        == hashes.tolist()
    )
    assert np.bincount(hashes % 64).max() < 1.3 * len(words) / 64

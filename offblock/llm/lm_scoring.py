"""Score documents with a causal self-attention model trained on the corpus itself, and with a unigram baseline.

Training makes one pass over *all* training text, split into a few ``phases``. In each phase, tasks train model replicas
on their own blocks, and the replicas are averaged by tree aggregation (McDonald, Hall and Mann, 2010). Only the
averaged model, one count per subword id and one file name per block are collected to the driver. Blocks are kept in
shared storage, so losing an executor costs only its running tasks.

The model predicts words. Its network predicts the next word subword by subword from the preceding context, but is too
small to memorize a vocabulary and penalizes every subword of a long or foreign word. Each word's probability is
therefore interpolated with its unigram probability in the training data (Jelinek and Mercer, 1980), where all
out-of-vocabulary words count as a single outcome.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.llm.attention import (
    AttentionNetwork,
    TokenScores,
    ModelShape,
    TokenWindows,
)
from offblock.llm.batches import (
    offsets_from_lengths,
    configure_arrow_batch_size,
    sanitize_text,
)
from offblock.llm.pieces import PieceModel
from offblock.llm.word_blocks import (
    SPELLING_COLUMNS,
    in_blocks,
    get_block_pieces,
    get_word_stats,
)
from offblock.sources.scratch import materialize

_REPLICA_SCHEMA = "copy long, windows long, weighted binary"
_REPLICAS_PER_SUM = 32
_DOCUMENT_COLUMNS = (
    "doc_id",
    "held_out",
    "n_words",
    "n_known_words",
    "log_counts",
    "n_pieces",
)


@dataclass(frozen=True)
class TrainingConfig:
    """The model ``shape`` and training hyperparameters: ``steps`` per block of about ``block_bytes`` of text.

    The learning rate decays linearly from ``rate`` to zero across all ``phases``. A word's probability weights the
    unigram model by ``count_share`` and the network by ``1 - count_share``.
    """

    shape: ModelShape = ModelShape()
    phases: int = 4
    steps: int = 256
    rate: float = 0.1
    block_bytes: int = 8 << 20
    seed: int = 0
    count_share: float = 0.5

    def __post_init__(self) -> None:
        if not 0 < self.count_share < 1:
            raise ValueError("the share of the word counts must lie between 0 and 1")


@dataclass(frozen=True)
class _Interpolation:
    """Interpolates the network's word probabilities with an add-one smoothed unigram model.

    ``ends`` is the number of end tokens in the training data, ``total`` the sum of the smoothed counts, and ``share``
    the weight of the unigram model.
    """

    ends: int
    total: int
    share: float

    def scores(self, block: pa.RecordBatch, token_scores: TokenScores) -> np.ndarray:
        """Return the log10 probability of each text in a block, including its end token."""
        (lengths, counts), offsets = get_word_stats(block), offsets_from_lengths(
            block["n_words"].flatten().to_numpy()
        )
        network_probs = np.exp(
            token_scores.word_logs(np.insert(lengths, offsets[1:], 1))
        )
        probs = np.insert(counts, offsets[1:], self.ends) + 1.0
        probs *= self.share / self.total
        probs += (1 - self.share) * network_probs
        return np.add.reduceat(
            np.log10(probs, out=probs), offsets[:-1] + np.arange(len(offsets) - 1)
        )


def score_documents(
    documents: DataFrame,
    tokenizer: PieceModel,
    held_out: Column,
    config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Train on the (``doc_id``, ``text``) rows that are not ``held_out``, then score every text in full.

    A text's tokens are its ASCII-lowercased words plus one end token. The result has ``doc_id``, ``held_out``, and:

    * ``n_tokens``, and ``n_known``, how many of them occur among the ``train_tokens`` tokens of the training texts;
    * ``base_score``, their log10 unigram probability, with add-one smoothing that includes the unknown token;
    * ``score``, their log10 probability under the model, whose input is ``n_pieces`` subword ids and an end token;
    * ``subword_score``, the log10 probability of those ids under the network alone. It scores unknown words by their
      subwords, so it distinguishes noise from new words, but is not comparable with the other two scores.

    A null text is treated as empty, leaving only its end token. A null ``held_out`` is treated as false. Duplicate rows
    are each counted and returned, and other columns are ignored. With no training rows, the untrained model is used.
    """
    is_held_out = F.coalesce(held_out, F.lit(False)).alias("held_out")
    input_df = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        is_held_out,
        sanitize_text("text").alias("text"),
    )
    total_bytes = input_df.agg(
        F.zeroifnull(F.sum(F.octet_length("text") + config.shape.window))
    ).first()[0]
    num_replicas = max(math.ceil(total_bytes / config.block_bytes / config.phases), 1)
    # Each block is a multi-megabyte row, so keep one per file and per Arrow batch, however many a task processes.
    configure_arrow_batch_size(documents.sparkSession)
    blocks = materialize(
        in_blocks(input_df, tokenizer, num_replicas * config.phases),
        "piece-blocks",
        file_rows=1,
    )

    num_texts, num_words, num_distinct_words = _compute_training_totals(blocks)
    network = AttentionNetwork(
        _count_pieces(blocks, tokenizer.size),
        num_texts,
        config.shape,
        tokenizer.continuing_pieces(),
    )
    parameters = network.initial(config.seed)
    lr_schedule = np.linspace(
        config.rate, 0, config.phases * config.steps, endpoint=False
    )
    # Filter on file name so that blocks from other phases are pruned and start no task or Python worker.
    file_name = F.col("_metadata.file_name")
    block_files = blocks.select("block", file_name).collect()
    for phase, rates in enumerate(np.split(lr_schedule, config.phases)):
        phase_blocks = blocks.filter(
            file_name.isin(
                [name for block, name in block_files if block // num_replicas == phase]
            )
        )
        parameters = _train_phase(
            phase_blocks, num_replicas, network, parameters, rates
        )

    train_tokens = num_words + num_texts
    vocab_size = num_distinct_words + (num_texts > 0)
    n_tokens = F.col("n_words") + 1
    base_score = (
        F.col("log_counts")
        + math.log10(num_texts + 1)
        - n_tokens * math.log10(train_tokens + vocab_size + 1)
    )
    interpolation = _Interpolation(
        num_texts, train_tokens + vocab_size + 1, config.count_share
    )
    return _scored(blocks, network, parameters, interpolation).select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (F.col("n_known_words") + int(num_texts > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        "score",
        "n_pieces",
        "subword_score",
    )


def _compute_training_totals(blocks: DataFrame) -> tuple[int, int, int]:
    """Count the texts, words and distinct words in the training data."""
    train_documents = blocks.select(
        F.inline(F.arrays_zip("held_out", "n_words"))
    ).filter("NOT held_out")
    num_texts, num_words = train_documents.selectExpr(
        "count(*)", "zeroifnull(sum(n_words))"
    ).first()
    return (
        num_texts,
        num_words,
        blocks.selectExpr("zeroifnull(sum(new_words))").first()[0],
    )


def _count_pieces(blocks: DataFrame, size: int) -> np.ndarray:
    block_counts = blocks.select(
        F.posexplode("train_piece_counts").alias("piece", "count")
    ).filter("count > 0")
    totals = block_counts.groupBy("piece").agg(F.sum("count").alias("count")).toArrow()
    return np.bincount(
        totals["piece"].to_numpy(), totals["count"].to_numpy(), size
    ).astype(np.int64)


def _build_windows(
    block: pa.RecordBatch, network: AttentionNetwork, document_mask: np.ndarray
) -> TokenWindows:
    lengths = block["n_pieces"].flatten().to_numpy()[document_mask]
    return TokenWindows(
        get_block_pieces(block, document_mask, network.token_of_piece),
        lengths,
        network.shape,
    )


def _iter_single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _train_phase(
    blocks: DataFrame,
    copies: int,
    network: AttentionNetwork,
    start: np.ndarray,
    rates: np.ndarray,
) -> np.ndarray:
    """Train one replica per block from the same initial parameters, and average them weighted by window count."""

    def train_replicas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_single_rows(batches):
            block_id = block["block"][0].as_py()
            is_held_out = block["held_out"].flatten().to_numpy(zero_copy_only=False)
            windows = _build_windows(block, network, ~is_held_out)
            weighted_params = network.train(start, windows, rates, block_id).astype(
                "<f8"
            ) * len(windows)
            replica = {
                "copy": [block_id % copies],
                "windows": [len(windows)],
                "weighted": [weighted_params.tobytes()],
            }
            yield pa.record_batch(replica)

    def sum_replicas(group: pa.Table) -> pa.Table:
        weighted_sum = sum(
            np.frombuffer(value.as_buffer(), "<f8")
            for value in group.sort_by("copy")["weighted"]
        )
        num_windows = group["windows"].to_numpy().sum()
        return pa.table(
            {
                "copy": group["parent"][:1],
                "windows": [num_windows],
                "weighted": [weighted_sum.tobytes()],
            }
        )

    input_df = blocks.select(
        "block", "held_out", "n_words", "n_pieces", *SPELLING_COLUMNS
    )
    partial_sums = input_df.mapInArrow(train_replicas, _REPLICA_SCHEMA)
    remaining = copies
    while remaining > 1:
        grouped = partial_sums.withColumn(
            "parent", F.expr(f"copy DIV {_REPLICAS_PER_SUM}")
        ).groupBy("parent")
        partial_sums = grouped.applyInArrow(sum_replicas, _REPLICA_SCHEMA)
        remaining = math.ceil(remaining / _REPLICAS_PER_SUM)
    total = partial_sums.filter("windows > 0").collect()
    return (
        (np.frombuffer(total[0].weighted, "<f8") / total[0].windows).astype(start.dtype)
        if total
        else start
    )


def _scored(
    blocks: DataFrame,
    network: AttentionNetwork,
    parameters: np.ndarray,
    interpolation: _Interpolation,
) -> DataFrame:
    def score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_single_rows(batches):
            metadata = {name: block[name].flatten() for name in _DOCUMENT_COLUMNS}
            token_scores = network.read(
                parameters,
                _build_windows(block, network, np.ones(len(metadata["doc_id"]), bool)),
            )
            scores = {
                "score": interpolation.scores(block, token_scores),
                "subword_score": token_scores.text_scores(),
            }
            del token_scores
            yield pa.record_batch(metadata | scores)

    columns = [
        f"{name} {blocks.schema[name].dataType.elementType.simpleString()}"
        for name in _DOCUMENT_COLUMNS
    ]
    schema = ", ".join([*columns, "score double", "subword_score double"])
    return blocks.select(*_DOCUMENT_COLUMNS, *SPELLING_COLUMNS, "counts").mapInArrow(
        score_blocks, schema
    )

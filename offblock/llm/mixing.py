"""Mix sources to target weights by upsampling or downsampling their documents, using only DataFrame functions.

Word counts are aggregated per source, the budget is allocated over that small table, and each document is then emitted
``floor(rate)`` times, plus once more with probability equal to the rate's fractional part. Texts are not shuffled
unless there are too many sources to broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.functions.names import unique_column_name
from offblock.llm.batches import WORD_PATTERN
from offblock.operators.keyed import join_lookup
from offblock.operators.ordered import with_cumulative_sums
from offblock.sources.scratch import materialize

_FRACTION_BITS = 53


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling limits for a data mix.

    ``weights`` maps each source to its weight; unlisted sources get zero. If it is a sequence, the weights are assigned
    round-robin to the sources in code point order, nulls last. A total of ``budget`` times the corpus word count is
    allocated in proportion to the weights. Each source is capped at ``max_rate`` times its own word count, and the
    excess is redistributed among the others in the same way.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_rate: float = 4.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_rate) < 0:
            raise ValueError(
                "a recipe needs weights, and none of its numbers may be negative"
            )


def word_count(text: str) -> Column:
    """Return the number of words in a text, or 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN)).cast("long")


def compute_source_targets(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per ``source``, including null, with its word count (``source_size``) and ``target`` word count."""
    sizes = documents.groupBy("source").agg(
        F.sum(word_count("text")).alias("source_size")
    )
    sources = _with_weights(materialize(sizes, "source-sizes"), config)
    sources = sources.withColumn("most", F.col("source_size") * float(config.max_rate))
    allocation = F.col("weight") * _solve_words_per_weight(sources, config.budget)
    return sources.select(
        "source", "source_size", F.least("most", allocation).alias("target")
    )


def with_sampled_copies(
    documents: DataFrame, config: MixConfig, output_col: str = "mix"
) -> DataFrame:
    """Return one row per sampled copy of each document, and a single row for each unsampled document.

    The ``output_col`` struct holds the ``source_size``, the source's ``target``, the document's number of ``copies``,
    and the zero-based ``copy`` index, which is null for an unsampled document. Sampling hashes the seed, ``doc_id`` and
    ``source``, so it is deterministic across reruns, task retries and duplicate rows. Null sources and ids are treated
    as ordinary values. A null text has no words, and a source with no words is not sampled.
    """
    join_key, size_col, target_col, copy_col = (
        unique_column_name(name, documents)
        for name in ("source", "size", "target", "copy")
    )
    # Wrap the source in a struct to make the join null-safe.
    source = F.struct(F.col("source").alias("name"))
    targets = (
        compute_source_targets(documents, config)
        .select(source, "source_size", "target")
        .toDF(join_key, size_col, target_col)
    )
    rate = F.zeroifnull(F.try_divide(target_col, size_col))
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), "doc_id", "source"), 64 - _FRACTION_BITS
    )
    num_copies = F.floor(rate) + (
        hash_bits / 2.0**_FRACTION_BITS < rate - F.floor(rate)
    ).cast("long")
    fields = {
        "source_size": F.col(size_col),
        "target": F.col(target_col),
        "copies": num_copies,
        "copy": F.col(copy_col),
    }
    return (
        join_lookup(
            documents.withColumn(join_key, source),
            materialize(targets, "source-targets"),
            [join_key],
        )
        .withColumn(
            copy_col,
            F.explode_outer(
                F.when(num_copies > 0, F.sequence(F.lit(0), num_copies - 1))
            ),
        )
        .withColumn(
            output_col, F.struct(*[value.alias(name) for name, value in fields.items()])
        )
        .drop(join_key, size_col, target_col, copy_col)
    )


def mix_documents(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Resample the documents according to ``config``, preserving their schema. See :func:`with_sampled_copies`."""
    mix_col = unique_column_name("mix", documents)
    return (
        with_sampled_copies(documents, config, mix_col)
        .filter(F.col(mix_col)["copy"].isNotNull())
        .drop(mix_col)
    )


def _with_weights(sources: DataFrame, config: MixConfig) -> DataFrame:
    if isinstance(config.weights, Mapping):
        weight_exprs = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in config.weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*weight_exprs, F.lit(0.0)))
    sortable = sources.withColumns({"is_null": F.isnull("source"), "sources": F.lit(1)})
    weight_array = F.lit([float(weight) for weight in config.weights])
    weight = weight_array[
        ((F.col("sources_so_far") - 1) % len(config.weights)).cast("int")
    ]
    return with_cumulative_sums(
        sortable, [], ["is_null", "source"], ["sources"]
    ).select(*sources.columns, weight.alias("weight"))


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Solve for the words per unit weight at which the allocations, each capped at ``most``, sum to the budget.

    This is water-filling: sources reach their caps in order of ``most / weight``. Assuming any prefix is capped gives a
    lower bound on the level, which is exact for the correct prefix. Taking the maximum therefore avoids iterating.
    """
    total_words = sources.agg(F.zeroifnull(F.sum("source_size"))).first()[0]
    active_sources = sources.filter("weight > 0").withColumn(
        "full_at", F.col("most") / F.col("weight")
    )
    cumulative = with_cumulative_sums(
        active_sources, [], ["full_at", "source"], ["most", "weight"]
    )
    remaining_words = float(budget) * total_words - F.expr("most_so_far - most")
    words_per_weight = remaining_words / F.expr("weight_total - weight_so_far + weight")
    return cumulative.agg(F.zeroifnull(F.max(words_per_weight))).first()[0]

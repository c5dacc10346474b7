"""Aggregate hashed feature counts by label into a model whose size is independent of the row count."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from offblock.checks import CheckFailed
from offblock.llm.batches import iter_slices, sanitize_text

# Partial counts are shuffled in chunks of this many buckets to parallelize the final aggregation.
_STRETCH = 1 << 10


def count_features_by_label(
    df: DataFrame,
    text: Column | str,
    label: Column,
    extract_features: Callable[[pa.Array], np.ndarray],
    n_buckets: int,
    max_classes: int,
) -> dict[str, np.ndarray]:
    """Count the bucket indices returned by ``extract_features`` for each label, keyed by the label as a string.

    Rows with a null label are skipped. Raises ``CheckFailed`` if there are more than ``max_classes`` distinct labels.
    """
    n_chunks = n_buckets // _STRETCH

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = defaultdict(
            lambda: np.zeros(n_buckets, np.int64)
        )
        for batch in batches:
            for label_value in pc.unique(batch["label"]).to_pylist():
                texts = batch["text"].filter(pc.equal(batch["label"], label_value))
                for batch_slice in iter_slices(texts):
                    np.add.at(
                        totals[label_value], extract_features(texts[batch_slice]), 1
                    )
        for label_value, total in totals.items():
            counts = list(total.reshape(n_chunks, _STRETCH))
            yield pa.record_batch(
                {
                    "label": [label_value] * n_chunks,
                    "stretch": np.arange(n_chunks),
                    "counts": counts,
                }
            )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_STRETCH, np.int64)
        for batch in batches:
            total += (
                batch["counts"].flatten().to_numpy().reshape(-1, _STRETCH).sum(axis=0)
            )
        yield pa.record_batch(
            {
                "label": batch["label"][:1],
                "stretch": batch["stretch"][:1],
                "counts": [total],
            }
        )

    schema = "label string, stretch long, counts array<long>"
    counts_table = (
        df.filter(label.isNotNull())
        .select(sanitize_text(text).alias("text"), label.cast("string").alias("label"))
        .mapInArrow(count_partition, schema)
        .groupBy("label", "stretch")
        .applyInArrow(merge_counts, schema)
        .limit(max_classes * n_chunks + 1)
        .toArrow()
    )
    if len(counts_table) > max_classes * n_chunks:
        raise CheckFailed(f"the rows have more than {max_classes} different labels")
    counts_table = counts_table.sort_by(
        [("label", "ascending"), ("stretch", "ascending")]
    )
    count_matrix = (
        pc.list_flatten(counts_table["counts"]).to_numpy().reshape(-1, n_buckets)
    )
    return dict(
        zip(counts_table["label"].to_pylist()[::n_chunks], count_matrix, strict=True)
    )

"""Discretize feature vectors into blocks of bin indices, the only feature representation that tree training reads."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

# With fewer rows per task, startup and histogram transfer would take longer than the aggregation itself.
_TASK_ROWS = 200_000
_MAX_TASK_ROWS = 4_000_000

_MAX_DISTINCT_VALUES = 200_000


class Block(NamedTuple):
    """A batch of examples: bin indices and 0/1 labels, plus random keys for bagging and margins for boosting."""

    bins: np.ndarray
    labels: np.ndarray
    keys: np.ndarray | None = None
    margins: np.ndarray | None = None


class Bins(NamedTuple):
    """Per-feature split ``thresholds`` and bin offsets (``starts``). Categorical features use None: one bin per value."""

    thresholds: Sequence[np.ndarray | None]
    starts: np.ndarray

    @property
    def width(self) -> int:
        return int(self.starts[-1])

    def of(self, feature: int) -> slice:
        return slice(self.starts[feature], self.starts[feature + 1])


# A categorical feature's cardinality, or a numeric feature's sorted distinct values and their row counts.
FeatureValues = int | tuple[np.ndarray, np.ndarray]


def collect_feature_values(vectors: DataFrame) -> list[FeatureValues] | None:
    """Collect each feature's values over all rows, or return None if there are too many distinct numeric values."""
    ml_attrs = vectors.schema["features"].metadata["ml_attr"]
    cardinalities = {
        attribute["idx"]: attribute["num_vals"]
        for attribute in ml_attrs["attrs"].get("nominal", [])
    }
    exploded_df = vectors.select(
        F.posexplode_outer(vector_to_array("features")).alias("feature", "value")
    )
    counts_df = (
        exploded_df.filter(~F.col("feature").isin(*cardinalities))
        .groupBy("feature", "value")
        .count()
    )
    table = counts_df.orderBy("value").limit(_MAX_DISTINCT_VALUES + 1).toArrow()
    if len(table) > _MAX_DISTINCT_VALUES:
        return None
    features, values, counts = (column.to_numpy() for column in table.columns)
    return [
        cardinalities.get(feature)
        or (values[features == feature], counts[features == feature])
        for feature in range(ml_attrs["num_attrs"])
    ]


def build_bins(features: Sequence[FeatureValues], max_bins: int) -> Bins:
    thresholds = [
        None if isinstance(values, int) else _find_split_thresholds(*values, max_bins)
        for values in features
    ]
    sizes = [
        values if splits is None else len(splits) + 1
        for values, splits in zip(features, thresholds)
    ]
    return Bins(thresholds, np.cumsum([0, *sizes]))


def _find_split_thresholds(
    values: np.ndarray, counts: np.ndarray, max_bins: int
) -> np.ndarray:
    """Return midpoints between values. Above ``max_bins`` values, approximate equal-frequency bins as MLlib does."""
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= max_bins:
        return midpoints
    cum_counts = counts.cumsum().tolist()
    split_indices = []
    target = stride = cum_counts[-1] / max_bins
    for i, (current_count, next_count) in enumerate(zip(cum_counts, cum_counts[1:])):
        if abs(current_count - target) < abs(next_count - target):
            split_indices.append(i)
            target += stride
    return midpoints[split_indices]


def in_blocks(vectors: DataFrame, num_rows: int, bins: Bins, include_keys: bool) -> RDD:
    """Convert ``features`` and ``label`` to binned blocks, with one partition per core subject to task size limits.

    Each row's key is a hash of its position in ``vectors``, so it does not depend on the number of cores.
    """
    dtype = np.min_scalar_type(bins.width)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch["features"].flatten().to_numpy().reshape(len(batch), -1).T
            local_bins = [
                values if splits is None else splits.searchsorted(values)
                for values, splits in zip(columns, bins.thresholds)
            ]
            bin_indices = (np.column_stack(local_bins) + bins.starts[:-1]).astype(dtype)
            labels = batch["label"].to_numpy().astype(np.int8)
            keys = batch["key"].to_numpy().tobytes() if include_keys else b""
            yield pa.record_batch(
                [[bin_indices.tobytes()], [labels.tobytes()], [keys]],
                ["bins", "labels", "keys"],
            )

    def unpack_block(row: Row) -> Block:
        bin_indices = np.frombuffer(row.bins, dtype).reshape(len(row.labels), -1)
        return Block(
            bin_indices,
            np.frombuffer(row.labels, np.int8),
            np.frombuffer(row.keys, np.uint64),
        )

    key = F.xxhash64(F.monotonically_increasing_id()).alias("key")
    arrays_df = vectors.select(
        vector_to_array("features").alias("features"), "label", key
    )
    num_cores = vectors.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(math.ceil(num_rows / _TASK_ROWS), num_cores),
        math.ceil(num_rows / _MAX_TASK_ROWS),
    )
    return (
        arrays_df.coalesce(num_partitions)
        .mapInArrow(pack_batches, "bins binary, labels binary, keys binary")
        .rdd.map(unpack_block)
    )

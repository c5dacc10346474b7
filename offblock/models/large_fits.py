"""Block-based training of MLlib tree classifiers on large datasets, following MLlib's parameters and rules.

The results are standard MLlib models. They can differ from MLlib's own fits in two ways: bins are computed from all
rows instead of a sample, and sums are exact, so ties between splits do not depend on summation order.
Random forests also generate their own random numbers.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Sequence
from functools import partial
from operator import add, itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.ml.classification import (
    Classifier,
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.models.bagging import grow_forest
from offblock.models.binning import Bins, Block
from offblock.models.growing import (
    GINI,
    VARIANCE,
    Node,
    TreeArrays,
    TargetFunction,
    gini,
    grow,
    mean,
)
from offblock.sources.local import from_rows
from offblock.sources.scratch import new_scratch_path

# Losing an executor requires recomputing at most this many boosting rounds for its partitions.
_CHECKPOINT_INTERVAL = 10

_DOUBLE_LIST_TYPE = pa.list_(pa.float64())
_SPLIT_TYPE = pa.struct(
    {
        "featureIndex": pa.int32(),
        "leftCategoriesOrThreshold": _DOUBLE_LIST_TYPE,
        "numCategories": pa.int32(),
    }
)
_NODE_SCHEMA = pa.schema(
    {
        "id": pa.int32(),
        "prediction": pa.float64(),
        "impurity": pa.float64(),
        "impurityStats": _DOUBLE_LIST_TYPE,
        "rawCount": pa.int64(),
        "gain": pa.float64(),
        "leftChild": pa.int32(),
        "rightChild": pa.int32(),
        "split": _SPLIT_TYPE,
    }
)
_LEAF_DEFAULTS = {
    "gain": -1.0,
    "leftChild": -1,
    "rightChild": -1,
    "split": (-1, [], -1),
}


def decision_tree(
    spark: SparkSession, blocks: RDD, bins: Bins, classifier: DecisionTreeClassifier
) -> DecisionTreeClassificationModel:
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tree = grow(
            blocks,
            bins,
            _get_labels,
            GINI,
            classifier.getMaxDepth(),
            classifier.getMinInstancesPerNode(),
        )
    finally:
        blocks.unpersist()
    dimensions = {"numFeatures": len(bins.thresholds), "numClasses": 2}
    metadata = _build_metadata_json(
        spark,
        "classification.DecisionTreeClassificationModel",
        classifier,
        **dimensions,
    )
    nodes = spark.createDataFrame(_build_classifier_node_table(tree, bins))
    return DecisionTreeClassificationModel.load(_save_model(nodes, metadata))


def random_forest(
    spark: SparkSession, blocks: RDD, bins: Bins, classifier: RandomForestClassifier
) -> RandomForestClassificationModel:
    num_trees = classifier.getNumTrees()
    max_depth = classifier.getMaxDepth()
    min_leaf_rows = classifier.getMinInstancesPerNode()
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        trees = grow_forest(
            blocks, bins, num_trees, max_depth, min_leaf_rows, classifier.getSeed()
        )
    finally:
        blocks.unpersist()
    class_names = (
        "classification.RandomForestClassificationModel",
        "classification.DecisionTreeClassificationModel",
    )
    node_tables = [_build_classifier_node_table(tree, bins) for tree in trees]
    return RandomForestClassificationModel.load(
        _save_ensemble(
            spark, class_names, classifier, bins, node_tables, [1.0] * num_trees
        )
    )


def _build_classifier_node_table(tree: Sequence[Node], bins: Bins) -> pa.Table:
    """Build the node table for a Gini tree, first pruning in place sibling leaves that predict the same class."""
    for node in reversed(tree):
        if node.left:
            left, right = tree[node.left : node.left + 2]
            if (
                not left.left
                and not right.left
                and (mean(left.total) > 0.5) == (mean(right.total) > 0.5)
            ):
                node.left = 0

    def get_stats(index: int) -> tuple[float, float, list[float]]:
        total = tree[index].total
        return (
            float(mean(total) > 0.5),
            gini(total),
            [total.real - total.imag, total.imag],
        )

    return _build_node_table(tree, bins, get_stats)


def _get_labels(block: Block, rows: np.ndarray) -> np.ndarray:
    return block.labels.take(rows)


def boosted_trees(
    spark: SparkSession, blocks: RDD, bins: Bins, classifier: GBTClassifier
) -> GBTClassificationModel:
    """Fit gradient-boosted trees with logistic loss. Each round scans all rows; margins stay on the executors."""
    max_depth = classifier.getMaxDepth()
    min_leaf_rows = classifier.getMinInstancesPerNode()
    weights = [1.0] + [classifier.getStepSize()] * (classifier.getMaxIter() - 1)
    persisted_rdds = [blocks.persist(StorageLevel.MEMORY_AND_DISK)]
    node_tables = []
    try:
        # Residuals lie in [-4, 4]. Quantizing to this unit makes every double-precision sum exact on any cluster.
        unit = 2.0 ** (
            blocks.map(lambda block: len(block.labels)).sum().bit_length() - 51
        )
        residuals = partial(_compute_residuals, unit)
        for iteration, weight in enumerate(weights, start=1):
            tree = grow(blocks, bins, residuals, VARIANCE, max_depth, min_leaf_rows)
            margin_deltas = weight * mean(np.array([node.total for node in tree]))
            broadcast_tree = spark.sparkContext.broadcast(
                (TreeArrays(tree, bins, max_depth), margin_deltas)
            )
            updated_rdd = blocks.map(
                partial(_update_margins, broadcast_tree, residuals)
            ).persist(StorageLevel.MEMORY_AND_DISK)
            persisted_rdds.append(updated_rdd)
            if iteration % _CHECKPOINT_INTERVAL == 0 and iteration < len(weights):
                updated_rdd.checkpoint()
            sum_squares = updated_rdd.map(itemgetter(1)).reduce(add)
            persisted_rdds.pop(0).unpersist()
            broadcast_tree.unpersist()
            blocks = updated_rdd.map(itemgetter(0))
            node_tables.append(_build_regression_node_table(tree, bins, sum_squares))
    finally:
        for rdd in persisted_rdds:
            rdd.unpersist()
    class_names = (
        "classification.GBTClassificationModel",
        "regression.DecisionTreeRegressionModel",
    )
    return GBTClassificationModel.load(
        _save_ensemble(spark, class_names, classifier, bins, node_tables, weights)
    )


def _compute_residuals(unit: float, block: Block, rows: np.ndarray) -> np.ndarray:
    """Return the boosting targets: -1/+1 labels for the first tree, then the negative gradient of the loss."""
    signed_labels = 2.0 * block.labels.take(rows) - 1
    if block.margins is None:
        return signed_labels
    return (
        np.rint(
            4
            / unit
            * signed_labels
            / (1 + np.exp(2 * signed_labels * block.margins.take(rows)))
        )
        * unit
    )


def _update_margins(
    tree: Broadcast, residuals: TargetFunction, block: Block
) -> tuple[Block, np.ndarray]:
    """Return the block with the tree's output added to its margins, and the sum of squared residuals per leaf."""
    tree_arrays, margin_deltas = tree.value
    leaves = tree_arrays.leaves(block)
    sum_squares = np.bincount(
        leaves, residuals(block, np.arange(len(leaves))) ** 2, tree_arrays.size
    )
    return (
        block._replace(
            margins=margin_deltas.take(leaves)
            + (0 if block.margins is None else block.margins)
        ),
        sum_squares,
    )


def _build_regression_node_table(
    tree: Sequence[Node], bins: Bins, leaf_sum_squares: np.ndarray
) -> pa.Table:
    sum_squares = leaf_sum_squares.tolist()
    for index, node in reversed(list(enumerate(tree))):
        if node.left:
            sum_squares[index] = sum_squares[node.left] + sum_squares[node.left + 1]

    def get_stats(index: int) -> tuple[float, float, list[float]]:
        total = tree[index].total
        variance = max(sum_squares[index] / total.real - mean(total) ** 2, 0.0)
        return mean(total), variance, [total.real, total.imag, sum_squares[index]]

    return _build_node_table(tree, bins, get_stats)


def _build_node_table(
    tree: Sequence[Node],
    bins: Bins,
    get_stats: Callable[[int], tuple[float, float, list[float]]],
) -> pa.Table:
    """Serialize a tree to MLlib's node table format, assigning node IDs in preorder."""
    rows = []

    def append_subtree(index: int) -> int:
        node = tree[index]
        row = (
            dict(
                zip(
                    _NODE_SCHEMA.names,
                    (len(rows), *get_stats(index), int(node.total.real)),
                )
            )
            | _LEAF_DEFAULTS
        )
        rows.append(row)
        if node.left:
            thresholds = bins.thresholds[node.feature]
            left_bins = np.flatnonzero(~node.goes_right)
            if thresholds is None:
                row["split"] = (
                    node.feature,
                    left_bins.astype(float),
                    len(node.goes_right),
                )
            else:
                row["split"] = (node.feature, thresholds[left_bins[-1:]], -1)
            row.update(
                gain=node.gain,
                leftChild=append_subtree(node.left),
                rightChild=append_subtree(node.left + 1),
            )
        return row["id"]

    append_subtree(0)
    return pa.Table.from_pylist(rows, _NODE_SCHEMA)


def _build_metadata_json(
    spark: SparkSession, kind: str, classifier: Classifier, **extra_metadata: Any
) -> str:
    metadata = {
        "class": f"org.apache.spark.ml.{kind}",
        "timestamp": int(time.time() * 1000),
        "sparkVersion": spark.version,
        "uid": classifier.uid,
        "paramMap": {
            param.name: value for param, value in classifier.extractParamMap().items()
        },
        "defaultParamMap": {},
    }
    return json.dumps(metadata | extra_metadata)


def _save_model(nodes: DataFrame, metadata: str) -> str:
    """Write a model directory and return its path. PySpark can only build a model from given nodes by loading one."""
    spark = nodes.sparkSession
    path = new_scratch_path(spark, "model")
    nodes.coalesce(1).write.parquet(f"{path}/data")
    spark.range(1, numPartitions=1).select(F.lit(metadata)).write.text(
        f"{path}/metadata"
    )
    return path


def _save_ensemble(
    spark: SparkSession,
    class_names: tuple[str, str],
    classifier: Classifier,
    bins: Bins,
    node_tables: Sequence[pa.Table],
    weights: Sequence[float],
) -> str:
    """Write an ensemble model directory and return its path. ``class_names`` is (ensemble class, tree class)."""
    tree_ids = np.arange(len(node_tables), dtype=np.int32).repeat(
        [*map(len, node_tables)]
    )
    nodes = spark.createDataFrame(
        pa.concat_tables(node_tables).append_column("treeID", [tree_ids])
    )
    dimensions = {
        "numFeatures": len(bins.thresholds),
        "numClasses": 2,
        "numTrees": len(node_tables),
    }
    metadata = _build_metadata_json(spark, class_names[0], classifier, **dimensions)
    path = _save_model(
        nodes.select("treeID", F.struct(*_NODE_SCHEMA.names).alias("nodeData")),
        metadata,
    )
    tree_params = {
        name: classifier.getOrDefault(name)
        for name in ("maxDepth", "maxBins", "minInstancesPerNode")
    }
    tree_metadata = _build_metadata_json(
        spark, class_names[1], classifier, paramMap=tree_params
    )
    rows = [(tree_id, tree_metadata, weight) for tree_id, weight in enumerate(weights)]
    from_rows(spark, rows, "treeID int, metadata string, weights double").write.parquet(
        f"{path}/treesMetadata"
    )
    return path

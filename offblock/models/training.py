"""Encode labelled flights once, train MLlib tree classifiers on them, and score flights with the fitted models."""

from __future__ import annotations

import copy
import math
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    ClassificationModel,
    Classifier,
    DecisionTreeClassifier,
    GBTClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.checks import CheckFailed
from offblock.models import binning, large_fits
from offblock.models.metrics import DECISION_THRESHOLD
from offblock.operators.distributions import unpivot_columns
from offblock.prepare.model_table import LABEL, Features
from offblock.sources.scratch import materialize, scratch_scope

# Column that gives both classes the same total weight, for use as a classifier's ``weightCol``.
CLASS_WEIGHT = "class_weight"

# Session setting: minimum rows per leaf. A leaf's delay rate is used as a probability, which is unreliable for small
# samples. Random forests are exempt because they average over many leaves. The default did best on the validation set.
MIN_LEAF_ROWS_SETTING = "spark.offblock.minLeafRows"
_MIN_LEAF_ROWS = 50

# Session setting: training fails above this many categories. The model's category lists are shipped to every task,
# and trees keep statistics for each category.
MAX_CATEGORIES_SETTING = "spark.offblock.maxCategories"
_MAX_CATEGORIES = 1_000_000

# Session setting: maximum rows per partition of a large training set. Lower it to increase parallelism.
PARTITION_ROWS_SETTING = "spark.offblock.trainingPartitionRows"
_PARTITION_ROWS = 1_000_000
_SINGLE_PARTITION_ROWS = 1_000

# The partition count grows in multiples of this step, which divides evenly across most core counts.
_PARTITION_STEP = 12

# Node ID caching is disabled for random forests when rows times trees exceeds this limit. MLlib keeps several copies
# of the cache and writes it to its checkpoints.
_MAX_CACHED_NODE_IDS = 100_000_000

# Session setting: at or above this row count, the classifiers below are trained on blocks of binned rows.
LARGE_FIT_ROWS_SETTING = "spark.offblock.largeFitRows"
_LARGE_FIT_ROWS = 250_000
_LARGE_FIT_TRAINERS = {
    DecisionTreeClassifier: large_fits.decision_tree,
    GBTClassifier: large_fits.boosted_trees,
    RandomForestClassifier: large_fits.random_forest,
}

# Fall back to MLlib if any other param is overridden, or if a tree level's nodes times bins would not fit in memory.
_SUPPORTED_PARAMS = {
    "maxDepth",
    "maxBins",
    "minInstancesPerNode",
    "maxIter",
    "stepSize",
    "numTrees",
    "seed",
}
_STORAGE_PARAMS = {"cacheNodeIds", "checkpointInterval"}
_MAX_LEVEL_CELLS = 1 << 24

_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class TrainingSet:
    """Encoded examples that can be reused to fit multiple classifiers."""

    encoder: PipelineModel
    vectors: DataFrame
    bins_needed: int
    rows: int
    _counting: threading.Lock = field(
        default_factory=threading.Lock, repr=False, compare=False
    )

    def fit_classifier(self, classifier: Classifier) -> ClassificationModel:
        """Fit the classifier, increasing ``maxBins`` if a feature has more categories than bins.

        Decision trees and boosted trees use the session's minimum leaf size unless ``minInstancesPerNode`` is set.
        """
        overrides = {classifier.maxBins: max(classifier.getMaxBins(), self.bins_needed)}
        if isinstance(classifier, RandomForestClassifier):
            if self.rows * classifier.getNumTrees() > _MAX_CACHED_NODE_IDS:
                overrides[classifier.cacheNodeIds] = False
        elif not classifier.isSet("minInstancesPerNode"):
            overrides[classifier.minInstancesPerNode] = min_leaf_rows(
                self.vectors.sparkSession
            )
        classifier = classifier.copy(overrides)
        if bins := self._large_fit_bins(classifier):
            blocks = binning.in_blocks(
                self.vectors,
                self.rows,
                bins,
                isinstance(classifier, RandomForestClassifier),
            )
            return _LARGE_FIT_TRAINERS[type(classifier)](
                self.vectors.sparkSession, blocks, bins, classifier
            )
        return classifier.fit(self.vectors)

    def fit(self, classifier: Classifier) -> PipelineModel:
        """Fit the classifier and prepend the encoder, returning a model that accepts unencoded flight rows."""
        return PipelineModel([*self.encoder.stages, self.fit_classifier(classifier)])

    def _large_fit_bins(self, classifier: Classifier) -> binning.Bins | None:
        """Return the bins for block-based training, or None to fall back to MLlib."""
        min_rows = int(
            self.vectors.sparkSession.conf.get(
                LARGE_FIT_ROWS_SETTING, str(_LARGE_FIT_ROWS)
            )
        )
        if (
            self.rows < min_rows
            or type(classifier) not in _LARGE_FIT_TRAINERS
            or not classifier.getMaxDepth()
        ):
            return None
        params, defaults = (
            {param.name: value for param, value in estimator.extractParamMap().items()}
            for estimator in (classifier, type(classifier)())
        )
        if any(
            params[name] != defaults.get(name)
            for name in params.keys() - _SUPPORTED_PARAMS - _STORAGE_PARAMS
        ):
            return None
        with self._counting:
            values = self._feature_values
        if values is None:
            return None
        bins = binning.build_bins(values, classifier.getMaxBins())
        return (
            bins
            if bins.width * 2 ** (classifier.getMaxDepth() - 1) <= _MAX_LEVEL_CELLS
            else None
        )

    @cached_property
    def _feature_values(self) -> list[binning.FeatureValues] | None:
        return binning.collect_feature_values(self.vectors)


def min_leaf_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_LEAF_ROWS_SETTING, str(_MIN_LEAF_ROWS)))


def choose_partition_count(spark: SparkSession, rows: int) -> int:
    """Return the number of training partitions, favouring a few large ones.

    Each partition receives the trees and returns statistics for every active node. Small datasets get about
    sqrt(rows / 1000) partitions. The count is independent of cluster size because MLlib seeds sampling per partition.
    """
    partition_rows = int(spark.conf.get(PARTITION_ROWS_SETTING, str(_PARTITION_ROWS)))
    if rows <= _PARTITION_STEP * partition_rows:
        return min(
            math.ceil(
                max(math.sqrt(rows / _SINGLE_PARTITION_ROWS), rows / partition_rows)
            ),
            _PARTITION_STEP,
        )
    return _PARTITION_STEP * math.ceil(rows / partition_rows / _PARTITION_STEP)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame in serialized form until the context exits, preserving partitioning and row order."""
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def training_set(
    examples: DataFrame,
    features: Features,
    fill_values: Mapping[str, int] | None = None,
) -> Iterator[TrainingSet]:
    """Fit the encoder on the examples and cache the encoded rows until the context exits.

    Rows are partitioned and sorted by ``flight_id``, so a seed gives the same model regardless of input order or
    cluster. They are materialized to truncate the lineage, which MLlib ships with each of its hundreds of stages.
    They are cached after sorting because every fit would otherwise shuffle them twice and sort them on each pass.
    """
    spark = examples.sparkSession
    rows, late_rows = examples.selectExpr("count(*)", f"count_if({LABEL} = 1)").first()
    if not rows:
        raise CheckFailed("there are no labelled flights to train on")
    max_categories = int(spark.conf.get(MAX_CATEGORIES_SETTING, str(_MAX_CATEGORIES)))
    if rows * len(features.categories) > max_categories:
        _check_categories(examples, features, max_categories)
    encoder = _build_encoder(features, fill_values or {}).fit(examples)

    encoded = encoder.transform(examples)
    feature_metadata, bins_needed = _build_feature_metadata(encoded, rows)
    vectors = encoded.select(
        "flight_id",
        F.col("features").alias("features", metadata=feature_metadata),
        F.expr(f"double({LABEL})").alias("label", metadata=_BINARY_LABEL_METADATA),
        F.expr(
            f"{rows} / 2 / IF({LABEL} = 1, {max(late_rows, 1)}, {max(rows - late_rows, 1)}) AS {CLASS_WEIGHT}"
        ),
    )
    num_partitions = choose_partition_count(spark, rows)
    with scratch_scope(spark):
        partitioned = materialize(vectors, "training-vectors").repartition(
            num_partitions, "flight_id"
        )
        with cached(partitioned.sortWithinPartitions("flight_id")) as sorted_vectors:
            yield TrainingSet(encoder, sorted_vectors, bins_needed, rows)


def _check_categories(examples: DataFrame, features: Features, limit: int) -> None:
    num_categories = unpivot_columns(examples, features.categories).distinct().count()
    if num_categories > limit:
        raise CheckFailed(
            f"the features have {num_categories} categories, and {MAX_CATEGORIES_SETTING} allows {limit}"
        )


def _build_encoder(features: Features, fill_values: Mapping[str, int]) -> Pipeline:
    """Build the encoding pipeline from built-in MLlib stages, so that a saved model loads without this library.

    Null and unseen categories share one extra index. Numeric nulls are imputed with their fill value, or 0 by default.
    """
    string_exprs = {f"_{name}_text": f"string({name})" for name in features.categories}
    numeric_exprs = {
        f"_{name}": f"coalesce(try_cast({name} AS int), {fill_values.get(name, 0)})"
        for name in features.numbers
    }
    casts_sql = ", ".join(
        f"{expr} AS {name}" for name, expr in (string_exprs | numeric_exprs).items()
    )
    indexes = [f"_{name}" for name in features.categories]
    indexers = (
        [
            StringIndexer(
                inputCols=list(string_exprs), outputCols=indexes, handleInvalid="keep"
            )
        ]
        if indexes
        else []
    )
    return Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, {casts_sql} FROM __THIS__"),
            *indexers,
            VectorAssembler(inputCols=[*indexes, *numeric_exprs], outputCol="features"),
        ]
    )


def _build_feature_metadata(
    encoded: DataFrame, rows: int
) -> tuple[dict[str, Any], int]:
    """Return the vector metadata with category lists replaced by their cardinalities, and the maximum cardinality.

    Cardinality is capped because MLlib rejects more categories than rows. The cap can only drop the extra index for
    null and unseen values, and only when no row uses it.
    """
    metadata = copy.deepcopy(encoded.schema["features"].metadata)
    nominal_attributes = metadata["ml_attr"]["attrs"].get("nominal", [])
    for attribute in nominal_attributes:
        attribute["num_vals"] = min(len(attribute.pop("vals")), rows)
    return metadata, max(
        (attribute["num_vals"] for attribute in nominal_attributes), default=2
    )


def fit(
    examples: DataFrame,
    features: Features,
    classifier: Classifier,
    fill_values: Mapping[str, int] | None = None,
) -> PipelineModel:
    """Fit the feature encoder and a single classifier as one pipeline."""
    with training_set(examples, features, fill_values) as encoded:
        return encoded.fit(classifier)


def score(model: PipelineModel, flights: DataFrame, *keep_columns: str) -> DataFrame:
    """Return each flight's ``keep_columns``, its ``probability`` of departing late and the 0/1 ``prediction``."""
    scored = model.transform(flights).select(
        *keep_columns, vector_to_array("probability")[1].alias("probability")
    )
    return scored.withColumn(
        "prediction", F.expr(f"int(probability > {DECISION_THRESHOLD})")
    )


def get_feature_importances(
    model: PipelineModel, features: Features
) -> list[tuple[str, float]]:
    """Return each feature's share of the total impurity decrease, in descending order with ties broken by name."""
    importances = zip(
        features.names,
        model.stages[-1].featureImportances.toArray().tolist(),
        strict=True,
    )
    return sorted(importances, key=lambda item: (-item[1], item[0]))

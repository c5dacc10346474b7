"""Test block-based training on binned rows and the fallback to MLlib."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier

from offblock.models import bagging, binning, training
from offblock.prepare.model_table import LABEL, Features
from tests.support import settings

FEATURES = Features(("kind", "place", "blank"), ("size", "level", "constant"))
FORCE_LARGE_FIT_CONF = {training.LARGE_FIT_ROWS_SETTING: 0}


def flights(spark, num_rows: int, num_places: int = 12):
    def random_int_sql(salt: int, cardinality: int) -> str:
        return f"pmod(xxhash64(id, {salt}), {cardinality})"

    positive_pct_sql = f"5 * {random_int_sql(1, 4)} + 7 * ({random_int_sql(2, num_places)} % 5) + {random_int_sql(3, 3000)} / 100"
    return spark.range(num_rows).selectExpr(
        "id AS flight_id",
        f"nullif(string({random_int_sql(1, 4)}), '3') AS kind",
        f"string({random_int_sql(2, num_places)}) AS place",
        "string(NULL) AS blank",
        f"int({random_int_sql(3, 3000)} - 500) AS size",
        f"nullif(int({random_int_sql(4, 9)}), 5) AS level",
        "7 AS constant",
        f"int({random_int_sql(5, 100)} < {positive_pct_sql}) AS {LABEL}",
    )


def predict_probabilities(model, df) -> list[float]:
    return [
        row.probability
        for row in sorted(training.score(model, df, "flight_id").collect())
    ]


def test_large_gbt_fit_uses_blocks_and_is_independent_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(
        GBTClassifier,
        "fit",
        lambda *args: pytest.fail("the rows were fitted one by one"),
    )
    with training.training_set(flights(spark, 250_000), FEATURES) as encoded:
        baseline_model = encoded.fit(GBTClassifier(maxIter=2, maxDepth=3))
        monkeypatch.setattr(binning, "_TASK_ROWS", 40_000)
        repartitioned_model = encoded.fit(GBTClassifier(maxIter=2, maxDepth=3))
    assert baseline_model.stages[-1].totalNumNodes == 30
    assert predict_probabilities(
        baseline_model, flights(spark, 500)
    ) == predict_probabilities(repartitioned_model, flights(spark, 500))


@pytest.mark.parametrize(
    ("more", "values", "cells"),
    [({"subsamplingRate": 0.5}, 10**6, 10**6), ({}, 10, 10**6), ({}, 10**6, 10)],
)
def test_falls_back_to_mllib_for_unsupported_params_or_too_many_values_or_bins(
    spark, monkeypatch, more, values, cells
):
    monkeypatch.setattr(
        binning, "in_blocks", lambda *args: pytest.fail("the rows went into blocks")
    )
    monkeypatch.setattr(binning, "_MAX_DISTINCT_VALUES", values)
    monkeypatch.setattr(training, "_MAX_LEVEL_CELLS", cells)
    with settings(spark, FORCE_LARGE_FIT_CONF):
        model = training.fit(
            flights(spark, 500), FEATURES, GBTClassifier(maxIter=1, maxDepth=1, **more)
        )
    assert model.stages[-1].totalNumNodes == 3


def test_each_tree_draws_independent_bootstrap_sample():
    keys, salts = np.split(
        np.random.default_rng(1).integers(2**64, size=200_020, dtype=np.uint64),
        [200_000],
    )
    counts = np.array([bagging.bootstrap_counts(keys, salt) for salt in salts])
    assert (counts.mean(), (counts == 0).mean()) == pytest.approx(
        (1, np.exp(-1)), abs=0.003
    )
    assert np.cov(counts) == pytest.approx(np.eye(20), abs=0.02)

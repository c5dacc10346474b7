"""Tests for published tables as seen by an external query engine across multiple runs."""

from __future__ import annotations

import duckdb

from offblock.plans import publication
from offblock.sources.store import TableStore


def test_overwriting_a_table_invalidates_published_version(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    publication.publish_atomically(
        store, dict.fromkeys(publication.DATASETS, spark.range(3)), "first"
    )
    assert publication.is_published(store, "first") and not publication.is_published(
        store, "second"
    )
    store.save("flights_with_weather", spark.range(2))
    assert not publication.is_published(store, "first")

"""Publish the combined table and the model splits for consumers that read Parquet directly by path."""

from __future__ import annotations

import functools
import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.checks import check_equal
from offblock.operators.sizes import estimate_source_bytes
from offblock.plans.preparation import Preparation
from offblock.plans.stages import write_with_row_count
from offblock.prepare import imputation
from offblock.prepare.model_table import (
    ALL_FEATURES,
    LABEL,
    build_labelled_examples,
    split,
    with_split,
)
from offblock.sources.files import Location
from offblock.sources.scratch import materialize
from offblock.sources.store import TableStore
from offblock.threads import map_concurrently

MODEL_SPLITS = ("train", "validation", "test")

# Target number of on-disk input bytes per published file.
_BYTES_PER_FILE = 32 << 20
_MAX_FILES = 1 << 20

# Maps each published table to its dataset in the summary. Train and validation share one because their split is random.
DATASETS = {
    "flights_with_weather": "flights_with_weather",
    "train": "train_validation",
    "validation": "train_validation",
    "test": "test",
}


def build_datasets(preparation: Preparation, test_year: int) -> dict[str, DataFrame]:
    """Build the tables to publish, keyed by name. The weather join runs once for all four."""
    combined_df = materialize(
        preparation.flights_with_weather(), "flights_with_weather", "zstd"
    )
    splits_df = with_split(
        build_labelled_examples(imputation.impute_measures(combined_df), ALL_FEATURES),
        test_year,
    )
    return {"flights_with_weather": combined_df} | {
        name: split(splits_df, name) for name in MODEL_SPLITS
    }


def is_published(store: TableStore, version: str) -> bool:
    """Return whether this is the latest published version and its file listing is unchanged since validation."""
    return store.notes.get("publication") == {
        "edition": version,
        "folders": _get_file_listing(store),
    }


def publish_atomically(
    store: TableStore, tables: Mapping[str, DataFrame], version: str
) -> None:
    """Coalesce and overwrite all tables in one commit, then validate the schema and row count at each published path."""
    spark = store.spark
    with store.transaction() as txn:
        map_concurrently(
            spark,
            lambda name: write_with_row_count(
                txn, name, _coalesce_for_write(tables[name])
            ),
            tables,
        )

    def check_published_table(name: str) -> None:
        published_df = spark.read.parquet(store.fixed_path(name))
        check_equal(
            f"columns of the published {name}", published_df.dtypes, tables[name].dtypes
        )
        check_equal(
            f"rows of the published {name}", published_df.count(), tables[name].count()
        )

    map_concurrently(spark, check_published_table, tables)
    with store.transaction() as txn:
        txn.notes["publication"] = {
            "edition": version,
            "folders": _get_file_listing(store),
        }


def summarize_datasets(store: TableStore) -> DataFrame:
    """Count rows, distinct flights, late departures and non-null temperatures per published dataset and year."""

    def read_published_table(name: str) -> DataFrame:
        published_df = store.spark.read.parquet(store.fixed_path(name))
        return published_df.select(
            F.lit(DATASETS[name]).alias("dataset"),
            "year",
            "flight_id",
            LABEL,
            "tmp_temp",
        )

    union_df = functools.reduce(
        DataFrame.union, map_concurrently(store.spark, read_published_table, DATASETS)
    )
    return union_df.groupBy("dataset", "year").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("flight_id").alias("distinct_flights"),
        F.count_if(F.col(LABEL) == 1).alias("late_rows"),
        F.count("tmp_temp").alias("rows_with_temperature"),
    )


def _coalesce_for_write(df: DataFrame) -> DataFrame:
    """Reduce the output file count without a shuffle: the input is materialized, so each task reads several files."""
    return df.coalesce(
        min(max(math.ceil(estimate_source_bytes(df) / _BYTES_PER_FILE), 1), _MAX_FILES)
    )


def _get_file_listing(store: TableStore) -> str:
    return repr(
        [Location(store.spark, store.fixed_path(name)).matches() for name in DATASETS]
    )

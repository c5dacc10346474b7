"""Score a stream of flights with the model saved in a table store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.incremental.cells import CELL, append_deduplicated
from offblock.models import deployment
from offblock.plans.preparation import Preparation
from offblock.prepare.model_table import SELECTED_FEATURES, exclude_year
from offblock.sources.raw import Data
from offblock.sources.store import TableStore
from offblock.streaming.runner import StreamJob


def fit_alert_model(store: TableStore, data: Data, test_year: int) -> DataFrame:
    """Join flights to weather, fit a model on all years except ``test_year``, and save it in the store.

    Returns the materialized join for all years, which can be used to backfill the stream.
    """
    joined_df = Preparation(store.spark, data).stored(
        *SELECTED_FEATURES.table_columns, "fl_date"
    )
    with store.transaction() as txn:
        deployment.save(txn, deployment.fit(exclude_year(joined_df, test_year)))
    return joined_df


def read_flight_stream(job: StreamJob, folder: str) -> DataFrame:
    """Stream flights with weather from a directory. New files must match the schema of the existing ones."""
    return job.files(folder, job.store.spark.read.parquet(folder).schema)


def raise_alerts(job: StreamJob, features_df: DataFrame) -> DataFrame:
    """Append each flight's ``probability`` and ``is_alert`` to the job's table exactly once, and return the table.

    The stream must contain ``flight_id``, ``fl_date`` and the model's features, with weather values not yet imputed.
    """
    scored_df = deployment.score(deployment.load(job.store), features_df, "fl_date")
    alerts_df = scored_df.withColumn("is_alert", F.expr("prediction = 1")).drop(
        "prediction"
    )
    stored_df = job.run(
        alerts_df,
        lambda txn, batch_df: append_deduplicated(
            txn, job.table, batch_df, "flight_id", F.col("fl_date")
        ),
    )
    return stored_df.drop("fl_date", *CELL)

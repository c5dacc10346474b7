"""Text corpus tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The columns that the jobs read. A table may have others.
COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source"),
    "labels": ("doc_id", "quality"),
    "pages": ("page_id", "url", "html"),
    "conversations": ("conv_id", "turn", "role", "text"),
    "embeddings": ("vec_id", "embedding"),
}


def get_table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read only the table's ``COLUMNS``, so that extra columns cannot collide with those a job adds."""
    return spark.read.parquet(get_table_path(data_dir, table)).select(*COLUMNS[table])

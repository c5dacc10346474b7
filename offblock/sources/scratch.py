"""Scratch storage in the cluster's shared checkpoint folder, which survives executor loss."""

from __future__ import annotations

import functools
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from offblock.sources.files import OwnedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_folder_lock = threading.Lock()
_single_machine_folder: str | None = None


def set_local_fallback_folder(folder: str) -> None:
    """Set the fallback checkpoint folder for local-mode sessions. It is never used on a cluster."""
    global _single_machine_folder
    _single_machine_folder = folder


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which MLlib also uses.

    It must be configured on a cluster, because local paths are not shared between nodes. In local mode it
    defaults to the application's fallback folder, or else to a folder in the Spark warehouse.
    """
    context = spark.sparkContext
    with _folder_lock:
        folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
        if not folder:
            if context.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
                )
            folder = (
                _single_machine_folder
                or f"{spark.conf.get('spark.sql.warehouse.dir')}/offblock-scratch"
            )
        if not context.getCheckpointDir():
            context.setCheckpointDir(folder)
        return folder


@functools.lru_cache(maxsize=8)
def _get_session_folder(spark: SparkSession, parent: str) -> str:
    folder = OwnedFolder(spark, parent, "offblock")
    folder.remove_at_exit()
    return folder.path


def _get_current_folder(spark: SparkSession) -> str:
    return _scope.get() or _get_session_folder(spark, get_checkpoint_folder(spark))


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is cleaned up when the current scope or the application exits."""
    return f"{_get_current_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def new_result_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique result path that outlives all scratch scopes and is cleaned up when the application exits."""
    return f"{_get_session_folder(spark, get_checkpoint_folder(spark))}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch folder for the block and delete it on exit. Long-running jobs need this cleanup."""
    folder = OwnedFolder(
        spark, _get_session_folder(spark, get_checkpoint_folder(spark)), "scope"
    )
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def frees_working_copies(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to run in a :func:`scratch_scope`.

    The job must return a saved or driver-local result, because its scratch files are deleted on exit.
    """

    @functools.wraps(job)
    def wrapper(spark: SparkSession, *args: object, **kwargs: object) -> DataFrame:
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def materialize(
    df: DataFrame,
    prefix: str,
    compression: str | None = None,
    file_rows: int | None = None,
) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and read it back, so it is computed only once.

    Unlike a cache, the copy survives executor loss, supports column pruning, and has a known size,
    which Spark checks against its broadcast threshold when planning joins. ``compression`` overrides
    the session's Parquet codec. ``file_rows`` caps the rows per file, for rows so large that the
    Parquet writer and reader cannot safely buffer hundreds at a time.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    options = {"compression": compression, "maxRecordsPerFile": file_rows}
    df.write.options(
        **{name: value for name, value in options.items() if value}
    ).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_stages(
    df: DataFrame, stages: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the stages in order, materializing each output, and return the final result.

    Once a stage's output is written, its scratch files and the previous stage's output are deleted.
    """
    spark, previous_folder = df.sparkSession, None
    for stage in stages:
        folder = OwnedFolder(spark, _get_current_folder(spark), "stage")
        with scratch_scope(spark):
            df = stage(df)
            df.write.parquet(folder.path)
        if previous_folder is not None:
            previous_folder.remove()
        df = spark.read.schema(df.schema).parquet(folder.path)
        previous_folder = folder
    return df

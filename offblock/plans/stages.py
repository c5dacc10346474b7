"""Checkpoint a job's tables so that they can be inspected and an interrupted job can resume."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from types import TracebackType

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.sources.store import TableStore, Transaction

log = logging.getLogger(__name__)

Check = Callable[[DataFrame], None]


def write_with_row_count(
    tables: Transaction,
    name: str,
    df: DataFrame,
    *,
    check: Check | None = None,
    compact: bool = False,
    partition_by: str | None = None,
) -> None:
    """Overwrite a table, read it back, run the optional check, and record its row count under ``rows:<name>``."""
    if partition_by:
        tables.write_partitioned(name, df, F.col(partition_by))
    else:
        tables.write(name, df, compact)
    written_df = tables.read(name)
    if check:
        check(written_df)
    tables.notes[f"rows:{name}"] = row_count = written_df.count()
    log.info("%s: %d rows", name, row_count)


def publish(
    output: str | None, name: str, df: DataFrame, **options: object
) -> DataFrame:
    """Commit one table using :func:`write_with_row_count`. If its check fails, the previous version is preserved."""
    store = TableStore(df.sparkSession, output)
    with store.transaction() as txn:
        write_with_row_count(txn, name, df, **options)
    return store.read(name)


class StagedRun:
    """Context manager for a resumable job that commits each named stage separately.

    If the block raises or the application crashes, the next run with the same ``fingerprint``
    reads the completed stages instead of recomputing them. Stages of a successful run are never reused.
    """

    def __init__(
        self, store: TableStore, fingerprint: str, stages: Collection[str]
    ) -> None:
        self.store = store
        self.stages = stages
        self._identity = fingerprint

    def __enter__(self) -> StagedRun:
        return self

    def __exit__(
        self,
        kind: type | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        if error is None:
            with self.store.transaction() as txn:
                txn.notes.update({f"resume:{name}": None for name in self.stages})

    def stage(
        self, name: str, build: Callable[[], DataFrame], **options: object
    ) -> DataFrame:
        """Read a stage's checkpoint, first building and writing it with :func:`write_with_row_count` if needed."""
        if self.store.notes.get(f"resume:{name}") == self._identity:
            log.info(
                "%s: %d rows, kept from the stopped run",
                name,
                self.store.notes[f"rows:{name}"],
            )
            return self.store.read(name)
        df = build()
        with self.store.transaction() as txn:
            txn.notes[f"resume:{name}"] = self._identity
            write_with_row_count(txn, name, df, **options)
        return self.store.read(name)

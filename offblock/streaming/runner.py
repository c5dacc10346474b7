"""Read incoming files as a stream and merge each micro-batch into a table store exactly once.

Records can arrive weeks late and must not be dropped, so no watermark could ever evict Spark's streaming state. The
stored table serves as the state instead, and each batch reads only the partitions it affects.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offblock.checks import CheckFailed, check_equal
from offblock.sources import schemas
from offblock.sources.files import Location
from offblock.sources.footers import check_files
from offblock.sources.local import empty_dataframe
from offblock.sources.raw import RawSources
from offblock.sources.scratch import scratch_scope
from offblock.sources.store import TableStore, Transaction

log = logging.getLogger(__name__)

Merge = Callable[[Transaction, DataFrame], None]

# Split a backlog into at least this many batches so that an interruption loses only part of the work.
BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000


def _choose_files_per_batch(num_files: int) -> int:
    """Return a batch size that yields ``BACKLOG_BATCHES`` batches, avoiding an extra remainder batch if possible."""
    return max(
        min(
            math.ceil(num_files / BACKLOG_BATCHES),
            (num_files - 1) // (BACKLOG_BATCHES - 1),
        ),
        1,
    )


class StreamJob:
    """A streaming job that incrementally updates ``table`` in the store.

    With an ``interval``, such as ``1 minute``, it polls for new files at that interval until it is
    stopped. Without one it processes the available files and exits. Either way each file is read only once,
    even across runs with the same store. New rows must arrive in new files: a run fails at startup
    if an already processed file has been rewritten.
    """

    def __init__(
        self, store: TableStore, table: str, interval: str | None = None
    ) -> None:
        self.store = store
        self.table = table
        self._interval = interval
        self._checkpoint = f"{store.root}/_streams/{table}"
        self._schemas: dict[str, StructType] = {}
        self._checked: dict[str, set[str]] = {}

    def source(
        self, sources: RawSources, name: str, columns: Sequence[str]
    ) -> DataFrame:
        """Stream the given columns of a raw source, using its declared schema."""
        return self.files(sources.patterns[name], schemas.BY_SOURCE[name]).select(
            *columns
        )

    def files(self, pattern: str, schema: StructType) -> DataFrame:
        """Stream the Parquet files matching a glob pattern. Each file must contain the columns in ``schema``."""
        self._schemas[pattern], self._checked[pattern] = schema, set()
        self._check_new_files(pattern)
        num_files = len(self._checked[pattern])
        if num_files:
            self._refuse_rewritten_files(pattern)
        if Location(self.store.spark, pattern).is_file():
            # Spark streams only directories and globs, so turn the file name into a glob matching only that file.
            folder, separator, name = pattern.rpartition("/")
            pattern = f"{folder}{separator}{{{name}}}"
        files_per_batch = (
            MAX_FILES_PER_BATCH
            if self._interval
            else _choose_files_per_batch(num_files)
        )
        reader = self.store.spark.readStream.option(
            "maxFilesPerTrigger", min(files_per_batch, MAX_FILES_PER_BATCH)
        )
        # By default Spark silently skips files more than a week older than the newest one it has read.
        return reader.option("maxFileAge", "36500d").schema(schema).parquet(pattern)

    def _check_new_files(self, pattern: str) -> None:
        spark = self.store.spark
        schema = self._schemas[pattern]
        if Location(spark, pattern).matches():
            current_files = set(spark.read.schema(schema).parquet(pattern).inputFiles())
            check_files(spark, current_files - self._checked[pattern], schema)
            self._checked[pattern] = current_files

    def _refuse_rewritten_files(self, pattern: str) -> None:
        """Raise if a file's modification time differs from the source log, since Spark tracks files by path only."""
        spark = self.store.spark
        log_pattern = f"{self._checkpoint}/sources/*/[0-9]*"
        if not Location(spark, log_pattern).matches():
            return
        source_log_df = spark.read.schema("path string, timestamp long").json(
            log_pattern
        )
        files_df = spark.read.format("binaryFile").load(pattern)
        mtimes_df = files_df.selectExpr(
            "_metadata.file_path AS path", "unix_millis(modificationTime) AS modified"
        )
        logged_df, current_df = (
            df.withColumn("path", F.regexp_replace("path", ":/+", ":/"))
            for df in (source_log_df, mtimes_df)
        )
        rewritten = (
            logged_df.join(current_df, "path").filter("timestamp != modified").first()
        )
        if rewritten:
            advice = "deliver new rows in new files, or start again with another output"
            raise CheckFailed(
                f"{rewritten.path} was rewritten after {self.table} had read it; {advice}"
            )

    def run(self, stream_df: DataFrame, merge: Merge) -> DataFrame:
        """Merge each micro-batch in its own transaction, and return the table when the stream ends.

        Spark may replay the last batch after a restart. The batch ID is committed with the data, so the batch
        is not merged twice if the job was interrupted just after the commit.
        """
        store = self.store
        batch_id_key = f"batch:{self.table}"

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id == store.notes.get(batch_id_key):
                return
            check_equal(
                f"next batch of {self.table}",
                batch_id,
                store.notes.get(batch_id_key, -1) + 1,
            )
            for pattern in self._schemas:
                self._check_new_files(pattern)
            with scratch_scope(store.spark), store.transaction() as txn:
                merge(txn, batch_df)
                txn.notes[batch_id_key] = batch_id
            log.info("%s: merged batch %d", self.table, batch_id)

        trigger = (
            {"processingTime": self._interval}
            if self._interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(merge_batch).trigger(**trigger)
        query = writer.option(
            "checkpointLocation", f"{store.root}/_streams/{self.table}"
        ).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if self.table not in store:
            with scratch_scope(store.spark), store.transaction() as txn:
                merge(txn, empty_dataframe(store.spark, stream_df.schema))
        return store.read(self.table)

"""Named Parquet tables under one root directory, with atomic multi-table commits.

Spark's overwrite mode deletes a table before writing the new one, so a failure in between loses both.
Here every write goes to a new directory, and a small numbered JSON manifest, written last, lists the directories
that make up each table. A store supports one writing application at a time and any number of readers.

After a full overwrite, the new version is renamed to ``<table>/current``, where any Parquet reader can find it. The
version it replaces is moved back to its original path.
"""

from __future__ import annotations

import json
import threading
from collections import ChainMap, deque
from collections.abc import Collection, Iterator, MutableMapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offblock.sources.files import Location, OwnedResource, OwnedFile, OwnedFolder
from offblock.sources.local import empty_dataframe
from offblock.sources.scratch import new_result_path

# Superseded files are retained for this many commits so that in-flight readers can finish.
RETAINED_COMMITS = 10

# A partition is compacted after this many appends.
MAX_APPENDS = 32

# Partitions are identified by any objects whose str() is the partition name.
Partitions = Collection[object]

CURRENT = "current"

# Tables have few partitions, so a full overwrite splits each into this many slices to increase parallelism.
_SLICES = 16

_PARTITION_COLUMN = "_partition"
_WHOLE_TABLE = "all"


def _build_manifest_entry(
    df: DataFrame, partitions: dict[str, list[str]], whole: str | None = None
) -> dict[str, Any]:
    """Build a table's manifest entry. After a full overwrite, ``whole`` is the directory holding the entire table."""
    return {"schema": df.schema.jsonValue(), "partitions": partitions, "whole": whole}


class Snapshot:
    """A consistent view of the tables under ``root`` and the JSON metadata (``notes``) committed with them."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        entries: MutableMapping[str, Any],
        notes: MutableMapping[str, Any],
    ) -> None:
        self.spark = spark
        self.root = root
        self.notes = notes
        self._entries = entries

    def __contains__(self, table: str) -> bool:
        return table in self._entries

    def __iter__(self) -> Iterator[str]:
        return iter(self._entries)

    def partitions(self, table: str) -> list[str]:
        """Return the table's partition names, or an empty list if the table does not exist."""
        return list(self._entries[table]["partitions"]) if table in self else []

    def folders(self, table: str, partitions: Partitions | None = None) -> list[str]:
        """Return the table's current Parquet directories, optionally limited to the given partitions."""
        if table not in self:
            raise KeyError(f"{self.root} holds no table {table}")
        folders_by_partition = self._entries[table]["partitions"]
        full_table_folder = self._entries[table].get("whole")
        selected = (
            folders_by_partition if partitions is None else sorted(map(str, partitions))
        )
        folders = [
            folder
            for partition in selected
            for folder in folders_by_partition.get(partition, [])
        ]
        if (
            full_table_folder
            and not Location(self.spark, f"{self.root}/{full_table_folder}").exists()
        ):
            folders = [
                folder.replace(full_table_folder, f"{table}/{CURRENT}")
                for folder in folders
            ]
        return [f"{self.root}/{folder}" for folder in folders]

    def fixed_path(self, table: str) -> str:
        """Return the stable path where any Parquet reader can find the table after a full overwrite."""
        return f"{self.root}/{table}/{CURRENT}"

    def superseded(self) -> list[str]:
        """List unreferenced version directories. They can be deleted once nothing is reading or writing them."""
        listed = [
            f"{table}/{name}"
            for table in self
            for name in Location(self.spark, f"{self.root}/{table}").names()
        ]
        return sorted(
            {f"{self.root}/{name}" for name in listed if "/version-" in name}
            - self._versions()
        )

    def _versions(self) -> set[str]:
        """Return the original paths of the version directories this snapshot references."""
        folder_lists = [
            folders
            for entry in self._entries.values()
            for folders in entry["partitions"].values()
        ]
        names = [
            folder.split(f"/{_PARTITION_COLUMN}=")[0]
            for folders in folder_lists
            for folder in folders
        ]
        return {f"{self.root}/{name}" for name in names}

    def read(self, table: str, partitions: Partitions | None = None) -> DataFrame:
        """Read the table. Files outside the given partitions are pruned without being listed."""
        folders = self.folders(table, partitions)
        schema = StructType.fromJson(self._entries[table]["schema"])
        if not folders:
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def with_stored(
        self, table: str, df: DataFrame, partitions: Partitions | None = None
    ) -> DataFrame:
        """Union ``df`` with the matching columns of the stored table, if it exists."""
        if table not in self:
            return df
        return df.union(self.read(table, partitions).selectExpr(*df.columns))


class Transaction(Snapshot):
    """A view that also takes writes. It sees them at once; its ``base`` and other readers after the commit."""

    def __init__(self, base: Snapshot) -> None:
        self.base = base
        self.written: dict[str, Any] = {}
        self.noted: dict[str, Any] = {}
        self.created: list[OwnedResource] = []
        super().__init__(
            base.spark,
            base.root,
            ChainMap(self.written, base._entries),
            ChainMap(self.noted, base.notes),
        )

    def write(self, table: str, df: DataFrame, compact: bool = False) -> DataFrame:
        """Overwrite the table and return the stored copy, which is valid until the commit.

        ``compact`` rebalances the output into a few evenly sized files.
        """
        folder = self._new_folder(table)
        (df.hint("rebalance") if compact else df).write.parquet(folder.path)
        self.written[table] = _build_manifest_entry(
            df, {_WHOLE_TABLE: [self._name(folder)]}, self._name(folder)
        )
        return self.read(table)

    def write_partitioned(
        self, table: str, df: DataFrame, partition_by: Column
    ) -> None:
        """Overwrite the table, partitioned on ``partition_by``, whose values must be plain words or integers."""
        folder = self._new_folder(table)
        self.written[table] = _build_manifest_entry(
            df,
            self._write_partitions(folder, df, partition_by, _SLICES),
            self._name(folder),
        )

    def replace_partitions(
        self, table: str, df: DataFrame, partition_by: Column, emptied: Partitions = ()
    ) -> None:
        """Overwrite the partitions present in ``df``, drop any others listed in ``emptied``, and keep the rest."""
        dropped = set(map(str, emptied))
        retained = {
            name: folders
            for name, folders in self._earlier(table).items()
            if name not in dropped
        }
        self.written[table] = _build_manifest_entry(
            df,
            retained
            | self._write_partitions(self._new_folder(table), df, partition_by),
        )

    def append(self, table: str, df: DataFrame, partition_by: Column) -> Snapshot:
        """Append rows to their partitions and return a snapshot containing only the appended rows."""
        added = self._write_partitions(self._new_folder(table), df, partition_by)
        existing = self._earlier(table)
        updated = {
            name: [*existing.get(name, []), *folders] for name, folders in added.items()
        }
        self.written[table] = _build_manifest_entry(df, existing | updated)
        to_compact = [
            name for name, folders in updated.items() if len(folders) >= MAX_APPENDS
        ]
        if to_compact:
            self.replace_partitions(table, self.read(table, to_compact), partition_by)
        return Snapshot(
            self.spark, self.root, {table: _build_manifest_entry(df, added)}, {}
        )

    def _earlier(self, table: str) -> dict[str, list[str]]:
        return self._entries[table]["partitions"] if table in self else {}

    def _write_partitions(
        self,
        folder: OwnedFolder,
        df: DataFrame,
        partition_by: Column,
        num_slices: int = 1,
    ) -> dict[str, list[str]]:
        keyed_df = df.withColumn(_PARTITION_COLUMN, partition_by)
        # Rebalancing writes a small slice as one file and splits a large one across many tasks.
        salted_df = keyed_df.withColumn(
            "_slice",
            F.pmod(F.hash(*df.columns), num_slices) if num_slices > 1 else F.lit(0),
        )
        rebalanced_df = salted_df.hint("rebalance", _PARTITION_COLUMN, "_slice").drop(
            "_slice"
        )
        rebalanced_df.write.partitionBy(_PARTITION_COLUMN).parquet(folder.path)
        subfolders = [
            name for name in folder.names() if name.startswith(f"{_PARTITION_COLUMN}=")
        ]
        return {
            subfolder.partition("=")[2]: [f"{self._name(folder)}/{subfolder}"]
            for subfolder in subfolders
        }

    def _new_folder(self, table: str) -> OwnedFolder:
        folder = OwnedFolder(self.spark, f"{self.root}/{table}", "version")
        self.created.append(folder)
        return folder

    def _name(self, folder: OwnedFolder) -> str:
        return folder.path.removeprefix(f"{self.root}/")


class TableStore(Snapshot):
    """The latest committed tables under ``root``, or an empty store in scratch space if no root is given."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        root = str(root).rstrip("/") if root else new_result_path(spark, "store")
        self._commits = f"{root}/_commits"
        commit_files = [
            name
            for name in Location(spark, self._commits).names()
            if name.endswith(".json")
        ]
        manifest = (
            json.loads(
                Location(spark, f"{self._commits}/{commit_files[-1]}").read_text()
            )
            if commit_files
            else {}
        )
        super().__init__(
            spark, root, manifest.get("tables", {}), manifest.get("notes", {})
        )
        self._number = manifest.get("commit", 0)
        self._lock = threading.Lock()
        self._created: list[OwnedResource] = []
        self._recently_used: deque[set[str]] = deque(maxlen=RETAINED_COMMITS)

    def save(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite one table in its own transaction and return the stored copy."""
        with self.transaction() as txn:
            txn.write(table, df)
        return self.read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the block's writes and metadata atomically, or commit nothing if it raises.

        Threads may run concurrent transactions as long as they modify different tables and ``notes`` keys.
        """
        txn = Transaction(self)
        yield txn
        with self._lock:
            commit_id = self._number + 1
            entries = {**self._entries, **txn.written}
            notes = {**self.notes, **txn.noted}
            manifest_json = json.dumps(
                {"commit": commit_id, "tables": entries, "notes": notes}
            )
            commit = OwnedFile(
                self.spark, self._commits, f"{commit_id:010d}.json", manifest_json
            )
            for table, entry in txn.written.items():
                self._make_current(
                    table, self._entries.get(table, {}).get("whole"), entry["whole"]
                )
            self._number, self._entries, self.notes = commit_id, entries, notes
            self._created += [*txn.created, commit]
            self._remove_superseded(commit)

    def _make_current(
        self, table: str, previous: str | None, whole: str | None
    ) -> None:
        """Swap the directory at the table's stable path. Every version stays readable if this is interrupted."""
        current = Location(self.spark, self.fixed_path(table))
        if current.exists():
            # After an interrupted commit, the directory at the stable path may predate the previous version.
            is_previous = (
                previous
                and not Location(self.spark, f"{self.root}/{previous}").exists()
            )
            current.rename(
                previous.rpartition("/")[2]
                if is_previous
                else f"version-before-{self._number}"
            )
        if whole:
            Location(self.spark, f"{self.root}/{whole}").rename(CURRENT)

    def _remove_superseded(self, commit: OwnedFile) -> None:
        """Delete expired files so a long-running stream does not fill the disk. Files from earlier runs are kept."""
        self._recently_used.append({commit.path, *self._versions()})
        retained_paths = set().union(*self._recently_used)
        superseded = [
            resource
            for resource in self._created
            if resource.path not in retained_paths
        ]
        self._created = [
            resource for resource in self._created if resource.path in retained_paths
        ]
        for resource in superseded:
            resource.remove()

"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they work wherever Spark can write.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file, folder or glob pattern on a file system accessible to the session."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._handle)

    def is_file(self) -> bool:
        return self._fs.isFile(self._handle)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._handle)
        )

    def matches(self) -> list[tuple[str, int, int]]:
        """Return the path, total bytes and modification time of each file or folder matching this glob pattern."""
        entries = [
            (entry.getPath(), entry.getModificationTime())
            for entry in self._fs.globStatus(self._handle) or []
        ]
        return sorted(
            (path.toString(), self._fs.getContentSummary(path).getLength(), mtime)
            for path, mtime in entries
        )

    def rename(self, name: str) -> None:
        """Rename this file or folder within its parent folder. The target must not already exist."""
        target = self._handle.getParent().suffix(f"/{name}")
        if self._fs.exists(target) or not self._fs.rename(self._handle, target):
            raise FileExistsError(f"{self.path} cannot be renamed to {name}")

    def read_text(self) -> str:
        stream = self._fs.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class OwnedResource(Location):
    """A file or folder created by the current run. Only owned resources are ever deleted."""

    def remove(self) -> None:
        self._fs.delete(self._handle, True)


class OwnedFolder(OwnedResource):
    """A folder with a unique, randomly generated name."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(
            spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex[:16]}"
        )

    def remove_at_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        self._fs.mkdirs(self._handle)
        self._fs.deleteOnExit(self._handle)


class OwnedFile(OwnedResource):
    """A new text file, written atomically. Creation fails if the path already exists."""

    def __init__(self, spark: SparkSession, folder: str, name: str, text: str) -> None:
        super().__init__(spark, f"{folder}/{name}")
        temp_path = Location(spark, f"{folder}/.draft-{uuid.uuid4().hex}")._handle
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._handle):
            raise FileExistsError(f"{self.path} was created by another writer")

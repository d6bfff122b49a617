"""Minimal Hadoop FileSystem wrappers that work on any storage Spark can write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a local file system, distributed file system or object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._to_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self, subfolder: str = ".") -> list[str]:
        """Return the sorted entry names in this folder or `subfolder`; empty if it does not exist."""
        folder_path = self._to_path(f"{self.path}/{subfolder}")
        if not self._files.exists(folder_path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(folder_path)
        )

    def size_of(self, name: str) -> int:
        """Return the total size in bytes of all files under `name`."""
        return self._files.getContentSummary(
            self._to_path(f"{self.path}/{name}")
        ).getLength()

    def has(self, name: str) -> bool:
        """Return whether the entry `name` exists."""
        return self._files.exists(self._to_path(self._root, name))

    def has_any(self, pattern: str) -> bool:
        """Return whether any entry name matches the glob `pattern`."""
        return bool(self._files.globStatus(self._to_path(self._root, pattern)))

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._to_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Never overwrites an existing file."""
        temp_path = self._to_path(self._root, f"_draft-{uuid.uuid4().hex}")
        target_path = self._to_path(self._root, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job")


class TemporaryFolder(Folder):
    """A new folder under `parent`, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(self._root)
        self._files.deleteOnExit(self._root)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._files.delete(self._root, True)
        self._files.cancelDeleteOnExit(self._root)

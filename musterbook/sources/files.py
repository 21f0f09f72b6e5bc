"""File operations that work on any Hadoop file system."""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Paths that this run has created and finished writing. Only these are ever deleted.
_own_paths: set[str] = set()

# A row group is the smallest unit a task can read, so it must stay below the task input size.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 8 * 2**20,
}


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write Parquet to a new directory. Its path is only exposed after the write, so no success marker is needed."""
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    writer.options(**_PARQUET_OPTIONS).parquet(
        path, partitionBy=list(partition_by) or None
    )


class Folder:
    """A directory accessed with the session's file system configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_type(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def address(self, name: str) -> str:
        """Return the fully qualified URI of a child path, including the file system scheme."""
        return self._system.makeQualified(self._child(name)).toString()

    def names(self, pattern: str) -> list[str]:
        """Return the names that match a glob pattern, in sorted order."""
        return [
            status.getPath().getName()
            for status in self._system.globStatus(self._child(pattern)) or []
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the last name in sort order that matches a glob pattern, or ``None`` if nothing matches."""
        statuses = self._system.globStatus(self._child(pattern))
        return statuses[-1].getPath().getName() if statuses else None

    def usage(self, name: str) -> tuple[int, int]:
        """Return the file count and total size in bytes of a file or directory tree."""
        summary = self._system.getContentSummary(self._child(name))
        return summary.getFileCount(), summary.getLength()

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._child(f"_draft-{uuid4().hex}")
        target_path = self._child(name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            self._system.delete(temp_path, False)
            raise FileExistsError(target_path.toString())
        self.record_as_own(name)

    def create_temporary(self, prefix: str) -> str:
        """Create a subdirectory that is deleted on application exit, and return its name."""
        name = f"{prefix}-{uuid4().hex}"
        self._system.mkdirs(self._child(name))
        self._system.deleteOnExit(self._child(name))
        self.record_as_own(name)
        return name

    def record_as_own(self, name: str) -> None:
        """Register a path as created by this run, allowing ``remove_own`` to delete it or its direct children."""
        _own_paths.add(self.address(name))

    def remove_own(self, name: str) -> bool:
        """Delete a path if this run created it or its parent directory, and return whether it was deleted."""
        uri = self.address(name)
        if _own_paths.isdisjoint([uri, uri.rpartition("/")[0]]):
            return False
        self._system.delete(self._child(name), True)
        self._system.cancelDeleteOnExit(self._child(name))
        _own_paths.discard(uri)
        return True

    def _child(self, name: str) -> object:
        return self._path_type(self._path, name)

"""File operations missing from the DataFrame API, for any file system that Spark can access."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class FileState(NamedTuple):
    """A file's size in bytes and its modification time in epoch milliseconds."""

    size: int
    modified: int


class Location:
    """A file or folder, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def qualified(self) -> str:
        """Return the fully qualified path without URI encoding, as Spark's readers and writers expect it."""
        return self._system.makeQualified(self._path).toString()

    def folder_names(self) -> list[str]:
        """Return the sorted names of the immediate subfolders, or an empty list if this folder does not exist."""
        if not self.exists():
            return []
        entries = self._system.listStatus(self._path)
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def files(self) -> dict[str, FileState]:
        """Return the size and modification time of each file directly in this folder, keyed by name."""
        entries = [
            entry for entry in self._system.listStatus(self._path) if entry.isFile()
        ]
        return {
            entry.getPath().getName(): FileState(
                entry.getLen(), entry.getModificationTime()
            )
            for entry in entries
        }

    def row_counts(self) -> Iterator[int]:
        """Yield the row count from the footer of each Parquet file in this folder."""
        # An Observation on the write would also give the row count, but in Spark 4.1 it leaves the session
        # unserializable, which breaks MLlib models.
        parquet = self._jvm.org.apache.parquet.hadoop
        for entry in self._system.listStatus(self._path):
            if entry.getPath().getName().endswith(".parquet"):
                input_file = parquet.util.HadoopInputFile.fromStatus(
                    entry, self._system.getConf()
                )
                with closing(parquet.ParquetFileReader.open(input_file)) as reader:
                    yield reader.getRecordCount()

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Write this file atomically; raise ``FileExistsError`` if it already exists."""
        temp_path = self._path.suffix(f".draft-{uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            self._system.delete(temp_path, False)
            error_type = FileExistsError if self.exists() else OSError
            raise error_type(f"Could not create {self._path.toString()}.")


class TemporaryFolder(Location):
    """A new, uniquely named folder that is deleted on ``discard`` or when the Spark application exits."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent.rstrip('/')}/trawlhouse-{label}-{uuid4().hex}"
        super().__init__(spark, self.path)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def discard(self) -> None:
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)

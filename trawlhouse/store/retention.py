"""Delete superseded writes without trusting externally supplied paths.

A folder can be deleted only if this process named and wrote it, and only through the object that generated its name.
Paths from a commit file or a caller can therefore retain a folder, but never cause one to be deleted.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession

from trawlhouse.store.files import Location

# Matches the entries that Spark creates in an output folder, including those left by a failed write.
_SPARK_OUTPUT_PATTERN = re.compile(
    r"part-\d+-[0-9a-f-]{36}.*\.parquet|_SUCCESS|_temporary"
)


@dataclass(frozen=True)
class PurgeReport:
    """The folders that a purge ``deleted``, and those it ``left`` although the latest snapshot does not reference them.

    ``left`` covers writes from earlier runs, active writers and retained versions, and folders with non-Spark files.
    """

    deleted: list[str]
    left: list[str]


class WriteFolder(Location):
    """A new, uniquely named folder for a single table write, partitioned by ``year_column`` if one is given."""

    def __init__(self, spark: SparkSession, table_folder: str, year_column: str | None):
        self.name = f"write_id=w{uuid4().hex}"
        self.path = f"{table_folder}/{self.name}"
        self._year_column = year_column
        super().__init__(spark, self.path)

    def year_folders(self) -> list[str]:
        return [
            name
            for name in self.folder_names()
            if name.startswith(f"{self._year_column}=")
        ]

    def delete_unless(self, referenced_parts: Collection[str]) -> list[str]:
        """Delete unreferenced partitions, or the whole folder if none is referenced. Return the deleted paths."""
        if self.name in referenced_parts or not self.exists():
            return []
        partitions = self.year_folders()
        unreferenced = [
            partition
            for partition in partitions
            if f"{self.name}/{partition}" not in referenced_parts
        ]
        deleted_paths = [
            f"{self.path}/{partition}"
            for partition in unreferenced
            if self._clear(f"/{partition}")
        ]
        return (
            [self.path]
            if unreferenced == partitions and self._clear()
            else deleted_paths
        )

    def _clear(self, subpath: str = "") -> bool:
        """Delete Spark output in this folder or ``subpath``. If that is all it holds, remove it and return True."""
        folder = self._path.suffix(subpath)
        entries = [entry.getPath() for entry in self._system.listStatus(folder)]
        spark_entries = [
            entry
            for entry in entries
            if _SPARK_OUTPUT_PATTERN.fullmatch(entry.getName())
        ]
        if len(spark_entries) == len(entries):
            return self._system.delete(folder, True)
        for entry in spark_entries:
            self._system.delete(entry, True)
        return False


_finished_writes_by_store: dict[str, set[WriteFolder]] = defaultdict(set)


def get_finished_writes(store_path: str) -> set[WriteFolder]:
    """Return this process's registry of writes to a store from finished transactions, committed or not."""
    return _finished_writes_by_store[store_path]

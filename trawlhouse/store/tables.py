"""A store of Parquet tables with atomic multi-table transactions.

Spark writes every change to new folders, ``<table>/write_id=<id>/<year column>=<year>``. A small
commit file then lists the folders that make up each table. Readers use the latest commit, so they
never see uncommitted data, and unchanged year partitions are not rewritten. ``Store.purge`` deletes the
superseded folders written by this run, and ``Store.unused_folders`` lists the rest for a retention job.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import lru_cache, partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from trawlhouse.errors import ConcurrentWriteError, NewColumnsError, TrawlhouseError
from trawlhouse.functions.geo import z_order_index
from trawlhouse.operators.partitioning import gather_for_writing
from trawlhouse.schemas import POSITION_COLUMNS, unique_column_name
from trawlhouse.session import run_together
from trawlhouse.store.files import Location
from trawlhouse.store.retention import WriteFolder, PurgeReport, get_finished_writes
from trawlhouse.store.scratch import dropping_shuffles, create_scratch_folder

# Rows per row group in tables with position columns, so that spatial filters can skip row groups.
ROW_GROUP_ROWS = 131_072

# Codec for year-partitioned tables, which are nearly all of a store. Compresses better than Spark's default, Snappy.
COMPRESSION = "zstd"


@dataclass(frozen=True)
class TableFiles:
    """A table's schema and data locations: ``parts`` are relative to ``folder``, which is relative to the store."""

    folder: str
    schema: dict
    year_column: str | None
    parts: list[str] = field(default_factory=list)

    @property
    def struct(self) -> StructType:
        return StructType.fromJson(self.schema)

    def without(self, years: Iterable[int]) -> TableFiles:
        dropped_years = set(years)
        return replace(
            self,
            parts=[
                part
                for part in self.parts
                if _parse_partition_year(part) not in dropped_years
            ],
        )


@dataclass(frozen=True)
class Snapshot:
    """The tables of a store as of one commit. Later commits do not affect it."""

    spark: SparkSession
    root: str
    version: int = 0
    tables: Mapping[str, TableFiles] = field(default_factory=dict)
    stream_batches: Mapping[str, int] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def fields(self, name: str) -> list[str]:
        return self.tables[name].struct.fieldNames()

    def years(self, name: str) -> set[int]:
        """Return the years for which a table has rows, using only commit metadata."""
        parts = self.tables[name].parts if name in self else []
        return {_parse_partition_year(part) for part in parts} - {None}

    def paths(self, name: str, years: Iterable[int] | None = None) -> list[str]:
        """Return a table's plain Parquet folders, optionally limited to ``years``, for use with other tools."""
        if name not in self:
            raise TrawlhouseError(f"{self.root} has no table {name}.")
        table = self.tables[name]
        if years is not None and table.year_column is None:
            raise TrawlhouseError(f"Table {name} is not stored by year.")
        year_filter = None if years is None else set(years)
        parts = [
            part
            for part in table.parts
            if year_filter is None or _parse_partition_year(part) in year_filter
        ]
        return [f"{self.root}/{table.folder}/{part}" for part in parts]

    def read(self, name: str, years: Iterable[int] | None = None) -> DataFrame:
        """Read a table, optionally limited to ``years``. Filters on the year column use partition pruning."""
        paths = self.paths(name, years)
        table = self.tables[name]
        if not paths:
            return _align_to_schema(self.spark.range(0).select(), table.struct)
        rows = _read_files(
            self.spark, f"{self.root}/{table.folder}", tuple(paths), table.struct
        )
        return rows.toDF(*self.fields(name))

    def row_count(self, name: str) -> int:
        """Return a small table's row count from Parquet metadata. Runs no Spark job, but opens every file's footer."""
        return sum(
            count
            for path in self.paths(name)
            for count in Location(self.spark, path).row_counts()
        )

    def register_views(self) -> list[str]:
        """Register every table as a read-only temporary view for ``spark.sql``."""
        for name in self.tables:
            self.read(name).createOrReplaceTempView(name)
        return sorted(self.tables)


@dataclass(frozen=True)
class _Write:
    portions: Sequence[DataFrame]
    allowed_years: frozenset[int] | None = None
    void_if_empty: bool = False
    gathered: bool = False


class Transaction:
    """Changes to multiple tables that are committed atomically. Create one with ``Store.transaction``."""

    def __init__(self, base: Snapshot, row_group_rows: int = ROW_GROUP_ROWS):
        self.base = base
        self._row_group_rows = row_group_rows
        self._tables = dict(base.tables)
        self._stream_batches = dict(base.stream_batches)
        self._pending: dict[str, _Write] = {}
        self.writes: list[WriteFolder] = []

    def overwrite(
        self,
        name: str,
        rows: DataFrame | Sequence[DataFrame],
        by_year: str | None = None,
        *,
        unless_empty: bool = False,
        gathered: bool = False,
    ) -> None:
        """Overwrite a table, including its schema. ``by_year`` is the partition column.

        With ``unless_empty``, empty input leaves the table as it was before the transaction. Set ``gathered`` to skip
        the shuffle when each input partition already holds only a few years. Multiple DataFrames are written
        sequentially as chunks of the table, and each chunk's shuffle files are deleted before the next is written.
        """
        self._pending.pop(name, None)
        self._tables.pop(name, None)
        chunks = [
            self._fitted(name, chunk, by_year)
            for chunk in ([rows] if isinstance(rows, DataFrame) else rows)
        ]
        self._pending[name] = _Write(
            chunks, void_if_empty=unless_empty, gathered=gathered
        )

    def append(self, name: str, rows: DataFrame, by_year: str | None = None) -> None:
        """Append rows, matching columns by name: missing columns become null and unknown columns are rejected.

        The first non-empty batch creates the table and sets its schema; an empty batch is a no-op.
        """
        if name in self._pending:
            self.stage()
        is_new = name not in self._tables
        self._pending[name] = _Write(
            [self._fitted(name, rows, by_year)], void_if_empty=is_new
        )

    def create(
        self, name: str, template_df: DataFrame, by_year: str | None = None
    ) -> None:
        """Create an empty table with the schema of ``template_df`` if the table does not exist."""
        if name not in self._tables:
            self._tables[name] = TableFiles(
                name, template_df.schema.jsonValue(), by_year
            )

    def replace_years(
        self,
        name: str,
        rows: DataFrame,
        years: Iterable[int],
        by_year: str,
        *,
        gathered: bool = False,
    ) -> None:
        """Overwrite the partitions for ``years`` with ``rows``, aligned to the table schema as in ``append``."""
        write = _Write(
            [self._fitted(name, rows, by_year)], frozenset(years), gathered=gathered
        )
        self.remove_years(name, write.allowed_years)
        self._pending[name] = write

    def remove_years(self, name: str, years: Iterable[int]) -> None:
        """Drop year partitions as a metadata-only change. Missing years and tables are ignored."""
        if name in self._pending:
            self.stage()
        if name in self._tables:
            if self._tables[name].year_column is None:
                raise TrawlhouseError(f"Table {name} is not stored by year.")
            self._tables[name] = self._tables[name].without(years)

    def compact(self, name: str, max_folders: int = 1) -> None:
        """Compact the year partitions of a table that span more than ``max_folders`` folders."""
        folder_counts = Counter(map(_parse_partition_year, self._tables[name].parts))
        if years := [
            year
            for year, count in folder_counts.items()
            if year is not None and count > max_folders
        ]:
            self.replace_years(
                name,
                self.stage().read(name, years),
                years,
                self._tables[name].year_column,
            )

    def adopt(self, snapshot: Snapshot) -> None:
        """Replace all tables with those of a staging store created by ``Store.annex``."""
        prefix = snapshot.root.removeprefix(f"{self.base.root}/")
        if prefix == snapshot.root:
            raise TrawlhouseError(
                f"{snapshot.root} does not lie inside {self.base.root}."
            )
        self._pending.clear()
        self._tables = {
            name: replace(table, folder=f"{prefix}/{table.folder}")
            for name, table in snapshot.tables.items()
        }

    def note_batch(self, stream_id: str, batch_id: int) -> None:
        """Record that this commit includes the changes from a stream's micro-batch."""
        self._stream_batches[stream_id] = batch_id

    def stage(self) -> Snapshot:
        """Flush pending writes and return the uncommitted snapshot, so it can be validated before committing."""
        for name, parts in self._write_pending().items():
            if parts or not self._pending[name].void_if_empty:
                self._tables[name] = replace(
                    self._tables[name], parts=self._tables[name].parts + parts
                )
            elif name in self.base:
                self._tables[name] = self.base.tables[name]
            else:
                del self._tables[name]
        self._pending.clear()
        return replace(
            self.base,
            version=self.base.version + 1,
            tables=dict(self._tables),
            stream_batches=dict(self._stream_batches),
        )

    def _fitted(self, name: str, rows: DataFrame, by_year: str | None) -> DataFrame:
        """Align ``rows`` to the table schema, first staging pending writes or creating the table if needed."""
        if name in self._pending:
            self.stage()
        self.create(name, rows, by_year)
        table_schema = self._tables[name].struct
        unknown_columns = [
            column for column in rows.columns if column not in table_schema.fieldNames()
        ]
        if unknown_columns and not rows.isEmpty():
            raise NewColumnsError(name, unknown_columns)
        return _align_to_schema(rows, table_schema)

    def _write_pending(self) -> dict[str, list[str]]:
        """Write tables concurrently. ``gathered`` ones each use all cores, so run in order to cap shuffle disk use."""

        def write_tables(names: list[str]) -> dict[str, list[str]]:
            return {name: self._write(name) for name in names}

        prepartitioned = [
            name for name, pending in self._pending.items() if pending.gathered
        ]
        queues = filter(
            None,
            [
                prepartitioned,
                *([name] for name in self._pending if name not in prepartitioned),
            ],
        )
        with dropping_shuffles(self.base.spark):
            results = run_together(
                self.base.spark,
                {names[0]: partial(write_tables, names) for names in queues},
            )
        return {
            name: parts
            for parts_by_table in results.values()
            for name, parts in parts_by_table.items()
        }

    def _write(self, name: str) -> list[str]:
        return [
            part
            for chunk in self._pending[name].portions
            for part in self._write_portion(name, chunk)
        ]

    def _write_portion(self, name: str, rows: DataFrame) -> list[str]:
        table = self._tables[name]
        write = self._pending[name]
        folder = WriteFolder(
            self.base.spark, f"{self.base.root}/{table.folder}", table.year_column
        )
        part, path = folder.name, folder.path
        self.writes.append(folder)
        if table.year_column is None:
            rows.write.parquet(path)
            return (
                [] if write.void_if_empty and not any(folder.row_counts()) else [part]
            )
        rows = rows if write.gathered else gather_for_writing(rows, table.year_column)
        options = {}
        if set(POSITION_COLUMNS) <= set(rows.columns):
            # The writer sorts by the partition column anyway, so Z-ordering within each year adds little cost.
            z_order_column = unique_column_name("_curve", rows.columns)
            rows = rows.withColumn(z_order_column, z_order_index(*POSITION_COLUMNS))
            rows = rows.sortWithinPartitions(table.year_column, z_order_column).drop(
                z_order_column
            )
            options = {"parquet.block.row.count.limit": self._row_group_rows}
        rows.write.options(**options).parquet(
            path, partitionBy=table.year_column, compression=COMPRESSION
        )
        parts = [f"{part}/{partition}" for partition in folder.year_folders()]
        if write.allowed_years is not None and (
            extra_years := set(map(_parse_partition_year, parts)) - write.allowed_years
        ):
            raise TrawlhouseError(
                f"Rows for {name} lie outside the years being replaced: {extra_years}."
            )
        return parts


class Store:
    """A folder of tables that supports one writer at a time and any number of readers."""

    def __init__(
        self, spark: SparkSession, root: str, row_group_rows: int = ROW_GROUP_ROWS
    ):
        self.spark = spark
        self.row_group_rows = row_group_rows
        self.root = str(root).rstrip("/")

    @classmethod
    def temporary(cls, spark: SparkSession) -> Store:
        """Create an empty store in the shared scratch space."""
        return cls(spark, create_scratch_folder(spark, "store"))

    @contextmanager
    def annex(self) -> Iterator[Store]:
        """Yield an empty staging store for rebuilding the live tables. Purges skip it until the block exits."""
        staging_store = Store(
            self.spark, f"{self.root}/rebuilds/{uuid4().hex}", self.row_group_rows
        )
        try:
            yield staging_store
        finally:
            self._finished_writes().update(staging_store._finished_writes())
            staging_store._finished_writes().clear()

    def newest_version(self) -> int:
        """Return the latest version. Versions are consecutive, so an exponential search avoids listing all commits."""
        upper_bound = 1
        while self._commit_file(upper_bound).exists():
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            upper_bound // 2,
            key=lambda n: not self._commit_file(n).exists(),
        )

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, defaulting to the latest. Version 0 is the empty store."""
        version = self.newest_version() if version is None else version
        if version == 0:
            return Snapshot(self.spark, self.root)
        commit = json.loads(self._commit_file(version).read_text())
        tables = {name: TableFiles(**table) for name, table in commit["tables"].items()}
        return Snapshot(
            self.spark, self.root, version, tables, commit["stream_batches"]
        )

    def read(self, name: str, years: Iterable[int] | None = None) -> DataFrame:
        """Read a table at the latest version. Use ``snapshot`` for consistent reads across tables."""
        return self.snapshot().read(name, years)

    def save(
        self,
        name: str,
        rows: DataFrame,
        by_year: str | None = None,
        *,
        gathered: bool = False,
    ) -> DataFrame:
        """Overwrite one table and read it back."""
        with self.transaction() as txn:
            txn.overwrite(name, rows, by_year, gathered=gathered)
        return self.read(name)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the changes made in the block atomically. Nothing is committed if the block raises."""
        txn = Transaction(self.snapshot(), self.row_group_rows)
        try:
            yield txn
            self._commit(txn.stage())
        finally:
            self._finished_writes().update(txn.writes)

    def compact(self, name: str) -> None:
        """Compact the year partitions of a table that appends have fragmented across multiple folders."""
        with self.transaction() as txn:
            txn.compact(name)

    def purge(self, keep_versions: int = 1) -> PurgeReport:
        """Delete data written by this run that none of the latest ``keep_versions`` snapshots references.

        This covers replaced and dropped partitions, overwritten tables, failed writes and tables replaced by a
        rebuild. In-progress writes, files not written by the store and data from earlier runs are never deleted;
        the report lists those folders. No commit is made, so the store stays consistent throughout,
        and an interrupted purge can safely be retried. Older snapshots may become unreadable.
        """
        if keep_versions < 1:
            raise ValueError("The newest state must be kept.")
        # List finished writes first, so that the snapshots read below reflect any of them that were committed.
        finished_writes = list(self._finished_writes())
        latest = self.newest_version()
        snapshots = [
            self.snapshot(version)
            for version in range(max(latest - keep_versions, 0) + 1, latest + 1)
        ]
        referenced_parts = {
            part
            for snapshot in snapshots
            for table in snapshot.tables.values()
            for part in table.parts
        }
        all_deleted_paths = []
        for write in finished_writes:
            all_deleted_paths += (
                deleted_paths := write.delete_unless(referenced_parts)
            )
            if write.path in deleted_paths:
                self._finished_writes().discard(write)
        return PurgeReport(sorted(all_deleted_paths), self.unused_folders())

    def table_folders(self, name: str | None = None) -> list[str]:
        """List the folders of one table or all tables, current or not, including those of rebuilds."""
        store_roots = [self.root, *self._folders(f"{self.root}/rebuilds")]
        folders = [folder for root in store_roots for folder in self._folders(root)]
        return [
            folder for folder in folders if name is None or folder.endswith(f"/{name}")
        ]

    def unused_folders(self) -> list[str]:
        """List folders that the latest snapshot does not reference, such as replaced partitions and failed writes.

        They are safe to delete once no writer is running and no reader holds an older snapshot.
        """
        snapshot = self.snapshot()
        referenced = {path for name in snapshot.tables for path in snapshot.paths(name)}
        write_paths = [
            write_path
            for folder in self.table_folders()
            for write_path in self._folders(folder, "write_id=")
        ]
        unreferenced = []
        for write_path in set(write_paths) - referenced:
            partitions = self._folders(write_path)
            unreferenced += (
                [write_path]
                if referenced.isdisjoint(partitions)
                else set(partitions) - referenced
            )
        return sorted(unreferenced)

    def _folders(self, parent: str, prefix: str = "") -> list[str]:
        return [
            f"{parent}/{name}"
            for name in Location(self.spark, parent).folder_names()
            if name.startswith(prefix)
        ]

    def _finished_writes(self) -> set[WriteFolder]:
        return get_finished_writes(Location(self.spark, self.root).qualified())

    def _commit(self, staged: Snapshot) -> None:
        commit = {
            "tables": {name: asdict(table) for name, table in staged.tables.items()},
            "stream_batches": staged.stream_batches,
        }
        try:
            self._commit_file(staged.version).publish_text(json.dumps(commit))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.root} was changed by another writer; run again."
            ) from error

    def _commit_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.root}/_commits/{version:010d}.json")


@lru_cache(maxsize=16)
def _read_files(
    spark: SparkSession, folder: str, paths: tuple[str, ...], schema: StructType
) -> DataFrame:
    """Read Parquet folders. They are immutable, so the file listing is cached; the data is not."""
    return (
        spark.read.schema(schema)
        .option("basePath", folder)
        .parquet(*paths)
        .select(*schema.fieldNames())
    )


def _parse_partition_year(part: str) -> int | None:
    value = part.rpartition("=")[2]
    return int(value) if value.lstrip("-").isdigit() else None


def _align_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast the columns of ``rows`` to match ``schema``, filling missing columns with null."""
    if rows.schema.simpleString() == schema.simpleString():
        return rows
    input_columns = set(rows.columns)
    exprs = {
        name: col(name) if name in input_columns else lit(None)
        for name in schema.fieldNames()
    }
    return rows.select(
        [
            exprs[column.name].cast(column.dataType).alias(column.name)
            for column in schema
        ]
    )

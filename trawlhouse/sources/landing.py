"""Read the landing zone, a folder of downloaded data stored as Parquet tables named ``<table>.parquet``."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from trawlhouse.schemas import (
    LEVELS,
    MISSIONS,
    Field,
    Level,
    to_ddl,
    get_field_types,
    extend_layout,
)

BYTES_PER_BATCH = 100 * 1024**3
CELL = "_cell"

_DELIVERY = "missiontype string, data_year int, platform string, delivery string"
_DOCUMENT = "doc_id bigint, data_year int, fetched_at timestamp, body string"

TABLE_SCHEMAS = {
    **{level.table: to_ddl(level.columns) for level in LEVELS},
    "missions": f"mission_seq bigint, {to_ddl(MISSIONS.columns)}",
    "survey_documents": _DOCUMENT,
    "redelivered_documents": _DOCUMENT,
    "archived_documents": _DOCUMENT,
    "reference_documents": "ref_id bigint, path string, lang string, status int, body string",
    "area_polygons": "poly_id bigint, area_full string, rings array<array<struct<x: double, y: double>>>",
    "listing_documents": (
        "listing_id bigint, listing_level int, missiontype string, data_year int, platform string, "
        "body string"
    ),
    "delivery_responses": (
        f"response_id bigint, {_DELIVERY}, received_at timestamp, status int, "
        "headers array<struct<name: string, value: string>>"
    ),
    "stored_manifest": (
        f"{_DELIVERY}, last_modified string, last_snapshot_code string, last_snapshot_time string, "
        "format_version string, checked_at string"
    ),
    "store_catalogs": (
        "store_id bigint, schema_version string, "
        "stored_tables array<struct<name: string, fields: array<string>>>"
    ),
}


@dataclass(frozen=True)
class BucketedCells:
    """Individuals and age readings, including their bucket column ``CELL``.

    ``in_all_cells`` replicates each sample row across all of that sample's cells.
    """

    individuals: DataFrame
    agedeterminations: DataFrame
    in_all_cells: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Levels:
    """The five level tables.

    ``mission_seq`` orders ``missions`` within each year. ``gapless`` means it is already consecutive from 1 for
    each year, so ranking can be skipped. ``layout`` defines each level's fields. ``cells`` is set for bucketed
    levels and supplies the individuals and age readings for the fact tables.
    """

    missions: DataFrame
    fishstations: DataFrame
    catchsamples: DataFrame
    individuals: DataFrame
    agedeterminations: DataFrame
    gapless: bool = False
    layout: Sequence[Level] = LEVELS
    cells: BucketedCells | None = None

    @classmethod
    def empty(cls, spark: SparkSession, fields: Sequence[Field] = ()) -> Levels:
        tables = [
            spark.createDataFrame([], _build_table_schema(level.table, fields)).limit(0)
            for level in LEVELS
        ]
        return cls(*tables, layout=extend_layout(fields))

    def tables(self) -> dict[str, DataFrame]:
        return {level.table: getattr(self, level.table) for level in LEVELS}


class Landing:
    """Read landing tables with their declared schemas. Keyword arguments override individual tables.

    ``fields`` declares extra fields for the survey levels and reference tables, which all jobs then preserve.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        fields: Iterable[Field] = (),
        **tables: DataFrame,
    ):
        if unknown_tables := tables.keys() - TABLE_SCHEMAS.keys():
            raise ValueError(f"Unknown landed tables: {sorted(unknown_tables)}.")
        self.spark = spark
        self.fields = tuple(fields)
        self.layout = extend_layout(self.fields)
        self._folder = folder
        self._tables = tables

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._tables:
            return self._tables[name]
        return self.spark.read.schema(_build_table_schema(name, self.fields)).parquet(
            self._path(f"{name}.parquet")
        )

    def with_documents(self, documents_df: DataFrame) -> Landing:
        """Return a copy with ``survey_documents`` replaced."""
        return Landing(
            self.spark,
            self._folder,
            self.fields,
            **{**self._tables, "survey_documents": documents_df},
        )

    def with_fields(self, fields: Iterable[Field]) -> Landing:
        """Return a copy with the extra fields replaced."""
        return Landing(self.spark, self._folder, fields, **self._tables)

    def levels(self) -> Levels:
        return Levels(*[self[level.table] for level in LEVELS], layout=self.layout)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream. Any backlog is processed in bounded micro-batches."""
        rate_limit = (
            {"maxFilesPerTrigger": files_per_batch}
            if files_per_batch
            else {"maxBytesPerTrigger": BYTES_PER_BATCH}
        )
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name]).options(**rate_limit)
        # The braces make the path a glob pattern, so it can match either a single file or a directory.
        return reader.parquet(self._path(f"{{{name}}}.parquet"))

    def _path(self, name: str) -> str:
        if self._folder is None:
            raise ValueError(f"There is no folder to read {name} from.")
        return f"{self._folder}/{name}"


def _build_table_schema(table_name: str, fields: Sequence[Field]) -> str:
    extra_fields_ddl = [
        to_ddl(get_field_types(level.element, fields))
        for level in LEVELS
        if level.table == table_name
    ]
    return ", ".join(filter(None, [TABLE_SCHEMAS[table_name], *extra_fields_ddl]))

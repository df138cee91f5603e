"""Parse survey documents: nested XML of missions, stations, catch samples, individuals and age readings.

A document is usable if its body is well-formed; no data is extracted from malformed documents. Values are read
as strings and cast afterwards, so an unparseable number does not drop its row or affect other values.
An element may span several documents split from the same file; its parts are merged into one row.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    expr,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)

from trawlhouse.functions.numbers import try_cast_text
from trawlhouse.operators.copies import deduplicate_by_id
from trawlhouse.operators.joins import count_by_key
from trawlhouse.operators.ordered import running_total
from trawlhouse.operators.partitioning import spread
from trawlhouse.schemas import (
    KEY_TYPES,
    LEVELS,
    MISSION_KEY,
    MISSIONS,
    ROOT_ELEMENT,
    Level,
)
from trawlhouse.sources.brackets import IDS_PER_FILE
from trawlhouse.sources.elements import read_nested
from trawlhouse.sources.landing import Levels
from trawlhouse.sources.xml import PART_MARK, parse_bodies, repeated_element_type
from trawlhouse.store.scratch import materialize

log = logging.getLogger(__name__)

DOCUMENT_COLUMNS = ("doc_id", "data_year", "fetched_at", "usable", "xml_bytes")

# Marker column for documents split from annual files. One malformed document makes the whole year unusable.
UNCHECKED_FILE = "unchecked_file"


def _nested_schema(levels: Sequence[Level]) -> str:
    level, *child_levels = levels
    string_fields = [
        *(f"_{name}" for name in level.attributes),
        *level.fields,
        PART_MARK,
    ]
    child_schemas = [_nested_schema(child_levels)] if child_levels else []
    return f"{level.element}: {repeated_element_type(string_fields, *child_schemas)}"


def _key_columns(level: Level) -> dict[str, Column]:
    return {
        name: try_cast_text(f"_element._{name}", KEY_TYPES[name])
        for name in level.attributes
    }


def _field_columns(level: Level) -> dict[str, Column]:
    return {
        name: try_cast_text(f"_element.{name}", data_type)
        for name, data_type in level.fields.items()
    }


def _lineage_columns(level: Level) -> list[str]:
    return ["doc_id", "doc_position"] if level.key == MISSION_KEY else ["doc_id"]


def _add_xml_bytes(raw_df: DataFrame) -> DataFrame:
    size_expr = (
        "xml_bytes"
        if _is_split_from_files(raw_df)
        else "bigint(octet_length(body)) AS xml_bytes"
    )
    return raw_df.selectExpr("doc_id", "data_year", "fetched_at", "body", size_expr)


def _is_split_from_files(raw_df: DataFrame) -> bool:
    """Return whether the documents were split from files. These already have ``xml_bytes`` and no duplicates."""
    return "xml_bytes" in raw_df.columns


def deduplicate_documents(raw_df: DataFrame) -> DataFrame:
    """Deduplicate documents and add their source size as ``xml_bytes``. Bodies are not shuffled for large tables."""
    return _add_xml_bytes(
        raw_df if _is_split_from_files(raw_df) else deduplicate_by_id(raw_df, "doc_id")
    )


def parse_documents(raw_df: DataFrame, levels: Sequence[Level] = LEVELS) -> DataFrame:
    """Return one row per document, with its ``body`` and its missions parsed into nested structs for ``levels``."""
    return _parse(deduplicate_documents(raw_df), levels)


def _parse(documents_df: DataFrame, levels: Sequence[Level]) -> DataFrame:
    if any(level.found_as for level in levels):
        parsed_df = read_nested(documents_df, levels, _nested_schema(levels))
    else:
        parsed_df = parse_bodies(documents_df, ROOT_ELEMENT, _nested_schema(levels))
    return parsed_df.select(
        "doc_id",
        "data_year",
        "fetched_at",
        col("well_formed").alias("usable"),
        "xml_bytes",
        "body",
        col("content.mission").alias("_children"),
    )


def check_documents(raw_df: DataFrame) -> DataFrame:
    """Return one row per document with its size and ``usable`` flag."""
    return (
        _parse(spread(_add_xml_bytes(raw_df), "doc_id"), [MISSIONS])
        .select(*DOCUMENT_COLUMNS)
        .distinct()
    )


def aggregate_sizes_by_year(documents_df: DataFrame) -> DataFrame:
    """Return the count and total UTF-8 size of the documents flagged as usable, per year (``dbyear``)."""
    return (
        documents_df.filter("usable")
        .groupBy(col("data_year").alias("dbyear"))
        .agg(
            count("*").alias("documents"),
            F.sum("xml_bytes").cast("double").alias("filesize"),
        )
    )


def read_level(raw_df: DataFrame, level: Level) -> DataFrame:
    """Lazily read one level's typed rows, with the number of direct child records in ``children``.

    Prefer ``scan_documents`` for multiple levels, since it parses only once. Only it can merge split elements.
    """
    if _is_split_from_files(raw_df):
        raise ValueError(
            "Documents that were cut from files must be read with scan_documents."
        )
    depth = LEVELS.index(level)
    df = parse_documents(raw_df, LEVELS[: depth + 2]).select("doc_id", "_children")
    for current_level, child_level in zip(LEVELS[: depth + 1], [*LEVELS[1:], None]):
        children = col(f"_element.{child_level.element}") if child_level else array()
        df = (
            df.drop("doc_position", "_element")
            .select("*", posexplode("_children").alias("doc_position", "_element"))
            .withColumns({**_key_columns(current_level), "_children": children})
        )
    child_count = (
        coalesce(array_size("_children"), lit(0)).cast("bigint").alias("children")
    )
    return df.withColumns(_field_columns(level)).select(
        *_lineage_columns(level), *level.columns, child_count
    )


def add_mission_seq(missions_df: DataFrame) -> DataFrame:
    """Add ``mission_seq``, the row number within each year, ordered by document ID and position in the document."""
    return running_total(
        missions_df, ["startyear"], ["doc_id", "doc_position"], "mission_seq"
    )


def build_levels(
    tables: Mapping[str, DataFrame], layout: Sequence[Level] = LEVELS
) -> Levels:
    """Build ``Levels`` from tables that still have their document lineage columns."""
    missions_df = add_mission_seq(tables["missions"]).select(
        "mission_seq", *layout[0].columns
    )
    child_tables = [tables[level.table].select(*level.columns) for level in layout[1:]]
    return Levels(missions_df, *child_tables, gapless=True, layout=layout)


@dataclass(frozen=True)
class DocumentScan:
    """Flattened rows for all levels, from a single parse of the documents. Partial elements have negative depths."""

    _records: DataFrame
    _layout: Sequence[Level]

    @property
    def documents(self) -> DataFrame:
        """One row per document, usable or not."""
        return self._at_depth(0).select(*DOCUMENT_COLUMNS)

    def bodies(self, usable: bool) -> DataFrame:
        """Return the raw documents filtered by ``usable``. Usable bodies require a scan with ``keep_bodies``."""
        documents_df = self._at_depth(0).filter(col("usable") == usable)
        return documents_df.select("doc_id", "data_year", "fetched_at", "body")

    def tables(self) -> dict[str, DataFrame]:
        """Return the five level tables. Each row has the ID of the document in which its element starts."""
        return {
            level.table: self._level(depth, level)
            for depth, level in enumerate(self._layout, start=1)
        }

    def levels(self) -> Levels:
        return build_levels(self.tables(), self._layout)

    def mission_contents(self) -> DataFrame:
        """Count the rows in each descendant table per mission element, keyed by ``doc_id`` and ``doc_position``."""
        lineage_cols = _lineage_columns(MISSIONS)
        child_tables = {
            level.table: self._level(depth, level, lineage_cols)
            for depth, level in enumerate(self._layout[1:], start=2)
        }
        counts_df = count_by_key(
            lineage_cols, **child_tables, missions=self._level(1, self._layout[0])
        )
        parts_df = self._at_depth(-1).select("_part", *lineage_cols)
        first_parts_df = parts_df.groupBy("_part").agg(
            F.min(struct(*lineage_cols)).alias("first")
        )
        counts_df = counts_df.join(
            parts_df.join(first_parts_df, "_part"), lineage_cols, "left"
        )
        counts_by_mission = counts_df.groupBy(
            coalesce("first", struct(*lineage_cols)).alias("first")
        )
        return counts_by_mission.agg(
            *[F.sum(name).alias(name) for name in child_tables]
        ).select("first.*", *child_tables)

    def _level(
        self, depth: int, level: Level, lineage_cols: Sequence[str] = ()
    ) -> DataFrame:
        columns = [*(lineage_cols or _lineage_columns(level)), *level.columns]
        complete_df = self._at_depth(depth).select(*columns)
        return (
            complete_df.union(
                _merge_element_parts(self._at_depth(-depth), level).select(*columns)
            )
            if self._has_parts
            else complete_df
        )

    @cached_property
    def _has_parts(self) -> bool:
        return not self._records.filter("_depth < 0").isEmpty()

    def _at_depth(self, depth: int) -> DataFrame:
        return self._records.filter(col("_depth") == depth)


def scan_documents(
    raw_df: DataFrame, layout: Sequence[Level] = LEVELS, keep_bodies: bool = False
) -> DocumentScan:
    """Parse every document once and write all its elements to scratch space in the same pass."""
    df = parse_documents(raw_df, layout).selectExpr(
        "*", "0 AS _depth", "NULL AS _part", "NULL AS _texts"
    )
    if not keep_bodies:
        df = df.withColumn("body", when(~col("usable"), col("body")))
    parent_fields: Sequence[str] = [
        "data_year",
        "fetched_at",
        "usable",
        "xml_bytes",
        "body",
    ]
    for level, child_level in zip(layout, [*layout[1:], None]):
        df = _explode_children(df, parent_fields, level, child_level)
        parent_fields = list(level.fields)
    df = df.drop("_children").withColumn("_depth", expr("nvl2(_part, -_depth, _depth)"))
    records_df = materialize(df, "scan", partition_by="_depth")
    return DocumentScan(
        (
            _exclude_malformed_files(records_df)
            if UNCHECKED_FILE in raw_df.columns
            else records_df
        ),
        layout,
    )


def log_malformed_files(years: Collection[int]) -> None:
    if years:
        file_names = ", ".join(f"{year}.xml" for year in sorted(years))
        log.warning(
            "These files are not well-formed and were left out: %s.", file_names
        )


def _exclude_malformed_files(records_df: DataFrame) -> DataFrame:
    """Drop the records of files that contain a malformed document.

    Only each such file's first document-level row is kept, marked unusable and with a null body.
    """
    malformed_years = [
        year
        for (year,) in records_df.filter("_depth = 0 AND NOT usable")
        .select("data_year")
        .distinct()
        .collect()
    ]
    log_malformed_files(malformed_years)
    is_valid_file = ~expr(f"doc_id div {IDS_PER_FILE}").isin(malformed_years)
    filtered_df = records_df.filter(
        is_valid_file | expr(f"_depth = 0 AND doc_id % {IDS_PER_FILE} = 0")
    )
    return filtered_df.withColumns(
        {
            "usable": col("usable") & is_valid_file,
            "body": when(is_valid_file, col("body")),
        }
    )


def _merge_element_parts(parts_df: DataFrame, level: Level) -> DataFrame:
    """Merge the parts of each split element into one row.

    As with unsplit elements, inferred fields take their first value and all other fields take their last.
    """

    def merge_field(index: int, name: str) -> Column:
        agg_func = "min_by" if name in level.found_as else "max_by"
        return expr(
            f"{agg_func}(_texts[{index}], doc_id) FILTER (WHERE _texts[{index}] IS NOT NULL)"
        ).alias(name)

    first_part = min_by(struct("doc_id", "doc_position", *level.key), "doc_id").alias(
        "first"
    )
    merged_fields = struct(
        *[merge_field(index, name) for index, name in enumerate(level.fields)]
    ).alias("_element")
    return (
        parts_df.groupBy("_part")
        .agg(first_part, merged_fields)
        .select("first.*", "_element")
        .withColumns(_field_columns(level))
    )


def _explode_children(
    df: DataFrame, parent_fields: Sequence[str], level: Level, child_level: Level | None
) -> DataFrame:
    """Explode child elements into new rows, keeping the parent rows. Children inherit only the key columns."""
    is_parent = col("_place") == 0
    part_id = col(f"_element.{PART_MARK}")
    raw_values = when(
        part_id.isNotNull(), array(*[f"_element.{name}" for name in level.fields])
    )
    columns = {
        **{name: when(is_parent, col(name)) for name in parent_fields},
        **_key_columns(level),
        **_field_columns(level),
        "_depth": col("_depth") + (~is_parent).cast("int"),
        "_part": when(is_parent, col("_part")).otherwise(part_id),
        "_texts": when(is_parent, col("_texts")).otherwise(raw_values),
    }
    if level.key == MISSION_KEY:
        columns["doc_position"] = col("_place") - 1
    if child_level:
        columns["_children"] = col(f"_element.{child_level.element}")
    self_and_children = expr("concat(array(NULL), coalesce(_children, array()))")
    return (
        df.select("*", posexplode(self_and_children).alias("_place", "_element"))
        .withColumns(columns)
        .drop("_place", "_element")
    )

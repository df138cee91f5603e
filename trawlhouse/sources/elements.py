"""Parse survey XML fields with arbitrary names.

Spark's XML reader needs all field names up front, is case-insensitive, and only accepts valid column names. When that
is too restrictive, each task parses its documents in Python instead. Values are returned as strings for Spark to cast.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trawlhouse.schemas import LEVELS, ROOT_ELEMENT, Level
from trawlhouse.session import runs_on_executors
from trawlhouse.sources.xml import PART_MARK, PROLOG

_ELEMENTS = tuple(level.element for level in LEVELS)
_NON_FIELD_ELEMENTS = frozenset([*_ELEMENTS, PART_MARK])
_DOCUMENTS_PER_BATCH = 32


class _ExtractionPlan(NamedTuple):
    """The keys and fields to extract for one level. ``below`` is the plan for its child level."""

    element: str
    keys: Sequence[str]
    declared: set[str]
    inferred: dict[str, str]
    below: _ExtractionPlan | None

    @classmethod
    def of(cls, levels: Sequence[Level]) -> _ExtractionPlan:
        level, *child_levels = levels
        declared_fields = {*level.fields, PART_MARK} - level.found_as.keys()
        return cls(
            level.element,
            level.attributes,
            declared_fields,
            dict(level.found_as),
            cls.of(child_levels) if child_levels else None,
        )


@runs_on_executors
def read_nested(
    documents_df: DataFrame, levels: Sequence[Level], content_ddl: str
) -> DataFrame:
    """Add ``well_formed`` and ``content`` columns like ``parse_bodies``, including each level's inferred fields.

    An inferred field is read from an attribute, or from a child's text up to its first nested element. If the field
    is repeated, the first value is used.
    """
    plan = _ExtractionPlan.of(levels)
    parsed_schema = StructType.fromDDL(
        f"well_formed boolean, content struct<{content_ddl}>"
    )
    content_type = to_arrow_schema(parsed_schema).field("content").type

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            well_formed, contents = [], []
            for root in map(_parse_root, batch["body"].to_pylist()):
                well_formed.append(root is not None)
                contents.append(
                    {
                        _ELEMENTS[0]: [
                            _extract_record(mission, plan)
                            for mission in _find_missions(root)
                        ]
                    }
                )
            batch = batch.append_column("well_formed", pa.array(well_formed))
            yield batch.append_column("content", pa.array(contents, content_type))

    return documents_df.mapInArrow(
        parse_batches, StructType([*documents_df.schema, *parsed_schema])
    )


def extract_unmapped_fields(documents_df: DataFrame) -> DataFrame:
    """Return ``data_year``, ``level``, ``field`` and ``value`` for XML fields with no column in the level tables.

    Values match those from ``read_nested``. They are deduplicated per batch, so some duplicates may remain.
    A malformed body produces a row in which only ``data_year`` is set.
    """
    known_fields = {
        level.element: frozenset(level.columns) | _NON_FIELD_ELEMENTS
        for level in LEVELS
    }
    known_fields[_ELEMENTS[0]] |= {"mission_seq"}

    def collect_unmapped(element: Element, depth: int, unmapped: set[tuple]) -> None:
        level = _ELEMENTS[depth]
        raw_values = _get_attributes(element)
        for child in element:
            name = _local_name(child.tag)
            if name in _ELEMENTS[depth + 1 : depth + 2]:
                collect_unmapped(child, depth + 1, unmapped)
            else:
                raw_values.setdefault(name, child.text or "")
        unmapped.update(
            (level, name, raw_values[name])
            for name in raw_values.keys() - known_fields[level]
        )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            unmapped_by_year: dict[int, set[tuple]] = defaultdict(set)
            for year, root in zip(
                batch["data_year"].to_pylist(),
                map(_parse_root, batch["body"].to_pylist()),
            ):
                if root is None:
                    unmapped_by_year[year].add((None, None, None))
                for mission in _find_missions(root):
                    collect_unmapped(mission, 0, unmapped_by_year[year])
            if rows := [
                (year, *value)
                for year, values in unmapped_by_year.items()
                for value in values
            ]:
                yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    schema = StructType.fromDDL(
        "data_year long, level string, field string, value string"
    )
    arrow_schema = to_arrow_schema(schema)
    return documents_df.select("data_year", "body").mapInArrow(parse_batches, schema)


def _extract_record(element: Element, plan: _ExtractionPlan) -> dict:
    """Extract an element's string values by column name, along with its nested child records."""
    raw_values = _get_attributes(element)
    child_tag = plan.below and plan.below.element
    record = {f"_{key}": raw_values.get(key) for key in plan.keys}
    for child in element:
        name = _local_name(child.tag)
        if name in plan.declared:
            record[name] = (
                _serialize_inner_xml(child) if len(child) else child.text or ""
            )
        elif name == child_tag:
            record.setdefault(child_tag, []).append(_extract_record(child, plan.below))
        else:
            raw_values.setdefault(name, child.text or "")
    return record | {
        column: raw_values.get(name) for column, name in plan.inferred.items()
    }


def _parse_root(body: str | None) -> Element | None:
    """Parse ``body`` and return its root element, or None if it is malformed.

    As in ``parse_bodies``, a DOCTYPE is skipped and undeclared namespace prefixes are allowed.
    """
    builder = TreeBuilder()
    parser = expat.ParserCreate()
    parser.buffer_text = True
    parser.StartElementHandler, parser.EndElementHandler = builder.start, builder.end
    parser.CharacterDataHandler = builder.data
    parser.StartDoctypeDeclHandler = parser.XmlDeclHandler = _reject_repeated_prolog
    try:
        prolog = re.match(PROLOG, body or "", re.ASCII)
        parser.Parse(prolog[1] + prolog.string[prolog.end() :], True)
    except expat.ExpatError:
        return None
    return builder.close()


def _reject_repeated_prolog(*_) -> None:
    raise expat.ExpatError("The prolog is repeated.")


def _find_missions(root: Element | None) -> list[Element]:
    if root is None or _local_name(root.tag) != ROOT_ELEMENT:
        return []
    return [child for child in root if _local_name(child.tag) == _ELEMENTS[0]]


def _get_attributes(element: Element) -> dict[str, str]:
    reversed_attributes = reversed(element.items())
    return {
        _local_name(name): value
        for name, value in reversed_attributes
        if name.partition(":")[0] != "xmlns"
    }


def _serialize_inner_xml(element: Element) -> str:
    """Serialize an element's inner XML as Spark's reader does for a string field with nested elements."""
    parts = [element.text or ""]
    for child in element:
        attributes = "".join(f' {name}="{value}"' for name, value in child.items())
        parts += [
            f"<{child.tag}{attributes}>",
            _serialize_inner_xml(child),
            f"</{child.tag}>",
            child.tail or "",
        ]
    return "".join(parts)


def _local_name(name: str) -> str:
    return name.rpartition(":")[2]


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(start, _DOCUMENTS_PER_BATCH)
            for start in range(0, len(batch), _DOCUMENTS_PER_BATCH)
        )

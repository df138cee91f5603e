"""Split large XML files into well-formed documents using parallel bracket matching.

A task that starts reading mid-file does not know which elements are open or whether it is inside a comment. It
therefore divides its input split into chunks and, for every possible initial parser state, records how many earlier
elements were closed and which new ones were opened up to each chunk boundary. A prefix sum of these state changes
over a file's splits gives the actual open elements at every boundary. Each chunk then becomes a document by
prepending start tags for those elements and appending end tags for any left open. Only the chunks at split
boundaries are shuffled.

A file is well-formed if and only if all its documents are, so each can be validated and parsed independently.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Iterator, Mapping
from functools import partial
from itertools import accumulate, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    expr,
    sort_array,
    struct,
    try_validate_utf8,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trawlhouse.operators.partitioning import spread
from trawlhouse.session import runs_on_executors
from trawlhouse.sources.xml import PART_MARK
from trawlhouse.store.scratch import materialize

DOCUMENT_BYTES = 256 * 1024

# Split, chunk and document IDs are file number * IDS_PER_FILE, plus an offset smaller than the file size.
IDS_PER_FILE = 2**48

# Delimiters for regular markup and for sections where tags are plain text: comments, CDATA, processing instructions
# and the two kinds of DOCTYPE literal. A ``section`` is an index into this list.
_SECTIONS = [
    (b"", b""),
    (b"<!--", b"-->"),
    (b"<![CDATA[", b"]]>"),
    (b"<?", b"?>"),
    (b'<!"', b'"'),
    (b"<!'", b"'"),
]
_MARKUP, _COMMENT, _TOO_DEEP = 0, 1, -1

# Matches a complete section or declaration. An unterminated section matches the capture group with its index.
_SECTION = re.compile(
    rb"""<(?: !--.*?--> | !\[CDATA\[.*?\]\]> | \?.*?\?> | (!--).* | (!\[CDATA\[).* | (\?).*
            | !(?:[^<>"']|"[^"]*"|'[^']*')*+ (?:(").*|(').*)? )""",
    re.DOTALL | re.VERBOSE,
)
_TAG_CONTENT = r"""(?:[^>"']|"[^"]*"|'[^']*')*"""
_START_TAG = re.compile(rb"<[^/!?]")

_MAX_DEPTH = 500
_BYTE_ORDER_MARK_BYTES = 3
_ROW_GROUP_BYTES = 4 * 1024 * 1024

_ELEMENTS = "array<struct<reopening: string, closing: string, divisible: boolean>>"
_CHANGES = f"array<struct<section: int, closed: int, opened: {_ELEMENTS}>>"
_CHUNK = f"split long, chunk long, text binary, before {_CHANGES}, after {_CHANGES}, split_bytes long"
_SPLIT_STATE = f"split long, section int, open {_ELEMENTS}"


class ParseStateChange(NamedTuple):
    """Effect of an XML fragment: its final ``section``, earlier elements ``closed`` (a count) and new ones ``opened``."""

    section: int
    closed: int = 0
    opened: Collection = ()

    def then(self, other: ParseStateChange) -> ParseStateChange:
        """Compose this change with the next. Composition is associative, so splits can be scanned independently."""
        remaining = len(self.opened) - other.closed
        closed = self.closed + max(-remaining, 0)
        opened = [*self.opened[: max(remaining, 0)], *other.opened]
        return (
            ParseStateChange(_TOO_DEEP)
            if max(closed, len(opened)) > _MAX_DEPTH
            else ParseStateChange(other.section, closed, opened)
        )


def split_into_documents(
    tags_df: DataFrame,
    file_sizes: Mapping[int, int],
    containers: Collection[str],
    document_bytes: int = DOCUMENT_BYTES,
) -> DataFrame:
    """Split XML files into documents (``doc_id``, ``body``) of roughly ``document_bytes`` each.

    ``tags_df`` holds the file contents delimited by '<' in ``value``, in read order within each ``split``.
    ``file_sizes`` maps file numbers to sizes in bytes. Document IDs increase from each file's base ID.

    Files are split before start tags, preferring those whose local name is in ``containers``. All parts of a split
    container get a ``PART_MARK`` child with the same ID. Files with unbalanced tags or more than 500 levels of
    nesting produce no documents, and invalid UTF-8 produces a null body.
    """
    options = {
        "containers": frozenset(containers),
        "size": document_bytes,
        "schema": _ddl_to_arrow_schema(_CHUNK),
    }
    chunks_df = tags_df.select("split", col("value").cast("binary")).mapInArrow(
        partial(_scan_chunks, **options), _CHUNK
    )
    chunks_df = materialize(chunks_df, "chunks", row_group_bytes=_ROW_GROUP_BYTES)
    state_schema = _ddl_to_arrow_schema(_SPLIT_STATE)
    splits_df = chunks_df.where("split_bytes IS NOT NULL").select(
        "split", "after", "split_bytes"
    )
    splits_by_file = splits_df.groupBy(expr(f"split div {IDS_PER_FILE}"))
    states_df = materialize(
        splits_by_file.applyInArrow(
            lambda table: _compute_split_states(table, file_sizes, state_schema),
            _SPLIT_STATE,
        ),
        "entries",
    )

    def add_boundary_tags(df: DataFrame) -> DataFrame:
        opening_expr = (
            "concat(array_join(cut.open.reopening, ''), if(cut.in_comment, '<!--', ''))"
        )
        closing_expr = "concat(if(cut.in_comment, ' -->', ''), array_join(reverse(cut.open.closing), ''))"
        return df.join(states_df, "split").selectExpr(
            "chunk",
            "text",
            f"{_open_elements_expr('before', opening_expr)} AS opening",
            f"if(split_bytes IS NULL, {_open_elements_expr('after', closing_expr)}, NULL) AS closing",
        )

    is_complete = "opening IS NOT NULL AND closing IS NOT NULL"
    body_expr = "concat_ws('', opening, string(text), closing) AS body"
    complete_df = (
        add_boundary_tags(spread(chunks_df, "chunk"))
        .where(is_complete)
        .selectExpr("chunk AS doc_id", body_expr)
    )
    fragments_df = (
        add_boundary_tags(chunks_df)
        .where(f"NOT ({is_complete})")
        .selectExpr("chunk", "opening IS NOT NULL AS begins", body_expr)
    )
    documents_df = complete_df.union(
        spread(
            materialize(
                _merge_unsplittable_chunks(fragments_df),
                "seams",
                row_group_bytes=_ROW_GROUP_BYTES,
            ),
            "doc_id",
        )
    )
    return documents_df.withColumn("body", try_validate_utf8("body"))


def _open_elements_expr(changes_col: str, result_expr: str) -> str:
    """Build SQL that evaluates ``result_expr`` on the elements open at a chunk boundary (``cut.open``).

    The result is null where splitting could mask malformed XML or alter a value.
    """
    change = f"{changes_col}[section]"
    open_elements = f"concat(slice(open, 1, greatest(size(open) - {change}.closed, 0)), {change}.opened)"
    boundary = (
        f"struct({open_elements} AS open, {change}.section = {_COMMENT} AS in_comment)"
    )
    is_comment_between_fields = "cut.in_comment AND get(reverse(cut.open), 0).divisible"
    can_split = f"size(cut.open) > 0 AND ({change}.section = {_MARKUP} OR {is_comment_between_fields})"
    return (
        f"transform(array({boundary}), cut -> if({can_split}, {result_expr}, NULL))[0]"
    )


def _merge_unsplittable_chunks(fragments_df: DataFrame) -> DataFrame:
    """Append each chunk that cannot start a document to the nearest preceding one that can.

    The window sorts only chunk IDs, not bodies.
    """
    file_base_id = expr(f"chunk - chunk % {IDS_PER_FILE}")
    last_start_id = F.max(when(col("begins"), col("chunk"))).over(
        Window.partitionBy(file_base_id).orderBy("chunk")
    )
    doc_ids_df = fragments_df.select(
        "chunk", coalesce(last_start_id, file_base_id).alias("doc_id")
    )
    sorted_bodies = sort_array(collect_list(struct("chunk", "body")))["body"]
    return (
        fragments_df.join(doc_ids_df, "chunk")
        .groupBy("doc_id")
        .agg(array_join(sorted_bodies, "").alias("body"))
    )


def _compute_split_states(
    file_splits: pa.Table, file_sizes: Mapping[int, int], schema: pa.Schema
) -> pa.Table:
    """Compute each split's initial ``section`` and ``open`` elements as a prefix sum of the file's state changes."""

    def advance_state(state: ParseStateChange, split: dict) -> ParseStateChange:
        return (
            state
            if state.section == _TOO_DEEP
            else state.then(ParseStateChange(**split["after"][state.section]))
        )

    file_splits = file_splits.sort_by("split")
    splits = (
        split for batch in file_splits.to_batches(1024) for split in batch.to_pylist()
    )
    *start_states, final_state = accumulate(
        splits, advance_state, initial=ParseStateChange(_MARKUP)
    )
    # Spark's reader drops a byte order mark, which is harmless, and a trailing '<', which means malformed XML.
    unread_bytes = (
        file_sizes[file_splits["split"][0].as_py() // IDS_PER_FILE]
        - pc.sum(file_splits["split_bytes"]).as_py()
    )
    if any(final_state) or unread_bytes not in (0, _BYTE_ORDER_MARK_BYTES):
        return schema.empty_table()
    sections, _, opened = zip(*start_states)
    return pa.table([file_splits["split"], sections, opened], schema=schema)


@runs_on_executors
def _scan_chunks(
    batches: Iterator[pa.RecordBatch],
    containers: frozenset[str],
    size: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk with its split's cumulative state changes ``before`` and ``after`` it, per initial section."""
    container_pattern = re.compile(
        rf"<(?:[^\s<>:/]+:)?(?:{'|'.join(sorted(containers))})[\s/>]".encode()
    )
    for split_id, texts in groupby(_iter_split_texts(batches), itemgetter(0)):
        changes, bytes_read = [
            ParseStateChange(section) for section in range(len(_SECTIONS))
        ], 0
        for chunk_id, (text, is_last) in enumerate(
            _iter_chunks(map(itemgetter(1), texts), container_pattern, size),
            start=split_id,
        ):
            sections = {change.section for change in changes}
            chunk_changes = {
                section: _compute_state_change(text, section, containers, chunk_id)
                for section in sections
            }
            previous_changes, changes = changes, [
                change.then(chunk_changes[change.section]) for change in changes
            ]
            bytes_read += len(text)
            row = [
                split_id,
                chunk_id,
                text,
                previous_changes if chunk_id > split_id else None,
                changes,
                bytes_read if is_last else None,
            ]
            yield pa.record_batch([[value] for value in row], schema=schema)


def _iter_split_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
    """Yield (split ID, text) fragments, restoring the '<' delimiter before every row except a file's first."""
    previous_id = None
    for batch in batches:
        split_ids = batch["split"].to_numpy()
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(split_ids, prepend=-1)), len(split_ids)]
        ):
            split_id = int(split_ids[start])
            tags = pa.ListArray.from_arrays(
                [start, stop], batch["value"].cast(pa.binary())
            )
            is_file_start = split_id != previous_id and split_id % IDS_PER_FILE == 0
            previous_id = split_id
            yield split_id, (b"" if is_file_start else b"<") + pc.binary_join(
                tags, b"<"
            )[0].as_py()


def _iter_chunks(
    texts: Iterable[bytes], preferred_pattern: re.Pattern, size: int
) -> Iterator[tuple[bytes, bool]]:
    """Yield (chunk, is_last) pairs, splitting as early as possible and then about every ``size`` bytes.

    Falls back to any start tag when ``preferred_pattern`` has no match nearby.
    """
    buffer, search_offset = b"", 0
    for text in texts:
        buffer, start = buffer + text, 0
        while boundary := preferred_pattern.search(
            buffer, search_offset, search_offset + size
        ) or _START_TAG.search(buffer, search_offset + size):
            yield buffer[start : boundary.start()], False
            start = boundary.start()
            search_offset = boundary.start() + size
        buffer = buffer[start:]
        search_offset = search_offset - start
    yield buffer, True


def _compute_state_change(
    text: bytes, section: int, containers: frozenset[str], chunk_id: int
) -> ParseStateChange:
    """Compute a chunk's state change, assuming it starts in ``section``.

    A start tag is unmatched if the nesting depth never drops below that tag's depth afterwards.
    """
    if section == _TOO_DEEP or _SECTIONS[section][1] not in text:
        return ParseStateChange(section)
    parts = _SECTION.split(_SECTIONS[section][0] + text)
    last_groups = parts[-len(_SECTIONS) : -1]
    end_section = next(
        (index for index, group in enumerate(last_groups, start=1) if group), _MARKUP
    )
    tags = pc.split_pattern(pa.scalar(b"".join(parts[:: len(_SECTIONS)])), "<").values[
        1:
    ]
    is_end_tag = pc.starts_with(tags, "/").to_numpy(zero_copy_only=False)
    is_self_closing = pc.match_substring_regex(tags, f"^{_TAG_CONTENT}/>").to_numpy(
        zero_copy_only=False
    )
    depth_deltas = np.where(is_end_tag, -1, ~is_self_closing)
    depths = np.cumsum(depth_deltas)
    unmatched_indices = np.flatnonzero(
        (depth_deltas > 0) & (depths <= np.minimum.accumulate(depths[::-1])[::-1])
    )
    opened = [
        _describe_element(
            tags[index].as_py().decode(errors="replace"), containers, chunk_id
        )
        for index in unmatched_indices
    ]
    return ParseStateChange(end_section, -int(depths.min(initial=0)), opened)


def _describe_element(
    tag: str, containers: frozenset[str], chunk_id: int
) -> tuple[str, str, bool]:
    """Return the markup to reopen and close an element, and whether it is a container.

    A chunk leaves at most one element open per depth, so the chunk ID is enough to identify the element's parts.
    """
    name = re.match(r"[^\s/>]*", tag)[0]
    is_container = name.rpartition(":")[2] in containers
    part_marker = f"<{PART_MARK}>{chunk_id}</{PART_MARK}>" if is_container else ""
    return (
        f"<{re.match(_TAG_CONTENT, tag)[0]}>{part_marker}",
        f"{part_marker}</{name}>",
        is_container,
    )


def _ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))

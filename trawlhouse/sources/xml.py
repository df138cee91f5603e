"""Parse a column of XML documents with an explicit schema and flag which are well-formed."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_xml,
    lit,
    regexp_replace,
    when,
)

# Wildcard column: a schema field with this name captures the child elements that match no other field.
OTHER_ELEMENTS = "_other_elements"

# When a file is split into documents, every fragment of a split element has this child, holding the same number.
PART_MARK = "trawlhouse_part"

_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_broken",
    "wildcardColName": OTHER_ELEMENTS,
    "ignoreNamespace": "true",
    "ignoreSurroundingSpaces": "false",
}
_COMMENT_OR_PI = r"<!--.*?-->|<\?.*?\?>"
_QUOTED = "\"[^\"]*+\"|'[^']*+'"
_DOCTYPE = rf"<!DOCTYPE(?:{_QUOTED}|[^>\[])*+(?:\[(?:{_COMMENT_OR_PI}|{_QUOTED}|[^\]])*+\]\s*+)?>"
PROLOG = rf"(?s)^\uFEFF?(?:<\?xml\s[^>]*\?>)?((?:\s|{_COMMENT_OR_PI})*+)(?:{_DOCTYPE})?"

# Fast pre-check for an uppercase letter in what looks like an element or attribute name. Plain text rarely matches.
_NAME_WITH_CAPITAL = r"[A-Z](?=[a-z0-9_]*+(?:\s*+(?:[=>]|/>)|\s++[^\s=<>]++\s*+=))"


def repeated_element_type(string_fields: Iterable[str], *nested: str) -> str:
    """Return the DDL type of a repeated element with ``string_fields`` and already typed ``nested`` fields."""
    return f"array<struct<{', '.join([*(f'{name}: string' for name in string_fields), *nested])}>>"


def parse_bodies(documents: DataFrame, root_tag: str, content_schema: str) -> DataFrame:
    """Parse the ``body`` column once and add the ``well_formed`` and ``content`` columns.

    ``content_schema`` declares the fields of the ``root_tag`` element, with attribute names prefixed by ``_``.
    ``content`` is null if the document is malformed or has a different root. Text is preserved as is, and names
    are case-sensitive. Any DOCTYPE is skipped, so a document that uses custom entities counts as malformed:
    expanding them would let a downloaded document read local files (XXE) or exhaust executor memory.
    """
    declared_names = {root_tag, *re.findall(r"(\w+):", content_schema)}
    stripped_body = regexp_replace("body", PROLOG, "$1")
    body = _escape_case_mismatches(stripped_body, declared_names)
    if "".join(declared_names).islower():
        body = when(col("body").rlike(_NAME_WITH_CAPITAL), body).otherwise(
            stripped_body
        )
    # Spark stops parsing at the end of the first element. Wrap the body in an envelope element so that a second
    # root or trailing text is detected.
    wrapped_body = concat(lit("<_envelope>"), body, lit("</_envelope>"))
    schema = f"{root_tag} array<struct<{content_schema}>>, {OTHER_ELEMENTS} array<string>, _VALUE array<string>"
    parse_expr = from_xml(wrapped_body, f"{schema}, _broken string", _OPTIONS)
    well_formed = rf"""
        _parsed._broken IS NULL
        AND coalesce(array_size(_parsed.{root_tag}), 0) + coalesce(array_size(_parsed.{OTHER_ELEMENTS}), 0) = 1
        AND NOT coalesce(array_join(_parsed._VALUE, '') RLIKE r'\S', false)
    """
    # Emit the result from a generator so that Spark does not re-parse the XML in every filter that references it.
    parsed_df = documents.withColumn("_parsed", explode(array(parse_expr)))
    root_element = f"CASE WHEN {well_formed} THEN get(_parsed.{root_tag}, 0) END"
    return parsed_df.selectExpr(
        "* EXCEPT (_parsed)",
        f"{well_formed} AS well_formed",
        f"{root_element} AS content",
    )


def _escape_case_mismatches(body: Column, declared_names: Collection[str]) -> Column:
    """Double wrongly cased names so that they match no field. Spark would otherwise read ``<Length>`` as ``length``."""

    def build_mismatch_pattern(names: list[str]) -> str:
        alternatives = "|".join(sorted(names)) or "(?!)"
        uppercase_lookahead = "(?=[a-z0-9_]*+[A-Z])" if alternatives.islower() else ""
        return rf"(?:[\w.-]++:)?+{uppercase_lookahead}(?!(?:{alternatives})[\s=/>])((?i:{alternatives}))(?=[\s=/>])"

    element = build_mismatch_pattern(
        [name for name in declared_names if not name.startswith("_")]
    )
    attribute = build_mismatch_pattern(
        [name[1:] for name in declared_names if name.startswith("_")]
    )
    value = rf"\s*+=\s*+(?:{_QUOTED})"
    # An attribute follows either its tag name or the previous match within the same tag.
    in_tag = rf"(?:<[\w.:-]++|\G(?<=\w)(?:{value})?+)(?:\s++[\w.:-]++{value})*?\s++{attribute}"
    return regexp_replace(
        body,
        rf"(?s)(?=<|\G)(?:</?{element}|{in_tag}|{_COMMENT_OR_PI}|<!\[CDATA\[.*?\]\]>)",
        "$0$1$2",
    )

"""The four lookup tables, built from the source's cruise, gear, taxa and code registers.

A register document is valid if it was returned with status 200 and is well-formed. Text values are preserved
as is: a missing field is null and an empty field is an empty string.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    expr,
    inline,
    regexp_replace,
    struct,
)

from trawlhouse.functions.gear import categorize_gear
from trawlhouse.functions.numbers import try_cast_text
from trawlhouse.schemas import Field, get_field_types
from trawlhouse.sources.xml import parse_bodies, repeated_element_type

log = logging.getLogger(__name__)

# The code lists included by default.
STANDARD_CODE_LISTS = (
    "sex",
    "maturationstage",
    "nation",
    "samplequality",
    "haulvalidity",
    "sampletype",
    "agingstructure",
    "lengthmeasurement",
    "lengthresolution",
    "fat",
    "digestion",
    "liver",
    "identification",
    "abundancecategory",
    "stationtype",
    "samplerecipient",
)
LANGUAGES = ("en", "no")

_SERIES_PATH = "model/cruiseseries"


def _parse_valid_documents(
    documents: DataFrame, condition: Column, fields: Sequence[str], *nested: str
) -> DataFrame:
    """Return the ``path`` and ``rows`` array of each valid document that matches ``condition``."""
    successful_df = documents.filter(condition).filter("status = 200")
    parsed_df = parse_bodies(
        successful_df, "list", f"row: {repeated_element_type(fields, *nested)}"
    )
    return parsed_df.filter("well_formed").selectExpr("path", "content.row AS rows")


def _extract_rows(
    documents: DataFrame, path_pattern: str, fields: Sequence[str], *nested: str
) -> DataFrame:
    """Return one row per ``row`` element of the valid documents whose path matches ``path_pattern`` (SQL LIKE)."""
    valid_df = _parse_valid_documents(
        documents, expr(f"path LIKE '{path_pattern}'"), fields, *nested
    )
    return valid_df.selectExpr("path", "inline(rows)")


def _cast_extra_columns(column_types: Mapping[str, str]) -> list[Column]:
    return [
        try_cast_text(name, data_type).alias(name)
        for name, data_type in column_types.items()
    ]


def cruise_series_index(
    documents: DataFrame, fields: Sequence[Field] = ()
) -> DataFrame:
    """Map cruises to their series by joining the series, year and cruise documents on path."""
    extra_types = get_field_types("cruise", fields)
    series = _extract_rows(documents, _SERIES_PATH, ["code", "name"]).selectExpr(
        "concat(path, '/', code, '/samples') AS path", "code", "name"
    )
    years = (
        _extract_rows(documents, f"{_SERIES_PATH}/%/samples", ["sampleTime"])
        .join(series, "path")
        .withColumn("path", expr("concat(path, '/', sampleTime, '/cruises')"))
    )
    cruises = _extract_rows(
        documents, f"{_SERIES_PATH}/%/cruises", ["cruisenr", "shipName", *extra_types]
    )
    cruises = cruises.select(
        "path",
        "cruisenr",
        "shipName",
        struct(*_cast_extra_columns(extra_types)).alias("further"),
    )
    return cruises.join(years, "path").selectExpr(
        "try_cast(code AS bigint) AS cruiseseriescode",
        "name",
        "try_cast(sampleTime AS int) AS startyear",
        "cruisenr AS cruise",
        "shipName AS platformname",
        "further.*",
    )


def gear_index(documents: DataFrame, fields: Sequence[Field] = ()) -> DataFrame:
    """Build the gear lookup table, deriving each gear's category from its code."""
    extra_types = get_field_types("gear", fields)
    return _extract_rows(
        documents, "dataset/equipment", ["code", "name", "description", *extra_types]
    ).select(
        "code",
        col("name").alias("gearname"),
        categorize_gear("code").alias("gearcategory"),
        "description",
        *_cast_extra_columns(extra_types),
    )


def taxa_index(documents: DataFrame) -> DataFrame:
    """Return one row per taxon name. Empty fields become null here, and synonyms without a name are dropped."""
    fields = ["language", "name", "preferred"]
    synonyms_ddl = (
        f"TaxaSynonyms: array<struct<synonym: {repeated_element_type(fields)}>>"
    )
    return (
        _extract_rows(documents, "dataset/taxa", ["tsn"], synonyms_ddl)
        .select("tsn", inline("TaxaSynonyms"))
        .select("tsn", inline("synonym"))
        .select(
            [try_cast_text(name, "string").alias(name) for name in ["tsn", *fields]]
        )
        .filter(col("name").isNotNull())
    )


def code_index(
    documents: DataFrame,
    code_lists: Sequence[str] = STANDARD_CODE_LISTS,
    language: str = "en",
    *,
    fill_labels: bool = False,
) -> DataFrame:
    """Combine code lists into one lookup table. Editor names and edit timestamps are never read.

    A missing or invalid list is skipped with a warning. Labels fall back to the ``name`` field only if no
    row of any list has a ``shortname``; with ``fill_labels``, the fallback applies to every row without one.
    """
    if language not in LANGUAGES:
        raise ValueError(f"language must be one of {LANGUAGES}, not {language!r}.")
    paths = [f"dataset/{name}" for name in code_lists]
    is_requested = col("path").isin(paths) & (col("lang") == language)
    valid_df = _parse_valid_documents(
        documents, is_requested, ["code", "shortname", "name", "description"]
    )
    has_shortname = exists("rows", lambda row: row["shortname"].isNotNull())
    has_shortname_by_path = dict(valid_df.select("path", has_shortname).collect())
    for name, path in zip(code_lists, paths):
        if path not in has_shortname_by_path:
            log.warning(
                "Skipping the code list %s (%s): it is missing or unreadable.",
                name,
                language,
            )
    use_names = fill_labels or not any(has_shortname_by_path.values())
    return valid_df.select("path", inline("rows")).select(
        regexp_replace("path", "^dataset/", "").alias("reftable"),
        "code",
        coalesce("shortname", "name").alias("shortname") if use_names else "shortname",
        "description",
    )


def build_lookup_table(
    table_name: str, documents: DataFrame, fields: Sequence[Field] = ()
) -> DataFrame:
    """Build one of the four lookup tables by name, including any extra gear or cruise ``fields``."""
    if table_name in ("csindex", "gearindex"):
        return (cruise_series_index if table_name == "csindex" else gear_index)(
            documents, fields
        )
    return {"taxaindex": taxa_index, "codeindex": code_index}[table_name](documents)

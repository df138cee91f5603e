"""Read survey XML stored as one file per year, such as ``2020.xml``.

Spark's XML source would assign each file to a single task. This reader uses input splits and chunks each file into
documents of bounded size, within a mission or station if necessary, so even one huge mission is processed in parallel.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, broadcast, col, expr, lit

from trawlhouse.functions.times import utc_now
from trawlhouse.operators.literals import literal_rows
from trawlhouse.schemas import FIRST_YEAR, LEVELS, ROOT_ELEMENT
from trawlhouse.sources.brackets import (
    DOCUMENT_BYTES,
    IDS_PER_FILE,
    split_into_documents,
)
from trawlhouse.sources.documents import (
    UNCHECKED_FILE,
    check_documents,
    log_malformed_files,
)
from trawlhouse.store.files import Location

_CONTAINERS = (ROOT_ELEMENT, *(level.element for level in LEVELS))


@dataclass(frozen=True)
class AnnualFiles:
    """Validation result for a folder: file ``sizes`` by year, the ``usable`` years and the resulting ``documents``.

    Each unusable file is represented by a single document with a null body.
    """

    sizes: Mapping[int, int]
    usable: frozenset[int]
    documents: DataFrame

    @property
    def unusable_names(self) -> list[str]:
        return [f"{year}.xml" for year in sorted(self.sizes.keys() - self.usable)]


def read_annual_files(
    spark: SparkSession, folder: str, years: Iterable[int] | None = None
) -> DataFrame:
    """Read a folder of annual UTF-8 files as survey documents, for use in a ``Landing``."""
    return validate_annual_files(spark, folder, years).documents


def split_annual_files(
    spark: SparkSession,
    folder: str,
    years: Iterable[int] | None = None,
    document_bytes: int = DOCUMENT_BYTES,
) -> DataFrame:
    """Read annual files without a validation pass. Use only with ``scan_documents`` and ``infer_fields``.

    Both parse every document anyway, and reject the entire file if any of its documents is malformed.
    """
    _, bodies, file_metadata = _split_files(spark, folder, years, document_bytes)
    split_years = [
        year
        for (year,) in _add_file_metadata(bodies, file_metadata)
        .select("data_year")
        .distinct()
        .collect()
    ]
    placeholders = _build_placeholder_documents(
        file_metadata.filter(~col("data_year").isin(split_years))
    )
    return _add_file_metadata(bodies.union(placeholders), file_metadata).withColumn(
        UNCHECKED_FILE, lit(True)
    )


def validate_annual_files(
    spark: SparkSession,
    folder: str,
    years: Iterable[int] | None = None,
    document_bytes: int = DOCUMENT_BYTES,
) -> AnnualFiles:
    """Check that each file is well-formed, rejecting malformed files entirely.

    Only files for ``years`` (by default 1900 to the current year) are opened. Each is read once into scratch storage.
    The rows parsed from the documents do not depend on ``document_bytes`` or on how Spark splits the files.
    """
    sizes, bodies, file_metadata = _split_files(spark, folder, years, document_bytes)
    validity_by_year = (
        check_documents(_add_file_metadata(bodies, file_metadata))
        .groupBy("data_year")
        .agg(bool_and("usable"))
    )
    usable_years = frozenset(
        year for year, well_formed in validity_by_year.collect() if well_formed
    )
    is_usable = col("data_year").isin(sorted(usable_years))
    placeholders = _build_placeholder_documents(file_metadata.filter(~is_usable))
    log_malformed_files(sizes.keys() - usable_years)
    return AnnualFiles(
        sizes,
        usable_years,
        _add_file_metadata(bodies, file_metadata)
        .filter(is_usable)
        .union(_add_file_metadata(placeholders, file_metadata)),
    )


def _split_files(
    spark: SparkSession, folder: str, years: Iterable[int] | None, document_bytes: int
) -> tuple[dict[int, int], DataFrame, DataFrame]:
    """Split the files and return their sizes by year, the resulting documents and one metadata row per file."""
    available_files = Location(spark, folder).files()
    requested_years = range(FIRST_YEAR, utc_now().year + 1) if years is None else years
    files = {
        year: available_files[f"{year}.xml"]
        for year in requested_years
        if f"{year}.xml" in available_files
    }
    sizes = {year: file.size for year, file in files.items()}
    split_id_expr = f"int(left(_metadata.file_name, 4)) * {IDS_PER_FILE} + _metadata.file_block_start AS split"
    tags = spark.read.text(
        [f"{folder}/{year}.xml" for year in files], lineSep="<"
    ).selectExpr(split_id_expr, "value")
    bodies = split_into_documents(tags, sizes, _CONTAINERS, document_bytes)
    file_metadata = literal_rows(
        spark,
        "data_year int, size long, modified long",
        [(year, *file) for year, file in files.items()],
    )
    return sizes, bodies, file_metadata


def _build_placeholder_documents(file_metadata: DataFrame) -> DataFrame:
    return file_metadata.selectExpr(
        f"data_year * {IDS_PER_FILE} AS doc_id", "string(NULL) AS body"
    )


def _add_file_metadata(bodies: DataFrame, file_metadata: DataFrame) -> DataFrame:
    """Add each annual file's year and modification time to its documents. Only the first carries the file size."""
    return bodies.join(
        broadcast(file_metadata), expr(f"data_year = int(doc_id div {IDS_PER_FILE})")
    ).selectExpr(
        "doc_id",
        "data_year",
        "timestamp_millis(modified) AS fetched_at",
        "body",
        f"if(doc_id % {IDS_PER_FILE} = 0, size, 0) AS xml_bytes",
    )

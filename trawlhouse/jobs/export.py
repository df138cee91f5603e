"""Export each year's raw XML and parsed tables to directories, without lookups, metadata or index."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, octet_length

from trawlhouse.jobs.compilation import all_years
from trawlhouse.jobs.reports import FACT_ROW_COUNT_COLUMNS, count_rows_per_year
from trawlhouse.jobs.years import (
    DOCUMENTS_PER_COMMIT,
    batch_years,
    collect_distinct_years,
)
from trawlhouse.operators.dealing import repartition_documents
from trawlhouse.operators.joins import merge_by_key
from trawlhouse.plans.facts import Facts, Lookups
from trawlhouse.schemas import FACT_TABLES
from trawlhouse.sources.documents import scan_documents
from trawlhouse.sources.landing import Landing
from trawlhouse.store import Snapshot, Store
from trawlhouse.store.scratch import scratch_scope

METHODS = ("compare", "keep")
OUTPUTS = ("xml", "tables")

XML_BYTES_PER_TASK = 64 * 1024 * 1024


@dataclass(frozen=True)
class ExportReport:
    """The years written by an export, and those skipped because their XML already existed."""

    written: frozenset[int]
    kept: frozenset[int]


def export_years(
    destination: Store,
    landing: Landing,
    years: Iterable[int] | None = None,
    *,
    method: str = "compare",
    outputs: Collection[str] = OUTPUTS,
    documents_per_commit: int = DOCUMENTS_PER_COMMIT,
) -> ExportReport:
    """Write the given years' usable documents to the ``xml`` table and their facts to the fact tables.

    The 'compare' method overwrites previously exported years; 'keep' skips them. The XML is always
    written, the facts only if ``outputs`` includes 'tables'. A year's facts always derive from exactly its exported
    XML. Use ``destination.read(name, [year])`` to read one year and ``Snapshot.paths`` to list its directories.
    """
    if method not in METHODS:
        raise ValueError(f"method must be one of {METHODS}, not {method!r}.")
    if unknown := set(outputs) - set(OUTPUTS):
        raise ValueError(f"outputs must be among {OUTPUTS}, not {sorted(unknown)}.")
    requested_years = set(all_years() if years is None else years)
    skipped_years = (
        requested_years & destination.snapshot().years("xml")
        if method == "keep"
        else set()
    )
    with destination.transaction() as txn:
        txn.create("xml", landing["survey_documents"].drop("xml_bytes"), "data_year")
    written_years: set[int] = set()
    for _, documents in batch_years(
        landing["survey_documents"],
        requested_years - skipped_years,
        documents_per_commit,
    ):
        with scratch_scope(), destination.transaction() as txn:
            scan = scan_documents(documents, landing.layout, keep_bodies=True)
            usable_years = collect_distinct_years(
                scan.documents.filter("usable"), "data_year"
            )
            bodies = repartition_documents(
                scan.bodies(usable=True),
                "data_year",
                octet_length("body"),
                XML_BYTES_PER_TASK,
            )
            txn.replace_years("xml", bodies, usable_years, "data_year", gathered=True)
            for name in FACT_TABLES:
                txn.remove_years(name, usable_years)
            if "tables" in outputs:
                facts = Facts(scan.levels(), Lookups.from_landing(landing))
                for name, df in facts.tables().items():
                    txn.replace_years(
                        name,
                        df,
                        usable_years,
                        "startyear",
                        gathered=facts.is_gathered(name),
                    )
        written_years |= usable_years
    return ExportReport(frozenset(written_years), frozenset(skipped_years))


def summarize_export(snapshot: Snapshot, *extra_dfs: DataFrame) -> DataFrame:
    """Return the document count, XML size in UTF-8 bytes and fact table row counts for each exported year."""
    xml_stats = (
        snapshot.read("xml")
        .groupBy(col("data_year").alias("startyear"))
        .agg(
            expr("count(*) AS documents"), expr("sum(octet_length(body)) AS xml_bytes")
        )
    )
    fact_counts = count_rows_per_year(
        snapshot, dict(zip(FACT_ROW_COUNT_COLUMNS, FACT_TABLES))
    )
    return merge_by_key([*extra_dfs, xml_stats, fact_counts], ["startyear"]).fillna(
        0, FACT_ROW_COUNT_COLUMNS
    )

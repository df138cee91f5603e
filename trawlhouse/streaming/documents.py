"""Streaming ingestion of survey documents into the level tables and fact tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from trawlhouse.jobs.compilation import all_years
from trawlhouse.jobs.years import compile_years, collect_distinct_years
from trawlhouse.plans.facts import Lookups
from trawlhouse.schemas import LEVELS
from trawlhouse.sources.documents import DocumentScan, build_levels, scan_documents
from trawlhouse.store import Store, Transaction
from trawlhouse.streaming.sink import commit_batches, append_batch


def ingest_documents(
    documents: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Append each document's rows to the five level tables exactly once, even with duplicate or late arrivals.

    Processed documents are tracked in the ``documents`` table, and unusable ones go to ``quarantine``.
    """
    return commit_batches(documents, store, "ingest_documents", _ingest_batch, interval)


def refresh_years(
    documents: DataFrame,
    lookups: Lookups,
    store: Store,
    years: Iterable[int] | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Ingest documents and, in the same commit, rebuild the facts for each year with a new usable document.

    The whole year is rebuilt because a late document renumbers its missions. The rebuild reads the stored
    level tables, so no document is parsed twice. Facts are built only for ``years`` (default: 1900 to now).
    """
    selected_years = None if years is None else set(years)

    def refresh_facts(txn: Transaction, batch_df: DataFrame) -> None:
        ingested_years = collect_distinct_years(
            _ingest_batch(txn, batch_df).documents.filter("usable"), "data_year"
        )
        affected_years = ingested_years.intersection(
            all_years() if selected_years is None else selected_years
        )
        if affected_years or "mission" not in txn.base:
            staged = txn.stage()
            levels = build_levels(
                {
                    level.table: staged.read(level.table, affected_years)
                    for level in LEVELS
                }
            )
            compile_years(
                staged.read("documents", affected_years), levels, lookups
            ).replace_in(txn)

    return commit_batches(documents, store, "refresh_years", refresh_facts, interval)


def _ingest_batch(txn: Transaction, batch_df: DataFrame) -> DocumentScan:
    if "documents" in txn.base:
        processed_docs = txn.base.read(
            "documents", collect_distinct_years(batch_df, "data_year")
        )
        batch_df = batch_df.join(processed_docs, "doc_id", "anti")
    scan = scan_documents(batch_df)
    for name, df in scan.tables().items():
        append_batch(txn, name, df, "startyear")
    append_batch(txn, "documents", scan.documents, "data_year")
    append_batch(txn, "quarantine", scan.bodies(usable=False), "data_year")
    return scan

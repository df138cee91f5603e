"""Compile, replace and remove year partitions, the unit of change in a database.

One set of Spark jobs compiles many years at once. Long runs are split into batches of years that are
committed sequentially, so an interruption loses only the batch in progress.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from trawlhouse.errors import MissingYearsError
from trawlhouse.operators.partitioning import gather_for_writing
from trawlhouse.plans.facts import Facts, Lookups
from trawlhouse.schemas import LEVELS, YEAR_COLUMNS, Level
from trawlhouse.sources.documents import scan_documents, aggregate_sizes_by_year
from trawlhouse.sources.landing import Levels
from trawlhouse.store import Store, Transaction
from trawlhouse.store.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

# About half a terabyte of XML. A single year is never split, however large it is.
DOCUMENTS_PER_COMMIT = 50_000_000


@dataclass(frozen=True)
class CompiledYears:
    """The four fact tables, ``filesize`` and ``downloads`` for the ``years`` that have a usable document."""

    years: frozenset[int]
    tables: Mapping[str, DataFrame]
    gathered: frozenset[str] = frozenset()

    def only(self, years: Iterable[int]) -> CompiledYears:
        """Return a copy filtered to the given years; raise ``MissingYearsError`` if any were not compiled."""
        requested_years = frozenset(years)
        if requested_years - self.years:
            raise MissingYearsError(requested_years - self.years)
        tables = {
            name: filter_by_years(df, YEAR_COLUMNS[name], requested_years)
            for name, df in self.tables.items()
        }
        return CompiledYears(requested_years, tables, self.gathered)

    def replace_in(self, txn: Transaction) -> None:
        """Overwrite these years' partitions with the compiled rows, even in tables that get no new rows."""
        for name, df in self.tables.items():
            txn.replace_years(
                name, df, self.years, YEAR_COLUMNS[name], gathered=name in self.gathered
            )


def filter_by_years(df: DataFrame, year_col: str, years: Iterable[int]) -> DataFrame:
    years_sql = ", ".join(str(int(year)) for year in sorted(set(years)))
    return df.filter(f"{year_col} IN ({years_sql})" if years_sql else "false")


def collect_distinct_years(df: DataFrame, year_col: str) -> set[int]:
    """Collect a column's distinct years to the driver. The result is small regardless of the row count."""
    return {year for (year,) in df.select(year_col).distinct().collect()}


def compile_years(
    documents: DataFrame, levels: Levels, lookups: Lookups
) -> CompiledYears:
    """Compile the ``levels`` parsed from the validated ``documents``.

    ``downloads`` records each year's earliest fetch time. Source changes after that time may be missing.
    """
    usable_df = documents.filter("usable")
    provenance_tables = {
        "filesize": aggregate_sizes_by_year(documents).select("dbyear", "filesize"),
        "downloads": usable_df.groupBy(col("data_year").alias("dbyear")).agg(
            F.min("fetched_at").alias("fetched_at")
        ),
    }
    facts = Facts(levels, lookups)
    tables = facts.tables()
    prepartitioned = frozenset(filter(facts.is_gathered, tables))
    return CompiledYears(
        frozenset(collect_distinct_years(usable_df, "data_year")),
        tables | provenance_tables,
        prepartitioned,
    )


def batch_years(
    landed_df: DataFrame, years: Iterable[int], documents_per_commit: int
) -> list[tuple[list[int], DataFrame]]:
    """Group the ``years`` that have landed documents into ordered, size-limited ``(years, documents)`` batches."""
    landed_df = filter_by_years(landed_df, "data_year", years)
    batches: list[list[int]] = []
    remaining_capacity = 0
    for year, document_count in sorted(
        landed_df.groupBy("data_year").count().collect()
    ):
        if document_count > remaining_capacity:
            batches.append([])
            remaining_capacity = documents_per_commit
        batches[-1].append(year)
        remaining_capacity -= document_count
    if len(batches) > 1:
        # Materialize once, partitioned by year, so partition pruning avoids a full scan for each batch.
        landed_df = materialize(
            gather_for_writing(landed_df, "data_year"),
            "landed",
            partition_by="data_year",
        )
    return [
        (batch, filter_by_years(landed_df, "data_year", batch)) for batch in batches
    ]


def load_years(
    store: Store,
    landed_df: DataFrame,
    lookups: Lookups,
    years: Iterable[int],
    *,
    layout: Sequence[Level] = LEVELS,
    documents_per_commit: int = DOCUMENTS_PER_COMMIT,
    pre_commit_hook: Callable[[Transaction, frozenset[int]], None] | None = None,
) -> set[int]:
    """Compile years from landed documents, overwrite them in the store and return the loaded years.

    Years without a usable document are left unchanged. Unusable documents go to the ``quarantine`` table.
    ``pre_commit_hook`` can add changes that must be committed atomically with a batch's years.
    """
    loaded_years: set[int] = set()
    for batch, documents in batch_years(landed_df, years, documents_per_commit):
        with scratch_scope(), store.transaction() as txn:
            scan = scan_documents(documents, layout)
            compiled = compile_years(scan.documents, scan.levels(), lookups)
            compiled.replace_in(txn)
            txn.replace_years(
                "quarantine", scan.bodies(usable=False), batch, "data_year"
            )
            if pre_commit_hook:
                pre_commit_hook(txn, compiled.years)
        log.info("Stored the years %s.", sorted(compiled.years))
        loaded_years |= compiled.years
    return loaded_years


def replace_years(store: Store, compiled: CompiledYears) -> None:
    """Atomically replace the compiled years in all their tables. If any write fails, nothing is committed."""
    with store.transaction() as txn:
        compiled.replace_in(txn)


def drop_years(txn: Transaction, years: Iterable[int]) -> None:
    years = set(years)
    for name in YEAR_COLUMNS:
        txn.remove_years(name, years)


def remove_years(store: Store, years: Iterable[int]) -> None:
    """Atomically remove years from the fact, file size and manifest tables. Missing years are ignored."""
    with store.transaction() as txn:
        drop_years(txn, years)

"""Maintain a database's build metadata and facet index.

The index is merged from per-year summaries stored alongside it. Indexing is incremental: it reads facts only
for years rewritten since the last run, so a small update does not require a full database scan.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from trawlhouse.functions.times import BUILD_TIME_FORMAT, utc_now, format_utc
from trawlhouse.jobs.reports import build_year_labels
from trawlhouse.jobs.years import filter_by_years
from trawlhouse.operators.joins import merge_by_key
from trawlhouse.plans import facets
from trawlhouse.schemas import SCHEMA_VERSION
from trawlhouse.store import Snapshot, Store
from trawlhouse.store.scratch import scratch_scope
from trawlhouse.version import __version__

INDEX_TABLES = ("facet_values", "facet_figures")

_INDEXED_FACTS = ("mission", "stnall", "indall")


def build_metadata(
    spark: SparkSession, started_at: datetime | str, ended_at: datetime | str, mode: str
) -> DataFrame:
    """Return a single row with a build's start and end times, update mode, and package and schema versions."""
    start, end = (
        format_utc(t, BUILD_TIME_FORMAT) if isinstance(t, datetime) else t
        for t in (started_at, ended_at)
    )
    return spark.sql(
        """
        SELECT string(:start) AS timestart, string(:end) AS timeend, :package AS package_version,
               :schema AS database_schema_version, :mode AS update_mode
        """,
        {
            "start": start,
            "end": end,
            "package": __version__,
            "schema": SCHEMA_VERSION,
            "mode": mode,
        },
    )


def with_build_times(stats: DataFrame, metadata: DataFrame) -> DataFrame:
    """Add the build's start and end times to its summary statistics."""
    return merge_by_key(
        [
            stats,
            metadata.selectExpr("timestart AS downloadstart", "timeend AS downloadend"),
        ]
    )


def index_database(store: Store, write: bool = True) -> dict[str, DataFrame]:
    """Compute the two facet index tables and, if ``write`` is true, overwrite the stored ones."""
    if not write:
        snapshot = store.snapshot()
        return _merged(snapshot, **_get_year_summaries(snapshot))
    _write_index(store)
    return {name: store.read(name) for name in INDEX_TABLES}


def finish_build(store: Store, started_at: datetime, mode: str) -> None:
    """Write the build metadata and refresh the index in a single commit."""
    _write_index(
        store, metadata=build_metadata(store.spark, started_at, utc_now(), mode)
    )


def _write_index(store: Store, **extra_tables: DataFrame) -> None:
    with scratch_scope(), store.transaction() as txn:
        summaries = _get_year_summaries(txn.base)
        for name, df in (summaries | extra_tables).items():
            txn.overwrite(name, df)
        staged = txn.stage()
        for name, df in _merged(
            staged, **{name: staged.read(name) for name in summaries}
        ).items():
            txn.overwrite(name, df)


def _get_year_summaries(snapshot: Snapshot) -> dict[str, DataFrame]:
    """Return per-year facets and statistics, reusing stored summaries for years whose files are unchanged."""
    sources = _get_source_folders(snapshot)
    unchanged_years: set[int] = set()
    if "year_figures" in snapshot:
        indexed_sources = (
            snapshot.read("year_figures").select("startyear", "source").collect()
        )
        unchanged_years = {
            year for year, source in indexed_sources if sources.get(year) == source
        }
    stale_sources = {
        year: source for year, source in sources.items() if year not in unchanged_years
    }
    mission, stnall, indall = (
        snapshot.read(name, stale_sources) for name in _INDEXED_FACTS
    )
    stats = [
        facets.year_figures(stnall, indall),
        build_year_labels(snapshot.spark, "source", stale_sources),
    ]
    recomputed = {
        "year_facets": facets.year_facets(mission, stnall),
        "year_figures": merge_by_key(stats, ["startyear"]),
    }
    if not unchanged_years:
        return recomputed
    return {
        name: df.unionByName(
            filter_by_years(snapshot.read(name), "startyear", unchanged_years)
        )
        for name, df in recomputed.items()
    }


def _get_source_folders(snapshot: Snapshot) -> dict[int, str]:
    """Map each year to its fact partition directories, whose names change whenever the year is rewritten."""

    def format_partition_paths(year: int) -> str:
        paths = [
            path for name in _INDEXED_FACTS for path in snapshot.paths(name, [year])
        ]
        return " ".join(path[path.rindex("write_id=") :] for path in paths)

    return {
        year: format_partition_paths(year)
        for name in _INDEXED_FACTS
        for year in snapshot.years(name)
    }


def _merged(
    snapshot: Snapshot, year_facets: DataFrame, year_figures: DataFrame
) -> dict[str, DataFrame]:
    values = facets.facet_values(year_facets, snapshot.read("csindex"))
    stats = facets.overall_stats(year_figures, snapshot.read("filesize"))
    return dict(
        zip(INDEX_TABLES, (values, with_build_times(stats, snapshot.read("metadata"))))
    )

"""Predefined trial runs: each runs a job on a landing folder in a temporary store and returns a report."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from trawlhouse.errors import EmptyLookupError, MissingYearsError
from trawlhouse.jobs import compilation
from trawlhouse.jobs.export import summarize_export, export_years
from trawlhouse.jobs.levels import store_levels, upsert_missions
from trawlhouse.jobs.reports import (
    FACT_ROW_COUNT_COLUMNS,
    count_table_rows,
    build_year_labels,
    summarize_years,
)
from trawlhouse.schemas import LOOKUP_TABLES
from trawlhouse.sources.documents import scan_documents
from trawlhouse.sources.landing import Landing
from trawlhouse.sources.queries import CHECKED_AT
from trawlhouse.store import Store

log = logging.getLogger(__name__)


def compile_database(
    spark: SparkSession, folder: str, last_year: int = CHECKED_AT.year
) -> DataFrame:
    """Compile a full database and report row counts, enrichment counts and source size per year."""
    store = Store.temporary(spark)
    compilation.compile_database(
        store, Landing(spark, folder), compilation.all_years(last_year)
    )
    snapshot = store.snapshot()
    series_mission_count = expr(
        "count_if(cruiseseriescode RLIKE '[0-9]') AS series_missions"
    )
    summary = summarize_years(
        snapshot,
        snapshot.read("mission").groupBy("startyear").agg(series_mission_count),
        snapshot.read("stnall")
        .groupBy("startyear")
        .agg(count("icesarea").alias("located_rows")),
    )
    enrichment_cols = ["series_missions", "located_rows"]
    return summary.fillna(0, enrichment_cols).select(
        "startyear", *FACT_ROW_COUNT_COLUMNS, *enrichment_cols, "filesize"
    )


def export_year_files(
    spark: SparkSession, folder: str, last_year: int = CHECKED_AT.year
) -> DataFrame:
    """Export every year's XML and fact tables and summarize the output."""
    destination = Store.temporary(spark)
    export_years(destination, Landing(spark, folder), compilation.all_years(last_year))
    return summarize_export(destination.snapshot())


def upsert_redelivered_missions(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert missions from the survey XML into the level tables and report the changes."""
    landing = Landing(spark, folder)
    store = Store.temporary(spark)
    store_levels(store, landing.levels())
    return upsert_missions(store, scan_documents(landing["survey_documents"]).levels())

"""Predefined queries that build a database's tables, or plan its update, from a landing folder."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from trawlhouse.functions.times import utc_now
from trawlhouse.jobs.index import build_metadata, with_build_times
from trawlhouse.operators import columns
from trawlhouse.operators.joins import union_by_name
from trawlhouse.operators.polygons import polygon_index
from trawlhouse.plans import audit, compatibility, enrich, facets, facts
from trawlhouse.plans.facts import Facts, Lookups
from trawlhouse.schemas import FACT_TABLES, STATION_KEY
from trawlhouse.sources import documents, registers
from trawlhouse.sources.bucketed_levels import (
    read_bucketed_levels,
    write_bucketed_levels,
)
from trawlhouse.sources.landing import Landing
from trawlhouse.sources.queries import CHECKED_AT
from trawlhouse.store import Store
from trawlhouse.store.scratch import create_scratch_folder


def mission_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the mission fact table, including mission IDs and cruise series."""
    return Store.temporary(spark).save(
        "mission", _load_facts(spark, folder).mission, "startyear"
    )


def station_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's start and stop times as UTC timestamps."""
    stations = enrich.with_timestamps(Landing(spark, folder)["fishstations"])
    return stations.select(*STATION_KEY, "stationstartdate", "stationstopdate")


def station_area_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the fishing area that contains each station."""
    landing = Landing(spark, folder)
    stations = landing["fishstations"].select(
        *STATION_KEY, "longitudestart", "latitudestart"
    )
    return enrich.with_fishing_area(stations, polygon_index(landing["area_polygons"]))


def station_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return all stations, enriched with timestamps, areas and gear."""
    landing = Landing(spark, folder)
    gearindex = registers.gear_index(landing["reference_documents"])
    return enrich.station_table(
        landing["fishstations"], gearindex, polygon_index(landing["area_polygons"])
    )


def mission_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sampling effort: enriched stations joined to their missions, plus missions without stations."""
    return _load_facts(spark, folder).mission_stations


def stnall(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact table of stations and their catch samples."""
    return _store_fact_table(spark, folder, "stnall")


def indall(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact table of measured fish."""
    return _store_fact_table(spark, folder, "indall")


def indall_from_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact table of measured fish, bucketing the levels first so the joins do not shuffle fish rows."""
    landing = Landing(spark, folder)
    bucketed_path = create_scratch_folder(spark, "levels")
    write_bucketed_levels(landing.levels(), bucketed_path)
    return Facts(
        read_bucketed_levels(spark, bucketed_path), Lookups.from_landing(landing)
    ).indall


def ageall(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact table of age readings."""
    return _store_fact_table(spark, folder, "ageall")


def parse_survey_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact table of measured fish directly from the survey XML."""
    landing = Landing(spark, folder)
    return facts.parse_facts(
        landing["survey_documents"], Lookups.from_landing(landing)
    ).indall


def excluded_individuals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the measured fish excluded from the fact table, with the reason for each."""
    landing = Landing(spark, folder)
    return facts.excluded_individuals(landing["catchsamples"], landing["individuals"])


def convert_date_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the date strings of missions and age readings, then count rows per table, column and date."""
    landing = Landing(spark, folder)
    tables = {
        "mission": enrich.deduplicate_missions(landing["missions"]),
        "agedetermination": landing["agedeterminations"],
    }
    dates = union_by_name(
        columns.convert_dates(df)
        .withColumn("table_name", lit(name))
        .unpivot("table_name", columns.date_columns(df), "column_name", "date_value")
        for name, df in tables.items()
    )
    return dates.groupBy(*dates.columns).agg(count("*").alias("row_count"))


def drop_empty_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Report each fact table column's completeness and whether it is retained when empty columns are dropped."""
    _, report = columns.drop_empty_columns(_load_facts(spark, folder).tables())
    return report


def level_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report null keys, duplicate keys, orphan rows and rows without children, by level and year."""
    return audit.integrity_audit(Landing(spark, folder).levels())


def unlisted_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Find codes in the level tables that are missing from the lookup tables."""
    landing = Landing(spark, folder)
    lookup_names = ("codeindex", "gearindex", "taxaindex")
    lookups = {
        name: registers.build_lookup_table(name, landing["reference_documents"])
        for name in lookup_names
    }
    return audit.find_unknown_codes(landing.levels(), **lookups)


def redelivery_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Report the rows that merging the redelivered XML into the level tables would retain, delete and insert."""
    landing = Landing(spark, folder)
    return audit.diff_delivery(
        landing.levels(),
        documents.scan_documents(landing["redelivered_documents"]).levels(),
    )


def index_database(spark: SparkSession, folder: str, write: bool = True) -> DataFrame:
    """Build the facet values for each filter in an explorer application."""
    landing = Landing(spark, folder)
    lookups = Lookups.from_landing(landing)
    missions = enrich.deduplicate_missions(landing["missions"])
    stations = Facts(landing.levels(), lookups).stations
    facet_values = facets.facet_values(
        facets.level_facets(missions, stations, landing["catchsamples"]),
        lookups.csindex,
    )
    return (
        Store.temporary(spark).save("facet_values", facet_values)
        if write
        else facet_values
    )


def index_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary statistics for the facet index: stations, date range, measured fish and source size."""
    started_at = utc_now()
    source_sizes = documents.aggregate_sizes_by_year(
        documents.check_documents(Landing(spark, folder)["survey_documents"])
    )
    stats = facets.overall_stats(
        facets.yearly_stats_from_sizes(_load_facts(spark, folder).sizes), source_sizes
    )
    timestamped_stats = with_build_times(
        stats, build_metadata(spark, started_at, utc_now(), "compile")
    )
    return (
        Store.temporary(spark)
        .save("facet_figures", timestamped_stats)
        .select(*stats.columns)
    )


def bundle_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the fact tables in one row: sizes, years, cruises, stations, geographic range and species."""
    fact_builder = _load_facts(spark, folder)
    return facets.summarise(
        fact_builder.mission, fact_builder.sizes, Landing(spark, folder)["catchsamples"]
    )


def fact_size_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact yearly row counts for the joined fact tables, to preview the fan-out from duplicate keys."""
    row_counts = [
        F.sum(f"{name}_rows").alias(f"{name}_rows") for name in FACT_TABLES[1:]
    ]
    return (
        _load_facts(spark, folder)
        .sizes.groupBy("startyear")
        .agg(*row_counts)
        .filter("stnall_rows + ageall_rows > 0")
    )


def schema_status(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each catalogued database can be updated in place and what it is missing."""
    statuses = compatibility.schema_status(Landing(spark, folder)["store_catalogs"])
    return statuses.select("store_id", "status", "missing")


def _load_facts(spark: SparkSession, folder: str) -> Facts:
    return Facts.from_landing(Landing(spark, folder))


def _store_fact_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    fact_builder = _load_facts(spark, folder)
    return Store.temporary(spark).save(
        name,
        fact_builder.tables([name])[name],
        "startyear",
        gathered=fact_builder.is_gathered(name),
    )

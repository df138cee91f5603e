"""Predefined queries over the landing zone. Each takes a SparkSession and the landing folder.

Queries write only to a temporary store; use the jobs in ``trawlhouse.jobs`` to write persistent tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trawlhouse.jobs.levels import audit_documents, split_documents
from trawlhouse.plans.enrich import mission_id
from trawlhouse.schemas import INDIVIDUALS, MISSIONS
from trawlhouse.sources import documents, registers
from trawlhouse.sources.landing import Landing
from trawlhouse.store import Store
from trawlhouse.store.scratch import materialize

# Default source check timestamp for the predefined queries.
CHECKED_AT = datetime(2026, 9, 1, 12, tzinfo=timezone.utc)


def scan_survey_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Split the survey XML into the five level tables and return an audit of all documents."""
    store = Store.temporary(spark)
    split_documents(store, Landing(spark, folder)["survey_documents"])
    return audit_documents(store.snapshot())


def scan_missions(spark: SparkSession, folder: str) -> DataFrame:
    """Return all missions in the survey XML, with IDs derived from their position in each year's download."""
    missions_df = documents.read_level(
        Landing(spark, folder)["survey_documents"], MISSIONS
    )
    numbered_df = documents.add_mission_seq(materialize(missions_df, "missions"))
    return numbered_df.select(
        mission_id(col("mission_seq")).alias("missionid"), "doc_id", *MISSIONS.columns
    )


def scan_individuals(spark: SparkSession, folder: str) -> DataFrame:
    """Return all individuals in the survey XML, with their ancestor keys and age reading counts."""
    individuals_df = documents.read_level(
        Landing(spark, folder)["survey_documents"], INDIVIDUALS
    )
    return individuals_df.withColumnRenamed("children", "readings")


def source_filesize(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and total size in bytes of usable documents per year."""
    checked_df = documents.check_documents(Landing(spark, folder)["survey_documents"])
    return Store.temporary(spark).save(
        "filesize", documents.aggregate_sizes_by_year(checked_df)
    )


def cruise_series_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mapping of cruises to cruise series."""
    index_df = registers.cruise_series_index(
        Landing(spark, folder)["reference_documents"]
    )
    return Store.temporary(spark).save("csindex", index_df)


def gear_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return the gear codes with their categories."""
    index_df = registers.gear_index(Landing(spark, folder)["reference_documents"])
    return Store.temporary(spark).save("gearindex", index_df)


def taxa_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return all names for each taxon."""
    index_df = registers.taxa_index(Landing(spark, folder)["reference_documents"])
    return Store.temporary(spark).save("taxaindex", index_df)


def code_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return the standard code lists in English as a single table."""
    index_df = registers.code_index(Landing(spark, folder)["reference_documents"])
    store = Store.temporary(spark)
    with store.transaction() as txn:
        txn.overwrite("codeindex", index_df, unless_empty=True)
    return (
        store.read("codeindex")
        if "codeindex" in store.snapshot()
        else index_df.limit(0)
    )


def code_index_selected(
    spark: SparkSession,
    folder: str,
    code_lists: Sequence[str] = ("nation", "fat", "digestion", "eggstage"),
    language: str = "no",
) -> DataFrame:
    """Return the selected code lists in the given language as a single table."""
    return registers.code_index(
        Landing(spark, folder)["reference_documents"], code_lists, language
    )

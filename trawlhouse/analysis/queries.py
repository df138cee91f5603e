"""Built-in analytical queries over the level tables in a landing folder."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from trawlhouse.analysis import (
    catches,
    effort,
    explore,
    lengths,
    positions,
    quality,
    sketches,
    vessels,
)
from trawlhouse.operators.joins import union_by_name
from trawlhouse.plans.facts import Facts, Lookups
from trawlhouse.schemas import CATCH_KEY, FISH_KEY
from trawlhouse.sources import registers
from trawlhouse.sources.landing import Landing
from trawlhouse.store import Store
from trawlhouse.store.scratch import materialize

RECENT_NORTHERN_FISHING = explore.FacetFilter(
    years=(2000, 2025),
    gear_categories=("Bottom trawls", "Pelagic trawls", "Gillnets"),
    in_any_area=True,
    longitudes=(-25, 45),
    latitudes=(55, 80),
    started_from=datetime(2000, 7, 1, tzinfo=timezone.utc),
)

_DATE_AND_LOCATION_COLUMNS = (
    "stationstartdate",
    "longitudestart",
    "latitudestart",
    "icesarea",
)


def stations_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count cruise stations per year, with and without catch."""
    return explore.count_stations_by_year(
        Facts.from_landing(Landing(spark, folder)).stnall
    )


def zero_catch_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return station rows with no recorded species."""
    zero_catch_df = explore.get_rows_without_catch(
        Facts.from_landing(Landing(spark, folder)).stnall
    )
    return zero_catch_df.select(
        *CATCH_KEY,
        "missionid",
        "cruise",
        "platformname",
        *_DATE_AND_LOCATION_COLUMNS,
        "gear",
        "gearcategory",
    )


def mission_head(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first six missions, ordered by year, vessel name and mission number."""
    return explore.get_first_missions(
        Facts.from_landing(Landing(spark, folder)).mission
    )


def decode_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return all measured fish with readable labels for their coded columns."""
    landing = Landing(spark, folder)
    coded_cols = ("nation", "stationtype", "sampletype", "sex", "maturationstage")
    fish = Facts.from_landing(landing).indall.select(
        *FISH_KEY, "commonname", *coded_cols
    )
    return explore.decode(
        fish, registers.code_index(landing["reference_documents"]), coded_cols
    )


def facet_filter_extract(
    spark: SparkSession,
    folder: str,
    facet_filter: explore.FacetFilter = RECENT_NORTHERN_FISHING,
) -> DataFrame:
    """Return the fish in the stored fact table that match a facet filter."""
    store = Store.temporary(spark)
    facts = Facts.from_landing(Landing(spark, folder))
    with store.transaction() as txn:
        indall_df = facts.tables(["indall"])["indall"]
        txn.overwrite(
            "indall", indall_df, "startyear", gathered=facts.is_gathered("indall")
        )
    store.snapshot().register_views()
    mission_cols = ("missionid", "cruise", "cruiseseriescode")
    fish_cols = ("commonname", "length", "individualweight", "sex", "age")
    return facet_filter.apply(spark.table("indall")).select(
        *FISH_KEY,
        *mission_cols,
        *_DATE_AND_LOCATION_COLUMNS,
        "gearcategory",
        *fish_cols,
    )


def catch_by_taxon(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate catch by year and taxon, with scientific and English names."""
    landing = Landing(spark, folder)
    return catches.aggregate_by_taxon(
        landing["catchsamples"], registers.taxa_index(landing["reference_documents"])
    )


def cruise_series_effort(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize missions, stations and catch per cruise series and year."""
    landing = Landing(spark, folder)
    levels = landing.levels()
    lookups = Lookups.from_landing(landing)
    mission = Facts(levels, lookups).mission
    return catches.compute_series_effort(
        mission, levels.fishstations, levels.catchsamples, lookups.csindex
    )


def catch_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up catch by year, fishing area, gear category and species, with subtotals."""
    return catches.rollup(Facts.from_landing(Landing(spark, folder)).stnall)


def catch_per_effort(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean bottom-trawl catch per nautical mile by species, year and area."""
    landing = Landing(spark, folder)
    return effort.compute_catch_rates(
        effort.load_hauls(landing), landing["catchsamples"]
    )


def stratified_survey_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the survey-wide bottom-trawl index per species and year, weighting strata by surface area."""
    landing = Landing(spark, folder)
    return effort.compute_stratified_index(
        effort.load_hauls(landing), landing["catchsamples"], landing["area_polygons"]
    )


def species_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of species caught at the same stations."""
    return catches.compute_cooccurrence(Landing(spark, folder)["catchsamples"])


def species_distribution_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each species' catch distribution per decade on a one-degree grid."""
    landing = Landing(spark, folder)
    return catches.build_distribution_grid(
        landing["fishstations"], landing["catchsamples"]
    )


def raised_length_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the length distribution of the total catch, raised from the measured fish."""
    landing = Landing(spark, folder)
    return lengths.compute_raised_lengths(
        landing["individuals"], landing["catchsamples"]
    )


def age_reading_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure agreement between repeated age readings of the same fish, by year and age."""
    return quality.compute_reading_agreement(
        Landing(spark, folder)["agedeterminations"]
    )


def condition_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return fish whose weight is implausible for their length and species."""
    landing = Landing(spark, folder)
    return quality.find_weight_outliers(landing["individuals"], landing["catchsamples"])


def mission_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each mission's track length and number of implausibly fast legs."""
    return positions.summarize_tracks(Landing(spark, folder)["fishstations"])


def nearest_earlier_station(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distance from each station position to the nearest one from an earlier year."""
    return positions.compute_distance_to_earlier_sites(
        Landing(spark, folder)["fishstations"]
    )


def survey_ground_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster each year's sampled grid cells into connected survey grounds."""
    return positions.cluster_survey_grounds(Landing(spark, folder)["fishstations"])


def vessel_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group platform codes that may refer to the same vessel."""
    return vessels.resolve_vessel_identities(Landing(spark, folder)["missions"])


def approx_index_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct station and fish counts, per year and overall, from stored sketches."""
    landing = Landing(spark, folder)
    year_sketches = sketches.build_year_sketches(
        landing["fishstations"], landing["individuals"]
    )
    return sketches.estimate_counts(
        Store.temporary(spark).save("year_sketches", year_sketches)
    )

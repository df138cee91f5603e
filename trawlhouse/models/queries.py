"""Predefined model fitting and prediction queries over the level tables in a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trawlhouse.analysis.effort import load_hauls
from trawlhouse.models import (
    age,
    assemblages,
    bootstrap,
    cohorts,
    density,
    gear,
    maturity,
    weight,
)
from trawlhouse.sources import registers
from trawlhouse.sources.landing import Landing


def predict_fish_age(spark: SparkSession, folder: str) -> DataFrame:
    """Predict ages for fish without an age reading and, for evaluation, for fish from held-out years."""
    return age.predict_ages(Landing(spark, folder).levels())


def predict_gear_category(spark: SparkSession, folder: str) -> DataFrame:
    """Predict gear categories for unlabelled stations and, for evaluation, for stations from held-out years."""
    landing = Landing(spark, folder)
    gear_index = registers.gear_index(landing["reference_documents"])
    return gear.predict_categories(
        landing["fishstations"], landing["catchsamples"], gear_index
    )


def station_assemblage_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster stations into eight species assemblages."""
    return assemblages.cluster_stations(Landing(spark, folder)["catchsamples"])


def bootstrap_catch_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each species' yearly bottom-trawl catch rate with bootstrap uncertainty estimates."""
    landing = Landing(spark, folder)
    return bootstrap.bootstrap_rates(load_hauls(landing), landing["catchsamples"])


def length_cohort_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate cohorts from the length distributions of species without age readings."""
    return cohorts.split_cohorts(Landing(spark, folder).levels())


def species_density_surface(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each species' density map, depth profile and standardised yearly index, with uncertainty."""
    landing = Landing(spark, folder)
    return density.fit_density(load_hauls(landing), landing["catchsamples"])

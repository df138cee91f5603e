"""Catch rates of bottom trawls. Hauls that did not catch a species count as zeros, but are never listed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from trawlhouse.analysis.catches import station_catches
from trawlhouse.operators.joins import join_on
from trawlhouse.operators.polygons import polygon_index, polygon_areas
from trawlhouse.plans.enrich import with_fishing_area, with_gear
from trawlhouse.schemas import STATION_KEY
from trawlhouse.sources.landing import Landing
from trawlhouse.sources.registers import gear_index
from trawlhouse.store.scratch import materialize


def get_bottom_trawl_hauls(
    stations: DataFrame, gearindex: DataFrame, polygons: DataFrame
) -> DataFrame:
    """One row per station that towed a bottom trawl over some distance inside a fishing area.

    Where a station's rows disagree, it has the greatest ``distance`` and the first ``icesarea``; its
    position and depth are those of its longest tow.
    """
    towed = with_gear(stations.filter("distance > 0"), gearindex).filter(
        "gearcategory = 'Bottom trawls'"
    )
    tow = "struct(distance, longitudestart, latitudestart, bottomdepthstart)"
    hauls = (
        with_fishing_area(towed, polygon_index(polygons))
        .groupBy(*STATION_KEY)
        .agg(
            expr("min(icesarea) AS icesarea"),
            expr(f"max(if(icesarea IS NULL, NULL, {tow})) AS tow"),
        )
        .filter("icesarea IS NOT NULL")
        .select(*STATION_KEY, "icesarea", "tow.*")
    )
    return materialize(hauls, "hauls")


def load_hauls(landing: Landing) -> DataFrame:
    """The bottom-trawl hauls among the landed stations."""
    gearindex = gear_index(landing["reference_documents"])
    return get_bottom_trawl_hauls(
        landing["fishstations"], gearindex, landing["area_polygons"]
    )


def compute_positive_rates(hauls: DataFrame, catches: DataFrame) -> DataFrame:
    """One row per haul and species that it caught, with ``catch_kg`` and the ``rate`` per nautical mile."""
    weighed = station_catches(catches.filter("catchweight > 0"))
    return (
        join_on(weighed, hauls, STATION_KEY)
        .selectExpr("*", "catch_kg / distance AS rate")
        .filter("rate > 0")
    )


def compute_catch_rates(hauls: DataFrame, catches: DataFrame) -> DataFrame:
    """Per year, area and species, the mean and standard deviation of the rate over all hauls."""
    stratum = ["startyear", "icesarea"]
    # The squared deviations of all hauls are those of the positive ones plus their distance from the zeros.
    squares = (
        "positive_hauls * (variance + mean * mean * (hauls - positive_hauls) / hauls)"
    )
    return (
        compute_positive_rates(hauls, catches)
        .groupBy(*stratum, "commonname")
        .agg(
            expr("count(*) AS positive_hauls"),
            expr("avg(rate) AS mean"),
            expr("var_pop(rate) AS variance"),
        )
        .join(hauls.groupBy(*stratum).agg(count("*").alias("hauls")), stratum)
        .selectExpr(
            *stratum,
            "commonname",
            "hauls",
            "positive_hauls",
            "mean * positive_hauls / hauls AS mean_rate",
            f"sqrt(try_divide({squares}, hauls - 1)) AS sd_rate",
        )
    )


def compute_stratified_index(
    hauls: DataFrame, catches: DataFrame, polygons: DataFrame
) -> DataFrame:
    """Per year and species, the mean rate over all the sea that was surveyed, its error, and the area occupied.

    A year's strata are its fishing areas with hauls, weighted by their surfaces; those without the species count
    as zeros. A stratum with one haul adds nothing to the error, which is null if the year has no other kind.
    """
    sizes = polygon_areas(polygon_index(polygons)).withColumnRenamed(
        "area_full", "icesarea"
    )
    strata = (
        hauls.groupBy("startyear", "icesarea")
        .count()
        .join(sizes, "icesarea", "left")
        .fillna(0.0, ["km2"])
    )
    strata = materialize(strata, "strata")
    surveys = strata.groupBy("startyear").agg(
        expr("count(*) AS strata"),
        expr("sum(count) AS hauls"),
        expr("sum(km2) AS surveyed_km2"),
    )
    return (
        compute_catch_rates(hauls, catches)
        .join(strata, ["startyear", "icesarea"])
        .groupBy("startyear", "commonname")
        .agg(
            expr("sum(km2 * mean_rate) AS total"),
            expr("coalesce(sum(pow(km2 * sd_rate, 2) / hauls), 0) AS variance"),
            expr("sum(km2 * positive_hauls / hauls) AS occupied_km2"),
        )
        .join(surveys, "startyear")
        .selectExpr(
            "startyear",
            "commonname",
            "strata",
            "hauls",
            "surveyed_km2",
            "try_divide(total, surveyed_km2) AS mean_rate",
            "if(hauls > strata, try_divide(sqrt(variance), surveyed_km2), NULL) AS std_error",
            "occupied_km2",
        )
    )

"""Catch aggregations by taxon, cruise series, area and grid cell, and species co-occurrence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, expr, row_number, struct

from trawlhouse.analysis.explore import parse_series_codes
from trawlhouse.functions.geo import is_valid_position
from trawlhouse.functions.numbers import positive_sum
from trawlhouse.operators.joins import join_on, merge_by_key, union_by_name
from trawlhouse.schemas import MISSION_KEY, STATION_KEY
from trawlhouse.store.scratch import materialize

ROLLUP_COLUMNS = ("startyear", "icesarea", "gearcategory", "commonname")

_SPECIES_PER_SLICE = 32


def _catch_kg() -> Column:
    return positive_sum("catchweight").alias("catch_kg")


def station_catches(catches: DataFrame) -> DataFrame:
    """Sum deduplicated samples into ``catch_kg`` per station and species; null if none has a positive weight."""
    identified_samples = catches.filter("commonname IS NOT NULL").distinct()
    return identified_samples.groupBy(*STATION_KEY, "commonname").agg(_catch_kg())


def aggregate_by_taxon(catches: DataFrame, taxaindex: DataFrame) -> DataFrame:
    """Return sample count and catch weight per year and taxon, with the preferred scientific and English names."""
    sort_key = "struct(NOT preferred <=> 'true', name)"
    taxon_names = taxaindex.groupBy(col("tsn").alias("catchcategory")).agg(
        expr(
            f"min_by(name, {sort_key}) FILTER (WHERE language = 'Scientific') AS scientific_name"
        ),
        expr(
            f"min_by(name, {sort_key}) FILTER (WHERE language = 'English') AS english_name"
        ),
    )
    totals = (
        catches.distinct()
        .groupBy("startyear", "catchcategory")
        .agg(count("*").alias("samples"), _catch_kg())
    )
    return totals.join(taxon_names, "catchcategory", "left").select(
        "startyear",
        "catchcategory",
        "scientific_name",
        "english_name",
        "samples",
        "catch_kg",
    )


def compute_series_effort(
    mission: DataFrame, stations: DataFrame, catches: DataFrame, csindex: DataFrame
) -> DataFrame:
    """Aggregate missions, stations and catch by cruise series and year. A mission counts fully in each of its series."""
    mission_totals = merge_by_key(
        [
            mission.select(*MISSION_KEY, parse_series_codes().alias("codes")),
            stations.select(*STATION_KEY).distinct().groupBy(*MISSION_KEY).count(),
            catches.filter("catchweight > 0")
            .distinct()
            .groupBy(*MISSION_KEY)
            .agg(_catch_kg()),
        ],
        MISSION_KEY,
    )
    return (
        mission_totals.withColumn("cruiseseriescode", explode("codes"))
        .groupBy("cruiseseriescode", "startyear")
        .agg(
            expr("count(*) AS missions"),
            expr("coalesce(sum(count), 0) AS stations"),
            expr("sum(catch_kg) AS catch_kg"),
        )
        .join(
            csindex.groupBy("cruiseseriescode").agg(F.min("name").alias("name")),
            "cruiseseriescode",
            "left",
        )
        .select(
            "cruiseseriescode", "startyear", "name", "missions", "stations", "catch_kg"
        )
    )


def rollup(stnall: DataFrame) -> DataFrame:
    """Roll up sample count, station count and catch weight by year, area, gear category and species.

    ``depth`` is the number of leading columns a row is grouped by, which distinguishes a subtotal from a group
    with a null key; 0 is the grand total.
    """
    samples = stnall.filter("commonname IS NOT NULL").withColumn(
        "station", struct(*STATION_KEY)
    )
    # An all-null row ensures the grand total is emitted even with no catches, without affecting the aggregates.
    placeholder_row = stnall.sparkSession.sql("SELECT int(NULL) AS startyear")
    return (
        union_by_name([samples, placeholder_row])
        .rollup(*ROLLUP_COLUMNS)
        .agg(
            expr(f"{len(ROLLUP_COLUMNS)} - bit_count(grouping_id()) AS depth"),
            expr("count(station) AS samples"),
            expr("count(DISTINCT station) AS stations"),
            _catch_kg(),
        )
        .filter("depth = 0 OR samples > 0")
        .select("depth", *ROLLUP_COLUMNS, "samples", "stations", "catch_kg")
    )


def build_distribution_grid(stations: DataFrame, catches: DataFrame) -> DataFrame:
    """Count stations that caught each species per decade and one-degree cell, alongside the cell's station total."""
    cell_key = ["decade", "cell_lon", "cell_lat"]
    station_cells = stations.filter(is_valid_position()).selectExpr(
        *STATION_KEY,
        "startyear - pmod(startyear, 10) AS decade",
        "int(floor(longitudestart)) AS cell_lon",
        "int(floor(latitudestart)) AS cell_lat",
    )
    station_cells = station_cells.distinct()
    station_counts = station_cells.groupBy(*cell_key).agg(count("*").alias("stations"))
    rank_window = Window.partitionBy(*cell_key).orderBy(desc("present"), "commonname")
    return (
        join_on(station_catches(catches), station_cells, STATION_KEY)
        .groupBy(*cell_key, "commonname")
        .agg(count("*").alias("present"), F.sum("catch_kg").alias("catch_kg"))
        .withColumn("species_rank", row_number().over(rank_window))
        .join(station_counts, cell_key)
        .select(
            *cell_key, "commonname", "stations", "present", "catch_kg", "species_rank"
        )
    )


def compute_cooccurrence(catches: DataFrame) -> DataFrame:
    """Compute shared and per-species station counts and the Jaccard index for each co-occurring species pair.

    To avoid a self-join, each station is aggregated to its species set, whose size is bounded by the number of
    distinct species, and identical sets are collapsed into a count. Large sets are split into slices to spread
    them across tasks. Pairs are aggregated map-side, so no task shuffles more rows than the result contains.
    """
    slices = materialize(
        catches.filter("commonname IS NOT NULL")
        .groupBy(*STATION_KEY)
        .agg(expr("sort_array(collect_set(commonname)) AS species"))
        .selectExpr(
            "species",
            f"explode(sequence(1, size(species), {_SPECIES_PER_SLICE})) AS start",
        )
        .groupBy("species", "start")
        .count(),
        "species-sets",
    )
    exploded_slices = slices.selectExpr(
        "*",
        f"posexplode(slice(species, start, {_SPECIES_PER_SLICE})) AS (place, species_a)",
    )
    station_counts = exploded_slices.groupBy("species_a").agg(
        F.sum("count").alias("stations_a")
    )
    species_b_expr = (
        "explode(slice(species, start + place + 1, size(species))) AS species_b"
    )
    return (
        exploded_slices.selectExpr("species_a", species_b_expr, "count")
        .groupBy("species_a", "species_b")
        .agg(F.sum("count").alias("stations_both"))
        .join(station_counts, "species_a")
        .join(station_counts.toDF("species_b", "stations_b"), "species_b")
        .select("species_a", "species_b", "stations_both", "stations_a", "stations_b")
        .withColumn(
            "jaccard", expr("stations_both / (stations_a + stations_b - stations_both)")
        )
    )

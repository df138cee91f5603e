"""The facet index, which populates an explorer application's filters, and fact table summaries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, struct, when

from trawlhouse.operators.joins import merge_by_key, union_by_name
from trawlhouse.operators.ordered import running_total
from trawlhouse.schemas import FACT_TABLES

# Facet names mapped to their source columns.
MISSION_FACETS = {
    "missiontypename": "missiontypename",
    "cruise": "cruise",
    "year": "startyear",
}
STATION_FACETS = {
    "gear": "gear",
    "gearcategory": "gearcategory",
    "icesarea": "icesarea",
    "fdirarea": "area",
}
STNALL_FACETS = {
    "commonname": "commonname",
    "platformname": "platformname",
    "serialnumber": "serialnumber",
    **STATION_FACETS,
}
NUMERIC_FACETS = ("year", "serialnumber", "fdirarea", "cruiseseries")


def unpivot_facets(
    df: DataFrame, facets: Mapping[str, str], *id_columns: str
) -> DataFrame:
    """Unpivot to one row of ``facet`` and string ``value`` per non-null cell, so that one scan serves all facets."""
    pairs = ", ".join(
        f"'{facet}', cast({column} AS string)" for facet, column in facets.items()
    )
    return df.selectExpr(
        f"stack({len(facets)}, {pairs}) AS (facet, value)", *id_columns
    ).filter("value IS NOT NULL")


def year_facets(mission: DataFrame, stnall: DataFrame) -> DataFrame:
    """Return the distinct values of each facet per year."""
    dfs = [
        unpivot_facets(mission, MISSION_FACETS, "startyear"),
        unpivot_facets(stnall, STNALL_FACETS, "startyear"),
    ]
    return union_by_name(dfs).distinct()


def level_facets(
    missions: DataFrame, stations: DataFrame, catches: DataFrame
) -> DataFrame:
    """Return facet values, including duplicates, from deduplicated missions, enriched stations and catch samples.

    The joins that build ``stnall`` drop no rows, so reading each level directly gives the ``year_facets`` values.
    """
    tables = [missions, stations, catches]
    all_facets = MISSION_FACETS | STNALL_FACETS
    return union_by_name(
        unpivot_facets(
            table,
            {
                facet: column
                for facet, column in table_facets.items()
                if column in table.columns
            },
        )
        for table, table_facets in zip(
            tables, [all_facets, STNALL_FACETS, STNALL_FACETS]
        )
    )


def facet_values(yearly_facets: DataFrame, csindex: DataFrame) -> DataFrame:
    """Combine all ``year_facets`` with the labelled cruise series, numbering each facet's values in ascending order."""
    series = unpivot_facets(
        csindex, {"cruiseseries": "cruiseseriescode"}, "name AS label"
    )
    values = union_by_name([yearly_facets.drop("startyear"), series]).distinct()
    numeric_value = when(
        col("facet").isin(*NUMERIC_FACETS), col("value").try_cast("bigint")
    ).alias("number")
    sort_key = struct(
        numeric_value, "value", isnull("label").alias("unlabelled"), "label"
    )
    numbered = running_total(
        values.withColumn("sort_key", sort_key), ["facet"], ["sort_key"], "position"
    )
    return numbered.select("facet", "position", "value", "label")


def year_figures(stnall: DataFrame, indall: DataFrame) -> DataFrame:
    """Return the station count, station date range and ``indall`` row count per year."""
    stations = stnall.groupBy("startyear").agg(
        expr("count(DISTINCT struct(missionid, serialnumber)) AS nstations"),
        expr("min(stationstartdate) AS date_min"),
        expr("max(stationstartdate) AS date_max"),
    )
    return merge_by_key(
        [stations, indall.groupBy("startyear").agg(expr("count(*) AS nmeasured"))],
        ["startyear"],
    )


def yearly_stats_from_sizes(sizes: DataFrame) -> DataFrame:
    """Compute the ``year_figures`` statistics from ``Facts.sizes``, for fact tables that have not been built."""
    return (
        sizes.filter("stnall_rows > 0")
        .groupBy("startyear")
        .agg(
            expr("count(DISTINCT struct(missionid, serialnumber)) AS nstations"),
            expr("min(date_min) AS date_min"),
            expr("max(date_max) AS date_max"),
            expr("sum(indall_rows) AS nmeasured"),
        )
    )


def overall_stats(yearly_stats: DataFrame, filesize: DataFrame) -> DataFrame:
    """Aggregate the ``year_figures`` of all years into one row, adding the source size in GB."""
    totals = yearly_stats.selectExpr(
        "coalesce(sum(nstations), 0) AS nstations",
        "min(date_min) AS date_min",
        "max(date_max) AS date_max",
        "coalesce(sum(nmeasured), 0) AS nmeasured",
    )
    return merge_by_key(
        [totals, filesize.selectExpr("sum(filesize) / 1e9 AS filesize_gb")]
    )


def summarise(mission: DataFrame, sizes: DataFrame, catches: DataFrame) -> DataFrame:
    """Summarise the four fact tables in one row: row counts, years, cruises, stations, spatial extent and species.

    ``mission`` is the only fact table read; the rest is derived from ``Facts.sizes`` and the catch samples.
    """
    missions = mission.selectExpr(
        "count(*) AS mission_rows",
        "sort_array(collect_set(startyear)) AS years",
        "count(DISTINCT struct(cruise)) AS cruises",
    )
    stations = sizes.selectExpr(
        *[f"coalesce(sum({name}_rows), 0) AS {name}_rows" for name in FACT_TABLES[1:]],
        "count(DISTINCT if(stnall_rows > 0, struct(startyear, serialnumber), NULL)) AS stations",
        *[
            f"bround({agg}({axis}_{agg}), 1) AS {axis}_{agg}"
            for axis in ("lon", "lat")
            for agg in ("min", "max")
        ],
        "coalesce(sum(missing_coordinates), 0) AS missing_coordinates",
    )
    summary = merge_by_key(
        [
            missions,
            stations,
            catches.selectExpr("sort_array(collect_set(commonname)) AS species"),
        ]
    )
    return summary.select(
        sorted(summary.columns, key=lambda name: not name.endswith("_rows"))
    )

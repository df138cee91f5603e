"""Enrichment of missions and stations before the level tables are joined."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    lit,
    min_by,
    replace,
    sort_array,
    struct,
)

from trawlhouse.functions.numbers import parse_truncated_integer
from trawlhouse.functions.times import parse_station_time
from trawlhouse.operators.joins import join_on
from trawlhouse.operators.ordered import running_total
from trawlhouse.operators.polygons import locate_points
from trawlhouse.schemas import MISSION_KEY

# Placeholder for a null in a concatenated string, such as a list of cruise series.
MISSING_TEXT = "NA"

YEAR_PREFIX = "{year}"

_CRUISE_KEY = ("startyear", "platformname", "cruise")


def mission_id(position: Column, prefix: str | None = YEAR_PREFIX) -> Column:
    """Build an id such as ``2020_7``. In the prefix, ``{year}`` is the mission's year; ``None`` omits the prefix."""
    if prefix is None:
        return position.cast("string")
    resolved_prefix = replace(
        lit(prefix), lit(YEAR_PREFIX), col("startyear").cast("string")
    )
    return concat_ws("_", resolved_prefix, position.cast("string"))


def rank_missions(missions: DataFrame) -> DataFrame:
    """Renumber ``mission_seq`` consecutively from 1 within each year."""
    ranked = running_total(missions, ["startyear"], ["mission_seq"], "_rank")
    return ranked.withColumn("mission_seq", col("_rank")).drop("_rank")


def deduplicate_missions(missions: DataFrame, *aggregates: Column) -> DataFrame:
    """Keep the earliest row per mission key, adding any ``aggregates`` computed over all rows with that key."""
    earliest = min_by(
        struct(*missions.drop(*MISSION_KEY).columns), "mission_seq"
    ).alias("_first")
    return (
        missions.groupBy(*MISSION_KEY)
        .agg(earliest, *aggregates)
        .select("*", "_first.*")
        .drop("_first")
    )


def mission_table(
    ranked: DataFrame, csindex: DataFrame, id_prefix: str | None = YEAR_PREFIX
) -> DataFrame:
    """Deduplicate the ``ranked`` missions by key, adding each one's ``missionid`` and cruise series.

    ``cruiseseriescode`` concatenates the series codes of the key's rows in source order. Each row contributes
    its codes sorted as strings, or 'NA' if it belongs to no series.
    """
    codes = sort_array(collect_list(col("cruiseseriescode").cast("string")))
    series = csindex.groupBy(*_CRUISE_KEY).agg(array_join(codes, ",").alias("_codes"))
    joined = join_on(ranked, series, _CRUISE_KEY, "left")
    ordered_codes = sort_array(collect_list(struct("mission_seq", "_codes")))["_codes"]
    all_codes = array_join(ordered_codes, ",", MISSING_TEXT).alias("cruiseseriescode")
    fields = ranked.drop(*MISSION_KEY, "mission_seq").columns
    return deduplicate_missions(joined, all_codes).select(
        *MISSION_KEY,
        *fields,
        mission_id(col("mission_seq"), id_prefix).alias("missionid"),
        "cruiseseriescode",
    )


def with_timestamps(stations: DataFrame) -> DataFrame:
    """Parse the stations' date and time strings into UTC start and stop timestamps."""
    timestamps = {
        f"station{event}date": parse_station_time(
            f"station{event}date", f"station{event}time"
        )
        for event in ("start", "stop")
    }
    return stations.withColumns(timestamps).drop("stationstarttime", "stationstoptime")


def with_fishing_area(stations: DataFrame, area_index: DataFrame) -> DataFrame:
    """Add ``icesarea`` from a ``polygon_index``. A station with a missing coordinate is looked up at (0, 0)."""
    has_coordinates = "longitudestart IS NOT NULL AND latitudestart IS NOT NULL"
    x = f"if({has_coordinates}, longitudestart, 0)"
    y = f"if({has_coordinates}, latitudestart, 0)"
    return locate_points(stations, area_index, x, y, "icesarea")


def with_gear(stations: DataFrame, gearindex: DataFrame) -> DataFrame:
    """Add ``gearname`` and ``gearcategory``. Duplicate codes in ``gearindex`` duplicate the matching stations."""
    gears = gearindex.select(col("code").alias("gear"), "gearname", "gearcategory")
    return join_on(stations, gears, ["gear"], "left")


def station_table(
    stations: DataFrame, gearindex: DataFrame, area_index: DataFrame
) -> DataFrame:
    """Enrich stations with timestamps, fishing area, numeric statistical area and gear. Supports streaming."""
    parsed = with_timestamps(stations).withColumn(
        "area", parse_truncated_integer("area")
    )
    return with_gear(with_fishing_area(parsed, area_index), gearindex)

"""Spatial analyses of stations: mission tracks, revisited sites and connected survey grounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    expr,
    lag,
    lit,
    row_number,
    struct,
    when,
)

from trawlhouse.functions import geo
from trawlhouse.operators.components import connected_components
from trawlhouse.operators.joins import with_group_totals
from trawlhouse.operators.nearest import nearest_earlier
from trawlhouse.operators.ordered import with_range_block
from trawlhouse.plans.enrich import with_timestamps
from trawlhouse.schemas import MISSION_KEY, STATION_KEY
from trawlhouse.store.scratch import materialize

# A leg is flagged as too fast if its distance exceeds tolerance + maximum speed * elapsed time.
POSITION_TOLERANCE_KM = 1
MAX_SPEED_KMH = 40

# Grid cells of 1/4 degree longitude by 1/8 degree latitude are roughly square in northern seas.
CELLS_PER_DEGREE_EAST = 4
CELLS_PER_DEGREE_NORTH = 8

_POSITION_COLUMNS = ("longitudestart", "latitudestart")

# Cell IDs are column-major. The stride is padded so that the ends of consecutive columns never appear adjacent.
_GRID_COLUMN_STRIDE = 360 * CELLS_PER_DEGREE_NORTH


def summarize_tracks(stations: DataFrame) -> DataFrame:
    """Compute each mission's track length, longest leg and number of implausibly fast legs.

    Long missions are split into segments that are aggregated in parallel, then connected end to start.
    """
    visits = with_timestamps(stations.filter(geo.is_valid_position())).filter(
        "stationstartdate IS NOT NULL"
    )
    visits = visits.selectExpr(
        *STATION_KEY,
        "stationstartdate AS at",
        "longitudestart AS lon",
        "latitudestart AS lat",
    )
    sort_keys = ["at", asc_nulls_last("serialnumber"), "lon", "lat"]
    segment_window = Window.partitionBy(*MISSION_KEY, "stretch").orderBy(*sort_keys)
    track_points = (
        with_range_block(visits.distinct(), [*MISSION_KEY, *sort_keys], "stretch")
        .withColumn("here", struct("at", "lon", "lat"))
        .withColumns(
            {
                "before": lag("here").over(segment_window),
                "step": row_number().over(segment_window),
            }
        )
    )
    segments = (
        _with_leg(track_points)
        .groupBy(*MISSION_KEY, "stretch")
        .agg(
            expr("min_by(here, step) AS here"),
            expr("max_by(here, step) AS last"),
            expr("count(*) AS visits"),
            expr("sum(leg_km) AS track_km"),
            expr("max(leg_km) AS longest_leg_km"),
            expr("sum(fast) AS fast_legs"),
        )
        .withColumn(
            "before",
            lag("last").over(Window.partitionBy(*MISSION_KEY).orderBy("stretch")),
        )
    )
    return (
        _with_leg(segments)
        .groupBy(*MISSION_KEY)
        .agg(
            expr("sum(visits) AS visits"),
            expr("min(here.at) AS first_at"),
            expr("max(last.at) AS last_at"),
            expr("sum(track_km + leg_km) AS track_km"),
            expr("max(greatest(longest_leg_km, leg_km)) AS longest_leg_km"),
            expr("sum(fast_legs + fast) AS fast_legs"),
        )
    )


def _with_leg(df: DataFrame) -> DataFrame:
    """Add ``leg_km`` and ``fast`` for the leg from ``before`` to ``here``; the distance is 0 if ``before`` is null."""
    distance_km = geo.great_circle_km(
        "before.lon", "before.lat", "here.lon", "here.lat"
    )
    elapsed_hours_sql = "(unix_seconds(here.at) - unix_seconds(before.at)) / 3600"
    is_too_fast = expr(
        f"if(leg_km > {POSITION_TOLERANCE_KM} + {MAX_SPEED_KMH} * {elapsed_hours_sql}, 1, 0)"
    )
    return df.withColumn("leg_km", coalesce(distance_km, lit(0.0))).withColumn(
        "fast", is_too_fast
    )


def compute_distance_to_earlier_sites(
    stations: DataFrame, max_distance_km: float = 20
) -> DataFrame:
    """Compute km to the nearest earlier-year site per year and position; null beyond ``max_distance_km``."""
    visits = (
        stations.filter(geo.is_valid_position())
        .select(*STATION_KEY, *_POSITION_COLUMNS)
        .distinct()
    )
    visits = visits.groupBy("startyear", *_POSITION_COLUMNS).agg(
        count("*").alias("stations")
    )
    first_year = F.min("startyear").over(Window.partitionBy(*_POSITION_COLUMNS))
    visits = materialize(
        visits.withColumn("revisit", col("startyear") > first_year), "sites"
    )
    sites = visits.filter("NOT revisit").withColumns(geo.to_ecef(*_POSITION_COLUMNS))
    nearest = nearest_earlier(
        sites, _POSITION_COLUMNS, "startyear", geo.arc_to_chord_km(max_distance_km)
    )
    nearest_km = when(col("revisit"), 0.0).otherwise(geo.chord_to_arc_km("distance"))
    return visits.join(nearest, list(_POSITION_COLUMNS), "left").select(
        "startyear", *_POSITION_COLUMNS, "stations", nearest_km.alias("nearest_km")
    )


def cluster_survey_grounds(stations: DataFrame) -> DataFrame:
    """Cluster each year's sampled grid cells into connected grounds, each identified by its lowest-ID cell."""
    cells = materialize(
        stations.filter(geo.is_valid_position())
        .selectExpr(
            *STATION_KEY,
            f"int(floor(longitudestart * {CELLS_PER_DEGREE_EAST})) AS cell_x",
            f"int(floor(latitudestart * {CELLS_PER_DEGREE_NORTH})) AS cell_y",
        )
        .distinct()
        .groupBy("startyear", "cell_x", "cell_y")
        .agg(
            expr("count(*) AS stations"),
            expr(f"cell_x * {_GRID_COLUMN_STRIDE} + cell_y AS node"),
        ),
        "cells",
    )
    north_and_east_neighbours_sql = ", ".join(
        f"node + {offset}"
        for offset in (1, *range(_GRID_COLUMN_STRIDE - 1, _GRID_COLUMN_STRIDE + 2))
    )
    edges = cells.selectExpr(
        "startyear",
        "node AS a",
        f"explode(array({north_and_east_neighbours_sql})) AS b",
    ).join(cells.selectExpr("startyear", "node AS b"), ["startyear", "b"], "semi")
    components = materialize(
        connected_components(cells, edges, ["startyear"]), "grounds"
    )
    grounds = with_group_totals(
        components,
        ["startyear", "component"],
        expr("min_by(cell_x, node) AS ground_x"),
        expr("min_by(cell_y, node) AS ground_y"),
        expr("count(*) AS ground_cells"),
    )
    return grounds.drop("component", "node")

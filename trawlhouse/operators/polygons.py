"""Point-in-polygon lookup as an equi-join on narrow latitude bands, and surface areas from the same bands.

Each polygon is split into one slice per band, holding only the edges that intersect that band. A point
joins the single index row of its band and tests a handful of edges. Points are never duplicated or
regrouped, so the lookup needs no shuffle as long as the index can be broadcast, and it supports streaming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trawlhouse.functions.geo import EARTH_RADIUS_KM

BANDS_PER_DEGREE = 16

_RING_EDGES = """
    transform(slice(ring, 2, size(ring)),
              (p, i) -> struct(ring[i].x AS x1, ring[i].y AS y1, p.x AS x2, p.y AS y2))
"""

# Positive if the point (_x, _y) lies to the left of edge e, zero if it is collinear with the edge.
_SIDE = "((e.x2 - e.x1) * (_y - e.y1) - (e.y2 - e.y1) * (_x - e.x1))"

# The tolerance only absorbs floating-point error on slanted edges; vertical and horizontal ones are exact.
_ON_EDGE = f"""
    _x >= least(e.x1, e.x2) AND _x <= greatest(e.x1, e.x2)
    AND _y >= least(e.y1, e.y2) AND _y <= greatest(e.y1, e.y2)
    AND abs({_SIDE}) <= 1e-12 * (abs(e.x2 - e.x1) + abs(e.y2 - e.y1))
"""
_CROSSES_EASTWARD_RAY = f"(e.y1 > _y) != (e.y2 > _y) AND ({_SIDE} > 0) = (e.y2 > e.y1)"

_FIRST_CONTAINING_POLYGON = f"""
    get(filter(_slices, s -> _x >= s.west AND _x <= s.east AND (
        size(filter(s.edges, e -> {_CROSSES_EASTWARD_RAY})) % 2 = 1 OR exists(s.edges, e -> {_ON_EDGE})
    )), 0).area_full
"""


def _band_sql(y: str) -> str:
    return f"floor(greatest(least({y}, 90), -90) * {BANDS_PER_DEGREE})"


def polygon_index(polygons: DataFrame) -> DataFrame:
    """Index polygons (``poly_id``, ``area_full``, closed ``rings`` of x and y) for ``locate_points``."""
    bands = f"sequence({_band_sql('least(e.y1, e.y2)')}, {_band_sql('greatest(e.y1, e.y2)')})"
    slices = (
        polygons.selectExpr("poly_id", "area_full", "explode(rings) AS ring")
        .selectExpr("poly_id", "area_full", f"explode({_RING_EDGES}) AS e")
        .selectExpr("*", f"explode({bands}) AS _band")
        .repartition("_band")
        .groupBy("_band", "poly_id", "area_full")
        .agg(
            expr("min(least(e.x1, e.x2)) AS west"),
            expr("max(greatest(e.x1, e.x2)) AS east"),
            expr("collect_list(e) AS edges"),
        )
    )
    sorted_slices = "sort_array(collect_list(struct(poly_id, area_full, west, east, edges))) AS _slices"
    return slices.groupBy("_band").agg(expr(sorted_slices))


def locate_points(
    points: DataFrame, index: DataFrame, x: str, y: str, output_column: str
) -> DataFrame:
    """Add the name of the polygon that contains each point, or null if none does, using planar geometry.

    A polygon contains the points on its rings and those inside an odd number of them (the even-odd rule), so holes
    are excluded. Where polygons touch or overlap, the lowest ``poly_id`` takes precedence.
    """
    return (
        points.selectExpr("*", f"{x} AS _x", f"{y} AS _y", f"{_band_sql(y)} AS _band")
        .join(index, "_band", "left")
        .withColumn(output_column, expr(_FIRST_CONTAINING_POLYGON))
        .drop("_x", "_y", "_band", "_slices")
    )


def polygon_areas(index: DataFrame) -> DataFrame:
    """Sum the spherical polygon areas (``km2``) per ``area_full`` of a ``polygon_index``, without deducting overlaps.

    Each slice is split into strips in which no edge ends or crosses another. Within a strip the edges are ordered west
    to east and every second gap is interior, so holes, disjoint parts and intersecting rings need no special handling.
    Edges are straight in longitude and latitude, and the area west of an edge has a closed form.
    """
    non_horizontal_edges = """
        transform(filter(edges, e -> e.y1 != e.y2), e -> struct(
            e.x1 AS x, e.y1 AS y, (e.x2 - e.x1) / (e.y2 - e.y1) AS slope,
            least(e.y1, e.y2) AS south, greatest(e.y1, e.y2) AS north))
    """
    cross_y = "try_divide(f.x - e.x + e.slope * e.y - f.slope * f.y, e.slope - f.slope)"
    crosses = f"e.slope < f.slope AND {cross_y} > greatest(e.south, f.south) AND {cross_y} < least(e.north, f.north)"
    crossings = f"flatten(transform(edges, e -> transform(filter(edges, f -> {crosses}), f -> {cross_y})))"
    clamped_y = f"least(greatest(y, _band / {BANDS_PER_DEGREE}), (_band + 1) / {BANDS_PER_DEGREE}, 90)"
    splits = f"sort_array(array_distinct(transform(concat(edges.south, edges.north, {crossings}), y -> {clamped_y})))"
    strip_edges = """
        sort_array(transform(filter(edges, e -> e.south <= low AND high <= e.north),
                             e -> struct(radians(e.x + e.slope * ((low + high) / 2 - e.y)) AS x, e.slope)))
    """
    area_to_west = "2 * (side.x * cos(middle) * sin(half) - side.slope * sin(middle) * (sin(half) - half * cos(half)))"
    return (
        index.selectExpr("_band", "inline(_slices)")
        .selectExpr("_band", "area_full", f"{non_horizontal_edges} AS edges")
        .selectExpr("area_full", "edges", f"{splits} AS cuts")
        .selectExpr(
            "area_full",
            "edges",
            "inline(arrays_zip(cuts, slice(cuts, 2, size(cuts)))) AS (low, high)",
        )
        .selectExpr(
            "*", "radians(high + low) / 2 AS middle", "radians(high - low) / 2 AS half"
        )
        .selectExpr(
            "area_full", "middle", "half", f"posexplode({strip_edges}) AS (place, side)"
        )
        .groupBy("area_full")
        .agg(
            expr(
                f"{EARTH_RADIUS_KM**2} * sum(if(place % 2 = 1, 1, -1) * {area_to_west}) AS km2"
            )
        )
    )

"""Positions and distances on a spherical Earth."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

EARTH_RADIUS_KM = 6371

# Lookup table of each byte's bits interleaved with zeros, computed by parsing its binary digits in base 4.
_MORTON_LOOKUP_SQL = (
    f"array({', '.join(str(int(f'{byte:b}', 4)) for byte in range(256))})"
)


def is_valid_position(
    lon: str = "longitudestart", lat: str = "latitudestart"
) -> Column:
    """Check that a position is non-null, within coordinate bounds and not the (0, 0) missing-value sentinel."""
    return expr(
        f"abs({lon}) <= 180 AND abs({lat}) <= 90 AND ({lon} != 0 OR {lat} != 0)"
    )


def great_circle_km(lon1: str, lat1: str, lon2: str, lat2: str) -> Column:
    """Return the haversine distance in km, which is exactly 0 for identical positions."""
    haversine = f"""
        pow(sin(radians({lat2} - {lat1}) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)
    """
    return chord_to_arc_km(f"{2 * EARTH_RADIUS_KM} * sqrt({haversine})")


def chord_to_arc_km(chord_km: str) -> Column:
    """Convert a chord length to the great-circle distance, both in km."""
    return expr(
        f"{2 * EARTH_RADIUS_KM} * nanvl(asin(({chord_km}) / {2 * EARTH_RADIUS_KM}), pi() / 2)"
    )


def arc_to_chord_km(arc_km: float) -> float:
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(arc_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )


def to_ecef(lon: str, lat: str) -> dict[str, Column]:
    """Convert a position to ECEF x, y and z in km, avoiding discontinuities at the poles and the antimeridian."""
    return {
        "x": expr(f"{EARTH_RADIUS_KM} * cos(radians({lat})) * cos(radians({lon}))"),
        "y": expr(f"{EARTH_RADIUS_KM} * cos(radians({lat})) * sin(radians({lon}))"),
        "z": expr(f"{EARTH_RADIUS_KM} * sin(radians({lat}))"),
    }


def z_order_index(lon: str = "longitudestart", lat: str = "latitudestart") -> Column:
    """Return a position's Z-order (Morton) index on a grid of roughly 500 m cells; null if either coordinate is null.

    The index preserves spatial locality, so sorting by it clusters both coordinates into narrow ranges.
    """

    def spread_bits(degrees: str, max_degrees: int) -> str:
        cell_sql = f"int((least(greatest({degrees}, -{max_degrees}), {max_degrees}) + {max_degrees}) / {2 * max_degrees} * 65535)"
        return f"(65536L * {_MORTON_LOOKUP_SQL}[shiftright({cell_sql}, 8)] + {_MORTON_LOOKUP_SQL}[{cell_sql} % 256])"

    has_coordinates = col(lon).isNotNull() & col(lat).isNotNull()
    return when(
        has_coordinates, expr(f"2 * {spread_bits(lon, 180)} + {spread_bits(lat, 90)}")
    )

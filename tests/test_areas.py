"""Test reading fishing areas from GeoJSON."""

from __future__ import annotations

import json

from tests.source import make_level_row
from tests.support import make_df, collect_sorted_rows
from trawlhouse import read_area_polygons
from trawlhouse.operators.polygons import polygon_index
from trawlhouse.plans.enrich import with_fishing_area


def make_square(low: float, high: float) -> list[list[float]]:
    return [[low, low], [high, low], [high, high, 0], [low, high], [low, low]]


def test_area_lookup_handles_polygon_holes_and_multipolygons(spark, tmp_path):
    geometries = {
        "buoy": {"type": "Point", "coordinates": [1, 1]},
        "ring": {
            "type": "Polygon",
            "coordinates": [make_square(1, 5), make_square(2, 4)],
        },
        "islands": {
            "type": "MultiPolygon",
            "coordinates": [[make_square(1, 3.5)], [make_square(8, 9)]],
        },
        "nowhere": None,
    }
    features = [
        {"properties": {"name": name, "km2": 1}, "geometry": geometry}
        for name, geometry in geometries.items()
    ]
    path = tmp_path / "areas.geojson"
    path.write_text(
        json.dumps({"type": "FeatureCollection", "features": features}, indent=1)
    )

    polygons_df = read_area_polygons(spark, str(path), "name")
    assert polygons_df.dtypes == make_df("area_polygons").dtypes
    stations_df = make_df(
        "fishstations",
        *[
            make_level_row(1, 1, longitudestart=coord, latitudestart=coord)
            for coord in (1.5, 3, 3.75, 8.5)
        ],
    )
    enriched_df = with_fishing_area(stations_df, polygon_index(polygons_df))
    assert [
        area
        for _, area in collect_sorted_rows(enriched_df, "latitudestart", "icesarea")
    ] == ["ring", "islands", None, "islands"]

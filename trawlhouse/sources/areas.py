"""Read fishing areas from GeoJSON, the format published by map services."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

_COLLECTION = """
    features array<struct<properties: map<string, string>, geometry: struct<type: string, coordinates: string>>>
"""
_RINGS = """
    CASE geometry.type
        WHEN 'Polygon' THEN from_json(geometry.coordinates, 'array<array<array<double>>>')
        WHEN 'MultiPolygon' THEN flatten(from_json(geometry.coordinates, 'array<array<array<array<double>>>>'))
    END
"""


def read_area_polygons(spark: SparkSession, path: str, name_property: str) -> DataFrame:
    """Read the polygons of a GeoJSON feature collection using the ``area_polygons`` landing table schema.

    Areas are named by ``name_property`` and numbered in file order, so the first takes precedence where two overlap.
    Non-polygon and unnamed features are dropped. Invalid JSON fails the read.
    """
    return (
        spark.read.schema(_COLLECTION)
        .json(path, multiLine=True, mode="FAILFAST")
        .selectExpr("posexplode(features) AS (place, feature)")
        .select("place", "feature.*")
        .select(
            expr("place + 1L AS poly_id"),
            col("properties")[name_property].alias("area_full"),
            expr(
                f"transform({_RINGS}, ring -> transform(ring, p -> struct(p[0] AS x, p[1] AS y))) AS rings"
            ),
        )
        .dropna()
    )

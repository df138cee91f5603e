"""Common exploratory queries on the fact tables: browsing, filtering, decoding and counting."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, exists, expr, row_number, when

from trawlhouse.functions.times import utc_timestamp
from trawlhouse.store.scratch import materialize

_MISSION_ORDER = (
    "startyear",
    "platformname",
    "missionnumber",
    "missiontype",
    "platform",
)


@dataclass(frozen=True)
class FacetFilter:
    """Filter criteria for a fact table. Ranges are inclusive, and null column values never match."""

    years: tuple[int, int] | None = None
    longitudes: tuple[float, float] | None = None
    latitudes: tuple[float, float] | None = None
    gear_categories: Sequence[str] | None = None
    species: Sequence[str] | None = None
    areas: Sequence[str] | None = None
    cruise_series: Sequence[int] | None = None
    in_any_area: bool = False
    started_from: datetime | None = None

    def apply(self, df: DataFrame) -> DataFrame:
        """Apply the filters. On a stored table, the year range prunes partitions and other predicates are pushed down."""
        range_filters = {
            "startyear": self.years,
            "longitudestart": self.longitudes,
            "latitudestart": self.latitudes,
        }
        value_filters = {
            "gearcategory": self.gear_categories,
            "commonname": self.species,
            "icesarea": self.areas,
        }
        for column, bounds in range_filters.items():
            if bounds is not None:
                df = df.filter(col(column).between(*bounds))
        for column, values in value_filters.items():
            if values is not None:
                df = df.filter(col(column).isin(*values))
        if self.cruise_series is not None:
            df = df.filter(
                exists(
                    parse_series_codes(), lambda code: code.isin(*self.cruise_series)
                )
            )
        if self.in_any_area:
            df = df.filter("icesarea IS NOT NULL")
        if self.started_from is not None:
            df = df.filter(col("stationstartdate") >= utc_timestamp(self.started_from))
        return df


def parse_series_codes() -> Column:
    """Parse the comma-separated ``cruiseseriescode`` column into an array of distinct integer codes."""
    codes_expr = (
        "transform(split(cruiseseriescode, ','), code -> try_cast(code AS bigint))"
    )
    return expr(f"array_distinct(array_compact({codes_expr}))")


def get_first_missions(mission: DataFrame, limit: int = 6) -> DataFrame:
    """Return the first ``limit`` missions by year, vessel name and mission number, each with its ``position``."""
    sort_columns = [asc_nulls_last(name) for name in _MISSION_ORDER]
    position = row_number().over(Window.orderBy(*sort_columns)).alias("position")
    return mission.orderBy(*sort_columns).limit(limit).select(position, "*")


def get_rows_without_catch(stnall: DataFrame) -> DataFrame:
    """Return rows for empty hauls, samples without a species and missions without a station."""
    return stnall.filter("commonname IS NULL")


def count_stations_by_year(stnall: DataFrame) -> DataFrame:
    """Count cruise stations per year, split into those with any null-species row ('Zero') and the rest ('Positive')."""
    return (
        stnall.filter("cruise IS NOT NULL")
        .groupBy("startyear", "cruise", "platformname", "serialnumber")
        .agg(expr("bool_or(commonname IS NULL) AS empty"))
        .groupBy("startyear")
        .agg(expr("count_if(empty) AS Zero"), expr("count_if(NOT empty) AS Positive"))
        .unpivot("startyear", ["Positive", "Zero"], "type", "n")
    )


def decode(df: DataFrame, codeindex: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a ``<column>_label`` column after each coded column, without adding or dropping rows."""
    labels = codeindex.groupBy("code").agg(
        *[
            F.min(when(col("reftable") == name, col("shortname"))).alias(
                f"{name}_label"
            )
            for name in columns
        ]
    )
    labels = materialize(labels, "labels")
    decoded = df
    for name in columns:
        decoded = decoded.join(
            labels.selectExpr(f"code AS {name}", f"{name}_label"), name, "left"
        )
    column_groups = [
        (name, f"{name}_label") if name in columns else (name,) for name in df.columns
    ]
    return decoded.select(*chain.from_iterable(column_groups))

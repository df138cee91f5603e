"""Compute row counts and min/max statistics for the fact tables without building them.

A join's row count for a key is the product of its counts on both sides, so counts are rolled up from readings to
stations with one aggregation per level. Unlike the joins, these aggregations do not fan out on duplicate keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trawlhouse.operators.joins import union_by_name
from trawlhouse.schemas import CATCH_KEY, FISH_KEY, READING_KEY, STATION_KEY
from trawlhouse.sources.landing import Levels

# Station columns to report min/max values for, keyed by output column prefix.
_RANGE_COLUMNS = {
    "lon": "longitudestart",
    "lat": "latitudestart",
    "date": "stationstartdate",
}


def station_sizes(levels: Levels, mission_stations: DataFrame) -> DataFrame:
    """Compute ``stnall_rows``, ``indall_rows`` and ``ageall_rows`` for each station key found at any level.

    Also includes the station's ``stnall`` statistics: its ``missionid``, its ``missing_coordinates`` row count,
    and the bounds of its position and start time, such as ``lon_min`` and ``date_max``.
    """
    stations = mission_stations.selectExpr(
        *STATION_KEY, "missionid", *_RANGE_COLUMNS.values(), "1 AS stations"
    )
    sums = _sum_expressions(
        stations="stations",
        located="int(longitudestart IS NOT NULL AND latitudestart IS NOT NULL)",
        samples="samples",
        fish="named * aged_fish",
        matched="named * fish_readings",
        unmatched="if(named > 0, fishless_readings, readings)",
    )
    bounds = {
        f"{prefix}_{agg}": f"{agg}({column})"
        for prefix, column in _RANGE_COLUMNS.items()
        for agg in ("min", "max")
    }
    min_max_aggs = [
        F.expr(f"{expr} AS {name}")
        for name, expr in {"missionid": "max(missionid)", **bounds}.items()
    ]
    # Outer joins retain each row whose station is missing, and each station without samples, exactly once.
    multiplier = "greatest(stations, 1)"
    rows_per_station = "if(stations + samples > 0, greatest(samples, 1), 0)"
    counts = (
        union_by_name([stations, _sample_counts(levels)])
        .groupBy(*STATION_KEY)
        .agg(*sums, *min_max_aggs)
    )
    return counts.selectExpr(
        *STATION_KEY,
        f"{multiplier} * {rows_per_station} AS stnall_rows",
        f"{multiplier} * fish AS indall_rows",
        f"{multiplier} * matched + unmatched AS ageall_rows",
        f"({multiplier} - located) * {rows_per_station} AS missing_coordinates",
        "missionid",
        *bounds,
    )


def _sample_counts(levels: Levels) -> DataFrame:
    """Count ``samples``, samples with a species name (``named``) and join matches per sample, by catch key.

    ``aged_fish`` counts the rows after left-joining fish to their preferred readings, and ``fish_readings`` counts
    all fish-reading pairs. ``readings`` counts all readings, and ``fishless_readings`` those with no matching fish.
    """
    preferred_reading = "coalesce(preferredagereading, 1) AS agedeterminationid"
    fish = levels.individuals.selectExpr(*FISH_KEY, preferred_reading, "1 AS fish")
    readings = levels.agedeterminations.selectExpr(*READING_KEY, "1 AS readings")
    samples = levels.catchsamples.selectExpr(
        *CATCH_KEY, "1 AS samples", "int(commonname IS NOT NULL) AS named"
    )
    by_reading = (
        union_by_name([fish, readings])
        .groupBy(*READING_KEY)
        .agg(*_sum_expressions(fish="fish", readings="readings"))
    )
    by_fish = by_reading.groupBy(*FISH_KEY).agg(
        *_sum_expressions(
            fish="fish", readings="readings", aged_fish="fish * greatest(readings, 1)"
        )
    )
    sums = _sum_expressions(
        **{name: name for name in ("samples", "named", "aged_fish", "readings")},
        fish_readings="fish * readings",
        fishless_readings="if(fish = 0, readings, 0)",
    )
    return union_by_name([by_fish, samples]).groupBy(*CATCH_KEY).agg(*sums)


def _sum_expressions(**exprs: str) -> Sequence[Column]:
    return [
        F.expr(f"coalesce(sum({expr}), 0) AS {name}") for name, expr in exprs.items()
    ]

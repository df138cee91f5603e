"""Approximate distinct counts of stations and fish using mergeable HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
)

from trawlhouse.functions.numbers import key_hash
from trawlhouse.operators.joins import merge_by_key, union_by_name
from trawlhouse.schemas import FISH_KEY, STATION_KEY

# 2 ** 14 registers give a standard error below 1% in at most 16 KB.
SKETCH_BITS = 14


def build_year_sketches(stations: DataFrame, individuals: DataFrame) -> DataFrame:
    """Build per-year sketches of station keys and fish keys, along with the exact fish row count."""
    station_sketch = hll_sketch_agg(key_hash(STATION_KEY), SKETCH_BITS).alias(
        "station_sketch"
    )
    fish_sketch = hll_sketch_agg(key_hash(FISH_KEY), SKETCH_BITS).alias("fish_sketch")
    return merge_by_key(
        [
            stations.groupBy("startyear").agg(station_sketch),
            individuals.groupBy("startyear").agg(
                fish_sketch, count("*").alias("fish_rows")
            ),
        ],
        ["startyear"],
    )


def estimate_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per year, plus a grand total row with a null year."""
    agg_exprs = [
        _estimate_distinct_keys("station_sketch").alias("stations"),
        _estimate_distinct_keys("fish_sketch").alias("fish"),
        expr("coalesce(sum(fish_rows), 0) AS fish_rows"),
    ]
    return union_by_name(
        [sketches.groupBy("startyear").agg(*agg_exprs), sketches.agg(*agg_exprs)]
    )


def _estimate_distinct_keys(sketch_col: str) -> Column:
    # An unmerged sketch's estimate depends on insertion order. A self-union forces the estimate to use
    # only the registers, so row order, duplicates and partitioning cannot change the result.
    merged = hll_union_agg(sketch_col)
    return hll_sketch_estimate(hll_union(merged, merged))

"""Data quality checks on measurements: weight outliers and age reading agreement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, try_divide

from trawlhouse.analysis.fish import with_species
from trawlhouse.operators.ordered import exact_median
from trawlhouse.schemas import FISH_KEY
from trawlhouse.store.scratch import materialize


def find_weight_outliers(
    individuals: DataFrame, catches: DataFrame, max_ratio: float = 3, min_fish: int = 10
) -> DataFrame:
    """Return fish whose condition (weight / length^3) is over ``max_ratio`` times above or below the species median."""
    weighed_fish = individuals.filter("length > 0 AND individualweight > 0").distinct()
    fish = with_species(weighed_fish, catches).select(
        *FISH_KEY, "commonname", "length", "individualweight"
    )
    fish = materialize(fish, "weighed").withColumn(
        "condition", expr("individualweight / length / length / length")
    )
    medians = exact_median(fish, ["commonname"], "condition").filter(
        col("count") >= min_fish
    )
    ratio = try_divide("condition", "median")
    return (
        fish.join(materialize(medians, "medians"), "commonname")
        .filter((ratio > max_ratio) | (ratio < 1 / max_ratio))
        .select(
            *FISH_KEY, "commonname", "length", "individualweight", ratio.alias("ratio")
        )
    )


def compute_reading_agreement(readings: DataFrame) -> DataFrame:
    """Compute agreement statistics per year and modal age for fish with multiple age readings."""
    age_counts = (
        readings.filter("age >= 0")
        .distinct()
        .groupBy(*FISH_KEY, "age")
        .agg(count("*").alias("votes"))
    )
    fish_stats = age_counts.groupBy(*FISH_KEY).agg(
        expr("sum(votes) AS readings"),
        expr("min_by(age, struct(-votes, age)) AS modal_age"),
        expr("max(age) - min(age) AS spread"),
        expr("sum(votes * double(age)) AS total"),
        expr("sum(votes * double(age) * age) AS squares"),
    )
    stddev_sql = (
        "sqrt(greatest(squares - total * total / readings, 0) / (readings - 1))"
    )
    return (
        fish_stats.filter("readings >= 2")
        .groupBy("startyear", "modal_age")
        .agg(
            expr("count(*) AS fish"),
            expr("sum(readings) AS readings"),
            expr("count_if(spread = 0) AS agreeing"),
            expr(
                f"avg(if(spread = 0, 0, try_divide({stddev_sql} * readings, total))) AS mean_variation"
            ),
            expr("max(spread) AS max_spread"),
        )
    )

"""Length distributions, age-length keys and the numbers at age derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    first,
    isnull,
    last,
    percentile_approx,
    xxhash64,
)

from trawlhouse.analysis.fish import IMMATURE_STAGES, MATURE_STAGES, plausible_lengths
from trawlhouse.functions.numbers import length_class
from trawlhouse.operators.dealing import SamplePartitioner
from trawlhouse.operators.joins import (
    TASK,
    join_on,
    with_task_key,
    merge_by_key,
    union_by_name,
)
from trawlhouse.operators.ordered import exact_median
from trawlhouse.schemas import CATCH_KEY

_STOCK_KEY = ("startyear", "commonname")
_LENGTH_CLASS_KEY = (*_STOCK_KEY, "length_cm")

# The rank error of a quantile is at most 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 1000


def compute_raised_lengths(
    individuals: DataFrame,
    catches: DataFrame,
    partitioner: SamplePartitioner | None = None,
) -> DataFrame:
    """Compute ``measured`` and ``raised`` fish counts per year, species and 1 cm length class.

    Each measured fish is weighted by its sample's raising factor: the catch count divided by the number of
    measured fish, with a minimum of 1. A ``partitioner`` built for these rows can be shared with other steps.
    """
    partitioner = partitioner or SamplePartitioner(catches, individuals)
    fish = plausible_lengths(individuals)
    identified_catches = catches.filter("commonname IS NOT NULL")
    # A sample total needs all of the sample's fish, so skewed stations that would span tasks use a regular shuffle.
    class_count_dfs = [
        _aggregate_sample_length_classes(
            partitioner.fish(partitioner.in_crowded_stations(fish, False)),
            partitioner.samples(identified_catches, copies=False),
        ),
        _aggregate_sample_length_classes(
            partitioner.in_crowded_stations(fish),
            partitioner.in_crowded_stations(identified_catches).hint("merge"),
        ),
    ]
    return (
        union_by_name(class_count_dfs)
        .groupBy(*_LENGTH_CLASS_KEY)
        .agg(
            F.expr("sum(fish) AS measured"),
            F.expr("sum(fish * greatest(caught / sample_fish, 1)) AS raised"),
        )
    )


def _aggregate_sample_length_classes(
    fish: DataFrame, identified_catches: DataFrame
) -> DataFrame:
    sample_key = with_task_key(fish, CATCH_KEY)
    # Aggregating first leaves one row per sample and length class, so window partitions stay small for any sample size.
    class_counts = (
        fish.distinct()
        .groupBy(*sample_key, length_class("length").alias("length_cm"))
        .agg(count("*").alias("fish"))
        .withColumn(
            "sample_fish",
            F.sum("fish").over(Window.partitionBy(xxhash64(*CATCH_KEY), *sample_key)),
        )
    )
    samples = identified_catches.groupBy(*sample_key, "commonname").agg(
        F.max("catchcount").alias("caught")
    )
    return join_on(class_counts, samples, CATCH_KEY).drop(TASK)


def compute_length_quantiles(fish: DataFrame) -> DataFrame:
    """Approximate the 5%, 50% and 95% length quantiles per year and species using mergeable sketches."""
    quantiles = percentile_approx("length", [0.05, 0.5, 0.95], QUANTILE_ACCURACY).alias(
        "at"
    )
    return (
        fish.groupBy(*_STOCK_KEY)
        .agg(count("*").alias("fish"), quantiles)
        .selectExpr(*_STOCK_KEY, "fish", "at[0] AS p05", "at[1] AS p50", "at[2] AS p95")
    )


def build_age_length_key(aged_fish: DataFrame) -> DataFrame:
    """Build the age-length key: each age's ``fish`` count and ``share`` per year, species and length class."""
    return (
        aged_fish.groupBy(*_STOCK_KEY, length_class("length").alias("length_cm"), "age")
        .agg(count("*").alias("fish"))
        .withColumn(
            "share",
            col("fish") / F.sum("fish").over(Window.partitionBy(*_LENGTH_CLASS_KEY)),
        )
    )


def estimate_numbers_at_age(
    raised_lengths: DataFrame, age_length_key: DataFrame
) -> DataFrame:
    """Estimate numbers at age by applying an age-length key to raised length distributions.

    Age shares for a length class without aged fish are imputed from the nearest class that has some, with
    ties going to the shorter class. If a year and species has no aged fish, its fish get a null age.
    """
    age_shares = age_length_key.groupBy(*_LENGTH_CLASS_KEY).agg(
        F.expr("struct(length_cm, collect_list(struct(age, share)) AS ages) AS own")
    )
    fill_window = Window.partitionBy(*_STOCK_KEY).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    nearest_ages_sql = """
        CASE WHEN longer IS NULL OR length_cm - shorter.length_cm <= longer.length_cm - length_cm
             THEN shorter.ages ELSE longer.ages END
    """
    return (
        merge_by_key(
            [raised_lengths.select(*_LENGTH_CLASS_KEY, "raised"), age_shares],
            _LENGTH_CLASS_KEY,
        )
        .withColumn(
            "shorter",
            last("own", ignorenulls=True).over(fill_window.orderBy("length_cm")),
        )
        .withColumn(
            "longer",
            last("own", ignorenulls=True).over(fill_window.orderBy(desc("length_cm"))),
        )
        .filter("raised IS NOT NULL")
        .selectExpr(*_LENGTH_CLASS_KEY, "raised", f"inline_outer({nearest_ages_sql})")
        .withColumn("part", F.expr("raised * coalesce(share, 1)"))
        .groupBy(*_STOCK_KEY, "age")
        .agg(
            F.expr("try_subtract(startyear, age) AS year_class"),
            F.expr("sum(part) AS number"),
            F.expr("sum(part * length_cm) / sum(part) AS mean_length_cm"),
        )
    )


def estimate_biomass_at_age(
    numbers_at_age: DataFrame, aged_fish: DataFrame
) -> DataFrame:
    """Estimate biomass from numbers at age and the median weight and mature share of ``aged_fish``.

    If a year has no ``weighed`` or ``staged`` fish of a species and age, fall back to values pooled over all years.
    """
    weighed_fish = aged_fish.filter("individualweight > 0")
    maturity_stage = col("maturationstage")
    staged_fish = aged_fish.filter(
        maturity_stage.isin(*IMMATURE_STAGES, *MATURE_STAGES)
    )

    def aggregate_weight_and_maturity(
        group_cols: list[str], prefix: str = ""
    ) -> DataFrame:
        median_weights = exact_median(
            weighed_fish, group_cols, "individualweight"
        ).toDF(*group_cols, f"{prefix}weighed", f"{prefix}weight")
        mature_share = avg(maturity_stage.isin(*MATURE_STAGES).cast("int")).alias(
            f"{prefix}share"
        )
        return merge_by_key(
            [
                median_weights,
                staged_fish.groupBy(*group_cols).agg(
                    count("*").alias(f"{prefix}staged"), mature_share
                ),
            ],
            group_cols,
        )

    yearly_key = [*_STOCK_KEY, "age"]
    pooled_key = ["commonname", "age"]
    joined = join_on(
        numbers_at_age.filter("age IS NOT NULL"),
        aggregate_weight_and_maturity(yearly_key),
        yearly_key,
        "left",
    )
    return join_on(
        joined, aggregate_weight_and_maturity(pooled_key, "pooled_"), pooled_key, "left"
    ).selectExpr(
        *yearly_key,
        "number",
        "coalesce(weighed, 0) AS weighed",
        "coalesce(weight, pooled_weight) AS weight_kg",
        "coalesce(staged, 0) AS staged",
        "coalesce(share, pooled_share) AS mature_share",
        "number * weight_kg AS biomass_kg",
        "biomass_kg * mature_share AS spawning_kg",
    )


def fit_catch_curves(numbers_at_age: DataFrame, min_ages: int = 4) -> DataFrame:
    """Estimate total annual ``mortality`` per year and species as the negated slope of log numbers against age.

    Ages below the modal age are excluded because they are not fully recruited to the gear. Every stock gets
    a row, whose ``status`` is either 'estimated' or the reason that mortality and ``std_error`` are null:
    'no ages', 'too few ages' or 'not falling'.
    """
    # Round so that values differing only by floating-point summation order are treated as ties.
    sort_keys = [isnull("age"), F.expr("round(ln(number), 9)").desc(), "age"]
    status_sql = f"""
        CASE WHEN ages = 0 THEN 'no ages' WHEN ages < {max(min_ages, 3)} THEN 'too few ages'
             WHEN slope > -1e-9 THEN 'not falling' ELSE 'estimated' END
    """
    estimate_exprs = {
        "mortality": "-slope",
        "std_error": "-slope * sqrt(round(1 - least(fit, 1), 12) / fit / (ages - 2))",
        "r_squared": "fit",
    }
    return (
        numbers_at_age.withColumn("age", F.expr("if(age >= 0, age, NULL)"))
        .withColumn(
            "first_age",
            first("age").over(Window.partitionBy(*_STOCK_KEY).orderBy(*sort_keys)),
        )
        .withColumn("age", F.expr("if(age >= first_age, age, NULL)"))
        .groupBy(*_STOCK_KEY, "first_age")
        .agg(
            F.expr("count(age) AS ages"),
            F.expr("regr_slope(ln(number), age) AS slope"),
            F.expr("regr_r2(ln(number), age) AS fit"),
        )
        .withColumn("status", F.expr(status_sql))
        .withColumns(
            {
                name: F.expr(f"if(status = 'estimated', {expr}, NULL)")
                for name, expr in estimate_exprs.items()
            }
        )
        .select(*_STOCK_KEY, "first_age", "ages", *estimate_exprs, "status")
    )

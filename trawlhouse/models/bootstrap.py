"""Bootstrap standard errors and confidence intervals for yearly catch rates.

Each year's hauls are hash-partitioned into blocks of a few thousand. For each resample, one multinomial sample
allocates the draws across blocks, and each block is then sampled with replacement independently. This is
exactly equivalent to the ordinary bootstrap, regardless of the number of blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from trawlhouse.analysis.effort import compute_positive_rates
from trawlhouse.functions.numbers import key_hash, deterministic_sum
from trawlhouse.operators.joins import union_by_name
from trawlhouse.schemas import STATION_KEY
from trawlhouse.session import runs_on_executors
from trawlhouse.store.scratch import materialize

RESAMPLES = 500
MIN_POSITIVE_HAULS = 5
HAULS_PER_BLOCK = 4000

# When all rates are equal, every resample has the same sum, up to this relative floating-point error.
_ROUNDING_TOLERANCE = 1e-12


def bootstrap_rates(
    hauls: DataFrame, catches: DataFrame, hauls_per_block: int = HAULS_PER_BLOCK
) -> DataFrame:
    """Return the mean rate over all hauls, its standard error and a 95% confidence interval per year and species.

    The draws depend only on the year and the station keys, so results are deterministic across task retries.
    """
    yearly_counts = materialize(
        hauls.groupBy("startyear").agg(count("*").alias("hauls")), "years"
    )
    bucketed_hauls = hauls.join(yearly_counts, "startyear").withColumn(
        "haul", key_hash(STATION_KEY)
    )
    bucketed_hauls = bucketed_hauls.withColumn(
        "block", expr(f"pmod(haul, ceil(hauls / {hauls_per_block}))")
    )
    key_cols = ["startyear", "block", "haul"]
    sizes = bucketed_hauls.groupBy("startyear", "block").count()
    allocations = sizes.groupBy("startyear").applyInPandas(
        _allocate_draws, "startyear int, block bigint, picks array<int>"
    )
    rows = union_by_name(
        [
            allocations,
            bucketed_hauls.select(*key_cols),
            compute_positive_rates(bucketed_hauls, catches).select(
                *key_cols, "commonname", "rate"
            ),
        ]
    )
    schema = "startyear int, commonname string, positive bigint, total double, resampled array<double>"
    blocks = (
        rows.fillna(0, ["haul"])
        .groupBy("startyear", "block")
        .applyInPandas(_resample_block, schema)
    )
    return (
        blocks.selectExpr(
            "* EXCEPT (resampled)", "posexplode(resampled) AS (resample, drawn)"
        )
        .groupBy("startyear", "commonname", "resample")
        .agg(
            F.sum("positive").alias("positive"),
            *[deterministic_sum(name).alias(name) for name in ("total", "drawn")],
        )
        .where(col("positive") >= MIN_POSITIVE_HAULS)
        .groupBy("startyear", "commonname")
        .agg(
            expr("max(total) AS total"),
            expr("sort_array(collect_list(drawn)) AS draws"),
            expr("percentile(drawn, array(0.025, 0.975)) AS ends"),
        )
        .withColumn(
            "centre",
            expr(
                "draws[0] + aggregate(draws, 0D, (s, x) -> s + (x - draws[0])) / size(draws)"
            ),
        )
        .withColumn(
            "squares",
            expr("aggregate(draws, 0D, (s, x) -> s + (x - centre) * (x - centre))"),
        )
        .join(yearly_counts, "startyear")
        .selectExpr(
            "startyear",
            "commonname",
            "hauls",
            "total / hauls AS mean_rate",
            f"sqrt(squares / {RESAMPLES - 1}) / hauls AS std_error",
            f"if(abs(ends[0] - total) < {_ROUNDING_TOLERANCE} * total, total, ends[0]) / hauls AS low",
            f"if(abs(ends[1] - total) < {_ROUNDING_TOLERANCE} * total, total, ends[1]) / hauls AS high",
        )
    )


@runs_on_executors
def _allocate_draws(key: tuple, blocks: pd.DataFrame) -> pd.DataFrame:
    """Allocate each resample's draws across a year's blocks, returning the counts in ``picks``."""
    blocks = blocks.sort_values("block")
    sizes = blocks.pop("count").to_numpy()
    draw_counts = np.random.default_rng([0, abs(int(key[0]))]).multinomial(
        sizes.sum(), sizes / sizes.sum(), RESAMPLES
    )
    return blocks.assign(picks=list(draw_counts.T.astype("int32", order="C")))


@runs_on_executors
def _resample_block(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Sum each species' rates within a block, for the observed data and for each resample."""
    year, block = (int(part) for part in key)
    haul_ids = np.unique(rows["haul"][rows["picks"].isna()])
    resample_ids = np.repeat(np.arange(RESAMPLES), rows["picks"].dropna().item())
    sampled_indices = np.random.default_rng([1, abs(year), block]).integers(
        len(haul_ids), size=len(resample_ids)
    )
    draw_counts = np.bincount(
        sampled_indices * RESAMPLES + resample_ids, minlength=len(haul_ids) * RESAMPLES
    )
    draw_counts = draw_counts.reshape(len(haul_ids), RESAMPLES).astype(float)
    catches = rows.dropna(subset="commonname").sort_values("haul")
    haul_indices = np.searchsorted(haul_ids, catches["haul"])
    rates = catches["rate"].to_numpy()
    sums = [
        (
            year,
            species,
            len(indices),
            rates[indices].sum(),
            rates[indices] @ draw_counts[haul_indices[indices]],
        )
        for species, indices in catches.groupby("commonname").indices.items()
    ]
    return pd.DataFrame(
        sums, columns=["startyear", "commonname", "positive", "total", "resampled"]
    )

"""Ranks, running totals and medians of groups that are too large for one task.

A plain window sends a whole group to one task. These operators split the rows into consecutive blocks of
roughly equal size, process the blocks in parallel and combine them using one offset per block.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    width_bucket,
)
from pyspark.sql.types import NumericType

from trawlhouse.operators.joins import join_on
from trawlhouse.store.scratch import materialize

_MAX_QUANTILES = 2000

# monotonically_increasing_id() stores the row number in this many low bits, below the partition id.
_ROW_BITS = 33


def with_quantile_block(
    rows: DataFrame, column: str, name: str, num_blocks: int | None = None
) -> DataFrame:
    """Add a block id by bucketing a numeric column into about ``num_blocks`` approximate quantile ranges.

    Defaults to the number of shuffle partitions. Computing more than a few thousand quantiles is expensive,
    so beyond that each quantile range is subdivided into equal-width buckets.
    """
    num_blocks = num_blocks or int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_quantiles = min(num_blocks, _MAX_QUANTILES)
    quantiles = rows.approxQuantile(
        column,
        [i / num_quantiles for i in range(num_quantiles + 1)],
        0.25 / num_quantiles,
    )
    splits = sorted({-math.inf, 0.0, *quantiles, math.inf})
    bucketed = Bucketizer(
        splits=splits, inputCol=column, outputCol=name, handleInvalid="keep"
    ).transform(rows)
    if (num_sub_buckets := math.ceil(num_blocks / num_quantiles)) == 1:
        return bucketed
    low, high = (
        get(lit(np.array(splits)), col(name).cast("int") + offset) for offset in (0, 1)
    )
    sub_bucket = coalesce(width_bucket(column, low, high, num_sub_buckets), lit(0))
    return bucketed.withColumn(name, col(name) * (num_sub_buckets + 2) + sub_bucket)


def with_range_block(
    rows: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a block id by range-partitioning the rows on any ``order``, at the cost of a shuffle.

    Block boundaries can change between evaluations, so a result that is used
    more than once must be materialized.
    """
    return rows.repartitionByRange(*order).withColumn(name, spark_partition_id())


def with_ascending_id(
    rows: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add increasing, non-consecutive ids in an ``order`` without ties. Materialize the result before reusing it."""
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return sorted_rows.withColumn(name, monotonically_increasing_id())


def with_position(
    rows: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add each row's 0-based position in an ``order`` without ties."""
    numbered = materialize(with_ascending_id(rows, order, name), "positions")
    sizes = dict(numbered.groupBy(shiftright(name, _ROW_BITS)).count().collect())
    offsets = accumulate(
        (sizes.get(partition, 0) for partition in range(max(sizes, default=0))),
        initial=0,
    )
    id_gaps = ", ".join(
        f"{(partition << _ROW_BITS) - offset}L"
        for partition, offset in enumerate(offsets)
    )
    return numbered.withColumn(
        name, expr(f"{name} - array({id_gaps})[int(shiftright({name}, {_ROW_BITS}))]")
    )


def running_total(
    rows: DataFrame,
    group_keys: Sequence[str],
    order: Sequence[str],
    name: str,
    weight: str | None = None,
) -> DataFrame:
    """Add each row's running sum of ``weight`` within its group, or its 1-based position if no weight is given."""
    if isinstance(rows.schema[order[0]].dataType, NumericType):
        rows = with_quantile_block(rows, order[0], "_block")
    else:
        rows = materialize(
            with_range_block(rows, [*group_keys, *order], "_block"), "blocks"
        )
    return running_total_in_blocks(rows, group_keys, col("_block"), order, name, weight)


def running_total_in_blocks(
    rows: DataFrame,
    group_keys: Sequence[str],
    block: Column,
    order: Sequence[str],
    name: str,
    weight: str | None = None,
) -> DataFrame:
    """Add a ``running_total`` ordered by ``block`` and then ``order``, using evenly sized blocks from the caller."""
    rows = rows.withColumn("_block", struct(*group_keys, block.alias("_block")))
    weight_sum = F.sum(col(weight) if weight else lit(1))
    group_window = Window.partitionBy(
        *[f"_block.{column}" for column in group_keys]
    ).orderBy("_block")
    offsets = (
        rows.groupBy("_block")
        .agg(weight_sum.alias("_size"))
        .select(
            "_block",
            (F.sum("_size").over(group_window) - col("_size")).alias("_before"),
        )
    )
    block_window = (
        Window.partitionBy("_block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = rows.join(offsets, "_block").withColumn(
        name, col("_before") + weight_sum.over(block_window)
    )
    return totals.drop("_block", "_before")


def exact_median(rows: DataFrame, group_keys: Sequence[str], value: str) -> DataFrame:
    """Return each group's ``count`` of non-null values and ``median``, averaging the middle two for an even count."""
    counts = materialize(
        rows.filter(col(value).isNotNull()).groupBy(*group_keys, value).count(),
        "values",
    )
    ranked = running_total(counts, group_keys, [value], "_last", weight="count")
    totals = counts.groupBy(*group_keys).agg(F.sum("count").alias("_total"))
    return (
        join_on(ranked, totals, group_keys)
        .filter("_total / 2 BETWEEN _last - count AND _last")
        .groupBy(*group_keys)
        .agg(F.max("_total").alias("count"), avg(value).alias("median"))
    )

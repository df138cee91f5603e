"""Null-safe joins: a null key matches a null key, as it does throughout the survey data.

Unbounded inputs are never forced to broadcast. Spark broadcasts a side whose size is below its threshold;
otherwise it shuffles, and adaptive query execution splits the skewed partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    expr,
    first,
    lit,
    pmod,
    xxhash64,
)

from trawlhouse.operators.partitioning import estimated_bytes
from trawlhouse.schemas import unique_column_name
from trawlhouse.store.scratch import materialize

# Below this Parquet table size, no key fills a partition large enough to reach Spark's default skew threshold.
_SMALL_TABLE_BYTES = 32 * 1024 * 1024

_ID_BUCKETS = 2**23

# The column that holds the partition id of pre-partitioned rows.
TASK = "_task"


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    within: str = "",
    *,
    in_memory: bool = False,
) -> DataFrame:
    """Run a null-safe ``inner``, ``left``, ``semi`` or ``anti`` join, keeping one copy of each shared join key.

    Any other column name that both sides would contribute is rejected, as it would make the result ambiguous.
    ``within`` names a non-null column that matching rows share. Spark then partitions by that column alone, so a
    side that is bucketed by it needs no shuffle. If both sides have a ``TASK`` column, they are joined without a
    shuffle. Set ``in_memory`` to also skip the sort when each partition of the right side fits in memory.
    """
    copartitioned = TASK in left.columns and TASK in right.columns
    keys = [*keys, within] if within else keys
    data_keys, keys = keys, [*keys, TASK] if copartitioned else keys
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(
            f"Unsupported join type {how!r}; swap the sides or use full_join."
        )
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if how in ("inner", "left") and (
        ambiguous_columns := (left_types.keys() & right_types.keys()) - set(keys)
    ):
        raise ValueError(
            f"Both sides of the join have the columns {sorted(ambiguous_columns)}."
        )
    existing_columns, hash_columns = [*left_types, *right_types], []
    right_keys = {
        key: unique_column_name(f"_right_{key}", existing_columns) for key in keys
    }
    conditions = [f"{key} <=> {right_keys[key]}" for key in data_keys]
    if within:
        conditions = [
            f"{within} = {right_keys[within]}",
            f"least({', '.join(conditions)})",
        ]
    elif len(data_keys) > 1 and all(
        left_types[key] == right_types[key] for key in data_keys
    ):
        # Spark shuffles and sorts by one hash several times faster than by a dozen null-safe key columns.
        # The keys are still compared; least() acts as an AND that Spark does not turn into sort keys.
        hashes = [
            f"xxhash64({', '.join(side_keys)})"
            for side_keys in (data_keys, map(right_keys.get, data_keys))
        ]
        if copartitioned:
            # Store the hash in a column so that it is not recomputed for each comparison in the sort.
            hash_columns = [
                unique_column_name(name, existing_columns)
                for name in ("_left_hash", "_right_hash")
            ]
            left, right = (
                df.withColumn(name, xxhash64(*data_keys))
                for df, name in zip((left, right), hash_columns)
            )
        conditions = [
            " = ".join(hash_columns or hashes),
            f"least({', '.join(conditions)})",
        ]
    if copartitioned:
        # A few megabytes of Parquet can be millions of rows, which Spark would otherwise collect for a broadcast.
        right = right.hint("shuffle_hash" if in_memory else "merge")
        conditions.append(f"{TASK} = {right_keys[TASK]}")
    joined = left.join(
        right.withColumnsRenamed(right_keys), expr(" AND ".join(conditions)), how
    )
    return joined.drop(*right_keys.values(), *hash_columns)


def with_task_key(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the keys plus ``TASK`` if present, so that grouping pre-partitioned rows needs no shuffle."""
    return [*keys, TASK] if TASK in df.columns else [*keys]


def left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], hot_right: bool = False
) -> DataFrame:
    """Run a null-safe left join, in which Spark can split skewed partitions only on the left side.

    With ``hot_right``, union the unmatched left rows with an inner join, which can be split on both sides.
    """
    if hot_right:
        return union_by_name([join_on(left, right, keys), anti_join(left, right, keys)])
    return join_on(left, right, keys, "left")


def full_join(
    parents: DataFrame,
    children: DataFrame,
    keys: Sequence[str],
    hot_parents: bool = False,
) -> DataFrame:
    """Run a full outer join that stays parallel when one parent has a large share of the children.

    Spark can neither broadcast a full outer join nor split its skewed partitions. It can do both for a left
    join from the children, so this unions that join with the childless parents.
    """
    return union_by_name(
        [
            anti_join(parents, children, keys),
            left_join(children, parents, keys, hot_parents),
        ]
    )


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether one key holds more than about 0.1% of a large table, based on hash bucket counts."""
    if estimated_bytes(df) < _SMALL_TABLE_BYTES:
        return False
    bucket_counts = df.groupBy(pmod(xxhash64(*keys), 1000)).count()
    return bool(
        bucket_counts.selectExpr("max(count) > 2 * avg(count) + 100").first()[0]
    )


def with_group_totals(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add per-group aggregates to each row, allowing for heavily skewed groups.

    A window would send a whole group to one task, as would a join to an aggregate that is not materialized first.
    """
    return join_on(df, materialize(df.groupBy(*keys).agg(*aggregates), "totals"), keys)


def split_by_ids(
    df: DataFrame, ids: DataFrame, column: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``column`` may be in ``ids`` and definite non-matches.

    Only the ids' hash buckets are broadcast, and their number is bounded. More ids mean more false positives.
    """
    bucket = pmod(xxhash64(column), lit(_ID_BUCKETS))
    lookup = broadcast(ids.select(bucket.alias("_bucket")).distinct())
    return df.join(lookup, bucket == col("_bucket"), "semi"), df.join(
        lookup, bucket == col("_bucket"), "anti"
    )


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the left rows with no matching key on the right, deduplicating the right keys first."""
    return join_on(
        left, right.select(*with_task_key(right, keys)).distinct(), keys, "anti"
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_by_key(dfs: Iterable[DataFrame], keys: Sequence[str] = ()) -> DataFrame:
    """Merge DataFrames that have at most one row per key into one row per key, with a single shuffle."""
    combined = union_by_name(dfs)
    aggregates = [
        first(name, ignorenulls=True).alias(name)
        for name in combined.columns
        if name not in keys
    ]
    return combined.groupBy(*keys).agg(*aggregates)


def count_by_key(keys: Sequence[str], **dfs: DataFrame) -> DataFrame:
    """Count each DataFrame's rows per key, in a column named after its keyword argument; 0 if the key is absent."""
    combined = union_by_name(
        df.select(*keys, lit(side).alias("_side"))
        for side, df in enumerate(dfs.values())
    )
    counts = [
        count_if(col("_side") == side).alias(name) for side, name in enumerate(dfs)
    ]
    return combined.groupBy(*keys).agg(*counts)

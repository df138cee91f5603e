"""Partitioning helpers that keep all cores busy on small but compute-heavy inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame

_MEGABYTE = 1024 * 1024

# Approximate minimum split size that Spark uses when reading a Parquet table.
_BYTES_PER_TASK = 4 * _MEGABYTE


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, as shown by ``explain("cost")``, without reading any data."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_per_core(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into one partition per core. Spark will not coalesce these partitions."""
    return rows.repartition(_cores(rows), *keys)


def is_small(rows: DataFrame) -> bool:
    """Return whether scanning the rows would produce fewer tasks than there are cores."""
    return estimated_bytes(rows) < _cores(rows) * _BYTES_PER_TASK


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores before expensive work. Large inputs are not shuffled."""
    return repartition_per_core(rows, *keys) if is_small(rows) else rows


def gather_for_writing(rows: DataFrame, column: str) -> DataFrame:
    """Repartition for writing, so that a rare partition value gets one file and a skewed one gets many tasks."""
    if estimated_bytes(rows) < _MEGABYTE:
        # Rebalancing would coalesce so little data into one task, which would then open its files sequentially.
        return repartition_per_core(rows, column)
    return rows.hint("rebalance", column)


def _cores(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism

"""Bucketed level tables, so that fact tables can be rebuilt repeatedly without shuffling individuals.

Individuals and age readings, by far the largest tables, are bucketed by *cell*: a salted hash of the catch key. Joins
on the cell are therefore co-located. Skewed samples are salted by specimen ID into as many cells as needed, so even a
station or sample with a large share of all individuals is distributed across all buckets. Only rows with the same
individual key are guaranteed to share a cell.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from trawlhouse.functions.numbers import key_hash
from trawlhouse.operators.joins import join_on, count_by_key
from trawlhouse.schemas import CATCH_KEY, LEVELS, Level
from trawlhouse.session import run_together
from trawlhouse.sources.landing import CELL, BucketedCells, Levels
from trawlhouse.store.buckets import read_bucketed, write_bucketed

# Keep cells small: the join compares every individual with every age reading in the same cell.
CELL_ROWS = 64

# Target number of individuals and age readings per bucket, small enough for one task to sort and join in memory.
BUCKET_ROWS = 500_000

_BUCKETED_TABLES = ("individuals", "agedeterminations")
_SKEWED_SAMPLES_TABLE = "crowded_samples"


def write_bucketed_levels(
    levels: Levels, folder: str, buckets: int | None = None, cell_rows: int = CELL_ROWS
) -> None:
    """Write the five level tables to a new folder.

    ``buckets`` sets the join parallelism and is derived from the row count by default.
    """
    spark = levels.missions.sparkSession
    tables = levels.tables()
    if not buckets:
        row_count = sum(tables[name].count() for name in _BUCKETED_TABLES)
        buckets = max(
            math.ceil(row_count / BUCKET_ROWS), spark.sparkContext.defaultParallelism
        )
    sample_sizes_df = count_by_key(
        CATCH_KEY, **{name: tables[name] for name in _BUCKETED_TABLES}
    )
    cell_counts_df = sample_sizes_df.selectExpr(
        *CATCH_KEY,
        f"ceil(greatest({', '.join(_BUCKETED_TABLES)}) / {cell_rows}) AS _cells",
    )
    cell_counts_df.filter("_cells > 1").write.parquet(
        f"{folder}/{_SKEWED_SAMPLES_TABLE}"
    )
    skewed_df = spark.read.parquet(f"{folder}/{_SKEWED_SAMPLES_TABLE}")

    def write_table(name: str) -> None:
        if name in _BUCKETED_TABLES:
            salted_df = _assign_cells(
                tables[name],
                skewed_df,
                "pmod(xxhash64(specimenid), coalesce(_cells, 1))",
            )
            write_bucketed(salted_df, f"{folder}/{name}", CELL, buckets)
        else:
            tables[name].write.parquet(f"{folder}/{name}")

    run_together(spark, {name: partial(write_table, name) for name in tables})


def read_bucketed_levels(
    spark: SparkSession, folder: str, layout: Sequence[Level] = LEVELS
) -> Levels:
    """Read the tables written by ``write_bucketed_levels``.

    The result works like any other ``Levels``, and ``Facts`` uses its cells for bucketed joins.
    """
    bucketed = {
        name: read_bucketed(spark, f"{folder}/{name}") for name in _BUCKETED_TABLES
    }
    unbucketed = {
        level.table: spark.read.parquet(f"{folder}/{level.table}")
        for level in layout[: -len(_BUCKETED_TABLES)]
    }
    skewed_df = spark.read.parquet(f"{folder}/{_SKEWED_SAMPLES_TABLE}")
    replicate_to_cells = partial(
        _assign_cells,
        crowded=skewed_df,
        number="explode(sequence(0L, coalesce(_cells, 1) - 1))",
    )
    tables = unbucketed | {name: df.drop(CELL) for name, df in bucketed.items()}
    return Levels(
        **tables,
        layout=layout,
        cells=BucketedCells(**bucketed, in_all_cells=replicate_to_cells),
    )


def _assign_cells(rows: DataFrame, crowded: DataFrame, number: str) -> DataFrame:
    """Add the ``CELL`` column by hashing the catch key with a salt.

    ``crowded`` holds the cell count (``_cells``) of each skewed sample. ``number`` is the SQL expression for the salt.
    """
    salted_df = join_on(rows, crowded, CATCH_KEY, "left").withColumn(
        "_number", expr(number)
    )
    return salted_df.withColumn(CELL, key_hash([*CATCH_KEY, "_number"])).drop(
        "_cells", "_number"
    )

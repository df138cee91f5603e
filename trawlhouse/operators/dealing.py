"""Co-partition rows once into tasks of bounded size, so that joins and the write by year need no further shuffle.

Each year gets as many tasks as its row count requires, and small years share one. Within a year, a station's rows
from all levels are co-located in one task. Skewed stations are salted by sample and skewed samples by fish, with
their parent rows replicated, so only rows with the same fish key are guaranteed to be co-located.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from copy import copy
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    least,
    lit,
    when,
)

from trawlhouse.operators.joins import TASK, join_on, union_by_name
from trawlhouse.schemas import CATCH_KEY, FISH_KEY, KEY_TYPES, STATION_KEY
from trawlhouse.store.scratch import materialize

# A task can sort this many rows in memory, even at the full width of a fact table.
ROWS_PER_TASK = 400_000

# A station or sample counts as skewed if it has more than ROWS_PER_TASK / _PARTS_PER_TASK rows.
_PARTS_PER_TASK = 8

# Each batch rescans the level tables, so the number of batches must not grow with the row count.
_MAX_SPLITS = 3

_YEAR = f"coalesce(bigint(startyear), {2**31})"


class YearPartitioner:
    """Assigns consecutive tasks to each year based on ``year_sizes``, capping each task at roughly ``per_task``."""

    def __init__(self, year_sizes: Mapping[int, float], per_task: int, cores: int):
        self._full_rounds = int(sum(year_sizes.values()) / (per_task * cores))
        per_task = max(min(per_task, sum(year_sizes.values()) / cores), 1)
        self._firsts = {}
        self._spans = {}
        num_tasks = 0
        free_capacity = -1
        for year, size in sorted(
            year_sizes.items(), key=lambda entry: (-entry[1], entry[0])
        ):
            span = max(math.ceil(size / per_task), 1)
            if size > free_capacity:
                num_tasks = num_tasks + span
                free_capacity = per_task
            self._firsts[year], self._spans[year], free_capacity = (
                num_tasks - span,
                span,
                free_capacity - size,
            )
        self.count = max(num_tasks, 1)

    def portions(self) -> list[range]:
        """Split the tasks into a few batches, provided that each batch has enough rows to saturate all cores."""
        num_batches = max(min(self._full_rounds, self.count, _MAX_SPLITS), 1)
        return [
            range(*bounds)
            for bounds in pairwise(
                self.count * i // num_batches for i in range(num_batches + 1)
            )
        ]

    def halved(self, batches: Sequence[range]) -> Sequence[range]:
        """Split each of the ``batches`` in two, unless the whole input is too small to saturate the cores once."""
        if not self._full_rounds:
            return batches
        return [
            half
            for tasks in batches
            for half in (tasks[: len(tasks) // 2], tasks[len(tasks) // 2 :])
            if half
        ]

    def span(self, year: str) -> str:
        """Return a SQL expression for the number of tasks assigned to ``year``."""
        return _map_lookup_sql(
            {key: span for key, span in self._spans.items() if span > 1}, year, 1
        )

    def send(
        self, rows: DataFrame, year: str, offset_sql: str, batch: range | None = None
    ) -> DataFrame:
        """Shuffle each row to a ``TASK`` of its ``year``, chosen by ``offset_sql`` modulo the year's task count.

        If ``batch`` is given, rows for tasks outside it are filtered out before the shuffle.
        """
        task_sql = f"coalesce(int({_map_lookup_sql(self._firsts, year, 0)} + pmod({offset_sql}, {self.span(year)})), 0)"
        if batch is None:
            return rows.withColumn(TASK, expr(task_sql)).repartitionById(
                self.count, TASK
            )
        # Most rows can be filtered by year alone, which is much cheaper than computing their offset.
        task_bounds = {
            key: (first, first + self._spans[key] - 1)
            for key, first in self._firsts.items()
        }
        excluded_years = [
            key
            for key, (first, last) in task_bounds.items()
            if last < batch.start or first >= batch.stop
        ]
        included_years = [
            key
            for key, (first, last) in task_bounds.items()
            if first in batch and last in batch
        ]
        year_filter = when(expr(year).isin(excluded_years), False).when(
            expr(year).isin(included_years), True
        )
        rows = rows.filter(
            year_filter.otherwise(expr(f"{task_sql} IN ({', '.join(map(str, batch))})"))
        )
        return rows.withColumn(TASK, expr(task_sql)).repartitionById(len(batch), TASK)


def repartition_documents(
    rows: DataFrame, year: str, size: Column | None = None, per_task: int = 0
) -> DataFrame:
    """Repartition rows with a ``doc_id`` for writing by ``year``, limiting each task's ``size`` (default: row count).

    Spark's built-in rebalancing limits compressed bytes, which can take ten times as much memory to sort.
    """
    year_sql = _YEAR.replace("startyear", year)
    year_sizes = rows.groupBy(expr(year_sql)).agg(
        count("*") if size is None else coalesce(F.sum(size), lit(0))
    )
    partitioner = YearPartitioner(
        dict(year_sizes.collect()), per_task or ROWS_PER_TASK, _cores(rows)
    )
    return partitioner.send(rows, year_sql, "xxhash64(doc_id)").drop(TASK)


class SamplePartitioner:
    """Co-partitions catch samples, their ``child_tables`` (fish, readings) and their ``stations``.

    The partitioned tables have a ``TASK`` column. ``join_on`` joins two of them without a shuffle, and aggregating
    by keys that include this column needs no shuffle either.

    ``home`` is the co-location key, a subset of the station key that includes the year. Unless one of its values is
    skewed, all rows with the same value go to one task; ``keeps_homes_whole`` reports whether this holds.
    """

    def __init__(
        self,
        samples: DataFrame,
        *child_tables: DataFrame,
        stations: DataFrame | None = None,
        home: tuple[str, ...] = STATION_KEY,
    ):
        def select_keys(rows: DataFrame, *extra_exprs: str) -> DataFrame:
            hashes = (
                f"{_hash_sql(home)} AS home",
                f"{_hash_sql(STATION_KEY)} AS station",
            )
            return rows.selectExpr(f"{_YEAR} AS year", *hashes, *extra_exprs)

        def find_skewed_keys(rows: DataFrame, key: str) -> DataFrame | None:
            counts = (
                rows.groupBy(key)
                .agg(expr("count(is_below) AS rows"))
                .filter(f"rows > {skew_threshold}")
            )
            salt_counts = materialize(
                counts.selectExpr(
                    f"{key} AS _key", f"ceil(rows / {skew_threshold}) AS _ways"
                ),
                "crowded",
            )
            return None if salt_counts.isEmpty() else salt_counts

        skew_threshold = max(ROWS_PER_TASK // _PARTS_PER_TASK, 1)
        child_keys = [
            select_keys(rows, f"{_hash_sql(CATCH_KEY)} AS sample", "1 AS is_below")
            for rows in child_tables
        ]
        parent_keys = [
            select_keys(samples, "1 AS is_below"),
            *([] if stations is None else [select_keys(stations)]),
        ]
        key_counts = (
            union_by_name(parent_keys + child_keys).groupBy("year", "home").count()
        )
        year_stats = (
            key_counts.groupBy("year").agg(F.sum("count"), F.max("count")).collect()
        )
        max_key_rows = max((year_max for _, _, year_max in year_stats), default=0)
        self.keeps_homes_whole = max_key_rows <= skew_threshold
        self._fits_memory = max_key_rows <= ROWS_PER_TASK
        self._home = home if self.keeps_homes_whole else STATION_KEY
        self._tasks = YearPartitioner(
            {year: size for year, size, _ in year_stats}, ROWS_PER_TASK, _cores(samples)
        )
        self._stations = (
            None
            if self.keeps_homes_whole
            else find_skewed_keys(union_by_name(parent_keys + child_keys), "station")
        )
        self._samples = self._portion = None
        if child_keys and self._stations is not None:
            skewed_station_rows = union_by_name(child_keys).join(
                broadcast(self._stations), expr("station = _key"), "semi"
            )
            self._samples = find_skewed_keys(skewed_station_rows, "sample")

    def portions(self, halved: bool = False) -> list[SamplePartitioner]:
        """Return one partitioner per batch of tasks. Run sequentially, they need shuffle disk space for one batch only.

        With ``halved``, they need half that space but scan the level tables twice as often.
        """
        batches = (
            self._tasks.halved(self._tasks.portions())
            if halved
            else self._tasks.portions()
        )
        if len(batches) == 1:
            return [self]
        partitioners = [copy(self) for _ in batches]
        for partitioner, batch in zip(partitioners, batches):
            partitioner._portion = batch
        return partitioners

    @property
    def has_first_task(self) -> bool:
        """True if unbatched or for the first batch only, which can therefore handle any unpartitioned rows."""
        return self._portion is None or 0 in self._portion

    def join(
        self, left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join two co-partitioned tables, sorting only if the rows for one key might not fit in a task's memory."""
        return join_on(left, right, keys, how, in_memory=self._fits_memory)

    def fish(self, rows: DataFrame) -> DataFrame:
        """Partition rows with a fish key, assigning each row to exactly one task."""
        fish_salt_sql = f"pmod({_hash_sql(FISH_KEY)}, _sample_ways)"
        return self._send(
            self._with_sample_ways(rows), rows, self._sample_step(), fish_salt_sql
        )

    def samples(self, rows: DataFrame, copies: bool = True) -> DataFrame:
        """Send rows with a catch key to every task that may hold their fish, or only the first if not ``copies``."""
        salted = self._repeated(
            self._with_sample_ways(rows), "_sample_ways" if copies else "1"
        )
        return self._send(salted, rows, self._sample_step(), "_step")

    def stations(self, rows: DataFrame) -> DataFrame:
        """Replicate rows with a station key to every task that may hold their samples or fish."""
        return self._send(
            self._repeated(self._with_station_ways(rows), "2 * _station_ways - 1"),
            rows,
            "_step",
        )

    def in_crowded_stations(self, rows: DataFrame, skewed: bool = True) -> DataFrame:
        """Return the rows of skewed (salted) stations, or of all other stations if ``skewed`` is false."""
        return (
            self._with_station_ways(rows)
            .filter((col("_station_ways") > 1) == skewed)
            .select(*rows.columns)
        )

    def again(self, rows: DataFrame) -> DataFrame:
        """Restore the partitioning by ``TASK`` after rows have been stored or shuffled."""
        return rows.repartitionById(self._tasks.count, TASK)

    @staticmethod
    def _sample_step() -> str:
        return f"pmod({_hash_sql(CATCH_KEY)}, _station_ways)"

    def _with_station_ways(self, rows: DataFrame) -> DataFrame:
        return _with_salt_count(rows, self._stations, STATION_KEY, "_station_ways")

    def _with_sample_ways(self, rows: DataFrame) -> DataFrame:
        rows = _with_salt_count(
            self._with_station_ways(rows), self._samples, CATCH_KEY, "_sample_ways"
        )
        # Key hashes can collide across stations, and a sample must not spread to tasks without a replica of its station.
        return rows.withColumn("_sample_ways", least("_sample_ways", "_station_ways"))

    def _repeated(self, rows: DataFrame, num_replicas_sql: str) -> DataFrame:
        salts_sql = f"explode(sequence(0, least({num_replicas_sql}, {self._tasks.span(_YEAR)}) - 1))"
        return rows.withColumn(
            "_step", lit(0) if self._stations is None else expr(salts_sql)
        )

    def _send(self, salted: DataFrame, rows: DataFrame, *salt_exprs: str) -> DataFrame:
        offset_sql = " + ".join(
            [f"shiftright({_hash_sql(self._home)}, 2)", *salt_exprs]
        )
        return self._tasks.send(salted, _YEAR, offset_sql, self._portion).select(
            *rows.columns, TASK
        )


def _with_salt_count(
    rows: DataFrame, crowded: DataFrame | None, key: tuple[str, ...], name: str
) -> DataFrame:
    """Add the number of salt buckets for each row's ``key``. Skewed keys, at most a few per task, are broadcast."""
    if crowded is None:
        return rows.withColumn(name, lit(1))
    joined = rows.join(broadcast(crowded), expr(f"{_hash_sql(key)} = _key"), "left")
    return joined.select(*rows.columns, expr(f"coalesce(_ways, 1) AS {name}"))


def _hash_sql(key: tuple[str, ...]) -> str:
    """Return SQL that hashes a key, casting its columns so that the hash does not depend on integer width."""
    return (
        f"xxhash64({', '.join(f'cast({name} AS {KEY_TYPES[name]})' for name in key)})"
    )


def _map_lookup_sql(values: Mapping[int, int], key: str, default: int) -> str:
    entries = ", ".join(f"{year}L, {value}" for year, value in values.items())
    return (
        f"coalesce(try_element_at(map({entries}), {key}), {default})"
        if values
        else str(default)
    )


def _cores(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism

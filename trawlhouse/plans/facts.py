"""Build the four fact tables by joining the five levels across all years.

Joins are null-safe and nothing is deduplicated: a duplicate key at any level multiplies its child
rows. Each level is repartitioned once by year and station and joined within those partitions, so the
wide rows are never shuffled and are already clustered for writing by year. If a key is heavily
duplicated, the plan falls back to equivalent joins whose skew Spark can split on both sides.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit, when, xxhash64

from trawlhouse.operators import columns
from trawlhouse.operators.dealing import SamplePartitioner
from trawlhouse.operators.joins import (
    TASK,
    full_join,
    has_hot_key,
    join_on,
    left_join,
    union_by_name,
    anti_join,
)
from trawlhouse.operators.polygons import polygon_index
from trawlhouse.plans import enrich
from trawlhouse.plans.sizes import station_sizes
from trawlhouse.schemas import (
    CATCH_KEY,
    CATCHES,
    FACT_TABLES,
    FISH_KEY,
    INDIVIDUALS,
    LEVELS,
    MISSION_KEY,
    READINGS,
    STATION_KEY,
    STATIONS,
    Level,
)
from trawlhouse.session import run_together
from trawlhouse.sources import registers
from trawlhouse.sources.documents import scan_documents
from trawlhouse.sources.landing import CELL, Landing, Levels
from trawlhouse.store.scratch import dropping_shuffles, materialize

# The columns age readers use to identify a specimen. Readings are counted by these, not by the fish key.
SPECIMEN_LABEL = (
    "startyear",
    "platform",
    "serialnumber",
    "catchpartnumber",
    "specimenid",
)
_STATION_LABEL = tuple(name for name in SPECIMEN_LABEL if name in STATION_KEY)


def fact_columns(layout: Sequence[Level] = LEVELS) -> dict[str, tuple[str, ...]]:
    """Return the column names of the three joined fact tables."""
    missions, stations, catches, fish, readings = (level.fields for level in layout)
    joined_cols = (
        *missions,
        "missionid",
        "cruiseseriescode",
        *stations,
        "icesarea",
        "gearname",
        "gearcategory",
        *catches,
    )
    stnall_cols = (
        *CATCH_KEY,
        *(
            name
            for name in joined_cols
            if name not in ("purpose", "stationstarttime", "stationstoptime")
        ),
    )
    specimen_cols = (
        *(
            name
            for name in stnall_cols
            if name not in ("stationcomment", "catchcomment")
        ),
        "specimenid",
        *fish,
    )
    return {
        "stnall": stnall_cols,
        "indall": (*specimen_cols, *readings),
        "ageall": (*specimen_cols, "agedeterminationid", *readings, "numberofreads"),
    }


@dataclass(frozen=True)
class Lookups:
    """Lookup tables used to enrich missions and stations."""

    csindex: DataFrame
    gearindex: DataFrame
    polygons: DataFrame

    @classmethod
    def from_landing(cls, landing: Landing) -> Lookups:
        documents = landing["reference_documents"]
        return cls(
            registers.cruise_series_index(documents),
            registers.gear_index(documents),
            landing["area_polygons"],
        )


class Facts:
    """Lazily build fact tables from level tables, materializing shared intermediate results in scratch storage.

    Use ``tables`` to build complete tables. The properties do not materialize the stations, so a query that
    selects only a few columns benefits from column pruning.

    ``id_prefix`` is the prefix of every ``missionid`` (see ``enrich.mission_id``). ``convert_dates``
    parses the date strings of missions and age readings into dates.
    """

    def __init__(
        self,
        levels: Levels,
        lookups: Lookups,
        *,
        id_prefix: str | None = enrich.YEAR_PREFIX,
        convert_dates: bool = False,
    ):
        self._levels = levels
        self._lookups = lookups
        self._id_prefix = id_prefix
        self._convert_dates = convert_dates
        self._columns = fact_columns(levels.layout)
        self._hot_levels: dict[str, bool] = {}

    @classmethod
    def from_landing(cls, landing: Landing) -> Facts:
        """Create an instance from the level and lookup tables of a landing folder."""
        return cls(landing.levels(), Lookups.from_landing(landing))

    def tables(
        self,
        names: Sequence[str] = FACT_TABLES,
        *,
        include_levels: bool = False,
        drop_empty: bool = False,
    ) -> dict[str, DataFrame]:
        """Return fact tables by name (all four by default), computing the enriched stations only once.

        ``include_levels`` adds the four child levels as they were input to the joins. ``drop_empty`` removes
        columns that contain no values, at the cost of an extra pass over every table.
        """
        stations = self._prepare(names)
        builders = {
            "stnall": self._dealt_stnall,
            "indall": self._indall,
            "ageall": self._ageall,
        }
        tables = {
            name: self.mission if name == "mission" else builders[name](stations)
            for name in names
        }
        if include_levels:
            tables |= {
                "fishstation": self.stations,
                "catchsample": self._levels.catchsamples,
                "individual": self._levels.individuals,
                "agedetermination": self._readings,
            }
        return columns.drop_empty_columns(tables)[0] if drop_empty else tables

    def portions(self) -> dict[str, list[DataFrame]]:
        """Return the four ``tables``, splitting large ones into batches that a store can write sequentially.

        The levels are scanned once per batch, but only one batch's shuffle files are on disk at a time.
        Tables are returned in write order, so that the shuffles get smaller as the store uses more disk space.
        """
        stations = self._prepare(FACT_TABLES)

        def build_batches(
            build: Callable[..., DataFrame],
            partitioner: SamplePartitioner | None,
            halved: bool = False,
        ) -> list[DataFrame]:
            return [
                build(stations, batch)
                for batch in (partitioner.portions(halved) if partitioner else [None])
            ]

        return {
            "mission": [self.mission],
            "indall": build_batches(self._indall, self._deal),
            "ageall": build_batches(
                self._ageall,
                self._deal if self._counts_reads_in_place else None,
                halved=True,
            ),
            "stnall": build_batches(self._dealt_stnall, self._sample_deal, halved=True),
        }

    def is_gathered(self, name: str) -> bool:
        """Return whether a result of ``tables`` is clustered by year and can be written without repartitioning."""
        if name == "stnall":
            return self._sample_deal is not None
        return name in ("indall", "ageall") and self._deal is not None

    @cached_property
    def mission(self) -> DataFrame:
        """One row per mission, with its ID and cruise series."""
        missions = self._levels.missions
        ranked = missions if self._levels.gapless else enrich.rank_missions(missions)
        enriched = enrich.mission_table(ranked, self._lookups.csindex, self._id_prefix)
        return materialize(self._dated(enriched), "mission")

    @cached_property
    def stations(self) -> DataFrame:
        """All stations, enriched with timestamps, areas and gear."""
        area_index = polygon_index(self._lookups.polygons)
        return enrich.station_table(
            self._levels.fishstations, self._lookups.gearindex, area_index
        )

    @cached_property
    def mission_stations(self) -> DataFrame:
        """Stations left-joined to their missions, plus the missions that have no stations."""
        missions = self.mission.drop("purpose")
        # Enrichment never drops a station, so the anti join can use the raw stations.
        unmatched_missions = anti_join(missions, self._levels.fishstations, MISSION_KEY)
        return union_by_name(
            [unmatched_missions, left_join(self.stations, missions, MISSION_KEY)]
        )

    @cached_property
    def stnall(self) -> DataFrame:
        """The full outer join of missions, stations and catch samples."""
        return self._stnall(self.mission_stations)

    @cached_property
    def indall(self) -> DataFrame:
        """All fish whose catch sample has a species name, with their preferred age reading (1 by default)."""
        return self._indall(self.mission_stations)

    @cached_property
    def ageall(self) -> DataFrame:
        """All age readings, each with its fish (if present in ``indall``) and its specimen's ``numberofreads``."""
        return self._ageall(self.mission_stations)

    @cached_property
    def sizes(self) -> DataFrame:
        """Row counts per station key for each joined fact table, computed without building the tables."""
        return station_sizes(self._levels, self.mission_stations)

    def _prepare(self, names: Sequence[str]) -> DataFrame:
        """Compute the requested tables' shared inputs concurrently and return the materialized ``mission_stations``."""
        actions = {"stations": lambda: materialize(self.mission_stations, "stations")}
        if "ageall" in names:
            actions["readings"] = lambda: self._fish_readings
        elif "indall" in names:
            actions["fish"] = lambda: self._deal
        if "stnall" in names:
            actions["samples"] = lambda: self._sample_deal
        spark = self._levels.missions.sparkSession
        with dropping_shuffles(spark):
            return run_together(spark, actions)["stations"]

    def _stnall(self, stations: DataFrame) -> DataFrame:
        joined = full_join(
            stations,
            self._levels.catchsamples,
            STATION_KEY,
            self._has_many_copies(STATIONS),
        )
        return joined.select(*self._columns["stnall"])

    def _dealt_stnall(
        self, stations: DataFrame, batch: SamplePartitioner | None = None
    ) -> DataFrame:
        if not (partitioner := batch or self._sample_deal):
            return self._stnall(stations)
        samples = self._levels.catchsamples
        partitioned_samples = partitioner.samples(samples, copies=False)
        unskewed_stations = partitioner.stations(
            partitioner.in_crowded_stations(stations, False)
        )
        joined = partitioner.join(
            partitioned_samples, partitioner.stations(stations), STATION_KEY, "left"
        )
        parts = [joined, anti_join(unskewed_stations, partitioned_samples, STATION_KEY)]
        if partitioner.has_first_task:
            # A skewed station spans several partitions, so no single task can determine that it has no samples.
            parts.append(
                anti_join(
                    partitioner.in_crowded_stations(stations),
                    partitioner.in_crowded_stations(samples),
                    STATION_KEY,
                )
            )
        return union_by_name(parts).select(*self._columns["stnall"])

    def _indall(
        self, stations: DataFrame, batch: SamplePartitioner | None = None
    ) -> DataFrame:
        child_levels = self._levels.cells or self._levels
        fish = child_levels.individuals.fillna({"preferredagereading": 1})
        join_key = [*FISH_KEY, "preferredagereading"]
        readings = self._dated(child_levels.agedeterminations).withColumnRenamed(
            "agedeterminationid", "preferredagereading"
        )
        if partitioner := batch or self._deal:
            with_readings = partitioner.join(
                partitioner.fish(fish), partitioner.fish(readings), join_key, "left"
            )
            with_samples = partitioner.join(
                with_readings, partitioner.samples(self._named_catches), CATCH_KEY
            )
            return partitioner.join(
                with_samples, partitioner.stations(stations), STATION_KEY, "left"
            ).select(*self._columns["indall"])
        samples = left_join(
            self._named_catches, stations, STATION_KEY, self._has_many_copies(STATIONS)
        )
        if cells := self._levels.cells:
            with_readings = join_on(fish, readings, join_key, "left", within=CELL)
            joined = join_on(
                with_readings, cells.in_all_cells(samples), CATCH_KEY, within=CELL
            )
        else:
            joined = join_on(
                left_join(fish, readings, join_key, self._has_many_copies(READINGS)),
                samples,
                CATCH_KEY,
            )
        return joined.select(*self._columns["indall"])

    def _ageall(
        self, stations: DataFrame, batch: SamplePartitioner | None = None
    ) -> DataFrame:
        readings = self._dealt_readings(batch) if batch else self._fish_readings
        readings = readings.withColumn("_has_fish", isnotnull("commonname"))
        stations = stations.withColumn("_has_fish", lit(True))
        join_key = [*STATION_KEY, "_has_fish"]
        if self._counts_reads_in_place:
            partitioner = batch or self._deal
            joined = partitioner.join(
                readings, partitioner.stations(stations), join_key, "left"
            )
            reading_count = count("*").over(
                Window.partitionBy("_label", *SPECIMEN_LABEL, TASK)
            )
            with_counts = joined.withColumn(
                "_label", xxhash64(*SPECIMEN_LABEL)
            ).withColumn("numberofreads", reading_count)
            return with_counts.select(*self._columns["ageall"])
        if partitioner := self._deal:
            readings = partitioner.again(readings)
            stations = partitioner.stations(stations)
            partial_counts = (
                join_on(readings, stations, join_key, "left")
                .groupBy(*SPECIMEN_LABEL, TASK)
                .count()
            )
            # Pre-aggregation leaves at most one row per label and task, so the window stays small even for hot labels.
            total = F.sum("count").over(
                Window.partitionBy(xxhash64(*SPECIMEN_LABEL), *SPECIMEN_LABEL)
            )
            counts = partial_counts.select(
                *SPECIMEN_LABEL, TASK, total.alias("numberofreads")
            ).filter("numberofreads > 1")
            with_counts = join_on(
                readings, partitioner.again(counts), SPECIMEN_LABEL, "left"
            ).fillna({"numberofreads": 1})
            return join_on(with_counts, stations, join_key, "left").select(
                *self._columns["ageall"]
            )
        # Each reading counts once per matching station row, so only the few duplicate keys need a multiplier.
        duplicate_keys = (
            stations.groupBy(*join_key)
            .agg(count("*").alias("_rows"))
            .filter("_rows > 1")
        )
        reading_count = expr("sum(coalesce(_rows, 1)) AS numberofreads")
        # Aggregate and join back, because a window would send all rows for a label to a single task.
        counts = (
            join_on(readings, duplicate_keys, join_key, "left")
            .groupBy(*SPECIMEN_LABEL)
            .agg(reading_count)
        )
        with_counts = join_on(readings, counts, SPECIMEN_LABEL, "left")
        return left_join(
            with_counts, stations, join_key, self._has_many_copies(STATIONS)
        ).select(*self._columns["ageall"])

    @cached_property
    def _fish_readings(self) -> DataFrame:
        if cells := self._levels.cells:
            fish = join_on(
                cells.individuals,
                cells.in_all_cells(self._named_catches),
                CATCH_KEY,
                within=CELL,
            )
            readings = join_on(
                self._dated(cells.agedeterminations),
                fish,
                FISH_KEY,
                "left",
                within=CELL,
            )
            return materialize(readings.drop(CELL), "readings")
        if partitioner := self._deal:
            if self._counts_reads_in_place:
                return self._dealt_readings(partitioner)
            # Clustering rows by sample greatly improves compression.
            sample_hash = xxhash64(*CATCH_KEY)
            batches = map(self._dealt_readings, partitioner.portions())
            return union_by_name(
                materialize(df.sortWithinPartitions(sample_hash), "readings")
                for df in batches
            )
        fish = join_on(self._levels.individuals, self._named_catches, CATCH_KEY)
        is_skewed = self._has_many_copies(INDIVIDUALS) or self._has_many_copies(CATCHES)
        return materialize(
            left_join(self._readings, fish, FISH_KEY, is_skewed), "readings"
        )

    def _dealt_readings(self, partitioner: SamplePartitioner) -> DataFrame:
        fish = partitioner.join(
            partitioner.fish(self._levels.individuals),
            partitioner.samples(self._named_catches),
            CATCH_KEY,
        )
        return join_on(partitioner.fish(self._readings), fish, FISH_KEY, "left")

    @property
    def _counts_reads_in_place(self) -> bool:
        """Whether all readings with the same specimen label are co-located in one partition."""
        return self._deal is not None and self._deal.keeps_homes_whole

    @cached_property
    def _deal(self) -> SamplePartitioner | None:
        """The partitioner, or None if the levels are already bucketed or a key has too many duplicates for one task."""
        levels = self._levels
        if levels.cells or any(
            map(self._has_many_copies, (STATIONS, CATCHES, INDIVIDUALS, READINGS))
        ):
            return None
        child_tables = levels.individuals, levels.agedeterminations
        return SamplePartitioner(
            levels.catchsamples,
            *child_tables,
            stations=levels.fishstations,
            home=_STATION_LABEL,
        )

    @cached_property
    def _sample_deal(self) -> SamplePartitioner | None:
        if self._has_many_copies(STATIONS) or self._has_many_copies(CATCHES):
            return None
        return SamplePartitioner(
            self._levels.catchsamples, stations=self._levels.fishstations
        )

    @cached_property
    def _named_catches(self) -> DataFrame:
        return self._levels.catchsamples.filter("commonname IS NOT NULL").drop(
            "catchcomment"
        )

    @cached_property
    def _readings(self) -> DataFrame:
        return self._dated(self._levels.agedeterminations)

    def _has_many_copies(self, level: Level) -> bool:
        """Return whether any of the level's own keys has so many duplicates that joins to it need skew handling."""
        if level.table not in self._hot_levels:
            self._hot_levels[level.table] = has_hot_key(
                self._levels.tables()[level.table], level.key
            )
        return self._hot_levels[level.table]

    def _dated(self, df: DataFrame) -> DataFrame:
        return columns.convert_dates(df) if self._convert_dates else df


def parse_facts(
    documents: DataFrame, lookups: Lookups, layout: Sequence[Level] = LEVELS, **options
) -> Facts:
    """Parse raw survey documents into ``Facts`` without using a store. ``options`` are passed to ``Facts``."""
    return Facts(scan_documents(documents, layout).levels(), lookups, **options)


def excluded_individuals(catches: DataFrame, individuals: DataFrame) -> DataFrame:
    """Return the fish excluded from ``indall``, with a ``reason`` of 'no_catch' or 'no_species'."""
    name_counts = catches.groupBy(*CATCH_KEY).agg(count("commonname").alias("_names"))
    reason = when(col("_names").isNull(), "no_catch").when(
        col("_names") == 0, "no_species"
    )
    return (
        join_on(individuals, name_counts, CATCH_KEY, "left")
        .select(*individuals.columns, reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )

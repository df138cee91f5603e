"""Storage layouts and optimizations must match the unoptimized results and measurably reduce work."""

from __future__ import annotations

import random
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import rand

from tests.source import make_level_row, landing
from tests.support import (
    get_executed_plan,
    make_df,
    force_shuffle_partitions,
    collect_sorted_rows,
)
from tests.untidy import write_messy_landing_tables
from trawlhouse import Facts, Landing, Lookups, Store
from trawlhouse.analysis.explore import FacetFilter
from trawlhouse.functions.geo import z_order_index
from trawlhouse.operators import partitioning
from trawlhouse.operators.copies import deduplicate_by_id
from trawlhouse.plans import facets
from trawlhouse.sources.bucketed_levels import (
    read_bucketed_levels,
    write_bucketed_levels,
)


def get_shuffled_columns(df: DataFrame) -> set[str]:
    """Return the columns that pass through any exchange in the DataFrame's physical plan."""

    def collect_columns(node) -> set[str]:
        columns = (
            set(node.schema().fieldNames()) if "Exchange" in node.nodeName() else set()
        )
        return columns.union(
            *[
                collect_columns(node.children().apply(index))
                for index in range(node.children().size())
            ]
        )

    return collect_columns(df._jdf.queryExecution().executedPlan().executedPlan())


class TestCopies:
    @pytest.fixture
    def stored(self, spark, tmp_path, monkeypatch):
        """Return Parquet data with duplicate IDs within and across files, including at high row indexes."""
        monkeypatch.setattr(partitioning, "_BYTES_PER_TASK", 1)
        ids_df = spark.range(0, 140_000, 1, 2).selectExpr(
            "nullif(id * id % 50021, 1) AS id"
        )
        ids_df.selectExpr("id", "string(id) AS body").write.parquet(
            str(tmp_path / "rows with spaces")
        )
        return spark.read.parquet(str(tmp_path / "rows with spaces"))

    @pytest.mark.parametrize("max_bitmaps", [100, 1])
    def test_deduplicates_with_bitmaps_or_shuffle_fallback(self, stored, max_bitmaps):
        deduplicated_df = deduplicate_by_id(stored, "id", max_bitmaps)
        assert ("Exchange hashpartitioning" in get_executed_plan(deduplicated_df)) == (
            max_bitmaps == 1
        )
        assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
            stored.distinct()
        )

    def test_deduplicates_rows_with_same_file_position(self, stored):
        exploded_df = stored.filter("id < 500").selectExpr(
            "explode(array(id, id + 1)) AS id"
        )
        for df in (
            exploded_df,
            stored.filter("id < 500").union(stored.filter("id < 900")),
        ):
            assert collect_sorted_rows(
                deduplicate_by_id(df, "id")
            ) == collect_sorted_rows(df.distinct())


def test_bucketed_levels_match_unbucketed_facts_without_shuffling_skewed_individuals(
    spark, tmp_path
):
    hot_sample_keys = [(1, 1, 1, specimen) for specimen in range(3000)]
    other_keys = list(product([1], [1, 2, 3, None], [2, None], [1, None]))
    aged_keys = [*hot_sample_keys[::2], *other_keys, (1, 1, 1, -1)]
    source = landing(
        missions=[make_level_row(1, mission_seq=1)],
        fishstations=[make_level_row(1, serial) for serial in (1, 2, 2, None)],
        catchsamples=[
            make_level_row(*key[:3], commonname="cod")
            for key in [hot_sample_keys[0], *other_keys[2:]]
        ],
        individuals=[
            make_level_row(*key, length=0.5)
            for key in hot_sample_keys + other_keys + other_keys[::3]
        ],
        agedeterminations=[
            make_level_row(*key, reading, age=3)
            for key in aged_keys
            for reading in (1, 2)
        ],
    )
    write_bucketed_levels(
        source.levels(), folder := str(tmp_path / "it's bucketed"), buckets=8
    )
    assert spark.sql("SHOW TABLES LIKE 'trawlhouse*'").count() == 0
    rows_per_bucket = [
        pq.read_metadata(path).num_rows
        for path in Path(folder, "individuals").glob("*.parquet")
    ]
    assert len(rows_per_bucket) == 8 and max(rows_per_bucket) < len(hot_sample_keys) / 3
    with force_shuffle_partitions():
        bucketed = Facts(
            read_bucketed_levels(spark, folder), Lookups.from_landing(source)
        )
        unbucketed = Facts.from_landing(source)
        assert "specimenid" in get_shuffled_columns(
            unbucketed.indall
        ) - get_shuffled_columns(bucketed.indall)
        assert collect_sorted_rows(bucketed.indall) == collect_sorted_rows(
            unbucketed.indall
        )
        assert collect_sorted_rows(bucketed.ageall) == collect_sorted_rows(
            unbucketed.ageall
        )
    with pytest.raises(AnalysisException, match="already"):
        write_bucketed_levels(source.levels(), folder)


def test_yearly_stats_from_sizes_match_joined_facts(spark, tmp_path):
    write_messy_landing_tables(tmp_path, seed=11)
    facts = Facts.from_landing(Landing(spark, str(tmp_path)))
    expected_df = facets.year_figures(facts.stnall, facts.indall).fillna(
        0, ["nmeasured"]
    )
    assert collect_sorted_rows(
        facets.yearly_stats_from_sizes(facts.sizes)
    ) == collect_sorted_rows(expected_df)


def test_counts_extreme_join_fanout_without_materializing_it(spark):
    levels = {
        "fishstations": make_level_row(1, 1),
        "catchsamples": make_level_row(1, 1, 1, commonname="cod"),
    }
    levels |= {
        "individuals": make_level_row(1, 1, 1, 1),
        "agedeterminations": make_level_row(1, 1, 1, 1, 1),
    }
    facts = Facts.from_landing(
        landing(**{name: [row] * 1000 for name, row in levels.items()})
    )
    assert collect_sorted_rows(
        facts.sizes, "stnall_rows", "indall_rows", "ageall_rows"
    ) == [(10**6, 10**12, 10**12)]


def test_z_order_index_interleaves_coordinate_bits():
    coordinates = [
        (-180, -90),
        (180, 90),
        (500, -90),
        (-180, 90),
        (0.01, -90),
        (None, 5),
    ]
    actual = (
        make_df("x double, y double", *coordinates)
        .select(z_order_index("x", "y"))
        .collect()
    )
    assert [z_index for (z_index,) in actual] == [
        0,
        0xFFFFFFFF,
        0xAAAAAAAA,
        0x55555555,
        0x80000002,
        None,
    ]


def test_spatial_filter_prunes_row_groups(spark, tmp_path):
    rng = random.Random(0)
    rows = [(2020, rng.uniform(-30, 60), rng.uniform(50, 82)) for _ in range(50_000)]
    stations_df = make_df(
        "startyear int, longitudestart double, latitudestart double", *rows
    )
    stored_df = Store(spark, tmp_path, row_group_rows=500).save(
        "stations", stations_df, "startyear"
    )
    filtered_df = FacetFilter(longitudes=(5, 15), latitudes=(60, 65)).apply(stored_df)
    assert len(filtered_df.collect()) == sum(
        5 <= lon <= 15 and 60 <= lat <= 65 for _, lon, lat in rows
    )
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < len(rows) / 8


def test_snapshot_row_count_runs_no_spark_jobs(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.save("codes", spark.range(3))
    empty_df = spark.range(9).join(spark.range(9).filter(rand(0) > 2), "id")
    with store.transaction() as txn:
        txn.overwrite("many", spark.range(1000).repartition(7))
        for name in ("codes", "absent"):
            txn.overwrite(name, empty_df, unless_empty=True)
        txn.overwrite("empty", spark.range(9).limit(0))
    spark.sparkContext.setJobGroup("counting", "")
    row_counts = {
        name: store.snapshot().row_count(name) for name in store.snapshot().tables
    }
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert spark.sparkContext.statusTracker().getJobIdsForGroup("counting") == []
    assert row_counts == {"codes": 3, "many": 1000, "empty": 0}

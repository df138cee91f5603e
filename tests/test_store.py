"""Tests for atomic multi-table transactions on year-partitioned tables backed by immutable files."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import raise_error

from tests.support import make_df, collect_sorted_rows
from trawlhouse.errors import ConcurrentWriteError, NewColumnsError, TrawlhouseError
from trawlhouse.store import Store
from trawlhouse.store.scratch import (
    create_scratch_folder,
    scratch_scope,
    get_shared_root,
)


def values(*rows):
    return make_df("year int, value string", *rows)


@pytest.fixture
def store(spark, tmp_path):
    store = Store(spark, tmp_path)
    with store.transaction() as txn:
        for name in ("a", "b"):
            txn.overwrite(name, values((2020, "old"), (2021, "old")), by_year="year")
    return store


def test_replace_years_preserves_other_years_and_earlier_snapshots(store):
    before = store.snapshot()
    with store.transaction() as txn:
        txn.replace_years("a", values((2020, "new"), (2020, "new")), [2020], "year")
        txn.replace_years("b", values(), [2020], "year")
        txn.stage()
        assert store.snapshot() == before
    assert collect_sorted_rows(store.read("a")) == [
        (2020, "new"),
        (2020, "new"),
        (2021, "old"),
    ]
    assert collect_sorted_rows(store.read("b")) == [(2021, "old")]
    assert store.snapshot().paths("a", [2021]) == before.paths("a", [2021])
    assert collect_sorted_rows(store.snapshot(before.version).read("a")) == [
        (2020, "old"),
        (2021, "old"),
    ]


def test_failed_write_leaves_all_tables_unchanged(store):
    before = store.snapshot()
    failing_df = before.read("b", [2020]).withColumn("value", raise_error("no good"))
    with pytest.raises(PySparkException, match="no good"), store.transaction() as txn:
        txn.replace_years("a", values((2020, "new")), [2020], "year")
        txn.replace_years("b", failing_df, [2020], "year")
    assert store.snapshot() == before


def test_replace_years_rejects_rows_from_other_years(store):
    with pytest.raises(TrawlhouseError, match="2021"), store.transaction() as txn:
        txn.replace_years("a", values((2021, "stray")), [2020], "year")


def test_append_resolves_columns_by_name(store):
    with store.transaction() as txn:
        txn.append("c", make_df("other int"))
    assert "c" not in store.snapshot()
    with store.transaction() as txn:
        txn.append("c", make_df("first bigint, second string", (1, "x")))
        txn.append("c", make_df("second string, first int", ("y", 2)))
        txn.append("c", make_df("second string", ("z",)))
        txn.append("c", make_df("unknown int"))
    with pytest.raises(
        NewColumnsError, match="Table c .* third"
    ), store.transaction() as txn:
        txn.append("c", make_df("first int, third int", (4, 4)))
    assert collect_sorted_rows(store.read("c")) == [(None, "z"), (1, "x"), (2, "y")]


def test_second_concurrent_commit_fails(store):
    with pytest.raises(ConcurrentWriteError), store.transaction() as outer_txn:
        outer_txn.remove_years("a", [2020])
        with store.transaction() as inner_txn:
            inner_txn.remove_years("a", [2021])
    assert store.snapshot().years("a") == {2020}


def test_newest_version_increments_with_each_commit(spark, tmp_path):
    store = Store(spark, tmp_path)
    for version in range(20):
        assert store.newest_version() == version
        with store.transaction():
            pass


def test_compaction_preserves_rows_and_leaves_old_folders_unused(store):
    with store.transaction() as txn:
        txn.append("a", values((2020, "more"), (None, "undated")))
    before = store.snapshot()
    store.compact("a")
    assert collect_sorted_rows(store.read("a")) == collect_sorted_rows(before.read("a"))
    assert len(store.snapshot().paths("a", [2020])) == 1
    assert store.unused_folders() == sorted(before.paths("a", [2020]))


def test_unused_folders_lists_only_uncommitted_writes(store):
    (Path(store.root) / "my notes").mkdir()
    with pytest.raises(KeyboardInterrupt), store.transaction() as txn:
        txn.overwrite("c", values((2020, "never committed")))
        uncommitted_paths = txn.stage().paths("c")
        raise KeyboardInterrupt
    assert store.unused_folders() == uncommitted_paths


def test_rejected_replacement_preserves_existing_partitions(store):
    with store.transaction() as txn, pytest.raises(NewColumnsError):
        txn.replace_years(
            "a", make_df("year int, other int", (2020, 1)), [2020], "year"
        )
    assert store.snapshot().years("a") == {2020, 2021}


def test_views_prune_partitions_and_are_read_only(spark, store):
    assert store.snapshot().register_views() == ["a", "b"]
    query = spark.sql("SELECT value FROM a WHERE year = 2021")
    assert collect_sorted_rows(query) == [("old",)]
    assert (
        "PartitionFilters: [isnotnull(year"
        in spark.sql("EXPLAIN SELECT * FROM a WHERE year = 2021").first()[0]
    )
    with pytest.raises(AnalysisException):
        spark.sql("INSERT INTO a VALUES (2022, 'x')")


def test_scratch_folders_use_shared_root_and_are_deleted_on_scope_exit(spark):
    outer_path = create_scratch_folder(spark, "outer")
    with scratch_scope():
        inner_path = create_scratch_folder(spark, "inner")
    assert inner_path.startswith(get_shared_root(spark))
    assert Path(outer_path.removeprefix("file:")).exists()
    assert not Path(inner_path.removeprefix("file:")).exists()

"""Large fact tables are joined and written in batches to limit the disk space used by shuffle files."""

from __future__ import annotations

from pathlib import Path
from unittest import mock

import pytest

from tests.support import collect_sorted_rows, get_shuffle_bytes
from tests.test_dealing import make_skewed_landing
from trawlhouse import Facts, Store
from trawlhouse.operators import dealing
from trawlhouse.operators.dealing import YearPartitioner
from trawlhouse.operators.joins import union_by_name
from trawlhouse.store import Transaction


def test_batches_cover_all_partitions_and_batch_count_is_bounded():
    for row_count, expected_batches in ((0, 1), (700, 1), (1000, 2), (10**6, 3)):
        partitioner = YearPartitioner(
            {2020: row_count, 2021: row_count // 10}, per_task=100, cores=4
        )
        assert len(partitioner.portions()) == expected_batches
        assert [
            partition for batch in partitioner.portions() for partition in batch
        ] == list(range(partitioner.count))


@pytest.mark.parametrize(
    ("rows_per_task", "names"),
    [(40, ["stnall", "indall", "ageall"]), (20_000, ["ageall"])],
)
def test_union_of_batches_matches_unbatched_joins(monkeypatch, rows_per_task, names):
    def split_into_two_batches(partitioner: YearPartitioner) -> list[range]:
        return [
            range(partitioner.count // 2),
            range(partitioner.count // 2, partitioner.count),
        ]

    monkeypatch.setattr(dealing, "ROWS_PER_TASK", rows_per_task)
    monkeypatch.setattr(dealing, "_cores", lambda df: 4)
    monkeypatch.setattr(YearPartitioner, "portions", split_into_two_batches)
    batches = Facts.from_landing(make_skewed_landing()).portions()
    with mock.patch.object(Facts, "_has_many_copies", return_value=True):
        expected = Facts.from_landing(make_skewed_landing()).tables(names)
    for name in names:
        assert (
            collect_sorted_rows(union_by_name(batches[name]))
            == collect_sorted_rows(expected[name])
            != []
        )


def test_batch_shuffles_only_its_own_rows(monkeypatch):
    def measure_shuffle_bytes(partitioner: dealing.SamplePartitioner) -> int:
        (partitioned_df := partitioner.fish(levels.individuals)).collect()
        return get_shuffle_bytes(partitioned_df)

    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 40)
    monkeypatch.setattr(dealing, "_cores", lambda df: 2)
    levels = make_skewed_landing().levels()
    full_partitioner = dealing.SamplePartitioner(
        levels.catchsamples, levels.individuals
    )
    assert (
        max(map(measure_shuffle_bytes, full_partitioner.portions()))
        < measure_shuffle_bytes(full_partitioner) / 2
    )


def test_batches_clean_up_shuffle_files_and_commit_atomically(
    spark, tmp_path, monkeypatch
):
    local_dirs = list(
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    def write_and_record_state(*args) -> list[str]:
        parts = original_write(*args)
        states.append((list_shuffle_files() - existing_files, store.newest_version()))
        return parts

    existing_files = list_shuffle_files()
    states = []
    original_write = Transaction._write_portion
    store = Store(spark, tmp_path)
    monkeypatch.setattr(Transaction, "_write_portion", write_and_record_state)
    df = spark.range(100).selectExpr("id", "int(2020 + id % 3) AS startyear")
    batches = [
        df.filter(predicate).repartition(3, "startyear")
        for predicate in ("id < 50", "id >= 50")
    ]
    with store.transaction() as txn:
        txn.overwrite("indall", batches, "startyear", gathered=True)
    assert states == [(set(), 0)] * 2
    assert collect_sorted_rows(store.read("indall")) == collect_sorted_rows(df)

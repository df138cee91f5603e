"""Tests that writes are ordered and batched so shuffles shrink as the store grows, limiting peak disk usage."""

from __future__ import annotations

from tests.support import collect_sorted_rows
from tests.test_dealing import make_skewed_landing
from trawlhouse import Facts, Store
from trawlhouse.operators import dealing
from trawlhouse.operators.dealing import YearPartitioner
from trawlhouse.store import Transaction, tables


def test_halved_batches_cover_all_partitions_and_small_inputs_are_not_split():
    for row_count, expected_batch_count in (
        (0, 1),
        (300, 1),
        (700, 2),
        (1000, 4),
        (10**6, 6),
    ):
        partitioner = YearPartitioner(
            {2020: row_count, 2021: row_count // 10}, per_task=100, cores=4
        )
        batches = partitioner.halved(partitioner.portions())
        assert len(batches) == expected_batch_count
        assert [partition_id for batch in batches for partition_id in batch] == list(
            range(partitioner.count)
        )


def test_indall_is_first_large_table_and_later_tables_use_smaller_batches(monkeypatch):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 40)
    monkeypatch.setattr(dealing, "_cores", lambda df: 1)
    monkeypatch.setattr(Facts, "_counts_reads_in_place", True)
    for method_name in ("_indall", "_ageall", "_dealt_stnall"):
        monkeypatch.setattr(Facts, method_name, lambda facts, stations, batch: batch)
    facts = Facts.from_landing(make_skewed_landing())
    batches = facts.portions()
    assert list(batches) == ["mission", "indall", "ageall", "stnall"]
    assert (len(batches["indall"]), len(batches["ageall"])) == (3, 6)
    assert len(batches["stnall"]) > len(facts._sample_deal.portions())


def test_prepartitioned_tables_are_written_in_order_regardless_of_thread_scheduling(
    spark, tmp_path, monkeypatch
):
    def run_in_reverse(spark, actions):
        return {name: actions[name]() for name in reversed(actions)}

    def write_spy(txn: Transaction, name: str) -> list[str]:
        write_order.append(name)
        return original_write(txn, name)

    write_order = []
    original_write = Transaction._write
    store = Store(spark, tmp_path)
    monkeypatch.setattr(tables, "run_together", run_in_reverse)
    monkeypatch.setattr(Transaction, "_write", write_spy)
    df = spark.range(4).selectExpr("id", "2020 AS startyear")
    with store.transaction() as txn:
        for name in ("indall", "ageall", "stnall"):
            txn.overwrite(name, df, "startyear", gathered=True)
    assert write_order == ["indall", "ageall", "stnall"]
    assert all(
        collect_sorted_rows(store.read(name)) == collect_sorted_rows(df)
        for name in write_order
    )

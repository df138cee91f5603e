"""Tests that a transaction keeps shuffle files for only one large table at a time and cleans them all up."""

from __future__ import annotations

from pathlib import Path

from trawlhouse import Store
from trawlhouse.store import Transaction


def test_shuffle_files_of_prepartitioned_table_are_deleted_before_next_write(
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

    def write_spy(txn: Transaction, name: str) -> list[str]:
        events.append(("begun", list_shuffle_files() - existing_files))
        parts = original_write(txn, name)
        events.append(("ended", list_shuffle_files() - existing_files))
        return parts

    existing_files = list_shuffle_files()
    events = []
    original_write = Transaction._write
    store = Store(spark, tmp_path)
    monkeypatch.setattr(Transaction, "_write", write_spy)
    df = (
        spark.range(1000)
        .selectExpr("id", "int(2020 + id % 3) AS startyear")
        .repartition(3, "startyear")
    )
    with store.transaction() as txn:
        for name in ("stnall", "indall"):
            txn.overwrite(name, df, "startyear", gathered=True)
    assert events == [("begun", set()), ("ended", set())] * 2
    assert (
        store.read("stnall").count()
        == store.read("indall").count()
        == df.count()
        == 1000
    )

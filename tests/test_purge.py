"""Test that a purge deletes only obsolete files written by the current run."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest

from tests.support import make_df, collect_sorted_rows
from trawlhouse.jobs.reports import scan_data_file_years
from trawlhouse.store import Store
from trawlhouse.store.retention import WriteFolder


def values(*years: int | None):
    return make_df("year int, value string", *[(year, "some") for year in years])


def get_data_file_mtimes(folder: str) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in Path(folder).rglob("part-*.parquet")
    }


def get_active_file_mtimes(store: Store) -> dict[Path, int]:
    snapshot = store.snapshot()
    folders = [folder for name in snapshot.tables for folder in snapshot.paths(name)]
    return {
        path: mtime
        for folder in folders
        for path, mtime in get_data_file_mtimes(folder).items()
    }


@pytest.fixture
def store(spark, tmp_path):
    """Return a store with a replaced year, a removed year, an overwritten table and a failed write."""
    store = Store(spark, tmp_path / "store")
    with store.transaction() as txn:
        txn.overwrite("yearly", values(2019, 2020, 2021, None), "year")
        txn.overwrite("plain", values(1))
    with store.transaction() as txn:
        txn.remove_years("yearly", [2019])
        txn.replace_years("yearly", values(2020, 2020), [2020], "year")
        txn.overwrite("plain", values(2))
    with pytest.raises(KeyboardInterrupt), store.transaction() as txn:
        txn.append("yearly", values(2022))
        txn.stage()
        raise KeyboardInterrupt
    return store


def test_keeps_only_active_files_without_rewriting_them(spark, store):
    snapshot_before = store.snapshot()
    active_mtimes = get_active_file_mtimes(store)
    assert scan_data_file_years(store, "yearly").count() == 7
    report = Store(spark, f"file:{store.root}/").purge()
    assert len(report.deleted) == 4 and report.left == []
    assert (
        store.snapshot() == snapshot_before
        and get_data_file_mtimes(store.root) == active_mtimes
    )
    assert collect_sorted_rows(
        scan_data_file_years(store, "yearly")
    ) == collect_sorted_rows(store.read("yearly"), "year")
    assert store.purge().deleted == []


def test_retained_versions_remain_readable(store):
    assert len(store.purge(keep_versions=2).deleted) == 1
    assert store.snapshot(1).read("yearly").count() == 4


def test_interrupted_purge_keeps_active_files_and_completes_on_rerun(
    store, monkeypatch
):
    active_mtimes = get_active_file_mtimes(store)
    original_clear = WriteFolder._clear

    def clear_and_interrupt(*args) -> None:
        original_clear(*args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(WriteFolder, "_clear", clear_and_interrupt)
        store.purge()
    assert active_mtimes.items() < get_data_file_mtimes(store.root).items()
    assert (
        store.purge().left == [] and get_data_file_mtimes(store.root) == active_mtimes
    )


def test_skips_in_progress_writes_and_rebuilds_and_deletes_superseded_files(store):
    with store.transaction() as txn:
        txn.append("yearly", values(2023))
        staged_paths = txn.stage().paths("yearly", [2023])
        assert [f"{folder}/year=2023" for folder in store.purge().left] == staged_paths
    assert store.read("yearly", [2023]).count() == 1
    with store.annex() as staging_store:
        staging_store.save("yearly", values(2024), "year")
        store.purge()
        with store.transaction() as txn:
            txn.adopt(staging_store.snapshot())
    assert store.purge().left == []
    assert (
        collect_sorted_rows(scan_data_file_years(store, "yearly"))
        == collect_sorted_rows(store.read("yearly"), "year")
        == [(2024,)]
    )


def test_preserves_unmanaged_files(store):
    unmanaged_files = [
        Path(store.root, "notes.txt"),
        Path(store.snapshot(1).paths("yearly", [2019])[0], "mine.parquet"),
    ]
    for path in unmanaged_files:
        path.write_text("mine")
    assert store.purge().left == [str(unmanaged_files[1].parent)]
    assert all(path.exists() for path in unmanaged_files) and get_data_file_mtimes(
        store.root
    ) == get_active_file_mtimes(store)


def test_reports_files_from_another_run_without_deleting_them(spark, store, tmp_path):
    copied_store = Store(spark, shutil.copytree(store.root, tmp_path / "inherited"))
    mtimes_before = get_data_file_mtimes(copied_store.root)
    report = copied_store.purge()
    assert (
        report.deleted == []
        and len(report.left) == 4
        and get_data_file_mtimes(copied_store.root) == mtimes_before
    )

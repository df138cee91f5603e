"""Test the CLI end to end, from loading annual XML files to running SQL queries."""

from __future__ import annotations

from tests.source import (
    make_bounding_box,
    make_reference_responses,
    make_simple_document,
)
from tests.support import get_data_folder, append_to_landing
from trawlhouse.cli import main, parse_years


def test_parse_years_accepts_ranges_and_lists():
    assert parse_years("1990-1992,2020") == [1990, 1991, 1992, 2020]


def test_compile_annual_files_and_query_them(tmp_path, capsys):
    append_to_landing(tmp_path, "reference_documents", *make_reference_responses())
    append_to_landing(
        tmp_path, "area_polygons", (1, "North", [make_bounding_box(0, 60, 10, 70)])
    )
    xml_folder = tmp_path / "xml"
    store_path = str(tmp_path / "store")
    xml_folder.mkdir()
    for year in (2019, 2020):
        (xml_folder / f"{year}.xml").write_text(make_simple_document(1, year)[3])

    assert (
        main(
            [
                "compile",
                str(tmp_path),
                store_path,
                "--xml-folder",
                str(xml_folder),
                "--years",
                "2020-2022",
            ]
        )
        == 0
    )
    assert main(["status", store_path]) == 0
    assert (
        main(
            [
                "sql",
                store_path,
                "SELECT concat(missionid, ' in ', icesarea) FROM indall",
            ]
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert "Loaded [2020]" in stdout
    assert ", compatible;" in stdout
    assert "2020_1 in North" in stdout


def test_builtin_query_writes_parquet_output(spark, tmp_path):
    assert (
        main(
            [
                "query",
                "gear_index",
                get_data_folder(),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() > 0


def test_failure_returns_nonzero_exit_code(tmp_path, caplog):
    assert main(["index", str(tmp_path)]) == 1
    assert "has no table" in caplog.text

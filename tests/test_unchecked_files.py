"""Tests that annual files are validated and read in a single pass. All XML, valid or malformed, is synthetic."""

from __future__ import annotations

from unittest import mock

from tests.source import catch, fish, landing, mission, make_station, make_survey_xml
from tests.support import collect_sorted_rows
from trawlhouse import Store, compile_annual_files
from trawlhouse.sources import annual_files
from trawlhouse.sources.annual_files import validate_annual_files, split_annual_files
from trawlhouse.sources.documents import scan_documents


def write_files(folder) -> str:
    """Write four files: one valid, one with an undefined entity in its last individual, one truncated and one empty."""

    def make_xml(year: int, **last_fields) -> str:
        individuals = [
            *(fish(number, 3, girth=number) for number in range(1, 20)),
            fish(20, **last_fields),
        ]
        return make_survey_xml(
            mission(year, 1, make_station(1, catch(1, *individuals)))
        )

    malformed_xml = make_xml(2021, girth="wide", unseen="&nothing;").replace(
        "<girth>1<", "<early>1</early><girth>text<"
    )
    for year, content in {
        2020: make_xml(2020),
        2021: malformed_xml,
        2022: make_xml(2022)[:-30],
        2023: "",
    }.items():
        (folder / f"{year}.xml").write_text(content)
    return str(folder)


def test_scan_rejects_entire_file_with_one_malformed_document(spark, tmp_path):
    folder = write_files(tmp_path)
    scan = scan_documents(split_annual_files(spark, folder, document_bytes=400))
    validated_scan = scan_documents(
        validate_annual_files(spark, folder, document_bytes=400).documents
    )
    assert collect_sorted_rows(scan.documents) == collect_sorted_rows(
        validated_scan.documents
    )
    assert collect_sorted_rows(scan.bodies(usable=False), "data_year", "body") == [
        (2021, None),
        (2022, None),
        (2023, None),
    ]
    for name, df in scan.tables().items():
        assert (
            collect_sorted_rows(df)
            == collect_sorted_rows(validated_scan.tables()[name])
            != []
        )


def test_compile_runs_no_separate_validation_pass(spark, tmp_path):
    store = Store(spark, tmp_path / "store")
    with mock.patch.object(annual_files, "check_documents", side_effect=AssertionError):
        assert compile_annual_files(store, landing(), write_files(tmp_path)).loaded == {
            2020
        }
    assert store.read("indall").count() == 20

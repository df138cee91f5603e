"""Tests for building the lookup tables. Editor names and malformed response bodies are synthetic."""

from __future__ import annotations

import pytest

from tests.source import element, make_reference_response
from tests.support import make_df, collect_sorted_rows
from trawlhouse.sources import registers


def documents(*rows):
    return make_df("reference_documents", *rows)


def test_cruise_series_index_follows_only_listed_links():
    cruise = {"code": "99", "cruisenr": " C1", "shipName": "Sea &amp; Sky"}
    documents_df = documents(
        make_reference_response(
            "model/cruiseseries",
            {"code": "11", "name": "Shelf"},
            {"code": "2", "name": "Without cruises"},
        ),
        make_reference_response(
            "model/cruiseseries/11/samples",
            {"sampleTime": "2020"},
            {"sampleTime": "2021"},
        ),
        make_reference_response(
            "model/cruiseseries/11/samples/2020/cruises",
            cruise,
            cruise,
            {"shipName": ""},
        ),
        make_reference_response(
            "model/cruiseseries/11/samples/2021/cruises", cruise, status=503
        ),
        make_reference_response("model/cruiseseries/11/samples/2022/cruises", cruise),
    )
    assert collect_sorted_rows(registers.cruise_series_index(documents_df)) == [
        (11, "Shelf", 2020, None, ""),
        (11, "Shelf", 2020, " C1", "Sea & Sky"),
        (11, "Shelf", 2020, " C1", "Sea & Sky"),
    ]


def test_gear_index_keeps_duplicates_and_distinguishes_null_from_empty():
    trawl = {"code": "3100", "name": "Trawl", "description": "", "area": "5"}
    assert collect_sorted_rows(
        registers.gear_index(
            documents(make_reference_response("dataset/equipment", trawl, trawl, {}))
        )
    ) == [
        (None, None, "Other", None),
        ("3100", "Trawl", "Bottom trawls", ""),
        ("3100", "Trawl", "Bottom trawls", ""),
    ]


def test_taxa_index_drops_unnamed_taxa():
    synonyms = element("synonym", language="", name="cod") + element(
        "synonym", language="English", name=""
    )
    taxa = make_reference_response(
        "dataset/taxa",
        {"tsn": "1", "TaxaSynonyms": synonyms},
        {"tsn": "2"},
        {"TaxaSynonyms": ""},
    )
    assert collect_sorted_rows(registers.taxa_index(documents(taxa))) == [
        ("1", None, "cod", None)
    ]


class TestCodeIndex:
    @pytest.fixture
    def landed(self):
        return documents(
            make_reference_response(
                "dataset/sex",
                {"code": "1", "shortname": "female", "updatedBy": "editor"},
                lang="en",
            ),
            make_reference_response(
                "dataset/nation", {"code": "1", "name": "Atlantis"}, lang="en"
            ),
            make_reference_response(
                "dataset/fat", {"code": "1", "name": "mager"}, lang="no"
            ),
            make_reference_response("dataset/liver", lang="en")
            | {"body": "<list><row>"},
            make_reference_response("dataset/digestion", lang="en"),
        )

    def test_skips_unreadable_code_lists_with_warning(self, landed, caplog):
        index_df = registers.code_index(
            landed, ["sex", "nation", "fat", "liver", "digestion"]
        )
        assert collect_sorted_rows(index_df) == [
            ("nation", "1", None, None),
            ("sex", "1", "female", None),
        ]
        assert [
            record.args[0]
            for record in caplog.records
            if record.name == registers.__name__
        ] == ["fat", "liver"]

    def test_falls_back_to_names_when_no_list_has_shortnames(self, landed):
        assert collect_sorted_rows(
            registers.code_index(landed, ["fat", "sex"], "no")
        ) == [("fat", "1", "mager", None)]

    def test_fill_labels_uses_names_for_missing_shortnames(self, landed):
        index_df = registers.code_index(landed, ["sex", "nation"], fill_labels=True)
        assert collect_sorted_rows(index_df, "shortname") == [
            ("Atlantis",),
            ("female",),
        ]

    def test_preserves_columns_when_no_list_is_readable(self, landed):
        index_df = registers.code_index(landed, ["eggstage"])
        assert (index_df.columns, index_df.count()) == (
            ["reftable", "code", "shortname", "description"],
            0,
        )

    def test_rejects_unsupported_language(self, landed):
        with pytest.raises(ValueError, match="language"):
            registers.code_index(landed, language="de")

"""Test the compile, update, rebuild and export jobs end to end. The malformed documents are synthetic."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest

from tests.source import (
    catch,
    make_document,
    fish,
    make_level_row,
    landing,
    mission,
    make_reference_response,
    make_simple_document,
)
from tests.support import make_df, collect_sorted_rows, utc
from trawlhouse import (
    Field,
    Store,
    compile_database,
    export_years,
    import_levels,
    index_database,
    remove_years,
)
from trawlhouse.analysis.explore import decode
from trawlhouse.jobs import years
from trawlhouse.jobs.export import summarize_export
from trawlhouse.jobs.levels import store_levels, upsert_missions
from trawlhouse.plans.compatibility import get_store_status
from trawlhouse.sources.documents import scan_documents

# The initial download has one fish per year. The update has two per year, with no age readings.
INITIAL_DOCUMENTS = [
    make_simple_document(1, 2019),
    make_simple_document(2, 2020),
    make_simple_document(3, 2021),
    make_document(4, 2022, "<cut"),
]
UPDATED_DOCUMENTS = [
    make_simple_document(year, year, individuals=2, ages=())
    for year in (2019, 2020, 2021, 2022)
]


class TestCompile:

    def test_level_tables_can_be_imported(self, spark, tmp_path):
        store = Store(spark, tmp_path)
        import_levels(
            store,
            landing(
                missions=[make_level_row(1, mission_seq=9)],
                fishstations=[make_level_row(1, 4)],
            ),
        )
        assert get_store_status(store.snapshot()) == "compatible"
        assert collect_sorted_rows(
            store.read("stnall"), "missionid", "serialnumber"
        ) == [("2020_1", 4)]


class TestExtraFields:
    FIELDS = (
        Field("mission", "legCount", "int"),
        Field("fishstation", "soaktime", "double"),
        Field("individual", "liver"),
        Field("agedetermination", "zones", "int"),
        Field("gear", "area"),
        Field("cruise", "description"),
    )

    @pytest.mark.parametrize(
        "field",
        [
            ("fish", "a"),
            ("mission", "a b"),
            ("mission", "a", "map"),
            ("mission", "Age"),
        ],
    )
    def test_invalid_field_definitions_are_rejected(self, field):
        with pytest.raises(ValueError):
            landing([Field(*field)])


def test_export_keeps_or_overwrites_year_partitions(spark, tmp_path):
    destination = Store(spark, tmp_path / "new" / "folder")
    export_years(
        destination, landing(survey_documents=INITIAL_DOCUMENTS), [2019, 2020, 2022]
    )
    report = export_years(
        destination,
        landing(survey_documents=UPDATED_DOCUMENTS[:3]),
        method="keep",
        outputs=["xml"],
    )
    assert (report.kept, report.written) == ({2019, 2020}, {2021})
    export_years(
        destination,
        landing(survey_documents=UPDATED_DOCUMENTS),
        [2020],
        outputs=["xml"],
    )

    snapshot = destination.snapshot()
    assert collect_sorted_rows(
        summarize_export(snapshot), "startyear", "documents", "indall_rows"
    ) == [
        (2019, 1, 1),
        (2020, 1, 0),
        (2021, 1, 0),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(*snapshot.paths("xml", [2020])), "body"
    ) == [(UPDATED_DOCUMENTS[1][3],)]
    with pytest.raises(ValueError, match="method"):
        export_years(destination, landing(), method="merge")


def test_upsert_replaces_matching_missions_at_every_level(spark, tmp_path):
    store = Store(spark, tmp_path)
    initial_source = landing(
        missions=[
            make_level_row(2, mission_seq=5),
            make_level_row(8, mission_seq=7),
            make_level_row(2, mission_seq=9, startyear=1999),
        ],
        agedeterminations=[
            make_level_row(2, 6, 6, 6, 6),
            make_level_row(8, 6, 6, 6, 6),
        ],
    )
    store_levels(store, initial_source.levels())
    unaffected_paths = store.snapshot().paths("missions", [1999])
    incoming_levels = scan_documents(
        make_df("survey_documents", make_simple_document(2, 2020, ages=()))
    ).levels()
    report_df = upsert_missions(store, incoming_levels)
    assert collect_sorted_rows(report_df.filter("deleted > 0")) == [
        ("agedeterminations", 2020, 1, 1, 0, 1),
        ("missions", 2020, 1, 1, 1, 2),
    ]
    upsert_missions(store, incoming_levels)
    assert collect_sorted_rows(
        store.read("missions", [2020]), "missionnumber", "mission_seq"
    ) == [(2, 8), (8, 7)]
    assert store.read("individuals").count() == 1
    assert store.snapshot().paths("missions", [1999]) == unaffected_paths

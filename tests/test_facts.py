"""Test how fact tables are built from level tables, using inputs small enough to verify by hand."""

from __future__ import annotations

from datetime import date
from unittest import mock

import pytest

from tests.source import make_level_row, landing
from tests.support import make_df, collect_sorted_rows
from trawlhouse.plans import audit, enrich, facets
from trawlhouse.plans.facts import Facts, Lookups, excluded_individuals


def test_mission_table_deduplicates_to_first_row_and_lists_all_series():
    missions_df = make_df(
        "missions",
        make_level_row(1, mission_seq=10, platformname="Tern", cruise="C1"),
        make_level_row(1, mission_seq=20, platformname="Gull", cruise="C9"),
        make_level_row(None, mission_seq=10**9, platformname="Tern"),
        make_level_row(
            1, mission_seq=15, startyear=2021, platformname="Tern", cruise="C1"
        ),
    )
    series_rows = [
        (2, 2020, "C1", "Tern"),
        (11, 2020, "C1", "Tern"),
        (2, 2020, "C1", "Tern"),
        (7, 2020, None, "Tern"),
    ]
    csindex_df = make_df(
        "cruiseseriescode bigint, startyear int, cruise string, platformname string",
        *series_rows,
    )
    result_df = enrich.mission_table(enrich.rank_missions(missions_df), csindex_df)
    assert collect_sorted_rows(
        result_df, "missionid", "platformname", "cruiseseriescode"
    ) == [
        ("2020_1", "Tern", "11,2,2,NA"),
        ("2020_3", "Tern", "7"),
        ("2021_1", "Tern", "NA"),
    ]


@pytest.fixture(scope="module")
def source():
    """Build data where mission 1 is complete, 2 has no station, 3 is missing, and the null mission reuses 1's child IDs."""
    return landing(
        missions=[
            make_level_row(1, mission_seq=1, missionstartdate="2020-03-01Z"),
            make_level_row(2, mission_seq=2),
            make_level_row(None, mission_seq=3),
        ],
        fishstations=[
            make_level_row(
                1, 1, gear="3100", longitudestart=5, latitudestart=65, area="10"
            ),
            make_level_row(1, 2, gear="9999", longitudestart=5, area=" 9.7"),
            make_level_row(3, 1),
            make_level_row(None, 1),
        ],
        catchsamples=[
            make_level_row(1, 1, 1, commonname="cod", catchpartnumber=1),
            make_level_row(1, 1, 2),
            make_level_row(1, 9, 1, commonname="ling"),
            make_level_row(2, None, 1, commonname="tusk"),
            make_level_row(None, 1, 1, commonname="cod", catchpartnumber=1),
        ],
        individuals=[
            make_level_row(1, 1, 1, 1),
            make_level_row(1, 1, 1, 2, preferredagereading=9),
            make_level_row(1, 1, 2, 3, length=0.3),
            make_level_row(1, 1, 7, 4),
            make_level_row(1, 9, 1, 5),
            make_level_row(None, 1, 1, 1, preferredagereading=2),
        ],
        agedeterminations=[
            make_level_row(1, 1, 1, 1, 1, age=4, readingdate="2020-12-01Z"),
            make_level_row(1, 1, 1, 1, 2),
            make_level_row(1, 1, 1, 2, 1, age=6),
            make_level_row(1, 1, 2, 3, 1, age=7),
            make_level_row(None, 1, 1, 1, 2, age=8),
        ],
    )


@pytest.fixture(scope="module", params=[False, True], ids=["even keys", "hot keys"])
def tables(source, request):
    with mock.patch("trawlhouse.plans.facts.has_hot_key", return_value=request.param):
        return Facts.from_landing(source).tables()


def test_stnall_preserves_unmatched_rows_from_each_level(tables):
    columns = (
        "missionnumber",
        "serialnumber",
        "catchsampleid",
        "missionid",
        "icesarea",
        "gearcategory",
    )
    assert collect_sorted_rows(tables["stnall"], *columns) == [
        (None, 1, 1, "2020_3", None, None),
        (1, 1, 1, "2020_1", "North", "Bottom trawls"),
        (1, 1, 2, "2020_1", "North", "Bottom trawls"),
        (1, 2, None, "2020_1", None, None),
        (1, 9, 1, None, None, None),
        (2, None, 1, "2020_2", None, None),
        (3, 1, None, None, None, None),
    ]


def test_indall_uses_preferred_age_reading(tables):
    assert collect_sorted_rows(
        tables["indall"],
        "missionnumber",
        "specimenid",
        "commonname",
        "preferredagereading",
        "age",
    ) == [
        (None, 1, "cod", 2, 8),
        (1, 1, "cod", 1, 4),
        (1, 2, "cod", 9, None),
        (1, 5, "ling", 1, None),
    ]


def test_ageall_keeps_every_reading_and_counts_by_specimen_label(tables):
    assert collect_sorted_rows(
        tables["ageall"],
        "age",
        "missionid",
        "length",
        "preferredagereading",
        "numberofreads",
    ) == [
        (None, "2020_1", None, None, 3),
        (4, "2020_1", None, None, 3),
        (6, "2020_1", None, 9, 1),
        (7, None, None, None, 1),
        (8, "2020_3", None, 2, 3),
    ]


def test_excluded_individuals_have_a_reason(source):
    excluded_df = excluded_individuals(source["catchsamples"], source["individuals"])
    assert collect_sorted_rows(excluded_df, "specimenid", "reason") == [
        (3, "no_species"),
        (4, "no_catch"),
    ]


def test_fact_table_options_are_applied(source):
    facts = Facts(
        source.levels(),
        Lookups.from_landing(source),
        id_prefix=None,
        convert_dates=True,
    )
    tables = facts.tables(include_levels=True, drop_empty=True)
    assert len(tables) == 8
    assert collect_sorted_rows(tables["mission"], "missionid", "missionstartdate")[
        0
    ] == ("1", date(2020, 3, 1))
    assert collect_sorted_rows(tables["indall"], "max(readingdate)") == [
        (date(2020, 12, 1),)
    ]
    assert "icesarea" in tables["fishstation"].columns
    assert "sex" not in tables["individual"].columns


def test_numeric_facets_are_sorted_numerically(source, tables):
    year_facets_df = facets.year_facets(tables["mission"], tables["stnall"])
    values_df = facets.facet_values(
        year_facets_df, Lookups.from_landing(source).csindex
    )
    assert collect_sorted_rows(
        values_df.filter("facet IN ('fdirarea', 'cruiseseries', 'cruise')")
    ) == [
        ("cruiseseries", 1, "5", "Winter survey"),
        ("fdirarea", 1, "9", None),
        ("fdirarea", 2, "10", None),
    ]


def test_integrity_audit(source):
    audit_df = audit.integrity_audit(source.levels())
    assert collect_sorted_rows(
        audit_df, "level", "null_key_rows", "orphan_rows", "childless_rows"
    ) == [
        ("agedeterminations", 1, 0, 0),
        ("catchsamples", 2, 2, 1),
        ("fishstations", 1, 1, 2),
        ("individuals", 1, 1, 2),
        ("missions", 1, 0, 1),
    ]


def test_diff_delivery_compares_only_incoming_missions(source):
    incoming = landing(
        missions=[make_level_row(2, mission_seq=1)],
        catchsamples=[make_level_row(2, None, 1, commonname="cusk")],
    )
    assert collect_sorted_rows(
        audit.diff_delivery(source.levels(), incoming.levels())
    ) == [
        ("catchsamples", 2020, 0, 1, 1),
        ("missions", 2020, 1, 0, 0),
    ]

"""Tests for the built-in reports, using a synthetic landing folder small enough to verify by hand."""

from __future__ import annotations

from unittest import mock

import pytest

from tests.source import make_bounding_box, make_level_row, make_reference_responses
from tests.support import get_executed_plan, append_to_landing, collect_sorted_rows, utc
from trawlhouse import Facts, Landing
from trawlhouse.analysis import queries as analysis
from trawlhouse.plans import facts
from trawlhouse.plans import queries as plans


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Landing folder where mission 1 has three northbound stations, the last without catch; missions 2 and 3 have none."""
    folder = tmp_path_factory.mktemp("landing")
    append_to_landing(folder, "reference_documents", *make_reference_responses())
    append_to_landing(
        folder, "area_polygons", (1, "North", [make_bounding_box(0, 60, 10, 70)])
    )
    append_to_landing(
        folder,
        "missions",
        make_level_row(1, mission_seq=1, cruise="C1", platformname="Tern"),
        make_level_row(2, mission_seq=2, platformname="Gull"),
        make_level_row(3, mission_seq=3, cruise="C9", startyear=2019),
    )
    station_specs = [
        (1, 65.0, "00:00:00", "3100"),
        (2, 66.0, "10:00:00", "3100"),
        (3, 68.0, "11:00:00", "9"),
    ]
    common_fields = {"longitudestart": 5.04, "stationstartdate": "2020-05-01Z"}
    station_rows = [
        make_level_row(
            1,
            serial,
            latitudestart=lat,
            stationstarttime=start_time,
            gear=gear,
            **common_fields,
        )
        for serial, lat, start_time, gear in station_specs
    ]
    append_to_landing(folder, "fishstations", *station_rows)
    sample_specs = [
        (1, 1, "cod", 2.0, "1"),
        (1, 2, "ling", 3.0, "77"),
        (2, 1, "cod", 5.0, "77"),
    ]
    sample_rows = [
        make_level_row(1, *key, commonname=name, catchweight=kg, catchcategory=tsn)
        for *key, name, kg, tsn in sample_specs
    ]
    append_to_landing(folder, "catchsamples", *sample_rows)
    append_to_landing(
        folder,
        "individuals",
        make_level_row(1, 1, 1, 1, sex="1"),
        make_level_row(1, 1, 1, 2, sex="3"),
    )
    append_to_landing(folder, "agedeterminations", make_level_row(1, 1, 1, 1, 1, age=4))
    return str(folder)


def test_stations_per_year(spark, folder):
    expected = [
        (2019, "Positive", 0),
        (2019, "Zero", 1),
        (2020, "Positive", 2),
        (2020, "Zero", 1),
    ]
    assert collect_sorted_rows(analysis.stations_per_year(spark, folder)) == expected


def test_mission_head(spark, folder):
    head = collect_sorted_rows(
        analysis.mission_head(spark, folder),
        "position",
        "missionid",
        "cruiseseriescode",
    )
    assert head == [(1, "2019_1", "NA"), (2, "2020_2", "NA"), (3, "2020_1", "5")]


def test_catch_rollup(spark, folder):
    group_keys = (2020, "North", "Bottom trawls")
    subtotals = [
        (depth, *group_keys[:depth], *[None] * (4 - depth), 3, 2, 10)
        for depth in range(4)
    ]
    species_totals = [
        (4, *group_keys, "cod", 2, 2, 7),
        (4, *group_keys, "ling", 1, 1, 3),
    ]
    assert (
        collect_sorted_rows(analysis.catch_rollup(spark, folder))
        == subtotals + species_totals
    )


def test_mission_tracks(spark, folder):
    km_per_degree = 111.2
    distances = (
        pytest.approx(3 * km_per_degree, rel=1e-3),
        pytest.approx(2 * km_per_degree, rel=1e-3),
    )
    expected = (
        "4",
        2020,
        "007",
        1,
        3,
        utc(2020, 5, 1),
        utc(2020, 5, 1, 11),
        *distances,
        1,
    )
    assert collect_sorted_rows(analysis.mission_tracks(spark, folder)) == [expected]


def test_unlisted_codes(spark, folder):
    expected = [
        ("catchcategory", "77", 2, 2020, 2020),
        ("gear", "9", 1, 2020, 2020),
        ("sex", "3", 1, 2020, 2020),
    ]
    assert collect_sorted_rows(plans.unlisted_codes(spark, folder)) == expected


def test_bundle_summary(spark, folder):
    row_counts = {
        "mission_rows": 3,
        "stnall_rows": 6,
        "indall_rows": 2,
        "ageall_rows": 1,
    }
    extent = {
        "lon_min": 5.0,
        "lon_max": 5.0,
        "lat_min": 65.0,
        "lat_max": 68.0,
        "missing_coordinates": 2,
    }
    content = {
        "years": [2019, 2020],
        "cruises": 3,
        "stations": 5,
        "species": ["cod", "ling"],
    }
    assert (
        plans.bundle_summary(spark, folder).first().asDict()
        == row_counts | extent | content
    )


@pytest.mark.parametrize("name", ["stnall", "ageall"])
def test_fact_table_scans_area_polygons_once(spark, folder, name):
    with mock.patch.object(
        facts, "materialize", wraps=facts.materialize
    ) as materialize_spy:
        fact_df = Facts.from_landing(Landing(spark, folder)).tables([name])[name]
    dfs = [fact_df, *(call.args[0] for call in materialize_spy.call_args_list)]
    assert (
        sum(get_executed_plan(df).count("FileScan parquet [poly_id") for df in dfs) == 1
    )


def test_facet_index_scans_each_level_once(spark, folder):
    with mock.patch.object(plans.facets, "facet_values") as facet_values_mock:
        plans.index_database(spark, folder, write=False)
    scans = [
        line
        for line in get_executed_plan(facet_values_mock.call_args.args[0]).splitlines()
        if "FileScan" in line
    ]
    assert [
        sum(f"{name}#" in scan for scan in scans)
        for name in ("cruise", "serialnumber", "poly_id")
    ] == [1, 2, 1]

"""Test survey XML parsing. The malformed documents are synthetic."""

from __future__ import annotations

import random
import re

import pytest

from tests.source import (
    catch,
    make_document,
    fish,
    mission,
    make_simple_document,
    make_station,
    make_survey_xml,
)
from tests.support import (
    get_executed_plan,
    make_df,
    append_to_landing,
    force_shuffle_partitions,
    collect_sorted_rows,
    session_settings,
    get_shuffle_bytes,
)
from trawlhouse import Landing
from trawlhouse.operators import partitioning
from trawlhouse.schemas import LEVELS
from trawlhouse.sources.annual_files import validate_annual_files, read_annual_files
from trawlhouse.sources.documents import (
    check_documents,
    deduplicate_documents,
    read_level,
    scan_documents,
    aggregate_sizes_by_year,
)

VALID_XML = make_survey_xml(mission(2020, 1, make_station(1)))


def test_only_well_formed_bodies_are_usable():
    valid_bodies = [
        VALID_XML,
        f"\N{BYTE ORDER MARK}{VALID_XML}<!-- end -->",
        "<missions/>",
        "<!DOCTYPE html><html>Busy</html>",
    ]
    invalid_bodies = [
        None,
        "",
        "Busy",
        VALID_XML[:-4],
        VALID_XML + "junk",
        VALID_XML + "<missions/>",
        "<html><br></html>",
        " " + VALID_XML,
    ]
    documents_df = make_df(
        "survey_documents",
        *[
            make_document(n, 2020, body)
            for n, body in enumerate(valid_bodies + invalid_bodies)
        ],
    )
    scan = scan_documents(documents_df)
    assert [
        is_usable
        for _, is_usable in collect_sorted_rows(scan.documents, "doc_id", "usable")
    ] == [True] * len(valid_bodies) + [False] * len(invalid_bodies)
    assert [
        body
        for _, body in collect_sorted_rows(scan.bodies(usable=False), "doc_id", "body")
    ] == invalid_bodies
    assert collect_sorted_rows(scan.tables()["fishstations"], "doc_id") == [(0,), (1,)]


def test_accepts_full_prolog_but_rejects_custom_entity_references():
    root = VALID_XML.partition("\n")[2]
    doctype = '<!DOCTYPE missions SYSTEM "a>b" [<!ELEMENT a ANY><!-- it\'s ] --><!ENTITY e "]>">]>'
    valid_bodies = [
        f'<?xml version="1.0"?>\n<!-- a -->\n<?style x?><!DOCTYPE missions><!-- b -->{root}',
        doctype + root,
    ]
    invalid_bodies = [
        f"<!-- a -- b -->{root}",
        doctype * 2 + root,
        root + doctype,
        doctype + root.replace("Tern", "&e;"),
    ]
    documents_df = make_df(
        "survey_documents",
        *[
            make_document(n, 2020, body)
            for n, body in enumerate(valid_bodies + invalid_bodies)
        ],
    )
    assert collect_sorted_rows(
        check_documents(documents_df).filter("usable"), "doc_id"
    ) == [(0,), (1,)]


def test_element_and_attribute_names_are_case_sensitive():
    mixed_case_elements = "<Length>50</Length><x:LENGTH unit='cm'/><fat><![CDATA[<Length SpecimenID='1'>]]> Platform = 'x' ></fat>"
    mixed_case_attributes = 'SpecimenID="8" a=">" specimenid="1" SPECIMENID = \'9\''
    individuals = [
        f"<individual {mixed_case_attributes}><length>0.5</length>{mixed_case_elements}</individual>",
        "<Individual/>",
    ]
    documents_df = make_df(
        "survey_documents",
        make_document(
            1,
            2020,
            make_survey_xml(mission(2020, 1, make_station(1, catch(1, *individuals)))),
        ),
    )
    actual = collect_sorted_rows(
        read_level(documents_df, LEVELS[3]), "specimenid", "length", "fat"
    )
    assert actual == [(1, 0.5, "<Length SpecimenID='1'> Platform = 'x' >")]


def test_deduplicating_large_input_scans_bodies_once_without_shuffle(
    spark, tmp_path, monkeypatch
):
    rows = [
        make_document(n, 2020, random.Random(n).randbytes(5000).hex())
        for n in range(300)
    ]
    append_to_landing(tmp_path, "survey_documents", *rows)
    append_to_landing(tmp_path, "survey_documents", *rows[:290], rows[0])
    monkeypatch.setattr(partitioning, "_BYTES_PER_TASK", 1)
    with force_shuffle_partitions():
        deduplicated_df = deduplicate_documents(
            Landing(spark, str(tmp_path))["survey_documents"].filter("data_year = 2020")
        )
        assert sorted(row.doc_id for row in deduplicated_df.collect()) == list(
            range(300)
        )
    assert get_shuffle_bytes(deduplicated_df) == 0
    assert (
        len(
            re.findall(
                r"FileScan parquet \[[^]]*body", get_executed_plan(deduplicated_df)
            )
        )
        == 1
    )


@pytest.fixture(scope="module")
def untidy():
    individuals = [
        fish(1, 4, 5, length="0.25", sex="01", unknown="<deep>1</deep>"),
        fish(2, length="0,45", individualweight="1.5"),
        fish(None, length="", preferredagereading="n/a"),
        "<!-- between -->",
        "<individual/>",
    ]
    body = make_survey_xml(
        mission(
            2020,
            1,
            make_station(7, catch(1, *individuals), catch(2)),
            purpose=" cod &amp; <![CDATA[<ål>]]> ",
        ),
        mission(2020, None),
    )
    return make_df(
        "survey_documents", make_document(5, 2020, body), make_document(5, 2020, body)
    )


def test_malformed_value_does_not_affect_other_fields(untidy):
    tables = scan_documents(untidy).tables()
    assert collect_sorted_rows(
        tables["missions"], "missionnumber", "platform", "purpose"
    ) == [
        (None, "007", None),
        (1, "007", " cod & <ål> "),
    ]
    assert collect_sorted_rows(
        tables["individuals"],
        "serialnumber",
        "specimenid",
        "length",
        "individualweight",
        "sex",
    ) == [
        (7, None, None, None, None),
        (7, None, None, None, None),
        (7, 1, 0.25, None, "01"),
        (7, 2, None, 1.5, None),
    ]
    assert collect_sorted_rows(
        tables["agedeterminations"], "catchsampleid", "specimenid", "age"
    ) == [(1, 1, 4), (1, 1, 5)]


def test_read_level_matches_full_scan(untidy):
    tables = scan_documents(untidy).tables()
    for level in LEVELS:
        assert collect_sorted_rows(
            read_level(untidy, level).drop("children")
        ) == collect_sorted_rows(tables[level.table])


def test_missions_are_numbered_by_document_id_and_position():
    documents_df = make_df(
        "survey_documents",
        make_document(2**40, 2020, make_survey_xml(mission(2020, 13))),
        make_document(3, 2020, make_survey_xml(mission(2020, 12), mission(2020, 11))),
        make_document(2, 2020, VALID_XML[:-9]),
        make_simple_document(4, 2021),
    )
    missions_df = scan_documents(documents_df).levels().missions
    assert collect_sorted_rows(missions_df, "missionnumber", "mission_seq") == [
        (4, 1),
        (11, 2),
        (12, 1),
        (13, 3),
    ]


def test_yearly_sizes_count_bytes_of_usable_documents_only(untidy):
    documents_df = untidy.union(
        make_df(
            "survey_documents",
            make_document(6, 2020, "<a>"),
            make_document(7, 2021, None),
        )
    )
    assert collect_sorted_rows(
        aggregate_sizes_by_year(check_documents(documents_df))
    ) == [(2020, 1, len(untidy.first().body.encode()))]


def test_splitting_annual_files_preserves_mission_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(partitioning, "_BYTES_PER_TASK", 1)
    mission_numbers = list(range(300, 0, -1))
    complete_xml = make_survey_xml(
        *[
            mission(2020, number, make_station(1), purpose="blåkveite")
            for number in mission_numbers
        ]
    )
    truncated_xml = make_survey_xml(mission(2021, 1), mission(2021, 2)).removesuffix(
        "</mission>\n</missions>\n"
    )
    for name, text in {
        "2020.xml": complete_xml,
        "2021.xml": truncated_xml,
        "2022.xml": "<missions/>",
        "notes.xml": VALID_XML,
    }.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    with session_settings(
        {
            "spark.sql.files.maxPartitionBytes": "5000",
            "spark.sql.files.openCostInBytes": "1",
        }
    ):
        documents_df = read_annual_files(spark, str(tmp_path))
        assert documents_df.rdd.getNumPartitions() > 10
        scan = scan_documents(documents_df)
    assert collect_sorted_rows(
        scan.levels().missions, "mission_seq", "missionnumber"
    ) == list(enumerate(mission_numbers, start=1))
    assert collect_sorted_rows(
        aggregate_sizes_by_year(scan.documents), "dbyear", "filesize"
    ) == [(2020, len(complete_xml.encode())), (2022, 11)]


def test_annual_file_validation_is_all_or_nothing(spark, tmp_path):
    def make_annual_xml(year: int, *middle_nodes: str) -> str:
        return make_survey_xml(mission(year, 1), *middle_nodes, mission(year, 3))

    commented_missions = "".join(
        mission(2000, number, purpose="<![CDATA[") for number in range(50, 90)
    )
    xml_by_year = {
        2000: "\N{BYTE ORDER MARK}"
        + make_annual_xml(2000, f"<!-- {commented_missions} -->", "<!--</mission>-->")
        + "<!-- </mission> -->",
        2001: make_annual_xml(
            2001,
            mission(2001, 2, purpose="<![CDATA[<!-- </mission> ]]>"),
            "<?note </mission> ?>",
        ),
        2002: make_annual_xml(2002, mission(2002, 2).replace("</cruise>", "</cruse>")),
        2003: make_annual_xml(2003, "</missions><missions>"),
        2004: make_annual_xml(2004, "<!-- never closed"),
        2005: make_annual_xml(2005) + "</mission>",
        2006: "",
    }
    for year, text in xml_by_year.items():
        (tmp_path / f"{year}.xml").write_text(text, encoding="utf-8")
    (tmp_path / "2007.xml").write_text(
        make_annual_xml(2007, mission(2007, 2, purpose="ål")), encoding="latin-1"
    )
    with session_settings(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
        }
    ):
        files = validate_annual_files(spark, str(tmp_path))
        missions = collect_sorted_rows(
            scan_documents(files.documents).levels().missions,
            "startyear",
            "missionnumber",
            "purpose",
        )
    assert files.unusable_names == [f"{year}.xml" for year in range(2002, 2008)]
    assert [row[:2] for row in missions] == [
        (2000, 1),
        (2000, 3),
        (2001, 1),
        (2001, 2),
        (2001, 3),
    ]
    assert missions[3][2] == "<!-- </mission> "
    assert read_annual_files(spark, str(tmp_path), [1999]).collect() == []

"""Test that split reads of annual files match a whole-file parse, regardless of formatting. All XML is synthetic."""

from __future__ import annotations

import random
import re
from pathlib import Path
from xml.parsers import expat

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tests.source import catch, fish, mission, make_station, make_survey_xml
from tests.support import collect_sorted_rows, session_settings
from trawlhouse.sources.annual_files import AnnualFiles, validate_annual_files
from trawlhouse.sources.documents import DocumentScan, scan_documents

# Markup that can appear between any two elements without affecting the standard columns.
IGNORABLE_XML_NODES = [
    "\r\n  ",
    "<!-- </mission> <fishstation serialnumber='0'> ]]> ?> -->",
    "<?note </catchsample> <mission> --> ?>",
    "<extra><mission>7</mission><mission/><individual specimenid='0'></individual></extra>",
    "<remark a='/>' b=\"it's >\">/></remark>",
    "<remark/>",
    "<remark><![CDATA[<!-- <mission> </mission> <?]]></remark>",
    "<Fat>a<!-- <mission> <mission> -->b</Fat>",
]
DOCTYPE = """<!DOCTYPE missions SYSTEM "a<b>" [<!ENTITY e "<mission> it's"><!-- " --><!ENTITY f '</a>"<mission>'>]>"""


def make_messy_xml(year: int) -> str:
    """Build XML with ignorable nodes and shuffled, duplicate fields. Some years add prefixes, tag whitespace or a DOCTYPE."""
    rng = random.Random(year)

    def make_children(make_child, max_count: int, field_xml: str = "") -> list[str]:
        children = [
            make_child(number)
            for number in range(rng.randint(max_count // 2, max_count))
        ]
        return rng.sample(
            nodes := [
                *children,
                *rng.sample(IGNORABLE_XML_NODES, 2),
                field_xml,
                field_xml.replace("1", ""),
            ],
            len(nodes),
        )

    def make_sample_xml(number: int) -> str:
        return catch(
            number,
            *make_children(
                lambda n: fish(n, *range(n), sex="å&lt;"),
                3,
                "<catchcount>1</catchcount>",
            ),
        )

    def make_station_xml(number: int) -> str:
        return make_station(
            number,
            *make_children(make_sample_xml, 2, "<area>12</area>"),
            stationcomment="<![CDATA[<mission>]]> ø",
        )

    text = make_survey_xml(
        *make_children(
            lambda number: mission(
                year,
                number,
                *make_children(make_station_xml, 3, "<purpose>p1</purpose>"),
            ),
            4,
        )
    )
    if year % 2:
        prefixed_tags = (
            "missions|mission|catchsample|sex" if year % 4 == 1 else "missions"
        )
        text = re.sub(rf"<(/?)({prefixed_tags})\b", r"<\1b:\2", text).replace(
            "xmlns=", "xmlns:b="
        )
    if year % 3 == 0:
        text = re.sub(r"(</[\w:]+)>", "\\1\n >", text)
    return (
        text.replace("?>\n", f"?>\n<!-- <missions> -->{DOCTYPE}", 1)
        if year % 5 == 0
        else text
    )


def read_in_splits(
    spark,
    folder: Path,
    xml_by_year: dict[int, str],
    split_bytes: int,
    document_bytes: int,
) -> AnnualFiles:
    for year, text in xml_by_year.items():
        (folder / f"{year}.xml").write_bytes(text.encode())
    split_settings = {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.maxPartitionNum": "12",
    }
    with session_settings(
        {**split_settings, "spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        return validate_annual_files(spark, str(folder), xml_by_year, document_bytes)


def collect_level_rows(scan: DocumentScan) -> dict[str, list[tuple]]:
    return {
        name: collect_sorted_rows(df) for name, df in scan.levels().tables().items()
    }


def is_well_formed(text: str) -> bool:
    try:
        return bool(expat.ParserCreate().Parse(text, True))
    except expat.ExpatError:
        return False


def test_corrupted_file_is_usable_if_and_only_if_well_formed(spark, tmp_path):
    rng, xml_by_year = random.Random(0), {}
    for year in range(1900, 2020):
        text = make_survey_xml(
            *[
                mission(
                    year,
                    n,
                    make_station(1, catch(1, fish(1))),
                    rng.choice(IGNORABLE_XML_NODES),
                )
                for n in range(3)
            ]
        )
        tag_offsets = [match.start() for match in re.finditer(r"<|\Z", text)][1:]
        start, end = sorted(rng.sample(tag_offsets, 2))
        fragment = rng.choice(
            [
                "",
                "<",
                "&",
                "<a>",
                "</mission>",
                "<!--",
                "-->",
                "<![CDATA[",
                "</missions><missions>",
            ]
        )
        xml_by_year[year] = rng.choice(
            [
                text[:start] + fragment + text[start:],
                text[:start] + text[end:],
                text + fragment,
                f"{text[:start]}<a>{text[start:end]}</a>{text[end:]}",
                f"{text[:start]}<!--{text[start:end]}-->{text[end:]}",
            ]
        )
    expected = {year for year, text in xml_by_year.items() if is_well_formed(text)}
    assert 10 < len(expected) < 60
    assert read_in_splits(spark, tmp_path, xml_by_year, 300, 40).usable == expected


def test_oversized_station_and_comment_are_split_across_documents(spark, tmp_path):
    large_station = make_station(
        1, catch(1, *[fish(number, 3, length=0.4) for number in range(3000)])
    )
    text = make_survey_xml(
        mission(2020, 1),
        f"<!--{mission(2020, 0, large_station)}-->",
        mission(2020, 2, large_station),
        mission(2020, 3),
    )
    files = read_in_splits(
        spark, tmp_path, {2020: text, 2021: "<br>" * 50_000}, 100_000, 5000
    )
    assert files.unusable_names == ["2021.xml"]
    assert files.documents.agg(F.max(length("body"))).first()[0] < 12_000
    scan = scan_documents(files.documents)
    assert collect_sorted_rows(
        scan.levels().missions, "mission_seq", "missionnumber"
    ) == [(1, 1), (2, 2), (3, 3)]
    assert [row[2:] for row in collect_sorted_rows(scan.mission_contents())] == [
        (0, 0, 0, 0),
        (1, 1, 3000, 3000),
        (0, 0, 0, 0),
    ]

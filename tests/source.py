"""Builders for source system test data. All vessels, species and places are synthetic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from tests.support import make_df, utc
from trawlhouse.schemas import Field
from trawlhouse.sources.landing import TABLE_SCHEMAS, Landing

NOW = utc(2026, 9, 1, 12)
PAST_HTTP_DATE = "Wed, 01 Jan 2025 00:00:00 GMT"
FUTURE_HTTP_DATE = "Fri, 01 Jan 2100 00:00:00 GMT"


def element(tag: str, *children: str, attributes: dict | None = None, **fields) -> str:
    attributes_xml = "".join(
        f' {name}="{value}"'
        for name, value in (attributes or {}).items()
        if value is not None
    )
    fields_xml = "".join(f"<{name}>{value}</{name}>" for name, value in fields.items())
    return f"<{tag}{attributes_xml}>{fields_xml}{''.join(children)}</{tag}>"


def mission(year: int, number: int | None, *stations: str, **fields) -> str:
    key = {
        "missiontype": "4",
        "startyear": year,
        "platform": "007",
        "missionnumber": number,
    }
    return element(
        "mission",
        *stations,
        attributes=key,
        **{"platformname": "Tern", "cruise": "C1", **fields},
    )


def make_station(serial_number: int | None, *catches: str, **fields) -> str:
    defaults = {
        "gear": "3100",
        "longitudestart": 5,
        "latitudestart": 65,
        "stationstartdate": "2020-03-04Z",
    }
    return element(
        "fishstation",
        *catches,
        attributes={"serialnumber": serial_number},
        **(defaults | fields),
    )


def catch(number: int | None, *individuals: str, **fields) -> str:
    return element(
        "catchsample",
        *individuals,
        attributes={"catchsampleid": number},
        **{"commonname": "cod", **fields},
    )


def fish(number: int | None, *ages: int, **fields) -> str:
    age_readings = [
        element(
            "agedetermination", attributes={"agedeterminationid": reading_id}, age=age
        )
        for reading_id, age in enumerate(ages, start=1)
    ]
    return element(
        "individual", *age_readings, attributes={"specimenid": number}, **fields
    )


def make_survey_xml(*missions: str) -> str:
    return f'<?xml version="1.0" encoding="UTF-8"?>\n<missions xmlns="urn:test">\n{"".join(missions)}\n</missions>\n'


def make_document(doc_id: int, year: int, body: str | None) -> tuple:
    return doc_id, year, NOW, body


def make_simple_document(
    doc_id: int, year: int, individuals: int = 1, ages: tuple[int, ...] = (3,)
) -> tuple:
    """Build a document with one mission (numbered `doc_id`), one station, one catch sample and `individuals` fish."""
    specimens = [fish(number, *ages, length=0.4) for number in range(individuals)]
    return make_document(
        doc_id,
        year,
        make_survey_xml(mission(year, doc_id, make_station(1, catch(1, *specimens)))),
    )


def make_reference_response(
    path: str, *rows: dict, lang: str | None = None, status: int = 200
) -> dict:
    body = element(
        "list",
        *[element("row", **row) for row in rows],
        attributes={"xmlns": "urn:test"},
    )
    return {"ref_id": 0, "path": path, "lang": lang, "status": status, "body": body}


def make_reference_responses(gear_name: str = "Trawl") -> list[dict]:
    synonym = element("synonym", language="English", name="cod", preferred="true")
    return [
        make_reference_response(
            "dataset/equipment", {"code": "3100", "name": gear_name}
        ),
        make_reference_response("dataset/taxa", {"tsn": "1", "TaxaSynonyms": synonym}),
        make_reference_response(
            "dataset/sex", {"code": "1", "shortname": "female"}, lang="en"
        ),
        make_reference_response(
            "model/cruiseseries", {"code": "5", "name": "Winter survey"}
        ),
        make_reference_response("model/cruiseseries/5/samples", {"sampleTime": "2020"}),
        make_reference_response(
            "model/cruiseseries/5/samples/2020/cruises",
            {"cruisenr": "C1", "shipName": "Tern"},
        ),
    ]


def make_ring(*vertices: tuple[float, float]) -> list[dict]:
    return [{"x": x, "y": y} for x, y in (*vertices, vertices[0])]


def make_bounding_box(
    west: float, south: float, east: float, north: float
) -> list[dict]:
    return make_ring((west, south), (east, south), (east, north), (west, north))


def make_listing_page(path: tuple, *values: object) -> dict:
    field = ("missiontypename", "year", "platformpath", "delivery")[len(path)]
    rows = "".join(
        f'<row><element name="{field}">{value}</element></row>' for value in values
    )
    columns = dict(zip(("missiontype", "data_year", "platform"), path))
    return {
        "listing_id": 0,
        "listing_level": len(path),
        "body": f'<list xmlns="urn:test">{rows}</list>',
        **columns,
    }


def make_listing_pages(*years: int) -> list[dict]:
    """Build listing pages with one delivery, named '1', for each year."""
    pages_by_year = [
        (
            make_listing_page(("Survey", year), "Tern_007"),
            make_listing_page(("Survey", year, "Tern_007"), 1),
        )
        for year in years
    ]
    return [
        make_listing_page((), "Survey"),
        make_listing_page(("Survey",), *years),
        *[page for pages in pages_by_year for page in pages],
    ]


def make_response(
    number: int,
    year: int,
    modified: str | None = PAST_HTTP_DATE,
    status: int = 200,
    **columns,
) -> dict:
    headers = (
        [{"name": "Last-Modified", "value": modified}] if modified is not None else []
    )
    key = {
        "missiontype": "Survey",
        "data_year": year,
        "platform": "Tern_007",
        "delivery": "1",
    }
    return {
        "response_id": number,
        **key,
        "received_at": NOW,
        "status": status,
        "headers": headers,
        **columns,
    }


def make_manifest_row(
    year: int, modified: str | None = PAST_HTTP_DATE, **columns
) -> dict:
    key = {
        "missiontype": "Survey",
        "data_year": year,
        "platform": "Tern_007",
        "delivery": "1",
    }
    return {
        **key,
        "last_modified": modified,
        "checked_at": "2026-01-01T00:00:00Z",
        **columns,
    }


def make_level_row(*key_values: int | None, **columns) -> dict:
    """Build a row for a hierarchy level, filling key columns in order: mission, station, sample, fish, age reading."""
    key_columns = (
        "missionnumber",
        "serialnumber",
        "catchsampleid",
        "specimenid",
        "agedeterminationid",
    )
    return {
        "missiontype": "4",
        "startyear": 2020,
        "platform": "007",
        **dict(zip(key_columns, key_values)),
        **columns,
    }


def landing(fields: Sequence[Field] = (), **tables: list) -> Landing:
    """Build a Landing from the given rows, with default reference data and one fishing area. Other tables are empty."""
    defaults = {
        "reference_documents": make_reference_responses(),
        "area_polygons": [(1, "North", [make_bounding_box(0, 60, 10, 70)])],
    }
    rows_by_table = defaults | tables
    dataframes = {
        name: make_df(name, *rows_by_table.get(name, [])) for name in TABLE_SCHEMAS
    }
    return Landing(SparkSession.active(), fields=fields, **dataframes)

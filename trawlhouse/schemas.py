"""Keys, columns and types of the survey data and of the tables compiled from it."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from types import MappingProxyType

MISSION_KEY = ("missiontype", "startyear", "platform", "missionnumber")
STATION_KEY = (*MISSION_KEY, "serialnumber")
CATCH_KEY = (*STATION_KEY, "catchsampleid")
FISH_KEY = (*CATCH_KEY, "specimenid")
READING_KEY = (*FISH_KEY, "agedeterminationid")

KEY_TYPES = {
    "missiontype": "string",
    "startyear": "int",
    "platform": "string",
    "missionnumber": "bigint",
    "serialnumber": "bigint",
    "catchsampleid": "bigint",
    "specimenid": "bigint",
    "agedeterminationid": "bigint",
}

DELIVERY_KEY = ("missiontype", "data_year", "platform", "delivery")
CHANGE_DETECTION_COLUMNS = ("last_modified", "last_snapshot_code", "last_snapshot_time")
DELIVERY_VALUE_COLUMNS = (*CHANGE_DETECTION_COLUMNS, "format_version")

FACT_TABLES = ("mission", "stnall", "indall", "ageall")
LOOKUP_TABLES = ("csindex", "gearindex", "taxaindex", "codeindex")

# Partition column of each table that is partitioned by year.
YEAR_COLUMNS = {
    **dict.fromkeys(FACT_TABLES, "startyear"),
    "filesize": "dbyear",
    "downloads": "dbyear",
    "source_manifest": "data_year",
    "quarantine": "data_year",
}

POSITION_COLUMNS = ("longitudestart", "latitudestart")

FIRST_YEAR = 1900

# Increment when fact columns or their semantics change, so that older databases are rebuilt instead of updated.
SCHEMA_VERSION = 1


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def unique_column_name(name: str, columns: Iterable[str]) -> str:
    """Return a helper column name that does not collide with any of ``columns``, ignoring case."""
    existing_names = {column.lower() for column in columns}
    while name.lower() in existing_names:
        name += "_"
    return name


@dataclass(frozen=True)
class Level:
    """Schema of one of the five nested survey levels. ``found_as`` maps inferred fields to their XML names."""

    table: str
    element: str
    key: tuple[str, ...]
    fields: Mapping[str, str]
    found_as: Mapping[str, str] = MappingProxyType({})

    @property
    def columns(self) -> dict[str, str]:
        """Key and value columns with their types."""
        return {name: KEY_TYPES[name] for name in self.key} | dict(self.fields)

    @property
    def attributes(self) -> tuple[str, ...]:
        """The columns that this level adds to its parent's key."""
        return self.key if self.key == MISSION_KEY else self.key[-1:]


MISSIONS = Level(
    "missions",
    "mission",
    MISSION_KEY,
    {
        "missiontypename": "string",
        "callsignal": "string",
        "platformname": "string",
        "cruise": "string",
        "missionstartdate": "string",
        "missionstopdate": "string",
        "purpose": "string",
    },
)
STATIONS = Level(
    "fishstations",
    "fishstation",
    STATION_KEY,
    {
        "nation": "string",
        "stationtype": "string",
        "haulvalidity": "string",
        "gear": "string",
        "stationstartdate": "string",
        "stationstarttime": "string",
        "stationstopdate": "string",
        "stationstoptime": "string",
        "longitudestart": "double",
        "latitudestart": "double",
        "bottomdepthstart": "double",
        "distance": "double",
        "area": "string",
        "stationcomment": "string",
    },
)
CATCHES = Level(
    "catchsamples",
    "catchsample",
    CATCH_KEY,
    {
        "catchpartnumber": "int",
        "commonname": "string",
        "catchcategory": "string",
        "sampletype": "string",
        "samplerecipient": "string",
        "catchweight": "double",
        "catchcount": "int",
        "catchcomment": "string",
    },
)
INDIVIDUALS = Level(
    "individuals",
    "individual",
    FISH_KEY,
    {
        "length": "double",
        "individualweight": "double",
        "sex": "string",
        "maturationstage": "string",
        "fat": "string",
        "preferredagereading": "bigint",
    },
)
READINGS = Level(
    "agedeterminations",
    "agedetermination",
    READING_KEY,
    {"age": "int", "readability": "string", "readingdate": "string"},
)

LEVELS = (MISSIONS, STATIONS, CATCHES, INDIVIDUALS, READINGS)
ROOT_ELEMENT = "missions"

# In addition to the level elements, the rows of these two registers support extra fields.
REGISTER_ELEMENTS = ("gear", "cruise")
FIELD_TYPES = ("string", "int", "bigint", "double")

# Columns added during scanning and compilation. Extra fields cannot use these names.
_DERIVED_COLUMNS = (
    *(
        "doc_id",
        "doc_position",
        "data_year",
        "fetched_at",
        "usable",
        "xml_bytes",
        "body",
        "mission_seq",
    ),
    *(
        "missionid",
        "cruiseseriescode",
        "icesarea",
        "gearname",
        "gearcategory",
        "numberofreads",
    ),
)


@dataclass(frozen=True, order=True)
class Field:
    """An extra child element to extract, such as ``Field("individual", "gonadweight", "double")``.

    For an inferred field, ``found_as`` is the XML attribute or child element name, and ``name`` is the column name.
    """

    element: str
    name: str
    type: str = "string"
    found_as: str | None = None

    def __post_init__(self):
        valid_elements = [*(level.element for level in LEVELS), *REGISTER_ELEMENTS]
        if self.element not in valid_elements or self.type not in FIELD_TYPES:
            raise ValueError(
                f"A field belongs to one of {valid_elements} and has one of the types {FIELD_TYPES}."
            )
        if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", self.name):
            raise ValueError(f"{self.name!r} cannot be the name of a column.")


def get_field_types(element: str, fields: Iterable[Field]) -> dict[str, str]:
    return {field.name: field.type for field in fields if field.element == element}


def get_reserved_names() -> set[str]:
    """Return the names that a level's extra fields cannot use, regardless of case."""
    return {
        *_DERIVED_COLUMNS,
        *(name for level in LEVELS for name in (level.element, *level.columns)),
    }


def extend_layout(fields: Iterable[Field]) -> tuple[Level, ...]:
    """Return the five levels with extra fields. Names must be unique across levels, as the fact tables join them."""
    survey_fields = [
        field for field in fields if field.element not in REGISTER_ELEMENTS
    ]
    used_names = get_reserved_names()
    for field in survey_fields:
        if field.name.lower() in used_names:
            raise ValueError(f"The name of the field {field.name} is taken.")
        used_names.add(field.name.lower())

    def extend_level(level: Level) -> Level:
        level_fields = [
            field for field in survey_fields if field.element == level.element
        ]
        xml_names = {
            field.name: field.found_as for field in level_fields if field.found_as
        }
        return replace(
            level,
            fields={**level.fields, **get_field_types(level.element, level_fields)},
            found_as=xml_names,
        )

    return tuple(map(extend_level, LEVELS))

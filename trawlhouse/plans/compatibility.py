"""Check whether an existing database can be updated in place, needs only a schema version, or must be rebuilt."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, from_json, lit

from trawlhouse.schemas import SCHEMA_VERSION, Field
from trawlhouse.store import Snapshot

COMPATIBLE = "compatible"
LEGACY_COMPATIBLE = "legacy-compatible"
INCOMPATIBLE = "incompatible"

# The tables that an update requires, each with its required fields.
REQUIRED_FIELDS = {
    "mission": (
        "missionid",
        "missiontypename",
        "startyear",
        "platformname",
        "platform",
        "missionnumber",
    ),
    "stnall": ("missionid", "startyear"),
    "indall": ("missionid", "startyear"),
    "ageall": ("missionid", "startyear"),
    "filesize": ("dbyear", "filesize"),
    "metadata": ("timestart", "timeend"),
    "csindex": (),
}
VERSION_FIELD = "database_schema_version"
FIELDS_TABLE = "declared_fields"


def _has_table(table: str) -> str:
    return f"exists(stored_tables, t -> t.name <=> '{table}')"


def _has_field(table: str, field: str) -> str:
    return f"exists(stored_tables, t -> (t.name = '{table}' AND array_contains(t.fields, '{field}')) IS TRUE)"


def schema_status(catalogs: DataFrame) -> DataFrame:
    """Validate catalogs (``schema_version``, ``stored_tables``), adding ``status`` and ``missing`` tables or fields."""
    checks = []
    for table, fields in REQUIRED_FIELDS.items():
        checks.append(f"if({_has_table(table)}, NULL, '{table}')")
        checks += [
            f"if({_has_table(table)} AND NOT {_has_field(table, field)}, '{table}.{field}', NULL)"
            for field in fields
        ]
    status = f"""
        CASE WHEN size(missing) > 0 THEN '{INCOMPATIBLE}'
             WHEN NOT {_has_field("metadata", VERSION_FIELD)} THEN '{LEGACY_COMPATIBLE}'
             WHEN try_cast(schema_version AS decimal(20, 10)) = {SCHEMA_VERSION} THEN '{COMPATIBLE}'
             ELSE '{INCOMPATIBLE}' END
    """
    missing = f"sort_array(array_compact(array({', '.join(checks)})))"
    return catalogs.withColumn("missing", expr(missing)).withColumn(
        "status", expr(status)
    )


def get_catalog(snapshot: Snapshot) -> DataFrame:
    """Return a one-row catalog with the store's schema version, if recorded, and the fields of each table."""
    if "metadata" in snapshot and VERSION_FIELD in snapshot.fields("metadata"):
        version_df = snapshot.read("metadata").selectExpr(
            f"string(max({VERSION_FIELD})) AS schema_version"
        )
    else:
        version_df = snapshot.spark.sql("SELECT string(NULL) AS schema_version")
    tables_json = json.dumps(
        [{"name": name, "fields": snapshot.fields(name)} for name in snapshot.tables]
    )
    tables_schema = "array<struct<name: string, fields: array<string>>>"
    return version_df.withColumn(
        "stored_tables", from_json(lit(tables_json), tables_schema)
    )


def get_store_status(
    snapshot: Snapshot, extra_fields: Iterable[Field] | None = None
) -> str:
    """Return a store's schema status. It is also incompatible if ``extra_fields`` differ from its declared fields."""
    if extra_fields is not None and set(extra_fields) != declared_fields(snapshot):
        return INCOMPATIBLE
    return schema_status(get_catalog(snapshot)).select("status").first().status


def declared_fields(snapshot: Snapshot) -> set[Field]:
    """Return the extra fields that a database was compiled with."""
    return (
        {Field(*row) for row in snapshot.read(FIELDS_TABLE).collect()}
        if FIELDS_TABLE in snapshot
        else set()
    )

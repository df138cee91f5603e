"""Row counts and summary reports computed from a store's data files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, explode, expr, lit, map_from_arrays

from trawlhouse.operators.joins import merge_by_key, union_by_name, count_by_key
from trawlhouse.operators.literals import literal_rows
from trawlhouse.plans.compatibility import declared_fields
from trawlhouse.schemas import FACT_TABLES, MISSION_KEY, REGISTER_ELEMENTS
from trawlhouse.store import Snapshot, Store

FACT_ROW_COUNT_COLUMNS = tuple(f"{name}_rows" for name in FACT_TABLES)


def count_table_rows(snapshot: Snapshot, table_names: Sequence[str]) -> DataFrame:
    """Return each table's row count as ``rows``, or 0 if the table does not exist."""
    empty_df = snapshot.spark.range(0)
    return union_by_name(
        (snapshot.read(name) if name in snapshot else empty_df).select(
            lit(name).alias("table_name"), count("*").alias("rows")
        )
        for name in table_names
    )


def count_rows_per_year(snapshot: Snapshot, tables: Mapping[str, str]) -> DataFrame:
    """Count each table's rows per ``startyear``; ``tables`` maps output columns to table names."""

    def read_year_column(name: str) -> DataFrame:
        if name not in snapshot:
            return snapshot.spark.range(0).selectExpr("int(id) AS startyear")
        return snapshot.read(name).selectExpr(
            f"{snapshot.tables[name].year_column} AS startyear"
        )

    return count_by_key(
        ["startyear"],
        **{column: read_year_column(name) for column, name in tables.items()},
    )


def summarize_years(snapshot: Snapshot, *extra_dfs: DataFrame) -> DataFrame:
    """Return the fact table and manifest row counts and the source size for each year.

    DataFrames in ``extra_dfs`` must have one row per ``startyear``; their columns and years are added to the result.
    """
    tables = {
        **dict(zip(FACT_ROW_COUNT_COLUMNS, FACT_TABLES)),
        "manifest_rows": "source_manifest",
    }
    sizes = snapshot.read("filesize").selectExpr("dbyear AS startyear", "filesize")
    return merge_by_key(
        [count_rows_per_year(snapshot, tables), sizes, *extra_dfs], ["startyear"]
    ).fillna(0, list(tables))


def summarize_missions(snapshot: Snapshot, *columns: str) -> DataFrame:
    """Return each stored mission's ID, key, requested ``columns`` and row counts in the other fact tables."""
    tables = {f"{name}_rows": snapshot.read(name) for name in FACT_TABLES[1:]}
    missions = snapshot.read("mission").select("missionid", *MISSION_KEY, *columns)
    return missions.join(
        count_by_key(["missionid"], **tables), "missionid", "left"
    ).fillna(0, list(tables))


def build_year_labels(
    spark: SparkSession, label_col: str, labels: Mapping[int, str]
) -> DataFrame:
    """Build a DataFrame of ``startyear`` and a label column, e.g. per-year job outcomes for ``summarize_years``."""
    return literal_rows(spark, f"startyear int, {label_col} string", labels.items())


def scan_data_file_years(store: Store, table_name: str) -> DataFrame:
    """Return a ``startyear`` for every row in a year-partitioned table's data files, including orphaned files."""
    reader = store.spark.read.schema("nothing int").options(
        recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    year_expr = r"try_cast(regexp_extract(_metadata.file_path, r'=(-?\d+)/[^/]+$') AS int) AS startyear"
    return reader.parquet(*store.table_folders(table_name)).selectExpr(year_expr)


def profile_fields(snapshot: Snapshot) -> DataFrame:
    """Profile the completeness of each extra field for every fact table and year that has rows.

    ``total`` is the sum of the values for numeric fields, or of the UTF-8 byte lengths for string fields.
    """
    fields = sorted(
        field
        for field in declared_fields(snapshot)
        if field.element not in REGISTER_ELEMENTS
    )

    def unpivot_fields(table: str) -> DataFrame:
        present_cols = [
            field.name for field in fields if field.name in snapshot.fields(table)
        ]
        values = array(*[col(name).cast("string") for name in present_cols]).cast(
            "array<string>"
        )
        values_by_name = map_from_arrays(
            lit(present_cols).cast("array<string>"), values
        )
        return snapshot.read(table).select(
            lit(table).alias("table_name"), "startyear", explode(values_by_name)
        )

    field_rows = [
        (field.name, field.element, field.found_as or field.name, field.type)
        for field in fields
    ]
    fields_df = literal_rows(
        snapshot.spark,
        "key string, level string, field string, field_type string",
        field_rows,
    )
    counts = (
        union_by_name(map(unpivot_fields, FACT_TABLES))
        .groupBy("table_name", "startyear", "key", "value")
        .count()
    )
    # Normalize -0.0 to 0.0 so that they count as one distinct value.
    normalized_value = "if(field_type = 'double' AND value = '-0.0', '0.0', value)"
    return (
        counts.join(fields_df, "key")
        .groupBy("table_name", "startyear", "level", "field", "field_type")
        .agg(
            expr("sum(count) AS table_rows"),
            expr("sum(nvl2(value, count, 0)) AS filled_rows"),
            expr(f"count(DISTINCT {normalized_value}) AS distinct_values"),
            expr(
                "sum(count * if(field_type = 'string', octet_length(value), double(value))) AS total"
            ),
        )
    )

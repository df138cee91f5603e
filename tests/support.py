"""Helpers for building small inputs and for comparing Spark's results with DuckDB's."""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trawlhouse.sources.landing import TABLE_SCHEMAS


def get_data_folder(scale: str = "sf0.001") -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    assert all(record.keys() <= set(arrow_schema.names) for record in records)
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(schema: str, *rows) -> DataFrame:
    """Build a DataFrame from rows. `schema` is a DDL string or the name of a landing table."""
    schema = TABLE_SCHEMAS.get(schema, schema)
    return SparkSession.active().createDataFrame(
        make_arrow_table(schema, list(rows)), schema
    )


def append_to_landing(folder: Path, table: str, *rows) -> None:
    """Append rows to a landing table as a new Parquet file."""
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(TABLE_SCHEMAS[table], list(rows)),
        table_dir / f"{len(os.listdir(table_dir))}.parquet",
    )


@contextmanager
def session_settings(settings: dict[str, str]) -> Iterator[None]:
    conf = SparkSession.active().conf
    original_settings = {name: conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                conf.unset(name)
            else:
                conf.set(name, value)


def force_shuffle_partitions() -> AbstractContextManager:
    """Disable automatic broadcast joins and AQE partition coalescing so small inputs shuffle like large ones."""
    return session_settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan from the DataFrame's last collect, or the initial plan if it has not been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def get_shuffle_bytes(df: DataFrame) -> int:
    """Return the total data size of all shuffle exchanges. The DataFrame must already have been collected."""

    def sum_shuffle_bytes(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            return sum_shuffle_bytes(
                node.executedPlan()
                if node_type == "AdaptiveSparkPlanExec"
                else node.plan()
            )
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(node.children().apply(index))
            for index in range(node.children().size())
        )

    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, nulls first, with timestamps in UTC."""
    return _sorted_rows((df.selectExpr(*columns) if columns else df).toArrow())


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each landing table in the folder."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def assert_same_rows(actual: pa.Table, expected: duckdb.DuckDBPyRelation) -> None:
    """Assert that columns and rows match, including duplicates. Row order and small float differences are ignored."""
    assert actual.column_names == expected.columns
    actual_rows, expected_rows = (
        Counter(_to_tuples(table)) for table in (actual, expected.to_arrow_table())
    )
    extra_rows = sorted(
        (actual_rows - expected_rows).elements(), key=_float_tolerant_key
    )
    missing_rows = sorted(
        (expected_rows - actual_rows).elements(), key=_float_tolerant_key
    )
    assert len(extra_rows) == len(
        missing_rows
    ), f"unexpected: {extra_rows[:3]}, lacking: {missing_rows[:3]}"
    for actual_row, expected_row in zip(extra_rows, missing_rows):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _normalize_value(value):
    if isinstance(value, datetime):
        return (
            value.astimezone(timezone.utc)
            if value.tzinfo
            else value.replace(tzinfo=timezone.utc)
        )
    return tuple(value) if isinstance(value, list) else value


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(
        zip(
            *(
                [_normalize_value(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def _nulls_first_key(row) -> list[tuple]:
    return [(value is not None, value) for value in row]


def _float_tolerant_key(row: tuple) -> tuple:
    non_float_values = [None if isinstance(value, float) else value for value in row]
    return _nulls_first_key(non_float_values), [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(_to_tuples(table), key=_nulls_first_key)

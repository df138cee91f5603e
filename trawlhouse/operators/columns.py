"""Operators that apply uniformly across the columns of a table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct

from trawlhouse.functions.times import parse_date_prefix
from trawlhouse.operators.joins import union_by_name
from trawlhouse.store.scratch import materialize


def date_columns(df: DataFrame) -> list[str]:
    """Return the string columns whose name contains 'date'."""
    return [name for name, dtype in df.dtypes if "date" in name and dtype == "string"]


def convert_dates(df: DataFrame) -> DataFrame:
    """Parse the ``date_columns`` as dates; values that do not start with a valid date become null."""
    return df.withColumns({name: parse_date_prefix(name) for name in date_columns(df)})


def column_completeness(df: DataFrame) -> DataFrame:
    """Report each column's non-null count, whether it has any values, and the number of years it is all null."""
    yearly_counts = df.groupBy(col("startyear").alias("_year")).agg(
        *[count(name).alias(name) for name in df.columns]
    )
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            expr(f"coalesce(sum(`{name}`), 0) AS filled_rows"),
            expr(f"count_if(`{name}` > 0) > 0 AS kept"),
            expr(f"count_if(`{name}` = 0) AS empty_years"),
        )
        for name in df.columns
    ]
    return yearly_counts.agg(array(*column_stats).alias("figures")).select(
        inline("figures")
    )


def drop_empty_columns(
    tables: Mapping[str, DataFrame],
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Drop all-null columns. Return the pruned tables and a completeness report for every column."""
    table_reports = [
        column_completeness(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    ]
    report = materialize(union_by_name(table_reports), "column-fill")
    empty_columns = report.filter(~col("kept")).collect()
    pruned_tables = {
        name: df.drop(
            *[row.column_name for row in empty_columns if row.table_name == name]
        )
        for name, df in tables.items()
    }
    return pruned_tables, report

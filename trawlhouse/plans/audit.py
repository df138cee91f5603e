"""Data quality checks on the level tables: key integrity, unknown reference codes and delivery diffs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trawlhouse.operators.joins import (
    join_on,
    merge_by_key,
    union_by_name,
    count_by_key,
)
from trawlhouse.schemas import LEVELS, MISSION_KEY, Level
from trawlhouse.sources.landing import Levels
from trawlhouse.sources.registers import STANDARD_CODE_LISTS

_AUDIT_METRICS = (
    "row_count",
    "distinct_keys",
    "null_key_rows",
    "repeated_keys",
    "orphan_rows",
    "childless_rows",
)


def integrity_audit(levels: Levels) -> DataFrame:
    """Count rows, distinct keys, null-key rows, duplicate keys, orphans and childless rows per level and year."""
    tables = levels.tables()
    level_pairs = zip(LEVELS, [*LEVELS[1:], None])
    yearly_metrics = merge_by_key(
        [_audit_level(tables, level, child) for level, child in level_pairs],
        ["startyear"],
    )
    rows = [
        ", ".join([f"'{table}'", *(f"{table}_{metric}" for metric in _AUDIT_METRICS)])
        for table in tables
    ]
    return (
        yearly_metrics.selectExpr("*", "0L AS missions_orphan_rows")
        .selectExpr(
            "startyear",
            f"stack({len(rows)}, {', '.join(rows)}) AS (level, {', '.join(_AUDIT_METRICS)})",
        )
        .filter("row_count > 0")
        .select("level", "startyear", *_AUDIT_METRICS)
    )


def _audit_level(
    tables: dict[str, DataFrame], level: Level, child: Level | None
) -> DataFrame:
    """Compute a level's yearly metrics and its child level's orphan count from a single row count per key."""
    level_df = tables[level.table]
    counts = count_by_key(
        level.key,
        own=level_df,
        children=tables[child.table] if child else level_df.filter("false"),
    )
    any_null = " OR ".join(f"{name} IS NULL" for name in level.key)
    metrics = {
        f"{level.table}_row_count": "sum(own)",
        f"{level.table}_distinct_keys": "count_if(own > 0)",
        f"{level.table}_null_key_rows": f"sum(if({any_null}, own, 0))",
        f"{level.table}_repeated_keys": "count_if(own > 1)",
        f"{level.table}_childless_rows": (
            "sum(if(children = 0, own, 0))" if child else "0L"
        ),
    }
    if child:
        metrics[f"{child.table}_orphan_rows"] = "sum(if(own = 0, children, 0))"
    return counts.groupBy("startyear").agg(
        *[expr(f"{sql} AS {name}") for name, sql in metrics.items()]
    )


def find_unknown_codes(
    levels: Levels, codeindex: DataFrame, gearindex: DataFrame, taxaindex: DataFrame
) -> DataFrame:
    """Return the codes missing from their reference table, with row counts and first and last year of use."""
    code_columns = {*STANDARD_CODE_LISTS, "gear", "catchcategory"}
    used_codes = union_by_name(
        table.unpivot("startyear", columns, "column_name", "code")
        for table in levels.tables().values()
        if (columns := [name for name in table.columns if name in code_columns])
    )
    known_codes = union_by_name(
        [
            codeindex.selectExpr("reftable AS column_name", "code"),
            gearindex.selectExpr("'gear' AS column_name", "code"),
            taxaindex.selectExpr("'catchcategory' AS column_name", "tsn AS code"),
        ]
    )
    return (
        used_codes.filter("code IS NOT NULL")
        .groupBy("column_name", "code")
        .agg(
            expr("count(*) AS row_count"),
            expr("min(startyear) AS first_year"),
            expr("max(startyear) AS last_year"),
        )
        .join(known_codes, ["column_name", "code"], "anti")
    )


def diff_delivery(stored: Levels, delivered: Levels) -> DataFrame:
    """Count the unchanged, removed and added rows of the delivered missions per level and year.

    This previews what merging a delivery would change. An updated row counts as one removed and one added.
    """
    mission_keys = delivered.missions.select(*MISSION_KEY).distinct()

    def compare_level(level: Level) -> DataFrame:
        stored_df = join_on(
            stored.tables()[level.table], mission_keys, MISSION_KEY, "semi"
        )
        counts = count_by_key(
            list(level.columns), old=stored_df, new=delivered.tables()[level.table]
        )
        return counts.selectExpr(f"'{level.table}' AS level", "startyear", "old", "new")

    return (
        union_by_name(map(compare_level, LEVELS))
        .groupBy("level", "startyear")
        .agg(
            expr("sum(least(old, new)) AS unchanged"),
            expr("sum(greatest(old - new, 0)) AS removed"),
            expr("sum(greatest(new - old, 0)) AS added"),
        )
    )

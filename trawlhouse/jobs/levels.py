"""Write, audit and upsert the five level tables in a store."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from trawlhouse.jobs.years import collect_distinct_years
from trawlhouse.operators.dealing import repartition_documents
from trawlhouse.operators.joins import (
    join_on,
    left_join,
    merge_by_key,
    union_by_name,
    count_by_key,
)
from trawlhouse.operators.literals import literal_rows
from trawlhouse.plans.enrich import mission_id
from trawlhouse.schemas import LEVELS, MISSION_KEY, MISSIONS
from trawlhouse.sources.annual_files import validate_annual_files
from trawlhouse.sources.documents import add_mission_seq, scan_documents
from trawlhouse.sources.landing import Levels
from trawlhouse.store import Snapshot, Store
from trawlhouse.store.scratch import materialize, scratch_scope

# Maps each row count column in the reports to its level table.
LEVEL_COUNTS = {
    "missions": "missions",
    "stations": "fishstations",
    "catches": "catchsamples",
    "individuals": "individuals",
    "readings": "agedeterminations",
}


def split_documents(store: Store, landed_df: DataFrame) -> None:
    """Parse landed documents and write the five level tables, a ``documents`` audit table and ``quarantine``."""
    with scratch_scope(), store.transaction() as txn:
        scan = scan_documents(landed_df)
        for name, df in scan.tables().items():
            txn.overwrite(name, df, "startyear")
        txn.overwrite("documents", scan.documents, "data_year")
        txn.overwrite("quarantine", scan.bodies(usable=False), "data_year")


def audit_documents(snapshot: Snapshot) -> DataFrame:
    """Return the ``usable`` flag and per-level row counts for each document in the audit table."""
    counts = count_by_key(
        ["doc_id"],
        **{column: snapshot.read(name) for column, name in LEVEL_COUNTS.items()},
    )
    audit_df = snapshot.read("documents").select("doc_id", "data_year", "usable")
    return merge_by_key([audit_df, counts], ["doc_id"]).fillna(0, list(LEVEL_COUNTS))


def split_annual_files(
    store: Store, input_dir: str, years: Iterable[int] | None = None
) -> list[str]:
    """Write the five level tables from a directory of annual files and return the names of unusable files.

    The ``files`` audit table lists all files and ``filesize`` the usable ones. Each mission row includes its
    position in the file as ``mission_seq`` and the counts of its nested elements.
    """
    with scratch_scope(), store.transaction() as txn:
        files = validate_annual_files(store.spark, input_dir, years)
        scan = scan_documents(files.documents)
        tables = scan.tables()
        missions = add_mission_seq(tables["missions"]).join(
            scan.mission_contents(), ["doc_id", "doc_position"]
        )
        txn.overwrite("missions", missions, "startyear")
        for name, df in tables.items():
            if name != "missions":
                txn.overwrite(
                    name,
                    repartition_documents(df, "startyear"),
                    "startyear",
                    gathered=True,
                )
        file_rows = [
            (year, year in files.usable, size) for year, size in files.sizes.items()
        ]
        audit_df = literal_rows(
            store.spark, "dbyear int, usable boolean, filesize double", file_rows
        )
        txn.overwrite("files", audit_df)
        txn.overwrite("filesize", audit_df.filter("usable").drop("usable"), "dbyear")
    return files.unusable_names


def audit_annual_files(snapshot: Snapshot) -> DataFrame:
    """List each stored mission with its ``position`` in its file. A file without missions gets one row at position 0."""
    missions = snapshot.read("missions").withColumn(
        "missionid", mission_id(col("mission_seq"))
    )
    count_exprs = [
        f"coalesce({table}, 0) AS {name}"
        for name, table in LEVEL_COUNTS.items()
        if table != "missions"
    ]
    file_exprs = [
        "dbyear",
        "coalesce(mission_seq, 0) AS position",
        "usable",
        "filesize",
    ]
    files = snapshot.read("files").withColumn("startyear", col("dbyear"))
    joined_df = left_join(files, missions, ["startyear"], hot_right=True)
    joined_df = joined_df.withColumn(
        "startyear", expr("nvl2(missionid, startyear, NULL)")
    )
    return joined_df.selectExpr(
        *file_exprs, "missionid", *MISSIONS.columns, *count_exprs
    )


def store_levels(store: Store, levels: Levels) -> None:
    """Atomically overwrite the five level tables."""
    with store.transaction() as txn:
        for name, df in levels.tables().items():
            txn.overwrite(name, df, "startyear")


def upsert_missions(store: Store, incoming: Levels) -> DataFrame:
    """Upsert incoming missions into all five level tables in a single commit.

    A redelivered mission replaces all its existing rows at every level, and incoming missions are numbered
    after the year's retained ones. Only years with incoming missions are rewritten. Returns the kept,
    deleted, inserted and final row counts per level and year.
    """
    keys = materialize(incoming.missions.select(*MISSION_KEY).distinct(), "missions")
    years = collect_distinct_years(keys, "startyear")
    with store.transaction() as txn:
        before = txn.base
        for name, incoming_df in incoming.tables().items():
            retained_df = join_on(before.read(name, years), keys, MISSION_KEY, "anti")
            if name == "missions":
                incoming_df = _offset_mission_seq(incoming_df, retained_df)
            txn.replace_years(
                name, union_by_name([retained_df, incoming_df]), years, "startyear"
            )
    return _build_merge_report(before, store.snapshot(), incoming, keys)


def _offset_mission_seq(incoming_df: DataFrame, retained_df: DataFrame) -> DataFrame:
    max_seq_df = retained_df.groupBy("startyear").agg(
        F.max("mission_seq").alias("_last")
    )
    offset_seq = expr("mission_seq + coalesce(_last, 0)")
    return (
        incoming_df.join(max_seq_df, "startyear", "left")
        .withColumn("mission_seq", offset_seq)
        .drop("_last")
    )


def _build_merge_report(
    before: Snapshot, after: Snapshot, incoming: Levels, keys: DataFrame
) -> DataFrame:
    def union_levels(read: Callable[[str], DataFrame]) -> DataFrame:
        return union_by_name(
            read(level.table).selectExpr(f"'{level.table}' AS level", *MISSION_KEY)
            for level in LEVELS
        )

    readers = {"old": before.read, "inserted": incoming.tables().get, "new": after.read}
    counts = count_by_key(
        ["level", *MISSION_KEY],
        **{column: union_levels(read) for column, read in readers.items()},
    )
    return (
        join_on(counts, keys.withColumn("redelivered", lit(True)), MISSION_KEY, "left")
        .groupBy("level", "startyear")
        .agg(
            expr("sum(if(redelivered, 0, old)) AS kept"),
            expr("sum(if(redelivered, old, 0)) AS deleted"),
            expr("sum(inserted) AS inserted"),
            expr("sum(new) AS rows_after"),
        )
    )

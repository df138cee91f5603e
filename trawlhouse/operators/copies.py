"""Deduplicate wide rows without shuffling them.

Duplicates are detected from the id column alone and identified by Parquet file and row index. These positions are
stored as bitmaps, whose size depends on the files' row counts rather than on the number of duplicate ids.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from trawlhouse.operators.joins import join_on
from trawlhouse.operators.partitioning import is_small, repartition_per_core
from trawlhouse.store.scratch import materialize

# A Spark bitmap covers this many rows in 4 KB. MAX_BITMAPS amounts to 256 MB, covering up to two billion rows.
_BITMAP_ROWS = 32_768
MAX_BITMAPS = 2**16

_ROW_BLOCK_SQL = f"_row div {_BITMAP_ROWS}"


def deduplicate_by_id(
    df: DataFrame, id_col: str, max_bitmaps: int = MAX_BITMAPS
) -> DataFrame:
    """Keep one row per value of ``id_col``. Rows with the same id are assumed to be identical.

    For a large Parquet table, the other columns are read once and never shuffled, provided that at most
    ``max_bitmaps`` bitmaps need to be broadcast. Above that limit, or if unique row positions are unavailable, rows
    are shuffled by id. Small inputs are also shuffled, since they need repartitioning across the cores anyway.
    """
    if is_small(df):
        return repartition_per_core(df, id_col).dropDuplicates([id_col])
    if (indexed := _with_positions(df)) is None:
        return df.dropDuplicates([id_col])
    bitmaps = materialize(
        _build_duplicate_bitmaps(indexed.select(id_col, "_file", "_row"), id_col),
        "copies",
    )
    if not (num_bitmaps := bitmaps.count()):
        return df
    if num_bitmaps > max_bitmaps:
        return df.dropDuplicates([id_col])
    with_blocks = indexed.withColumn("_stretch", expr(_ROW_BLOCK_SQL))
    with_bitmaps = with_blocks.join(broadcast(bitmaps), ["_file", "_stretch"], "left")
    byte_sql = f"int(conv(hex(substr(_skipped, int(_row % {_BITMAP_ROWS} div 8) + 1, 1)), 16, 10))"
    return with_bitmaps.filter(
        f"_skipped IS NULL OR bit_get({byte_sql}, int(_row % 8)) = 0"
    ).select(*df.columns)


def _with_positions(df: DataFrame) -> DataFrame | None:
    """Add ``_file`` and ``_row``. Return None unless ``df`` is a direct Parquet scan, where positions are unique."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    if plan.nodeName() != "LogicalRelation":
        return None
    try:
        metadata = df.metadataColumn("_metadata")
        return df.withColumns(
            {"_file": metadata["file_path"], "_row": metadata["row_index"]}
        )
    except AnalysisException:
        return None


def _build_duplicate_bitmaps(positions: DataFrame, id_col: str) -> DataFrame:
    """Build a ``_skipped`` bitmap per ``_file`` and row block (``_stretch``), marking all but each id's first row."""
    id_stats = positions.groupBy(id_col).agg(
        expr("min(struct(_file, _row)) AS _first"), expr("count(*) AS _rows")
    )
    duplicates = join_on(
        positions, materialize(id_stats.filter("_rows > 1"), "repeated"), [id_col]
    )
    by_block = duplicates.filter("struct(_file, _row) != _first").groupBy(
        "_file", expr(_ROW_BLOCK_SQL).alias("_stretch")
    )
    return by_block.agg(
        expr(f"bitmap_construct_agg(_row % {_BITMAP_ROWS}) AS _skipped")
    )

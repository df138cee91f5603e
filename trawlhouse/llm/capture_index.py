"""Build a capture index over many web archives, ordered by URL key and time, using an external merge sort.

Reader tasks sort their records into runs of bounded length. The runs are range-partitioned into ranges of
roughly equal size, and the run segments in each range are merged with a loser tree. Partitioning uses the
full sort key, so the captures of a single hot URL are also spread across tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trawlhouse.llm.warc import RECORD_SCHEMA, list_archive_files, iter_records
from trawlhouse.store.scratch import keeps_only_its_result, materialize

CAPTURES_PER_RUN = 50_000

_SORT_COLUMNS = ("url_key", "captured_at", "tie", "file", "offset")
_RUN_SCHEMA = f"{RECORD_SCHEMA}, url_key string, tie long, run long, rank long"
_URL = re.compile(
    r"(?s)(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\d*\.)?([^/?#]*?)(:\d+)?(/[^?]*)?(?:\?(.*))?"
)
_EXHAUSTED = (True,)


def index_captures(
    spark: SparkSession, archive_dir: str, run_captures: int = CAPTURES_PER_RUN
) -> DataFrame:
    """Return the ``read_archives`` records without payloads, adding ``url_key``, ``position`` and ``capture_number``.

    ``position`` is the 0-based global index by URL key and time; ``capture_number`` is the 1-based index within
    a key. Ties are broken by page id (nulls first), then by file and offset. A capture without a URL gets an
    empty key. A directory without archives yields no rows.
    """
    merged_df = _merged_ranges(list_archive_files(spark, archive_dir), run_captures)
    # Only a range's first key can continue from earlier ranges, so one summary row per range is enough.
    last_capture = F.max(struct("rank", "url_key", "capture_number")).alias("last")
    range_window = Window.orderBy("range")
    key_window = Window.partitionBy("last.url_key").orderBy("range")
    range_stats_df = merged_df.groupBy("range").agg(
        count("*").alias("captures"), last_capture
    )
    range_offsets_df = range_stats_df.withColumn(
        "history", F.sum("last.capture_number").over(key_window)
    ).select(
        "range",
        (F.sum("captures").over(range_window) - col("captures")).alias("before"),
        lag(struct("last.url_key", "history")).over(range_window).alias("open"),
    )
    return merged_df.join(materialize(range_offsets_df, "range-ends"), "range").select(
        *[
            name
            for name in StructType.fromDDL(RECORD_SCHEMA).names
            if name != "payload"
        ],
        "url_key",
        expr("before + rank AS position"),
        expr(
            "capture_number + if(url_key = open.url_key, open.history, 0) AS capture_number"
        ),
    )


@keeps_only_its_result
def _merged_ranges(files_df: DataFrame, run_captures: int) -> DataFrame:
    """Return all captures with their ``range`` partition id, and their ``rank`` and ``capture_number`` within it."""
    schema = to_arrow_schema(StructType.fromDDL(_RUN_SCHEMA))

    def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_run_id = TaskContext.get().partitionId() << 32
        for run_id, captures in enumerate(
            batched(iter_records(batches, payloads=False), run_captures), first_run_id
        ):
            for capture in captures:
                tiebreaker = (
                    -(2**63) if capture["page_id"] is None else capture["page_id"]
                )
                capture.update(
                    url_key=url_key(capture["url"]), tie=tiebreaker, run=run_id
                )
            table = pa.Table.from_pylist(list(captures), schema).sort_by(
                [(name, "ascending") for name in _SORT_COLUMNS]
            )
            yield from _assign_ranks(table).to_batches()

    runs_df = materialize(files_df.mapInArrow(sort_runs, _RUN_SCHEMA), "runs")
    num_ranges = (
        runs_df.count() // run_captures
        + files_df.sparkSession.sparkContext.defaultParallelism
    )
    merged_schema = f"{_RUN_SCHEMA}, range long, capture_number long"
    return runs_df.repartitionByRange(num_ranges, *_SORT_COLUMNS).mapInArrow(
        _merge_range, merged_schema
    )


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the contiguous run segments in one range partition, which holds about as many captures as one run."""
    if not (input_batches := list(batches)):
        return
    table = pa.Table.from_batches(input_batches).sort_by(
        [("run", "ascending"), ("rank", "ascending")]
    )
    columns = [
        table[name].cast(pa.int64()) if name == "captured_at" else table[name]
        for name in _SORT_COLUMNS
    ]
    keys = list(zip(*(column.to_pylist() for column in columns), range(len(table))))
    run_starts = np.flatnonzero(np.diff(table["run"].to_numpy(), prepend=-1))
    merged_keys = list(
        merge_sorted(
            [keys[start:stop] for start, stop in pairwise([*run_starts, len(keys)])]
        )
    )
    rank = np.arange(len(merged_keys))
    is_new_url_key = np.array(
        [True, *(prev[0] != curr[0] for prev, curr in pairwise(merged_keys))]
    )
    table = _assign_ranks(table.take([key[-1] for key in merged_keys]))
    table = table.append_column(
        "range", pa.array(np.full(len(table), TaskContext.get().partitionId()))
    )
    capture_numbers = rank - np.maximum.accumulate(rank * is_new_url_key) + 1
    yield from table.append_column(
        "capture_number", pa.array(capture_numbers)
    ).to_batches()


def _assign_ranks(table: pa.Table) -> pa.Table:
    return table.set_column(
        table.column_names.index("rank"), "rank", pa.array(np.arange(len(table)))
    )


def merge_sorted(runs: Sequence[Iterable]) -> Iterator:
    """Merge k sorted runs using a loser tree, with one comparison per level for each item.

    Each internal node stores the run that lost its comparison, and node 0 stores the overall winner. Advancing
    the winner replays only its leaf-to-root path. The merge is stable: ties go to the earlier run.
    """
    iterators = [iter(run) for run in runs]

    def read_next(run_id: int) -> tuple:
        return next(((False, item, run_id) for item in iterators[run_id]), _EXHAUSTED)

    heads = [read_next(run_id) for run_id in range(len(iterators))]
    tree: list[int | None] = [None] * len(iterators)

    def update_tree(run_id: int) -> None:
        node = (run_id + len(tree)) // 2
        while node and tree[node] is not None:
            if heads[tree[node]] < heads[run_id]:
                tree[node], run_id = run_id, tree[node]
            node //= 2
        tree[node] = run_id

    for run_id in range(len(iterators)):
        update_tree(run_id)
    while tree and heads[winner := tree[0]] is not _EXHAUSTED:
        yield heads[winner][1]
        heads[winner] = read_next(winner)
        update_tree(winner)


def url_key(url: str | None) -> str:
    """The sort-friendly form of a URL, such as ``com,example)/a?x=1&y=2``, which keeps a site's pages together.

    It is in lower case, with the host reversed and the parameters sorted, and has no scheme, user, leading
    www, default port, closing slash or fragment.
    """
    if not url:
        return ""
    host, port, path, query = _URL.fullmatch(url.lower().partition("#")[0]).groups("")
    authority = ",".join(reversed(host.strip(".").split("."))) + (
        "" if port in (":80", ":443") else port
    )
    sorted_query = "?" + "&".join(sorted(query.split("&"))) if query else ""
    return f"{authority}){path.rstrip('/') or '/'}{sorted_query}"

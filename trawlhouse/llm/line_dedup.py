"""Deduplicate repeated runs of lines across a corpus, using only DataFrame functions.

Lines are mapped to ids. A line that occurs only once in the corpus ends a sequence, since no repeated run can
span it. In the suffix array of these sequences, all occurrences of a run form one longest-common-prefix (LCP)
interval. The earliest occurrence in each interval is kept and the rest are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    crc32,
    get,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from trawlhouse.llm.batches import DOCUMENT_KEY, variant
from trawlhouse.llm.suffix_array import lcp_intervals, suffix_array
from trawlhouse.operators.joins import union_by_name
from trawlhouse.store.scratch import keeps_only_its_result, materialize

MIN_LINES = 1
LONG_LINE_THRESHOLD = 40

# Match only newlines followed by a non-blank line, so that blank lines stay attached to the preceding line.
_LINE_BREAK = r"\n(?=[^\S\n]*+\S)"
_LINE_CONTENT_KEY = ["hash", "checksum", "length"]


def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    long_line: int = LONG_LINE_THRESHOLD,
    spared: str | None = None,
) -> DataFrame:
    """Remove from ``text`` every run of lines that occurs earlier in the corpus, ordered by id and line number.

    By default a single line of any length counts as a run, so every duplicate line is removed. With a higher
    ``min_lines``, shorter runs are kept, except for their lines of at least ``long_line`` characters. Lines are
    matched exactly, on a 96-bit hash and their length. Blank lines are attached to the preceding line and are not
    compared or numbered, except at the start of the text. The first occurrence of a line is always kept, as is any
    line that contains a match for the regular expression ``spared``.

    Returns all rows and columns, plus ``removed_lines`` (the zero-based numbers of the removed lines) and
    ``repeated_runs`` (the first ``line`` and number of ``lines`` of each maximal run that also occurs
    elsewhere, earlier or later). A null text stays null, and a text with all lines removed becomes empty. Rows with
    the same id and text are treated as one document and get the same result. Other rows that share an id are
    ordered by text hash, and rows with a null id sort last.
    """
    if min_lines < 1:
        raise ValueError("A run has at least one line.")
    runs_by_document = _find_repeats(docs, min_lines, long_line, spared)
    rows = docs.drop("removed_lines", "repeated_runs")
    # Pack the results in a struct named after an output column to avoid collisions with input column names.
    result_struct = col("repeated_runs")
    join_condition = col("doc_id").eqNullSafe(result_struct["doc_id"]) & (
        variant() == result_struct["variant"]
    )
    joined = rows.join(
        runs_by_document.select(struct("*").alias("repeated_runs")),
        join_condition,
        "left",
    )
    result_columns = [
        coalesce(result_struct[name], array()).alias(name)
        for name in ("removed_lines", "repeated_runs")
    ]
    return joined.select(rows["*"], *result_columns).withColumn(
        "text", _drop_lines(col("removed_lines"))
    )


def find_original_keys(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Return the ``DOCUMENT_KEY`` of the ``originals`` that ``docs`` were derived from by removing zero or more lines.

    An original matches a document if it has the same id and contains all its lines. Rows with a null id or text
    have no match. Only line hashes are shuffled.
    """
    line_hashes = transform(split("text", "\n"), lambda line: xxhash64(line))
    remaining_hashes = materialize(
        docs.groupBy("doc_id").agg(F.max(line_hashes).alias("remaining")), "remains"
    )
    # Avoid a semi join: Spark would push it below the hashing and shuffle the full texts.
    joined = originals.select("doc_id", variant(), line_hashes.alias("hashes")).join(
        remaining_hashes, "doc_id"
    )
    return joined.filter("array_size(array_except(remaining, hashes)) = 0").select(
        *DOCUMENT_KEY
    )


def _drop_lines(removed_lines: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        indices = array_except(sequence(lit(0), size(lines) - 1), removed_lines)
        return array_join(transform(indices, lambda index: get(lines, index)), "\n")

    # Wrap the lines in a single-element array so that Spark splits the text once rather than once per line.
    cleaned_text = transform(array(split("text", _LINE_BREAK)), join_remaining_lines)[0]
    return when(size(removed_lines) > 0, cleaned_text).otherwise(col("text"))


@keeps_only_its_result
def _find_repeats(
    docs: DataFrame, min_lines: int, long_line: int, spared: str | None
) -> DataFrame:
    symbols = _repeated_lines(docs, spared)
    suffixes = suffix_array(symbols)
    occurrences = materialize(lcp_intervals(suffixes, [1, min_lines]), "intervals")
    first_occurrences = occurrences.groupBy("depth", "interval").agg(
        F.min("at").alias("at")
    )
    duplicates = occurrences.join(first_occurrences, ["depth", "at"], "anti")
    duplicate_positions = duplicates.selectExpr(
        "explode(sequence(at, at + depth - 1)) AS at", "depth"
    )
    run_lengths = suffixes.filter("common > 0").selectExpr(
        "explode(array(at, before)) AS at", "common AS lines"
    )
    position_stats = (
        union_by_name([duplicate_positions, run_lengths])
        .groupBy("at")
        .agg(F.max("depth").alias("depth"), F.max("lines").alias("lines"))
    )

    min_run_length = when(col("length") >= long_line, 1).otherwise(min_lines)
    removed_lines = collect_list(when(col("depth") >= min_run_length, col("line")))
    runs = collect_list(when(col("lines") >= min_run_length, struct("line", "lines")))
    maximal_runs = "filter(runs, (run, i) -> i = 0 OR run.line + run.lines > runs[i - 1].line + runs[i - 1].lines)"
    return (
        symbols.join(position_stats, "at")
        .groupBy(*DOCUMENT_KEY)
        .agg(
            sort_array(removed_lines).alias("removed_lines"),
            sort_array(runs).alias("runs"),
        )
        .selectExpr(*DOCUMENT_KEY, "removed_lines", f"{maximal_runs} AS repeated_runs")
    )


@keeps_only_its_result
def _repeated_lines(docs: DataFrame, spared: str | None) -> DataFrame:
    """Return the lines that occur more than once, as input to ``suffix_array``. ``at`` increases in corpus order."""
    exploded = docs.select("doc_id", variant(), "text")
    exploded = exploded.select(
        *DOCUMENT_KEY, posexplode(split("text", _LINE_BREAK)).alias("line", "text")
    )
    content = substring_index("text", "\n", 1)
    key_columns = [xxhash64(content), crc32(content.cast("binary")), length(content)]
    lines = exploded.filter((col("line") > 0) | col("text").rlike(r"\S"))
    if spared:
        lines = lines.filter(~col("text").rlike(spared))
    lines = materialize(
        lines.withColumns(dict(zip(_LINE_CONTENT_KEY, key_columns))).drop("text"),
        "lines",
    )
    repeated_keys = lines.groupBy(*_LINE_CONTENT_KEY).count().filter("count > 1")
    line_ids = materialize(
        repeated_keys.select(
            *_LINE_CONTENT_KEY, monotonically_increasing_id().alias("symbol")
        ),
        "line-ids",
    )

    corpus_order = [col("doc_id").asc_nulls_last(), col("variant")]
    document_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("line")
    sequence_window = Window.partitionBy(*DOCUMENT_KEY, "sequence")
    return (
        materialize(
            lines.join(line_ids, _LINE_CONTENT_KEY).select(
                *DOCUMENT_KEY, "line", "length", "symbol"
            ),
            "repeated-lines",
        )
        .repartitionByRange(*corpus_order)
        .distinct()
        .withColumn("sequence", col("line") - row_number().over(document_window))
        .withColumns(
            {
                "span": count("*").over(sequence_window),
                "room": F.max("line").over(sequence_window) - col("line") + 1,
            }
        )
        .sortWithinPartitions(*corpus_order, "line")
        .withColumn("at", monotonically_increasing_id())
    )

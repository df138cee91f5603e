"""Build a suffix array with longest common prefixes (LCP) over many id sequences, using only DataFrame functions.

Suffixes are ranked by prefix doubling (Manber and Myers, 1993): the ranks of two adjacent substrings of length h
determine the rank of one of length 2h. Only distinct rank pairs are sorted, so frequent substrings do not become
hot keys. A sequence is excluded from further iterations once h reaches its length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lead, least, lit

from trawlhouse.operators.joins import union_by_name
from trawlhouse.operators.ordered import with_ascending_id, with_position
from trawlhouse.store.scratch import keeps_only_its_result, materialize

_BLOCK_ROWS = 16_384


@keeps_only_its_result
def suffix_array(symbols: DataFrame) -> DataFrame:
    """Sort all suffixes, returning ``at``, 0-based index ``place``, predecessor ``before`` and LCP length ``common``.

    ``symbols`` has one row per position ``at`` (consecutive within a sequence), with a non-negative ``symbol``,
    the sequence length ``span`` and the remaining length ``room``. A prefix sorts before its extensions, and
    equal suffixes are adjacent.
    """
    max_length = symbols.agg(F.max("span")).first()[0] or 1
    levels = [
        symbols.selectExpr(
            "at", "room", "span", "symbol AS rank", "array(symbol) AS ranks"
        )
    ]
    while (width := 2 ** (len(levels) - 1)) < max_length:
        levels[-1] = materialize(_with_next_rank(levels[-1], width), "ranks")
        levels.append(_prefix_doubling_step(levels[-1].filter(col("span") > width)))
    levels[-1] = materialize(levels[-1], "ranks")
    # Sorting by the ranks from every level also orders suffixes whose sequences finished in different iterations.
    final = union_by_name(
        level.filter(f"span <= {2**k}").select("at", "room", "ranks")
        for k, level in enumerate(levels)
    )
    return _with_lcp_lengths(
        with_position(final, [col("ranks")[0], "ranks", "at"], "place"), levels
    )


def _with_next_rank(level: DataFrame, width: int) -> DataFrame:
    sequence_window = Window.partitionBy(col("at") + col("room")).orderBy("at")
    return level.withColumn("following", lead("rank", width, -1).over(sequence_window))


def _prefix_doubling_step(level: DataFrame) -> DataFrame:
    rank_cols = ["rank", "following"]
    ranked = level.join(
        with_ascending_id(level.select(*rank_cols).distinct(), rank_cols, "doubled"),
        rank_cols,
    )
    return ranked.selectExpr(
        "at",
        "room",
        "span",
        "doubled AS rank",
        "concat(ranks, array(doubled)) AS ranks",
    )


def _with_lcp_lengths(suffixes: DataFrame, levels: Sequence[DataFrame]) -> DataFrame:
    """Add LCP lengths of adjacent suffixes. Their ranks give the highest bit; each lower bit needs one lookup."""
    previous = suffixes.selectExpr(
        "place + 1 AS place",
        "at AS before",
        "room AS other_room",
        "ranks AS other_ranks",
    )
    n_matching = "coalesce(size(filter(ranks, (rank, level) -> rank = get(other_ranks, level))), 0)"
    pairs = suffixes.join(previous, "place", "left").selectExpr(
        "at",
        "place",
        "before",
        "least(room, other_room) AS most",
        f"int(shiftleft(1L, {n_matching}) div 2) AS sure",
    )
    pairs = materialize(pairs.withColumn("common", least("sure", "most")), "neighbours")
    is_unresolved = expr("sure > 1 AND sure < most")
    active_pairs = pairs.limit(0)
    for k in reversed(range(len(levels) - 2)):
        active_pairs = active_pairs.unionByName(
            pairs.filter(is_unresolved & (col("sure") == 2 ** (k + 1)))
        )
        for side in ("at", "before"):
            ranks = levels[k].selectExpr("at AS probe", f"rank AS {side}_rank")
            active_pairs = active_pairs.join(
                ranks, expr(f"probe = {side} + common"), "left"
            ).drop("probe")
        increment = expr(
            f"if(common + {2**k} <= most AND at_rank = before_rank, {2**k}, 0)"
        )
        active_pairs = active_pairs.withColumn(
            "common", col("common") + increment
        ).select(pairs.columns)
    return active_pairs.unionByName(pairs.filter(~is_unresolved)).select(
        "at", "place", "before", "common"
    )


def lcp_intervals(
    suffixes: DataFrame, depths: Sequence[int], block_rows: int = _BLOCK_ROWS
) -> DataFrame:
    """For each ``depth``, return the suffixes (``at``) that share a prefix of that length, with their ``interval``.

    An interval is a range of suffix array indices, identified by its first index. It can be arbitrarily large,
    so its start is computed within fixed-size blocks, carrying one value per block across block boundaries.
    """
    rows = suffixes.select(
        "*", explode(lit(sorted(set(depths)))).alias("depth")
    ).withColumns(
        {
            "block": expr(f"place div {block_rows}"),
            "opening": expr("if(common < depth, place, null)"),
        }
    )
    prior_blocks = (
        Window.partitionBy("depth")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = rows.groupBy("depth", "block").agg(
        F.max(F.max("opening")).over(prior_blocks).alias("carried")
    )
    running_window = (
        Window.partitionBy("depth", "block")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        rows.join(carryover, ["depth", "block"])
        .withColumn(
            "interval", coalesce(F.max("opening").over(running_window), "carried")
        )
        .filter("common >= depth")
        .selectExpr(
            "depth",
            "`interval`",
            "explode(if(place = `interval` + 1, array(before, at), array(at))) AS at",
        )
    )

"""Group spelling variants using a similarity join on PartEnum signatures.

Each word is a binary vector with one coordinate per occurrence (first, second and so on) of each letter, so one
edit changes at most two coordinates. PartEnum (Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins",
2006) partitions the coordinates and enumerates unions of parts such that two vectors within that distance agree
on at least one union. These projections are the signatures. Words are equi-joined on them, then verified.

Letter counts alone are not selective for short words, so a signature also includes the shorter word's length and one
of its halves, since an edit leaves one half unchanged. This loses no pairs and avoids about 90% of comparisons.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    split,
    translate,
    when,
    xxhash64,
)

from trawlhouse.operators.ordered import with_ascending_id
from trawlhouse.operators.partitioning import spread
from trawlhouse.store.scratch import keeps_only_its_result, materialize

WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 5
MIN_COUNT = 3

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HAMMING_DISTANCE = 2

# Spark's levenshtein is quadratic, and is faster than a linear comparison only up to about this length.
_MAX_SHORT_WORD_LENGTH = 64


@dataclass(frozen=True)
class PartEnum:
    """A signature scheme that splits coordinates into ``parts`` of ``subparts`` each. Settings never affect results.

    More subparts give more signatures, each more selective. Those shared by over ``crowd`` words are not joined on.
    """

    parts: int = 1
    subparts: int = 4
    crowd: int = 512

    def __post_init__(self):
        if min(self.parts, self.crowd) < 1 or self.subparts <= self.differences:
            raise ValueError(
                "A part needs more subparts than differences may fall into it."
            )

    @property
    def differences(self) -> int:
        """The Hamming distance threshold that two similar vectors must meet in at least one part."""
        return math.ceil((_HAMMING_DISTANCE + 1) / self.parts) - 1

    def unions(self) -> list[tuple[int, ...]]:
        """Return the subpart indices of each signature: all but ``differences`` of the subparts in one part."""
        starts = range(0, self.parts * self.subparts, self.subparts)
        size = self.subparts - self.differences
        return [
            union
            for start in starts
            for union in combinations(range(start, start + self.subparts), size)
        ]

    def projections(self, word: Column) -> Column:
        """Hash the word's vector projected onto each of the ``unions``. A letter's coordinates share a subpart."""
        n_bins = self.parts * self.subparts

        def add_letter(sums: Column, letter: Column) -> Column:
            bin_id = F.ascii(letter) % n_bins
            return array(
                *[
                    when(bin_id == k, sums[k] + F.hash(letter)).otherwise(sums[k])
                    for k in range(n_bins)
                ]
            )

        def project(sums: Column) -> Column:
            unions = enumerate(self.unions())
            return array(
                *[
                    xxhash64(lit(index), *[sums[k] for k in union])
                    for index, union in unions
                ]
            )

        return aggregate(
            split(word, ""),
            array_repeat(lit(0).cast("long"), n_bins),
            add_letter,
            project,
        )


def tokenize_words(docs: DataFrame, pattern: str = WORD_PATTERN) -> DataFrame:
    """Return one (``doc_id``, ``word``) row per pattern match, lowercasing only A-Z. Null text yields no rows."""
    tokens = spread(docs.select("doc_id", "text"), "doc_id")
    tokens = tokens.select(
        "doc_id", explode(regexp_extract_all("text", lit(pattern), 0)).alias("word")
    )
    is_ascii = octet_length("word") == F.length("word")
    lowered = when(is_ascii, lower("word")).otherwise(
        translate("word", _CAPITALS, _CAPITALS.lower())
    )
    return tokens.withColumn("word", lowered)


def count_words(
    tokens: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return the count ``n`` of each ``word`` that meets both thresholds. Duplicate rows are counted."""
    counts = (
        tokens.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    return counts.filter(col("n") >= min_count)


@keeps_only_its_result
def group_spellings(
    counts: DataFrame, min_ratio: float = 2, scheme: PartEnum = PartEnum()
) -> DataFrame:
    """Return each ``word`` with its count ``n``, ``n_near``, preferred ``form``, its count ``form_n``, and ``root``.

    ``n_near`` counts neighbours: words one code point insertion, deletion or substitution away, at any length. The
    form is the most frequent neighbour (ties broken by code point order) if it is at least ``min_ratio`` times as
    frequent as the word, and null otherwise. The root is the last word in the chain of forms. Null and empty words
    are dropped, counts of duplicate words are summed, and null counts are treated as 0.
    """
    if min_ratio <= 1:
        raise ValueError("A form must be more frequent than its variants.")
    words = _ranked(counts)
    edges = near_pairs(words, scheme).selectExpr("stack(2, a, b, b, a) AS (id, other)")
    neighbours = edges.groupBy("id").agg(
        count("*").alias("n_near"), F.min("other").alias("best")
    )
    forms = words.selectExpr("id AS form_id", "word AS form", "n AS form_n")
    is_preferred = expr(f"best = form_id AND form_n >= {min_ratio} * n AND form_n > n")
    linked = materialize(
        words.join(neighbours, "id", "left").join(forms, is_preferred, "left"), "forms"
    )
    roots = _resolve_roots(
        linked.filter("form IS NOT NULL").selectExpr(
            "id", "form_id AS root_id", "form AS root"
        )
    )
    return linked.join(roots, "id", "left").selectExpr(
        "word",
        "form",
        "coalesce(root, word) AS root",
        "n",
        "coalesce(n_near, 0) AS n_near",
        "form_n",
    )


@keeps_only_its_result
def near_pairs(words: DataFrame, scheme: PartEnum = PartEnum()) -> DataFrame:
    """Return the id pairs (``a``, ``b``) at edit distance 1 among distinct, non-empty words (``id``, ``word``).

    No word is compared with more than ``crowd`` others per signature. Words with a more frequent signature (a hot
    key) are instead joined on their single-character deletions, which only words one edit apart share.
    """
    projected = spread(words.select("id", "word"), "id").withColumn(
        "projections", scheme.projections(col("word"))
    )
    projected = materialize(projected, "projections")
    shorter = _signatures(projected, shortened=False)
    longer = _signatures(projected, shortened=True)
    hot_keys = materialize(
        shorter.groupBy("signature").count().filter(col("count") > scheme.crowd),
        "crowded",
    )
    pairs = _verify_candidates(
        _join_on_signatures(
            *(df.join(hot_keys, "signature", "anti") for df in (shorter, longer))
        )
    )
    if not hot_keys.isEmpty():
        hot_key_words = (
            shorter.union(longer)
            .join(hot_keys, "signature", "semi")
            .select("id", "word")
            .distinct()
        )
        pairs = pairs.union(
            _verify_candidates(_join_on_deletions(materialize(hot_key_words, "crowds")))
        )
    return pairs.distinct()


@keeps_only_its_result
def _ranked(counts: DataFrame) -> DataFrame:
    """Assign ids in descending frequency order, so the lowest id in any group is its most frequent word."""
    totals = (
        counts.filter("word != ''")
        .groupBy("word")
        .agg(expr("bigint(coalesce(sum(n), 0)) AS n"))
    )
    return with_ascending_id(materialize(totals, "words"), [desc("n"), "word"], "id")


def _signatures(projected: DataFrame, shortened: bool) -> DataFrame:
    """Build join signatures for matching words of the same length or, if ``shortened``, one character shorter."""
    length = f"(length(word) - {int(shortened)})"
    halves = f"xxhash64({length}, 0, left(word, int({length} div 2)))"
    halves += f", xxhash64({length}, 1, right(word, int(({length} + 1) div 2)))"
    rows = projected.selectExpr("*", f"stack(2, {halves}) AS half").withColumn(
        "projection", explode("projections")
    )
    return rows.selectExpr("xxhash64(projection, half) AS signature", "id", "word")


def _join_on_signatures(shorter: DataFrame, longer: DataFrame) -> DataFrame:
    """Join words by signature to words of the same length and to the ``longer`` words."""
    others = shorter.withColumn("inserts", lit(False)).union(
        longer.withColumn("inserts", lit(True))
    )
    # Force a sort-merge join: Spark underestimates the row count after exploding signatures and might broadcast.
    return shorter.join(
        others.withColumnsRenamed({"id": "b", "word": "other"}).hint("merge"),
        "signature",
    )


def _join_on_deletions(words: DataFrame) -> DataFrame:
    """Join on one-character deletions: from both words for substitutions, from the longer word for insertions."""
    deletions = words.selectExpr("*", "explode(sequence(1, length(word))) AS at")
    deletions = deletions.selectExpr(
        "id", "at", "xxhash64(overlay(word PLACING '' FROM at FOR 1)) AS rest"
    )
    others = deletions.withColumnRenamed("id", "b").hint("merge")
    replaced = (
        deletions.join(others, ["rest", "at"])
        .filter("id < b")
        .selectExpr("id", "b", "false AS inserts")
    )
    inserted = (
        words.selectExpr("id", "xxhash64(word) AS rest")
        .join(others, "rest")
        .selectExpr("id", "b", "true")
    )
    return (
        replaced.union(inserted)
        .join(words, "id")
        .join(words.selectExpr("id AS b", "word AS other"), "b")
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Keep pairs where ``other`` is ``word`` with one insertion or, listing the lower id first, one substitution."""
    diff_pos = "int(array_position(zip_with(split(word, ''), split(other, ''), (x, y) -> x <=> y), false))"
    is_single_edit = f"""
        CASE WHEN NOT inserts AND id >= b THEN false
             WHEN octet_length(word) <= {_MAX_SHORT_WORD_LENGTH} THEN levenshtein(word, other, 1) = 1
             ELSE substr(other, {diff_pos} + 1) = substr(word, {diff_pos} + if(inserts, 0, 1)) END
    """
    return candidates.filter(is_single_edit).selectExpr("id AS a", "b")


def _resolve_roots(links: DataFrame) -> DataFrame:
    """Resolve each link to its root by pointer jumping. Counts increase along a chain, so chains are short."""
    while True:
        parents = links.selectExpr(
            "id AS root_id", "root_id AS next_id", "root AS next"
        )
        updates = [
            "coalesce(next_id, root_id) AS root_id",
            "coalesce(next, root) AS root",
            "next IS NOT NULL AS moved",
        ]
        links = materialize(
            links.join(parents, "root_id", "left").selectExpr("id", *updates), "roots"
        )
        if links.filter("moved").isEmpty():
            return links

"""Detect and redact passwords, keys and tokens using only DataFrame functions.

A trigram index selects the candidate documents for each rule, and the rule's regex runs only on those
candidates. A rule with no required trigram runs on every document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_join,
    array_prepend,
    col,
    expr,
    flatten,
    get,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from trawlhouse.llm.trigrams import find_candidates, trigram_postings, trigram_query
from trawlhouse.operators.joins import join_on
from trawlhouse.store.scratch import materialize


@dataclass(frozen=True)
class Rule:
    """A secret detection rule. ``pattern`` must be valid in both Java and Python and never match an empty string.

    Matches are found left to right without overlap. The secret is capture group ``group``, which must end
    where the match ends. Secrets shorter than ``min_length`` characters are dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Assignments to credential-like names, cloud access key ids and long hexadecimal strings.
BASIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)

_KEY_BEGINS = "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
_KEY_ENDS = "-----END [A-Z ]{1,40}-----"

# Private keys are the only multiline secrets. Any step that removes lines before the scan must keep lines
# matching this pattern, or the key body becomes indistinguishable from other text.
KEY_MARKERS = f"{_KEY_BEGINS}|{_KEY_ENDS}"

# The basic rules plus the published formats of other common credentials. No pattern can restart inside a
# failed partial match, so each runs in time linear in the text length.
RULES = (
    *BASIC_RULES,
    Rule("private_key", rf"{_KEY_BEGINS}[A-Za-z0-9+/=\s]+{_KEY_ENDS}"),
    Rule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
    Rule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("bearer", r"(?i)authorization: *bearer +([A-Za-z0-9._~+/=-]+)", 1, 16),
    Rule("url_password", r"://[^\s:@/]+:([^\s:@/]+)(?=@)", 1),
)

PLACEHOLDER = "[SECRET]"


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, postings: DataFrame | None = None
) -> DataFrame:
    """Add a ``secrets`` array with each secret's ``kind``, ``start``, ``end``, ``start_byte`` and ``end_byte``.

    Offsets are 0-based and end-exclusive, in code points or UTF-8 bytes. Secrets of different kinds may
    overlap; they are sorted by start, then by rule order. Null or empty text has no secrets. Rows with a
    duplicate or null id are selected as candidates together but verified individually. Also adds
    ``candidate_for``, the kinds selected by the index. ``postings`` is an optional prebuilt index of ``docs``.

    A secret's ``match_start`` is the offset of the full regex match, e.g. the variable name in an assignment.
    """
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("Give at least one rule, and each a kind of its own.")
    queries = {
        rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))
    }
    candidates = find_candidates(
        trigram_postings(docs) if postings is None else postings, queries
    )
    joined = join_on(
        docs.drop("candidate_for"),
        materialize(candidates, "candidates"),
        ["doc_id"],
        "left",
    )

    def match_rule(rule: Rule, order: int) -> Column:
        is_candidate = (
            array_contains("candidate_for", rule.kind)
            if rule.kind in queries
            else lit(True)
        )
        return when(
            is_candidate, when(col("text").rlike(rule.pattern), _spans(rule, order))
        )

    spans = flatten(
        array_compact(
            array(*[match_rule(rule, order) for order, rule in enumerate(rules)])
        )
    )
    return joined.withColumn(
        "secrets", transform(sort_array(spans), lambda span: span.dropFields("order"))
    )


def redacted_text(placeholder: str = PLACEHOLDER) -> Column:
    """Return ``text`` with each group of overlapping ``secrets`` replaced by one placeholder. Null stays null."""
    gap_starts = array_prepend(sort_array("secrets.end_byte"), 0)
    gap_ends = array_append(sort_array("secrets.start_byte"), octet_length("text"))

    def extract_gaps(raw: Column) -> Column:
        return zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: when(
                start <= end, substring(raw, start + 1, end - start)
            ),
        )

    # Wrapping the bytes in a single-element array makes Spark cast the text once instead of once per gap.
    segments = transform(array(col("text").cast("binary")), extract_gaps)[0].cast(
        "array<string>"
    )
    return when(size("secrets") > 0, array_join(segments, placeholder)).otherwise(
        col("text")
    )


def _spans(rule: Rule, order: int) -> Column:
    """Compute a rule's secret spans by summing gap and match lengths, since Spark does not return match offsets."""
    pattern = lit(rule.pattern)
    matches = regexp_extract_all("text", pattern, 0)
    lengths = zip_with(
        split("text", pattern),
        matches,
        lambda gap, match: array(
            length(gap) + length(match), octet_length(gap) + octet_length(match)
        ),
    )

    def build_span(end: Column, secret: Column) -> Column:
        return struct(
            (end[0] - length(secret)).alias("start"),
            lit(order).alias("order"),
            end[0].alias("end"),
            lit(rule.kind).alias("kind"),
            (end[1] - octet_length(secret)).alias("start_byte"),
            end[1].alias("end_byte"),
            (end[0] - length(secret)).alias("match_start"),
        )

    spans = zip_with(
        _prefix_sums(lengths),
        regexp_extract_all("text", pattern, rule.group),
        build_span,
    )
    if rule.group:
        spans = zip_with(
            spans,
            matches,
            lambda s, match: s.withField("match_start", s["end"] - length(match)),
        )
    return F.filter(spans, lambda span: span["end"] - span["start"] >= rule.min_length)


def _prefix_sums(pairs: Column) -> Column:
    """Compute prefix sums of an array of pairs by stride doubling: O(n log n), versus O(n^2) for appending."""

    def scan_step(sums: Column, stride: Column) -> Column:
        def add_previous(pair: Column, index: Column) -> Column:
            previous = get(sums, index - stride)
            return when(index < stride, pair).otherwise(
                array(pair[0] + previous[0], pair[1] + previous[1])
            )

        return when(stride < size(sums), transform(sums, add_previous)).otherwise(sums)

    return aggregate(
        expr("transform(sequence(0, 30), bits -> shiftleft(1, bits))"), pairs, scan_step
    )

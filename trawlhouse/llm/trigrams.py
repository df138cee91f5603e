"""An inverted trigram index for finding the documents that a regular expression could match.

Each regex is reduced to a Boolean query over the trigrams that every match must contain (Cox, "Regular
expression matching with a trigram index", 2012). The index and queries are lowercased, so one index serves
both case-sensitive and case-insensitive patterns. Documents are processed using only DataFrame functions.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _constants as syntax
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    size,
    substring,
    when,
)

from trawlhouse.operators.partitioning import spread

_WINDOW_BYTES = 4096
_MAX_STRINGS = 32
_MAX_CHAR_CLASS_SIZE = 8
_REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)


@dataclass(frozen=True)
class Query:
    """A Boolean query: the AND of its terms if ``every`` is true, otherwise OR. A term is a trigram or a subquery."""

    every: bool
    terms: tuple[Query | str, ...]

    def trigrams(self) -> set[str]:
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )

    def holds_for(self, trigrams: Column) -> Column:
        conditions = [
            array_contains(trigrams, t) if isinstance(t, str) else t.holds_for(trigrams)
            for t in self.terms
        ]
        return reduce(operator.and_ if self.every else operator.or_, conditions)


def trigram_postings(docs: DataFrame) -> DataFrame:
    """Build the index of distinct (``trigram``, ``doc_id``) pairs. A trigram is three bytes of lowercased UTF-8.

    Persist the result to search a corpus repeatedly. If it is queried directly, Spark pushes the trigram
    filter down to where the texts are read, so only matching postings are shuffled.
    """
    texts = spread(docs.select("doc_id", "text"), "doc_id").filter(
        "octet_length(text) >= 3"
    )
    # Under a Turkish locale, Spark would lowercase I to a dotless i, which no query matches.
    texts = texts.select(
        "doc_id", expr("lower(replace(text, 'I', 'i'))").cast("binary").alias("bytes")
    )
    windows = _sliding_windows(texts, _WINDOW_BYTES + 2, step=_WINDOW_BYTES)
    return (
        _sliding_windows(windows, 3, step=1)
        .select(col("bytes").alias("trigram"), "doc_id")
        .distinct()
    )


def _sliding_windows(texts: DataFrame, length: int, step: int) -> DataFrame:
    starts = sequence(lit(1), greatest(F.length("bytes") - 2, lit(1)), lit(step))
    exploded = texts.select("doc_id", "bytes", explode(starts).alias("start"))
    return exploded.select(
        "doc_id", substring("bytes", col("start"), lit(length)).alias("bytes")
    )


def find_candidates(postings: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each ``doc_id`` that satisfies a query, with the names of all matching queries in ``candidate_for``.

    Posting lists are intersected in a single aggregation by document, so frequent trigrams do not become hot keys.
    """
    trigram = col("trigram").cast("string")
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    hits = (
        postings.filter(trigram.isin(query_trigrams))
        .groupBy("doc_id")
        .agg(collect_set(trigram).alias("found"))
    )
    names = [
        when(query.holds_for(col("found")), name) for name, query in queries.items()
    ]
    matched_queries = array_compact(array(*names).cast("array<string>")).alias(
        "candidate_for"
    )
    return hits.select("doc_id", matched_queries).filter(size("candidate_for") > 0)


def trigram_query(pattern: str) -> Query | None:
    """Build the trigram query for a regex. Return None if no trigram is required or the syntax is Java-only."""
    try:
        return _sequence_query(parser.parse(pattern))
    except re.error:
        return None


def _sequence_query(items: Iterable[tuple]) -> Query | None:
    """Expand runs of regex items into small sets of strings, and require one string from each run."""
    required, run = [], {""}
    for item in items:
        alternatives = _expand_item(item)
        if extended := _cross_concat(run, alternatives):
            run = extended
        else:
            required += [
                _any_string_query(run),
                None if alternatives else _item_query(item),
            ]
            run = alternatives or {""}
    return _combine_terms([*required, _any_string_query(run)], every=True)


def _item_query(item: tuple) -> Query | None:
    opcode, argument = item
    if opcode is syntax.BRANCH:
        return _combine_terms(
            [_sequence_query(branch) for branch in argument[1]], every=False
        )
    if opcode is syntax.SUBPATTERN or opcode in _REPEAT_OPCODES and argument[0] > 0:
        return _sequence_query(argument[-1])
    return None


def _expand_item(item: tuple) -> set[str] | None:
    """Return all strings a regex item matches, lowercased, or None if there are too many or any are non-ASCII."""
    opcode, argument = item
    if opcode is syntax.LITERAL:
        return {chr(argument).lower()} if argument < 128 else None
    if opcode is syntax.RANGE and argument[1] - argument[0] < _MAX_CHAR_CLASS_SIZE:
        return _union(
            [
                _expand_item((syntax.LITERAL, code))
                for code in range(argument[0], argument[1] + 1)
            ]
        )
    if opcode is syntax.IN:
        return _union(
            [_expand_item(member) for member in argument], _MAX_CHAR_CLASS_SIZE
        )
    if opcode is syntax.BRANCH:
        return _union([_expand_sequence(branch) for branch in argument[1]])
    if opcode is syntax.SUBPATTERN:
        return _expand_sequence(argument[-1])
    if opcode in _REPEAT_OPCODES and argument[1] <= _MAX_CHAR_CLASS_SIZE:
        min_repeats, max_repeats, body = argument
        return _union(
            [
                _expand_sequence(list(body) * repeats)
                for repeats in range(min_repeats, max_repeats + 1)
            ]
        )
    return {""} if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT) else None


def _expand_sequence(items: Iterable[tuple]) -> set[str] | None:
    return reduce(_cross_concat, map(_expand_item, items), {""})


def _cross_concat(
    prefixes: set[str] | None, suffixes: set[str] | None
) -> set[str] | None:
    if not prefixes or not suffixes or len(prefixes) * len(suffixes) > _MAX_STRINGS:
        return None
    return {prefix + suffix for prefix in prefixes for suffix in suffixes}


def _union(
    alternatives: list[set[str] | None], limit: int = _MAX_STRINGS
) -> set[str] | None:
    return (
        merged
        if all(alternatives) and len(merged := set().union(*alternatives)) <= limit
        else None
    )


def _any_string_query(strings: set[str]) -> Query | None:
    minimal = sorted(
        text for text in strings if not any(other in text for other in strings - {text})
    )
    subqueries = [
        _combine_terms([text[i : i + 3] for i in range(len(text) - 2)], every=True)
        for text in minimal
    ]
    return _combine_terms(subqueries, every=False)


def _combine_terms(terms: list[Query | str | None], every: bool) -> Query | None:
    """Combine terms with AND if ``every`` is true, otherwise OR. None represents a query that matches any text."""
    unique = tuple(dict.fromkeys(term for term in terms if term is not None))
    if not unique or not every and None in terms:
        return None
    return (
        unique[0]
        if len(unique) == 1 and isinstance(unique[0], Query)
        else Query(every, unique)
    )

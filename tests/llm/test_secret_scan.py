"""Tests that the trigram index has no false negatives and secret spans match a Python regex scan.

Every password, key and token in this file is synthetic test data.
"""

from __future__ import annotations

import hashlib
import random
import re
import time
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import (
    make_arrow_table,
    get_data_folder,
    force_shuffle_partitions,
    collect_sorted_rows,
)
from trawlhouse.llm.queries import secret_findings
from trawlhouse.llm.secret_scan import RULES, Rule, find_secrets, redacted_text
from trawlhouse.llm.trigrams import Query, trigram_postings, trigram_query

HEX = "0123456789abcdef" * 2
PLAIN_RULES = [
    RULES[0],
    Rule("access", "AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", "[0-9a-f]+", 0, 32),
    *RULES[3:],
]
OTHER_PATTERNS = [
    "abc(de|fg)+h",
    "x?yz{2,3}w",
    "(foo|ba)r.*end",
    "[Kk]ey[0-3]=(?!no)\\w+",
]
OTHER_PATTERNS += ["(abc)*d", "né(ab|cd)ef", "[^a]bcd"]


def matches_query(query: Query | str | None, text: str) -> bool:
    if isinstance(query, Query):
        return (all if query.every else any)(
            matches_query(term, text) for term in query.terms
        )
    return query is None or query in text.lower()


def reference_secret_scan(text: str | None, whole_matches: bool = False) -> tuple:
    matches = [
        (
            match.start(0 if whole_matches else rule.group),
            rule_index,
            match.end(rule.group),
            rule.kind,
        )
        for rule_index, rule in enumerate(PLAIN_RULES)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return tuple((kind, start, end) for start, _, end, kind in sorted(matches))


def test_trigram_query_extracts_required_trigrams():
    assert trigram_query("AKIA[A-Z0-9]+") == Query(True, ("aki", "kia"))
    assert trigram_query("abc|wxyz") == Query(
        False, (Query(True, ("abc",)), Query(True, ("wxy", "xyz")))
    )
    assert [
        trigram_query(pattern)
        for pattern in ("[0-9a-f]{32,}", "abc|x", "(abc)?", r"\p{L}abc")
    ] == [None] * 4
    assert [rule.kind for rule in RULES if trigram_query(rule.pattern) is None] == [
        "hex"
    ]


@pytest.mark.parametrize(
    "pattern", [rule.pattern.replace("(?=@)", "@") for rule in RULES] + OTHER_PATTERNS
)
@settings(max_examples=15, deadline=None)
@given(st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    text = data.draw(st.from_regex(re.compile(pattern, re.ASCII), fullmatch=True))
    assert matches_query(trigram_query(pattern), text)


def test_index_contains_all_trigrams_of_long_and_short_texts():
    long_text = "".join(
        random.Random(1).choices("abcdefghijklmnopqrstuvwxyzÉ0123456789", k=9000)
    )
    rows = [(1, long_text), (2, "AbAbA"), (3, "ab"), (4, None)]
    lowercased_rows = [(doc_id, (text or "").lower().encode()) for doc_id, text in rows]
    expected = {
        (raw[offset : offset + 3], doc_id)
        for doc_id, raw in lowercased_rows
        for offset in range(len(raw) - 2)
    }
    assert collect_sorted_rows(trigram_postings(documents(rows))) == sorted(expected)


def test_find_secrets_matches_full_scan_without_python_udfs():
    rng = random.Random(1)
    fragments = [
        "token",
        "PassWd",
        "api_key",
        "APIKEY",
        "=",
        ": ",
        " ",
        '"',
        "\n",
        "😀",
        "İ",
    ]
    fragments += ["AKIA", "Z9" * 6, HEX, "ab1", "-"]
    rows = [(index, "".join(rng.choices(fragments, k=25))) for index in range(400)]
    rows += [
        (500, "token=token = abcdefghij"),
        (
            501,
            "-----BEGIN RSA PRIVATE KEY-----\nTUFERSBVUA==\n-----END RSA PRIVATE KEY----- ftp://me:madeup@host",
        ),
        (
            502,
            f"ghp_{'x' * 36} xoxb-0000000000 eyJ{'a' * 9}.eyJ{'b' * 9}.{'c' * 9} Authorization: Bearer {'y' * 20}",
        ),
        (503, f"é {HEX} " * 3000),
        (503, "secret: made-up-value"),
        (None, "secret: made-up-value"),
        *make_edge_case_rows(),
    ]
    with force_shuffle_partitions():
        scanned_df = find_secrets(documents(rows))
        actual = [
            (row.doc_id, tuple((s.kind, s.start, s.end) for s in row.secrets))
            for row in scanned_df.collect()
        ]
    assert Counter(actual) == Counter(
        (doc_id, reference_secret_scan(text)) for doc_id, text in rows
    )
    assert {kind for _, spans in actual for kind, _, _ in spans} == {
        rule.kind for rule in RULES
    }
    assert not re.search(
        "Python|Pandas|InArrow",
        scanned_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_redaction_merges_overlapping_secrets_and_preserves_other_text():
    rows = [(1, f'😀 token = "{HEX}" é AKIA{"Z" * 16}'), (2, f"token=x{HEX}-{HEX}y.")]
    rows += [(3, "a token of é"), (4, None)]
    redacted_df = find_secrets(documents(rows)).select("doc_id", redacted_text("#"))
    assert collect_sorted_rows(redacted_df) == [
        (1, '😀 token = "#" é #'),
        (2, "token=#"),
        (3, "a token of é"),
        (4, None),
    ]


def test_indexed_rules_scan_only_candidates_from_precomputed_index():
    docs_df = documents(
        [(1, f"secret=made-up-1 {HEX}"), (2, f"secret=made-up-2 {HEX}")]
    )
    scanned_df = find_secrets(
        docs_df, postings=trigram_postings(docs_df.where("doc_id = 1"))
    )
    assert collect_sorted_rows(scanned_df, "doc_id", "secrets.kind") == [
        (1, ("assign", "hex")),
        (2, ("hex",)),
    ]
    assert (
        collect_sorted_rows(find_secrets(docs_df, [RULES[2]]), "secrets.kind")
        == [(("hex",),)] * 2
    )


def test_empty_input_returns_no_rows():
    assert find_secrets(documents([])).collect() == []


def test_report_counts_and_spans_match_reference(spark):
    expected = []
    for doc in pq.read_table(
        f"{get_data_folder('sf0.01')}/documents.parquet"
    ).to_pylist():
        spans = reference_secret_scan(doc["text"], whole_matches=True)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (
                doc["doc_id"],
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert any(row[1] for row in expected)
    assert collect_sorted_rows(
        secret_findings(spark, get_data_folder("sf0.01"))
    ) == sorted(expected)


def test_rules_avoid_catastrophic_backtracking_on_repeated_prefixes():
    prefixes = [
        "token ",
        "token=",
        "AKIA-",
        f"{HEX[:31]} ",
        "-----BEGIN PRIVATE KEY-----AAAA",
    ]
    prefixes += [
        "eyJ-",
        "eyJ12345678.",
        "ghp_",
        "xoxa-",
        "authorization: bearer ",
        "://a:",
        "://a",
    ]
    rows = [
        (doc_id, prefix * (1_000_000 // len(prefix)))
        for doc_id, prefix in enumerate(prefixes)
    ]
    # Append a sample for each secret type so every text passes the trigram prefilter for every rule.
    suffix = f" {' '.join(prefixes)} eyJ12345678.eyJ12345678.12345678 -----END PRIVATE KEY-----"
    start_time = time.monotonic()
    scanned_df = find_secrets(
        documents([(doc_id, text + suffix) for doc_id, text in rows])
    )
    assert len(collect_sorted_rows(scanned_df, "size(secrets)")) == len(rows)
    assert time.monotonic() - start_time < 120


def test_report_spans_include_assignment_name_and_sort_by_start(spark, tmp_path):
    rows = [(1, f'😀 token = "{HEX}"'), (2, "APIKEY=short secret:made-up-1"), (3, None)]
    pq.write_table(
        make_arrow_table("doc_id long, text string", rows),
        tmp_path / "documents.parquet",
    )
    serialized_spans = ["assign:2:43,hex:11:43", "assign:13:29", ""]
    expected = [
        (doc_id, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for doc_id, spans in enumerate(serialized_spans, 1)
    ]
    assert (
        collect_sorted_rows(
            secret_findings(spark, str(tmp_path)), "doc_id", "base_sha256", "spans"
        )
        == expected
    )


def test_index_finds_access_key_under_turkish_locale(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        assert collect_sorted_rows(
            find_secrets(documents([(1, f"é AKIA{'Z' * 16}")])), "secrets.kind"
        ) == [(("access",),)]
    finally:
        locale.setDefault(original_locale)

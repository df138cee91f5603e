"""Tests that fingerprints estimate the Jaccard similarity of the full phrase dictionaries."""

from __future__ import annotations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import make_df, collect_sorted_rows
from trawlhouse.llm.fingerprints import (
    estimate_similarity,
    parse_phrases,
    compute_signatures,
    with_fingerprints,
)


def reference_phrases(text: str) -> set[str]:
    """Return the phrases of a standard LZ78 parse: traverse a trie, restarting at the root after each insertion."""
    root = node = {}
    start, phrases = 0, set()
    for end, character in enumerate(text, start=1):
        if character in node:
            node = node[character]
        else:
            node[character] = {}
            phrases.add(text[start:end])
            node, start = root, end
    return phrases


@given(st.text("ab😀\n", max_size=300))
def test_parse_phrases_matches_trie_reference(text):
    assert parse_phrases(text) == reference_phrases(text)


def test_each_phrase_is_shortest_unseen_prefix():
    assert parse_phrases("aababcabcda") == {"a", "ab", "abc", "abcd"}
    assert parse_phrases("😀😀😀é") == {"😀", "😀😀", "é"}


@given(
    st.lists(st.tuples(st.integers(0, 60), st.text("ab😀", max_size=40)), max_size=8)
)
def test_signature_is_independent_of_previous_versions(edits):
    versions = [""]
    for prefix_len, suffix in edits:
        versions.append(versions[-1][:prefix_len] + suffix)
    expected = [next(compute_signatures([text], 128)).tolist() for text in versions]
    assert [
        signature.tolist() for signature in compute_signatures(versions, 128)
    ] == expected


def test_similarity_is_exact_for_short_texts_and_approximate_for_long_texts():
    text = generate_text(1, 3000)
    pairs = [
        ("abcabd", "abcabe"),
        *(
            (text, text[:offset] + generate_text(2, 3000)[offset:])
            for offset in (0, 5000, 15000)
        ),
    ]
    pairs += [(text, text), (text, "0123456789" * 99), (text, "")]
    df = with_fingerprints(make_df("a string, b string", *pairs), first="a", second="b")
    for a, b, estimate in collect_sorted_rows(
        df.select("a", "b", estimate_similarity("first", "second"))
    ):
        exact = len(reference_phrases(a) & reference_phrases(b)) / len(
            reference_phrases(a) | reference_phrases(b)
        )
        assert estimate == pytest.approx(
            exact, abs=0.12 if 0 < exact < 1 and len(a) > 99 else 1e-12
        )


def test_edge_case_rows_preserve_columns_and_long_texts_are_not_truncated():
    rows = [
        *make_edge_case_rows(),
        (1, generate_text(9004, 30_000) + "".join(map(chr, range(0x4E00, 0x9000)))),
    ]
    fingerprinted = with_fingerprints(documents(rows), score="text")
    actual = fingerprinted.withColumn(
        "own", estimate_similarity("score", col("score"))
    ).collect()
    by_id = {row.doc_id: row.score for row in actual}
    assert len(actual) == len(rows) and {(row.own, row.label) for row in actual} == {
        (1.0, "extra")
    }
    assert (
        by_id[9001] == by_id[9002] == []
        and len(by_id[1]) == 128
        and by_id[1] != by_id[9004]
    )
    assert len({(row.text, tuple(row.score)) for row in actual}) == len(
        {text for _, text in rows}
    )


def test_empty_input_returns_no_rows():
    assert with_fingerprints(documents([]), fingerprint="text").collect() == []

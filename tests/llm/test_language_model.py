"""Tests for context-tree and word-frequency scores, using reference implementations and held-out text."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import get_data_folder, force_shuffle_partitions, collect_sorted_rows
from trawlhouse.llm.language_model import context_tree_scores, word_frequency_scores
from trawlhouse.llm.queries import language_model_scores


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b"\n"]


def extract_bit_contexts(text: str | None, depth: int) -> list[tuple]:
    """Return (bit prefix within the byte, preceding bytes in reverse order, bit) for each bit of the text."""
    encoded = b"\n" * depth + b" ".join(tokens(text)[:-1]) + b"\n"
    byte_contexts = [
        (f"{encoded[pos]:08b}", encoded[pos - depth : pos][::-1])
        for pos in range(depth, len(encoded))
    ]
    return [
        (bits[:i], context, bits[i])
        for bits, context in byte_contexts
        for i in range(8)
    ]


def weighted_probability(events: list[tuple], depth: int) -> float:
    """Compute the probability of (context, bit) events using the recursive definition of context-tree weighting."""
    estimate, bit_counts = 1.0, Counter()
    for index, (_, bit) in enumerate(events):
        estimate *= (bit_counts[bit] + 0.5) / (index + 1)
        bit_counts[bit] += 1
    if depth == 0:
        return estimate
    children = [
        [(c[1:], bit) for c, bit in events if c[0] == byte]
        for byte in {context[0] for context, _ in events}
    ]
    return (
        estimate
        + math.prod(weighted_probability(child, depth - 1) for child in children)
    ) / 2


def test_context_tree_scores_match_reference():
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices(["ab", "Abc", "cab", "é"], k=6)) for _ in range(8)
    ] + ["new\t words!", None, " "]
    train_events = [
        event for text in texts[:5] for event in extract_bit_contexts(text, 2)
    ]

    def compute_bit_probability(bit_prefix: str, context: bytes, bit: str) -> float:
        events = [(c, b) for prefix, c, b in train_events if prefix == bit_prefix]
        return weighted_probability(
            [*events, (context, bit)], 2
        ) / weighted_probability(events, 2)

    expected = [
        sum(
            math.log10(compute_bit_probability(*event))
            for event in extract_bit_contexts(text, 2)
        )
        for text in texts
    ]
    with force_shuffle_partitions():
        scores = context_tree_scores(
            documents(list(enumerate(texts))), col("doc_id") < 5, 2, frequent_keys=6
        )
    assert [
        score for _, score in collect_sorted_rows(scores, "doc_id", "score")
    ] == pytest.approx(expected, rel=1e-6)


def test_held_out_text_has_lower_bits_per_byte_than_noise_and_edge_cases_are_scored():
    noise = "".join(random.Random(1).sample(generate_text(2, 300), 1500))
    scores = context_tree_scores(
        documents([(1, generate_text(1, 300)), (2, noise), *make_edge_case_rows()]),
        col("doc_id") > 9000,
    )
    actual = collect_sorted_rows(scores, "doc_id", "bits_per_byte", "n_bytes")
    bits_per_byte = {doc_id: bits for doc_id, bits, _ in actual}
    assert (
        bits_per_byte[1] < 2 < 5 < bits_per_byte[2]
        and bits_per_byte[9001] == bits_per_byte[9002] == bits_per_byte[9003]
    )
    assert len(actual) == 2 + len(set(make_edge_case_rows())) and all(
        0 < bits < 40 and size > 0 for _, bits, size in actual
    )


def test_untrained_models_return_uniform_scores():
    scores = context_tree_scores(documents([(1, "some text")]), lit(False), depth=0)
    assert scores.first().bits_per_byte == pytest.approx(8)
    assert collect_sorted_rows(
        word_frequency_scores(documents([(1, "a b")]), lit(False)).drop("variant")
    ) == [(1, 3, 0, 0, 0.0)]


def reference_word_scores(rows: list[tuple], is_training_doc) -> list[tuple]:
    counts = Counter(
        token
        for doc_id, text in rows
        if is_training_doc(doc_id)
        for token in tokens(text)
    )
    total = counts.total()
    return [
        (
            doc_id,
            len(tokens(text)),
            sum(token in counts for token in tokens(text)),
            total,
            round(
                sum(
                    math.log10((counts[token] + 1) / (total + len(counts) + 1))
                    for token in tokens(text)
                ),
                4,
            ),
        )
        for doc_id, text in set(rows)
    ]


def test_word_scores_match_reference_for_frequent_and_rare_words():
    rows = [
        (1, "The THE thé THÉ a\x0bb a\xa0b " + "long" * 20),
        (2, "the unseen " + "long" * 20),
        *make_edge_case_rows(3000),
    ]
    with force_shuffle_partitions():
        scores = word_frequency_scores(
            documents(rows), col("doc_id") % 4 != 2, frequent_keys=40
        )
    expected = reference_word_scores(
        rows, lambda doc_id: doc_id is not None and doc_id % 4 != 2
    )
    actual = collect_sorted_rows(
        scores, "doc_id", "n_tokens", "n_known", "train_tokens", "round(score, 4)"
    )
    assert Counter(actual) == Counter(expected)


def test_empty_input_returns_no_scores():
    assert context_tree_scores(documents([]), lit(True), depth=1).collect() == []
    assert word_frequency_scores(documents([]), lit(True)).collect() == []


def test_report_holds_out_one_seventh_of_documents(spark):
    docs = pq.read_table(f"{get_data_folder()}/documents.parquet").to_pylist()
    held_out = {
        doc["doc_id"]
        for doc in docs
        if zlib.crc32(str(doc["doc_id"]).encode()) % 7 == 2
    }
    expected = reference_word_scores(
        [(doc["doc_id"], doc["text"]) for doc in docs],
        lambda doc_id: doc_id not in held_out,
    )
    report = language_model_scores(spark, get_data_folder()).collect()
    actual = [
        (
            row.doc_id,
            row.n_tokens,
            row.n_known,
            row.train_tokens,
            round(row.base_score, 4),
        )
        for row in report
    ]
    assert sorted(actual) == sorted(expected)
    assert {row.doc_id for row in report if row.held_out} == held_out and all(
        row.score < 0 for row in report
    )

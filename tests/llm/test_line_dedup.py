"""Tests comparing the suffix array and line deduplication with brute-force reference implementations."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import make_df, force_shuffle_partitions, collect_sorted_rows
from trawlhouse.llm.line_dedup import remove_repeated_lines
from trawlhouse.llm.suffix_array import lcp_intervals, suffix_array


def test_suffix_order_lcp_lengths_and_intervals_match_brute_force():
    rng = random.Random(1)
    sequences = [
        rng.choices(range(3), [5, 2, 1], k=rng.randint(1, 14)) for _ in range(60)
    ]
    sequences += [[0] * 23, [0] * 22 + [1], [1, 2] * 8, sequences[0], [2]]
    suffixes, rows = {}, []
    for sequence in sequences:
        for start, symbol in enumerate(sequence):
            rows.append((len(suffixes), symbol, len(sequence), len(sequence) - start))
            suffixes[len(suffixes)] = tuple(sequence[start:])
    with force_shuffle_partitions():
        suffix_df = suffix_array(
            make_df("at long, symbol long, span long, room int", *rows)
        )
        intervals = collect_sorted_rows(lcp_intervals(suffix_df, [1, 5], block_rows=7))
    ranks, positions, prev_positions, lcp_lengths = zip(
        *collect_sorted_rows(suffix_df, "place", "at", "before", "common")
    )
    assert ranks == tuple(range(len(rows))) and prev_positions == (
        None,
        *positions[:-1],
    )
    assert [suffixes[pos] for pos in positions] == sorted(suffixes.values())
    prefixes = [
        os.path.commonprefix([suffixes[a], suffixes.get(b, ())])
        for a, b in zip(positions, prev_positions)
    ]
    assert lcp_lengths == tuple(map(len, prefixes))
    for depth in (1, 5):
        expected, actual = defaultdict(list), defaultdict(list)
        for pos, suffix in suffixes.items():
            expected[suffix[:depth] if len(suffix) >= depth else pos].append(pos)
        for _, interval, pos in (row for row in intervals if row[0] == depth):
            actual[interval].append(pos)
        assert sorted(actual.values()) == sorted(
            group for group in expected.values() if len(group) > 1
        )


def reference_line_dedup(
    texts: list[str], min_lines: int, long_line_chars: int
) -> list[tuple]:
    doc_lines = [text.split("\n") for text in texts]
    runs = [
        (doc, a, b)
        for doc, lines in enumerate(doc_lines)
        for a, b in combinations(range(len(lines) + 1), 2)
    ]
    runs = [
        (doc, a, b)
        for doc, a, b in runs
        if b - a >= min_lines
        or b - a == 1
        and len(doc_lines[doc][a]) >= long_line_chars
    ]
    seen, removed = set(), defaultdict(set)
    for doc, start, stop in runs:
        if (content := tuple(doc_lines[doc][start:stop])) in seen:
            removed[doc].update(range(start, stop))
        seen.add(content)
    return [
        (
            doc,
            "\n".join(line for i, line in enumerate(lines) if i not in removed[doc]),
            tuple(sorted(removed[doc])),
        )
        for doc, lines in enumerate(doc_lines)
    ]


@pytest.mark.parametrize("min_lines", [1, 3])
def test_line_dedup_matches_brute_force(min_lines):
    rng = random.Random(min_lines)
    lines = ["hot", "a", "b", "c", "a long line", "another long one"]
    weights = [9, 3, 3, 3, 1, 1, 3]
    texts = [
        "\n".join(rng.choices([*lines, f"own {doc}"], weights, k=rng.randint(1, 8)))
        for doc in range(80)
    ]
    with force_shuffle_partitions():
        cleaned = remove_repeated_lines(
            documents(list(enumerate(texts))), min_lines, long_line=10
        )
        assert collect_sorted_rows(
            cleaned, "doc_id", "text", "removed_lines"
        ) == reference_line_dedup(texts, min_lines, 10)


def test_repeated_runs_are_maximal():
    rng = random.Random(7)
    doc_lines = [
        rng.choices(["hot", "a", "b", f"own {doc}"], [9, 3, 2, 1], k=rng.randint(1, 14))
        for doc in range(60)
    ]
    doc_lines += [["b", *max(doc_lines, key=len)], ["hot"] * 19]
    spans = [list(combinations(range(len(lines) + 1), 2)) for lines in doc_lines]
    occurrences = Counter(
        tuple(lines[a:b])
        for lines, doc_spans in zip(doc_lines, spans)
        for a, b in doc_spans
    )
    expected = {}
    for doc, lines in enumerate(doc_lines):
        repeated = {(a, b) for a, b in spans[doc] if occurrences[tuple(lines[a:b])] > 1}
        expected[doc] = sorted(
            (a, b - a)
            for a, b in repeated
            if repeated.isdisjoint([(a - 1, b), (a, b + 1)])
        )
    actual = remove_repeated_lines(
        documents(list(enumerate(map("\n".join, doc_lines))))
    ).collect()
    assert {row.doc_id: row.repeated_runs for row in actual} == expected
    assert max(lines for runs in expected.values() for _, lines in runs) > 8


def test_handles_maximal_runs_blank_lines_and_edge_cases():
    passage = generate_text(1, 60)
    rows = [
        (1, f"one\ntwo\nthree\n{passage}\nalone"),
        (2, "\n\nstart\n\none\n\ntwo\n \nthree\n\nend\n"),
        (3, f"two\nown\n{passage}"),
        (None, "one\ntwo"),
        (4, "x\nx\nx\nx"),
    ]
    actual = remove_repeated_lines(documents(rows + make_edge_case_rows())).collect()
    expected = [
        rows[0],
        (2, "\n\nstart\n\nend\n"),
        (3, "own"),
        (None, ""),
        (4, "x"),
        *make_edge_case_rows(),
    ]
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(expected)
    runs = {row.doc_id: [tuple(run) for run in row.repeated_runs] for row in actual}
    expected_runs = [[(0, 3), (3, 1)], [(2, 3)], [(0, 1), (2, 1)], [(0, 3), (1, 3)], []]
    assert [runs[doc] for doc in (1, 2, 3, 4, 9005)] == expected_runs
    assert {row.variant for row in actual} == {"extra"}


def test_isolated_short_duplicate_lines_keep_only_first_occurrence():
    duplicate_lines = ["All rights reserved."] * 30 + ["x"] * 2
    rows = [
        (doc, f"above {doc}\n{line}\nbelow {doc}")
        for doc, line in enumerate(duplicate_lines)
    ]
    actual = sorted(
        remove_repeated_lines(documents(rows)).collect(), key=lambda row: row.doc_id
    )
    expected = [
        (text, []) if doc in (0, 30) else (f"above {doc}\nbelow {doc}", [1])
        for doc, text in rows
    ]
    assert [(row.text, row.removed_lines) for row in actual] == expected
    assert all(row.repeated_runs == [(1, 1)] for row in actual)


def test_empty_input_returns_no_rows():
    assert remove_repeated_lines(documents([])).collect() == []

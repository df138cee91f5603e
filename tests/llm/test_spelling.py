"""Tests for spelling groups, checked against a brute-force pairwise comparison. All words are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from os.path import commonprefix

import pytest

from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import make_df, force_shuffle_partitions, collect_sorted_rows
from trawlhouse.llm.spelling import (
    PartEnum,
    count_words,
    group_spellings,
    tokenize_words,
    near_pairs,
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def extract_words(text: str | None) -> list[str]:
    return [word.translate(_LOWER) for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")]


def is_one_edit_apart(first: str, second: str) -> bool:
    if abs(len(first) - len(second)) > 1 or first == second:
        return False
    shorter, longer = sorted((first, second), key=len)
    prefix_length = len(commonprefix([first, second]))
    return (
        longer[prefix_length + 1 :]
        == shorter[prefix_length + (len(shorter) == len(longer)) :]
    )


def reference_corrections(counts: dict[str, int]) -> list[tuple]:
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbors = {
        word: min(candidates, key=lambda other: (-counts[other], other))
        for word, candidates in neighbors.items()
        if candidates
    }
    corrections = {
        word: candidate
        for word, candidate in top_neighbors.items()
        if counts[candidate] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            word,
            corrections.get(word),
            find_root(word),
            counts[word],
            len(neighbors[word]),
            counts.get(corrections.get(word)),
        )
        for word in sorted(counts)
    ]


def count_frequent_words(words: list[str]) -> dict[str, int]:
    return {word: n for word, n in Counter(words).items() if len(word) >= 5 and n >= 3}


def generate_similar_words(count: int) -> list[str]:
    """Generate short words from a small alphabet to get many anagrams, doubled letters and near matches."""
    rng = random.Random(2)
    return sorted(
        {"".join(rng.choices("abeié😀", k=rng.randint(1, 6))) for _ in range(count)}
    )


@pytest.mark.parametrize(
    "scheme", [PartEnum(), PartEnum(2, 3), PartEnum(3, 1), PartEnum(crowd=2)]
)
def test_near_pairs_match_brute_force_for_every_scheme(scheme):
    words = generate_similar_words(1200)
    expected = [
        (a, b)
        for b, second in enumerate(words)
        for a in range(b)
        if is_one_edit_apart(words[a], second)
    ]
    pairs_df = near_pairs(make_df("id long, word string", *enumerate(words)), scheme)
    assert collect_sorted_rows(pairs_df, "least(a, b)", "greatest(a, b)") == sorted(
        expected
    )


def test_corrections_with_ties_and_long_chains_match_brute_force():
    rng = random.Random(3)
    counts = {
        word: rng.choice([3, 3, 5, 6, 12, 50]) for word in generate_similar_words(500)
    }
    counts |= {"z" * (5 + step): 2**step for step in range(11)}
    rows = [*counts.items(), (None, 4), ("", 4), ("zzzzz", None)]
    with force_shuffle_partitions():
        assert collect_sorted_rows(
            group_spellings(make_df("word string, n long", *rows))
        ) == reference_corrections(counts)


def test_edge_cases_and_very_long_words_match_brute_force():
    long_word = "".join(random.Random(4).choices("abc", k=50_000))
    texts = ["ÉCOLE École école×x école1 écoles " * 3, "école " * 6]
    texts += [
        f"{long_word} {long_word[:900]}{long_word[901:]} x{long_word[1:]} " * 3,
        f"{long_word[:-2]}xx {long_word} " * 3,
    ]
    rows = [*make_edge_case_rows(3000), *enumerate(texts)]
    expected = reference_corrections(
        count_frequent_words([word for _, text in rows for word in extract_words(text)])
    )
    assert (
        collect_sorted_rows(
            group_spellings(count_words(tokenize_words(documents(rows))))
        )
        == expected
    )


def test_empty_input_returns_no_words():
    assert group_spellings(count_words(tokenize_words(documents([])))).collect() == []

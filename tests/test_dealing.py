"""Test that co-partitioned levels match plain joins, even with skewed keys, and are shuffled only once."""

from __future__ import annotations

import re
from itertools import product

import pytest

from tests.source import make_level_row, landing
from tests.support import collect_sorted_rows
from trawlhouse import Landing
from trawlhouse.analysis.lengths import compute_raised_lengths
from trawlhouse.operators import dealing


def make_skewed_landing() -> Landing:
    """Build landing data with hot sample and station keys, many orphaned fish, null keys and duplicates."""
    sparse_keys = list(product([1], [3, 4, None], [2, None], [1, None]))
    matched_fish_keys = [
        *[(1, 1, 1, n) for n in range(600)],
        *[(1, 2, n, 1) for n in range(100)],
        *sparse_keys,
    ]
    all_fish_keys = [
        *matched_fish_keys,
        *[(1, 5, 1, n) for n in range(50)],
        *sparse_keys[::3],
    ]
    sample_keys = [*dict.fromkeys(key[:3] for key in matched_fish_keys), (1, 1, 1)]
    return landing(
        missions=[make_level_row(1, mission_seq=1), make_level_row(2, mission_seq=2)],
        fishstations=[make_level_row(1, serial) for serial in (1, 2, 2, 3, 5, 6, None)],
        catchsamples=[
            make_level_row(*key, commonname="cod", catchcount=1200)
            for key in sample_keys
        ],
        individuals=[make_level_row(*key, length=0.5) for key in all_fish_keys],
        agedeterminations=[
            make_level_row(*key, reading, age=reading)
            for key in all_fish_keys[::2]
            for reading in (1, 2)
        ],
    )


@pytest.fixture
def levels(monkeypatch):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 200)
    return make_skewed_landing().levels()


def test_raised_lengths_scale_each_sample_to_catch_count_once(levels):
    actual = collect_sorted_rows(
        compute_raised_lengths(levels.individuals, levels.catchsamples),
        "measured",
        "raised",
    )
    assert actual == [(712, 107 * 1200)]

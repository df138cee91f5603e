"""Age readings are counted per specimen label, including across missions, with no extra shuffle after the join."""

from __future__ import annotations

import re
from itertools import product

import pytest

from tests.source import make_level_row, landing
from tests.support import (
    get_executed_plan,
    force_shuffle_partitions,
    collect_sorted_rows,
)
from trawlhouse import Facts
from trawlhouse.operators import dealing


def make_facts_with_shared_serials() -> Facts:
    """Build facts for ten missions of one vessel that share serial numbers (one null), with two readings per fish."""
    station_keys = list(product(range(10), [1, 2, None]))
    source = landing(
        missions=[
            make_level_row(mission_number, mission_seq=mission_number)
            for mission_number in range(10)
        ],
        fishstations=[make_level_row(*key) for key in [*station_keys, (0, 1)]],
        catchsamples=[
            make_level_row(*key, 1, commonname="cod") for key in station_keys
        ],
        individuals=[make_level_row(*key, 1, 1) for key in station_keys],
        agedeterminations=[
            make_level_row(*key, 1, 1, reading)
            for key in station_keys
            for reading in (1, 2)
        ],
    )
    return Facts.from_landing(source)


@pytest.mark.parametrize("rows_per_task", [48, 400_000])
def test_counts_readings_across_missions_even_if_label_exceeds_partition_size(
    monkeypatch, rows_per_task
):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", rows_per_task)
    reading_counts = collect_sorted_rows(
        make_facts_with_shared_serials().ageall, "serialnumber", "numberofreads"
    )
    assert reading_counts == [(None, 20)] * 20 + [(1, 22)] * 22 + [(2, 20)] * 20


def test_ageall_shuffles_each_level_once():
    with force_shuffle_partitions():
        plan = get_executed_plan(
            make_facts_with_shared_serials().tables(["ageall"])["ageall"]
        )
    assert len(re.findall(r"\bExchange", plan)) == 4

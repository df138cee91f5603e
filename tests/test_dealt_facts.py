"""Test that fact tables built with co-partitioned joins match plain joins and never shuffle wide rows."""

from __future__ import annotations

import re
from unittest import mock

from tests.support import (
    get_executed_plan,
    force_shuffle_partitions,
    collect_sorted_rows,
)
from tests.test_dealing import make_skewed_landing
from trawlhouse import Facts
from trawlhouse.operators import dealing


def test_copartitioned_joins_match_plain_joins_on_skewed_data(monkeypatch):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 200)
    copartitioned_tables = Facts.from_landing(make_skewed_landing()).tables()
    with mock.patch.object(Facts, "_has_many_copies", return_value=True):
        plain_join_tables = Facts.from_landing(make_skewed_landing()).tables()
    for name, df in copartitioned_tables.items():
        assert (
            collect_sorted_rows(df)
            == collect_sorted_rows(plain_join_tables[name])
            != []
        )


def test_indall_shuffles_each_level_once():
    with force_shuffle_partitions():
        plan = get_executed_plan(
            Facts.from_landing(make_skewed_landing()).tables(["indall"])["indall"]
        )
    assert len(re.findall(r"\bExchange", plan)) == 4


def test_indall_joins_sort_only_when_station_exceeds_task_row_limit(monkeypatch):
    def count_sorts() -> int:
        return len(
            re.findall(
                r"\bSort\b",
                get_executed_plan(
                    Facts.from_landing(source).tables(["indall"])["indall"]
                ),
            )
        )

    source = make_skewed_landing()
    assert count_sorts() == 0
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 200)
    assert count_sorts() == 6

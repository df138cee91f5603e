"""Test that fact tables already partitioned by year are written without another shuffle."""

from __future__ import annotations

from unittest import mock

from tests.support import collect_sorted_rows
from tests.test_dealing import make_skewed_landing
from trawlhouse import Facts, Store
from trawlhouse.jobs.compilation import store_facts
from trawlhouse.store import tables


def test_joined_facts_are_written_without_repartitioning(spark, tmp_path):
    store = Store(spark, tmp_path)
    facts = Facts.from_landing(make_skewed_landing())
    with mock.patch.object(
        tables, "gather_for_writing", wraps=tables.gather_for_writing
    ) as repartition_spy:
        store_facts(store, facts)
    assert not any(
        "serialnumber" in call.args[0].columns
        for call in repartition_spy.call_args_list
    )
    assert collect_sorted_rows(store.read("stnall")) == collect_sorted_rows(
        facts.stnall
    )

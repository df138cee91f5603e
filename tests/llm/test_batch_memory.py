"""Tests that texts and token ids are transferred between Spark and Python in size-bounded Arrow batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from trawlhouse.llm import packing
from trawlhouse.llm.batches import SLICE_BYTES, map_slices

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def default_batches(spark):
    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    yield
    spark.conf.unset(MAX_BATCH_BYTES_KEY)


def test_map_slices_bounds_input_batch_size(spark, default_batches):
    def measure_batch(batch: pa.RecordBatch) -> dict:
        return {"rows": [len(batch)], "bytes": [batch.get_total_buffer_size()]}

    texts = spark.range(240, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 100000) AS text"
    )
    total_rows, max_bytes = (
        map_slices(texts, measure_batch, "rows long, bytes long")
        .selectExpr("sum(rows)", "max(bytes)")
        .first()
    )
    assert total_rows == 240 and max_bytes < 2.5 * SLICE_BYTES


def test_map_slices_preserves_configured_batch_size(spark, default_batches):
    spark.conf.set(MAX_BATCH_BYTES_KEY, "32m")
    map_slices(
        spark.range(1).selectExpr("'a' AS text"),
        lambda batch: {"rows": [len(batch)]},
        "rows long",
    )
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "32m"


def test_pack_pool_emits_each_token_once_in_bounded_batches():
    ids_by_doc = {
        doc_id: np.arange(1500 + doc_id, dtype="<u4").tobytes() for doc_id in range(600)
    }
    rows = [
        {"doc_id": doc_id, "doc_tokens": len(ids) // 4, "start": 0, "ids": ids}
        for doc_id, ids in ids_by_doc.items()
    ]
    pool_table = pa.concat_tables(
        [pa.Table.from_pylist(rows[300:]), pa.Table.from_pylist(rows[:300])]
    )
    batches = list(
        packing._pack_pool(
            pool_table, pool=0, pools=1, capacity=4096, attention_cost=0.0
        )
    )
    assert (
        len(batches) > 3
        and max(batch["ids"].nbytes for batch in batches) < 1.1 * 1024 * 1024
    )
    reassembled = dict.fromkeys(ids_by_doc, b"")
    for piece in pa.Table.from_batches(batches).sort_by("start").to_pylist():
        reassembled[piece["doc_id"]] += piece["ids"]
    assert reassembled == ids_by_doc

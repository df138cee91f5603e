"""Tests for compression of the year-partitioned tables, which make up most of a store."""

from __future__ import annotations

import pyarrow.parquet as pq

from trawlhouse import Store


def test_year_partitioned_tables_use_zstd_compression(spark, tmp_path):
    df = spark.range(10).selectExpr("id", "int(2020 + id % 2) AS startyear")
    assert Store(spark, tmp_path).save("indall", df, "startyear").count() == 10
    codecs = {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in tmp_path.rglob("*.parquet")
    }
    assert codecs == {"ZSTD"}

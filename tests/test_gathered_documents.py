"""Test that documents are repartitioned by year into partitions of bounded size."""

from __future__ import annotations

from pyspark.sql.functions import octet_length, spark_partition_id

from tests.support import collect_sorted_rows
from trawlhouse.operators.dealing import repartition_documents


def test_skewed_year_is_partitioned_by_uncompressed_size(spark):
    columns = [
        "id AS doc_id",
        "int(if(id < 3000, 2021, nullif(id % 5, 0))) AS data_year",
        "repeat('x', 1000) AS body",
    ]
    documents_df = spark.range(4000).selectExpr(*columns)
    repartitioned_df = repartition_documents(
        documents_df, "data_year", octet_length("body"), 200_000
    )
    assert collect_sorted_rows(repartitioned_df) == collect_sorted_rows(documents_df)
    assert (
        max(
            count
            for _, count in repartitioned_df.groupBy(spark_partition_id())
            .count()
            .collect()
        )
        < 300
    )

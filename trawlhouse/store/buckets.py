"""Read and write bucketed Parquet folders, which Spark can join without a shuffle.

Spark only reads bucketing metadata from its catalog. Each folder is registered as an external table just long enough
to be written or opened, so no metastore is needed and the catalog never manages the files.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from trawlhouse.store.files import Location

_METADATA_FILE = "_buckets.json"


def write_bucketed(df: DataFrame, folder: str, column: str, num_buckets: int) -> None:
    """Write ``df`` to a new folder, bucketed and sorted by ``column``, with one file per bucket."""
    spark = df.sparkSession
    if Location(spark, folder).exists():
        raise FileExistsError(f"{folder} is there already.")
    with _temporary_table(spark) as table_name:
        df.repartition(num_buckets, column).write.bucketBy(num_buckets, column).sortBy(
            column
        ).saveAsTable(table_name, "parquet", path=Location(spark, folder).qualified())
    metadata = {
        "columns": df.schema.toNullable().toDDL(),
        "column": column,
        "buckets": num_buckets,
    }
    Location(spark, f"{folder}/{_METADATA_FILE}").publish_text(json.dumps(metadata))


def read_bucketed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of a completed ``write_bucketed`` call as a bucketed table."""
    metadata = json.loads(Location(spark, f"{folder}/{_METADATA_FILE}").read_text())
    ddl_template = "({columns}) USING parquet CLUSTERED BY ({column}) SORTED BY ({column}) INTO {buckets} BUCKETS"
    escaped_path = (
        Location(spark, folder).qualified().replace("\\", "\\\\").replace("'", "\\'")
    )
    with _temporary_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} {ddl_template.format(**metadata)} LOCATION '{escaped_path}'"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"trawlhouse_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")

"""Exactly-once streaming sink for a store."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from trawlhouse.operators.partitioning import estimated_bytes
from trawlhouse.store import Store, Transaction
from trawlhouse.store.scratch import scratch_scope

# Each micro-batch adds a folder to every year it writes to. Folders are compacted above this threshold.
MAX_FOLDERS_PER_YEAR = 100

# Mutable tables are partitioned by year and hash bucket to limit the data rewritten for a late row.
BUCKETS_PER_YEAR = 64
PARTITIONS_PER_YEAR = 10_000

_BUCKET_BYTES = 256 * 1024 * 1024
_BUCKET_CHOICES = [2**bits for bits in range(13)]


def commit_batches(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[Transaction, DataFrame], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that applies each micro-batch to the store in a single transaction.

    The checkpoint is saved in the store under ``name``. Each commit records its batch ID, so a batch
    that Spark replays after a crash is not applied twice. Without a trigger ``interval`` such as '5 minutes',
    the query processes all available data and stops.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.snapshot().stream_batches.get(name, -1):
            # Stateful operators only save their state when their output is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(), store.transaction() as txn:
            process_batch(txn, batch_df)
            txn.note_batch(name, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(commit_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )


def read_table_or_empty(
    txn: Transaction,
    name: str,
    template_df: DataFrame,
    years: Iterable[int] | None = None,
) -> DataFrame:
    """Read a committed table, or return an empty DataFrame with the schema of ``template_df`` if it is missing."""
    return txn.base.read(name, years) if name in txn.base else template_df.limit(0)


def append_batch(txn: Transaction, name: str, rows: DataFrame, by_year: str) -> None:
    """Append a micro-batch to a table, creating the table on the first batch even if that batch is empty."""
    txn.create(name, rows, by_year)
    txn.compact(name, MAX_FOLDERS_PER_YEAR)
    txn.append(name, rows)


def compute_partition_id(
    txn: Transaction, name: str, year: Column, key: Sequence[str], buckets: int
) -> Column:
    """Return a row's partition ID (``part``), such as 20200069 for bucket 5 of 64 in 2020.

    The ID encodes the bucket count, so an existing table keeps its original count regardless of ``buckets``.
    """
    if buckets not in _BUCKET_CHOICES:
        raise ValueError(f"The number of buckets must be one of {_BUCKET_CHOICES}.")
    if existing_partitions := txn.base.years(name):
        buckets = 1 << (min(existing_partitions) % PARTITIONS_PER_YEAR).bit_length() - 1
    return (
        year * PARTITIONS_PER_YEAR + buckets + pmod(xxhash64(*key), lit(buckets))
    ).cast("int")


def estimate_bucket_count(source_df: DataFrame) -> int:
    """Estimate the bucket count for a landing table, assuming the worst case of all rows in one year."""
    min_buckets = estimated_bytes(source_df) / _BUCKET_BYTES
    return next(
        (buckets for buckets in _BUCKET_CHOICES if buckets >= min_buckets),
        _BUCKET_CHOICES[-1],
    )

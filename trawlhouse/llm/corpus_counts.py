"""Count keys, such as words, across a corpus and sum per-key values for each document.

Frequent keys would skew a join, and there are too many rare keys to broadcast. A bounded set of the most
frequent keys is therefore broadcast for a map-side lookup, and only occurrences of the rest are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, log2, octet_length

from trawlhouse.llm.batches import DOCUMENT_KEY, map_slices, slice_batches, sum_segments
from trawlhouse.operators.joins import union_by_name
from trawlhouse.store.scratch import materialize

MAX_FREQUENT_KEYS = 400_000

_MAX_FREQUENT_KEY_LENGTH = 32
_MAX_PENDING_COUNTS = 1_000_000


@dataclass(frozen=True)
class KeyExtractor:
    """Extracts keys of a SQL ``type`` from texts. ``of`` returns a flat key array and each text's offsets into it."""

    type: str
    of: Callable[[pa.Array], tuple[pa.Array, np.ndarray]]
    slice_bytes: int


def compute_partial_counts(texts_df: DataFrame, extractor: KeyExtractor) -> DataFrame:
    """Return partial ``key`` and ``count`` rows that sum to each key's total count in the ``text`` column."""

    def merge_counts(counts: list[pa.Table]) -> list[pa.RecordBatch]:
        sums = (
            pa.concat_tables(counts)
            .group_by("key", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return (
            sums.select(["key", "count_sum"])
            .rename_columns(["key", "count"])
            .to_batches()
        )

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in slice_batches(batches, "text", extractor.slice_bytes):
            pending.append(_value_counts(extractor.of(batch["text"])[0]))
            if sum(map(len, pending)) >= _MAX_PENDING_COUNTS:
                yield from merge_counts(pending)
                pending = []
        if pending:
            yield from merge_counts(pending)

    return texts_df.select("text").mapInArrow(
        count_keys, f"key {extractor.type}, count long"
    )


def _value_counts(keys: pa.Array) -> pa.Table:
    """Count occurrences of each key. Integers are counted by sorting, which is about three times as fast as hashing."""
    use_sort = pa.types.is_integer(keys.type)
    columns = (
        np.unique(keys.to_numpy(), return_counts=True)
        if use_sort
        else pc.value_counts(keys).flatten()
    )
    return pa.table(list(columns), ["key", "count"])


def sum_over_keys(
    texts_df: DataFrame,
    extractor: KeyExtractor,
    lookup_df: DataFrame,
    value_cols: Sequence[str],
    max_frequent_keys: int = MAX_FREQUENT_KEYS,
) -> DataFrame:
    """Return ``n_keys`` for each distinct document, and the sum of each of ``value_cols`` over its keys.

    ``lookup_df`` holds the values and ``count`` of each ``key``. Keys missing from it add nothing to the sums.
    """
    frequent_lookup = (
        _select_frequent_keys(lookup_df, max_frequent_keys)
        .select("key", *value_cols)
        .toArrow()
        .combine_chunks()
    )
    lookup_bc = texts_df.sparkSession.sparkContext.broadcast(frequent_lookup)

    def sum_frequent_values(batch: pa.RecordBatch) -> dict:
        keys, offsets = extractor.of(batch["text"])
        index = (
            pc.index_in(keys, value_set=lookup_bc.value["key"]).fill_null(-1).to_numpy()
        )
        misses = np.flatnonzero(index < 0)
        return {
            **{name: batch[name] for name in DOCUMENT_KEY},
            **{
                name: sum_segments(
                    np.append(lookup_bc.value[name].to_numpy(), 0)[index], offsets
                )
                for name in value_cols
            },
            "n_keys": np.diff(offsets),
            "rare": pa.ListArray.from_arrays(
                np.searchsorted(misses, offsets).astype(np.int32), keys.take(misses)
            ),
        }

    sum_fields = ", ".join(f"{name} double" for name in value_cols)
    schema = f"doc_id long, variant long, {sum_fields}, n_keys long, rare array<{extractor.type}>"
    frequent_sums_df = map_slices(
        texts_df, sum_frequent_values, schema, limit=extractor.slice_bytes
    )
    frequent_sums_df = materialize(
        frequent_sums_df.dropDuplicates(list(DOCUMENT_KEY)), "frequent-sums"
    )
    rare_df = frequent_sums_df.select(*DOCUMENT_KEY, explode("rare").alias("key")).join(
        lookup_df, "key"
    )
    combined_df = union_by_name(
        [frequent_sums_df.drop("rare"), rare_df.select(*DOCUMENT_KEY, *value_cols)]
    )
    return combined_df.groupBy(*DOCUMENT_KEY).agg(
        *[F.sum(name).alias(name) for name in ("n_keys", *value_cols)]
    )


def _select_frequent_keys(lookup_df: DataFrame, limit: int) -> DataFrame:
    """Select at most ``limit`` of the most frequent short keys, using a log-count histogram to avoid a sort."""
    short_keys_df = lookup_df.filter(
        octet_length(col("key").cast("string")) <= _MAX_FREQUENT_KEY_LENGTH
    )
    bucket = floor(log2("count") * 4)
    histogram = sorted(short_keys_df.groupBy(bucket).count().collect(), reverse=True)
    top_buckets = [
        row[0]
        for row, total in zip(histogram, accumulate(row[1] for row in histogram))
        if total <= limit
    ]
    return (
        short_keys_df.filter(bucket >= top_buckets[-1])
        if top_buckets
        else short_keys_df.limit(0)
    )

"""Process text with NumPy and Arrow in size-bounded batch slices."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trawlhouse.operators.partitioning import spread

SLICE_BYTES = 4 * 1024 * 1024

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# ``variant`` is a text hash. The key distinguishes rows that share an ID and spreads duplicate texts across partitions.
DOCUMENT_KEY = ("doc_id", "variant")


def text_or_empty(column: str = "text") -> Column:
    return coalesce(column, lit(""))


def variant() -> Column:
    return xxhash64(text_or_empty()).alias("variant")


def select_keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the document key, a non-null ``text`` and ``extra_cols``, partitioned across all cores."""
    texts = docs.select(
        col("doc_id").cast("long"),
        variant(),
        text_or_empty().alias("text"),
        *extra_cols,
    )
    return spread(texts, *DOCUMENT_KEY)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches to at most ``limit`` bytes plus one row, measured by a string, binary or integer size column."""
    for batch in batches:
        sizes = (
            batch[column]
            if pa.types.is_integer(batch[column].type)
            else pc.binary_length(batch[column])
        )
        byte_offsets = lengths_to_offsets(sizes.fill_null(0).to_numpy())[:-1]
        starts = np.flatnonzero(np.diff(byte_offsets // limit, prepend=-1))
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping[str, object]],
    schema: str,
    column: str = "text",
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each Arrow batch slice. It must return the columns of ``schema``, keyed by name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    limit_arrow_batch_size(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        release_memory()
        for batch_slice in slice_batches(batches, column, limit):
            yield pa.RecordBatch.from_pydict(func(batch_slice), arrow_schema)
        release_memory()

    return df.mapInArrow(process_partition, schema)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at roughly one slice, unless a limit is already configured.

    By default a batch can reach 64 MB, and each task holds two copies in JVM off-heap memory and one in Python.
    The setting is read at execution time, so it must remain set after an operator returns its lazy DataFrame.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, SLICE_BYTES)


def release_memory() -> None:
    """Release freed memory to the OS. Python workers are reused across tasks and would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1)
    non_empty_indices = np.flatnonzero(np.diff(offsets))
    sums[non_empty_indices] = np.add.reduceat(
        values, offsets[non_empty_indices], dtype=np.float64
    )
    return sums


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the value offsets into them."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array with one value per segment of ``data``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def hash_strings(values: Iterable[str]) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, values)), np.uint64
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class TokenizedTexts:
    """Flattened, dictionary-encoded tokens: ``codes`` index into ``distinct``, and ``offsets`` mark text boundaries."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, tokenizer: Callable = pc.ascii_split_whitespace
    ) -> TokenizedTexts:
        words, offsets = split_words(texts, tokenizer)
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def split_at_any_space(texts: pa.Array) -> pa.Array:
    """Split on Unicode whitespace. Right-trim first because Arrow mishandles whitespace at the end of its buffer."""
    return pc.utf8_split_whitespace(pc.utf8_rtrim_whitespace(texts))


def split_words(
    texts: pa.Array, tokenizer: Callable = pc.ascii_split_whitespace
) -> tuple[pa.Array, np.ndarray]:
    """Split texts on whitespace and return the flattened non-empty words with per-text offsets."""
    word_lists = tokenizer(texts)
    words = word_lists.flatten()
    offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
    non_empty_mask = pc.binary_length(words).to_numpy() > 0
    if non_empty_mask.all():
        return words, offsets
    return words.filter(non_empty_mask), lengths_to_offsets(non_empty_mask)[offsets]

"""Pack documents into fixed-length training sequences with balanced compute cost.

With attention masked to each piece, a piece of n tokens has a linear cost for the weights and a quadratic
cost for attention. A data-parallel training step is as slow as its most expensive sequence, so pieces are
assigned greedily, longest first, to the lowest-cost sequence with enough capacity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from trawlhouse.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    select_keyed_texts,
    map_slices,
    lengths_to_offsets,
    lengths_to_segment_ids,
    release_memory,
    slice_batches,
    text_or_empty,
)
from trawlhouse.llm.vocabulary import TOKEN_ID_DTYPE, Vocabulary

SEQUENCE_TOKENS = 4096
END_ID = 2

# A transformer layer with hidden size d costs 24 d^2 n FLOPs for weights and 4 d n^2 for attention; here d = 2048.
ATTENTION_COST = 1 / (6 * 2048)

_POOL_BYTES = 8 * 1024 * 1024
_ROW_BYTES = 64

# Encoding uses 20 to 40 times the slice size in memory, in addition to the tokenizer's tables.
_SLICE_BYTES = 1024 * 1024


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    attention_cost: float = ATTENTION_COST,
    pool_bytes: int = _POOL_BYTES,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with ``doc_id``, ``doc_tokens``, ``start``,
    ``length``, ``ids``, ``cost``, ``sequence_id`` and ``offset``.

    ``end_id`` is appended to every document, so a null or empty text yields only that token. Documents longer
    than ``capacity`` are split into full sequences and a remainder. Pieces are hash-partitioned into pools of
    about ``pool_bytes`` of text. Each pool is a uniform sample of the corpus that one task packs into the fewest
    possible sequences, so padding is less than one sequence per pool. Ties are broken by lowest id, and the
    result is independent of input order and partitioning. All rows are packed, including duplicates and rows
    with a null id.
    """
    if capacity < 1:
        raise ValueError("A sequence must have room for at least one token.")
    total_bytes = (
        docs.agg(F.sum(octet_length(text_or_empty()) + _ROW_BYTES)).first()[0] or 1
    )
    pools = math.ceil(total_bytes / pool_bytes)
    tokenize = partial(
        _tokenize_and_chunk, vocabulary=vocabulary, capacity=capacity, end_id=end_id
    )
    piece_schema = "doc_id long, doc_tokens long, start long, ids binary"
    pieces = map_slices(
        select_keyed_texts(docs), tokenize, piece_schema, limit=_SLICE_BYTES
    )

    def pack(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from _pack_pool(
            pa.Table.from_batches(batches),
            key[0].as_py(),
            pools,
            capacity,
            attention_cost,
        )
        release_memory()

    schema = "doc_id long, doc_tokens long, start long, length long, ids binary, cost double, sequence_id long, offset long"
    pooled = pieces.withColumn(
        "pool", pmod(xxhash64("doc_id", "start", "ids"), lit(pools))
    )
    return pooled.groupBy("pool").applyInArrow(pack, schema)


def assemble_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, ``cost`` and piece ``lengths`` for the attention mask.

    Sequences are padded to ``capacity`` unless their token count is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    totals = [F.sum("length").alias("tokens"), F.sum("cost").alias("cost")]
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_length = (
        when(bit_count("tokens") == 1, col("tokens")).otherwise(capacity).cast("int")
    )
    padded = rpad(
        ids,
        padded_length * TOKEN_ID_DTYPE.itemsize,
        lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces, *totals)
    return sequences.select(
        "sequence_id",
        padded.alias("ids"),
        col("pieces.length").alias("lengths"),
        "cost",
    )


def assign_pieces(
    lengths: Sequence[int], capacity: int, attention_cost: float
) -> Iterator[tuple[int, ...]]:
    """Assign pieces longest first, yielding ``(piece, offset in piece, token count, sequence, offset in sequence)``.

    If a piece fits in no sequence, it fills the one with the most free space and the remainder is requeued.
    """
    pending = [(-length, piece, 0) for piece, length in enumerate(lengths)]
    heapify(pending)
    # Piece lengths never increase, so a sequence with enough space stays a candidate until it is assigned a piece.
    deferred = [
        (0, 0.0, sequence) for sequence in range(math.ceil(sum(lengths) / capacity))
    ]
    candidates: list[tuple[float, int, int]] = []
    while pending:
        _, piece, piece_offset = heappop(pending)
        length = lengths[piece] - piece_offset
        while deferred and (not candidates or deferred[0][0] + length <= capacity):
            used, cost, sequence = heappop(deferred)
            heappush(candidates, (cost, sequence, used))
        cost, sequence, used = heappop(candidates)
        num_tokens = min(length, capacity - used)
        yield piece, piece_offset, num_tokens, sequence, used
        heappush(
            deferred,
            (used + num_tokens, cost + _cost(num_tokens, attention_cost), sequence),
        )
        if num_tokens < length:
            heappush(pending, (num_tokens - length, piece, piece_offset + num_tokens))


def _pack_pool(
    pieces: pa.Table, pool: int, pools: int, capacity: int, attention_cost: float
) -> Iterator[pa.RecordBatch]:
    """Pack one pool's pieces. Token ids stay in the input buffers and are copied out one slice at a time."""
    order = pc.sort_indices(
        pieces,
        [(name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")],
    )
    lengths = (
        pc.binary_length(pieces["ids"]).take(order).to_numpy()
        // TOKEN_ID_DTYPE.itemsize
    )
    piece, piece_offset, length, sequence, offset = np.array(
        [*assign_pieces(lengths.tolist(), capacity, attention_cost)]
    ).T
    row_indices = order.take(piece)
    metadata = pieces.drop_columns("ids").combine_chunks().to_batches()[0]
    assignments = pa.record_batch(
        {
            "doc_id": metadata["doc_id"].take(row_indices),
            "doc_tokens": metadata["doc_tokens"].take(row_indices),
            "start": metadata["start"].take(row_indices).to_numpy() + piece_offset,
            "length": length,
            "cost": _cost(length.astype(float), attention_cost),
            "sequence_id": sequence * pools + pool,
            "offset": offset,
        }
    )
    ids = pieces["ids"]
    byte_ranges = zip(
        row_indices.to_pylist(),
        (piece_offset * TOKEN_ID_DTYPE.itemsize).tolist(),
        (length * TOKEN_ID_DTYPE.itemsize).tolist(),
    )
    for batch in slice_batches(
        [assignments], "length", _SLICE_BYTES // TOKEN_ID_DTYPE.itemsize
    ):
        id_slices = [
            ids[row].as_py()[start : start + size]
            for row, start, size in islice(byte_ranges, len(batch))
        ]
        yield batch.add_column(
            batch.column_names.index("cost"), "ids", pa.array(id_slices, pa.binary())
        )


def _cost(num_tokens, attention_cost: float):
    return num_tokens + attention_cost * num_tokens * num_tokens


def _tokenize_and_chunk(
    batch: pa.RecordBatch, vocabulary: Vocabulary, capacity: int, end_id: int
) -> dict:
    id_bytes, offsets = get_bytes_and_offsets(vocabulary.codec().encode(batch["text"]))
    ids = np.insert(
        id_bytes.view(TOKEN_ID_DTYPE), offsets[1:] // TOKEN_ID_DTYPE.itemsize, end_id
    )
    token_counts = np.diff(offsets) // TOKEN_ID_DTYPE.itemsize + 1
    piece_counts = -(-token_counts // capacity)
    row_indices = lengths_to_segment_ids(piece_counts)
    start = (
        np.arange(len(row_indices)) - lengths_to_offsets(piece_counts)[row_indices]
    ) * capacity
    return {
        "doc_id": batch["doc_id"].take(row_indices),
        "doc_tokens": token_counts[row_indices],
        "start": start,
        "ids": to_binary_array(
            ids,
            np.append(lengths_to_offsets(token_counts)[row_indices] + start, len(ids)),
        ),
    }

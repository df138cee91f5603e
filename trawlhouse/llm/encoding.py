"""Byte-pair encoding with chunk deduplication, so passages shared by many documents are encoded only once.

Content-defined chunking with a rolling hash splits identical passages into identical chunks at any offset.
Chunks that occur more than once in the corpus are encoded once and joined back to their documents, leaving
only the remaining text to encode. A chunk boundary may fall inside a token, so each boundary is re-encoded
in a window that expands until its first and last token ids match the existing encoding.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, lit, sort_array, struct

from trawlhouse.llm.batches import (
    DOCUMENT_KEY,
    get_bytes_and_offsets,
    select_keyed_texts,
    map_slices,
    mix64,
    slice_batches,
)
from trawlhouse.llm.vocabulary import TOKEN_ID_DTYPE, Vocabulary
from trawlhouse.operators.joins import join_on, split_by_ids
from trawlhouse.store.scratch import keeps_only_its_result, materialize

CHUNK_BYTES = 512

_HASH_WINDOW = 32
_INITIAL_WINDOW_WORDS = 2

# A space or newline after a non-whitespace character. No pre-tokenizer looks back across this boundary.
_WORD_END = re.compile(r"(?<=\S)[ \n]")


def encode_documents(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    chunk_bytes: int = CHUNK_BYTES,
    round_trip: bool = False,
) -> DataFrame:
    """Encode each input row, returning ``doc_id``, token ``ids`` and the ``reused_bytes`` covered by shared chunks.

    Null or empty text produces no token ids. Duplicate rows and rows with a null id are encoded normally.
    The token ids do not depend on ``chunk_bytes``, the mean chunk size. ``round_trip`` also adds the ``decoded``
    column of ``decode_documents``, without needing a second Python worker per task.
    """
    texts_df = select_keyed_texts(docs_df)
    joined_df = _join_chunks(
        texts_df, _reusable_chunks(texts_df, vocabulary, chunk_bytes), "left"
    )

    def encode(batch: pa.RecordBatch) -> dict:
        encoded = _assemble_encodings(batch, vocabulary)
        return (
            encoded | {"decoded": vocabulary.codec().decode(encoded["ids"])}
            if round_trip
            else encoded
        )

    schema = "doc_id long, ids binary, reused_bytes long"
    return map_slices(
        joined_df, encode, f"{schema}, decoded string" if round_trip else schema, "size"
    )


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column, including special tokens. Null ``ids`` are treated as empty."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids"):
            yield batch.append_column(
                "decoded", vocabulary.codec().decode(batch["ids"].fill_null(b""))
            )

    input_df = encoded_df.drop("decoded")
    return input_df.mapInArrow(
        decode, input_df.withColumn("decoded", lit(None).cast("string")).schema
    )


@keeps_only_its_result
def _reusable_chunks(
    texts_df: DataFrame, vocabulary: Vocabulary, chunk_bytes: int
) -> DataFrame:
    """Return the byte ranges and token ids of ``chunks`` repeated in the corpus, for each document that has any."""
    schema = "doc_id long, variant long, start int, stop int, chunk binary"
    chunks_df = materialize(
        map_slices(
            texts_df, partial(_split_into_chunks, chunk_bytes=chunk_bytes), schema
        ),
        "chunks",
    )
    first_occurrences_df = (
        chunks_df.groupBy("chunk")
        .agg(
            F.min(struct(*DOCUMENT_KEY, "start", "stop")).alias("first"),
            count("*").alias("uses"),
        )
        .filter("uses > 1")
        .select("chunk", "first.*")
    )
    to_encode_df = materialize(
        first_occurrences_df.groupBy(*DOCUMENT_KEY).agg(_collect_chunks("chunk")),
        "shared-chunks",
    )
    sources_df = _join_chunks(
        split_by_ids(texts_df, to_encode_df, "doc_id")[0], to_encode_df, "inner"
    )
    encoded_df = map_slices(
        sources_df,
        partial(_encode_chunks, vocabulary=vocabulary),
        "chunk binary, ids binary",
        "size",
    )
    chunk_encodings_df = materialize(encoded_df.distinct(), "chunk-ids")
    return (
        chunks_df.join(chunk_encodings_df, "chunk")
        .groupBy(*DOCUMENT_KEY)
        .agg(_collect_chunks("ids"))
    )


def _collect_chunks(value_col: str) -> Column:
    return sort_array(collect_set(struct("start", "stop", value_col))).alias("chunks")


def _join_chunks(texts_df: DataFrame, chunk_lists_df: DataFrame, how: str) -> DataFrame:
    """Compress texts into ``packed`` and join them to their chunk lists.

    The compressed texts are about two thirds of the size that Spark's own codec produces. The chunk lists grow
    with the corpus, so the join always shuffles. The shuffle also keeps compression and encoding in separate
    tasks, so each task needs one Python worker instead of two.
    """

    def compress(batch: pa.RecordBatch) -> dict:
        raw = batch["text"].cast(pa.binary()).to_pylist()
        compressed = list(map(zstandard.ZstdCompressor(level=1).compress, raw))
        return {
            "doc_id": batch["doc_id"],
            "variant": batch["variant"],
            "size": list(map(len, raw)),
            "packed": compressed,
        }

    compressed_df = map_slices(
        texts_df, compress, "doc_id long, variant long, size long, packed binary"
    )
    return join_on(compressed_df, chunk_lists_df.hint("merge"), DOCUMENT_KEY, how)


def _unpack_documents(batch: pa.RecordBatch) -> Iterator[tuple[bytes, list[dict]]]:
    texts = map(zstandard.ZstdDecompressor().decompress, batch["packed"].to_pylist())
    return zip(texts, (chunks or [] for chunks in batch["chunks"].to_pylist()))


def _split_into_chunks(batch: pa.RecordBatch, chunk_bytes: int) -> dict:
    """Split texts at character boundaries where the gear hash of the last 32 bytes falls below a threshold.

    A candidate boundary is skipped if it is too close to the previous candidate.
    """
    content, offsets = get_bytes_and_offsets(batch["text"])
    hashes = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)[content]
    for shift in (1, 2, 4, 8, 16):
        hashes[shift:] += hashes[:-shift] << shift
    candidates = np.flatnonzero(hashes < 2**32 // chunk_bytes)
    relative_offsets = (
        candidates - offsets[np.searchsorted(offsets, candidates, "right") - 1]
    )
    candidates = candidates[
        (relative_offsets >= _HASH_WINDOW) & (content[candidates] & 0xC0 != 0x80)
    ]
    boundaries = np.union1d(
        offsets,
        candidates[
            np.diff(candidates, prepend=-chunk_bytes)
            >= min(_HASH_WINDOW, chunk_bytes // 4)
        ],
    )
    row_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    view = content.data
    return {
        "doc_id": batch["doc_id"].take(row_indices),
        "variant": batch["variant"].take(row_indices),
        "start": boundaries[:-1] - offsets[row_indices],
        "stop": boundaries[1:] - offsets[row_indices],
        "chunk": [
            xxhash.xxh3_128_digest(view[start:stop])
            for start, stop in pairwise(boundaries.tolist())
        ],
    }


def _encode_chunks(sources: pa.RecordBatch, vocabulary: Vocabulary) -> dict:
    """Encode each chunk, storing its token ids in the narrowest dtype that fits the vocabulary."""
    codec = vocabulary.codec()
    texts = {
        chunk["chunk"]: raw[chunk["start"] : chunk["stop"]]
        for raw, chunks in _unpack_documents(sources)
        for chunk in chunks
    }
    encoded = codec.encode(pa.array(texts.values(), pa.string())).to_pylist()
    downcast_ids = [
        np.frombuffer(ids, TOKEN_ID_DTYPE).astype(codec.narrowest_id).tobytes()
        for ids in encoded
    ]
    return {"chunk": list(texts), "ids": downcast_ids}


def _assemble_encodings(batch: pa.RecordBatch, vocabulary: Vocabulary) -> dict:
    """Batch-encode the text between reused chunks and each boundary's initial window, then merge per document."""
    codec = vocabulary.codec()
    cache: dict[str, bytes] = {}
    doc_parts, reused_bytes = [], []
    for raw, chunks in _unpack_documents(batch):
        for chunk in chunks:
            ids = np.frombuffer(chunk["ids"], codec.narrowest_id).astype(TOKEN_ID_DTYPE)
            cache[raw[chunk["start"] : chunk["stop"]].decode()] = ids.tobytes()
        boundaries = sorted(
            {
                0,
                len(raw),
                *(chunk[field] for chunk in chunks for field in ("start", "stop")),
            }
        )
        doc_parts.append(
            _merge_partial_words(
                [raw[start:stop].decode() for start, stop in pairwise(boundaries)]
            )
        )
        reused_bytes.append(
            sum(len(part.encode()) for part in doc_parts[-1] if part in cache)
            if chunks
            else 0
        )
    windows = [
        _get_boundary_window(left, right, _INITIAL_WINDOW_WORDS)
        for parts in doc_parts
        for left, right in pairwise(parts)
    ]
    required = {part for parts in doc_parts for part in parts}.union(
        *((tail, head, tail + head) for tail, head in windows)
    )
    uncached = list(required - cache.keys())
    cache.update(
        zip(uncached, codec.encode(pa.array(uncached, pa.string())).to_pylist())
    )

    def encode(text: str) -> bytes:
        return cache[text] if text in cache else codec.encode_one(text)

    ids = pa.array([join_encodings(parts, encode) for parts in doc_parts], pa.binary())
    return {"doc_id": batch["doc_id"], "ids": ids, "reused_bytes": reused_bytes}


def _merge_partial_words(parts: Sequence[str]) -> list[str]:
    """Merge each part that contains no word end into the previous part, to avoid repeatedly encoding a word."""
    starts = [
        index
        for index, part in enumerate(parts)
        if index == 0 or _WORD_END.search(part)
    ]
    return [
        "".join(parts[start:stop]) for start, stop in pairwise([*starts, len(parts)])
    ]


def join_encodings(parts: Sequence[str], encode: Callable[[str], bytes]) -> bytes:
    """Return the token ids of the concatenated parts by combining their encodings and re-encoding the boundaries.

    A token sequence is the byte-pair encoding of its text if every adjacent pair is the encoding of its own
    text. So once re-encoding leaves a window's first and last ids unchanged, nothing outside it can change.
    """
    text, ids = "", bytearray()
    for part in parts:
        next_ids = encode(part)
        window_words = _INITIAL_WINDOW_WORDS
        while text:
            tail, head = _get_boundary_window(text, part, window_words)
            tail_ids = encode(tail)
            head_ids = encode(head)
            window_ids = encode(tail + head)
            left_matches = (
                tail_ids
                and ids.endswith(tail_ids)
                and window_ids.startswith(tail_ids[: TOKEN_ID_DTYPE.itemsize])
            )
            right_matches = (
                head_ids
                and next_ids.startswith(head_ids)
                and window_ids.endswith(head_ids[-TOKEN_ID_DTYPE.itemsize :])
            )
            if (left_matches or len(tail) == len(text)) and (
                right_matches or len(head) == len(part)
            ):
                del ids[len(ids) - len(tail_ids) :]
                next_ids = window_ids + next_ids[len(head_ids) :]
                break
            window_words *= 2
        text += part
        ids += next_ids
    return bytes(ids)


def _get_boundary_window(left: str, right: str, num_words: int) -> tuple[str, str]:
    """Return up to ``num_words`` words each from the end of ``left`` and the start of ``right``."""
    span = 16 * num_words
    while len(
        left_ends := _word_ends(left, len(left) - span, len(left))
    ) < num_words and span < len(left):
        span *= 4
    span = 16 * num_words
    while len(right_ends := _word_ends(right, 0, span)) < num_words and span < len(
        right
    ):
        span *= 4
    tail = left[left_ends[-num_words] :] if len(left_ends) >= num_words else left
    return tail, (
        right[: right_ends[num_words - 1]] if len(right_ends) >= num_words else right
    )


def _word_ends(text: str, start: int, stop: int) -> list[int]:
    return [match.start() for match in _WORD_END.finditer(text, max(start, 0), stop)]

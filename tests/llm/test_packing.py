"""Tests that sequence packing preserves every token ID, minimizes unused capacity and balances cost."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    unpack_token_ids,
    documents,
    reference_token_ids,
    make_edge_case_rows,
    generate_text,
    get_tokenizer_path,
)
from tests.support import get_data_folder, make_df, collect_sorted_rows
from trawlhouse.llm.packing import assemble_sequences, assign_pieces, pack_documents
from trawlhouse.llm.queries import packed_pieces
from trawlhouse.llm.vocabulary import Vocabulary


def sequence_lengths(pieces) -> list[int]:
    """Return the token count of each sequence, asserting that its pieces are contiguous and non-empty."""
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id] and piece.length > 0
        end_offsets[piece.sequence_id] += piece.length
    return list(end_offsets.values())


@given(st.lists(st.integers(1, 20), min_size=1, max_size=40))
def test_assigns_longest_piece_to_lowest_cost_sequence_with_capacity(lengths):
    sequences = range(math.ceil(sum(lengths) / 20))
    used = [0 for _ in sequences]
    cost = [0.0 for _ in sequences]
    remaining = list(lengths)
    for piece, start, piece_length, sequence, offset in assign_pieces(
        lengths, 20, 0.25
    ):
        assert (
            remaining[piece] == max(remaining) == lengths[piece] - start
            and offset == used[sequence]
        )
        if candidate_costs := [
            cost[other] for other in sequences if used[other] + remaining[piece] <= 20
        ]:
            assert piece_length == remaining[piece] and cost[sequence] == min(
                candidate_costs
            )
        else:
            assert piece_length == 20 - min(used)
        remaining[piece] -= piece_length
        used[sequence] += piece_length
        cost[sequence] += piece_length + 0.25 * piece_length**2
    assert not any(remaining) and max(used) <= 20


def test_max_cost_is_near_lower_bound_and_beats_concatenation():
    lengths = random.Random(1).choices([30, 100, 400, 1500], [8, 8, 3, 1], k=3000)
    balanced_costs = Counter()
    concat_costs = Counter()
    for _, _, piece_length, sequence, _ in assign_pieces(lengths, 4096, 1 / 1000):
        balanced_costs[sequence] += piece_length**2
    for end, length in zip(np.cumsum(lengths), lengths):
        concat_costs[end // 4096] += length**2
    lower_bound = math.ceil(lengths.count(1500) / len(balanced_costs)) * 1500**2
    assert (
        max(balanced_costs.values())
        < 1.01 * lower_bound
        < 0.7 * max(concat_costs.values())
    )


def test_packs_each_token_exactly_once_regardless_of_row_order(spark):
    rows = [
        (index, generate_text(index, 1 + index * 7 % 90)) for index in range(150)
    ] + make_edge_case_rows(5000)
    options = {
        "vocabulary": Vocabulary.load(spark),
        "capacity": 128,
        "pool_bytes": 20_000,
    }
    packed_df = pack_documents(documents(rows), **options)
    pieces = packed_df.collect()
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    tokenized_docs = [
        (doc_id, [*reference_token_ids(tokenizer, text), 2]) for doc_id, text in rows
    ]
    expected = Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in tokenized_docs
        for indexed_token in enumerate(ids)
    )
    actual = Counter(
        (p.doc_id, p.doc_tokens, *indexed_token)
        for p in pieces
        for indexed_token in enumerate(unpack_token_ids(p.ids), p.start)
    )
    assert actual == expected
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 128 and sum(lengths) > 0.97 * 128 * len(lengths)
    assert collect_sorted_rows(
        pack_documents(documents(rows[::-1]).repartition(3), **options)
    ) == collect_sorted_rows(packed_df)


def test_sequences_are_padded_unless_their_length_is_a_power_of_two():
    pieces = [(0, 2, [9]), (0, 0, [7, 8]), (1, 0, [1, 2, 3, 4])]
    rows = [
        (sequence, offset, len(ids), np.array(ids, "<u4").tobytes(), 1.0)
        for sequence, offset, ids in pieces
    ]
    schema = "sequence_id long, offset long, length long, ids binary, cost double"
    sequences_df = assemble_sequences(make_df(schema, *rows), capacity=6)
    actual = [
        (unpack_token_ids(ids), lengths)
        for _, ids, lengths, _ in collect_sorted_rows(sequences_df)
    ]
    assert actual == [([7, 8, 9, 0, 0, 0], (2, 1)), ([1, 2, 3, 4], (4,))]


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(documents([]), Vocabulary.load(spark)).collect() == []


def test_report_checksums_match_reference_token_ids(spark):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    docs = pq.read_table(f"{get_data_folder()}/documents.parquet").to_pylist()
    token_ids = {
        doc["doc_id"]: np.array(
            [*reference_token_ids(tokenizer, doc["text"]), 2], "<u4"
        )
        for doc in docs
    }
    pieces = packed_pieces(spark, get_data_folder()).collect()
    assert all(
        p.ids_crc32 == zlib.crc32(token_ids[p.doc_id][p.start : p.start + p.length])
        for p in pieces
    )
    lengths = sequence_lengths(pieces)
    assert sum(lengths) == sum(map(len, token_ids.values())) and len(
        lengths
    ) == math.ceil(sum(lengths) / 4096)

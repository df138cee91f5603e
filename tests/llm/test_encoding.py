"""Tests that encoding with chunk reuse produces the same token ids as the tokenizers library."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import BPE

from tests.llm.corpus import (
    unpack_token_ids,
    documents,
    reference_token_ids,
    make_edge_case_rows,
    generate_text,
    get_tokenizer_path,
)
from tests.support import get_data_folder, collect_sorted_rows
from trawlhouse.llm.encoding import decode_documents, encode_documents, join_encodings
from trawlhouse.llm.queries import token_round_trip
from trawlhouse.llm.vocabulary import Codec, Vocabulary

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_CHARS = [*" \n\t\r\x1c\x85\xa0 'sld.,!019aAzéÉİıßẞǅΣςЖя字😀́<|>"]
EDGE_CASE_CHARS += ["'ll", "<|endoftext|>", "the", "  ", "ing"]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_CHARS) | st.characters(codec="utf-8"), max_size=40
).map("".join)


@pytest.fixture(scope="module", params=TOKENIZER_FILES)
def tokenizers(request) -> tuple[Codec, Tokenizer]:
    tokenizer_json = Path(get_tokenizer_path(request.param)).read_text(encoding="utf-8")
    return Codec(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=150, deadline=None)
@given(st.lists(TEXT_STRATEGY, max_size=5))
def test_batch_encode_and_decode_match_reference(tokenizers, texts):
    codec, reference = tokenizers
    encoded = codec.encode(pa.array(texts, pa.string()))
    expected = [reference_token_ids(reference, text) for text in texts]
    assert [unpack_token_ids(ids) for ids in encoded.to_pylist()] == expected
    assert codec.decode(encoded).to_pylist() == [
        reference.decode(ids, skip_special_tokens=False) for ids in expected
    ]


def test_latin_and_cyrillic_encoding_matches_reference(tokenizers):
    codec, reference = tokenizers
    texts = [
        f"{char} a{char}b {char}{char}. 1{char}" for char in map(chr, range(0x530))
    ] + ["a" * 64, "ab" * 500]
    encoded = codec.encode(pa.array(texts)).to_pylist()
    assert [unpack_token_ids(ids) for ids in encoded] == [
        reference_token_ids(reference, text) for text in texts
    ]


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXT_STRATEGY, max_size=5))
def test_join_encodings_handles_arbitrary_chunk_boundaries(tokenizers, chunks):
    codec, reference = tokenizers
    assert unpack_token_ids(
        join_encodings(chunks, codec.encode_one)
    ) == reference_token_ids(reference, "".join(chunks))


def test_boundary_windows_expand_when_merges_span_words():
    merges = [("a", " "), ("a ", "a "), (" ", "b"), ("a a ", "a a "), (" b", " b")]
    tokens = ["a", "b", " ", *(left + right for left, right in merges)]
    reference = Tokenizer(
        BPE({token: index for index, token in enumerate(tokens)}, merges)
    )
    codec = Codec(reference.to_str())
    rng = random.Random(1)
    for _ in range(300):
        text = " ".join(rng.choices("ab", [5, 1], k=60))
        boundaries = [0, *sorted(rng.sample(range(1, len(text)), 4)), len(text)]
        chunks = [text[start:stop] for start, stop in pairwise(boundaries)]
        assert unpack_token_ids(
            join_encodings(chunks, codec.encode_one)
        ) == reference_token_ids(reference, text)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_shared_passages_are_reused_and_edge_cases_match_reference(spark, name):
    passage = generate_text(1, 400) + " we'll <|endoftext|> 😀 " * 40
    rows = [
        (
            index,
            f"{generate_text(10 + index, 7 * index)} {passage} {generate_text(50 + index, 30)}",
        )
        for index in range(12)
    ]
    unspaced_text = "".join(random.Random(2).choices("abcdé字", k=5000))
    rows += [(20, unspaced_text), (21, "x" + unspaced_text), *make_edge_case_rows()]
    vocabulary = Vocabulary.load(spark, get_tokenizer_path(name))
    reference = Tokenizer.from_file(get_tokenizer_path(name))
    actual = decode_documents(
        encode_documents(documents(rows), vocabulary, chunk_bytes=64), vocabulary
    ).collect()
    expected = [
        (doc_id, tuple(reference_token_ids(reference, text))) for doc_id, text in rows
    ]
    assert Counter(
        (row.doc_id, tuple(unpack_token_ids(row.ids))) for row in actual
    ) == Counter(expected)
    assert all(
        row.decoded
        == reference.decode(unpack_token_ids(row.ids), skip_special_tokens=False)
        for row in actual
    )
    assert all(
        row.reused_bytes > 0.6 * len(passage)
        for row in actual
        if row.doc_id in range(12)
    )


def test_empty_input_returns_no_rows(spark):
    assert encode_documents(documents([]), Vocabulary.load(spark)).collect() == []


def test_report_digests_match_reference(spark):
    reference = Tokenizer.from_file(get_tokenizer_path())
    expected = []
    for doc in pq.read_table(f"{get_data_folder()}/documents.parquet").to_pylist():
        ids = reference_token_ids(reference, doc["text"])
        contents = (
            np.array(ids, "<u4").tobytes(),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                *(hashlib.sha256(content).hexdigest() for content in contents),
            )
        )
    assert collect_sorted_rows(
        token_round_trip(spark, get_data_folder()).drop("reused_bytes")
    ) == sorted(expected)

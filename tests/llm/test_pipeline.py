"""Tests that the packed sequences reflect every pipeline stage. All texts, keys and secrets are synthetic."""

from __future__ import annotations

import base64
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    unpack_token_ids,
    documents,
    reference_token_ids,
    make_edge_case_rows,
    generate_text,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tests.support import (
    make_arrow_table,
    make_df,
    force_shuffle_partitions,
    get_shuffle_bytes,
)
from trawlhouse.llm.batches import variant
from trawlhouse.llm.line_dedup import find_original_keys

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def add_metadata(rows: list[tuple]) -> list[tuple]:
    return [
        (doc_id, text, None, "test", None if text is None else len(text))
        for doc_id, text in rows
    ]


def collect_packed_ids(spark, folder, rows: list[tuple]) -> dict[int, list[int]]:
    pq.write_table(
        make_arrow_table(SCHEMA, add_metadata(rows)), folder / "documents.parquet"
    )
    packed_ids = defaultdict(list)
    for piece in sorted(
        corpus_pipeline.run(spark, str(folder)).collect(), key=lambda piece: piece.start
    ):
        packed_ids[piece.doc_id] += unpack_token_ids(piece.ids)
    return packed_ids


def make_near_duplicates(seed: int) -> tuple[str, str]:
    """Return a 12-line text and a near-duplicate with a word appended to two of every three lines."""
    lines = [generate_text(100 * seed + line, 60) for line in range(12)]
    return "\n".join(lines), "\n".join(
        f"{line} Again." if index % 3 else line for index, line in enumerate(lines)
    )


def make_private_key(seed: int) -> str:
    body = base64.encodebytes(random.Random(seed).randbytes(150)).decode()
    return f"-----BEGIN RSA PRIVATE KEY-----\n{body}-----END RSA PRIVATE KEY-----"


def test_packed_output_is_filtered_deduplicated_and_redacted(spark, tmp_path):
    expected = {index: generate_text(index, 40 + 9 * index) for index in range(60)}
    rows = list(expected.items())
    rows += [
        (index, generate_text(index, 90).upper().replace(" ", "### "))
        for index in range(100, 109)
    ]
    rows += [
        (200, expected[5]),
        (201, f"{expected[50]} More."),
        (202, f"{generate_text(202, 80)}\n{expected[7]}"),
        (203, None),
    ]
    rows += [(204, f'{generate_text(204, 80)} token = "made-up-value"')] * 2
    expected |= {
        202: generate_text(202, 80),
        204: f'{generate_text(204, 80)} token = "[SECRET]"',
    }
    for doc_id in (300, 301, 302):
        rows.append(
            (doc_id, f"{generate_text(doc_id, 400)}\n{make_private_key(doc_id)}")
        )
        expected[doc_id] = f"{generate_text(doc_id, 400)}\n[SECRET]"
    for doc_id in (400, 402, 404):
        rows += enumerate(make_near_duplicates(doc_id), start=doc_id)
        expected[doc_id] = make_near_duplicates(doc_id)[0]
    packed_ids = collect_packed_ids(spark, tmp_path, rows)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    assert packed_ids == {
        doc_id: [*reference_token_ids(tokenizer, text), 2]
        for doc_id, text in expected.items()
    }


@pytest.mark.parametrize(
    ("name", "rows_lost"),
    [
        ("quality_classifier", 3),
        ("line_dedup", 1),
        ("jaccard_join", 5),
        ("secret_scan", 0),
    ],
)
def test_stages_handle_edge_cases_and_return_document_schema(spark, name, rows_lost):
    rows = [
        *make_edge_case_rows(3000),
        (1, generate_text(1, 90)),
        (2, generate_text(1, 90)),
    ]
    rows += [
        (3, f"secret=made-up-value {generate_text(3, 90)}\n{generate_text(1, 90)}")
    ]
    docs_df = make_df(SCHEMA, *add_metadata(rows))
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, with_conflicting_columns(docs_df), ""
    )
    output_rows = result_df.collect()
    assert (
        result_df.dtypes == docs_df.dtypes and len(output_rows) == len(rows) - rows_lost
    )
    assert all(
        row.n_chars == (None if row.text is None else len(row.text))
        for row in output_rows
    )


def test_packing_handles_edge_cases(spark):
    rows = make_edge_case_rows(3000)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    docs_df = with_conflicting_columns(make_df(SCHEMA, *add_metadata(rows)))
    pieces = corpus_pipeline.pack_sequences(spark, docs_df, "").collect()
    token_counts = Counter(
        (piece.doc_id, token)
        for piece in pieces
        for token in unpack_token_ids(piece.ids)
    )
    assert token_counts == Counter(
        (doc_id, token)
        for doc_id, text in rows
        for token in [*reference_token_ids(tokenizer, text), 2]
    )


def test_source_duplicates_do_not_drop_different_texts_with_same_ids(spark, tmp_path):
    pq.write_table(
        make_arrow_table(SCHEMA, add_metadata([*enumerate(make_near_duplicates(1))])),
        tmp_path / "documents.parquet",
    )
    docs_df = make_df(
        SCHEMA, *add_metadata([(0, generate_text(0, 50)), (1, generate_text(1, 50))])
    )
    assert (
        corpus_pipeline.keep_one_of_each_group(spark, docs_df, str(tmp_path)).count()
        == 2
    )


def test_find_original_keys_does_not_shuffle_text(spark, tmp_path):
    first, second, third = (generate_text(seed, 5000) for seed in range(3))
    original_rows = [(1, f"{first}\n{second}\n{third}"), (2, second), (3, "")]
    unmatched_rows = [
        (1, f"{first}\n{second}"),
        (4, first),
        (5, None),
        (6, first),
        (None, first),
    ]
    line_deduped_rows = [
        (1, f"{first}\n{third}"),
        (2, second),
        (2, second),
        (3, ""),
        (4, second),
        (5, None),
        (None, first),
    ]
    pq.write_table(
        make_arrow_table(SCHEMA, add_metadata(original_rows + unmatched_rows)),
        tmp_path / "documents.parquet",
    )
    with force_shuffle_partitions():
        keys_df = find_original_keys(
            documents(line_deduped_rows), spark.read.parquet(str(tmp_path))
        )
        assert (
            sorted(keys_df.collect())
            == documents(original_rows).select("doc_id", variant()).collect()
        )
    assert 0 < get_shuffle_bytes(keys_df) < len(first) / 10


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    pq.write_table(make_arrow_table(SCHEMA, []), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

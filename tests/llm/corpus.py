"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import os
import random
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import make_df

_SYLLABLES = "ba ker lo min sta tru vel dor ish um gra né pol ser tø wik".split()
_FUNCTION_WORDS = "the of and to in a is it on as by we".split()

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMN_NAMES = (
    "variant digest ids start length pool chunk size line at rank node root label block item key count score bytes "
    "trigram candidate_for secrets removed_lines repeated_runs quality_score keep row chosen content page payload "
    "_right_doc_id word leaf tree index slot shard weight target taken disputed_id leads repeated version"
).split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    sentences = []
    while num_words > 0:
        length = min(rng.randint(6, 18), num_words)
        words = [
            (
                rng.choice(_FUNCTION_WORDS)
                if rng.random() < 0.35
                else "".join(rng.choices(_SYLLABLES, k=2 + i % 2))
            )
            for i in range(length)
        ]
        sentences.append(" ".join(words).capitalize() + ".")
        num_words -= length
    return " ".join(sentences)


def make_edge_case_rows(long_text_words: int = 30_000) -> list[tuple]:
    """Return rows covering null, empty, blank and very long texts, a duplicate row, a duplicate id and a null id."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t "),
        (9004, generate_text(9004, long_text_words)),
        (9005, generate_text(9005, 80)),
        (9005, generate_text(9005, 80)),
        (9006, generate_text(9006, 70)),
        (9006, generate_text(9007, 70)),
        (None, generate_text(9008, 60)),
        (-(2**62), "Ünï 😀 字 \x00 İß ΣΑΣ"),
    ]


def documents(rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, with extra columns to test for name collisions."""
    return with_conflicting_columns(make_df("doc_id long, text string", *rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(encoded: bytes) -> list[int]:
    return np.frombuffer(encoded, "<u4").tolist()

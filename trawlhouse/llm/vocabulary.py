"""Encode and decode texts in batches, using the same token ids as the ``tokenizers`` library.

Each text's ids are packed into one binary value of little-endian uint32s, the format training loaders memory-map.
"""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from trawlhouse.llm.batches import (
    TokenizedTexts,
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
)

TOKEN_ID_DTYPE = np.dtype("<u4")
DEFAULT_FILE = "word_bpe_49k.json"

# The pipeline of a word-end tokenizer, as defined in its file: lowercase, split into letter runs, single
# digits and symbol runs, drop whitespace, and map to bytes.
_WORD_END_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_END_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_END_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Words eligible for the fast path: printable ASCII except ' and <, plus Latin and Cyrillic letters.
_PLAIN_WORD = "^[!-&(-;=-~À-ÖØ-öø-įı-ſА-я]+$"
_PLAIN_WORD_BYTES = 64


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition broadcast to the executors."""

    _shared: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> Vocabulary:
        """Load and broadcast a ``tokenizers`` file. Defaults to the word-end tokenizer in ``$TOKENIZER_DIR``."""
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        return cls(
            spark.sparkContext.broadcast(
                {"definition": file.read_text(encoding="utf-8")}
            )
        )

    def codec(self) -> Codec:
        """Return the codec, built once per Python worker and cached in the broadcast value."""
        shared = self._shared.value
        if "codec" not in shared:
            shared["codec"] = Codec(shared["definition"])
        return shared["codec"]


class Codec:
    """A batch encoder and decoder matching ``tokenizers`` output without added special tokens, truncation or padding.

    For a word-end tokenizer, each distinct word in a batch is encoded once, and plain words take a vectorized
    NumPy fast path. Other words and other tokenizers fall back to the library.
    """

    def __init__(self, definition: str):
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        vocab = self._library.get_vocab()
        self._tokens = pa.array(
            map(self._library.id_to_token, range(max(vocab.values()) + 1)), pa.string()
        )
        self.narrowest_id = np.min_scalar_type(len(self._tokens) - 1)
        config = json.loads(self._library.to_str())
        self._word_ends = _is_word_end_tokenizer(config)
        if self._word_ends:
            merges = config["model"]["merges"]
            suffix = config["model"]["end_of_word_suffix"]
            self._pairs = pd.Index(
                [
                    vocab[left] * len(self._tokens) + vocab[right]
                    for left, right in merges
                ]
            )
            self._merged = np.array([vocab[left + right] for left, right in merges])
            self._byte_ids = np.array(
                [
                    [vocab[char + end] for char in _bytes_to_unicode()]
                    for end in ("", suffix)
                ]
            )

    def encode(self, texts: pa.Array) -> pa.Array:
        if not self._word_ends:
            return pa.array(map(self.encode_one, texts.to_pylist()), pa.large_binary())
        words = TokenizedTexts.of(texts)
        return _concat_groups(
            self._encode_words(words.distinct).take(words.codes), words.offsets
        )

    def encode_one(self, text: str) -> bytes:
        return np.array(
            self._library.encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE
        ).tobytes()

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode token id sequences to text, including special tokens."""
        content, offsets = get_bytes_and_offsets(encoded)
        ids = content.view(TOKEN_ID_DTYPE)
        offsets = (offsets // TOKEN_ID_DTYPE.itemsize).astype(np.int32)
        if self._library.decoder is None:
            return pc.binary_join(
                pa.ListArray.from_arrays(offsets, self._tokens.take(ids)), " "
            )
        sequences = pa.ListArray.from_arrays(offsets, ids).to_pylist()
        return pa.array(
            [self._library.decode(seq, skip_special_tokens=False) for seq in sequences],
            pa.string(),
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        is_plain &= pc.binary_length(words).to_numpy() <= _PLAIN_WORD_BYTES
        pieces, offsets = _pre_tokenize(pc.utf8_lower(words.filter(is_plain)))
        pieces = pieces.dictionary_encode()
        fallback = pa.array(
            map(self.encode_one, words.filter(~is_plain).to_pylist()), pa.large_binary()
        )
        encoded = pa.concat_arrays(
            [
                fallback,
                _concat_groups(
                    self._merge(pieces.dictionary).take(pieces.indices), offsets
                ),
            ]
        )
        return encoded.take(
            np.where(
                is_plain, len(fallback) + np.cumsum(is_plain), np.cumsum(~is_plain)
            )
            - 1
        )

    def _merge(self, pieces: pa.Array) -> pa.Array:
        """Apply BPE merges, processing all pieces with the same remaining token count in one vectorized step."""
        content, offsets = get_bytes_and_offsets(pieces)
        lengths, last = np.diff(offsets), offsets[1:] - 1
        unmerged = self._byte_ids[0][content]
        unmerged[last] = self._byte_ids[1][content[last]]
        output = np.full(len(content), -1)
        starts = np.empty(0, int)
        tokens = np.empty(0, int)
        for width in range(lengths.max(initial=0), 0, -1):
            columns = np.arange(width)
            new_starts = offsets[:-1][lengths == width]
            starts = np.concatenate([starts, new_starts])
            tokens = np.concatenate(
                [tokens.reshape(-1, width), unmerged[new_starts[:, None] + columns]]
            )
            ranks = np.full(tokens.shape, -1)
            pairs = tokens[:, :-1] * len(self._tokens) + tokens[:, 1:]
            ranks[:, :-1] = self._pairs.get_indexer(pairs.ravel()).reshape(pairs.shape)
            merge_pos = ranks.view(np.uint64).argmin(axis=1)
            best_rank = ranks[np.arange(len(merge_pos)), merge_pos]
            can_merge = best_rank >= 0
            output[starts[~can_merge, None] + columns] = tokens[~can_merge]
            starts = starts[can_merge]
            tokens = tokens[can_merge]
            merge_pos = merge_pos[can_merge]
            tokens[np.arange(len(merge_pos)), merge_pos] = self._merged[
                best_rank[can_merge]
            ]
            tokens = tokens[columns != merge_pos[:, None] + 1]
        return to_binary_array(
            output[output >= 0].astype(TOKEN_ID_DTYPE),
            lengths_to_offsets(output >= 0)[offsets],
        )


def _is_word_end_tokenizer(config: dict) -> bool:
    model = config["model"]
    added_tokens = config["added_tokens"]
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_END_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_END_SPLITTERS
        and bool(model.get("end_of_word_suffix"))
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and not any(
            token["normalized"] or re.search(rf"\s|{_PLAIN_WORD}", token["content"])
            for token in added_tokens
        )
    )


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, otherwise the next unused one from U+0100."""
    unused = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != ord(" ") else next(unused)
        for byte in range(256)
    ]


def _pre_tokenize(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split plain lowercase words into letter runs, single digits and symbol runs."""
    content, offsets = get_bytes_and_offsets(words)
    is_letter = (content >= 128) | (content >= ord("a")) & (content <= ord("z"))
    is_digit = (content >= ord("0")) & (content <= ord("9"))
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = (is_letter[1:] != is_letter[:-1]) | is_digit[1:] | is_digit[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(content, boundaries), np.searchsorted(boundaries, offsets)


def _concat_groups(values: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary values between consecutive ``group_offsets``."""
    content, offsets = get_bytes_and_offsets(values)
    return to_binary_array(content, offsets[group_offsets])

"""Fingerprints that estimate how well two texts would compress together.

Texts are parsed as in LZ78: each phrase is the shortest string not yet in the dictionary. Similar texts
produce similar dictionaries, whose Jaccard similarity is estimated from a bottom-k sketch of their phrase
hashes (Raff and Nicholas, "Lempel-Ziv Jaccard distance", 2017).
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, KeysView, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    arrow_udf,
    coalesce,
    least,
    lit,
    sort_array,
    try_divide,
)

from trawlhouse.llm.batches import hash_strings, lengths_to_offsets

SIGNATURE_SIZE = 128


def with_fingerprints(
    df: DataFrame, size: int = SIGNATURE_SIZE, **text_cols: str
) -> DataFrame:
    """For each ``name="text column"``, add a fingerprint column with the text's ``size`` smallest phrase hashes.

    A fingerprint depends only on the text, and is empty for null or empty text. All rows and other columns are
    preserved. Duplicate texts within a batch are parsed once, even across columns, as is the common prefix of
    texts in adjacent columns.
    """

    def compute_fingerprints(*columns: pa.Array) -> pa.Array:
        signatures = list(
            compute_signatures(
                (text.as_py() or "" for row in zip(*columns) for text in row), size
            )
        )
        by_column = [
            _to_list_array(signatures[col_index :: len(columns)])
            for col_index in range(len(columns))
        ]
        return pa.StructArray.from_arrays(by_column, list(text_cols))

    schema = ", ".join(f"`{name}` array<int>" for name in text_cols)
    fingerprints = arrow_udf(compute_fingerprints, schema)(*text_cols.values())
    return df.withColumns({name: fingerprints[name] for name in text_cols})


def estimate_similarity(
    left: Column | str, right: Column | str, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate Jaccard similarity from the union's smallest hashes. Equal fingerprints score 1, even if empty."""
    bottom_k = F.slice(sort_array(array_union(left, right)), 1, size)
    common_hashes = array_intersect(array_intersect(left, right), bottom_k)
    sample_size = least(lit(size), F.size(array_union(left, right)))
    return coalesce(try_divide(F.size(common_hashes), sample_size), lit(1.0))


def compute_signatures(texts: Iterable[str], size: int) -> Iterator[np.ndarray]:
    """Yield the ``size`` smallest phrase hashes of each text.

    A phrase depends only on what precedes it, so phrases in the prefix shared with the last parsed text are reused.
    """
    cache: dict[bytes, np.ndarray] = {}
    prev_text = ""
    phrases = []
    hashes = np.empty(0, np.int32)
    for text in texts:
        if (key := xxhash.xxh3_128_digest(text.encode())) not in cache:
            prefix_length = _common_prefix_length(prev_text, text)
            num_reused = bisect_right(
                list(accumulate(map(len, phrases[:prefix_length]))), prefix_length
            )
            prev_text = text
            phrases = list(parse_phrases(text, phrases[:num_reused]))
            hashes = np.append(
                hashes[:num_reused],
                (hash_strings(phrases[num_reused:]) >> 33).astype(np.int32),
            )
            sorted_hashes = np.sort(hashes)
            cache[key] = sorted_hashes[np.diff(sorted_hashes, prepend=-1) > 0][
                :size
            ].copy()
        yield cache[key]


def parse_phrases(text: str, prefix_phrases: Sequence[str] = ()) -> KeysView[str]:
    """Return a text's LZ78 phrases in order, resuming after any already parsed ``prefix_phrases``."""
    dictionary = dict.fromkeys(prefix_phrases)
    phrase = ""
    for character in text[sum(map(len, prefix_phrases)) :]:
        phrase += character
        if phrase not in dictionary:
            dictionary[phrase] = None
            phrase = ""
    return dictionary.keys()


def _common_prefix_length(left: str, right: str) -> int:
    """Return the length of the longest common prefix of two texts."""
    return bisect_left(
        range(len(left)), True, key=lambda i: not right.startswith(left[: i + 1])
    )


def _to_list_array(signatures: list[np.ndarray]) -> pa.Array:
    offsets = lengths_to_offsets([len(signature) for signature in signatures]).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, np.concatenate([np.empty(0, np.int32), *signatures])
    )

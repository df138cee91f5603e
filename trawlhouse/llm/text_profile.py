"""Word-level statistics for a batch of texts: metrics for heuristics and features for a linear model."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trawlhouse.llm.batches import (
    TokenizedTexts,
    get_bytes_and_offsets,
    hash_strings,
    lengths_to_segment_ids,
    mix64,
    sum_segments,
)

_RECENT_WORDS = 50
_WORD_PSEUDOCOUNT = 10
_MAX_SHAPE_LENGTH = 12

# ASCII symbols that are rare in prose, and sentence-ending punctuation.
_SYMBOLS = b"#$%&*+<=>@[\\]^_`{|}~"
_SENTENCE_ENDS = b".!?"


class TextProfile:
    """Word statistics for a batch of texts. Word properties are computed once per distinct word in the batch."""

    def __init__(self, texts: pa.Array):
        self._words = TokenizedTexts.of(texts)
        self.counts, self.offsets = self._words.counts, self._words.offsets
        # Short texts are weak evidence, so smooth the feature denominator with a pseudocount.
        self.damped_counts = self.counts + _WORD_PSEUDOCOUNT
        distinct = self._words.distinct
        content, offsets = get_bytes_and_offsets(distinct)
        is_letter = (content >= 128) | ((content | 32) >= ord("a")) & (
            (content | 32) <= ord("z")
        )
        self._length = pc.utf8_length(distinct).to_numpy()
        self._signs = sum_segments(~is_letter, offsets).astype(int)
        self._symbolic = sum_segments(_byte_mask(content, _SYMBOLS), offsets) > 0
        self._upper = pc.utf8_is_upper(distinct).to_numpy(zero_copy_only=False) & (
            self._length > 1
        )
        self._last_sign = (content * ~is_letter)[offsets[1:] - 1]
        self._distance, self._commonest = self._repetition()

    def measures(self) -> dict[str, np.ndarray]:
        """Return each text's word count (``words``), mean ``word_length`` and mean non-letter ratio (``signs``).

        The other metrics are fractions of words: ``only_letters``, ``with_letters``, ``with_symbols``,
        ``upper_case``, ``function_words`` (letters only, at most three), ``sentence_ends``, ``stutter`` (repeats
        the previous word), ``commonest_word``, ``recently_used``, and ``echoed_pairs`` (completes a recently
        seen bigram).
        """
        word_stats = {
            "word_length": self._length,
            "signs": self._signs / self._length,
            "only_letters": self._signs == 0,
            "with_letters": self._signs < self._length,
            "with_symbols": self._symbolic,
            "upper_case": self._upper,
            "function_words": (self._signs == 0) & (self._length <= 3),
            "sentence_ends": _byte_mask(self._last_sign, _SENTENCE_ENDS),
        }
        is_recent = (self._distance > 0) & (self._distance <= _RECENT_WORDS)
        per_word = {
            name: stat[self._words.codes] for name, stat in word_stats.items()
        } | {
            "stutter": self._distance == 1,
            "recently_used": is_recent,
            "echoed_pairs": is_recent
            & (self._distance == self._previous(self._distance)),
        }
        totals = {
            name: sum_segments(values, self.offsets)
            for name, values in per_word.items()
        }
        totals["commonest_word"] = self._commonest
        return {"words": self.counts} | {
            name: total / np.maximum(self.counts, 1) for name, total in totals.items()
        }

    def features(self, n_buckets: int) -> list[np.ndarray]:
        """Return hashed features per word: the word, its shape, its ending bigram and its repeat distance."""
        codes = self._words.codes
        ending = self._last_sign.astype(int) << 2 | self._upper << 1 | self._symbolic
        shape = (ending << 2 | np.minimum(self._signs, 3)) << 4 | np.minimum(
            self._length, _MAX_SHAPE_LENGTH
        )

        def hash_feature(namespace: int, values: np.ndarray) -> np.ndarray:
            return (
                mix64(values.astype(np.uint64) + np.uint64(namespace << 32)) % n_buckets
            ).astype(np.int32)

        endings = ending[codes]
        return [
            hash_feature(
                1, hash_strings(self._words.distinct.to_numpy(zero_copy_only=False))
            )[codes],
            hash_feature(2, shape)[codes],
            hash_feature(3, self._previous(endings) << 10 | endings),
            hash_feature(4, np.arange(64))[np.frexp(self._distance)[1]],
        ]

    def _previous(self, values: np.ndarray) -> np.ndarray:
        """Lag the values by one word, filling with 0 at the start of each text."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1][self.counts > 0]] = 0
        return shifted

    def _repetition(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's distance to its previous occurrence in the text (or 0) and each text's top word count."""
        codes = self._words.codes.astype(np.int64)
        sorted_keys = np.sort(codes << 32 | np.arange(len(codes)))
        positions = sorted_keys & (2**32 - 1)
        text_ids = lengths_to_segment_ids(self.counts)[positions]
        is_first = (np.diff(sorted_keys >> 32, prepend=-1) != 0) | (
            np.diff(text_ids, prepend=-1) != 0
        )
        distance = np.empty(len(codes), np.int32)
        distance[positions] = np.diff(positions, prepend=0) * ~is_first
        max_counts = np.zeros(len(self.counts), int)
        np.maximum.at(
            max_counts,
            text_ids[is_first],
            np.diff(np.flatnonzero(is_first), append=len(codes)),
        )
        return distance, max_counts


def _byte_mask(content: np.ndarray, chars: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(chars))[content]

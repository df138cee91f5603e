"""Score documents by how well a language model trained on the corpus compresses them.

The model uses context-tree weighting (Willems, Shtarkov and Tjalkens, 1995). Each byte is encoded as eight binary
decisions. Each decision has a context tree over the preceding bytes, with a Krichevsky-Trofimov (KT) estimator
at every node, and all depths are weighted by how well they encode the training texts. The trees are stored as
tables and are built and evaluated with aggregations and joins, so they need not fit on a single machine.

Both models in this module split a text on ASCII whitespace, lowercase A to Z and append an end marker, so a null,
empty or blank text consists of the end marker only. Their scores are not comparable for out-of-vocabulary words:
the unigram model maps all of them to one token, while the context trees score each of them byte by byte.
The models are trained on every row for which ``train`` is true, including duplicates.
The results have one row per distinct ``doc_id`` and ``variant`` (a hash of the text).
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from trawlhouse.llm.batches import (
    DOCUMENT_KEY,
    SLICE_BYTES,
    select_keyed_texts,
    lengths_to_offsets,
    split_words,
)
from trawlhouse.llm.corpus_counts import (
    MAX_FREQUENT_KEYS,
    KeyExtractor,
    compute_partial_counts,
    sum_over_keys,
)
from trawlhouse.store.scratch import keeps_only_its_result, materialize

CONTEXT_DEPTH = 4

_END_MARKER = b"\n"


@keeps_only_its_result
def context_tree_scores(
    docs: DataFrame,
    train: Column,
    depth: int = CONTEXT_DEPTH,
    frequent_keys: int = MAX_FREQUENT_KEYS,
) -> DataFrame:
    """Return each document's ``score`` (log10 probability), ``n_bytes`` and ``bits_per_byte``.

    The context is the preceding ``depth`` bytes. With no training data, every byte costs eight bits.
    """
    if not 0 <= depth <= 6:
        raise ValueError("A context has 0 to 6 bytes.")
    extractor = KeyExtractor(
        "long", partial(_extract_byte_ngrams, depth=depth), SLICE_BYTES // 2
    )
    is_train = train.eqNullSafe(True)
    counts = compute_partial_counts(
        select_keyed_texts(docs.filter(is_train)), extractor
    ).withColumn("trained", col("count"))
    counts = counts.union(
        compute_partial_counts(
            select_keyed_texts(docs.filter(~is_train)), extractor
        ).withColumn("trained", lit(0))
    )
    counts = counts.groupBy("key").agg(
        F.sum("count").alias("count"), F.sum("trained").alias("trained")
    )
    ngram_scores = _gram_scores(materialize(counts, "grams"), depth)
    return sum_over_keys(
        select_keyed_texts(docs), extractor, ngram_scores, ["score"], frequent_keys
    ).selectExpr(
        *DOCUMENT_KEY,
        "score",
        "n_keys AS n_bytes",
        "-score / log10(2) / n_keys AS bits_per_byte",
    )


@keeps_only_its_result
def word_frequency_scores(
    docs: DataFrame, train: Column, frequent_keys: int = MAX_FREQUENT_KEYS
) -> DataFrame:
    """Return each document's ``score`` (log10 probability) under a baseline unigram model with add-one smoothing.

    ``n_tokens`` counts its words and end marker, ``n_known`` counts those seen in training, and ``train_tokens`` is
    the total number of training tokens. All out-of-vocabulary words share one extra vocabulary entry.
    """
    extractor = KeyExtractor(
        "string", lambda texts: split_words(pc.ascii_lower(texts)), SLICE_BYTES
    )
    counts = (
        compute_partial_counts(select_keyed_texts(docs.filter(train)), extractor)
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )
    vocab = materialize(counts, "words").selectExpr(
        "*", "log10(count + 1) AS weight", "1D AS known"
    )
    num_end_markers = docs.filter(train).count()
    num_tokens, vocab_size = vocab.selectExpr(
        f"coalesce(sum(count), 0) + {num_end_markers}",
        f"count(*) + {min(num_end_markers, 1)}",
    ).first()
    return sum_over_keys(
        select_keyed_texts(docs), extractor, vocab, ["weight", "known"], frequent_keys
    ).selectExpr(
        *DOCUMENT_KEY,
        "n_keys + 1 AS n_tokens",
        f"bigint(known) + {min(num_end_markers, 1)} AS n_known",
        f"{num_tokens}L AS train_tokens",
        f"weight + log10({num_end_markers + 1}) - (n_keys + 1) * log10({num_tokens + vocab_size + 1}) AS score",
    )


def _extract_byte_ngrams(texts: pa.Array, depth: int) -> tuple[pa.Array, np.ndarray]:
    """Pack each byte and its preceding context into a big-endian integer. Texts are left-padded with end markers."""
    ngrams = []
    for raw in texts.cast(pa.binary()).to_pylist():
        normalized = b" ".join(raw.lower().split()) + _END_MARKER
        ngrams.append(
            np.ndarray(len(normalized), ">i8", _END_MARKER * 7 + normalized, strides=1)
        )
    keys = np.concatenate(ngrams, dtype=np.int64)
    keys &= 256 ** (depth + 1) - 1
    return pa.array(keys), lengths_to_offsets(
        [len(text_ngrams) for text_ngrams in ngrams]
    )


@keeps_only_its_result
def _gram_scores(ngrams: DataFrame, depth: int) -> DataFrame:
    """Add ``score``, the log10 probability of each n-gram's last byte given its context and the training data.

    A ``node`` packs a context with a low byte that holds a leading 1 followed by the bits decided so far. Its parent
    drops the oldest context byte, so a node has at most 256 children and no join has a hot key.
    """
    decisions = ngrams.select(
        "*", explode(lit(list(range(8)))).alias("later")
    ).selectExpr(
        "*",
        "(key & ~255) | shiftright(256 | (key & 255), later + 1) AS node",
        "shiftright(key, later) & 1 AS bit",
    )
    bit_counts = [
        expr("sum(trained * (1 - bit)) AS zeros"),
        expr("sum(trained * bit) AS ones"),
    ]
    leaves = (
        decisions.groupBy("node")
        .agg(*bit_counts)
        .withColumns({"coded": _log_kt_estimate(), "trust": lit(1.0)})
    )
    levels = {depth: materialize(leaves, "contexts")}
    for context_length in reversed(range(depth)):
        levels[context_length] = materialize(
            _aggregate_parent_nodes(levels[context_length + 1], context_length),
            "contexts",
        )

    weighted_estimate = "trust * (ones + 0.5D) / (zeros + ones + 1)"
    mixture = levels[0].selectExpr(
        "node", f"{weighted_estimate} AS chance", "1 - trust AS rest"
    )
    for context_length in range(1, depth + 1):
        children = levels[context_length].join(
            mixture.withColumnRenamed("node", "parent"),
            _parent_node(context_length - 1) == col("parent"),
        )
        mixture = children.selectExpr(
            "node",
            f"chance + rest * {weighted_estimate} AS chance",
            "rest * (1 - trust) AS rest",
        )
    score = expr("sum(log10(if(bit = 1, chance, 1 - chance))) AS score")
    return decisions.join(mixture, "node").groupBy("key", "count").agg(score)


def _parent_node(context_length: int) -> Column:
    return col("node").bitwiseAND(256 ** (context_length + 1) - 1)


def _aggregate_parent_nodes(children: DataFrame, context_length: int) -> DataFrame:
    """Aggregate child nodes into their parents.

    ``coded`` is the log of a node's weighted probability: the mean of its own estimate and its children's product.
    ``trust`` is the first term's share of that probability, used as the node's mixture weight for the next bit.
    """
    sums = [
        F.sum("zeros").alias("zeros"),
        F.sum("ones").alias("ones"),
        F.sum("coded").alias("split"),
    ]
    nodes = (
        children.groupBy(_parent_node(context_length).alias("node"))
        .agg(*sums)
        .withColumn("own", _log_kt_estimate())
    )
    log_weighted_prob = (
        "greatest(own, split) + log1p(exp(-abs(own - split))) - ln(2) AS coded"
    )
    return nodes.selectExpr(
        "node",
        "zeros",
        "ones",
        log_weighted_prob,
        "1 / (1 + exp(split - own)) AS trust",
    )


def _log_kt_estimate() -> Column:
    """Return the log Krichevsky-Trofimov probability of a sequence with the given counts of ``zeros`` and ``ones``."""
    log_numerator = _log_gamma("zeros + 0.5D") + _log_gamma("ones + 0.5D")
    return log_numerator - _log_gamma("zeros + ones + 1D") - math.log(math.pi)


def _log_gamma(value: str) -> Column:
    """Approximate log-gamma with Stirling's series, shifting the argument up by 8 for nine-decimal accuracy."""
    x = f"({value} + 8)"
    rising_factorial = " * ".join(f"({value} + {offset})" for offset in range(8))
    series = f"1 / (12 * {x}) - 1 / (360 * pow({x}, 3)) + 1 / (1260 * pow({x}, 5))"
    return expr(
        f"({x} - 0.5D) * ln({x}) - {x} + ln(2 * pi()) / 2 + {series} - ln({rising_factorial})"
    )

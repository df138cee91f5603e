"""Weakly supervised quality classifier that requires no labeled documents.

Heuristic labeling functions vote or abstain on each document. Expectation-maximization estimates their accuracies
from their agreements and conflicts alone (Dawid and Skene, 1979). The resulting probabilities are used as soft
labels for a linear model on hashed features, which generalizes to documents the labeling functions do not cover.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, col, expr, xxhash64

from trawlhouse.llm.batches import (
    DOCUMENT_KEY,
    select_keyed_texts,
    map_slices,
    lengths_to_segment_ids,
    release_memory,
    slice_batches,
    sum_segments,
)
from trawlhouse.llm.text_profile import TextProfile
from trawlhouse.operators.partitioning import repartition_per_core

SAMPLE_SIZE = 20_000
BUCKETS = 2**16

_MAX_LABELING_FUNCTIONS = 14
_VOTE_PSEUDOCOUNT = 4

_TEXTS_PER_SHARD = 2500
_TEXTS_PER_BATCH = 100
_TRAINING_STEPS = 600
_INITIAL_LEARNING_RATE = 3.0
_MOMENTUM = 0.9
_WEIGHT_DECAY = 2e-5


@dataclass(frozen=True)
class LabelingFunction:
    """Heuristic that votes 1 if a text's ``measure`` is within ``good`` and -1 if it is outside ``bearable``.

    It abstains otherwise, and on texts shorter than ``min_words``. See ``TextProfile.measures`` for measure names.
    """

    measure: str
    good: tuple[float, float]
    bearable: tuple[float, float]
    min_words: int

    def votes(self, measures: dict[str, np.ndarray]) -> np.ndarray:
        values = measures[self.measure]
        is_good, is_acceptable = (
            (low <= values) & (values <= high)
            for low, high in (self.good, self.bearable)
        )
        return (is_good.astype(np.int8) - ~is_acceptable) * (
            measures["words"] >= self.min_words
        )


# Thresholds for natural prose in languages with space-delimited words.
LABELING_FUNCTIONS = (
    LabelingFunction("word_length", good=(3, 8), bearable=(2.5, 10), min_words=20),
    LabelingFunction("signs", good=(0, 0.1), bearable=(0, 0.2), min_words=12),
    LabelingFunction("only_letters", good=(0.65, 1), bearable=(0.5, 1), min_words=20),
    LabelingFunction("with_letters", good=(0.9, 1), bearable=(0.7, 1), min_words=20),
    LabelingFunction("with_symbols", good=(0, 0.08), bearable=(0, 0.25), min_words=12),
    LabelingFunction("upper_case", good=(0, 0.1), bearable=(0, 0.4), min_words=12),
    LabelingFunction(
        "function_words", good=(0.15, 0.7), bearable=(0.06, 0.85), min_words=30
    ),
    LabelingFunction(
        "sentence_ends", good=(0.02, 0.25), bearable=(0.005, 0.4), min_words=50
    ),
    LabelingFunction("stutter", good=(0, 0.06), bearable=(0, 0.25), min_words=12),
    LabelingFunction("commonest_word", good=(0, 0.15), bearable=(0, 0.3), min_words=30),
    LabelingFunction("recently_used", good=(0, 0.35), bearable=(0, 0.5), min_words=30),
    LabelingFunction("echoed_pairs", good=(0, 0.15), bearable=(0, 0.45), min_words=30),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior and each labeling function's accuracy on good and bad documents, excluding abstentions."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @property
    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each document is good. Abstentions are ignored."""
        pos_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        neg_weights = np.log(self.accuracy_on_bad / (1 - self.accuracy_on_good))
        return _logistic(
            self.prior_log_odds + (votes > 0) @ pos_weights - (votes < 0) @ neg_weights
        )


@dataclass(frozen=True)
class QualityModel:
    """Linear model with feature ``weights``, using the label model's prior log odds as its intercept."""

    labels: LabelModel
    weights: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is good, or 0 if it is null or has no words."""
        weights = self.weights
        intercept = self.labels.prior_log_odds

        def score_slice(texts: pa.Array) -> np.ndarray:
            profile = TextProfile(texts)
            total = sum(
                sum_segments(weights[buckets], profile.offsets)
                for buckets in profile.features(len(weights))
            )
            return _logistic(intercept + total / profile.damped_counts) * (
                profile.counts > 0
            )

        def score(texts: pa.Array) -> pa.Array:
            batches = slice_batches(
                [pa.record_batch({"text": pc.fill_null(texts, "")})], "text"
            )
            scores = np.concatenate(
                [np.empty(0), *(score_slice(batch["text"]) for batch in batches)]
            )
            release_memory()
            return pa.array(scores)

        return arrow_udf(score, "double")(text)


def classify_quality(
    docs: DataFrame, model: QualityModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Add ``quality_score`` and ``keep`` columns, fitting a model on ``docs`` if none is provided.

    Both columns depend only on the row's text. The threshold is inclusive. Null, empty and blank texts are
    not kept.
    """
    scored = docs.withColumn(
        "quality_score", (model or fit_quality_model(docs)).score()
    )
    return scored.withColumn("keep", col("quality_score") >= threshold)


def fit_quality_model(
    docs: DataFrame,
    labeling_functions: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
    sample_size: int = SAMPLE_SIZE,
    num_buckets: int = BUCKETS,
) -> QualityModel:
    """Fit the label model on all rows, then train the classifier on about ``sample_size`` rows.

    Votes are aggregated by pattern, so at most 3 ** len(labeling_functions) rows are collected to the driver.
    The sample is selected by a hash of id and text, then deduplicated. Shards are trained in parallel and their
    weights averaged. If the training data has no words, the classifier predicts the prior for every text.
    """
    if not 0 < len(labeling_functions) <= _MAX_LABELING_FUNCTIONS or sample_size < 1:
        raise ValueError(
            f"Give 1 to {_MAX_LABELING_FUNCTIONS} labellers and a sample of at least one document."
        )

    def compute_votes(profile: TextProfile) -> np.ndarray:
        measures = profile.measures()
        return np.column_stack([lf.votes(measures) for lf in labeling_functions])

    texts = select_keyed_texts(docs)
    doc_votes = map_slices(
        texts,
        lambda batch: {"votes": list(compute_votes(TextProfile(batch["text"])))},
        "votes array<byte>",
    )
    patterns = sorted(doc_votes.groupBy("votes").count().collect())
    counts = np.array([count for _, count in patterns])
    label_model = fit_label_model(
        np.array([votes for votes, _ in patterns]).reshape(-1, len(labeling_functions)),
        counts,
    )

    def train_shard(shard: pa.Table) -> pa.Table:
        ordered = shard.sort_by("lot")["text"].combine_chunks()
        profiles = (
            TextProfile(ordered[start : start + _TEXTS_PER_BATCH])
            for start in range(0, len(shard), _TEXTS_PER_BATCH)
        )
        batches = [
            (
                *_build_sparse_features(profile, num_buckets),
                label_model.posterior(compute_votes(profile)),
            )
            for profile in profiles
        ]
        weights = _fit_weights(batches, num_buckets, label_model.prior_log_odds)
        return pa.table({"bucket": np.arange(num_buckets), "weight": weights})

    num_rows = max(int(counts.sum()), 1)
    num_shards = math.ceil(min(num_rows, sample_size) / _TEXTS_PER_SHARD)
    sample = texts.select(xxhash64(*DOCUMENT_KEY).alias("lot"), "text").filter(
        f"pmod(lot, {num_rows}) < {sample_size}"
    )
    sample = sample.distinct().withColumn(
        "shard", expr(f"pmod(xxhash64(lot), {num_shards})")
    )
    shard_weights = (
        repartition_per_core(sample, "shard")
        .groupBy("shard")
        .applyInArrow(train_shard, "bucket long, weight double")
    )
    avg_weights = (
        shard_weights.groupBy("bucket").agg(avg("weight").alias("weight")).toArrow()
    )
    weights = np.zeros(num_buckets)
    weights[avg_weights["bucket"].to_numpy()] = avg_weights["weight"].to_numpy()
    return QualityModel(label_model, weights)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, tolerance: float = 1e-7
) -> LabelModel:
    """Fit the label model by expectation-maximization on ``votes`` patterns (1, -1 or 0) weighted by ``counts``.

    EM starts from a prior that each heuristic accepts nearly all good text and rejects about half of the bad.
    The prior also adds pseudocounts, so that a small or entirely clean corpus is not forced into two classes.
    """
    prior = LabelModel(0.8, np.full(votes.shape[1], 0.95), np.full(votes.shape[1], 0.5))

    def estimate_rate(successes, trials, prior_rate):
        return (successes + _VOTE_PSEUDOCOUNT * prior_rate) / (
            trials + _VOTE_PSEUDOCOUNT
        )

    model = prior
    prev_posterior = np.inf
    posterior = prior.posterior(votes)
    while np.abs(posterior - prev_posterior).max(initial=0) > tolerance:
        good_counts = counts * posterior
        bad_counts = counts * (1 - posterior)
        model = LabelModel(
            estimate_rate(good_counts.sum(), counts.sum(), prior.good_share),
            estimate_rate(
                good_counts @ (votes > 0),
                good_counts @ (votes != 0),
                prior.accuracy_on_good,
            ),
            estimate_rate(
                bad_counts @ (votes < 0),
                bad_counts @ (votes != 0),
                prior.accuracy_on_bad,
            ),
        )
        prev_posterior = posterior
        posterior = model.posterior(votes)
    return model


def _logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _build_sparse_features(
    profile: TextProfile, num_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashed features as a sparse matrix in COO format: row indices, bucket indices and values."""
    flat_indices = np.concatenate(
        [
            lengths_to_segment_ids(profile.counts) * num_buckets + buckets
            for buckets in profile.features(num_buckets)
        ]
    )
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    row, bucket = np.divmod(flat_indices, num_buckets)
    return row, bucket, counts / profile.damped_counts[row]


def _fit_weights(
    batches: list[tuple], num_buckets: int, intercept: float
) -> np.ndarray:
    """Fit logistic regression on soft labels using gradient descent with momentum and linear learning rate decay."""
    weights = np.zeros(num_buckets)
    velocity = np.zeros(num_buckets)
    for learning_rate, (row, bucket, value, labels) in zip(
        np.linspace(_INITIAL_LEARNING_RATE, 0, _TRAINING_STEPS), cycle(batches)
    ):
        error = (
            _logistic(
                intercept + np.bincount(row, weights[bucket] * value, len(labels))
            )
            - labels
        )
        gradient = (
            np.bincount(bucket, error[row] * value, num_buckets) / _TEXTS_PER_BATCH
            + _WEIGHT_DECAY * weights
        )
        velocity = _MOMENTUM * velocity - learning_rate * gradient
        weights += velocity
    return weights

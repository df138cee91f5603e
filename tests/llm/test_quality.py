"""Tests that the label model recovers labeling function accuracies and the classifier generalizes to held-out data."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import get_data_folder, collect_sorted_rows
from trawlhouse.llm.quality import (
    LABELING_FUNCTIONS,
    QualityModel,
    classify_quality,
    fit_label_model,
    fit_quality_model,
)
from trawlhouse.llm.text_profile import TextProfile


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracy_on_good = np.array([0.95, 0.9, 0.8, 0.6, 0.5])
    accuracy_on_bad = np.array([0.6, 0.9, 0.7, 0.95, 0.5])
    is_good = rng.random((100_000, 1)) < 0.7
    is_correct = rng.random((100_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((100_000, 5)) < 0.8)
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)
    assert np.mean((model.posterior(votes) > 0.5) == is_good[:, 0]) > np.mean(
        (votes.sum(axis=1) >= 0) == is_good[:, 0]
    )


def reference_posteriors(label_matrix: list[list[int]]) -> list[float]:
    """Compute posteriors with unvectorized expectation-maximization, smoothing each rate with four pseudo-counts."""
    lf_indices = range(len(label_matrix[0]))
    class_prior, accuracy_on_good, accuracy_on_bad = (
        0.8,
        [0.95 for _ in lf_indices],
        [0.5 for _ in lf_indices],
    )

    def likelihood(votes: list[int], accuracies: list[float], label: int) -> float:
        return math.prod(
            rate if vote == label else 1 - rate
            for vote, rate in zip(votes, accuracies)
            if vote
        )

    def estimate_accuracy(
        weights: list[float], lf_index: int, label: int, prior_accuracy: float
    ) -> float:
        weighted_votes = [
            (votes[lf_index], weight)
            for votes, weight in zip(label_matrix, weights)
            if votes[lf_index]
        ]
        return (
            sum(w for vote, w in weighted_votes if vote == label) + 4 * prior_accuracy
        ) / (sum(w for _, w in weighted_votes) + 4)

    for _ in range(300):
        odds = [
            class_prior
            * likelihood(votes, accuracy_on_good, 1)
            / ((1 - class_prior) * likelihood(votes, accuracy_on_bad, -1))
            for votes in label_matrix
        ]
        p_good, p_bad = [x / (1 + x) for x in odds], [1 / (1 + x) for x in odds]
        class_prior = (sum(p_good) + 4 * 0.8) / (len(label_matrix) + 4)
        accuracy_on_good = [
            estimate_accuracy(p_good, lf_index, 1, 0.95) for lf_index in lf_indices
        ]
        accuracy_on_bad = [
            estimate_accuracy(p_bad, lf_index, -1, 0.5) for lf_index in lf_indices
        ]
    return p_good


def test_posteriors_from_aggregated_votes_match_per_document_reference():
    rng = np.random.default_rng(2)
    votes = np.where(
        (rng.random((300, 1)) < 0.7) == (rng.random((300, 4)) < 0.85), 1, -1
    )
    votes *= rng.random((300, 4)) < 0.8
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.posterior(votes) == pytest.approx(
        reference_posteriors(votes.tolist()), abs=1e-5
    )


def test_batch_scores_match_per_document_scores():
    label_model = fit_label_model(np.array([[1], [-1]]), np.array([3, 1]))
    model = QualityModel(label_model, np.random.default_rng(3).standard_normal(512))
    rows = [
        (index, generate_text(index, 1 + 7 * index) + " #" * index)
        for index in range(30)
    ] + make_edge_case_rows(500)
    for row in classify_quality(documents(rows).coalesce(1), model).collect():
        profile = TextProfile(pa.array([row.text or ""]))
        weight_sum = math.fsum(
            model.weights[bucket]
            for buckets in profile.features(512)
            for bucket in buckets
        )
        odds = (
            label_model.good_share
            / (1 - label_model.good_share)
            * math.exp(weight_sum / profile.damped_counts[0])
        )
        assert row.quality_score == pytest.approx(
            odds / (1 + odds) if (row.text or "").split() else 0
        )


@pytest.mark.parametrize(
    "shares", [(300, 10, 10), (10, 300, 10), (10, 10, 300), (100, 100, 100)]
)
def test_detects_all_corruption_types_despite_imbalance(shares):
    # Synthetic low-quality text: a repeated phrase, symbol noise and a navigation menu.
    corruptions = [
        lambda text: text + " Buy now." * 200,
        lambda text: text.replace(" ", "%%% "),
        lambda text: " | ".join(word for word in text.split() if len(word) > 3),
    ]
    texts = [generate_text(seed, 100) for seed in range(1000)]
    texts += [
        corrupt(generate_text(seed, 100))
        for corrupt, count in zip(corruptions, shares)
        for seed in range(count)
    ]
    metrics = TextProfile(pa.array(texts)).measures()
    votes = np.column_stack([lf.votes(metrics) for lf in LABELING_FUNCTIONS])
    is_good = (
        fit_label_model(*np.unique(votes, axis=0, return_counts=True)).posterior(votes)
        > 0.5
    )
    assert is_good[:1000].all() and not is_good[1000:].any()


def test_text_metrics_are_independent_of_adjacent_rows():
    metrics = TextProfile(
        pa.array(["a b a b", "", "a b a b b SÅ 1# end.", "end. a"])
    ).measures()
    assert {
        name: values[2] * (1 if name == "words" else 8)
        for name, values in metrics.items()
    } == {
        "words": 8,
        "word_length": 13,
        "signs": 1.25,
        "only_letters": 6,
        "with_letters": 7,
        "with_symbols": 1,
        "upper_case": 1,
        "function_words": 6,
        "sentence_ends": 1,
        "stutter": 1,
        "recently_used": 3,
        "echoed_pairs": 1,
        "commonest_word": 3,
    }


def test_held_out_predictions_match_labels(spark):
    docs_df, labels_df = (
        spark.read.parquet(f"{get_data_folder('sf0.01')}/{name}.parquet")
        for name in ("documents", "labels")
    )
    model = fit_quality_model(
        docs_df.join(labels_df, "doc_id", "anti"), sample_size=500
    )
    scored_df = classify_quality(docs_df.join(labels_df, "doc_id"), model)
    keep_rates = dict(
        collect_sorted_rows(
            scored_df.groupBy("quality").agg(avg(col("keep").cast("int")))
        )
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05


def test_rejects_only_blank_texts_in_clean_corpus():
    rows = [
        (index, generate_text(index, 1 + 9 * index)) for index in range(60)
    ] + make_edge_case_rows()
    scored_rows = classify_quality(documents(rows)).collect()
    assert len(scored_rows) == len(rows) and {row.label for row in scored_rows} == {
        "extra"
    }
    assert {(row.doc_id, row.quality_score) for row in scored_rows if not row.keep} == {
        (9001, 0),
        (9002, 0),
        (9003, 0),
    }


def test_handles_empty_or_all_blank_corpus():
    assert classify_quality(documents([])).collect() == []
    assert collect_sorted_rows(
        classify_quality(documents([(1, None), (2, " ")])), "keep"
    ) == [(False,), (False,)]

"""Predict the age of fish without an age reading from their species, length and maturity.

The prediction is the weighted median age of the nearest neighbours in the training set: fish of the same
species and similar length, with more weight on the same maturity class. The median minimises absolute error
and does not assume that all species follow the same form of growth curve.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, lit, when

from trawlhouse.analysis.fish import (
    IMMATURE_STAGES,
    MATURE_STAGES,
    MAX_LENGTH_M,
    dealt_levels,
    plausible_lengths,
    with_age,
    with_species,
)
from trawlhouse.models.holdout import is_training_year
from trawlhouse.operators.groups import fit_per_group
from trawlhouse.schemas import FISH_KEY
from trawlhouse.sources.landing import Levels
from trawlhouse.store.scratch import materialize

MIN_TRAINING_FISH = 30

# Size classes are 2% wide and start at one millimetre.
_CLASS_WIDTH = 0.02
_SIZE_CLASSES = int(math.log(MAX_LENGTH_M * 1000) / _CLASS_WIDTH) + 1
_MATURITY_CLASSES = 3
_OTHER_MATURITY_WEIGHT = 0.5


def train_age_model(aged_fish: DataFrame) -> DataFrame:
    """Fit ``predictions`` for every size and maturity class of each species with enough aged fish."""
    age = greatest("age", lit(0)).alias("age")
    histogram = (
        _with_size_and_maturity_classes(aged_fish)
        .groupBy("commonname", "size", "maturity", age)
        .count()
    )
    return fit_per_group(
        histogram,
        ["commonname"],
        _fit_species,
        "commonname string, predictions array<int>",
    )


def apply_age_model(fish: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_age``, dropping fish whose species is not in the model."""
    predicted_age = expr(
        f"double(predictions[maturity * {_SIZE_CLASSES} + size]) AS predicted_age"
    )
    return (
        _with_size_and_maturity_classes(fish)
        .join(model, "commonname")
        .select(*fish.columns, predicted_age)
    )


def predict_ages(levels: Levels) -> DataFrame:
    """Train on aged fish from the training years and predict all others, preserving any observed ``age``."""
    levels = dealt_levels(levels)
    measured_fish = with_age(
        plausible_lengths(levels.individuals).distinct(),
        levels.agedeterminations,
        "left",
    )
    fish = with_species(measured_fish, levels.catchsamples)
    fish = materialize(
        fish.select(*FISH_KEY, "commonname", "length", "maturationstage", "age"), "fish"
    )
    is_training_row = col("age").isNotNull() & is_training_year()
    model = materialize(train_age_model(fish.where(is_training_row)), "age-model")
    return apply_age_model(fish.where(~is_training_row), model).drop("maturationstage")


def _with_size_and_maturity_classes(fish: DataFrame) -> DataFrame:
    stage = col("maturationstage")
    return fish.withColumns(
        {
            "size": expr(
                f"int(least(greatest(ln(length * 1000) / {_CLASS_WIDTH}, 0), {_SIZE_CLASSES - 1}))"
            ),
            "maturity": when(stage.isin(*IMMATURE_STAGES), 1)
            .when(stage.isin(*MATURE_STAGES), 2)
            .otherwise(0),
        }
    )


def _fit_species(histogram: pd.DataFrame) -> pd.DataFrame:
    if histogram["count"].sum() < MIN_TRAINING_FISH:
        return pd.DataFrame()
    ages, age_indices = np.unique(histogram["age"], return_inverse=True)
    counts = np.zeros((_MATURITY_CLASSES, _SIZE_CLASSES, len(ages)))
    counts[histogram["maturity"], histogram["size"], age_indices] = histogram["count"]
    observed_sizes = np.unique(histogram["size"])
    counts = counts[:, observed_sizes]
    weighted_counts = (
        1 - _OTHER_MATURITY_WEIGHT
    ) * counts + _OTHER_MATURITY_WEIGHT * counts.sum(axis=0)
    cumulative_weights = (
        _size_kernel(observed_sizes, counts.sum(axis=(0, 2))) @ weighted_counts
    ).cumsum(axis=2)
    median_indices = (cumulative_weights < cumulative_weights[..., -1:] / 2).sum(axis=2)
    return (
        histogram[["commonname"]]
        .head(1)
        .assign(predictions=[ages[median_indices.ravel()]])
    )


def _size_kernel(observed_sizes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return triangular kernel weights between all and observed size classes, widened to cover enough fish."""
    distances = np.abs(np.arange(_SIZE_CLASSES)[:, None] - observed_sizes)
    neighbour_order = distances.argsort(axis=1, kind="stable")
    cutoff_indices = (
        counts[neighbour_order].cumsum(axis=1) >= np.sqrt(counts.sum())
    ).argmax(axis=1)
    bandwidths = np.sort(distances, axis=1)[np.arange(_SIZE_CLASSES), cutoff_indices]
    return np.clip(1 - distances / (bandwidths[:, None] + 1.5), 0, None)

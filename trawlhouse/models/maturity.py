"""Maturity ogives: the probability of maturity as a logistic function of length, fitted by maximum likelihood.

Each species is first fitted on a histogram with 0.1 mm bins, which is exact for lengths from a measuring
board. If a bin contains several distinct lengths, its count is split between its minimum and maximum length,
and the fit is then refined with Newton steps aggregated in Spark over the exact lengths.
"""

from __future__ import annotations

import logging

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, floor

from trawlhouse.analysis.fish import IMMATURE_STAGES, MATURE_STAGES
from trawlhouse.operators.groups import fit_per_group
from trawlhouse.store.scratch import materialize

log = logging.getLogger(__name__)

MIN_FISH_PER_CLASS = 10

_BINS_PER_METRE = 10_000
_MAX_STEPS = 100
_CONVERGENCE_TOLERANCE = 1e-9

_FIT_SCHEMA = "commonname string, fish bigint, mature bigint, centre double, level double, slope double, settled boolean"


def fit_maturity(fish: DataFrame) -> DataFrame:
    """Estimate ``intercept``, ``slope`` and ``l50`` (length at 50% maturity) for each species.

    A species needs enough immature and mature fish, and their length ranges must overlap; otherwise the
    likelihood has no maximum.
    """
    stage = col("maturationstage")
    length_counts = materialize(
        fish.where(stage.isin(*IMMATURE_STAGES, *MATURE_STAGES))
        .groupBy(
            "commonname",
            "length",
            stage.isin(*MATURE_STAGES).cast("int").alias("is_mature"),
        )
        .count(),
        "maturity",
    )
    bins = length_counts.groupBy(
        "commonname", "is_mature", floor(col("length") * _BINS_PER_METRE).alias("bin")
    ).agg(
        expr("sum(count) AS fish"),
        expr("count(*) AS lengths"),
        expr("min(length) AS shortest"),
        expr("max(length) AS longest"),
    )
    fits = materialize(
        fit_per_group(bins, ["commonname"], _fit_species, _FIT_SCHEMA), "ogives"
    )
    for _ in range(_MAX_STEPS):
        if fits.where("NOT settled").isEmpty():
            break
        refined = _newton_step(length_counts, fits.where("NOT settled"))
        fits = materialize(fits.where("settled").unionByName(refined), "ogives")
    else:
        log.warning(
            "%d maturity curves had not settled after %d steps.",
            fits.where("NOT settled").count(),
            _MAX_STEPS,
        )
    return fits.selectExpr(
        "commonname",
        "fish",
        "mature",
        "level - slope * centre AS intercept",
        "slope",
        "CASE WHEN slope > 0 THEN centre - level / slope END AS l50",
    )


def _newton_step(length_counts: DataFrame, fits: DataFrame) -> DataFrame:
    """Apply one Newton step to each fit of logit(p) = level + slope * (length - centre), using exact lengths."""
    updates = (
        length_counts.join(fits, "commonname")
        .selectExpr(
            "*",
            "length - centre AS x",
            "1 / (1 + exp(-level - slope * (length - centre))) AS p",
        )
        .selectExpr(
            "*", "count * (is_mature - p) AS residual", "count * p * (1 - p) AS weight"
        )
        .groupBy(*fits.drop("settled").columns)
        .agg(
            expr("sum(residual) AS r"),
            expr("sum(residual * x) AS rx"),
            expr("sum(weight) AS w"),
            expr("sum(weight * x) AS wx"),
            expr("sum(weight * x * x) AS wxx"),
        )
        .selectExpr("*", "try_divide(w * rx - wx * r, w * wxx - wx * wx) AS slope_step")
        .selectExpr("*", "try_divide(r - wx * slope_step, w) AS level_step")
        .fillna(0.0, ["slope_step", "level_step"])
    )
    converged_sql = f"abs(level_step) + abs(slope_step) <= {_CONVERGENCE_TOLERANCE} * (1 + abs(level) + abs(slope))"
    return updates.withColumns(
        {
            "level": expr("level + level_step"),
            "slope": expr("slope + slope_step"),
            "settled": expr(converged_sql),
        }
    ).select(*fits.columns)


def _fit_species(bins: pd.DataFrame) -> pd.DataFrame:
    class_stats = bins.groupby("is_mature").agg(
        {"fish": "sum", "shortest": "min", "longest": "max"}
    )
    has_enough_fish = (
        len(class_stats) == 2 and class_stats["fish"].min() >= MIN_FISH_PER_CLASS
    )
    if (
        not has_enough_fish
        or not (
            class_stats["longest"].to_numpy() > class_stats["shortest"].to_numpy()[::-1]
        ).all()
    ):
        return pd.DataFrame()
    bins = bins.sort_values(["is_mature", "bin"])
    length = np.concatenate([bins["shortest"], bins["longest"]])
    weight = np.tile(bins["fish"] / 2, 2)
    outcome = np.tile(bins["is_mature"], 2)
    centre = np.average(length, weights=weight)
    centred_intercept, slope = _logistic_regression(length - centre, outcome, weight)
    fit = {
        "centre": centre,
        "level": centred_intercept,
        "slope": slope,
        "settled": (bins["lengths"] == 1).all(),
    }
    return (
        bins[["commonname"]]
        .head(1)
        .assign(fish=class_stats["fish"].sum(), mature=class_stats["fish"][1], **fit)
    )


def _logistic_regression(
    x: np.ndarray, outcome: np.ndarray, weight: np.ndarray
) -> np.ndarray:
    """Fit a weighted logistic regression by Newton's method, halving any step that would lower the likelihood."""
    design = np.column_stack([np.ones_like(x), x])

    def loss(coefficients: np.ndarray) -> float:
        logit = design @ coefficients
        return weight @ (np.logaddexp(0, logit) - outcome * logit)

    beta = np.zeros(2)
    for _ in range(_MAX_STEPS):
        p = np.exp(-np.logaddexp(0, -design @ beta))
        hessian = design.T @ (design * (weight * p * (1 - p))[:, None])
        step = np.linalg.lstsq(
            hessian, design.T @ (weight * (outcome - p)), rcond=None
        )[0]
        while loss(beta + step) > loss(beta) * (1 + 1e-12):
            step /= 2
        beta += step
        if np.abs(step).sum() <= _CONVERGENCE_TOLERANCE * (1 + np.abs(beta).sum()):
            break
    return beta

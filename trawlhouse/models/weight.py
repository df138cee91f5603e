"""Fit the length-weight relationship, weight = a * length ** b, and use it to impute missing weights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trawlhouse.schemas import FISH_KEY
from trawlhouse.store.scratch import materialize

MIN_FISH = 10
MIN_LENGTHS = 3


def fit_length_weight(fish: DataFrame) -> DataFrame:
    """Estimate ``a`` and ``b`` by log-log least squares for each species with enough weighed fish."""
    return (
        fish.filter("individualweight > 0")
        .selectExpr(
            "commonname", "length", "ln(length) AS x", "ln(individualweight) AS y"
        )
        .groupBy("commonname")
        .agg(
            expr("count(*) AS fish"),
            expr("count(DISTINCT length) AS lengths"),
            expr("exp(regr_intercept(y, x)) AS a"),
            expr("regr_slope(y, x) AS b"),
            expr("var_pop(y) - regr_slope(y, x) * covar_pop(y, x) AS unexplained"),
        )
        .filter(f"fish >= {MIN_FISH} AND lengths >= {MIN_LENGTHS}")
        .selectExpr(
            "commonname", "fish", "a", "b", "sqrt(greatest(unexplained, 0)) AS log_rmse"
        )
    )


def impute_weights(fish: DataFrame) -> DataFrame:
    """Return each fish's ``weight_kg`` with a ``weight_source`` of 'measured', 'predicted' or 'unknown'."""
    fish = materialize(
        fish.select(*FISH_KEY, "commonname", "length", "individualweight"), "fish"
    )
    coefficients = materialize(
        fit_length_weight(fish).select("commonname", "a", "b"), "length-weight"
    )
    source_sql = "CASE WHEN individualweight > 0 THEN 'measured' WHEN a IS NULL THEN 'unknown' ELSE 'predicted' END"
    return fish.join(coefficients, "commonname", "left").selectExpr(
        *FISH_KEY,
        "commonname",
        "length",
        "if(individualweight > 0, individualweight, a * pow(length, b)) AS weight_kg",
        f"{source_sql} AS weight_source",
    )

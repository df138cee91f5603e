"""Spatial, depth and year density model for each species, fitted on all bottom-trawl hauls.

The expected catch of a haul is the product of its towed distance, a year effect, a depth effect and a spatial
effect on a one-degree grid, smoothed across neighbouring cells. The model is quasi-Poisson and is fitted by
iterative proportional fitting. Estimating the effects separately standardises the index, so a year's estimate
is not inflated just because its hauls happened to sample high-density areas.

Every haul contributes effort to every species, but species and hauls are never cross joined. A species has one
row per cell in or next to which it was caught, plus one row for all other cells, which holds the remaining
effort. Each iteration aggregates these rows in Spark; only a species' year-by-depth matrix goes to a single task.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    count,
    expr,
    from_json,
    inline,
    lit,
    sort_array,
    struct,
)

from trawlhouse.analysis.effort import compute_positive_rates
from trawlhouse.functions.geo import is_valid_position
from trawlhouse.operators.joins import union_by_name
from trawlhouse.session import runs_on_executors
from trawlhouse.store.scratch import keeps_only_its_result, materialize

# Start depth of each band, in metres below the surface. Band 0 is for missing depths.
DEPTH_BANDS = (None, 0, 50, 100, 150, 200, 300, 400, 600, 1000)

MAX_ITERATIONS = 100

_CELL_KEY = ["cell_lon", "cell_lat"]
_STRATUM_KEY = ["year", "band"]
_EFFORT_COLUMNS = ["hauls", "distance", "area"]
_CONVERGENCE_TOLERANCE = 0.01
_STEPS_PER_ITERATION = 10
_Z_95 = 1.96

# Spatial effect of a cell, given the species' year and depth effects.
_CELL_EFFECT_SQL = "(kg + prior) / aggregate(strata, prior, (total, s) -> total + s.pooled * years[s.year] * depths[s.band])"


@keeps_only_its_result
def fit_density(
    hauls: DataFrame, catches: DataFrame, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Estimate standardised densities (kg per nautical mile) per species, with standard errors and 95% intervals.

    The ``component`` 'year' is the abundance index: the yearly mean density over all sampled cells, which is
    comparable across species. 'cell' is the density map for an average year, and 'elsewhere' covers all cells
    outside that map. 'depth' is the density if all cells were in the given depth band (null: not recorded).
    ``hauls`` is the row's haul count and ``positive_hauls`` the total number that caught the species; low counts
    give large errors. ``settled`` is false if the species' fit did not converge within ``max_iterations``.
    """
    hauls = hauls.where(is_valid_position())
    years = sorted(year for (year,) in hauls.select("startyear").distinct().collect())
    year_array = lit(years).cast("array<int>")
    band_sql = " + ".join(
        f"int(bottomdepthstart >= {depth})" for depth in DEPTH_BANDS[1:]
    )
    binned_hauls = hauls.withColumn(
        "year", array_position(year_array, col("startyear")).cast("int") - 1
    ).selectExpr(
        "*",
        "int(floor(longitudestart)) AS cell_lon",
        "int(floor(latitudestart)) AS cell_lat",
        f"coalesce({band_sql}, 0) AS band",
    )
    catch_totals = materialize(
        compute_positive_rates(binned_hauls, catches)
        .groupBy("commonname", *_CELL_KEY, *_STRATUM_KEY)
        .agg(
            expr("count(*) AS positive"),
            expr("sum(catch_kg) AS kg"),
            expr("sum(catch_kg * rate) AS squares"),
        ),
        "strata",
    )
    grid = materialize(_effort_grid(binned_hauls), "grid")
    effort_totals = [
        row.asDict()
        for row in grid.select(inline("strata"))
        .groupBy(*_STRATUM_KEY)
        .agg(*_sum_columns(*_EFFORT_COLUMNS))
        .collect()
    ]
    cells = _species_cells(catch_totals, grid, effort_totals)
    fits = _fit_effects(
        cells,
        catch_totals,
        _entries_to_matrix(effort_totals, "distance", len(years)),
        max_iterations,
    )
    return _estimate_densities(
        cells.join(fits, "commonname"), catch_totals, fits
    ).select(
        "commonname",
        "component",
        year_array[col("year")].alias("startyear"),
        *_CELL_KEY,
        lit(list(DEPTH_BANDS))[col("band")].alias("depth_from"),
        *["hauls", "density", "std_error", "low", "high", "positive_hauls", "settled"],
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _explode_to_neighbours(df: DataFrame) -> DataFrame:
    """Replicate each row to its own cell and the eight neighbouring cells, adding a smoothing ``weight``."""
    kernel_sql = ", ".join(
        f"{east}, {north}, {0.5 ** (east**2 + north**2)}D"
        for east in (-1, 0, 1)
        for north in (-1, 0, 1)
    )
    exploded = df.selectExpr("*", f"stack(9, {kernel_sql}) AS (east, north, weight)")
    return exploded.withColumns(
        {"cell_lon": expr("cell_lon + east"), "cell_lat": expr("cell_lat + north")}
    )


def _collect_strata() -> Column:
    return sort_array(
        collect_list(struct(*_STRATUM_KEY, *_EFFORT_COLUMNS, "pooled"))
    ).alias("strata")


def _effort_grid(binned_hauls: DataFrame) -> DataFrame:
    """Aggregate each sampled cell's effort into ``strata`` by year and depth band: haul count, towed distance,
    share of the cell's area, and the ``pooled`` distance, which includes weighted neighbouring cells.
    """
    cell_effort = binned_hauls.groupBy(*_CELL_KEY, *_STRATUM_KEY).agg(
        count("*").alias("hauls"), *_sum_columns("distance")
    )
    share_sql = (
        "try_divide(distance, sum(distance) OVER (PARTITION BY cell_lon, cell_lat))"
    )
    return (
        _explode_to_neighbours(cell_effort)
        .groupBy(*_CELL_KEY, *_STRATUM_KEY)
        .agg(
            expr("sum(if(weight = 1, hauls, 0)) AS hauls"),
            expr("sum(if(weight = 1, distance, 0)) AS distance"),
            expr("sum(weight * distance) AS pooled"),
        )
        .withColumn(
            "area", expr(f"cos(radians(least(cell_lat, 89) + 0.5)) * {share_sql}")
        )
        .where("area IS NOT NULL")
        .groupBy(*_CELL_KEY)
        .agg(_collect_strata())
    )


def _species_cells(
    catch_totals: DataFrame, grid: DataFrame, effort_totals: list[dict]
) -> DataFrame:
    """Return each species' cells with their strata and pooled ``kg``, plus a null-cell row for all other cells."""
    pooled_aggs = [
        expr("sum(weight * kg) AS kg"),
        expr("sum(weight * weight * kg) AS kg_variance"),
    ]
    range_cells = (
        _explode_to_neighbours(catch_totals)
        .groupBy("commonname", *_CELL_KEY)
        .agg(*pooled_aggs)
    )
    range_cells = materialize(range_cells.join(grid, _CELL_KEY), "ranges")
    effort_schema = "array<struct<year: int, band: int, hauls: bigint, distance: double, area: double>>"
    total_effort = inline(from_json(lit(json.dumps(effort_totals)), effort_schema))
    negated_range_effort = range_cells.select(
        "commonname", inline("strata")
    ).withColumns({name: -col(name) for name in _EFFORT_COLUMNS})
    remaining_effort = (
        union_by_name(
            [
                catch_totals.select("commonname").distinct().select("*", total_effort),
                negated_range_effort,
            ]
        )
        .groupBy("commonname", *_STRATUM_KEY)
        .agg(*_sum_columns(*_EFFORT_COLUMNS), F.sum("distance").alias("pooled"))
        .where("hauls > 0")
        .groupBy("commonname")
        .agg(_collect_strata(), lit(0.0).alias("kg"), lit(0.0).alias("kg_variance"))
    )
    return union_by_name([range_cells, materialize(remaining_effort, "elsewhere")])


def _fit_effects(
    cells: DataFrame, catch_totals: DataFrame, distance: np.ndarray, max_iterations: int
) -> DataFrame:
    """Fit the ``years`` and ``depths`` effects per species. Converged species are skipped in later iterations.

    Each factor level gets one pseudo-observation of the species' mean catch, the ``prior``, which
    regularises the estimates for sparsely sampled levels.
    """
    initial_fits = (
        catch_totals.groupBy("commonname", *_STRATUM_KEY)
        .agg(*_sum_columns("kg", "positive"))
        .groupBy("commonname")
        .agg(
            *_sum_columns("kg", "positive"),
            collect_list(struct(*_STRATUM_KEY, col("kg").alias("sum"))).alias("catch"),
        )
        .selectExpr(
            "commonname",
            "positive AS positive_hauls",
            "kg / positive AS prior",
            "catch",
            f"array_repeat(kg / {distance.sum()}D, {len(distance)}) AS years",
            f"array_repeat(1D, {len(DEPTH_BANDS)}) AS depths",
            "false AS settled",
        )
    )
    unconverged = materialize(initial_fits, "fits")
    converged = []
    rescale = partial(_rescale_effects, distance=distance)
    for _ in range(max_iterations):
        if unconverged.isEmpty():
            break
        exposure = (
            cells.join(unconverged, "commonname")
            .selectExpr(
                "commonname", f"explode(array({_CELL_EFFECT_SQL})) AS effect", "strata"
            )
            .select("commonname", "effect", inline("strata"))
            .groupBy("commonname", *_STRATUM_KEY)
            .agg(expr("sum(effect * distance) AS sum"))
            .groupBy("commonname")
            .agg(collect_list(struct(*_STRATUM_KEY, "sum")).alias("exposure"))
        )
        fits = materialize(
            exposure.join(unconverged, "commonname").mapInPandas(
                rescale, unconverged.schema
            ),
            "fits",
        )
        unconverged = fits.where("NOT settled")
        converged = [*converged, fits.where("settled")]
    return materialize(union_by_name([*converged, unconverged]).drop("catch"), "fits")


def _entries_to_matrix(
    entries: Iterable[Mapping], field: str, num_years: int
) -> np.ndarray:
    matrix = np.zeros((num_years, len(DEPTH_BANDS)))
    for entry in entries:
        matrix[entry["year"], entry["band"]] = entry[field]
    return matrix


@runs_on_executors
def _rescale_effects(
    batches: Iterator[pd.DataFrame], distance: np.ndarray
) -> Iterator[pd.DataFrame]:
    """Rescale each species' year and depth effects to match its catch, given its exposure by year and band."""

    def estimate_effects(
        kg: np.ndarray, exposure: np.ndarray, prior: float
    ) -> np.ndarray:
        return (kg + prior) / (exposure * kg.sum() / exposure.sum() + prior)

    def rescale(fit: tuple) -> tuple:
        previous_effects = np.outer(fit.years, fit.depths)
        depth_effects = fit.depths
        kg = _entries_to_matrix(fit.catch, "sum", len(distance))
        exposure = _entries_to_matrix(fit.exposure, "sum", len(distance))
        for _ in range(_STEPS_PER_ITERATION):
            year_effects = estimate_effects(
                kg.sum(axis=1), exposure @ depth_effects, fit.prior
            )
            depth_effects = estimate_effects(
                kg.sum(axis=0), year_effects @ exposure, fit.prior
            )
        year_effects *= kg.sum() / (year_effects @ distance @ depth_effects)
        return (
            year_effects,
            depth_effects,
            np.abs(np.outer(year_effects, depth_effects) / previous_effects - 1).max()
            < _CONVERGENCE_TOLERANCE,
        )

    for fits in filter(len, batches):
        year_effects, depth_effects, converged = zip(*map(rescale, fits.itertuples()))
        yield fits.drop(columns="exposure").assign(
            years=year_effects, depths=depth_effects, settled=converged
        )


def _estimate_densities(
    cells: DataFrame, catch_totals: DataFrame, fits: DataFrame
) -> DataFrame:
    cells = materialize(cells.withColumn("effect", expr(_CELL_EFFECT_SQL)), "surface")
    strata = cells.selectExpr(
        "commonname", *_CELL_KEY, "effect", "years", "depths", "inline(strata)"
    ).where("hauls > 0")
    strata = strata.selectExpr(
        "* EXCEPT (years, depths)",
        "effect * area AS level",
        "effect * area * depths[band] AS at_depth",
        "effect * years[year] * depths[band] AS rate",
    )
    strata = strata.join(
        catch_totals, ["commonname", *_CELL_KEY, *_STRATUM_KEY], "left"
    ).fillna(0.0, ["kg", "squares"])
    pearson = expr("sum(squares / rate - 2 * kg + distance * rate) AS pearson")
    stratum_totals = strata.groupBy("commonname", *_STRATUM_KEY).agg(
        *_sum_columns("hauls", "area", "level", "at_depth", "kg"), pearson
    )
    stratum_totals = materialize(stratum_totals, "slots")

    # A cell's effective degrees of freedom are the ratio of its own distance to its pooled distance.
    dof_sql = "aggregate(strata, 0D, (t, s) -> t + s.distance) / aggregate(strata, 0D, (t, s) -> t + s.pooled)"
    species_stats = (
        union_by_name(
            [stratum_totals, cells.selectExpr("commonname", f"{dof_sql} AS freedom")]
        )
        .groupBy("commonname")
        .agg(
            expr("sum(level) / sum(area) AS mean_level"),
            expr("sum(at_depth) / sum(area) AS mean_at_depth"),
            expr("sum(pearson) AS pearson"),
            expr(
                "sum(hauls) - sum(freedom) - size(collect_set(year)) - size(collect_set(band)) AS spare"
            ),
        )
        .join(fits, "commonname")
        .withColumn(
            "mean_year",
            expr("aggregate(years, 0D, (total, x) -> total + x) / size(years)"),
        )
        # Any model fits one or two catches well, so use the catch size as a lower bound on the dispersion.
        .withColumn(
            "dispersion",
            expr("greatest(pearson / greatest(spare, 1), prior / positive_hauls)"),
        )
    )
    marginals = stratum_totals.groupingSets(
        [["commonname", "year"], ["commonname", "band"]], "commonname", *_STRATUM_KEY
    ).agg(*_sum_columns("hauls", "kg"), F.sum("kg").alias("kg_variance"))
    surface = cells.selectExpr(
        "commonname",
        *_CELL_KEY,
        "kg",
        "kg_variance",
        "aggregate(strata, 0L, (total, s) -> total + s.hauls) AS hauls",
        """effect * aggregate(strata, 0D, (total, s) -> total + s.area * depths[s.band])
                  / aggregate(strata, 0D, (total, s) -> total + s.area) AS at_depth""",
    )
    density_sql = "coalesce(years[year] * mean_at_depth, mean_year * depths[band] * mean_level, mean_year * at_depth)"
    component_sql = (
        "nvl2(year, 'year', nvl2(band, 'depth', nvl2(cell_lon, 'cell', 'elsewhere')))"
    )
    # The score interval of a quasi-Poisson mean stays positive and finite for very small catches.
    ratio_sql = f"pow({_Z_95} * error / 2 + hypot(1, {_Z_95} * error / 2), 2)"
    return (
        union_by_name([marginals, surface])
        .join(materialize(species_stats, "species"), "commonname")
        .selectExpr(
            "*",
            f"{density_sql} AS density",
            "sqrt(dispersion * (kg_variance + prior)) / (kg + prior) AS error",
        )
        .selectExpr(
            "*",
            f"{component_sql} AS component",
            "density * error AS std_error",
            f"density / {ratio_sql} AS low",
            f"density * {ratio_sql} AS high",
        )
    )

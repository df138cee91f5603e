"""Estimate year classes for species without age readings from the modes of their length distributions.

Each species' lengths are modelled as a Gaussian mixture of cohorts (Schnute and Fournier, 1980). The means
follow a von Bertalanffy curve and the standard deviations scale as a power of the means, so the distinct modes
of young fish also constrain the older cohorts, whose lengths overlap. The curve is fitted to all years pooled,
which lets years with few fish borrow strength from the others; the mixture weights are then fitted per year.
A species whose lengths do not support a curve is reported as one group.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trawlhouse.analysis.fish import plausible_lengths, with_species
from trawlhouse.operators.groups import fit_per_group
from trawlhouse.schemas import CATCH_KEY
from trawlhouse.sources.landing import Levels
from trawlhouse.store.scratch import materialize

# Number of age classes in the first fit. It is doubled for as long as the oldest class is still distinct.
_INITIAL_AGE_COUNT = 14

# Fraction of lengths assumed to be errors, so that outliers do not need their own cohort.
_OUTLIER_FRACTION = 0.005

# Log-likelihood bonus that favours standard deviations proportional to the means over constant ones.
_PROPORTION_BONUS = 20

_FISH_PSEUDOCOUNT = 5
_POPULATION_SIZE = 40
_GENERATIONS = 200
_MAX_STEPS = 2000

_SCHEMA = (
    "commonname string, startyear int, cohort int, year_class int, fish bigint, share double, "
    "mean_length double, sd_length double, cohort_fish double, status string"
)


def split_cohorts(levels: Levels) -> DataFrame:
    """Estimate each cohort's ``share`` of the yearly ``fish`` count, for species without any age readings.

    ``cohort`` is the age, assuming the shortest mode is the young of the year. A species' last cohort is a plus
    group that includes all older fish, which cannot be separated by length. ``cohort_fish`` is the expected number
    of measured fish in a cohort; cohorts with less than one are merged into a neighbour. Lengths are in metres.

    ``status`` is 'fitted', 'unsettled' if an optimiser hit its iteration limit, or 'one group' if the species has
    too few fish or no distinct modes. In the last case, each year's fish form cohort 0, with a null year class.
    """
    aged_catch_keys = (
        levels.agedeterminations.where("age IS NOT NULL").select(*CATCH_KEY).distinct()
    )
    aged_species = (
        with_species(aged_catch_keys, levels.catchsamples)
        .select("commonname")
        .distinct()
    )
    unaged_catches = levels.catchsamples.join(
        materialize(aged_species, "species"), "commonname", "anti"
    )
    histogram = (
        with_species(plausible_lengths(levels.individuals), unaged_catches)
        .distinct()
        .groupBy(
            "commonname",
            "startyear",
            expr("greatest(int(length * 1000 + 0.5), 1) AS millimetres"),
        )
        .count()
    )
    return fit_per_group(histogram, ["commonname"], _fit_species, _SCHEMA)


class _LengthHistogram:
    """A species' yearly counts in length bins 3% wide, with methods to evaluate cohort mixtures on those bins."""

    def __init__(self, histogram: pd.DataFrame):
        unique_lengths = np.unique(histogram["millimetres"])
        binned = histogram.assign(bin=np.log(histogram["millimetres"]) // 0.03)
        table = binned.pivot_table(
            index="startyear",
            columns="bin",
            values="count",
            aggfunc="sum",
            fill_value=0,
        )
        self.years = table.index.to_numpy()
        self.yearly = table.to_numpy(float)
        self.counts = self.yearly.sum(axis=0)
        self.centres = (binned["millimetres"] * binned["count"]).groupby(
            binned["bin"]
        ).sum().to_numpy() / self.counts
        self.stray = _OUTLIER_FRACTION / unique_lengths[-1]
        # Floor the standard deviation at half the measurement resolution, or each recorded length would become a cohort.
        self.narrowest = (
            np.median(np.diff(unique_lengths, append=unique_lengths[-1] + 10)).clip(
                1, 10
            )
            / 2
        )

    def quantiles(self, *probabilities: float) -> np.ndarray:
        return np.interp(
            probabilities, self.counts.cumsum() / self.counts.sum(), self.centres
        )

    def densities(self, mean: np.ndarray, sd: np.ndarray) -> np.ndarray:
        sd = sd[..., None]
        z_squared = ((self.centres - mean[..., None]) / sd) ** 2
        return np.exp(-0.5 * np.minimum(z_squared, 100)) / (sd * np.sqrt(2 * np.pi))

    def members(
        self, weights: np.ndarray, densities: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected number of fish in each cohort (the E-step)."""
        return weights * (
            (counts / (weights @ densities + self.stray)) @ densities.swapaxes(-1, -2)
        )

    def improve_shares(
        self,
        weights: np.ndarray,
        densities: np.ndarray,
        counts: np.ndarray,
        prior_weights: np.ndarray,
    ) -> np.ndarray:
        """Run one expectation-maximisation step. Pseudocounts from ``prior_weights`` regularise small samples."""
        smoothed_counts = (
            self.members(weights, densities, counts) + _FISH_PSEUDOCOUNT * prior_weights
        )
        return smoothed_counts / smoothed_counts.sum(axis=-1, keepdims=True)


class _MixtureFit(NamedTuple):
    """The mean, standard deviation and long-run mixture weight per age, and whether the optimiser converged."""

    mean: np.ndarray
    spread: np.ndarray
    smooth: np.ndarray
    settled: bool


def _fit_species(histogram: pd.DataFrame) -> pd.DataFrame:
    lengths = _LengthHistogram(histogram)
    num_ages = _INITIAL_AGE_COUNT
    # The curve is not identifiable unless there are more length bins than parameters.
    if len(lengths.centres) <= len(_CandidateCurves._fields):
        return _build_single_group_report(histogram, lengths)
    while True:
        fit = _fit_curve(lengths, np.arange(num_ages))
        densities = lengths.densities(fit.mean, fit.spread)
        weights, converged = _fit_yearly_shares(lengths, densities, fit.smooth)
        counts = lengths.members(weights, densities, lengths.yearly)
        if (
            max_age := _last_distinct_age(fit.mean, fit.spread, counts.sum(axis=0))
        ) < num_ages - 1:
            break
        num_ages *= 2
    if max_age == 0 or not _mixture_improves_aicc(
        lengths, counts.sum(axis=0) @ densities / counts.sum(), max_age
    ):
        return _build_single_group_report(histogram, lengths)
    rows = []
    for year, num_fish, age_counts in zip(
        lengths.years, lengths.yearly.sum(axis=1), counts
    ):
        age_counts = age_counts * num_fish / age_counts.sum()
        for cohort, age_slice in _merge_sparse_cohorts(age_counts, max_age):
            moments = _pooled_moments(
                age_counts[age_slice], fit.mean[age_slice], fit.spread[age_slice]
            )
            rows.append((year, cohort, year - cohort, num_fish, *moments))
    return _build_report(
        histogram, rows, "fitted" if converged and fit.settled else "unsettled"
    )


def _mixture_improves_aicc(
    lengths: _LengthHistogram, mixture_pdf: np.ndarray, num_free_weights: int
) -> bool:
    """Return whether the mixture's log-likelihood gain over a single Gaussian exceeds the AICc penalty."""
    num_fish, mean, sd = _pooled_moments(
        lengths.counts, lengths.centres, lengths.narrowest
    )
    baseline_pdf = lengths.densities(np.array(mean), np.array(sd))
    gain = (
        np.log((mixture_pdf + lengths.stray) / (baseline_pdf + lengths.stray))
        @ lengths.counts
    )
    extra_params = len(_CandidateCurves._fields) + num_free_weights - 2
    return num_fish > extra_params + 1 and gain > extra_params * num_fish / (
        num_fish - extra_params - 1
    )


def _build_single_group_report(
    histogram: pd.DataFrame, lengths: _LengthHistogram
) -> pd.DataFrame:
    rows = []
    for year, group in histogram.groupby("startyear"):
        moments = _pooled_moments(
            group["count"].to_numpy(),
            group["millimetres"].to_numpy(),
            lengths.narrowest,
        )
        rows.append((year, 0, None, moments[0], *moments))
    return _build_report(histogram, rows, "one group")


def _merge_sparse_cohorts(
    age_counts: np.ndarray, max_age: int
) -> list[tuple[int, slice]]:
    """Merge the smallest cohort into its larger neighbour until each has at least one fish.

    Return each remaining cohort with the slice of ages it covers.
    """
    cohorts = list(range(max_age + 1))
    starts = list(range(max_age + 1))
    while len(cohorts) > 1 and (sizes := np.add.reduceat(age_counts, starts)).min() < 1:
        smallest = sizes.argmin()
        younger_size, _, older_size = np.pad(sizes, 1, constant_values=-1)[
            smallest : smallest + 3
        ]
        del (
            cohorts[smallest],
            starts[smallest if younger_size >= older_size else smallest + 1],
        )
    return list(zip(cohorts, map(slice, starts, [*starts[1:], None])))


def _pooled_moments(
    counts: np.ndarray, mean: np.ndarray, sd: np.ndarray | float
) -> tuple[float, float, float]:
    """Return the combined count, mean and standard deviation of several groups."""
    pooled_mean = np.average(mean, weights=counts)
    return (
        counts.sum(),
        pooled_mean,
        np.sqrt(np.average(sd**2 + (mean - pooled_mean) ** 2, weights=counts)),
    )


def _build_report(
    histogram: pd.DataFrame, rows: list[tuple], status: str
) -> pd.DataFrame:
    columns = [
        "startyear",
        "cohort",
        "year_class",
        "fish",
        "cohort_fish",
        "mean_length",
        "sd_length",
    ]
    report = pd.DataFrame(rows, columns=columns).astype(
        {"year_class": "Int32", "fish": "int64", "cohort_fish": float}
    )
    report[["mean_length", "sd_length"]] /= 1000
    report["share"] = report["cohort_fish"] / report["fish"]
    return report.assign(commonname=histogram["commonname"].iloc[0], status=status)


def _last_distinct_age(mean: np.ndarray, sd: np.ndarray, age_counts: np.ndarray) -> int:
    """Return the first age within one standard deviation of the next, or beyond which counts are negligible."""
    overlaps_next = np.diff(mean, append=mean[-1]) < sd
    return int(
        (
            overlaps_next
            | (age_counts.cumsum() > (1 - _OUTLIER_FRACTION) * age_counts.sum())
        ).argmax()
    )


class _CandidateCurves(NamedTuple):
    """Candidate model parameters for a species. Each field is a column vector with one value per candidate."""

    first_length: np.ndarray
    limit_length: np.ndarray
    growth_rate: np.ndarray
    variation: np.ndarray
    spread_power: np.ndarray
    catchability: np.ndarray
    mortality: np.ndarray

    @classmethod
    def from_roots(cls, sqrt_params: np.ndarray) -> _CandidateCurves:
        """Build candidates from the optimiser's square-root scale, which gives small values finer steps."""
        return cls(*np.square(sqrt_params.T)[..., None])

    def cohorts(
        self, ages: np.ndarray, min_sd: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the mean, standard deviation and long-run mixture weight per age.

        Across ages, the weight increases with catchability and decreases with mortality.
        """
        mean = self.limit_length - (self.limit_length - self.first_length) * np.exp(
            -self.growth_rate * ages
        )
        sd = (
            self.variation
            * self.limit_length
            * (mean / self.limit_length) ** self.spread_power
        )
        weights = (ages + 1) ** self.catchability * np.exp(-self.mortality * ages)
        return mean, sd.clip(min_sd), weights / weights.sum(axis=-1, keepdims=True)


def _fit_curve(lengths: _LengthHistogram, ages: np.ndarray) -> _MixtureFit:
    """Fit the curve with parametric mixture weights to constrain the search, then refine it with free weights."""

    def score(candidates: np.ndarray, em_steps: int = 0) -> np.ndarray:
        curves = _CandidateCurves.from_roots(candidates)
        mean, sd, prior_weights = curves.cohorts(ages, lengths.narrowest)
        densities = lengths.densities(mean, sd)
        weights = prior_weights[:, None]
        for _ in range(em_steps):
            weights = lengths.improve_shares(
                weights, densities, lengths.counts, prior_weights[:, None]
            )
        log_likelihood = np.log(weights @ densities + lengths.stray) @ lengths.counts
        return (log_likelihood + _PROPORTION_BONUS * curves.spread_power).ravel()

    min_length, p40_length, p95_length = lengths.quantiles(0.005, 0.4, 0.95)
    wide_bounds = _CandidateCurves(
        first_length=(0.9 * min_length, p40_length),
        limit_length=(0.8 * p95_length, 2.5 * p95_length),
        growth_rate=(0.08, 1),
        variation=(0.02, 0.15),
        spread_power=(0, 1),
        catchability=(0.1, 4),
        mortality=(0.15, 2.5),
    )
    # The youngest cohort is often so small that a wide search misses it, so also search with narrow bounds.
    narrow_bounds = wide_bounds._replace(
        first_length=(0.9 * min_length, 1.3 * min_length)
    )
    solutions = np.array(
        [
            _maximise(score, *np.sqrt(bounds).T)[0]
            for bounds in (narrow_bounds, wide_bounds)
        ]
    )
    best = solutions[score(solutions).argmax()]
    refined, converged = _maximise(partial(score, em_steps=6), 0.95 * best, 1.05 * best)
    return _MixtureFit(
        *_CandidateCurves.from_roots(refined).cohorts(ages, lengths.narrowest),
        converged,
    )


def _maximise(
    score: Callable[[np.ndarray], np.ndarray], low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, bool]:
    """Maximise ``score`` by differential evolution, since each assignment of modes to ages is a local optimum."""
    rng = np.random.default_rng(0)
    candidates = rng.uniform(low, high, (_POPULATION_SIZE, len(low)))
    scores = score(candidates)
    for _ in range(_GENERATIONS):
        elites = candidates[
            rng.choice(scores.argsort()[-_POPULATION_SIZE // 5 :], _POPULATION_SIZE)
        ]
        mutations = (
            elites
            - candidates
            + rng.permutation(candidates)
            - rng.permutation(candidates)
        )
        trials = np.clip(
            candidates + rng.uniform(0.4, 0.9, (_POPULATION_SIZE, 1)) * mutations,
            low,
            high,
        )
        trial_scores = score(trials)
        improved = trial_scores > scores
        candidates[improved], scores[improved] = (
            trials[improved],
            trial_scores[improved],
        )
        if converged := np.ptp(scores) < 0.5:
            break
    return candidates[scores.argmax()], converged


def _fit_yearly_shares(
    lengths: _LengthHistogram, densities: np.ndarray, prior_weights: np.ndarray
) -> tuple[np.ndarray, bool]:
    weights = np.tile(prior_weights, (len(lengths.years), 1))
    for _ in range(_MAX_STEPS):
        weights, previous = (
            lengths.improve_shares(weights, densities, lengths.yearly, prior_weights),
            weights,
        )
        if converged := np.abs(weights - previous).max() < 1e-5:
            break
    return weights, converged

"""Test that models recover the true parameters of simulated data and beat baselines on held-out years."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tests.source import make_level_row, landing
from tests.support import get_data_folder, connect_duckdb, make_df, collect_sorted_rows
from trawlhouse.definitions import load_definitions
from trawlhouse.models import (
    age,
    assemblages,
    bootstrap,
    cohorts,
    density,
    gear,
    maturity,
    queries,
    weight,
)
from trawlhouse.schemas import INDIVIDUALS, to_ddl
from trawlhouse.sources.landing import Landing

FISH_SCHEMA = f"{to_ddl(INDIVIDUALS.columns)}, commonname string, age int"


@pytest.fixture
def draw():
    return np.random.default_rng(7)


def table(schema: str, *batches: dict):
    """Build a DataFrame from dicts of equal-length columns, repeating scalars to fill their column."""
    return make_df(
        schema,
        *[row for batch in batches for row in pd.DataFrame(batch).to_dict("records")],
    )


def test_fits_length_weight_model_and_imputes_weights():
    length = np.linspace(0.1, 1, 12)
    fish_df = table(
        FISH_SCHEMA,
        {"commonname": "cod", "length": length, "individualweight": 9 * length**3},
        {"commonname": "ling", "length": [0.2, 0.3] * 6, "individualweight": 1.0},
        {"commonname": ["cod", "ling"], "length": 2.0, "individualweight": 0.0},
    )
    approx = pytest.approx
    assert collect_sorted_rows(weight.fit_length_weight(fish_df)) == [
        ("cod", 12, approx(9), approx(3), approx(0, abs=1e-6))
    ]
    imputed_df = weight.impute_weights(fish_df).where("length = 2")
    assert collect_sorted_rows(imputed_df, "weight_source", "weight_kg") == [
        ("predicted", approx(72)),
        ("unknown", None),
    ]


def test_maturity_ogives_maximise_likelihood(draw):
    exact_lengths = draw.uniform(0.1, 0.2, 5000)
    is_mature = draw.random(5000) < 1 / (1 + np.exp(-80 * (exact_lengths - 0.15)))
    samples = {
        "fine": (exact_lengths, is_mature),
        "board": (exact_lengths.round(2), is_mature),
        "reversed": (exact_lengths.round(3), ~is_mature),
    }
    separable = {
        "commonname": "separable",
        "length": [0.1, 0.2, 0.2, 0.3] * 9,
        "maturationstage": list("1122") * 9,
    }
    unknown_maturity = {
        "commonname": "board",
        "length": 0.1,
        "maturationstage": ["5", None],
    }
    batches = [
        {
            "commonname": name,
            "length": length,
            "maturationstage": np.where(outcome, "3", "1"),
        }
        for name, (length, outcome) in samples.items()
    ]
    fits = {
        name: fit
        for name, *fit in collect_sorted_rows(
            maturity.fit_maturity(
                table(FISH_SCHEMA, *batches, separable, unknown_maturity)
            )
        )
    }
    assert fits.keys() == samples.keys()
    for name, (length, outcome) in samples.items():
        count, mature_count, intercept, slope, l50 = fits[name]
        residual = outcome - 1 / (1 + np.exp(-intercept - slope * length))
        assert (count, mature_count) == (5000, outcome.sum())
        assert [residual.sum(), residual @ length] == pytest.approx([0, 0], abs=1e-7)
        assert l50 == (None if name == "reversed" else pytest.approx(0.15, abs=0.002))


class TestAgePrediction:
    def test_held_out_ages_do_not_leak_into_predictions(self):
        def make_fish_rows(year: int, count: int, age_fn) -> tuple[list, list]:
            specimen_ids = range(count)
            individuals = [
                make_level_row(1, 1, 1, n, startyear=year, length=0.1 + 0.1 * (n % 4))
                for n in specimen_ids
            ]
            return individuals, [
                make_level_row(1, 1, 1, n, 1, startyear=year, age=age_fn(n))
                for n in specimen_ids
            ]

        yearly_rows = [
            make_fish_rows(2019, 40, lambda n: n % 4),
            make_fish_rows(2020, 400, lambda n: 50),
            make_fish_rows(2021, 29, lambda n: 1),
        ]
        species_by_year = {2019: "cod", 2020: "cod", 2021: "rare"}
        source = landing(
            catchsamples=[
                make_level_row(1, 1, 1, startyear=year, commonname=name)
                for year, name in species_by_year.items()
            ],
            individuals=[row for individuals, _ in yearly_rows for row in individuals]
            + [
                make_level_row(1, 1, 1, None, startyear=year, length=length)
                for year in (2019, 2021)
                for length in (1e-9, 3)
            ],
            agedeterminations=[row for _, readings in yearly_rows for row in readings],
        )
        predictions_df = (
            age.predict_ages(source.levels())
            .select("startyear", "length", "age", "predicted_age")
            .distinct()
        )
        expected_unlabelled = [(2019, 1e-9, None, 0), (2019, 3, None, 3)]
        assert collect_sorted_rows(predictions_df) == expected_unlabelled + [
            (2020, 0.1 + 0.1 * n, 50, n) for n in range(4)
        ]

    def test_beats_species_median_baseline(self, spark):
        folder = get_data_folder("sf0.01")
        training_fish = (
            connect_duckdb(folder)
            .sql(load_definitions()["named_fish"])
            .filter("plausible AND startyear % 4 <> 0")
        )
        medians = dict(training_fish.aggregate("commonname, median(age)").fetchall())
        test_pdf = (
            queries.predict_fish_age(spark, folder)
            .where("age IS NOT NULL")
            .toArrow()
            .to_pandas()
        )
        baseline_mae = (test_pdf.age - test_pdf.commonname.map(medians)).abs().mean()
        assert len(test_pdf) > 100
        assert (test_pdf.age - test_pdf.predicted_age).abs().mean() < 0.6 * baseline_mae


class TestGearPrediction:
    @pytest.mark.parametrize(
        ("gears", "expected"), [([], None), (["1"], "Nets"), (["1", "2"], "Hooks")]
    )
    def test_handles_any_number_of_training_categories(self, gears, expected):
        gear_index_df = make_df(
            "code string, gearcategory string",
            ("1", "Nets"),
            ("2", "Hooks"),
            (None, "Other"),
        )
        training = [
            (serial, code)
            for code in gears
            for serial in range(10 * int(code), 10 * int(code) + 5)
        ]
        stations = [
            make_level_row(1, serial, startyear=2019, gear=code)
            for serial, code in [*training, (None, None)]
        ]
        catches = [
            make_level_row(1, serial, 1, startyear=2019, commonname=code)
            for serial, code in [*training, (None, "2")]
        ]
        predictions_df = gear.predict_categories(
            make_df("fishstations", *stations),
            make_df("catchsamples", *catches),
            gear_index_df,
        )
        assert collect_sorted_rows(
            predictions_df, "serialnumber", "gearcategory", "predicted_category"
        ) == [(None, None, expected)]

    def test_beats_majority_class_baseline(self, spark):
        predictions_df = queries.predict_gear_category(spark, get_data_folder("sf0.01"))
        test_pdf = (
            predictions_df.where("gearcategory IS NOT NULL").toArrow().to_pandas()
        )
        accuracy = (test_pdf.gearcategory == test_pdf.predicted_category).mean()
        assert len(test_pdf) > 500
        assert (
            accuracy > test_pdf.gearcategory.value_counts(normalize=True).max() + 0.15
        )


class TestAssemblages:
    def test_clusters_are_compact_and_report_distance_to_centroid(self, draw):
        true_labels = draw.integers(8, size=400)
        weights = draw.exponential(1, (400, 12)) + 30 * np.eye(12)[true_labels]
        rows = [
            make_level_row(1, s, n, commonname=f"species {n}", catchweight=kg)
            for (s, n), kg in np.ndenumerate(weights)
        ]
        ignored_rows = [
            make_level_row(1, 0, 98, catchweight=5),
            make_level_row(1, 999, 1, commonname="cod", catchweight=0),
            rows[0],
        ]
        clustered_df = assemblages.cluster_stations(
            make_df("catchsamples", *rows, *ignored_rows)
        )
        _, total, cluster, distance = np.array(
            collect_sorted_rows(clustered_df.select(clustered_df.columns[4:]))
        ).T
        profiles = np.sqrt(weights / weights.sum(axis=1, keepdims=True))
        centroids = np.array(
            [profiles[cluster == cluster_id].mean(axis=0) for cluster_id in range(8)]
        )
        centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
        assert total == pytest.approx(weights.sum(axis=1))
        assert distance == pytest.approx(
            centroid_distances[np.arange(400), cluster.astype(int)]
        )
        assert (centroid_distances.argmin(axis=1) == cluster).mean() >= 0.98
        assert (distance**2).sum() < 0.5 * (
            (profiles - profiles.mean(axis=0)) ** 2
        ).sum()

    @pytest.mark.parametrize("rare", [2, 7])
    def test_rare_profiles_get_own_clusters_in_imbalanced_data(self, rare):
        names = ["cod"] * 3000 + [f"species {n}" for n in range(rare)]
        rows = [
            make_level_row(1, serial, 1, commonname=name, catchweight=1)
            for serial, name in enumerate(names)
        ]
        clustered_df = assemblages.cluster_stations(make_df("catchsamples", *rows))
        assert collect_sorted_rows(
            clustered_df, "count(DISTINCT cluster)", "max(distance_to_centre)"
        ) == [(rare + 1, 0)]


@pytest.mark.parametrize("hauls_per_block", [4000, 100, 2])
def test_bootstrap_standard_errors_match_theory_and_are_deterministic(
    draw, hauls_per_block
):
    rates = {
        2019: np.array([1.0, 2, 3, 4, 10]),
        2020: draw.exponential(5, 600) * (draw.random(600) < 0.3),
    }
    haul_rates = [
        (year, serial or None, rate)
        for year in rates
        for serial, rate in enumerate(rates[year])
    ]
    hauls_df = make_df(
        "fishstations",
        *[
            make_level_row(1, serial, startyear=year, distance=2)
            for year, serial, _ in haul_rates
        ],
    )
    catches = [
        make_level_row(1, s, 1, startyear=year, commonname="cod", catchweight=2 * rate)
        for year, s, rate in haul_rates
    ]
    catches = make_df(
        "catchsamples",
        *catches,
        make_level_row(1, 1, 2, commonname="rare", catchweight=1),
    )
    result = collect_sorted_rows(
        bootstrap.bootstrap_rates(hauls_df, catches, hauls_per_block)
    )
    assert [row[:3] for row in result] == [(2019, "cod", 5), (2020, "cod", 600)]
    for year, _, count, mean, std_error, low, high in result:
        assert mean == pytest.approx(rates[year].mean())
        assert std_error == pytest.approx(rates[year].std() / np.sqrt(count), rel=0.12)
        assert 0 <= low < mean < high
    repartitioned_result = collect_sorted_rows(
        bootstrap.bootstrap_rates(
            hauls_df.repartition(3), catches.repartition(5), hauls_per_block
        )
    )
    assert repartitioned_result == result


def test_recovers_cohorts_and_yearly_shares(draw):
    means = np.array([0.10, 0.22, 0.31])
    shares = {2019: [0.6, 0.3, 0.1], 2020: [0.1, 0.6, 0.3]}
    individuals = [
        make_level_row(1, 1, 1, specimen_id, startyear=year, length=length)
        for year, share in shares.items()
        for specimen_id, length in enumerate(
            [*draw.normal(draw.choice(means, 2000, p=share), 0.015).round(2), 2.9]
        )
    ]
    individuals += [
        make_level_row(1, 1, 1, 0, startyear=2021, length=0.21),
        make_level_row(1, 1, 4, 0, length=0.7),
    ]
    source = landing(
        catchsamples=[
            make_level_row(1, 1, 1, startyear=year, commonname="sprat")
            for year in (*shares, 2021)
        ]
        + [
            make_level_row(1, 1, 2, commonname="aged"),
            make_level_row(1, 1, 3, commonname="uniform"),
            make_level_row(1, 1, 4, commonname="one"),
        ],
        individuals=individuals
        + [
            make_level_row(1, 1, sample, n, length=0.5)
            for sample in (2, 3)
            for n in range(50)
        ],
        agedeterminations=[
            make_level_row(1, 1, 2, 1, 1, age=3),
            make_level_row(1, 1, 1, 1, 1),
        ],
    )
    cohorts_pdf = cohorts.split_cohorts(source.levels()).toArrow().to_pandas()
    assert cohorts_pdf.groupby("commonname").size().to_dict() == {
        "one": 1,
        "sprat": 7,
        "uniform": 1,
    }
    single_fish_pdf = cohorts_pdf[cohorts_pdf.fish == 1].sort_values("commonname")
    assert single_fish_pdf[["cohort", "share", "status"]].round(9).values.tolist() == [
        [0, 1, "one group"],
        [1, 1, "fitted"],
    ]
    for year, share in shares.items():
        year_pdf = cohorts_pdf[
            (cohorts_pdf.commonname == "sprat") & (cohorts_pdf.startyear == year)
        ].sort_values("cohort")
        assert year_pdf.year_class.tolist() == [year, year - 1, year - 2]
        assert year_pdf.share.tolist() == pytest.approx(share, abs=0.03)
        assert year_pdf.mean_length.tolist() == pytest.approx(means, abs=0.003)
        assert year_pdf.sd_length.tolist() == pytest.approx([0.015] * 3, abs=0.002)


def test_cohorts_match_held_out_age_readings(spark):
    folder = get_data_folder("sf0.01")
    levels_without_ages = Landing(
        spark, folder, agedeterminations=make_df("agedeterminations")
    ).levels()
    cohorts_pdf = cohorts.split_cohorts(levels_without_ages).toArrow().to_pandas()
    plausible_fish = (
        connect_duckdb(folder).sql(load_definitions()["named_fish"]).filter("plausible")
    )
    fish_counts = (
        cohorts_pdf.groupby(["commonname", "startyear"]).cohort_fish.sum().round(6)
    )
    expected = plausible_fish.aggregate("commonname, startyear, count(*)").fetchall()
    assert fish_counts.to_dict() == {
        (name, year): count for name, year, count in expected
    }
    assert cohorts_pdf.cohort_fish.min() > 1 - 1e-9
    fitted_lengths = cohorts_pdf.groupby(["commonname", "cohort"]).mean_length.median()
    young_fish = plausible_fish.filter("age BETWEEN 1 AND 3")
    observed_lengths = (
        young_fish.aggregate("commonname, age, median(length), count(*) AS fish")
        .filter("fish >= 20")
        .fetchall()
    )
    within_tolerance = [
        fitted_lengths.get((name, fish_age)) == pytest.approx(length, rel=0.1)
        for name, fish_age, length, _ in observed_lengths
    ]
    assert len(within_tolerance) > 30
    assert np.mean(within_tolerance) > 0.8


def test_density_index_corrects_for_spatial_sampling_bias(draw):
    num_hauls = 6000
    year = draw.choice([2019, 2020, 2021], num_hauls)
    is_east = draw.random(num_hauls) < np.where(year == 2020, 0.9, 0.2)
    is_deep = draw.random(num_hauls) < np.where(year == 2020, 0.8, 0.3)
    distance = draw.uniform(1, 3, num_hauls)
    expected_catch = (
        distance
        * np.where(year == 2021, 2, 1)
        * np.where(is_east, 5, 1)
        * np.where(is_deep, 3, 1)
    )
    key = {"startyear": year, "serialnumber": np.arange(num_hauls)}
    coordinates = {
        "longitudestart": np.where(is_east, 20, 0) + draw.uniform(0, 3, num_hauls),
        "latitudestart": 65.5,
    }
    hauls_df = table(
        "fishstations",
        {
            **key,
            **coordinates,
            "bottomdepthstart": np.where(is_deep, 350, 70),
            "distance": distance,
        },
    )
    catches_df = table(
        "catchsamples",
        {
            **key,
            "commonname": "cod",
            "catchweight": 4.0 * draw.poisson(expected_catch / 4),
        },
        {
            "startyear": year[:1],
            "serialnumber": 0,
            "commonname": "rare",
            "catchweight": 1.0,
        },
    )
    density_pdf = (
        density.fit_density(hauls_df, catches_df)
        .toArrow()
        .to_pandas()
        .sort_values(["startyear", "depth_from"])
    )
    cod_pdf = density_pdf[density_pdf.commonname == "cod"]
    rare_pdf = density_pdf[density_pdf.commonname == "rare"]
    year_index, cells, depths = (
        cod_pdf[cod_pdf.component == name] for name in ("year", "cell", "depth")
    )
    assert set(density_pdf.commonname) == {"cod", "rare"} and density_pdf.settled.all()
    assert (year_index.density / year_index.density.iloc[0]).tolist() == pytest.approx(
        [1, 1, 2], rel=0.08
    )
    assert depths.density.iloc[1] / depths.density.iloc[0] == pytest.approx(3, rel=0.08)
    assert (
        cells[cells.cell_lon >= 20].density.min()
        > 4 * cells[cells.cell_lon < 20].density.max()
    )
    assert [component.hauls.sum() for component in (year_index, cells, depths)] == [
        num_hauls
    ] * 3
    assert (
        (0 < cod_pdf.low)
        & (cod_pdf.low < cod_pdf.density)
        & (cod_pdf.density < cod_pdf.high)
    ).all()
    expected_relative_errors = [
        np.sqrt(4 / expected_catch[year == survey_year].sum())
        for survey_year in (2019, 2020, 2021)
    ]
    assert (year_index.std_error / year_index.density).tolist() == pytest.approx(
        expected_relative_errors, rel=0.15
    )
    assert (
        rare_pdf.groupby(rare_pdf.component.replace("elsewhere", "cell"))
        .hauls.sum()
        .tolist()
        == [num_hauls] * 3
    )
    assert (
        "elsewhere" in set(rare_pdf.component)
        and (rare_pdf.high > 4 * rare_pdf.low).all()
    )
    assert rare_pdf[rare_pdf.component == "year"].density.mean() == pytest.approx(
        1 / distance.sum(), rel=0.5
    )

"""Test the analysis functions on inputs with known results."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.source import make_level_row, landing
from tests.support import (
    get_executed_plan,
    make_df,
    force_shuffle_partitions,
    collect_sorted_rows,
    session_settings,
    utc,
)
from trawlhouse.analysis import (
    catches,
    effort,
    explore,
    lengths,
    positions,
    sketches,
    vessels,
)


def test_catch_rates_include_empty_hauls():
    haul = {"gear": "3100", "longitudestart": 5, "latitudestart": 65, "distance": 2}
    source = landing(
        fishstations=[make_level_row(1, serial, **haul) for serial in (1, 2, 3, 4)],
        catchsamples=[make_level_row(1, 1, 1, commonname="cod", catchweight=16)],
    )
    rates_df = effort.compute_catch_rates(
        effort.load_hauls(source), source["catchsamples"]
    )
    assert collect_sorted_rows(rates_df) == [(2020, "North", "cod", 4, 1, 2.0, 4.0)]


def test_cooccurrence_counts_each_species_pair_once():
    catches_df = make_df(
        "catchsamples",
        *[make_level_row(1, 1, n, commonname=f"species {n:03}") for n in range(100)],
    )
    assert collect_sorted_rows(
        catches.compute_cooccurrence(catches_df),
        "count(*)",
        "max(stations_both)",
        "min(jaccard)",
    ) == [(4950, 1, 1.0)]


def test_unaged_length_classes_use_nearest_class_preferring_shorter_on_ties():
    base_schema = "startyear int, commonname string, length_cm int"
    raised_rows = [
        (2020, "cod", 5, 1.0),
        (2020, "cod", 15, 2.0),
        (2020, "cod", 16, 4.0),
        (2020, "ling", 9, 8.0),
    ]
    age_length_key_df = make_df(
        f"{base_schema}, age int, share double",
        (2020, "cod", 10, 1, 1.0),
        (2020, "cod", 20, 2, 1.0),
    )
    numbers_df = lengths.estimate_numbers_at_age(
        make_df(f"{base_schema}, raised double", *raised_rows), age_length_key_df
    )
    assert collect_sorted_rows(numbers_df, "age", "year_class", "number") == [
        (None, None, 8.0),
        (1, 2019, 3.0),
        (2, 2018, 4.0),
    ]


def test_catch_curves_start_at_modal_age():
    rows = [
        (2020, "cod", age, 1000 * math.exp(-0.4 * age) if age >= 2 else 5.0)
        for age in range(8)
    ]
    numbers_df = make_df(
        "startyear int, commonname string, age int, number double",
        *rows,
        (2020, "cod", None, 9e9),
    )
    expected = (2020, "cod", 2, 6, pytest.approx(0.4), 0, pytest.approx(1), "estimated")
    assert collect_sorted_rows(lengths.fit_catch_curves(numbers_df)) == [expected]


def test_catch_curves_report_standard_error_or_failure_status():
    noisy_counts = 1000 * np.exp(
        -0.5 * np.arange(10) + np.random.default_rng(1).normal(0, 0.15, 10)
    )
    curves = {
        "noisy": noisy_counts,
        "flat": [5.0] * 6,
        "rising": [9.0, 1, 2, 4, 6, 8, 8.5],
        "short": [9.0, 3, 1],
    }
    rows = [
        (2020, name, age, number)
        for name, curve in curves.items()
        for age, number in enumerate(curve)
    ]
    numbers_df = make_df(
        "startyear int, commonname string, age int, number double",
        *rows,
        (2020, "unread", None, 7.0),
    )
    (slope, _), covariance = np.polyfit(
        np.arange(10), np.log(noisy_counts), 1, cov=True
    )
    assert collect_sorted_rows(
        lengths.fit_catch_curves(numbers_df),
        "commonname",
        "status",
        "mortality",
        "std_error",
    ) == [
        ("flat", "not falling", None, None),
        (
            "noisy",
            "estimated",
            pytest.approx(-slope),
            pytest.approx(covariance[0, 0] ** 0.5),
        ),
        ("rising", "not falling", None, None),
        ("short", "too few ages", None, None),
        ("unread", "no ages", None, None),
    ]


def test_biomass_imputes_weight_and_maturity_from_other_years():
    base_schema = "startyear int, commonname string, age int"
    numbers_at_age = [
        (2019, "cod", 3, 10.0),
        (2020, "cod", 3, 20.0),
        (2020, "cod", 4, 5.0),
        (2020, "cod", None, 1.0),
    ]
    fish_rows = [
        (2019, "cod", 3, weight, stage)
        for weight, stage in [(1.0, "1"), (2.0, "2"), (4.0, "4"), (9.0, "3")]
    ]
    fish_rows += [(2020, "cod", 3, 0.0, "5"), (2020, "cod", 4, 6.0, None)]
    fish_df = make_df(
        f"{base_schema}, individualweight double, maturationstage string", *fish_rows
    )
    assert collect_sorted_rows(
        lengths.estimate_biomass_at_age(
            make_df(f"{base_schema}, number double", *numbers_at_age), fish_df
        )
    ) == [
        (2019, "cod", 3, 10, 4, 3, 4, 0.75, 30, 22.5),
        (2020, "cod", 3, 20, 0, 3, 0, 0.75, 60, 45),
        (2020, "cod", 4, 5, 1, 6, 0, None, 30, None),
    ]


def test_call_signal_edges_use_skew_join_for_hot_key(spark):
    columns = ["string(id) AS platform", "string(if(id % 4 = 0, id, 1)) AS callsignal"]
    missions_df = spark.range(0, 40_000, 1, 8).selectExpr(*columns)
    size_configs = (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    )
    with force_shuffle_partitions(), session_settings(
        {f"spark.sql.adaptive.{name}": "10k" for name in size_configs}
    ):
        edges_df = vessels.build_call_signal_edges(missions_df)
        assert sum(edge.b == "1" for edge in edges_df.collect()) == 30_000
    assert "skew=true" in get_executed_plan(edges_df)


def test_length_quantiles_are_within_rank_error_tolerance():
    rng = np.random.default_rng(6)
    samples = {
        "cod": rng.lognormal(-1, 0.4, 20_000),
        "ling": np.array([0.5]),
        "tusk": rng.choice([0.1, 0.2], 99),
    }
    rows = [
        (2020, name, length) for name, sample in samples.items() for length in sample
    ]
    fish_df = make_df(
        "startyear int, commonname string, length double", *rows
    ).repartition(8)
    for _, name, count, *quantiles in collect_sorted_rows(
        lengths.compute_length_quantiles(fish_df)
    ):
        assert count == len(samples[name])
        for probability, length in zip((0.05, 0.5, 0.95), quantiles):
            assert length in samples[name]
            assert (samples[name] < length).mean() <= probability + 0.01
            assert (samples[name] <= length).mean() >= probability - 0.01


def test_sketches_estimate_distinct_keys_despite_duplicates():
    fish_rows = [make_level_row(1, n % 50, None, n) for n in range(30_000)] + [
        make_level_row(None, 1, 1, 1),
        make_level_row(1, None, 1, 1),
    ]
    stations_df = make_df(
        "fishstations",
        make_level_row(1, 1),
        make_level_row(1, 1),
        make_level_row(None, None, startyear=1999),
    )
    sketches_df = sketches.build_year_sketches(
        stations_df, make_df("individuals", *fish_rows, *fish_rows)
    )
    approx_fish_count = pytest.approx(len(fish_rows), rel=0.03)
    assert collect_sorted_rows(sketches.estimate_counts(sketches_df)) == [
        (None, 2, approx_fish_count, 2 * len(fish_rows)),
        (1999, 1, 0, 0),
        (2020, 1, approx_fish_count, 2 * len(fish_rows)),
    ]


@pytest.mark.parametrize("keys", [1000, 1600, 50_000])
def test_sketches_ignore_order_partitioning_and_duplicates(keys):
    fish_df = make_df("individuals", *[make_level_row(1, n, 1, 1) for n in range(keys)])
    input_dfs = [
        fish_df.coalesce(1),
        fish_df.orderBy(-fish_df.serialnumber).coalesce(1),
        fish_df.union(fish_df).repartition(50),
    ]
    estimates = [
        sketches.estimate_counts(sketches.build_year_sketches(df, df))
        for df in input_dfs
    ]
    assert (
        len(
            {
                tuple(collect_sorted_rows(estimate, "stations", "fish"))
                for estimate in estimates
            }
        )
        == 1
    )


def test_nearest_sites_across_the_date_line_and_the_pole():
    sites = [
        (2019, 179.95, 0),
        (2020, -179.95, 0),
        (2019, 0, 89.95),
        (2020, 180, 89.95),
        (2020, 0, 89.95),
    ]
    rows = [
        make_level_row(1, 1, startyear=year, longitudestart=lon, latitudestart=lat)
        for year, lon, lat in sites
    ]
    actual = collect_sorted_rows(
        positions.compute_distance_to_earlier_sites(make_df("fishstations", *rows)),
        "startyear",
        "nearest_km",
    )
    tenth_degree_km = pytest.approx(math.radians(637.1))
    assert actual == [
        (2019, None),
        (2019, None),
        (2020, 0),
        (2020, tenth_degree_km),
        (2020, tenth_degree_km),
    ]


def test_decode_preserves_row_count():
    codes = [
        ("sex", "1", "male"),
        ("sex", "1", "female"),
        ("sex", "1", None),
        ("sex", None, "x"),
        ("fat", "2", "lean"),
    ]
    df = make_df("sex string, id int", ("1", 1), ("2", 2), (None, 3))
    decoded_df = explore.decode(
        df, make_df("reftable string, code string, shortname string", *codes), ["sex"]
    )
    assert collect_sorted_rows(decoded_df) == [
        (None, None, 3),
        ("1", "female", 1),
        ("2", None, 2),
    ]


def test_filters_use_exact_series_codes_and_inclusive_bounds():
    rows = [
        ("11,2", utc(2020, 1, 1)),
        ("1,NA", utc(2020, 1, 1)),
        ("1", utc(2019, 12, 31, 23)),
        ("1", None),
    ]
    df = make_df("cruiseseriescode string, stationstartdate timestamp", *rows)
    assert collect_sorted_rows(
        explore.FacetFilter(cruise_series=[1], started_from=utc(2020, 1, 1)).apply(df)
    ) == [rows[1]]

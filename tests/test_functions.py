"""Test column expressions on valid and malformed values."""

from __future__ import annotations

import math
from datetime import date

import pytest

from tests.support import make_df, collect_sorted_rows, utc
from trawlhouse.functions import geo, numbers, times
from trawlhouse.functions.gear import categorize_gear


def evaluate(column, schema: str, inputs) -> list:
    rows = [
        (index, *(value if isinstance(value, tuple) else (value,)))
        for index, value in enumerate(inputs)
    ]
    return [
        value
        for _, value in collect_sorted_rows(
            make_df(f"place int, {schema}", *rows).select("place", column)
        )
    ]


def assert_evaluates_to(column, schema: str, cases: dict) -> None:
    assert dict(zip(cases, evaluate(column, schema, cases))) == cases


def test_parse_station_time():
    cases = {
        ("2019-03-04Z", "09:19:29.999Z"): utc(2019, 3, 4, 9, 19, 29),
        ("2019-03-04Z", None): utc(2019, 3, 4),
        ("2020-02-29Z", "23:59:59"): utc(2020, 2, 29, 23, 59, 59),
        ("2019-02-29Z", None): None,
        ("2019-03-04", None): None,
        ("2019-03-04Z\n", None): None,
        (" 2019-03-04Z", None): None,
        ("2019-03-04Z", "24:00:00.000Z"): None,
        ("2019-03-04Z", "12:30"): None,
        ("2019-03-04Z", ""): None,
        (None, "12:30:00"): None,
    }
    assert_evaluates_to(
        times.parse_station_time("day", "clock"), "day string, clock string", cases
    )


def test_parse_source_time():
    cases = {
        "Mon, 01 Jan 2025 09:30:00 GMT": utc(2025, 1, 1, 9, 30),
        "Wed, 31 Dec 2025 09:30:00 GMT UTC": utc(2025, 12, 31, 9, 30),
        "2025-01-01T09:30:00Z": utc(2025, 1, 1, 9, 30),
        "2025-01-01T09:30:00.1234569Z": utc(2025, 1, 1, 9, 30, 0, 123456),
        "2025-01-01 09:30:00 UTC": utc(2025, 1, 1, 9, 30),
        "2025-01-01 09:30:00": utc(2025, 1, 1, 9, 30),
        "2025-01-01 09:30:00 UTC UTC": None,
        "2025-01-01T09:30:00": None,
        "Wed, 31 Feb 2025 09:30:00 GMT": None,
        "2025-01-01": None,
        "pending": None,
        None: None,
    }
    assert_evaluates_to(times.parse_source_time("text"), "text string", cases)


def test_parse_date_prefix():
    cases = {
        "2019-03-04Z": date(2019, 3, 4),
        "2019-03-0455": date(2019, 3, 4),
        "2019-02-30": None,
        "2019-3-4": None,
    }
    assert_evaluates_to(times.parse_date_prefix("text"), "text string", cases)


def test_parse_truncated_integer():
    valid_cases = {
        "07": 7,
        "3.7": 3,
        "-3.7": -3,
        " 12 ": 12,
        "1e2": 100,
        "2147483647.9": 2147483647,
    }
    invalid_cases = dict.fromkeys(
        ["2147483648", "4b", "4d", "NaN", "Infinity", "1e999", "0,4", "", None]
    )
    assert_evaluates_to(
        numbers.parse_truncated_integer("text"),
        "text string",
        valid_cases | invalid_cases,
    )


def test_length_class_rounds_half_millimetres_up():
    cases = {
        float(f"{centimetres}95e-4"): centimetres + 1 for centimetres in range(300)
    }
    assert_evaluates_to(
        numbers.length_class("metres"),
        "metres double",
        cases | {0.29: 29, 0.57: 57, 0.5794: 57, 0.0001: 0},
    )


def test_deterministic_sum_is_exact_regardless_of_row_order():
    weights = [0.1 * number for number in range(1, 2000)]
    weights_df = make_df("kg double", *[(weight,) for weight in [*weights, None]])
    for df in (
        weights_df,
        weights_df.orderBy(-weights_df.kg),
        weights_df.repartition(7),
    ):
        assert collect_sorted_rows(df.select(numbers.deterministic_sum("kg"))) == [
            (math.fsum(weights),)
        ]
    assert collect_sorted_rows(
        make_df("kg double", (1e300,), (1.0,)).select(numbers.deterministic_sum("kg"))
    ) == [(1e300,)]


def test_key_hash_distinguishes_null_positions():
    assert (
        len(
            set(
                evaluate(
                    numbers.key_hash(["a", "b"]), "a int, b int", [(1, None), (None, 1)]
                )
            )
        )
        == 2
    )


def test_categorize_gear():
    mapped_cases = {
        "1100": "Water samplers",
        "4400": "Scrapes",
        "3300": "Bottom trawls",
        "5300": "Traps",
        "9000": "Other",
    }
    unmapped_cases = {"2600": "26", "0579": "05", "9100": "91", "ab12": "ab"}
    invalid_length_cases = dict.fromkeys(["310", "31000", "", None], "Other")
    assert_evaluates_to(
        categorize_gear("code"),
        "code string",
        mapped_cases | unmapped_cases | invalid_length_cases,
    )


def test_is_valid_position():
    cases = {
        (180, 90): True,
        (0, 1): True,
        (0, 0): False,
        (181, 0): False,
        (5, -91): False,
    }
    assert_evaluates_to(geo.is_valid_position("x", "y"), "x double, y double", cases)


def test_great_circle_km():
    km_per_degree = math.radians(geo.EARTH_RADIUS_KM)
    point_pairs = [
        (5, 60, 5, 60),
        (179.5, 0, -179.5, 0),
        (0, 89.5, 180, 89.5),
        (10, 20, -170, -20),
        (None, 1, 2, 3),
    ]
    distances = evaluate(
        geo.great_circle_km("a", "b", "c", "d"),
        "a double, b double, c double, d double",
        point_pairs,
    )
    assert distances == [
        0,
        pytest.approx(km_per_degree),
        pytest.approx(km_per_degree),
        pytest.approx(180 * km_per_degree),
        None,
    ]

"""Generate a random synthetic landing folder with low-cardinality keys that are often null and mostly duplicated."""

from __future__ import annotations

import random
from pathlib import Path

from tests.source import (
    PAST_HTTP_DATE,
    FUTURE_HTTP_DATE,
    make_response,
    make_bounding_box,
    make_level_row,
    make_listing_pages,
    make_manifest_row,
    make_listing_page,
    make_reference_responses,
)
from tests.support import append_to_landing, utc


def write_messy_landing_tables(folder: Path, seed: int) -> None:
    rng = random.Random(seed)
    _write_level_tables(folder, rng)
    _write_delivery_tables(folder, rng)
    append_to_landing(folder, "reference_documents", *make_reference_responses())
    append_to_landing(
        folder,
        "area_polygons",
        (1, "North", [make_bounding_box(0, 60, 5, 70)]),
        (2, "East", [make_bounding_box(0, 0, 9, 70)]),
    )


def _pick_random_values(rng: random.Random, **choices) -> dict:
    return {name: rng.choice([*options, None]) for name, options in choices.items()}


def _write_level_tables(folder: Path, rng: random.Random) -> None:
    def generate_rows(count: int, depth: int, **choices) -> list[dict]:
        keys = [
            [rng.choice([1, 1, 1, 2, 2, 3, None, 4 + n]) for _ in range(depth)]
            for n in range(count)
        ]
        rows = [
            make_level_row(
                *key,
                startyear=rng.choice([2019, 2020, 2020]),
                **_pick_random_values(rng, **choices),
            )
            for key in keys
        ]
        return rows + rows[::7]

    labels = {"cruise": ["C1"], "platformname": ["Tern"], "missiontypename": ["Survey"]}
    missions = generate_rows(20, 1, **labels) + generate_rows(
        25, 1, platform="abcdefghijkl", callsignal="ABCDEFGHIJKLMNOPQRST"
    )
    append_to_landing(
        folder,
        "missions",
        *[row | {"mission_seq": 3 * index} for index, row in enumerate(missions)],
    )
    coordinates = {
        "longitudestart": [0, 5, 5.1, 5.3, -0.1, 180, -179.9, 200],
        "latitudestart": [0, 65, 65.1, -0.1, 89.99],
    }
    times = {
        "stationstartdate": ["2020-01-01Z", "2020-01-02Z", "soon"],
        "stationstarttime": ["00:10:00", "9"],
    }
    append_to_landing(
        folder,
        "fishstations",
        *generate_rows(
            200, 2, gear=["3100", "1"], distance=[0, 1.5, 2], **coordinates, **times
        ),
    )
    species_names = [
        "cod",
        "Cod",
        "cod ",
        "",
        "\N{FISH}",
        "\N{FULLWIDTH LATIN SMALL LETTER A}",
    ]
    append_to_landing(
        folder,
        "catchsamples",
        *generate_rows(
            100,
            3,
            commonname=species_names,
            catchweight=[-1, 0, 2, 7.5],
            catchcount=[0, 3, 900],
        ),
    )
    measurements = {
        "length": [0, 0.1, 0.104, 0.12, 0.14, 0.3, 3, 45],
        "individualweight": [0, 0.011, 0.023, 0.37],
    }
    append_to_landing(
        folder,
        "individuals",
        *generate_rows(400, 4, preferredagereading=[1, 2], sex="12", **measurements),
    )
    append_to_landing(
        folder,
        "agedeterminations",
        *generate_rows(200, 5, age=[-1, 0, 1, 2, 3], readability="12"),
    )


def _write_delivery_tables(folder: Path, rng: random.Random) -> None:
    years = range(1980, 2025)
    extra_pages = [
        make_listing_page(("Survey", year, "Tern_007"), 2)
        for year in rng.sample(years, 10)
    ]
    append_to_landing(
        folder,
        "listing_documents",
        *make_listing_pages(*rng.sample(years, 38)),
        *extra_pages,
    )
    responses = [
        make_response(
            response_id,
            rng.choice(years),
            rng.choice(
                [PAST_HTTP_DATE, PAST_HTTP_DATE, FUTURE_HTTP_DATE, "pending", ""]
            ),
            rng.choice([200, 200, 200, 404]),
            delivery=rng.choice("112"),
            received_at=utc(2026, 9, 1, rng.randrange(2)),
        )
        for response_id in range(150)
    ]
    append_to_landing(folder, "delivery_responses", *responses, *responses[::5])
    key_overrides = [{}] * 6 + [
        {"delivery": "2"},
        {"platform": None},
        {"missiontype": "", "platform": "", "delivery": ""},
    ]
    value_choices = {
        "modified": [PAST_HTTP_DATE, PAST_HTTP_DATE, None, ""],
        "format_version": [""],
    }
    manifest_rows = [
        make_manifest_row(
            rng.choice(years),
            **rng.choice(key_overrides),
            **_pick_random_values(rng, **value_choices),
        )
        for _ in range(60)
    ]
    append_to_landing(folder, "stored_manifest", *manifest_rows)

"""Test the generic operators against brute-force results on inputs with hot keys, ties and nulls."""

from __future__ import annotations

import random
import statistics
from collections import defaultdict
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tests.source import make_bounding_box, make_ring
from tests.support import (
    make_df,
    force_shuffle_partitions,
    collect_sorted_rows,
    session_settings,
)
from trawlhouse.operators import ordered
from trawlhouse.operators.columns import drop_empty_columns
from trawlhouse.operators.components import connected_components
from trawlhouse.operators.joins import (
    full_join,
    has_hot_key,
    join_on,
    merge_by_key,
    count_by_key,
)
from trawlhouse.operators.nearest import nearest_earlier
from trawlhouse.operators.ordered import exact_median, running_total
from trawlhouse.operators.polygons import locate_points, polygon_index, polygon_areas


class TestJoins:
    @pytest.fixture
    def parents(self):
        return make_df(
            "a int, b int, p string",
            (1, None, "p1"),
            (1, None, "p2"),
            (None, 1, "p3"),
            (None, None, "p4"),
        )

    @pytest.fixture
    def children(self):
        return make_df(
            "a int, b int, c string", (1, None, "c1"), (None, None, "c2"), (0, 0, "c3")
        )

    @pytest.mark.parametrize("hot_parents", [False, True])
    def test_full_join_is_null_safe_per_column_and_keeps_unmatched_rows(
        self, parents, children, hot_parents
    ):
        assert collect_sorted_rows(
            full_join(parents, children, ["a", "b"], hot_parents), "a", "b", "p", "c"
        ) == [
            (None, None, "p4", "c2"),
            (None, 1, "p3", None),
            (0, 0, None, "c3"),
            (1, None, "p1", "c1"),
            (1, None, "p2", "c1"),
        ]

    @pytest.mark.parametrize("hot_side", ["parents", "children"])
    def test_full_join_splits_skewed_key_across_partitions(self, spark, hot_side):
        ids_df = spark.range(600_000, numPartitions=16)
        uniform_df = ids_df.selectExpr("id AS a", "int(NULL) AS b")
        skewed_df = ids_df.selectExpr(
            "if(id % 3 = 0, 0, id) AS a", "int(NULL) AS b", "xxhash64(id) AS payload"
        )
        parents, children = (
            (skewed_df, uniform_df)
            if hot_side == "parents"
            else (uniform_df, skewed_df)
        )
        small_partition_conf = {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        }
        with force_shuffle_partitions(), session_settings(small_partition_conf):
            joined_df = full_join(
                parents, children, ["a", "b"], hot_parents=hot_side == "parents"
            )
            # Spark detects skew by size in bytes, so use the payload to keep it from being pruned before the shuffle.
            partition_stats_df = joined_df.groupBy(spark_partition_id()).agg(
                count("*"), F.max("payload")
            )
            partition_sizes = [
                row_count for _, row_count, _ in partition_stats_df.collect()
            ]
        assert sum(partition_sizes) == 799_999
        assert max(partition_sizes) < 60_000

    def test_detects_hot_keys(self, spark):
        df = spark.range(5_000_000).selectExpr(
            "id AS even", "if(id % 100 = 0, NULL, id) AS skewed"
        )
        assert has_hot_key(df, ["skewed"])
        assert not has_hot_key(df, ["even"])

    def test_matches_int_and_bigint_join_keys(self, parents):
        bigint_df = make_df("a bigint, b bigint", (1, None))
        assert collect_sorted_rows(
            join_on(parents, bigint_df, ["a", "b"], "semi"), "p"
        ) == [("p1",), ("p2",)]

    def test_rejects_overlapping_non_key_columns(self, parents):
        with pytest.raises(ValueError, match="'p'"):
            join_on(parents, parents, ["a", "b"])

    def test_count_by_key_and_merge_by_key(self, parents, children):
        counts_df = count_by_key(["a"], up=parents, down=children)
        labels_df = make_df("a int, label string", (None, "none"), (7, "seven"))
        assert collect_sorted_rows(merge_by_key([counts_df, labels_df], ["a"])) == [
            (None, 2, 1, "none"),
            (0, 0, 1, None),
            (1, 2, 1, None),
            (7, None, None, "seven"),
        ]


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_running_total_carries_across_blocks(kind):
    rng = random.Random(1)
    numbers = [*rng.sample(range(-(10**6), 10**6), 600), *range(2**62, 2**62 + 50)]
    ids = sorted(map(str if kind == "string" else int, numbers))
    rows = [
        (rng.choice(["hot", "hot", "hot", "cold", None]), row_id, rng.randrange(5))
        for row_id in ids
    ]
    df = make_df(f"g string, id {kind}, w int", *rng.sample(rows, len(rows)))
    with force_shuffle_partitions():
        result = collect_sorted_rows(
            running_total(df, ["g"], ["id"], "total", weight="w"), "g", "id", "total"
        )
    for group in ("hot", "cold", None):
        assert [total for g, _, total in result if g == group] == list(
            accumulate(w for g, _, w in rows if g == group)
        )


def test_exact_median():
    rng = random.Random(2)
    groups = {
        "hot": [rng.random() for _ in range(1000)],
        "odd": [rng.random() for _ in range(7)],
        "tied": [1.0, 2.0, 2.0, 2.0, 9.0, 9.0],
        "split": [1.0, 1.0, 4.0, 4.0],
        None: [5.0],
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    with force_shuffle_partitions():
        result = collect_sorted_rows(
            exact_median(make_df("g string, v double", *rows), ["g"], "v")
        )
    assert {g: (n, median) for g, n, median in result} == {
        g: (len(v), statistics.median(v)) for g, v in groups.items()
    }


def contains_point(rings: list, x: float, y: float) -> bool:
    x, y, crossings = Fraction(x), Fraction(y), 0
    for ring in rings:
        for (x1, y1), (x2, y2) in pairwise(
            (Fraction(p["x"]), Fraction(p["y"])) for p in ring
        ):
            in_edge_bounds = min(x1, x2) <= x <= max(x1, x2) and min(
                y1, y2
            ) <= y <= max(y1, y2)
            if in_edge_bounds and (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1):
                return True
            crossings += (y1 > y) != (y2 > y) and x < x1 + (x2 - x1) * (y - y1) / (
                y2 - y1
            )
    return crossings % 2 == 1


def test_locate_points_matches_exact_arithmetic():
    polygons = [
        (
            1,
            "with hole",
            [make_bounding_box(0, 0, 4, 4), make_bounding_box(1, 1, 3, 3)[::-1]],
        ),
        (2, "in the hole", [make_bounding_box(1, 1, 2, 2)]),
        (3, "concave neighbour", [make_ring((4, 0), (8, 0), (5, 1.5), (8, 4), (4, 4))]),
        (
            4,
            "overlapping, in two pieces",
            [make_ring((3, 3), (7, 5), (2, 6)), make_bounding_box(-2, -2, -1, -1)],
        ),
        (5, "beyond the pole", [make_bounding_box(0, 85, 1, 120)]),
        (6, "without rings", []),
    ]
    points = [(x / 4, y / 4) for x in range(-10, 36) for y in range(-10, 28)] + [
        (0.5, 100),
        (0.5, 130),
        (1e300, 1e300),
    ]
    index = polygon_index(make_df("area_polygons", *reversed(polygons)))
    actual = collect_sorted_rows(
        locate_points(make_df("x double, y double", *points), index, "x", "y", "area")
    )
    expected_areas = [
        next(
            (name for _, name, rings in polygons if contains_point(rings, *point)), None
        )
        for point in points
    ]
    assert {(x, y): area for x, y, area in actual} == dict(zip(points, expected_areas))
    assert len(actual) == len(points)


def test_connected_components_of_chains_stars_and_isolated_nodes():
    chain = random.Random(3).sample(range(200), 200)
    edges = [(0, a, b) for a, b in pairwise(chain)] + [
        (0, 300, leaf) for leaf in range(301, 400)
    ]
    edges += [(0, 500, 500), (0, 301, 300), (1, 0, 300)]
    nodes = [(0, node) for node in (*chain, *range(300, 400), 500, 501)] + [
        (1, 0),
        (1, 1),
        (1, 300),
    ]
    components_df = connected_components(
        make_df("g int, node int", *nodes),
        make_df("g int, a int, b int", *edges),
        ["g"],
    )
    members = defaultdict(list)
    for group, node, component in collect_sorted_rows(
        components_df, "g", "node", "component"
    ):
        members[group, component].append(node)
    expected = [list(range(200)), list(range(300, 400)), [500], [501], [0, 300], [1]]
    assert sorted(members.values()) == sorted(expected)


@pytest.mark.parametrize("points_per_cube", [10**6, 12])
def test_nearest_earlier_in_sparse_and_dense_regions(points_per_cube):
    rng = np.random.default_rng(4)
    positions = np.vstack(
        [
            rng.uniform(-90, 90, (300, 3)),
            rng.normal(0, 1, (400, 3)),
            np.full((50, 3), 7.0),
        ]
    )
    times = rng.integers(2000, 2006, len(positions))
    rows = [
        (point_id, *position, time)
        for point_id, (position, time) in enumerate(zip(positions, times))
    ]
    points_df = make_df("id int, x double, y double, z double, t int", *rows)
    actual = dict(
        collect_sorted_rows(
            nearest_earlier(points_df, ["id"], "t", 20, points_per_cube)
        )
    )
    pairwise_distances = np.linalg.norm(positions[:, None] - positions, axis=2)
    min_distances = np.where(times < times[:, None], pairwise_distances, np.inf).min(
        axis=1
    )
    assert actual == pytest.approx(
        {
            point_id: distance
            for point_id, distance in enumerate(min_distances)
            if distance <= 20
        }
    )


def test_drop_empty_columns():
    df = make_df(
        "startyear int, blank string, once int, never int",
        (2020, "", 0, None),
        (2021, "", None, None),
    )
    pruned_tables, report_df = drop_empty_columns({"t": df})
    assert collect_sorted_rows(pruned_tables["t"]) == [(2020, "", 0), (2021, "", None)]
    assert collect_sorted_rows(report_df.drop("table_name")) == [
        ("blank", 2, True, 0),
        ("never", 0, False, 2),
        ("once", 1, True, 1),
        ("startyear", 2, True, 0),
    ]


def test_polygon_areas_match_numerical_integration():
    shapes = {
        "globe": [make_bounding_box(-180, -90, 180, 90)],
        "hole and island": [
            make_bounding_box(0, 60, 10, 70),
            make_bounding_box(1, 61, 5, 65.01),
            make_bounding_box(2, 62, 3, 63),
            make_bounding_box(20, -5, 21, 5),
        ],
        "crossing rings": [
            make_ring((0, 50), (9, 50.3), (4, 71.77)),
            make_ring((1, 65), (3, 40), (12, 55)),
        ],
        "bow tie": [make_ring((0, 70), (8, 80.01), (0, 80.01), (6, 70))],
    }

    def integrate_area(rings: list[list[dict]], steps: int = 200_000) -> float:
        edges = np.radians(
            [
                (a["x"], a["y"], b["x"], b["y"])
                for ring in rings
                for a, b in pairwise(ring)
            ]
        )
        x1, y1, x2, y2 = edges[edges[:, 1] != edges[:, 3]].T
        bounds, step = np.linspace(y1.min(), y1.max(), steps + 1, retstep=True)
        y = bounds[:-1, None] + step / 2
        crossings = np.sort(
            np.where((y1 > y) != (y2 > y), x1 + (x2 - x1) * (y - y1) / (y2 - y1), 9),
            axis=1,
        )
        widths = np.diff(crossings, axis=1)[:, ::2].sum(axis=1)
        return 6371**2 * step * (widths * np.cos(y[:, 0])).sum()

    polygons = [
        (polygon_id, name, rings)
        for polygon_id, (name, rings) in enumerate(shapes.items())
    ]
    actual = dict(
        polygon_areas(
            polygon_index(make_df("area_polygons", *polygons, (9, *polygons[-1][1:])))
        ).collect()
    )
    expected = {
        name: integrate_area(rings) * (2 if name == "bow tie" else 1)
        for name, rings in shapes.items()
    }
    assert actual == pytest.approx(expected, rel=1e-4)
    assert actual["globe"] == pytest.approx(4 * np.pi * 6371**2, rel=1e-12)


def test_block_count_can_exceed_max_quantiles(spark, monkeypatch):
    monkeypatch.setattr(ordered, "_MAX_QUANTILES", 10)
    values_df = spark.range(-2000, 8000).selectExpr("id * abs(id) AS value")
    blocks = [
        block
        for _, block in collect_sorted_rows(
            ordered.with_quantile_block(values_df, "value", "block", 200)
        )
    ]
    assert (
        blocks == sorted(blocks)
        and len(set(blocks)) >= 200
        and max(map(blocks.count, set(blocks))) < 400
    )

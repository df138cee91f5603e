"""In densely sampled areas, few points need to search beyond their neighbours on the space-filling curve."""

from __future__ import annotations

from unittest import mock

import numpy as np
import pytest

from tests.support import make_df, collect_sorted_rows
from trawlhouse.operators import nearest


def test_most_dense_points_resolve_exactly_without_searching_grid_cells():
    rng = np.random.default_rng(7)
    positions = np.column_stack(
        [rng.uniform(-30, 30, (12_000, 2)), np.full(12_000, 3.3)]
    )
    times = rng.integers(2000, 2030, len(positions))
    rows = [
        (point_id, *position, time)
        for point_id, (position, time) in enumerate(zip(positions, times))
    ]
    points_df = make_df("id int, x double, y double, z double, t int", *rows)
    with mock.patch.object(nearest, "_visit", wraps=nearest._visit) as visit_spy:
        actual = dict(
            collect_sorted_rows(nearest.nearest_earlier(points_df, ["id"], "t", 20))
        )
    first_probes_df = visit_spy.call_args_list[0].args[0]
    assert 0 < first_probes_df.select("id").distinct().count() < len(positions) / 2
    expected = {
        point_id: np.linalg.norm(positions[times < time] - position, axis=1).min()
        for point_id, (position, time) in enumerate(zip(positions, times))
        if time > 2000
    }
    assert actual == pytest.approx(expected)

"""Test that the bucket count scales with the row count, keeping rows per task bounded."""

from __future__ import annotations

import json
import math

from tests.test_dealing import make_skewed_landing
from trawlhouse.sources import bucketed_levels


def test_bucket_count_scales_with_row_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(bucketed_levels, "BUCKET_ROWS", 50)
    levels = make_skewed_landing().levels()
    bucketed_levels.write_bucketed_levels(levels, str(tmp_path))
    required_buckets = math.ceil(
        (levels.individuals.count() + levels.agedeterminations.count()) / 50
    )
    for name in ("individuals", "agedeterminations"):
        num_buckets = json.loads((tmp_path / name / "_buckets.json").read_text())[
            "buckets"
        ]
        assert num_buckets == max(
            required_buckets, spark.sparkContext.defaultParallelism
        )

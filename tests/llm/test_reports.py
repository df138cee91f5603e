"""Tests for the built-in reports on the sample corpus, checked against plain Python computations."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest
from tests.support import get_data_folder, collect_sorted_rows
from trawlhouse.llm import queries


def sample(table: str, *columns: str) -> list[list]:
    rows = pq.read_table(
        f"{get_data_folder()}/{table}.parquet", columns=list(columns)
    ).sort_by(columns[0])
    return list(rows.to_pydict().values())


def map_indices_to_ids(ids: list[int], cluster_rows: list[tuple]) -> list[tuple]:
    return [
        (ids[index], links, ids[min_index], index == min_index)
        for index, links, min_index in cluster_rows
    ]


def test_line_dedup_keeps_only_first_occurrence(spark):
    expected, seen = [], set()
    for doc_id, text in zip(*sample("documents", "doc_id", "text")):
        lines = [
            line
            for line in dict.fromkeys((text or "").split("\n"))
            if line.strip() and line not in seen
        ]
        seen.update(lines)
        expected.append((doc_id, lines))
    actual = collect_sorted_rows(
        queries.deduplicated_lines(spark, get_data_folder()), "doc_id", "text"
    )
    assert [
        (doc_id, list(filter(str.strip, (text or "").split("\n"))))
        for doc_id, text in actual
    ] == expected


def test_quality_scores_cover_all_documents_and_mostly_match_labels(spark):
    scored_rows = collect_sorted_rows(queries.quality_scores(spark, get_data_folder()))
    assert [doc_id for doc_id, _, _ in scored_rows] == sample("documents", "doc_id")[0]
    assert all(
        0 <= score <= 1 and keep == (score >= 0.5) for _, score, keep in scored_rows
    )
    predictions = {doc_id: keep for doc_id, _, keep in scored_rows}
    accuracy = np.mean(
        [
            predictions[doc_id] == label
            for doc_id, label in zip(*sample("labels", "doc_id", "quality"))
        ]
    )
    assert accuracy == pytest.approx(1, abs=0.05)

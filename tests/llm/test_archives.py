"""Tests for WARC round trips and the global ordering of the capture index. All pages are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import (
    get_data_folder,
    make_df,
    force_shuffle_partitions,
    collect_sorted_rows,
    utc,
)
from trawlhouse.errors import TrawlhouseError
from trawlhouse.llm.__main__ import main
from trawlhouse.llm.capture_index import index_captures, merge_sorted, url_key
from trawlhouse.llm.warc import to_arrow_uri, read_archives, write_archives


def write_test_archives(folder, rows: list[tuple]) -> list[tuple]:
    pages = with_conflicting_columns(
        make_df("page_id long, url string, html string, seen timestamp", *rows)
    )
    return collect_sorted_rows(write_archives(pages, str(folder), col("seen")))


@given(st.lists(st.lists(st.integers(0, 20)).map(sorted), max_size=12))
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(merge_sorted(runs)) == sorted(item for run in runs for item in run)


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://me@WWW.Example.com:443/A/?y=2&x=1#top", "com,example)/a?x=1&y=2"),
        ("http://blog.example.org:8080", "org,example,blog:8080)/"),
        ("not a url?", "not a url)/"),
        (None, ""),
    ],
)
def test_url_key_canonicalizes_urls(url, key):
    assert url_key(url) == key


@given(st.text("ab:/?#@.\n1[", max_size=15))
def test_url_key_accepts_arbitrary_text(url):
    assert bool(url_key(url)) == bool(url)


def test_edge_case_pages_round_trip_and_duplicate_payloads_become_revisits(
    spark, tmp_path
):
    large_html = "é" * 500
    small_html = "é" * 499 + "x"
    captured_at = utc(2026, 9, 1, 12, 0, 0, 250)
    rows = [
        (page_id, f"http://example.com/{page_id}", large_html, captured_at)
        for page_id in (1, 5, 5, 3, None)
    ]
    rows += [
        (10, "http://example.com/é", small_html, captured_at),
        (11, None, small_html, captured_at),
        (12, "", None, None),
    ]
    rows += [
        (13, "a b\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n\x00", captured_at),
        (14, "x", generate_text(1, 100_000), captured_at),
    ]
    folder = tmp_path / "new archives"
    assert sum(count for _, count in write_test_archives(folder, rows)) == len(rows)
    records = read_archives(spark, str(folder)).toArrow().to_pylist()
    payload_by_id = {record["page_id"]: record["payload"] for record in records}
    payloads = [
        (r["page_id"], payload_by_id[r["refers_to"] or r["page_id"]]) for r in records
    ]
    assert Counter(payloads) == Counter(
        (page_id, (html or "").encode()) for page_id, _, html, _ in rows
    )
    assert {
        (r["page_id"], r["refers_to"]) for r in records if r["record_type"] == "revisit"
    } == {(1, 5), (3, 5)}
    for record, (_, payload) in zip(records, payloads):
        assert (record["payload_bytes"], record["payload_digest"]) == (
            len(payload),
            hashlib.sha1(payload).hexdigest(),
        )
        gzip_member = (folder / record["file"]).read_bytes()[record["offset"] :][
            : record["length"]
        ]
        assert gzip.decompress(gzip_member).startswith(
            f"WARC/1.1\r\nWARC-Type: {record['record_type']}\r\n".encode()
        )
    captures = {
        record["page_id"]: (record["url"], record["captured_at"]) for record in records
    }
    assert [captures[11], captures[12], captures[13]] == [
        (None, captured_at),
        ("", utc(1970, 1, 1)),
        ("a%20b%0D%0AWARC-Type:%20x", captured_at),
    ]
    with pytest.raises(FileExistsError):
        write_test_archives(folder, rows)


@pytest.mark.parametrize("fault", ["ends inside", "does not match"])
def test_reading_corrupt_archive_raises(spark, tmp_path, fault):
    ((name, _),) = write_test_archives(
        tmp_path, [(1, "http://example.com", "some page", None)]
    )
    original = (tmp_path / name).read_bytes()
    # The file is corrupted on purpose.
    corrupted = (
        original[:-9]
        if fault == "ends inside"
        else gzip.compress(gzip.decompress(original).replace(b"some", b"same"))
    )
    (tmp_path / name).write_bytes(corrupted)
    with pytest.raises(PythonException, match=fault):
        read_archives(spark, str(tmp_path)).collect()


def test_index_is_globally_sorted_when_hot_url_spans_range_partitions(spark, tmp_path):
    rng = random.Random(1)
    urls = [
        None,
        *(f"http://site{index % 7}.example.com/{index}" for index in range(40)),
    ]
    urls += ["http://www.busy.org/"] * 40
    rows = [
        (page_id, rng.choice(urls), "page", utc(2026, 1, rng.randint(1, 9)))
        for page_id in range(600)
    ]
    with force_shuffle_partitions():
        write_test_archives(tmp_path, rows)
        actual = collect_sorted_rows(
            index_captures(spark, str(tmp_path), run_captures=25),
            "position",
            "page_id",
            "capture_number",
        )
    capture_counts, expected = Counter(), []
    for key, _, page_id in sorted(
        (url_key(url), captured_at, page_id) for page_id, url, _, captured_at in rows
    ):
        capture_counts[key] += 1
        expected.append((len(expected), page_id, capture_counts[key]))
    assert actual == expected


def test_empty_input_produces_no_files_and_empty_index(spark, tmp_path):
    assert write_test_archives(tmp_path, []) == []
    assert index_captures(spark, str(tmp_path)).collect() == []


def test_report_includes_every_page(spark, tmp_path):
    pages = pq.read_table(f"{get_data_folder()}/pages.parquet").to_pylist()
    expected = [
        (
            p["page_id"],
            len(p["html"].encode()),
            hashlib.sha1(p["html"].encode()).hexdigest(),
        )
        for p in pages
    ]
    main(["archived_captures", get_data_folder(), str(tmp_path / "report")])
    report = spark.read.parquet(str(tmp_path / "report"))
    assert collect_sorted_rows(
        report, "page_id", "payload_bytes", "payload_digest"
    ) == sorted(expected)


def test_non_streamable_uri_fails_fast(spark):
    assert to_arrow_uri("s3a://made-up/crawl%201") == "s3://made-up/crawl%201"
    with pytest.raises(TrawlhouseError, match="cannot be streamed"):
        read_archives(spark, "wasbs://made-up/crawl")
    with pytest.raises(TrawlhouseError, match="cannot be streamed"):
        write_archives(
            make_df("page_id long, url string, html string"),
            "ftp://made-up/crawl",
            lit(utc(2020, 1, 1)),
        )

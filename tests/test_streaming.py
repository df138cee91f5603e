"""Tests for streaming across micro-batches and restarts, with late and duplicate rows. Malformed bodies are synthetic."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from tests.source import (
    FUTURE_HTTP_DATE,
    make_response,
    make_document,
    make_level_row,
    landing,
    make_manifest_row,
    make_simple_document,
)
from tests.support import make_df, append_to_landing, collect_sorted_rows, utc
from trawlhouse import Landing, Lookups, Store
from trawlhouse.store import Snapshot
from trawlhouse.store.files import Location
from trawlhouse.streaming import deliveries, documents, sink, stations


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


@pytest.fixture
def stream(spark, tmp_path):
    return lambda table: Landing(spark, str(tmp_path)).stream(table, files_per_batch=1)


def make_dated_station(
    serial: int | None, start_date: str, start_time: str | None = None, **columns
) -> dict:
    return make_level_row(
        1,
        serial,
        stationstartdate=f"{start_date}Z",
        stationstarttime=start_time,
        **columns,
    )


def test_documents_are_ingested_exactly_once(store, stream, tmp_path):
    append_to_landing(
        tmp_path,
        "survey_documents",
        make_simple_document(1, 2020),
        make_simple_document(1, 2020),
        make_document(2, 2020, "<cut"),
    )
    documents.ingest_documents(stream("survey_documents"), store).awaitTermination()
    append_to_landing(
        tmp_path,
        "survey_documents",
        make_simple_document(1, 2020),
        make_document(2, 2020, "<cut"),
        make_simple_document(3, 1990),
    )
    documents.ingest_documents(stream("survey_documents"), store).awaitTermination()
    assert collect_sorted_rows(store.read("individuals"), "doc_id", "startyear") == [
        (1, 2020),
        (3, 1990),
    ]
    assert collect_sorted_rows(store.read("quarantine"), "doc_id", "body") == [
        (2, "<cut")
    ]


def test_late_document_renumbers_missions_only_in_its_year(store, stream, tmp_path):
    def run_stream():
        documents.refresh_years(
            stream("survey_documents"), Lookups.from_landing(landing()), store
        ).awaitTermination()

    append_to_landing(
        tmp_path,
        "survey_documents",
        make_simple_document(5, 2020),
        make_simple_document(6, 2021),
        make_simple_document(7, 1800),
    )
    run_stream()
    paths_before = store.snapshot().paths("indall", [2021])
    append_to_landing(
        tmp_path,
        "survey_documents",
        make_simple_document(4, 2020),
        make_simple_document(6, 2021),
        make_document(8, 2021, None),
    )
    run_stream()
    assert collect_sorted_rows(store.read("indall"), "missionid", "missionnumber") == [
        ("2020_1", 4),
        ("2020_2", 5),
        ("2021_1", 6),
    ]
    assert collect_sorted_rows(store.read("filesize", [2020]), "filesize") == [
        (2 * len(make_simple_document(4, 2020)[3]),)
    ]
    assert store.snapshot().paths("indall", [2021]) == paths_before


def test_stale_response_does_not_overwrite_newer_status(store, stream, tmp_path):
    append_to_landing(
        tmp_path, "delivery_responses", make_response(5, 2020), make_response(6, 2021)
    )
    append_to_landing(
        tmp_path,
        "delivery_responses",
        make_response(9, 2020, status=500, received_at=utc(2020, 1, 1)),
    )
    append_to_landing(
        tmp_path,
        "delivery_responses",
        make_response(7, 2021, status=404),
        make_response(6, 2021),
    )
    deliveries.track_deliveries(stream("delivery_responses"), store).awaitTermination()
    assert collect_sorted_rows(
        store.read("delivery_status"), "response_id", "outcome"
    ) == [(5, "available"), (7, "unavailable")]


def count_rewritten_rows(store: Store, name: str, before: Snapshot) -> int:
    new_paths = set(store.snapshot().paths(name)) - set(before.paths(name))
    return store.spark.read.parquet(*new_paths).count()


def test_late_response_rewrites_only_its_bucket(store, stream, tmp_path):
    append_to_landing(
        tmp_path,
        "delivery_responses",
        *[make_response(n, 2020, delivery=str(n)) for n in range(400)],
    )
    deliveries.track_deliveries(
        stream("delivery_responses"), store, buckets=16
    ).awaitTermination()
    before = store.snapshot()
    append_to_landing(
        tmp_path,
        "delivery_responses",
        make_response(999, 2020, status=404, delivery="7"),
    )
    deliveries.track_deliveries(stream("delivery_responses"), store).awaitTermination()
    assert collect_sorted_rows(
        store.read("delivery_status"), "count(*)", "count_if(status = 404)"
    ) == [(400, 1)]
    assert count_rewritten_rows(store, "delivery_status", before) < 45


def test_late_station_rewrites_only_its_vessel_bucket_in_one_year(
    store, stream, tmp_path
):
    append_to_landing(
        tmp_path,
        "fishstations",
        *[
            make_dated_station(1, f"{year}-06-01", platform=str(n))
            for n in range(200)
            for year in (1990, 2020)
        ],
    )
    stations.track_trips(stream("fishstations"), store, buckets=8).awaitTermination()
    before = store.snapshot()
    append_to_landing(
        tmp_path, "fishstations", make_dated_station(2, "1990-06-02", platform="7")
    )
    stations.track_trips(stream("fishstations"), store).awaitTermination()
    assert collect_sorted_rows(
        store.read("vessel_trips"), "count(*)", "sum(stations)"
    ) == [(400, 401)]
    assert count_rewritten_rows(store, "vessel_trips", before) < 45


def test_late_sample_updates_only_its_state_row(store, stream, tmp_path, monkeypatch):
    monkeypatch.setattr(sink, "MAX_FOLDERS_PER_YEAR", 1)
    append_to_landing(
        tmp_path, "fishstations", *[make_level_row(1, serial) for serial in range(100)]
    )
    for serials in (range(100), [7], [8]):
        append_to_landing(
            tmp_path,
            "catchsamples",
            *[make_level_row(1, serial, 1) for serial in serials],
        )
        query = stations.match_catches(
            stream("fishstations"), stream("catchsamples"), store
        )
        query.awaitTermination()
    assert [
        operator.numRowsUpdated for operator in query.lastProgress.stateOperators
    ] == [1]
    assert (
        store.read("station_catches").count(),
        len(store.snapshot().paths("station_catches")),
    ) == (102, 2)


def test_alerts_are_emitted_exactly_once(store, stream, tmp_path):
    manifest_rows = [
        make_manifest_row(2020, format_version=""),
        make_manifest_row(2020, "other"),
        make_manifest_row(2019, None),
    ]
    non_alerting = [
        make_response(1, 2020),
        make_response(2, 2019, FUTURE_HTTP_DATE),
        make_response(3, 2021, status=404),
        make_response(4, 2020, status=500),
    ]
    alerting = [
        make_response(5, 2020, FUTURE_HTTP_DATE),
        make_response(6, 2020, status=404),
        make_response(7, 2021),
    ]
    append_to_landing(
        tmp_path, "delivery_responses", *non_alerting, *alerting[:2], *alerting[:2]
    )
    append_to_landing(tmp_path, "delivery_responses", *alerting)
    deliveries.emit_alerts(
        stream("delivery_responses"), make_df("stored_manifest", *manifest_rows), store
    ).awaitTermination()
    assert collect_sorted_rows(store.read("change_alerts"), "response_id", "alert") == [
        (5, "modified"),
        (6, "gone"),
        (7, "new"),
    ]


@pytest.fixture(params=["before the commit", "after the commit"])
def crash(request, monkeypatch):
    """Return a runner that fails a stream just before or after its next commit, so Spark replays the batch."""
    original_publish_text = Location.publish_text

    def failing_publish_text(location, text):
        if request.param == "after the commit":
            original_publish_text(location, text)
        raise OSError("power cut")

    def run_with_crash(run_stream):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(Location, "publish_text", failing_publish_text)
            run_stream()

    return run_with_crash


def test_facet_counts_are_correct_after_crash_recovery(store, stream, tmp_path, crash):
    lookups = Lookups.from_landing(landing())

    def run_stream():
        stations.track_facets(
            stream("fishstations"), lookups.gearindex, lookups.polygons, store
        ).awaitTermination()

    append_to_landing(
        tmp_path,
        "fishstations",
        make_dated_station(1, "2020-05-01", gear="3100"),
        make_level_row(1, 2, area="07"),
    )
    crash(run_stream)
    append_to_landing(
        tmp_path,
        "fishstations",
        make_dated_station(
            3, "1990-05-01", gear="3100", longitudestart=5, latitudestart=65
        ),
    )
    run_stream()
    assert collect_sorted_rows(store.read("station_facets")) == [
        ("fdirarea", "7", 1, None, None),
        ("gear", "3100", 2, utc(1990, 5, 1), utc(2020, 5, 1)),
        ("gearcategory", "Bottom trawls", 2, utc(1990, 5, 1), utc(2020, 5, 1)),
        ("icesarea", "North", 1, utc(1990, 5, 1), utc(1990, 5, 1)),
    ]


def test_joined_rows_are_written_exactly_once_regardless_of_arrival_order(
    store, stream, tmp_path, crash
):
    def run_stream():
        stations.match_catches(
            stream("fishstations"), stream("catchsamples"), store
        ).awaitTermination()

    append_to_landing(
        tmp_path,
        "fishstations",
        make_level_row(1, 1, gear="early"),
        make_level_row(1, 9),
    )
    append_to_landing(
        tmp_path,
        "catchsamples",
        make_level_row(1, 1, 1),
        make_level_row(None, None, 2),
        make_level_row(1, 8, 9),
    )
    crash(run_stream)
    append_to_landing(
        tmp_path,
        "fishstations",
        make_level_row(1, 1, gear="late"),
        make_level_row(None, None, gear="late"),
    )
    append_to_landing(tmp_path, "catchsamples", make_level_row(1, 1, 3))
    run_stream()
    joined_rows = collect_sorted_rows(
        store.read("station_catches"), "catchsampleid", "gear"
    )
    assert joined_rows == [
        (1, "early"),
        (1, "late"),
        (2, "late"),
        (3, "early"),
        (3, "late"),
    ]


def test_late_station_merges_two_trips(store, stream, tmp_path):
    def run_and_collect_trips():
        stations.track_trips(stream("fishstations"), store).awaitTermination()
        return collect_sorted_rows(
            store.read("vessel_trips"), "trip_start", "trip_end", "stations"
        )

    first_ts = utc(2020, 1, 1)
    last_ts = utc(2020, 1, 5)
    after_gap_ts = utc(2020, 1, 7, 0, 0, 1)
    invalid_rows = [
        make_dated_station(7, "2020-01-03", platform=None),
        make_dated_station(8, "2020-02-30"),
    ]
    append_to_landing(
        tmp_path,
        "fishstations",
        make_dated_station(None, "2020-01-01"),
        make_dated_station(2, "2020-01-05"),
        make_dated_station(2, "2020-01-05"),
        *invalid_rows,
    )
    assert run_and_collect_trips() == [(first_ts, first_ts, 1), (last_ts, last_ts, 1)]
    late_rows = [
        make_dated_station(3, "2020-01-03", startyear=2019),
        make_dated_station(None, "2020-01-01"),
        make_dated_station(4, "2020-01-07", "00:00:01"),
    ]
    append_to_landing(tmp_path, "fishstations", *late_rows)
    assert run_and_collect_trips() == [
        (first_ts, last_ts, 3),
        (after_gap_ts, after_gap_ts, 1),
    ]


def test_trips_span_year_boundaries_without_rewriting_earlier_years(
    store, stream, tmp_path
):
    append_to_landing(
        tmp_path,
        "fishstations",
        make_dated_station(1, "1990-06-01"),
        make_dated_station(2, "2019-12-31"),
        make_dated_station(3, "2021-01-01"),
    )
    stations.track_trips(stream("fishstations"), store).awaitTermination()
    oldest_partition = [min(store.snapshot().years("vessel_trips"))]
    paths_before = store.snapshot().paths("vessel_trips", oldest_partition)
    for late_row in (
        make_dated_station(4, "2020-01-01"),
        make_dated_station(5, "2020-12-31"),
        make_dated_station(5, "2020-12-31"),
    ):
        append_to_landing(tmp_path, "fishstations", late_row)
    stations.track_trips(stream("fishstations"), store).awaitTermination()
    assert collect_sorted_rows(
        store.read("vessel_trips"), "part div 10000", "stations"
    ) == [(1990, 1), (2020, 2), (2021, 2)]
    assert store.snapshot().paths("vessel_trips", oldest_partition) == paths_before

"""Streaming queries that process a landing folder's available data into a temporary store and return the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from trawlhouse.jobs.compilation import all_years
from trawlhouse.jobs.levels import LEVEL_COUNTS
from trawlhouse.jobs.reports import summarize_missions, count_rows_per_year
from trawlhouse.operators.joins import merge_by_key
from trawlhouse.plans.facts import Lookups
from trawlhouse.sources import registers
from trawlhouse.sources.landing import Landing
from trawlhouse.sources.queries import CHECKED_AT
from trawlhouse.store import Store
from trawlhouse.streaming import deliveries, documents, stations
from trawlhouse.streaming.sink import estimate_bucket_count


def stream_document_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest streamed survey XML and return yearly counts of accepted and rejected documents and stored rows."""
    store = Store.temporary(spark)
    documents.ingest_documents(
        Landing(spark, folder).stream("survey_documents"), store
    ).awaitTermination()
    snapshot = store.snapshot()
    document_stats = (
        snapshot.read("documents")
        .groupBy("data_year")
        .agg(
            expr("count_if(usable) AS documents"),
            expr("count_if(NOT usable) AS rejected"),
            expr("max(fetched_at) AS last_fetched_at"),
        )
    )
    row_counts = count_rows_per_year(snapshot, LEVEL_COUNTS).withColumnRenamed(
        "startyear", "data_year"
    )
    yearly_stats = merge_by_key([document_stats, row_counts], ["data_year"]).fillna(
        0, list(LEVEL_COUNTS)
    )
    return yearly_stats.select(
        "data_year", "documents", "rejected", *LEVEL_COUNTS, "last_fetched_at"
    )


def stream_year_refresh(
    spark: SparkSession, folder: str, last_year: int = CHECKED_AT.year
) -> DataFrame:
    """Refresh the fact tables from the document stream and return each table's row count per mission."""
    landing = Landing(spark, folder)
    store = Store.temporary(spark)
    document_stream = landing.stream("survey_documents")
    lookups = Lookups.from_landing(landing)
    documents.refresh_years(
        document_stream, lookups, store, all_years(last_year)
    ).awaitTermination()
    return summarize_missions(store.snapshot(), "cruiseseriescode")


def stream_delivery_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest status of each delivery from the metadata response stream."""
    landing = Landing(spark, folder)
    store = Store.temporary(spark)
    buckets = estimate_bucket_count(landing["delivery_responses"])
    deliveries.track_deliveries(
        landing.stream("delivery_responses"), store, buckets=buckets
    ).awaitTermination()
    return store.read("delivery_status").drop("part")


def stream_change_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return an alert for each response that indicates a new, modified or removed delivery."""
    landing = Landing(spark, folder)
    store = Store.temporary(spark)
    responses = landing.stream("delivery_responses")
    deliveries.emit_alerts(
        responses, landing["stored_manifest"], store
    ).awaitTermination()
    return store.read("change_alerts")


def stream_facet_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return gear and area facets with counts and date ranges, aggregated from the station stream."""
    landing = Landing(spark, folder)
    store = Store.temporary(spark)
    gear_index = registers.gear_index(landing["reference_documents"])
    polygons = landing["area_polygons"]
    stations.track_facets(
        landing.stream("fishstations"), gear_index, polygons, store
    ).awaitTermination()
    return store.read("station_facets")


def stream_station_catch_join(spark: SparkSession, folder: str) -> DataFrame:
    """Match catch samples to their stations with a stream-stream join."""
    landing = Landing(spark, folder)
    store = Store.temporary(spark)
    streams = landing.stream("fishstations"), landing.stream("catchsamples")
    stations.match_catches(*streams, store).awaitTermination()
    return store.read("station_catches")


def stream_vessel_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize the station stream into periods of continuous sampling per vessel."""
    landing = Landing(spark, folder)
    store = Store.temporary(spark)
    buckets = estimate_bucket_count(landing["fishstations"])
    stations.track_trips(
        landing.stream("fishstations"), store, buckets=buckets
    ).awaitTermination()
    return store.read("vessel_trips").drop("part")

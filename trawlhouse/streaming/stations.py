"""Station stream processing: facet aggregation, catch sample joins and vessel trip sessionization."""

from __future__ import annotations

from math import inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, explode, expr, lit, pmod, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from trawlhouse.functions.times import utc_year
from trawlhouse.jobs.years import filter_by_years, collect_distinct_years
from trawlhouse.operators.joins import join_on, union_by_name, count_by_key
from trawlhouse.operators.polygons import polygon_index
from trawlhouse.plans.enrich import station_table, with_timestamps
from trawlhouse.plans.facets import STATION_FACETS, unpivot_facets
from trawlhouse.schemas import CATCH_KEY, STATION_KEY
from trawlhouse.store import Store, Transaction
from trawlhouse.store.scratch import materialize
from trawlhouse.streaming.sink import (
    BUCKETS_PER_YEAR,
    PARTITIONS_PER_YEAR,
    commit_batches,
    append_batch,
    compute_partition_id,
    read_table_or_empty,
)

TRIP_GAP_HOURS = 48

_STATION_VALUE_COLUMNS = ("stationstartdate", "gear", "longitudestart", "latitudestart")
_CATCH_VALUE_COLUMNS = ("commonname", "catchweight", "catchcount")


def track_facets(
    stations: DataFrame,
    gear_index: DataFrame,
    polygons: DataFrame,
    store: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the row count and date range of each gear and area value in ``station_facets``.

    Streaming state is bounded to one row per facet value, regardless of the number of stations.
    """
    enriched = station_table(
        stations,
        materialize(gear_index, "gear"),
        materialize(polygon_index(polygons), "areas"),
    )
    facet_stats = (
        unpivot_facets(enriched, STATION_FACETS, "stationstartdate")
        .groupBy("facet", "value")
        .agg(
            expr("count(*) AS station_rows"),
            expr("min(stationstartdate) AS first_at"),
            expr("max(stationstartdate) AS last_at"),
        )
    )

    def overwrite_facets(txn: Transaction, batch_df: DataFrame) -> None:
        txn.overwrite("station_facets", batch_df)

    return commit_batches(
        facet_stats,
        store,
        "track_facets",
        overwrite_facets,
        interval,
        output_mode="complete",
    )


def match_catches(
    stations: DataFrame,
    catches: DataFrame,
    store: Store,
    interval: str | None = None,
    num_salts: int = 4,
) -> StreamingQuery:
    """Join catch samples to their stations and append each match to ``station_catches`` exactly once.

    Either side may arrive arbitrarily late, so Spark keeps both in the state store without a watermark, at a
    cost of one lookup per row. The join key is salted with ``num_salts`` values to reduce skew from stations
    with many samples; ``num_salts`` must stay the same across restarts.
    """
    salted_stations = with_timestamps(stations).select(
        *STATION_KEY,
        *_STATION_VALUE_COLUMNS,
        explode(lit(list(range(num_salts)))).alias("salt"),
    )
    samples = catches.select(*CATCH_KEY, *_CATCH_VALUE_COLUMNS)
    samples = samples.withColumn("salt", pmod(F.hash(*samples.columns), lit(num_salts)))
    joined = join_on(samples, salted_stations, [*STATION_KEY, "salt"]).select(
        *CATCH_KEY, *_STATION_VALUE_COLUMNS, *_CATCH_VALUE_COLUMNS
    )

    def append_matches(txn: Transaction, batch_df: DataFrame) -> None:
        append_batch(txn, "station_catches", batch_df, "startyear")

    return commit_batches(joined, store, "match_catches", append_matches, interval)


def track_trips(
    stations: DataFrame,
    store: Store,
    interval: str | None = None,
    buckets: int = BUCKETS_PER_YEAR,
) -> StreamingQuery:
    """Sessionize each vessel's stations into ``vessel_trips``, starting a new trip after a gap of over 48 hours.

    Stations are deduplicated using Spark's state store. A late station can merge two trips into one. Trips
    are partitioned by end year and hashed by vessel into ``buckets``. A micro-batch rewrites only the
    partitions containing trips affected by its stations.
    """
    events = with_timestamps(stations).filter(
        "platform IS NOT NULL AND stationstartdate IS NOT NULL"
    )

    def upsert_trips(txn: Transaction, batch_df: DataFrame) -> None:
        def get_partition_id(timestamp_expr: str) -> Column:
            return compute_partition_id(
                txn, "vessel_trips", utc_year(timestamp_expr), ["platform"], buckets
            ).alias("part")

        spans = materialize(_spans(batch_df), "spans")
        # A trip that can merge with a new span ends at most 48 hours before it, but may end any time after it.
        lookback_expr = (
            f"timestamp_seconds(unix_seconds(trip_start) - {TRIP_GAP_HOURS * 3600})"
        )
        lookback_partitions = collect_distinct_years(
            spans.select(get_partition_id(lookback_expr)), "part"
        )
        min_partition_by_bucket = {
            part % PARTITIONS_PER_YEAR: part
            for part in sorted(lookback_partitions, reverse=True)
        }
        candidate_partitions = {
            part
            for part in txn.base.years("vessel_trips")
            if part >= min_partition_by_bucket.get(part % PARTITIONS_PER_YEAR, inf)
        }
        existing_trips = read_table_or_empty(
            txn, "vessel_trips", spans, candidate_partitions
        ).select(spans.columns)
        merged_trips = materialize(
            merge_trips(union_by_name([existing_trips, spans])).select(
                "*", get_partition_id("trip_end")
            ),
            "trips",
        )
        changed_trips = count_by_key(
            spans.columns, old=existing_trips, new=merged_trips
        ).filter("old != new")
        changed_partitions = collect_distinct_years(
            changed_trips.select(get_partition_id("trip_end")), "part"
        )
        txn.replace_years(
            "vessel_trips",
            filter_by_years(merged_trips, "part", changed_partitions),
            changed_partitions,
            "part",
        )

    distinct_events = events.select(*STATION_KEY, "stationstartdate").dropDuplicates()
    return commit_batches(distinct_events, store, "track_trips", upsert_trips, interval)


def _spans(events: DataFrame) -> DataFrame:
    """Pre-aggregate each vessel's events by 48-hour tumbling window, since events in a window always share a trip."""
    window_id = expr(
        f"floor(unix_seconds(stationstartdate) / {TRIP_GAP_HOURS * 3600}) AS stretch"
    )
    return (
        events.groupBy("platform", window_id)
        .agg(
            expr("min(stationstartdate) AS trip_start"),
            expr("max(stationstartdate) AS trip_end"),
            expr("count(*) AS stations"),
        )
        .drop("stretch")
    )


def merge_trips(spans: DataFrame) -> DataFrame:
    """Merge each platform's time spans that overlap or are at most 48 hours apart."""
    platform_window = Window.partitionBy("platform").orderBy("trip_start", "trip_end")
    previous_max_end = F.max("trip_end").over(
        platform_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_seconds = unix_seconds("trip_start") - unix_seconds(previous_max_end)
    return (
        spans.withColumn("sets_out", gap_seconds > TRIP_GAP_HOURS * 3600)
        .withColumn("trip", count_if("sets_out").over(platform_window))
        .groupBy("platform", "trip")
        .agg(
            expr("min(trip_start) AS trip_start"),
            expr("max(trip_end) AS trip_end"),
            expr("sum(stations) AS stations"),
        )
        .drop("trip")
    )

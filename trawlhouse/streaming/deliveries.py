"""Streaming jobs over the source's metadata responses: latest status per delivery, and change alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from trawlhouse.jobs.years import collect_distinct_years
from trawlhouse.plans.changes import baseline_years
from trawlhouse.schemas import DELIVERY_KEY, DELIVERY_VALUE_COLUMNS
from trawlhouse.sources.responses import latest_answers, read_answers
from trawlhouse.store import Store, Transaction
from trawlhouse.streaming.sink import (
    BUCKETS_PER_YEAR,
    commit_batches,
    append_batch,
    compute_partition_id,
    read_table_or_empty,
)


def track_deliveries(
    responses: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
    buckets: int = BUCKETS_PER_YEAR,
) -> StreamingQuery:
    """Upsert each delivery's latest response into ``delivery_status``. Late-arriving older responses are ignored.

    Each year is split into ``buckets``; a micro-batch reads and rewrites only those that contain its deliveries.
    """

    def upsert(txn: Transaction, batch_df: DataFrame) -> None:
        partition_id = compute_partition_id(
            txn, "delivery_status", col("data_year"), DELIVERY_KEY, buckets
        )
        affected_partitions = collect_distinct_years(
            batch_df.withColumn("part", partition_id), "part"
        )
        existing_df = read_table_or_empty(
            txn, "delivery_status", batch_df, affected_partitions
        ).drop("part")
        latest_df = latest_answers(existing_df.unionByName(batch_df)).withColumn(
            "part", partition_id
        )
        txn.replace_years("delivery_status", latest_df, affected_partitions, "part")

    return commit_batches(
        read_answers(responses), store, "track_deliveries", upsert, trigger_interval
    )


def find_alerts(responses: DataFrame, manifest: DataFrame) -> DataFrame:
    """Compare responses with the stored manifest and return alerts for 'new', 'modified' or 'gone' deliveries.

    Baseline years have no change indicators to compare against, so they produce no alerts.
    """
    parsed_df = read_answers(responses).filter(
        "outcome IN ('available', 'unavailable')"
    )
    stored_keys = manifest.selectExpr(*DELIVERY_KEY, "true AS known").distinct()
    stored_values = manifest.fillna("", DELIVERY_VALUE_COLUMNS).selectExpr(
        *DELIVERY_KEY, *DELIVERY_VALUE_COLUMNS, "true AS same"
    )
    alert_expr = """
        CASE WHEN outcome = 'unavailable' THEN if(known, 'gone', NULL)
             WHEN known IS NULL THEN 'new' WHEN same IS NULL THEN 'modified' END AS alert
    """
    return (
        parsed_df.fillna("", DELIVERY_VALUE_COLUMNS)
        .distinct()
        .join(baseline_years(manifest), "data_year", "anti")
        .join(stored_keys, list(DELIVERY_KEY), "left")
        .join(
            stored_values.distinct(), [*DELIVERY_KEY, *DELIVERY_VALUE_COLUMNS], "left"
        )
        .selectExpr("response_id", *DELIVERY_KEY, "received_at", alert_expr)
        .filter("alert IS NOT NULL")
    )


def emit_alerts(
    responses: DataFrame,
    manifest: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each response's alert to ``change_alerts`` exactly once, even for duplicate or late responses."""

    def append_new_alerts(txn: Transaction, batch_df: DataFrame) -> None:
        alerts = find_alerts(batch_df, manifest)
        existing_df = read_table_or_empty(
            txn, "change_alerts", alerts, collect_distinct_years(batch_df, "data_year")
        )
        append_batch(
            txn,
            "change_alerts",
            alerts.join(existing_df, "response_id", "anti"),
            "data_year",
        )

    return commit_batches(
        responses, store, "raise_alerts", append_new_alerts, trigger_interval
    )

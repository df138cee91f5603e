"""Entity resolution for vessels across platform code changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from trawlhouse.operators.components import connected_components
from trawlhouse.operators.joins import with_group_totals
from trawlhouse.schemas import MISSION_KEY
from trawlhouse.store.scratch import materialize


def resolve_vessel_identities(missions: DataFrame) -> DataFrame:
    """Assign each platform code to a vessel group of codes transitively linked by shared call signals."""
    missions_with_platform = missions.filter("platform IS NOT NULL")
    platforms = (
        missions_with_platform.select(*MISSION_KEY)
        .distinct()
        .groupBy(col("platform").alias("node"))
        .agg(
            expr("count(*) AS missions"),
            expr("min(startyear) AS first"),
            expr("max(startyear) AS last"),
        )
    )
    components = materialize(
        connected_components(
            platforms, build_call_signal_edges(missions_with_platform)
        ),
        "vessels",
    )
    vessel_groups = with_group_totals(
        components,
        ["component"],
        expr("min(node) AS vessel_group"),
        expr("count(*) AS group_platforms"),
        expr("sum(missions) AS group_missions"),
        expr("min(first) AS first_year"),
        expr("max(last) AS last_year"),
    )
    return vessel_groups.withColumnRenamed("node", "platform").drop(
        "missions", "first", "last", "component"
    )


def build_call_signal_edges(missions: DataFrame) -> DataFrame:
    """Build a star graph per call signal, with an edge from each platform ``a`` to the lowest platform code ``b``."""
    signal_platforms = (
        missions.filter("callsignal IS NOT NULL")
        .selectExpr("callsignal", "platform AS a")
        .distinct()
    )
    return with_group_totals(signal_platforms, ["callsignal"], F.min("a").alias("b"))

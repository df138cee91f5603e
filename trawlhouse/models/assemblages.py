"""Identify species communities by k-means clustering of Hellinger-transformed station catches."""

from __future__ import annotations

import json
import logging
import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, desc, expr, lit, struct

from trawlhouse.analysis.catches import station_catches
from trawlhouse.schemas import STATION_KEY
from trawlhouse.store.scratch import materialize

log = logging.getLogger(__name__)

Centres = list[list[float]]

_MAX_PASSES = 100
_CONVERGENCE_TOLERANCE = 1e-3
_PROFILE_TOLERANCE = 1e-7


def catch_profiles(catches: DataFrame, num_top_species: int = 20) -> DataFrame:
    """Return each station's ``catch_kg`` and Hellinger ``profile`` (square roots of catch weight proportions).

    The profile has one element for each of the ``num_top_species`` species found at the most stations, and
    one for all other species combined.
    """
    weights = materialize(station_catches(catches.filter("catchweight > 0")), "weights")
    ranking = weights.groupBy("commonname").count().orderBy(desc("count"), "commonname")
    top_species = [row.commonname for row in ranking.take(num_top_species)]
    species_index = array_position(
        lit(top_species).cast("array<string>"), col("commonname")
    )
    exprs = [
        f"sqrt(sum(if(place = {index}, catch_kg, 0)) / sum(catch_kg))"
        for index in range(len(top_species) + 1)
    ]
    return (
        weights.withColumn("place", species_index)
        .groupBy(*STATION_KEY)
        .agg(
            expr(f"array({', '.join(exprs)}) AS profile"),
            F.sum("catch_kg").alias("catch_kg"),
        )
    )


def cluster_stations(
    catches: DataFrame, num_clusters: int = 8, seed: int = 1
) -> DataFrame:
    """Return each station's ``cluster`` and the distance from its profile to that cluster's mean profile."""
    profiles = materialize(catch_profiles(catches), "profiles")
    if profiles.isEmpty():
        return profiles.selectExpr(
            *STATION_KEY, "catch_kg", "0 AS cluster", "0D AS distance_to_centre"
        )
    kmeans = KMeans(
        k=num_clusters, seed=seed, maxIter=_MAX_PASSES, tol=_CONVERGENCE_TOLERANCE
    )
    model = kmeans.fit(
        profiles.select(array_to_vector(col("profile")).alias("features"))
    )
    if model.summary.numIter >= _MAX_PASSES:
        log.warning("The first centres had not settled after %d passes.", _MAX_PASSES)
    centres = [centre.tolist() for centre in model.clusterCenters()]
    centres, means = _fill_empty_clusters(profiles, centres, num_clusters)
    return _assign_clusters(profiles, centres).select(
        *STATION_KEY, "catch_kg", "cluster", _distance(means)
    )


def _fill_empty_clusters(
    profiles: DataFrame, centres: Centres, num_clusters: int
) -> tuple[Centres, Centres]:
    """Reseed empty clusters where possible, and return the centres and the mean profile of each cluster.

    When most stations have identical profiles, k-means can produce too few clusters. The profile farthest
    from its centre then seeds a new cluster, and the centres are updated until they converge again.
    """
    mean = array(
        *[expr(f"avg(profile[{index}])") for index in range(len(centres[0]))]
    ).alias("mean")
    farthest = F.max(struct("distance_to_centre", "profile")).alias("farthest")
    for iteration in range(_MAX_PASSES + 1):
        summaries = (
            _assign_clusters(profiles, centres)
            .select("*", _distance(centres))
            .groupBy("cluster")
            .agg(mean, farthest)
        )
        stats = {row.cluster: row for row in summaries.collect()}
        means = [
            stats[index].mean if index in stats else centre
            for index, centre in enumerate(centres)
        ]
        outlier = max(row.farthest for row in stats.values())
        needs_reseed = (
            len(stats) < num_clusters
            and outlier.distance_to_centre > _PROFILE_TOLERANCE
        )
        converged = (
            iteration == 0
            or max(map(math.dist, centres, means)) < _CONVERGENCE_TOLERANCE
        )
        if converged and not needs_reseed:
            break
        if iteration == _MAX_PASSES:
            log.warning("The clusters had not settled after %d passes.", _MAX_PASSES)
            break
        centres = (
            [stats[index].mean for index in sorted(stats)] + [outlier.profile]
            if needs_reseed
            else means
        )
    return centres, means


def _centres_to_sql(centres: Centres) -> str:
    return f"from_json('{json.dumps(centres)}', 'array<array<double>>')"


def _assign_clusters(profiles: DataFrame, centres: Centres) -> DataFrame:
    """Add the ``cluster`` of the nearest centre c, found by minimising |c|^2 / 2 - c . profile."""
    dim = len(centres[0])
    augmented = [[*centre, math.hypot(*centre) ** 2 / 2] for centre in centres]
    dot_product = " + ".join(f"c[{index}] * profile[{index}]" for index in range(dim))
    scored = profiles.withColumn(
        "scores",
        expr(
            f"transform({_centres_to_sql(augmented)}, c -> c[{dim}] - ({dot_product}))"
        ),
    )
    return scored.withColumn(
        "cluster", expr("int(array_position(scores, array_min(scores)) - 1)")
    )


def _distance(centres: Centres) -> Column:
    """Return the Euclidean distance from a profile to its cluster's centre."""
    squared_diffs = f"zip_with(profile, {_centres_to_sql(centres)}[cluster], (own, centre) -> (own - centre) * (own - centre))"
    return expr(
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square)) AS distance_to_centre"
    )

"""Predict a station's gear category from its catch using multinomial logistic regression."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from trawlhouse.models.holdout import is_training_year
from trawlhouse.operators.joins import join_on
from trawlhouse.schemas import STATION_KEY
from trawlhouse.store.scratch import materialize

# Hash species names and features so that feature arrays and model size stay bounded as the species list grows.
_SPECIES_CODES = 65_536
_NUM_FEATURES = 4096


def build_station_features(
    stations: DataFrame, catches: DataFrame, gear_index: DataFrame
) -> DataFrame:
    """Return ``gearcategory`` (null for unlisted gear) and features for each station with a named catch.

    The features, stored in ``clues``, are the species caught, the mission type and whether a distance was recorded.
    """
    categories = gear_index.selectExpr("code AS gear", "gearcategory")
    labelled = (
        stations.join(categories, "gear", "left")
        .groupBy(*STATION_KEY)
        .agg(
            expr("min(gearcategory) AS gearcategory"),
            expr("count(distance) > 0 AS towed"),
        )
    )
    named_catches = catches.filter("commonname IS NOT NULL")
    species_tokens = expr(
        f"collect_set(concat('species ', pmod(xxhash64(commonname), {_SPECIES_CODES}))) AS species"
    )
    station_species = named_catches.groupBy(*STATION_KEY).agg(species_tokens)
    features_sql = "concat(species, array(concat('towed ', towed), concat_ws(' ', 'mission', missiontype))) AS clues"
    return join_on(labelled, station_species, STATION_KEY).selectExpr(
        *STATION_KEY, "gearcategory", features_sql
    )


def predict_categories(
    stations: DataFrame, catches: DataFrame, gear_index: DataFrame
) -> DataFrame:
    """Train on labelled stations from the training years and return a ``predicted_category`` for all others."""
    examples = materialize(
        build_station_features(stations, catches, gear_index), "gear-clues"
    )
    is_training = col("gearcategory").isNotNull() & is_training_year()
    training_set = examples.filter(is_training)
    scoring_set = examples.filter(~is_training)
    indexer = StringIndexer(inputCol="gearcategory", outputCol="label").fit(
        training_set
    )
    if len(indexer.labels) < 2:
        constant_label = lit(next(iter(indexer.labels), None)).cast("string")
        return scoring_set.select(
            *STATION_KEY, "gearcategory", constant_label.alias("predicted_category")
        )
    pipeline = Pipeline(
        stages=[
            HashingTF(
                inputCol="clues",
                outputCol="features",
                numFeatures=_NUM_FEATURES,
                binary=True,
            ),
            LogisticRegression(family="multinomial", regParam=0.02, maxIter=20),
            IndexToString(
                inputCol="prediction",
                outputCol="predicted_category",
                labels=indexer.labels,
            ),
        ]
    )
    model = pipeline.fit(indexer.transform(training_set))
    return model.transform(scoring_set).select(
        *STATION_KEY, "gearcategory", "predicted_category"
    )

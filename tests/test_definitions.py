"""Test that built-in queries match their SQL definitions run in DuckDB, on both sample and messy data."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import (
    assert_same_rows,
    get_data_folder,
    connect_duckdb,
    force_shuffle_partitions,
)
from tests.untidy import write_messy_landing_tables
from trawlhouse.catalog import get_builtin_queries
from trawlhouse.definitions import load_definitions
from trawlhouse.schemas import FISH_KEY

QUERIES = get_builtin_queries()
DEFINITIONS = load_definitions()

KEY_SENSITIVE_QUERIES = [
    "mission_table",
    "stnall",
    "indall",
    "indall_from_buckets",
    "ageall",
    "bundle_summary",
    "fact_size_forecast",
    "excluded_individuals",
    "level_integrity_audit",
    "index_database",
    "stream_change_alerts",
    "cruise_series_effort",
    "catch_rollup",
    "catch_per_effort",
    "stratified_survey_index",
    "species_cooccurrence",
    "species_distribution_grid",
    "raised_length_frequency",
    "age_reading_agreement",
    "condition_outliers",
    "mission_tracks",
    "nearest_earlier_station",
    "survey_ground_clusters",
    "vessel_identity_groups",
]

# Estimates and model fits cannot be expressed in SQL, so compare only the leading columns (row keys and counts).
PLAUSIBLE_FISH_SQL = f"(SELECT * FROM ({DEFINITIONS['named_fish']}) WHERE plausible)"
EXACT_COLUMNS_SQL = {
    "predict_fish_age": f"""
        SELECT {", ".join(FISH_KEY)}, commonname, length, age FROM {PLAUSIBLE_FISH_SQL}
        QUALIFY count(age) FILTER (startyear % 4 <> 0) OVER (PARTITION BY commonname) >= 30
            AND (age IS NULL OR startyear % 4 = 0)""",
    "bootstrap_catch_index": f"""
        SELECT startyear, commonname, count(*) AS hauls, avg(rate) AS mean_rate FROM ({DEFINITIONS["haul_rates"]})
        GROUP BY ALL HAVING count(*) FILTER (rate > 0) >= 5""",
    "station_assemblage_clusters": f"""
        SELECT station.*, catch_kg FROM (
            SELECT station, sum(kg) AS catch_kg FROM ({DEFINITIONS["station_species"]}) WHERE kg > 0 GROUP BY ALL)""",
}


@pytest.fixture(scope="class")
def results(spark, folder, request):
    """Yield futures for the selected queries, run concurrently because a single query leaves most cores idle."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            name: pool.submit(
                lambda query: query(spark, folder).toArrow(), QUERIES[name]
            )
            for name in query_names
        }
        pool.shutdown(cancel_futures=True)


class TestSamples:
    @pytest.fixture(scope="class")
    @staticmethod
    def folder():
        return get_data_folder()

    @pytest.mark.parametrize("name", [name for name in QUERIES if name in DEFINITIONS])
    def test_query_matches_its_definition(self, results, folder, name):
        assert_same_rows(
            results[name].result(), connect_duckdb(folder).sql(DEFINITIONS[name])
        )

    @pytest.mark.parametrize("name", EXACT_COLUMNS_SQL)
    def test_estimate_has_expected_rows_and_counts(self, results, folder, name):
        expected = connect_duckdb(folder).sql(EXACT_COLUMNS_SQL[name])
        assert_same_rows(results[name].result().select(expected.columns), expected)


class TestMessyData:
    @pytest.fixture(scope="class")
    @staticmethod
    def folder(tmp_path_factory):
        folder = tmp_path_factory.mktemp("untidy")
        write_messy_landing_tables(folder, seed=5)
        with force_shuffle_partitions():
            yield str(folder)

    @pytest.mark.parametrize("name", KEY_SENSITIVE_QUERIES)
    def test_query_matches_its_definition(self, results, folder, name):
        assert results[name].result().num_rows > 0
        assert_same_rows(
            results[name].result(), connect_duckdb(folder).sql(DEFINITIONS[name])
        )

"""Local Spark session shared by all tests."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from trawlhouse.session import start_session


@pytest.fixture(scope="session", autouse=True)
def spark() -> SparkSession:
    """Start a session in a time zone far from UTC to expose time zone dependencies."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
    }
    session = start_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session

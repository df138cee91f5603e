"""Registry of the built-in queries from all packages, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trawlhouse.analysis import queries as analysis
from trawlhouse.jobs import queries as jobs
from trawlhouse.models import queries as models
from trawlhouse.plans import queries as plans
from trawlhouse.sources import queries as sources
from trawlhouse.streaming import queries as streaming


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the ``queries`` modules by name. Each takes a session and a landing folder."""
    return {
        name: function
        for module in (sources, plans, jobs, analysis, models, streaming)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

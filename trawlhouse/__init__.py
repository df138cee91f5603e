"""Compile, update and analyse marine survey databases on Spark."""

from trawlhouse.jobs.compilation import (
    compile_annual_files,
    compile_database,
    compile_export,
    import_levels,
)
from trawlhouse.jobs.export import export_years
from trawlhouse.jobs.index import index_database
from trawlhouse.jobs.levels import split_annual_files
from trawlhouse.jobs.years import remove_years
from trawlhouse.plans.facts import Facts, Lookups, parse_facts
from trawlhouse.schemas import Field
from trawlhouse.session import start_session
from trawlhouse.sources.annual_files import read_annual_files
from trawlhouse.sources.areas import read_area_polygons
from trawlhouse.sources.landing import Landing
from trawlhouse.store import Store
from trawlhouse.store.scratch import scratch_scope

__all__ = [
    "Facts",
    "Field",
    "Landing",
    "Lookups",
    "Store",
    "compile_annual_files",
    "compile_database",
    "compile_export",
    "export_years",
    "import_levels",
    "index_database",
    "parse_facts",
    "read_annual_files",
    "read_area_polygons",
    "remove_years",
    "scratch_scope",
    "split_annual_files",
    "start_session",
]

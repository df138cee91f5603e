"""Build a database from landed documents, annual files, an export or level tables."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable
from dataclasses import astuple, dataclass

from trawlhouse.errors import ChangedFieldsError
from trawlhouse.functions.times import utc_now
from trawlhouse.jobs.index import finish_build
from trawlhouse.jobs.lookups import stored_lookups, write_lookups
from trawlhouse.jobs.years import DOCUMENTS_PER_COMMIT, filter_by_years, load_years
from trawlhouse.operators.literals import literal_rows
from trawlhouse.plans.compatibility import FIELDS_TABLE, declared_fields
from trawlhouse.plans.facts import Facts
from trawlhouse.schemas import FIRST_YEAR
from trawlhouse.sources.annual_files import split_annual_files
from trawlhouse.sources.fields import infer_fields
from trawlhouse.sources.landing import Landing, Levels
from trawlhouse.store import Snapshot, Store
from trawlhouse.store.scratch import scratch_scope

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CompileReport:
    """The years loaded by a run, and those skipped because they were already stored."""

    loaded: frozenset[int]
    skipped: frozenset[int]


def all_years(last_year: int | None = None) -> range:
    """Return the years from 1900 through ``last_year``, which defaults to the current year."""
    return range(FIRST_YEAR, (last_year or utc_now().year) + 1)


def compile_database(
    store: Store,
    landing: Landing,
    years: Iterable[int] | None = None,
    *,
    overwrite: bool = False,
    all_fields: bool = False,
    documents_per_commit: int = DOCUMENTS_PER_COMMIT,
) -> CompileReport:
    """Compile the landed documents for the given years (all by default) into a database.

    Existing lookup tables and years with stored missions are skipped unless ``overwrite`` is set, so
    rerunning an interrupted job resumes it. With ``all_fields``, every field in the documents is included in the
    fact tables, with its type inferred from its values. Raises ``ChangedFieldsError`` if the stored facts' extra fields
    differ from those the landing declares or the documents require; an update rebuilds such a store.
    """
    started_at = utc_now()
    requested_years = set(all_years() if years is None else years)
    with scratch_scope():
        snapshot = store.snapshot()
        skipped_years = (
            set() if overwrite else requested_years & snapshot.years("mission")
        )
        if all_fields:
            landing = with_inferred_fields(
                landing, snapshot, requested_years - skipped_years
            )
        write_lookups(store, landing, _declare_fields(store, landing) or overwrite)
        lookups = stored_lookups(store.snapshot(), landing)
        options = {
            "layout": landing.layout,
            "documents_per_commit": documents_per_commit,
        }
        loaded_years = load_years(
            store,
            landing["survey_documents"],
            lookups,
            requested_years - skipped_years,
            **options,
        )
        if "mission" not in store.snapshot():
            store_facts(
                store, Facts(Levels.empty(store.spark, landing.fields), lookups)
            )
        finish_build(store, started_at, "compile")
    log.info("Compiled %d years in %s.", len(loaded_years), utc_now() - started_at)
    return CompileReport(frozenset(loaded_years), frozenset(skipped_years))


def with_inferred_fields(
    landing: Landing, snapshot: Snapshot, years: Collection[int] = ()
) -> Landing:
    """Return the landing extended with the store's inferred fields and those inferred from the given years.

    This keeps documents compatible with the stored schema when they lack a field or have a narrower type for it.
    """
    declared_keys = {
        (field.element, field.found_as or field.name) for field in landing.fields
    }
    inferred = [field for field in declared_fields(snapshot) if field.found_as]
    fields = [
        *landing.fields,
        *sorted(
            field
            for field in inferred
            if (field.element, field.found_as) not in declared_keys
        ),
    ]
    if years:
        fields = infer_fields(
            filter_by_years(landing["survey_documents"], "data_year", years), fields
        )
    return landing.with_fields(fields)


def compile_annual_files(
    store: Store,
    landing: Landing,
    input_dir: str,
    years: Iterable[int] | None = None,
    **options,
) -> CompileReport:
    """Compile from annual files such as ``2020.xml``. A malformed file leaves its stored year unchanged.

    The landing supplies the registers, areas and any extra fields. ``options`` are passed to ``compile_database``.
    """
    requested_years = set(all_years() if years is None else years)
    with scratch_scope():
        documents = split_annual_files(store.spark, input_dir, requested_years)
        return compile_database(
            store, landing.with_documents(documents), requested_years, **options
        )


def compile_export(
    store: Store,
    landing: Landing,
    export_store: Store,
    years: Iterable[int] | None = None,
    **options,
) -> CompileReport:
    """Like ``compile_annual_files``, but read the XML saved by ``export_years``. The export is not modified."""
    return compile_database(
        store, landing.with_documents(export_store.read("xml")), years, **options
    )


def import_levels(store: Store, landing: Landing) -> None:
    """Build a database from the five landed level tables instead of XML. No file sizes are recorded."""
    started_at = utc_now()
    with scratch_scope():
        write_lookups(store, landing, _declare_fields(store, landing))
        store_facts(
            store, Facts(landing.levels(), stored_lookups(store.snapshot(), landing))
        )
        finish_build(store, started_at, "compile")


def store_facts(store: Store, facts: Facts) -> None:
    """Overwrite the four fact tables with facts that lack document metadata; empty ``filesize`` and ``downloads``."""
    empty_df = store.spark.range(0).selectExpr("int(id) AS dbyear")
    with store.transaction() as txn:
        for name, df in facts.portions().items():
            txn.overwrite(name, df, "startyear", gathered=facts.is_gathered(name))
        txn.overwrite(
            "filesize", empty_df.selectExpr("*", "double(NULL) AS filesize"), "dbyear"
        )
        txn.overwrite(
            "downloads",
            empty_df.selectExpr("*", "timestamp(NULL) AS fetched_at"),
            "dbyear",
        )


def _declare_fields(store: Store, landing: Landing) -> bool:
    """Record the landing's extra fields in a store that has no facts yet; return whether they changed."""
    snapshot = store.snapshot()
    if set(landing.fields) == declared_fields(snapshot):
        return False
    if "mission" in snapshot:
        raise ChangedFieldsError(
            f"{store.root} was compiled with other further fields; rebuild or update it."
        )
    schema = "element string, name string, type string, found_as string"
    store.save(
        FIELDS_TABLE, literal_rows(store.spark, schema, map(astuple, landing.fields))
    )
    return True

"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from trawlhouse.catalog import get_builtin_queries
from trawlhouse.errors import TrawlhouseError
from trawlhouse.jobs.compilation import compile_database, import_levels
from trawlhouse.jobs.export import METHODS, OUTPUTS, export_years
from trawlhouse.jobs.index import index_database
from trawlhouse.jobs.reports import summarize_years
from trawlhouse.jobs.update import plan_update, update_database
from trawlhouse.jobs.years import remove_years
from trawlhouse.plans.compatibility import (
    INCOMPATIBLE,
    declared_fields,
    get_store_status,
)
from trawlhouse.plans.facts import Lookups
from trawlhouse.schemas import Field
from trawlhouse.session import start_session
from trawlhouse.sources.annual_files import read_annual_files
from trawlhouse.sources.landing import Landing
from trawlhouse.store import Store
from trawlhouse.streaming.documents import refresh_years

log = logging.getLogger("trawlhouse")

_MAX_DISPLAY_ROWS = 200


def parse_years(text: str) -> list[int]:
    """Parse comma-separated years and inclusive ranges, such as ``1990-1995,2020``."""
    year_ranges = [part.split("-") for part in text.split(",")]
    return [
        year
        for bounds in year_ranges
        for year in range(int(bounds[0]), int(bounds[-1]) + 1)
    ]


def parse_field(text: str) -> Field:
    """Parse an extra field spec such as ``individual.gonadweight:double``. The type defaults to string."""
    path, _, data_type = text.partition(":")
    element, _, name = path.partition(".")
    return Field(element, name, data_type or "string")


_ARGUMENTS = {
    "landing": {"help": "folder of the landed tables"},
    "store": {"help": "folder of the database"},
    "statement": {"help": "a SELECT on the database's tables"},
    "name": {
        "choices": sorted(get_builtin_queries()),
        "metavar": "name",
        "help": "see the command 'queries'",
    },
    "--years": {"type": parse_years, "help": "such as 1990-1995,2020 (default: all)"},
    "years": {"type": parse_years, "help": "such as 1990-1995,2020"},
    "--xml-folder": {
        "help": "read the survey XML from files named like 2020.xml in this folder"
    },
    "--from-export": {
        "help": "read the survey XML from this folder of an earlier export"
    },
    "--fields": {
        "type": parse_field,
        "nargs": "*",
        "help": "further fields to keep, such as individual.gonadweight:double (default: those of the store)",
    },
    "--all-fields": {
        "action": "store_true",
        "help": "keep every field that the XML carries, typed by its values",
    },
    "--overwrite": {
        "action": "store_true",
        "help": "also replace years and lookups that are stored already",
    },
    "--checked-at": {
        "type": datetime.fromisoformat,
        "help": "time of the source check in UTC (default: last answer)",
    },
    "--method": {
        "choices": METHODS,
        "default": "compare",
        "help": "replace or keep years exported before",
    },
    "--outputs": {
        "choices": OUTPUTS,
        "default": OUTPUTS,
        "nargs": "+",
        "help": "what to save",
    },
    "--interval": {
        "help": "keep running and look for documents this often, such as '5 minutes'"
    },
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing its first rows"
    },
}


def _compile(args: argparse.Namespace) -> None:
    """Build a database from survey XML, or resume an interrupted build."""
    job_options = {"overwrite": args.overwrite, "all_fields": args.all_fields}
    report = compile_database(
        _open_store(args), _open_landing(args, args.years), args.years, **job_options
    )
    print(f"Loaded {sorted(report.loaded)}, skipped {sorted(report.skipped)}.")


def _import(args: argparse.Namespace) -> None:
    """Build a database from the five level tables."""
    import_levels(_open_store(args), _open_landing(args))


def _plan(args: argparse.Namespace) -> None:
    """Show what an update would do to each year."""
    plan = plan_update(
        _open_store(args).snapshot(), _open_landing(args), args.years, args.checked_at
    )
    for year, action in sorted(plan.actions.items()):
        print(year, action)


def _update(args: argparse.Namespace) -> None:
    """Replace or remove the years that changed at the source."""
    job_options = {"checked_at": args.checked_at, "all_fields": args.all_fields}
    report = update_database(
        _open_store(args), _open_landing(args), args.years, **job_options
    )
    print(f"Mode {report.mode}, changed {report.changed_years}.")


def _export(args: argparse.Namespace) -> None:
    """Export each year's XML and fact tables without building a database."""
    job_options = {"method": args.method, "outputs": args.outputs}
    report = export_years(
        _open_store(args), _open_landing(args, args.years), args.years, **job_options
    )
    print(f"Wrote {sorted(report.written)}, kept {sorted(report.kept)}.")


def _follow(args: argparse.Namespace) -> None:
    """Refresh level and fact tables from a stream of landing documents."""
    landing = _open_landing(args)
    documents = landing.stream("survey_documents")
    lookups = Lookups.from_landing(landing)
    refresh_years(
        documents, lookups, _open_store(args), args.years, args.interval
    ).awaitTermination()


def _remove(args: argparse.Namespace) -> None:
    """Remove whole years from a database and rebuild the index."""
    remove_years(_open_store(args), args.years)
    index_database(_open_store(args))


def _index(args: argparse.Namespace) -> None:
    """Rebuild the facet index."""
    index_database(_open_store(args))


def _status(args: argparse.Namespace) -> None:
    """Show a database's schema status, tables and row counts per year."""
    snapshot = _open_store(args).snapshot()
    status = get_store_status(snapshot)
    print(
        f"Version {snapshot.version}, {status}; tables: {', '.join(sorted(snapshot.tables)) or 'none'}."
    )
    if status != INCOMPATIBLE:
        summarize_years(snapshot).orderBy("startyear").show(_MAX_DISPLAY_ROWS)


def _unused(args: argparse.Namespace) -> None:
    """List a database's unused folders, one per line, for a retention job to delete."""
    for folder in _open_store(args).unused_folders():
        print(folder)


def _sql(args: argparse.Namespace) -> None:
    """Query a database with Spark SQL."""
    store = _open_store(args)
    store.snapshot().register_views()
    _write_or_show(store.spark.sql(args.statement), args)


def _query(args: argparse.Namespace) -> None:
    """Run a built-in query on a landing folder."""
    _write_or_show(
        get_builtin_queries()[args.name](start_session(), args.landing), args
    )


def _queries(args: argparse.Namespace) -> None:
    """List the built-in queries."""
    print(
        "\n".join(
            f"{name:30} {query.__doc__}"
            for name, query in get_builtin_queries().items()
        )
    )


_XML_OPTIONS = ["--years", "--xml-folder", "--fields"]

_COMMANDS: dict[str, tuple[Callable[[argparse.Namespace], None], list[str]]] = {
    "compile": (
        _compile,
        [
            "landing",
            "store",
            *_XML_OPTIONS,
            "--all-fields",
            "--from-export",
            "--overwrite",
        ],
    ),
    "import": (_import, ["landing", "store", "--fields"]),
    "plan": (_plan, ["landing", "store", "--years", "--checked-at"]),
    "update": (
        _update,
        ["landing", "store", *_XML_OPTIONS, "--all-fields", "--checked-at"],
    ),
    "export": (_export, ["landing", "store", *_XML_OPTIONS, "--method", "--outputs"]),
    "follow": (_follow, ["landing", "store", "--years", "--interval"]),
    "remove": (_remove, ["store", "years"]),
    "index": (_index, ["store"]),
    "status": (_status, ["store"]),
    "unused": (_unused, ["store"]),
    "sql": (_sql, ["store", "statement", "--output"]),
    "query": (_query, ["name", "landing", "--output"]),
    "queries": (_queries, []),
}


def _open_store(args: argparse.Namespace) -> Store:
    return Store(start_session(), args.store)


def _open_landing(
    args: argparse.Namespace, xml_years: list[int] | None = None
) -> Landing:
    spark = start_session()
    fields = getattr(args, "fields", None)
    landing = Landing(
        spark,
        args.landing,
        declared_fields(_open_store(args).snapshot()) if fields is None else fields,
    )
    if folder := getattr(args, "xml_folder", None):
        return landing.with_documents(read_annual_files(spark, folder, xml_years))
    if folder := getattr(args, "from_export", None):
        return landing.with_documents(Store(spark, folder).read("xml"))
    return landing


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=40)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    parser = argparse.ArgumentParser(
        "trawlhouse", description="Marine survey databases on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(args)
    except (TrawlhouseError, AnalysisException) as exc:
        log.error("%s", exc)
        return 1
    return 0

"""Run a predefined corpus report from the command line."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from trawlhouse.llm import queries
from trawlhouse.session import start_session
from trawlhouse.store.scratch import scratch_scope

REPORTS = {
    name: report
    for name, report in inspect.getmembers(queries, inspect.isfunction)
    if report.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "python -m trawlhouse.llm", description="Reports on a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="report")
    for name, report in REPORTS.items():
        subparser = subparsers.add_parser(
            name, help=report.__doc__, description=report.__doc__
        )
        subparser.set_defaults(report=report)
        subparser.add_argument(
            "folder",
            help="folder of documents.parquet, pages.parquet or embeddings.parquet",
        )
        subparser.add_argument("output", help="new Parquet folder for the result")
    args = parser.parse_args(argv)
    with scratch_scope():
        args.report(start_session(), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()

"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from reelhouse.cli.commands import COMMANDS
from reelhouse.reports import REPORTS
from reelhouse.session import build_session
from reelhouse.storage.scratch import temporary_scratch


def _parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="reelhouse", description="A cinema-ticketing warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    list_parser = subparsers.add_parser(
        "list", help="List the reports, or describe one."
    )
    list_parser.add_argument("name", nargs="?", choices=REPORTS, metavar="name")
    list_parser.set_defaults(run=None)

    for handler, options in COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag, settings in options:
            subparser.add_argument(flag, **settings)
    return parser


def _describe_reports(report_name: str | None) -> str:
    if report_name:
        return inspect.getdoc(REPORTS[report_name])
    return "\n".join(
        f"{name:<28} {fn.__doc__.splitlines()[0]}" for name, fn in REPORTS.items()
    )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _parser().parse_args(argv)
    if args.run is None:
        print(_describe_reports(args.name))
        return 0
    if spark is None:
        logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
        logging.getLogger("reelhouse").setLevel(logging.INFO)
        spark = build_session()
    with temporary_scratch(spark):
        return args.run(spark, args) or 0

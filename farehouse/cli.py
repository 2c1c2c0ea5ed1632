"""Command-line interface for all commands and jobs: ``python -m farehouse NAME ARGUMENTS``.

Each subcommand takes its arguments and options from its function's signature, and its help from the docstring.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from farehouse.commands import COMMANDS
from farehouse.jobs import Job, all_jobs
from farehouse.session import build_session

PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per command and job."""
    parser = argparse.ArgumentParser(
        prog="farehouse", description="Run a command or a job of the trip warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for function in (*COMMANDS, *all_jobs().values()):
        description = inspect.getdoc(function)
        subcommand = subparsers.add_parser(
            function.__name__, help=description.splitlines()[0], description=description
        )
        _add_arguments(subcommand, function)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command or job, then show the first rows of its result or write the full result to Parquet."""
    options = vars(build_parser().parse_args(argv))
    function = options.pop("function")
    output = options.pop("output")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result = function(
        SparkSession.getActiveSession() or build_session(function.__name__), **options
    )
    if output:
        result.write.parquet(output)
    else:
        result.show(num_rows, truncate=60)


def _add_arguments(subcommand: argparse.ArgumentParser, function: Job) -> None:
    subcommand.set_defaults(function=function)
    _session, *required = inspect.getfullargspec(function).args
    for name in required:
        subcommand.add_argument(name)
    hints = typing.get_type_hints(function)
    for name, default in (function.__kwdefaults__ or {}).items():
        arg_type, *_ = typing.get_args(hints[name]) or [hints[name]]
        subcommand.add_argument(
            f"--{name.replace('_', '-')}",
            type=PARSERS.get(arg_type, arg_type),
            nargs="+" if typing.get_origin(hints[name]) is Sequence else None,
            default=default,
            help="(default: %(default)s)",
        )
    subcommand.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the result to this new folder as Parquet",
    )
    subcommand.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=20,
        help="rows to print (default: 20)",
    )

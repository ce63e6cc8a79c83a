"""Command-line interface. Each job is a subcommand with arguments derived from its signature."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from tallyshop.plans.catalog import JOBS, TOOLS
from tallyshop.session import build_session
from tallyshop.sources.tables import store_table

COMMANDS = TOOLS | JOBS

_CONVERTERS = {int: int, float: float, str: str, date: date.fromisoformat}
_HELP = {
    "data_dir": "folder of the Parquet tables",
    "output_dir": "folder for the files that are written",
    "marts_dir": "folder of the published marts; if left out, they are computed first",
}


def _add_job_subparser(
    subparsers: argparse._SubParsersAction, name: str, job: Callable
) -> None:
    description = inspect.getdoc(job)
    summary = description.splitlines()[0].replace("%", "%%")
    subparser = subparsers.add_parser(name, help=summary, description=description)
    subparser.add_argument(
        "--save", metavar="FOLDER", help="store the result as a Parquet table"
    )
    subparser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    hints = typing.get_type_hints(job)
    for param in list(inspect.signature(job).parameters.values())[1:]:
        if param.default is param.empty:
            subparser.add_argument(param.name, help=_HELP.get(param.name))
            continue
        param_type = (*typing.get_args(hints[param.name]), hints[param.name])[0]
        subparser.add_argument(
            f"--{param.name.replace('_', '-')}",
            **(
                {"action": "store_true"}
                if param_type is bool
                else {"type": _CONVERTERS[param_type]}
            ),
            default=param.default,
            help=_HELP.get(param.name, "default: %(default)s"),
        )


def build_parser(jobs: Mapping[str, Callable] = COMMANDS) -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tallyshop", description="Data jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        _add_job_subparser(subparsers, name, job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = COMMANDS
) -> None:
    """Run the requested job and print the first rows of its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    name, save_dir, num_rows = (options.pop(key) for key in ("job", "save", "show"))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tallyshop").setLevel(logging.INFO)
    result = jobs[name](build_session(), **options)
    if save_dir:
        result = store_table(result, save_dir, name)
    result.show(num_rows, truncate=40)

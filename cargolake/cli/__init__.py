"""Command-line interface. Exits with code 3 if a quality gate fails and 1 if a job fails."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame

from cargolake.catalog import get_doc_summary
from cargolake.cli.commands import COMMANDS, job
from cargolake.cli.options import OPTIONS
from cargolake.session import build_session
from cargolake.sources.lake import IncompleteLayerError
from cargolake.sources.scratch import materialize

# Distinct from the failure and usage exit codes: schedulers should retry crashes, not rejected data.
REJECTED = 3


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per command function and one option per parameter."""
    parser = argparse.ArgumentParser(prog="cargolake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=get_doc_summary(command), description=command.__doc__
        )
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            required = parameter.default is parameter.empty
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                required=required,
                default=None if required else parameter.default,
                **OPTIONS[parameter.name],
            )
        subparser.add_argument(
            "--output", help="a new folder for the whole result, as Parquet"
        )
        subparser.add_argument(
            "--rows", type=int, default=200, help="how many result rows to print"
        )
    return parser


def _failure_condition(result: DataFrame) -> str | None:
    """Return a SQL predicate matching failed checks, or None if ``result`` is not a check report."""
    if "failed_checks" in result.columns:
        return "failed_checks > 0"
    return "NOT ok" if ("ok", "boolean") in result.dtypes else None

"""Command-line interface with one subcommand per job."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from loglocus.cli import (
    coverage,
    directory,
    learning,
    logs,
    query,
    ranges,
    streams,
    text,
)
from loglocus.errors import InputError
from loglocus.session import build_session

# Spark error conditions for bad paths, which are reported without a stack trace.
_PATH_ERRORS = ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands registered."""
    parser = argparse.ArgumentParser(
        prog="loglocus", description="Address coverage and geolocation of server logs."
    )
    add_spark_conf_argument(parser)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (coverage, directory, text, ranges, logs, streams, learning, query):
        module.commands.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one subcommand. The exit status is 1 for invalid input and 2 for a usage error."""
    return run_command(build_parser().parse_args(argv), spark)


def add_spark_conf_argument(parser: argparse.ArgumentParser) -> None:
    """Add the repeatable ``--conf KEY=VALUE`` option for Spark configuration."""
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_spark_conf,
        metavar="KEY=VALUE",
        help="Spark setting",
    )


def run_command(args: argparse.Namespace, spark: SparkSession | None = None) -> int:
    """Call ``args.run`` and return the exit status. If ``spark`` is None, create a session and stop it afterwards."""
    logging.basicConfig(format="%(message)s")
    logging.getLogger("loglocus").setLevel(logging.INFO)
    session = spark or build_session(f"loglocus {args.command}", dict(args.conf))
    try:
        args.run(session, args)
    except (InputError, AnalysisException) as error:
        if (
            isinstance(error, AnalysisException)
            and error.getCondition() not in _PATH_ERRORS
        ):
            raise
        print(f"loglocus {args.command}: {error}", file=sys.stderr)
        return 1
    finally:
        if spark is None:
            session.stop()
    return 0


def _parse_spark_conf(assignment: str) -> tuple[str, str]:
    key, separator, value = assignment.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {assignment!r}")
    return key, value

"""Subcommand registration, shared arguments and CLI helpers."""

from argparse import Namespace
from collections.abc import Callable
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from loglocus.jobs.backfill import MonthlyBackfill
from loglocus.sources.logs import AD_REQUEST_COLUMNS, PAGE_VIEW_COLUMNS, FolderLog
from loglocus.sources.range_file import read_range_file, parse_valid_ranges

Argument = tuple[str, dict[str, Any]]
Handler = Callable[[SparkSession, Namespace], None]


def make_argument(name: str, help_text: str, **options: Any) -> Argument:
    """Return the name and keyword arguments for an ``add_argument`` call."""
    return name, {"help": help_text, **options}


class CommandGroup:
    """A registry of subcommands. Each handler's docstring is used as its help text."""

    def __init__(self) -> None:
        self._declared: list[tuple[str, tuple[Argument, ...], Handler]] = []

    def declare(self, name: str, *arguments: Argument) -> Callable[[Handler], Handler]:
        """Return a decorator that registers a function as the handler for subcommand ``name``."""

        def register(handler: Handler) -> Handler:
            self._declared.append((name, arguments, handler))
            return handler

        return register

    def add_to(self, subparsers: Any) -> None:
        """Add a subparser for each registered subcommand."""
        for name, arguments, handler in self._declared:
            parser = subparsers.add_parser(
                name, help=handler.__doc__, description=handler.__doc__
            )
            parser.set_defaults(run=handler)
            for flag, options in arguments:
                parser.add_argument(flag, **options)


RANGE_FILE_ARGS = (
    make_argument(
        "range_file", "text file, or folder of parts, with lines ip_from,ip_to[,label]"
    ),
    make_argument(
        "--strict",
        "stop at a malformed range line instead of setting it aside",
        action="store_true",
    ),
)
VIEW_LOG_ARG = make_argument(
    "view_log", "folder that holds the dated Parquet folders of the page-view log"
)
AD_LOG_ARG = make_argument(
    "ad_log", "folder that holds the dated Parquet folders of the ad log"
)
STRICT_IPS_ARG = make_argument(
    "--strict",
    "stop at a malformed address instead of setting it aside",
    action="store_true",
)
MONTH_ARGS = (
    make_argument("year", "year as the folder names spell it, such as 2018"),
    make_argument("month", "month as the folder names spell it, such as 07"),
)
FOLDERS_ARG = make_argument(
    "--folders", "read only these folders of the log", nargs="+", metavar="NAME"
)
NEW_OUTPUT_ARG = make_argument("output", "folder to create")
STORE_ARG = make_argument("store", "folder in which the result is kept from run to run")
REDO_ARG = make_argument(
    "--redo", "months to store again", nargs="+", default=[], metavar="YYYY_MM"
)
RUN_DATE_ARG = make_argument(
    "--run-date",
    "day of the run (default: today)",
    type=date.fromisoformat,
    metavar="YYYY-MM-DD",
)


def load_ranges_from_args(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the valid IP ranges from the file specified by :data:`RANGE_FILE_ARGS`."""
    return parse_valid_ranges(read_range_file(spark, args.range_file, args.strict))


def get_view_log(spark: SparkSession, args: Namespace) -> FolderLog:
    """Return the page-view log specified by :data:`VIEW_LOG_ARG`."""
    return FolderLog(spark, args.view_log, PAGE_VIEW_COLUMNS)


def get_ad_log(spark: SparkSession, args: Namespace) -> FolderLog:
    """Return the ad log specified by :data:`AD_LOG_ARG`."""
    return FolderLog(spark, args.ad_log, AD_REQUEST_COLUMNS)


def run_backfill(job: MonthlyBackfill, args: Namespace) -> None:
    """Run a backfill, reprocessing any months specified by :data:`REDO_ARG`, and print a summary."""
    result = job.run(args.redo)
    print_names("stored months", result.stored_months)
    print_names("skipped folders", result.skipped_folders)


def print_metrics(metrics: DataFrame) -> None:
    """Print each column of a single-row DataFrame as ``name: value``."""
    (row,) = metrics.collect()
    for name, value in zip(metrics.columns, row):
        print(f"{name}: {value}")


def print_names(title: str, names: list[Any]) -> None:
    """Print a title and a comma-separated list on one line."""
    print(f"{title}: {', '.join(map(str, names)) or 'none'}")

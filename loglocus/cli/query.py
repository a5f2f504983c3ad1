"""Subcommands that run named queries and read tables written by other subcommands."""

import inspect
from argparse import Namespace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loglocus import plans
from loglocus.cli import common
from loglocus.cli.common import make_argument
from loglocus.errors import InputError
from loglocus.plans.catalog import named_queries
from loglocus.sinks.versioned import VersionedFolder
from loglocus.sources.tables import SCHEMAS
from loglocus.workspace import write_table

_INPUTS = [
    make_argument(f"--{name.replace('_', '-')}", f"the site's {name}", metavar="PATH")
    for name in SCHEMAS
]
_RESULT = (
    make_argument("--output", "new folder for the whole result, as Parquet"),
    make_argument(
        "--show", "how many rows to print (default: %(default)s)", type=int, default=20
    ),
)

commands = common.CommandGroup()


@commands.declare(
    "query",
    make_argument(
        "name", "one of %(choices)s", choices=sorted(named_queries()), metavar="name"
    ),
    make_argument(
        "tables",
        "folder of Parquet tables such as page_views.parquet; or name each input's files",
        nargs="?",
    ),
    *_INPUTS,
    make_argument("--year", f"for a monthly query (default: {plans.YEAR})"),
    make_argument("--month", f"for a monthly query (default: {plans.MONTH})"),
    make_argument(
        "--run-date",
        f"for a query that publishes (default: {plans.RUN_DATE})",
        type=date.fromisoformat,
    ),
    make_argument(
        "--store",
        "where a query that stores something keeps it (default: a scratch folder)",
    ),
    *_RESULT,
)
def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a folder of tables or over individual input paths."""
    query = named_queries()[args.name]
    paths = {name: path for name in SCHEMAS if (path := getattr(args, name))}
    if bool(paths) == bool(args.tables):
        raise InputError("give either a folder of tables or the paths of the inputs")
    cli_options = {
        "year": args.year,
        "month": args.month,
        "run_date": args.run_date,
        "output": args.store,
    }
    query_kwargs = {name: value for name, value in cli_options.items() if value}
    if unsupported := query_kwargs.keys() - inspect.signature(query).parameters.keys():
        raise InputError(f"{args.name} has no {' and no '.join(sorted(unsupported))}")
    _output_result(query(spark, args.tables or paths, **query_kwargs), args)


@commands.declare(
    "stored",
    common.STORE_ARG,
    make_argument("table", "name of the table, such as report or entries"),
    *_RESULT,
)
def read_stored(spark: SparkSession, args: Namespace) -> None:
    """Show or export the current version of a table written by a batch job."""
    _output_result(VersionedFolder(spark, args.store).read(args.table), args)


def _output_result(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result = write_table(result, args.output)
    result.show(args.show, truncate=False)

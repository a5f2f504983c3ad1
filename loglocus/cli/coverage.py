"""Subcommands that match the page-view log against the IP range file."""

from argparse import Namespace

from pyspark.sql import SparkSession

from loglocus.cli import common
from loglocus.cli.common import make_argument
from loglocus.jobs import coverage, locate, range_upkeep
from loglocus.jobs.backfill import CoverageBackfill
from loglocus.operators.range_index import RangeCover
from loglocus.sinks.exports import require_output_available
from loglocus.sources.range_file import read_range_file, parse_valid_ranges
from loglocus.workspace import materialize

PREVIEW_CELL_WIDTH = 100

commands = common.CommandGroup()


@commands.declare(
    "coverage",
    *common.RANGE_FILE_ARGS,
    common.VIEW_LOG_ARG,
    *common.MONTH_ARGS,
    make_argument(
        "--write",
        f"write the unknown addresses to OUTPUT/{coverage.UNKNOWN_IPS_FOLDER}",
        action="store_true",
    ),
    make_argument(
        "--output",
        "where --write creates its folder (default: the working folder)",
        default=".",
    ),
    make_argument(
        "--quarantine",
        "new folder for the range lines, used and set aside",
        metavar="FOLDER",
    ),
    make_argument(
        "--preview", "show the first N rows of the log", type=int, metavar="N"
    ),
)
def report(spark: SparkSession, args: Namespace) -> None:
    """Report the share of one month's page views covered by the known IP ranges."""
    if args.write:
        require_output_available(spark, f"{args.output}/{coverage.UNKNOWN_IPS_FOLDER}")
    views = common.get_view_log(spark, args).month(args.year, args.month)
    parsed_lines = read_range_file(spark, args.range_file, args.strict)
    if args.quarantine:
        range_upkeep.write_validated_ranges(parsed_lines, args.quarantine)
    print("range lines set aside:", parsed_lines.where("status != 'ok'").count())
    ip_coverage = coverage.compute_ip_coverage(
        views, RangeCover(parse_valid_ranges(parsed_lines))
    )
    if args.write:
        ip_coverage = materialize(ip_coverage)
        coverage.export_unknown_ips(ip_coverage, args.output)
    common.print_metrics(coverage.build_coverage_report(ip_coverage))
    if args.preview:
        views.show(args.preview, truncate=PREVIEW_CELL_WIDTH)


@commands.declare(
    "coverage-backfill",
    *common.RANGE_FILE_ARGS,
    common.VIEW_LOG_ARG,
    common.STORE_ARG,
    common.REDO_ARG,
)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the coverage report and unknown IPs for every pending month."""
    job = CoverageBackfill(
        common.get_view_log(spark, args),
        RangeCover(common.load_ranges_from_args(spark, args)),
        args.store,
    )
    common.run_backfill(job, args)


@commands.declare(
    "locate",
    *common.RANGE_FILE_ARGS,
    common.VIEW_LOG_ARG,
    common.STORE_ARG,
    common.FOLDERS_ARG,
)
def locate_views(spark: SparkSession, args: Namespace) -> None:
    """Write page views enriched with city and region, overwriting only the output for the folders read."""
    locate.write_geolocated_views(
        common.get_view_log(spark, args).read(args.folders),
        common.load_ranges_from_args(spark, args),
        args.store,
    )

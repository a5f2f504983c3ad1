"""Subcommands that audit, validate and aggregate the logs."""

from argparse import Namespace

from pyspark.sql import SparkSession

from loglocus.cli import common
from loglocus.jobs import ad_log, log_audit
from loglocus.jobs.incremental import IpCounts

commands = common.CommandGroup()


@commands.declare(
    "inventory", common.VIEW_LOG_ARG, common.AD_LOG_ARG, *common.MONTH_ARGS
)
def inventory(spark: SparkSession, args: Namespace) -> None:
    """List the folders of both logs, and show which are read for the given month."""
    logs = {
        "page_views": common.get_view_log(spark, args),
        "ad_requests": common.get_ad_log(spark, args),
    }
    folders = log_audit.build_folder_inventory(logs, args.year, args.month).orderBy(
        "log_name", "log_dir"
    )
    folders.show(sum(len(log.folders()) for log in logs.values()), truncate=False)


@commands.declare(
    "ad-log-check",
    common.AD_LOG_ARG,
    common.NEW_OUTPUT_ARG,
    common.FOLDERS_ARG,
    common.STRICT_IPS_ARG,
)
def check_ad_log(spark: SparkSession, args: Namespace) -> None:
    """Write valid ad requests to a table, and quarantine invalid ones with the rejection reason."""
    validated_requests = ad_log.write_validated_requests(
        common.get_ad_log(spark, args).read(args.folders), args.output, args.strict
    )
    validated_requests.groupBy("verdict").count().orderBy("verdict").show()


@commands.declare("ip-counts", common.VIEW_LOG_ARG, common.STORE_ARG)
def ip_counts(spark: SparkSession, args: Namespace) -> None:
    """Incrementally merge new log folders into the table of view counts per IP."""
    common.print_names(
        "merged folders",
        IpCounts(spark, args.store).catch_up(common.get_view_log(spark, args)),
    )

"""Subcommands that validate, merge and flatten the IP range file."""

from argparse import Namespace

from pyspark.sql import SparkSession

from loglocus.cli import common
from loglocus.jobs import range_upkeep
from loglocus.sinks.exports import write_range_file
from loglocus.sources.range_file import read_range_file
from loglocus.workspace import write_table

commands = common.CommandGroup()


@commands.declare("ranges-check", *common.RANGE_FILE_ARGS, common.NEW_OUTPUT_ARG)
def check(spark: SparkSession, args: Namespace) -> None:
    """Write valid ranges to a typed table, and quarantine invalid lines."""
    validated_lines = range_upkeep.write_validated_ranges(
        read_range_file(spark, args.range_file, args.strict), args.output
    )
    validated_lines.groupBy("status").count().orderBy("status").show()


@commands.declare("ranges-merge", *common.RANGE_FILE_ARGS, common.NEW_OUTPUT_ARG)
def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge overlapping and adjacent ranges into a minimal range file that covers the same IPs."""
    write_range_file(
        range_upkeep.coalesce_ranges(common.load_ranges_from_args(spark, args)),
        args.output,
    )


@commands.declare("ranges-flatten", *common.RANGE_FILE_ARGS, common.NEW_OUTPUT_ARG)
def flatten(spark: SparkSession, args: Namespace) -> None:
    """Write a Parquet lookup table in which every IP has at most one label."""
    write_table(
        range_upkeep.flatten_ranges(common.load_ranges_from_args(spark, args)),
        args.output,
    )

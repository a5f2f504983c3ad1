"""Subcommands that build, publish and archive the IP-to-city directory."""

import csv
import sys
from argparse import Namespace
from datetime import date
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from loglocus.cli import common
from loglocus.cli.common import make_argument
from loglocus.jobs import archive, directory, directory_review, range_proposals
from loglocus.jobs.ad_log import (
    raise_on_bad_binary_ips,
    raise_on_bad_ips,
    get_valid_binary_records,
    get_valid_records,
)
from loglocus.jobs.backfill import DirectoryBackfill
from loglocus.jobs.directory import MAX_RECORDS, SelectionRule
from loglocus.jobs.place_history import PlaceHistory
from loglocus.jobs.standing_directory import IncrementalDirectory
from loglocus.sources.logs import read_binary_ad_log
from loglocus.sources.published import read_archive, read_published
from loglocus.workspace import materialize, write_table

PREVIEW_ROWS = 1000

_PUBLISHING = (
    make_argument(
        "output", "folder in which the dated CSV folder is created or replaced"
    ),
    common.RUN_DATE_ARG,
    make_argument(
        "--name",
        "what precedes the date in the output's name (default: %(default)s)",
        default="directory",
    ),
    make_argument(
        "--rule",
        "agree drops an address and region whose records name different cities; literal drops any with two records",
        type=SelectionRule,
        choices=list(SelectionRule),
        default=SelectionRule.AGREE,
    ),
    make_argument(
        "--max-records",
        "most records per address (default: %(default)s)",
        type=int,
        default=MAX_RECORDS,
    ),
    make_argument(
        "--preview",
        f"show {PREVIEW_ROWS} records for each number of records per address",
        action="store_true",
    ),
)

commands = common.CommandGroup()


@commands.declare(
    "directory",
    common.AD_LOG_ARG,
    *common.MONTH_ARGS,
    *_PUBLISHING,
    common.STRICT_IPS_ARG,
    make_argument(
        "--record-columns",
        "further columns that tell records apart",
        nargs="+",
        default=[],
        metavar="NAME",
    ),
    make_argument(
        "--all-record-columns",
        "let every stored column tell records apart",
        action="store_true",
    ),
)
def publish_month(spark: SparkSession, args: Namespace) -> None:
    """Publish one month's IP-to-city directory as CSV."""
    requests = common.get_ad_log(spark, args).month(args.year, args.month)
    if args.strict:
        raise_on_bad_ips(requests)
    extra_key_columns = (
        requests.drop("log_dir").columns
        if args.all_record_columns
        else args.record_columns
    )
    _publish_and_report(get_valid_records(requests, extra_key_columns), args)


@commands.declare(
    "directory-from-file",
    make_argument("file", "Parquet file whose text may be raw bytes"),
    *_PUBLISHING,
    common.STRICT_IPS_ARG,
)
def publish_file(spark: SparkSession, args: Namespace) -> None:
    """Build the directory from a single ad log file and publish it as CSV."""
    raw_requests = read_binary_ad_log(spark, args.file)
    if args.strict:
        raise_on_bad_binary_ips(raw_requests)
    _publish_and_report(get_valid_binary_records(raw_requests), args)


@commands.declare(
    "directory-sql",
    common.AD_LOG_ARG,
    *common.MONTH_ARGS,
    make_argument(
        "statement",
        f"SQL query over the view {directory_review.KEPT_RECORDS_VIEW} (ip, ua, location)",
    ),
    make_argument(
        "--output",
        "write the answer to this new Parquet table instead of printing it",
        metavar="FOLDER",
    ),
)
def ask(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query over the records used to build one month's directory."""
    records = get_valid_records(
        common.get_ad_log(spark, args).month(args.year, args.month)
    )
    result = directory_review.query_rare_records(records, args.statement)
    if args.output:
        print("written rows:", write_table(result, args.output).count())
    else:
        # Fetch the result to the driver one partition at a time.
        csv.writer(sys.stdout, lineterminator="\n").writerows(
            chain([result.columns], result.toLocalIterator())
        )


@commands.declare(
    "directory-backfill", common.AD_LOG_ARG, common.STORE_ARG, common.REDO_ARG
)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the directory for every pending month."""
    common.run_backfill(
        DirectoryBackfill(common.get_ad_log(spark, args), args.store), args
    )


@commands.declare(
    "directory-ranges", common.AD_LOG_ARG, common.NEW_OUTPUT_ARG, common.FOLDERS_ARG
)
def to_ranges(spark: SparkSession, args: Namespace) -> None:
    """Collapse the directory entries into an IP range file."""
    entries = directory.entries(
        get_valid_records(common.get_ad_log(spark, args).read(args.folders))
    )
    range_proposals.write_located_ranges(
        range_proposals.build_ranges_from_directory(entries), args.output
    )


@commands.declare(
    "directory-load",
    make_argument("published", "published CSV file, or folder of them"),
    common.STORE_ARG,
)
def load(spark: SparkSession, args: Namespace) -> None:
    """Ingest published directories into STORE/archive, writing invalid lines to STORE/quarantine."""
    parsed_lines = archive.ingest_published_lines(
        read_published(spark, args.published), args.store
    )
    parsed_lines.groupBy("status").count().orderBy("status").show()


@commands.declare(
    "directory-merge",
    common.AD_LOG_ARG,
    *common.MONTH_ARGS,
    common.STORE_ARG,
    common.RUN_DATE_ARG,
    make_argument(
        "--archive",
        "archive table to start from if nothing is stored yet",
        metavar="TABLE",
    ),
)
def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge one month's entries into the incremental directory."""
    requests = common.get_ad_log(spark, args).month(args.year, args.month)
    incremental_directory = IncrementalDirectory(spark, args.store)
    if args.archive:
        incremental_directory.start_from(read_archive(spark, args.archive))
    merged = incremental_directory.merge(
        directory.entries(get_valid_records(requests)), args.run_date or date.today()
    )
    merged.groupBy("outcome").count().orderBy("outcome").show()


@commands.declare(
    "directory-history",
    make_argument("archive", "archive table of published entries"),
    common.STORE_ARG,
)
def history(spark: SparkSession, args: Namespace) -> None:
    """Merge new runs from the archive into each IP's location history."""
    common.print_names(
        "merged runs",
        PlaceHistory(spark, args.store).merge(read_archive(spark, args.archive)),
    )


def _publish_and_report(records: DataFrame, args: Namespace) -> None:
    if args.preview:
        records = materialize(records)
        preview = directory_review.preview(records, PREVIEW_ROWS, args.max_records)
        preview.orderBy("ip_records", "preview_position").show(
            PREVIEW_ROWS * args.max_records, truncate=False
        )
    published = directory.publish_directory(
        records, args.output, args.run_date, args.rule, args.max_records, args.name
    )
    print("region_keys:", published.region_keys)
    print("written to:", published.folder)

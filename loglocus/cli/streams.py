"""Subcommands that run the streaming jobs."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from loglocus.cli import common
from loglocus.cli.common import make_argument
from loglocus.operators.range_index import RangeCover
from loglocus.sources.arrivals import read_parquet_stream, read_text_stream
from loglocus.sources.tables import SCHEMAS
from loglocus.streaming.counts import IpBursts, LiveWordCount
from loglocus.streaming.coverage import HourlyCoverage, UnknownIpFeed
from loglocus.streaming.directory import LiveDirectory
from loglocus.streaming.job import StreamJob
from loglocus.streaming.landing import PageViewLanding
from loglocus.streaming.matching import ViewAdMatch
from loglocus.streaming.sessions import IpSessions
from loglocus.workspace import write_table

_VIEWS = make_argument(
    "page_views", "folder or glob pattern in which Parquet files of page views arrive"
)
_REQUESTS = make_argument(
    "ad_requests", "folder or glob pattern in which Parquet files of ad requests arrive"
)
_RUNNING = (
    common.STORE_ARG,
    make_argument(
        "--every",
        "keep running with a batch this often, such as '5 minutes' (default: catch up and stop)",
    ),
    make_argument(
        "--files-per-batch", "most files to take into one batch", type=int, metavar="N"
    ),
    make_argument(
        "--export",
        "after catching up, copy the result to this new Parquet table",
        metavar="FOLDER",
    ),
)

commands = common.CommandGroup()


@commands.declare("stream-landing", _VIEWS, *_RUNNING)
def landing(spark: SparkSession, args: Namespace) -> None:
    """Ingest each incoming page view once into STORE/log, partitioned by event date."""
    _run_streaming_job(
        PageViewLanding(spark, args.store),
        args,
        _read_log_stream(spark, args, "page_views"),
    )


@commands.declare("stream-coverage", *common.RANGE_FILE_ARGS, _VIEWS, *_RUNNING)
def hourly_coverage(spark: SparkSession, args: Namespace) -> None:
    """Update hourly coverage from the page-view stream."""
    job = HourlyCoverage(
        spark, args.store, RangeCover(common.load_ranges_from_args(spark, args))
    )
    _run_streaming_job(job, args, _read_log_stream(spark, args, "page_views"))


@commands.declare("stream-unknown", *common.RANGE_FILE_ARGS, _VIEWS, *_RUNNING)
def unknown(spark: SparkSession, args: Namespace) -> None:
    """Append each new unknown IP once to STORE/announced."""
    job = UnknownIpFeed(
        spark, args.store, RangeCover(common.load_ranges_from_args(spark, args))
    )
    _run_streaming_job(job, args, _read_log_stream(spark, args, "page_views"))


@commands.declare("stream-directory", _REQUESTS, *_RUNNING)
def directory(spark: SparkSession, args: Namespace) -> None:
    """Update the directory from the ad-request stream."""
    _run_streaming_job(
        LiveDirectory(spark, args.store),
        args,
        _read_log_stream(spark, args, "ad_requests"),
    )


@commands.declare("stream-bursts", _VIEWS, *_RUNNING)
def bursts(spark: SparkSession, args: Namespace) -> None:
    """Update the traffic bursts table from the page-view stream."""
    _run_streaming_job(
        IpBursts(spark, args.store), args, _read_log_stream(spark, args, "page_views")
    )


@commands.declare("stream-sessions", *common.RANGE_FILE_ARGS, _VIEWS, *_RUNNING)
def sessions(spark: SparkSession, args: Namespace) -> None:
    """Update the sessions table from the page-view stream."""
    job = IpSessions(
        spark, args.store, RangeCover(common.load_ranges_from_args(spark, args))
    )
    _run_streaming_job(job, args, _read_log_stream(spark, args, "page_views"))


@commands.declare("stream-match", _VIEWS, _REQUESTS, *_RUNNING)
def match(spark: SparkSession, args: Namespace) -> None:
    """Geolocate incoming page views by joining them to subsequent ad requests."""
    streams = (
        _read_log_stream(spark, args, log) for log in ("page_views", "ad_requests")
    )
    _run_streaming_job(ViewAdMatch(spark, args.store), args, *streams)


@commands.declare(
    "stream-words",
    make_argument("text", "folder or glob pattern in which text files arrive"),
    *_RUNNING
)
def words(spark: SparkSession, args: Namespace) -> None:
    """Update word counts from a stream of text files."""
    _run_streaming_job(
        LiveWordCount(spark, args.store),
        args,
        read_text_stream(spark, args.text, args.files_per_batch),
    )


def _read_log_stream(spark: SparkSession, args: Namespace, log: str) -> DataFrame:
    return read_parquet_stream(
        spark, getattr(args, log), SCHEMAS[log], args.files_per_batch
    )


def _run_streaming_job(job: StreamJob, args: Namespace, *streams: DataFrame) -> None:
    job.start(*streams, interval=args.every).awaitTermination()
    result = write_table(job.read(), args.export) if args.export else job.read()
    print("stored rows:", result.count())

"""Subcommands that save sketches and models, and later use them without rereading the source data."""

from argparse import Namespace

from pyspark.sql import SparkSession

from loglocus.cli import common
from loglocus.cli.common import make_argument
from loglocus.jobs.estimates import (
    DailyIpSketches,
    PublishedIpFilter,
    estimate_distinct_ips,
)
from loglocus.models import region, rhythm, shared_ips
from loglocus.operators.range_index import RangeCover
from loglocus.sources.published import read_archive
from loglocus.workspace import write_table

commands = common.CommandGroup()


@commands.declare(
    "sketch-days", *common.RANGE_FILE_ARGS, common.VIEW_LOG_ARG, common.STORE_ARG
)
def sketch_days(spark: SparkSession, args: Namespace) -> None:
    """Merge new log folders into the stored daily IP sketches."""
    sketches = DailyIpSketches(
        spark, args.store, RangeCover(common.load_ranges_from_args(spark, args))
    )
    common.print_names(
        "merged folders", sketches.catch_up(common.get_view_log(spark, args))
    )


@commands.declare("estimate-ips", common.STORE_ARG)
def estimate_ips(spark: SparkSession, args: Namespace) -> None:
    """Print distinct and unknown IP counts per day, per month and overall, estimated from the stored sketches."""
    estimates = estimate_distinct_ips(spark, args.store)
    estimates.orderBy("time_period").show(estimates.count())


@commands.declare(
    "sketch-published",
    make_argument("archive", "archive table of published entries"),
    common.STORE_ARG,
)
def sketch_published(spark: SparkSession, args: Namespace) -> None:
    """Build and save a compact membership filter of all published IPs."""
    PublishedIpFilter(spark, args.store).rebuild(read_archive(spark, args.archive))


@commands.declare(
    "screen-ips",
    common.AD_LOG_ARG,
    common.STORE_ARG,
    common.NEW_OUTPUT_ARG,
    common.FOLDERS_ARG,
)
def screen_ips(spark: SparkSession, args: Namespace) -> None:
    """Flag ad log IPs that are definitely new according to the saved membership filter."""
    requests = common.get_ad_log(spark, args).read(args.folders)
    write_table(PublishedIpFilter(spark, args.store).screen(requests), args.output)


@commands.declare(
    "train-regions", common.AD_LOG_ARG, common.STORE_ARG, common.FOLDERS_ARG
)
def train_regions(spark: SparkSession, args: Namespace) -> None:
    """Train and save a model that predicts an IP's region."""
    _, accuracy = region.train_and_evaluate(
        common.get_ad_log(spark, args).read(args.folders), args.store
    )
    print("held-out accuracy:", accuracy)


@commands.declare(
    "predict-regions",
    common.VIEW_LOG_ARG,
    common.STORE_ARG,
    common.NEW_OUTPUT_ARG,
    common.FOLDERS_ARG,
)
def predict_regions(spark: SparkSession, args: Namespace) -> None:
    """Predict the region of each page-view IP with the saved model."""
    ips = (
        common.get_view_log(spark, args)
        .read(args.folders)
        .select("ip")
        .dropna()
        .distinct()
    )
    write_table(region.RegionModel(spark, args.store).predict(ips), args.output)


@commands.declare(
    "train-shared", common.VIEW_LOG_ARG, common.AD_LOG_ARG, common.STORE_ARG
)
def train_shared(spark: SparkSession, args: Namespace) -> None:
    """Train and save a classifier that detects shared IPs."""
    views = common.get_view_log(spark, args).read()
    requests = common.get_ad_log(spark, args).read()
    _, auc = shared_ips.train_and_test(views, requests, args.store)
    print("held-out area under the ROC curve:", auc)


@commands.declare(
    "score-shared",
    common.VIEW_LOG_ARG,
    common.STORE_ARG,
    common.NEW_OUTPUT_ARG,
    common.FOLDERS_ARG,
)
def score_shared(spark: SparkSession, args: Namespace) -> None:
    """Score each page-view IP with the saved shared-IP classifier."""
    features = shared_ips.build_ip_features(
        common.get_view_log(spark, args).read(args.folders)
    )
    write_table(
        shared_ips.SharedIpModel(spark, args.store)
        .score(features)
        .select("ip", "score"),
        args.output,
    )


@commands.declare(
    "cluster-subnets",
    common.VIEW_LOG_ARG,
    common.STORE_ARG,
    common.NEW_OUTPUT_ARG,
    common.FOLDERS_ARG,
)
def cluster_subnets(spark: SparkSession, args: Namespace) -> None:
    """Cluster subnets by daily traffic pattern, and save each cluster's mean profile."""
    write_table(
        rhythm.cluster_subnets(
            common.get_view_log(spark, args).read(args.folders), args.store
        ),
        args.output,
    )

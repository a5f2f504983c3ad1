"""Model training and scoring queries."""

import logging

from pyspark.sql import DataFrame, SparkSession

from loglocus.jobs import coverage
from loglocus.models import automation, region, rhythm, shared_ips
from loglocus.operators.range_index import RangeCover
from loglocus.sources.tables import Tables, read_ranges, read_table
from loglocus.workspace import new_scratch_path

logger = logging.getLogger(__name__)


def region_from_ip_model(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Train and save an IP-to-region model and return its predictions for held-out IPs."""
    requests = read_table(spark, tables, "ad_requests")
    predictions, accuracy = region.train_and_evaluate(
        requests, output or new_scratch_path(spark)
    )
    logger.info("held-out accuracy: %s", accuracy)
    return predictions


def shared_ip_classifier(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Train and save a shared-IP classifier and return its scores for held-out IPs."""
    views = read_table(spark, tables, "page_views")
    requests = read_table(spark, tables, "ad_requests")
    scores, roc_auc = shared_ips.train_and_test(
        views, requests, output or new_scratch_path(spark)
    )
    logger.info("held-out area under the ROC curve: %s", roc_auc)
    return scores


def subnet_rhythm_clusters(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Cluster high-traffic subnets by daily activity pattern and write each cluster's mean profile."""
    return rhythm.cluster_subnets(
        read_table(spark, tables, "page_views"), output or new_scratch_path(spark)
    )


def automated_ip_scores(spark: SparkSession, tables: Tables) -> DataFrame:
    """Score each IP's page views from 0 (human-like) to 1 (bot-like)."""
    return automation.compute_automation_scores(read_table(spark, tables, "page_views"))


def coverage_by_automation(spark: SparkSession, tables: Tables) -> DataFrame:
    """Aggregate coverage separately for human-like and bot-like IPs."""
    views = read_table(spark, tables, "page_views")
    ip_coverage = coverage.compute_ip_coverage(
        views, RangeCover(read_ranges(spark, tables))
    )
    return coverage.aggregate_by_automation(
        ip_coverage, automation.compute_automation_scores(views)
    )

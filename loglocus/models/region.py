"""Predict the region of an IP address from nearby addresses with known regions."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    explode,
    isnotnull,
    lag,
    lit,
    max_by,
    min_by,
    posexplode,
    struct,
    when,
)

from loglocus.functions.addresses import get_network_address
from loglocus.functions.aggregates import weighted_mode
from loglocus.jobs.ad_log import get_ip_regions
from loglocus.models import train_test_split
from loglocus.sinks.versioned import VersionedFolder
from loglocus.workspace import materialize, materialize_with_metric

# Networks are rarely split below a /24, and prefixes shorter than /16 have little predictive value.
SUBNET, NETWORK = 24, 16
PREFIX_LENGTHS = (SUBNET, 23, 22, 21, 20, NETWORK)
# Shorter prefixes are used only if neighbouring subnets beat the baseline by this many standard errors.
SIGN_TEST_THRESHOLD = 3


class RegionModel:
    """Predicts regions by longest prefix match against a prefix-to-region lookup table.

    Each prefix maps to the most frequent region among its training examples. Most prefixes have few
    examples, so ties are common; they are broken by frequency in the next shorter prefix. Unmatched
    addresses fall back to the most frequent region overall. Only /24 prefixes are used unless the
    training data shows that neighbouring subnets share regions.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._store = VersionedFolder(spark, path)

    def fit(self, examples: DataFrame) -> None:
        """Train on distinct numeric ``ip`` values labelled with ``region_name``, and save the model."""
        counts = materialize(
            examples.groupBy(
                get_network_address("ip", SUBNET).alias("subnet"), "region_name"
            )
            .count()
            .withColumn("network", get_network_address("subnet", NETWORK))
        )
        region_counts = counts.groupBy("region_name").agg(F.sum("count").alias("count"))
        fallback = region_counts.agg(weighted_mode("region_name", "count")).first()[0]
        lengths = (
            PREFIX_LENGTHS if _neighbours_beat_baseline(counts, fallback) else (SUBNET,)
        )
        self._store.commit(
            {"prefixes": _majority_region_by_prefix(counts, lengths)},
            {"fallback": fallback, "lengths": lengths},
        )

    def predict(self, addresses: DataFrame) -> DataFrame:
        """Add ``predicted_region`` to rows with distinct numeric ``ip`` values."""
        metadata = self._store.notes()
        longest_match = max_by(
            "region", when(isnotnull("region"), col("prefix_length"))
        )
        return (
            addresses.withColumn("prefix_length", explode(lit(metadata["lengths"])))
            .withColumn("block_start", get_network_address("ip", "prefix_length"))
            .join(
                self._store.read("prefixes"), ["prefix_length", "block_start"], "left"
            )
            .groupBy(*addresses.columns)
            .agg(
                coalesce(longest_match, lit(metadata["fallback"])).alias(
                    "predicted_region"
                )
            )
        )


def train_and_evaluate(
    requests: DataFrame, path: str
) -> tuple[DataFrame, float | None]:
    """Train and save a model on the ad log's single-region IPs. Return test set predictions and accuracy."""
    train_df, test_df = train_test_split(
        materialize(get_ip_regions(requests).where("region_name IS NOT NULL"))
    )
    model = RegionModel(requests.sparkSession, path)
    model.fit(train_df)
    is_correct = col("region_name").eqNullSafe(col("predicted_region"))
    return materialize_with_metric(model.predict(test_df), avg(is_correct.cast("int")))


def _neighbours_beat_baseline(counts: DataFrame, fallback: str | None) -> bool:
    """Use a sign test to check whether the preceding subnet predicts a subnet's region better than ``fallback``."""
    subnets = counts.groupBy("network", "subnet").agg(
        weighted_mode("region_name", "count").alias("region")
    )
    pairs = subnets.withColumn(
        "neighbour", lag("region").over(Window.partitionBy("network").orderBy("subnet"))
    )
    disagreements = pairs.where(col("neighbour") != fallback)
    region = col("region")
    wins, losses = disagreements.agg(
        count_if(region == col("neighbour")), count_if(region == fallback)
    ).first()
    return wins - losses > SIGN_TEST_THRESHOLD * math.sqrt(wins + losses)


def _majority_region_by_prefix(counts: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Return ``prefix_length``, ``block_start`` and the most frequent ``region`` for each prefix with examples."""
    # The region's count in each enclosing prefix, longest prefix first, negated so the highest count sorts first.
    negated_counts = (
        -F.sum("count").over(
            Window.partitionBy(
                "network", "region_name", get_network_address("subnet", length)
            )
        )
        for length in lengths
    )
    sort_key = F.slice("ranks", col("level") + 1, len(lengths))
    # All steps share one shuffle. Skew is bounded at 65,536 examples per network.
    return (
        counts.repartition("network")
        .withColumn("ranks", array(*negated_counts))
        .select("*", posexplode(lit(list(lengths))).alias("level", "prefix_length"))
        .groupBy(
            "network",
            "prefix_length",
            get_network_address("subnet", "prefix_length").alias("block_start"),
        )
        .agg(min_by("region_name", struct(sort_key, "region_name")).alias("region"))
        .drop("network")
    )

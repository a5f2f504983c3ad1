"""Classify IP addresses as shared using only page view features, with labels from the ad log."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    exp,
    isnull,
    lit,
    log,
    log1p,
    nullifzero,
)

from loglocus.functions.dates import DAY, to_time_bucket
from loglocus.jobs.ad_log import with_numeric_ip, get_valid_records
from loglocus.jobs.directory import MAX_RECORDS
from loglocus.models import train_test_split
from loglocus.sinks.versioned import VersionedFolder
from loglocus.workspace import materialize

FEATURES = ("log_views", "log_browsers", "log_visitors", "log_days", "many_browsers")
# The baseline ranks IPs by view count alone.
BASELINE_WEIGHTS = {"intercept": 0.0, "log_views": 1.0}
# ROC AUC gain over the baseline required to use the fitted regression.
MIN_AUC_GAIN = 0.02


def aggregate_ip_counts(views: DataFrame) -> DataFrame:
    """Count ``views`` and distinct ``browsers``, ``visitors`` and ``days`` per ``ip``.

    Spark groups by IP and value first, so a hot key such as a gateway is partially aggregated
    before the shuffle and spread across partitions by value.
    """
    return (
        views.where("ip IS NOT NULL")
        .groupBy("ip")
        .agg(
            count("*").alias("views"),
            (count_distinct("ua") + F.max(isnull("ua").cast("int"))).alias("browsers"),
            count_distinct(nullifzero("visitor_id")).alias("visitors"),
            count_distinct(to_time_bucket("ts", DAY)).alias("days"),
        )
    )


def build_ip_features(views: DataFrame) -> DataFrame:
    """Build :data:`FEATURES` per ``ip``. Browser count matters most, since each browser adds an ad log record."""
    return aggregate_ip_counts(views).select(
        "ip",
        log("views").alias("log_views"),
        log("browsers").alias("log_browsers"),
        log1p("visitors").alias("log_visitors"),
        log1p("days").alias("log_days"),
        (col("browsers") > MAX_RECORDS).cast("double").alias("many_browsers"),
    )


class SharedIpModel:
    """A logistic regression model. Only the weights are saved, so scoring is a plain column expression."""

    def __init__(self, spark: SparkSession, path: str):
        self._store = VersionedFolder(spark, path)

    def fit(self, examples: DataFrame) -> None:
        """Train on :func:`build_ip_features` output labelled with ``is_shared``, and save the model.

        High-traffic IPs are often shared, so view count is a reasonable baseline. The model falls back
        to that baseline unless the regression improves training AUC by more than :data:`MIN_AUC_GAIN`.
        """
        # Features come from small counts, so most examples are duplicates. Deduplicate and weight by frequency.
        weighted = materialize(
            examples.groupBy(*FEATURES, "is_shared").agg(count("*").alias("weight"))
        )
        weights = BASELINE_WEIGHTS
        if _has_both_classes(weighted):
            fitted_weights = _fit_logistic_regression(weighted)
            if (
                _weighted_auc(_with_score(weighted, fitted_weights))
                > _weighted_auc(_with_score(weighted, BASELINE_WEIGHTS)) + MIN_AUC_GAIN
            ):
                weights = fitted_weights
        self._store.commit({}, {"weights": weights})

    def score(self, features: DataFrame) -> DataFrame:
        """Add a 0-1 ``score`` to :func:`build_ip_features` output. Higher means more likely to be shared."""
        return _with_score(features, self._store.notes()["weights"])


def area_under_roc(scored: DataFrame) -> float | None:
    """Return the ROC AUC, counting ties as half, or None unless both classes are present."""
    return (
        _weighted_auc(scored.withColumn("weight", lit(1)))
        if _has_both_classes(scored)
        else None
    )


def train_and_test(
    views: DataFrame, requests: DataFrame, path: str
) -> tuple[DataFrame, float | None]:
    """Train and save a model on the IPs present in both logs. Return test set scores and ROC AUC."""
    labels = (
        with_numeric_ip(get_valid_records(requests))
        .groupBy("ip")
        .agg((count("*") > MAX_RECORDS).alias("is_shared"))
    )
    train_df, test_df = train_test_split(
        materialize(build_ip_features(views).join(labels, "ip"))
    )
    model = SharedIpModel(views.sparkSession, path)
    model.fit(train_df)
    scored = model.score(test_df).select("ip", "is_shared", "score")
    return scored, area_under_roc(scored)


def _fit_logistic_regression(examples: DataFrame) -> dict[str, float]:
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        _with_label(examples)
    )
    model = LogisticRegression(weightCol="weight", regParam=0.001, tol=1e-4).fit(
        vectors
    )
    return {
        "intercept": model.intercept,
        **dict(zip(FEATURES, model.coefficients.toArray().tolist(), strict=True)),
    }


def _with_score(features: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    log_odds = weights["intercept"] + sum(
        weights[name] * col(name) for name in FEATURES if name in weights
    )
    return features.withColumn("score", 1 / (1 + exp(-log_odds)))


def _weighted_auc(scored: DataFrame) -> float:
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", weightCol="weight", numBins=0
    )
    return evaluator.evaluate(_with_label(scored))


def _with_label(examples: DataFrame) -> DataFrame:
    return examples.withColumn("label", col("is_shared").cast("double"))


def _has_both_classes(examples: DataFrame) -> bool:
    return bool(examples.agg(bool_or("is_shared") & ~bool_and("is_shared")).first()[0])

"""Detect automated traffic by scoring IP addresses on their page view behaviour.

Volume alone would flag every gateway, so behaviour is measured per *client* (a cookie and user
agent pair) and averaged per IP. A gateway with many human users then scores like a single user.
A crawler that rotates its cookie on every request would appear as many users, so when nearly all
cookies of an IP and user agent have a single hit, they are treated as one client.

Activity is counted in *hits*: the distinct seconds in which a client viewed a page. Redelivered
rows fall in the same second, so duplicates do not inflate the counts.
"""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    greatest,
    isnull,
    lit,
    pmod,
    unix_seconds,
    when,
    xxhash64,
)

from loglocus.functions.aggregates import count_distinct_mod_64
from loglocus.functions.dates import MINUTE, to_time_bucket
from loglocus.jobs.page_views import filter_views_with_ip_and_ts
from loglocus.operators.skew import lookup_join

# The value at which each signal alone yields a score of 0.5.
SIGNAL_THRESHOLDS = {"hits_per_minute": 8, "hits_per_hour": 45, "hours_per_day": 16}
# Steepness of the score curve: half the threshold scores 0.06, and twice the threshold scores 0.94.
SCORE_STEEPNESS = 4
# Ignore cookies once both the count and the ratio of single-hit cookies reach these thresholds.
_MIN_THROWAWAY_COOKIES = 20
_MIN_THROWAWAY_RATIO = 0.9


def compute_behaviour_signals(views: DataFrame) -> DataFrame:
    """Compute ``hits`` and three behaviour signals for each IP with timestamped views.

    The signals are hit-weighted averages of client activity: hits per minute (request rate),
    hits per hour (sustained load) and active hours per day (round-the-clock activity).
    """
    hits = col("hits")
    events = filter_views_with_ip_and_ts(views).select(
        "ip", xxhash64("ua").alias("agent"), "visitor_id", "ts"
    )
    client_id = xxhash64("agent", when(isnull("throwaways"), col("visitor_id")))
    minute_stats = (
        lookup_join(events, _find_cookie_rotators(events), ["ip", "agent"], lit(64))
        .groupBy(
            "ip",
            client_id.alias("client"),
            to_time_bucket("ts", MINUTE).alias("minute"),
        )
        .agg(count_distinct_mod_64(pmod(unix_seconds("ts"), MINUTE)).alias("hits"))
        .withColumns(
            {"hour": floor(col("minute") / 60), "day": floor(col("minute") / 1440)}
        )
    )
    # The hourly and daily aggregations share one shuffle. Skew is bounded at 1,440 rows per client per day.
    client_day_keys = ("ip", "client", "day")
    hourly_stats = (
        minute_stats.repartition(*client_day_keys)
        .groupBy(*client_day_keys, "hour")
        .agg(F.sum(hits).alias("hits"), F.sum(hits * hits).alias("minute_load"))
    )
    daily_stats = hourly_stats.groupBy(*client_day_keys).agg(
        F.sum(hits).alias("hits"),
        F.sum("minute_load").alias("minute_load"),
        F.sum(hits * hits).alias("hour_load"),
        count("*").alias("hours"),
    )
    return daily_stats.groupBy("ip").agg(
        F.sum(hits).alias("hits"),
        (F.sum("minute_load") / F.sum(hits)).alias("hits_per_minute"),
        (F.sum("hour_load") / F.sum(hits)).alias("hits_per_hour"),
        (F.sum(hits * col("hours")) / F.sum(hits)).alias("hours_per_day"),
    )


def compute_automation_scores(views: DataFrame) -> DataFrame:
    """Add a 0-1 ``score`` and ``is_automated`` to :func:`compute_behaviour_signals`. Any one signal can flag an IP."""
    human_scores = (
        1 / (1 + F.pow(col(signal) / threshold, SCORE_STEEPNESS))
        for signal, threshold in SIGNAL_THRESHOLDS.items()
    )
    scored = compute_behaviour_signals(views).withColumn(
        "score", 1 - reduce(operator.mul, human_scores)
    )
    return scored.withColumn("is_automated", col("score") >= 0.5)


def _find_cookie_rotators(events: DataFrame) -> DataFrame:
    """Find ``ip`` and ``agent`` pairs where nearly all cookies have a single hit, counted in ``throwaways``."""
    second = unix_seconds("ts")
    cookies = events.groupBy("ip", "agent", "visitor_id").agg(
        (F.min(second) == F.max(second)).alias("is_throwaway")
    )
    cookie_counts = cookies.groupBy("ip", "agent").agg(
        count_if("is_throwaway").alias("throwaways"), count("*").alias("all")
    )
    threshold = greatest(col("all") * _MIN_THROWAWAY_RATIO, lit(_MIN_THROWAWAY_COOKIES))
    return cookie_counts.where(col("throwaways") >= threshold).drop("all")

"""Cluster /24 subnets by hourly traffic profile, which differs across home, office, mobile and server networks.

Uses k-means, initialized by grouping subnets on their busiest quarter of the day. Each iteration can
only improve on that baseline, and the result is deterministic. MLlib's DataFrame-based k-means does
not accept initial centroids, so it guarantees neither. Each iteration is a single aggregation that
collects only the four centroids to the driver.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    col,
    count_if,
    desc,
    expr,
    floor,
    get,
    isnotnull,
    lit,
    pmod,
    sqrt,
    transform,
)

from loglocus.functions.addresses import is_ipv4, format_subnet, get_subnet_id
from loglocus.functions.dates import HOUR, to_time_bucket
from loglocus.sinks.versioned import VersionedFolder
from loglocus.workspace import materialize_with_count

HOURS_PER_DAY = 24
NUM_CLUSTERS = 4
# Stop iterating once at most this fraction of subnets would be reassigned.
CONVERGENCE_THRESHOLD = 0.02
# Distances to a centroid below this value are treated as floating-point error.
_DISTANCE_TOLERANCE = 1e-9

Centroids = Mapping[int, Sequence[float]]


def build_hourly_profiles(views: DataFrame, min_views: int = 20) -> DataFrame:
    """Compute ``views``, ``profile`` (fraction of views per UTC hour) and ``busiest_quarter`` per ``block``."""
    hour = col("hour")
    width = HOURS_PER_DAY // NUM_CLUSTERS
    subnet_counts = (
        views.where(is_ipv4("ip") & isnotnull("ts"))
        .withColumn("hour", pmod(to_time_bucket("ts", HOUR), HOURS_PER_DAY))
        .groupBy(get_subnet_id("ip").alias("block"))
        .agg(
            F.count("*").alias("views"),
            array(*(count_if(hour == i) for i in range(HOURS_PER_DAY))).alias("hours"),
            array(
                *(count_if(floor(hour / width) == i) for i in range(NUM_CLUSTERS))
            ).alias("quarters"),
        )
    )
    return subnet_counts.where(col("views") >= min_views).select(
        "block",
        "views",
        transform("hours", lambda count: count / col("views")).alias("profile"),
        _index_of(array_max("quarters"), col("quarters")).alias("busiest_quarter"),
    )


def cluster_subnets(views: DataFrame, path: str) -> DataFrame:
    """Return the ``cluster_id`` and ``distance`` to its centroid for each ``subnet`` with enough views.

    The centroids are saved to the ``clusters`` table under ``path``.
    """
    profiles, subnet_count = materialize_with_count(build_hourly_profiles(views))
    assignment = col("busiest_quarter")
    centroids, _ = _update_centroids(profiles, assignment, assignment)
    while centroids:
        reseeded_centroids = _reseed_empty_clusters(profiles, centroids)
        distances = _centroid_distances(reseeded_centroids)
        nearest_cluster = _index_of(array_min(distances), distances)
        next_centroids, reassigned_count = _update_centroids(
            profiles, assignment, nearest_cluster
        )
        if (
            len(reseeded_centroids) == len(centroids)
            and reassigned_count <= CONVERGENCE_THRESHOLD * subnet_count
        ):
            break
        assignment = nearest_cluster
        centroids = next_centroids

    assigned = profiles.withColumn("cluster_id", assignment)
    clusters = assigned.groupBy("cluster_id").agg(
        F.count("*").alias("subnets"), _mean_profile()
    )
    VersionedFolder(views.sparkSession, path).commit({"clusters": clusters})
    distance = get(_centroid_distances(centroids), "cluster_id")
    return assigned.select(
        format_subnet("block").alias("subnet"),
        "views",
        "cluster_id",
        distance.alias("distance"),
    )


def _update_centroids(
    profiles: DataFrame, old_assignment: Column, new_assignment: Column
) -> tuple[Centroids, int]:
    """Return the centroids for ``new_assignment`` and the number of subnets that changed cluster."""
    reassigned_count = count_if(col("cluster_id") != col("old_id")).alias("moved")
    assigned = profiles.withColumns(
        {"cluster_id": new_assignment, "old_id": old_assignment}
    )
    clusters = (
        assigned.groupBy("cluster_id").agg(_mean_profile(), reassigned_count).collect()
    )
    return {row.cluster_id: row.mean_profile for row in clusters}, sum(
        row.moved for row in clusters
    )


def _mean_profile() -> Column:
    return expr(
        f"array({', '.join(f'avg(profile[{hour}])' for hour in range(HOURS_PER_DAY))}) AS mean_profile"
    )


def _reseed_empty_clusters(profiles: DataFrame, centroids: Centroids) -> Centroids:
    """Reseed each empty cluster with the profile farthest from its nearest centroid, unless within tolerance."""
    reseeded = dict(centroids)
    for cluster_id in sorted(set(range(NUM_CLUSTERS)).difference(centroids)):
        distances = profiles.select(
            array_min(_centroid_distances(reseeded)).alias("distance"),
            "block",
            "profile",
        )
        farthest = distances.orderBy(desc("distance"), "block").first()
        if farthest.distance < _DISTANCE_TOLERANCE:
            break
        reseeded[cluster_id] = farthest.profile
    return reseeded


def _centroid_distances(centroids: Centroids) -> Column:
    """Return Euclidean distances from ``profile`` to the centroids by cluster ID, with infinity for missing ones."""

    def distance_to(centroid: Sequence[float]) -> Column:
        return sqrt(
            expr(
                " + ".join(
                    f"pow(profile[{hour}] - {share!r}D, 2)"
                    for hour, share in enumerate(centroid)
                )
            )
        )

    return array(
        *(
            distance_to(centroids[i]) if i in centroids else lit(math.inf)
            for i in range(NUM_CLUSTERS)
        )
    )


def _index_of(value: Column, values: Column) -> Column:
    """Return the zero-based index of the first occurrence of ``value`` in ``values``."""
    return (array_position(values, value) - 1).cast("int")

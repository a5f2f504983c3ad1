"""Graph analysis of IPs that share visitors and are therefore likely to share a location."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from loglocus.functions.addresses import is_private
from loglocus.operators.graph import connected_components
from loglocus.operators.nearest import find_nearest_sources
from loglocus.operators.range_index import RangeLookup
from loglocus.operators.skew import filter_small_groups, with_group_totals
from loglocus.workspace import materialize

# An IP or cookie with a higher degree is a gateway or a placeholder, and would connect unrelated users.
MAX_LINKS = 20


def build_ip_visitor_edges(views: DataFrame, max_degree: int = MAX_LINKS) -> DataFrame:
    """Return the distinct edges between non-private IPs (``node``) and visitors (``tie``).

    Edges are dropped if either endpoint exceeds ``max_degree``.
    """
    eligible_views = views.where("ip IS NOT NULL AND visitor_id IS NOT NULL").where(
        ~is_private("ip")
    )
    edges = eligible_views.select(
        col("ip").alias("node"), col("visitor_id").alias("tie")
    ).distinct()
    low_degree_ip_edges = filter_small_groups(
        edges, "node", max_degree, "address_links"
    )
    low_degree_visitor_edges = filter_small_groups(
        edges, "tie", max_degree, "visitor_links"
    )
    return low_degree_ip_edges.join(low_degree_visitor_edges, ["node", "tie"]).select(
        "node", "tie"
    )


def find_ip_components(views: DataFrame) -> DataFrame:
    """Return each ``ip`` in the IP-visitor graph with the smallest IP and the size of its connected component."""
    components = materialize(connected_components(build_ip_visitor_edges(views)))
    nodes_with_stats = with_group_totals(
        components, ["component"], group_ip=F.min("node"), group_size=count("*")
    )
    return nodes_with_stats.select(col("node").alias("ip"), "group_ip", "group_size")


def propagate_labels(views: DataFrame, ranges: DataFrame) -> DataFrame:
    """Assign each linked unknown IP the ``label`` of the nearest covered IP, measured in ``hops``."""
    label_lookup = RangeLookup(ranges, "label")
    edges = label_lookup.attach(build_ip_visitor_edges(views), "node").select(
        "node", "tie", isnotnull("line_id").alias("is_source")
    )
    nearest_sources = find_nearest_sources(edges)
    labeled = label_lookup.attach(
        nearest_sources, "source", hot_keys_from=nearest_sources
    )
    return labeled.select(
        col("node").alias("ip"), "hops", col("source").alias("source_ip"), "label"
    )

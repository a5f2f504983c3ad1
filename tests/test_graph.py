"""Tests for graph operators against a plain Python breadth-first search."""

from collections import defaultdict
from random import Random

import pytest

from loglocus.limits import ROWS_PER_TASK_SETTING
from loglocus.operators.graph import connected_components
from loglocus.operators.nearest import find_nearest_sources
from tests.awkward import MAX, MIN
from tests.support import to_multiset, create_df, collect_multiset, settings


def make_chain_edges(nodes, first_link_key=0):
    return [
        (node, first_link_key + index + offset)
        for index, node in enumerate(nodes)
        for offset in (0, 1)
    ]


def compute_hop_distances(edges, source):
    nodes_by_key = defaultdict(list)
    keys_by_node = defaultdict(list)
    for node, link_key in edges:
        nodes_by_key[link_key].append(node)
        keys_by_node[node].append(link_key)
    hops, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in {
            other for link_key in keys_by_node[node] for other in nodes_by_key[link_key]
        } - hops.keys():
            hops[neighbour] = hops[node] + 1
            queue.append(neighbour)
    return hops


@pytest.mark.parametrize("task_size", ["30", "100000"])
def test_connected_components_on_long_chain_and_sparse_graph(spark, task_size):
    rng = Random(1)
    sparse_edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(280)]
    edges = {*make_chain_edges([MIN, *range(1000, 3000), MAX], 1000), *sparse_edges}
    with settings(spark, {ROWS_PER_TASK_SETTING: task_size}):
        actual = connected_components(
            create_df(spark, "node bigint, tie bigint", edges)
        ).collect()
    assert sorted(node for node, _ in actual) == sorted({node for node, _ in edges})
    nodes_by_component = defaultdict(set)
    for node, component in actual:
        nodes_by_component[component].add(node)
    assert all(
        nodes == compute_hop_distances(edges, component).keys()
        for component, nodes in nodes_by_component.items()
    )


@pytest.mark.parametrize("task_size", ["30", "100000"])
def test_nearest_sources(spark, task_size):
    rng = Random(2)
    unreachable_edges = make_chain_edges(range(1000, 1040), 1000) + make_chain_edges(
        range(2000, 2003), 2000
    )
    edges = {
        *unreachable_edges,
        *((rng.randrange(200), rng.randrange(200)) for _ in range(380)),
    }
    nodes = {node for node, _ in edges}
    hops_by_source = {
        source: compute_hop_distances(edges, source)
        for source in nodes
        if source < 1000 and source % 9 == 0
    }
    expected = [
        (
            node,
            *min(
                (
                    (hops[node], source)
                    for source, hops in hops_by_source.items()
                    if node in hops
                ),
                default=(None, None),
            ),
        )
        for node in nodes - hops_by_source.keys()
    ]
    edges_df = create_df(
        spark,
        "node bigint, tie bigint, is_source boolean",
        [(*edge, edge[0] in hops_by_source) for edge in edges],
    )
    with settings(spark, {ROWS_PER_TASK_SETTING: task_size}):
        assert collect_multiset(find_nearest_sources(edges_df)) == to_multiset(expected)


def test_nearest_sources_on_long_chain_with_source_at_each_end(spark):
    edges = [
        (node, link_key, node in (0, 3000))
        for node, link_key in make_chain_edges(range(3001))
    ]
    actual_df = find_nearest_sources(
        create_df(spark, "node bigint, tie bigint, is_source boolean", edges)
    )
    assert collect_multiset(actual_df) == to_multiset(
        (node, *min((node, 0), (3000 - node, 3000))) for node in range(1, 3000)
    )


def test_nearest_sources_on_chain_exceeding_task_row_limit(spark, large_scale):
    edges = [
        (node, link_key, node == 0) for node, link_key in make_chain_edges(range(2000))
    ]
    actual_df = find_nearest_sources(
        create_df(spark, "node bigint, tie bigint, is_source boolean", edges)
    )
    assert collect_multiset(actual_df) == to_multiset(
        (node, node, 0) for node in range(1, 2000)
    )

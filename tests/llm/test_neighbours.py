"""Test the inverted multi-index against brute-force nearest-neighbour search."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglocus.llm import queries
from loglocus.llm.multi_index import Codebooks
from loglocus.llm.neighbours import NeighbourIndex
from tests.llm.support import query_rows, with_conflicting_columns
from tests.support import to_multiset, create_df, collect_multiset

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_knn(rows, query_ids, k):
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], float)
    for query_id in query_ids:
        scores = np.cumsum(vectors * vectors[ids == query_id], axis=1)[:, -1]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id]
        yield from (
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(order[:k], 1)
        )


def compute_recall(results, ground_truth):
    return len(
        {(row[0], row[2]) for row in results}
        & {(row[0], row[2]) for row in ground_truth}
    ) / len(ground_truth)


def test_traversal_visits_all_cells_by_ascending_distance():
    random = np.random.default_rng(1)
    codebooks = Codebooks(random.normal(size=(7, 3)), random.normal(size=(5, 2)))
    query = random.normal(size=5)
    distances = -np.add.outer(codebooks.first @ query[:3], codebooks.second @ query[3:])
    assert list(codebooks.traverse(query)) == np.argsort(distances.ravel()).tolist()


def test_clustered_vectors_reach_target_recall_with_few_probed_entries(spark):
    random = np.random.default_rng(2)
    points = random.normal(size=(30, 16))[
        random.integers(30, size=6000)
    ] + random.normal(0, 0.3, (6000, 16))
    rows = list(enumerate((points * random.uniform(0.8, 1.2, (6000, 1))).tolist()))
    vectors_df = create_df(spark, VECTORS_SCHEMA, rows)
    queries_df = vectors_df.where("vec_id % 10 = 0")
    index = NeighbourIndex.build(vectors_df, sample_size=2000)
    probed_entries = index.calibrate(queries_df, 10)
    result_df = index.search(queries_df, 10, probed_entries)

    recall = compute_recall(
        result_df.collect(), list(brute_force_knn(rows, range(0, 6000, 10), 10))
    )
    assert probed_entries < 2000
    assert recall >= 0.9
    assert index.recall(queries_df, result_df, 10) == pytest.approx(recall)


def test_splits_oversized_cell_and_breaks_ties_by_lowest_id(spark, large_scale):
    random = np.random.default_rng(3)
    rows = [
        (n, [0.1, 0.7, 0.3] if n % 3 else random.normal(size=3).tolist())
        for n in range(300)
    ]
    vectors_df = create_df(spark, VECTORS_SCHEMA, rows)
    index = NeighbourIndex.build(vectors_df)
    assert index.entries.groupBy("shard").count().agg(F.max("count")).first()[0] <= 50
    result_df = index.search(vectors_df.where("vec_id < 12"), 20, probed_entries=300)
    assert collect_multiset(result_df) == to_multiset(
        brute_force_knn(rows, range(12), 20)
    )


def test_splits_oversized_cell_of_near_duplicate_vectors(spark, large_scale):
    random = np.random.default_rng(4)
    rows = [
        (n, (random.normal(size=4) * (1e-9 if n % 3 else 5) + 1).tolist())
        for n in range(300)
    ]
    vectors_df = create_df(spark, VECTORS_SCHEMA, rows)
    index = NeighbourIndex.build(vectors_df)
    assert index.cell_sizes.max() >= 200
    assert index.entries.groupBy("shard").count().agg(F.max("count")).first()[0] <= 50
    assert collect_multiset(
        index.search(vectors_df.where("vec_id < 6"), 5, 300)
    ) == to_multiset(brute_force_knn(rows, range(6), 5))


def test_duplicate_vectors_share_one_entry_and_remain_searchable(spark):
    base_vectors = [
        [1.0, 0.0],
        [1.0, -0.0],
        [0.0, 1.0],
        [1.0, 1.0],
        [0.5, 0.5],
        [-1.0, 2.0],
    ]
    rows = [
        (n, base_vectors[i])
        for n, i in enumerate(np.random.default_rng(5).integers(5, size=90))
    ]
    rows += [(90, base_vectors[5]), (91, base_vectors[5])]
    vectors_df = create_df(spark, VECTORS_SCHEMA, rows)
    index = NeighbourIndex.build(vectors_df)
    assert (index.entries.count(), index.copies.count()) == (5, 87)
    assert collect_multiset(
        index.search(vectors_df, 3, probed_entries=5)
    ) == to_multiset(brute_force_knn(rows, range(92), 3))


def test_ignores_invalid_vectors(spark):
    valid_rows = [(1, [1.0, 0.0]), (2, [-2.0, 1.0]), (3, [0.0, 3.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *valid_rows,
        valid_rows[0],
        (2, [5.0, 5.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 4),
    ]
    vectors_df = with_conflicting_columns(create_df(spark, VECTORS_SCHEMA, rows))
    assert collect_multiset(
        NeighbourIndex.build(vectors_df).search(vectors_df, 20)
    ) == to_multiset(brute_force_knn(valid_rows, [1, 2, 3], 20))


@pytest.mark.parametrize("rows", [[], [(1, [2.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    vectors_df = create_df(spark, VECTORS_SCHEMA, rows)
    assert NeighbourIndex.build(vectors_df).search(vectors_df, 5).isEmpty()


def test_query_recall_is_at_least_90_percent(spark, sample_tables):
    rows = query_rows(sample_tables, "SELECT vec_id, embedding FROM embeddings")
    ground_truth = list(
        brute_force_knn(rows, [vec_id for vec_id, _ in rows if vec_id % 20 == 0], 20)
    )
    results = queries.nearest_embeddings(spark, sample_tables).collect()
    assert sorted(row[:2] for row in results) == sorted(row[:2] for row in ground_truth)
    assert compute_recall(results, ground_truth) >= 0.9

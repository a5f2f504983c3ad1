"""Test the grouped prefix join against a brute-force all-pairs comparison."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from loglocus.errors import InputError
from loglocus.limits import ROWS_PER_TASK_SETTING
from loglocus.llm import queries
from loglocus.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from tests.llm.support import (
    EDGE_CASE_DOCS,
    get_conflicting_column_values,
    documents,
    apply_random_edits,
    generate_words,
    shingles,
    find_connected_components,
    query_multiset,
    with_conflicting_columns,
)
from tests.support import LARGE_SCALE_CONF, to_multiset, collect_multiset, settings


def compute_expected_clusters(rows, width, threshold):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingle_sets.items(), 2)
        if a and len(a & b) >= Fraction(str(threshold)) * len(a | b)
    ]
    components = find_connected_components(shingle_sets, edges)
    degrees = Counter(doc_id for edge in edges for doc_id in edge)
    return to_multiset(
        (doc_id, len(shingle_sets[doc_id]), components[doc_id], degrees[doc_id])
        for doc_id in shingle_sets
    )


def generate_clustered_texts(seed):
    """Generate tight and loose clusters, a chain of successive edits, duplicates and texts sharing only long boilerplate."""
    random = Random(seed)
    texts, boilerplate, chain = (
        [],
        generate_words(random, 30),
        generate_words(random, 80),
    )
    for num_copies, length, max_edits in (
        (150, 70, 4),
        (60, 120, 1),
        (8, 12, 1),
        (5, 400, 9),
        (30, 6, 1),
    ):
        base = generate_words(random, length, 40)
        texts += [
            apply_random_edits(random, base, random.randint(0, max_edits), 40)
            for _ in range(num_copies)
        ]
    texts += [chain := apply_random_edits(random, chain, 1) for _ in range(60)]
    texts += [
        boilerplate + generate_words(random, random.randrange(12)) for _ in range(50)
    ]
    random.shuffle(texts)
    return [(3 * i - 100, " ".join(words)) for i, words in enumerate(texts)]


@pytest.mark.parametrize(
    ("width", "threshold", "scale"),
    [
        (4, 0.85, {}),
        (5, 0.8, {**LARGE_SCALE_CONF, ROWS_PER_TASK_SETTING: "6000"}),
        (2, 0.9, LARGE_SCALE_CONF),
    ],
)
def test_clusters_and_link_counts_match_brute_force(spark, width, threshold, scale):
    rows = generate_clustered_texts(seed=width)
    with settings(spark, scale):
        actual = collect_multiset(
            cluster_near_duplicates(
                documents(spark, rows), width, threshold, count_links=True
            )
        )
    assert actual == compute_expected_clusters(rows, width, threshold)


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, start, end):
        return " ".join(f"{prefix}{i}" for i in range(start, end))

    rows = [
        (1, make_text("a", 0, 20)),
        (2, make_text("A", 3, 20)),
        (3, make_text("b", 0, 19)),
        (4, make_text("b", 3, 19)),
    ]
    result_df = cluster_near_duplicates(
        documents(spark, rows), shingle_words=1, threshold=0.85
    )
    assert collect_multiset(result_df) == to_multiset(
        [(1, 20, 1), (2, 17, 1), (3, 19, 3), (4, 16, 4)]
    )


def test_assigns_cluster_to_every_edge_case_row(spark):
    rows = [
        *EDGE_CASE_DOCS,
        (None, "ONE"),
        (10, "déjà vu 猫 \U0001f600 A\x00B"),
        (11, "DÉJÀ vu 猫 \U0001f600 a\x00b"),
    ]
    expected = [
        (doc_id, len(shingles(text, 4)), doc_id) for doc_id, text in EDGE_CASE_DOCS
    ]
    result_df = cluster_near_duplicates(
        with_conflicting_columns(documents(spark, rows)), shingle_words=4
    )
    assert collect_multiset(result_df) == to_multiset(
        [*expected, (None, 1, 4), (10, 1, 5), (11, 1, 11)]
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    near_duplicate = (20, EDGE_CASE_DOCS[5][1].replace(" w77 ", " "))
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(
            documents(spark, [*EDGE_CASE_DOCS, near_duplicate, (None, "one")])
        )
    )
    assert collect_multiset(deduplicated_df) == to_multiset(
        (*row, *get_conflicting_column_values()) for row in set(EDGE_CASE_DOCS)
    )


def test_empty_input_produces_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "options", [{"threshold": 0}, {"threshold": 1.5}, {"shingle_words": 0}]
)
def test_rejects_invalid_parameters(spark, options):
    with pytest.raises(InputError):
        cluster_near_duplicates(documents(spark, []), **options)


def test_query_counts_links_per_document(spark, tmp_path):
    words = generate_words(Random(1), 47)
    chain = [" ".join(words[start : start + 43]) for start in (0, 2, 4)]
    rows = list(enumerate([*chain, chain[0], "alone", None]))
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.near_duplicate_classes(spark, str(tmp_path)).select(
        "doc_id", "component_id", "n_links"
    )
    assert collect_multiset(result_df) == to_multiset(
        [(0, 0, 2), (1, 0, 3), (2, 0, 1), (3, 0, 2), (4, 4, 0), (5, 5, 0)]
    )


def test_query_matches_reference_sql(spark, small_tables):
    expected = query_multiset(small_tables, queries.NEAR_DUPLICATE_CLASSES_SQL)
    assert (
        collect_multiset(queries.near_duplicate_classes(spark, small_tables))
        == expected
    )

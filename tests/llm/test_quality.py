"""Test quality scores against a reference k-NN vote and held-out labels."""

import zlib
from random import Random

import numpy as np
import pytest

from loglocus.llm import queries
from loglocus.llm.quality import (
    VOTE_POWER,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from tests.llm.support import (
    EDGE_CASE_DOCS,
    get_conflicting_column_values,
    documents,
    generate_words,
    query_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df, collect_multiset

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_text(rng, is_high_quality):
    """Generate random text, adding symbol noise for low-quality samples."""
    return (" " if is_high_quality else "$$$ ").join(generate_words(rng, 80, 300))


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    rows = [(doc_id, generate_text(rng, doc_id % 4)) for doc_id in range(100)]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(100)]
    invalid_labels = [(None, 1), (1, None), (2, 7), (999, 0)]
    return fit_quality_model(
        documents(spark, rows + rows[:9]),
        create_df(spark, LABELS_SCHEMA, [*labels, *labels[:5], *invalid_labels]),
    )


def test_score_is_weighted_vote_of_nearest_neighbours(spark, model):
    rng = Random(2)
    texts = [
        f"{generate_text(rng, True)[:offset]} {generate_text(rng, False)[offset:]}"
        for offset in range(0, 600, 20)
    ]
    expected = []
    for similarities in (
        model.vectors([text.encode() for text in texts]) @ model.examples.T
    ):
        nearest = np.argsort(-similarities)[: model.neighbours]
        expected.append(
            np.average(
                model.labels[nearest], weights=similarities[nearest] ** VOTE_POWER
            )
        )
    scored_df = score_quality(documents(spark, list(enumerate(texts))), model).orderBy(
        "doc_id"
    )
    assert len(model.labels) == 100
    assert [row.score for row in scored_df.collect()] == pytest.approx(expected)


def test_scores_edge_case_rows_and_uses_mean_label_for_blank_text(spark, model):
    scored_rows = score_quality(
        with_conflicting_columns(documents(spark, EDGE_CASE_DOCS)), model
    ).collect()
    assert to_multiset(row[:2] for row in scored_rows) == to_multiset(EDGE_CASE_DOCS)
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert {row.score for row in scored_rows if not (row.text or "").strip()} == {0.75}


def test_filter_scores_full_text_and_preserves_columns(spark, model):
    rng = Random(3)
    clean_text = generate_text(rng, True)
    text_with_noisy_suffix = " ".join(
        [clean_text, *(generate_text(rng, False) for _ in range(50))]
    )
    docs_df = with_conflicting_columns(
        documents(spark, [(1, clean_text), (2, text_with_noisy_suffix), (3, None)])
    )
    assert collect_multiset(drop_low_quality(docs_df, model, 0.3)) == to_multiset(
        [
            (1, clean_text, *get_conflicting_column_values()),
            (3, None, *get_conflicting_column_values()),
        ]
    )


def test_fit_respects_max_examples_and_handles_empty_labels(spark):
    docs_df = documents(spark, [(doc_id, f"text {doc_id}") for doc_id in range(30)])
    labels_df = create_df(spark, LABELS_SCHEMA, [(doc_id, 1) for doc_id in range(30)])
    assert len(fit_quality_model(docs_df, labels_df, max_examples=8).labels) == 8
    empty_model = fit_quality_model(docs_df, labels_df.limit(0))
    assert {row.score for row in score_quality(docs_df, empty_model).collect()} == {0.5}


def test_query_predicts_held_out_labels(spark, sample_tables):
    labels = dict(query_rows(sample_tables, "SELECT doc_id, quality FROM labels"))
    scored_rows = queries.quality_scores(spark, sample_tables).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scored_rows)
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in scored_rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) / len(predictions) > 0.9

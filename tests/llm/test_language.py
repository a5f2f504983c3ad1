"""Test language identification against a word-by-word reference implementation and held-out documents."""

import math
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from loglocus.errors import InputError
from loglocus.llm import language, queries
from loglocus.llm.language import fit_language_model, identify_languages
from tests.llm.support import (
    EDGE_CASE_DOCS,
    documents,
    query_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df

LABELLED_SCHEMA = "text string, lang string"
# Three synthetic languages whose syllables partly overlap.
SYLLABLES = {
    "aa": ["ka", "ri", "mo", "é"],
    "bb": ["ri", "sch", "ül", "n"],
    "cc": ["мо", "ka", "\U00020000", "n"],
}


def generate_language_words(random, lang, count):
    return [
        "".join(random.choices(SYLLABLES[lang], k=random.randint(1, 5)))
        for _ in range(count)
    ]


TRAINING_ROWS = [
    (" ".join(generate_language_words(Random(seed), lang, 30)), lang)
    for lang in SYLLABLES
    for seed in range(3)
]


def features(word, order):
    ngrams = [
        f" {word} "[start : start + order] for start in range(len(word) + 3 - order)
    ]
    return [ngram for ngram in ngrams if ngram != " "] if order else [word]


def compute_expected_prediction(words):
    counts = defaultdict(Counter)
    for text, lang in TRAINING_ROWS:
        for order in range(5):
            counts[lang, order].update(
                feature for word in text.split() for feature in features(word, order)
            )
    scores = dict.fromkeys(SYLLABLES, 0.0)
    for word in words:
        for order in (0, 4, 3, 2, 1):
            if known_features := [
                feature
                for feature in features(word, order)
                if any(counts[lang, order][feature] for lang in scores)
            ]:
                for lang in scores:
                    feature_counts = counts[lang, order]
                    scores[lang] += np.mean(
                        [
                            math.log(
                                feature_counts[feature] / feature_counts.total() or 1e-7
                            )
                            for feature in known_features
                        ]
                    )
                break
    best_lang = max(scores, key=scores.get)
    return best_lang, pytest.approx(
        1 / sum(math.exp(score - scores[best_lang]) for score in scores.values())
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        create_df(
            spark,
            LABELLED_SCHEMA,
            [*TRAINING_ROWS, (None, "dd"), ("12 34", "ee"), ("zzz", None)],
        )
    )


@pytest.mark.parametrize("broadcast_gains", [0, 30, 100, 10**6])
def test_predictions_match_reference_backoff_model(spark, model, broadcast_gains):
    random = Random(9)
    texts = [
        generate_language_words(random, lang, random.randint(1, 3))
        for lang in SYLLABLES
        for _ in range(30)
    ]
    texts += [["xüx"], ["xrix", "qq"], ["qq"]]
    rows = [
        (doc_id, "—".join(words).upper() + "1!") for doc_id, words in enumerate(texts)
    ]
    predictions = (
        identify_languages(documents(spark, rows), model, broadcast_gains)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.lang_pred, row.score) for row in predictions] == [
        compute_expected_prediction(words) for words in texts
    ]


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [*EDGE_CASE_DOCS, (20, "12 € ́ ?")]
    predictions = identify_languages(
        with_conflicting_columns(documents(spark, rows)), model
    ).collect()
    assert to_multiset(row[:2] for row in predictions) == to_multiset(rows)
    for row in predictions:
        has_letters = any(map(str.isalpha, row.text or ""))
        assert (
            (row.lang_pred in SYLLABLES and 0 < row.score <= 1)
            if has_letters
            else row.lang_pred == "und"
        )


@pytest.mark.parametrize("limit", [30, 100])
def test_respects_broadcast_limit_without_changing_predictions(
    spark, model, large_scale, monkeypatch, limit
):
    word_lang_pairs = [
        (word, lang) for text, lang in TRAINING_ROWS for word in text.split()
    ]
    word_counts, langs_per_word = (
        Counter(word for word, _ in pairs)
        for pairs in (word_lang_pairs, set(word_lang_pairs))
    )
    num_frequent_pairs = sum(
        langs_per_word[word]
        for word in word_counts
        if word_counts[word] * limit >= len(word_lang_pairs) * langs_per_word[word]
    )
    texts = [text for text, _ in TRAINING_ROWS] + [
        f"{word} xrix" for text, _ in TRAINING_ROWS for word in text.split()
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    baseline = identify_languages(docs_df, model).orderBy("doc_id").collect()
    original_broadcast = spark.sparkContext.broadcast
    broadcast_values = []
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: broadcast_values.extend(value) or original_broadcast(value),
    )
    assert (
        identify_languages(docs_df, model, broadcast_gains=limit)
        .orderBy("doc_id")
        .collect()
        == baseline
    )
    assert max(map(len, broadcast_values)) == num_frequent_pairs <= limit
    assert (num_frequent_pairs > 0) == (limit == 100)
    assert [row.lang_pred for row in baseline[: len(TRAINING_ROWS)]] == [
        lang for _, lang in TRAINING_ROWS
    ]


def test_word_seen_once_affects_prediction_regardless_of_corpus_size(
    spark, monkeypatch
):
    monkeypatch.setattr(language, "_UNSEEN", 0.01)
    skewed_model = fit_language_model(
        create_df(
            spark,
            LABELLED_SCHEMA,
            [("kari " * 999, "aa"), ("sch " * 999 + "karika", "bb")],
        )
    )
    result_df = identify_languages(
        documents(spark, [(1, "karika"), (2, "karikari")]),
        skewed_model,
        broadcast_gains=2,
    )
    assert [row.lang_pred for row in result_df.orderBy("doc_id").collect()] == [
        "bb",
        "aa",
    ]


def test_empty_model_predicts_undetermined_and_empty_input_returns_no_rows(
    spark, model
):
    result_df = identify_languages(
        documents(spark, EDGE_CASE_DOCS),
        fit_language_model(create_df(spark, LABELLED_SCHEMA, [])),
    )
    assert {(row.lang_pred, row.score) for row in result_df.collect()} == {("und", 0)}
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(InputError, match="more than 2"):
        fit_language_model(create_df(spark, LABELLED_SCHEMA, TRAINING_ROWS))


def test_query_predicts_languages_of_held_out_documents(spark, sample_tables):
    expected_langs = dict(
        query_rows(sample_tables, "SELECT doc_id, lang FROM documents")
    )
    predictions = queries.document_languages(spark, sample_tables).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == expected_langs[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.95
    )

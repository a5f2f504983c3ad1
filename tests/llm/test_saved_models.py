"""Test that models and indexes return the same results after a save/load round trip."""

from random import Random

import pytest

from loglocus.llm.language import (
    fit_language_model,
    identify_languages,
    load_language_model,
    save_language_model,
)
from loglocus.llm.neighbours import NeighbourIndex
from loglocus.llm.quality import (
    fit_quality_model,
    load_quality_model,
    save_quality_model,
    score_quality,
)
from tests.llm.support import documents, generate_words
from tests.support import create_df, collect_multiset


@pytest.mark.parametrize("labelled", [20, 0])
def test_quality_model_round_trip(spark, tmp_path, labelled):
    docs_df = documents(
        spark,
        [
            (doc_id, " ".join(generate_words(Random(doc_id), 20, 30)))
            for doc_id in range(30)
        ],
    )
    model = fit_quality_model(
        docs_df,
        create_df(
            spark, "doc_id bigint, quality int", [(n, n % 2) for n in range(labelled)]
        ),
    )
    save_quality_model(spark, model, str(tmp_path / "model"))
    loaded_model = load_quality_model(spark, str(tmp_path / "model"))
    assert collect_multiset(score_quality(docs_df, loaded_model)) == collect_multiset(
        score_quality(docs_df, model)
    )


def test_language_model_round_trip(spark, tmp_path):
    model = fit_language_model(
        create_df(
            spark, "text string, lang string", [("the cat", "en"), ("die Kuh", "de")]
        ),
        2,
    )
    save_language_model(spark, model, str(tmp_path))
    loaded_model = load_language_model(spark, str(tmp_path))
    assert (loaded_model.languages, loaded_model.longest_gram) == (["de", "en"], 2)
    predictions_df = identify_languages(
        documents(spark, [(1, "cats"), (2, "Kuh")]), loaded_model
    )
    assert sorted(predictions_df.select("doc_id", "lang_pred").collect()) == [
        (1, "en"),
        (2, "de"),
    ]


def test_neighbour_index_round_trip(spark, tmp_path):
    vectors_df = create_df(
        spark,
        "vec_id bigint, embedding array<float>",
        [(n, [n % 7 - 3.0, n % 11]) for n in range(100)],
    )
    index = NeighbourIndex.build(vectors_df)
    index.save(str(tmp_path))
    loaded_index = NeighbourIndex.open(spark, str(tmp_path))
    assert collect_multiset(loaded_index.search(vectors_df, 3, 20)) == collect_multiset(
        index.search(vectors_df, 3, 20)
    )

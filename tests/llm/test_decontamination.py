"""Test the positional index against a brute-force scan."""

import re
from random import Random

import pytest

from loglocus.limits import ROWS_PER_TASK_SETTING
from loglocus.llm import queries
from loglocus.llm.decontamination import measure_contamination, drop_contaminated
from loglocus.llm.phrase_index import PhraseIndex
from tests.llm.support import (
    EDGE_CASE_DOCS,
    get_conflicting_column_values,
    documents,
    generate_words,
    query_multiset,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df, collect_multiset, settings

BENCHMARK_SCHEMA = "item_id bigint, text string"


def tokenize_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def find_phrase_spans(words, phrase, slop=0):
    """Yield the shortest in-order phrase match from each start position, allowing up to `slop` extra words."""
    for start in (pos for pos, word in enumerate(words) if [word] == phrase[:1]):
        remaining = list(phrase)
        for pos, word in enumerate(words[start : start + len(phrase) + slop], start):
            remaining = remaining[word == remaining[0] :]
            if not remaining:
                yield start, pos + 1
                break


def compute_expected_contamination(rows, items, window):
    for doc_id, text in rows:
        words, matched_positions, matched_item_ids = tokenize_words(text), set(), set()
        for item_id, item in items:
            phrases = [
                tokenize_words(item)[pos : pos + window]
                for pos in range(max(len(tokenize_words(item)) - window + 1, 1))
            ]
            for start, end in (
                span for phrase in phrases for span in find_phrase_spans(words, phrase)
            ):
                matched_positions.update(range(start, end))
                matched_item_ids.add(item_id)
        yield doc_id, len(words), len(matched_positions), ",".join(
            sorted(str(item_id) for item_id in matched_item_ids - {None})
        )


@pytest.mark.parametrize("slop", [0, 1, 4])
def test_phrase_search_matches_brute_force(spark, either_scale, tmp_path, slop):
    random = Random(slop)
    texts = [generate_words(random, random.randrange(60), 5) for _ in range(40)]
    phrases = [
        *(generate_words(random, random.randrange(7), 5) for _ in range(30)),
        ["w1", "absent"],
    ]
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    PhraseIndex.build(
        documents(spark, rows), str(tmp_path / "index"), segment_bytes=6000
    )
    phrases_df = create_df(
        spark, "phrase_id bigint, words array<string>", list(enumerate(phrases))
    )
    result_df = PhraseIndex.open(spark, str(tmp_path / "index")).search(
        phrases_df, slop
    )
    assert collect_multiset(
        result_df.select("doc_id", "phrase_id", "start", "end")
    ) == to_multiset(
        (doc_id, str(phrase_id), *span)
        for doc_id, words in enumerate(texts)
        for phrase_id, phrase in enumerate(phrases)
        for span in find_phrase_spans(words, phrase, slop)
    )


def test_contamination_matches_brute_force_on_edge_cases(spark, either_scale):
    random = Random(3)
    items = [
        (item_id, ", ".join(generate_words(random, 12, 4)).upper())
        for item_id in (2, 10, 10, 31, None)
    ]
    items += [
        (40, None),
        (41, "?!"),
        (42, "déjà vu"),
        (43, "W119999"),
        (44, "twice-over"),
        (45, "any id"),
    ]
    rows = [
        *EDGE_CASE_DOCS,
        *((100 + i, " ".join(generate_words(random, 40, 4))) for i in range(30)),
    ]
    index = PhraseIndex.build(
        with_conflicting_columns(documents(spark, rows)), segment_bytes=9000
    )
    result_df = measure_contamination(
        index, create_df(spark, BENCHMARK_SCHEMA, items), window_words=4
    )
    actual_df = result_df.selectExpr(
        "doc_id", "n_words", "n_hit", "array_join(items, ',')"
    )
    assert collect_multiset(actual_df) == to_multiset(
        compute_expected_contamination(rows, items, 4)
    )


def test_phrases_within_broadcast_limit_are_not_shuffled_by_segment(spark):
    random = Random(4)
    texts, phrases = (
        [generate_words(random, length, 6) for _ in range(40)] for length in (30, 3)
    )
    index = PhraseIndex.build(
        documents(spark, list(enumerate(map(" ".join, texts)))), segment_bytes=3000
    )
    with settings(spark, {ROWS_PER_TASK_SETTING: "25"}):
        result_df = index.search(
            create_df(
                spark, "phrase_id bigint, words array<string>", list(enumerate(phrases))
            )
        )
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((\w+)",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert shuffle_keys.count("segment") == 1
    assert collect_multiset(
        result_df.select("doc_id", "phrase_id", "start", "end")
    ) == to_multiset(
        (doc_id, str(phrase_id), *span)
        for doc_id, words in enumerate(texts)
        for phrase_id, phrase in enumerate(phrases)
        for span in find_phrase_spans(words, phrase)
    )


def test_drops_only_contaminated_rows(spark):
    benchmark_df = create_df(
        spark, BENCHMARK_SCHEMA, [(1, "Quite another!"), (2, "without any id")]
    )
    clean_df = drop_contaminated(
        with_conflicting_columns(documents(spark, EDGE_CASE_DOCS)), benchmark_df
    )
    expected_rows = [
        row for row in EDGE_CASE_DOCS if not re.search("quite|without", row[1] or "")
    ]
    assert collect_multiset(clean_df) == to_multiset(
        (*row, *get_conflicting_column_values()) for row in expected_rows
    )


@pytest.mark.parametrize(
    ("rows", "items"), [([(1, "a b")], []), ([(1, None)], [(1, "a")]), ([], [(1, "a")])]
)
def test_empty_inputs_produce_no_matches(spark, either_scale, rows, items):
    result_df = measure_contamination(
        PhraseIndex.build(documents(spark, rows)),
        create_df(spark, BENCHMARK_SCHEMA, items),
    )
    assert [(row.n_hit, row["items"]) for row in result_df.collect()] == [
        (0, [])
    ] * len(rows)


def test_query_matches_reference_sql(spark, small_tables):
    result_df = queries.benchmark_overlap(spark, small_tables)
    assert collect_multiset(result_df) == query_multiset(
        small_tables, queries.BENCHMARK_OVERLAP_SQL
    )
    assert not result_df.where("contaminated").isEmpty()

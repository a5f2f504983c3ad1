"""Test passage deduplication against a brute-force comparison of all paragraphs, line groups and word n-grams."""

from itertools import batched, combinations, groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from loglocus.errors import InputError
from loglocus.llm import queries
from loglocus.llm.arrays import splitmix64
from loglocus.llm.passage_keys import LshBanding
from loglocus.llm.passages import remove_repeated_passages, get_trimmed_documents
from tests.llm.support import (
    EDGE_CASE_DOCS,
    get_conflicting_column_values,
    documents,
    apply_random_edits,
    generate_words,
    shingles,
    find_connected_components,
    query_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, collect_multiset


def wrap_words(words, width):
    return "\n".join(" ".join(line) for line in batched(words, width))


def replace_words_at(words, *positions):
    return [
        f"changed{pos}" if pos in positions else word for pos, word in enumerate(words)
    ]


def split_passages(text, min_words):
    """Return the paragraphs and line groups of a text, each as a tuple of per-line word ranges."""
    lines, offset = [], 0
    for line in text.encode().split(b"\n"):
        lines.append(range(offset, offset := offset + len(line.split())))
    non_empty, passages = [line for line in lines if line], []
    for i in range(len(non_empty)):
        forward = (non_empty[i:end] for end in range(i + 1, len(non_empty) + 1))
        backward = (non_empty[start : i + 1] for start in range(i, -1, -1))
        passages += [
            next((group for group in windows if sum(map(len, group)) >= min_words), [])
            for windows in (forward, backward)
        ]
    for sequence in (lines, non_empty):
        passages += [
            list(group)
            for is_short, group in groupby(
                sequence, lambda line: 0 < len(line) < min_words
            )
            if is_short
        ]
    return {
        tuple(passage) for passage in passages if sum(map(len, passage)) >= min_words
    }


def find_near_duplicate_word_positions(rows, min_words):
    """Yield (doc_id, position) for the words a passage repeats from a near-duplicate in an earlier document."""
    earlier_shingle_sets = []
    for doc_id, text in sorted(rows):
        words, doc_shingle_sets = text.encode().lower().split(), []
        for lines in split_passages(text, min_words):
            first_line, last_line = lines[0], lines[-1]
            shingle_by_pos = {
                pos: b" ".join(words[pos : pos + 5])
                for pos in range(first_line.start, last_line.stop - 4)
            }
            doc_shingle_sets.append(current := set(shingle_by_pos.values()))
            for earlier in earlier_shingle_sets:
                if not current.isdisjoint(earlier) and 5 * len(
                    current & earlier
                ) >= 4 * len(current | earlier):
                    matched = [
                        pos
                        for pos, shingle in shingle_by_pos.items()
                        if shingle in earlier
                    ]
                    to_remove = set(range(matched[0], matched[-1] + 5))
                    to_remove.update(
                        *(
                            line
                            for line in lines
                            if 2 * len(to_remove.intersection(line)) > len(line)
                        )
                    )
                    yield from ((doc_id, pos) for pos in to_remove)
        earlier_shingle_sets += doc_shingle_sets


def compute_expected_deduplicated_words(rows, min_words=50):
    """Return each document's words after removing exact and near-duplicate passages seen in earlier documents."""
    words_by_doc = {doc_id: text.encode().split() for doc_id, text in sorted(rows)}
    removed = set()
    first_doc_by_ngram = {}
    paragraphs = {}
    for doc_id, text in sorted(rows):
        for start in range(len(words_by_doc[doc_id]) - min_words + 1):
            ngram = b" ".join(words_by_doc[doc_id][start : start + min_words]).lower()
            if first_doc_by_ngram.setdefault(ngram, doc_id) < doc_id:
                removed.update((doc_id, pos) for pos in range(start, start + min_words))
        start = 0
        for line in text.split("\n"):
            end = start + len(line.encode().split())
            if end - start >= min_words:
                paragraphs[doc_id, start, end] = shingles(line, 5)
            start = end
    edges = [
        (p, q)
        for (p, a), (q, b) in combinations(paragraphs.items(), 2)
        if 5 * len(a & b) >= 4 * len(a | b)
    ]
    for (doc_id, start, end), earliest in find_connected_components(
        paragraphs, edges
    ).items():
        removed.update(
            (doc_id, pos) for pos in range(start, end) if earliest[0] < doc_id
        )
    repeated = removed | set(find_near_duplicate_word_positions(rows, min_words))
    for doc_id, words in words_by_doc.items():
        for is_repeated, positions in groupby(
            ((doc_id, pos) for pos in range(len(words))), repeated.__contains__
        ):
            if is_repeated and len(passage := list(positions)) >= min_words:
                removed.update(passage)
    return {
        doc_id: [w for pos, w in enumerate(words) if (doc_id, pos) not in removed]
        for doc_id, words in words_by_doc.items()
    }


def test_deduplication_matches_brute_force(spark, either_scale):
    rng = Random(1)
    base_passages = [
        generate_words(rng, length) for length in (20, 49, 50, 51, 60, 75, 90, 140)
    ]

    def generate_line():
        duplicate = apply_random_edits(rng, rng.choice(base_passages), rng.randrange(4))
        return rng.choice(
            [
                duplicate,
                generate_words(rng, 60),
                [*generate_words(rng, 40), *duplicate, *generate_words(rng, 9)],
            ]
        )

    rows = [
        (doc_id, "\n".join(" ".join(generate_line()) for _ in range(3)))
        for doc_id in rng.sample(range(999), 90)
    ]
    actual = (
        remove_repeated_passages(documents(spark, rows))
        .select("row.doc_id", "text")
        .collect()
    )
    assert {
        doc_id: text.encode().split() for doc_id, text in actual
    } == compute_expected_deduplicated_words(rows)


def test_removes_near_duplicates_spanning_short_lines(spark):
    # Synthetic passages whose copies are edited so that they never share 50 consecutive words with the original.
    rng = Random(3)
    verse, reflowed, joined, list_items, too_short, unique = (
        generate_words(rng, length) for length in (90, 90, 90, 80, 49, 120)
    )
    cases = {
        wrap_words(verse, 30): None,
        wrap_words(replace_words_at(verse, 45), 30): "",
        f"Title\n{wrap_words(replace_words_at(verse, 44), 30)}\nEnd": "Title\nEnd",
        wrap_words(reflowed, 90): None,
        f"Title\n\n{wrap_words(replace_words_at(reflowed, 44, 45, 46), 12)}\n\nEnd": "Title\n\nEnd",
        wrap_words(joined, 12): None,
        wrap_words(replace_words_at(joined, 45), 90): "",
        wrap_words(list_items, 2): None,
        wrap_words(replace_words_at(list_items, 40) + unique, 2): wrap_words(unique, 2),
        f"{wrap_words(replace_words_at(list_items, 40) + unique, 2)}\n": "",
        f"{wrap_words(too_short, 49)}\nRegards": None,
        f" {wrap_words(too_short, 49)}\nThanks\n": None,
    }
    actual = (
        remove_repeated_passages(documents(spark, list(enumerate(cases))))
        .orderBy("row.doc_id")
        .collect()
    )
    assert [row.text for row in actual] == [
        text if remaining is None else remaining for text, remaining in cases.items()
    ]


def test_short_line_deduplication_matches_brute_force(spark, large_scale):
    rng = Random(4)
    base_passages = [
        (generate_words(rng, length), width)
        for length, width in ((45, 9), (60, 3), (90, 30), (110, 49), (200, 14))
    ]

    def generate_section():
        words, width = rng.choice(base_passages)
        duplicate = wrap_words(apply_random_edits(rng, words, rng.randrange(5)), width)
        return rng.choice(
            [
                duplicate,
                f"\n{duplicate}\n",
                wrap_words(generate_words(rng, rng.randrange(1, 70)), 60),
            ]
        )

    rows = [
        (doc_id, "\n".join(generate_section() for _ in range(3)))
        for doc_id in rng.sample(range(999), 40)
    ]
    actual = (
        remove_repeated_passages(documents(spark, rows))
        .select("row.doc_id", "text")
        .collect()
    )
    assert {
        doc_id: text.encode().split() for doc_id, text in actual
    } == compute_expected_deduplicated_words(rows)


def test_removes_duplicate_passages_and_preserves_other_text(spark):
    rng = Random(2)
    passage, paragraph, unshared, filler = (
        " ".join(generate_words(rng, length)) for length in (50, 90, 70, 30)
    )
    reworded = paragraph.replace(paragraph.split()[45], "changed")
    cases = {
        f"{passage}\n{paragraph}": None,
        f"Él said: {passage.upper()} {filler}": f"Él said: {filler}",
        f"Title\n\n{reworded}\nEnd": "Title\n\nEnd",
        f"Intro {passage.replace(' ', chr(10), 9)}\nOutro": "Intro\nOutro",
        f"  {passage.rpartition(' ')[0]} stops one word short {filler[::-1]}\n": None,
        f"{unshared}\n{unshared}": None,
        paragraph: "",
    }
    actual = (
        remove_repeated_passages(documents(spark, list(enumerate(cases))))
        .orderBy("row.doc_id")
        .collect()
    )
    assert [row.text for row in actual] == [
        text if remaining is None else remaining for text, remaining in cases.items()
    ]
    [(start, end)] = actual[1].removed
    assert actual[1].row.text.encode()[start:end].decode() == passage.upper()


def test_keeps_edge_case_rows_and_drops_emptied_documents(spark):
    long_text = EDGE_CASE_DOCS[5][1]
    rows = [
        *EDGE_CASE_DOCS,
        (6, long_text),
        (9, f"kept {long_text[:2000].rpartition(' ')[0]}"),
        (None, long_text),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows).withColumn("n_chars", lit(-1).cast("bigint"))
    )
    trimmed_df = get_trimmed_documents(remove_repeated_passages(docs_df))
    expected = [*((*row, -1) for row in EDGE_CASE_DOCS), (9, "kept", 4)]
    assert trimmed_df.dtypes == docs_df.dtypes
    assert collect_multiset(trimmed_df) == to_multiset(
        (*row, *get_conflicting_column_values()) for row in expected
    )


def test_tuned_banding_meets_target_recall_and_rejects_dissimilar_sets():
    banding = LshBanding.tuned(0.8, 0.999, 64)

    def measure_collision_rate(shift):
        tokens = 1000 * np.arange(5000)[:, None] + np.arange(90)
        base_keys, shifted_keys = (
            banding.keys(splitmix64(tokens.ravel() + offset), np.full(5000, 90))
            for offset in (0, shift)
        )
        return (base_keys == shifted_keys).any(axis=1).mean()

    assert banding.collision_chance(0.8) >= 0.999
    assert measure_collision_rate(10) >= 0.997
    assert measure_collision_rate(74) <= 0.01


def test_rejects_unreachable_recall(spark):
    with pytest.raises(InputError, match="cannot reach"):
        remove_repeated_passages(documents(spark, []), max_hashes=2)


def test_query_matches_brute_force(spark, small_tables):
    rows = query_rows(small_tables, "SELECT doc_id, text FROM documents")
    actual = queries.deduplicated_passages(spark, small_tables).collect()
    assert {
        row.doc_id: row.text.encode().split() for row in actual
    } == compute_expected_deduplicated_words(rows)
    assert {(row.doc_id, row.text) for row in actual if not row.removed_chars} < set(
        rows
    )

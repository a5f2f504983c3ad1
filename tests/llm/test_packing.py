"""Test that sequence packing preserves the exact token IDs of every document."""

import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, strategies
from hypothesis import settings as examples
from tokenizers import Tokenizer

from loglocus.llm import queries
from loglocus.llm.packing import assemble_sequences, pack_document_chunks
from loglocus.llm.tokenizing import Encoder, read_vocabulary
from tests.llm.support import (
    EDGE_CASE_DOCS,
    documents,
    query_rows,
    with_conflicting_columns,
)

VOCABULARY = read_vocabulary(queries.VOCABULARY_FILE)
TOKENIZER = Tokenizer.from_str(VOCABULARY)
ENCODER = Encoder(VOCABULARY)
TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85  　'.!<|a1é€猫",
    " ",
    "\n",
    "'s",
    "'ll",
    "The",
    "<|endoftext|>",
]


def get_token_ids(text, tokenizer=TOKENIZER):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@examples(max_examples=600, deadline=None, database=None)
@given(
    strategies.lists(
        strategies.lists(strategies.sampled_from(TEXT_FRAGMENTS), max_size=14).map(
            "".join
        ),
        min_size=1,
    )
)
def test_fragment_encoding_matches_full_text_encoding(texts):
    ids, counts = ENCODER.encode([text.encode() for text in texts])
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == [
        get_token_ids(text) for text in texts
    ]


def test_other_vocabularies_use_full_text_encoding():
    vocabulary = read_vocabulary("word_bpe_49k.json")
    text = "Don't  SPLIT me,\nplease."
    ids, _ = Encoder(vocabulary).encode([text.encode(), b"  "])
    assert ids.tolist() == get_token_ids(text, Tokenizer.from_str(vocabulary))


@pytest.mark.parametrize("length", [7, 1024])
def test_packs_each_edge_case_document_exactly_once(spark, length):
    rows = [
        (doc_id, text)
        for doc_id, text in EDGE_CASE_DOCS
        if length > 7 or len(text or "") < 100
    ]
    chunks_df = pack_document_chunks(
        with_conflicting_columns(documents(spark, rows, 5)), VOCABULARY, length
    )
    sequences = sorted(assemble_sequences(chunks_df, length, pad_id=-1).collect())

    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert {(row.n_tokens, len(row.input_ids)) for row in sequences[:-1]} == {
        (length, length)
    }
    assert set(sequences[-1].input_ids[sequences[-1].n_tokens :]) <= {-1}
    unpacked = []
    for sequence in sequences:
        for doc_id, (offset, size, start) in zip(
            sequence.doc_ids, sequence.boundaries, strict=True
        ):
            if not start:
                unpacked.append([doc_id])
            assert (unpacked[-1][0], len(unpacked[-1]) - 1) == (doc_id, start)
            unpacked[-1] += sequence.input_ids[offset : offset + size]
    assert Counter(map(tuple, unpacked)) == Counter(
        (doc_id, *get_token_ids(text), 0) for doc_id, text in rows
    )


@pytest.mark.parametrize(("rows", "width"), [(3, 8), (4, 4)])
def test_pads_short_sequence_unless_length_is_power_of_two(spark, rows, width):
    chunks_df = pack_document_chunks(
        documents(spark, [(doc_id, None) for doc_id in range(rows)]), VOCABULARY, 8
    )
    assert len(assemble_sequences(chunks_df, 8).first().input_ids) == width


def test_query_returns_contiguous_chunks_with_correct_checksums(spark, small_tables):
    rows = query_rows(small_tables, "SELECT doc_id, text FROM documents")
    token_ids_by_doc = {doc_id: [*get_token_ids(text), 0] for doc_id, text in rows}
    position, packed_counts = 0, Counter()
    for chunk in (
        queries.packed_pieces(spark, small_tables)
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        token_ids = token_ids_by_doc[chunk.doc_id]
        assert (chunk.sequence_id, chunk.offset) == divmod(position, 1024)
        assert (chunk.start, chunk.doc_tokens) == (
            packed_counts[chunk.doc_id],
            len(token_ids),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            np.array(token_ids[chunk.start : chunk.start + chunk.length], "<u4")
        )
        position += chunk.length
        packed_counts[chunk.doc_id] += chunk.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }

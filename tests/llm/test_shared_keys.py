"""Test shared keys against a reference inverted index, with one-stage and two-stage bucketing of postings."""

from collections import defaultdict
from random import Random

import numpy as np
import pytest

from loglocus.llm import shared_keys as module
from tests.support import create_df


@pytest.mark.parametrize("most_targets", [4096, 3])
def test_shared_keys_match_inverted_index(spark, monkeypatch, most_targets):
    def extract_keys(batch):
        pairs = [
            (row_index, int(word))
            for row_index, text in enumerate(batch["text"].to_pylist())
            for word in text.split()
        ]
        return np.array(pairs, np.int64).reshape(-1, 2).T

    monkeypatch.setattr(module, "_MOST_TARGETS", most_targets)
    monkeypatch.setattr(module, "_POSTINGS_PER_BUCKET", 100)
    rng = Random(1)
    keys_by_doc = {
        doc: [0] * (doc % 3) + rng.choices(range(-900, 900), k=doc % 20)
        for doc in range(-50, 50)
    }
    docs_by_key = defaultdict(set)
    for doc, keys in keys_by_doc.items():
        for key in keys:
            docs_by_key[key].add(doc)
    shared_keys_by_doc = {
        doc: sorted({key for key in keys if len(docs_by_key[key]) > 1})
        for doc, keys in keys_by_doc.items()
    }

    rows = [
        (doc, " ".join(map(str, keys)).encode()) for doc, keys in keys_by_doc.items()
    ]
    actual_df = module.find_shared_keys(
        create_df(spark, "doc bigint, text binary", rows).repartition(4),
        extract_keys,
        1100,
    )
    assert sorted(actual_df.collect()) == [
        (
            doc,
            len(set(keys)),
            shared_keys_by_doc[doc],
            [min(docs_by_key[key]) == doc for key in shared_keys_by_doc[doc]],
        )
        for doc, keys in keys_by_doc.items()
    ]

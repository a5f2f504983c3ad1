"""Exact near-duplicate clustering of documents, using a grouped prefix-filter join on word shingles.

With shingles in a global order, rarest first, two sets that meet the Jaccard threshold must share one of
their first few shingles, their *prefix*. Documents with the same prefix and size are collapsed into a
group. Pairs of groups are filtered by size and position, and only then expanded to their members and
verified (Bouros, Ge and Mamoulis, "Spatio-textual similarity joins").

Text is split on ASCII whitespace, and A to Z are lowercased. A text with fewer words than a shingle
yields one shingle. Null and blank texts yield none and never match. Shingles are compared by their
64-bit hashes. Rows with duplicate or null ids are treated as separate documents.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from loglocus.errors import InputError
from loglocus.llm.arrays import lengths_to_parent_indices
from loglocus.llm.corpus import Corpus
from loglocus.llm.set_clusters import SetSimilarityJoin, threshold_to_fraction
from loglocus.llm.set_tiles import TileJoin
from loglocus.llm.shared_keys import find_shared_keys
from loglocus.llm.words import TokenizedTexts
from loglocus.operators.skew import join_group_totals, lookup_join
from loglocus.workspace import materialize

_BYTES_PER_WORD = 6


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id``, distinct shingle count ``n_shingles`` and ``component_id``.

    Rows are linked if their similarity is at least ``threshold``. ``component_id`` is the smallest id in the
    connected component, and is null only if no member has an id. ``count_links`` adds ``n_links``, the number of
    other rows a row is linked to. Unlike clustering, this is quadratic in the number of distinct texts in a cluster.
    """
    corpus = Corpus.of(docs)
    shingle_sets, similarity_join = _build_similarity_join(
        corpus, shingle_words, threshold
    )
    members = corpus.ids.withColumnRenamed("doc", "id").join(
        shingle_sets.select("id", "size"), "id"
    )
    members = members.join(similarity_join.components(), "id", "left").withColumn(
        "component", coalesce("component", "id")
    )
    columns = ["doc_id", col("size").alias("n_shingles"), "component_id"]
    if count_links:
        members = members.join(similarity_join.link_counts(), "id", "left")
        columns.append(zeroifnull("links").alias("n_links"))
    return join_group_totals(
        materialize(members), ["component"], component_id=F.min("doc_id")
    ).select(*columns)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, preserving all columns."""
    corpus = Corpus.of(docs)
    _, similarity_join = _build_similarity_join(corpus, shingle_words, threshold)
    members = join_group_totals(
        materialize(similarity_join.components()), ["component"], keeper=F.min("id")
    )
    duplicates = members.where("id > keeper").select(col("id").alias("doc"), "keeper")
    return (
        lookup_join(corpus.rows, duplicates, ["doc"], lit(32))
        .where("keeper IS NULL")
        .select("row.*")
    )


def _build_similarity_join(
    corpus: Corpus, shingle_words: int, threshold: float
) -> tuple[DataFrame, SetSimilarityJoin]:
    """Return the ``id`` and ``size`` of every document's shingle set, and a similarity join over the candidate sets."""
    if shingle_words < 1:
        raise InputError("a shingle needs at least one word")
    min_similarity = threshold_to_fraction(threshold)
    extract_keys = partial(_hash_shingles, width=shingle_words)
    shingled = find_shared_keys(
        corpus.texts, extract_keys, corpus.text_bytes // _BYTES_PER_WORD
    )
    # Shingles unique to one document sort first. Most prefixes contain only these, so they cannot match.
    is_candidate = (col("n_keys") > 0) & (
        size("shared") >= _compute_min_overlap("n_keys", min_similarity)
    )
    tokens = when(is_candidate, col("shared"))
    sets = materialize(
        shingled.select("doc", "n_keys", tokens).toDF("id", "size", "tokens")
    )
    tile_join = TileJoin(min_similarity, keys_are_prefix=True)
    with_keys = partial(_with_prefixes, threshold=min_similarity)
    return sets, SetSimilarityJoin(
        sets.where("tokens IS NOT NULL"), tile_join, with_keys
    )


def _hash_shingles(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    tokenized = TokenizedTexts(batch["text"].to_pylist())
    hashes, counts = tokenized.shingles(tokenized.bounds[:-1], tokenized.counts, width)
    return lengths_to_parent_indices(counts), hashes


def _with_prefixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Sort each set's shared tokens by ascending document frequency and add the prefix as ``keys``."""
    postings = sets.select("id", "size", explode("tokens").alias("token"))
    shared_postings = join_group_totals(postings, ["token"], holders=count("*")).where(
        "holders > 1"
    )
    sorted_tokens = sort_array(collect_list(struct("holders", "token")))["token"]
    sorted_sets = shared_postings.groupBy("id", "size").agg(
        sorted_tokens.alias("tokens")
    )
    prefix_length = size("tokens") - _compute_min_overlap("size", threshold) + 1
    return sorted_sets.where(prefix_length > 0).withColumn(
        "keys", F.slice("tokens", 1, prefix_length.cast("int"))
    )


def _compute_min_overlap(size_column: str, threshold: Fraction) -> Column:
    """Return the minimum number of tokens a set must share with any match: ``ceil(size * threshold)``."""
    return expr(
        f"({size_column} * {threshold.numerator} + {threshold.denominator - 1}) DIV {threshold.denominator}"
    )

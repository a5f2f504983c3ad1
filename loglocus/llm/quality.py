"""Score document quality by weighted k-nearest-neighbour voting in a latent semantic space.

A text's features are its hashed words, its word shapes, and its count of consecutively repeated words.
The leading singular vectors of the labelled examples' TF-IDF matrix span the space. The example
vectors are broadcast, and every document is compared with all of them, one block at a time.
"""

import math
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from loglocus.errors import InputError
from loglocus.llm.arrays import (
    mark_run_starts,
    from_binary,
    limit_arrow_batches,
    lengths_to_offsets,
    lengths_to_parent_indices,
    splitmix64,
    split_batches,
    to_binary,
)
from loglocus.llm.corpus import to_utf8_bytes
from loglocus.llm.stored_arrays import read_arrays, write_arrays
from loglocus.llm.words import TokenizedTexts, hash_strings

# Votes are weighted by cosine similarity to this power, so a few close neighbours outweigh many distant ones.
VOTE_POWER = 4

_NUM_WORD_FEATURES = 512
_NUM_SHAPE_FEATURES = 511
_NUM_FEATURES = _NUM_WORD_FEATURES + _NUM_SHAPE_FEATURES + 1
_PRODUCTS_PER_BLOCK = 2**20
# Similarities within this tolerance are tied, since floating-point rounding in matrix products varies by block.
_EPSILON = 1e-9

# Word shapes map uppercase to A, digits to 0 and other letters to a. Bytes >= 0xE2 start symbols and East Asian scripts.
_LETTERS = string.ascii_lowercase.encode() + bytes(range(0x80, 0xE2))
_SHAPE_TRANSLATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + string.digits.encode() + _LETTERS,
    b"A" * 26 + b"0" * 10 + b"a" * len(_LETTERS),
)


@dataclass(frozen=True)
class QualityModel:
    """A ``projection`` of term weights into the latent space, and the unit vectors and labels of the examples."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def of(
        cls,
        term_weights: np.ndarray,
        labels: np.ndarray,
        dimensions: int,
        neighbours: int,
    ) -> Self:
        """Fit the latent space to a matrix with one row of term weights per example."""
        idf = 1 + np.log(
            (1 + len(term_weights)) / (1 + np.count_nonzero(term_weights, axis=0))
        )
        blocks = np.array_split(term_weights, len(term_weights) // 1024 + 1)
        tfidf_blocks = (_normalize_rows(block * idf) for block in blocks)
        _, eigenvectors = np.linalg.eigh(sum(block.T @ block for block in tfidf_blocks))
        projection = (
            idf[:, None]
            * eigenvectors[:, ::-1][:, : min(dimensions, len(term_weights))]
        )
        examples = np.vstack([_normalize_rows(block @ projection) for block in blocks])
        # Cap the neighbour count for small training sets, where rare kinds of text would otherwise be outvoted.
        return cls(
            projection,
            examples,
            labels,
            min(neighbours, math.isqrt(len(labels)) // 2 + 1),
        )

    def vectors(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return each text's unit vector in the latent space, or a zero vector if its projection is zero."""
        return _normalize_rows(_compute_term_weights(texts) @ self.projection)

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the mean label of each text's nearest examples, weighted by cosine similarity."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        blocks = np.array_split(
            self.vectors(texts),
            len(texts) * len(self.labels) // _PRODUCTS_PER_BLOCK + 1,
        )
        return np.concatenate([self._vote(block @ self.examples.T) for block in blocks])

    def _vote(self, similarities: np.ndarray) -> np.ndarray:
        kth = max(len(self.labels) - self.neighbours, 0)
        min_similarity = np.maximum(
            np.partition(similarities, kth, axis=1)[:, [kth]] - _EPSILON, _EPSILON
        )
        rows, cols = np.divmod(
            np.flatnonzero(similarities >= min_similarity), len(self.labels)
        )
        weights = similarities[rows, cols] ** VOTE_POWER
        votes, total = (
            np.bincount(rows, values, len(similarities))
            for values in (weights * self.labels[cols], weights)
        )
        return np.divide(
            votes,
            total,
            out=np.full(len(similarities), self.labels.mean()),
            where=total > 0,
        ).round(9)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    dimensions: int = 48,
    neighbours: int = 10,
) -> QualityModel:
    """Fit a model to at most ``max_examples`` documents whose ``quality`` in ``labels`` is 0 or 1.

    Examples are sampled by a hash of their ``doc_id``, and take 4 KB each on the driver.
    Other label values, and labels without a document, are ignored. Multiple labels for one id are averaged.
    """
    if min(max_examples, dimensions, neighbours) < 1:
        raise InputError(
            "a model needs at least one example, one dimension and one neighbour"
        )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            term_weights = to_binary(
                _compute_term_weights(batch["text"].to_pylist()).ravel(),
                np.full(len(batch), _NUM_FEATURES),
            )
            yield batch.select(["lot", "label"]).append_column("terms", term_weights)

    mean_labels = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    matched_labels = mean_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    # This broadcast has at most max_examples rows.
    sampled_labels = broadcast(
        matched_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    )
    texts = (
        docs.select("doc_id", to_utf8_bytes("text").alias("text"))
        .join(sampled_labels, "doc_id")
        .distinct()
    )
    features = texts.withColumn("lot", xxhash64("text", "label")).mapInArrow(
        extract_features, "lot bigint, label double, terms binary"
    )
    examples = features.orderBy("lot").limit(max_examples).toArrow()
    term_weights = from_binary(examples["terms"], np.float32).reshape(-1, _NUM_FEATURES)
    return QualityModel.of(
        term_weights, examples["label"].to_numpy(), dimensions, neighbours
    )


def save_quality_model(spark: SparkSession, model: QualityModel, path: str) -> None:
    """Write a model to a new directory, so later corpora can be scored against the same examples."""
    write_arrays(spark, path, **asdict(model))


def load_quality_model(spark: SparkSession, path: str) -> QualityModel:
    """Load a saved model from ``path``."""
    arrays = read_arrays(spark, path)
    return QualityModel(
        arrays["projection"],
        arrays["examples"],
        arrays["labels"],
        int(arrays["neighbours"]),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``score``, a value from 0 to 1 that depends only on the row's full ``text``.

    Examples tied with the k-th neighbour also vote. A text with no similar example, such as a null
    or blank one, gets the examples' mean label. A model without examples returns 0.5.
    """
    return docs.withColumn(
        "score", _make_scoring_udf(docs, model)(to_utf8_bytes("text"))
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Keep rows that score at least ``min_score``, preserving all columns."""
    return docs.where(
        _make_scoring_udf(docs, model)(to_utf8_bytes("text")) >= min_score
    )


def _make_scoring_udf(
    docs: DataFrame, model: QualityModel
) -> Callable[[Column], Column]:
    limit_arrow_batches(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(asdict(model))

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        local_model = QualityModel(**broadcast_model.value)
        batches = split_batches([pa.record_batch({"text": texts})], "text")
        return pa.array(
            np.concatenate(
                [
                    [],
                    *(
                        local_model.scores(batch["text"].to_pylist())
                        for batch in batches
                    ),
                ]
            )
        )

    return score_texts


def _compute_term_weights(texts: Sequence[bytes]) -> np.ndarray:
    """Return one row per text containing the square root of each feature count."""
    words = TokenizedTexts(texts, keep_case=True)
    text_indices = lengths_to_parent_indices(words.counts)
    word_features = words.vocabulary_hashes % _NUM_WORD_FEATURES
    shape_features = (
        _NUM_WORD_FEATURES + _hash_word_shapes(words.vocabulary) % _NUM_SHAPE_FEATURES
    )
    is_run_start = mark_run_starts(words.codes) | mark_run_starts(text_indices)
    counts = sum(
        np.bincount(
            text_indices * _NUM_FEATURES + features,
            minlength=len(texts) * _NUM_FEATURES,
        )
        for features in (
            np.where(is_run_start, word_features[words.codes], _NUM_FEATURES - 1),
            shape_features[words.codes],
        )
    )
    return np.sqrt(counts.reshape(-1, _NUM_FEATURES), dtype=np.float32)


def _hash_word_shapes(vocabulary: pa.BinaryArray) -> np.ndarray:
    """Hash each word's log2 length bucket and shape. For example, the shape of ``Hello!!`` is ``Aa!``."""
    lengths = pc.binary_length(vocabulary).to_numpy()
    char_classes = np.frombuffer(
        b"".join(vocabulary.to_numpy(zero_copy_only=False)).translate(
            _SHAPE_TRANSLATION_TABLE
        ),
        np.uint8,
    )
    offsets = lengths_to_offsets(lengths)
    is_run_start = mark_run_starts(char_classes)
    is_run_start[offsets[:-1]] = True
    shapes = to_binary(
        char_classes[is_run_start], np.diff(lengths_to_offsets(is_run_start)[offsets])
    ).dictionary_encode()
    hashes = hash_strings(shapes.dictionary.to_pylist())[shapes.indices.to_numpy()]
    return splitmix64(hashes + np.log2(lengths).astype(np.int64))


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > _EPSILON, norms, np.inf)

"""Word-based language identification with character n-gram backoff for out-of-vocabulary (OOV) words.

This follows the HeLI method (Jauhiainen, Linden and Jauhiainen, "HeLI, a word-based backoff method for
language identification"). A word in any language's vocabulary is scored by its log frequency in each language.
An OOV word gets the mean score of its known n-grams, at the longest length that has any.
Words are lowercased runs of letters and combining marks.

The model is a table of every word and n-gram seen in training. The most frequent words are broadcast, so most text is
scored without a shuffle. Other known words are scored by a join, and backoff runs once per distinct OOV word.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_remove,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    exp,
    explode,
    isnull,
    least,
    length,
    lit,
    log,
    lower,
    make_valid_utf8,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    rint,
    size,
    split,
    when,
    xxhash64,
    zeroifnull,
)

from loglocus.errors import InputError
from loglocus.llm.arrays import (
    BATCH_BYTES,
    limit_arrow_batches,
    lengths_to_parent_indices,
    ranges,
    split_batches,
    to_lists,
)
from loglocus.llm.corpus import Corpus
from loglocus.llm.stored_arrays import read_arrays, write_arrays
from loglocus.llm.words import TokenizedTexts
from loglocus.operators.skew import lookup_join, skew_join
from loglocus.sources.files import escape_glob
from loglocus.workspace import materialize, materialize_with_metric, write_table

UNDETERMINED = "und"
MAX_LANGUAGES = 2000

# Smoothing frequency for a feature unseen in a language. It is lowered if the corpus has features nearly this rare.
_UNSEEN = 1e-7
# The *order* of an n-gram is its length. This sentinel order denotes whole words.
_WORDS = 0
# Gains are quantized to multiples of this step, so their sums are exact regardless of summation order.
_GAIN_STEP = 2.0**-24


@dataclass(frozen=True)
class LanguageModel:
    """A model backed by a persisted ``features`` table with columns ``order``, ``feature``, ``count`` and ``gains``.

    ``gains`` has one value per entry in ``languages``: the feature's log frequency minus that of an unseen feature.
    """

    languages: list[str]
    longest_gram: int
    features: DataFrame

    def of_order(self, order: int) -> DataFrame:
        """Return the features of one order: whole words, or the n-grams of that length."""
        return self.features.where(col("order") == order).drop("order")

    def combined_gains(self, agg_func: Callable[[Column], Column]) -> Column:
        """Aggregate the ``gains`` column element-wise, producing one value per language."""
        return _quantize_gains(
            [agg_func(col("gains")[index]) for index in range(len(self.languages))]
        )


def fit_language_model(docs: DataFrame, longest_gram: int = 4) -> LanguageModel:
    """Fit a model on all words and n-grams, without pruning, from the rows that have a ``text`` and a ``lang``.

    Duplicate rows are counted each time. Raises ``InputError`` if ``lang`` has more than ``MAX_LANGUAGES`` values.
    """
    if longest_gram < 1:
        raise InputError("an n-gram needs at least one character")
    counts = write_table(_count_features(docs, longest_gram))
    languages = sorted(
        row.lang for row in counts.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise InputError(f"the column lang has more than {MAX_LANGUAGES} values")
    # The window and broadcast below are small: one row per language and order.
    totals = counts.groupBy("lang", "order").agg(F.sum("count").alias("total"))
    unseen_frequency = least(
        lit(_UNSEEN), 0.1 / F.max("total").over(Window.partitionBy("order"))
    )
    counts_with_totals = counts.join(
        broadcast(totals.withColumn("unseen", unseen_frequency)), ["lang", "order"]
    )
    gain = log(col("count") / col("total") / col("unseen"))
    gains = _quantize_gains(
        [F.sum(when(col("lang") == lang, gain).otherwise(0.0)) for lang in languages]
    )
    features = counts_with_totals.groupBy("order", "feature").agg(
        F.sum("count").alias("count"), gains
    )
    return LanguageModel(languages, longest_gram, write_table(features))


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Save a model to a new directory. Settings are written last, so a partially written model cannot be loaded."""
    write_table(model.features, f"{path}/features")
    write_arrays(
        spark,
        f"{path}/settings",
        languages=model.languages,
        longest_gram=model.longest_gram,
    )


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model written by :func:`save_language_model`."""
    settings = read_arrays(spark, f"{path}/settings")
    features = spark.read.parquet(escape_glob(f"{path}/features"))
    return LanguageModel(
        settings["languages"].tolist(), int(settings["longest_gram"]), features
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, broadcast_gains: int = 4_000_000
) -> DataFrame:
    """Add or replace ``lang_pred`` and its probability ``score``, which depend only on the row's full ``text``.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model is empty.
    Ties go to the language that sorts first by name. Rows with a duplicate or null ``doc_id`` are kept.
    ``broadcast_gains`` caps the number of gains broadcast (20 bytes each). It affects performance, never results.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    corpus = Corpus.of(docs)
    texts = corpus.rows.select(
        "doc", _normalize_text("row.text").cast("binary").alias("text")
    )
    frequent_word_scores = write_table(
        _score_frequent_words(texts, model, broadcast_gains)
    )
    known_word_scores = write_table(
        _score_remaining_words(frequent_word_scores, model.of_order(_WORDS), model)
    )
    totals = _score_remaining_words(
        known_word_scores, _compute_ngram_backoff(known_word_scores, model), model
    )

    best_language = element_at(
        lit(model.languages), array_position("gains", col("best")).cast("int")
    )
    softmax_denominator = aggregate(
        "gains", lit(0.0), lambda acc, gain: acc + exp(gain - col("best"))
    )
    predictions = totals.withColumn("best", array_max("gains")).select(
        "doc", best_language, 1 / softmax_denominator
    )
    joined = lookup_join(
        corpus.rows,
        predictions.toDF("doc", "lang_pred", "score"),
        ["doc"],
        length("lang_pred") + 48,
    )
    passthrough_columns = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in ("lang_pred", "score")
    ]
    language = coalesce("lang_pred", lit(UNDETERMINED))
    return joined.select(
        *passthrough_columns,
        language.alias("lang_pred"),
        zeroifnull("score").alias("score"),
    )


def _score_frequent_words(
    texts: DataFrame, model: LanguageModel, broadcast_gains: int
) -> DataFrame:
    """For each ``doc`` that has words, sum the ``gains`` of broadcast words and list the unscored words in ``rest``."""
    limit_arrow_batches(texts.sparkSession)
    broadcast_words = texts.sparkSession.sparkContext.broadcast(
        _collect_frequent_words(model, broadcast_gains)
    )
    num_languages = len(model.languages)
    # Each batch holds one gain per language and distinct word, so use smaller batches when there are many languages.
    batch_bytes = BATCH_BYTES * 16 // max(num_languages, 16)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_hashes, language_indices, gains = broadcast_words.value
        for batch in split_batches(batches, "text", batch_bytes):
            words = TokenizedTexts(batch["text"].to_pylist())
            starts, ends = (
                np.searchsorted(word_hashes, words.vocabulary_hashes, side)
                for side in ("left", "right")
            )
            entries, gain_matrix = ranges(starts, ends - starts), np.zeros(
                (num_languages, len(starts))
            )
            gain_matrix[
                language_indices[entries], lengths_to_parent_indices(ends - starts)
            ] = gains[entries]
            doc_indices, is_unscored = (
                lengths_to_parent_indices(words.counts),
                (starts == ends)[words.codes],
            )
            totals = np.array(
                [
                    np.bincount(doc_indices, language_gains[words.codes], len(batch))
                    for language_gains in gain_matrix
                ],
                np.float64,
            )
            unscored_words = words.vocabulary.take(words.codes[is_unscored]).cast(
                pa.string()
            )
            columns = {
                "doc": batch["doc"],
                "gains": to_lists(totals.T.ravel(), np.full(len(batch), num_languages)),
                "rest": to_lists(
                    unscored_words,
                    np.bincount(doc_indices[is_unscored], minlength=len(batch)),
                ),
            }
            yield pa.record_batch(columns).filter(words.counts > 0)

    return texts.mapInArrow(
        score_batches, "doc bigint, gains array<double>, rest array<string>"
    )


def _collect_frequent_words(model: LanguageModel, max_gains: int) -> list[np.ndarray]:
    """Collect frequent words as parallel arrays of word hash, language index and gain, sorted by hash.

    A word is frequent if its relative frequency is at least ``1 / max_gains`` per language that has it. This yields at
    most ``max_gains`` gains, and leaves about the same fraction of text to the joins regardless of corpus size.
    """
    words = model.of_order(_WORDS)
    [total_count] = words.agg(F.sum("count")).first()
    frequent = words.where(
        col("count") / total_count * max_gains >= size(array_remove("gains", 0.0))
    )
    entries = frequent.select(
        xxhash64("feature").alias("hash"), posexplode("gains").alias("language", "gain")
    )
    return [
        column.to_numpy()
        for column in entries.where("gain > 0").toArrow().sort_by("hash").columns
    ]


def _score_remaining_words(
    doc_scores: DataFrame, words: DataFrame, model: LanguageModel
) -> DataFrame:
    """Look up each document's ``rest`` in ``words``, add the matched ``gains`` and keep unmatched words in ``rest``."""
    unscored_words = doc_scores.select("doc", explode("rest").alias("feature"))
    joined = skew_join(unscored_words, words.select("feature", "gains"), ["feature"])
    word_scores = joined.withColumn("feature", when(isnull("gains"), col("feature")))
    by_document = word_scores.unionByName(
        doc_scores.drop("rest"), allowMissingColumns=True
    ).groupBy("doc")
    # The size of this collect_list is bounded by the document's text length.
    return by_document.agg(
        model.combined_gains(F.sum), collect_list("feature").alias("rest")
    )


def _compute_ngram_backoff(doc_scores: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each distinct word in ``rest`` as a ``feature``, with the mean ``gains`` of its longest known n-grams."""
    oov_words = doc_scores.select(explode("rest").alias("letters")).distinct()
    scored_dfs = []
    oov_words = materialize(oov_words).withColumn("word", xxhash64("letters"))
    for order in range(model.longest_gram, _WORDS, -1):
        ngrams = oov_words.select(
            "word", explode(_extract_features(order)).alias("feature")
        )
        known_ngrams = skew_join(ngrams, model.of_order(order), ["feature"], "inner")
        mean_gains = known_ngrams.groupBy("word").agg(model.combined_gains(avg))
        joined, num_unmatched = materialize_with_metric(
            oov_words.join(mean_gains, "word", "left"), count_if(isnull("gains"))
        )
        scored_dfs.append(
            joined.where("gains IS NOT NULL").selectExpr("letters AS feature", "gains")
        )
        if not num_unmatched:
            break
        oov_words = joined.where("gains IS NULL").drop("gains")
    return reduce(DataFrame.unionByName, scored_dfs)


def _quantize_gains(values: list[Column]) -> Column:
    return (
        array(*(rint(value / _GAIN_STEP) * _GAIN_STEP for value in values))
        .cast("array<double>")
        .alias("gains")
    )


def _normalize_text(column: str) -> Column:
    text = make_valid_utf8(column)
    return when(
        text.rlike(r"\p{L}"), lower(regexp_replace(text, r"[^\p{L} \p{M}]+", " "))
    ).otherwise("")


def _extract_features(order: int) -> Column:
    """Extract features of one order from the word in ``letters``. For n-grams, pad it with a space on each side."""
    if order == _WORDS:
        return array("letters")
    return regexp_extract_all(
        concat(lit(" "), "letters", lit(" ")), lit(f"(?=(.{{{order}}})).")
    )


def _count_features(docs: DataFrame, longest_gram: int) -> DataFrame:
    """Return the ``count`` per ``lang``, ``order`` and ``feature``. Only distinct words are split into n-grams."""
    exploded_words = explode(split(_normalize_text("text"), " ")).alias("letters")
    words = (
        docs.where("lang IS NOT NULL")
        .select(col("lang").cast("string"), exploded_words)
        .where("letters != ''")
    )
    by_order = posexplode(
        array(*map(_extract_features, range(longest_gram + 1)))
    ).alias("order", "features")
    features = (
        words.groupBy("lang", "letters").count().select("lang", "count", by_order)
    )
    return (
        features.withColumn("feature", explode("features"))
        .where("feature != ' '")
        .groupBy("lang", "order", "feature")
        .agg(F.sum("count").alias("count"))
    )

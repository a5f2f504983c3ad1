"""Queries that run each operator with its production parameters on a directory of Parquet tables.

The tables are ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``, each stored as
``<name>.parquet``. Each ``..._SQL`` constant is an unoptimized DuckDB reference implementation of a query.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    zeroifnull,
)

from loglocus.llm.archive import ContentArchive
from loglocus.llm.corpus import is_in_fold, to_utf8_bytes
from loglocus.llm.decontamination import measure_contamination
from loglocus.llm.jaccard import cluster_near_duplicates
from loglocus.llm.language import fit_language_model, identify_languages
from loglocus.llm.neighbours import NeighbourIndex
from loglocus.llm.packing import pack_document_chunks
from loglocus.llm.passages import remove_repeated_passages
from loglocus.llm.phrase_index import PhraseIndex
from loglocus.llm.quality import QualityModel, fit_quality_model, score_quality
from loglocus.llm.sharding import assign_shards
from loglocus.llm.style_tree import extract_main_text
from loglocus.llm.tokenizing import read_vocabulary
from loglocus.llm.warc import extract_page_metadata, build_warc_records
from loglocus.sources.files import escape_glob
from loglocus.workspace import materialize, new_scratch_path

VOCABULARY_FILE = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 1024
MIN_QUALITY = 0.3
BENCHMARK_WINDOW = 10

# Holdout folds excluded from training the quality and language models, each as (remainder, divisor).
_QUALITY_FOLD = (0, 5)
_LANGUAGE_HOLDOUT_FOLD = (2, 4)


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from the ``tables`` directory."""
    return spark.read.parquet(escape_glob(f"{tables}/{name}.parquet"))


def train_quality_model(
    spark: SparkSession, docs: DataFrame, tables: str
) -> QualityModel:
    """Train a quality model on the labelled ``docs``, excluding the holdout fold."""
    return fit_quality_model(
        docs, read_table(spark, tables, "labels").where(~is_in_fold(*_QUALITY_FOLD))
    )


def page_main_text(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    extracted = extract_main_text(read_table(spark, tables, "pages"))
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def packed_pieces(
    spark: SparkSession, tables: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token sequences and return each chunk's position and token id checksum."""
    vocabulary = read_vocabulary(VOCABULARY_FILE, tokenizer_dir)
    chunks = pack_document_chunks(
        read_table(spark, tables, "documents"), vocabulary, SEQUENCE_LENGTH
    )
    return chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Find the 20 nearest neighbours of each vector whose id is divisible by 20, excluding the vector itself."""
    vectors = read_table(spark, tables, "embeddings")
    return NeighbourIndex.build(vectors).search(
        vectors.where(col("vec_id") % 20 == 0), k=20
    )


def balanced_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards of nearly equal byte size, each a contiguous id range."""
    doc_sizes = read_table(spark, tables, "documents").select(
        "doc_id",
        (length(to_utf8_bytes("text")).cast("bigint") + 1).alias("size"),
        crc32(to_utf8_bytes("text")).alias("text_crc32"),
        lit("bytes").alias("law"),
    )
    # Materialize so that the range partitioner's sampling does not scan the texts a second time.
    sharded = assign_shards(
        materialize(doc_sizes), 16, ["doc_id", "text_crc32", "size"], "size"
    )
    return sharded.withColumn("grown_shard", lit(None).cast("int"))


def near_duplicate_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's cluster and link count, linking pairs with 4-word shingle Jaccard similarity >= 0.85."""
    docs = read_table(spark, tables, "documents")
    return cluster_near_duplicates(
        docs, shingle_words=4, threshold=0.85, count_links=True
    )


_LOWER_CASE_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_CLASSES_SQL = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWER_CASE_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[i:i + 3], ' ')
                                    FOR i IN generate_series(1, greatest(len(words) - 3, 1))]) AS shingle
    FROM split WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM split LEFT JOIN shingles USING (doc_id) GROUP BY 1),
common AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS shared
    FROM shingles one JOIN shingles other USING (shingle) GROUP BY 1, 2),
links AS (
    SELECT a, b FROM common JOIN sizes one ON one.doc_id = a JOIN sizes other ON other.doc_id = b
    WHERE 100 * shared >= 85 * (one.n_shingles + other.n_shingles - shared)),
degrees AS (SELECT doc_id, count(b) AS n_links FROM sizes LEFT JOIN links ON a = doc_id AND a <> b GROUP BY 1),
reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reached JOIN links ON a = member)
SELECT doc_id, n_shingles, min(member) AS component_id, n_links
FROM sizes JOIN reached USING (doc_id) JOIN degrees USING (doc_id) GROUP BY 1, 2, 4"""


def archived_pages(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write each page as a WARC record to a content-addressed archive and return the stored records' metadata."""
    archive = ContentArchive(spark, output or new_scratch_path(spark))
    archive.store(
        build_warc_records(read_table(spark, tables, "pages"), revisit_bytes=1000)
    )
    return extract_page_metadata(archive.records())


ARCHIVED_PAGES_SQL = """
WITH sized AS (SELECT page_id, coalesce(html, '') AS payload, strlen(payload) AS payload_bytes FROM pages),
led AS (
    SELECT *, if(payload_bytes >= 1000, nullif(max(page_id) OVER (PARTITION BY payload), page_id), NULL) AS latest
    FROM sized)
SELECT page_id, payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN latest IS NULL THEN 'response' ELSE 'revisit' END AS record_type, latest AS refers_to
FROM led"""


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_table(spark, tables, "documents")
    scored = score_quality(docs, train_quality_model(spark, docs, tables))
    predicted = (col("score") >= MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id",
        is_in_fold(*_QUALITY_FOLD).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Count the words in each document that are covered by a benchmark 10-gram, and summarize the matched items."""
    index = PhraseIndex.build(read_table(spark, tables, "documents"))
    return measure_contamination(
        index, read_table(spark, tables, "benchmark"), BENCHMARK_WINDOW
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


_WORDS_SQL = (
    rf"regexp_extract_all({_LOWER_CASE_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS width FROM benchmark),
windows AS (
    SELECT item_id::VARCHAR AS item, width, unnest([array_to_string(words[i:i + width - 1], ' ')
                                                    FOR i IN generate_series(1, len(words) - width + 1)]) AS phrase
    FROM items WHERE width > 0),
runs AS (
    SELECT doc_id, unnest(firsts) AS first_word,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN firsts]) AS phrase
    FROM (SELECT *, generate_series(1, len(words) - width + 1) AS firsts
          FROM docs, (SELECT DISTINCT width FROM windows))),
hit AS (
    SELECT doc_id, item, unnest(range(first_word, first_word + width)) AS word FROM runs JOIN windows USING (phrase)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hit GROUP BY 1)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)"""


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language and flag the documents held out from training."""
    docs = read_table(spark, tables, "documents")
    is_held_out = is_in_fold(*_LANGUAGE_HOLDOUT_FOLD)
    predictions = identify_languages(docs, fit_language_model(docs.where(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def deduplicated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Remove long passages that occur in an earlier document, and count the characters removed per document."""
    deduplicated = remove_repeated_passages(read_table(spark, tables, "documents"))
    removed_chars = zeroifnull(length("row.text") - length("text")).cast("bigint")
    return deduplicated.select(
        "row.doc_id", "text", removed_chars.alias("removed_chars")
    )

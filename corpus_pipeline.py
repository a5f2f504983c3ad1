"""Five-stage pipeline from raw documents to training sequences. Each stage reads the previous stage's full output."""

from pyspark.sql import DataFrame, SparkSession

from loglocus.llm import queries
from loglocus.llm.decontamination import drop_contaminated
from loglocus.llm.jaccard import drop_near_duplicates
from loglocus.llm.packing import assemble_sequences, pack_document_chunks
from loglocus.llm.passages import remove_repeated_passages, get_trimmed_documents
from loglocus.llm.quality import drop_low_quality
from loglocus.llm.tokenizing import read_vocabulary
from loglocus.workspace import write_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the nearest-neighbour model scores as low quality.

    The model is trained on the source ``documents`` table, so ``docs`` need not contain the labelled examples.
    """
    model = queries.train_quality_model(
        spark, queries.read_table(spark, sf_dir, "documents"), sf_dir
    )
    return drop_low_quality(docs, model, queries.MIN_QUALITY)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the earliest document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages that appear in an earlier document, and drop any documents this leaves empty."""
    return get_trimmed_documents(
        remove_repeated_passages(docs, shingle_words=5, threshold=0.8)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text."""
    return drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark"), queries.BENCHMARK_WINDOW
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences, each with its document ids and boundaries."""
    chunks = pack_document_chunks(
        docs, read_vocabulary(queries.VOCABULARY_FILE), queries.SEQUENCE_LENGTH
    )
    return assemble_sequences(chunks, queries.SEQUENCE_LENGTH)


STAGES = [
    ("quality_filter", filter_quality),
    ("near_duplicates", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each stage's output is written to shared storage and read back.

    Null and blank texts pass every filter that the average labelled document passes, and are packed as a single
    end token. Repeated rows count as exact duplicates, extra columns are passed through until packing, and an
    empty table produces no sequences.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir))
    return docs

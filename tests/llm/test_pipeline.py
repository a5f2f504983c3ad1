"""Test that each pipeline stage removes exactly the test data it targets."""

from random import Random

from tokenizers import Tokenizer

import corpus_pipeline
from loglocus.llm.queries import VOCABULARY_FILE
from loglocus.llm.tokenizing import read_vocabulary
from loglocus.workspace import write_table
from tests.llm.support import documents, generate_words, with_conflicting_columns
from tests.support import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_corpus(spark, tables_dir, texts, labels, benchmark_items):
    rows = [(doc_id, text, None, None, len(text or "")) for doc_id, text in texts]
    with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, rows)).write.parquet(
        f"{tables_dir}/documents.parquet"
    )
    create_df(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{tables_dir}/labels.parquet"
    )
    create_df(spark, "item_id bigint, text string", benchmark_items).write.parquet(
        f"{tables_dir}/benchmark.parquet"
    )
    return str(tables_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = Random(1)

    def generate_text(num_words=120):
        return " ".join(generate_words(rng, num_words))

    # Synthetic documents: clean text, symbol noise, duplicates, a copied passage and a leaked benchmark question.
    clean = {doc_id: generate_text() for doc_id in range(60)}
    low_quality = {
        doc_id: generate_text().replace(" ", "## ") for doc_id in range(60, 90)
    }
    unique_text = generate_text()
    question = generate_text(15)
    injected = {
        100: clean[1],
        101: f"{clean[2]} more",
        102: f"{unique_text} {clean[3][:500].rpartition(' ')[0]}",
    }
    injected[103] = f"{generate_text()} {question}"
    texts = [
        *(clean | low_quality | injected).items(),
        (4, clean[4]),
        (104, None),
        (None, ""),
    ]
    labels = [(doc_id, int(doc_id in clean)) for doc_id in range(85)]
    tables_dir = write_corpus(spark, tmp_path, texts, labels, [(1, question)])

    docs_df = spark.read.parquet(f"{tables_dir}/documents.parquet")
    expected_dtypes = docs_df.dtypes
    remaining_ids = [doc_id for doc_id, _ in texts]
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        filter_stages, (low_quality, [4, 100, 101], [], [103]), strict=True
    ):
        docs_df = write_table(stage(spark, docs_df, tables_dir))
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert docs_df.dtypes == expected_dtypes
        assert sorted((row.doc_id for row in docs_df.collect()), key=str) == sorted(
            remaining_ids, key=str
        )
    assert docs_df.where("doc_id = 102").select("text", "n_chars").first() == (
        unique_text,
        len(unique_text),
    )

    token_ids = [
        token
        for row in sorted(pack(spark, docs_df, tables_dir).collect())
        for token in row.input_ids[: row.n_tokens]
    ]
    tokenizer = Tokenizer.from_str(read_vocabulary(VOCABULARY_FILE))
    assert sorted(
        tokenizer.decode(token_ids).split(tokenizer.decode([0]))[:-1]
    ) == sorted([*clean.values(), unique_text, "", ""])


def test_quality_filter_scores_external_documents_using_labelled_table(spark, tmp_path):
    rng = Random(2)
    # Synthetic texts; every other one is corrupted with symbol noise.
    texts = [(" " if i % 2 else "## ").join(generate_words(rng, 80)) for i in range(50)]
    tables_dir = write_corpus(
        spark, tmp_path, enumerate(texts[:40]), [(n, n % 2) for n in range(40)], []
    )
    filtered_df = corpus_pipeline.filter_quality(
        spark, documents(spark, list(enumerate(texts[41:]))), tables_dir
    )
    assert sorted(row.text for row in filtered_df.collect()) == sorted(texts[41::2])


def test_empty_tables_produce_no_sequences(spark, tmp_path):
    sequences_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], []))
    assert sequences_df.columns == [
        "sequence_id",
        "n_tokens",
        "doc_ids",
        "boundaries",
        "input_ids",
    ]
    assert sequences_df.isEmpty()

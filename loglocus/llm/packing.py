"""Pack documents into training sequences by concatenating their tokens and splitting them into fixed windows.

The first pass tokenizes each document and stores it with its offset within its partition. Per-partition token
counts then give global offsets, and the second pass splits at every multiple of the sequence length.
Offsets are persisted together with their tokens, so they stay consistent across task retries.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    transform,
)

from loglocus.errors import InputError
from loglocus.llm.arrays import (
    from_binary,
    limit_arrow_batches,
    lengths_to_offsets,
    ranges,
    split_batches,
    to_binary,
    to_lists,
)
from loglocus.llm.corpus import to_utf8_bytes
from loglocus.llm.tokenizing import TOKEN_DTYPE, Encoder
from loglocus.workspace import write_table

# Tokenize in small batches to leave memory for the encoder's word cache.
_TEXT_BYTES = 2 * 2**20


def pack_document_chunks(
    docs: DataFrame, tokenizer_json: str, seq_length: int = 1024, eos_id: int = 0
) -> DataFrame:
    """Return one row per *chunk*, the part of a document that falls within one sequence.

    A chunk holds ``length`` of the ``doc_tokens`` tokens of ``doc_id``, beginning at ``start``, and is placed at
    ``offset`` in ``sequence_id``. Its ``ids`` are little-endian 32-bit integers. Sequences are numbered
    from 0, and all but the last are full. ``tokenizer_json`` is the content of a ``tokenizers`` file.

    Every row is packed regardless of its id and ends with ``eos_id``; null or empty text yields only that
    token. Invalid UTF-8 is replaced with U+FFFD. Documents are packed in partition order.
    """
    if seq_length < 1:
        raise InputError("a sequence must hold at least one token")
    limit_arrow_batches(docs.sparkSession)
    tokenized = write_table(_tokenize_documents(docs, tokenizer_json, eos_id))
    partition_totals = tokenized.groupBy("part").agg(
        F.sum("doc_tokens").alias("tokens")
    )
    # The unpartitioned window and the broadcast are small: one row per partition.
    partition_offsets = partition_totals.select(
        "part",
        (F.sum("tokens").over(Window.orderBy("part")) - col("tokens")).alias("base"),
    )
    with_offsets = tokenized.join(broadcast(partition_offsets), "part").withColumn(
        "begin", col("base") + col("within_part")
    )

    sequence_ids = expr(
        f"sequence(begin DIV {seq_length}, (begin + doc_tokens - 1) DIV {seq_length})"
    )
    sequence_start = col("sequence_id") * seq_length - col("begin")
    start = greatest(sequence_start, lit(0))
    size = least(sequence_start + seq_length, "doc_tokens") - start
    return with_offsets.withColumn("sequence_id", explode(sequence_ids)).select(
        "doc_id",
        start.alias("start"),
        size.alias("length"),
        col("ids")
        .substr(
            (start * TOKEN_DTYPE.itemsize + 1).cast("int"),
            (size * TOKEN_DTYPE.itemsize).cast("int"),
        )
        .alias("ids"),
        "doc_tokens",
        "sequence_id",
        (start - sequence_start).alias("offset"),
    )


def assemble_sequences(
    chunks: DataFrame, seq_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Combine chunks into one row per ``sequence_id`` with ``n_tokens``, ``doc_ids``, ``boundaries`` and ``input_ids``.

    A short final sequence is padded to ``seq_length``, unless its own length is a power of two.
    """

    def unpack_and_pad(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "ids"):
            token_counts = (
                pc.binary_length(batch["ids"]).to_numpy() // TOKEN_DTYPE.itemsize
            )
            padded_lengths = np.where(
                np.bitwise_count(token_counts) == 1,
                token_counts,
                np.maximum(token_counts, seq_length),
            )
            padded_ids = np.full(padded_lengths.sum(), pad_id, np.int32)
            padded_ids[
                ranges(lengths_to_offsets(padded_lengths)[:-1], token_counts)
            ] = from_binary(batch["ids"], TOKEN_DTYPE)
            yield batch.drop_columns("ids").append_column(
                "input_ids", to_lists(padded_ids, padded_lengths)
            )

    # The collected list is bounded: a sequence has at most as many chunks as tokens.
    sorted_chunks = sort_array(
        collect_list(struct("offset", "length", "start", "doc_id", "ids"))
    )
    grouped = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces")
    )
    sequences = grouped.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        transform("pieces", lambda chunk: chunk.dropFields("doc_id", "ids")).alias(
            "boundaries"
        ),
        aggregate(
            "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
        ).alias("ids"),
    )
    schema = (
        sequences.drop("ids")
        .withColumn("input_ids", lit(None).cast("array<int>"))
        .schema
    )
    return sequences.mapInArrow(unpack_and_pad, schema)


def _tokenize_documents(docs: DataFrame, tokenizer_json: str, eos_id: int) -> DataFrame:
    # Python workers cache broadcast values across tasks, so the encoder stored there and its word cache are reused.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"vocabulary": tokenizer_json}
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["vocabulary"]
            )
        partition_id = TaskContext.get().partitionId()
        next_offset = 0
        for batch in split_batches(batches, "text", _TEXT_BYTES):
            token_ids, token_counts = broadcast_state.value["encoder"].encode(
                batch["text"].to_pylist()
            )
            offsets = next_offset + lengths_to_offsets(token_counts + 1)
            next_offset = offsets[-1]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "part": np.full(len(batch), partition_id),
                    "within_part": offsets[:-1],
                    "doc_tokens": token_counts + 1,
                    "ids": to_binary(
                        np.insert(token_ids, np.cumsum(token_counts), eos_id),
                        token_counts + 1,
                    ),
                }
            )

    texts = docs.select(
        col("doc_id").cast("bigint"), make_valid_utf8("text").alias("text")
    )
    schema = (
        "doc_id bigint, part bigint, within_part bigint, doc_tokens bigint, ids binary"
    )
    return texts.withColumn("text", to_utf8_bytes("text")).mapInArrow(tokenize, schema)

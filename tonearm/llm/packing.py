"""Sequence packing by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

A 5,000-token document is split into sequences of 4,096, 512, 256, 128 and 8 tokens. Sequences are bucketed by length,
and batches are drawn from the buckets. Sequences never cross document boundaries or need padding.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.llm.batches import sizes_to_offsets, broadcast, map_batches, owners
from tonearm.llm.tokenizer import ENCODING_BATCH_BYTES, Tokenizer
from tonearm.operators.ranking import number_rows
from tonearm.sources.scratch import materialize

_CHUNK_POSITION_SCHEMA = "doc_id long, start long, length long, doc_tokens long"


def pack_documents(
    docs: DataFrame, vocab_path: str, eos_id: int, max_length: int = 4096
) -> DataFrame:
    """Build training sequences by applying `cut_into_pieces` and then `into_buckets`.

    Chunks are numbered without the `ids` column, so token IDs are materialized once and shuffled at most once.
    """
    tokenized = cut_into_pieces(docs, vocab_path, eos_id, max_length)
    chunks = materialize(tokenized.withColumn("piece", F.monotonically_increasing_id()))
    return (
        into_buckets(chunks.drop("ids"))
        .join(chunks.select("piece", "ids"), "piece")
        .drop("piece")
    )


def cut_into_pieces(
    docs: DataFrame, vocab_path: str, eos_id: int, max_length: int = 4096
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split the tokens into chunks with power-of-two lengths.

    Each document yields as many `max_length` chunks as fit, followed by the binary decomposition of the remainder.
    Returns one row per chunk with `doc_id`, `start` (token offset in the document), `length`, `doc_tokens` and `ids`.

    Null or empty text yields one chunk containing only `eos_id`. Null document IDs and duplicate rows are processed
    normally. Empty input returns no rows, and extra columns are ignored.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two.")
    tokenizer = broadcast(docs.sparkSession, Tokenizer(vocab_path))
    powers = max_length >> np.arange(max_length.bit_length())

    def chunk_batch(batch: pa.RecordBatch) -> dict:
        token_ids, doc_offsets = tokenizer.value.encode(batch["text"], eos_id)
        doc_sizes = np.diff(doc_offsets)
        counts = doc_sizes[:, None] // powers
        counts[:, 1:] %= 2
        row_indices = owners(counts.sum(axis=1))
        lengths = np.repeat(np.tile(powers, len(doc_sizes)), counts.ravel())
        chunk_offsets = sizes_to_offsets(lengths)
        return {
            "doc_id": batch["doc_id"].take(row_indices),
            "start": chunk_offsets[:-1] - doc_offsets[row_indices],
            "length": lengths,
            "doc_tokens": doc_sizes[row_indices],
            "ids": pa.ListArray.from_arrays(chunk_offsets, token_ids),
        }

    return map_batches(
        docs.select("doc_id", "text"),
        chunk_batch,
        f"{_CHUNK_POSITION_SCHEMA}, ids array<int>",
        ENCODING_BATCH_BYTES,
    )


def into_buckets(chunks: DataFrame) -> DataFrame:
    """Turn each chunk into a sequence by adding `sequence_id`, `offset` (always 0) and `bucket` (log2 of its length).

    Sequence IDs are consecutive from 0, ordered by descending length, then `doc_id` and `start`, so each bucket is a
    contiguous ID range. Numbering uses range partitions that can split a bucket, so no task has to hold an entire
    bucket. Tied chunks from duplicate rows get adjacent IDs.
    """
    order = [F.desc("length"), "doc_id", "start", F.xxhash64(*chunks.columns)]
    numbered = number_rows(materialize(chunks), [], order, "sequence_id")
    return numbered.withColumns(
        {
            "sequence_id": F.col("sequence_id") - 1,
            "offset": F.lit(0).cast("long"),
            "bucket": F.bit_count(F.col("length") - 1),
        }
    )

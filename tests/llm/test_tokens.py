"""Test token counts, packing and token files against whole-text encoding by the tokenizer libraries."""

from collections import Counter
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, write_documents
from tests.support import assert_same_rows, group_rows, get_physical_plan, collect_rows
from tonearm.llm import jobs, tokenizer
from tonearm.llm.jobs import BYTE_VOCABULARY, WORD_VOCABULARY
from tonearm.llm.packing import cut_into_pieces, pack_documents
from tonearm.llm.token_counts import count_tokens
from tonearm.llm.token_files import ParquetLayout, TokenFiles

TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(1, 9000),
    "y" * 30_000,
    *(generate_text(seed, 5 * seed) for seed in range(40)),
]
DUPLICATE_AND_NULL_ID_DOCS = [{"doc_id": 7, "text": "twice over"}] * 2 + [
    {"doc_id": None, "text": "without an id"}
]
FRAGMENTS = [
    *" \t\n\r\x1c\x85\xa0 \u180e    \u3000aAzé\u0301.,'1漢Σ",
    "'s",
    "  ",
    "<|endoftext|>",
]


@pytest.mark.parametrize(
    "vocabulary", [WORD_VOCABULARY, BYTE_VOCABULARY, "piece_bpe_32k.model"]
)
def test_splitting_texts_preserves_token_ids(vocabulary, monkeypatch):
    monkeypatch.setattr(tokenizer, "MEMO_BYTES", 20_000)
    monkeypatch.setattr(tokenizer, "ENCODING_BATCH_BYTES", 16)
    batch_tokenizer = tokenizer.Tokenizer(vocabulary)
    reference_encode = plain.encoder(vocabulary)

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(
        strategies.lists(
            strategies.lists(strategies.sampled_from(FRAGMENTS), max_size=30).map(
                "".join
            )
        )
    )
    def assert_matches_reference(texts):
        ids, offsets = batch_tokenizer.encode(pa.array(texts, pa.string()), 2)
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [
            [*reference_encode(text), 2] for text in texts
        ]
        assert batch_tokenizer.lengths(pa.array(texts, pa.string())).tolist() == [
            len(reference_encode(text)) for text in texts
        ]

    assert_matches_reference()


def test_token_counts_match_reference(spark, tmp_path):
    sizes = [
        (len((text or "").encode()), len(plain.encoder(WORD_VOCABULARY)(text)))
        for text in TEXTS
    ]
    expected = [
        {
            "doc_id": doc_id,
            "n_bytes": n_bytes,
            "n_tokens": n_tokens,
            "over_limit": n_tokens > 2048,
        }
        for doc_id, (n_bytes, n_tokens) in enumerate(sizes)
    ]
    assert_same_rows(
        jobs.token_counts(spark, write_documents(tmp_path, TEXTS)), expected
    )


def test_token_counts_include_duplicate_rows_and_null_ids(spark):
    token_counts = collect_rows(
        count_tokens(
            documents(spark, DUPLICATE_AND_NULL_ID_DOCS), WORD_VOCABULARY, batch_bytes=4
        )
    )
    assert Counter((row["doc_id"], row["n_tokens"]) for row in token_counts) == {
        (7, 2): 2,
        (None, 3): 1,
    }
    assert count_tokens(documents(spark, []), WORD_VOCABULARY).isEmpty()


def test_chunks_follow_binary_decomposition_of_document_length(spark, tmp_path):
    chunks = collect_rows(
        jobs.packed_sequences(spark, write_documents(tmp_path, TEXTS)).orderBy(
            "sequence_id"
        )
    )
    assert [chunk["sequence_id"] for chunk in chunks] == list(range(len(chunks)))
    assert chunks == sorted(
        chunks, key=lambda chunk: (-chunk["length"], chunk["doc_id"], chunk["start"])
    )
    for doc_id, text in enumerate(TEXTS):
        ids, doc_chunks = [*plain.encoder(WORD_VOCABULARY)(text), 2], group_rows(
            chunks, "doc_id"
        )[doc_id]
        lengths = [4096] * (len(ids) // 4096) + [
            1 << bit for bit in reversed(range(12)) if len(ids) >> bit & 1
        ]
        assert [(chunk["start"], chunk["length"]) for chunk in doc_chunks] == list(
            zip(accumulate([0, *lengths]), lengths)
        )
        for chunk in doc_chunks:
            assert chunk["ids_crc32"] == plain.crc32(
                ids[chunk["start"] :][: chunk["length"]]
            )
            assert (chunk["doc_tokens"], chunk["offset"], 1 << chunk["bucket"]) == (
                len(ids),
                0,
                chunk["length"],
            )


def test_checksums_are_computed_from_packed_ids(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        jobs,
        "pack_documents",
        lambda *args: pack_documents(*args).withColumn("ids", F.lit([5, 6])),
    )
    chunks = collect_rows(
        jobs.packed_sequences(spark, write_documents(tmp_path, ["some words"]))
    )
    assert {chunk["ids_crc32"] for chunk in chunks} == {plain.crc32([5, 6])}


def test_packing_preserves_tokens_for_duplicate_rows_and_null_ids(spark):
    packed = collect_rows(
        pack_documents(
            documents(spark, DUPLICATE_AND_NULL_ID_DOCS), WORD_VOCABULARY, 9, 2
        ).orderBy("sequence_id")
    )
    duplicate_tokens, null_id_tokens = (
        plain.encoder(WORD_VOCABULARY)(row["text"])
        for row in DUPLICATE_AND_NULL_ID_DOCS[1:]
    )
    assert [row["ids"] for row in packed] == [
        null_id_tokens[:2],
        [null_id_tokens[2], 9],
        duplicate_tokens,
        duplicate_tokens,
        [9],
        [9],
    ]
    assert pack_documents(documents(spark, []), WORD_VOCABULARY, 9).isEmpty()
    with pytest.raises(ValueError):
        cut_into_pieces(documents(spark, []), WORD_VOCABULARY, 9, 1000)


def test_exported_token_ids_round_trip_in_doc_id_order(spark, tmp_path):
    ids = [[*plain.encoder(BYTE_VOCABULARY)(text), 2] for text in TEXTS]
    expected = [
        {
            "doc_id": doc_id,
            "start": start,
            "n_tokens": len(doc_tokens),
            "ids_crc32": plain.crc32(doc_tokens),
        }
        for doc_id, (doc_tokens, start) in enumerate(
            zip(ids, accumulate([0, *map(len, ids)]))
        )
    ]
    reversed_docs = [
        {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(TEXTS)
    ][::-1]
    assert_same_rows(
        jobs.export_token_ids(spark, write_documents(tmp_path, reversed_docs)), expected
    )


@pytest.mark.parametrize(
    "encoding, stored_as",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_token_files_use_requested_layout_and_support_selective_reads(
    spark, out, encoding, stored_as
):
    texts = [generate_text(seed, 150, "abc") for seed in range(300)]
    token_stream = [
        token for text in texts for token in (*plain.encoder(BYTE_VOCABULARY)(text), 2)
    ]
    files = TokenFiles(spark, out)
    files.write(
        documents(spark, texts),
        BYTE_VOCABULARY,
        2,
        ParquetLayout(encoding, 20_000, 4000, 8),
        shards=3,
    )

    shards = [
        pq.ParquetFile(path) for path in sorted(Path(out, "tokens").glob("*.parquet"))
    ]
    assert len(shards) == 3 and all(shard.num_row_groups > 1 for shard in shards)
    assert [
        token
        for shard in shards
        for ids in shard.read()["ids"].to_pylist()
        for token in ids
    ] == token_stream
    column_chunk = shards[0].metadata.row_group(0).column(3)
    assert (
        stored_as in column_chunk.encodings
        and column_chunk.has_column_index
        and column_chunk.has_offset_index
    )

    assert "ids" not in get_physical_plan(files.read().select("doc_id", "start"))
    assert "EqualTo(doc_id,5)" in get_physical_plan(files.read().filter("doc_id = 5"))
    for start, end in [
        (1000, len(token_stream) - 999),
        (5, 6),
        (len(token_stream), len(token_stream) + 9),
    ]:
        rows = collect_rows(files.read_range(start, end).orderBy("start"))
        assert [token for row in rows for token in row["ids"]] == token_stream[
            start:end
        ]


def test_token_files_handle_duplicate_rows_null_ids_and_empty_input(spark, tmp_path):
    edge_case_files = TokenFiles(spark, f"{tmp_path}/odd")
    empty_files = TokenFiles(spark, f"{tmp_path}/empty")
    edge_case_files.write(
        documents(spark, DUPLICATE_AND_NULL_ID_DOCS), WORD_VOCABULARY, 2
    )
    empty_files.write(documents(spark, []), WORD_VOCABULARY, 2)
    doc_offsets = [
        (row["doc_id"], row["start"])
        for row in collect_rows(edge_case_files.read().orderBy("start"))
    ]
    assert doc_offsets == [(None, 0), (7, 4), (7, 7)]
    assert empty_files.read().isEmpty()

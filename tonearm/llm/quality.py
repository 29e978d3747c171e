"""Document quality filtering based on text metrics and per-host boilerplate detection."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.llm.batches import (
    sizes_to_offsets,
    flat_bytes,
    to_normalized_code_points,
    map_batches,
    ranges,
)
from tonearm.llm.documents import IDENTITY_TYPE, identity, without_lines
from tonearm.operators.skew import lookup
from tonearm.session import ship_with_tasks
from tonearm.sources.scratch import materialize

ship_with_tasks(__name__)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
# Odd multiplier with well-mixed bits (2**64 divided by the golden ratio), used to hash word n-grams.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_PROFILE_SCHEMA = (
    f"document {IDENTITY_TYPE}, host long, {', '.join(f'{name} long' for name in METRIC_COLUMNS)},"
    " lines array<struct<line_no: int, line_hash: long, line_words: int>>"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality checks.

    A document fails the base checks if it has fewer than `min_words` words, or if more than `max_repeat_percent` of
    its words are in repeated n-grams. A line is boilerplate for a host if it appears in more than
    `max_line_documents` documents and more than `max_line_share` of that host's documents, or in more than
    `any_host_line_documents` of them regardless of host size. A document is marked `depleted` if boilerplate removal
    drops more than `max_removed_share` of its words or leaves fewer than `min_words`.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_line_documents: int = 4
    max_line_share: float = 0.01
    max_removed_share: float = 0.6
    any_host_line_documents: int = 10


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return `doc_id`, text metrics, boilerplate lines and quality flags for each input row.

    Words are split on ASCII whitespace and lines on line feeds. The metrics are `n_words`, `word_chars` (code points
    in words), `n_symbols` (occurrences of `SYMBOLS`), `n_dup_lines` (non-blank lines that duplicate an earlier line)
    and `n_repeat_words` (words in a 5-gram that repeats within the text). `base_failed` flags documents that fail the
    base checks. `removed_lines` holds the zero-based boilerplate line numbers and `removed_words` their word count.
    `kept` is true if the document is neither `base_failed` nor `depleted`.

    Boilerplate detection compares lines by a hash of their lowercased alphanumeric characters; lines with none are
    never removed. Line frequency counts distinct texts, so repeats within a document, identical texts and duplicate
    rows do not turn a text into boilerplate. Counts are partially aggregated in each task, so the rows for a hot
    host or line are never collected in one place.

    Null or empty text has no words and fails. Long texts are not truncated. Rows with a null `host_col` are treated
    as one host, and rows with null IDs are evaluated normally. A count equal to its threshold passes. Empty input
    returns no rows, and extra columns are ignored.
    """
    return (
        _verdicts(docs, rules, host_col).select("document.doc_id", "*").drop("document")
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with boilerplate lines removed and all other columns preserved."""
    passed = (
        _verdicts(docs, rules, host_col)
        .filter("kept")
        .select("document", "removed_lines")
        .distinct()
    )
    return without_lines(docs, passed, identity(host_col), "inner")


def _verdicts(docs: DataFrame, rules: QualityRules, host_col: str) -> DataFrame:
    texts = docs.select(identity(host_col), F.xxhash64(host_col).alias("host"), "text")
    profiles = materialize(map_batches(texts, _profile_batch, _PROFILE_SCHEMA))
    lines = profiles.select("document", "host", F.inline("lines"))

    host_sizes = profiles.groupBy("host").agg(
        F.count_distinct("document.content").alias("host_documents")
    )
    line_frequencies = lines.groupBy("host", "line_hash").agg(
        F.count_distinct("document.content").alias("documents")
    )
    exceeds_hard_limit = F.col("documents") > rules.any_host_line_documents
    frequent_lines = line_frequencies.filter(
        exceeds_hard_limit | (F.col("documents") > rules.max_line_documents)
    )
    candidates = lookup(frequent_lines, host_sizes, "host", "inner")
    boilerplate = candidates.filter(
        exceeds_hard_limit
        | (F.col("documents") > rules.max_line_share * F.col("host_documents"))
    )
    removed_lines = (
        lines.join(
            materialize(boilerplate.select("host", "line_hash")),
            ["host", "line_hash"],
            "left_semi",
        )
        .distinct()
        .groupBy("document")
        .agg(
            F.sort_array(F.collect_list("line_no")).alias("numbers"),
            F.sum("line_words").alias("words"),
        )
    )

    n_words = F.col("n_words")
    n_removed = F.coalesce("words", F.lit(0))
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    depleted = (n_removed > 0) & (
        (n_removed > rules.max_removed_share * n_words)
        | (n_words - n_removed < rules.min_words)
    )
    return lookup(profiles, removed_lines, "document").select(
        "document",
        *METRIC_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & ~depleted).alias("kept"),
        depleted.alias("depleted"),
        F.coalesce("numbers", F.array()).alias("removed_lines"),
        n_removed.alias("removed_words"),
    )


def _profile_batch(batch: pa.RecordBatch) -> dict:
    """Compute text metrics, plus the line number, hash and word count of each line with alphanumeric characters."""

    def count_per_doc(
        row_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(row_indices, weights, len(batch)).astype(np.int64)

    doc_lines = pc.split_pattern(batch["text"], "\n")
    lines = doc_lines.flatten()
    line_to_row = pc.list_parent_indices(doc_lines).to_numpy()
    tokens = pc.ascii_split_whitespace(lines)
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word)
    word_to_line = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    word_to_row = line_to_row[word_to_line]
    words_per_line = np.bincount(word_to_line, minlength=len(lines))

    line_keys = (
        line_to_row * len(lines) + lines.dictionary_encode().indices.to_numpy()
    )[words_per_line > 0]
    data, text_offsets = flat_bytes(batch["text"])
    symbol_positions = np.flatnonzero(
        np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
    )

    code_points, line_offsets = to_normalized_code_points(lines)
    hashes = np.array(
        [
            xxhash.xxh3_64_intdigest(code_points[a:b])
            for a, b in pairwise(line_offsets.tolist())
        ],
        np.uint64,
    )
    fields = (
        ranges(0, doc_lines.value_lengths().to_numpy()),
        hashes.view(np.int64),
        words_per_line,
    )
    has_alnum = np.diff(line_offsets) > 0
    line_structs = pa.StructArray.from_arrays(
        fields, ["line_no", "line_hash", "line_words"]
    ).filter(has_alnum)
    return {
        "document": batch["document"],
        "host": batch["host"],
        "n_words": count_per_doc(word_to_row),
        "word_chars": count_per_doc(word_to_row, pc.utf8_length(words).to_numpy()),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, text_offsets)),
        "n_dup_lines": count_per_doc(line_keys // len(lines))
        - count_per_doc(np.unique(line_keys) // len(lines)),
        "n_repeat_words": count_per_doc(
            word_to_row[_in_repeated_window(words, word_to_row)]
        ),
        "lines": pa.ListArray.from_arrays(
            sizes_to_offsets(count_per_doc(line_to_row[has_alnum])), line_structs
        ),
    }


def _in_repeated_window(words: pa.Array, row_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words in n-grams that repeat within their row, comparing n-grams by 64-bit hash."""
    word_ids = words.dictionary_encode().indices.to_numpy().astype(np.uint64)
    starts = np.flatnonzero(
        row_indices[REPEAT_WINDOW - 1 :] == row_indices[: 1 - REPEAT_WINDOW]
    )
    hashes = row_indices[starts].astype(np.uint64)
    for offset in range(REPEAT_WINDOW):
        hashes = (hashes ^ hashes >> 29) * HASH_MULTIPLIER + word_ids[starts + offset]
    order = np.argsort(hashes)
    duplicates = np.flatnonzero(np.diff(hashes[order]) == 0)
    is_repeated = np.zeros(len(words), bool)
    is_repeated[
        starts[order[np.concatenate((duplicates, duplicates + 1))], None]
        + np.arange(REPEAT_WINDOW)
    ] = True
    return is_repeated

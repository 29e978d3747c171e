"""Benchmark decontamination: find exact and approximate matches of benchmark items in documents.

Items are indexed by CGK signature and broadcast. Each task hashes the windows of its texts and verifies every
collision by exact edit distance against the surrounding item-sized span. The corpus is only scanned, never shuffled.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tonearm.llm.batches import (
    from_code_points,
    broadcast,
    to_normalized_code_points,
    map_batches,
)
from tonearm.llm.cgk import WindowIndex
from tonearm.llm.documents import (
    IDENTITY_TYPE,
    identity,
    text_or_empty,
    without_documents,
)
from tonearm.operators.rows import union_all
from tonearm.session import ship_with_tasks
from tonearm.sources.scratch import materialize

ship_with_tasks(__name__)

# Length thresholds for grouping items. Each size class has its own window size.
SIZE_CLASSES = (36, 72)
# Small enough for the state of all windows in a batch to fit in the CPU cache.
SCAN_BATCH_BYTES = 384 << 10
# Thai, Lao, Myanmar, Khmer, kana and Han are written without spaces, so a word may end at any of their characters.
UNSPACED_SCRIPT_PATTERN = re.compile(
    "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u30ff\u3400-\u9fff\uf900-\ufaff"
    "\uff66-\uff9f\U00020000-\U0003ffff]"
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Search settings. A leak is a substring whose edit distance to an item is at most `max_edit_share` * item length.

    Exact matches are always found. With the maximum number of randomly placed edits, recall is `target_recall` for
    the shortest items and higher for longer ones. Items shorter than `min_item_chars` can match by chance, so
    `find_short_items` reports them separately. Window size grows with item length up to `max_window`; beyond
    that, walks rarely realign after the edits.

    Items are indexed in blocks of at most `block_chars`, or one oversized item. Each block requires one corpus scan.
    """

    max_edit_share: float = 0.1
    target_recall: float = 0.9
    min_item_chars: int = 20
    max_window: int = 64
    block_chars: int = 400_000

    def __post_init__(self):
        if self.min_item_chars < 5 or not 4 <= self.max_window <= 2048:
            raise ValueError(
                "min_item_chars must be at least 5, and max_window from 4 to 2048."
            )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return one row per matching `doc_id` and benchmark `item_id`, with the minimum `edit_distance` found.

    Texts and items are normalized to lowercase, space-separated runs of letters, marks and digits. Null or empty
    texts and items never match, and long ones are not truncated. Duplicate rows produce one row, null IDs are
    preserved, and all tied items are reported. An empty input returns no rows, and extra columns are ignored.
    """
    leaks = _leaks(docs, benchmark, search)
    return leaks.groupBy("document.doc_id", "item_id").agg(
        F.min("edit_distance").alias("edit_distance")
    )


def find_short_items(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Find exact whole-word matches of items too short for `find_leaks`, with one row per `doc_id` and `item_id`.

    In scripts without spaces, every character counts as a word. Otherwise this behaves like `find_leaks`. The
    documents are only scanned if the benchmark has a short item.
    """
    return (
        _leaks(docs, benchmark, search, _ShortItems)
        .select("document.doc_id", "item_id")
        .distinct()
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop documents whose text contains a leak, as defined by `find_leaks`."""
    return without_documents(docs, _leaks(docs, benchmark, search))


def with_long_lines(benchmark: DataFrame, min_words: int = 10) -> DataFrame:
    """Add each line of at least `min_words` words as an item with the same ID, to match texts with lines removed."""
    lines = benchmark.select("item_id", F.explode(F.split("text", "\n")).alias("text"))
    return benchmark.select("item_id", "text").union(
        lines.filter(F.regexp_count("text", F.lit(r"\S+")) >= min_words)
    )


def min_substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance from `pattern` to any substring of `text` (Myers' bit-vector algorithm, 1999)."""
    if pattern in text:
        return 0
    char_masks: dict[str, int] = {}
    for i, char in enumerate(pattern):
        char_masks[char] = char_masks.get(char, 0) | 1 << i
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    min_distance = len(pattern)
    for char in text:
        match_mask = char_masks.get(char, 0)
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | full_mask & ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >= high_bit) - (horiz_neg >= high_bit)
        min_distance = min(min_distance, distance)
        vert_pos = full_mask & (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1))
        vert_neg = full_mask & horiz_pos << 1 & diag_zero
    return min_distance


class _ItemBlockIndex:
    """Index over a block of benchmark items, with one `WindowIndex` per size class."""

    def __init__(self, items: list[Row], search: LeakSearchConfig):
        code_points, offsets = to_normalized_code_points(
            pa.array([item.text for item in items], pa.large_string())
        )
        normalized_items = [
            segment[:-1] for segment in np.split(code_points, offsets[1:-1])
        ]
        lengths = np.diff(offsets) - 1
        size_classes = np.where(
            lengths >= search.min_item_chars, np.digitize(lengths, SIZE_CLASSES), -1
        )
        self.edit_share = search.max_edit_share
        self.classes = []
        for size_class in np.unique(size_classes[size_classes >= 0]):
            item_indices = np.flatnonzero(size_classes == size_class)
            class_items = [normalized_items[i] for i in item_indices]
            index = WindowIndex(
                class_items,
                search.max_edit_share,
                search.target_recall,
                search.max_window,
            )
            self.classes.append(
                (
                    index,
                    [
                        (items[i].item_id, from_code_points(normalized_items[i]))
                        for i in item_indices
                    ],
                )
            )

    def __bool__(self) -> bool:
        return bool(self.classes)

    def leaks(self, texts: pa.Array) -> dict[tuple[int, object], int]:
        """Return the minimum edit distance found for each match, keyed by (text index, item ID)."""
        code_points, offsets = to_normalized_code_points(texts)
        distances = {}
        for index, items in self.classes:
            for text_idx, item_idx, start in index.candidates(code_points, offsets):
                item_id, item_text = items[item_idx]
                max_edits = int(self.edit_share * len(item_text) + 1e-6)
                upper_bound = min(
                    distances.get((text_idx, item_id), max_edits + 1), max_edits + 1
                )
                margin = max_edits + 2 * index.stride
                span = code_points[
                    max(start - margin, offsets[text_idx]) : min(
                        start + len(item_text) + margin, offsets[text_idx + 1] - 1
                    )
                ]
                if (
                    upper_bound
                    and (
                        distance := min_substring_edit_distance(
                            item_text, from_code_points(span)
                        )
                    )
                    < upper_bound
                ):
                    distances[text_idx, item_id] = distance
        return distances


class _ShortItems:
    """Word-level trie of the items too short for `_ItemBlockIndex`. Item IDs are stored under the key None."""

    def __init__(self, items: list[Row], search: LeakSearchConfig):
        code_points, offsets = to_normalized_code_points(
            pa.array([item.text for item in items], pa.large_string())
        )
        self.trie = {}
        for item, normalized_item in zip(items, np.split(code_points, offsets[1:-1])):
            if 0 < len(normalized_item) - 1 < search.min_item_chars:
                node = self.trie
                for word in self._words(normalized_item):
                    node = node.setdefault(word, {})
                node.setdefault(None, []).append(item.item_id)

    def __bool__(self) -> bool:
        return bool(self.trie)

    @staticmethod
    def _words(code_points: np.ndarray) -> list[str]:
        return UNSPACED_SCRIPT_PATTERN.sub(
            r" \g<0> ", from_code_points(code_points)
        ).split()

    def leaks(self, texts: pa.Array) -> dict[tuple[int, object], int]:
        """Return an edit distance of 0 for each exact match, keyed by (text index, item ID)."""
        code_points, offsets = to_normalized_code_points(texts)
        distances = {}
        for text_idx, words in enumerate(
            map(self._words, np.split(code_points, offsets[1:-1]))
        ):
            for word_idx in [
                start for start, word in enumerate(words) if word in self.trie
            ]:
                node = self.trie
                while word_idx < len(words) and (node := node.get(words[word_idx])):
                    distances.update(
                        {(text_idx, item_id): 0 for item_id in node.get(None, ())}
                    )
                    word_idx += 1
        return distances


def _leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    search: LeakSearchConfig,
    index_type: type = _ItemBlockIndex,
) -> DataFrame:
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"document {IDENTITY_TYPE}, item_id {id_type}, edit_distance int"

    def find_block_leaks(items: list[Row]) -> DataFrame:
        if not (index := index_type(items, search)):
            return docs.sparkSession.createDataFrame([], schema).limit(0)
        broadcast_index = broadcast(docs.sparkSession, index)

        def scan_batch(batch: pa.RecordBatch) -> dict:
            distances = broadcast_index.value.leaks(batch["text"])
            return {
                "document": batch["document"].take(
                    pa.array([text_idx for text_idx, _ in distances], pa.int64())
                ),
                "item_id": [item_id for _, item_id in distances],
                "edit_distance": list(distances.values()),
            }

        leaks = materialize(
            map_batches(
                docs.select(identity(), "text"), scan_batch, schema, SCAN_BATCH_BYTES
            )
        )
        broadcast_index.destroy()
        return leaks

    return union_all(map(find_block_leaks, _blocks(benchmark, search.block_chars)))


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[Row]]:
    """Yield one or more blocks of distinct items, sorted by length and fetched one partition at a time."""
    items = benchmark.select("item_id", text_or_empty().alias("text")).distinct()
    block, num_chars = [], 0
    for item in items.orderBy(F.length("text"), "text", "item_id").toLocalIterator():
        if block and num_chars + len(item.text) + 1 > block_chars:
            yield block
            block, num_chars = [], 0
        block.append(item)
        num_chars += len(item.text) + 1
    yield block

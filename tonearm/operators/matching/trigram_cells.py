"""Exact batch trigram search that avoids shuffling every pair with a trigram in common.

The trigram vocabulary is small, so joining on even rare trigrams produces a fixed fraction of all pairs. Queries and
items are therefore hash-partitioned into bounded blocks. One task per pair of blocks counts the shared trigrams and
emits only each query's top matches.
"""

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.functions.text import trigrams
from tonearm.operators.skew import repartition_for_compute
from tonearm.session import map_concurrently, ship_with_tasks
from tonearm.sources.scratch import materialize

GRAMS_PER_BLOCK = 3_000_000

_MIN_PAIRS_PER_CELL = 1_000_000
_HITS_AT_ONCE = 50_000
# Trigrams found in more than 1 in N texts are faster to count with a dense vector than with a posting list.
_COMMON_ONE_IN = 64
_MAX_COMMON_BYTES = 64 << 20


class _Postings:
    """Map each trigram in a block to the texts that contain it."""

    def __init__(self, grams: pa.ChunkedArray, threshold: float):
        self.sizes = pc.list_value_length(grams).to_numpy()
        self.threshold = threshold
        flat_grams = pc.list_flatten(grams).to_numpy()
        num_texts = len(grams)
        order = np.argsort(flat_grams, kind="stable")
        unique_grams, offsets = np.unique(flat_grams[order], return_index=True)
        self.holders = dict(
            zip(
                unique_grams.tolist(),
                np.split(
                    np.repeat(np.arange(num_texts), self.sizes)[order], offsets[1:]
                ),
            )
        )
        common_grams = [
            gram
            for gram, postings in self.holders.items()
            if len(postings) * _COMMON_ONE_IN > num_texts
        ]
        common_grams = sorted(common_grams, key=lambda gram: -len(self.holders[gram]))[
            : _MAX_COMMON_BYTES // num_texts
        ]
        self.rows = {
            gram: np.bincount(self.holders[gram], minlength=num_texts).astype(np.uint8)
            for gram in common_grams
        }
        self.query_size, self.needed = None, None

    def compare(self, query: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's trigram overlap with the query and a mask of texts that may meet the threshold."""
        if (size := len(query)) != self.query_size:
            min_overlap = np.ceil(
                self.threshold / (1 + self.threshold) * (self.sizes + size) - 1e-6
            )
            self.query_size, self.needed = size, min_overlap.clip(1, size + 1).astype(
                np.min_scalar_type(size + 1)
            )
        overlap = np.zeros_like(self.needed)
        for gram in query:
            if gram in self.rows:
                overlap += self.rows[gram]
            elif gram in self.holders:
                overlap[self.holders[gram]] += 1
        return overlap, overlap >= self.needed


def _matches(
    query: list[int], field_indexes: list[_Postings], threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of items that match in any field and their Jaccard similarities, one row per field."""
    counts, candidate_masks = zip(*(index.compare(query) for index in field_indexes))
    item_indices = np.flatnonzero(np.logical_or.reduce(candidate_masks))
    overlap = np.array([count[item_indices] for count in counts], np.float64)
    scores = overlap / (
        np.array([index.sizes[item_indices] for index in field_indexes])
        + len(query)
        - overlap
    )
    is_match = scores.max(axis=0) >= threshold
    return item_indices[is_match], scores[:, is_match]


def _top_k_indices(scores: np.ndarray, size: int | None) -> np.ndarray:
    """Return the indices of the top `size` columns, compared lexicographically. Ties go to the lower index."""
    if size is None or scores.shape[1] <= size:
        return np.arange(scores.shape[1])
    candidates = np.flatnonzero(scores[0] >= np.partition(scores[0], -size)[-size])
    return candidates[np.lexsort(-scores[::-1, candidates])[:size]]


def _search_block(
    queries: pa.Table,
    items: pa.Table,
    field_cols: list[str],
    threshold: float,
    size: int | None,
) -> Iterator[list[np.ndarray]]:
    """Yield batches of matches as arrays of query indices, item indices, similarities and tallies."""
    field_indexes = [_Postings(items[name], threshold) for name in field_cols]
    tallies = items["tally"].to_numpy()
    buffer, buffered_rows = [], 0
    for query_index, query in enumerate(queries["query_grams"]):
        item_indices, scores = _matches(
            query.values.to_numpy().tolist(), field_indexes, threshold
        )
        if len(top_indices := _top_k_indices(scores, size)):
            tally = np.zeros(len(top_indices), np.int64)
            tally[0] = tallies[item_indices].sum()
            buffer.append(
                (
                    np.full(len(top_indices), query_index),
                    item_indices[top_indices],
                    scores[:, top_indices],
                    tally,
                )
            )
            buffered_rows += len(top_indices)
        if buffer and (
            buffered_rows >= _HITS_AT_ONCE or query_index == len(queries) - 1
        ):
            yield [np.concatenate(parts, axis=-1) for parts in zip(*buffer)]
            buffer, buffered_rows = [], 0


def _packed_trigrams(text: str) -> Column:
    """Pack each trigram of a text column into a long as three 21-bit code points. Null gives an empty array."""

    def pack(gram: Column) -> Column:
        return sum(
            F.shiftleft(F.ascii(gram.substr(i + 1, 1)).cast("long"), 21 * i)
            for i in range(3)
        )

    return F.transform(trigrams(F.coalesce(text, F.lit(""))), pack)


def _block_counts(
    asked: DataFrame, known: DataFrame, field_cols: list[str]
) -> tuple[int, int]:
    """Choose the number of query and item blocks so that each block fits in a task and all cores are used."""

    def count_rows_and_blocks(side: tuple[DataFrame, list[str]]) -> tuple[int, int]:
        num_rows, num_grams = (
            side[0]
            .agg(F.count("*"), F.sum(sum(map(F.size, side[1]), F.lit(1))))
            .first()
        )
        return num_rows, math.ceil((num_grams or 1) / GRAMS_PER_BLOCK)

    spark = asked.sparkSession
    (num_queries, num_query_blocks), (num_items, num_item_blocks) = map_concurrently(
        spark, count_rows_and_blocks, [(asked, ["query_grams"]), (known, field_cols)]
    )
    target_tasks = min(
        spark.sparkContext.defaultParallelism,
        num_queries * num_items // _MIN_PAIRS_PER_CELL,
    )
    return max(num_query_blocks, target_tasks // num_item_blocks), num_item_blocks


def shortlists(
    queries: DataFrame,
    items: DataFrame,
    fields: Mapping[str, str],
    threshold: float,
    size: int | None,
    ties: Sequence[str],
) -> DataFrame:
    """For each distinct `query`, find items with a trigram similarity of at least `threshold` in any text column.

    `fields` maps each text column to its output similarity column. If `size` is set, the result is a subset of the
    matches that always includes the top `size`, ordered by the similarities in `fields` order, then by `ties`
    ascending. A query's `tally` values sum to the total tally of all its matching items, including those not
    returned. If `items` has no `tally` column, each item counts as 1.
    """
    field_cols = list(fields.values())
    item_cols = items.drop("tally").columns
    items_with_tally = (
        items
        if "tally" in items.columns
        else items.withColumn("tally", F.lit(1).cast("long"))
    )
    distinct_queries = repartition_for_compute(
        queries.toDF("query").dropna(), "query"
    ).distinct()
    sides = (
        distinct_queries.withColumn("query_grams", _packed_trigrams("query")),
        repartition_for_compute(items_with_tally, *ties).withColumns(
            {name: _packed_trigrams(field) for field, name in fields.items()}
        ),
    )
    tokenized_queries, tokenized_items = map_concurrently(
        queries.sparkSession, materialize, sides
    )
    num_query_blocks, num_item_blocks = _block_counts(
        tokenized_queries, tokenized_items, field_cols
    )

    def explode_block_ids(num_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        partition = pa.Table.from_batches(batches)
        query_block = partition.filter(pc.is_valid(partition["query"]))
        item_block = partition.filter(pc.is_null(partition["query"]))
        if not len(query_block) or not len(item_block):
            return
        query_block = query_block.take(
            pc.sort_indices(pc.list_value_length(query_block["query_grams"]))
        )
        query_texts = query_block["query"].combine_chunks()
        item_arrays = [item_block[name].combine_chunks() for name in item_cols]
        for query_indices, item_indices, scores, tally in _search_block(
            query_block, item_block, field_cols, threshold, size
        ):
            values = [
                query_texts.take(query_indices),
                *(column.take(item_indices) for column in item_arrays),
                *scores,
                tally,
            ]
            yield pa.record_batch(values, ["query", *item_cols, *field_cols, "tally"])

    replicated_queries = tokenized_queries.withColumns(
        {
            "_row": F.pmod(F.xxhash64("query"), num_query_blocks),
            "_column": explode_block_ids(num_item_blocks),
        }
    )
    replicated_items = tokenized_items.withColumns(
        {
            "_row": explode_block_ids(num_query_blocks),
            "_column": F.pmod(F.xxhash64(*ties), num_item_blocks),
        }
    )
    combined = replicated_queries.unionByName(
        replicated_items, allowMissingColumns=True
    )
    partitioned = combined.repartitionById(
        num_query_blocks * num_item_blocks,
        F.expr(f"int(_row * {num_item_blocks} + _column)"),
    ).drop("_row", "_column")
    schema = combined.select(
        "query",
        *item_cols,
        *(F.lit(None).cast("double").alias(name) for name in field_cols),
        "tally",
    ).schema
    return partitioned.sortWithinPartitions(*ties).mapInArrow(search_partition, schema)


ship_with_tasks(__name__)

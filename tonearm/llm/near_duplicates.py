"""Near-duplicate document detection using SimHash and pivot-based candidate pruning.

By the triangle inequality, the difference between two fingerprints' distances to a pivot is a lower bound on the
distance between them. Each fingerprint's distances to a fixed set of pivots are precomputed. A candidate pair is
pruned if its lower bound exceeds the threshold for any pivot, and the exact Hamming distance is computed only for
the remaining pairs.

A single global distance table would still examine a fraction of all pairs, so a separate table is built for each
small cell from `pigeonhole_cells`. This partitioning introduces no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.llm.batches import even_slices, map_batches, owners, ranges
from tonearm.llm.components import connected_components
from tonearm.llm.documents import IDENTITY_TYPE, identity, join_texts
from tonearm.llm.hamming import FINGERPRINT_BITS, pigeonhole_cells
from tonearm.operators.ranking import top_k
from tonearm.operators.rows import first_by
from tonearm.operators.skew import lookup
from tonearm.session import ship_with_tasks
from tonearm.sources.scratch import materialize

ship_with_tasks(__name__)

HASH_SEED = 42
PAIR_BATCH_SIZE = 1 << 20
HASH_BATCH_SIZE = (1 << 16) - 1


@dataclass(frozen=True)
class SimHashConfig:
    """Configuration for SimHash near-duplicate detection.

    Fingerprints are computed from shingles of `shingle_words` words and match if their Hamming distance is at most
    `max_distance`. The number of `pivots` and the `cell_size` affect performance only.
    """

    shingle_words: int = 3
    max_distance: int = 3
    pivots: int = 32
    cell_size: int = 1024


def near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per input row with `doc_id`, `fingerprint` (a long) and `component_id`, the smallest `doc_id` in
    the component.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle is treated as a single
    shingle. Each fingerprint bit is a majority vote over the shingles' XXH64 hashes, with ties resolving to 0.
    Fingerprints are deduplicated before the search.

    Null or empty text has fingerprint 0 and is matched normally. Long texts are not truncated. Duplicate rows get
    the same result. Matching uses only fingerprints, so sharing an ID does not put different texts in one group.
    Rows with null IDs are matched normally, and `component_id` is null if every ID in the group is null. Empty input
    returns no rows, and extra columns are ignored.
    """
    members = materialize(
        _assign_groups(docs, config).select("document.doc_id", "fingerprint", "group")
    )
    component_ids = members.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return lookup(members, component_ids, "group").drop("group")


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per group from `near_duplicate_groups`, preserving all columns.

    The row with the smallest ID is kept. Null IDs sort last, and ties between texts with the same ID are broken by
    text hash. Duplicate rows collapse to one row, as do all null and empty texts. Empty input returns no rows.
    """
    order = [F.isnull("document.doc_id"), "document"]
    representatives = first_by(
        _assign_groups(docs, config).drop("fingerprint"), ["group"], order
    ).drop("group")
    retained = join_texts(
        docs.select(F.struct("*").alias("row"), identity()),
        representatives,
        "document",
        "left_semi",
    )
    return top_k(retained, ["document"], ["document"], 1).select("row.*")


def _assign_groups(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each row's `document`, `fingerprint` and `group`, the smallest fingerprint in its connected component."""
    hashed = materialize(_fingerprints(docs, config.shingle_words))
    roots = connected_components(
        _links(materialize(hashed.select("fingerprint").distinct()), config)
    )
    with_roots = hashed.join(roots.toDF("fingerprint", "root"), "fingerprint", "left")
    return with_roots.select(
        "document", "fingerprint", F.coalesce("root", "fingerprint").alias("group")
    )


def _fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def hash_texts(batch: pa.RecordBatch) -> dict:
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        return {
            "document": batch["document"],
            "fingerprint": [_simhash(text, shingle_words) for text in texts],
        }

    return map_batches(
        docs.select(identity(), "text"),
        hash_texts,
        f"document {IDENTITY_TYPE}, fingerprint long",
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
        np.uint64,
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _links(distinct_fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Build edges with the same connectivity as the set of all close pairs, using at most one edge per cell member."""
    pivots = np.random.default_rng(HASH_SEED).integers(
        1 << FINGERPRINT_BITS, size=config.pivots, dtype=np.uint64
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["members"].value_lengths().to_numpy().astype(np.int64)
            for cell_slice in even_slices(sizes * sizes, PAIR_BATCH_SIZE):
                nodes = batch["members"][cell_slice].flatten().to_numpy()
                pairs = close_pairs(
                    nodes.view(np.uint64),
                    owners(sizes[cell_slice]),
                    pivots,
                    config.max_distance,
                )
                roots = nodes[_roots(len(nodes), *pairs)]
                yield pa.record_batch(
                    {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
                )

    cells = pigeonhole_cells(
        distinct_fingerprints, config.max_distance, config.cell_size
    )
    members = cells.groupBy("cell").agg(F.collect_list("fingerprint").alias("members"))
    return (
        members.filter(F.size("members") > 1)
        .select("members")
        .mapInArrow(find_edges, "node long, root long")
    )


def close_pairs(
    fingerprints: np.ndarray,
    cell_ids: np.ndarray,
    pivots: np.ndarray,
    max_distance: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all fingerprint pairs in the same cell with Hamming distance at most `max_distance`."""
    pivot_distances = np.bitwise_count(pivots[:, None] ^ fingerprints).astype(np.int8)
    # Sort by cell and distance to the first pivot, so each fingerprint's candidates immediately follow it.
    keys = cell_ids * 2 * FINGERPRINT_BITS + pivot_distances[0]
    order = np.argsort(keys)
    candidate_starts = np.arange(1, len(order) + 1)
    counts = (
        np.searchsorted(keys[order], keys[order] + max_distance, side="right")
        - candidate_starts
    )
    left = np.repeat(order, counts)
    right = order[ranges(candidate_starts, counts)]
    for distances in pivot_distances[1:]:
        candidates = np.flatnonzero(
            np.abs(distances[left] - distances[right]) <= max_distance
        )
        left, right = left[candidates], right[candidates]
    is_match = (
        np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
    )
    return left[is_match], right[is_match]


def _roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component, given edges between `left` and `right`."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots

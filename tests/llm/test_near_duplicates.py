"""Test SimHash grouping, pigeonhole cells and connected components against all-pairs comparison."""

import random
import string
from itertools import combinations

import numpy as np
import pyarrow as pa

from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_edits,
    write_documents,
)
from tests.support import assert_same_rows, group_rows, collect_rows
from tonearm.llm import jobs
from tonearm.llm.components import connected_components
from tonearm.llm.hamming import pigeonhole_cells
from tonearm.llm.near_duplicates import (
    close_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
)


def fingerprint(text: str | None) -> int:
    words = plain.words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    return plain.simhash(
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    )


def clustered_fingerprints(count: int) -> list[int]:
    rng = random.Random(0)
    centers = [rng.getrandbits(64) for _ in range(2)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(count)
    )
    return sorted({rng.choice(centers) ^ mask for mask in flip_masks})


def test_groups_match_brute_force(spark, tmp_path):
    variants = [with_edits(generate_text(1, 500), seed % 7, seed) for seed in range(60)]
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        "a b c d",
        generate_text(2, 70_000),
        *variants,
        *(generate_text(n, 30) for n in range(10, 30)),
    ]
    fingerprints = [fingerprint(text) for text in texts]
    roots = plain.brute_force_components(
        range(len(texts)),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3,
    )
    assert any(
        (fingerprints[doc_id] ^ fingerprints[root]).bit_count() > 3
        for doc_id, root in roots.items()
    )
    expected = [
        {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprints[doc_id]:016x}",
            "component_id": root,
        }
        for doc_id, root in roots.items()
    ]
    assert_same_rows(
        jobs.near_duplicates(spark, write_documents(tmp_path, texts)), expected
    )


def test_pivot_pruning_keeps_all_close_pairs():
    fingerprints = clustered_fingerprints(400)
    cells = np.arange(len(fingerprints)) % 2
    pivots = np.random.default_rng(1).integers(1 << 64, size=32, dtype=np.uint64)
    actual = close_pairs(np.array(fingerprints, np.uint64), cells, pivots, 3)
    pairs = combinations(range(len(fingerprints)), 2)
    expected = [
        [a, b]
        for a, b in pairs
        if cells[a] == cells[b] and (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    assert sorted(map(sorted, zip(*actual))) == expected


def test_oversized_cells_are_split_without_losing_close_pairs(spark):
    fingerprints = clustered_fingerprints(300)
    table = pa.table({"fingerprint": np.array(fingerprints, np.uint64).view(np.int64)})
    rows = collect_rows(pigeonhole_cells(spark.createDataFrame(table), 3, 40))
    cells = [
        sorted(row["fingerprint"] % 2**64 for row in members)
        for members in group_rows(rows, "cell").values()
    ]
    assert max(map(len, cells)) <= 40 and len(rows) > 4 * len(fingerprints)
    candidate_pairs = {pair for members in cells for pair in combinations(members, 2)}
    assert candidate_pairs >= {
        (a, b) for a, b in combinations(fingerprints, 2) if (a ^ b).bit_count() <= 3
    }


def test_connected_components_handles_paths_stars_and_cycles(spark, monkeypatch):
    monkeypatch.setattr("tonearm.llm.components.LINKS_FOR_ONE_TASK", 0)
    rng = random.Random(3)
    path = rng.sample(range(40), 40)
    edges = {
        *zip(path, path[1:]),
        *((199, leaf) for leaf in range(100, 150)),
        (300, 300),
    }
    edges |= {(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(50)}
    roots = plain.brute_force_components(
        range(301), lambda a, b: (a, b) in edges or (b, a) in edges
    )
    result_df = connected_components(
        spark.createDataFrame([*edges, (5, None)], "a long, b long")
    )
    assert_same_rows(
        result_df,
        [{"node": node, "root": root} for node, root in roots.items() if node != root],
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 50)
    rows = [
        text,
        text.upper(),
        generate_text(2, 50),
        {"doc_id": 2, "text": generate_text(2, 50)},
        {"doc_id": None, "text": text},
        None,
    ]
    docs_df = documents(spark, rows)
    assert_same_rows(
        drop_near_duplicates(docs_df), docs_df.filter("doc_id IN (0, 2, 5)").distinct()
    )


def test_keeps_distinct_texts_with_null_or_duplicate_ids(spark):
    duplicate_text = "a " + generate_text(1, 50)
    shared_id_text = "b " + generate_text(2, 50)
    null_id_text = generate_text(3, 50)
    rows = [
        (1, duplicate_text),
        (5, duplicate_text),
        (5, shared_id_text),
        (None, duplicate_text),
        (None, null_id_text),
        (None, null_id_text),
    ]
    docs_df = documents(
        spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    )
    expected_components = [
        {"doc_id": row[0], "component_id": component_id}
        for row, component_id in zip(rows, [1, 1, 5, 1, None, None])
    ]
    assert_same_rows(
        near_duplicate_groups(docs_df).drop("fingerprint"), expected_components
    )
    expected_rows = [
        {"doc_id": 1, "text": duplicate_text},
        {"doc_id": 5, "text": shared_id_text},
        {"doc_id": None, "text": null_id_text},
    ]
    assert_same_rows(
        drop_near_duplicates(docs_df).select("doc_id", "text"), expected_rows
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()

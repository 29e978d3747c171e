"""Test benchmark leak detection against exact edit distances, using synthetic items and corrupted copies."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_edits,
    write_documents,
)
from tests.support import assert_same_rows, collect_rows, table
from tonearm.llm import cgk, jobs
from tonearm.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
    min_substring_edit_distance,
    with_long_lines,
)


def benchmark(spark, items):
    return spark.createDataFrame(list(items), "item_id long, text string")


def test_signatures_match_sampled_cgk_embedding():
    hasher = cgk.RandomWalkHash(window=20, samples=6, seed=1)
    code_points = np.random.default_rng(0).integers(1000, size=200)
    advances, hash_values = hasher.random_choices

    def reference_signature(window: np.ndarray) -> int:
        pos, total = 0, 0
        for step in range(len(hash_values)):
            if pos < len(window):
                total = total + hash_values[step, window[pos]]
                pos = pos + advances[step, window[pos]]
        return total

    actual = hasher.signatures(cgk.cut_windows(code_points, np.arange(181), 20))
    expected = np.array(
        [
            reference_signature(code_points[start : start + 20] % cgk.ALPHABET_SIZE)
            for start in range(181)
        ]
    )
    assert np.array_equal(actual << cgk.STEP_BITS, expected << cgk.STEP_BITS)


def test_bit_parallel_edit_distance_matches_reference():
    rng = random.Random(0)
    for _ in range(500):
        item, text = (
            "".join(rng.choices("abc", k=rng.randint(min_length, 80)))
            for min_length in (1, 0)
        )
        assert min_substring_edit_distance(item, text) == plain.edit_distance(
            item, text, anywhere=True
        )


@pytest.mark.parametrize("chars, least_recall", [((80, 80), 0.9), ((30, 900), 0.95)])
def test_meets_target_recall_at_max_allowed_edits(spark, chars, least_recall):
    rng = random.Random(0)
    items = [
        generate_text(seed, 400)[: rng.randint(*chars)].strip() for seed in range(300)
    ]
    texts = [
        f"{generate_text(1000 + n, n % 9)} {with_edits(item, len(item) // 10, 2000 + n)} {generate_text(3000 + n, n % 5)}"
        for n, item in enumerate(items)
    ]
    distances = [
        plain.edit_distance(item, plain.wording(text), anywhere=True)
        for item, text in zip(items, texts)
    ]
    expected = {
        (n, n, distance)
        for n, distance in enumerate(distances)
        if distance <= len(items[n]) // 10
    }
    non_matches = [with_edits(item, len(item) // 3, 0) for item in items[:20]]
    non_matches += [item[: len(item) * 3 // 4] for item in items]
    leaks_df = find_leaks(
        documents(spark, texts + non_matches), benchmark(spark, enumerate(items))
    )
    actual = {tuple(row.values()) for row in collect_rows(leaks_df)}
    assert actual <= expected and len(actual) >= least_recall * len(expected) > 250


def test_job_flags_documents_containing_benchmark_items(spark, small_dir):
    items = [
        (row["item_id"], plain.wording(row["text"]))
        for row in table(small_dir, "benchmark")
    ]
    texts = {
        row["doc_id"]: plain.wording(row["text"])
        for row in table(small_dir, "documents")
    }
    rows = collect_rows(jobs.benchmark_leaks(spark, small_dir))
    expected = {
        doc_id: [item_id for item_id, item in items if item in text]
        for doc_id, text in texts.items()
    }
    assert {row["doc_id"]: row["item_ids"] for row in rows} == expected and any(
        expected.values()
    )
    assert all(row["contaminated"] == bool(row["item_ids"]) for row in rows)


def test_short_items_match_whole_words_and_are_reported_separately(spark, tmp_path):
    items = [
        "Who wrote Emma?",
        "法国的首都是哪里？",
        "x" * 19,
        "y" * 20,
        "who",
        "?",
        None,
    ]
    pq.write_table(
        pa.table({"item_id": range(len(items)), "text": items}),
        tmp_path / "benchmark.parquet",
    )
    texts = [
        "Quiz: WHO wrote\nEmma",
        "who wrote Emmanuel",
        "请问法国的首都是哪里呢",
        f"{items[2]} {items[3]}",
        "x" * 20,
        None,
    ]
    rows = collect_rows(
        jobs.benchmark_leaks(spark, write_documents(tmp_path, texts)).orderBy("doc_id")
    )
    assert [row["short_item_ids"] for row in rows] == [[0, 4], [4], [1], [2], [], []]
    assert [
        (row["doc_id"], row["item_ids"]) for row in rows if row["contaminated"]
    ] == [(3, [3])]


def test_handles_edge_case_rows_and_multiple_blocks(spark):
    first_item = generate_text(1, 30)
    second_item = generate_text(2, 2000)
    items_df = benchmark(
        spark,
        [
            (1, first_item),
            (1, first_item),
            (None, second_item),
            (3, None),
            (4, ""),
            (5, "same line"),
        ],
    )
    contaminated = [
        first_item.upper().replace(" ", " | "),
        f"{generate_text(3, 200_000)}{second_item}",
        {"doc_id": None, "text": first_item},
    ]
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *contaminated,
            {"doc_id": 9, "text": first_item},
            {"doc_id": 9, "text": "clean"},
        ],
    )
    actual = collect_rows(
        find_leaks(docs_df, items_df, LeakSearchConfig(block_chars=1000)).orderBy(
            "doc_id"
        )
    )
    assert [tuple(row.values()) for row in actual] == [
        (None, 1, 0),
        (9, 1, 0),
        (10, None, 0),
    ]
    assert_same_rows(
        drop_contaminated(docs_df, items_df),
        docs_df.filter("doc_id < 9 OR text = 'clean'"),
    )
    assert (
        find_leaks(docs_df.limit(0), items_df).isEmpty()
        and find_leaks(docs_df, items_df.limit(0)).isEmpty()
    )


def test_detects_edited_copies_when_all_items_are_very_long(spark):
    items = [generate_text(seed, 2000) for seed in range(3)]
    copies = [
        with_edits(item, len(item) // 11, seed) for seed, item in enumerate(items)
    ]
    leaks_df = find_leaks(
        documents(spark, [*copies, generate_text(9, 2000)]),
        benchmark(spark, enumerate(items)),
    )
    assert_same_rows(
        leaks_df.drop("edit_distance"), [{"doc_id": i, "item_id": i} for i in range(3)]
    )


def test_long_lines_match_as_standalone_items(spark):
    items_df = with_long_lines(
        benchmark(spark, [(7, f"{generate_text(1, 10)}\n{generate_text(2, 9)}")])
    )
    leaks_df = find_leaks(
        documents(spark, [generate_text(1, 10), generate_text(2, 9)]), items_df
    )
    assert collect_rows(leaks_df) == [{"doc_id": 0, "item_id": 7, "edit_distance": 0}]

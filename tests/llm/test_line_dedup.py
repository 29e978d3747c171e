"""Test fuzzy line deduplication against all-pairs comparison. The misspelled lines are synthetic."""

import random
import re
import string
from collections import Counter
from itertools import combinations, permutations
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_edits,
    write_documents,
)
from tests.support import (
    assert_same_rows,
    select_columns,
    get_physical_plan,
    collect_rows,
)
from tonearm.llm import jobs, line_dedup
from tonearm.llm.line_dedup import (
    Anchors,
    FuzzyLines,
    are_similar,
    dedup_lines,
    simhash,
)
from tonearm.sources.scratch import new_scratch_path, scratch_scope


def is_similar(left: str, right: str) -> bool:
    return 5 * plain.edit_distance(left, right) <= max(len(left), len(right))


def without_surplus(texts: list[str | None]) -> list[str | None]:
    lines_by_doc = [(text or "").split("\n") for text in texts]
    first_positions = {}
    for doc_id, doc_lines in enumerate(lines_by_doc):
        for line_no, line in enumerate(doc_lines):
            first_positions.setdefault(plain.wording(line), (doc_id, line_no))
    normalized_lines = {
        position: normalized
        for normalized, position in first_positions.items()
        if normalized
    }
    trigrams = {
        position: Counter(zip(text, text[1:], text[2:]))
        for position, text in normalized_lines.items()
    }

    def has_edge(a, b) -> bool:
        # An edit changes at most three trigrams, so this count filter has no false negatives.
        max_length = max(len(normalized_lines[a]), len(normalized_lines[b]))
        is_candidate = (trigrams[a] & trigrams[b]).total() >= max_length - 2 - 3 * (
            max_length // 5
        )
        return is_candidate and is_similar(normalized_lines[a], normalized_lines[b])

    retained_positions = set(
        plain.brute_force_components(normalized_lines, has_edge).values()
    )
    return [
        text
        and "\n".join(
            line
            for line_no, line in enumerate(doc_lines)
            if (doc_id, line_no) in retained_positions or not plain.wording(line)
        )
        for doc_id, (text, doc_lines) in enumerate(zip(texts, lines_by_doc))
    ]


def test_deduplication_matches_brute_force(spark, tmp_path):
    base = generate_text(1, 150)
    # Reordering the words gives a similar fingerprint but a large edit distance.
    reversed_text = " ".join(reversed(base.split()))
    lines = [
        with_edits(text, seed % 3, seed)
        for text in (base, reversed_text)
        for seed in range(40)
    ]
    lines += [
        " ".join(order) for order in permutations(["a", "b", "quite", "longword"])
    ]
    lines += [generate_text(seed % 30, 12) for seed in range(50)] + [
        "𠀀 😀",
        "𠀀!",
        "𠀁",
        "😀",
        "😀",
    ]
    random.Random(0).shuffle(lines)
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)),
        base.upper() + "!",
    ]

    result_df = jobs.deduplicated_lines(spark, write_documents(tmp_path, texts))
    expected = without_surplus(texts)
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(result_df)
    )
    rows = collect_rows(result_df.orderBy("doc_id"))
    assert [row["text"] for row in rows] == expected
    assert (
        sum(len(line) > 500 for text in expected[1:] for line in text.split("\n")) < 40
    )
    assert select_columns(rows[-1:], "text", "n_lines", "n_removed") == [
        {"text": "", "n_lines": 1, "n_removed": 1}
    ]


def test_meets_target_recall_against_exact_edit_similarity(spark):
    def replace_random_words(text: str, seed: int) -> str:
        words = text.split()
        for pos in random.Random(seed).sample(
            range(len(words)), max(1, len(words) // 8)
        ):
            words[pos] = generate_text(10_000 * seed + pos, 1)
        return " ".join(words)

    bases = [
        generate_text(seed, num_words)
        for seed, num_words in enumerate([2, 4, 8, 12, 30, 60] * 20)
    ]
    pairs = [
        (text, replace_random_words(text, seed))
        for seed, text in enumerate(bases[:60], 1)
    ]
    pairs += [
        (text, with_edits(text, 1 + len(text) // 25, seed))
        for seed, text in enumerate(bases[60:])
    ]
    cjk_texts = [
        generate_text(seed, 3 + seed, "".join(map(chr, range(0x4E00, 0x5000)))).replace(
            " ", ""
        )
        for seed in range(20)
    ]
    pairs += [(text, with_edits(text, 2, seed)) for seed, text in enumerate(cjk_texts)]
    texts = [text for pair in pairs for text in pair]

    expected = {
        doc_id for doc_id, text in enumerate(without_surplus(texts)) if not text
    }
    actual = {
        row["doc_id"]
        for row in collect_rows(dedup_lines(documents(spark, texts)))
        if not row["text"]
    }
    assert actual <= expected and len(actual) >= 0.98 * len(expected) > 110


def test_handles_long_lines_duplicate_rows_null_ids_and_extra_columns(spark):
    long_line = generate_text(1, 12_000)
    input_rows = [
        (1, long_line),
        (2, f"own\n{with_edits(long_line, 2, 0)}"),
        (3, "a\na\nb"),
        (3, "a\na\nb"),
        (None, "B."),
    ]
    expected_rows = [(1, long_line), (2, "own"), (3, "a"), (3, "a"), (None, "B.")]
    input_df, expected_df = (
        documents(spark, [{"doc_id": n, "text": text} for n, text in rows])
        for rows in (input_rows, expected_rows)
    )
    assert_same_rows(dedup_lines(input_df), expected_df)


def test_simhash_matches_bitwise_majority_at_every_counter_width(spark):
    rng = random.Random(0)
    sizes = [0, 1, 2, 3, 254, 255, 256, 65_535, 65_536]
    hash_lists = [
        [rng.getrandbits(64) - 2**63 for _ in range(size)] for size in sizes
    ] + [[-1] * size for size in sizes]
    result_df = spark.createDataFrame(pa.table({"hashes": hash_lists})).select(
        simhash(F.col("hashes")).alias("bits")
    )
    assert [row["bits"] % 2**64 for row in collect_rows(result_df)] == [
        plain.bitwise_majority(hashes) for hashes in hash_lists
    ]


def test_similarity_is_exact_near_threshold(spark):
    cases = [
        (generate_text(seed, size), size + seed * size // 9, seed)
        for size in (4, 20, 200)
        for seed in range(9)
    ]
    pairs = [(text, with_edits(text, edits, seed)) for text, edits, seed in cases]
    pairs += [
        ("abcde", "abcdx"),
        ("abcd", "abcx"),
        (generate_text(1, 200), f"{generate_text(2, 35)} {generate_text(1, 200)}"),
    ]
    result_df = spark.createDataFrame(pairs, "a string, b string").select(
        are_similar(F.col("a"), F.col("b"), 0.8)
    )
    assert [row[0] for row in result_df.collect()] == [
        is_similar(*pair) for pair in pairs
    ]


def test_small_batches_find_all_duplicates_and_clean_up_scratch_tables(
    spark, monkeypatch
):
    monkeypatch.setattr(line_dedup, "MIN_WAVE_CHARS", 1, raising=False)
    bases = [generate_text(seed, 40) for seed in range(16)]
    reversed_texts = [" ".join(reversed(text.split())) for text in bases[:4]]
    texts = [
        *bases,
        *reversed_texts,
        *(
            with_edits(text, 2, seed)
            for seed, text in enumerate(bases[:4] + reversed_texts)
        ),
    ]
    with scratch_scope(spark):
        scratch_dir = Path(urlparse(new_scratch_path(spark, "probe")).path).parent
        rows = collect_rows(dedup_lines(documents(spark, texts)).orderBy("doc_id"))
        assert [row["text"] for row in rows] == without_surplus(texts)
        assert len(list(scratch_dir.rglob("table-*"))) == 2


def test_rejects_unrelated_lines_without_computing_edit_distance(spark, monkeypatch):
    monkeypatch.setattr(
        F,
        "levenshtein",
        lambda *_: F.raise_error("An edit distance was computed.").cast("int"),
    )
    pairs = [
        (generate_text(seed, 80)[:200], generate_text(seed + 100, 80)[:200])
        for seed in range(20)
    ]
    result_df = spark.createDataFrame(pairs, "a string, b string").select(
        are_similar(F.col("a"), F.col("b"), 0.8)
    )
    assert [row[0] for row in result_df.collect()] == [False] * len(pairs)


def test_similarity_is_exact_for_evenly_spaced_edits_and_max_shifts(spark):
    text, pairs = generate_text(3, 40)[:100], []
    for edits in range(18, 28):
        substituted = "".join(
            "é" if pos % 4 == 1 and pos < 4 * edits else char
            for pos, char in enumerate(text)
        )
        shifted = "é" * (edits // 2) + text[: edits // 2 - edits]
        for variant in (
            substituted,
            shifted,
            "é" * edits + text,
            text + "é" * edits,
            text[edits:],
        ):
            pairs += [(text, variant), (variant, text)]
    result_df = spark.createDataFrame(pairs, "a string, b string").select(
        are_similar(F.col("a"), F.col("b"), 0.8)
    )
    assert [row[0] for row in result_df.collect()] == [
        is_similar(*pair) for pair in pairs
    ]


def test_prefix_filter_rejects_unrelated_lines_and_keeps_similar_lines(spark):
    pairs = []
    for text in (
        generate_text(3, 40)[:100],
        generate_text(4, 40, "".join(map(chr, range(0x20000, 0x20010))))[:100],
    ):
        for edits in range(17, 27):
            new_chars = "𠐀" * edits
            shifted = new_chars[: edits // 2] + text[: edits // 2 - edits]
            for variant in (
                new_chars + text[edits:],
                shifted,
                new_chars + text,
                text + new_chars,
                text[edits:],
                text[:-edits],
            ):
                pairs += [(text, variant), (variant, text)]
    similar = [pair for pair in pairs if is_similar(*pair)] + [
        ("a", "a"),
        ("abcde", "xbcde"),
    ]
    unrelated = [
        (generate_text(seed, 80)[:200], generate_text(seed + 100, 80)[:200])
        for seed in range(20)
    ]
    prefixes_differ = line_dedup._prefixes_differ(
        F.col("a"), F.col("b"), F.greatest(F.length("a"), F.length("b")), 0.8
    )
    result_df = spark.createDataFrame(similar + unrelated, "a string, b string").select(
        prefixes_differ
    )
    assert [row[0] for row in result_df.collect()] == [False] * len(similar) + [
        True
    ] * len(unrelated)


def test_deduplicates_skewed_fingerprint_without_shuffling_all_pairs(
    spark, monkeypatch
):
    shuffled_pair_counts = []
    original_with_texts = line_dedup._with_texts

    def spy_with_texts(pairs, texts):
        shuffled_pair_counts.append(pairs.count())
        return original_with_texts(pairs, texts)

    monkeypatch.setattr(line_dedup, "_with_texts", spy_with_texts)
    monkeypatch.setattr(line_dedup, "MAX_TILED_GROUP", 2)
    bases = [generate_text(seed, 20)[:49] + "x" for seed in range(150)]
    # The last variant of the first line is similar only to the preceding variant.
    variants = ["é" * edits + bases[0][edits:] for edits in (1, 2, 8, 16)]
    texts = [
        *bases,
        *variants,
        *(with_edits(text, 3, seed) for seed, text in enumerate(bases[100:])),
    ]
    # Using every character as an anchor makes every pair of lines a candidate.
    config = FuzzyLines(cell_size=64, anchors=(Anchors(0, 1, 40, 1),))
    rows = collect_rows(dedup_lines(documents(spark, texts), config).orderBy("doc_id"))
    assert [row["text"] for row in rows] == without_surplus(texts)
    assert sum(shuffled_pair_counts) < 15 * len(texts)


def test_prefix_filter_rejects_unrelated_long_lines(spark):
    text = generate_text(1, 900)[:4000]
    pairs_df = spark.createDataFrame(
        [(text, generate_text(2, 900)[:4000]), (text, "é" * 800 + text[800:])],
        "a string, b string",
    )
    result_df = pairs_df.select(
        line_dedup._prefixes_differ(F.col("a"), F.col("b"), F.lit(4000), 0.8)
    )
    assert [row[0] for row in result_df.collect()] == [True, False]


def test_candidate_verification_is_exact_across_lengths_and_character_sets(spark):
    rows = []
    for size, new_char in [
        (4, "é"),
        (5, "é"),
        (100, "é"),
        (100, "𠐀"),
        (3200, "é"),
        (3200, "𠐀"),
    ]:
        text = generate_text(size, size)[:size]
        max_edits = size // 5
        for edits in {1, max_edits // 3 + 1, max_edits, max_edits + 1}:
            # Each new or deleted character costs one edit, so the distance is exactly `edits`.
            for variant in (
                new_char * edits + text[edits:],
                text[: size - edits] + new_char * edits,
                text[edits:],
            ):
                rows.append(
                    (len(rows), edits <= max_edits, size, len(variant), text, variant)
                )
    pairs_df = spark.createDataFrame(
        rows, ["id", "similar", "chars", "other_chars", "wording", "other_wording"]
    )
    actual = collect_rows(line_dedup._verify_pairs(pairs_df, FuzzyLines()))
    assert sorted(row["id"] for row in actual) == [row[0] for row in rows if row[1]]


def test_batched_anchor_fingerprints_produce_expected_candidate_pairs(spark):
    rng = random.Random(0)
    config = FuzzyLines(anchors=(Anchors(0, 2, 8, 3), Anchors(40, 8, 8, 2)))
    anchor_lists = [rng.sample(range(id_ % 2, 40, 2), 1 + id_ % 7) for id_ in range(60)]
    rows = [
        (rng.getrandbits(62), [None, anchors] if id_ % 2 else [anchors, None])
        for id_, anchors in enumerate(anchor_lists)
    ]
    lines_df = spark.createDataFrame(
        rows, "wording_hash long, anchors array<array<long>>"
    )
    fingerprints = collect_rows(
        line_dedup._anchor_prints(lines_df, config, 400 * line_dedup.PRINT_CHARS)
    )
    candidate_pairs = (
        pair
        for pair in combinations(fingerprints, 2)
        if pair[0]["fingerprint"] == pair[1]["fingerprint"]
    )
    expected_pairs = (
        (a, b)
        for a, b in combinations(range(60), 2)
        if len({*anchor_lists[a]} & {*anchor_lists[b]}) >= 3 - a % 2
    )
    actual = {
        frozenset(row["wording_hash"] for row in pair) for pair in candidate_pairs
    }
    assert (
        actual == {frozenset(rows[id_][0] for id_ in pair) for pair in expected_pairs}
        and len(actual) > 50
    )


def test_large_cluster_is_compared_as_a_unit_without_missing_duplicates(
    spark, monkeypatch
):
    shuffled_pair_counts = []
    original_with_texts = line_dedup._with_texts

    def spy_with_texts(pairs, texts):
        shuffled_pair_counts.append(pairs.count())
        return original_with_texts(pairs, texts)

    monkeypatch.setattr(line_dedup, "_with_texts", spy_with_texts)
    base = f"{string.ascii_lowercase} 0 1 {generate_text(0, 30)}"[:99] + "x"
    cluster = [
        base,
        *(with_edits(base, 2, seed) for seed in range(60)),
        base[:-20] + "0" * 20,
        "1" * 20 + base[20:],
    ]
    # The first line is just within the threshold of a cluster outlier; the second is one edit too far from another.
    borderline_lines = [base[:-40] + "0" * 40, "1" * 42 + base[42:]]
    texts = [
        *cluster,
        *borderline_lines,
        *(generate_text(seed, 30)[:99] + "x" for seed in range(1, 61)),
    ]
    rows = collect_rows(
        dedup_lines(
            documents(spark, texts), FuzzyLines(anchors=(Anchors(0, 1, 40, 1),))
        ).orderBy("doc_id")
    )
    assert [row["text"] for row in rows] == without_surplus(texts)
    assert [row["text"] for row in rows[len(cluster) :][:2]] == [
        "",
        borderline_lines[1],
    ]
    assert sum(shuffled_pair_counts) < 3 * len(texts)

"""Test quality metrics against a reference implementation and boilerplate removal against hand-computed results."""

from collections import Counter

from tests.llm import plain
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    write_documents,
)
from tests.support import assert_same_rows, select_columns, collect_rows, table
from tonearm.llm import jobs
from tonearm.llm.quality import QualityRules, evaluate_quality, filter_by_quality

COOKIE_BANNER = "Accept all cookies to keep on reading this site"


def measures(doc_id: int, text: str | None) -> dict:
    words = plain.words(text)
    lines = [line for line in (text or "").split("\n") if plain.words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def test_metrics_match_reference(spark, small_dir, tmp_path):
    borderline_texts = [
        f"a b c d e {generate_text(1, num_words)} a b c d e" for num_words in (39, 40)
    ]
    sample_texts = [row["text"] for row in table(small_dir, "documents")]
    texts = [
        *EDGE_CASE_TEXTS,
        *borderline_texts,
        "ha " * 6,
        generate_text(2, 300_000, "ab"),
        *sample_texts,
    ]
    expected = [measures(doc_id, text) for doc_id, text in enumerate(texts)]
    verdicts = collect_rows(
        jobs.quality_verdicts(spark, write_documents(tmp_path, texts))
    )
    assert_same_rows(select_columns(verdicts, *expected[0]), expected)
    assert not any(row["kept"] and row["base_failed"] for row in verdicts)


def test_line_frequency_counts_distinct_documents_per_host(spark):
    host_a_texts = [
        f"{COOKIE_BANNER}\n{generate_text(0, 30)}",
        f"{generate_text(1, 30)}\n\n  {COOKIE_BANNER.upper()}!\n{generate_text(2, 90)}\n{COOKIE_BANNER}.",
        f"{COOKIE_BANNER}\n{generate_text(3, 9)}",
        *[generate_text(4, 30)] * 5,
    ]
    rows = [{"text": text, "source": "a"} for text in host_a_texts]
    rows += [
        {"text": f"{COOKIE_BANNER}\n{generate_text(seed, 30)}", "source": source}
        for seed, source in enumerate(["b", "b", None])
    ]
    verdicts_df = evaluate_quality(
        documents(spark, rows), QualityRules(max_line_documents=2)
    ).orderBy("doc_id")
    actual = [
        (row["removed_lines"], row["removed_words"], row["kept"])
        for row in collect_rows(verdicts_df)
    ]
    assert actual == [
        ([0], 9, True),
        ([2, 4], 18, True),
        ([0], 9, False),
        *[([], 0, True)] * 8,
    ]


def test_frequent_lines_are_boilerplate_on_high_volume_host(spark):
    # Both lines appear in well under 1% of the host's documents.
    last_lines = (
        [COOKIE_BANNER] * 11 + ["A saying that a few pages quote"] * 10 + [""] * 2000
    )
    rows = [
        {"text": f"{generate_text(seed, 20)}\n{line}", "source": "hot"}
        for seed, line in enumerate(last_lines)
    ]
    stripped_df = (
        evaluate_quality(documents(spark, rows))
        .filter("removed_words > 0")
        .select("doc_id", "removed_lines")
    )
    assert_same_rows(
        stripped_df, [{"doc_id": doc_id, "removed_lines": [1]} for doc_id in range(11)]
    )


def test_filter_removes_only_boilerplate_from_retained_rows(spark):
    ids = [0, 1, 2, 2, None]
    rows = [
        {"doc_id": doc_id, "text": f"{generate_text(seed, 20)}\n{COOKIE_BANNER}\n--"}
        for seed, doc_id in enumerate(ids)
    ]
    docs_df = documents(spark, [*rows, rows[0], None, "too short"])
    filtered_df = filter_by_quality(docs_df)
    expected_texts = [
        (ids[seed], f"{generate_text(seed, 20)}\n--") for seed in (0, 1, 2, 3, 4, 0)
    ]
    passthrough_columns = {
        "lang": None,
        "source": None,
        **{name: name for name in CONFLICTING_COLUMNS},
    }
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        filtered_df,
        [
            {
                "doc_id": doc_id,
                "text": text,
                "n_chars": len(text),
                **passthrough_columns,
            }
            for doc_id, text in expected_texts
        ],
    )


def test_empty_input_returns_no_verdicts(spark):
    assert evaluate_quality(documents(spark, [])).isEmpty()

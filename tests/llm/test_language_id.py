"""Test language ID accuracy on held-out data and check the n-gram kernel against a set-based reference."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import documents, generate_text, write_documents
from tests.support import assert_same_rows, collect_rows, table
from tonearm.llm import jobs
from tonearm.llm.language_id import (
    NgramMatrix,
    TrainingConfig,
    distinct_ngrams,
    fit_language_model,
    identify_languages,
)


def test_meets_held_out_accuracy_without_label_leakage(spark, small_dir, tmp_path):
    docs = table(small_dir, "documents")
    held_out = {
        row["doc_id"]: row["lang"]
        for row in docs
        if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    }
    predictions = collect_rows(jobs.document_languages(spark, small_dir))
    assert len(predictions) == len(docs) and all(
        0 <= row["score"] <= 1 for row in predictions
    )
    assert {row["doc_id"] for row in predictions if row["held_out"]} == set(held_out)
    assert sum(
        row["lang_pred"] == held_out.get(row["doc_id"]) for row in predictions
    ) >= 0.95 * len(held_out)

    relabelled = [
        {**row, "lang": "xx"} if row["doc_id"] in held_out else row for row in docs
    ]
    assert_same_rows(
        jobs.document_languages(spark, write_documents(tmp_path, relabelled)),
        predictions,
    )


def test_kernel_counts_shared_ngrams_of_every_length():
    def extract_ngrams(text: str) -> set[str]:
        return {
            f"{text.lower()} "[start : start + size]
            for size in (1, 2, 3)
            for start in range(len(text) + 1)
        }

    landmark = "Banana bänd"
    texts = [
        "",
        "a",
        "BANDANA",
        *(generate_text(seed, 9, "abdnä") for seed in range(100)),
    ]
    hashes = distinct_ngrams(pa.array([landmark]), 3)[1]
    actual = NgramMatrix(3, hashes, np.ones((len(hashes), 1))).product(pa.array(texts))
    expected = [
        len(extract_ngrams(text) & extract_ngrams(landmark))
        / math.sqrt(len(extract_ngrams(text)))
        for text in texts
    ]
    assert actual[:, 0] == pytest.approx(expected)


def test_handles_edge_case_rows(spark):
    alphabets = {"low": "abcdef", "high": "uvwxyz", None: "mnop"}
    labelled = [
        {"text": generate_text(seed, 30, alphabets[lang]), "lang": lang}
        for lang in alphabets
        for seed in range(9)
    ]
    edge_cases = [
        {"text": None, "lang": "none"},
        {"text": "123", "lang": "digits"},
        {**labelled[0], "doc_id": 0},
    ]
    model = fit_language_model(
        documents(spark, labelled + edge_cases),
        TrainingConfig(sample_size=12, landmarks=6),
    )
    assert model.languages == ("high", "low")

    digit_prefixed_text = "0 " * 600_000 + generate_text(1, 20, alphabets["high"])
    rows = [
        None,
        "",
        "1 2 3 !",
        digit_prefixed_text,
        {"doc_id": 4, "text": "Cab"},
        {"doc_id": 4, "text": "Cab"},
    ]
    docs_df = documents(spark, [*rows, {"doc_id": None, "text": "z"}])
    predictions = collect_rows(identify_languages(docs_df, model).orderBy("doc_id"))
    assert [row["lang_pred"] for row in predictions] == [
        "high",
        "und",
        "und",
        "und",
        "high",
        "low",
        "low",
    ]
    assert all(
        (row["score"] == 0) == (row["lang_pred"] == "und") for row in predictions
    )


def test_predicts_undetermined_when_training_set_is_empty(spark):
    model = fit_language_model(documents(spark, []))
    assert identify_languages(documents(spark, []), model).isEmpty()
    predictions = collect_rows(identify_languages(documents(spark, ["word"]), model))
    assert predictions == [{"doc_id": 0, "lang_pred": "und", "score": 0}]

"""Language identification with a string kernel.

The blended-spectrum presence kernel of two texts counts the character n-grams of every length up to a limit that occur
in both, over the geometric mean of their own counts. One ridge regression per language, against all others, is fitted
in the span of a few landmark passages, which is the Nyström approximation.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.llm.batches import broadcast, code_points, map_batches, owners
from tonearm.llm.documents import sample_documents, text_or_empty
from tonearm.session import ship_with_tasks

ship_with_tasks(__name__)

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
HASH_BITS = 40
# An odd number without a pattern, 2**64 over the golden ratio, for hashing n-grams.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
MATMUL_BATCH_SIZE = 64
# Every task emits a whole set of normal equations, so their number follows the sample and not the cluster.
TRAINING_DOCUMENTS_PER_TASK = 400
# Beside each whole text, passages this short are examples too, so that short texts are told apart well.
PASSAGE_CHARS = (12, 40, 120)


@dataclass(frozen=True)
class TrainingConfig:
    """The model is fitted on at most `sample_size` documents, shared evenly among the languages.

    The first `landmarks` of them each give a passage of up to `landmark_chars`. Use several per language.
    """

    sample_size: int = 4000
    landmarks: int = 384
    landmark_chars: int = 300
    longest_ngram: int = 4
    ridge: float = 0.01


@dataclass(frozen=True)
class NgramMatrix:
    """A matrix with a row for each of some sorted n-gram hashes."""

    longest_ngram: int
    ngrams: np.ndarray
    matrix: np.ndarray

    def product(self, texts: pa.Array) -> np.ndarray:
        """The texts' n-gram presence vectors, scaled to length 1, times the matrix."""
        rows, ngrams = distinct_ngrams(texts, self.longest_ngram)
        lengths = np.sqrt(np.bincount(rows, minlength=len(texts)))
        columns = pc.index_in(ngrams, pa.array(self.ngrams)).fill_null(-1).to_numpy()
        rows = rows[columns >= 0]
        columns = columns[columns >= 0]
        result = np.zeros((len(texts), self.matrix.shape[1]))
        for first in range(0, len(texts), MATMUL_BATCH_SIZE):
            block = result[first : first + MATMUL_BATCH_SIZE]
            part = slice(*np.searchsorted(rows, [first, first + MATMUL_BATCH_SIZE]))
            used = np.bincount(columns[part], minlength=len(self.ngrams)) > 0
            presence = np.zeros((len(block), used.sum()))
            presence[rows[part] - first, (np.cumsum(used) - 1)[columns[part]]] = 1
            block[:] = presence @ self.matrix[used].astype(np.float64)
        return result / lengths[:, None]


@dataclass(frozen=True)
class LanguageModel:
    """The landmarks' presence vectors times the regressions' coefficients, with a column per language.

    A product with it is the kernel against all landmarks and the weighted sum over them, in one step.
    """

    languages: tuple[str, ...]
    weights: NgramMatrix


def distinct_ngrams(texts: pa.Array, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted pairs of a text's position and the hash of an n-gram that it has, in lower case and with a final space."""
    points, bounds = code_points(pc.utf8_lower(texts))
    rows = owners(np.diff(bounds)).view(np.uint64) << HASH_BITS
    hashes = np.zeros(len(points), np.uint64)
    found = []
    for back in range(min(longest, len(points))):
        count = len(points) - back
        hashes = (hashes[:count] + points[back:] + 1) * HASH_MULTIPLIER
        keys = np.sort(
            (rows[back:] | hashes >> 64 - HASH_BITS)[rows[back:] == rows[:count]]
        )
        found += [keys[:1], keys[1:].compress(keys[1:] != keys[:-1])]
    keys = np.sort(np.concatenate([hashes[:0], *found])).view(np.int64)
    return keys >> HASH_BITS, keys & (1 << HASH_BITS) - 1


def fit_language_model(
    docs: DataFrame, training: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Learn from the `text` and `lang` of a bounded sample. Rows without an id, a `lang` or a letter are left out.

    Tasks sum up the normal equations, whose size depends on the number of landmarks and languages alone.
    """
    sample = sample_documents(
        docs.filter(F.col("text").rlike(LETTER_PATTERN)), training.sample_size, "lang"
    )
    languages = tuple(
        sorted(row.lang for row in sample.select("lang").distinct().collect())
    )
    chosen = sample.orderBy("rank", "lang").limit(training.landmarks)
    passages = pa.array(
        [
            row[0]
            for row in chosen.select(_sample_passage(training.landmark_chars)).collect()
        ],
        pa.string(),
    )

    count = len(passages)
    columns, hashes = distinct_ngrams(passages, training.longest_ngram)
    ngrams, rows = np.unique(hashes, return_inverse=True)
    landmarks = NgramMatrix(
        training.longest_ngram, ngrams, np.zeros((len(ngrams), count), bool)
    )
    landmarks.matrix[rows, columns] = True
    lengths = np.sqrt(landmarks.matrix.sum(axis=0))
    shared = broadcast(docs.sparkSession, landmarks)

    def normal_equations(batch: pa.RecordBatch) -> dict:
        kernel = shared.value.product(batch["text"]) / lengths
        targets = np.eye(len(languages))[
            pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
        ]
        sums = kernel.T @ np.hstack((kernel, targets))
        return {"entry": np.arange(sums.size), "value": sums.ravel()}

    texts = F.explode(F.array("text", *map(_sample_passage, PASSAGE_CHARS)))
    tasks = math.ceil(training.sample_size / TRAINING_DOCUMENTS_PER_TASK)
    examples = sample.repartition(tasks).select("lang", texts.alias("text"))
    entries = (
        map_batches(examples, normal_equations, "entry int, value double")
        .groupBy("entry")
        .sum("value")
        .toArrow()
    )
    sums = np.zeros((count, count + len(languages)))
    sums.flat[entries[0].to_numpy()] = entries[1].to_numpy()

    # The small diagonal keeps the system solvable when landmarks repeat.
    penalty = training.ridge * landmarks.product(passages) / lengths + 1e-6 * np.eye(
        count
    )
    coefficients = (
        np.linalg.solve(sums[:, :count] + penalty, sums[:, count:]) / lengths[:, None]
    )
    weights = np.zeros((len(ngrams), len(languages)))
    np.add.at(weights, rows, coefficients[columns])
    return LanguageModel(
        languages, NgramMatrix(training.longest_ngram, ngrams, weights)
    )


def _sample_passage(chars: int) -> Column:
    """A stretch of the `text`, from a place that its hash chooses."""
    places = F.greatest(F.length("text") - chars + 1, F.lit(1))
    return F.substring(
        text_or_empty(),
        (F.pmod(F.xxhash64("text"), places) + 1).cast("int"),
        F.lit(chars),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per input row: `doc_id`, `lang_pred`, and `score`, that language's share of all positive outputs.

    The model is broadcast after a check of its size, and nothing is shuffled. Long texts are read whole. A tie goes
    to the first language by name. A text that is null or has no letter is `und` with score 0, as is every text if
    the model had nothing to learn from. Null ids and repeated rows are scored like any other. An empty table gives no
    rows, and other columns are ignored.
    """
    shared = broadcast(docs.sparkSession, model.weights)
    names = np.array([*model.languages, UNDETERMINED])

    def predict(batch: pa.RecordBatch) -> dict:
        # The last column stands for no language, and wins only where there is no letter or no other column.
        has_letter = pc.match_substring_regex(batch["text"], LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        outputs = shared.value.product(batch["text"])
        best = (
            np.column_stack((outputs, np.where(has_letter, -np.inf, np.inf)))
            .round(9)
            .argmax(axis=1)
        )
        positive = outputs.clip(0) * has_letter[:, None]
        scores = positive.max(axis=1, initial=0) / positive.sum(axis=1).clip(1e-12)
        return {
            "doc_id": batch["doc_id"],
            "lang_pred": names[best],
            "score": scores.round(6),
        }

    return map_batches(
        docs.select("doc_id", "text"),
        predict,
        "doc_id long, lang_pred string, score double",
    )

"""Helpers for building small test corpora. All texts are synthetic."""

import random
import string
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names the operators use internally, added to inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "row document content rank lines rest removed_lines host fingerprint cell node root group place count start length"
    " ids kept score n_words n_tokens item_id secrets shard a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "x",
    "Two  WORDS ",
    "12 345 ... !?",
    "İstanbul ΣΟΦΟΣ Straße é \u0301 a b  c d\u3000 漢字 😀 \x1c \x85 z\x00z",
    "it's  <|endoftext|>  they'll\n\n  <|startoftext|>'s \r\nend  ",
    "same line\nsame line\n\n\nsame line \n#*$%&|<> same line",
]


def generate_text(
    seed: int, num_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    """Generate space-separated random words from the given alphabet."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def with_edits(text: str, num_edits: int, seed: int) -> str:
    """Apply random single-character insertions, deletions and substitutions."""
    rng = random.Random(seed)
    for _ in range(num_edits):
        pos, (inserted, deleted) = rng.randrange(len(text)), rng.choice(
            [(1, 0), (0, 1), (1, 1)]
        )
        text = (
            text[:pos]
            + rng.choice(string.ascii_lowercase) * inserted
            + text[pos + deleted :]
        )
    return text


def build_documents_table(texts: Iterable[str | dict | None]) -> pa.Table:
    """Build an Arrow table of documents with IDs starting at 0. Dict entries can also set other columns."""
    records = [text if isinstance(text, dict) else {"text": text} for text in texts]
    rows = [
        {"doc_id": doc_id, "n_chars": len(row["text"] or ""), **row}
        for doc_id, row in enumerate(records)
    ]
    return pa.Table.from_pylist(rows, SCHEMA)


def documents(spark: SparkSession, texts: Iterable[str | dict | None]) -> DataFrame:
    """Create a DataFrame from `build_documents_table` and add all `CONFLICTING_COLUMNS`."""
    return spark.createDataFrame(build_documents_table(texts)).select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    )


def write_documents(directory, texts: Iterable[str | dict | None]) -> str:
    """Write the documents table as Parquet and return the directory path."""
    pq.write_table(build_documents_table(texts), directory / "documents.parquet")
    return str(directory)

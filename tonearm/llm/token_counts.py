"""Per-document token counts, computed without storing token IDs."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tonearm.llm.batches import broadcast, map_batches
from tonearm.llm.tokenizer import ENCODING_BATCH_BYTES, Tokenizer


def count_tokens(
    docs: DataFrame, vocab_path: str, batch_bytes: int = ENCODING_BATCH_BYTES
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8 size) and `n_tokens` for each input row.

    Texts are tokenized with the vocabulary at `vocab_path` (see `Tokenizer`) in Arrow batches of about `batch_bytes`.
    Texts of any length are split at safe boundaries, and tasks output only the counts. No shuffle is required.

    Null text is treated as empty, with zero bytes and tokens. Null IDs and duplicate rows are counted normally.
    Empty input returns no rows, and extra columns are ignored.
    """
    tokenizer = broadcast(docs.sparkSession, Tokenizer(vocab_path))

    def count_batch(batch: pa.RecordBatch) -> dict:
        texts = batch["text"]
        counts = {
            "n_bytes": pc.binary_length(texts),
            "n_tokens": tokenizer.value.lengths(texts),
        }
        return {"doc_id": batch["doc_id"], **counts}

    return map_batches(
        docs.select("doc_id", "text"),
        count_batch,
        "doc_id long, n_bytes long, n_tokens long",
        batch_bytes,
    )

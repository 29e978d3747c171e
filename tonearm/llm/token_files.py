"""Storage of token IDs as Parquet list columns, laid out for column pruning and predicate pushdown."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonearm.llm.batches import rebatch_by_size, broadcast
from tonearm.llm.documents import text_or_empty
from tonearm.llm.tokenizer import ENCODING_BATCH_BYTES, Tokenizer

_ENCODED_SCHEMA = "doc_id long, shard_start long, shard_end long, ids array<int>"


@dataclass(frozen=True)
class ParquetLayout:
    """Parquet encoding for token IDs (`dictionary` or `delta`) and size limits for row groups and pages.

    The page index stores min/max values for every page, so smaller pages allow finer-grained data skipping.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 512 << 10
    page_rows: int = 256

    def options(self) -> dict[str, str | int | bool]:
        """Return the Parquet writer options. In format version 2, integers without a dictionary are delta-encoded."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError("encoding must be dictionary or delta.")
        return {
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
        }


@dataclass(frozen=True)
class TokenFiles:
    """A directory containing `tokens` (one file per shard, sorted by `doc_id`) and a small `shards` metadata table."""

    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        vocab_path: str,
        eos_id: int,
        layout: ParquetLayout = ParquetLayout(),
        shards: int | None = None,
    ) -> None:
        """Tokenize each text, append `eos_id`, and write the token IDs.

        The directory must not already contain token files. If `shards` is omitted, Spark sizes the partitions as for
        any other shuffle. The `shards` table is written last, so its presence indicates a completed write.

        Null or empty text is stored as just `eos_id`, and a long text is stored as a single list. Null document IDs
        sort first. Rows with duplicate IDs are all stored, ordered by text. Empty input produces an empty, readable
        dataset. Extra columns are ignored.
        """
        tokenizer = broadcast(self.spark, Tokenizer(vocab_path))

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tokens_written = 0
            for batch in rebatch_by_size(batches, ENCODING_BATCH_BYTES):
                token_ids, offsets = tokenizer.value.encode(batch["text"], eos_id)
                shard_offsets = {
                    "shard_start": tokens_written + offsets[:-1],
                    "shard_end": tokens_written + offsets[1:],
                }
                token_lists = pa.ListArray.from_arrays(
                    offsets.astype(np.int32), token_ids
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], **shard_offsets, "ids": token_lists}
                )
                tokens_written += len(token_ids)

        # Sort before tokenizing, because the texts are smaller than their token IDs.
        texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
        partitioned = (
            texts.repartitionByRange(shards, "doc_id")
            if shards
            else texts.repartitionByRange("doc_id")
        )
        encoded = partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
            encode_partition, _ENCODED_SCHEMA
        )
        sharded = encoded.withColumn("shard", F.spark_partition_id())
        sharded.write.options(**layout.options()).parquet(f"{self.folder}/tokens")

        shard_sizes = (
            self._tokens()
            .groupBy("shard")
            .agg(F.max("shard_end").alias("shard_tokens"))
        )
        tokens_before = F.sum("shard_tokens").over(Window.orderBy("shard")) - F.col(
            "shard_tokens"
        )
        shard_sizes.withColumn("tokens_before", tokens_before).write.parquet(
            f"{self.folder}/shards"
        )

    def read(self) -> DataFrame:
        """Return one row per document with `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

        Queries that omit `ids` read only the metadata. Filtering on `doc_id` skips row groups and pages.
        """
        return self._placed(self._tokens())

    def read_range(self, start: int, end: int) -> DataFrame:
        """Like `read`, but return only the tokens at global offsets in `[start, end)`, skipping all other pages."""
        offset = F.col("tokens_before")
        overlapping_shards = self._shards().filter(
            (offset < end)
            & (offset + F.col("shard_tokens") > start)
            & F.lit(start < end)
        )
        first, last = overlapping_shards.agg(
            F.min(F.struct("shard", offset)), F.max(F.struct("shard", offset))
        ).first()
        if first is None:
            return self.read().limit(0)
        tokens = self._tokens().filter(
            f"(shard > {first.shard} OR shard = {first.shard} AND shard_end > {start - first.tokens_before})"
            f" AND (shard < {last.shard} OR shard = {last.shard} AND shard_start < {end - last.tokens_before})"
        )
        slice_start = F.greatest("start", F.lit(start))
        length = F.least(F.col("start") + F.col("n_tokens"), F.lit(end)) - slice_start
        token_ids = F.slice(
            "ids", (slice_start - F.col("start") + 1).cast("int"), length.cast("int")
        )
        return self._placed(tokens).select(
            "doc_id",
            slice_start.alias("start"),
            length.alias("n_tokens"),
            token_ids.alias("ids"),
        )

    def _tokens(self) -> DataFrame:
        return self.spark.read.schema(f"{_ENCODED_SCHEMA}, shard int").parquet(
            f"{self.folder}/tokens"
        )

    def _shards(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/shards")

    def _placed(self, tokens: DataFrame) -> DataFrame:
        return tokens.join(self._shards(), "shard").selectExpr(
            "doc_id",
            "tokens_before + shard_start AS start",
            "shard_end - shard_start AS n_tokens",
            "ids",
        )

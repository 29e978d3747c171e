"""Helpers for reading file streams and committing each micro-batch to a store exactly once."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tonearm.operators.rows import last_by
from tonearm.session import configure
from tonearm.sources.scratch import scratch_scope
from tonearm.sources.store import Store

BATCHES_BETWEEN_COMPACTIONS = 50

Progress = dict[str, Any]


def read_stream(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Recursively read the Parquet files under a folder as a stream.

    A delivery is a single file or a folder moved in atomically. Files within a delivery are unordered, so micro-batch
    size is not capped: each batch contains all available deliveries and is distributed across the cluster.
    """
    return (
        configure(spark)
        .readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def start(
    stream: DataFrame,
    store: Store,
    name: str,
    commit_batch: Callable[[DataFrame, Progress], None],
    output_mode: str = "append",
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `commit_batch(batch, progress)` every `interval`, or with `availableNow` if unset.

    `commit_batch` must include `progress` in the properties of a single store commit, so that batches replayed after
    a restart are detected and skipped. The query's checkpoint is saved in the store under `name`. The small folders
    that batches append are compacted as they accumulate.
    """
    batch_id_key = f"{name} batch"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > store.properties.get(batch_id_key, -1):
            with scratch_scope(store.spark):
                commit_batch(batch, {batch_id_key: batch_id})
                store.merge_small_folders()
        else:
            # Stateful operators only commit their state once the batch is fully consumed.
            batch.write.format("noop").mode("append").save()

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{store.root}/_streams/{name}"
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(process_batch).start()


def upsert_stream(
    updates: DataFrame, store: Store, table: str, keys: list[str], interval: str | None
) -> StreamingQuery:
    """Upsert a streaming aggregate into a table by appending changed rows and compacting periodically."""

    def commit_batch(batch: DataFrame, progress: Progress) -> None:
        (batch_id,) = progress.values()
        changes = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        if (
            store.has(table)
            and len(store.folders(table)) >= BATCHES_BETWEEN_COMPACTIONS
        ):
            compacted = last_by(
                store.read(table).unionByName(changes), keys, ["batch_id"]
            )
            store.commit(replace={table: compacted}, properties=progress)
        else:
            store.commit(append={table: changes}, properties=progress)

    return start(updates, store, table, commit_batch, "update", interval)


def read_latest(store: Store, table: str, keys: list[str]) -> DataFrame:
    """Return the latest row for each key of a table maintained by `upsert_stream`."""
    return last_by(store.read(table), keys, ["batch_id"]).drop("batch_id")

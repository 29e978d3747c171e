"""Streaming ingestion of submissions, and track text matching for new listens."""

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tonearm.operators.ingest.enrichment import as_submitted
from tonearm.plans.ingest.listen_store import ListenStore
from tonearm.plans.matching.mapping_store import MappingStore
from tonearm.sources.files import Folder
from tonearm.streaming.batches import Progress, start


def new_listens_folder(target: ListenStore) -> str:
    """Return the outbox path where `ingest` publishes new listens for downstream streams, in the `listens` schema."""
    return f"{target.store.root}/new_listens"


def ingest(
    payloads: DataFrame, target: ListenStore, interval: str | None = None
) -> StreamingQuery:
    """Store each valid listen exactly once, however late it or its duplicates arrive, and publish only new ones.

    Listens are deduplicated against the store, so there is no streaming state to expire.
    """
    spark = target.store.spark
    root = target.store.root
    outbox = Folder(spark, new_listens_folder(target))

    def publish_staged_listens() -> None:
        """Move the last commit's staged listens to the outbox, unless they were already moved before a restart."""
        name = target.store.properties.get("last new listens")
        if name and not outbox.has(name):
            outbox.take_in(Folder(spark, f"{root}/_drafts/{name}"))

    def commit_batch(batch: DataFrame, progress: Progress) -> None:
        result = target.examine(batch)
        staging_folder = Folder(spark, f"{root}/_drafts").new_child("batch-")
        as_submitted(result.listens).select(
            *target.tables.listens.columns
        ).write.parquet(staging_folder.path)
        target.commit(result, {**progress, "last new listens": staging_folder.name})
        publish_staged_listens()

    publish_staged_listens()
    target.index_known_texts()
    return start(payloads, target.store, "ingest", commit_batch, interval=interval)


def match(
    listens: DataFrame,
    mapping: MappingStore,
    clock: Callable[[], datetime] = lambda: datetime.now(timezone.utc),
    interval: str | None = None,
) -> StreamingQuery:
    """Match incoming track texts that are new or due for a recheck. Later batches reuse the stored results."""
    return start(
        listens,
        mapping.store,
        "match",
        lambda batch, progress: mapping.update_heard(batch, clock(), progress),
        interval=interval,
    )

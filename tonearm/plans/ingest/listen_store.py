"""Storage for ingested listens."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from tonearm.operators.ingest import (
    converters,
    deletes,
    identity,
    submissions,
    summaries,
)
from tonearm.operators.rows import filter_new_rows
from tonearm.sources.listen_table import filter_by_periods
from tonearm.sources.schemas import LISTEN_KEY
from tonearm.sources.scratch import materialize
from tonearm.sources.store import Store
from tonearm.sources.tables import Tables

LISTENS = "listens"
TEXTS = "texts"
REJECTED = "rejected_payloads"
SUMMARIES = "summaries"
REJECTED_LISTENS = "rejected_listens"
HANDLED_DELETES = "handled_deletes"
ERASED_USERS = "erased_users"

RECEIPT_COLUMNS = (
    "payload_id",
    "position",
    "user_id",
    "listened_at",
    "created",
    "known_msid",
    "recording_msid",
    "track_name",
    "artist_name",
    "release_name",
)


@dataclass(frozen=True)
class IngestBatch:
    """The uncommitted rows produced from a batch of payloads."""

    listens: DataFrame
    texts: DataFrame
    rejected: dict[str, DataFrame]


class ListenStore:
    """Extends the `listens` and `track_texts` input tables without rewriting them.

    Each batch is written in a single commit. Rerunning a batch, whether it failed or succeeded, adds only missing
    rows and never restores deleted ones. Only JSON submissions are ingested unless `all_protocols` is set.
    """

    def __init__(
        self, tables: Tables, out: str | None = None, all_protocols: bool = False
    ):
        self.tables = tables
        self.store = Store(tables.spark, out)
        self.all_protocols = all_protocols
        self._text_index: DataFrame | None = None

    def _unstored(self, df: DataFrame, table: str, *key_cols: str) -> DataFrame:
        return (
            filter_new_rows(df, self.store.read(table), list(key_cols))
            if self.store.has(table)
            else df
        )

    def _undeleted(self, listens: DataFrame) -> DataFrame:
        if self.store.has(HANDLED_DELETES):
            flagged = deletes.flag_deleted_listens(
                listens, self.store.read(HANDLED_DELETES), spare_resent=True
            )
            listens = flagged.filter("NOT removed").drop("removed")
        return self._unstored(listens, ERASED_USERS, "user_id")

    def identify(self, payloads: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
        """Return the accepted listens with MSIDs assigned, and the rejected rows not yet stored, keyed by table."""
        outcomes = materialize(
            submissions.outcomes(
                submissions.judge_listens(submissions.open_envelopes(payloads))
            )
        )
        listens = (
            submissions.get_accepted_listens(outcomes)
            .filter("listen_type <> 'playing_now'")
            .drop("listen_type")
        )
        rejected = {
            REJECTED: self._unstored(
                submissions.rejections(outcomes), REJECTED, "payload_id"
            )
        }
        if self.all_protocols:
            converted = materialize(converters.converted_listens(payloads))
            valid = converted.filter("reject_reason IS NULL")
            invalid = converted.filter("reject_reason IS NOT NULL")
            listens = listens.unionByName(
                valid.drop("reject_reason"), allowMissingColumns=True
            )
            rejected[REJECTED_LISTENS] = self._unstored(
                invalid, REJECTED_LISTENS, "payload_id", "position"
            )
        index = (
            identity.build_text_index(self.tables.track_texts)
            if self._text_index is None
            else self._text_index
        )
        return materialize(identity.assign_msids(listens, index)), rejected

    def index_known_texts(self) -> None:
        """Materialize an index of the currently known track texts to avoid rebuilding it for every batch."""
        self._text_index = materialize(
            identity.build_text_index(self.tables.track_texts)
        )

    def unregistered_texts(self, listens_with_msids: DataFrame) -> DataFrame:
        """Return the listens' track texts that are in neither the input table nor the store."""
        return self._unstored(
            identity.new_texts(listens_with_msids), TEXTS, "recording_msid"
        )

    def examine(self, payloads: DataFrame) -> IngestBatch:
        """Validate payloads and build a deduplicated batch of new rows without modifying the store."""
        accepted, rejected = self.identify(payloads)
        periods = identity.touched_periods(accepted)
        existing = self.tables.listens_within(periods).select(*LISTEN_KEY)
        if self.store.has(LISTENS):
            existing = existing.unionByName(
                filter_by_periods(self.store.read(LISTENS), periods).select(*LISTEN_KEY)
            )
        new_listens = materialize(
            identity.first_arrivals(
                filter_new_rows(self._undeleted(accepted), existing, LISTEN_KEY)
            )
        )
        return IngestBatch(new_listens, self.unregistered_texts(accepted), rejected)

    def commit(
        self, batch: IngestBatch, properties: dict[str, Any] | None = None
    ) -> None:
        """Commit a batch. Summaries are appended as partial aggregates, seeded from the input table's listens."""
        partial_summaries = summaries.summarize_distinct_listens(batch.listens)
        if not self.store.has(SUMMARIES):
            partial_summaries = partial_summaries.unionByName(
                summaries.summarize_listens(self.tables.listens)
            )
        listens = batch.listens.sortWithinPartitions("listened_at")
        tables = {
            LISTENS: listens,
            TEXTS: batch.texts,
            SUMMARIES: partial_summaries,
            **batch.rejected,
        }
        self.store.commit(append=tables, properties=properties)

    def receipts(self) -> DataFrame:
        """Return every ingested listen with its source payload and position."""
        return self.store.read(LISTENS).select(*RECEIPT_COLUMNS)

    def track_texts(self) -> DataFrame:
        """Return the input track texts plus those registered in this store, which have not been matched yet."""
        known = self.tables.track_texts
        return (
            known.unionByName(self.store.read(TEXTS), allowMissingColumns=True)
            if self.store.has(TEXTS)
            else known
        )

    def summaries(self) -> DataFrame:
        """Return each user's listen count and first and last listen, across input and ingested listens."""
        return summaries.merge_summaries(self.store.read(SUMMARIES))

    def compact(self) -> None:
        """Compact the small files produced by repeated batches without changing query results."""
        tables = {
            name: self.store.read(name).hint("rebalance") for name in (TEXTS, REJECTED)
        }
        listens = self.store.read(LISTENS).orderBy("listened_at", "user_id")
        self.store.commit(
            replace={**tables, LISTENS: listens, SUMMARIES: self.summaries()}
        )

"""Storage for the mapping from track texts to recordings."""

from collections.abc import Callable
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.operators.matching import mapping
from tonearm.operators.rows import last_by, union_all, upsert
from tonearm.operators.skew import bloom_prefilter, skew_safe_semi_join
from tonearm.plans.datasets import Datasets
from tonearm.sources.scratch import materialize
from tonearm.sources.store import Store

MAPPING, METADATA = "mapping", "mapping_metadata"

_MATCH_STATE = ("match_type", "recording_mbid", "last_updated", "check_again")


def _with_latest_match_state(texts: DataFrame, attempted: DataFrame) -> DataFrame:
    latest = attempted.select(
        "recording_msid", "times_tried", F.struct(*_MATCH_STATE).alias("latest")
    )
    state = {
        name: F.expr(f"if(latest IS NULL, {name}, latest.{name})")
        for name in _MATCH_STATE
    }
    return (
        texts.join(latest, "recording_msid", "left")
        .withColumns(state)
        .fillna({"times_tried": 0})
        .drop("latest")
    )


class MappingStore:
    """Stores the text-to-recording mapping and the metadata (names and IDs) of the matched recordings.

    Incremental updates append rows instead of rewriting either table, and readers select the latest row per key.
    A full update rewrites both tables with one row per key. `texts` is called on each update to get the track texts;
    pass `ListenStore.track_texts` to match texts registered during ingestion as well as those in the input table.
    """

    def __init__(
        self,
        data: Datasets,
        out: str | None = None,
        texts: Callable[[], DataFrame] | None = None,
    ):
        self.data = data
        self.store = Store(data.spark, out)
        self.texts = texts or (lambda: data.track_texts)
        self.matcher = mapping.Matcher(data.song_index, data.published_matcher)

    def tried(self, msids: DataFrame | None = None) -> DataFrame:
        """Return the latest mapping for each text with a match attempt in this store, optionally limited to `msids`."""
        stored = (
            self.store.read(MAPPING)
            if self.store.has(MAPPING)
            else mapping.build_initial_mapping(self.texts())
        )
        attempted = stored.filter("times_tried > 0")
        attempted = (
            attempted
            if msids is None
            else attempted.join(msids, "recording_msid", "left_semi")
        )
        return last_by(attempted, ["recording_msid"], ["times_tried"])

    def metadata(self) -> DataFrame:
        """Return the latest names and IDs for each matched recording."""
        return last_by(self.store.read(METADATA), ["recording_mbid"], ["last_updated"])

    def current_texts(self) -> DataFrame:
        """Return all track texts with their latest match state."""
        return _with_latest_match_state(self.texts(), self.tried())

    def _match_due(
        self, texts: DataFrame, attempted: DataFrame, listens: DataFrame, now: datetime
    ) -> dict[str, DataFrame]:
        due_texts = materialize(
            mapping.due_texts(_with_latest_match_state(texts, attempted), listens, now)
        )
        matches = materialize(mapping.rematch(due_texts, self.matcher, now))
        matched_recordings = skew_safe_semi_join(
            bloom_prefilter(self.matcher.lookup_index, matches, "recording_mbid"),
            matches,
            "recording_mbid",
        )
        return {
            MAPPING: matches,
            METADATA: matched_recordings.drop("with_release", "lookup_key").withColumn(
                "last_updated", F.lit(now)
            ),
        }

    def update_all(self, now: datetime, new_listens: DataFrame | None = None) -> None:
        """Match all due texts. `new_listens` count as plays even though they are not yet in the listen table."""
        listen_msids = [
            df.select("recording_msid")
            for df in (self.data.listens, new_listens)
            if df is not None
        ]
        texts, attempted = self.texts(), self.tried()
        tables = self._match_due(texts, attempted, union_all(listen_msids), now)
        previous_mapping = upsert(
            mapping.build_initial_mapping(texts), attempted, ["recording_msid"]
        )
        tables[MAPPING] = upsert(previous_mapping, tables[MAPPING], ["recording_msid"])
        if self.store.has(METADATA):
            tables[METADATA] = upsert(
                self.metadata(), tables[METADATA], ["recording_mbid"]
            )
        self.store.commit(replace=tables)

    def update_heard(
        self,
        listens: DataFrame,
        now: datetime,
        properties: dict[str, Any] | None = None,
    ) -> None:
        """Match the due texts referenced by `listens` and commit `properties` with the results."""
        msids = materialize(listens.select("recording_msid").distinct())
        texts = bloom_prefilter(self.texts(), msids, "recording_msid").join(
            msids, "recording_msid", "left_semi"
        )
        self.store.commit(
            append=self._match_due(texts, self.tried(msids), msids, now),
            properties=properties,
        )

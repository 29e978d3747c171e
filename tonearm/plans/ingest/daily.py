"""End-to-end pipeline from raw submissions to the analytic listen table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonearm.operators.ingest import enrichment
from tonearm.operators.ingest.identity import unseen_listens
from tonearm.operators.matching.manual import manual_matches
from tonearm.operators.rows import union_all
from tonearm.operators.skew import lookup, bloom_prefilter
from tonearm.plans.datasets import NOW, Datasets
from tonearm.plans.ingest.listen_store import LISTENS, ListenStore
from tonearm.plans.matching.mapping_store import MappingStore
from tonearm.session import run_concurrently
from tonearm.sources import listen_dumps
from tonearm.sources.dumps import INCREMENTAL, DumpSeries
from tonearm.sources.schemas import LISTEN_KEY
from tonearm.sources.scratch import materialize
from tonearm.sources.store import Store


class DailyRun:
    """Four jobs sharing one store. Each derives its pending work from the store, so reruns are always safe."""

    def __init__(self, data: Datasets, store: Store, now: datetime):
        self.data, self.store, self.now = data, store, now
        self.table = data.listen_table(store)
        self.dumps = DumpSeries(data.spark, f"{store.root}/dumps")
        self.target = ListenStore(data, store.root)
        data.ranked_releases = materialize(data.ranked_releases)
        self.mapping = MappingStore(data, store.root, self.target.track_texts)

    def ingest(self) -> None:
        """Store new listens and register their track texts."""
        self.target.commit(self.target.examine(self.data.payloads))

    def match(self) -> None:
        """Match the backlog, including the track texts of newly ingested listens."""
        self.mapping.update_all(self.now, self.store.read(LISTENS))

    def export(self) -> None:
        """Dump the stored listens missing from the analytic table, enriched with the current matches."""
        data = self.data
        pending = materialize(
            unseen_listens(self.store.read(LISTENS), self.table.scan())
        )
        if pending.isEmpty() and self._whole_dumps():
            return
        tracks = materialize(
            enrichment.catalog_tracks(
                data.recordings, data.releases, data.preferred_releases
            )
        )
        manual = manual_matches(data.user_actions)
        enriched = enrichment.enrich(
            enrichment.as_submitted(pending),
            self.mapping.current_texts(),
            manual,
            tracks,
        )
        dump_id = max(
            self.dumps.next_id(), *(entry["dump_id"] + 1 for entry in self.table.ledger)
        )
        dump = self.dumps.dump(dump_id, INCREMENTAL)
        listen_dumps.write_analytic_dump(
            enriched.select(*data.listens.columns, "source"), dump, INCREMENTAL
        )

    def import_dumps(self) -> None:
        """Import the completed incremental dumps missing from the analytic table."""
        self.table.store_initial()
        for dump_id in self._whole_dumps():
            self.table.import_increment(self.dumps, dump_id)

    def _whole_dumps(self) -> list[int]:
        return [
            dump_id
            for dump_id in self.dumps.ids(INCREMENTAL)
            if self.dumps.dump(dump_id, INCREMENTAL).is_whole
        ]

    def report(self) -> DataFrame:
        """Return each ingested listen as stored in the analytic table, with its match stage from this run."""
        dumped = union_all(
            self.dumps.dump(dump_id, INCREMENTAL).read(LISTENS)
            for dump_id in self._whole_dumps()
        )
        matched = self.mapping.tried().filter(F.col("last_updated") == self.now)
        listens = self.table.scan()
        join_keys = [*LISTEN_KEY, "created"]
        ingested = self.store.read(LISTENS).select("payload_id", "position", *join_keys)
        joined = ingested.join(dumped.select(*join_keys, "source"), join_keys, "left")
        joined = joined.join(bloom_prefilter(listens, ingested, *join_keys), join_keys)
        joined = lookup(
            joined,
            matched.select("recording_msid", "stage", "exact_mbid"),
            "recording_msid",
        )
        return lookup(joined, listens.groupBy("user_id").count(), "user_id").selectExpr(
            "payload_id",
            "position",
            "user_id",
            "listened_at",
            "coalesce(stage, 'kept') AS stage",
            "exact_mbid",
            "source",
            "recording_mbid",
            "recording_name",
            "artist_name",
            "if(stage = 'fuzzy', NULL, recording_mbid) AS settled_mbid",
            "count AS user_rows",
        )


def daily_listen_run(
    spark: SparkSession, data_dir: str, out: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Ingest submissions, match new texts, then export and import the increment. Later jobs on `out` see the result."""
    run = DailyRun(Datasets(spark, data_dir, out), Store(spark, out), now)
    # Import any dump left by an interrupted run first; otherwise its listens would be exported twice.
    run_concurrently(spark, run.import_dumps, run.ingest)
    run.match()
    run.export()
    run.import_dumps()
    return run.report()

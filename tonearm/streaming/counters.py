"""Streaming listen metrics: per-user summaries, counts by arrival date, and the most recent listens sitewide."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tonearm.functions.times import EPOCH
from tonearm.operators.ingest.summaries import summarize_distinct_listens
from tonearm.operators.ranking import top_k
from tonearm.operators.rows import filter_new_rows
from tonearm.sources.schemas import LISTEN_KEY
from tonearm.sources.scratch import materialize
from tonearm.sources.store import Store
from tonearm.streaming.batches import Progress, upsert_stream, read_latest, start

LIVE_DAYS = 3
RECENT_LISTENS = 100
DAILY_COUNTS = "daily_counts"
LIVE_DELIVERIES = "live_deliveries"
LATE_DELIVERIES = "late_deliveries"

_DELIVERY_KEY = [*LISTEN_KEY, "created"]


def track_user_summaries(
    listens: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain each user's count, first and last listen. Duplicates can arrive at any time, so state never expires."""
    summaries = summarize_distinct_listens(listens.select(*LISTEN_KEY).dropDuplicates())
    return upsert_stream(summaries, store, "live_summaries", ["user_id"], interval)


def user_summaries(store: Store) -> DataFrame:
    """Return the user summaries as of the last committed batch."""
    return read_latest(store, "live_summaries", ["user_id"])


def track_daily_counts(
    listens: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Count distinct deliveries per UTC arrival date.

    Deduplication state covers the last `LIVE_DAYS` dates; counts are retained for all dates. A late delivery for an
    earlier date is still counted, but only once across late redeliveries. It can no longer be deduplicated against
    on-time deliveries, so it is also written to the `late_deliveries` table.
    """

    def commit_batch(batch: DataFrame, progress: Progress) -> None:
        new_deliveries = materialize(batch.select(*_DELIVERY_KEY).distinct())
        day = F.to_date("created")
        for state_table in filter(store.has, (LIVE_DELIVERIES, LATE_DELIVERIES)):
            new_deliveries = materialize(
                filter_new_rows(new_deliveries, store.read(state_table), _DELIVERY_KEY)
            )
        previous_cutoff = date.fromisoformat(
            store.properties.get("first live day", EPOCH.date().isoformat())
        )
        latest_day = new_deliveries.agg(F.max(day)).first()[0]
        cutoff = (
            max(previous_cutoff, latest_day - timedelta(LIVE_DAYS - 1))
            if latest_day
            else previous_cutoff
        )

        counts = new_deliveries.groupBy(day.alias("arrival_day")).agg(
            F.count("*").alias("listen_count")
        )
        late = new_deliveries.filter(day < previous_cutoff)
        recent = new_deliveries.filter(day >= cutoff)
        appends = {DAILY_COUNTS: counts, LATE_DELIVERIES: late, LIVE_DELIVERIES: recent}
        overwrites = {}
        if cutoff > previous_cutoff and store.has(LIVE_DELIVERIES):
            overwrites[LIVE_DELIVERIES] = appends.pop(LIVE_DELIVERIES).union(
                store.read(LIVE_DELIVERIES).filter(day >= cutoff)
            )
        store.commit(overwrites, appends, {**progress, "first live day": cutoff})

    return start(listens, store, DAILY_COUNTS, commit_batch, interval=interval)


def daily_counts(store: Store) -> DataFrame:
    """Return the listen count per arrival date, flagging the last `LIVE_DAYS` dates as `is_live`."""
    counts = (
        store.read(DAILY_COUNTS)
        .groupBy("arrival_day")
        .agg(F.sum("listen_count").alias("listen_count"))
    )
    return counts.withColumn(
        "is_live",
        F.datediff(counts.agg(F.max("arrival_day")).scalar(), "arrival_day")
        < LIVE_DAYS,
    )


def track_recent_listens(
    listens: DataFrame,
    store: Store,
    size: int = RECENT_LISTENS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the most recent listens sitewide by event time. The output table is the only state."""

    def commit_batch(batch: DataFrame, progress: Progress) -> None:
        candidates = batch.select(*LISTEN_KEY)
        if store.has("recent_listens"):
            existing = recent_listens(store)
            cutoff = (
                existing.filter(F.col("rank") == size).select("listened_at").scalar()
            )
            candidates = candidates.filter(
                F.col("listened_at") >= F.coalesce(cutoff, "listened_at")
            )
            candidates = candidates.unionByName(existing.drop("rank"))
        latest = top_k(
            candidates.distinct(),
            [],
            [F.desc("listened_at"), "user_id", "recording_msid"],
            size,
        )
        store.commit(
            replace={"recent_listens": latest.select("rank", *LISTEN_KEY)},
            properties=progress,
        )

    return start(listens, store, "recent_listens", commit_batch, interval=interval)


def recent_listens(store: Store) -> DataFrame:
    """Return the most recent listens as of the last committed batch."""
    return store.read("recent_listens")

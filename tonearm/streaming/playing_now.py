"""Streaming job that maintains each user's currently playing track."""

from collections.abc import Iterator
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tonearm.functions.times import EPOCH, from_micros
from tonearm.operators.ingest.submissions import (
    judge_listens,
    open_envelopes,
    outcomes,
    get_accepted_listens,
)
from tonearm.operators.rows import last_by
from tonearm.operators.skew import with_group_totals, skew_safe_semi_join
from tonearm.session import ship_with_tasks
from tonearm.sources.scratch import materialize
from tonearm.sources.store import Store
from tonearm.streaming.batches import Progress, start

UNKNOWN_DURATION_SECONDS = 600
ALLOWED_DELAY = timedelta(hours=1)
UPDATES = "playing_now"
PLAYING = "tracks_playing"
LATE_UPDATES = "late_updates"

_ORDER_COLUMNS = ("started_at", "payload_id")


def _updates(payloads: DataFrame) -> DataFrame:
    envelopes = open_envelopes(payloads).filter("listen_type = 'playing_now'")
    duration_seconds = f"coalesce(duration_ms DIV 1000, {UNKNOWN_DURATION_SECONDS})"
    return get_accepted_listens(outcomes(judge_listens(envelopes))).selectExpr(
        "payload_id",
        "user_id",
        "track_name",
        "artist_name",
        "created AS started_at",
        f"timestampadd(SECOND, {duration_seconds}, created) AS expires_at",
    )


def _without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop updates that repeat a track that is still playing. The input must be sorted by user and time."""
    current_track, current_expiry = None, None
    for batch in batches:
        tracks = zip(
            *(
                batch[name].to_pylist()
                for name in ("user_id", "track_name", "artist_name")
            )
        )
        keep_mask = []
        for track, started_at, expires_at in zip(
            tracks, batch["started_at"].to_numpy(), batch["expires_at"].to_numpy()
        ):
            keep_mask.append(
                bool(track != current_track or current_expiry <= started_at)
            )
            current_track, current_expiry = (
                (track, expires_at)
                if keep_mask[-1]
                else (current_track, current_expiry)
            )
        yield batch.filter(pa.array(keep_mask, pa.bool_()))


def accepted_updates(updates: DataFrame, current_tracks: DataFrame) -> DataFrame:
    """Return the updates that change a user's playback state, starting from `current_tracks`.

    Spark sorts the updates, spilling to disk if needed, and Python processes them in bounded Arrow batches.
    """
    previous_state = skew_safe_semi_join(current_tracks, updates, "user_id").withColumn(
        "is_new", F.lit(False)
    )
    combined = updates.withColumn("is_new", F.lit(True)).unionByName(previous_state)
    sorted_updates = combined.repartition("user_id").sortWithinPartitions(
        "user_id", "is_new", *_ORDER_COLUMNS
    )
    return (
        sorted_updates.mapInArrow(_without_repeats, combined.schema)
        .filter("is_new")
        .drop("is_new")
    )


def track_playing_now(
    payloads: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Append the accepted updates to the store. Only event time is used, so replays are deterministic.

    A track is evicted from state `ALLOWED_DELAY` after it expires. An update more than `ALLOWED_DELAY` behind the
    latest event time of earlier batches can no longer be deduplicated and is written to the `late_updates` table.
    """

    def commit_batch(batch: DataFrame, progress: Progress) -> None:
        updates = materialize(_updates(batch))
        current_tracks = store.read(PLAYING) if store.has(PLAYING) else updates.limit(0)
        cutoff = datetime.fromisoformat(
            store.properties.get("forgotten until", EPOCH.isoformat())
        )
        is_late = F.col("started_at") < cutoff
        accepted = materialize(
            accepted_updates(updates.filter(~is_late), current_tracks)
        )

        max_event_time = from_micros(
            updates.agg(F.unix_micros(F.max("started_at"))).first()[0] or 0
        )
        cutoff = max(cutoff, max_event_time - ALLOWED_DELAY)
        current_tracks = last_by(
            current_tracks.unionByName(accepted), ["user_id"], _ORDER_COLUMNS
        ).filter(F.col("expires_at") > cutoff)
        appends = {UPDATES: accepted, LATE_UPDATES: updates.filter(is_late)}
        store.commit(
            {PLAYING: current_tracks}, appends, {**progress, "forgotten until": cutoff}
        )

    return start(payloads, store, UPDATES, commit_batch, interval=interval)


def playing_now(store: Store, now: datetime) -> DataFrame:
    """Return all accepted updates, flagging each user's latest as `is_live` if it has not expired by `now`."""
    sort_key = F.struct("started_at", "payload_id")
    updates = with_group_totals(
        store.read(UPDATES), ["user_id"], ["payload_id"], {"last": sort_key}, F.max
    )
    return updates.withColumn(
        "is_live", (sort_key == F.col("last")) & (F.col("expires_at") > now)
    ).drop("last")


ship_with_tasks(__name__)

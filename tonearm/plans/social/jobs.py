"""Feedback, follows, pins, feeds, playlists and donations."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonearm.operators.actions import requested_ids
from tonearm.operators.ingest.history import listen_requests
from tonearm.operators.skew import skew_safe_semi_join
from tonearm.operators.social import (
    feedback,
    feeds,
    follows,
    pins,
    playlist_edits,
    playlists,
    supporters,
)
from tonearm.operators.tags import tags_by_recording
from tonearm.plans.datasets import NOW, Datasets
from tonearm.sources.scratch import materialize
from tonearm.sources.store import Store


def current_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current love/hate feedback after applying the full event log."""
    return Datasets(spark, data_dir).feedback


def feedback_summary(spark: SparkSession, data_dir: str, offset: int = 0) -> DataFrame:
    """Count feedback and ratings per user and per recording, with a page of entries skipping the `offset` newest."""
    return feedback.feedback_summary(
        feedback.feedback_entries(Datasets(spark, data_dir).user_actions), offset=offset
    )


def played_track_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's feedback score for every track they played, matched by MSID or MBID and defaulting to 0."""
    data = Datasets(spark, data_dir)
    played = data.listens.selectExpr(
        "user_id", "recording_msid", "nullif(recording_mbid, '') AS recording_mbid"
    )
    return feedback.with_scores(played.distinct(), data.feedback)


def recording_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich recording lookup requests with tags, tag percentiles, and the requesting user's feedback and rating."""
    data = Datasets(spark, data_dir)
    requests = (
        requested_ids(data.user_actions)
        .filter("entity = 'recording'")
        .withColumnRenamed("mbid", "recording_mbid")
    )
    tags = tags_by_recording(
        skew_safe_semi_join(data.tag_percentiles, requests, "recording_mbid")
    )
    return feedback.recording_lookup(
        requests, data.feedback, feedback.current_ratings(data.user_actions), tags
    )


def import_loved_tracks(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge loved tracks from an external service into feedback, publish it, and return a per-user import report."""
    data = Datasets(spark, data_dir, out)
    loved = materialize(feedback.loved_tracks(data.payloads, data.releases))
    merged = Store(spark, out).publish(
        "feedback", feedback.merge_loved_tracks(data.feedback, loved)
    )
    return feedback.loved_tracks_report(loved, data.feedback, merged)


def active_exclusions(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return each user's do-not-recommend list, excluding expired entries."""
    return feedback.active_exclusions(Datasets(spark, data_dir).user_actions, now)


def pin_history(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Return each user's pins with their durations, flagging the current one."""
    return pins.pin_history(Datasets(spark, data_dir).user_actions, now)


def follow_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current follow graph with counts and mutual-follow flags."""
    return follows.follow_graph(Datasets(spark, data_dir).follows)


def following_pins(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """For each user, return the active pins of the users they follow, newest first."""
    data = Datasets(spark, data_dir)
    return pins.following_pins(data.follows, pins.pin_periods(data.user_actions, now))


def following_listen_feeds(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Build each user's brief and full feeds of recent listens from the users they follow."""
    data = Datasets(spark, data_dir)
    return feeds.following_listen_feeds(
        data.follows, data.last_days(feeds.BRIEF_DAYS, now), now
    )


def similar_listen_feed(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Build each user's feed of recent listens from their most similar users."""
    data = Datasets(spark, data_dir)
    return feeds.similar_listen_feed(
        data.similar_users,
        data.accounts,
        data.last_days(feeds.FULL_FEED_DAYS, now),
        now,
    )


def activity_feed(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Build each user's timeline of listens, follows, recommendations, reviews, notifications and pins."""
    data = Datasets(spark, data_dir)
    listens = data.last_days(feeds.BRIEF_DAYS, now)
    return feeds.activity_feed(
        data.user_actions, data.accounts, materialize(data.follows), listens, now
    )


def feed_pages(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Return the requested earlier pages of timelines and listen feeds, applying each request's time bounds."""
    data = Datasets(spark, data_dir)
    following = materialize(data.follows)
    neighbors = data.neighbors_of(listen_requests(data.user_actions))
    return feeds.feed_pages(
        data.user_actions, data.accounts, following, neighbors, data.listens, now
    )


def user_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the playlists each user created, received or collaborates on, with their origin and ordered tracks."""
    data = Datasets(spark, data_dir)
    return playlists.user_playlists(data.playlists, data.accounts)


def apply_playlist_edits(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Replay all inserts, removals, moves and copies, and publish every playlist's final tracks."""
    data = Datasets(spark, data_dir, out)
    items = playlist_edits.apply_playlist_edits(data.playlists, data.user_actions)
    return Store(spark, out).publish("playlist_items", items)


def rotate_weekly_playlists(
    data: Datasets, store: Store, new_playlists: DataFrame
) -> DataFrame:
    """Add `new_playlists` to the store and delete weekly playlists beyond the retention limit, with their tracks.

    The store is initialized from the input table. Returns each weekly playlist's slot and whether it was retained.
    """
    existing = store.read("playlists") if store.has("playlists") else data.playlists
    generated = playlists.generated_playlists(existing, data.accounts)
    new_playlists = existing.limit(0).unionByName(
        new_playlists, allowMissingColumns=True
    )
    accepted = materialize(
        playlists.admitted_playlists(new_playlists, generated, data.accounts)
    )
    retention_status = playlists.apply_retention(generated.unionByName(accepted))
    retained = existing.unionByName(accepted).join(
        retention_status.filter("NOT kept"), "playlist_mbid", "left_anti"
    )
    store.publish("playlists", retained.select(*existing.columns))
    return retention_status.drop("playlist_mbid")


def retain_playlists(
    spark: SparkSession, data_dir: str, weekly_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the latest week of playlists that `weekly_playlists` wrote to `weekly_dir`, retaining two per type."""
    data = Datasets(spark, data_dir, out)
    tracks = Store(spark, weekly_dir).read("weekly_playlist_tracks")
    latest = tracks.filter(F.col("week") == tracks.agg(F.max("week")).scalar())
    return rotate_weekly_playlists(
        data,
        Store(spark, out),
        playlists.build_mix_bot_playlists(latest, data.accounts),
    )


def supporter_leaderboard(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Rank the past year's non-anonymous donors by total and by recency, and flag badge eligibility."""
    data = Datasets(spark, data_dir)
    return supporters.supporter_leaderboard(data.user_actions, data.accounts, now)

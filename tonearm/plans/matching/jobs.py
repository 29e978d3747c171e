"""Jobs for track text matching, streaming service linking and search."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonearm.functions.lists import collect_in_order
from tonearm.operators.actions import filter_valid_actions
from tonearm.operators.ingest import identity
from tonearm.operators.matching import attempts, external, manual, mapping, search
from tonearm.operators.matching.fuzzy import FuzzyMatcher
from tonearm.operators.skew import with_group_totals
from tonearm.plans.datasets import NOW, Datasets
from tonearm.plans.matching.mapping_store import MappingStore
from tonearm.session import map_concurrently, run_concurrently
from tonearm.sources.scratch import materialize
from tonearm.sources.store import Store

UNMATCHED_DAYS = 180
UNIQUE_TEXTS = "unique_texts"
MSID_REDIRECTS = "msid_redirects"


def _backlog(data: Datasets, now: datetime) -> DataFrame:
    return mapping.due_texts(data.track_texts, data.listens, now)


def mapping_backlog(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the track texts that are due for matching, with the reason for each."""
    return _backlog(Datasets(spark, data_dir), now).select(
        "recording_msid", "reason", "listen_count"
    )


def exact_match(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Match due texts to the catalog on normalized names, first with the release name and then without it."""
    data = Datasets(spark, data_dir)
    matched = mapping.exact_match(_backlog(data, now), data.lookup_index)
    return matched.select(
        "recording_msid", "stage", "recording_mbid", "release_mbid", "artist_credit_id"
    )


def match_attempts(
    spark: SparkSession, data_dir: str, now: datetime = NOW, cautious: bool = False
) -> DataFrame:
    """Return the cleaned and shortened variants that the matcher tries for each due text, in order."""
    return attempts.match_attempts(_backlog(Datasets(spark, data_dir), now), cautious)


def _fuzzy_inputs(data: Datasets, now: datetime, cautious: bool) -> list:
    """Return the matcher and the match attempts for due texts. They are independent, so are built concurrently."""
    published_matcher = None if cautious else data.published_matcher
    return run_concurrently(
        data.spark,
        lambda: published_matcher or FuzzyMatcher.build(data.lookup_index, cautious),
        lambda: materialize(attempts.match_attempts(_backlog(data, now), cautious)),
    )


def fuzzy_match(
    spark: SparkSession, data_dir: str, now: datetime = NOW, cautious: bool = False
) -> DataFrame:
    """Match due texts to catalog recordings, tolerating typos and extra text. Matches are graded by edit distance."""
    matcher, due_attempts = _fuzzy_inputs(Datasets(spark, data_dir), now, cautious)
    return matcher.match(due_attempts)


def explain_fuzzy_match(
    spark: SparkSession, data_dir: str, now: datetime = NOW, cautious: bool = False
) -> DataFrame:
    """Explain `fuzzy_match` results by listing each attempt with its best candidate and per-field edit distances."""
    matcher, due_attempts = _fuzzy_inputs(Datasets(spark, data_dir), now, cautious)
    return matcher.explain(due_attempts)


def match_all_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rematch all track texts, also using release names, and flag results that differ from the stored match."""
    data = Datasets(spark, data_dir)
    stored_matches = data.track_texts.selectExpr(
        "recording_msid", "recording_mbid AS stored_mbid"
    )
    matcher = mapping.Matcher(data.lookup_index, data.published_matcher)
    matched = matcher.match(data.track_texts).join(stored_matches, "recording_msid")
    return matched.withColumn("differs", F.expr("NOT recording_mbid <=> stored_mbid"))


def update_mapping(
    spark: SparkSession, data_dir: str, out: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Run exact then fuzzy matching on the backlog, store the results with retry times, and return the updated rows."""
    mapping_store = MappingStore(Datasets(spark, data_dir, out), out)
    mapping_store.update_all(now)
    return (
        mapping_store.tried().filter(F.col("last_updated") == now).drop("times_tried")
    )


def match_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of stored matches by quality tier, and the overall match rate."""
    return mapping.summarize_match_quality(Datasets(spark, data_dir).track_texts)


def consensus_mappings(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the consensus recording for each track text, based on users' manual matches."""
    matches = manual.manual_matches(Datasets(spark, data_dir, out).user_actions)
    return Store(spark, out).publish(
        "consensus_mappings", manual.consensus_mappings(matches)
    )


def backfill_track_references(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish feedback, pins and recommendations with recording IDs backfilled, and return them with track names."""
    data = Datasets(spark, data_dir, out)
    actions = Store(spark, out).publish(
        "track_actions", manual.backfill_track_ids(data.user_actions, data.track_texts)
    )
    tracks = actions.selectExpr(
        "action_id", "kind", "recording_msid", "mbid AS recording_mbid", "was_filled"
    )
    return manual.with_track_names(
        tracks, data.recordings, data.track_texts, data.published(MSID_REDIRECTS)
    )


def deduplicate_track_texts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish deduplicated track texts and redirects for duplicate MSIDs, then resolve every MSID through both tables.

    Redirects from previous runs are retained and repointed if their target has since been merged, to avoid chains.
    """
    texts = Datasets(spark, data_dir, out).track_texts
    store = Store(spark, out)
    mapped_texts = materialize(
        identity.with_originals(
            texts.select("recording_msid", *identity.TEXT_FIELDS, "submitted")
        )
    )
    redirects = mapped_texts.filter("recording_msid <> original_msid").select(
        "recording_msid", "original_msid"
    )
    if store.has(MSID_REDIRECTS):
        previous_redirects = store.read(MSID_REDIRECTS).join(
            mapped_texts, "recording_msid", "left_anti"
        )
        redirects = redirects.unionByName(
            identity.follow_redirects(previous_redirects, redirects, "original_msid")
        )
    unique_texts = mapped_texts.filter("recording_msid = original_msid").drop(
        "original_msid"
    )
    store.commit(replace={UNIQUE_TEXTS: unique_texts, MSID_REDIRECTS: redirects})

    msids = texts.selectExpr("recording_msid", "recording_msid AS original_msid")
    resolved = identity.follow_redirects(
        msids, store.read(MSID_REDIRECTS), "original_msid"
    )
    with_counts = with_group_totals(
        resolved, ["original_msid"], ["recording_msid"], {"msid_count": F.lit(1)}
    )
    originals = store.read(UNIQUE_TEXTS).withColumnRenamed(
        "recording_msid", "original_msid"
    )
    return with_counts.join(originals, "original_msid").selectExpr(
        *msids.columns,
        "recording_msid <> original_msid AS is_redirect",
        *originals.columns[1:],
        "msid_count"
    )


def unmatched_report(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    days: int = UNMATCHED_DAYS,
) -> DataFrame:
    """Publish one document per user listing their most played tracks that have no catalog match."""
    data = Datasets(spark, data_dir, out)
    report = manual.unmatched_report(data.recent_listens(days), data.user_actions)
    tracks_agg = collect_in_order(
        F.struct(*report.drop("user_id").columns), "position"
    ).alias("tracks")
    documents = Store(spark, out).publish(
        "unmatched_tracks", report.groupBy("user_id").agg(tracks_agg), days=days
    )
    return documents.selectExpr("user_id", "inline(tracks)")


def load_albums(store: Store, payloads: DataFrame) -> DataFrame:
    """Upsert a batch of album payloads into the store, quarantine invalid ones, and return all stored tracks."""
    parsed = materialize(external.parse_albums(payloads))
    merged = external.merge_albums(
        parsed,
        {name: store.read(name) for name in external.ENTITY_KEYS if store.has(name)},
    )
    tables = dict(
        zip(merged, map_concurrently(store.spark, materialize, merged.values()))
    )
    tables["album_artists"] = external.artist_links(tables["albums"], "album_id")
    tables["track_artists"] = external.artist_links(tables["tracks"], "track_id")
    invalid_payloads = payloads.join(
        parsed.filter("service IS NULL"), "payload_id", "left_semi"
    )
    if store.has("unusable_albums"):
        invalid_payloads = invalid_payloads.join(
            store.read("unusable_albums"), "payload_id", "left_anti"
        )
    store.commit(replace=tables, append={"unusable_albums": invalid_payloads})
    return external.external_tracks(*map(store.read, external.ENTITY_KEYS))


def load_external_albums(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Normalize streaming service album documents into album, track, artist and link tables."""
    return load_albums(Store(spark, out), Datasets(spark, data_dir).payloads)


def _publish_track_index(data: Datasets, store: Store) -> DataFrame:
    return store.publish(
        "track_index", external.track_index(load_albums(store, data.payloads))
    )


def match_external_tracks(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the external track index and look up track IDs for every released recording, best match first."""
    data = Datasets(spark, data_dir, out)
    recording_names, track_index = run_concurrently(
        spark,
        lambda: materialize(
            external.recording_names(
                data.recording_redirects, data.recordings, data.releases
            )
        ),
        lambda: _publish_track_index(data, Store(spark, out)),
    )
    return external.find_tracks(recording_names, "recording_mbid", track_index)


def match_external_texts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Look up external track IDs for every track text by name, so that unmatched listens are also playable."""
    data = Datasets(spark, data_dir, out)
    return external.find_tracks(
        data.track_texts,
        "recording_msid",
        _publish_track_index(data, Store(spark, out)),
    )


def search_recordings(
    spark: SparkSession, data_dir: str, stop_words: Sequence[str] = ()
) -> DataFrame:
    """Return the ten most similar songs in the canonical catalog for each recording search."""
    data = Datasets(spark, data_dir)
    return search.search_recordings(
        data.user_actions, data.song_index, stop_words=stop_words
    )


def search_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fuzzy name matches for each user search, with each result's taste similarity to the searcher."""
    data = Datasets(spark, data_dir)
    neighbors = data.neighbors_of(filter_valid_actions(data.user_actions, "find_user"))
    return search.search_users(data.user_actions, data.accounts, neighbors)


def search_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fuzzy name or description matches for each playlist search, among playlists visible to the searcher."""
    data = Datasets(spark, data_dir)
    return search.search_playlists(data.user_actions, data.playlists, data.accounts)

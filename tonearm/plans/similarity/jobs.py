"""Jobs for sessionization, item similarity graphs and user similarity."""

from collections.abc import Sequence
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonearm.functions.times import utc
from tonearm.operators.rows import union_with_label, union_all, upsert
from tonearm.operators.similarity import cooccurrence, items, sessions, users
from tonearm.operators.similarity.items import SessionSimilarityConfig
from tonearm.plans.datasets import NOW, SEED, SIMILAR_USERS, TASTE_DAYS, Datasets
from tonearm.session import map_concurrently
from tonearm.sources.formats import JSON_LINES, Output
from tonearm.sources.scratch import materialize
from tonearm.sources.store import Store

SESSION_DAYS = 7500
HISTORY_SHARDS = 2
EDGE_SCORES = "edge_scores"

# Each run is (session gap, exclusive ingestion time cutoff). In order: a snapshot of the graph at the start of the
# year, an experiment with a longer session gap, and a refresh of the first run with no cutoff.
SIMILARITY_RUNS = ((300, utc(NOW.year)), (900, None), (300, None))


def listen_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's listening history and flag skipped plays."""
    data = Datasets(spark, data_dir)
    return sessions.listen_sessions(data.listens, data.recordings, data.track_texts)


def similar_recordings(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    now: datetime = NOW,
    days: int = SESSION_DAYS,
    **overrides: int,
) -> DataFrame:
    """Publish the session co-occurrence graph of recordings. `overrides` are fields of `SessionSimilarityConfig`."""
    data = Datasets(spark, data_dir, out)
    config = SessionSimilarityConfig(**overrides)
    edges = items.similar_recordings(data.last_days(days, now), data.recordings, config)
    return Store(spark, out).publish(
        "similar_recordings", edges, until=now, days=days, **asdict(config)
    )


def similar_artists(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    now: datetime = NOW,
    days: int = SESSION_DAYS,
    **overrides: int,
) -> DataFrame:
    """Publish the session co-occurrence graph of artists. `overrides` are fields of `SessionSimilarityConfig`."""
    data = Datasets(spark, data_dir, out)
    config = SessionSimilarityConfig(**overrides)
    edges = items.similar_artists(data.last_days(days, now), data.recordings, config)
    return Store(spark, out).publish(
        "similar_artists", edges, until=now, days=days, **asdict(config)
    )


def history_similar_recordings(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    shards: int = HISTORY_SHARDS,
    **overrides: int,
) -> DataFrame:
    """Publish recording similarity over the full historical corpus, sharded by user.

    Each shard is committed with its configuration, so a restart reprocesses only unfinished shards. The threshold
    and limit are applied after merging, which makes the result independent of the number of shards.
    """
    data = Datasets(spark, data_dir, out)
    store = Store(spark, out)
    config = SessionSimilarityConfig(**overrides)
    run_params = {"shards": shards, **asdict(config)}
    pending_shards = [
        shard
        for shard in range(shards)
        if store.properties.get(f"finished shard {shard}") != run_params
    ]
    # Parse the corpus once and partition it by shard, so that each shard reads only its own listens.
    sharded = data.history.withColumn(
        "shard", F.pmod(F.xxhash64("user_id"), F.lit(shards))
    )
    partitioned_output = Output(
        sharded.filter(F.col("shard").isin(pending_shards)), partition_by=["shard"]
    )
    history = Store(spark).publish("history", partitioned_output)

    def process_shard(shard: int) -> None:
        members = items.recording_members(
            history.filter(F.col("shard") == shard), data.recordings, config
        )
        contributions, long_sessions = cooccurrence.partial_contributions(
            members, config.recording_rule
        )
        tables = {
            f"contributions_{shard}": contributions,
            f"long_sessions_{shard}": long_sessions,
        }
        store.commit(replace=tables, properties={f"finished shard {shard}": run_params})

    def read_all_shards(table: str) -> DataFrame:
        return union_all(store.read(f"{table}_{shard}") for shard in range(shards))

    map_concurrently(spark, process_shard, pending_shards)
    merged = cooccurrence.merge_contributions(
        read_all_shards("contributions"),
        read_all_shards("long_sessions"),
        config.recording_rule,
    )
    name = "history_similar_recordings"
    reset_markers = {f"finished shard {shard}": None for shard in range(shards)}
    store.commit(
        replace={name: items.strongest_edges(merged, config)},
        properties={name: run_params, **reset_markers},
    )
    return store.read(name)


def merge_edge_scores(
    store: Store, edges: DataFrame, algorithm: str, run_no: int
) -> DataFrame:
    """Upsert one algorithm's scores for `edges` into the stored edge table, leaving all other scores unchanged."""
    scores = edges.select(
        "mbid0",
        "mbid1",
        F.lit(algorithm).alias("algorithm"),
        "score",
        F.lit(run_no).alias("run_no"),
    )
    if store.has(EDGE_SCORES):
        scores = upsert(
            store.read(EDGE_SCORES), scores, ["mbid0", "mbid1", "algorithm"]
        )
    return store.publish(EDGE_SCORES, scores)


def merge_similarity_runs(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    runs: Sequence[tuple[int, datetime | None]] = SIMILARITY_RUNS,
    now: datetime = NOW,
) -> DataFrame:
    """Upsert the results of `runs` in order into one recording edge table, with separate scores per session gap."""
    data = Datasets(spark, data_dir, out)
    store = Store(spark, out)
    graphs = items.similar_recordings_per_run(
        data.last_days(SESSION_DAYS, now),
        data.recordings,
        [
            (
                F.col("created") < cutoff if cutoff else F.lit(True),
                SessionSimilarityConfig(gap),
            )
            for gap, cutoff in runs
        ],
    )
    for run_no, ((gap, _), edges) in enumerate(zip(runs, graphs), start=1):
        merge_edge_scores(store, edges, f"session_{gap}", run_no)
    return store.read(EDGE_SCORES)


def neighbors_by_algorithm(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    recording_mbids: Sequence[str] | None = None,
    algorithm: str | None = None,
    count: int = items.NEIGHBORS,
) -> DataFrame:
    """Return the nearest neighbors per recording and algorithm from the edge table in `out`.

    `recording_mbids` and `algorithm` optionally filter the result. Listens are read only if the store has no edge
    table yet, in which case it is built with `merge_similarity_runs`.
    """
    data = Datasets(spark, data_dir, out)
    edges = data.published(EDGE_SCORES)
    directed = items.both_ways(
        merge_similarity_runs(spark, data_dir, out) if edges is None else edges,
        "algorithm",
    )
    if algorithm is not None:
        directed = directed.filter(F.col("algorithm") == algorithm)
    if recording_mbids is not None:
        directed = directed.filter(F.col("mbid").isin(list(recording_mbids)))
    return items.resolved_neighbors(directed, data.recordings, count)


def similar_item_neighbors(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the 100 nearest neighbors of each recording and artist, with their names."""
    data = Datasets(spark, data_dir)
    graphs = {
        "recording": (items.similar_recordings, data.recordings),
        "artist": (items.similar_artists, data.artists),
    }

    def compute_neighbors(entity: str) -> DataFrame:
        build_graph, table = graphs[entity]
        edges = build_graph(
            data.last_days(SESSION_DAYS, now),
            data.recordings,
            SessionSimilarityConfig(),
        )
        return items.neighbors(edges, table.select(f"{entity}_mbid", "name"))

    return union_with_label(
        "entity", dict(zip(graphs, map_concurrently(spark, compute_neighbors, graphs)))
    )


def similar_users(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish each active user's 25 nearest neighbors by play count correlation over the last year."""
    neighbors = Datasets(spark, data_dir, out, afresh=True).similar_users
    return Store(spark, out).publish(SIMILAR_USERS, neighbors, days=TASTE_DAYS)


def similar_users_approx(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Approximate `similar_users` when there are too many users to compare all pairs.

    Similarity scores are exact, but a few neighbors may be missed.
    """
    return users.similar_users_approx(
        users.Tastes(Datasets(spark, data_dir).recent_listens(TASTE_DAYS)), seed
    )


def top_similar_user_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 most similar user pairs sitewide."""
    data = Datasets(spark, data_dir)
    return users.top_user_pairs(data.similar_users, data.accounts)


def compilation_relations(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish artist and artist credit co-occurrence on compilations as JSON Lines. Return the artist relations."""
    data = Datasets(spark, data_dir, out)
    store = Store(spark, out)
    credits_df = materialize(
        items.compilation_credits(data.releases, data.recordings, data.artists)
    )
    builders = {
        "artist_relations": items.artist_relations,
        "credit_relations": items.credit_relations,
    }
    map_concurrently(
        spark,
        lambda name: store.publish(
            name, Output(builders[name](credits_df), JSON_LINES)
        ),
        builders,
    )
    return store.read("artist_relations")


def compilation_credit_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full artist credits that co-occur on more than one compilation."""
    data = Datasets(spark, data_dir)
    return items.credit_relations(
        items.compilation_credits(data.releases, data.recordings, data.artists)
    )

"""Graphs of recordings and artists that are played in the same sessions or appear on the same compilations."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.functions.catalog_fields import (
    VARIOUS_ARTISTS,
    credited_ids,
    credits,
    track_recordings,
)
from tonearm.operators.catalog.resolution import current_rows
from tonearm.operators.ranking import top_k
from tonearm.operators.similarity.cooccurrence import PairScoringRule, score_pairs
from tonearm.operators.similarity.sessions import (
    SESSION_GAP,
    SKIP_SECONDS,
    collapse_plays,
    completed_plays,
    duration,
)
from tonearm.operators.skew import lookup
from tonearm.session import map_concurrently
from tonearm.sources.scratch import materialize

# Artists in a credit count as featured starting at the first entry with one of these join phrases.
FEATURING_PHRASES = (
    "feat.",
    "ft.",
    "featuring",
    "duet with",
    "ｆｅａｔ.",
    "ｆｅａｔｕｒｉｎｇ",
    "συμμ.",
    "συμμετέχει",
)
FEATURED_WEIGHT = 0.25
NEIGHBORS = 100

# Each shared compilation scores 2, so a pair needs at least two to exceed the threshold.
COMPILATION_RULE = PairScoringRule(cap=2, threshold=2)


@dataclass(frozen=True)
class SessionSimilarityConfig:
    """Settings for session-based similarity.

    Each user contributes at most `cap` to a pair's score. An edge is kept if its score exceeds `threshold` and ranks
    in the top `limit` for its smaller id, including ties. `gap` and `skip` are sessionization thresholds in seconds.
    """

    gap: int = SESSION_GAP
    skip: int = SKIP_SECONDS
    cap: int = 5
    threshold: int = 10
    limit: int = 100

    @property
    def recording_rule(self) -> PairScoringRule:
        """Rule that pairs only recordings with no artist in common, so same-album pairs do not dominate."""
        return PairScoringRule(
            self.cap, self.threshold, "NOT arrays_overlap(a.credit, b.credit)"
        )

    @property
    def artist_rule(self) -> PairScoringRule:
        """Rule that pairs only artists from different artist credits."""
        return PairScoringRule(self.cap, self.threshold, "a.credit <> b.credit")


def _session_members(completed: DataFrame, item: str, amount: str) -> DataFrame:
    """Sum `amount` per session item and day. Plays are already partitioned by user and day, so this needs no shuffle."""
    basket_items = completed.selectExpr(
        "user_id AS owner",
        "day",
        "session_no AS basket",
        f"{item} AS item",
        "credit",
        f"{amount} AS amount",
    )
    return basket_items.groupBy("owner", "day", "basket", "item", "credit").agg(
        F.sum("amount").alias("amount")
    )


def _recording_plays(
    listens: DataFrame, recordings: DataFrame, copies: Column | None = None
) -> DataFrame:
    mapped = listens.filter("recording_mbid <> ''")
    # This join's shuffle co-locates duplicate plays, so aggregating them needs no extra shuffle.
    with_length = mapped.join(
        recordings.select("recording_mbid", "length_ms"), "recording_mbid", "left"
    )
    credit = F.array_compact("artist_credit_mbids").alias("credit")
    return collapse_plays(
        with_length,
        "recording_mbid",
        credit,
        duration("length_ms").alias("duration"),
        copies=copies,
    )


def _completed_recordings(
    plays: DataFrame, settings: SessionSimilarityConfig
) -> DataFrame:
    completed = completed_plays(
        plays, ["recording_mbid", "credit"], settings.gap, settings.skip
    )
    return _session_members(
        completed.filter("credit IS NOT NULL"), "recording_mbid", "copies"
    )


def recording_members(
    listens: DataFrame, recordings: DataFrame, settings: SessionSimilarityConfig
) -> DataFrame:
    """Return each session's completed recordings. Listens without artists are used only for sessionization."""
    return _completed_recordings(_recording_plays(listens, recordings), settings)


def strongest_edges(
    scored_pairs: DataFrame, settings: SessionSimilarityConfig
) -> DataFrame:
    """Convert scored pairs to edges (`mbid0 < mbid1`) with integer scores, then apply the threshold and limit."""
    edges = scored_pairs.selectExpr(
        "item0 AS mbid0",
        "item1 AS mbid1",
        "floor(score) AS score",
        "owner_count AS user_count",
    )
    above_threshold = edges.filter(F.col("score") > settings.threshold)
    return top_k(
        above_threshold, ["mbid0"], [F.desc("score")], settings.limit, ties=True
    ).drop("rank")


def _recording_graph(plays: DataFrame, settings: SessionSimilarityConfig) -> DataFrame:
    scored_pairs = score_pairs(
        _completed_recordings(plays, settings), settings.recording_rule
    )
    return strongest_edges(scored_pairs, settings).drop("user_count")


def similar_recordings(
    listens: DataFrame, recordings: DataFrame, settings: SessionSimilarityConfig
) -> DataFrame:
    """Build the recording similarity graph from session co-occurrence."""
    return _recording_graph(_recording_plays(listens, recordings), settings)


def similar_recordings_per_run(
    listens: DataFrame,
    recordings: DataFrame,
    runs: Sequence[tuple[Column, SessionSimilarityConfig]],
) -> list[DataFrame]:
    """Materialize a `similar_recordings` graph for each (listen filter, settings) pair in `runs`.

    The listens are read and joined to the catalog once for all runs.
    """
    plays = materialize(
        _recording_plays(
            listens,
            recordings,
            F.array(*(F.count_if(condition) for condition, _ in runs)),
        )
    )

    def build_graph(run_index: int) -> DataFrame:
        run_plays = plays.withColumn("copies", F.col("copies")[run_index]).filter(
            "copies > 0"
        )
        return materialize(_recording_graph(run_plays, runs[run_index][1]))

    return map_concurrently(listens.sparkSession, build_graph, range(len(runs)))


def _explode_artist_credits(plays: DataFrame) -> DataFrame:
    return plays.selectExpr("*", "posexplode(credit) AS (place, artist_mbid)")


def similar_artists(
    listens: DataFrame,
    recordings: DataFrame,
    settings: SessionSimilarityConfig,
    expand_after_sessions: bool = False,
) -> DataFrame:
    """Build the artist similarity graph from session co-occurrence, down-weighting featured artists.

    By default each credited artist is a separate play, so all but the last artist of a track appear skipped. With
    `expand_after_sessions`, skips are detected per track and all artists of a completed track count.
    """
    featuring_flags = F.transform(
        credits(), lambda entry: entry["join_phrase"].isin(*FEATURING_PHRASES)
    )
    catalog = recordings.select(
        "recording_mbid",
        duration("length_ms").alias("duration"),
        credited_ids().alias("credit"),
        (F.nullifzero(F.array_position(featuring_flags, True)) - 1).alias(
            "featured_from"
        ),
    )
    matched = listens.filter("recording_mbid <> '' AND artist_credit_id IS NOT NULL")
    plays = collapse_plays(matched.join(catalog, "recording_mbid"), *catalog.columns)
    gap, skip = settings.gap, settings.skip
    if expand_after_sessions:
        completed = _explode_artist_credits(
            completed_plays(plays, ["recording_mbid"], gap, skip)
        )
    else:
        completed = completed_plays(
            _explode_artist_credits(plays), ["recording_mbid", "place"], gap, skip
        )
    members = _session_members(
        completed,
        "artist_mbid",
        f"copies * if(place >= featured_from, {FEATURED_WEIGHT}D, 1)",
    )
    return strongest_edges(score_pairs(members, settings.artist_rule), settings).drop(
        "user_count"
    )


def both_ways(edges: DataFrame, *carried: str) -> DataFrame:
    """Expand each undirected edge into two directed edges, passing through the `carried` columns."""
    return edges.selectExpr(
        "stack(2, mbid0, mbid1, mbid1, mbid0) AS (mbid, neighbor_mbid)",
        "score",
        *carried,
    )


def neighbors(edges: DataFrame, names: DataFrame, size: int = NEIGHBORS) -> DataFrame:
    """Return each item's top neighbors by score. `names` is an (id, name) lookup; unmatched neighbors get a null name."""
    return (
        top_k(both_ways(edges), ["mbid"], [F.desc("score"), "neighbor_mbid"], size)
        .join(names.toDF("neighbor_mbid", "neighbor_name"), "neighbor_mbid", "left")
        .select("mbid", "rank", "neighbor_mbid", "neighbor_name", "score")
    )


def resolved_neighbors(
    directed_edges: DataFrame, recordings: DataFrame, size: int = NEIGHBORS
) -> DataFrame:
    """Return each recording's top neighbors per `algorithm`, resolving merged recordings to current ids and names."""
    top_neighbors = top_k(
        directed_edges, ["algorithm", "mbid"], [F.desc("score"), "neighbor_mbid"], size
    )
    resolved_cols = ["resolved_mbid", "neighbor_name", "artist_credit_name"]
    resolved = current_rows(
        recordings, "recording_mbid", "name", "artist_credit_name"
    ).toDF("neighbor_mbid", *resolved_cols)
    enriched = lookup(top_neighbors, resolved, "neighbor_mbid")
    return enriched.select(
        "algorithm", "mbid", "rank", "neighbor_mbid", "score", *resolved_cols
    )


def compilation_credits(
    releases: DataFrame, recordings: DataFrame, artists: DataFrame
) -> DataFrame:
    """Return the artists credited on each various-artists release, excluding placeholder and unknown artists."""
    tracks = releases.filter(F.col("artist_credit_name") == VARIOUS_ARTISTS).select(
        "release_mbid",
        F.explode(F.array_distinct(track_recordings())).alias("recording_mbid"),
    )
    return (
        tracks.join(recordings, "recording_mbid")
        .select(
            "release_mbid",
            "artist_credit_id",
            "artist_credit_name",
            F.explode(credited_ids()).alias("artist_mbid"),
        )
        .join(
            artists.filter("NOT is_placeholder").select("artist_mbid", "name"),
            "artist_mbid",
        )
    )


def _relations(credited: DataFrame, item: str, name: str, id_prefix: str) -> DataFrame:
    members = credited.selectExpr("release_mbid AS owner", f"{item} AS item").distinct()
    scored_pairs = score_pairs(
        members.selectExpr("*", "0 AS basket", "1 AS amount", "0 AS credit"),
        COMPILATION_RULE,
    )
    names = credited.groupBy(item).agg(F.min(name))
    for side in "01":
        scored_pairs = lookup(
            scored_pairs,
            names.toDF(f"item{side}", f"name{side}"),
            f"item{side}",
            "inner",
        )
    return scored_pairs.selectExpr(
        f"item0 AS {id_prefix}0",
        f"item1 AS {id_prefix}1",
        "name0",
        "name1",
        "bigint(score) AS score",
    )


def artist_relations(credited: DataFrame) -> DataFrame:
    """Score artist pairs that share at least two compilations, given the output of `compilation_credits`."""
    return _relations(credited, "artist_mbid", "name", "mbid")


def credit_relations(credited: DataFrame) -> DataFrame:
    """Score artist credit pairs that share at least two compilations, given the output of `compilation_credits`."""
    return _relations(
        credited, "artist_credit_id", "artist_credit_name", "artist_credit_id"
    )

"""Playlist membership, and the creation and retention of generated playlists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.functions.ids import uuid_from_digest
from tonearm.functions.lists import elements
from tonearm.operators.ranking import number_rows
from tonearm.operators.recommend.playlists import MIX_BOT, as_playlists
from tonearm.operators.rows import union_with_label
from tonearm.operators.skew import with_group_totals

WEEKLY_PLAYLIST_RETENTION_COUNT = 2

_SERIES_KEYS = ["created_for_id", "mix_type"]


def playlist_members(playlists: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each playlist's creator, recipient and collaborators, labeled by `relation`."""
    playlist_columns = ["playlist_id", "created", "is_public"]
    collaborators = playlists.selectExpr(
        *playlist_columns, "explode(array_distinct(collaborators)) AS user_name"
    )
    relations = {
        "creator": playlists.selectExpr("creator_id AS user_id", *playlist_columns),
        "created_for": playlists.selectExpr(
            "created_for_id AS user_id", *playlist_columns
        ).filter("user_id IS NOT NULL"),
        "collaborator": collaborators.join(
            accounts.select("user_id", "user_name"), "user_name"
        ).drop("user_name"),
    }
    return union_with_label("relation", relations)


def user_playlists(playlists: DataFrame, accounts: DataFrame) -> DataFrame:
    """Rank playlists newest first per user and relation, adding tracks, copy source, and total and public counts."""
    group_keys = ["user_id", "relation"]
    members = playlist_members(playlists, accounts).join(
        accounts, "user_id", "left_semi"
    )
    ranked = number_rows(
        members, group_keys, [F.desc("created"), F.desc("playlist_id")], "rank"
    )
    totals = {"total_count": F.lit(1), "public_count": F.col("is_public").cast("int")}
    copy_sources = playlists.selectExpr(
        "playlist_id AS copied_from_id", "playlist_mbid AS copied_from_mbid"
    )
    details = playlists.join(copy_sources, "copied_from_id", "left").select(
        "playlist_id",
        "name",
        "copied_from_mbid",
        elements("recording_mbids").alias("recording_mbids"),
    )
    return (
        with_group_totals(ranked, group_keys, ["playlist_id"], totals)
        .join(details, "playlist_id")
        .selectExpr(
            *group_keys,
            "playlist_id",
            "int(rank)",
            "name",
            "is_public",
            "copied_from_mbid",
            "recording_mbids",
            *totals
        )
    )


def generated_playlists(playlists: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the weekly playlists that the mix bot generated for users."""
    bot = accounts.filter(F.col("user_name") == MIX_BOT).selectExpr(
        "user_id AS creator_id"
    )
    return (
        playlists.dropna(subset=_SERIES_KEYS)
        .join(bot, "creator_id", "left_semi")
        .select(*playlists.columns)
    )


def build_mix_bot_playlists(weekly_tracks: DataFrame, accounts: DataFrame) -> DataFrame:
    """Build mix bot playlists from the selected tracks, with deterministic ids based on user, mix type and week."""
    playlist_keys = ["user_id", "mix_type", "week"]
    return as_playlists(weekly_tracks, playlist_keys).select(
        F.shiftrightunsigned(F.xxhash64(*playlist_keys), 1).alias("playlist_id"),
        uuid_from_digest(F.unhex(F.sha2(F.concat_ws(" ", *playlist_keys), 256))).alias(
            "playlist_mbid"
        ),
        accounts.filter(F.col("user_name") == MIX_BOT)
        .select("user_id")
        .scalar()
        .alias("creator_id"),
        F.expr("concat('Weekly ', mix_type, ' of ', week) AS name"),
        F.lit(True).alias("is_public"),
        F.col("week").cast("timestamp").alias("created"),
        F.col("user_id").alias("created_for_id"),
        "mix_type",
        "recording_mbids",
    )


def admitted_playlists(
    candidates: DataFrame, existing: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return the candidate weekly playlists that are not stored yet and whose recipient still exists."""
    eligible = candidates.join(
        accounts.selectExpr("user_id AS created_for_id"), "created_for_id", "left_semi"
    )
    return eligible.join(
        existing.select("playlist_mbid"), "playlist_mbid", "left_anti"
    ).select(*candidates.columns)


def apply_retention(
    playlists: DataFrame, retention_count: int = WEEKLY_PLAYLIST_RETENTION_COUNT
) -> DataFrame:
    """Rank playlists per user and mix type, flagging the newest `retention_count` and ties on `created` as `kept`."""
    metadata = playlists.select(
        *_SERIES_KEYS, "playlist_id", "playlist_mbid", "created"
    )
    ranked = number_rows(
        metadata,
        _SERIES_KEYS,
        [F.desc("created"), F.asc_nulls_last("playlist_id"), "playlist_mbid"],
        "slot",
    )
    cutoffs = ranked.filter(F.col("slot") == retention_count).selectExpr(
        *_SERIES_KEYS, "created AS cutoff"
    )
    return ranked.join(cutoffs, _SERIES_KEYS, "left").selectExpr(
        *_SERIES_KEYS,
        "int(slot)",
        "playlist_id",
        "playlist_mbid",
        "created",
        "cutoff IS NULL OR created >= cutoff AS kept"
    )

"""Validation rules and query helpers for the user action log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.functions.lists import elements
from tonearm.operators.rows import last_by

ACTION_ORDER = ("created", "action_id")
DEFAULT_PAGE_SIZE = 25
MAX_PAGE_SIZE = 1000


def _has(*columns: str) -> str:
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


_TRACK_PREDICATE = "(recording_msid IS NOT NULL OR mbid IS NOT NULL)"
_EXCLUSION_PREDICATE = (
    f"{_has('mbid')} AND label IN ('artist', 'release', 'release_group', 'recording')"
)
_BAND_PREDICATE = _has("band_low", "band_high", "item_count")

# SQL validation predicate for each action kind. Actions that fail validation are ignored.
VALIDATION_RULES = {
    "feedback": f"{_TRACK_PREDICATE} AND score IN (-1, 0, 1)",
    "rate": f"{_has('mbid')} AND label IN ('like', 'love', 'dislike', 'hate', 'bad_recommendation')",
    "unrate": _has("mbid"),
    "exclude": _EXCLUSION_PREDICATE,
    "unexclude": _EXCLUSION_PREDICATE,
    "pin": _TRACK_PREDICATE,
    "unpin": "true",
    "follow": _has("other_user_id"),
    "unfollow": _has("other_user_id"),
    "map_text": _has("recording_msid", "mbid"),
    "delete_listen": _has("recording_msid", "at_time"),
    "purge_listens": "true",
    "export_data": "true",
    "recommend": _TRACK_PREDICATE,
    "recommend_to": _TRACK_PREDICATE,
    "review": _has("mbid"),
    "notify": "true",
    "hide": _has("ref_action_id"),
    "unhide": _has("ref_action_id"),
    "playlist_add": _has("playlist_id"),
    "playlist_copy": _has("playlist_id"),
    "playlist_remove": _has("playlist_id", "item_offset", "item_count"),
    "playlist_move": _has("playlist_id", "item_offset", "item_count", "item_target"),
    "donate": _has("payment.amount_cents", "payment.fee_cents", "payment.currency"),
    "get_listens": _has("other_user_id"),
    "get_top_artists": _has("other_user_id", "label"),
    "lookup": "label IN ('artist', 'release', 'recording')",
    "find_user": _has("body"),
    "find_playlist": _has("body"),
    "find_recording": _has("body"),
    "find_color": "length(label) = 6 AND label RLIKE '[0-9a-fA-F]{6}'",
    "tag_radio": f"{_BAND_PREDICATE} AND label IN ('and', 'or')",
    "artist_radio": f"{_BAND_PREDICATE} AND {_has('mbid', 'item_target')} AND label IN ('easy', 'medium', 'hard')",
}


def filter_valid_actions(actions: DataFrame, *kinds: str) -> DataFrame:
    """Return the actions of the given kinds that pass validation."""
    return actions.filter(
        " OR ".join(f"(kind = '{kind}' AND {VALIDATION_RULES[kind]})" for kind in kinds)
    )


def get_active_actions(
    actions: DataFrame,
    set_kind: str,
    unset_kind: str,
    key_cols: Sequence[str],
    value_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the latest valid `set_kind` action per user and `key_cols`, unless a later `unset_kind` reverted it."""
    toggles = filter_valid_actions(actions, set_kind, unset_kind).select(
        "user_id", *key_cols, *value_cols, *ACTION_ORDER, "kind"
    )
    return (
        last_by(toggles, ["user_id", *key_cols], ACTION_ORDER)
        .filter(F.col("kind") == set_kind)
        .drop("kind")
    )


def requested_ids(actions: DataFrame) -> DataFrame:
    """Explode bulk lookups into one row per requested ID: `action_id`, `user_id`, `entity`, `position` and `mbid`."""
    entries = F.posexplode(elements("entries")).alias("position", "mbid")
    return filter_valid_actions(actions, "lookup").select(
        "action_id", "user_id", F.col("label").alias("entity"), entries
    )


def newest_first() -> list[Column]:
    """Return sort expressions that put actions in reverse chronological order."""
    return [F.desc(column) for column in ACTION_ORDER]


def page_size() -> Column:
    """Return the requested page size, defaulting to `DEFAULT_PAGE_SIZE` and capped at `MAX_PAGE_SIZE`."""
    return F.expr(f"least(coalesce(item_count, {DEFAULT_PAGE_SIZE}), {MAX_PAGE_SIZE})")

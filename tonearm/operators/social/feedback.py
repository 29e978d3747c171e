"""User feedback: loves, hates, ratings and recommendation exclusions."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.functions.catalog_fields import release_tracks
from tonearm.functions.ids import is_uuid
from tonearm.functions.json_values import (
    as_integer_or_digits,
    as_list,
    as_object,
    as_string,
    is_blank,
    parse_object,
)
from tonearm.functions.lists import collect_in_order, or_empty
from tonearm.operators.actions import (
    ACTION_ORDER,
    DEFAULT_PAGE_SIZE,
    newest_first,
    filter_valid_actions,
    get_active_actions,
)
from tonearm.operators.ranking import top_k_with_totals
from tonearm.operators.rows import (
    with_columns_evaluated_once,
    union_with_label,
    last_by,
)
from tonearm.operators.skew import lookup, with_group_totals

_MAX_EPOCH_SECONDS = 253_402_300_799


def current_feedback(actions: DataFrame) -> DataFrame:
    """Return active loves and hates: those that are the user's latest feedback for every recording id they reference."""
    feedback = filter_valid_actions(actions, "feedback").selectExpr(
        "action_id",
        "user_id",
        "recording_msid",
        "mbid AS recording_mbid",
        "score",
        "created",
    )
    per_id = feedback.selectExpr(
        "*", "posexplode(array(recording_msid, recording_mbid)) AS (id_kind, id)"
    )
    return (
        last_by(
            per_id.filter("id IS NOT NULL"), ["user_id", "id_kind", "id"], ACTION_ORDER
        )
        .filter("score <> 0")
        .groupBy(*feedback.columns)
        .count()
        .filter("count = 2 OR recording_msid IS NULL OR recording_mbid IS NULL")
        .drop("count")
    )


def current_ratings(actions: DataFrame) -> DataFrame:
    """Return each user's active rating for each recommended recording."""
    ratings = get_active_actions(actions, "rate", "unrate", ["mbid"], ["label"])
    return ratings.selectExpr(
        "action_id", "user_id", "mbid AS recording_mbid", "label AS rating", "created"
    )


def feedback_entries(actions: DataFrame) -> DataFrame:
    """Union active feedback and ratings, labeled by `feedback_kind`, with values as strings."""
    common_cols = ["action_id", "user_id", "recording_mbid", "created"]
    entries_by_kind = {
        "recording": current_feedback(actions).selectExpr(
            *common_cols, "recording_msid", "string(score) AS feedback"
        ),
        "recommendation": current_ratings(actions).selectExpr(
            *common_cols, "NULL AS recording_msid", "rating AS feedback"
        ),
    }
    return union_with_label("feedback_kind", entries_by_kind)


def feedback_summary(
    entries: DataFrame, page_size: int = DEFAULT_PAGE_SIZE, offset: int = 0
) -> DataFrame:
    """Return the count and a newest-first page of each feedback kind and value, per user and per recording."""
    scoped_entries = entries.selectExpr(
        "stack(2, 'user', user_id, NULL, 'recording', NULL, recording_mbid) AS (scope, user_id, recording_mbid)",
        "feedback_kind",
        "feedback",
        *ACTION_ORDER,
    ).filter("scope = 'user' OR recording_mbid IS NOT NULL")
    keys = ["scope", "user_id", "recording_mbid", "feedback_kind", "feedback"]
    page = F.slice(collect_in_order("action_id", "rank"), offset + 1, page_size)
    return (
        top_k_with_totals(
            scoped_entries,
            keys,
            newest_first(),
            offset + page_size,
            ["action_id"],
            {"entry_count": F.lit(1)},
        )
        .groupBy(*keys, "entry_count")
        .agg(F.max("created").alias("latest_created"), page.alias("newest_action_ids"))
    )


def with_scores(tracks: DataFrame, feedback: DataFrame) -> DataFrame:
    """Add each user's `score` for a track: that under its `recording_mbid`, else its `recording_msid`, else 0."""
    scored = tracks
    for key in ("recording_mbid", "recording_msid"):
        scored = scored.join(
            feedback.selectExpr("user_id", key, f"score AS {key}_score"),
            ["user_id", key],
            "left",
        )
    return scored.selectExpr(
        *tracks.columns,
        "coalesce(recording_mbid_score, recording_msid_score, 0) AS score",
    )


def recording_lookup(
    requests: DataFrame, feedback: DataFrame, ratings: DataFrame, tags: DataFrame
) -> DataFrame:
    """Look up each requested recording's tags and the requesting user's score (0 by default) and rating."""
    join_keys = ["user_id", "recording_mbid"]
    scored = requests.join(feedback.select(*join_keys, "score"), join_keys, "left")
    enriched = lookup(
        lookup(scored, ratings.select(*join_keys, "rating"), join_keys),
        tags,
        "recording_mbid",
    )
    return enriched.select(
        "action_id",
        "position",
        "recording_mbid",
        F.zeroifnull("score").alias("score"),
        "rating",
        or_empty("tags").alias("tags"),
    )


def active_exclusions(actions: DataFrame, now: datetime) -> DataFrame:
    """Return unexpired do-not-recommend entries with the total count per user."""
    active = (
        get_active_actions(
            actions, "exclude", "unexclude", ["label", "mbid"], ["until_time"]
        )
        .filter(F.isnull("until_time") | (F.col("until_time") > now))
        .selectExpr("user_id", "label AS entity", "mbid", "until_time")
    )
    return with_group_totals(active, ["user_id"], ["mbid"], {"total_count": F.lit(1)})


def loved_tracks(payloads: DataFrame, releases: DataFrame) -> DataFrame:
    """Count imported loved tracks by user, `outcome` and matched recording. An empty list has a null outcome."""
    parsed_payloads = with_columns_evaluated_once(
        payloads.filter("protocol = 'loved' AND user_id IS NOT NULL"),
        loved=as_list(parse_object("body")["tracks"]),
    )
    entries = parsed_payloads.filter("loved IS NOT NULL").selectExpr(
        "user_id", "received_at", "posexplode_outer(loved) AS (place, entry)"
    )
    fields = as_object(F.col("entry"))
    epoch_seconds = as_integer_or_digits(fields["uts"])
    parsed_entries = entries.select(
        "user_id",
        "place",
        is_blank(fields["mbid"]).alias("is_missing"),
        as_string(fields["mbid"]).alias("track_mbid"),
        F.when(
            epoch_seconds.between(0, _MAX_EPOCH_SECONDS),
            F.timestamp_seconds(epoch_seconds),
        ).alias("loved_at"),
        "received_at",
    )
    catalog = (
        releases.select(F.inline(release_tracks()))
        .dropna()
        .groupBy("track_mbid")
        .agg(F.expr("min(recording_mbid) AS recording_mbid"))
    )
    outcome = (
        F.when(F.isnull("place"), None)
        .when(F.col("is_missing"), "missing")
        .when(~is_uuid("track_mbid").eqNullSafe(True), "invalid")
        .when(F.isnull("recording_mbid"), "unknown")
        .otherwise("found")
    )
    return (
        lookup(parsed_entries, catalog, "track_mbid")
        .groupBy("user_id", outcome.alias("outcome"), "recording_mbid")
        .agg(
            F.count("*").alias("entries"),
            F.coalesce(F.max("loved_at"), F.min("received_at")).alias("created"),
        )
    )


def merge_loved_tracks(feedback: DataFrame, imported_tracks: DataFrame) -> DataFrame:
    """Upsert a love into `feedback` for each matched recording, replacing the user's existing feedback on it."""
    join_keys = ["user_id", "recording_mbid"]
    updates = imported_tracks.filter("outcome = 'found'").selectExpr(
        *join_keys, "1 AS score", "created"
    )
    return (
        feedback.join(updates, join_keys, "left_anti")
        .unionByName(updates, allowMissingColumns=True)
        .select(*feedback.columns)
    )


def loved_tracks_report(
    imported_tracks: DataFrame, feedback_before: DataFrame, feedback_after: DataFrame
) -> DataFrame:
    """Summarize import outcomes and the resulting feedback changes for each importing user."""
    outcomes = ("missing", "invalid", "unknown", "found")
    existing = feedback_before.selectExpr(
        "user_id", "recording_mbid", "true AS had_feedback"
    )
    return (
        imported_tracks.join(existing, ["user_id", "recording_mbid"], "left")
        .groupBy("user_id")
        .agg(
            F.expr("sum(if(outcome IS NULL, 0, entries)) AS total"),
            *(
                F.expr(f"sum(if(outcome = '{name}', entries, 0)) AS `{name}`")
                for name in outcomes
            ),
            F.expr("count_if(outcome = 'found') AS written"),
            F.expr("count_if(outcome = 'found' AND had_feedback) AS replaced"),
        )
        .join(
            feedback_after.groupBy("user_id").agg(F.count("*").alias("feedback_count")),
            "user_id",
            "left",
        )
        .fillna({"feedback_count": 0})
    )

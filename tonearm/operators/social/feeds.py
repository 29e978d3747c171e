"""Activity and listen feeds.

A feed cannot contain more events from one user than its size, so each user's events are limited to that size before
being fanned out to subscribers.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.operators.actions import (
    DEFAULT_PAGE_SIZE,
    MAX_PAGE_SIZE,
    filter_valid_actions,
    get_active_actions,
)
from tonearm.operators.ingest.history import listen_requests
from tonearm.operators.paging import pages_between
from tonearm.operators.ranking import top_k
from tonearm.operators.rows import union_with_label, union_all
from tonearm.operators.skew import lookup, skew_safe_semi_join
from tonearm.sources.scratch import materialize

HIDEABLE_KINDS = ("recommend", "recommend_to", "pin")
BRIEF_DAYS = 14
BRIEF_PER_LISTENER = 2
BRIEF_SIZE = 10
FULL_FEED_DAYS = 7

_EDGE_KEYS = ["user_id", "other_user_id"]


def listen_feed(
    edges: DataFrame,
    listens: DataFrame,
    now: datetime,
    days: int,
    per_listener: int,
    size: int,
) -> DataFrame:
    """For each `user_id` in `edges`, return the latest listens of its `other_user_id`s in the `days` before `now`."""
    recency_order = [F.desc("listened_at"), "listener_id", "recording_msid"]
    recent = (
        listens.filter(
            (F.col("listened_at") > now - timedelta(days))
            & (F.col("listened_at") < now)
        )
        .selectExpr("user_id AS listener_id", "listened_at", "recording_msid")
        .distinct()
    )
    latest = top_k(recent, ["listener_id"], recency_order, per_listener).drop("rank")
    candidates = lookup(
        edges.withColumnRenamed("other_user_id", "listener_id"),
        latest,
        "listener_id",
        "inner",
    )
    extra_cols = edges.drop("user_id", "other_user_id").columns
    return top_k(candidates, ["user_id"], recency_order, size).select(
        "user_id", "rank", *recent.columns, *extra_cols
    )


def _brief_feed(follows: DataFrame, listens: DataFrame, now: datetime) -> DataFrame:
    return listen_feed(
        follows.select(*_EDGE_KEYS),
        listens,
        now,
        BRIEF_DAYS,
        BRIEF_PER_LISTENER,
        BRIEF_SIZE,
    )


def _full_feed(edges: DataFrame, listens: DataFrame, now: datetime) -> DataFrame:
    return listen_feed(
        edges,
        listens,
        now,
        FULL_FEED_DAYS,
        per_listener=DEFAULT_PAGE_SIZE,
        size=DEFAULT_PAGE_SIZE,
    )


def following_listen_feeds(
    follows: DataFrame, listens: DataFrame, now: datetime
) -> DataFrame:
    """Build two feeds of followed users' listens: `brief` (at most two per listener) and `full`."""
    edges = follows.select(*_EDGE_KEYS)
    feeds = union_with_label(
        "feed",
        {
            "brief": _brief_feed(edges, listens, now),
            "full": _full_feed(edges, listens, now),
        },
    )
    return feeds.select(
        "user_id", "feed", "rank", "listener_id", "listened_at", "recording_msid"
    )


def _between_accounts(neighbors: DataFrame, accounts: DataFrame) -> DataFrame:
    users = accounts.select("user_id")
    return (
        neighbors.drop("rank")
        .join(users, "user_id")
        .join(users.toDF("other_user_id"), "other_user_id")
    )


def similar_listen_feed(
    neighbors: DataFrame, accounts: DataFrame, listens: DataFrame, now: datetime
) -> DataFrame:
    """Return the latest listens of each user's nearest neighbors, where both users have an existing account."""
    return _full_feed(_between_accounts(neighbors, accounts), listens, now)


def _timeline_events(
    actions: DataFrame, accounts: DataFrame, follows: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return public events (visible to the actor and their followers) and private events (visible only to `user_id`)."""
    event_cols = ["kind", "action_id", "user_id AS actor_id", "created AS event_time"]
    follow_events = follows.selectExpr("*", "'follow' AS kind", "since AS created")
    public_actions = filter_valid_actions(actions, "recommend", "review", "pin")
    private_actions = filter_valid_actions(actions, "recommend_to", "notify")
    public = union_all(
        df.selectExpr(*event_cols) for df in (public_actions, follow_events)
    )
    own_events = private_actions.selectExpr("user_id", *event_cols).join(
        accounts, "user_id", "left_semi"
    )
    received_events = (
        filter_valid_actions(actions, "recommend_to")
        .selectExpr(*event_cols, "explode(array_distinct(entries)) AS user_name")
        .join(accounts.select("user_id", "user_name"), "user_name")
        .filter("user_id <> actor_id")
        .drop("user_name")
    )
    return public, own_events.unionByName(received_events)


def _circles(follows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the follow edges plus a self-edge for each user."""
    return follows.select(*_EDGE_KEYS).union(accounts.select("user_id", "user_id"))


def _with_hidden_flag(feed: DataFrame, actions: DataFrame) -> DataFrame:
    hide_actions = get_active_actions(
        actions, "hide", "unhide", ["ref_action_id"]
    ).selectExpr("user_id", "ref_action_id AS action_id", "true AS hide")
    is_hidden = F.isnotnull("hide") & F.col("kind").isin(*HIDEABLE_KINDS)
    return lookup(feed, hide_actions, ["user_id", "action_id"]).withColumn(
        "hidden", is_hidden
    )


def activity_feed(
    actions: DataFrame,
    accounts: DataFrame,
    follows: DataFrame,
    listens: DataFrame,
    now: datetime,
    size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Build each user's timeline, newest first. Events the user has hidden are flagged rather than removed."""
    recency_order = [F.desc("event_time"), F.desc("action_id")]
    public, private = (
        df.filter(F.col("event_time") < now)
        for df in _timeline_events(actions, accounts, follows)
    )
    subscriptions = _circles(follows, accounts).toDF("user_id", "actor_id")
    subscribed_events = lookup(
        subscriptions,
        top_k(public, ["actor_id"], recency_order, size).drop("rank"),
        "actor_id",
        "inner",
    )
    listen_events = _brief_feed(follows, listens, now).selectExpr(
        "user_id",
        "'listen' AS kind",
        "listener_id AS actor_id",
        "listened_at AS event_time",
        "rank AS listen_rank",
    )
    events = subscribed_events.unionByName(private).unionByName(
        listen_events, allowMissingColumns=True
    )
    feed = _with_hidden_flag(
        top_k(events, ["user_id"], [*recency_order, "listen_rank"], size), actions
    )
    return feed.select(
        "user_id", "rank", "kind", "action_id", "actor_id", "event_time", "hidden"
    )


def feed_pages(
    actions: DataFrame,
    accounts: DataFrame,
    follows: DataFrame,
    neighbors: DataFrame,
    listens: DataFrame,
    now: datetime,
) -> DataFrame:
    """Return a page of the user's `activity`, `following` and `similar` feeds for each listen request's time range.

    A missing bound is offset from the other by the feed's default window. If both are missing, the window ends at
    `now`. Only the activity feed accepts longer ranges, and the window does not apply to its non-listen events.

    Each request fans out into one page per source user, and those pages are then merged.
    """
    requests = listen_requests(actions).join(accounts, "user_id", "left_semi")
    requests = requests.withColumnRenamed("action_id", "request_id")

    def resolve_time_bounds(days: int, choose_start) -> DataFrame:
        before = F.coalesce("before", F.col("after") + timedelta(days), F.lit(now))
        return requests.withColumns(
            {"before": before, "after": choose_start("after", before - timedelta(days))}
        )

    def fan_out(
        feed: str,
        source: str,
        bounded_requests: DataFrame,
        edges: DataFrame,
        size: str = "size",
    ) -> DataFrame:
        feed_cols = (
            f"'{feed}' AS feed",
            f"'{source}' AS source",
            "other_user_id AS owner_id",
            "size AS page_size",
        )
        per_owner = bounded_requests.join(edges.select(*_EDGE_KEYS), "user_id")
        return per_owner.selectExpr(
            "request_id", "user_id", *feed_cols, "after", "before", f"{size} AS size"
        )

    full_requests = resolve_time_bounds(FULL_FEED_DAYS, F.greatest)
    brief_requests = resolve_time_bounds(BRIEF_DAYS, F.coalesce)
    timeline_requests = requests.withColumn("before", F.coalesce("before", F.lit(now)))
    subrequests = [
        fan_out("following", "listens", full_requests, follows),
        fan_out(
            "similar", "listens", full_requests, _between_accounts(neighbors, accounts)
        ),
        fan_out(
            "activity", "listens", brief_requests, follows, str(BRIEF_PER_LISTENER)
        ),
        fan_out("activity", "public", timeline_requests, _circles(follows, accounts)),
        fan_out(
            "activity",
            "private",
            timeline_requests,
            accounts.selectExpr("user_id", "user_id AS other_user_id"),
        ),
    ]
    subrequests = materialize(union_all(subrequests))

    public, private = _timeline_events(actions, accounts, follows)
    listen_events = listens.selectExpr(
        "user_id AS owner_id", "listened_at AS event_time", "recording_msid"
    )
    listen_events = skew_safe_semi_join(
        listen_events, subrequests.filter("source = 'listens'"), "owner_id"
    ).distinct()
    listen_events = listen_events.selectExpr(
        "*", "'listens' AS source", "'listen' AS kind", "owner_id AS actor_id"
    )
    public = public.selectExpr("actor_id AS owner_id", "*")
    private = private.withColumnRenamed("user_id", "owner_id")
    events = union_with_label(
        "source", {"public": public, "private": private}
    ).unionByName(listen_events, allowMissingColumns=True)
    page_keys = ["request_id", "feed"]
    tiebreakers = [F.desc("action_id"), "actor_id", "recording_msid"]
    paged_events = materialize(
        pages_between(
            events, subrequests, ["source", "owner_id"], "event_time", tiebreakers
        )
    )

    recency_order = [F.desc("event_time"), *tiebreakers]
    is_brief = F.expr("feed = 'activity' AND source = 'listens'")
    candidates = paged_events.filter(~is_brief).unionByName(
        top_k(paged_events.filter(is_brief), page_keys, recency_order, BRIEF_SIZE).drop(
            "rank"
        )
    )
    ranked = top_k(candidates, page_keys, recency_order, MAX_PAGE_SIZE).filter(
        "rank <= page_size"
    )
    event_cols = (
        "kind",
        "action_id AS event_action_id",
        "actor_id",
        "event_time",
        "hidden",
    )
    return _with_hidden_flag(ranked, actions).selectExpr(
        "request_id AS action_id", "feed", "rank", *event_cols
    )

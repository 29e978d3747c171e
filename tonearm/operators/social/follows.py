"""Follow relationships between users."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonearm.operators.actions import ACTION_ORDER, filter_valid_actions
from tonearm.operators.skew import lookup, with_group_totals
from tonearm.sources.scratch import materialize

_EDGE_KEYS = ["user_id", "other_user_id"]


def current_follows(actions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return active follows between existing users, each dated by the first follow after the last unfollow."""
    events = filter_valid_actions(actions, "follow", "unfollow").filter(
        "user_id <> other_user_id"
    )
    events = events.select(*_EDGE_KEYS, "kind", F.struct(*ACTION_ORDER).alias("moment"))
    last_unfollows = (
        events.filter("kind = 'unfollow'")
        .groupBy(*_EDGE_KEYS)
        .agg(F.max("moment").alias("ended"))
    )
    user_names = accounts.select("user_id", "user_name")
    return (
        lookup(events.filter("kind = 'follow'"), last_unfollows, _EDGE_KEYS)
        .filter("ended IS NULL OR moment > ended")
        .groupBy(*_EDGE_KEYS)
        .agg(F.min("moment").alias("began"))
        .join(user_names, "user_id")
        .join(user_names.toDF("other_user_id", "other_user_name"), "other_user_id")
        .selectExpr(
            *_EDGE_KEYS,
            "user_name",
            "other_user_name",
            "began.action_id",
            "began.created AS since"
        )
    )


def follow_graph(follows: DataFrame) -> DataFrame:
    """Add `is_mutual`, the follower's `following_count` and the followed user's `follower_count` to each follow."""
    user_pair_window = Window.partitionBy(F.least(*_EDGE_KEYS), F.greatest(*_EDGE_KEYS))
    graph = materialize(
        follows.withColumn("is_mutual", F.count("*").over(user_pair_window) == 2)
    )
    graph = with_group_totals(
        graph, ["user_id"], ["other_user_id"], {"following_count": F.lit(1)}
    )
    return with_group_totals(
        graph, ["other_user_id"], ["user_id"], {"follower_count": F.lit(1)}
    )

"""Handle user requests to delete listens or purge histories, and flag rows orphaned by deleted accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.operators.actions import filter_valid_actions
from tonearm.operators.skew import lookup
from tonearm.sources.schemas import LISTEN_KEY

FOLLOW_KINDS = ("follow", "unfollow")
# Action kinds deleted along with an account. Manual matches, playlist edits and donations are retained.
PERSONAL_KINDS = (
    *("feedback", "rate", "unrate", "exclude", "unexclude", "pin", "unpin"),
    *FOLLOW_KINDS,
    *("recommend", "recommend_to", "review", "notify", "hide", "unhide"),
)


def delete_requests(actions: DataFrame) -> DataFrame:
    """Return the requests to delete a single listen or purge a user's listen history."""
    requests = filter_valid_actions(actions, "delete_listen", "purge_listens")
    return requests.selectExpr(
        "action_id",
        "user_id",
        "kind",
        "created",
        "at_time AS listened_at",
        "recording_msid",
    )


def flag_deleted_listens(
    listens: DataFrame, requests: DataFrame, spare_resent: bool = False
) -> DataFrame:
    """Flag listens matching a request as `removed`. A purge applies only to listens received by the request time.

    With `spare_resent`, the same cutoff applies to single deletes, so a user can resubmit a deleted listen.
    """
    deletes = (
        requests.filter("kind = 'delete_listen'")
        .groupBy(*LISTEN_KEY)
        .agg(F.max("created").alias("deleted"))
    )
    purges = (
        requests.filter("kind = 'purge_listens'")
        .groupBy("user_id")
        .agg(F.max("created").alias("purged"))
    )
    is_deleted = "created <= deleted" if spare_resent else "deleted IS NOT NULL"
    joined = lookup(lookup(listens, purges, "user_id"), deletes, LISTEN_KEY)
    return joined.selectExpr(
        *listens.columns, f"({is_deleted} OR created <= purged) IS TRUE AS removed"
    )


def mark_ownerless(
    df: DataFrame, accounts: DataFrame, user_col: str = "user_id", flag: str = "removed"
) -> DataFrame:
    """Flag rows whose `user_col` has no matching account. Rows with a null user ID are not flagged."""
    joined = df.join(
        accounts.selectExpr(f"user_id AS {user_col}", "true AS _exists"),
        user_col,
        "left",
    )
    return joined.selectExpr(
        *df.columns, f"{user_col} IS NOT NULL AND _exists IS NULL AS {flag}"
    )


def mark_personal_actions(actions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Flag as `removed` the personal actions of users without an account, and any follows or unfollows of them."""
    flagged = mark_ownerless(
        mark_ownerless(actions, accounts, flag="by_gone"),
        accounts,
        "other_user_id",
        "of_gone",
    )
    kind = F.col("kind")
    is_removed = F.col("by_gone") & kind.isin(*PERSONAL_KINDS) | F.col(
        "of_gone"
    ) & kind.isin(*FOLLOW_KINDS)
    return flagged.select(*actions.columns, is_removed.alias("removed"))

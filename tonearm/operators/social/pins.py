"""Pinned recordings and their active periods."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.functions.times import sql_time
from tonearm.operators.actions import (
    ACTION_ORDER,
    DEFAULT_PAGE_SIZE,
    newest_first,
    filter_valid_actions,
)
from tonearm.operators.ranking import number_rows, top_k
from tonearm.operators.skew import lookup

PIN_DAYS = 7


def pin_periods(actions: DataFrame, now: datetime) -> DataFrame:
    """Return every pin with its end time: the earlier of its expiry and the user's next pin or unpin."""
    events = filter_valid_actions(actions, "pin", "unpin").select(
        "user_id", *ACTION_ORDER, "kind", "recording_msid", "mbid", "body", "until_time"
    )
    numbered = number_rows(events, ["user_id"], ACTION_ORDER, "event_no")
    next_events = numbered.selectExpr(
        "user_id", "event_no - 1 AS event_no", "created AS replaced_at"
    )
    return (
        numbered.filter("kind = 'pin'")
        .join(next_events, ["user_id", "event_no"], "left")
        .selectExpr(
            "action_id",
            "user_id",
            "recording_msid",
            "mbid AS recording_mbid",
            "body AS blurb",
            "created",
            f"least(coalesce(until_time, created + INTERVAL {PIN_DAYS} DAYS), replaced_at) AS pinned_until",
            f"created <= {sql_time(now)} AND pinned_until > {sql_time(now)} AS is_current",
        )
    )


def pin_history(actions: DataFrame, now: datetime) -> DataFrame:
    """Return `pin_periods` with each user's total pin count."""
    periods = pin_periods(actions, now)
    counts = (
        filter_valid_actions(actions, "pin")
        .groupBy("user_id")
        .agg(F.count("*").alias("pin_count"))
    )
    return lookup(periods, counts, "user_id").select(*periods.columns, "pin_count")


def following_pins(
    follows: DataFrame, periods: DataFrame, size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """For each user, return up to `size` current pins from the users they follow, ranked newest first."""
    followers = follows.selectExpr(
        "user_id", "other_user_id AS pinner_id", "other_user_name AS pinner_name"
    )
    pins = followers.join(
        periods.filter("is_current").withColumnRenamed("user_id", "pinner_id"),
        "pinner_id",
    )
    return top_k(pins, ["user_id"], newest_first(), size).select(
        "user_id",
        "rank",
        "action_id",
        "pinner_name",
        "recording_msid",
        "recording_mbid",
        "created",
        "pinned_until",
    )

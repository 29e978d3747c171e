"""Donor leaderboard and supporter badges."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.functions.times import sql_time
from tonearm.operators.actions import filter_valid_actions
from tonearm.operators.ranking import number_rows

BADGE_CENTS_PER_MONTH = 500


def supporter_leaderboard(
    actions: DataFrame, accounts: DataFrame, now: datetime
) -> DataFrame:
    """Aggregate the past year's non-anonymous donations per donor and currency, ranked by total and by recency.

    A donation earns a badge for as many 30-day months as it covers at the monthly rate.
    """
    elapsed_months = (
        f"greatest(ceil(timestampdiff(DAY, created, {sql_time(now)}) / 30), 1)"
    )
    donors = (
        filter_valid_actions(actions, "donate")
        .filter(
            f"created >= {sql_time(now)} - INTERVAL 1 YEAR AND payment.anonymous IS NOT TRUE"
        )
        .selectExpr(
            "user_id",
            "created",
            "payment.currency",
            "payment.amount_cents + payment.fee_cents AS cents",
        )
        .groupBy("user_id", "currency")
        .agg(
            F.sum("cents").alias("total_cents"),
            F.max("created").alias("latest_at"),
            F.expr(
                f"bool_or(cents >= {BADGE_CENTS_PER_MONTH} * {elapsed_months}) AS has_badge"
            ),
        )
        .join(accounts.select("user_id", "user_name"), "user_id", "left")
        .select(
            "user_id", "currency", "user_name", "total_cents", "latest_at", "has_badge"
        )
    )
    ranked_by_total = number_rows(
        donors, [], [F.desc("total_cents"), "user_id", "currency"], "total_rank"
    )
    return number_rows(
        ranked_by_total, [], [F.desc("latest_at"), "user_id", "currency"], "recent_rank"
    )

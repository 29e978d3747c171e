"""Aggregate per-user listen counts and first and last listen timestamps."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.functions.times import in_time_range
from tonearm.operators.ingest.identity import unseen_listens
from tonearm.sources.schemas import LISTEN_KEY
from tonearm.sources.scratch import materialize


def summarize_listens(listens: DataFrame) -> DataFrame:
    """Return each user's distinct listen count and earliest and latest listen timestamps."""
    return summarize_distinct_listens(listens.select(*LISTEN_KEY).distinct())


def summarize_distinct_listens(listens: DataFrame) -> DataFrame:
    """Aggregate like `summarize_listens`, for batch or streaming input that is already deduplicated."""
    return listens.groupBy("user_id").agg(
        F.count("*").alias("listen_count"),
        F.min("listened_at").alias("min_listened_at"),
        F.max("listened_at").alias("max_listened_at"),
    )


def merge_summaries(partial_summaries: DataFrame, *extra_count_cols: str) -> DataFrame:
    """Merge summaries of disjoint sets of listens. A row with only a `user_id` counts as zero listens."""
    return partial_summaries.groupBy("user_id").agg(
        F.zeroifnull(F.sum("listen_count")).alias("listen_count"),
        F.min("min_listened_at").alias("min_listened_at"),
        F.max("max_listened_at").alias("max_listened_at"),
        *(F.zeroifnull(F.sum(name)).alias(name) for name in extra_count_cols),
    )


def arrivals(listens: DataFrame, after: datetime | None, until: datetime) -> DataFrame:
    """Return the distinct keys of listens that first arrived in `(after, until]`."""
    keys_in_range = (
        listens.filter(in_time_range("created", after, until))
        .select(*LISTEN_KEY)
        .distinct()
    )
    if after is None:
        return keys_in_range
    return unseen_listens(
        materialize(keys_in_range), listens.filter(F.col("created") <= after)
    )

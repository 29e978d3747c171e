"""Top listeners per artist and release group, computed from the same submitted counts as the charts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.functions.lists import collect_in_order
from tonearm.operators.ranking import top_k_with_totals
from tonearm.operators.stats.entities import Dimensions
from tonearm.operators.stats.ranges import (
    StatsRange,
    explode_range_counts,
    roll_up_range_counts,
)

TOP_LISTENERS = 9


def _top_listeners(
    submitted: DataFrame,
    ranges: Sequence[StatsRange],
    details: DataFrame,
    key: str,
    size: int,
) -> DataFrame:
    counts = explode_range_counts(
        roll_up_range_counts(submitted, ranges, "user_id", key), ranges
    )
    totals = {"total_listen_count": F.col("listen_count"), "total_user_count": F.lit(1)}
    order = [F.desc("listen_count"), F.desc("user_id")]
    top = top_k_with_totals(
        counts, [key, "stats_range"], order, size, ["user_id"], totals
    )
    return top.join(details, key).select(
        "stats_range",
        key,
        "rank",
        *details.drop(key).columns,
        "user_id",
        "listen_count",
        *totals
    )


def artist_top_listeners(
    submitted: DataFrame,
    ranges: Sequence[StatsRange],
    dimensions: Dimensions,
    size: int = TOP_LISTENERS,
) -> DataFrame:
    """Return the top listeners per range and catalog artist, with listen and user totals across all listeners."""
    by_artist = submitted.withColumn("artist_mbid", F.explode("artist_credit_mbids"))
    artist_names = dimensions.artists.selectExpr("artist_mbid", "name AS artist_name")
    return _top_listeners(by_artist, ranges, artist_names, "artist_mbid", size)


def release_group_top_listeners(
    submitted: DataFrame,
    ranges: Sequence[StatsRange],
    dimensions: Dimensions,
    size: int = TOP_LISTENERS,
) -> DataFrame:
    """Return the top listeners and totals per range and release group, across all of its releases."""
    key = "release_group_mbid"
    by_release_group = submitted.join(
        dimensions.release_dimension.select("release_mbid", key), "release_mbid"
    )
    details = dimensions.release_group_dimension.select(
        key, "release_group_name", "artist_name", "caa_id"
    )
    return _top_listeners(by_release_group, ranges, details, key, size)


def listener_documents(
    top_listeners: DataFrame, key: str, accounts: DataFrame
) -> DataFrame:
    """Build one row per range and `mbid` listing its top listeners by name. Deleted users count only in the totals."""
    listener = F.when(F.isnotnull("user_name"), F.struct("user_name", "listen_count"))
    return (
        top_listeners.join(accounts.select("user_id", "user_name"), "user_id", "left")
        .groupBy(
            "stats_range",
            F.col(key).alias("mbid"),
            "total_listen_count",
            "total_user_count",
        )
        .agg(F.array_compact(collect_in_order(listener, "rank")).alias("listeners"))
    )

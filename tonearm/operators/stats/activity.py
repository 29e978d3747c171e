"""Listening activity as daily, monthly or yearly time series, and by hour of the week."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonearm.functions.times import DAY_SECONDS, sql_time, weekday_name
from tonearm.operators.stats.ranges import (
    StatsRange,
    count_in_ranges,
    explode_range_counts,
    range_table,
)

HOURS_PER_WEEK = 7 * 24

_BUCKET_COLUMNS = ("bucket_start", "bucket_end", "label")


def _buckets(spark: SparkSession, ranges: Sequence[StatsRange]) -> DataFrame:
    """Build an array of time buckets for each range. There are only a few hundred buckets in total."""
    step = "make_interval(int(bucket = 'year'), int(bucket = 'month'), 0, int(bucket = 'day'))"
    return (
        range_table(spark, ranges)
        .filter("activity_from_ts < to_ts")
        .selectExpr(
            "stats_range",
            f"""transform(
                    sequence(activity_from_ts, to_ts - INTERVAL 1 MICROSECOND, {step}),
                    start -> struct(
                        start AS bucket_start,
                        start + {step} - INTERVAL 1 MICROSECOND AS bucket_end,
                        date_format(start, label_format) AS label)) AS buckets""",
        )
    )


def _bucket_counts(
    listens: DataFrame, ranges: Sequence[StatsRange], *keys: str
) -> DataFrame:
    """Count listens per range, `keys` and bucket, pre-aggregating by day before expanding to ranges."""
    start = min(period.activity_from_ts for period in ranges)
    end = max(period.to_ts for period in ranges)
    # Range ends are inclusive, so listens at exactly midnight are grouped separately from the rest of the day.
    since_midnight = f"pmod(unix_micros(listened_at), {DAY_SECONDS * 10**6})"
    day_key = F.expr(
        f"timestamp_micros(unix_micros(listened_at) - greatest({since_midnight} - 1, 0)) AS moment"
    )
    daily_counts = (
        listens.filter(F.col("listened_at").between(start, end))
        .groupBy(*keys, day_key)
        .count()
    )
    stack_args = ", ".join(f"""'{period.stats_range}',
            if(moment BETWEEN {sql_time(period.activity_from_ts)} AND {sql_time(period.to_ts)},
               date_trunc('{period.bucket}', moment), NULL)""" for period in ranges)
    return (
        daily_counts.selectExpr(
            *keys,
            "count",
            f"stack({len(ranges)}, {stack_args}) AS (stats_range, bucket_start)",
        )
        .filter("bucket_start IS NOT NULL")
        .groupBy("stats_range", *keys, "bucket_start")
        .agg(F.sum("count").alias("listen_count"))
    )


def user_listening_activity(
    listens: DataFrame, ranges: Sequence[StatsRange]
) -> DataFrame:
    """Count each active user's listens per bucket over each range and its preceding period, zero-filling gaps."""
    series = (
        _bucket_counts(listens, ranges, "user_id")
        .groupBy("stats_range", "user_id")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(bucket_start, listen_count))) AS counts"
            )
        )
    )
    return (
        series.join(_buckets(listens.sparkSession, ranges), "stats_range")
        .selectExpr("stats_range", "user_id", "counts", "inline(buckets)")
        .selectExpr(
            "stats_range",
            "user_id",
            *_BUCKET_COLUMNS,
            "coalesce(counts[bucket_start], 0) AS listen_count",
        )
    )


def sitewide_listening_activity(
    listens: DataFrame, ranges: Sequence[StatsRange]
) -> DataFrame:
    """Count sitewide listens per bucket over each range and its preceding period, zero-filling gaps."""
    buckets = _buckets(listens.sparkSession, ranges).selectExpr(
        "stats_range", "inline(buckets)"
    )
    return buckets.join(
        _bucket_counts(listens, ranges), ["stats_range", "bucket_start"], "left"
    ).fillna(0)


def user_daily_activity(
    listens: DataFrame, ranges: Sequence[StatsRange], dense: bool = False
) -> DataFrame:
    """Count each user's listens per range, weekday and UTC hour. If `dense` is set, zero-fill missing hours."""
    hour_of_week = F.expr(
        "weekday(listened_at) * 24 + hour(listened_at) AS hour_of_week"
    )
    counts = explode_range_counts(
        count_in_ranges(listens, ranges, "user_id", hour_of_week), ranges
    )
    if dense:
        counts = (
            counts.groupBy("stats_range", "user_id")
            .agg(
                F.expr(
                    "map_from_entries(collect_list(struct(hour_of_week, listen_count))) AS counts"
                )
            )
            .selectExpr(
                "*", f"explode(sequence(0, {HOURS_PER_WEEK - 1})) AS hour_of_week"
            )
            .selectExpr("*", "coalesce(counts[hour_of_week], 0) AS listen_count")
        )
    weekday = weekday_name(F.expr("int(hour_of_week DIV 24)")).alias("weekday")
    return counts.select(
        "stats_range",
        "user_id",
        weekday,
        F.expr("hour_of_week % 24 AS hour_of_day"),
        "listen_count",
    )

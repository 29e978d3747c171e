"""Named time ranges, anchored to the latest listen rather than wall-clock time so late imports don't empty charts."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonearm.functions.times import from_micros, month_start, sql_time, utc
from tonearm.sources.tables import create_literal_table

HISTORY_START = utc(2002)

# Spark datetime patterns for activity bucket labels.
WEEKDAY_LABEL = "EEEE dd MMMM y"
DAY_LABEL = "dd MMMM y"
MONTH_LABEL = "MMMM y"
YEAR_LABEL = "y"


@dataclass(frozen=True)
class StatsRange:
    """A time range with inclusive bounds. Its activity series starts one period earlier, for comparison."""

    stats_range: str
    from_ts: datetime
    to_ts: datetime
    activity_from_ts: datetime
    bucket: str
    label_format: str

    def contains(self, column: str = "listened_at") -> Column:
        """Return a predicate that checks whether the timestamp in `column` is within the range."""
        return F.expr(
            f"{column} >= {sql_time(self.from_ts)} AND {column} <= {sql_time(self.to_ts)}"
        )


def latest_listen(listens: DataFrame) -> datetime:
    """Return the latest `listened_at`, or `HISTORY_START` if there are no listens."""
    micros = listens.agg(F.unix_micros(F.max("listened_at"))).first()[0]
    return HISTORY_START if micros is None else from_micros(micros)


def named_ranges(
    latest: datetime, names: Sequence[str] | None = None
) -> list[StatsRange]:
    """Return all nine ranges, or only those in `names`. The `this_` ranges end with the last complete day."""
    today = utc(latest.year, latest.month, latest.day)
    yesterday = today - timedelta(days=1)

    def get_week_start(day: datetime, periods_ago: int) -> datetime:
        return day - timedelta(days=day.weekday(), weeks=periods_ago)

    def make_month_start_fn(num_months: int):
        return lambda day, periods_ago: month_start(
            day, -((day.month - 1) % num_months) - periods_ago * num_months
        )

    def build_current_range(
        name: str, start_fn, bucket: str, label_format: str
    ) -> StatsRange:
        return StatsRange(
            name,
            start_fn(yesterday, 0),
            today,
            start_fn(yesterday, 1),
            bucket,
            label_format,
        )

    def build_previous_range(
        name: str, start_fn, bucket: str, label_format: str
    ) -> StatsRange:
        return StatsRange(
            name,
            start_fn(today, 1),
            start_fn(today, 0),
            start_fn(today, 2),
            bucket,
            label_format,
        )

    ranges = [
        build_current_range("this_week", get_week_start, "day", WEEKDAY_LABEL),
        build_current_range("this_month", make_month_start_fn(1), "day", DAY_LABEL),
        build_current_range("this_year", make_month_start_fn(12), "month", MONTH_LABEL),
        build_previous_range("week", get_week_start, "day", WEEKDAY_LABEL),
        build_previous_range("month", make_month_start_fn(1), "day", DAY_LABEL),
        build_previous_range("quarter", make_month_start_fn(3), "day", DAY_LABEL),
        build_previous_range(
            "half_yearly", make_month_start_fn(6), "month", MONTH_LABEL
        ),
        build_previous_range("year", make_month_start_fn(12), "month", MONTH_LABEL),
        StatsRange(
            "all_time", HISTORY_START, latest, HISTORY_START, "year", YEAR_LABEL
        ),
    ]
    by_name = {period.stats_range: period for period in ranges}
    return ranges if names is None else [by_name[name] for name in names]


def calendar_year(year: int) -> StatsRange:
    """Return the range for a calendar year, excluding midnight at the start of the next year."""
    return StatsRange(
        str(year),
        utc(year),
        utc(year + 1) - timedelta(microseconds=1),
        utc(year),
        "day",
        DAY_LABEL,
    )


def window_start(latest: datetime, days: int) -> datetime:
    """Return the start of a training or report window: `days` before `latest`, moved back to the first of the month."""
    return (latest - timedelta(days=days)).replace(day=1)


def range_table(spark: SparkSession, ranges: Sequence[StatsRange]) -> DataFrame:
    """Create a DataFrame with one row per range."""
    schema = """stats_range string, from_ts timestamp, to_ts timestamp, activity_from_ts timestamp,
                bucket string, label_format string"""
    return create_literal_table(spark, schema, [asdict(period) for period in ranges])


def count_in_ranges(
    listens: DataFrame, ranges: Sequence[StatsRange], *keys: Column | str
) -> DataFrame:
    """Count listens by `keys` for all ranges in one pass. `range_counts` holds one count per range."""
    start = min(period.from_ts for period in ranges)
    end = max(period.to_ts for period in ranges)
    counts = F.array(*(F.count_if(period.contains()) for period in ranges))
    return (
        listens.filter(F.col("listened_at").between(start, end))
        .groupBy(*keys)
        .agg(counts.alias("range_counts"))
    )


def roll_up_range_counts(
    counts: DataFrame, ranges: Sequence[StatsRange], *keys: str
) -> DataFrame:
    """Sum `range_counts` element-wise to the coarser grain given by `keys`."""
    if {*keys, "range_counts"} == set(counts.columns):
        return counts
    sums = ", ".join(f"sum(range_counts[{index}])" for index in range(len(ranges)))
    return counts.groupBy(*keys).agg(F.expr(f"array({sums}) AS range_counts"))


def explode_range_counts(counts: DataFrame, ranges: Sequence[StatsRange]) -> DataFrame:
    """Explode `range_counts` into one row per range that has listens, with `stats_range` and `listen_count`."""
    range_names = F.lit([period.stats_range for period in ranges])
    exploded = counts.selectExpr(
        "*", "posexplode(range_counts) AS (range_no, listen_count)"
    ).filter("listen_count > 0")
    keys = counts.drop("range_counts").columns
    return exploded.select(
        F.get(range_names, "range_no").alias("stats_range"), *keys, "listen_count"
    )


def range_totals(listens: DataFrame, ranges: Sequence[StatsRange]) -> DataFrame:
    """Return each range's bounds, listen count and distinct user count."""
    totals = (
        explode_range_counts(count_in_ranges(listens, ranges, "user_id"), ranges)
        .groupBy("stats_range")
        .agg(
            F.sum("listen_count").alias("listen_count"),
            F.count("*").alias("user_count"),
        )
    )
    bounds = range_table(listens.sparkSession, ranges).drop("bucket", "label_format")
    return bounds.join(totals, "stats_range", "left").fillna(0)

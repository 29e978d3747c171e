"""Standalone jobs that each compute one statistic for all nine time ranges."""

from pyspark.sql import DataFrame, SparkSession

from tonearm.operators.rows import union_with_label
from tonearm.operators.skew import skew_safe_semi_join
from tonearm.operators.stats import activity, charts, listeners, ranges
from tonearm.operators.stats.artist_map import artist_map
from tonearm.operators.stats.entities import (
    ARTISTS,
    RECORDINGS,
    RELEASE_GROUPS,
    RELEASES,
    Entity,
)
from tonearm.plans.datasets import Datasets
from tonearm.sources.scratch import materialize


def _counts(data: Datasets, entity: Entity, listens: DataFrame) -> DataFrame:
    return charts.entity_counts(
        charts.submitted_counts(listens, data.ranges, entity), data.ranges, entity, data
    )


def _user_chart(data: Datasets, entity: Entity) -> DataFrame:
    return charts.user_chart(_counts(data, entity, data.listens), entity, data)


def _sitewide_chart(data: Datasets, entity: Entity) -> DataFrame:
    return charts.sitewide_chart(_counts(data, entity, data.listens), entity, data)


def _artist_listeners(data: Datasets) -> DataFrame:
    listen_counts = ranges.count_in_ranges(
        data.listens, data.ranges, "user_id", "artist_credit_mbids"
    )
    return listeners.artist_top_listeners(listen_counts, data.ranges, data)


def _album_listeners(data: Datasets) -> DataFrame:
    listen_counts = ranges.count_in_ranges(
        data.listens, data.ranges, "user_id", "release_mbid"
    )
    return listeners.release_group_top_listeners(listen_counts, data.ranges, data)


def stats_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine named time ranges with their bounds, listen counts and listener counts."""
    data = Datasets(spark, data_dir)
    return ranges.range_totals(data.listens, data.ranges)


def user_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's 1000 most played artists; every credited artist gets the listen."""
    return _user_chart(Datasets(spark, data_dir), ARTISTS)


def user_top_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 1000 recordings. A recording is counted separately for each release."""
    return _user_chart(Datasets(spark, data_dir), RECORDINGS)


def user_top_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 1000 releases."""
    return _user_chart(Datasets(spark, data_dir), RELEASES)


def user_top_release_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 1000 release groups, aggregated across their releases."""
    return _user_chart(Datasets(spark, data_dir), RELEASE_GROUPS)


def sitewide_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 1000 artists sitewide, capping each user's contribution."""
    return _sitewide_chart(Datasets(spark, data_dir), ARTISTS)


def sitewide_top_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 1000 recordings sitewide, capping each user's contribution."""
    return _sitewide_chart(Datasets(spark, data_dir), RECORDINGS)


def sitewide_top_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 1000 releases sitewide, capping each user's contribution."""
    return _sitewide_chart(Datasets(spark, data_dir), RELEASES)


def sitewide_top_release_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 1000 release groups sitewide, capping each user's contribution."""
    return _sitewide_chart(Datasets(spark, data_dir), RELEASE_GROUPS)


def user_listening_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's listens by day, month or year for each range and its preceding period, zero-filling gaps."""
    data = Datasets(spark, data_dir)
    return activity.user_listening_activity(data.listens, data.ranges)


def sitewide_listening_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sitewide listens by day, month or year for each range and its preceding period, zero-filling gaps."""
    data = Datasets(spark, data_dir)
    return activity.sitewide_listening_activity(data.listens, data.ranges)


def user_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's listens by weekday and UTC hour, omitting hours with no listens."""
    data = Datasets(spark, data_dir)
    return activity.user_daily_activity(data.listens, data.ranges)


def user_daily_activity_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's listens for all 168 hours of the week, producing a dense grid for heat maps."""
    data = Datasets(spark, data_dir)
    return activity.user_daily_activity(data.listens, data.ranges, dense=True)


def artist_top_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's top nine listeners, total listen count and listener count."""
    return _artist_listeners(Datasets(spark, data_dir))


def release_group_top_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each release group's top nine listeners, total listen count and listener count."""
    return _album_listeners(Datasets(spark, data_dir))


def top_listener_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build artist and release group page documents with totals and top listener names, omitting deleted users."""
    data = Datasets(spark, data_dir)
    by_entity = {
        "artist": _artist_listeners(data),
        "release_group": _album_listeners(data),
    }
    docs = {
        name: listeners.listener_documents(df, f"{name}_mbid", data.accounts)
        for name, df in by_entity.items()
    }
    return union_with_label("entity", docs)


def user_artist_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each user's top artists by country."""
    data = Datasets(spark, data_dir)
    return artist_map(
        _user_chart(data, ARTISTS), ["stats_range", "user_id"], data.artist_countries
    )


def sitewide_artist_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the sitewide top artists by country."""
    data = Datasets(spark, data_dir)
    return artist_map(
        _sitewide_chart(data, ARTISTS), ["stats_range"], data.artist_countries
    )


def stat_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested pages of users' artist charts. Only the requested charts are computed."""
    data = Datasets(spark, data_dir)
    requests = materialize(charts.chart_requests(data.user_actions, data.accounts))
    listens = skew_safe_semi_join(data.listens, requests, "user_id")
    chart = charts.user_chart(_counts(data, ARTISTS, listens), ARTISTS, data)
    return charts.chart_pages(requests, chart, *ARTISTS.identity)

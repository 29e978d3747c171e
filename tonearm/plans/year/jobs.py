"""Standalone jobs for each section of the year in review."""

from pyspark.sql import DataFrame, SparkSession

from tonearm.operators import year_sections
from tonearm.operators.recommend.playlists import as_playlists
from tonearm.plans.datasets import NOW, SEED, Datasets
from tonearm.sources.store import Store

LAST_YEAR = NOW.year - 1


def year_listening_summary(
    spark: SparkSession, data_dir: str, year: int = LAST_YEAR
) -> DataFrame:
    """Return each user's listen count, listening time, most active weekday and number of newly discovered artists."""
    data = Datasets(spark, data_dir)
    return year_sections.listening_summary(
        data.year_listens(year, with_earlier=True), data.recordings, year
    )


def year_listens_per_day(
    spark: SparkSession, data_dir: str, year: int = LAST_YEAR
) -> DataFrame:
    """Count each active user's listens for every day of the year."""
    return year_sections.listens_per_day(
        Datasets(spark, data_dir).year_listens(year), year
    )


def year_release_years(
    spark: SparkSession, data_dir: str, year: int = LAST_YEAR
) -> DataFrame:
    """Count each user's listens by first release year."""
    data = Datasets(spark, data_dir)
    return year_sections.release_years(
        data.year_listens(year), data.release_dimension, year
    )


def year_top_entities(
    spark: SparkSession, data_dir: str, year: int = LAST_YEAR
) -> DataFrame:
    """Return each user's top 50 artists, recordings and albums, with totals."""
    data = Datasets(spark, data_dir)
    return year_sections.top_entities(data.year_listens(year), data, year)


def year_top_genres(
    spark: SparkSession, data_dir: str, year: int = LAST_YEAR
) -> DataFrame:
    """Return each user's top 25 genres, weighted by tag votes on recordings, artists and release groups."""
    data = Datasets(spark, data_dir)
    return year_sections.top_genres(
        data.year_listens(year), data.recording_genres, year
    )


def year_artist_map(
    spark: SparkSession, data_dir: str, year: int = LAST_YEAR
) -> DataFrame:
    """Aggregate each user's artists and listens by country."""
    data = Datasets(spark, data_dir)
    return year_sections.countries(data.year_listens(year), data.artist_countries, year)


def year_new_releases(
    spark: SparkSession, data_dir: str, year: int = LAST_YEAR
) -> DataFrame:
    """Return the year's new release groups by each user's top artists."""
    data = Datasets(spark, data_dir)
    return year_sections.new_releases(
        data.year_listens(year), data.release_group_dimension, year
    )


def year_similar_users(
    spark: SparkSession, data_dir: str, year: int = LAST_YEAR
) -> DataFrame:
    """Return each user's 25 most similar users, based on the year's listens."""
    return year_sections.nearest_users(
        Datasets(spark, data_dir).year_listens(year), year
    )


def year_tracks(spark: SparkSession, data_dir: str, year: int = LAST_YEAR) -> DataFrame:
    """Return every catalog recording each user played, flagging those first played during the year."""
    data = Datasets(spark, data_dir)
    return year_sections.tracks(
        data.year_listens(year, with_earlier=True), data.recordings, year
    )


def year_discovery_playlists(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    year: int = LAST_YEAR,
    seed: int = SEED,
) -> DataFrame:
    """Publish each user's discovery playlist. Returns all eligible tracks; sampled tracks have a position."""
    data = Datasets(spark, data_dir, out)
    tracks = year_sections.discovery_playlists(
        year_sections.tracks(
            data.year_listens(year, with_earlier=True), data.recordings, year
        ),
        data.recordings,
        seed,
    )
    Store(spark, out).publish(
        "discovery_playlists", as_playlists(tracks, ["user_id"]), year=year, seed=seed
    )
    return tracks


def year_missed_playlists(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    year: int = LAST_YEAR,
    seed: int = SEED,
) -> DataFrame:
    """Publish playlists of tracks that each user never played but similar users did. Returns all eligible tracks."""
    data = Datasets(spark, data_dir, out)
    neighbors = year_sections.nearest_users(data.year_listens(year), year)
    tracks = year_sections.missed_playlists(
        data.listens, neighbors, data.recordings, year, seed
    )
    playlists = as_playlists(tracks, ["user_id", "neighbor_ids"])
    Store(spark, out).publish("missed_playlists", playlists, year=year, seed=seed)
    return tracks

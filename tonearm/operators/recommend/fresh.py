"""Recent and upcoming album releases."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.functions.catalog_fields import credited_ids, first_release_date
from tonearm.functions.lists import elements
from tonearm.operators.ranking import number_rows
from tonearm.operators.rows import first_by

FRESH_DAYS = 90
MIN_CONFIDENCE = 10


def fresh_albums(
    releases: DataFrame,
    release_groups: DataFrame,
    reference_date: date,
    days: int = FRESH_DAYS,
    include_past: bool = True,
    include_future: bool = True,
) -> DataFrame:
    """Return albums first released within `days` of `reference_date`, keeping each one's lowest-ID release."""
    start_date = reference_date - timedelta(days if include_past else 0)
    end_date = reference_date + timedelta(days if include_future else 0)
    albums = (
        release_groups.filter(
            F.col("first_year").between(start_date.year, end_date.year)
        )
        .select(
            "release_group_mbid",
            first_release_date().alias("release_date"),
            "primary_type",
            F.get(elements("secondary_types"), 0).alias("secondary_type"),
        )
        .filter(F.col("release_date").between(start_date, end_date))
    )
    album_releases = releases.join(albums, "release_group_mbid").select(
        "release_id",
        "release_group_mbid",
        "release_mbid",
        F.col("name").alias("release_name"),
        "release_date",
        F.col("artist_credit_name").alias("artist_name"),
        F.sort_array(F.array_distinct(credited_ids())).alias("artist_mbids"),
        "primary_type",
        "secondary_type",
        F.sort_array(F.array_distinct(elements("tags.tag"))).alias("release_tags"),
    )
    return first_by(
        album_releases, ["release_group_mbid"], ["release_id", "release_mbid"]
    ).drop("release_id")


def fresh_releases(
    albums: DataFrame, release_dimension: DataFrame, listens: DataFrame
) -> DataFrame:
    """Enrich fresh albums with artwork, listen counts and the total number of albums."""
    listen_counts = listens.groupBy("release_mbid").agg(
        F.count("*").alias("listen_count")
    )
    return (
        albums.join(
            release_dimension.select("release_mbid", "caa_id"), "release_mbid", "left"
        )
        .join(listen_counts, "release_mbid", "left")
        .select(
            *albums.columns,
            "caa_id",
            F.zeroifnull("listen_count").alias("listen_count"),
        )
        .withColumn("total_count", albums.agg(F.count("*")).scalar())
    )


def user_fresh_releases(
    albums: DataFrame,
    listens: DataFrame,
    reference_date: date,
    threshold: int = MIN_CONFIDENCE,
) -> DataFrame:
    """Rank fresh albums for each user by `confidence`, the user's total listen count for the album's artists."""
    album_artists = albums.selectExpr(
        "release_mbid",
        "size(artist_mbids) AS artists",
        "explode(artist_mbids) AS artist_mbid",
    )
    artist_listens = listens.selectExpr(
        "user_id", "explode(artist_credit_mbids) AS artist_mbid"
    )
    candidates = (
        artist_listens.groupBy("user_id", "artist_mbid")
        .count()
        .join(album_artists, "artist_mbid")
        .filter(f"artists > 1 OR count >= {threshold}")
        .groupBy("user_id", "release_mbid")
        .agg(F.sum("count").alias("confidence"))
        .filter(F.col("confidence") >= threshold)
    )
    return (
        number_rows(
            candidates, ["user_id"], [F.desc("confidence"), "release_mbid"], "rank"
        )
        .join(albums, "release_mbid")
        .selectExpr(
            "user_id",
            "release_mbid",
            "int(rank)",
            "confidence",
            "release_name",
            "artist_name",
            "release_date",
        )
        .withColumn("is_future", F.col("release_date") > reference_date)
    )

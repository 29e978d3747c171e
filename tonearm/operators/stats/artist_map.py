"""Listening statistics by artist country."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.functions.lists import collect_in_order


def artist_map(
    artist_counts: DataFrame,
    scope: Sequence[str],
    countries: DataFrame,
    artist_list_agg: Column | None = None,
) -> DataFrame:
    """Roll up artist listen counts by `scope` and country, excluding artists without an alpha-3 country code.

    `artist_list_agg` is the aggregate that collects a country's artists; by default the most played come first.
    """
    if artist_list_agg is None:
        artist_list_agg = collect_in_order(
            "artist_mbid", -F.col("listen_count"), "artist_mbid"
        )
    artist_countries = countries.filter("alpha3 IS NOT NULL").selectExpr(
        "artist_mbid", "name", "alpha3 AS country"
    )
    return (
        artist_counts.join(artist_countries, "artist_mbid")
        .groupBy(*scope, "country")
        .agg(
            F.count("*").alias("artist_count"),
            F.sum("listen_count").alias("listen_count"),
            artist_list_agg.alias("artist_mbids"),
        )
    )

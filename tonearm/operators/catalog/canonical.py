"""Catalog deduplication: one canonical release per release group and one recording per normalized artist and title."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.functions.catalog_fields import (
    VARIOUS_ARTISTS,
    credited_ids,
    track_recordings,
)
from tonearm.functions.lists import elements, position_in
from tonearm.functions.text import lookup_key
from tonearm.operators.ranking import number_rows
from tonearm.operators.rows import first_by
from tonearm.operators.skew import lookup, with_group_totals

# Release group types and medium formats, most preferred first.
PLAIN_TYPES = ("Album", "Single", "EP")
PRIMARY_TYPES = (*PLAIN_TYPES, "Other", "Broadcast")
SECONDARY_TYPES = ("Soundtrack", "Remix", "Demo", "Live", "Compilation", "DJ-mix")
MEDIUM_FORMATS = ("CD", "SACD", "Digital Media", "DVD", "Blu-ray", "Vinyl", "Cassette")

NAME_LENGTH_LIMIT = 500

# The earliest release event with a known country. A missing month or day sorts late in its year or month.
_BEST_ISSUE = """
    array_min(transform(
        filter(issues, i -> i.country IS NOT NULL),
        i -> struct(
            i.date_year IS NULL AS undated,
            if(i.date_year IS NULL, NULL, array(i.date_year, nvl(i.date_month, 12), nvl(i.date_day, 28))) AS date,
            i.country AS country)))"""

_INDEX_COLUMNS = (
    "recording_mbid",
    "recording_name",
    "artist_credit_id",
    "artist_credit_name",
    "artist_mbids",
    "release_mbid",
    "release_name",
    "release_rank",
)


def rank_releases(releases: DataFrame, release_groups: DataFrame) -> DataFrame:
    """Assign a global preference rank, starting at 1, to releases that have a medium and a known release group."""
    secondary_rank = F.array_min(
        F.transform(
            elements("secondary_types"), lambda kind: position_in(SECONDARY_TYPES, kind)
        )
    )
    primary_rank = position_in(PRIMARY_TYPES, "primary_type")
    album_sort_key = F.struct(
        F.col("artist_credit_name") == VARIOUS_ARTISTS,
        secondary_rank.isNotNull() | (primary_rank > len(PLAIN_TYPES)),
        primary_rank,
        F.zeroifnull(secondary_rank),
    )
    albums = release_groups.select(
        "release_group_mbid",
        album_sort_key.alias("album_kind"),
        "artist_credit_id",
        "name",
    )
    format_ranks = F.transform(
        elements("media"),
        lambda medium: position_in(MEDIUM_FORMATS, medium["medium_format"]),
    )
    candidates = releases.select(
        "release_mbid",
        "release_group_mbid",
        "release_id",
        F.array_min(format_ranks).alias("best_format"),
        F.expr(_BEST_ISSUE).alias("best_issue"),
    ).filter("best_format IS NOT NULL")
    order = [
        "album_kind",
        "best_format",
        F.asc_nulls_last("best_issue"),
        "artist_credit_id",
        "name",
        "release_id",
    ]
    ranked = number_rows(
        candidates.join(albums, "release_group_mbid"),
        [],
        [*order, "release_mbid"],
        "release_rank",
    )
    return ranked.select("release_mbid", "release_group_mbid", "release_rank")


def best_editions(ranked_releases: DataFrame) -> DataFrame:
    """Return the top-ranked release in each release group."""
    canonical_mbid = F.min_by("release_mbid", "release_rank").alias(
        "canonical_release_mbid"
    )
    return ranked_releases.groupBy("release_group_mbid").agg(canonical_mbid)


def canonical_releases(releases: DataFrame, ranked_releases: DataFrame) -> DataFrame:
    """Return every release with its rank (null if unranked) and the canonical release of its release group."""
    with_rank = releases.select("release_mbid", "release_group_mbid").join(
        ranked_releases.drop("release_group_mbid"), "release_mbid", "left"
    )
    with_canonical = lookup(
        with_rank, best_editions(ranked_releases), "release_group_mbid"
    )
    return with_canonical.select(
        "release_mbid", "release_group_mbid", "release_rank", "canonical_release_mbid"
    )


def released_recordings(
    recordings: DataFrame, releases: DataFrame, ranked_releases: DataFrame
) -> DataFrame:
    """Return one row per recording on each ranked release, with the normalized names used to build lookup keys."""
    keyed_releases = releases.select(
        "release_mbid",
        F.col("name").alias("release_name"),
        lookup_key("name").alias("release_key"),
        F.array_distinct(track_recordings()).alias("recording_mbids"),
    ).join(ranked_releases.drop("release_group_mbid"), "release_mbid")
    release_tracks = keyed_releases.withColumn(
        "recording_mbid", F.explode("recording_mbids")
    )
    keyed_recordings = recordings.select(
        "recording_mbid",
        F.col("name").alias("recording_name"),
        "artist_credit_id",
        "artist_credit_name",
        credited_ids().alias("artist_mbids"),
        lookup_key("artist_credit_name", "name").alias("recording_key"),
    )
    return (
        release_tracks.join(keyed_recordings, "recording_mbid")
        .filter(
            f"length(artist_credit_name) + length(recording_name) + length(release_name) < {NAME_LENGTH_LIMIT}"
        )
        .select(*_INDEX_COLUMNS, "recording_key", "release_key")
    )


def lookup_index(recording_releases: DataFrame, with_release: list[bool]) -> DataFrame:
    """Return the preferred recording and release per lookup key (normalized artist, title and optional release name)."""
    keyed = recording_releases.withColumn(
        "with_release", F.explode(F.lit(with_release))
    ).selectExpr(
        "with_release",
        "if(with_release, recording_key || release_key, recording_key) AS lookup_key",
        *_INDEX_COLUMNS,
    )
    return first_by(
        keyed, ["with_release", "lookup_key"], ["release_rank", "recording_mbid"]
    )


def recording_redirects(recording_releases: DataFrame) -> DataFrame:
    """Map each released recording to the canonical recording and release for its lookup key."""
    best_releases = recording_releases.groupBy("recording_mbid", "recording_key").agg(
        F.min(F.struct("release_rank", "recording_mbid", "release_mbid")).alias("best")
    )
    with_canonical = with_group_totals(
        best_releases,
        ["recording_key"],
        ["recording_mbid"],
        {"winner": F.col("best")},
        F.min,
    )
    return with_canonical.selectExpr(
        "recording_mbid",
        "winner.recording_mbid AS canonical_recording_mbid",
        "winner.release_mbid AS canonical_release_mbid",
        "winner.recording_mbid <> recording_mbid AS is_redirect",
    )


def preferred_releases(redirects: DataFrame) -> DataFrame:
    """Return the canonical release to display for each released recording."""
    return redirects.selectExpr(
        "recording_mbid", "canonical_release_mbid AS release_mbid"
    )

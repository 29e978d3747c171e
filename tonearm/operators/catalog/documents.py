"""Denormalized documents for recording, artist and release group pages."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.functions.catalog_fields import (
    credited_ids,
    credits,
    track_recordings,
    voted_tags,
)
from tonearm.functions.lists import (
    collect_in_order,
    elements,
    filter_non_null_field,
    nulls_last,
    or_empty,
    sort_structs,
)
from tonearm.operators.rows import union_with_label, union_all

_TAG_FIELDS = ("tag", "votes", "is_genre")


def _current_urls() -> Column:
    return F.sort_array(
        F.array_distinct(
            elements(F.expr("filter(links, link -> link.ended IS NOT TRUE).url"))
        )
    )


def _owned_tags(level: str) -> Column:
    """Return the row's upvoted tags, each labeled with its entity type and ID."""

    def add_entity(entry: Column) -> Column:
        fields = (entry[field].alias(field) for field in _TAG_FIELDS)
        return F.struct(
            F.lit(level).alias("level"), F.col(f"{level}_mbid").alias("mbid"), *fields
        )

    return F.transform(voted_tags(), add_entity)


def _credited_artists(entities: DataFrame, key: str, artists: DataFrame) -> DataFrame:
    """Collect each entity's known artists and their URLs in credit order, plus their tags (once per artist)."""
    entries = entities.select(
        key, F.posexplode(credits()).alias("place", "entry")
    ).select(key, "place", "entry.*")
    details = artists.select(
        "artist_mbid",
        _current_urls().alias("urls"),
        _owned_tags("artist").alias("tags"),
    )
    artist = F.struct("artist_mbid", "credited_name", "join_phrase", "urls")
    return (
        entries.join(details, "artist_mbid")
        .groupBy(key)
        .agg(
            collect_in_order(artist, "place").alias("artists"),
            F.flatten(F.collect_set("tags")).alias("artist_tags"),
        )
    )


def _performers(recordings: DataFrame, artists: DataFrame) -> DataFrame:
    performers = recordings.select(
        "recording_mbid", F.inline(filter_non_null_field("performers", "artist_mbid"))
    )
    distinct_performers = F.collect_set(F.struct("artist_mbid", "name", "instrument"))
    return (
        performers.join(artists.select("artist_mbid", "name"), "artist_mbid")
        .groupBy("recording_mbid")
        .agg(
            sort_structs(distinct_performers, "artist_mbid", "instrument").alias(
                "performers"
            )
        )
    )


def recording_documents(
    recordings: DataFrame,
    artists: DataFrame,
    release_groups: DataFrame,
    release_dimension: DataFrame,
    preferred_releases: DataFrame,
) -> DataFrame:
    """Build one document per recording with its artists, performers, preferred release and tags.

    Tags are combined from the recording, its artists and its release group.
    """
    releases = release_dimension.select(
        "release_mbid", "release_name", "release_group_mbid", "caa_id"
    ).join(
        release_groups.select(
            "release_group_mbid", _owned_tags("release_group").alias("album_tags")
        ),
        "release_group_mbid",
    )
    base = recordings.select(
        "recording_mbid",
        "name",
        "length_ms",
        "artist_credit_name",
        _owned_tags("recording").alias("own_tags"),
    )
    tags = F.concat("own_tags", or_empty("artist_tags"), or_empty("album_tags"))
    return (
        base.join(
            _credited_artists(recordings, "recording_mbid", artists),
            "recording_mbid",
            "left",
        )
        .join(_performers(recordings, artists), "recording_mbid", "left")
        .join(
            preferred_releases.join(releases, "release_mbid"), "recording_mbid", "left"
        )
        .select(
            *base.drop("own_tags").columns,
            or_empty("artists").alias("artists"),
            or_empty("performers").alias("performers"),
            "release_mbid",
            "release_name",
            "release_group_mbid",
            "caa_id",
            sort_structs(tags, "level", "mbid", *_TAG_FIELDS).alias("tags"),
        )
    )


def artist_documents(
    artists: DataFrame, areas: DataFrame, release_groups: DataFrame, covers: DataFrame
) -> DataFrame:
    """Build one document per artist with its life span, area, URLs, tags and full discography sorted by date."""
    release_group = F.struct(
        "release_group_mbid",
        "name",
        "artist_credit_name",
        "primary_type",
        elements("secondary_types").alias("secondary_types"),
        "first_year",
        "caa_id",
    )
    date_order = [
        *map(nulls_last, ("first_year", "first_month", "first_day")),
        "release_group_mbid",
    ]
    discographies = (
        release_groups.join(covers, "release_group_mbid", "left")
        .withColumn("artist_mbid", F.explode(F.array_distinct(credited_ids())))
        .groupBy("artist_mbid")
        .agg(collect_in_order(release_group, *date_order).alias("release_groups"))
    )
    return (
        artists.join(
            areas.selectExpr("area_id", "name AS area_name"), "area_id", "left"
        )
        .join(discographies, "artist_mbid", "left")
        .select(
            "artist_mbid",
            "name",
            "artist_type",
            "begin_year",
            "end_year",
            "area_name",
            _current_urls().alias("urls"),
            sort_structs(voted_tags(), *_TAG_FIELDS).alias("tags"),
            or_empty("release_groups").alias("release_groups"),
        )
    )


def _track_lists(releases: DataFrame, recordings: DataFrame) -> DataFrame:
    """Build each release's ordered media list, enriching every track with its recording details."""
    release_key = ["release_group_mbid", "release_mbid"]
    media = releases.select(
        *release_key, F.posexplode(elements("media")).alias("medium_no", "medium")
    )
    tracks = media.select(
        *release_key,
        "medium_no",
        "medium.medium_format",
        F.posexplode_outer(elements("medium.tracks.recording_mbid")).alias(
            "track_no", "recording_mbid"
        ),
    )
    track = F.expr(
        "if(track_no IS NULL, NULL, struct(recording_mbid, name, artist_credit_name, length_ms))"
    )
    return (
        tracks.join(recordings, "recording_mbid", "left")
        .groupBy(*release_key, "medium_no", "medium_format")
        .agg(F.array_compact(collect_in_order(track, "track_no")).alias("tracks"))
        .groupBy(*release_key)
        .agg(
            collect_in_order(F.struct("medium_format", "tracks"), "medium_no").alias(
                "media"
            )
        )
    )


def release_group_documents(
    release_groups: DataFrame,
    releases: DataFrame,
    recordings: DataFrame,
    artists: DataFrame,
    covers: DataFrame,
    best_editions: DataFrame,
) -> DataFrame:
    """Build one document per release group with artists, tags, cover art and its canonical release's track lists."""
    canonical_ids = best_editions.withColumnRenamed(
        "canonical_release_mbid", "release_mbid"
    )
    canonical = releases.select("release_mbid", "media").join(
        canonical_ids, "release_mbid"
    )
    key = "release_group_mbid"
    return (
        release_groups.join(covers, key, "left")
        .join(_credited_artists(release_groups, key, artists), key, "left")
        .join(_track_lists(canonical, recordings), key, "left")
        .select(
            key,
            "name",
            "primary_type",
            "caa_id",
            or_empty("artists").alias("artists"),
            sort_structs(voted_tags(), *_TAG_FIELDS).alias("tags"),
            "release_mbid",
            or_empty("media").alias("media"),
        )
    )


def stale_recordings(
    recordings: DataFrame,
    artists: DataFrame,
    releases: DataFrame,
    release_groups: DataFrame,
    preferred_releases: DataFrame,
    since: datetime,
) -> DataFrame:
    """Find recordings whose documents were invalidated by updates after `since`, with the updated entity types."""
    is_updated = F.col("last_updated") > since
    artist_ids = F.concat(credited_ids(), elements("performers.artist_mbid"))
    by_artist = recordings.select(
        "recording_mbid", F.explode(artist_ids).alias("artist_mbid")
    )
    release_details = releases.select(
        "release_group_mbid", "release_mbid", "media", "last_updated"
    )
    updated_releases = union_with_label(
        "reason",
        {
            "release": release_details.filter(is_updated),
            "release_group": release_details.join(
                release_groups.filter(is_updated), "release_group_mbid", "left_semi"
            ),
        },
    )
    directly_affected = {
        "recording": recordings.filter(is_updated).select("recording_mbid"),
        "artist": by_artist.join(
            artists.filter(is_updated), "artist_mbid", "left_semi"
        ).select("recording_mbid"),
    }
    affected = union_all(
        [
            union_with_label("reason", directly_affected),
            updated_releases.select(
                "reason", F.explode(track_recordings()).alias("recording_mbid")
            ),
            updated_releases.join(preferred_releases, "release_mbid").select(
                "reason", "recording_mbid"
            ),
        ]
    )
    return _with_reasons(affected, "recording_mbid")


def _with_reasons(affected: DataFrame, key: str) -> DataFrame:
    return affected.groupBy(key).agg(
        F.sort_array(F.collect_set("reason")).alias("reasons")
    )


def last_front_cover_upload() -> Column:
    """Return the time of a release's latest front cover upload."""
    return F.array_max(F.expr("filter(covers, cover -> cover.is_front).uploaded"))


def stale_artists(
    artists: DataFrame, release_groups: DataFrame, releases: DataFrame, since: datetime
) -> DataFrame:
    """Find artists whose documents were invalidated by updates or new front covers after `since`, with the reasons."""
    is_updated = F.col("last_updated") > since
    credited_artist = F.explode(credited_ids()).alias("artist_mbid")
    with_new_cover = release_groups.join(
        releases.filter(last_front_cover_upload() > since),
        "release_group_mbid",
        "left_semi",
    )
    affected = {
        "artist": artists.filter(is_updated).select("artist_mbid"),
        "release_group": release_groups.filter(is_updated).select(credited_artist),
        "cover": with_new_cover.select(credited_artist),
    }
    return _with_reasons(union_with_label("reason", affected), "artist_mbid")


def stale_release_groups(
    release_groups: DataFrame,
    artists: DataFrame,
    releases: DataFrame,
    recordings: DataFrame,
    best_editions: DataFrame,
    since: datetime,
) -> DataFrame:
    """Find release groups whose documents were invalidated by updates after `since`, with the updated entity types."""
    key = "release_group_mbid"
    is_updated = F.col("last_updated") > since
    canonical = releases.join(
        best_editions.selectExpr("canonical_release_mbid AS release_mbid"),
        "release_mbid",
    )
    credited_artists = release_groups.select(
        key, F.explode(credited_ids()).alias("artist_mbid")
    )
    tracks = canonical.select(
        key, F.explode(track_recordings()).alias("recording_mbid")
    )
    affected = {
        "release_group": release_groups.filter(is_updated),
        "artist": credited_artists.join(
            artists.filter(is_updated), "artist_mbid", "left_semi"
        ),
        "release": canonical.filter(is_updated),
        "recording": tracks.join(
            recordings.filter(is_updated), "recording_mbid", "left_semi"
        ),
    }
    return _with_reasons(
        union_with_label(
            "reason", {reason: df.select(key) for reason, df in affected.items()}
        ),
        key,
    )

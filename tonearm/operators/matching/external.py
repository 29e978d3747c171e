"""Load album documents from streaming service catalogs and match recordings to their tracks."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.functions.json_values import (
    as_integer,
    as_list,
    as_object,
    as_string,
    parse_object,
)
from tonearm.functions.lists import collect_in_order, nulls_last, or_empty, position_in
from tonearm.functions.text import lookup_key
from tonearm.operators.rows import with_columns_evaluated_once, first_by, last_by
from tonearm.operators.skew import repartition_small_input

ALBUM_TTL_DAYS = 180

# Service album types in order of preference, and the separators that introduce a featured artist.
ALBUM_TYPES = ("album", "single", "compilation")
FEATURED_ARTIST_SEPARATORS = (" ft ", " feat ", " ft. ", " feat. ")

ENTITY_KEYS = {"albums": "album_id", "tracks": "track_id", "artists": "artist_id"}


def _artists(entity: Column) -> Column:
    def parse_artist(fields: Column) -> Column:
        return F.struct(
            as_string(fields["id"]).alias("artist_id"),
            as_string(fields["name"]).alias("artist_name"),
        )

    artists = F.transform(
        F.transform(as_list(entity["artists"]), as_object), parse_artist
    )
    return or_empty(F.filter(artists, lambda artist: artist["artist_id"].isNotNull()))


def _parse_track(fields: Column) -> Column:
    return F.struct(
        as_string(fields["id"]).alias("track_id"),
        as_string(fields["name"]).alias("track_name"),
        as_integer(fields["track_number"]).try_cast("int").alias("track_number"),
        _artists(fields).alias("artists"),
    )


def parse_albums(payloads: DataFrame) -> DataFrame:
    """Parse each album payload into a typed row. `service` is null if the document is invalid."""
    document = F.col("document")
    tracks = F.transform(
        F.transform(as_list(document["tracks"]), as_object), _parse_track
    )
    fields = {
        "service": "service",
        "album_id": "id",
        "album_name": "name",
        "album_type": "album_type",
    }
    albums = repartition_small_input(
        payloads.filter("protocol = 'album'"), "payload_id"
    )
    return with_columns_evaluated_once(albums, document=parse_object("body")).select(
        "payload_id",
        "received_at",
        *(as_string(document[key]).alias(name) for name, key in fields.items()),
        as_string(document["release_date"]).alias("release_date"),
        _artists(document).alias("artists"),
        or_empty(F.filter(tracks, lambda track: track["track_id"].isNotNull())).alias(
            "tracks"
        ),
    )


def merge_albums(
    parsed: DataFrame, existing_tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Upsert parsed documents into the albums, tracks and artists tables, keeping the latest record per key.

    Each row stores its source version in `mention`, so batches can be replayed or arrive out of order.
    """
    valid = parsed.filter("service IS NOT NULL")
    version_sql = "struct(received_at, payload_id, -place AS earliness) AS mention"
    albums = valid.filter("album_id IS NOT NULL").withColumn("place", F.lit(0))
    tracks = valid.selectExpr("*", "posexplode(tracks) AS (place, track)")
    artists = valid.selectExpr(
        "*", "posexplode(concat(flatten(tracks.artists), artists)) AS (place, artist)"
    )
    tables = {
        "albums": albums.selectExpr(
            "service",
            "album_id",
            "album_name",
            "album_type",
            "release_date",
            "artists.artist_id AS artist_ids",
            f"received_at + INTERVAL {ALBUM_TTL_DAYS} DAYS AS expires_at",
            version_sql,
        ),
        "tracks": tracks.selectExpr(
            "service",
            "track.track_id",
            "track.track_name",
            "track.track_number",
            "track.artists.artist_id AS artist_ids",
            "album_id",
            "release_date",
            version_sql,
        ),
        "artists": artists.selectExpr("service", "artist.*", version_sql),
    }
    for name, df in existing_tables.items():
        tables[name] = tables[name].unionByName(df)
    return {
        name: last_by(df, ["service", ENTITY_KEYS[name]], ["mention"])
        for name, df in tables.items()
    }


def artist_links(entities: DataFrame, key: str) -> DataFrame:
    """Build the bridge table from albums or tracks to their artists, with each artist's position."""
    return entities.selectExpr(
        "service", key, "posexplode(artist_ids) AS (position, artist_id)"
    )


def external_tracks(
    albums: DataFrame, tracks: DataFrame, artists: DataFrame
) -> DataFrame:
    """Enrich each track with its current artist names and album details."""
    artist_names = (
        artist_links(tracks, "track_id")
        .join(artists, ["service", "artist_id"])
        .groupBy("service", "track_id")
        .agg(collect_in_order("artist_name", "position").alias("artist_names"))
    )
    return (
        tracks.withColumnRenamed("release_date", "own_date")
        .join(artist_names, ["service", "track_id"], "left")
        .join(albums.drop("artist_ids"), ["service", "album_id"], "left")
        .selectExpr(
            "service",
            "track_id",
            "track_name",
            "track_number",
            "artist_ids",
            "coalesce(artist_names, array()) AS artist_names",
            "album_id",
            "album_name",
            "album_type",
            "if(album_id IS NULL, own_date, release_date) AS release_date",
            "expires_at",
        )
    )


def track_index(tracks: DataFrame) -> DataFrame:
    """Index track IDs in order of preference by service and lookup key, both with and without the album."""
    sort_keys = [
        position_in(ALBUM_TYPES, "album_type"),
        *map(nulls_last, ("release_date", "album_id", "track_number")),
    ]
    lookup_keys = {
        "full_key": F.when(
            F.isnotnull("album_id"),
            lookup_key("artist_names", "album_name", "track_name"),
        ),
        "short_key": lookup_key("artist_names", "track_name"),
    }
    return (
        tracks.withColumns(lookup_keys)
        .selectExpr(
            "*",
            "stack(2, true, full_key, false, short_key) AS (with_album, lookup_key)",
        )
        .filter("lookup_key IS NOT NULL")
        .groupBy("service", "with_album", "lookup_key")
        .agg(collect_in_order("track_id", *sort_keys).alias("track_ids"))
    )


def recording_names(
    redirects: DataFrame, recordings: DataFrame, releases: DataFrame
) -> DataFrame:
    """Return each recording's canonical artist, release and track names for streaming service lookups."""
    track_names = recordings.selectExpr(
        "recording_mbid AS canonical_recording_mbid",
        "artist_credit_name AS artist_name",
        "name AS track_name",
    )
    release_names = releases.selectExpr(
        "release_mbid AS canonical_release_mbid", "name AS release_name"
    )
    joined = redirects.join(track_names, "canonical_recording_mbid").join(
        release_names, "canonical_release_mbid"
    )
    return joined.select("recording_mbid", "artist_name", "release_name", "track_name")


def find_tracks(queries: DataFrame, key: str, index: DataFrame) -> DataFrame:
    """Look up `artist_name`, `release_name` and `track_name` in every service; return one row per service and `key`.

    The stages are: 1 with the album, 2 the same with featured artist separators removed, 3 without the album,
    4 without the album or separators. Unmatched rows have a null `stage` and empty `track_ids`.
    """
    stripped_artist = F.col("artist_name")
    for sep in FEATURED_ARTIST_SEPARATORS:
        stripped_artist = F.replace(stripped_artist, F.lit(sep), F.lit(" "))
    key_parts = {
        "artist": "artist_name",
        "plain": stripped_artist,
        "album": "release_name",
        "title": "track_name",
    }
    probes = queries.withColumns(
        {part: lookup_key(column) for part, column in key_parts.items()}
    ).selectExpr(
        key,
        """stack(4,
            1, true, artist || album || title,
            2, true, nullif(plain, artist) || album || title,
            3, false, artist || title,
            4, false, nullif(plain, artist) || title
        ) AS (stage, with_album, lookup_key)""",
    )
    matches = probes.join(index, ["with_album", "lookup_key"]).select(
        "service", key, "stage", "track_ids"
    )
    services = queries.select(
        key, index.agg(F.collect_set("service")).scalar().alias("services")
    )
    return (
        services.selectExpr("explode(services) AS service", key)
        .join(first_by(matches, ["service", key], ["stage"]), ["service", key], "left")
        .withColumn("track_ids", or_empty("track_ids"))
    )

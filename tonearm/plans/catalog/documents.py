"""Jobs that publish nested catalog documents and refresh them incrementally."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonearm.functions.times import from_micros
from tonearm.operators.catalog import canonical, documents
from tonearm.operators.matching.fuzzy import NO_MATCH
from tonearm.operators.matching.mapping import invalidate_lost_matches
from tonearm.operators.rows import union_with_label, union_all, upsert
from tonearm.plans.datasets import (
    CANONICAL_RELEASES,
    RECORDING_REDIRECTS,
    Datasets,
    build_matcher_tables,
)
from tonearm.plans.matching.mapping_store import MAPPING
from tonearm.session import map_concurrently
from tonearm.sources.scratch import materialize
from tonearm.sources.store import Store
from tonearm.sources.tables import revised_table_name

_AUDIT_COLUMNS = ("version", "reasons")


def _latest_edit_time(data: Datasets) -> datetime:
    edit_times = [
        table.select("last_updated")
        for table in (data.artists, data.recordings, data.release_groups)
    ]
    edit_times.append(
        data.releases.select(
            F.greatest("last_updated", documents.last_front_cover_upload()).alias(
                "last_updated"
            )
        )
    )
    return from_micros(
        union_all(edit_times).agg(F.unix_micros(F.max("last_updated"))).first()[0] or 0
    )


@dataclass(frozen=True)
class DocumentTable:
    """A versioned table of documents for one entity type.

    `build` creates the documents for the given catalog rows. `stale` finds the documents affected by edits since the
    given timestamp.
    """

    entity: str
    build: Callable[[Datasets, DataFrame], DataFrame]
    stale: Callable[[Datasets, datetime], DataFrame]

    @property
    def name(self) -> str:
        """The table name in the store."""
        return f"{self.entity}_documents"

    @property
    def key(self) -> str:
        """The name of the primary key column."""
        return f"{self.entity}_mbid"

    def catalog_rows(self, data: Datasets) -> DataFrame:
        """Return the source catalog table, which has one row per document."""
        return getattr(data, f"{self.entity}s")

    def publish(self, store: Store, df: DataFrame, edits_until: datetime) -> DataFrame:
        """Publish a full snapshot as version 1, recording `edits_until` as the watermark for catalog edits."""
        versioned = df.selectExpr(
            "*", "1 AS version", "CAST(array() AS array<string>) AS reasons"
        )
        return store.publish(
            self.name, versioned, version=1, edits_until=edits_until
        ).drop(*_AUDIT_COLUMNS)

    def rebuild(self, data: Datasets, store: Store) -> DataFrame:
        """Build and publish all documents."""
        return self.publish(
            store, self.build(data, self.catalog_rows(data)), _latest_edit_time(data)
        )

    def refresh(self, data: Datasets, store: Store) -> None:
        """Rebuild and upsert documents affected by edits since the watermark, and advance it in the same commit."""
        properties = store.properties[self.name]
        watermark = datetime.fromisoformat(properties["edits_until"])
        last_edit = _latest_edit_time(data)
        if last_edit <= watermark:
            return
        stale = materialize(self.stale(data, watermark))
        version = properties["version"] + 1
        rebuilt = self.build(
            data, self.catalog_rows(data).join(stale, self.key, "left_semi")
        )
        rebuilt = materialize(
            rebuilt.withColumn("version", F.lit(version)).join(stale, self.key)
        )
        merged = upsert(store.read(self.name), rebuilt, [self.key])
        store.publish(self.name, merged, version=version, edits_until=last_edit)


def _best_editions(data: Datasets) -> DataFrame:
    return canonical.best_editions(data.ranked_releases)


RECORDINGS = DocumentTable(
    "recording",
    lambda data, df: documents.recording_documents(
        df,
        data.artists,
        data.release_groups,
        data.release_dimension,
        data.preferred_releases,
    ),
    lambda data, since: documents.stale_recordings(
        data.recordings,
        data.artists,
        data.releases,
        data.release_groups,
        data.preferred_releases,
        since,
    ),
)
ARTISTS = DocumentTable(
    "artist",
    lambda data, df: documents.artist_documents(
        df, data.areas, data.release_groups, data.group_covers
    ),
    lambda data, since: documents.stale_artists(
        data.artists, data.release_groups, data.releases, since
    ),
)
ALBUMS = DocumentTable(
    "release_group",
    lambda data, df: documents.release_group_documents(
        df,
        data.releases,
        data.recordings,
        data.artists,
        data.group_covers,
        _best_editions(data),
    ),
    lambda data, since: documents.stale_release_groups(
        data.release_groups,
        data.artists,
        data.releases,
        data.recordings,
        _best_editions(data),
        since,
    ),
)


def recording_documents(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish one document per recording: artists, links, performers, tags at three levels, release and artwork."""
    return RECORDINGS.rebuild(Datasets(spark, data_dir, out), Store(spark, out))


def artist_documents(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish one document per artist: life span, area, links, tags and discography."""
    return ARTISTS.rebuild(Datasets(spark, data_dir, out), Store(spark, out))


def release_group_documents(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish one document per release group: artists, tags, and the media and tracks of its canonical release."""
    return ALBUMS.rebuild(Datasets(spark, data_dir, out), Store(spark, out))


def refresh_recording_documents(
    spark: SparkSession, data_dir: str, out: str
) -> DataFrame:
    """Incrementally refresh the recording documents in `out` and return their versions."""
    store = Store(spark, out)
    RECORDINGS.refresh(Datasets(spark, data_dir, afresh=True), store)
    return store.read(RECORDINGS.name).selectExpr(
        "recording_mbid",
        *_AUDIT_COLUMNS,
        "name",
        "release_mbid",
        "caa_id",
        "array_size(tags) AS tag_count",
    )


def refresh_artist_album_documents(
    spark: SparkSession,
    data_dir: str,
    out: str,
    entities: Sequence[str] = ("artist", "release_group"),
) -> DataFrame:
    """Incrementally refresh the artist and/or release group documents in `out` and return their versions."""
    data = Datasets(spark, data_dir, afresh=True)
    store = Store(spark, out)
    tables = {
        ARTISTS.entity: (ARTISTS, "release_groups"),
        ALBUMS.entity: (ALBUMS, "flatten(media.tracks)"),
    }

    def refresh_entity(entity: str) -> DataFrame:
        table, items_expr = tables[entity]
        table.refresh(data, store)
        return store.read(table.name).selectExpr(
            f"{table.key} AS mbid",
            *_AUDIT_COLUMNS,
            "name",
            f"array_size({items_expr}) AS item_count",
        )

    return union_with_label(
        "entity", dict(zip(entities, map_concurrently(spark, refresh_entity, entities)))
    )


def rebuild_catalog(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the canonical tables and all documents, then invalidate stored matches whose recording no longer exists.

    The three canonical tables and the fuzzy matcher's index are written in a single commit. The document builds and
    later jobs that use `out` read the committed tables.
    """
    source = Datasets(spark, data_dir, afresh=True)
    store = Store(spark, out)
    source.released_recordings = materialize(source.released_recordings)
    store.commit(
        replace={
            CANONICAL_RELEASES: canonical.canonical_releases(
                source.releases, source.ranked_releases
            ),
            RECORDING_REDIRECTS: source.recording_redirects,
            **build_matcher_tables(source.lookup_index),
        }
    )
    data = Datasets(spark, data_dir, store.root)
    data.link(store)
    tables = (RECORDINGS, ARTISTS, ALBUMS)
    recordings, artists, albums = map_concurrently(
        spark, lambda table: table.rebuild(data, store), tables
    )

    def invalidate_orphans(matches: DataFrame) -> DataFrame:
        return invalidate_lost_matches(matches, recordings).drop("invalidated")

    mapping_update = (
        {MAPPING: invalidate_orphans(store.read(MAPPING))} if store.has(MAPPING) else {}
    )
    data.revise(
        store, "track_texts", invalidate_orphans(data.track_texts), mapping_update
    )

    stored_matches = store.read(revised_table_name("track_texts")).filter(
        F.col("match_type") != NO_MATCH
    )
    match_statuses = invalidate_lost_matches(stored_matches, recordings).select(
        "recording_msid", "recording_mbid", "match_type", "invalidated", "last_updated"
    )
    recording_details = (
        recordings.withColumns(
            {
                "recording_name": F.col("name"),
                "artist_mbid": F.get("artists.artist_mbid", 0),
            }
        )
        .join(
            albums.selectExpr("release_group_mbid", "name AS release_group_name"),
            "release_group_mbid",
            "left",
        )
        .join(
            artists.selectExpr("artist_mbid", "name AS first_artist_name"),
            "artist_mbid",
            "left",
        )
    )
    return match_statuses.join(recording_details, "recording_mbid", "left").select(
        *match_statuses.columns,
        "recording_name",
        "release_mbid",
        "release_group_name",
        "first_artist_name",
    )

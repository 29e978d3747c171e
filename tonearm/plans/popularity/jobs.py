"""Popularity datasets, and the lookups and artist pages built on them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tonearm.operators import popularity
from tonearm.operators.actions import requested_ids
from tonearm.operators.catalog.colors import front_cover_colors
from tonearm.operators.rows import union_with_label
from tonearm.plans.datasets import Datasets
from tonearm.session import map_concurrently
from tonearm.sources.scratch import materialize
from tonearm.sources.store import Store

CORPORA = ("live", "history")
POOLED = "pooled"


def _publish_popularity(
    data: Datasets,
    store: Store,
    corpora: Sequence[str],
    entities: Sequence[str],
    by_artist: bool,
) -> DataFrame:
    """Publish a table per corpus and entity, plus a pooled table once the store has both corpora."""
    # Materialize the historical corpus so that it is parsed only once for all entities.
    listens = {
        name: data.listens if name == "live" else materialize(data.history)
        for name in corpora
    }

    def publish_entity(entity: str) -> DataFrame:
        names = {
            corpus: f"{corpus}_{entity}{'_by_artist' if by_artist else ''}"
            for corpus in (*CORPORA, POOLED)
        }
        counts = {
            names[name]: popularity.compute_popularity(
                listens[name], entity, data.releases, by_artist
            )
            for name in corpora
        }
        store.commit(replace=counts)
        tables = {
            corpus: store.read(names[corpus])
            for corpus in CORPORA
            if store.has(names[corpus])
        }
        if len(tables) == len(CORPORA):
            tables[POOLED] = store.publish(
                names[POOLED], popularity.pooled(tables.values())
            )
        return union_with_label("corpus", tables)

    published = union_with_label(
        "entity",
        dict(zip(entities, map_concurrently(data.spark, publish_entity, entities))),
    )
    return published.select("corpus", *published.drop("corpus").columns)


def popularity_datasets(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    corpora: Sequence[str] = CORPORA,
) -> DataFrame:
    """Publish exact listen and listener counts by recording, release, album and artist, per corpus and pooled."""
    return _publish_popularity(
        Datasets(spark, data_dir, out),
        Store(spark, out),
        corpora,
        popularity.ENTITIES,
        by_artist=False,
    )


def popularity_by_artist(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    corpora: Sequence[str] = CORPORA,
) -> DataFrame:
    """Publish exact listen and listener counts for artists' recordings, releases and albums, per corpus and pooled."""
    data = Datasets(spark, data_dir, out)
    store = Store(spark, out)
    return _publish_popularity(
        data, store, corpora, popularity.ARTIST_ENTITIES, by_artist=True
    )


def popularity_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up popularity across both corpora for all bulk requests, preserving request order."""
    data = Datasets(spark, data_dir)
    pooled = {
        entity: data.pooled_popularity(entity)
        for entity in ("artist", "release", "recording")
    }
    return popularity.look_up_popularity(
        requested_ids(data.user_actions), union_with_label("entity", pooled)
    )


def artist_top_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's ten most played recordings and albums across both corpora, with names and cover colors."""
    data = Datasets(spark, data_dir)
    pooled = {
        entity: data.pooled_popularity(entity, by_artist=True)
        for entity in ("recording", "release_group")
    }
    return popularity.artist_top_entities(
        union_with_label("entity", pooled),
        data.recordings,
        data.preferred_releases,
        data.release_dimension,
        data.release_group_dimension,
        front_cover_colors(data.releases),
    )


def ranked_discography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each artist's full discography, including unplayed albums, by popularity and then date."""
    data = Datasets(spark, data_dir)
    return popularity.ranked_discography(
        data.artists, data.release_groups, data.pooled_popularity("release_group")
    )

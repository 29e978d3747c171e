"""Jobs for dimension tables, canonical tables, ID lookups and cover colors."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonearm.operators.actions import requested_ids
from tonearm.operators.catalog import canonical, colors, dimensions, resolution
from tonearm.operators.rows import union_with_label
from tonearm.operators.social.feedback import current_feedback
from tonearm.plans.datasets import (
    CANONICAL_RECORDINGS,
    CANONICAL_RELEASES,
    MATCHER_TABLES,
    SEED,
    Datasets,
    build_matcher_tables,
)
from tonearm.session import map_concurrently
from tonearm.sources.scratch import materialize
from tonearm.sources.store import Store

COVER_COLORS = "cover_colors"

METADATA_TABLES: dict[str, Callable[[Datasets], DataFrame]] = {
    "artist_countries": lambda data: data.artist_countries,
    "artist_credit_bridge": lambda data: dimensions.artist_credit_bridge(
        data.credit_entries
    ),
    "recording_dimension": lambda data: dimensions.recording_dimension(
        data.recordings, data.artists
    ),
    "release_dimension": lambda data: data.release_dimension,
    "release_group_dimension": lambda data: data.release_group_dimension,
    "recording_tags": lambda data: data.recording_tags,
    "current_feedback": lambda data: current_feedback(data.user_actions),
}


def artist_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each artist's country from the nearest area up the hierarchy that has a country code."""
    return Datasets(spark, data_dir).artist_countries


def artist_credit_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table between artist credits and artists."""
    return dimensions.artist_credit_bridge(Datasets(spark, data_dir).credit_entries)


def credits_by_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted list of credits that each artist appears in."""
    return dimensions.credits_by_artist(Datasets(spark, data_dir).credit_entries)


def recording_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per recording with its length and the ordered credits of known artists."""
    data = Datasets(spark, data_dir)
    return dimensions.recording_dimension(data.recordings, data.artists)


def release_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per release with its release group, first release year, ordered credits and artwork."""
    return Datasets(spark, data_dir).release_dimension


def release_group_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per release group with ordered credits, first release year and artwork from its releases."""
    return Datasets(spark, data_dir).release_group_dimension


def import_metadata_tables(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    tables: Sequence[str] = tuple(METADATA_TABLES),
) -> DataFrame:
    """Refresh the given dimension tables (all by default) and return their row counts."""
    data = Datasets(spark, data_dir, out)
    store = Store(spark, out)
    published = map_concurrently(
        spark, lambda name: store.publish(name, METADATA_TABLES[name](data)), tables
    )
    row_counts = (table.agg(F.count("*").alias("row_count")) for table in published)
    return union_with_label("table_name", dict(zip(tables, row_counts)))


def canonical_releases(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish all releases with their global preference rank and their release group's canonical release."""
    data = Datasets(spark, data_dir, afresh=True)
    releases = canonical.canonical_releases(data.releases, data.ranked_releases)
    return Store(spark, out).publish(CANONICAL_RELEASES, releases)


def canonical_recordings(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the lookup index that maps each normalized artist and title to its preferred recording and release.

    If `rebuild_catalog` has published fuzzy matcher tables to `out`, they are replaced in the same commit to keep
    them consistent with the index.
    """
    index = Datasets(spark, data_dir, afresh=True).lookup_index
    store = Store(spark, out)
    store.commit(
        replace=(
            build_matcher_tables(index)
            if store.has(MATCHER_TABLES[0])
            else {CANONICAL_RECORDINGS: index}
        )
    )
    return store.read(CANONICAL_RECORDINGS)


def canonical_recording_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each released recording to its canonical recording and release."""
    return Datasets(spark, data_dir).recording_redirects


def resolve_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve all bulk ID lookups: follow redirects for merged IDs, then add the name and canonical ID."""
    data = Datasets(spark, data_dir)
    return resolution.resolve_entities(
        requested_ids(data.user_actions),
        data.artists,
        data.releases,
        data.recordings,
        canonical.canonical_releases(data.releases, data.ranked_releases),
        data.recording_redirects,
    )


def sync_cover_colors(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Sync the stored colors with the current front covers and report which were added, removed or kept."""
    store = Store(spark, out)
    current_colors = colors.front_cover_colors(Datasets(spark, data_dir).releases)
    stored_colors = (
        store.read(COVER_COLORS) if store.has(COVER_COLORS) else current_colors.limit(0)
    )
    changes = materialize(colors.reconcile_colors(stored_colors, current_colors))
    store.publish(COVER_COLORS, changes.filter("change <> 'removed'").drop("change"))
    return changes


def nearest_cover_colors(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Find the releases with the closest cover colors for each color request, and randomly sample among them."""
    data = Datasets(spark, data_dir)
    return colors.find_by_color(
        data.user_actions, colors.front_cover_colors(data.releases), data.releases, seed
    )

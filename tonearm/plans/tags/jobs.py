"""Jobs for recording tags, tag percentiles and tag co-occurrence."""

from pyspark.sql import DataFrame, SparkSession

from tonearm.operators import tags
from tonearm.plans.datasets import Datasets
from tonearm.sources.store import Store


def _tagged_tables(data: Datasets) -> dict[str, DataFrame]:
    return {
        "artist": data.artists,
        "recording": data.recordings,
        "release": data.releases,
        "release_group": data.release_groups,
    }


def recording_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recording's tag votes, including those inherited from its artists and release groups."""
    return Datasets(spark, data_dir).recording_tags


def recording_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `recording_tags` filtered to genre tags."""
    return Datasets(spark, data_dir).recording_genres


def tag_percentiles(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish each recording's popularity percentile within each of its tags, based on the historical corpus."""
    return Store(spark, out).publish(
        "tag_percentiles", Datasets(spark, data_dir, out).tag_percentiles
    )


def tag_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tag usage per entity type and flag tags that are too common to be informative."""
    return tags.tag_usage(_tagged_tables(Datasets(spark, data_dir)))


def tag_cooccurrence(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish co-occurrence counts for tag pairs on the same artist, recording, release or release group."""
    pairs = tags.tag_cooccurrence(_tagged_tables(Datasets(spark, data_dir, out)))
    return Store(spark, out).publish("tag_cooccurrence", pairs)


def related_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 related tags for each tag, excluding overly common tags."""
    return tags.related_tags(_tagged_tables(Datasets(spark, data_dir)))

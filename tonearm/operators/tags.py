"""Tags and genres: vote propagation to recordings, popularity percentiles and tag co-occurrence."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonearm.functions.catalog_fields import credited_ids, track_recordings, voted_tags
from tonearm.operators.ranking import top_k
from tonearm.operators.rows import union_with_label, union_all
from tonearm.operators.skew import lookup, repartition_for_compute, skew_safe_semi_join
from tonearm.sources.scratch import materialize

POPULAR_TAG_USES = 10_000
TAGS_PER_CHUNK = 64


def recording_tags(
    recordings: DataFrame,
    artists: DataFrame,
    releases: DataFrame,
    release_groups: DataFrame,
    genres_only: bool = False,
) -> DataFrame:
    """Sum positive tag votes per recording and source: the recording itself, its artists or its release groups.

    A release group contributes its own votes and those of all its releases, once per track that uses the recording.
    """

    def extract_votes(table: DataFrame, key: str) -> DataFrame:
        entries = table.select(key, F.inline("tags")).filter(
            "tag IS NOT NULL AND votes > 0"
        )
        return (entries.filter("is_genre") if genres_only else entries).selectExpr(
            key, "tag", "bigint(votes) AS votes"
        )

    release_group_key = "release_group_mbid"
    release_group_votes = (
        union_all(
            [
                extract_votes(release_groups, release_group_key),
                extract_votes(releases, release_group_key),
            ]
        )
        .groupBy(release_group_key, "tag")
        .agg(F.sum("votes").alias("votes"))
    )
    track_counts = (
        releases.join(release_groups, release_group_key, "left_semi")
        .select(
            release_group_key, F.explode(track_recordings()).alias("recording_mbid")
        )
        .groupBy(release_group_key, "recording_mbid")
        .count()
        .join(recordings, "recording_mbid", "left_semi")
    )
    artist_credits = recordings.select(
        "recording_mbid", F.explode(credited_ids()).alias("artist_mbid")
    )
    sources = {
        "recording": extract_votes(recordings, "recording_mbid"),
        "artist": artist_credits.join(
            extract_votes(artists, "artist_mbid"), "artist_mbid"
        ).drop("artist_mbid"),
        "release-group": track_counts.join(
            release_group_votes, release_group_key
        ).selectExpr("recording_mbid", "tag", "votes * count AS votes"),
    }
    return (
        union_with_label("source", sources)
        .groupBy("recording_mbid", "source", "tag")
        .agg(F.sum("votes").alias("votes"))
    )


def tag_percentiles(tagged: DataFrame, listens: DataFrame) -> DataFrame:
    """Compute each recording's popularity percentile within its source and tag: 0 is the most played, 1 the least.

    Only distinct play counts are ranked. A tag with n listens has at most about sqrt(2n) of them.
    """
    play_counts = listens.groupBy("recording_mbid").agg(F.count("*").alias("plays"))
    with_plays = materialize(
        lookup(tagged, play_counts, "recording_mbid").fillna({"plays": 0})
    )
    keys = ["source", "tag", "plays"]
    window = Window.partitionBy("source", "tag")
    percent = F.try_divide(
        F.row_number().over(window.orderBy(F.desc("plays"))) - 1,
        F.count("*").over(window) - 1,
    )
    percentiles = (
        with_plays.select(*keys)
        .distinct()
        .withColumn("popularity_percent", F.coalesce(percent, F.lit(1.0)))
    )
    return with_plays.join(percentiles, keys).select(
        *tagged.columns, "popularity_percent"
    )


def _tag_sets(tables: Mapping[str, DataFrame]) -> DataFrame:
    tags = F.sort_array(F.array_distinct(voted_tags()["tag"])).alias("tags")
    return union_with_label(
        "entity", {entity: table.select(tags) for entity, table in tables.items()}
    )


def tag_usage(
    tables: Mapping[str, DataFrame], threshold: int = POPULAR_TAG_USES
) -> DataFrame:
    """Count the entities of each type per tag. `popular_uses` is the sum of the counts that exceed `threshold`."""
    columns = [f"{entity}_uses" for entity in tables]
    return (
        _tag_sets(tables)
        .selectExpr("entity", "explode(tags) AS tag")
        .groupBy("tag")
        .agg(
            *(
                F.count_if(F.col("entity") == entity).alias(name)
                for entity, name in zip(tables, columns)
            )
        )
        .withColumn(
            "popular_uses",
            F.expr(
                " + ".join(f"if({name} > {threshold}, {name}, 0)" for name in columns)
            ),
        )
    )


def tag_cooccurrence(
    tables: Mapping[str, DataFrame], among: DataFrame | None = None
) -> DataFrame:
    """Return co-occurring tag pairs, scored 2 per shared entity and limited to the `tag` values in `among` if given.

    Every pair is part of the output, so none can be pruned. Identical tag sets are deduplicated before pairing,
    and long tag lists are split into chunks that are distributed across tasks.
    """
    tag_sets = _tag_sets(tables).groupBy("tags").count().filter("size(tags) > 1")
    if among is not None:
        exploded = tag_sets.selectExpr(
            "sha2(to_json(tags), 256) AS set_id", "count", "explode(tags) AS tag"
        )
        filtered_sets = skew_safe_semi_join(exploded, among, "tag").groupBy(
            "set_id", "count"
        )
        tag_sets = filtered_sets.agg(
            F.sort_array(F.collect_list("tag")).alias("tags")
        ).filter("size(tags) > 1")
    chunks = tag_sets.selectExpr(
        "*", f"explode(sequence(1, size(tags) - 1, {TAGS_PER_CHUNK})) AS first"
    )
    return (
        repartition_for_compute(chunks, "tags", "first")
        .selectExpr(
            "count", "tags", f"explode(slice(tags, first, {TAGS_PER_CHUNK})) AS tag0"
        )
        .selectExpr("count", "tag0", "explode(tags) AS tag1")
        .filter("tag0 < tag1")
        .groupBy("tag0", "tag1")
        .agg((2 * F.sum("count")).alias("score"))
    )


def related_tags(
    tables: Mapping[str, DataFrame], min_score: int = 5, size: int = 50
) -> DataFrame:
    """Return each tag's top co-occurring tags, excluding those too common to be informative.

    Tags on too few entities to reach `min_score` dominate the longest tag lists and are pruned before pairing.
    """
    usage = materialize(tag_usage(tables))
    total_uses = sum(F.col(f"{entity}_uses") for entity in tables)
    pairs = tag_cooccurrence(tables, among=usage.filter(2 * total_uses >= min_score))
    directed_edges = pairs.filter(F.col("score") >= min_score).selectExpr(
        "stack(2, tag0, tag1, tag1, tag0) AS (tag, related_tag)", "score"
    )
    popular_tags = usage.filter("popular_uses > 0").selectExpr("tag AS related_tag")
    candidates = directed_edges.join(popular_tags, "related_tag", "left_anti")
    ranked = top_k(candidates, ["tag"], [F.desc("score"), "related_tag"], size)
    return ranked.select("tag", "rank", "related_tag", "score")


def tags_by_recording(percentiles: DataFrame) -> DataFrame:
    """Collect each recording's tags and their percentiles into an array sorted by source and tag."""
    entry = F.struct("source", "tag", "votes", "popularity_percent")
    return percentiles.groupBy("recording_mbid").agg(
        F.sort_array(F.collect_list(entry)).alias("tags")
    )

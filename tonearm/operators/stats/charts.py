"""Charts of the most played artists, recordings, releases and release groups."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonearm.functions.lists import collect_in_order, or_empty
from tonearm.operators.actions import filter_valid_actions, page_size
from tonearm.operators.catalog.dimensions import credited_names
from tonearm.operators.ranking import top_k_with_totals
from tonearm.operators.skew import lookup, bloom_prefilter
from tonearm.operators.stats.entities import RECORDINGS, Dimensions, Entity
from tonearm.operators.stats.ranges import (
    StatsRange,
    count_in_ranges,
    explode_range_counts,
    range_table,
    roll_up_range_counts,
)
from tonearm.sources.scratch import materialize

CHART_SIZE = 1000
USER_SHARE_CAP = 500
ENTITIES_PER_TASK = 50_000

_DIGEST_BYTES = 16
_USER_SCOPE = ["user_id", "stats_range"]


class EntityCounts(NamedTuple):
    """Materialized listen counts by user and entity. `range_counts` holds one count for each of the `ranges`."""

    rows: DataFrame
    ranges: Sequence[StatsRange]


def submitted_counts(
    listens: DataFrame, ranges: Sequence[StatsRange], *entities: Entity
) -> DataFrame:
    """Count listens by user and submitted metadata, using only the columns that `entities` require.

    Names and ids dominate the row size, so listens are grouped by a digest of them. Joining them back co-locates
    rows with identical metadata, which compress well in files and in shuffles that keep them together.
    """
    columns = sorted({column for entity in entities for column in entity.submitted})
    digest = F.substring(
        F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256)), 1, _DIGEST_BYTES
    )
    # A non-nullable join key avoids an inferred null filter, which would compute every listen's digest twice.
    metadata_key = F.coalesce(digest, F.lit(b"")).alias("spelling")
    distinct_metadata = (
        listens.select(*columns).distinct().select(*columns, metadata_key)
    )
    counts = count_in_ranges(listens, ranges, "user_id", metadata_key)
    return lookup(counts, distinct_metadata, "spelling").select(
        "user_id", *columns, "range_counts"
    )


def entity_counts(
    submitted: DataFrame,
    ranges: Sequence[StatsRange],
    entity: Entity,
    dimensions: Dimensions,
) -> EntityCounts:
    """Aggregate `submitted_counts` by user and entity, as the input to user and sitewide charts.

    Names and ids make rows wide, so all ranges share one row. An entity gets a row per range only if the user submitted
    several case variants of its names, since each range shows the lexicographically smallest variant played in it.
    """
    resolved = entity.resolve(
        submitted.select("user_id", *entity.submitted, "range_counts"), dimensions
    )
    base_columns = ["user_id", *entity.ids, *entity.carried]
    indices = f"sequence(0, {len(ranges) - 1})"
    # Partitioning by a hash keeps the lowercased names out of the shuffle.
    hashed = resolved.select(
        *base_columns,
        *entity.names,
        "range_counts",
        _entity_hash(entity).alias("entity_hash"),
    )
    keys = ["entity_hash", "share", *base_columns]
    variant_counts = roll_up_range_counts(
        _repartition_by_entity(materialize(hashed)), ranges, *keys, *entity.names
    )
    merged = variant_counts.withColumns(_folded_names(entity)).groupBy(
        *keys, *_folded_names(entity)
    )
    merged = merged.agg(
        F.collect_list(
            F.struct(F.struct(*entity.names).alias("names"), "range_counts")
        ).alias("parts")
    )

    total = "aggregate(parts, 0L, (total, part) -> total + part.range_counts[place])"
    names_in_range = "filter(parts, part -> part.range_counts[place] > 0).names"
    min_names = ", ".join(
        f"array_min({names_in_range}.{name}) AS {name}" for name in entity.names
    )
    merge_variants_sql = f"""inline(CASE
        WHEN size(parts) = 1 THEN parts
        WHEN array_min(parts.names) = array_max(parts.names)
            THEN array(struct(parts[0].names AS names, transform({indices}, place -> {total}) AS range_counts))
        ELSE transform({indices}, place -> struct(
            struct({min_names}) AS names, transform({indices}, other -> if(other = place, {total}, 0L)) AS range_counts))
        END)"""
    df = merged.selectExpr(*base_columns, merge_variants_sql).filter(
        "array_max(range_counts) > 0"
    )
    return EntityCounts(
        materialize(df.select(*base_columns, "names.*", "range_counts")), ranges
    )


def _repartition_by_entity(df: DataFrame) -> DataFrame:
    """Repartition a materialized table by `entity_hash`, salting only skewed entities with the user id in `share`."""
    row_counts = df.groupBy("entity_hash").count()
    flagged = df.join(
        F.broadcast(row_counts.filter(F.col("count") > ENTITIES_PER_TASK)),
        "entity_hash",
        "left",
    )
    salted = flagged.withColumn("share", F.expr("if(count IS NULL, 0, user_id)"))
    # Size partitions by row count: these rows compress too well for shuffle size to reflect the load on a task.
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, df.count() // ENTITIES_PER_TASK
    )
    return salted.repartition(num_partitions, "entity_hash", "share")


def _entity_hash(entity: Entity) -> Column:
    return F.xxhash64(*map(F.lower, entity.names), *entity.ids)


def _explode_entity_ranges(
    df: DataFrame, ranges: Sequence[StatsRange], entity: Entity
) -> DataFrame:
    return explode_range_counts(
        df.withColumns(
            {"entity_hash": _entity_hash(entity), "shown": entity.is_presentable()}
        ),
        ranges,
    )


def _folded_names(entity: Entity) -> dict[str, Column]:
    return {f"folded_{name}": F.lower(name) for name in entity.names}


def _merge_spellings(
    counts: DataFrame, scope: list[str], entity: Entity, listens: Column
) -> DataFrame:
    """Sum counts for rows whose names differ only in case, keeping the lexicographically smallest of each name.

    `min` on strings forces a sort-based aggregation. The hash is the first grouping key to minimize string comparisons.
    """
    leading_keys = ["entity_hash", *scope, "shown"]
    return (
        counts.groupBy(
            *leading_keys, *_folded_names(entity), *entity.ids, *entity.carried
        )
        .agg(
            *(F.min(name).alias(name) for name in entity.names),
            F.sum(listens).alias("listen_count"),
        )
        .select(*leading_keys, *entity.identity, *entity.carried, "listen_count")
    )


def _chart_sort_order(entity: Entity) -> list[Column]:
    return [F.desc(column) for column in ("listen_count", *entity.identity)]


def _rank_top_entities(
    counts: DataFrame, scope: list[str], entity: Entity, size: int
) -> DataFrame:
    return top_k_with_totals(
        counts,
        scope,
        _chart_sort_order(entity),
        size,
        ["entity_hash"],
        {"total_count": F.lit(1)},
    )


def _filter_presentable(
    top: DataFrame, scope: list[str], entity: Entity, detail_columns: Sequence[str] = ()
) -> DataFrame:
    """Drop non-presentable rows from a top-k chart, leaving gaps in `rank` and reducing `total_count`."""
    # The top-k limit bounds each window partition to the chart size.
    hidden_count = F.count_if(~F.col("shown")).over(Window.partitionBy(*scope))
    return (
        top.withColumn("total_count", F.col("total_count") - hidden_count)
        .filter("shown")
        .select(
            *sorted(scope),
            "rank",
            *entity.identity,
            *entity.carried,
            *detail_columns,
            "listen_count",
            "total_count",
        )
    )


def _user_chart(
    counts: EntityCounts,
    entity: Entity,
    size: int,
    add_details: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Rank entities per user and range, repartitioning by user before exploding. Skewed users are split across tasks."""
    df, ranges = counts
    row_counts = df.groupBy(F.col("user_id").alias("owner")).count()
    total_rows, max_user_rows = (
        value or 0 for value in row_counts.agg(F.sum("count"), F.max("count")).first()
    )
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, total_rows // ENTITIES_PER_TASK
    )
    detail_columns = add_details(df).drop(*df.columns).columns

    def rank_with_window(user_counts: DataFrame) -> DataFrame:
        window = Window.partitionBy(*_USER_SCOPE).orderBy(*_chart_sort_order(entity))
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        exploded = _explode_entity_ranges(
            add_details(user_counts).repartition(num_partitions, "user_id"),
            ranges,
            entity,
        )
        ranked = exploded.withColumns(
            {
                "rank": F.row_number().over(window),
                "total_count": F.count("*").over(full_window),
            }
        )
        return _filter_presentable(
            ranked.filter(F.col("rank") <= size), _USER_SCOPE, entity, detail_columns
        )

    if max_user_rows <= ENTITIES_PER_TASK:
        return rank_with_window(df)
    skewed_users = row_counts.filter(F.col("count") > ENTITIES_PER_TASK)
    same_user = F.expr("user_id <=> owner")
    top = _rank_top_entities(
        _explode_entity_ranges(
            lookup(df, skewed_users, same_user, "left_semi"), ranges, entity
        ),
        _USER_SCOPE,
        entity,
        size,
    )
    skewed_charts = _filter_presentable(
        add_details(top), _USER_SCOPE, entity, detail_columns
    )
    return rank_with_window(
        lookup(df, skewed_users, same_user, "left_anti")
    ).unionByName(skewed_charts)


def _with_artwork(df: DataFrame, dimensions: Dimensions) -> DataFrame:
    return df.join(
        dimensions.release_dimension.select("release_mbid", "caa_id"),
        "release_mbid",
        "left",
    )


def user_chart(
    counts: EntityCounts, entity: Entity, dimensions: Dimensions, size: int = CHART_SIZE
) -> DataFrame:
    """Return each user's most played entities per range. Recordings include artist credits and artwork."""
    if entity is not RECORDINGS:
        return _user_chart(counts, entity, size)

    def add_details(df: DataFrame) -> DataFrame:
        with_credits = df.join(
            credited_names(dimensions.recordings), "recording_mbid", "left"
        )
        return _with_artwork(
            with_credits.withColumn("credited_names", or_empty("credited_names")),
            dimensions,
        )

    return _user_chart(counts, entity, size, add_details)


def brief_user_chart(
    counts: EntityCounts, entity: Entity, size: int = CHART_SIZE
) -> DataFrame:
    """Return a user chart using the columns common to all entity types: `name`, `mbid` and `artist_name`."""
    name_column, mbid_column = entity.identity[:2]
    return _user_chart(counts, entity, size).selectExpr(
        "stats_range",
        "user_id",
        "rank",
        f"{name_column} AS name",
        f"{mbid_column} AS mbid",
        "artist_name",
        "listen_count",
        "total_count",
    )


def sitewide_chart(
    counts: EntityCounts,
    entity: Entity,
    dimensions: Dimensions,
    size: int = CHART_SIZE,
    cap: int = USER_SHARE_CAP,
) -> DataFrame:
    """Return the top sitewide entities per range. Each user adds at most `cap` listens per entity, so none dominates."""
    (df, ranges), scope = counts, ["stats_range"]
    capped_counts = (
        F.least(F.col("range_counts")[index], F.lit(cap))
        for index in range(len(ranges))
    )
    capped = df.withColumn("range_counts", F.array(*capped_counts))
    variant_counts = _explode_entity_ranges(
        roll_up_range_counts(capped, ranges, *entity.identity, *entity.carried),
        ranges,
        entity,
    )
    merged = _merge_spellings(
        variant_counts.withColumns(_folded_names(entity)),
        scope,
        entity,
        F.col("listen_count"),
    )
    top = _rank_top_entities(merged, scope, entity, size)
    if entity is not RECORDINGS:
        return _filter_presentable(top, scope, entity)
    return _filter_presentable(
        _with_artwork(top, dimensions), scope, entity, ["caa_id"]
    )


def chart_documents(brief_chart: DataFrame, ranges: Sequence[StatsRange]) -> DataFrame:
    """Build one document per range and user with the bounds in epoch seconds, the total, and the rows in rank order."""
    documents = brief_chart.groupBy("stats_range", "user_id", "total_count").agg(
        collect_in_order(F.struct("name", "mbid", "listen_count"), "rank").alias("data")
    )
    return documents.join(
        range_table(brief_chart.sparkSession, ranges), "stats_range"
    ).selectExpr(
        "stats_range",
        "user_id",
        "unix_seconds(from_ts) AS from_ts",
        "unix_seconds(to_ts) AS to_ts",
        "total_count",
        "data",
    )


def chart_requests(actions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return valid page requests for existing users' charts; `user_id` is the chart's owner."""
    requests = filter_valid_actions(actions, "get_top_artists").select(
        "action_id",
        F.col("other_user_id").alias("user_id"),
        F.col("label").alias("stats_range"),
        F.zeroifnull("item_offset").cast("long").alias("first"),
        page_size().alias("size"),
    )
    return requests.filter("first >= 0 AND size > 0").join(
        accounts.select("user_id", "user_name"), "user_id"
    )


def chart_pages(
    requests: DataFrame, chart: DataFrame, *shown: Column | str
) -> DataFrame:
    """Return the user chart page for each request. `position` is zero-based and, unlike `rank`, has no gaps."""
    position = F.row_number().over(Window.partitionBy(*_USER_SCOPE).orderBy("rank")) - 1
    prefiltered = bloom_prefilter(chart, requests, *_USER_SCOPE).withColumn(
        "position", position
    )
    return (
        lookup(requests, prefiltered, _USER_SCOPE, "inner")
        .filter("position >= first AND position < first + size")
        .select(
            "action_id", "position", "user_name", *shown, "listen_count", "total_count"
        )
    )

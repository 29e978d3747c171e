"""Transformations for each section of a user's year in review. Years are UTC calendar years."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonearm.functions.lists import collect_in_order
from tonearm.functions.times import utc, weekday_name
from tonearm.operators.ranking import top_k, top_k_with_totals
from tonearm.operators.recommend.playlists import draw_playlists, limit_per_artist
from tonearm.operators.rows import union_with_label
from tonearm.operators.similarity.sessions import DEFAULT_DURATION
from tonearm.operators.similarity.users import Tastes, similar_users
from tonearm.operators.skew import lookup, salt_column, repartition_for_compute
from tonearm.operators.stats.artist_map import artist_map
from tonearm.operators.stats.charts import (
    brief_user_chart,
    entity_counts,
    submitted_counts,
)
from tonearm.operators.stats.entities import (
    ARTISTS,
    RECORDINGS,
    RELEASE_GROUPS,
    Dimensions,
)
from tonearm.operators.stats.ranges import calendar_year
from tonearm.sources.scratch import materialize

TOP_ENTITIES = 50
TOP_GENRES = 25
TOP_CREDITS = 50
DISCOVERY_PLAYS = 4
MISSED_NEIGHBORS = 3
MISSED_CANDIDATES = 200
VOTES_PER_TASK = 500_000


def filter_to_year(listens: DataFrame, year: int) -> DataFrame:
    """Filter listens to the given calendar year."""
    return listens.filter(calendar_year(year).contains())


def _count_user_listens(listens: DataFrame, year: int, *keys) -> DataFrame:
    return (
        filter_to_year(listens, year)
        .groupBy("user_id", *keys)
        .agg(F.count("*").alias("listen_count"))
    )


def _explode_artists(listens: DataFrame) -> DataFrame:
    return listens.withColumn("artist_mbid", F.explode("artist_credit_mbids")).filter(
        "artist_mbid IS NOT NULL"
    )


def _count_by_weekday(listens: DataFrame, year: int, *keys: str) -> DataFrame:
    return _count_user_listens(
        listens, year, F.weekday("listened_at").alias("weekday"), *keys
    )


def listen_counts(listens: DataFrame, year: int) -> DataFrame:
    """Count each user's listens in the year."""
    return _count_user_listens(listens, year)


def listening_time(listens: DataFrame, recordings: DataFrame, year: int) -> DataFrame:
    """Sum each user's listening time in seconds, using a default duration when the catalog length is missing."""
    return _habits(listens, recordings, year).select("user_id", "listening_seconds")


def top_weekday(listens: DataFrame, year: int) -> DataFrame:
    """Return each user's weekday with the most listens. Ties go to the earliest day, starting from Monday."""
    return _count_by_weekday(listens, year).groupBy("user_id").agg(_busiest_weekday())


def _busiest_weekday() -> Column:
    return weekday_name(
        F.expr("min_by(weekday, struct(-listen_count, weekday))")
    ).alias("top_weekday")


def _habits(listens: DataFrame, recordings: DataFrame, year: int) -> DataFrame:
    """Compute each user's listen count, listening time and top weekday in a single pass."""
    total_ms = F.expr(
        f"sum(listen_count * coalesce(length_ms, {DEFAULT_DURATION * 1000})) AS milliseconds"
    )
    total_listens = F.sum("listen_count").alias("listen_count")
    return (
        _count_by_weekday(listens, year, "recording_mbid")
        .join(
            recordings.select("recording_mbid", "length_ms"), "recording_mbid", "left"
        )
        .groupBy("user_id", "weekday")
        .agg(total_listens, total_ms)
        .groupBy("user_id")
        .agg(
            total_listens,
            (F.sum("milliseconds") / 1000).alias("listening_seconds"),
            _busiest_weekday(),
        )
    )


def new_artist_counts(listens: DataFrame, year: int) -> DataFrame:
    """Count the artists each user first listened to in the year. Users with no new artists are omitted."""
    return (
        _explode_artists(listens.filter(F.col("listened_at") < utc(year + 1)))
        .groupBy("user_id", "artist_mbid")
        .agg(F.min("listened_at").alias("listened_at"))
        .transform(_count_user_listens, year)
        .withColumnRenamed("listen_count", "new_artist_count")
    )


def listening_summary(
    listens: DataFrame, recordings: DataFrame, year: int
) -> DataFrame:
    """Return each active user's listen count, listening time, top weekday and new artist count."""
    metrics = _habits(listens, recordings, year)
    new_artists = new_artist_counts(listens, year)
    return metrics.join(new_artists, "user_id", "left").fillna({"new_artist_count": 0})


def listens_per_day(listens: DataFrame, year: int) -> DataFrame:
    """Count each active user's listens per day of the year, filling missing days with zero."""
    all_dates = F.sequence(F.lit(date(year, 1, 1)), F.lit(date(year, 12, 31)))
    return (
        _count_user_listens(listens, year, F.to_date("listened_at").alias("listen_day"))
        .groupBy("user_id")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(listen_day, listen_count))) AS counts"
            )
        )
        .withColumn("listen_day", F.explode(all_dates))
        .selectExpr(
            "user_id", "listen_day", "coalesce(counts[listen_day], 0) AS listen_count"
        )
    )


def release_years(
    listens: DataFrame, release_dimension: DataFrame, year: int
) -> DataFrame:
    """Count each user's listens by the album's original release year."""
    year_by_release = release_dimension.selectExpr(
        "release_mbid", "first_year AS release_year"
    ).dropna()
    return (
        _count_user_listens(listens, year, "release_mbid")
        .join(year_by_release, "release_mbid")
        .groupBy("user_id", "release_year")
        .agg(F.sum("listen_count").alias("listen_count"))
    )


def top_entities(
    listens: DataFrame, dimensions: Dimensions, year: int, size: int = TOP_ENTITIES
) -> DataFrame:
    """Return each user's top artists, recordings and release groups."""
    ranges = [calendar_year(year)]
    entities = (ARTISTS, RECORDINGS, RELEASE_GROUPS)
    raw_counts = materialize(submitted_counts(listens, ranges, *entities))
    charts = {
        entity.name: brief_user_chart(
            entity_counts(raw_counts, ranges, entity, dimensions), entity, size
        )
        for entity in entities
    }
    return union_with_label("entity", charts).drop("stats_range")


def top_genres(
    listens: DataFrame, recording_genres: DataFrame, year: int, size: int = TOP_GENRES
) -> DataFrame:
    """Return each user's top genres, including ties. Each listen is weighted by its recording's genre votes."""
    votes = recording_genres.groupBy("recording_mbid", F.col("tag").alias("genre")).agg(
        F.sum("votes").alias("votes")
    )
    genres = votes.groupBy("recording_mbid").agg(
        F.collect_list(F.struct("genre", "votes")).alias("genres")
    )
    plays = lookup(
        _count_user_listens(listens, year, "recording_mbid"),
        genres,
        "recording_mbid",
        "inner",
    )
    plays = materialize(plays.drop("recording_mbid"))
    # Exploding genres fans out the rows, so size the aggregation and ranking tasks by the exploded row count.
    num_tasks = (plays.agg(F.sum(F.size("genres"))).first()[0] or 0) // VOTES_PER_TASK
    exploded = plays.selectExpr("user_id", "listen_count", "inline(genres)").withColumn(
        "_salt", salt_column(plays, ["genre"])
    )
    genre_counts = (
        repartition_for_compute(exploded, "user_id", "_salt", tasks=num_tasks)
        .groupBy("user_id", "_salt", "genre")
        .agg(F.expr("sum(listen_count * votes) AS genre_count"))
    )
    totals = {"total": F.col("genre_count")}
    ranked = top_k_with_totals(
        genre_counts,
        ["user_id"],
        [F.desc("genre_count")],
        size,
        ["genre"],
        totals,
        ties=True,
    )
    return ranked.selectExpr(
        "user_id",
        "genre",
        "genre_count",
        "100D * genre_count / total AS genre_percent",
        "rank",
    )


def countries(listens: DataFrame, artist_countries: DataFrame, year: int) -> DataFrame:
    """Aggregate each user's artists and listens by country, across all artists they listened to."""
    artists_agg = collect_in_order(
        "artist_mbid", "listen_count", "name", "artist_mbid", descending=True
    )
    return artist_map(
        _count_user_listens(_explode_artists(listens), year, "artist_mbid"),
        ["user_id"],
        artist_countries,
        artists_agg,
    )


def new_releases(
    listens: DataFrame,
    release_group_dimension: DataFrame,
    year: int,
    top_credits: int = TOP_CREDITS,
) -> DataFrame:
    """Return the release groups first released in the year by any artist in each user's top artist credits."""
    credit_counts = _count_user_listens(
        listens, year, F.array_compact("artist_credit_mbids").alias("credit")
    )
    ranked_credits = top_k(
        credit_counts.filter("size(credit) > 0"),
        ["user_id"],
        [F.desc("listen_count"), "credit"],
        top_credits,
    )
    new_release_groups = release_group_dimension.filter(F.col("first_year") == year)
    return (
        ranked_credits.selectExpr("user_id", "explode(credit) AS artist_mbid")
        .distinct()
        .join(
            new_release_groups.withColumn(
                "artist_mbid", F.explode(F.array_distinct("artist_mbids"))
            ),
            "artist_mbid",
        )
        .select(
            "user_id",
            "release_group_mbid",
            "release_group_name",
            "artist_name",
            "caa_id",
        )
        .distinct()
    )


def nearest_users(listens: DataFrame, year: int) -> DataFrame:
    """Find each user's nearest neighbors based on their listens in the year."""
    return similar_users(Tastes(filter_to_year(listens, year)))


def tracks(
    listens: DataFrame,
    recordings: DataFrame,
    year: int,
    min_plays: int = DISCOVERY_PLAYS,
) -> DataFrame:
    """Return the catalog recordings each user played in the year, with a discovery flag.

    A discovery is a recording that the user first played in that year and played at least `min_plays` times.
    """
    return (
        listens.filter(F.col("listened_at") < utc(year + 1))
        .groupBy("user_id", "recording_mbid")
        .agg(
            F.count_if(F.col("listened_at") >= utc(year)).alias("listen_count"),
            F.min("listened_at").alias("first_listened_at"),
        )
        .filter("listen_count > 0")
        .join(recordings, "recording_mbid")
        .selectExpr(
            "user_id",
            "recording_mbid",
            "name AS recording_name",
            "artist_credit_name AS artist_name",
            "listen_count",
            "first_listened_at",
            f"year(first_listened_at) = {year} AND listen_count >= {min_plays} AS is_discovery",
        )
    )


def _with_drawn_positions(candidates: DataFrame, seed: int) -> DataFrame:
    """Add a playlist `position` to the candidate tracks, null for those that were not sampled."""
    join_keys = ["user_id", "recording_mbid"]
    candidates = materialize(candidates)
    return candidates.join(
        draw_playlists(candidates.select(*join_keys), ["user_id"], seed),
        join_keys,
        "left",
    )


def discovery_playlists(
    year_tracks: DataFrame, recordings: DataFrame, seed: int
) -> DataFrame:
    """Return each user's discoveries within the per-artist limit, with playlist positions for a sample of them."""
    discoveries = year_tracks.filter("is_discovery").select(
        "user_id", "recording_mbid", "listen_count"
    )
    return _with_drawn_positions(
        limit_per_artist(discoveries, ["user_id"], "listen_count", recordings), seed
    )


def _neighbor_scores(neighbors: DataFrame, plays: DataFrame, size: int) -> DataFrame:
    """Sum neighbor play counts for each recording that could rank in a user's top `size` unheard recordings.

    Heavy listeners are neighbors of many users, so joining their full library would cause a large fan-out. The
    neighbor with the largest library is therefore pruned to recordings that another neighbor also played, or that
    are outranked by fewer than N recordings, where N is `size` plus the number of recordings the user has heard.
    Pruned recordings cannot reach the top `size`.
    """
    neighbor_plays = plays.filter("recent > 0").selectExpr(
        "user_id AS other_user_id", "recording_mbid", "recent"
    )
    # The window runs over distinct play counts, not over recordings.
    neighbor_window = Window.partitionBy("other_user_id")
    num_outranking = F.sum("count").over(
        neighbor_window.orderBy(F.desc("recent"))
    ) - F.col("count")
    play_histogram = (
        neighbor_plays.groupBy("other_user_id", "recent")
        .count()
        .withColumn("outranking", num_outranking)
    )

    library_sizes = plays.groupBy("user_id").agg(
        F.count("*").alias("heard"), F.expr("count_if(recent > 0) AS library")
    )
    pairs = lookup(
        neighbors,
        library_sizes.selectExpr("user_id AS other_user_id", "library"),
        "other_user_id",
        "inner",
    )
    size_rank = F.row_number().over(
        Window.partitionBy("user_id").orderBy(F.desc("library"), "other_user_id")
    )
    pairs = materialize(
        pairs.withColumn("is_largest", size_rank == 1).join(
            library_sizes.drop("library"), "user_id"
        )
    )
    largest_neighbors = pairs.filter("is_largest").select(
        "user_id", "other_user_id", "heard"
    )

    largest_scores = (
        lookup(largest_neighbors, play_histogram, "other_user_id", "inner")
        .filter(f"outranking < heard + {size}")
        .join(neighbor_plays, ["other_user_id", "recent"])
        .selectExpr("user_id", "recording_mbid", "recent AS score")
    )
    other_scores = (
        pairs.filter("NOT is_largest")
        .join(neighbor_plays, "other_user_id")
        .groupBy("user_id", "recording_mbid")
        .agg(F.sum("recent").alias("score"))
        .join(largest_neighbors, "user_id")
        .join(neighbor_plays, ["other_user_id", "recording_mbid"], "left")
        .selectExpr("user_id", "recording_mbid", "score + zeroifnull(recent) AS score")
    )
    return (
        largest_scores.unionByName(other_scores)
        .groupBy("user_id", "recording_mbid")
        .agg(F.max("score").alias("score"))
    )


def missed_playlists(
    listens: DataFrame,
    neighbors: DataFrame,
    recordings: DataFrame,
    year: int,
    seed: int,
    size: int = MISSED_CANDIDATES,
) -> DataFrame:
    """Return each user's top missed recordings, with playlist positions for a sample of them.

    A missed recording is one the user has never played but their nearest neighbors have played since the year began.
    """
    top_neighbors = materialize(
        neighbors.filter(F.col("rank") <= MISSED_NEIGHBORS).drop("similarity")
    )
    plays = materialize(
        listens.filter("recording_mbid <> ''")
        .groupBy("user_id", "recording_mbid")
        .agg(F.count_if(F.col("listened_at") >= utc(year)).alias("recent"))
    )
    unheard = _neighbor_scores(top_neighbors, plays, size).join(
        plays, ["user_id", "recording_mbid"], "left_anti"
    )
    candidates = top_k(unheard, ["user_id"], [F.desc("score")], size, ties=True).drop(
        "rank"
    )
    neighbor_ids = top_neighbors.groupBy("user_id").agg(
        collect_in_order("other_user_id", "rank").alias("neighbor_ids")
    )
    return _with_drawn_positions(
        limit_per_artist(candidates, ["user_id"], "score", recordings).join(
            neighbor_ids, "user_id"
        ),
        seed,
    )

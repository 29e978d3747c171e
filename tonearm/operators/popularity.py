"""Listen counts and distinct user counts for recordings, releases, release groups and artists."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.functions.catalog_fields import credited_ids, first_release_date
from tonearm.operators.catalog.colors import hex_color
from tonearm.operators.ranking import number_rows, top_k
from tonearm.operators.rows import union_with_label, union_all
from tonearm.operators.skew import lookup

ARTIST_ENTITIES = ("recording", "release", "release_group")
ENTITIES = (*ARTIST_ENTITIES, "artist")
MEASURES = ("listen_count", "user_count")
SKETCH_PRECISION = 14


def compute_popularity(
    listens: DataFrame, entity: str, releases: DataFrame, by_artist: bool = False
) -> DataFrame:
    """Count listens and exact distinct users per `mbid` of one entity type, optionally also per credited artist.

    Pre-aggregating by user reduces skew by spreading a popular entity over one key per listener.
    """
    artist_keys = ["artist_mbid"] if by_artist else []
    if by_artist or entity == "artist":
        listens = listens.withColumn(
            "artist_mbid", F.explode("artist_credit_mbids")
        ).filter("artist_mbid <> ''")
    mbid_col = "release_mbid" if entity == "release_group" else f"{entity}_mbid"
    per_user = (
        listens.filter(F.col(mbid_col) != "")
        .groupBy("user_id", *artist_keys, mbid_col)
        .count()
    )
    user_count = F.count("*")
    if entity == "release_group":
        release_to_group = releases.select("release_mbid", "release_group_mbid").filter(
            "release_group_mbid <> ''"
        )
        per_user = per_user.join(release_to_group, "release_mbid")
        user_count = F.count_distinct("user_id")
    return per_user.groupBy(*artist_keys, F.col(f"{entity}_mbid").alias("mbid")).agg(
        F.sum("count").alias("listen_count"), user_count.alias("user_count")
    )


def pooled(dfs: Iterable[DataFrame]) -> DataFrame:
    """Sum popularity counts across datasets. The datasets must have no users in common."""
    combined = union_all(dfs)
    return combined.groupBy(*combined.drop(*MEASURES).columns).agg(
        *(F.sum(name).alias(name) for name in MEASURES)
    )


def build_popularity_sketches(listens: DataFrame) -> DataFrame:
    """Compute the listen count and a HyperLogLog sketch of users (at most 16 KB) for each recording and artist."""
    listens_by_entity = {
        "recording": listens.selectExpr("user_id", "recording_mbid AS mbid"),
        "artist": listens.selectExpr("user_id", "explode(artist_credit_mbids) AS mbid"),
    }
    return (
        union_with_label("entity", listens_by_entity)
        .filter("mbid <> ''")
        .groupBy("entity", "mbid")
        .agg(
            F.count("*").alias("listen_count"),
            F.hll_sketch_agg("user_id", SKETCH_PRECISION).alias("audience"),
        )
    )


def merge_sketches(*sketches: DataFrame) -> DataFrame:
    """Merge outputs of `build_popularity_sketches`. A user present in several inputs is counted once."""
    grouped = union_all(sketches).groupBy("entity", "mbid")
    return grouped.agg(
        F.sum("listen_count").alias("listen_count"),
        F.hll_union_agg("audience").alias("audience"),
    )


def estimate_popularity(sketches: DataFrame) -> DataFrame:
    """Estimate distinct user counts from the sketches, with a standard error below 1%."""
    user_count_expr = (
        "least(greatest(hll_sketch_estimate(audience), 1), listen_count) AS user_count"
    )
    return sketches.selectExpr("entity", "mbid", "listen_count", user_count_expr)


def look_up_popularity(
    requests: DataFrame, popularity_by_entity: DataFrame
) -> DataFrame:
    """Return the popularity and request position of each requested ID. Counts are null for IDs with no listens."""
    joined = lookup(requests, popularity_by_entity, ["entity", "mbid"])
    return joined.select("action_id", "position", "entity", "mbid", *MEASURES)


def artist_top_entities(
    popularity_by_artist: DataFrame,
    recordings: DataFrame,
    preferred_releases: DataFrame,
    release_dimension: DataFrame,
    group_dimension: DataFrame,
    cover_colors: DataFrame,
    k: int = 10,
) -> DataFrame:
    """Return each artist's top recordings and albums with artwork and its color. Unknown IDs leave gaps in `rank`."""
    artwork_cols = ["caa_id", "caa_release_mbid"]
    recording_art = preferred_releases.join(release_dimension, "release_mbid").select(
        "recording_mbid", *artwork_cols
    )
    metadata_by_entity = {
        "recording": recordings.join(
            recording_art, "recording_mbid", "left"
        ).selectExpr("recording_mbid AS mbid", "name", *artwork_cols),
        "release_group": group_dimension.selectExpr(
            "release_group_mbid AS mbid", "release_group_name AS name", *artwork_cols
        ),
    }
    colors = cover_colors.select(
        "caa_id",
        F.col("release_mbid").alias("caa_release_mbid"),
        hex_color().alias("color"),
    )
    return (
        top_k(
            popularity_by_artist,
            ["artist_mbid", "entity"],
            [F.desc("listen_count"), "mbid"],
            k,
        )
        .join(union_with_label("entity", metadata_by_entity), ["entity", "mbid"])
        .join(colors, artwork_cols, "left")
        .select(
            "artist_mbid",
            "entity",
            "rank",
            "mbid",
            "name",
            *MEASURES,
            "caa_id",
            "color",
        )
    )


def ranked_discography(
    artists: DataFrame, release_groups: DataFrame, group_popularity: DataFrame
) -> DataFrame:
    """Rank each artist's albums, including unplayed ones, by listen count and then release date, both descending."""
    albums = (
        release_groups.join(
            group_popularity, F.expr("release_group_mbid = mbid"), "left"
        )
        .select(
            F.explode(F.array_distinct(credited_ids())).alias("artist_mbid"),
            "release_group_mbid",
            "name",
            first_release_date().alias("release_date"),
            *MEASURES,
        )
        .fillna(0)
        .join(artists, "artist_mbid", "left_semi")
    )
    order = [F.desc("listen_count"), F.desc("release_date"), "release_group_mbid"]
    return number_rows(albums, ["artist_mbid"], order, "rank").selectExpr(
        "artist_mbid",
        "release_group_mbid",
        "int(rank) AS rank",
        "name",
        "release_date",
        *MEASURES,
    )

"""Flat catalog tables that statistics, similarity and playlists join to."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.functions.catalog_fields import credited_ids, credits
from tonearm.functions.lists import collect_in_order
from tonearm.operators.rows import first_by, union_all
from tonearm.operators.skew import lookup, with_group_totals

# A release's first front image that is not a PDF. Zipping single fields keeps the pixels out of the scan.
_FRONT_COVER_SQL = """
    array_min(transform(
        filter(
            arrays_zip(covers.caa_id, covers.ordering, covers.is_front, covers.mime_type),
            c -> c.caa_id IS NOT NULL AND c.is_front AND c.mime_type <> 'application/pdf'),
        c -> struct(c.ordering IS NULL AS unordered, c.ordering AS ordering, c.caa_id AS caa_id)))"""

# The earliest issue, unknown parts last. The appended null stands in for a release without issues.
_EARLIEST_ISSUE_SQL = """
    array_min(transform(
        concat(coalesce(issues, array()), array(NULL)),
        i -> struct(
            i.date_year IS NULL, i.date_year, i.date_month IS NULL, i.date_month, i.date_day IS NULL, i.date_day)))"""


def group_covers(release_groups: DataFrame, releases: DataFrame) -> DataFrame:
    """The artwork of each album that has any: from the edition the editors chose, else from the earliest."""
    covers = releases.selectExpr(
        "release_group_mbid",
        "release_mbid",
        f"{_FRONT_COVER_SQL} AS cover",
        f"{_EARLIEST_ISSUE_SQL} AS issue",
    ).filter("cover IS NOT NULL")
    choices = covers.join(
        release_groups.select("release_group_mbid", "cover_release_mbid"),
        "release_group_mbid",
    )
    choices = choices.selectExpr(
        "release_group_mbid",
        "release_mbid",
        "cover",
        "issue",
        "NOT release_mbid <=> cover_release_mbid AS unchosen",
    )
    best = first_by(
        choices, ["release_group_mbid"], ["unchosen", "issue", "cover", "release_mbid"]
    )
    return best.selectExpr(
        "release_group_mbid", "cover.caa_id", "release_mbid AS caa_release_mbid"
    )


def release_group_dimension(
    release_groups: DataFrame, releases: DataFrame
) -> DataFrame:
    """One row per album with its ordered credits, first year and artwork."""
    return release_groups.join(
        group_covers(release_groups, releases), "release_group_mbid", "left"
    ).select(
        "release_group_mbid",
        F.col("name").alias("release_group_name"),
        F.col("artist_credit_name").alias("artist_name"),
        credited_ids().alias("artist_mbids"),
        credits().alias("credits"),
        "first_year",
        "caa_id",
        "caa_release_mbid",
    )


def release_dimension(releases: DataFrame, group_dimension: DataFrame) -> DataFrame:
    """One row per release of a known album. A release without a usable cover shows its album's."""
    editions = releases.select(
        "release_mbid",
        "release_group_mbid",
        F.col("name").alias("release_name"),
        F.col("artist_credit_name").alias("artist_name"),
        credited_ids().alias("artist_mbids"),
        credits().alias("credits"),
        F.expr(f"{_FRONT_COVER_SQL}.caa_id AS own_caa_id"),
    )
    albums = group_dimension.select(
        "release_group_mbid", "first_year", "caa_id", "caa_release_mbid"
    )
    return lookup(editions, albums, "release_group_mbid", "inner").selectExpr(
        *editions.drop("own_caa_id").columns,
        "first_year",
        "coalesce(own_caa_id, caa_id) AS caa_id",
        "if(own_caa_id IS NULL, caa_release_mbid, release_mbid) AS caa_release_mbid",
    )


def recording_dimension(recordings: DataFrame, artists: DataFrame) -> DataFrame:
    """One row per recording with its length and, in credit order, the credits of artists the catalog knows."""
    entries = recordings.select(
        "recording_mbid",
        "length_ms",
        F.posexplode_outer("credits").alias("place", "credit"),
    )
    known = entries.join(
        artists.select("artist_mbid"),
        F.expr("credit.artist_mbid = artist_mbid"),
        "left",
    )
    in_order = collect_in_order(
        F.expr("if(artist_mbid IS NULL, NULL, credit)"), "place"
    )
    return (
        known.groupBy("recording_mbid", "length_ms")
        .agg(F.array_compact(in_order).alias("credits"))
        .selectExpr(
            "recording_mbid",
            "length_ms",
            "credits.artist_mbid AS artist_mbids",
            "credits",
        )
    )


def credited_names(recordings: DataFrame) -> DataFrame:
    """Each recording's artists as they are named on it, in credit order."""
    return recordings.select(
        "recording_mbid", credits()["credited_name"].alias("credited_names")
    )


def credit_entries(credited_tables: list[DataFrame], artists: DataFrame) -> DataFrame:
    """The distinct entries of all artist credits that name a known artist, with their place in the credit."""
    distinct_credits = union_all(
        table.select("artist_credit_id", "credits") for table in credited_tables
    ).distinct()
    entries = distinct_credits.select(
        "artist_credit_id", F.posexplode(credits()).alias("position", "entry")
    )
    entries = entries.select("artist_credit_id", "position", "entry.*")
    return (
        entries.join(artists, "artist_mbid", "left_semi")
        .select(*entries.columns)
        .distinct()
    )


def artist_credit_bridge(entries: DataFrame) -> DataFrame:
    """Credit entries, each with the number of different credits that name its artist."""
    per_credit = entries.groupBy("artist_credit_id", "artist_mbid").agg(
        F.collect_list(F.struct(*entries.columns)).alias("entries")
    )
    counted = with_group_totals(
        per_credit,
        ["artist_mbid"],
        ["artist_credit_id"],
        {"artist_credit_count": F.lit(1)},
    )
    return counted.select(F.inline("entries"), "artist_credit_count")


def credits_by_artist(entries: DataFrame) -> DataFrame:
    """The bridge read backwards: each artist's sorted credit ids."""
    return entries.groupBy("artist_mbid").agg(
        F.sort_array(F.collect_set("artist_credit_id")).alias("artist_credit_ids")
    )

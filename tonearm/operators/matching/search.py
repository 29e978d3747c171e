"""Batch fuzzy search over recordings, users and playlists."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.functions.text import cleaned, null_if_empty, trigrams
from tonearm.operators.actions import filter_valid_actions
from tonearm.operators.matching.trigram_cells import shortlists
from tonearm.operators.ranking import top_k, top_k_with_totals
from tonearm.operators.rows import with_columns_evaluated_once, union_all
from tonearm.operators.skew import lookup, skew_safe_semi_join
from tonearm.operators.social.playlists import playlist_members
from tonearm.sources.scratch import materialize

NAME_SIMILARITY = 0.3
PLAYLIST_SIMILARITY = 0.1

_PLAYLIST_FIELDS = {"name": "name_similarity", "description": "description_similarity"}


def similar_texts(
    queries: DataFrame, texts: DataFrame, threshold: float, size: int | None = None
) -> DataFrame:
    """Return exactly the distinct (`query`, `text`) pairs whose trigram `similarity` is at least `threshold`.

    If `size` is set, pairs outside a query's top `size`, ranked by similarity and then text, may be pruned.
    """
    corpus = texts.toDF("text").dropna().distinct()
    return shortlists(
        queries, corpus, {"text": "similarity"}, threshold, size, ["text"]
    ).drop("tally")


def search_recordings(
    actions: DataFrame,
    song_index: DataFrame,
    size: int = 10,
    stop_words: Sequence[str] = (),
) -> DataFrame:
    """Return the top catalog songs per search, ignoring case, accents and word order. Release rank breaks ties.

    `stop_words` are removed from a query unless that would leave it empty.
    """
    searches = filter_valid_actions(actions, "find_recording").select(
        "action_id", cleaned("body").alias("query")
    )
    if stop_words:
        stop_tokens = F.split(cleaned(F.lit(" ".join(stop_words))), " ")
        filtered_query = F.array_join(
            F.array_except(F.split("query", " "), stop_tokens), " "
        )
        searches = searches.withColumn(
            "query", F.coalesce(null_if_empty(filtered_query), "query")
        )
    name_cols = ["recording_name", "artist_credit_name"]
    tiebreakers = ["release_rank", "recording_mbid"]
    songs = song_index.select(
        *tiebreakers, *name_cols, cleaned(F.concat_ws(" ", *name_cols)).alias("text")
    )
    hits = shortlists(
        searches.select("query"),
        songs,
        {"text": "similarity"},
        NAME_SIMILARITY,
        size,
        tiebreakers,
    )
    top_hits = top_k(hits, ["query"], [F.desc("similarity"), *tiebreakers], size)
    return lookup(searches, top_hits, "query", "inner").select(
        "action_id", "recording_mbid", "rank", "similarity", *name_cols
    )


def search_users(
    actions: DataFrame, accounts: DataFrame, neighbors: DataFrame, size: int = 100
) -> DataFrame:
    """Return users whose name is similar to the query, with their taste similarity to the searcher if available."""
    searches = filter_valid_actions(actions, "find_user").selectExpr(
        "action_id", "user_id AS searcher_id", "body AS query"
    )
    names = accounts.selectExpr("user_id", "user_name AS text")
    hits = similar_texts(
        searches.select("query"), names.select("text"), NAME_SIMILARITY, size
    ).join(names, "text")
    taste_similarities = neighbors.selectExpr(
        "user_id AS searcher_id",
        "other_user_id AS user_id",
        "similarity AS taste_similarity",
    )
    return (
        lookup(
            searches,
            top_k(hits, ["query"], [F.desc("similarity"), "text"], size),
            "query",
            "inner",
        )
        .join(taste_similarities, ["searcher_id", "user_id"], "left")
        .selectExpr(
            "action_id",
            "rank",
            "user_id",
            "text AS user_name",
            "similarity",
            "taste_similarity",
        )
    )


def _private_matches(searches: DataFrame, visible_playlists: DataFrame) -> DataFrame:
    """Compare each search with the small set of private playlists visible to its `user_id`."""

    def jaccard(field: str) -> Column:
        sizes = (
            f"array_size(array_{set_op}(query_grams, {field}_grams))"
            for set_op in ("intersect", "union")
        )
        return F.expr(f"coalesce(try_divide({', '.join(sizes)}), 0D)")

    candidates = visible_playlists.withColumns(
        {f"{field}_grams": trigrams(field) for field in _PLAYLIST_FIELDS}
    )
    pairs = searches.withColumn("query_grams", trigrams("query")).join(
        candidates, "user_id"
    )
    scored = with_columns_evaluated_once(
        pairs, **{name: jaccard(field) for field, name in _PLAYLIST_FIELDS.items()}
    )
    return scored.filter(F.greatest(*_PLAYLIST_FIELDS.values()) > PLAYLIST_SIMILARITY)


def search_playlists(
    actions: DataFrame, playlists: DataFrame, accounts: DataFrame, size: int = 25
) -> DataFrame:
    """Search the playlists visible to each searcher by name and description, returning top matches and a total count.

    Generated playlists often share a name and description, so each distinct text is scored once and its public
    playlists are limited to one page up front. Public matches are ranked and counted once per query, then merged with
    each searcher's private matches.
    """
    searches = filter_valid_actions(actions, "find_playlist").selectExpr(
        "action_id", "user_id", "body AS query"
    )
    with_text_hash = playlists.withColumn(
        "wording", F.expr("unhex(sha2(to_json(array(name, description)), 256))")
    )
    corpus = with_text_hash.selectExpr(
        "wording", "playlist_id", *_PLAYLIST_FIELDS, "is_public", "1L AS tally"
    )
    score_cols = list(_PLAYLIST_FIELDS.values())
    output_cols = ["playlist_id", "name", *score_cols]
    sort_keys = [*map(F.desc, score_cols), "playlist_id"]

    def get_first_page(df: DataFrame, key: str, order_by: list) -> DataFrame:
        """Keep the top `size` rows per group, storing the group's total `tally` on the first row."""
        page = top_k_with_totals(
            df, [key], order_by, size, ["playlist_id"], {"total_count": F.col("tally")}
        )
        return page.withColumn("tally", F.expr("if(rank = 1, total_count, 0)"))

    pages_by_text = materialize(
        get_first_page(corpus.filter("is_public"), "wording", ["playlist_id"])
    )
    # Each distinct text is represented by its lowest playlist ID, so the top playlists all belong to the top texts.
    representatives = pages_by_text.filter("rank = 1")
    threshold = math.nextafter(PLAYLIST_SIMILARITY, 1)
    texts = representatives.select("playlist_id", *_PLAYLIST_FIELDS, "tally")
    hits = shortlists(
        searches.select("query"),
        texts,
        _PLAYLIST_FIELDS,
        threshold,
        size,
        ["playlist_id"],
    )
    # Each query has too few candidates to benefit from salting.
    top_hits = get_first_page(
        hits.repartition("query").withColumn("_salt", F.lit(0)), "query", sort_keys
    )
    matches = top_hits.select("query", "playlist_id", *score_cols, "tally")
    matches = matches.join(
        representatives.select("playlist_id", "wording"), "playlist_id"
    ).drop("playlist_id")
    matches = matches.join(
        pages_by_text.select("wording", "playlist_id", "name", "rank"), "wording"
    )
    pages = get_first_page(
        matches.withColumn("tally", F.expr("if(rank = 1, tally, 0)")),
        "query",
        sort_keys,
    )
    public = lookup(searches, pages, "query", "inner")

    viewers = (
        playlist_members(playlists.filter("NOT is_public"), accounts)
        .select("user_id", "playlist_id")
        .distinct()
    )
    private = _private_matches(
        searches,
        skew_safe_semi_join(viewers, searches, "user_id").join(corpus, "playlist_id"),
    )
    visible = union_all(
        df.select("action_id", *output_cols, "tally") for df in (public, private)
    )
    return get_first_page(visible, "action_id", sort_keys).select(
        "action_id", "rank", *output_cols, "total_count"
    )

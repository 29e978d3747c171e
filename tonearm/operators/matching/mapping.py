"""Map submitted texts to recordings: select due texts, match them and schedule retries for unmatched ones."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonearm.functions.text import lookup_key
from tonearm.functions.times import DAY_SECONDS, EPOCH, sql_time
from tonearm.operators.matching.attempts import match_attempts
from tonearm.operators.matching.fuzzy import NO_MATCH, FuzzyMatcher
from tonearm.operators.skew import lookup
from tonearm.sources.scratch import materialize

INITIAL_BACKOFF_SECONDS = DAY_SECONDS
MAX_BACKOFF_SECONDS = 32 * DAY_SECONDS


def due_texts(texts: DataFrame, listens: DataFrame, now: datetime) -> DataFrame:
    """Return the texts that are due for matching, with their `reason` and `listen_count`.

    Editors flag a suspect match by setting `last_updated` to the epoch. New texts are skipped until they have a listen.
    """
    reason_sql = f"""CASE
        WHEN match_type IS NULL THEN 'new'
        WHEN last_updated = {sql_time(EPOCH)} THEN 'stale'
        WHEN check_again <= {sql_time(now)} THEN 'retry'
        WHEN recording_mbid IS NULL AND check_again IS NULL THEN 'unscheduled' END"""
    listen_counts = listens.groupBy("recording_msid").agg(
        F.count("*").alias("listen_count")
    )
    return (
        texts.withColumn("reason", F.expr(reason_sql))
        .filter("reason IS NOT NULL")
        .join(listen_counts, "recording_msid", "left")
        .fillna({"listen_count": 0})
        .filter("reason <> 'new' OR listen_count > 0")
    )


def exact_match(texts: DataFrame, lookup_index: DataFrame) -> DataFrame:
    """Match texts to the catalog on normalized names, first with the release and then without it as a fallback."""

    def build_lookup_table(with_release: bool, key: str, output_col: str) -> DataFrame:
        entries = lookup_index.filter(F.col("with_release") == with_release)
        return entries.selectExpr(
            f"lookup_key AS {key}",
            f"struct(recording_mbid, release_mbid, artist_credit_id) AS {output_col}",
        )

    name_cols = ["artist_name", "track_name", "release_name"]
    keyed = texts.select(
        "recording_msid",
        *name_cols,
        lookup_key("artist_name", "track_name").alias("song_key"),
        F.when(F.col("release_name") != "", lookup_key(*name_cols)).alias(
            "edition_key"
        ),
    )
    with_release_match = lookup(
        keyed, build_lookup_table(True, "edition_key", "edition"), "edition_key"
    )
    joined = lookup(
        with_release_match, build_lookup_table(False, "song_key", "song"), "song_key"
    )
    return joined.selectExpr(
        "recording_msid",
        *name_cols,
        """CASE WHEN edition IS NOT NULL THEN 'with_release' WHEN song IS NOT NULL THEN 'without_release'
           ELSE 'none' END AS stage""",
        "coalesce(edition, song) AS hit",
    ).select("recording_msid", *name_cols, "stage", "hit.*")


class Matcher:
    """Matching cascade over a lookup index: exact with the release, exact without it, then fuzzy for unmatched texts.

    Pass `fuzzy` to reuse a fuzzy matcher built from the same catalog; otherwise a new one is built.
    """

    def __init__(self, lookup_index: DataFrame, fuzzy: FuzzyMatcher | None = None):
        self.lookup_index = materialize(lookup_index)
        self.fuzzy = fuzzy or FuzzyMatcher.build(self.lookup_index)

    def match(self, texts: DataFrame) -> DataFrame:
        """Return one row per text with its final `stage` (exact or fuzzy), `match_type` and matched IDs."""
        exact_results = materialize(exact_match(texts, self.lookup_index))
        id_cols = ["recording_mbid", "release_mbid"]
        exact = exact_results.filter("stage <> 'none'").selectExpr(
            "recording_msid",
            "'exact' AS stage",
            "'exact_match' AS match_type",
            *id_cols,
        )
        fuzzy = self.fuzzy.match(match_attempts(exact_results.filter("stage = 'none'")))
        return exact.unionByName(
            fuzzy.selectExpr(
                "recording_msid", "'fuzzy' AS stage", "match_type", *id_cols
            )
        )


def build_initial_mapping(texts: DataFrame) -> DataFrame:
    """Project the existing matches in `track_texts` onto the output schema of `rematch`."""
    return texts.selectExpr(
        "recording_msid",
        "string(NULL) AS stage",
        "string(NULL) AS exact_mbid",
        "string(NULL) AS old_match_type",
        "match_type",
        "recording_mbid",
        "last_updated",
        "bigint(NULL) AS wait_seconds",
        "check_again",
        "0 AS times_tried",
    )


def rematch(due_texts: DataFrame, matcher: Matcher, now: datetime) -> DataFrame:
    """Return new mapping rows for due texts, ignoring their release. Unmatched texts retry with exponential backoff."""
    doubled_backoff = (
        "floor((unix_micros(check_again) - unix_micros(last_updated)) / 500000)"
    )
    backoff = f"""CASE
        WHEN match_type IS NULL THEN {INITIAL_BACKOFF_SECONDS}
        ELSE least(greatest(coalesce({doubled_backoff}, {MAX_BACKOFF_SECONDS}), {INITIAL_BACKOFF_SECONDS}), {MAX_BACKOFF_SECONDS}) END"""
    previous = due_texts.selectExpr(
        "recording_msid",
        "match_type AS old_match_type",
        f"{backoff} AS wait_seconds",
        "times_tried",
    )
    results = matcher.match(
        due_texts.withColumn("release_name", F.lit(None).cast("string"))
    )
    return previous.join(results, "recording_msid").selectExpr(
        "recording_msid",
        "stage",
        "if(stage = 'exact', recording_mbid, NULL) AS exact_mbid",
        "old_match_type",
        "match_type",
        "recording_mbid",
        f"{sql_time(now)} AS last_updated",
        "wait_seconds",
        f"if(recording_mbid IS NULL, timestampadd(SECOND, wait_seconds, {sql_time(now)}), NULL) AS check_again",
        "times_tried + 1 AS times_tried",
    )


def invalidate_lost_matches(matches: DataFrame, recordings: DataFrame) -> DataFrame:
    """Mark matches whose recording is missing from `recordings` as stale, and flag them in an `invalidated` column."""
    joined = matches.join(
        recordings.selectExpr("recording_mbid", "true AS is_known"),
        "recording_mbid",
        "left",
    )
    is_orphaned = F.expr(f"(match_type <> '{NO_MATCH}' AND is_known IS NULL) IS TRUE")
    flagged = joined.withColumn(
        "last_updated",
        F.when(is_orphaned, F.lit(EPOCH)).otherwise(F.col("last_updated")),
    )
    return flagged.select(*matches.columns, is_orphaned.alias("invalidated"))


def summarize_match_quality(texts: DataFrame) -> DataFrame:
    """Return the distribution of attempted texts by match type, along with the overall match rate."""
    counts = (
        texts.filter("match_type IS NOT NULL")
        .groupBy("match_type")
        .agg(F.count("*").alias("text_count"))
    )
    # An unpartitioned window is safe here: there is only one row per match type.
    global_window = Window.partitionBy()
    total = F.sum("text_count").over(global_window)
    matched = F.sum(F.expr(f"if(match_type = '{NO_MATCH}', 0, text_count)")).over(
        global_window
    )
    return counts.withColumns(
        {
            "share_percent": 100.0 * F.col("text_count") / total,
            "match_rate_percent": 100.0 * matched / total,
        }
    )

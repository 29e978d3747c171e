"""Fuzzy-match texts with misspellings or suffixes to catalog recordings, rating match quality by edit distance.

Candidates are narrowed one field at a time. The longer of artist and title (the `lead`) is matched first because its
segments are more selective. The other field (the `partner`) is matched next, blocked on the matched lead, followed by
the release, blocked on both. Every variant within `MAX_EDITS` in each field is found, regardless of catalog size.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.operators.matching.attempts import name_forms
from tonearm.operators.matching.near_names import MAX_EDITS, NameIndex
from tonearm.operators.rows import first_by
from tonearm.operators.skew import lookup, bloom_prefilter, repartition_for_compute
from tonearm.sources.scratch import materialize

HIGH_QUALITY_MAX_EDITS = 2
NO_MATCH = "no_match"

_SONG_COLUMNS = ["artist_name", "track_name"]
_NAME_COLUMNS = [*_SONG_COLUMNS, "release_name"]


def _blocking_key(kind: str, *keys: Column | str) -> Column:
    return F.xxhash64(F.lit(kind), *keys)


@dataclass(frozen=True)
class FuzzyMatcher:
    """Fuzzy matcher over the name variants of a lookup index. Build it once and reuse it across batches."""

    candidates: DataFrame
    names: NameIndex

    @classmethod
    def build(cls, lookup_index: DataFrame, conservative: bool = False) -> Self:
        """Index the full and truncated names of every row and materialize the result in scratch tables."""
        variant_cols = name_forms(
            "artist_credit_name", "recording_name", "release_name", conservative
        )
        variants = (
            lookup_index.withColumns(variant_cols)
            .withColumn(
                "full_release", F.when(F.col("with_release"), F.col("full_release"))
            )
            .withColumn(
                "artist",
                F.expr(
                    "explode(array(full_artist, nullif(short_artist, full_artist)))"
                ),
            )
            .withColumn(
                "title",
                F.expr("explode(array(full_title, nullif(short_title, full_title)))"),
            )
            .select(
                "with_release",
                "artist",
                "title",
                *variant_cols,
                "recording_mbid",
                "release_mbid",
                "release_rank",
            )
            .dropna(subset=["artist", "title"])
        )
        # Many versions can truncate to the same variant. Deduplicate them, preferring untruncated names.
        num_truncated = F.expr("int(artist <> full_artist) + int(title <> full_title)")
        candidates = materialize(
            first_by(
                variants,
                ["title", "artist", "full_release"],
                [num_truncated, "release_rank", "recording_mbid"],
            )
        )
        artist_first = F.lit(False)
        title_first = F.lit(True)
        blocking_rules = [
            ("leads", [artist_first], "artist"),
            ("leads", [title_first], "title"),
            ("partners", [artist_first, "artist"], "title"),
            ("partners", [title_first, "title"], "artist"),
            ("releases_of_song", ["artist", "title"], "full_release"),
        ]
        entries = [
            F.struct(
                F.lit(kind).alias("kind"),
                _blocking_key(kind, *keys).alias("block"),
                F.expr(name).alias("name"),
            )
            for kind, keys, name in blocking_rules
        ]
        return cls(
            candidates,
            NameIndex.build(candidates.select(F.inline(F.array(*entries))).dropna()),
        )

    def _near(
        self,
        queries: DataFrame,
        name_col: str,
        kind: str,
        keys: list[str],
        output_col: str,
    ) -> DataFrame:
        return self.names.near(
            queries, name_col, kind, _blocking_key(kind, *keys), output_col
        )

    def _find_candidates(self, variants: DataFrame) -> DataFrame:
        songs = variants.selectExpr(
            *_SONG_COLUMNS,
            "length(track_name) > length(artist_name) AS title_leads",
            "if(title_leads, track_name, artist_name) AS lead",
            "if(title_leads, artist_name, track_name) AS partner",
        ).distinct()
        lead_keys = ["title_leads", "lead"]
        lead_matches = self._near(
            repartition_for_compute(songs.select(*lead_keys), *lead_keys).distinct(),
            "lead",
            "leads",
            lead_keys[:1],
            "near_lead",
        )
        probes = lookup(songs, lead_matches, lead_keys, "inner")
        song_matches = self._near(
            probes, "partner", "partners", ["title_leads", "near_lead"], "near_partner"
        ).selectExpr(
            *_SONG_COLUMNS,
            "if(title_leads, near_partner, near_lead) AS artist",
            "if(title_leads, near_lead, near_partner) AS title",
        )

        queries = materialize(variants.join(song_matches, _SONG_COLUMNS))
        song_keys = ["artist", "title"]
        release_matches = self._near(
            queries.filter("release_name <> ''"),
            "release_name",
            "releases_of_song",
            song_keys,
            "full_release",
        )
        candidates = bloom_prefilter(self.candidates, queries, *song_keys)
        with_release = release_matches.join(
            candidates.filter("with_release"), [*song_keys, "full_release"]
        )
        without_release = queries.filter("release_name = ''").join(
            candidates.filter("NOT with_release"), song_keys
        )
        return with_release.unionByName(without_release)

    def explain(self, attempts: DataFrame) -> DataFrame:
        """Return each attempt with its `match_type`, best candidate and per-field distances (null if unmatched)."""
        attempts = materialize(attempts).fillna({"release_name": ""})

        def edit_distance_sql(query_col: str, candidate_col: str) -> str:
            return f"nullif(levenshtein({query_col}, {candidate_col}, {MAX_EDITS}), -1)"

        scored = (
            self._find_candidates(attempts.select(*_NAME_COLUMNS).distinct())
            .selectExpr(
                "*",
                f"{edit_distance_sql('artist_name', 'full_artist')} AS artist_edits",
                f"{edit_distance_sql('track_name', 'full_title')} AS title_edits",
            )
            .selectExpr(
                *_NAME_COLUMNS,
                "recording_mbid",
                "release_mbid",
                "release_rank",
                f"coalesce(artist_edits, {edit_distance_sql('artist_name', 'short_artist')}) AS artist_distance",
                f"coalesce(title_edits, {edit_distance_sql('track_name', 'short_title')}) AS track_distance",
                f"{edit_distance_sql('release_name', 'full_release')} AS release_distance",
                "artist_edits IS NULL OR title_edits IS NULL AS candidate_shortened",
            )
            .withColumn(
                "distance",
                F.greatest("artist_distance", "track_distance", "release_distance"),
            )
        )
        song_distance = F.expr("artist_distance + track_distance")
        sort_keys = [
            "distance",
            "candidate_shortened",
            song_distance,
            "release_distance",
            "release_rank",
            "recording_mbid",
        ]
        match_type_sql = f"""CASE
            WHEN distance IS NULL THEN '{NO_MATCH}'
            WHEN attempt > 2 OR candidate_shortened THEN 'low_quality'
            WHEN distance = 0 THEN 'exact_match'
            WHEN distance <= {HIGH_QUALITY_MAX_EDITS} THEN 'high_quality'
            ELSE 'med_quality' END"""
        best_matches = first_by(scored, _NAME_COLUMNS, sort_keys).drop("release_rank")
        return lookup(attempts, best_matches, _NAME_COLUMNS).selectExpr(
            "recording_msid",
            "attempt",
            *_SONG_COLUMNS,
            "nullif(release_name, '') AS release_name",
            *best_matches.drop(*_NAME_COLUMNS).columns,
            f"{match_type_sql} AS match_type",
        )

    def match(self, attempts: DataFrame) -> DataFrame:
        """Return one row per text: its first successful attempt, or `no_match` with nulls."""
        results = self.explain(attempts).selectExpr(
            "recording_msid",
            "match_type",
            "if(distance IS NULL, NULL, attempt) AS attempt",
            "distance",
            "recording_mbid",
            "release_mbid",
        )
        return first_by(results, ["recording_msid"], [F.isnull("attempt"), "attempt"])

"""Input tables and the derived tables shared across jobs."""

from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tonearm.functions.times import utc
from tonearm.operators import popularity, tags
from tonearm.operators.catalog import canonical, countries, dimensions
from tonearm.operators.matching.fuzzy import FuzzyMatcher
from tonearm.operators.matching.near_names import NameIndex
from tonearm.operators.similarity import users
from tonearm.operators.social.feedback import current_feedback
from tonearm.operators.social.follows import current_follows
from tonearm.operators.stats.ranges import (
    StatsRange,
    calendar_year,
    latest_listen,
    named_ranges,
    window_start,
)
from tonearm.sources.scratch import materialize
from tonearm.sources.tables import Tables

# Jobs never read the system clock or use unseeded randomness, so reruns are deterministic. These are the defaults
# for the run timestamp, the previous incremental run's watermark and the random seed.
NOW = utc(2025, 2, 10)
PREVIOUS_RUN = utc(2025, 2, 1)
SEED = 45

TASTE_DAYS = 365

CANONICAL_RELEASES = "canonical_releases"
CANONICAL_RECORDINGS = "canonical_recordings"
RECORDING_REDIRECTS = "canonical_recording_redirects"
SIMILAR_USERS = "similar_users"
MATCHER_TABLES = ("matcher_candidates", "matcher_cut_blocks", "matcher_name_pieces")


def build_matcher_tables(lookup_index: DataFrame) -> dict[str, DataFrame]:
    """Build the canonical recordings table and its fuzzy matcher tables, which must be committed together."""
    index = materialize(lookup_index)
    matcher = FuzzyMatcher.build(index)
    tables = matcher.candidates, matcher.names.cut_blocks, matcher.names.pieces
    return {CANONICAL_RECORDINGS: index, **dict(zip(MATCHER_TABLES, tables))}


class Datasets(Tables):
    """Input tables plus lazily derived tables. Assign to an attribute to override a table.

    Expensive datasets (the canonical tables, the fuzzy matcher and similar users) are read from `folder` or `out` if
    already published there. The jobs that publish them pass `afresh=True` to force recomputation.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        out: str | None = None,
        afresh: bool = False,
    ):
        super().__init__(spark, folder, out)
        self._afresh = afresh

    def _reusable(self, table_name: str) -> DataFrame | None:
        return None if self._afresh else self.published(table_name)

    @cached_property
    def latest_listen(self) -> datetime:
        return latest_listen(
            self.listens_between(
                self.imported_listens and self.imported_listens.last_month(), None
            )
        )

    @cached_property
    def ranges(self) -> list[StatsRange]:
        return named_ranges(self.latest_listen)

    @cached_property
    def artist_countries(self) -> DataFrame:
        return countries.artist_countries(self.artists, self.areas)

    @cached_property
    def group_covers(self) -> DataFrame:
        return dimensions.group_covers(self.release_groups, self.releases)

    @cached_property
    def release_group_dimension(self) -> DataFrame:
        return dimensions.release_group_dimension(self.release_groups, self.releases)

    @cached_property
    def release_dimension(self) -> DataFrame:
        return dimensions.release_dimension(self.releases, self.release_group_dimension)

    @cached_property
    def credit_entries(self) -> DataFrame:
        return dimensions.credit_entries(
            [self.recordings, self.releases, self.release_groups], self.artists
        )

    @cached_property
    def ranked_releases(self) -> DataFrame:
        if (stored := self._reusable(CANONICAL_RELEASES)) is not None:
            return stored.filter("release_rank IS NOT NULL").drop(
                "canonical_release_mbid"
            )
        return canonical.rank_releases(self.releases, self.release_groups)

    @cached_property
    def released_recordings(self) -> DataFrame:
        return canonical.released_recordings(
            self.recordings, self.releases, self.ranked_releases
        )

    @cached_property
    def song_index(self) -> DataFrame:
        if (stored := self._reusable(CANONICAL_RECORDINGS)) is not None:
            return stored.filter("NOT with_release")
        return canonical.lookup_index(self.released_recordings, with_release=[False])

    @cached_property
    def lookup_index(self) -> DataFrame:
        if (stored := self._reusable(CANONICAL_RECORDINGS)) is not None:
            return stored
        return canonical.lookup_index(
            self.released_recordings, with_release=[False, True]
        )

    @cached_property
    def published_matcher(self) -> FuzzyMatcher | None:
        tables = (
            None
            if self._afresh
            else self.published_beside(CANONICAL_RECORDINGS, MATCHER_TABLES)
        )
        return tables and FuzzyMatcher(tables[0], NameIndex(*tables[1:]))

    @cached_property
    def recording_redirects(self) -> DataFrame:
        if (stored := self._reusable(RECORDING_REDIRECTS)) is not None:
            return stored
        return canonical.recording_redirects(self.released_recordings)

    @cached_property
    def preferred_releases(self) -> DataFrame:
        return canonical.preferred_releases(self.recording_redirects)

    @cached_property
    def recording_tags(self) -> DataFrame:
        return tags.recording_tags(
            self.recordings, self.artists, self.releases, self.release_groups
        )

    @cached_property
    def recording_genres(self) -> DataFrame:
        return tags.recording_tags(
            self.recordings,
            self.artists,
            self.releases,
            self.release_groups,
            genres_only=True,
        )

    @cached_property
    def tag_percentiles(self) -> DataFrame:
        return tags.tag_percentiles(self.recording_tags, self.history)

    @cached_property
    def feedback(self) -> DataFrame:
        return current_feedback(self.user_actions)

    @cached_property
    def follows(self) -> DataFrame:
        return current_follows(self.user_actions, self.accounts)

    @cached_property
    def similar_users(self) -> DataFrame:
        if (stored := self._reusable(SIMILAR_USERS)) is not None:
            return stored
        return users.similar_users(users.Tastes(self.recent_listens(TASTE_DAYS)))

    def neighbors_of(self, target_users: DataFrame) -> DataFrame:
        """Return the published `similar_users` table if available, or compute it only for `target_users`."""
        if (stored := self._reusable(SIMILAR_USERS)) is not None:
            return stored
        return users.neighbors_of(
            users.Tastes(self.recent_listens(TASTE_DAYS)), target_users
        )

    def recent_listens(self, days: int) -> DataFrame:
        """Return listens since `days` days before the latest listen, rounded down to the start of the month."""
        return self.listens_between(window_start(self.latest_listen, days), None)

    def last_days(self, days: int, now: datetime) -> DataFrame:
        """Return listens from the `days` days leading up to `now`."""
        return self.listens_between(now - timedelta(days), now)

    def year_listens(self, year: int, with_earlier: bool = False) -> DataFrame:
        """Return listens in a calendar year, plus all earlier listens if `with_earlier` is set."""
        period = calendar_year(year)
        return self.listens_between(
            None if with_earlier else period.from_ts, period.to_ts
        )

    def pooled_popularity(self, entity: str, by_artist: bool = False) -> DataFrame:
        """Compute combined popularity across live and historical listens."""
        sources = (self.listens, self.history)
        return popularity.pooled(
            popularity.compute_popularity(df, entity, self.releases, by_artist)
            for df in sources
        )

"""The full year-in-review report, stored as one record per user."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonearm.functions.lists import collect_in_order
from tonearm.operators import year_sections
from tonearm.operators.recommend.playlists import as_playlists
from tonearm.plans.datasets import SEED, Datasets
from tonearm.plans.year.jobs import LAST_YEAR
from tonearm.session import map_concurrently
from tonearm.sources.store import Store

RECORDS = "records"


def _as_struct(df: DataFrame) -> DataFrame:
    return df.select("user_id", F.struct(*df.drop("user_id").columns))


def _as_list(df: DataFrame, *order_by: Column | str) -> DataFrame:
    return df.groupBy("user_id").agg(
        collect_in_order(F.struct(*df.drop("user_id").columns), *order_by)
    )


def _join_section(records: DataFrame, section: DataFrame) -> DataFrame:
    """Join a section using sort-merge. Its arrays compress so well on disk that Spark would otherwise broadcast it."""
    return records.join(section.hint("merge"), "user_id", "left")


class YearReport:
    """Builds the report for one year. Each section has its own table, so completed sections survive an interruption."""

    def __init__(
        self,
        data: Datasets,
        out: str | None = None,
        year: int = LAST_YEAR,
        seed: int = SEED,
    ):
        self.data, self.year, self.seed = data, year, seed
        self.store = Store(data.spark, out and f"{out}/{year}")
        listens = data.year_listens(year)
        listen_history = data.year_listens(year, with_earlier=True)
        self.sections: dict[str, Callable[[], DataFrame]] = {
            "summary": lambda: _as_struct(
                year_sections.listening_summary(listen_history, data.recordings, year)
            ),
            "similar_users": lambda: _as_list(
                year_sections.nearest_users(listens, year), "rank"
            ),
            "missed_playlist": self._missed_playlist,
            "discovery_playlist": self._discovery_playlist,
            "top_entities": lambda: _as_list(
                year_sections.top_entities(listens, data, year), "entity", "rank"
            ),
            "genres": lambda: _as_list(
                year_sections.top_genres(listens, data.recording_genres, year),
                "rank",
                "genre",
            ),
            "countries": lambda: _as_list(
                year_sections.countries(listens, data.artist_countries, year), "country"
            ),
            "listens_per_day": lambda: _as_list(
                year_sections.listens_per_day(listens, year), "listen_day"
            ),
            "release_years": lambda: _as_list(
                year_sections.release_years(listens, data.release_dimension, year),
                "release_year",
            ),
            "new_releases": lambda: _as_list(
                year_sections.new_releases(listens, data.release_group_dimension, year),
                "release_group_mbid",
            ),
        }

    def _discovery_playlist(self) -> DataFrame:
        data = self.data
        tracks = year_sections.tracks(
            data.year_listens(self.year, with_earlier=True), data.recordings, self.year
        )
        return _as_struct(
            as_playlists(
                year_sections.discovery_playlists(tracks, data.recordings, self.seed),
                ["user_id"],
            )
        )

    def _missed_playlist(self) -> DataFrame:
        neighbors = self.store.read("similar_users").selectExpr(
            "user_id", "inline(similar_users)"
        )
        tracks = year_sections.missed_playlists(
            self.data.listens, neighbors, self.data.recordings, self.year, self.seed
        )
        return _as_struct(as_playlists(tracks, ["user_id", "neighbor_ids"]))

    def _section(self, name: str) -> DataFrame:
        return self.sections[name]().toDF("user_id", name)

    def run(self) -> None:
        """Write all sections, then merge them into one record per user with listens in the year.

        Section completion markers are cleared once the records are written, so only interrupted runs are resumed.
        """
        properties = self.store.properties

        def write_pending_sections(names: list[str]) -> None:
            for name in names:
                if properties.get(f"finished {name}") != self.seed:
                    self.store.commit(
                        replace={name: self._section(name)},
                        properties={f"finished {name}": self.seed},
                    )

        sequential = ["similar_users", "missed_playlist"]
        independent = [[name] for name in self.sections if name not in sequential]
        map_concurrently(
            self.data.spark, write_pending_sections, [sequential, *independent]
        )

        records = self.store.read("summary").select(
            "user_id", F.lit(self.year).alias("year")
        )
        for name in self.sections:
            records = _join_section(records, self.store.read(name))
        metadata = {"year": self.year, "seed": self.seed}
        cleared = {f"finished {name}": None for name in self.sections}
        self.store.commit(
            replace={RECORDS: records}, properties={RECORDS: metadata, **cleared}
        )

    def rewrite(self, name: str) -> None:
        """Recompute one section and replace it in the stored records."""
        records = self.store.read(RECORDS)
        merged = _join_section(
            records.drop(name), self.store.publish(name, self._section(name))
        )
        self.store.commit(replace={RECORDS: merged.select(*records.columns)})

    def overview(self) -> DataFrame:
        """Return the key metrics and section sizes of each stored record."""
        size_columns = {
            "genre_rows": "genres",
            "country_rows": "countries",
            "release_year_rows": "release_years",
            "new_release_rows": "new_releases",
            "discovery_tracks": "discovery_playlist.recording_mbids",
            "missed_tracks": "missed_playlist.recording_mbids",
        }
        return self.store.read(RECORDS).selectExpr(
            "user_id",
            "summary.listen_count",
            "summary.top_weekday",
            "size(array_remove(listens_per_day.listen_count, 0L)) AS active_days",
            "get(filter(top_entities, top -> top.entity = 'artists'), 0).name AS top_artist",
            "get(similar_users.other_user_id, 0) AS nearest_user_id",
            *(
                f"zeroifnull(array_size({section})) AS {name}"
                for name, section in size_columns.items()
            ),
        )


def year_report(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    year: int = LAST_YEAR,
    rewrite: tuple[str, ...] = ("genres",),
) -> DataFrame:
    """Write the report, then recompute the sections in `rewrite` (genres by default, as tag votes keep changing)."""
    report = YearReport(Datasets(spark, data_dir, out), out, year)
    report.run()
    for section in rewrite:
        report.rewrite(section)
    return report.overview()

"""Jobs that export analytics dumps, public dumps and personal data. Each job reads its result back from its output."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonearm.operators.catalog.canonical import canonical_releases
from tonearm.operators.ingest import enrichment
from tonearm.operators.ingest.history import personal_data
from tonearm.operators.matching.manual import manual_matches
from tonearm.operators.rows import union_with_label, profile_columns
from tonearm.operators.social.feedback import feedback_entries
from tonearm.plans.datasets import NOW, PREVIOUS_RUN, Datasets
from tonearm.plans.ingest.listen_store import LISTENS, ListenStore
from tonearm.session import map_concurrently, run_concurrently
from tonearm.sources import listen_dumps
from tonearm.sources.dumps import FULL, INCREMENTAL, Dump, DumpSeries
from tonearm.sources.formats import CSV, JSON_LINES, Output, in_folders
from tonearm.sources.scratch import materialize, new_scratch_path
from tonearm.sources.store import Store

# Tables and columns allowed in each dump type. Public columns use an allowlist, so new columns are private by default.
DUMPED_COLUMNS = {
    "public": {
        "accounts": ("user_id", "user_name", "created"),
        "track_texts": (
            "recording_msid",
            "track_name",
            "artist_name",
            "release_name",
            "track_number",
            "duration_ms",
            "submitted",
            "recording_mbid",
            "match_type",
            "last_updated",
            "check_again",
        ),
    },
    "private": {"accounts": ("*",), "playlists": ("*",)},
}


def dump_and_restore_listens(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    full_until: datetime = PREVIOUS_RUN,
    now: datetime = NOW,
) -> DataFrame:
    """Write a public full dump up to `full_until` and an incremental dump of later arrivals, then restore both."""
    data = Datasets(spark, data_dir, out)
    series = DumpSeries(spark, out)
    first_id = series.next_id()
    dump_specs = {
        FULL: (first_id, None, full_until),
        INCREMENTAL: (first_id + 1, full_until, now),
    }

    def dump_and_restore(dump_type: str) -> DataFrame:
        dump_id, *bounds = dump_specs[dump_type]
        dump = series.dump(dump_id, dump_type)
        listen_dumps.write_public_dump(
            data.listens, data.accounts, dump, dump_type, *bounds
        )
        return listen_dumps.read_public_dump(dump)

    return union_with_label(
        "dump_type",
        dict(zip(dump_specs, map_concurrently(spark, dump_and_restore, dump_specs))),
    )


def _catalog_tracks(data: Datasets) -> DataFrame:
    return materialize(
        enrichment.catalog_tracks(
            data.recordings, data.releases, data.preferred_releases
        )
    )


def export_incremental_analytic_dump(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    listen_store: str | None = None,
    after: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Ingest payloads into `listen_store` and write an analytics dump of its listens received in `(after, until]`."""
    data = Datasets(spark, data_dir, listen_store)
    target = ListenStore(data, listen_store)
    _, tracks = run_concurrently(
        spark,
        lambda: target.commit(target.examine(data.payloads)),
        lambda: _catalog_tracks(data),
    )
    listens = enrichment.as_submitted(target.store.read(LISTENS))
    enriched = enrichment.enrich(
        listens,
        data.track_texts,
        manual_matches(data.user_actions),
        tracks,
        "known_msid",
    )
    enriched = enriched.select(
        *data.listens.columns, "payload_id", "position", "source"
    )
    dump = listen_dumps.write_analytic_dump(
        enriched, DumpSeries(spark, out).next(INCREMENTAL), INCREMENTAL, after, until
    )
    return dump.read(listen_dumps.LISTENS_TABLE).select(
        "payload_id",
        "position",
        "user_id",
        "listened_at",
        "created",
        "source",
        *enrichment.TRACK_COLUMNS,
    )


def export_full_analytic_dump(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write a full analytics dump using the current matches, and return the listens whose recording changed."""
    data = Datasets(spark, data_dir, out)
    listens = data.listens.withColumn("old_recording_mbid", F.col("recording_mbid"))
    enriched = enrichment.enrich(
        listens,
        data.track_texts,
        manual_matches(data.user_actions),
        _catalog_tracks(data),
    )
    dump = listen_dumps.write_analytic_dump(
        enriched, DumpSeries(spark, out).next(FULL), FULL, until=data.latest_listen
    )
    return dump.read(listen_dumps.LISTENS_TABLE).filter(
        "NOT recording_mbid <=> old_recording_mbid"
    )


def export_feedback_dump(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish existing users' feedback and ratings as JSON Lines, partitioned by kind, year, month and day."""
    data = Datasets(spark, data_dir, out)
    value_cols = [
        "user_name",
        "recording_msid",
        "recording_mbid",
        "feedback",
        "created",
    ]
    user_feedback = feedback_entries(data.user_actions).join(
        data.accounts.select("user_id", "user_name"), "user_id"
    )
    date_parts = {
        "year": F.year("created"),
        "month": F.month("created"),
        "day": F.day("created"),
    }
    records = user_feedback.select(
        "action_id", "feedback_kind", *value_cols
    ).withColumns(date_parts)
    published = Store(spark, out).publish(
        "feedback",
        in_folders(records, "feedback_kind", *date_parts, file_format=JSON_LINES),
    )
    return published.select(
        "action_id",
        "feedback_kind",
        F.make_date(*date_parts).alias("dump_day"),
        *value_cols,
    )


def restore_tables(dump: Dump, store: Store) -> list[str]:
    """Restore all tables in a dump to the store as typed tables, and return their names."""
    table_names = list(dump.manifest["tables"])
    store.commit(replace={name: dump.read(name) for name in table_names})
    return table_names


def dump_and_restore_tables(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the public and private table dumps, restore both, and profile every restored column."""
    data, out = Datasets(spark, data_dir, out), out or new_scratch_path(spark, "dumps")

    def dump_and_restore(dump_type: str) -> DataFrame:
        allowed_cols = DUMPED_COLUMNS[dump_type]
        tables = {
            name: Output(getattr(data, name).select(*allowed_cols[name]), JSON_LINES)
            for name in allowed_cols
        }
        dump = DumpSeries(spark, f"{out}/{dump_type}").next(FULL).write(tables)
        store = Store(spark, f"{out}/restored_{dump_type}")
        return union_with_label(
            "table_name",
            {
                name: profile_columns(store.read(name))
                for name in restore_tables(dump, store)
            },
        )

    return union_with_label(
        "dump_type",
        dict(
            zip(
                DUMPED_COLUMNS,
                map_concurrently(spark, dump_and_restore, DUMPED_COLUMNS),
            )
        ),
    )


def export_canonical_dump(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish canonical recordings, recording redirects and release redirects as CSV, and return the recordings."""
    data = Datasets(spark, data_dir, afresh=True)
    store = Store(spark, out)
    data.released_recordings = materialize(data.released_recordings)
    releases = canonical_releases(data.releases, data.ranked_releases)
    tables = {
        "canonical_songs": data.song_index.drop("with_release").withColumn(
            "artist_mbids", F.array_join("artist_mbids", ",")
        ),
        "recording_redirects": data.recording_redirects.filter("is_redirect"),
        "release_redirects": releases.filter("canonical_release_mbid IS NOT NULL"),
    }
    store.commit(replace={name: Output(df, CSV) for name, df in tables.items()})
    # The CSV reader parses empty strings as null. These string columns are never null, so it is safe to fill them.
    return store.read("canonical_songs").fillna("")


def export_user_data(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export all listens and feedback as JSON Lines, newest first, with one directory per requesting user.

    Large histories span multiple files. Sorting the files by name preserves the record order.
    """
    data = Datasets(spark, data_dir, out)
    partition_cols = ["user_id", "section"]
    records = personal_data(
        data.user_actions, data.accounts, data.listens, data.feedback
    ).orderBy(*partition_cols, "position")
    published = Store(spark, out).publish(
        "user_data", Output(records, JSON_LINES, partition_cols)
    )
    return published.select(
        *partition_cols,
        "position",
        "event_time",
        "recording_msid",
        "recording_mbid",
        "score",
    )

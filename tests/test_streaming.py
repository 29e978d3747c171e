"""Tests that streaming results match batch results across micro-batch boundaries, restarts and replays."""

import json
import random
from collections import Counter
from collections.abc import Callable
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_tables import listen, write_table
from tests.plain import payloads as plain
from tests.support import (
    assert_same_rows,
    group_rows,
    select_columns,
    collect_rows,
    stop,
    table,
)
from tonearm.operators.ingest.summaries import summarize_listens
from tonearm.plans.datasets import NOW, Datasets
from tonearm.plans.ingest.jobs import ingest_listens
from tonearm.plans.ingest.listen_store import ListenStore
from tonearm.plans.matching.jobs import update_mapping
from tonearm.plans.matching.mapping_store import MappingStore
from tonearm.sources import schemas
from tonearm.sources.files import Folder
from tonearm.sources.schemas import LISTEN_KEY
from tonearm.sources.store import Store
from tonearm.streaming import batches, counters, ingest, playing_now


@pytest.fixture
def feed(spark, tmp_path, out) -> Callable:
    """Stream rows in three batches, restarting the query for each and forcing Spark to replay the second."""

    def run_batches(table_name: str, rows: list[dict], start_query: Callable):
        for part in range(3):
            batch_dir = tmp_path / "inbox" / str(part)
            batch_dir.mkdir(parents=True)
            write_table(
                batch_dir,
                table_name,
                rows[part * len(rows) // 3 : (part + 1) * len(rows) // 3],
            )
            start_query(
                batches.read_stream(
                    spark, str(batch_dir.parent), getattr(schemas, table_name.upper())
                )
            ).awaitTermination()
            if part == 1:
                last_commit = max(
                    Path(out).glob("_streams/*/commits/[0-9]*"),
                    key=lambda path: int(path.name),
                )
                for commit_file in last_commit.parent.glob(f"*{last_commit.name}*"):
                    commit_file.unlink()

    return run_batches


def shuffle_rows(rows: list[dict]) -> list[dict]:
    return random.Random(9).sample(rows, len(rows))


def test_ingest_stores_and_emits_new_listens_exactly_once(spark, small_dir, feed, out):
    payloads = plain.filter_and_sort_payloads(
        table(small_dir, "payloads"), "native", "album"
    )
    duplicates = [
        {**payload, "payload_id": payload["payload_id"] + 10**6, "received_at": NOW}
        for payload in payloads[:10]
    ]
    duplicates = [
        payload
        for payload, *_, errors in plain.validate_payloads(duplicates)
        if not any(errors)
    ]
    target = ListenStore(Datasets(spark, small_dir), out)
    feed(
        "payloads", payloads + duplicates, lambda stream: ingest.ingest(stream, target)
    )

    expected = collect_rows(ingest_listens(spark, small_dir))
    assert_same_rows(target.receipts(), expected)
    downstream = Store(spark)
    listen_stream = batches.read_stream(
        spark, ingest.new_listens_folder(target), schemas.LISTENS
    )
    counters.track_daily_counts(listen_stream, downstream).awaitTermination()
    assert sum(
        row["listen_count"] for row in collect_rows(counters.daily_counts(downstream))
    ) == len(expected)
    emitted_df = spark.read.option("recursiveFileLookup", "true").parquet(
        ingest.new_listens_folder(target)
    )
    assert_same_rows(
        emitted_df.select(*LISTEN_KEY), select_columns(expected, *LISTEN_KEY)
    )


def test_restart_emits_committed_listens_and_matches_new_track_texts(
    spark, small_dir, out, tmp_path, monkeypatch
):
    data = Datasets(spark, small_dir)
    data.payloads.write.parquet(str(tmp_path / "inbox"))
    target = ListenStore(data, out)
    payloads = batches.read_stream(spark, str(tmp_path / "inbox"), schemas.PAYLOADS)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Folder, "take_in", stop)
        ingest.ingest(payloads, target).awaitTermination()
    ingest.ingest(payloads, target).awaitTermination()
    assert target.store.version == 1

    mapping = MappingStore(data, texts=target.track_texts)
    listen_stream = batches.read_stream(
        spark, ingest.new_listens_folder(target), schemas.LISTENS
    )
    ingest.match(listen_stream, mapping).awaitTermination()
    new_msids = {
        row["recording_msid"]
        for row in collect_rows(target.receipts())
        if row["known_msid"] is None
    }
    assert new_msids and new_msids <= {
        row["recording_msid"] for row in collect_rows(mapping.tried())
    }


def test_track_texts_due_for_matching_are_attempted_once(spark, small_dir, feed, out):
    listens = table(small_dir, "listens")
    mapping = MappingStore(Datasets(spark, small_dir), out)
    feed(
        "listens",
        shuffle_rows(listens),
        lambda stream: ingest.match(stream, mapping, lambda: NOW),
    )
    listened_msids = {row["recording_msid"] for row in listens}
    expected = [
        {**row, "times_tried": 1}
        for row in collect_rows(update_mapping(spark, small_dir))
        if row["recording_msid"] in listened_msids
    ]
    assert expected
    assert_same_rows(mapping.tried(), expected)


def test_summaries_deduplicate_across_batches_and_compactions(
    spark, data_dir, feed, out, monkeypatch
):
    monkeypatch.setattr(batches, "BATCHES_BETWEEN_COMPACTIONS", 2)
    store = Store(spark, out)
    feed(
        "listens",
        shuffle_rows(table(data_dir, "listens")),
        lambda stream: counters.track_user_summaries(stream, store),
    )
    assert_same_rows(
        counters.user_summaries(store),
        summarize_listens(Datasets(spark, data_dir).listens),
    )
    assert len(store.folders("live_summaries")) == 1


def test_daily_counts_are_retained_after_state_eviction(spark, data_dir, feed, out):
    listens = sorted(table(data_dir, "listens"), key=lambda row: row["created"])
    store = Store(spark, out)
    feed("listens", listens, lambda stream: counters.track_daily_counts(stream, store))
    counts_by_day = Counter(
        created.date()
        for *_, created in {
            tuple(row.values())
            for row in select_columns(listens, *LISTEN_KEY, "created")
        }
    )
    expected = [
        {
            "arrival_day": day,
            "listen_count": n,
            "is_live": (max(counts_by_day) - day).days < 3,
        }
        for day, n in counts_by_day.items()
    ]
    assert_same_rows(counters.daily_counts(store), expected)
    live_count = sum(row["listen_count"] for row in expected if row["is_live"])
    assert store.read(counters.LIVE_DELIVERIES).count() == live_count


def deliver_backwards(input_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Write one batch as multiple files in reverse order, so the oldest file holds the newest rows."""
    batch_dir = input_dir / str(len(list(input_dir.glob("*"))))
    for part in reversed(range(6)):
        (batch_dir / str(part)).mkdir(parents=True)
        write_table(
            batch_dir / str(part),
            table_name,
            rows[part * len(rows) // 6 : (part + 1) * len(rows) // 6],
        )


def test_daily_counts_include_out_of_order_and_late_data(spark, tmp_path, out):
    store = Store(spark, out)
    input_dir = tmp_path / "inbox"
    late_listen = listen(2, 0)
    for rows in (
        [listen(1, 86_400 * day) for day in range(30)] * 2,
        [late_listen, late_listen],
        [late_listen],
    ):
        deliver_backwards(input_dir, "listens", rows)
        counters.track_daily_counts(
            batches.read_stream(spark, str(input_dir), schemas.LISTENS), store
        ).awaitTermination()
    counts = collect_rows(counters.daily_counts(store).orderBy("arrival_day"))
    assert [row["listen_count"] for row in counts] == [2] + [1] * 29
    assert_same_rows(
        store.read(counters.LATE_DELIVERIES),
        select_columns([late_listen], *LISTEN_KEY, "created"),
    )


def test_playing_now_handles_out_of_order_files_and_quarantines_late_updates(
    spark, tmp_path, out
):
    track = {"track_name": "A", "artist_name": "B"}
    body = json.dumps(
        {"listen_type": "playing_now", "payload": [{"track_metadata": track}]}
    )

    def make_update(offset_seconds: int) -> dict:
        received_at = NOW + timedelta(seconds=offset_seconds)
        return {
            "payload_id": offset_seconds,
            "protocol": "native",
            "user_id": 1,
            "received_at": received_at,
            "body": body,
        }

    store = Store(spark, out)
    input_dir = tmp_path / "inbox"
    for offsets in (range(0, 24_000, 2), [1, 23_999, 24_001]):
        deliver_backwards(input_dir, "payloads", list(map(make_update, offsets)))
        stream = batches.read_stream(spark, str(input_dir), schemas.PAYLOADS)
        playing_now.track_playing_now(stream, store).awaitTermination()
    accepted = group_rows(
        collect_rows(playing_now.playing_now(store, NOW)), "payload_id"
    )
    assert sorted(accepted) == [*range(0, 24_000, 600), 24_001]
    assert list(
        group_rows(collect_rows(store.read(playing_now.LATE_UPDATES)), "payload_id")
    ) == [1]


def test_recent_listens_are_ranked_by_event_time(spark, data_dir, feed, out):
    listens = table(data_dir, "listens")
    store = Store(spark, out)
    feed(
        "listens",
        shuffle_rows(listens),
        lambda stream: counters.track_recent_listens(stream, store),
    )
    keys = sorted(
        {tuple(row.values()) for row in select_columns(listens, *LISTEN_KEY)},
        key=lambda key: (NOW - key[1], key),
    )
    expected = [
        {"rank": rank, **dict(zip(LISTEN_KEY, key))}
        for rank, key in enumerate(keys[:100], 1)
    ]
    assert_same_rows(counters.recent_listens(store), expected)


def test_playing_now_ignores_duplicates_and_evicts_expired_tracks(
    spark, data_dir, feed, out
):
    track = {
        "track_name": "Loop",
        "artist_name": "Band",
        "additional_info": {"duration": 3 * 3600},
    }
    update = {
        "protocol": "native",
        "user_id": -1,
        "body": json.dumps(
            {"listen_type": "playing_now", "payload": [{"track_metadata": track}]}
        ),
    }
    hourly_updates = [
        {**update, "payload_id": -hours, "received_at": NOW - timedelta(hours=hours)}
        for hours in range(1, 300)
    ]
    payloads = plain.filter_and_sort_payloads(
        table(data_dir, "payloads") + hourly_updates, "native"
    )
    store = Store(spark, out)
    feed(
        "payloads",
        payloads,
        lambda stream: playing_now.track_playing_now(stream, store),
    )
    expected = plain.playing_now(payloads, NOW)
    assert_same_rows(playing_now.playing_now(store, NOW), expected)
    active_user_ids = {
        row["user_id"]
        for row in expected
        if row["expires_at"] > NOW - timedelta(hours=3)
    }
    assert 0 < store.read(playing_now.PLAYING).count() <= len(active_user_ids)

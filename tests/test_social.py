"""Tests for playlist edits and retention, feedback pagination and the loved tracks import."""

import random
from collections import Counter

from tests.plain import payloads as plain
from tests.support import (
    assert_same_rows,
    run_reference_query,
    group_rows,
    collect_rows,
    table,
)
from tonearm.functions.times import utc
from tonearm.plans.datasets import Datasets
from tonearm.plans.social import jobs
from tonearm.sources import schemas
from tonearm.sources.store import Store
from tonearm.sources.tables import create_literal_table


def edited_tracks(playlists: list[dict], actions: list[dict]) -> list[dict]:
    versions_by_playlist = {
        row["playlist_id"]: [list(filter(None, row["recording_mbids"] or []))]
        for row in playlists
    }
    for action in sorted(
        actions, key=lambda action: (action["created"], action["action_id"])
    ):
        if action["playlist_id"] not in versions_by_playlist:
            continue
        versions, kind = versions_by_playlist[action["playlist_id"]], action["kind"]
        tracks, offset, count, target = (
            versions[0],
            action["item_offset"],
            action["item_count"],
            action["item_target"],
        )
        if kind == "playlist_copy":
            versions.append(tracks)
        elif kind == "playlist_add" and (offset or 0) >= 0:
            insert_at = len(tracks) if offset is None else offset
            versions[0] = (
                tracks[:insert_at]
                + list(filter(None, action["entries"] or []))
                + tracks[insert_at:]
            )
        elif offset in range(len(tracks)) and (count or 0) >= 1:
            remaining = tracks[:offset] + tracks[offset + count :]
            if kind == "playlist_remove":
                versions[0] = remaining
            elif kind == "playlist_move" and target is not None and target >= 0:
                versions[0] = (
                    remaining[:target]
                    + tracks[offset : offset + count]
                    + remaining[target:]
                )
    return [
        {
            "playlist_id": playlist_id,
            "copy_no": copy_no,
            "position": position,
            "recording_mbid": track,
        }
        for playlist_id, versions in versions_by_playlist.items()
        for copy_no, tracks in enumerate(versions)
        for position, track in enumerate(tracks)
    ]


def test_playlist_edits(spark, data_dir):
    expected = edited_tracks(
        table(data_dir, "playlists"), table(data_dir, "user_actions")
    )
    assert_same_rows(jobs.apply_playlist_edits(spark, data_dir), expected)


def test_playlist_edits_can_span_multiple_batches(spark, make_tables):
    rng = random.Random(6)
    kinds = rng.choices(
        ["playlist_add", "playlist_remove", "playlist_move", "playlist_copy"],
        [4000, 3000, 3000, 2],
        k=25_000,
    )
    actions = [
        {
            "action_id": action_id,
            "created": utc(2024, 1, rng.randint(1, 3)),
            "kind": kind,
            "playlist_id": 1,
            "entries": [str(action_id)],
            "item_offset": rng.choice([None, -1, *range(0, 900, 50)]),
            "item_count": rng.randint(0, 2),
            "item_target": rng.randint(-20, 2000),
        }
        for action_id, kind in enumerate(kinds)
    ]
    playlists = [{"playlist_id": 1, "recording_mbids": None}]
    result = jobs.apply_playlist_edits(
        spark, make_tables(playlists=playlists, user_actions=actions)
    )
    assert_same_rows(result, edited_tracks(playlists, actions))


def test_rotation_retains_latest_two_playlists_and_is_idempotent(spark, make_tables):
    def make_playlist(
        mbid: str, user_id: int | None, day: int, creator_id: int = 9
    ) -> dict:
        weekly_fields = {
            "creator_id": creator_id,
            "created_for_id": user_id,
            "mix_type": "jams",
        }
        return {"playlist_mbid": mbid, "created": utc(2025, 1, day), **weekly_fields}

    existing = [
        make_playlist("old", 1, 1),
        make_playlist("tie", 1, 8),
        make_playlist("also", 1, 8),
        make_playlist("own", 1, 1, creator_id=1),
    ]
    accounts = [
        {"user_id": 1, "user_name": "someone"},
        {"user_id": 9, "user_name": "mix-bot"},
    ]
    data = Datasets(spark, make_tables(playlists=existing, accounts=accounts))
    store = Store(spark)
    new_playlists = create_literal_table(
        spark,
        schemas.PLAYLISTS,
        [make_playlist("new", 1, 15), make_playlist("for nobody", 2, 15)],
    )
    for _ in range(2):
        jobs.rotate_weekly_playlists(data, store, new_playlists)
        assert sorted(
            row["playlist_mbid"] for row in collect_rows(store.read("playlists"))
        ) == ["also", "new", "own", "tie"]


def test_feedback_pagination(spark, make_tables):
    love_action = {"kind": "feedback", "user_id": 1, "score": 1, "created": utc(2024)}
    actions = [
        {**love_action, "action_id": i, "recording_msid": str(i)} for i in range(60)
    ]
    (row,) = collect_rows(
        jobs.feedback_summary(spark, make_tables(user_actions=actions), offset=25)
    )
    assert (row["entry_count"], row["newest_action_ids"]) == (
        60,
        list(range(34, 9, -1)),
    )


def test_import_loved_tracks(spark, data_dir, out):
    tracks = group_rows(run_reference_query(data_dir, "release_tracks"), "track_mbid")
    feedback = group_rows(run_reference_query(data_dir, "current_feedback"), "user_id")
    loved_by_user = {}
    for payload in plain.filter_and_sort_payloads(table(data_dir, "payloads"), "loved"):
        entries = plain.get_nested(
            plain.parse_json_object(payload["body"]), list, "tracks"
        )
        if entries is not None and payload["user_id"] is not None:
            loved_by_user.setdefault(payload["user_id"], []).extend(
                (entry or {}).get("mbid") for entry in entries
            )
    expected = []
    for user_id, mbids in loved_by_user.items():
        outcomes = Counter(dict.fromkeys(("missing", "invalid", "unknown", "found"), 0))
        for mbid in mbids:
            lookup_status = "found" if mbid in tracks else "unknown"
            outcomes[
                (
                    "missing"
                    if not mbid
                    else lookup_status if plain.is_uuid(mbid) else "invalid"
                )
            ] += 1
        matched = {
            tracks[mbid][0]["recording_mbid"]
            for mbid in mbids
            if mbid and mbid in tracks
        }
        replaced_flags = [
            row["recording_mbid"] in matched for row in feedback.get(user_id, [])
        ]
        changes = {
            "written": len(matched),
            "replaced": sum(replaced_flags),
            "feedback_count": len(matched) + replaced_flags.count(False),
        }
        expected.append(
            {"user_id": user_id, "total": len(mbids), **outcomes, **changes}
        )

    assert_same_rows(jobs.import_loved_tracks(spark, data_dir, out), expected)
    merged = collect_rows(Store(spark, out).read("feedback"))
    jobs.import_loved_tracks(spark, data_dir, out)
    assert_same_rows(Store(spark, out).read("feedback"), merged)

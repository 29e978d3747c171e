"""Tests for matching and search, checked against brute-force all-pairs comparison."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.odd_tables import make_action
from tests.plain import names
from tests.plain import payloads as plain
from tests.support import (
    assert_same_rows,
    run_reference_query,
    group_rows,
    select_columns,
    collect_rows,
    table,
)
from tonearm.operators.matching.attempts import match_attempts
from tonearm.operators.matching.fuzzy import FuzzyMatcher
from tonearm.operators.matching.near_names import NameIndex
from tonearm.operators.matching.search import search_recordings, similar_texts
from tonearm.plans.datasets import NOW, Datasets
from tonearm.plans.matching import jobs
from tonearm.plans.matching.mapping_store import MAPPING, METADATA
from tonearm.sources import schemas
from tonearm.sources.store import Store
from tonearm.sources.tables import create_literal_table


@pytest.fixture(scope="module")
def due(data_dir) -> dict[str, dict]:
    backlog = group_rows(
        run_reference_query(data_dir, "mapping_backlog"), "recording_msid"
    )
    return {
        text["recording_msid"]: text
        for text in table(data_dir, "track_texts")
        if text["recording_msid"] in backlog
    }


@pytest.fixture(scope="module")
def catalog(data_dir) -> dict[bool, list[dict]]:
    return group_rows(
        run_reference_query(data_dir, "canonical_recordings"), "with_release"
    )


def expected_match_type(attempt: int, distance: int, shortened: bool) -> str:
    if attempt > 2 or shortened:
        return "low_quality"
    return (
        "exact_match"
        if distance == 0
        else "high_quality" if distance <= 2 else "med_quality"
    )


def test_match_attempts(spark, data_dir, due):
    expected = [
        {
            "recording_msid": msid,
            "attempt": attempt,
            **dict(zip(("artist_name", "track_name", "release_name"), query_names)),
        }
        for msid, text in due.items()
        for attempt, query_names in names.attempts(text).items()
    ]
    assert_same_rows(jobs.match_attempts(spark, data_dir), expected)


def test_fuzzy_match_agrees_with_brute_force_within_five_edits(
    spark, data_dir, due, catalog
):
    rows = collect_rows(jobs.fuzzy_match(spark, data_dir))
    assert sorted(row["recording_msid"] for row in rows) == sorted(due)
    assert len(group_rows(rows, "match_type")) >= 4
    for row in rows:
        for attempt, query_names in names.attempts(due[row["recording_msid"]]).items():
            distances = {
                (
                    candidate["recording_mbid"],
                    candidate["release_mbid"],
                ): names.distance(query_names, candidate)
                for candidate in catalog[attempt == 1]
            }
            min_distance, _ = min(distances.values())
            if attempt == row["attempt"]:
                distance, shortened = distances[
                    row["recording_mbid"], row["release_mbid"]
                ]
                assert row["distance"] == distance == min_distance <= 5
                assert row["match_type"] == expected_match_type(
                    attempt, distance, shortened
                )
                break
            assert min_distance > 5
        else:
            assert row["match_type"] == "no_match"
            assert (
                row["attempt"]
                is row["distance"]
                is row["recording_mbid"]
                is row["release_mbid"]
                is None
            )


def test_cautious_mode_does_not_split_artist_credits_or_strip_suffixes(
    spark, make_tables
):
    credit = {"artist_credit_name": "Quartz", "artist_credit_id": 1}
    texts = {
        "duo": ("Quartz & The Others", "Morning"),
        "suffix": ("Quartz", "Morning - 2011 Remaster"),
    }
    input_dir = make_tables(
        listens=[],
        track_texts=[
            {
                "recording_msid": msid,
                "artist_name": artist,
                "track_name": title,
                "match_type": "no_match",
            }
            for msid, (artist, title) in texts.items()
        ],
        recordings=[{"recording_mbid": "song", "name": "Morning", **credit}],
        releases=[
            {
                "release_mbid": "r",
                "release_group_mbid": "g",
                "name": "Day",
                "media": [{"tracks": [{"recording_mbid": "song"}]}],
            }
        ],
        release_groups=[{"release_group_mbid": "g", "name": "Day", **credit}],
    )
    for cautious, match_types in (
        (False, ("low_quality", "exact_match")),
        (True, ("no_match", "low_quality")),
    ):
        rows = collect_rows(jobs.fuzzy_match(spark, input_dir, cautious=cautious))
        assert {row["recording_msid"]: row["match_type"] for row in rows} == dict(
            zip(texts, match_types)
        )


def test_explain_fuzzy_match_lists_every_attempt(spark, small_dir):
    explanation_df = jobs.explain_fuzzy_match(spark, small_dir)
    attempts_df = jobs.match_attempts(spark, small_dir)
    rows = collect_rows(explanation_df)
    assert_same_rows(select_columns(rows, *attempts_df.columns), attempts_df)
    for row in filter(lambda row: row["match_type"] != "no_match", rows):
        assert row["distance"] == max(
            row["artist_distance"], row["track_distance"], row["release_distance"] or 0
        )


def test_exact_key_match_takes_precedence_over_fuzzy_match(spark, data_dir, catalog):
    lookups = {
        with_release: group_rows(rows, "lookup_key")
        for with_release, rows in catalog.items()
    }
    matches_by_msid = group_rows(
        collect_rows(jobs.match_all_texts(spark, data_dir)), "recording_msid"
    )
    for text in table(data_dir, "track_texts"):
        recording_key = names.build_lookup_key(text["artist_name"], text["track_name"])
        exact_matches = (
            text["release_name"]
            and lookups[True].get(
                recording_key + names.build_lookup_key(text["release_name"])
            )
            or lookups[False].get(recording_key)
        )
        (row,) = matches_by_msid[text["recording_msid"]]
        assert row["stage"] == ("exact" if exact_matches else "fuzzy")
        assert not exact_matches or select_columns(
            [row], "recording_mbid", "release_mbid"
        ) == select_columns(exact_matches, "recording_mbid", "release_mbid")
        assert row["differs"] == (row["recording_mbid"] != text["recording_mbid"])


@pytest.mark.parametrize("others", [0, 100, 10_000])
def test_unrelated_artists_never_change_a_match(spark, others):
    index_df = spark.range(others + 1).selectExpr(
        "false AS with_release",
        "if(id = 0, 'Silver Harbor', left(md5(string(id)), 13)) AS artist_credit_name",
        "if(id % 2 = 0, 'Midnight Train', left(sha1(string(id)), 14)) AS recording_name",
        "'' AS release_name",
        "string(id) AS recording_mbid",
        "'r' AS release_mbid",
        "id AS release_rank",
    )
    text_df = spark.sql("VALUES ('t', 'Silvar Harbxrs', 'Midnight Trein', '')")
    text_df = text_df.toDF(
        "recording_msid", "artist_name", "track_name", "release_name"
    )
    (row,) = collect_rows(FuzzyMatcher.build(index_df).match(match_attempts(text_df)))
    assert (row["match_type"], row["distance"], row["recording_mbid"]) == (
        "med_quality",
        3,
        "0",
    )


@pytest.mark.parametrize(
    "small_block, letters",
    [(0, "abcé "), (1000, "abcé "), (0, "bcdefghijklmnop_9漢😀 ")],
)
def test_name_index_finds_all_names_within_five_edits_for_any_block_size(
    spark, small_block, letters
):
    rng = random.Random(3)
    indexed_names = {
        "".join(rng.choices(letters, k=rng.randrange(30))) for _ in range(150)
    } | {"", "a"}

    def add_typos(name: str) -> str:
        for _ in range(rng.randrange(7)):
            position = rng.randrange(len(name) + 1)
            name = (
                name[:position]
                + rng.choice(["", "x", "a"])
                + name[position + rng.randrange(2) :]
            )
        return name

    query_names = {add_typos(name) for name in sorted(indexed_names) * 2}
    dfs = [
        create_literal_table(
            spark, "name string", [{"name": name} for name in name_set]
        )
        for name_set in (indexed_names, query_names)
    ]
    index = NameIndex.build(
        dfs[0].selectExpr("name", "1L AS block", "'any' AS kind"), small_block
    )
    matches_df = index.near(dfs[1].toDF("asked"), "asked", "any", F.expr("1L"), "known")
    distances = {
        (query, candidate): names.edits(query, candidate)
        for query in query_names
        for candidate in indexed_names
    }
    assert set(distances.values()) >= set(range(6))
    assert_same_rows(
        matches_df,
        [
            {"asked": query, "known": candidate}
            for (query, candidate), distance in distances.items()
            if distance <= 5
        ],
    )


def test_update_mapping_schedules_retries_and_clears_backlog(
    spark, data_dir, due, catalog, out
):
    rows = collect_rows(jobs.update_mapping(spark, data_dir, out))
    assert sorted(row["recording_msid"] for row in rows) == sorted(due)
    mbid_by_key = {
        recording["lookup_key"]: recording["recording_mbid"]
        for recording in catalog[False]
    }
    for row in rows:
        text = due[row["recording_msid"]]
        exact_mbid = mbid_by_key.get(
            names.build_lookup_key(text["artist_name"], text["track_name"])
        )
        was_scheduled = text["check_again"] and text["last_updated"]
        previous_backoff = (
            text["check_again"] - text["last_updated"]
            if was_scheduled
            else timedelta(99)
        )
        backoff_seconds = int(
            min(
                max(2 * previous_backoff, timedelta(1)),
                timedelta(32 if text["match_type"] else 1),
            ).total_seconds()
        )
        assert (row["stage"], row["exact_mbid"]) == (
            "exact" if exact_mbid else "fuzzy",
            exact_mbid,
        )
        assert (row["old_match_type"], row["wait_seconds"], row["last_updated"]) == (
            text["match_type"],
            backoff_seconds,
            NOW,
        )
        assert (row["match_type"] == "no_match") == (row["recording_mbid"] is None)
        assert row["check_again"] == (
            None if row["recording_mbid"] else NOW + timedelta(seconds=backoff_seconds)
        )

    assert_same_rows(jobs.update_mapping(spark, data_dir, out), rows)
    store = Store(spark, out)
    state_columns = [
        "recording_msid",
        "match_type",
        "recording_mbid",
        "last_updated",
        "check_again",
    ]
    unchanged_texts = [
        text
        for text in table(data_dir, "track_texts")
        if text["recording_msid"] not in due
    ]
    assert_same_rows(
        store.read(MAPPING).select(*state_columns),
        select_columns(rows + unchanged_texts, *state_columns),
    )
    assert store.read(MAPPING).agg(F.max("times_tried")).first()[0] == 1
    matched_mbids = {row["recording_mbid"] for row in rows} - {None}
    assert sorted(
        row["recording_mbid"] for row in collect_rows(store.read(METADATA))
    ) == sorted(matched_mbids)


@pytest.mark.parametrize("threshold", [0.1, 0.3, 0.8])
def test_trigram_search_is_exact(spark, threshold):
    rng = random.Random(5)
    queries, texts = (
        {"".join(rng.choices("abcÉ -", k=rng.randrange(25))) for _ in range(120)}
        for _ in range(2)
    )
    texts |= {query.lower() + "a" for query in queries}
    dfs = (
        create_literal_table(
            spark, "text string", [{"text": text} for text in [*text_set, None]]
        )
        for text_set in (queries, texts)
    )
    pairs = (
        {"query": query, "text": text, "similarity": names.similarity(query, text)}
        for query in queries
        for text in texts
    )
    assert_same_rows(
        similar_texts(*dfs, threshold),
        [pair for pair in pairs if pair["similarity"] >= threshold],
    )


def test_recording_search(spark, data_dir, catalog):
    expected = []
    for action in group_rows(table(data_dir, "user_actions"), "kind")["find_recording"]:
        query = names.clean(action["body"] or "")
        hits = [
            {
                **recording,
                "similarity": names.similarity(
                    query,
                    names.clean(
                        f"{recording['recording_name']} {recording['artist_credit_name']}"
                    ),
                ),
            }
            for recording in catalog[False]
        ]
        hits.sort(
            key=lambda hit: (
                -hit["similarity"],
                hit["release_rank"],
                hit["recording_mbid"],
            )
        )
        expected += [
            {**action, **hit, "rank": rank}
            for rank, hit in enumerate(hits[:10], 1)
            if hit["similarity"] >= 0.3
        ]
    result_df = jobs.search_recordings(spark, data_dir)
    assert_same_rows(result_df, select_columns(expected, *result_df.columns))


def test_playlist_search_counts_all_playlists_with_identical_text(spark, make_tables):
    rng = random.Random(11)
    playlists = [
        {
            "playlist_id": playlist_id,
            "name": rng.choice(["Weekly mix", "Weekly mix", "Weekly jams", "Other"]),
            "description": rng.choice([None, "", "a mix", f"week {playlist_id}"]),
            "is_public": rng.random() < 0.6,
            "creator_id": rng.randrange(4),
            "collaborators": rng.choice([[], ["one", "one"]]),
        }
        for playlist_id in range(600)
    ]
    queries = enumerate(["weekly mix", "WEEKLY", "jams week", "?"] * 3)
    actions = [
        {
            "action_id": action_id,
            "user_id": action_id % 3,
            "kind": "find_playlist",
            "body": query,
        }
        for action_id, query in queries
    ]
    input_dir = make_tables(
        playlists=playlists,
        user_actions=actions,
        accounts=[{"user_id": 1, "user_name": "one"}],
    )
    assert_same_rows(
        jobs.search_playlists(spark, input_dir),
        run_reference_query(input_dir, "search_playlists"),
    )


def test_incremental_album_load_with_replay_matches_single_batch(spark, data_dir, out):
    expected = plain.external_tracks(table(data_dir, "payloads"))
    assert_same_rows(jobs.load_external_albums(spark, data_dir, out), expected)

    payloads_df = Datasets(spark, data_dir).payloads
    store = Store(spark)
    is_early = F.col("received_at") < NOW - timedelta(4)
    for batch_filter in (is_early, ~is_early, is_early):
        tracks_df = jobs.load_albums(store, payloads_df.filter(batch_filter))
    assert_same_rows(tracks_df, expected)
    for table_name in ("album_artists", "track_artists", "unusable_albums"):
        assert_same_rows(store.read(table_name), Store(spark, out).read(table_name))


def external_answers(
    data_dir: str, key_column: str, queries: dict[str, tuple]
) -> list[dict]:
    def get_sort_key(track: dict) -> list:
        album_type_rank = {"album": 0, "single": 1, "compilation": 2}.get(
            track["album_type"], 3
        )
        return [
            album_type_rank,
            *(
                (track[column] is None, track[column] or 0)
                for column in ("release_date", "album_id", "track_number", "track_id")
            ),
        ]

    rows = []
    for service, tracks in group_rows(
        plain.external_tracks(table(data_dir, "payloads")), "service"
    ).items():
        ids_by_full_key, ids_by_short_key = {}, {}
        for track in sorted(tracks, key=get_sort_key):
            ids_by_short_key.setdefault(
                names.build_lookup_key(*track["artist_names"], track["track_name"]), []
            ).append(track["track_id"])
            if track["album_id"]:
                full_key = names.build_lookup_key(
                    *track["artist_names"], track["album_name"], track["track_name"]
                )
                ids_by_full_key.setdefault(full_key, []).append(track["track_id"])
        for query_id, (artist, release, title) in queries.items():
            normalized_artist = (
                artist.replace(" ft ", " ")
                .replace(" feat ", " ")
                .replace(" ft. ", " ")
                .replace(" feat. ", " ")
            )
            hits = [
                ids_by_full_key.get(names.build_lookup_key(name, release, title))
                for name in (artist, normalized_artist)
            ]
            hits += [
                ids_by_short_key.get(names.build_lookup_key(name, title))
                for name in (artist, normalized_artist)
            ]
            stage, ids = next(
                ((stage, ids) for stage, ids in enumerate(hits, 1) if ids), (None, [])
            )
            rows.append(
                {
                    "service": service,
                    key_column: query_id,
                    "stage": stage,
                    "track_ids": ids,
                }
            )
    return rows


def test_match_external_tracks_by_recording(spark, data_dir):
    recordings, releases = (
        group_rows(table(data_dir, f"{entity}s"), f"{entity}_mbid")
        for entity in ("recording", "release")
    )
    queries = {}
    for row in run_reference_query(data_dir, "canonical_recording_redirects"):
        (recording,), (release,) = (
            recordings[row["canonical_recording_mbid"]],
            releases[row["canonical_release_mbid"]],
        )
        queries[row["recording_mbid"]] = (
            recording["artist_credit_name"],
            release["name"],
            recording["name"],
        )
    assert_same_rows(
        jobs.match_external_tracks(spark, data_dir),
        external_answers(data_dir, "recording_mbid", queries),
    )


def test_match_external_tracks_by_names(spark, data_dir):
    texts = table(data_dir, "track_texts")
    queries = {
        text["recording_msid"]: (
            text["artist_name"],
            text["release_name"],
            text["track_name"],
        )
        for text in texts
    }
    assert_same_rows(
        jobs.match_external_texts(spark, data_dir),
        external_answers(data_dir, "recording_msid", queries),
    )


def test_stop_words_are_removed_only_when_query_has_other_words(spark):
    queries = {1: "Yo Ki official music video", 2: "Video"}
    searches = [
        make_action(action_id, 1, "find_recording", body=query)
        for action_id, query in queries.items()
    ]
    recordings_df = spark.sql("VALUES ('a', 1, 'Yo', 'Ki'), ('b', 2, 'Video', 'X')")
    recordings_df = recordings_df.toDF(
        "recording_mbid", "release_rank", "recording_name", "artist_credit_name"
    )
    for stop_words, expected in (
        ((), {(2, "b")}),
        (("Officiál", "music", "video"), {(1, "a"), (2, "b")}),
    ):
        result_df = search_recordings(
            create_literal_table(spark, schemas.USER_ACTIONS, searches),
            recordings_df,
            stop_words=stop_words,
        )
        assert (
            set(group_rows(collect_rows(result_df), "action_id", "recording_mbid"))
            == expected
        )


def test_redirects_for_removed_texts_are_retained_flattened_and_resolve_to_names(
    spark, make_tables, out
):
    def make_texts(*msids: str) -> list[dict]:
        titles = {msid: "SONG" if msid == "z" else "Song" for msid in msids}
        return [
            {"recording_msid": msid, "track_name": title, "artist_name": "B"}
            for msid, title in titles.items()
        ]

    jobs.deduplicate_track_texts(
        spark, make_tables(track_texts=make_texts("b", "c", "z")), out
    )
    pins = [make_action(1, 1, "pin", recording_msid="c")]
    second_run_dir = make_tables(
        track_texts=make_texts("a", "b", "z"), user_actions=pins, recordings=[]
    )
    jobs.deduplicate_track_texts(spark, second_run_dir, out)
    redirects = [{"recording_msid": msid, "original_msid": "a"} for msid in "bc"]
    assert_same_rows(Store(spark, out).read(jobs.MSID_REDIRECTS), redirects)
    (pin,) = collect_rows(jobs.backfill_track_references(spark, second_run_dir, out))
    assert (pin["recording_msid"], pin["track_name"]) == ("c", "Song")

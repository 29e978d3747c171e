"""Tests for area hierarchies, cover colors, document refreshes and popular tags."""

import math
import random

from tests.support import (
    assert_same_rows,
    run_reference_query,
    group_rows,
    select_columns,
    collect_rows,
    stop,
    table,
)
from tonearm.functions.times import utc
from tonearm.operators.catalog import canonical, colors
from tonearm.operators.matching.fuzzy import FuzzyMatcher
from tonearm.plans.catalog import documents, jobs
from tonearm.plans.matching.jobs import (
    exact_match,
    fuzzy_match,
    mapping_backlog,
    update_mapping,
)
from tonearm.plans.tags import jobs as tag_jobs
from tonearm.sources.store import Store
from tonearm.sources.tables import create_literal_table


def test_artist_countries_resolves_deep_hierarchies_and_terminates_on_cycles(
    spark, make_tables
):
    chain = [{"area_id": area_id, "parent_id": area_id - 1} for area_id in range(1, 70)]
    cycle = [
        {"area_id": 100, "parent_id": 101},
        {"area_id": 101, "parent_id": 100},
        {"area_id": 102, "parent_id": 999},
    ]
    areas = [{"area_id": 0, "parent_id": 69, "alpha2": "XA"}, *chain, *cycle]
    artists = [
        {"artist_mbid": str(area_id), "area_id": area_id}
        for area_id in (0, 3, 4, 63, 69, 100, 102, 999, None)
    ]
    rows = collect_rows(
        jobs.artist_countries(spark, make_tables(areas=areas, artists=artists))
    )
    assert len(rows) == len(artists)
    assert {row["artist_mbid"]: row["depth"] for row in rows if row["alpha2"]} == {
        str(n): n for n in (0, 3, 4, 63, 69)
    }


def expected_nearest_covers(
    covers: list[dict], color: list[int], limit: int
) -> list[dict]:
    scored_covers = [
        {
            **cover,
            "distance": math.sqrt(
                sum(
                    (cover[name] - level) ** 2
                    for name, level in zip(colors.CHANNELS, color)
                )
            ),
        }
        for cover in covers
    ]
    scored_covers.sort(
        key=lambda cover: (cover["distance"], cover["caa_id"], cover["release_mbid"])
    )
    return [
        {**cover, "rank": rank} for rank, cover in enumerate(scored_covers[:limit], 1)
    ]


def test_nearest_cover_colors_matches_reference(spark, data_dir):
    covers = [
        cover
        for cover in run_reference_query(data_dir, "cover_colors")
        if cover["is_front"]
    ]
    release_names = {
        release["release_mbid"]: release["name"]
        for release in table(data_dir, "releases")
    }
    tracks = group_rows(
        sorted(
            run_reference_query(data_dir, "release_tracks"),
            key=lambda row: (row["medium_no"], row["track_no"]),
        ),
        "release_mbid",
    )
    result_df = jobs.nearest_cover_colors(spark, data_dir)
    rows_by_action = group_rows(collect_rows(result_df), "action_id")
    compared_columns = result_df.drop("picked").columns
    for action in filter(
        lambda action: action["label"],
        group_rows(table(data_dir, "user_actions"), "kind")["find_color"],
    ):
        k, rows = action["item_count"] or 25, rows_by_action.pop(action["action_id"])
        expected = [
            {
                **cover,
                "action_id": action["action_id"],
                "release_name": release_names[cover["release_mbid"]],
                "recording_mbids": [
                    track["recording_mbid"]
                    for track in tracks.get(cover["release_mbid"], [])
                ],
            }
            for cover in expected_nearest_covers(
                covers, list(bytes.fromhex(action["label"])), 4 * k
            )
        ]
        assert_same_rows(
            select_columns(rows, *compared_columns),
            select_columns(expected, *compared_columns),
        )
        assert sum(row["picked"] for row in rows) == min(k, len(rows))
    assert not rows_by_action


def test_nearest_covers_matches_brute_force_when_colors_skew_to_black(spark):
    rng = random.Random(8)
    covers = [
        {
            "release_mbid": str(caa_id % 50),
            "caa_id": caa_id,
            **{name: rng.randrange(upper_bound) for name in colors.CHANNELS},
        }
        for caa_id, upper_bound in enumerate([1, 5, 256] * 300)
    ]
    searches = [
        {
            **{name: rng.choice([0, 63, 64, 130, 255]) for name in colors.CHANNELS},
            "wanted": n,
        }
        for n in [1, 7, 40, 2000] * 6
    ]
    expected = [
        {**cover, "search": search}
        for search in {str(search): search for search in searches}.values()
        for cover in expected_nearest_covers(
            covers, [search[name] for name in colors.CHANNELS], search["wanted"]
        )
    ]
    result_df = colors.nearest_covers(
        create_literal_table(
            spark,
            "search struct<red:int,green:int,blue:int,wanted:long>",
            [{"search": search} for search in searches],
        ),
        create_literal_table(
            spark,
            "release_mbid string, caa_id long, red int, green int, blue int",
            covers,
        ),
    )
    assert_same_rows(result_df, select_columns(expected, *result_df.columns))


def test_sync_cover_colors_inserts_and_deletes_but_never_updates(
    spark, make_tables, out
):
    def run_sync(*covers: tuple) -> dict:
        images = [
            {"caa_id": caa_id, "is_front": True, "channels": 1, "pixels": pixels}
            for caa_id, pixels in covers
        ]
        changes_df = jobs.sync_cover_colors(
            spark, make_tables(releases=[{"release_mbid": "r", "covers": images}]), out
        )
        return {
            row["caa_id"]: (row["change"], row["blue"])
            for row in collect_rows(changes_df)
        }

    assert run_sync((1, [0, 1]), (2, [9]), (2, [200]), (3, [])) == {
        1: ("added", 1),
        2: ("added", 9),
    }
    assert run_sync((2, [50]), (3, [7])) == {
        1: ("removed", 1),
        2: ("kept", 9),
        3: ("added", 7),
    }
    assert run_sync((2, [50]), (3, [7])) == {2: ("kept", 9), 3: ("kept", 7)}


def test_incremental_refresh_matches_rebuild_and_updates_only_affected_documents(
    spark, small_dir, make_tables, out
):
    catalog = {
        name: table(small_dir, name)
        for name in ("artists", "recordings", "releases", "release_groups")
    }
    documents.recording_documents(spark, small_dir, out)
    for rows in catalog.values():
        rows[3].update(
            name="Edited", tags=[{"tag": "edited", "votes": 1}], last_updated=utc(2026)
        )
    edited_dir = make_tables(**catalog, track_texts=[])
    store = Store(spark, out)

    rows_by_version = group_rows(
        collect_rows(documents.refresh_recording_documents(spark, edited_dir, out)),
        "version",
    )
    assert rows_by_version[1] and {
        reason for row in rows_by_version[2] for reason in row["reasons"]
    } == {name[:-1] for name in catalog}
    refreshed_df = store.read(documents.RECORDINGS.name).drop("version", "reasons")
    assert_same_rows(
        refreshed_df, run_reference_query(edited_dir, "recording_documents")
    )

    previous_version = store.version
    documents.refresh_recording_documents(spark, edited_dir, out)
    assert store.version == previous_version


def test_artist_and_album_documents_refresh_independently(
    spark, small_dir, make_tables, out
):
    catalog = {
        name: table(small_dir, name)
        for name in ("artists", "recordings", "releases", "release_groups")
    }
    documents.artist_documents(spark, small_dir, out)
    documents.release_group_documents(spark, small_dir, out)
    for rows in catalog.values():
        rows[3].update(name="Edited", last_updated=utc(2026))
    edited_dir = make_tables(**catalog, areas=table(small_dir, "areas"))
    store = Store(spark, out)
    for entities, expected_version in (
        (["artist"], 3),
        (["artist", "release_group"], 4),
    ):
        versions = collect_rows(
            documents.refresh_artist_album_documents(spark, edited_dir, out, entities)
        )
        assert store.version == expected_version and len(
            group_rows(versions, "entity", "version")
        ) == 2 * len(entities)
    for name in (documents.ARTISTS.name, documents.ALBUMS.name):
        assert_same_rows(
            store.read(name).drop("version", "reasons"),
            run_reference_query(edited_dir, name),
        )


def test_rebuild_marks_invalidated_matches_stale_and_publishes_reusable_tables(
    spark, small_dir, make_tables, out, monkeypatch
):
    unchanged_tables = {
        name: table(small_dir, name)
        for name in ("artists", "areas", "releases", "release_groups", "track_texts")
    }
    input_dir = make_tables(
        **unchanged_tables, listens=[], recordings=table(small_dir, "recordings")[::2]
    )
    invalidated = group_rows(
        collect_rows(
            documents.rebuild_catalog(spark, input_dir, out).filter("invalidated")
        ),
        "recording_msid",
    )
    stale = group_rows(
        collect_rows(mapping_backlog(spark, out).filter("reason = 'stale'")),
        "recording_msid",
    )
    assert invalidated and set(invalidated) <= set(stale)
    monkeypatch.setattr(canonical, "rank_releases", stop)
    assert not exact_match(spark, out).isEmpty()


def test_published_matcher_is_reused_and_reflects_catalog_changes(
    spark, small_dir, make_tables, out, monkeypatch
):
    matches = collect_rows(fuzzy_match(spark, small_dir))
    mapping = collect_rows(update_mapping(spark, small_dir))
    documents.rebuild_catalog(spark, small_dir, out)
    with monkeypatch.context() as patch:
        patch.setattr(FuzzyMatcher, "build", stop)
        assert_same_rows(fuzzy_match(spark, out), matches)
        assert_same_rows(update_mapping(spark, out), mapping)

    jobs.canonical_recordings(
        spark, make_tables(recordings=[], releases=[], release_groups=[]), out
    )
    assert len(group_rows(matches, "match_type")) > 1
    assert set(group_rows(collect_rows(fuzzy_match(spark, out)), "match_type")) == {
        "no_match"
    }


def test_popular_tags_have_related_tags_but_are_excluded_as_candidates(
    spark, make_tables
):
    def make_tagged_row(*tags: str) -> dict:
        return {"tags": [{"tag": tag, "votes": 1} for tag in tags]}

    recording_tags = [f"tag {index:03}" for index in range(150)]
    artists = [make_tagged_row("rock")] * 10_000 + [
        make_tagged_row("rock", "punk", "ska")
    ] * 3
    input_dir = make_tables(
        artists=artists,
        recordings=[make_tagged_row(*recording_tags)],
        releases=[],
        release_groups=[],
    )
    related_pairs = {
        (row["tag"], row["related_tag"])
        for row in collect_rows(tag_jobs.related_tags(spark, input_dir))
    }
    assert related_pairs == {
        ("rock", "punk"),
        ("rock", "ska"),
        ("punk", "ska"),
        ("ska", "punk"),
    }
    assert tag_jobs.tag_cooccurrence(spark, input_dir).count() == 3 + math.comb(
        len(recording_tags), 2
    )

"""Tests that wide rows and unlikely candidate pairs are kept out of shuffles without changing results."""

import gzip
import json
import re
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.odd_tables import make_action, listen
from tests.plain import names
from tests.support import (
    assert_same_rows,
    run_reference_query,
    group_rows,
    get_physical_plan,
    collect_rows,
)
from tests.test_building_blocks import settings
from tonearm.operators import skew
from tonearm.operators.matching import search, trigram_cells
from tonearm.operators.matching.near_names import NameIndex
from tonearm.operators.rows import filter_new_rows
from tonearm.operators.similarity import items
from tonearm.operators.stats import charts
from tonearm.operators.stats.entities import RECORDINGS, RELEASES, RELEASE_GROUPS
from tonearm.plans.datasets import NOW, Datasets
from tonearm.plans.matching import mapping_store
from tonearm.plans.similarity.jobs import merge_similarity_runs
from tonearm.sources import schemas
from tonearm.sources.tables import Tables, create_literal_table


def get_shuffle_columns(df) -> list[set[str]]:
    """Return the input columns of each shuffle in the DataFrame's physical plan."""
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", get_physical_plan(df)
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def test_multi_block_recording_search_is_exact_and_does_not_shuffle_trigrams(
    spark, monkeypatch
):
    monkeypatch.setattr(trigram_cells, "GRAMS_PER_BLOCK", 400)
    long_title = " ".join(map(str, range(1000, 1300)))
    titles = [*(f"song {i % 12}" for i in range(40)), long_title]
    recordings = [
        (f"r{99 - i}", i % 3, title, "band") for i, title in enumerate(titles)
    ]
    index_df = spark.createDataFrame(
        recordings,
        ["recording_mbid", "release_rank", "recording_name", "artist_credit_name"],
    )
    queries = ["song 1 band", "band song", "other", "", long_title, long_title[5:]]
    searches = [
        make_action(action_id, 1, "find_recording", body=query)
        for action_id, query in enumerate([*queries, None])
    ]
    result_df = search.search_recordings(
        create_literal_table(spark, schemas.USER_ACTIONS, searches), index_df, size=3
    )
    assert not any("gram" in columns for columns in get_shuffle_columns(result_df))
    expected = []
    for action_id, query in enumerate(queries):
        top_matches = sorted(
            (-names.similarity(query, f"{title} band"), rank, mbid)
            for mbid, rank, title, _ in recordings
        )[:3]
        expected += [
            (action_id, mbid, rank, -score)
            for rank, (score, _, mbid) in enumerate(top_matches, 1)
            if -score >= 0.3
        ]
    assert sorted(tuple(row.values())[:4] for row in collect_rows(result_df)) == sorted(
        expected
    )


def test_playlist_search_counts_matches_without_materializing_them(
    spark, make_tables, monkeypatch
):
    materialized_dfs = []
    original_materialize = search.materialize
    monkeypatch.setattr(trigram_cells, "GRAMS_PER_BLOCK", 500)
    monkeypatch.setattr(
        search,
        "materialize",
        lambda df: materialized_dfs.append(original_materialize(df))
        or materialized_dfs[-1],
    )
    playlists = [
        {
            "playlist_id": i,
            "name": f"mix {i % 50}",
            "description": None if i % 4 else "jams",
            "creator_id": i % 3,
        }
        for i in range(120)
    ]
    input_dir = make_tables(
        playlists=[
            {**playlist, "is_public": playlist["playlist_id"] % 7 > 0}
            for playlist in playlists
        ],
        user_actions=[
            make_action(i, i % 4, "find_playlist", body=f"mix {i}" if i else "jams")
            for i in range(12)
        ],
        accounts=[{"user_id": 1, "user_name": "one"}],
    )
    tables = Tables(spark, input_dir)
    result_df = search.search_playlists(
        tables.user_actions, tables.playlists, tables.accounts
    )
    assert_same_rows(result_df, run_reference_query(input_dir, "search_playlists"))
    assert max(df.count() for df in materialized_dfs) <= len(playlists)


def test_listen_counts_do_not_shuffle_recording_names_with_user_ids(spark, make_tables):
    credits = [None, [], [None], ["a", None], [None, "a"], ["a"]]
    variants = [
        *({"artist_credit_mbids": ids} for ids in credits),
        {"release_name": "x"},
        {"release_mbid": "x"},
    ]
    datasets = Datasets(
        spark,
        make_tables(
            listens=[
                listen(1, second, **variant)
                for variant in variants
                for second in range(2)
            ]
        ),
    )
    counts_df = charts.submitted_counts(datasets.listens, datasets.ranges, RECORDINGS)
    assert not any(
        {"user_id", "recording_name"} <= columns
        for columns in get_shuffle_columns(counts_df)
    )
    assert [row["range_counts"][-1] for row in collect_rows(counts_df)] == [2] * len(
        variants
    )


@pytest.fixture
def large_tables(spark):
    """Disable automatic broadcast joins so Spark plans as if every table were large."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.mark.parametrize(("words", "most"), [(2, 700), (skew.SIEVE_WORDS, 101)])
def test_bloom_prefilter_has_no_false_negatives_at_any_saturation(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(skew, "SIEVE_WORDS", words)
    df = spark.range(1000).selectExpr("nullif(id, 1) AS id")
    keys_df = spark.range(0, 1000, 10)
    candidate_ids, excluded_ids = (
        [
            row["id"]
            for row in collect_rows(
                skew.bloom_prefilter(
                    df, keys_df.selectExpr("int(id) AS id"), "id", how=how
                )
            )
        ]
        for how in ("left_semi", "left_anti")
    )
    assert set(range(0, 1000, 10)) <= set(candidate_ids) and len(candidate_ids) <= most
    assert (
        len(candidate_ids + excluded_ids)
        == len({*candidate_ids, *excluded_ids})
        == 1000
    )


def test_unrequested_charts_are_not_shuffled(spark, large_tables):
    chart_df = spark.range(100).selectExpr(
        "id % 10 AS user_id",
        "'week' AS stats_range",
        "id AS rank",
        "id AS listen_count",
        "10 AS total_count",
    )
    requests_df = spark.sql("VALUES (1, 3L, 'week', 2, 2, 'three')")
    requests_df = requests_df.toDF(
        "action_id", "user_id", "stats_range", "first", "size", "user_name"
    )
    pages_df = charts.chart_pages(requests_df, chart_df)
    assert "BroadcastHashJoin LeftSemi" in get_physical_plan(pages_df)
    assert {row["position"]: row["listen_count"] for row in collect_rows(pages_df)} == {
        2: 23,
        3: 33,
    }


def test_name_variant_merge_parallelism_scales_with_row_count_for_single_album(
    spark, small_dir, make_tables, monkeypatch
):
    monkeypatch.setattr(charts, "ENTITIES_PER_TASK", 10)
    datasets = Datasets(
        spark,
        make_tables(
            listens=[listen(i // 2, 0, release_name="aA"[i % 2]) for i in range(240)]
        ),
    )
    submitted_df = charts.submitted_counts(
        datasets.listens, datasets.ranges, RELEASE_GROUPS
    )
    counts_df = charts.entity_counts(
        submitted_df, datasets.ranges, RELEASE_GROUPS, Datasets(spark, small_dir)
    ).rows
    assert len(counts_df.inputFiles()) >= 20
    all_time_df = counts_df.selectExpr(
        "release_group_name AS name", "element_at(range_counts, -1) AS plays"
    ).filter("plays > 0")
    assert collect_rows(all_time_df) == [{"name": "A", "plays": 2}] * 120


def test_null_release_ids_do_not_cause_partition_skew(
    spark, small_dir, make_tables, large_tables
):
    listens_df = Tables(
        spark,
        make_tables(
            listens=[listen(user, 0, release_name="Demo") for user in range(400)]
        ),
    ).listens
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        resolved_df = RELEASES.resolve(listens_df, Datasets(spark, small_dir))
        rows = collect_rows(
            resolved_df.selectExpr(
                "release_name", "release_mbid", "spark_partition_id() AS task"
            )
        )
    assert [(row["release_name"], row["release_mbid"]) for row in rows] == [
        ("Demo", None)
    ] * 400
    assert max(map(len, group_rows(rows, "task").values())) < 100


def test_filter_new_rows_prefilters_existing_rows_for_large_batch(spark, large_tables):
    new_df = filter_new_rows(spark.range(990, 1003), spark.range(1000), ["id"])
    assert "BroadcastHashJoin LeftSemi" in get_physical_plan(new_df)
    assert_same_rows(new_df, spark.range(1000, 1003))


def test_plays_are_shuffled_only_by_recording_user_day_and_user(
    spark, small_dir, large_tables
):
    tables = Tables(spark, small_dir)
    members_df = items.recording_members(
        tables.listens, tables.recordings, items.SessionSimilarityConfig()
    )
    partition_keys = {
        re.sub(r"#\w+", "", key)
        for key in re.findall(
            r"hashpartitioning\((.*), \d+\)", get_physical_plan(members_df)
        )
    }
    assert partition_keys == {"recording_mbid", "user_id, day", "user_id"}


def test_similarity_runs_share_a_single_listens_scan(spark, small_dir, monkeypatch):
    collapse_spy = Mock(wraps=items.collapse_plays)
    monkeypatch.setattr(items, "collapse_plays", collapse_spy)
    assert_same_rows(
        merge_similarity_runs(spark, small_dir),
        run_reference_query(small_dir, "merge_similarity_runs"),
    )
    assert collapse_spy.call_count == 1


def test_segments_missing_from_name_index_are_not_shuffled(spark, large_tables):
    names_df = spark.sql(
        "SELECT explode(array('a rather long title', 'something different')) name, 1L block, 'any' kind"
    )
    queries_df = spark.sql("SELECT 'a rather lung titel' AS asked")
    matches_df = NameIndex.build(names_df, small_block=1).near(
        queries_df, "asked", "any", F.expr("1L"), "known"
    )
    assert "BroadcastHashJoin LeftSemi" in get_physical_plan(matches_df)
    assert [row["known"] for row in collect_rows(matches_df)] == ["a rather long title"]


def test_incremental_mapping_update_prefilters_texts_and_catalog_before_shuffle(
    spark, small_dir, large_tables, monkeypatch
):
    mappings = mapping_store.MappingStore(Datasets(spark, small_dir))
    plans = []
    original_materialize = mapping_store.materialize
    monkeypatch.setattr(
        mapping_store,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or original_materialize(df),
    )
    monkeypatch.setattr(
        mappings.store, "commit", commit_spy := Mock(wraps=mappings.store.commit)
    )
    mappings.update_heard(mappings.data.listens, NOW)
    metadata_df = commit_spy.call_args.kwargs["append"][mapping_store.METADATA]
    _, backlog_plan, _ = plans
    assert all(
        "BroadcastHashJoin LeftSemi" in plan
        for plan in (backlog_plan, get_physical_plan(metadata_df))
    )
    matched_df = mappings.tried().select("recording_mbid").dropna().distinct()
    assert_same_rows(mappings.metadata().select("recording_mbid"), matched_df)

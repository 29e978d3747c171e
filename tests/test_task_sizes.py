"""Tests that stages with row fan-out or skewed keys are distributed across enough tasks."""

import re

import pytest

from tests.odd_tables import listen
from tests.support import get_physical_plan, collect_rows
from tests.test_building_blocks import settings
from tonearm.operators import year_sections
from tonearm.operators.catalog import colors
from tonearm.operators.similarity import cooccurrence
from tonearm.sources.tables import Tables


def most_tasks(df, key: str) -> int:
    """Return the largest partition count among the plan's hash shuffles whose first partitioning column is `key`."""
    return max(
        map(
            int,
            re.findall(
                rf"hashpartitioning\({key}#[^)]*, (\d+)\)", get_physical_plan(df)
            ),
        )
    )


def test_top_genres_partitions_scale_with_vote_count(spark, make_tables, monkeypatch):
    monkeypatch.setattr(year_sections, "VOTES_PER_TASK", 5, raising=False)
    listens = Tables(spark, make_tables(listens=[listen(1, 0), listen(1, 1)])).listens
    genres = spark.range(1, 101).selectExpr(
        "'r' AS recording_mbid", "string(id) AS tag", "id AS votes"
    )
    top_genres = year_sections.top_genres(listens, genres, 2024, size=1)
    assert most_tasks(top_genres, "user_id") >= 20
    assert [tuple(row.values()) for row in collect_rows(top_genres)] == [
        (1, "100", 200, pytest.approx(100 * 100 / 5050), 1)
    ]


def test_items_are_pruned_by_threshold_and_integer_encoded_before_pairing(
    spark, monkeypatch
):
    paired_items = []
    original_contributions = cooccurrence.partial_contributions

    def spy_contributions(members, rule):
        paired_items.extend(row["item"] for row in collect_rows(members))
        return original_contributions(members, rule)

    monkeypatch.setattr(cooccurrence, "partial_contributions", spy_contributions)
    members = spark.range(3).selectExpr(
        "id AS owner",
        "0 AS basket",
        "explode(array('b', 'a', string(id DIV 2))) AS item",
        "9 AS amount",
        "0 AS credit",
    )
    scored_pairs = cooccurrence.score_pairs(
        members, cooccurrence.PairScoringRule(cap=5, threshold=10)
    )
    assert collect_rows(scored_pairs) == [
        {"item0": "a", "item1": "b", "score": 15, "owner_count": 3}
    ]
    assert len(paired_items) == 6 and all(
        isinstance(item, int) for item in paired_items
    )


def test_color_search_partitions_scale_with_search_count(spark, monkeypatch):
    monkeypatch.setattr(colors, "SEARCHES_PER_TASK", 1, raising=False)
    searches = spark.range(20).selectExpr(
        "struct(int(id) AS red, 0 AS green, 0 AS blue, 1L AS wanted) AS search"
    )
    covers = spark.range(20).selectExpr(
        "'r' AS release_mbid", "id AS caa_id", "int(id) AS red", "0 green", "0 blue"
    )
    nearest = colors.nearest_covers(searches, covers)
    assert most_tasks(nearest, "search") >= 20
    assert {row["search"]["red"]: row["caa_id"] for row in collect_rows(nearest)} == {
        red: red for red in range(20)
    }
